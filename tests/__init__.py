"""Tests for the tillroll library."""
