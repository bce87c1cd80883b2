"""Fact table quality checks: duplicates, version conflicts, late arrivals and stale aggregates."""
