"""Fixtures shared by all tests."""

from tests.fixtures import data_dir, settings, spark, warehouse

__all__ = ["data_dir", "settings", "spark", "warehouse"]
