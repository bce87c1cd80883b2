"""DataFrame transformations, grouped by domain.

Each domain's ``queries`` module runs its operators on a data directory. Its ``sql`` directory
contains equivalent DuckDB queries, which the tests use as reference implementations.
"""
