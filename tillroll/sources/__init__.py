"""Readers and writers for CSV exports, data directories, Parquet tables and stored reports."""
