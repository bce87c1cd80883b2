"""Ingests raw point-of-sale exports as typed sales: profiling, conversion and rejected rows."""
