"""Batch jobs that read tables or files, apply operators and publish the results.

Every job is safe to rerun after an interruption. Scheduling is handled externally.
"""
