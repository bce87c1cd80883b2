"""Point-of-sale analytics on Apache Spark.

Each layer depends only on those listed above it:

    schema, functions    sales schema and column expressions
    storage, scaling     file operations, skew-resistant joins and ranking, and materialization
    sources              CSV exports, Parquet tables and stored reports
    operators, models    DataFrame transformations
    warehouse            table locations
    plans, streaming     batch and streaming jobs
    cli                  command-line interface

The optional subpackage ``llm`` prepares text corpora. No other layer depends on it.
"""

__version__ = "0.1.0"
