"""Column expressions using only Spark built-ins, except for Unicode normalization in ``text``."""
