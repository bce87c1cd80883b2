"""Text normalization for comparing names and labels."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf, regexp_replace, trim


def normalize_text(text: Column | str) -> Column:
    """Normalize text to Unicode NFC, lowercase and trim it, and collapse repeated spaces.

    Spark has no built-in Unicode normalization, so this uses a pandas UDF. Apply it to distinct
    values to limit the overhead.
    """

    @pandas_udf("string")
    def to_nfc_lowercase(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC").str.lower()

    return regexp_replace(trim(to_nfc_lowercase(text)), " {2,}", " ")
