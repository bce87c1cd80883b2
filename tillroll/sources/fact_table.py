"""The sales fact table: one row per loaded basket, with each file sorted by transaction ID."""

from collections.abc import Collection
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tillroll.schema import SALE_SCHEMA
from tillroll.sources.tables import Table, validate_schema

# Optional lineage columns that jobs can write with each sale. They are stored in the data files but
# are not part of the table schema, so use `FactTable.read_with_origin` to read them.
LINEAGE_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("merge_outcome", StringType()),
        StructField("copies", LongType()),
    ]
)
_FILE_SCHEMA = StructType([*SALE_SCHEMA, *LINEAGE_SCHEMA])

# Compacted tables are partitioned by month on this column.
MONTH_PARTITION_COLUMN = "sale_month"


class FactTable(Table):
    """A `Table` that enforces the sales schema on write. Rows are not deduplicated."""

    def __init__(self, spark: SparkSession, folder: str, name: str | None = None):
        super().__init__(spark, folder, ["transaction_id"], name)

    def create_if_absent(self) -> None:
        """Create the empty table and its namespace if they do not exist."""
        if not self.exists():
            self._create(SALE_SCHEMA)
        self.register()

    def read_with_origin(self) -> DataFrame:
        """Read sales with the `LINEAGE_SCHEMA` columns, which are null unless a job set them."""
        return self._read_current(self.location(), _FILE_SCHEMA)

    def read_files(self, uris: Collection[str]) -> DataFrame:
        """Like `read_with_origin`, but read only files with these ``_metadata.file_path`` URIs."""
        return self.spark.read.schema(_FILE_SCHEMA).parquet(*map(unquote, uris))

    def read_covering(self, months: Collection[date]) -> DataFrame:
        """Read sales for the given months, pruning the other monthly partitions.

        Unpartitioned files are always read, so the result may include other months.
        """
        parent_dir = expr(
            "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
        )
        partition_dirs = {
            f"{MONTH_PARTITION_COLUMN}={month.replace(day=1)}" for month in months
        }
        return self.read().filter(
            ~parent_dir.startswith(f"{MONTH_PARTITION_COLUMN}=")
            | parent_dir.isin(partition_dirs)
        )

    def written_by(self, batch: str) -> Column:
        """Return a predicate that matches rows read from the given batch's files."""
        batch_uri = self._storage.uri(f"{self.location()}/{batch}")
        return col("_metadata.file_path").startswith(f"{batch_uri}/")

    def _schema_for(self, rows: DataFrame) -> StructType:
        lineage_fields = [
            field for field in LINEAGE_SCHEMA if field.name in rows.columns
        ]
        validate_schema(rows.schema, StructType([*SALE_SCHEMA, *lineage_fields]))
        return SALE_SCHEMA
