"""CSV snapshots of reports that round-trip exactly, stored in one directory per report."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.storage import TempPath, Storage

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    "quoteAll": True,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    # Multiline CSV is not splittable and each file is read by one task, so cap the file size.
    "maxRecordsPerFile": 1_000_000,
}


@dataclass(frozen=True)
class ReportStore:
    """Reads and writes report snapshots under ``folder``."""

    spark: SparkSession
    folder: str

    def has(self, name: str) -> bool:
        """Return whether a snapshot of the report exists."""
        return Storage(self.spark).exists(f"{self.folder}/{name}")

    def write(self, name: str, df: DataFrame) -> None:
        """Write the report, replacing any previous snapshot. File names sort in row order.

        The previous snapshot is kept until the new one is fully written, because it is the fallback
        when the sales data cannot be read. It is then archived under ``_superseded``.
        """
        storage = Storage(self.spark)
        report_path = f"{self.folder}/{name}"
        staging_dir = TempPath(storage, f"{self.folder}/_staging", name)
        try:
            df.write.options(**_CSV_OPTIONS, **_WRITE_OPTIONS).csv(staging_dir.path)
        except Exception:
            staging_dir.remove()
            raise
        if self.has(name):
            storage.move(report_path, f"{self.folder}/_superseded/{staging_dir.name}")
        storage.move(staging_dir.path, report_path)

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        """Read the report with the given schema. Empty string fields are read as '', never null."""
        return (
            self.spark.read.options(
                **_CSV_OPTIONS, mode="FAILFAST", enforceSchema=False
            )
            .csv(f"{self.folder}/{name}", schema)
            .fillna("")
        )
