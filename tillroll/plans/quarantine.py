"""Quarantine for staged rows that would fail a load, so they can be repaired."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillroll.operators.ingest.conversion import get_rejected_rows, to_typed_sales
from tillroll.scaling.scratch import materialize
from tillroll.sources.tables import ReconciliationError, Table


@dataclass(frozen=True)
class ValidationResult:
    """Staged rows split into valid, typed ``sales`` and invalid ``quarantined`` rows."""

    sales: DataFrame
    quarantined: DataFrame


def quarantine_invalid_rows(
    staged_df: DataFrame, quarantine: Table
) -> ValidationResult:
    """Overwrite the quarantine table with the unmodified invalid rows and their ``bad_fields``.

    The write is committed only if the valid and quarantined row counts sum to the input count.
    """
    sales = to_typed_sales(staged_df)

    def reconcile_counts(written_df: DataFrame) -> None:
        total = staged_df.count()
        valid = sales.count()
        invalid = written_df.count()
        if valid + invalid != total:
            raise ReconciliationError(
                f"{valid} good and {invalid} bad rows do not add up to {total}"
            )

    with quarantine.writing():
        quarantine.replace(
            materialize(get_rejected_rows(staged_df)), check=reconcile_counts
        )
        return ValidationResult(sales, quarantine.read())
