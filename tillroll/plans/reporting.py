"""Registry of dashboard reports, with CSV export and live serving that falls back to the export."""

import logging
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll.operators.reports import cities, customers, payments
from tillroll.operators.reports.subtotals import SALE_COUNT, yearly_subtotals
from tillroll.operators.summaries import CITY_SUMMARY
from tillroll.plans.concurrency import run_concurrently
from tillroll.scaling.scratch import materialize, materialize_ordered
from tillroll.schema import SALE_SCHEMA
from tillroll.sources.stored_reports import ReportStore

log = logging.getLogger(__name__)

# Maps each report name to a function of the sales DataFrame and the as-of date.
REPORTS: dict[str, Callable[[DataFrame, date | None], DataFrame]] = {
    "top_customers": lambda sales, _: customers.top_customers(sales),
    "promo_response": lambda sales, _: customers.promo_response(sales),
    "loyalty_score": customers.loyalty_score,
    "city_metrics": lambda sales, _: cities.city_metrics(CITY_SUMMARY.build(sales)),
    "yoy_city": lambda sales, _: cities.yearly_city_metrics(sales),
    "payment_metrics": lambda sales, _: payments.payment_metrics(sales),
    "yoy_payment": lambda sales, _: payments.yearly_payment_metrics(sales),
    "avg_tx_by_payment": lambda sales, _: payments.avg_ticket_by_payment(sales),
}

# Spark error conditions that indicate missing or corrupt data.
_UNREADABLE_SOURCE = re.compile(
    r"\[(PATH_NOT_FOUND|TABLE_OR_VIEW_NOT_FOUND|SCHEMA_NOT_FOUND|FAILED_READ_FILE)\b"
)


@dataclass(frozen=True)
class ReportResult:
    """A report's rows and the source they were served from."""

    rows: DataFrame
    served_from: Literal["live", "stored", "nowhere"]


def export_reports(
    sales: DataFrame,
    folder: str,
    as_of: date | None = None,
    names: Iterable[str] = tuple(REPORTS),
) -> None:
    """Write each report to ``folder/<name>`` as CSV with a header, overwriting any earlier export.

    The three customer reports share one cached aggregation, the job's only large shuffle. The
    three payment reports share another with the yearly city report.
    """
    spark, names = sales.sparkSession, list(names)
    store = ReportStore(spark, folder)
    subtotals_df = yearly_subtotals(sales).persist()
    payment_totals_df = payments.yearly_totals(
        subtotals_df, weight=SALE_COUNT
    ).persist()
    cached_dfs = [
        customers.customer_totals(sales).persist(),
        payment_totals_df,
        subtotals_df,
    ]
    payment_names = ("payment_metrics", "yoy_payment", "avg_tx_by_payment")
    prebuilt = dict(
        zip(payment_names, payments.build_reports_from_totals(payment_totals_df))
    )
    if any(name in payment_names for name in names):
        prebuilt["yoy_city"] = cities.yearly_city_metrics(
            subtotals_df, weight=SALE_COUNT
        )

    def export_report(name: str) -> None:
        store.write(
            name, prebuilt[name] if name in prebuilt else REPORTS[name](sales, as_of)
        )

    try:
        run_concurrently(spark, export_report, names)
    finally:
        for df in cached_dfs:
            df.unpersist()


def read_export(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an exported report using the live report's schema."""
    return ReportStore(spark, folder).read(name, _empty_report(spark, name).schema)


def serve_report(
    spark: SparkSession,
    name: str,
    load_sales: Callable[[], DataFrame],
    export_folder: str,
    as_of: date | None = None,
) -> ReportResult:
    """Compute a report from the sales, falling back to its export; see `with_fallback`."""
    build_report = REPORTS[name]
    return with_fallback(
        spark, name, lambda: build_report(load_sales(), as_of), export_folder
    )


def with_fallback(
    spark: SparkSession,
    name: str,
    build_report: Callable[[], DataFrame],
    export_folder: str,
    *,
    ordered: bool = True,
) -> ReportResult:
    """Compute a report, falling back to its export if its source tables are missing or unreadable.

    Any other error is re-raised so that a stale export never masks a query bug. If there is no
    export either, the result is empty with the report's schema. Live rows are re-sorted on read
    only if ``ordered`` is true.
    """
    materialize_fn = materialize_ordered if ordered else materialize
    try:
        return ReportResult(materialize_fn(build_report()), "live")
    except Exception as error:
        if not is_unreadable(error):
            raise
    if ReportStore(spark, export_folder).has(name):
        log.warning("the sales are unavailable; serving the stored copy of %s", name)
        return ReportResult(read_export(spark, export_folder, name), "stored")
    log.error(
        "the sales are unavailable, and %s holds no copy of %s", export_folder, name
    )
    return ReportResult(_empty_report(spark, name), "nowhere")


def is_unreadable(error: Exception) -> bool:
    """Return whether the error indicates missing or corrupt data rather than a faulty query."""
    return isinstance(error, OSError) or bool(_UNREADABLE_SOURCE.search(str(error)))


def _empty_report(spark: SparkSession, name: str) -> DataFrame:
    columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in SALE_SCHEMA
    )
    return REPORTS[name](spark.range(0).select(*columns), None).limit(0)
