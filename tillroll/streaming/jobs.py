"""Registry of streaming jobs, each wired to its warehouse tables and checkpoint directory."""

from collections.abc import Callable

from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.summaries import STANDARD_SUMMARIES, Summary
from tillroll.streaming import (
    aggregates,
    corrections,
    customer_scores,
    file_load,
    resends,
    visits,
)
from tillroll.streaming.increments import DEFAULT_STREAM_CONFIG, Pace
from tillroll.streaming.upkeep import keep_warehouse_current
from tillroll.warehouse import Warehouse

type _Job = Callable[[Warehouse, str, str, Pace], StreamingQuery]


def _start_csv_files_job(
    warehouse: Warehouse, source: str, checkpoint_dir: str, config: Pace
) -> StreamingQuery:
    fact_table = warehouse.fact_table()
    quarantine = warehouse.quarantine()
    return file_load.start_file_load_stream(
        source, fact_table, quarantine, checkpoint_dir, config
    )


def _start_new_sales_job(
    warehouse: Warehouse, source: str, checkpoint_dir: str, config: Pace
) -> StreamingQuery:
    return resends.start_new_sales_stream(
        source, warehouse.fact_table(), checkpoint_dir, config
    )


def _start_corrections_job(
    warehouse: Warehouse, source: str, checkpoint_dir: str, config: Pace
) -> StreamingQuery:
    target = warehouse.live_table("corrected_revenue", corrections.REVENUE_KEY)
    versions_table = warehouse.live_table("sale_versions", corrections.VERSION_KEY)
    return corrections.start_corrected_revenue_stream(
        source, target, versions_table, checkpoint_dir, config
    )


def _start_customers_job(
    warehouse: Warehouse, source: str, checkpoint_dir: str, config: Pace
) -> StreamingQuery:
    history_df = warehouse.fact_table().read()
    target = warehouse.live_table("customer_totals", customer_scores.CUSTOMER_KEY)
    return customer_scores.start_customer_totals_stream(
        source, history_df, target, checkpoint_dir, config
    )


def _start_payment_windows_job(
    warehouse: Warehouse, source: str, checkpoint_dir: str, config: Pace
) -> StreamingQuery:
    target = warehouse.live_table("payment_windows", aggregates.PAYMENT_WINDOW_KEY)
    return aggregates.start_payment_windows_stream(
        source, target, checkpoint_dir, config
    )


def _start_visits_job(
    warehouse: Warehouse, source: str, checkpoint_dir: str, config: Pace
) -> StreamingQuery:
    target = warehouse.live_table("customer_visits", visits.VISIT_KEY)
    return visits.start_visits_stream(source, target, checkpoint_dir, config)


def _make_summary_job(summary: Summary) -> _Job:
    def start_summary_job(
        warehouse: Warehouse, source: str, checkpoint_dir: str, config: Pace
    ) -> StreamingQuery:
        target = warehouse.live_table(summary.name, summary.key)
        return aggregates.start_summary_stream(
            source, summary, target, checkpoint_dir, config
        )

    return start_summary_job


JOBS: dict[str, _Job] = {
    "csv_files": _start_csv_files_job,
    "new_sales": _start_new_sales_job,
    "warehouse": keep_warehouse_current,
    "corrected_revenue": _start_corrections_job,
    "customer_totals": _start_customers_job,
    "payment_windows": _start_payment_windows_job,
    "customer_visits": _start_visits_job,
    **{summary.name: _make_summary_job(summary) for summary in STANDARD_SUMMARIES},
}


def start_job(
    name: str, warehouse: Warehouse, source: str, config: Pace = DEFAULT_STREAM_CONFIG
) -> StreamingQuery:
    """Start or resume one of `JOBS` on the files that land in ``source``."""
    return JOBS[name](warehouse, source, f"{warehouse.root}/progress/{name}", config)
