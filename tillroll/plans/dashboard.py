"""Dashboard panels served from warehouse tables, with exported reports as a fallback."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillroll.operators.reports.choices import report_choices
from tillroll.operators.reports.cities import city_metrics, yearly_city_metrics
from tillroll.operators.reports.customers import tier_counts
from tillroll.operators.reports.payments import yearly_payment_metrics
from tillroll.operators.reports.subtotals import SALE_COUNT, yearly_subtotals
from tillroll.operators.summaries import CITY_SUMMARY
from tillroll.plans.reporting import REPORTS, ReportResult, is_unreadable, with_fallback
from tillroll.scaling.scratch import materialize
from tillroll.warehouse import Warehouse


def _build_filter_options(
    dimension: str, yearly_df: DataFrame, _: str | None
) -> DataFrame:
    # Row numbering already runs in one task, and `orderBy` would run it twice due to sampling.
    options_df = report_choices(yearly_df, [dimension]).drop("dimension")
    return options_df.repartition(1).sortWithinPartitions("sort_position")


def _select_yearly_series(
    dimension: str, yearly_df: DataFrame, choice: str | None
) -> DataFrame:
    default = yearly_df.agg(F.min(dimension)).scalar()
    return yearly_df.filter(
        col(dimension) == (default if choice is None else choice)
    ).orderBy("year")


# Panels derived from a live or exported report and the user's filter selection.
_DERIVED_PANELS: dict[str, tuple[str, Callable[[DataFrame, str | None], DataFrame]]] = {
    "promo_tiers": ("promo_response", lambda responses, _: tier_counts(responses)),
    "city_choices": ("yoy_city", partial(_build_filter_options, "city")),
    "payment_choices": (
        "yoy_payment",
        partial(_build_filter_options, "payment_method"),
    ),
    "city_series": ("yoy_city", partial(_select_yearly_series, "city")),
    "payment_series": ("yoy_payment", partial(_select_yearly_series, "payment_method")),
}
PANELS = (*REPORTS, *_DERIVED_PANELS)

# Reports that can be rolled up from yearly subtotals, and the panels that depend on them.
_YEARLY_REPORTS = {
    "yoy_city": yearly_city_metrics,
    "yoy_payment": yearly_payment_metrics,
}
_YEARLY_PANELS = {
    *_YEARLY_REPORTS,
    *(
        name
        for name, (report, _) in _DERIVED_PANELS.items()
        if report in _YEARLY_REPORTS
    ),
}


@dataclass(frozen=True)
class Dashboard:
    """Serves panels from a warehouse. Without an ``export_folder``, unreadable tables raise."""

    warehouse: Warehouse
    export_folder: str | None = None
    as_of: date | None = None

    def serve(
        self,
        panel: str,
        choice: str | None = None,
        *,
        subtotals: DataFrame | None = None
    ) -> ReportResult:
        """Serve one of `PANELS`. Series panels filter on ``choice`` (default: the first option).

        Live yearly reports read the yearly ``subtotals``, if provided, instead of the fact table.
        """
        report, transform = _DERIVED_PANELS.get(panel, (panel, lambda df, _: df))
        build_live = partial(self._live, report, subtotals)
        if self.export_folder is None:
            return ReportResult(transform(build_live(), choice), "live")
        spark = self.warehouse.spark
        folder = self.export_folder
        if panel == "promo_tiers":
            # Aggregate live tiers first to avoid sorting and writing customer-level rows.
            result = with_fallback(
                spark, report, lambda: transform(build_live(), choice), folder
            )
            if result.served_from == "live":
                return result
        else:
            result = with_fallback(
                spark, report, build_live, folder, ordered=panel in REPORTS
            )
        return replace(result, rows=transform(result.rows, choice))

    def serve_page(
        self, panels: Sequence[str] = PANELS, choices: Mapping[str, str] | None = None
    ) -> dict[str, ReportResult]:
        """Serve several panels, applying each panel's selection from ``choices`` if present.

        Yearly reports, filter options and series share a single scan of the fact table.
        """
        choices = choices or {}
        subtotals = (
            self._subtotals() if len(_YEARLY_PANELS.intersection(panels)) > 1 else None
        )
        return {
            name: self.serve(name, choices.get(name), subtotals=subtotals)
            for name in panels
        }

    def _subtotals(self) -> DataFrame | None:
        """Materialize the yearly subtotals.

        Returns None if the sales are unreadable, so each report retries and falls back on its own.
        """
        try:
            sales = self.warehouse.fact_table().read()
            return materialize(yearly_subtotals(sales).drop("total_items"))
        except Exception as error:
            if not is_unreadable(error):
                raise
        return None

    def _live(self, report: str, subtotals: DataFrame | None) -> DataFrame:
        """Build a live report from the warehouse.

        The city report reflects the last summary refresh and never reads the fact table.
        """
        if report == "city_metrics":
            return city_metrics(self.warehouse.summary_table(CITY_SUMMARY).read())
        if report in _YEARLY_REPORTS and subtotals is not None:
            return _YEARLY_REPORTS[report](subtotals, weight=SALE_COUNT)
        return REPORTS[report](self.warehouse.fact_table().read(), self.as_of)
