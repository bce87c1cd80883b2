"""Daily summaries: sales measures aggregated by calendar day and one dimension.

Summaries are declarative. Once added to a `SummaryRegistry`, a summary is picked up by the
refresh, backfill, audit and streaming jobs.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import sale_day
from tillroll.scaling.scratch import materialize
from tillroll.schema import NO_PROMOTION

COUNT_AND_REVENUE = {
    "total_transactions": "count(*)",
    "total_revenue": "double(sum(total_cost))",
}
MEAN_TICKET = {"avg_transaction_value": "double(sum(total_cost)) / count(*)"}
MEAN_BASKET = {"avg_basket_size": "avg(total_items)"}
DISCOUNTED_SALES = {"discount_txn_count": "count_if(discount_applied = 1)"}


@dataclass(frozen=True)
class Summary:
    """A table definition: SQL aggregates per day and ``dimension``, filtered by ``where``."""

    name: str
    dimension: str
    measures: Mapping[str, str]
    where: str = "true"

    @property
    def key(self) -> tuple[str, str]:
        return ("metric_date", self.dimension)

    def build(self, sales: DataFrame) -> DataFrame:
        """Build the summary from batch or streaming sales. Days without sales produce no rows."""
        return (
            sales.filter(self.where)
            .groupBy(sale_day().alias("metric_date"), self.dimension)
            .agg(*_build_agg_exprs(self.measures))
        )


class SummaryRegistry:
    """A registry of a warehouse's summary definitions, keyed by name."""

    def __init__(self, summaries: Iterable[Summary] = ()):
        self._by_name: dict[str, Summary] = {}
        for summary in summaries:
            self.register(summary)

    def register(self, summary: Summary) -> None:
        if summary.name in self._by_name:
            raise ValueError(f"a summary named {summary.name} is already registered")
        self._by_name[summary.name] = summary

    def __getitem__(self, name: str) -> Summary:
        if name not in self._by_name:
            raise KeyError(
                f"unknown summary {name}; choose from {', '.join(self._by_name)}"
            )
        return self._by_name[name]

    def __iter__(self) -> Iterator[Summary]:
        return iter(self._by_name.values())


CITY_SUMMARY = Summary("daily_city_metrics", "city", COUNT_AND_REVENUE | MEAN_TICKET)
PAYMENT_SUMMARY = Summary(
    "payment_behavior", "payment_method", COUNT_AND_REVENUE | MEAN_TICKET
)
SEGMENT_SUMMARY = Summary(
    "customer_segment_metrics",
    "customer_category",
    COUNT_AND_REVENUE | MEAN_BASKET | DISCOUNTED_SALES,
)
PROMOTION_SUMMARY = Summary(
    "promo_effectiveness",
    "promotion",
    COUNT_AND_REVENUE | MEAN_BASKET,
    where=f"promotion != '{NO_PROMOTION}'",
)
STANDARD_SUMMARIES = (CITY_SUMMARY, PAYMENT_SUMMARY, SEGMENT_SUMMARY, PROMOTION_SUMMARY)


def standard_registry() -> SummaryRegistry:
    """Create a registry with the city, payment, segment and promotion summaries."""
    return SummaryRegistry(STANDARD_SUMMARIES)


def build_summaries(
    sales: DataFrame, summaries: Sequence[Summary]
) -> dict[str, DataFrame]:
    """Build several summaries, keyed by name, with a single scan and shuffle of the sales.

    Each summary is one grouping set. Its filter is a flag column in that set, which both
    identifies the set and keeps the filter from affecting the other summaries.
    """
    if len(summaries) < 2:
        return {summary.name: summary.build(sales) for summary in summaries}
    flag_cols = {summary.name: f"_in_{i}" for i, summary in enumerate(summaries)}
    exprs = dict.fromkeys(
        expr for summary in summaries for expr in summary.measures.values()
    )
    aliases = {expr: f"_measure_{i}" for i, expr in enumerate(exprs)}
    grouping_sets = [[*summary.key, flag_cols[summary.name]] for summary in summaries]
    totals = materialize(
        sales.withColumn("metric_date", sale_day())
        .withColumns(
            {flag_cols[summary.name]: F.expr(summary.where) for summary in summaries}
        )
        .groupingSets(
            grouping_sets, *dict.fromkeys(col for cols in grouping_sets for col in cols)
        )
        .agg(*_build_agg_exprs({alias: expr for expr, alias in aliases.items()}))
    )
    return {
        summary.name: totals.filter(flag_cols[summary.name]).select(
            *summary.key,
            *(
                F.col(aliases[expr]).alias(name)
                for name, expr in summary.measures.items()
            ),
        )
        for summary in summaries
    }


def _build_agg_exprs(measures: Mapping[str, str]) -> list[Column]:
    return [F.expr(expr).alias(name) for name, expr in measures.items()]
