"""The command line: one sub-command per job, for people and for schedulers."""

import argparse
import logging
import pkgutil
from collections import Counter
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module
from inspect import getmembers, isfunction
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillroll import models, operators, plans
from tillroll.plans import ad_hoc, maintenance, refresh, reporting
from tillroll.plans.daily_run import load_and_report
from tillroll.plans.dashboard import PANELS, Dashboard
from tillroll.plans.load import FileOutcome, Status, build_load_audit, load_files
from tillroll.plans.sql_summaries import refresh_sql_summaries
from tillroll.schema import ARRIVAL_SCHEMA
from tillroll.session import get_local_session, get_cluster_session
from tillroll.sources.locks import AlreadyRunningError
from tillroll.streaming.increments import Pace
from tillroll.streaming.jobs import JOBS, start_job
from tillroll.warehouse import Warehouse

log = logging.getLogger("tillroll")

EXIT_FAILURE = 1
EXIT_FILES_REJECTED = 3

type _Options = argparse.Namespace


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = get_local_session() if options.local else get_cluster_session()
    subject = Warehouse(spark, options.warehouse) if "warehouse" in options else spark
    try:
        return options.command(subject, options) or 0
    except (AlreadyRunningError, AnalysisException, FileNotFoundError) as error:
        log.error("%s", error)
        return EXIT_FAILURE


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of the sales ``queries`` modules; each runs on a data folder."""
    modules = [
        import_module(each.name)
        for package in (operators, models, plans)
        for each in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
        if each.name.endswith(".queries")
    ]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _load(warehouse: Warehouse, options: _Options) -> int:
    """Load CSV files into the fact table."""
    return _report_load_outcomes(
        load_files(options.inputs, warehouse.fact_table(), reload=options.reload)
    )


def _daily(warehouse: Warehouse, options: _Options) -> int:
    """Load CSV files, refresh the summaries and show the city report."""
    run = load_and_report(options.inputs, warehouse, reload=options.reload)
    _write_or_show(run.city_report, options)
    return _report_load_outcomes(run.files)


def _files(warehouse: Warehouse, options: _Options) -> None:
    """Show what became of every file that a load has seen."""
    _write_or_show(
        build_load_audit(warehouse.fact_table()).orderBy("source_file"), options
    )


def _refresh(warehouse: Warehouse, options: _Options) -> None:
    """Rebuild the daily summaries, or only the given days."""
    if options.days:
        days = warehouse.spark.createDataFrame(options.days, "date").toDF("metric_date")
        refresh.backfill_summaries(warehouse, days)
    else:
        refresh.refresh_summaries(warehouse)


def _summarize(warehouse: Warehouse, options: _Options) -> int:
    """Rebuild summaries from SQL files; each table is named after its file."""
    files = {file.stem: file for file in options.files}
    return EXIT_FILES_REJECTED if refresh_sql_summaries(warehouse, files) else 0


def _merge(warehouse: Warehouse, options: _Options) -> None:
    """Merge Parquet files of new and corrected sales into the fact table."""
    arrivals = warehouse.spark.read.schema(ARRIVAL_SCHEMA).parquet(*options.inputs)
    maintenance.upsert_arrivals(warehouse.fact_table(), arrivals)


def _dedupe(warehouse: Warehouse, _: _Options) -> None:
    """Drop exact repeats from the fact table."""
    maintenance.deduplicate_table(warehouse.fact_table())


def _compact(warehouse: Warehouse, _: _Options) -> None:
    """Rewrite the fact table as monthly folders of few, sorted files."""
    maintenance.compact(warehouse.fact_table())


def _superseded(warehouse: Warehouse, _: _Options) -> None:
    """List the folders and files that no table reads any more."""
    for path in warehouse.superseded():
        print(path)


def _export(warehouse: Warehouse, options: _Options) -> None:
    """Write all dashboard reports as CSV."""
    reporting.export_reports(
        warehouse.fact_table().read(), options.folder, options.as_of
    )


def _report(warehouse: Warehouse, options: _Options) -> None:
    """Show one panel of the dashboard."""
    dashboard = Dashboard(warehouse, options.fallback, options.as_of)
    _write_or_show(dashboard.serve(options.name, options.choice).rows, options)


def _sql(warehouse: Warehouse, options: _Options) -> None:
    """Run a Spark SQL statement over the fact table and the summaries."""
    ad_hoc.register_warehouse_views(warehouse)
    _write_or_show(
        ad_hoc.run_sql(warehouse.spark, options.file or options.text), options
    )


def _stream(warehouse: Warehouse, options: _Options) -> None:
    """Run a streaming job on the files that land in a folder."""
    pace = Pace(options.every, state_partitions=options.state_partitions)
    start_job(options.job, warehouse, options.source, pace).awaitTermination()


def _query(spark: SparkSession, options: _Options) -> int | None:
    """Run a named analysis on a data folder."""
    if query := named_queries().get(options.name):
        return _write_or_show(query(spark, options.data_dir), options)
    log.error(
        "unknown query %s; choose from %s",
        options.name,
        ", ".join(sorted(named_queries())),
    )
    return EXIT_FAILURE


def _report_load_outcomes(outcomes: Sequence[FileOutcome]) -> int:
    counts = Counter(outcome.status for outcome in outcomes)
    print(", ".join(f"{counts[status]} {status}" for status in Status))
    return 0 if counts[Status.LOADED] == len(outcomes) else EXIT_FILES_REJECTED


def _write_or_show(rows: DataFrame, options: _Options) -> None:
    rows = rows.filter(options.where)
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__)
    parser.add_argument(
        "--local", action="store_true", help="run on this machine alone"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    warehouse, inputs, dated, result = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    warehouse.add_argument("warehouse", help="the folder that holds the tables")
    inputs.add_argument("inputs", nargs="+", help="files, folders or globs")
    dated.add_argument("--as-of", type=date.fromisoformat, help="defaults to today")
    result.add_argument(
        "--where", default="true", help="a SQL condition on the result's columns"
    )
    result.add_argument("--show", type=int, default=50, help="how many rows to print")
    result.add_argument(
        "--output", help="a new folder for all rows as Parquet, instead"
    )

    def command(
        function: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = function.__name__.lstrip("_")
        purpose = function.__doc__
        added = commands.add_parser(
            name, parents=shared, help=purpose, description=purpose
        )
        added.set_defaults(command=function)
        return added

    for loading in (
        command(_load, warehouse, inputs),
        command(_daily, warehouse, inputs, result),
    ):
        loading.add_argument(
            "--reload", action="store_true", help="append unchanged files again"
        )
    command(_files, warehouse, result)
    command(_refresh, warehouse).add_argument(
        "days", nargs="*", type=date.fromisoformat
    )
    command(_summarize, warehouse).add_argument("files", nargs="+", type=Path)
    command(_merge, warehouse, inputs)
    command(_dedupe, warehouse)
    command(_compact, warehouse)
    command(_superseded, warehouse)
    command(_export, warehouse, dated).add_argument("folder")

    report = command(_report, warehouse, dated, result)
    report.add_argument("name", choices=PANELS)
    report.add_argument("--choice", help="the city or payment method of a series")
    report.add_argument(
        "--fallback", help="an export to serve from if the tables are missing"
    )

    statement = command(_sql, warehouse, result).add_mutually_exclusive_group(
        required=True
    )
    statement.add_argument("--text", help="the statement")
    statement.add_argument("--file", type=Path, help="a file with one statement")

    stream = command(_stream, warehouse)
    stream.add_argument("job", choices=JOBS)
    stream.add_argument("source")
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream.add_argument(
        "--state-partitions", type=int, help="fixed by the job's first run"
    )

    query = command(_query, result)
    query.add_argument("name")
    query.add_argument("data_dir")
    return parser
