"""The `plumeworks` CLI. Run it with `spark-submit` on a cluster, or directly for local work."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from plumeworks.functions.units import register_sql_functions
from plumeworks.jobs import discover_jobs
from plumeworks.plans.enriched import ENRICHED_INPUTS, create_enriched_view
from plumeworks.plans.gold import TRENDS
from plumeworks.plans.medallion import BRONZE_TABLES, DATASETS, MedallionRun
from plumeworks.plans.refresh import ScheduledRefresh
from plumeworks.plans.schedule import Schedule
from plumeworks.quality.reports import reconcile_stored
from plumeworks.session import build_session
from plumeworks.sources.csv_folders import CsvFolders, export_feeds
from plumeworks.storage.parquet import write_parquet
from plumeworks.storage.warehouse import Warehouse
from plumeworks.streaming.live import LIVE_JOBS
from plumeworks.streaming.sinks import StreamSink

Options = argparse.Namespace

BAD_DATA_EXIT_STATUS = 3


def _list_jobs(_: Options) -> None:
    """List the built-in jobs."""
    for name, job in discover_jobs().items():
        print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: Options) -> None:
    """Run one job over a folder of Parquet snapshots."""
    _write_or_show(
        discover_jobs()[options.name](build_session(), options.snapshots), options
    )


def _export(options: Options) -> None:
    """Export Parquet snapshots as folders of CSV files."""
    feeds = [table.feed for table in BRONZE_TABLES]
    export_feeds(build_session(), options.snapshots, feeds, options.feeds)


def _build(options: Options) -> int:
    """Rebuild bronze, silver and gold from folders of CSV files."""
    spark = build_session()
    run = MedallionRun(
        _get_warehouse(spark, options), CsvFolders(spark, options.feeds), options.run_id
    )
    print(f"run {run.run_id}, attempt {run.attempt}")
    report = run.build(options.dataset or DATASETS)
    Schedule(run.warehouse).record_build(run)
    return _show_statuses(report)


def _refresh(options: Options) -> int:
    """Ingest a scheduled run's new files using the build's rules, and update silver and gold."""
    spark = build_session()
    warehouse = _get_warehouse(spark, options)
    report = Schedule(warehouse).run(options.run, CsvFolders(spark, options.feeds))
    if options.rebuild_trends:
        ScheduledRefresh(warehouse).full_refresh(TRENDS)
    return _show_statuses(report.orderBy("dataset"))


def _show_statuses(report: DataFrame) -> int:
    report.show(len(DATASETS), truncate=False)
    return 0 if report.filter("status = 'FAILED'").isEmpty() else BAD_DATA_EXIT_STATUS


def _stream(options: Options) -> None:
    """Run a streaming job over CSV files as they land."""
    spark = build_session()
    sink = StreamSink(_get_warehouse(spark, options), options.interval)
    LIVE_JOBS[options.name].start_on(
        CsvFolders(spark, options.feeds), sink
    ).awaitTermination()


def _sql(options: Options) -> None:
    """Query the published tables."""
    spark = build_session()
    warehouse = _get_warehouse(spark, options)
    warehouse.attach()
    if all(warehouse.table(spec).latest() for spec in ENRICHED_INPUTS):
        create_enriched_view(warehouse)
    register_sql_functions(spark)
    _write_or_show(spark.sql(options.query), options)


def _status(options: Options) -> None:
    """Show each table's version, the run that wrote it, and its latest audit counts."""
    for table in _get_warehouse(build_session(), options).tables():
        version = table.latest()
        metadata = {"version": version.number, "run": version.batch}
        metadata |= version.notes.get("counts", {})
        print(
            f"{table.spec.name:32}",
            *(f"{name}={value}" for name, value in metadata.items()),
        )


def _reconcile(options: Options) -> int:
    """Check that the stored daily and monthly tables account for every bronze reading."""
    report = reconcile_stored(_get_warehouse(build_session(), options)).cache()
    _write_or_show(report.orderBy("reconciles", "month"), options)
    return 0 if report.filter("NOT reconciles").isEmpty() else BAD_DATA_EXIT_STATUS


def _compact(options: Options) -> None:
    """Compact partitions fragmented by appends. Not safe to run with concurrent writers."""
    for table in _get_warehouse(build_session(), options).tables():
        print(f"{table.spec.name}: {table.compact()} partitions rewritten")


def _get_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.schema)


def _write_or_show(result: DataFrame, options: Options) -> None:
    if options.output:
        write_parquet(result, options.output)
    else:
        result.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    warehouse_parser.add_argument(
        "--schema", default="emissions", help="their schema name in SQL"
    )
    feeds_parser = argparse.ArgumentParser(add_help=False)
    feeds_parser.add_argument(
        "--feeds", required=True, help="the folder that holds FEED/*.csv"
    )
    snapshots_parser = argparse.ArgumentParser(add_help=False)
    snapshots_parser.add_argument(
        "--snapshots", required=True, help="the folder that holds FEED.parquet"
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    output_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show otherwise"
    )

    parser = argparse.ArgumentParser(
        "plumeworks", description="Emission-sensor jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler, *parents) -> argparse.ArgumentParser:
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(handler=handler)
        return subparser

    build = add_command("build", _build, feeds_parser, warehouse_parser)
    build.add_argument("--dataset", action="append", choices=DATASETS, metavar="NAME")
    build.add_argument("--run-id", help="repeat an id to resume that run")
    refresh = add_command("refresh", _refresh, feeds_parser, warehouse_parser)
    refresh.add_argument(
        "--run", type=int, required=True, help="a number that only goes up"
    )
    refresh.add_argument(
        "--rebuild-trends", action="store_true", help="from all readings"
    )
    stream = add_command("stream", _stream, feeds_parser, warehouse_parser)
    stream.add_argument("name", choices=LIVE_JOBS)
    stream.add_argument(
        "--interval", help="such as '1 minute'; without it, catch up and stop"
    )
    add_command("sql", _sql, warehouse_parser, output_parser).add_argument("query")
    add_command("status", _status, warehouse_parser)
    add_command("reconcile", _reconcile, warehouse_parser, output_parser)
    add_command("compact", _compact, warehouse_parser)
    add_command("jobs", _list_jobs)
    add_command("job", _run_job, snapshots_parser, output_parser).add_argument(
        "name", choices=discover_jobs(), metavar="NAME"
    )
    add_command("export", _export, snapshots_parser, feeds_parser)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return options.handler(options) or 0
