"""The jobs on the command line: ``python -m kpimart <job> ...``."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from kpimart.operators.checks import violations
from kpimart.operators.intake import expected_sources, main_batch
from kpimart.plans.append import append_staged
from kpimart.plans.incremental import replace_year, upsert_readings
from kpimart.plans.refresh import REFUSED, LoadReport, refresh_from_readings
from kpimart.plans.workbooks import load_folder, merge_files
from kpimart.queries import all_queries
from kpimart.session import build_session
from kpimart.sources.fetch import fetch_files
from kpimart.sources.files import scan_folders
from kpimart.sources.tables import read_rows, stream_rows
from kpimart.storage.database import Database
from kpimart.storage.exports import export_flat, export_sheets
from kpimart.storage.mart import Mart
from kpimart.storage.views import register_table_aliases, register_views
from kpimart.streaming.ingest import FolderIngest, MartUpsert, create_trigger_stream
from kpimart.streaming.monitors import ArrivalMonitor, ReportingSpells
from kpimart.streaming.reports import DropAlerts, Leaderboard, MarketReport

Arguments = argparse.Namespace

_EXPORTS = {"flat": export_flat, "sheets": export_sheets}
_FEED_STREAMS = {
    "mart": MartUpsert,
    "market-report": MarketReport,
    "leaderboard": Leaderboard,
    "drop-alerts": DropAlerts,
    "arrivals": ArrivalMonitor,
    "spells": ReportingSpells,
}


def _get_exit_code(report: LoadReport) -> int:
    print(json.dumps(asdict(report)))
    return int(report.status == REFUSED)


def _write_or_show(rows: DataFrame, args: Arguments) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.rows, truncate=False)


def _get_database_config(spark: SparkSession) -> Database:
    database = Database.from_settings(spark)
    if database is None:
        raise SystemExit("set spark.kpimart.jdbc.url")
    return database


def _fetch(spark: SparkSession, args: Arguments) -> int:
    """Download the yearly workbooks into a folder."""
    outcomes = fetch_files(
        expected_sources(main_batch(spark)), args.publisher, args.folder
    )
    outcomes.orderBy("file_name").show(outcomes.count(), truncate=False)
    return int(not outcomes.filter("status = 'failed'").isEmpty())


def _load(spark: SparkSession, args: Arguments) -> int:
    """Replace a mart with a folder of workbooks, and set up its report views."""
    mart = Mart(spark, args.mart, args.database)
    database = _get_database_config(spark) if args.publish else None
    return _get_exit_code(
        load_folder(
            mart, args.folder, skip_bad_labels=args.skip_bad_labels, database=database
        )
    )


def _merge(spark: SparkSession, args: Arguments) -> int:
    """Replace a mart with several folders of workbooks, letting the latest figure win."""
    report, _ = merge_files(
        Mart(spark, args.mart, args.database), scan_folders(spark, *args.folders)
    )
    return _get_exit_code(report)


def _refresh(spark: SparkSession, args: Arguments) -> int:
    """Replace a mart with the current readings."""
    mart = Mart(spark, args.mart, args.database)
    return _get_exit_code(
        refresh_from_readings(mart, read_rows(spark, args.readings, "readings"))
    )


def _upsert(spark: SparkSession, args: Arguments) -> None:
    """Merge a named delivery of readings into a mart."""
    mart = Mart(spark, args.mart, args.database)
    upsert_readings(
        mart, read_rows(spark, args.readings, "readings"), args.delivery
    ).groupBy("action").count().show()


def _reload(spark: SparkSession, args: Arguments) -> None:
    """Reload one service and year of a mart from readings."""
    mart = Mart.existing(spark, args.mart, args.database)
    replaced = replace_year(
        mart, read_rows(spark, args.readings, "readings"), args.service, args.year
    )
    print("reloaded" if replaced else "no readings; the mart is unchanged")


def _append(spark: SparkSession, args: Arguments) -> None:
    """Append a named delivery of staged operators and facts to a mart."""
    entities = read_rows(spark, args.entities, "staged_entities")
    facts = read_rows(spark, args.facts, "staged_facts")
    judged = append_staged(
        Mart.existing(spark, args.mart, args.database), entities, facts, args.delivery
    )
    judged.groupBy("status").count().show()


def _check(spark: SparkSession, args: Arguments) -> int:
    """List the constraints that a mart breaks."""
    broken = violations(Mart.existing(spark, args.mart).read())
    print(json.dumps(broken))
    return int(bool(broken))


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run a SQL statement over a mart's tables and report views."""
    mart = Mart.existing(spark, args.mart, args.database)
    register_views(mart)
    register_table_aliases(mart)
    _write_or_show(spark.sql(args.statement), args)


def _export(spark: SparkSession, args: Arguments) -> None:
    """Write a mart as one flat Parquet table or as yearly CSV sheets."""
    _EXPORTS[args.layout](Mart.existing(spark, args.mart).read().facts(), args.location)


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Copy a mart and both reports to the database that the settings spark.kpimart.jdbc.* describe."""
    _get_database_config(spark).publish(Mart.existing(spark, args.mart).read())


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Follow a folder of arriving workbooks or readings, resuming where the last run stopped."""
    if args.kind == "workbooks":
        job = FolderIngest(spark, args.location, args.folder)
        source = create_trigger_stream(spark)
    else:
        job = _FEED_STREAMS[args.kind](spark, args.location)
        source = stream_rows(spark, args.folder, "readings")
    job.start(source, args.every).awaitTermination()


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query over a data folder."""
    _write_or_show(all_queries()[args.name](spark, args.data_dir), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kpimart", description="Load monthly indicators and report on them."
    )
    parser.add_argument(
        "--database",
        default="kpimart",
        help="the catalog database of the mart's tables and views",
    )
    jobs = parser.add_subparsers(required=True, metavar="job")

    def job(
        run: Callable[[SparkSession, Arguments], int | None], *positionals: str
    ) -> argparse.ArgumentParser:
        command = jobs.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for name in positionals:
            command.add_argument(name)
        return command

    job(_fetch, "publisher", "folder")
    load = job(_load, "mart", "folder")
    load.add_argument(
        "--skip-bad-labels", action="store_true", help="ignore non-month columns"
    )
    load.add_argument(
        "--publish",
        action="store_true",
        help="end by publishing to the configured database",
    )
    job(_merge, "mart").add_argument("folders", nargs="+")
    job(_refresh, "mart", "readings")
    job(_upsert, "mart", "readings", "delivery")
    job(_reload, "mart", "readings", "service").add_argument("year", type=int)
    job(_append, "mart", "entities", "facts", "delivery")
    job(_check, "mart")
    job(_export, "mart", "location").add_argument(
        "--layout", choices=_EXPORTS, default="flat"
    )
    job(_publish, "mart")

    stream = job(_stream, "folder", "location")
    stream.add_argument("kind", choices=["workbooks", *_FEED_STREAMS])
    stream.add_argument(
        "--every", help='keep running at an interval such as "10 minutes"'
    )

    query = job(_query, "data_dir")
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    for command in (query, job(_sql, "mart", "statement")):
        command.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        command.add_argument(
            "--rows", type=int, default=100, help="how many rows to show otherwise"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. The exit code is 1 if a load is refused, a download fails or a constraint is broken."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return args.run(build_session(), args) or 0
