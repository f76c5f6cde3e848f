"""Sync a theater schedule with its upstream feed, publish it, and report on it."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import SparkSession

from callboard.jobs.merge import apply_records
from callboard.jobs.publish import publish_all
from callboard.jobs.restore import restore_from_archive
from callboard.jobs.retention import versions_to_keep
from callboard.jobs.retire import retire_withdrawn
from callboard.jobs.store import snapshot_state, open_state_store, unload
from callboard.jobs.sync import SyncJob, YearMonth
from callboard.operators.details import DEFAULT_ROSTER_FIELD
from callboard.operators.export import DEFAULT_CALENDAR, ExportCalendar
from callboard.plans.catalogue import discover_queries
from callboard.schemas import DETAIL_RESPONSES, LISTING_RESPONSES
from callboard.session import build_session
from callboard.sources.database import read_database_state
from callboard.sources.monthly_files import read_monthly_files
from callboard.sources.tables import Tables
from callboard.streaming.landing import (
    run_available_now,
    landed_rows,
    read_landing_stream,
)
from callboard.streaming.sync import sync_writer

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("callboard").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(dict(arguments.conf))
    arguments.run(spark, arguments)


def _snapshot(spark: SparkSession, arguments: Arguments) -> None:
    """Take over existing tables, from Parquet or a database, as a validated version."""
    if arguments.source.startswith("jdbc:"):
        renamed = {"member_type": arguments.member_type_column}
        state = read_database_state(spark, arguments.source, source_columns=renamed)
    else:
        state = Tables(spark, arguments.source).state
    snapshot_state(open_state_store(spark, arguments.state), state)


def _sync(spark: SparkSession, arguments: Arguments) -> None:
    """Apply the landed responses that are not applied yet, queue messages, and publish."""
    tables = Tables(spark, arguments.data)
    job = _build_sync_job(spark, arguments)
    if arguments.month:
        job.run_month(tables.listings, tables.details, *arguments.month)
    else:
        job.run(tables.listings, tables.details)


def _backfill(spark: SparkSession, arguments: Arguments) -> None:
    """Apply a range of listing months, oldest first; a restart skips the finished ones."""
    tables = Tables(spark, arguments.data)
    job = _build_sync_job(spark, arguments)
    job.backfill(tables.listings, tables.details, arguments.first, arguments.last)


def _stream(spark: SparkSession, arguments: Arguments) -> None:
    """Sync from the landing listing and detail files, until caught up or at a fixed interval."""
    tables = Tables(spark, arguments.data)
    job = _build_sync_job(spark, arguments)
    listings = read_landing_stream(
        spark, tables.path("listing_responses"), LISTING_RESPONSES
    )
    details = read_landing_stream(
        spark, tables.path("detail_responses"), DETAIL_RESPONSES
    )
    all_details = partial(
        landed_rows, spark, tables.path("detail_responses"), DETAIL_RESPONSES
    )
    writer = sync_writer(
        listings, all_details, job, f"{arguments.state}/progress", details
    )
    if arguments.every:
        writer.trigger(processingTime=arguments.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _apply(spark: SparkSession, arguments: Arguments) -> None:
    """Merge a batch of already decoded records, queue messages, and publish."""
    store = open_state_store(spark, arguments.state)
    calendar = _build_calendar(arguments)
    apply_records(
        store, Tables(spark, arguments.data).records, calendar, arguments.output
    )


def _retire(spark: SparkSession, arguments: Arguments) -> None:
    """Take out the synced schedules that upstream has since withdrawn, and publish."""
    job = SyncJob(
        open_state_store(spark, arguments.state),
        arguments.output,
        _build_calendar(arguments),
    )
    retire_withdrawn(job.store, job.calendar)
    job.publish()


def _unused(spark: SparkSession, arguments: Arguments) -> None:
    """Print the paths in a state folder that the newest versions do not need. Deletes nothing."""
    store = open_state_store(spark, arguments.state)
    for path in store.unused_paths(versions_to_keep(store, arguments.keep)):
        print(path)


def _restore(spark: SparkSession, arguments: Arguments) -> None:
    """Insert the schedules that survive only in a folder of old monthly files."""
    files = read_monthly_files(spark, arguments.archive, "*.json")
    restore_from_archive(open_state_store(spark, arguments.state), files)


def _export(spark: SparkSession, arguments: Arguments) -> None:
    """Write every monthly file and the member dictionary, whether or not anything changed."""
    publish_all(
        open_state_store(spark, arguments.state),
        arguments.output,
        _build_calendar(arguments),
    )


def _unload(spark: SparkSession, arguments: Arguments) -> None:
    """Write the current tables and logs to a new data folder as plain Parquet."""
    unload(
        open_state_store(spark, arguments.state).existing(),
        Tables(spark, arguments.destination),
    )


def _query(spark: SparkSession, arguments: Arguments) -> None:
    """Run one of the ready-made queries, and save its result or show the first rows."""
    result = discover_queries()[arguments.name](spark, arguments.data)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(truncate=60)


def _build_sync_job(spark: SparkSession, arguments: Arguments) -> SyncJob:
    store = open_state_store(spark, arguments.state)
    calendar = _build_calendar(arguments)
    options = arguments.roster_field, arguments.patient, arguments.keep
    return SyncJob(store, arguments.output, calendar, *options)


def _build_calendar(arguments: Arguments) -> ExportCalendar:
    return ExportCalendar(arguments.cutoff, arguments.zone)


def year_month(text: str) -> YearMonth:
    parsed = datetime.strptime(text, "%Y-%m")
    return parsed.year, parsed.month


def setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    data, state, calendar, output, job = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    data.add_argument(
        "--data", required=True, help="folder with the input tables as NAME.parquet"
    )
    state.add_argument(
        "--state", required=True, help="folder of the versioned tables and logs"
    )
    calendar.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        default=DEFAULT_CALENDAR.cutoff,
        help="first day to publish (default: %(default)s)",
    )
    calendar.add_argument(
        "--zone",
        default=DEFAULT_CALENDAR.zone,
        help="zone of the months (default: %(default)s)",
    )
    output.add_argument(
        "--output", help="folder to publish to; without it the export stays owed"
    )
    job.add_argument(
        "--roster-field",
        default=DEFAULT_ROSTER_FIELD,
        help="payload key that holds the cast (default: %(default)s)",
    )
    job.add_argument(
        "--patient",
        action="store_true",
        help="do not reject items whose response has not landed",
    )
    job.add_argument(
        "--keep",
        type=int,
        help="delete the versions that this run made once so many are newer",
    )
    syncing = [data, state, output, calendar, job]

    parser = argparse.ArgumentParser(prog="callboard", description=__doc__)
    parser.add_argument(
        "--conf",
        type=setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting, which takes precedence over the recommended ones",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.removeprefix("_"),
            parents=options,
            help=run.__doc__,
            description=run.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        added.set_defaults(run=run)
        return added

    snapshot = command(_snapshot, state)
    snapshot.add_argument("source", help="a data folder or a JDBC URL")
    snapshot.add_argument(
        "--member-type-column",
        default="member_type",
        help="that column's name in the database",
    )
    command(_sync, *syncing).add_argument(
        "--month", type=year_month, help="only this YYYY-MM"
    )
    backfill = command(_backfill, *syncing)
    backfill.add_argument(
        "--first", type=year_month, help="YYYY-MM (default: the oldest landed)"
    )
    backfill.add_argument(
        "--last", type=year_month, help="YYYY-MM (default: the newest landed)"
    )
    command(_stream, *syncing).add_argument(
        "--every", help='keep running, e.g. "10 minutes"'
    )
    command(_apply, data, state, output, calendar)
    command(_retire, state, output, calendar)
    command(_unused, state).add_argument(
        "--keep", type=int, default=2, help="newest versions"
    )
    command(_restore, state).add_argument(
        "archive", help="folder with old YYYY-MM.json files"
    )
    command(_export, state, calendar).add_argument(
        "output", help="folder to publish to"
    )
    command(_unload, state).add_argument(
        "destination", help="folder for the NAME.parquet tables"
    )

    queries = discover_queries()
    query = command(_query, data)
    query.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    query.add_argument("--save", help="new folder for the result as Parquet")
    summaries = (
        f"{name}\n    {run.__doc__.splitlines()[0]}" for name, run in queries.items()
    )
    query.epilog = "\n".join(summaries)
    return parser
