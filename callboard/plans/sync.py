"""The end-to-end sync from landed responses to published files, and its variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.functions.rosters import with_ids_as_text
from callboard.jobs import restore
from callboard.jobs.publish import ExportNote
from callboard.jobs.retire import retire_withdrawn
from callboard.jobs.store import (
    open_seeded_store,
    snapshot_state,
    read_state,
    open_state_store,
)
from callboard.jobs.sync import SyncJob, YearMonth
from callboard.operators.archive import parse_monthly_files
from callboard.reports import runs, stored
from callboard.sources.static_api import read_months
from callboard.sources.tables import Tables
from callboard.streaming.landing import compute_batch_boundaries
from callboard.workspace import resolve_output_folder


def daily_sync(
    spark: SparkSession,
    data_dir: str,
    state: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run the daily job on all landed data and return the tuples it published.

    Tables, rejects and messages are written to ``state`` and files to ``output``. The result is
    empty if nothing changed. Files not published from this state are neither read nor modified.
    """
    tables = Tables(spark, data_dir)
    store = open_seeded_store(tables, resolve_output_folder(spark, state, "state"))
    job = SyncJob(store, resolve_output_folder(spark, output, "api"))
    previous_export = ExportNote.read(store.latest().notes, job.calendar)
    job.run(tables.listings, tables.details)
    latest_export = ExportNote.read(store.latest().notes, job.calendar)
    months = (
        latest_export.months if latest_export.version != previous_export.version else []
    )
    return with_ids_as_text(read_months(spark, job.output, months, numbered=False))


def sync_month(
    spark: SparkSession,
    data_dir: str,
    year: int = 2025,
    month: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Sync one month's listings and return a summary of item outcomes per run."""
    tables = Tables(spark, data_dir)
    job = SyncJob(
        open_seeded_store(tables, resolve_output_folder(spark, output, "sync-month"))
    )
    job.run_month(tables.listings, tables.details, year, month)
    return runs.run_summaries(job.store.latest(), year, month)


def backfill_months(
    spark: SparkSession,
    data_dir: str,
    first: YearMonth | None = None,
    last: YearMonth | None = None,
    output: str | None = None,
) -> DataFrame:
    """Rebuild the tables from scratch, month by month; return each show and when it was listed."""
    tables = Tables(spark, data_dir)
    job = SyncJob(
        open_state_store(spark, resolve_output_folder(spark, output, "backfill"))
    )
    job.backfill(tables.listings, tables.details, first, last)
    version = job.store.latest()
    shows = stored.shows_with_rosters(read_state(version))
    return with_ids_as_text(shows.join(runs.listing_spans(version), "schedule_id"))


def sync_resume_after_stop(
    spark: SparkSession, data_dir: str, batches: int = 3, output: str | None = None
) -> DataFrame:
    """Simulate a mid-batch failure, recover from disk, and return the change log.

    The first job commits one batch, leaving an export pending, and stops after the first writes of
    the next. A second job starts from the persisted state alone, syncs the rest and publishes.
    """
    tables, output = Tables(spark, data_dir), resolve_output_folder(
        spark, output, "resume"
    )
    listings = tables.listings
    details = tables.details
    batch_boundaries = compute_batch_boundaries(listings, "run_id", batches)

    def create_job() -> SyncJob:
        return SyncJob(open_seeded_store(tables, f"{output}/state"), f"{output}/api")

    interrupted_job = create_job()
    for last_run_id, should_commit in zip(batch_boundaries, (True, False)):
        batch = interrupted_job.begin(
            listings.filter(F.col("run_id") <= last_run_id), details
        )
        if batch and should_commit:
            interrupted_job.finish(batch)

    restarted_job = create_job()
    restarted_job.run(listings, details, split_after=batch_boundaries[:-1])
    return runs.announced_changes(restarted_job.store.latest())


def snapshot_stored_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Snapshot the stored tables as a validated version; return each show with its link counts."""
    store = open_state_store(spark, resolve_output_folder(spark, output, "snapshot"))
    snapshot_state(store, Tables(spark, data_dir).state)
    return with_ids_as_text(stored.shows_with_link_counts(read_state(store.latest())))


def restore_from_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert the schedules found only in archived exports, and return them as stored."""
    tables = Tables(spark, data_dir)
    store = open_seeded_store(tables, resolve_output_folder(spark, output, "restore"))
    version = restore.restore_from_archive(
        store, parse_monthly_files(tables.schedule_files)
    )
    restored = read_state(version, version.log("restored"))
    return with_ids_as_text(stored.shows_with_rosters(restored))


def retire_withdrawn_schedules(
    spark: SparkSession,
    data_dir: str,
    state: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Sync, remove withdrawn schedules from the tables and files, and return their records."""
    tables = Tables(spark, data_dir)
    store = open_seeded_store(tables, resolve_output_folder(spark, state, "state"))
    job = SyncJob(store, resolve_output_folder(spark, output, "api"))
    job.run(tables.listings, tables.details)
    retired = with_ids_as_text(retire_withdrawn(store, job.calendar).log("retired"))
    job.publish()
    content_cols = ["title", "show_date", "member_ids"]
    return retired.select(
        "schedule_id", "reason", *content_cols, "last_run_id", "evidence_run_id"
    )
