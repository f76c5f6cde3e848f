"""Streaming jobs that replay a landed table as their source.

The table is replayed into ``output/landing`` in several batches. After each one the stream resumes
from its checkpoint, processes the available data and stops, as it would under a daily scheduler.
"""

from datetime import timedelta
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from callboard import schemas
from callboard.filesystem import FileSystem
from callboard.functions.rosters import with_ids_as_text
from callboard.jobs.store import open_seeded_store, read_state
from callboard.jobs.sync import SyncJob
from callboard.operators.skew import choose_fixed_partition_count
from callboard.reports.runs import applied_items
from callboard.reports.stored import shows_with_rosters
from callboard.sources.tables import Tables
from callboard.streaming import fetches
from callboard.streaming.bookings import MemberBookings
from callboard.streaming.change_feed import ChangeFeed
from callboard.streaming.folds import IncrementalRecordStore
from callboard.streaming.landing import (
    run_available_now,
    landed_rows,
    read_landing_stream,
    assign_ordered_batches,
    replay_batches,
    assign_random_batches,
)
from callboard.streaming.shows import ShowsUpsert
from callboard.streaming.sync import sync_writer
from callboard.workspace import resolve_output_folder

BATCHES = 3


def stream_daily_sync(
    spark: SparkSession,
    data_dir: str,
    batches: int = BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Sync, notify and publish batch by batch; return every stored show with its roster."""
    tables = Tables(spark, data_dir)
    output = resolve_output_folder(spark, output, "stream-sync")
    job = SyncJob(open_seeded_store(tables, f"{output}/state"), f"{output}/api")
    listings = tables.listings
    landing_dir = f"{output}/landing"
    stream = read_landing_stream(spark, landing_dir, schemas.LISTING_RESPONSES)
    writer = sync_writer(stream, lambda: tables.details, job, f"{output}/progress")
    for _ in replay_batches(
        listings, assign_ordered_batches(listings, "run_id", batches), landing_dir
    ):
        run_available_now(writer)
    return with_ids_as_text(shows_with_rosters(read_state(job.store.latest())))


def stream_late_landings(
    spark: SparkSession,
    data_dir: str,
    batches: int = BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Sync listings and details that arrive independently and out of order; return every show."""
    tables = Tables(spark, data_dir)
    output = resolve_output_folder(spark, output, "stream-late")
    job = SyncJob(
        open_seeded_store(tables, f"{output}/state"), f"{output}/api", patient=True
    )
    listings_dir = f"{output}/landing/listings"
    details_dir = f"{output}/landing/details"
    writer = sync_writer(
        read_landing_stream(spark, listings_dir, schemas.LISTING_RESPONSES),
        lambda: landed_rows(spark, details_dir, schemas.DETAIL_RESPONSES),
        job,
        f"{output}/progress",
        read_landing_stream(spark, details_dir, schemas.DETAIL_RESPONSES),
    )
    for _ in zip_longest(
        replay_batches(
            tables.listings, assign_random_batches(batches, seed=1), listings_dir
        ),
        replay_batches(
            tables.details, assign_random_batches(batches, seed=2), details_dir
        ),
    ):
        run_available_now(writer)
    version = job.store.latest()
    shows = with_ids_as_text(shows_with_rosters(read_state(version)))
    return shows.join(applied_items(version), "schedule_id", "left").fillna(
        {"applied_items": 0}
    )


def stream_upsert_shows(
    spark: SparkSession,
    data_dir: str,
    batches: int = BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Upsert out-of-order records into the shows table and return the result."""
    tables = Tables(spark, data_dir)
    output = resolve_output_folder(spark, output, "stream-shows")
    sink = ShowsUpsert(spark, output)
    sink.store.start_from(shows=tables.path("shows"))
    return _replay_and_merge(
        sink, tables.records, assign_random_batches(batches), output
    )


def stream_change_feed(
    spark: SparkSession,
    data_dir: str,
    batches: int = BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Replay the records in order and return the change feed of new and updated schedules."""
    records = Tables(spark, data_dir).records
    output = resolve_output_folder(spark, output, "stream-feed")
    batch_no = assign_ordered_batches(records, "record_id", batches)
    return _replay_and_merge(ChangeFeed(spark, output), records, batch_no, output)


def stream_member_month_counts(
    spark: SparkSession,
    data_dir: str,
    batches: int = BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Count each member's monthly bookings from a stream of out-of-order records."""
    records = Tables(spark, data_dir).records
    output = resolve_output_folder(spark, output, "stream-counts")
    return _replay_and_merge(
        MemberBookings(spark, output), records, assign_random_batches(batches), output
    )


def stream_fetch_error_windows(
    spark: SparkSession,
    data_dir: str,
    batches: int = BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Aggregate errors and throttling per endpoint over one-day windows sliding every six hours."""
    details = Tables(spark, data_dir).details
    output = resolve_output_folder(spark, output, "stream-errors")
    landing_dir = f"{output}/landing"
    store = fetches.error_window_store(spark, f"{output}/state")
    windows = fetches.error_windows(
        read_landing_stream(spark, landing_dir, schemas.DETAIL_RESPONSES)
    )
    writer = fetches.error_window_writer(windows, store, f"{output}/progress")
    for _ in replay_batches(
        details.drop("body"), assign_random_batches(batches), landing_dir
    ):
        _run_stateful_stream(writer, details)
    return store.latest().table("windows")


def stream_listing_detail_join(
    spark: SparkSession,
    data_dir: str,
    wait: timedelta = fetches.DEFAULT_WAIT,
    batches: int = BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Join the independent listing and detail streams to measure listing-to-fetch latency."""
    tables = Tables(spark, data_dir)
    output = resolve_output_folder(spark, output, "stream-waits")
    listings_dir = f"{output}/landing/listings"
    details_dir = f"{output}/landing/details"
    latencies = fetches.fetch_waits(
        read_landing_stream(spark, listings_dir, schemas.LISTING_RESPONSES),
        read_landing_stream(spark, details_dir, schemas.DETAIL_RESPONSES),
        wait,
    )
    writer = latencies.writeStream.format("parquet").options(
        path=f"{output}/waits", checkpointLocation=f"{output}/progress"
    )
    FileSystem(spark, output).make_folder(f"{output}/waits")
    for _ in zip_longest(
        replay_batches(
            tables.listings, assign_random_batches(batches, seed=1), listings_dir
        ),
        replay_batches(
            tables.details.drop("body"),
            assign_random_batches(batches, seed=2),
            details_dir,
        ),
    ):
        _run_stateful_stream(writer, tables.details)
    return spark.read.schema(latencies.schema).parquet(f"{output}/waits")


def _run_stateful_stream(writer: DataStreamWriter, table: DataFrame) -> None:
    """Run like :func:`run_available_now`, with state partitions sized for all of ``table``."""
    triggered_writer = writer.trigger(availableNow=True)
    num_partitions = choose_fixed_partition_count(table)
    fetches.start_with_state_on_disk(
        table.sparkSession, triggered_writer, num_partitions
    ).awaitTermination()


def _replay_and_merge(
    sink: IncrementalRecordStore, records: DataFrame, batch_no: Column, output: str
) -> DataFrame:
    landing_dir = f"{output}/landing"
    writer = sink.writer(
        read_landing_stream(records.sparkSession, landing_dir, schemas.DETAIL_RECORDS)
    )
    for _ in replay_batches(records, batch_no, landing_dir):
        run_available_now(writer)
    return sink.result()
