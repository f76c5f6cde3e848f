"""Test each stream with late rows, late duplicates and replayed batches in worst-case order."""

from datetime import timedelta
from unittest.mock import Mock

import pytest

from callboard import schemas
from callboard.streaming import fetches
from callboard.streaming.bookings import MemberBookings
from callboard.streaming.change_feed import ChangeFeed
from callboard.streaming.landing import read_landing_stream
from callboard.streaming.shows import ShowsUpsert
from tests.support import (
    DEFAULT_FETCHED_AT,
    multiset,
    make_detail,
    make_listing,
    record,
    collect_rows,
    show,
)


@pytest.fixture
def fold_in(make_tables):
    def apply_batches(processor, *batches):
        for batch in batches:
            processor.apply(make_tables(detail_records=batch).records)
        return collect_rows(processor.result())

    return apply_batches


def test_late_record_updates_only_the_reference_code(
    spark, make_tables, fold_in, tmp_path
):
    upsert = ShowsUpsert(spark, str(tmp_path))
    upsert.store.start_from(
        shows=make_tables(shows=[show(1, code=None), show(3)]).path("shows")
    )
    newer_batch = [
        record(8, 1, title=None, code="new"),
        record(9, 2, title="Newer", code="new"),
    ]
    older_batch = [
        record(1, 1, title="Older", code="old"),
        record(2, 2, title="Older", code="old"),
    ]

    assert fold_in(upsert, newer_batch, older_batch, newer_batch) == multiset(
        (*show(1, None, code=None), 8),
        (*show(2, "Newer", code="old"), 9),
        (*show(3), None),
    )


def test_change_feed_ignores_late_duplicates(spark, fold_in, tmp_path):
    batch_1 = [record(1, 1, 5), record(2, 1, 5, title="B"), record(3, 1, 5, title="B")]
    batch_2 = [
        batch_1[0],
        record(4, 1, 5, title="B"),
        record(5, 1, 6, date="2025-04-01", title="B"),
    ]

    assert fold_in(
        ChangeFeed(spark, str(tmp_path)), batch_1, batch_2, batch_2
    ) == multiset(
        (1, 1, 1, "new", ""),
        (2, 1, 2, "updated", "title"),
        (5, 1, 3, "updated", "date,roster"),
    )


def test_superseded_bookings_are_retracted(spark, fold_in, tmp_path):
    initial = [record(2, 1, 5, 6), record(3, 2, 5)]
    rescheduled = [record(4, 1, 5, 7, 7, date="2025-04-01")]
    late = [record(1, 1, 8), *rescheduled]

    assert fold_in(
        MemberBookings(spark, str(tmp_path)), initial, rescheduled, late
    ) == multiset((5, "2025-03", 1, 0), (5, "2025-04", 1, 0), (7, "2025-04", 1, 0))


@pytest.mark.parametrize(
    ("max_lateness", "runs"), [(None, {1, 2, 3}), ("14 days", {2, 3})]
)
def test_join_evicts_state_and_drops_late_match_only_with_max_lateness(
    spark, make_tables, tmp_path, max_lateness, runs
):
    fetch_times = {
        1: DEFAULT_FETCHED_AT,
        2: DEFAULT_FETCHED_AT + timedelta(days=50),
        3: DEFAULT_FETCHED_AT + timedelta(days=60),
    }
    listings_dir = f"{tmp_path}/listings"
    details_dir = f"{tmp_path}/details"
    waits_df = fetches.fetch_waits(
        read_landing_stream(spark, listings_dir, schemas.LISTING_RESPONSES),
        read_landing_stream(spark, details_dir, schemas.DETAIL_RESPONSES),
        max_lateness=max_lateness,
    )
    writer = waits_df.writeStream.options(
        path=f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/progress"
    )

    for listing_runs, detail_runs in [((1, 3), (2, 3)), ((2, 3), (1, 3))]:
        tables = make_tables(
            listing_responses=[
                make_listing(run, "C1", fetched=fetch_times[run])
                for run in listing_runs
            ],
            detail_responses=[
                make_detail(run, 1, fetched=fetch_times[run]) for run in detail_runs
            ],
        )
        tables.listings.write.parquet(listings_dir, mode="append")
        tables.details.write.parquet(details_dir, mode="append")
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()

    state_row_counts = {
        op.operatorName: op.numRowsTotal for op in query.lastProgress.stateOperators
    }
    assert state_row_counts["symmetricHashJoin"] == 2 * len(runs)
    actual_df = spark.read.parquet(f"{tmp_path}/out").select("run_id")
    assert collect_rows(actual_df) == multiset(*((run,) for run in runs))


def test_state_store_settings_are_restored_after_stream_start(spark):
    expected = {**fetches.ROCKSDB_STATE_SETTINGS, "spark.sql.shuffle.partitions": "3"}

    def get_settings() -> dict:
        return {key: spark.conf.get(key, None) for key in expected}

    original_settings = get_settings()
    assert (
        fetches.start_with_state_on_disk(spark, Mock(start=get_settings), partitions=3)
        == expected
    )
    assert get_settings() == original_settings
