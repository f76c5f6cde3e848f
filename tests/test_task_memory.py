"""Test that the data each sync task sorts or hashes stays bounded as the input grows."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from callboard.jobs import publish
from callboard.jobs.store import open_seeded_store, read_state
from callboard.jobs.sync import SyncJob
from callboard.operators import skew
from callboard.operators.details import decode_details
from callboard.operators.export import export_rows
from callboard.reports.stored import shows_with_link_counts
from callboard.session import configured
from callboard.sinks.ranges import KeyRanges
from callboard.sources.tables import Tables
from callboard.state import State
from callboard.streaming.landing import replay_batches
from tests.support import (
    multiset,
    make_detail,
    links,
    make_listing,
    make_member,
    collect_rows,
    show,
    write_tables,
)

LINK_SORT_MERGE_JOIN_PATTERN = re.compile(
    r"SortMergeJoin .*Left(Semi|Anti)|SortMergeJoin \[member_id"
)
THREE_PARTITION_SHUFFLE_PATTERN = re.compile(
    r"hashpartitioning\(schedule_id#\w+, 3\), REPARTITION_BY_NUM"
)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> Tables:
    """Return tables in a session with too few shuffle partitions and auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    data_dir = write_tables(
        tmp_path_factory.mktemp("stored"),
        shows=[show(7), show(8)],
        members=[make_member(1), make_member(2)],
        show_members=links(7, 1, 1, 3, None) + links(8, 1, 2) + links(None, 1),
        listing_responses=[make_listing(1, "C8"), make_listing(2, "C8")],
        detail_responses=[make_detail(1, 8, 1), make_detail(2, 8, 2, 3)],
    )
    return Tables(session, data_dir)


@pytest.fixture(scope="module")
def crowded(tables) -> State:
    """Return a state with three million links: members 0 to 9 in every schedule."""
    ids_df = tables.spark.range(3_000_000)
    return replace(
        tables.state,
        links=ids_df.selectExpr("id DIV 10 AS schedule_id", "id % 10 AS member_id"),
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("report", [State.rosters, export_rows])
def test_roster_aggregation_uses_one_partition_per_million_links(
    crowded, plan_of, report
):
    assert THREE_PARTITION_SHUFFLE_PATTERN.search(plan_of(report(crowded)))


def test_rosters_aggregated_across_partitions_are_complete(crowded):
    roster_counts_df = crowded.rosters().groupBy("member_ids").agg(F.count("*"))
    assert collect_rows(roster_counts_df) == multiset((tuple(range(10)), 300_000))


def test_exports_avoid_sort_merge_join_on_links(tables, tmp_path, plan_of, monkeypatch):
    exports = []
    original_write_months = publish.write_months

    def spy_write_months(df: DataFrame, *args) -> list[str]:
        exports.append(df)
        return original_write_months(df, *args)

    monkeypatch.setattr(publish, "write_months", spy_write_months)
    job = SyncJob(open_seeded_store(tables, f"{tmp_path}/state"), f"{tmp_path}/api")
    job.run(tables.listings.filter("run_id = 1"), tables.details)
    job.run(tables.listings, tables.details)

    full_df, incremental_df = (df.select("schedule_id", "member_ids") for df in exports)
    assert not LINK_SORT_MERGE_JOIN_PATTERN.search(
        plan_of(full_df) + plan_of(incremental_df)
    )
    assert collect_rows(full_df) == multiset((7, (1, 1)), (8, (1,)))
    assert collect_rows(incremental_df) == multiset((7, (1, 1, 3)), (8, (2, 3)))


def test_decode_partition_count_scales_with_input_size(tables):
    responses_df = tables.spark.range(600_000).selectExpr(
        "id % 100 AS run_id",
        "string(id % 2) AS endpoint",
        "string(id % 5) AS reference_code",
        "200 AS status",
        "'{}' AS body",
    )
    decoded_df = decode_details(responses_df, kept_in_full=True)
    assert decoded_df.rdd.getNumPartitions() == 12
    assert decoded_df.count() == 100


def test_replay_allows_one_concurrent_writer_per_batch_only_during_write(
    tables, tmp_path, monkeypatch
):
    spark = tables.spark
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer: DataFrameWriter, path: str) -> None:
        writer_limits.append(int(spark.conf.get(config_key)))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    assert list(replay_batches(spark.range(30), F.col("id") % 3, str(tmp_path))) == [
        0,
        1,
        2,
    ]

    assert min(writer_limits) > 3
    assert spark.conf.get(config_key, None) is None
    (second_batch_path,) = tmp_path.glob("batch-1-*")
    assert collect_rows(spark.read.parquet(str(second_batch_path))) == collect_rows(
        spark.range(1, 30, 3)
    )


def test_link_lookup_uses_shuffled_hash_join_when_batch_exceeds_broadcast_limit(
    tables, tmp_path, plan_of
):
    batch_df = tables.spark.range(8, 1_000_010).toDF("schedule_id")
    batch_links_df = read_state(
        open_seeded_store(tables, str(tmp_path)).latest(), batch_df
    ).links
    assert "ShuffledHashJoin" in plan_of(batch_links_df)
    assert collect_rows(batch_links_df) == multiset(*links(8, 1, 2))


@pytest.mark.parametrize("join", ["BroadcastHashJoin", "ShuffledHashJoin"])
def test_upsert_drops_replaced_links_with_hash_join(
    tables, tmp_path, plan_of, monkeypatch, join
):
    plans = []
    original_one_task_each = KeyRanges.one_task_each

    def spy_one_task_each(ranges: KeyRanges, df: DataFrame, key: str) -> DataFrame:
        plans.append(plan_of(df))
        return original_one_task_each(ranges, df, key)

    monkeypatch.setattr(KeyRanges, "one_task_each", spy_one_task_each)
    if join == "ShuffledHashJoin":
        monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 0)
    pending_version = open_seeded_store(tables, str(tmp_path)).latest().draft()
    updates_df = tables.spark.range(4, 6).selectExpr(
        "8L AS schedule_id", "id AS member_id"
    )
    with configured(tables.spark, {"spark.callboard.rangeRows": "5"}):
        pending_version.upsert("show_members", updates_df)

    assert join in plans[0]
    expected_links = links(7, 1, 1, 3, None) + links(8, 4, 5) + links(None, 1)
    assert collect_rows(pending_version.commit().table("show_members")) == multiset(
        *expected_links
    )


def test_link_counts_use_one_partition_per_million_links_without_grouping_by_pair(
    crowded, plan_of
):
    plan = plan_of(shows_with_link_counts(crowded))
    assert THREE_PARTITION_SHUFFLE_PATTERN.search(plan)
    assert not LINK_SORT_MERGE_JOIN_PATTERN.search(plan)
    assert not re.search(r"keys=\[schedule_id#\w+, member_id", plan)


def test_link_counts_distinguish_duplicate_null_and_unknown_members(tables):
    counts_df = shows_with_link_counts(tables.state)
    columns = ["schedule_id", "member_ids", "link_rows", "known_members"]
    assert collect_rows(counts_df.select(columns)) == multiset(
        (7, (1, 3), 4, 1), (8, (1, 2), 2, 2)
    )
