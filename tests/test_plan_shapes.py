"""Check physical plans for performance problems that run times on small data would not reveal."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import DataFrame

from callboard.jobs.store import open_seeded_store
from callboard.operators.details import decode_details
from callboard.operators.export import export_rows
from callboard.operators.items import accepted_items, validate_items
from callboard.operators.listings import parse_listings
from callboard.plans.catalogue import discover_queries
from callboard.reports.recaps import member_rolling_load, schedule_rollup
from callboard.sources.tables import Tables
from tests.support import links, make_member, show


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("listing_items", 2),
        ("detail_lookup", 2),
        ("roster_entries", 1),
        ("change_classification", 3),
        ("field_changes", 3),
        ("reverted_changes", 1),
        ("late_roster_corrections", 1),
        ("roster_wipes", 2),
        ("schedule_export", 4),
        ("local_month_shift", 0),
    ],
)
def test_queries_run_in_jvm_with_expected_shuffle_count(
    large, sample_dir, plan_of, name, shuffles
):
    plan = plan_of(discover_queries()[name](large, sample_dir))
    assert not re.search("Python|Cartesian|Broadcast|SinglePartition", plan)
    assert plan.count("Exchange ") == shuffles


def test_cutoff_filter_is_pushed_down_to_scan(large, sample_dir, plan_of):
    plan = plan_of(discover_queries()["schedule_export"](large, sample_dir))
    assert "GreaterThanOrEqual(show_date," in plan
    assert "ReadSchema: struct<member_id:bigint>" in plan


def test_roster_comparison_prunes_member_name_fields(large, sample_dir, plan_of):
    plan = plan_of(discover_queries()["change_classification"](large, sample_dir))
    assert "members:array<struct<member_id:bigint>>" in plan
    assert plan.count("RLIKE") == 1


def test_each_payload_is_parsed_and_shuffled_once(large, sample_dir, plan_of):
    tables = Tables(large, sample_dir)
    items_df = validate_items(
        parse_listings(tables.listings), decode_details(tables.details)
    )
    plan = plan_of(accepted_items(items_df))
    assert plan.count("parseJson") == 2
    assert plan.count("Exchange ") == 3


def test_payloads_are_parsed_before_shuffle(large, sample_dir, plan_of):
    plan = plan_of(decode_details(Tables(large, sample_dir).details))
    assert plan.rindex("Exchange ") < plan.index("parseJson")


def test_retained_payloads_are_decoded_in_parallel(spark, sample_dir):
    details_df = Tables(spark, sample_dir).details
    decoded_df = decode_details(details_df, kept_in_full=True)
    assert decoded_df.rdd.getNumPartitions() == min(
        8, spark.sparkContext.defaultParallelism
    )


def test_small_key_lookup_does_not_shuffle_stored_table(
    large, sample_dir, tmp_path, plan_of
):
    tables = Tables(large, sample_dir)
    draft = open_seeded_store(tables, str(tmp_path)).latest().draft()
    draft.upsert("shows", tables.read("shows"))
    keys_df = large.range(3).toDF("schedule_id").hint("broadcast")

    lines = plan_of(draft.commit().table("shows", keys_df)).splitlines()

    scan_idx = next(n for n, line in enumerate(lines) if "FileScan" in line)
    downstream_ops = (
        line for line in reversed(lines[:scan_idx]) if re.search("Join|Exchange", line)
    )
    assert "BroadcastHashJoin" in next(downstream_ops)


def test_ranking_applies_window_group_limit_before_shuffle(large, sample_dir, plan_of):
    plan = plan_of(discover_queries()["top_members_by_month"](large, sample_dir))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


@pytest.mark.parametrize("report", [export_rows, member_rolling_load, schedule_rollup])
def test_hot_member_key_triggers_aqe_skew_join(spark, make_tables, plan_of, report):
    session = spark.newSession()
    for key, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.advisoryPartitionSizeInBytes": "1k",
        "adaptive.coalescePartitions.minPartitionSize": "1k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "adaptive.skewJoin.skewedPartitionFactor": "2",
    }.items():
        session.conf.set(f"spark.sql.{key}", value)
    ids = range(1, 5_000)
    data_dir = make_tables(
        shows=[show(n) for n in ids],
        members=[make_member(n) for n in [0, *ids]],
        show_members=[link for n in ids for link in links(n, 0, n, n + 1)],
    ).folder
    state = Tables(session, data_dir).state
    # AQE splits a skewed partition by map task output, so the input needs multiple partitions.
    state = replace(state, links=state.links.repartition(4).cache())

    result_df = report(state)
    result_df.collect()
    state.links.unpersist()

    assert re.search(r"Join\(skew=true\) \[member_id", plan_of(result_df))
