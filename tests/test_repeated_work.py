"""Check batches for redundant scans and recomputation. Data is synthetic, some deliberately invalid."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from callboard import state
from callboard.jobs.arrivals import find_newly_answered_items, find_unlogged_rows
from callboard.jobs.merge import apply_records
from callboard.jobs.store import open_seeded_store, read_state, open_state_store
from callboard.jobs.sync import SyncJob
from callboard.operators import skew
from callboard.operators.records import get_rejected_records
from callboard.schemas import LISTING_KEY
from callboard.session import configured
from callboard.sinks.versions import RANGE_ROWS_SETTING
from tests.support import (
    multiset,
    make_detail,
    links,
    make_listing,
    make_member,
    record,
    collect_rows,
    show,
)


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the physical plan of every Parquet write, checkpoint, count and collect in a test."""
    captured_plans = []

    def spy_on(cls: type, method_name: str) -> None:
        original_method = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            captured_plans.append(
                get_spark_plan(self._df if cls is DataFrameWriter else self)
            )
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    spy_on(DataFrameWriter, "parquet")
    for method_name in ("checkpoint", "collect", "count"):
        spy_on(type(spark.range(0)), method_name)
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield captured_plans


def get_spark_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def count_scans(plans: list[str], path_suffix: str) -> int:
    """Count the file scans in ``plans`` that read a path ending in ``path_suffix``."""
    scan_lines = (
        line for plan in plans for line in plan.splitlines() if "FileScan" in line
    )
    return sum(
        f"{path_suffix}]" in line or f"{path_suffix}," in line for line in scan_lines
    )


def test_decodes_only_payloads_referenced_by_listing_items(
    make_tables, tmp_path, plans
):
    tables = make_tables(
        listing_responses=[
            make_listing(1, "C1", None, "C1", "C2", "C3", "C4", "C5"),
            make_listing(2),
        ],
        detail_responses=[
            *[make_detail(1, 1, 7, title=None)] * 2,
            (*make_detail(1, 3)[:-1], None),
            (*make_detail(1, 4)[:-1], ""),
            make_detail(1, 5, status=404),
            make_detail(1, 6),
        ],
    )
    batch = SyncJob(open_seeded_store(tables, str(tmp_path))).begin(
        tables.listings, tables.details
    )

    plan = plans[-1]
    assert plan.rindex("parseJson") < plan.index("SortMergeJoin")
    assert collect_rows(
        batch.items.select("item_no", "status", "outcome", "members.member_id")
    ) == multiset(
        (1, 200, "accepted", (7,)),
        (3, 200, "accepted", (7,)),
        (4, None, "fetch_failed", None),
        (5, 200, "bad_payload", None),
        (6, 200, "bad_payload", None),
        (7, 404, "fetch_failed", None),
    )


def test_late_batch_scans_newer_items_once(make_tables, tmp_path, plans):
    tables = make_tables(
        listing_responses=[make_listing(run_id, "C1") for run_id in (1, 2)],
        detail_responses=[
            make_detail(run_id, 1, title=f"T{run_id}", code=f"K{run_id}")
            for run_id in (1, 2)
        ],
    )
    job = SyncJob(open_seeded_store(tables, str(tmp_path)))
    base_version = job.finish(
        job.begin(tables.listings.filter("run_id = 2"), tables.details)
    )
    plans.clear()
    late_version = job.finish(job.begin(tables.listings, tables.details))

    (items_dir,), (shows_dir,) = (
        base_version.log_folders("items"),
        base_version.ranges("shows").folders,
    )
    assert count_scans(plans, items_dir) == 1
    # One lookup to diff the batch against stored shows, and one for shows whose code it corrects.
    assert count_scans([plan for plan in plans if "LeftSemi" in plan], shows_dir) == 2
    assert collect_rows(late_version.table("shows")) == multiset(
        show(1, "T2", code="K1")
    )


def test_pending_items_are_found_in_one_log_scan(make_tables, tmp_path, plans):
    tables = make_tables(
        listing_responses=[
            make_listing(1, "C1", "C2", "C2", "C3"),
            make_listing(1, "C1", month=None),
        ],
        detail_responses=[make_detail(1, 1), make_detail(1, 2), make_detail(1, 2)],
    )
    job = SyncJob(open_seeded_store(tables, str(tmp_path)))
    code_filter = "reference_code = 'C1'"
    job.begin(tables.listings, tables.details.limit(0)).draft.commit()
    version = job.begin(
        tables.listings, tables.details, tables.details.filter(code_filter)
    ).draft.commit()
    plans.clear()

    answered_df = find_newly_answered_items(version, tables.details).rows
    assert collect_rows(answered_df.select("listing_month", "item_no")) == multiset(
        (3, 2), (3, 3), (None, 1)
    )
    assert count_scans(plans, "/items") == 1
    assert find_newly_answered_items(version, tables.details.limit(0)) is None


def test_join_is_skipped_when_all_late_rows_are_new(spark, make_tables, tmp_path):
    rows = [
        make_listing(1),
        make_listing(1),
        make_listing(2),
        make_listing(2, month=None),
        make_listing(None),
        make_listing(3),
    ]
    listings_df = make_tables(listing_responses=rows).listings
    draft = open_state_store(spark, str(tmp_path)).latest().draft()
    draft.append("listings", listings_df.filter("run_id = 3"), up_to=3)
    version = draft.commit()

    partly_new = find_unlogged_rows(listings_df, LISTING_KEY, version, "listings")
    all_new = find_unlogged_rows(
        listings_df.filter("NOT run_id <=> 3"), LISTING_KEY, version, "listings"
    )

    for unlogged in (partly_new, all_new):
        assert (unlogged.first, unlogged.last) == (1, 2)
        assert collect_rows(
            unlogged.rows.select("run_id", "listing_month")
        ) == multiset((1, 3), (1, 3), (2, 3))
    assert "Join" not in get_spark_plan(all_new.rows)


def test_merge_reads_keys_and_rejects_from_outcome_log(make_tables, tmp_path, plans):
    tables = make_tables(
        detail_records=[
            *[record(1, 1, 7, title=None), record(2, 2, date="never")] * 2,
            record(3, None),
            record(4, 4, code=None),
            record(5, 5, None),
            record(None, 6, date=""),
        ]
    )
    store = open_seeded_store(tables, str(tmp_path))
    version = apply_records(store, tables.records)

    # One scan each for the ID range, the outcomes and the change feed.
    assert count_scans(plans, "detail_records.parquet") == 3
    assert (
        collect_rows(version.log("record_rejects"))
        == collect_rows(get_rejected_records(tables.records))
        == multiset(
            (2, 1, "SHOW", "C", "bad_date"),
            (3, 1, "SHOW", "C", "missing_field"),
            (4, 1, "SHOW", None, "missing_field"),
            (5, 1, "SHOW", "C", "bad_roster"),
            (None, 1, "SHOW", "C", "bad_date"),
        )
    )
    assert collect_rows(version.table("shows")) == multiset(show(1, None, code="C"))
    assert version.log("records").count() == 8
    assert apply_records(store, tables.records.limit(0)).number == version.number


def test_stored_tables_are_not_scanned_for_row_counts(
    make_tables, tmp_path, plans, monkeypatch
):
    monkeypatch.setattr(skew, "_LEAST_COUNTED_BYTES", 0)
    unchanged_links = links(7, 1, 1, None) + links(None, 1)
    tables = make_tables(
        shows=[show(7), show(8)],
        members=[make_member(1), make_member(2)],
        show_members=unchanged_links + links(8, 1, 2),
        listing_responses=[make_listing(1, "C8"), make_listing(2, "C8")],
        detail_responses=[make_detail(1, 8, 1), make_detail(2, 8, 2)],
    )
    job = SyncJob(open_seeded_store(tables, f"{tmp_path}/state"), f"{tmp_path}/api")
    for run_id in (1, 2):
        job.run(tables.listings.filter(f"run_id = {run_id}"), tables.details)

    # Each batch scans the links three times: to compare, rewrite and export them.
    assert (
        count_scans(plans, "show_members.parquet")
        + count_scans(plans, "show_members/range_no=0")
        == 6
    )
    assert collect_rows(job.store.latest().table("show_members")) == multiset(
        *unchanged_links, (8, 2)
    )


def test_link_partitions_are_sized_from_parquet_footers(
    make_tables, tmp_path, plans, monkeypatch
):
    monkeypatch.setattr(skew, "_LEAST_COUNTED_BYTES", 0)
    monkeypatch.setattr(state, "LINKS_PER_TASK", 2)
    store = open_seeded_store(
        make_tables(show_members=links(7, *range(99), None)), str(tmp_path)
    )

    assert ", 50), REPARTITION_BY_NUM" in get_spark_plan(
        read_state(store.latest()).rosters()
    )
    assert plans == []


def test_parquet_footer_row_count_matches_scan(spark, tmp_path, monkeypatch):
    store = open_state_store(spark, str(tmp_path))
    data_dir = tmp_path / "a+b 100%"
    spark.range(0, 10, 1, 3).selectExpr("nullif(id % 3, 0) AS id").write.parquet(
        str(data_dir)
    )
    (data_dir / "empty.parquet").touch()
    (data_dir / "_metadata").write_bytes(next(data_dir.glob("part-*")).read_bytes())

    assert [store.row_count("id bigint", path) for path in (str(data_dir), None)] == [
        10,
        0,
    ]
    monkeypatch.setattr(skew, "MAX_FOOTERS", 2)
    assert (
        skew.count_rows_from_metadata(store.read("id bigint", [str(data_dir)])) is None
    )
    assert store.row_count("id bigint", str(data_dir)) == 10


def test_key_range_is_split_without_shuffling_keys(spark, make_tables, tmp_path, plans):
    stored_links = [link for n in range(4_000) for link in links(n, *range(10))]
    stored_links += links(2_000, 1) * 10_000 + links(None, 1, None)
    draft = (
        open_seeded_store(make_tables(show_members=stored_links), str(tmp_path))
        .latest()
        .draft()
    )
    with configured(spark, {RANGE_ROWS_SETTING: "5000"}):
        draft.upsert(
            "show_members", spark.sql("SELECT -1L AS schedule_id, 1L AS member_id")
        )

    assert not any("rangepartitioning" in plan for plan in plans)
    *other_counts, skewed_count = sorted(
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("part-*")
    )
    assert max(*other_counts, skewed_count - 10_000) < 6_000
    assert collect_rows(draft.commit().table("show_members")) == multiset(
        *stored_links, (-1, 1)
    )
