"""Check that merges sort and write links in multiple tasks, despite their tiny compressed size."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from callboard.jobs.store import open_seeded_store, read_state
from callboard.plans.catalogue import discover_queries
from callboard.sources.tables import Tables
from tests.support import (
    make_detail,
    links,
    make_listing,
    record,
    collect_rows,
    show,
    run_sql_query,
    write_tables,
)

SHOWS, CAST_SIZE, RANGE_ROWS = 200, 10, 400


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> Tables:
    session = spark.newSession()
    session.conf.set("spark.callboard.rangeRows", str(RANGE_ROWS))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    data_dir = write_tables(
        tmp_path_factory.mktemp("linked"),
        shows=[show(n) for n in range(SHOWS)],
        show_members=[
            link for n in range(SHOWS) for link in links(n, *range(CAST_SIZE))
        ],
        listing_responses=[make_listing(1, "C7")],
        detail_responses=[make_detail(1, 7, 1, 2)],
        detail_records=[record(1, 7, 1, 2)],
    )
    return Tables(session, data_dir)


def check_merge(query_name: str, tables: Tables, state_dir: Path, **kwargs) -> None:
    """Run a query that stores state under ``state_dir``, then check its rows and link files."""
    result_df = discover_queries()[query_name](tables.spark, tables.folder, **kwargs)
    assert collect_rows(result_df) == run_sql_query(query_name, tables.folder)[1]

    files = list(state_dir.glob("**/show_members/*/part-*.parquet"))
    row_counts = [pq.read_metadata(file).num_rows for file in files]
    assert sum(row_counts) == (SHOWS - 1) * CAST_SIZE + 2
    assert max(row_counts) < 2 * RANGE_ROWS
    task_ids = {file.name.split("-")[1] for file in files}
    assert len(task_ids) == len(files)


def test_batch_shuffles_only_links_for_its_schedules(tables, tmp_path, capsys):
    batch_df = tables.spark.range(1_000).selectExpr("id % 2 AS schedule_id")
    links_df = read_state(
        open_seeded_store(tables, str(tmp_path)).latest(), batch_df
    ).links
    links_df.explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
    assert links_df.count() == 2 * CAST_SIZE


def test_month_sync_limits_links_per_write_task(tables, tmp_path):
    check_merge("sync_month", tables, tmp_path, output=str(tmp_path))


def test_streaming_sync_limits_links_per_write_task(tables, tmp_path):
    check_merge("stream_daily_sync", tables, tmp_path, output=str(tmp_path))


def test_late_data_sync_limits_links_per_write_task(tables, tmp_path):
    check_merge("stream_late_landings", tables, tmp_path, output=str(tmp_path))


def test_resumed_sync_limits_links_per_write_task(tables, tmp_path):
    check_merge("sync_resume_after_stop", tables, tmp_path, output=str(tmp_path))


def test_version_expiry_limits_links_per_write_task(tables, tmp_path):
    check_merge("expire_state_versions", tables, tmp_path, state=str(tmp_path))
