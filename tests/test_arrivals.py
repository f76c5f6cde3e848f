"""Tests for late-arriving runs and details, idempotent reruns and withdrawn schedules."""

import json

import pytest

from callboard.jobs import publish
from callboard.jobs.merge import apply_records
from callboard.jobs.store import open_seeded_store, open_state_store
from callboard.jobs.sync import SyncJob
from callboard.plans.changes import merge_and_notify
from callboard.plans.sync import daily_sync, retire_withdrawn_schedules
from callboard.reports.runs import run_summaries
from tests.support import (
    parse_utc,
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
def land(make_tables):
    def run_sync(job: SyncJob, listings=(), details=()) -> list[str]:
        tables = make_tables(listing_responses=listings, detail_responses=details)
        return job.run(tables.listings, tables.details)

    return run_sync


def get_file_mtimes(folder) -> dict:
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}


def test_older_run_updates_only_the_code_of_a_new_show(make_tables, land, tmp_path):
    job = SyncJob(open_seeded_store(make_tables(shows=[show(1)]), str(tmp_path)))
    for run in (3, 1, 2):
        details = [
            make_detail(run, n, run, title=f"T{run}", code=f"K{run}") for n in (1, 2)
        ]
        land(job, [make_listing(run, "C1", "C2")], details)

    version = job.store.latest()
    assert collect_rows(version.table("shows")) == multiset(
        show(1, "T3"), show(2, "T3", code="K1")
    )
    assert collect_rows(version.table("show_members")) == multiset((1, 3), (2, 3))
    assert collect_rows(version.log("outbox").select("run_id")) == multiset((3,), (3,))


def test_older_record_sets_values_only_if_no_newer_record_was_accepted(
    make_tables, tmp_path
):
    store = open_seeded_store(make_tables(shows=[show(1), show(3)]), str(tmp_path))
    newer = [
        record(11, 1),
        record(12, 2, 7, title="New", code="K12"),
        record(13, 3, date="never"),
    ]
    older = [record(n, n, 5, title="Old", code=f"K{n}") for n in (1, 2, 3)]
    for records in (newer, older):
        version = apply_records(store, make_tables(detail_records=records).records)

    expected = multiset(show(1), show(2, "New", code="K2"), show(3, "Old"))
    assert collect_rows(version.table("shows")) == expected
    assert collect_rows(version.table("show_members")) == multiset((2, 7), (3, 5))
    assert collect_rows(version.log("outbox").select("record_id")) == multiset(
        (None,), (3,)
    )


def test_late_run_does_not_overwrite_newer_member_name(spark, land, tmp_path):
    job = SyncJob(open_state_store(spark, str(tmp_path)))
    member_ids_by_run = {1: [7, 8], 2: [7, 8, 9], 3: [7]}

    def make_response(run: int) -> tuple:
        members = [
            {"member_id": m, "name": f"Run {run}", "type": "CORE"}
            for m in member_ids_by_run[run]
        ]
        return make_detail(run, run, members=members)

    for runs in ((1, 3), (2,)):
        land(
            job,
            [make_listing(run, f"C{run}") for run in runs],
            [make_response(run) for run in runs],
        )

    names_df = job.store.latest().table("members").drop("member_type")
    assert collect_rows(names_df) == multiset((7, "Run 3"), (8, "Run 2"), (9, "Run 2"))


def test_late_record_does_not_overwrite_newer_member_name(spark, make_tables, tmp_path):
    store = open_state_store(spark, str(tmp_path))
    member_ids_by_record = {1: [7, 8], 2: [7, 8, 9], 3: [7]}

    def make_record(record_id: int) -> tuple:
        return *record(record_id, record_id)[:-1], [
            (m, f"No {record_id}", "CORE") for m in member_ids_by_record[record_id]
        ]

    for record_ids in ((1, 3), (2,)):
        apply_records(
            store,
            make_tables(detail_records=[make_record(n) for n in record_ids]).records,
        )

    names_df = store.latest().table("members").drop("member_type")
    assert collect_rows(names_df) == multiset((7, "No 3"), (8, "No 2"), (9, "No 2"))


@pytest.mark.parametrize(("patient", "failed"), [(False, 1), (True, 0)])
def test_late_detail_is_applied_exactly_once(spark, land, tmp_path, patient, failed):
    job = SyncJob(open_state_store(spark, str(tmp_path)), patient=patient)
    land(job, [make_listing(1, "C1")])
    land(job, [make_listing(1, "C1")], [make_detail(1, 1, 7)] * 2)
    mtimes_before = get_file_mtimes(tmp_path)
    land(job, [], [make_detail(1, 1, 7)])

    version = job.store.latest()
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert collect_rows(version.table("shows")) == multiset(show(1))
    assert (version.log("outbox").count(), version.log("rejects").count()) == (
        1,
        failed,
    )
    assert collect_rows(run_summaries(version, 2025, 3)) == multiset(
        (1, 1, 0, 0, 1, 0, 0, True)
    )


def test_daily_sync_returns_only_newly_published_rows(spark, make_tables, tmp_path):
    tables = make_tables(
        listing_responses=[make_listing(1, "C1")], detail_responses=[make_detail(1, 1)]
    )
    old_payload = {"schedules": [[9, "C9", "Old", 1684000000, "S", [1]]] * 2}
    json_by_month = {
        "2023-05": json.dumps(old_payload).replace(" ", ""),
        "2023-06": json.dumps(old_payload, indent=1),
    }
    folder = tmp_path / "api/schedules"
    folder.mkdir(parents=True)
    for month, text in json_by_month.items():
        (folder / f"{month}.json").write_text(text)

    def sync_and_collect_ids() -> list[int]:
        result_df = daily_sync(
            spark, tables.folder, f"{tmp_path}/state", f"{tmp_path}/api"
        )
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan") <= 1 and "Exchange" not in plan
        return [row.schedule_id for row in result_df.collect()]

    assert (sync_and_collect_ids(), sync_and_collect_ids()) == ([1], [])
    assert {
        month: (folder / f"{month}.json").read_text() for month in json_by_month
    } == json_by_month


def test_member_changes_republish_dictionary_and_affected_months(
    make_tables, land, tmp_path, monkeypatch
):
    seed_tables = make_tables(
        shows=[
            show(8, date=parse_utc("2024-08-01")),
            show(9, date=parse_utc("2024-09-01")),
        ],
        members=[make_member(1)],
        show_members=links(8, 80) + links(9, 90),
    )
    job = SyncJob(
        open_seeded_store(seed_tables, f"{tmp_path}/state"),
        f"{tmp_path}/api",
        keep_versions=1,
    )
    dictionary_writes = []
    monkeypatch.setattr(
        publish, "write_member_dictionary", lambda *_: dictionary_writes.append(True)
    )

    def sync_and_publish(run: int, *member_ids: int) -> tuple[list[str], int]:
        return land(
            job, [make_listing(run, "C1")], [make_detail(run, 1, *member_ids)]
        ), len(dictionary_writes)

    assert sync_and_publish(1) == (["2024-08", "2024-09", "2025-03"], 1)
    assert sync_and_publish(2, 1) == (["2025-03"], 1)
    assert sync_and_publish(3, 80) == (["2024-08", "2025-03"], 2)
    assert sync_and_publish(4, 90) == (["2024-09", "2025-03"], 3)
    assert len(list(tmp_path.glob("state/commits/*.json"))) == 3


def test_merge_and_notify_is_idempotent(spark, make_tables, tmp_path):
    records = [record(1, 1, title="A\n- B"), record(2, 2), record(3, 3), record(4, 3)]
    folder = make_tables(shows=[show(1)], detail_records=records).folder

    def run_merge():
        return collect_rows(
            merge_and_notify(spark, folder, f"{tmp_path}/state", f"{tmp_path}/api")
        )

    summary = "new", 1, "**[NEW DATA]** Schedules added this sync:"
    update = "updated", 2, "**[UPDATE] SHOW C (A\n- B)**"
    expected = multiset((1, 1, 1, *update), (2, 1, 2, *summary), (3, 1, 3, *summary))
    assert run_merge() == expected
    mtimes_before = get_file_mtimes(tmp_path)
    assert tmp_path / "api/schedules/2025-03.json" in mtimes_before
    assert (run_merge(), get_file_mtimes(tmp_path)) == (expected, mtimes_before)


def test_withdrawn_schedules_are_removed_from_tables_and_files_idempotently(
    spark, make_tables, tmp_path
):
    tables = make_tables(
        shows=[show(9)],
        listing_responses=[
            make_listing(1, "C1", "C2"),
            make_listing(2, status=500),
            make_listing(3, "C2"),
            make_listing(1, "C4", month=4),
            make_listing(2, month=4, body="<html>"),
            *(make_listing(run, "C3", kind="EVENT") for run in (1, 2, 3)),
        ],
        detail_responses=[
            make_detail(1, 1, 6, 5, date="2025-06-01"),
            make_detail(1, 2, 5),
            make_detail(1, 4),
            *(
                make_detail(run, 3, kind="EVENT", is_in_theater=run == 1)
                for run in (1, 2, 3)
            ),
        ],
    )

    def retire_schedules():
        result_df = retire_withdrawn_schedules(
            spark, tables.folder, f"{tmp_path}/s", f"{tmp_path}/api"
        )
        return collect_rows(result_df.drop("title", "show_date"))

    expected = multiset((1, "delisted", "5,6", 1, 3), (3, "left_scope", "", 1, 2))
    assert retire_schedules() == expected
    version = open_state_store(spark, f"{tmp_path}/s").latest()
    mtimes_before = get_file_mtimes(tmp_path)
    assert collect_rows(version.table("shows")) == multiset(show(2), show(4), show(9))
    assert collect_rows(version.table("show_members")) == multiset((2, 5))
    assert collect_rows(version.table("members")) == multiset(
        make_member(5), make_member(6)
    )
    assert (tmp_path / "api/schedules/2025-06.json").read_text() == '{"schedules":[]}'
    assert (retire_schedules(), get_file_mtimes(tmp_path)) == (expected, mtimes_before)
