"""Test the sync job's rules and its guarantees across batches and restarts."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from callboard.jobs import publish
from callboard.jobs.store import STATE_TABLES, open_seeded_store
from callboard.jobs.sync import SyncJob
from callboard.plans.publishing import republish_changed_months
from callboard.sinks.versions import PendingVersion
from callboard.sources.tables import Tables
from tests.support import (
    ABSENT,
    parse_utc,
    multiset,
    make_detail,
    links,
    make_listing,
    make_member,
    record,
    collect_rows,
    show,
    write_tables,
)


def start(tables: Tables, base_dir: Path, **options) -> SyncJob:
    return SyncJob(
        open_seeded_store(tables, f"{base_dir}/state"), f"{base_dir}/api", **options
    )


def published(base_dir: Path) -> dict[str, list]:
    files = (base_dir / "api/schedules").glob("*.json")
    return {path.stem: json.loads(path.read_text())["schedules"] for path in files}


def collect_job_outputs(job: SyncJob) -> dict:
    version = job.store.latest()
    return {
        **{name: collect_rows(version.table(name)) for name in STATE_TABLES},
        "rejects": collect_rows(version.log("rejects")),
        "outbox": collect_rows(
            version.log("outbox").select("run_id", "message_no", "content")
        ),
        "files": published(Path(job.output).parent),
    }


class TestRules:
    """Sync one synthetic batch with a test case per schedule, some intentionally invalid."""

    @pytest.fixture(scope="class")
    @staticmethod
    def synced(spark, tmp_path_factory):
        renamed_members = [{"member_id": 3, "name": "Renamed", "type": None}]
        guest_members = [
            {"member_id": m, "name": f"New{m}", "type": "GUEST"} for m in (4, 5)
        ]
        details = [
            make_detail(1, 1, date="2025-03-06T00:00:00+07:00", code="other"),
            make_detail(1, 2, members=renamed_members),
            make_detail(1, 3, members=guest_members),
            make_detail(1, 4, members=ABSENT),
            make_detail(1, 5, members=None),
            make_detail(1, 6, 2, 1, 2),
            make_detail(1, 7, title=None, date="2025-04-01"),
            make_detail(1, 20, 2, 1, 2, date="2025-04-01T00:00:00+07:00"),
            make_detail(1, 21, members=[{"member_id": 9, "type": "CORE"}]),
            make_detail(1, 22, title="Show", code="first"),
            make_detail(1, 22, kind="EVENT", title="Event", code="second"),
            make_detail(
                1, 8, kind="EVENT", is_in_theater=False, title="Moved out", date="TBA"
            ),
            make_detail(1, 23, status=404),
            make_detail(1, 24),
        ]
        codes = [f"C{n}" for n in (1, 2, 3, 4, 5, 6, 7, 20, 21, 22, 23)]
        base_dir = tmp_path_factory.mktemp("rules")
        write_tables(
            base_dir,
            shows=[show(n) for n in range(1, 8)] + [show(8, kind="EVENT")],
            members=[make_member(m) for m in (1, 2, 3, 4)],
            show_members=links(2, 3)
            + links(3, 4)
            + links(4, 1, 2)
            + links(5, 1)
            + links(6, 1, 2),
            listing_responses=[
                make_listing(1, "C22", "C8", kind="EVENT"),
                make_listing(1, "", None, *codes),
                make_listing(1, "C24", month=4, status=500),
                make_listing(1, month=5, body='{"data":null}'),
                make_listing(
                    1, month=6, body='{"data":[{"reference_code":"C24"}]},1] junk'
                ),
            ],
            detail_responses=details,
        )
        tables = Tables(spark, str(base_dir))
        job = start(tables, base_dir)
        job.run(tables.listings, tables.details)
        return collect_job_outputs(job)

    def test_shows(self, synced):
        assert synced["shows"] == multiset(
            *(show(n) for n in range(1, 7)),
            show(7, None, parse_utc("2025-04-01")),
            show(8, kind="EVENT"),
            show(20, date=parse_utc("2025-03-31T17:00")),
            show(22, "Event", kind="EVENT", code="first"),
        )

    def test_members_are_upserted_only_when_roster_changes(self, synced):
        guests = (4, "New4", "GUEST"), (5, "New5", "GUEST")
        assert synced["members"] == multiset(
            make_member(1), make_member(2), make_member(3), *guests
        )

    def test_missing_roster_deletes_links_but_null_roster_preserves_them(self, synced):
        unchanged_links = links(2, 3) + links(5, 1) + links(6, 1, 2)
        assert synced["show_members"] == multiset(
            *unchanged_links, *links(3, 4, 5), *links(20, 1, 2)
        )

    def test_rejects(self, synced):
        assert {row[-3:] for row in synced["rejects"]} == {
            (7, "C5", "bad_roster"),
            (11, "C21", "bad_roster"),
            (13, "C23", "fetch_failed"),
            (0, None, "bad_listing"),
        }
        assert {row[2] for row in synced["rejects"] if row[-1] == "bad_listing"} == {
            5,
            6,
        }

    def test_messages(self, synced):
        assert [content for _, _, content in sorted(synced["outbox"])] == [
            "**[NEW DATA]** Schedules added this sync:\n"
            "- 2025-04: 1 new schedules\n- 2025-03: 1 new schedules",
            "**[UPDATE] SHOW C3 (Gala)**\n- Members Added (IDs): {5}",
            "**[UPDATE] SHOW C4 (Gala)**\n- Members Removed (IDs): {1, 2}",
            "**[UPDATE] SHOW C7 (None)**\n- Title: `Gala` -> `None`\n"
            "- Date: `2025-03-05T17:00:00+00:00` -> `2025-04-01`",
            "**[UPDATE] EVENT second (Event)**\n- Title: `Show` -> `Event`",
        ]

    def test_files_are_partitioned_by_utc_month(self, synced):
        ids = {
            month: [fields[0] for fields in tuples]
            for month, tuples in synced["files"].items()
        }
        assert ids == {"2025-03": [1, 2, 3, 4, 5, 6, 8, 22, 20], "2025-04": [7]}


def test_incremental_runs_with_failures_and_reruns_match_single_batch(
    spark, awkward_dir, tmp_path, monkeypatch
):
    tables = Tables(spark, awkward_dir)
    baseline_job = start(tables, tmp_path / "unbroken")
    baseline_job.run(tables.listings, tables.details)

    def run_up_to(max_run_id: int) -> SyncJob:
        job = start(tables, tmp_path / "broken")
        job.run(tables.listings.filter(F.col("run_id") <= max_run_id), tables.details)
        return job

    def run_with_failure(target, attribute: str, max_run_id: int) -> None:
        def raise_interrupted(*_, **__):
            raise InterruptedError

        with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
            patcher.setattr(target, attribute, raise_interrupted)
            run_up_to(max_run_id)

    job = run_up_to(15)
    outputs_before_failure = collect_job_outputs(job)
    run_with_failure(PendingVersion, "commit", 30)
    assert collect_job_outputs(job) == outputs_before_failure

    run_up_to(35)
    run_with_failure(publish, "write_months", 99)
    assert collect_job_outputs(run_up_to(99)) == collect_job_outputs(baseline_job)

    def get_file_mtimes() -> dict:
        return {
            path: path.stat().st_mtime_ns for path in (tmp_path / "broken").rglob("*")
        }

    mtimes_before_rerun = get_file_mtimes()
    run_up_to(99)
    assert get_file_mtimes() == mtimes_before_rerun


def test_publish_requires_notified_change_and_writes_only_stale_months(
    make_tables, tmp_path
):
    dates = {1: "2025-01-10", 2: "2025-02-10", 3: "2025-03-10", 4: "2025-04-10"}
    tables = make_tables(
        shows=[show(n, date=parse_utc(date)) for n, date in dates.items()],
        show_members=links(4, 9),
        listing_responses=[
            make_listing(1, "C1"),
            make_listing(2, "C2", kind="EVENT"),
            make_listing(3, "C3"),
        ],
        detail_responses=[
            make_detail(1, 1, date=dates[1], title="Renamed"),
            make_detail(2, 2, date=dates[2], kind="EVENT"),
            make_detail(3, 3, 9, date="2025-05-10"),
        ],
    )
    job = start(tables, tmp_path)

    def sync_and_publish(run_id: int) -> list[str]:
        job.finish(
            job.begin(tables.listings.filter(F.col("run_id") == run_id), tables.details)
        )
        return job.publish()

    assert sync_and_publish(1) == ["2025-01", "2025-02", "2025-03", "2025-04"]
    assert sync_and_publish(2) == []
    assert sync_and_publish(3) == ["2025-02", "2025-03", "2025-04", "2025-05"]
    assert {
        month: [t[4:] for t in tuples] for month, tuples in published(tmp_path).items()
    } == {
        "2025-01": [["S", []]],
        "2025-02": [["E", []]],
        "2025-03": [],
        "2025-04": [["S", [9]]],
        "2025-05": [["S", [9]]],
    }


def test_run_month_with_custom_roster_field(make_tables, tmp_path):
    roster = [{"member_id": 5, "name": "M5", "type": "CORE"}]
    tables = make_tables(
        listing_responses=[make_listing(1, "C1"), make_listing(1, "C2", month=4)],
        detail_responses=[
            make_detail(1, 1, 99, troupe=roster),
            make_detail(1, 2, troupe=roster),
        ],
    )
    job = start(tables, tmp_path, roster_field="troupe")
    job.run_month(tables.listings, tables.details, 2025, 3)
    assert collect_rows(job.store.latest().table("show_members")) == multiset((1, 5))


def test_resumed_backfill_skips_finished_months(make_tables, tmp_path):
    tables = make_tables(
        listing_responses=[
            make_listing(9, "C1", month=2),
            make_listing(1, "C1", month=3),
        ],
        detail_responses=[
            make_detail(9, 1, title="February"),
            make_detail(1, 1, title="March"),
        ],
    )
    job = SyncJob(open_seeded_store(tables, str(tmp_path)))

    job.backfill(tables.listings, tables.details, last=(2025, 2))
    assert job.store.latest().notes["finished_months"] == [[2025, 2]]
    job.backfill(tables.listings, tables.details)

    version = job.store.latest()
    assert version.notes["finished_months"] == [[2025, 2], [2025, 3]]
    assert collect_rows(version.table("shows")) == multiset(show(1, "March"))
    assert version.log("items").count() == 2
    assert version.log("outbox").isEmpty()


def test_republish_skips_month_with_no_net_change(spark, make_tables, tmp_path):
    tables = make_tables(
        shows=[show(1), show(2, date=parse_utc("2025-01-10"))],
        detail_records=[
            record(1, 1, title="B"),
            record(2, 1),
            record(3, 2, date="2025-02-10"),
        ],
    )
    changes_df = republish_changed_months(spark, tables.folder, str(tmp_path))
    assert collect_rows(changes_df) == multiset(
        ("2025-01", 0, 1, 0, 0), ("2025-02", 1, 0, 0, 1)
    )
    schedule_counts = {
        month: len(tuples) for month, tuples in published(tmp_path).items()
    }
    assert schedule_counts == {"2025-01": 0, "2025-02": 1}
