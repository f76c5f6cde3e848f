import shutil
from dataclasses import replace

import pytest

from callboard.filesystem import FileSystem
from callboard.jobs.restore import restore_from_archive
from callboard.jobs.retention import expire_versions
from callboard.jobs.store import (
    InvalidStateError,
    open_seeded_store,
    snapshot_state,
    open_state_store,
)
from callboard.operators.archive import parse_monthly_files
from callboard.operators.merge import DELETED
from callboard.sinks import versions
from callboard.sinks.versions import ConcurrentCommitError, KeyedTable, VersionedStore
from tests.support import (
    DEFAULT_FETCHED_AT,
    multiset,
    links,
    make_member,
    collect_rows,
    show,
)

SCHEMA = "key int, value string"


def open_store(spark, root) -> VersionedStore:
    return VersionedStore(
        spark, str(root), {"table": KeyedTable(SCHEMA, ["key"])}, {"log": SCHEMA}
    )


def write(store: VersionedStore, *rows: tuple) -> versions.PendingVersion:
    """Return a pending version that upserts and logs the rows. A null value deletes its key."""
    df = store.spark.createDataFrame(list(rows), SCHEMA).coalesce(1)
    pending = store.latest().draft()
    pending.upsert("table", df.withColumn(DELETED, df.value.isNull()))
    pending.append("log", df)
    return pending


def session_with_range_size(spark, range_bytes: int):
    session = spark.newSession()
    session.conf.set(versions.RANGE_BYTES_SETTING, str(range_bytes))
    return session


@pytest.mark.parametrize(("range_bytes", "split"), [(1 << 20, False), (40, True)])
def test_range_partitioning_does_not_change_read_results(
    spark, tmp_path, range_bytes, split
):
    store = open_store(session_with_range_size(spark, range_bytes), tmp_path)
    write(store, (1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")).commit()
    write(store, (1, "f"), (2, None), (3, None)).commit()
    write(store, (3, "g"), (4, "h")).commit()

    latest = store.latest()
    assert bool(latest.ranges("table").bounds) == split
    assert collect_rows(latest.table("table")) == multiset(
        (1, "f"), (3, "g"), (4, "h"), (None, "e")
    )
    assert latest.log("log").count() == 10
    assert collect_rows(store.version(2).table("table")) == multiset(
        (1, "f"), (None, "e")
    )


def test_batch_io_is_limited_to_affected_ranges_regardless_of_history(spark, tmp_path):
    store = open_store(session_with_range_size(spark, 16_000), tmp_path)

    def upsert(keys_df, value: str) -> int:
        """Upsert the value for the given keys and return the number of bytes written."""
        previous = store.latest()
        pending = previous.draft()
        pending.upsert(
            "table", keys_df.selectExpr("int(id) AS key", f"'{value}' AS value")
        )
        return sum(map(store.size, pending.commit().folders() - previous.folders()))

    full_load_bytes = upsert(store.spark.range(20_000), "first")
    lookup_keys_df = store.spark.range(7_000, 7_010).toDF("key")
    assert len(store.latest().table("table", lookup_keys_df).inputFiles()) <= 2
    assert len(store.latest().table("table").inputFiles()) == 40

    batch_bytes = [
        upsert(store.spark.range(n * 390, n * 390 + 10, 1, 1), "later")
        for n in range(50)
    ]
    assert max(batch_bytes) < 2.5 * batch_bytes[1] < full_load_bytes / 5
    assert collect_rows(
        store.latest().table("table").groupBy("value").count()
    ) == multiset(("first", 19_500), ("later", 500))


def test_log_read_starts_at_first_batch_reaching_requested_run(spark, tmp_path):
    store = open_store(spark, tmp_path)
    for run_id in (1, 5, 2):
        pending = store.latest().draft()
        pending.append("log", spark.sql(f"SELECT {run_id} AS key"), up_to=run_id)
        pending.commit()
    assert collect_rows(store.latest().log("log", since=3).select("key")) == multiset(
        (5,), (2,)
    )
    assert store.latest().log("log", since=6).inputFiles() == []


def test_unused_paths_lists_everything_not_needed_by_retained_versions(spark, tmp_path):
    store = open_store(session_with_range_size(spark, 40), tmp_path / "store")
    write(store, (1, "a"), (2, "b"), (3, "c")).commit()
    write(store, (1, "abandoned"))
    write(store, (1, "d")).commit()
    retained = write(store, (1, "e")).commit()
    write(store, (1, "in progress"))

    unused_paths = set(store.unused_paths([retained]))

    def ignore_unused(folder: str, names: list[str]) -> list[str]:
        return [name for name in names if f"{folder}/{name}" in unused_paths]

    pruned_store = open_store(
        spark, shutil.copytree(store.root, tmp_path / "rest", ignore=ignore_unused)
    )
    assert collect_rows(pruned_store.latest().table("table")) == multiset(
        (1, "e"), (2, "b"), (3, "c")
    )
    assert pruned_store.latest().log("log").count() == 5
    assert pruned_store.unused_paths([pruned_store.latest()]) == []
    remaining_df = spark.read.parquet(
        *map(str, (tmp_path / "rest").glob("data/*/table/range*"))
    )
    assert {row.value for row in remaining_df.collect()} == {
        "b",
        "c",
        "e",
        "in progress",
    }


def test_expiry_deletes_only_unreferenced_files_written_by_current_run(spark, tmp_path):
    write(open_store(spark, tmp_path), (1, "earlier run")).commit()
    store = open_store(spark, tmp_path)
    write(store, (2, "abandoned"))
    write(store, (2, "old")).commit()
    write(store, (2, "kept")).commit()
    pending = write(store, (3, "next"))

    (retained,) = expire_versions(store, 1)

    assert collect_rows(retained.table("table")) == multiset(
        (1, "earlier run"), (2, "kept")
    )
    assert retained.log("log").count() == 3
    assert all("/00000001" in path for path in store.unused_paths([retained]))
    assert store.version(1).table("table").count() == 1
    with pytest.raises(FileNotFoundError, match="version 2 .* has expired"):
        store.version(2)
    paths_after_expiry = set(tmp_path.rglob("*"))
    assert (expire_versions(store, 1), set(tmp_path.rglob("*"))) == (
        [retained],
        paths_after_expiry,
    )
    assert pending.commit().table("table").count() == 3


def test_only_one_concurrent_writer_creates_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(FileSystem, "exists", lambda *_: False)
    fs = FileSystem(spark, str(tmp_path))
    path = tmp_path / "with space 100%"
    fs.create_whole(str(path), "first")
    with pytest.raises(FileExistsError):
        fs.create_whole(str(path), "second")
    assert [(path, "first")] == [
        (entry, entry.read_text()) for entry in tmp_path.iterdir()
    ]


def test_uncommitted_writes_are_invisible_and_first_commit_wins(spark, tmp_path):
    store = open_store(spark, tmp_path / "store")
    first = write(store, (1, "first"))
    second = write(store, (1, "second"))
    assert store.latest().table("table").isEmpty()

    second.commit()
    with pytest.raises(ConcurrentCommitError):
        first.commit()

    copy = open_store(
        spark, shutil.copytree(tmp_path / "store", tmp_path / "copy")
    ).latest()
    assert (
        collect_rows(copy.table("table"))
        == collect_rows(copy.log("log"))
        == multiset((1, "second"))
    )
    assert all("/copy/" in path for path in copy.table("table").inputFiles())


@pytest.mark.parametrize(
    ("rows", "message"),
    [
        ({"shows": [show(1), show(1)]}, "shows has 2 row"),
        ({"members": [make_member(None)]}, "member_id None"),
    ],
)
def test_snapshot_rejects_duplicate_or_null_keys(
    spark, make_tables, tmp_path, rows, message
):
    store = open_state_store(spark, str(tmp_path))
    with pytest.raises(InvalidStateError, match=message):
        snapshot_state(store, make_tables(**rows).state)
    assert store.latest().number == 0


def test_restore_inserts_only_missing_shows_and_is_idempotent(make_tables, tmp_path):
    # Synthetic data; the last tuple is intentionally malformed.
    content = (
        '{"schedules":[[1,"X","Old",0,"S",[9]],[2,"Y","Lost",60,"E",[5,4,5]],[3]]}'
    )
    tables = make_tables(
        shows=[show(1)],
        show_members=links(1, 1) + links(2, 8),
        schedule_files=[("t/2023-01.json", DEFAULT_FETCHED_AT, content)],
    )
    store = open_seeded_store(tables, str(tmp_path))

    first_restore = restore_from_archive(
        store, parse_monthly_files(tables.schedule_files)
    )
    second_restore = restore_from_archive(
        store, parse_monthly_files(tables.schedule_files)
    )

    assert collect_rows(first_restore.table("shows").select("title")) == multiset(
        ("Gala",), ("Lost",)
    )
    assert collect_rows(first_restore.table("show_members")) == multiset(
        (1, 1), (2, 4), (2, 5)
    )
    assert collect_rows(first_restore.log("quarantine")) == multiset(
        ("t/2023-01.json", 3, "unsound_tuple")
    )
    assert (
        replace(second_restore, number=first_restore.number, logs=first_restore.logs)
        == first_restore
    )
