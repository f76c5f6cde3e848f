"""Versioned storage for the three state tables and the logs written by each merge."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard import schemas
from callboard.operators.skew import (
    prepare_key_filter,
    count_rows_from_metadata,
    get_shuffle_partitions,
)
from callboard.sinks.versions import PendingVersion, KeyedTable, Version, VersionedStore
from callboard.sources.tables import Tables
from callboard.state import LINKS_PER_TASK, State
from callboard.workspace import run_concurrently, save

STATE_TABLES = {
    "shows": KeyedTable(schemas.SHOWS, ["schedule_id"]),
    "members": KeyedTable(schemas.MEMBERS, ["member_id"]),
    # Links are written a whole roster at a time, so they are keyed by schedule.
    "show_members": KeyedTable(schemas.SHOW_MEMBERS, ["schedule_id"]),
}

# Links to unknown members, keyed by member so a new member's shows are found without a full scan.
UNRESOLVED_LINKS = {"unresolved_links": KeyedTable(schemas.SHOW_MEMBERS, ["member_id"])}

_ITEM_FIELDS = f"{schemas.LISTING_KEY_FIELDS}, item_no int"
_RECORD_FIELDS = "record_id bigint, run_id bigint, schedule_type string"
STATE_LOGS = {
    "listings": f"{schemas.LISTING_KEY_FIELDS}, site_id bigint, readable boolean",
    "items": f"{_ITEM_FIELDS}, reference_code string, outcome string, schedule_id bigint, status int, "
    "is_retry boolean",
    "journal": f"{_ITEM_FIELDS}, schedule_id bigint, change_kind string",
    "rejects": f"{_ITEM_FIELDS}, reference_code string, reason string",
    "records": "record_id bigint, schedule_id bigint, outcome string",
    "record_journal": f"{_RECORD_FIELDS}, schedule_id bigint, change_kind string, code string, "
    "title string, version int",
    "record_rejects": f"{_RECORD_FIELDS}, code string, reason string",
    "outbox": "version int, run_id bigint, message_no int, content string, record_id bigint",
    "retired": f"{schemas.SHOWS}, member_ids array<bigint>, reason string, last_run_id bigint, "
    "evidence_run_id bigint",
    "restored": "schedule_id bigint",
    "quarantine": "file_path string, tuple_no int, reason string",
}


class InvalidStateError(ValueError):
    """Raised when a table has a null or duplicate primary key."""


def open_state_store(spark: SparkSession, root: str) -> VersionedStore:
    """Open the store at ``root``, which need not exist yet."""
    return VersionedStore(spark, root, STATE_TABLES | UNRESOLVED_LINKS, STATE_LOGS)


def read_state(version: Version, batch: DataFrame | None = None) -> State:
    """Read the state tables as of ``version``, filtered to the schedules in ``batch`` if given."""
    if batch is not None:
        batch = prepare_key_filter(batch.select("schedule_id"))
    shows = version.table("shows", batch)
    links = version.table("show_members", batch)
    max_links = count_rows_from_metadata(links)
    session_capacity = LINKS_PER_TASK * get_shuffle_partitions(version.store.spark)
    if batch is not None and max_links and max_links > session_capacity:
        # Use an exact link count instead: over-partitioning would force a reshuffle of the batch.
        max_links = None
    return State(shows, version.table("members"), links, max_links)


def open_seeded_store(tables: Tables, root: str) -> VersionedStore:
    """Open the store at ``root``, seeding a new one from ``tables`` without copying the data."""
    store = open_state_store(tables.spark, root)
    store.start_from(**{name: tables.path(name) for name in STATE_TABLES})
    return store


def snapshot_state(store: VersionedStore, state: State) -> Version:
    """Copy the three state tables unchanged into a new version.

    Keys are validated on the copy, so a slow or changing source is read only once. If ``shows``
    or ``members`` has a null or duplicate id, nothing is committed.
    """
    draft = store.latest().draft()
    run_concurrently(
        store.spark,
        partial(_copy_and_validate_keys, draft, "shows", state.shows),
        partial(_copy_and_validate_keys, draft, "members", state.members),
        partial(draft.overwrite, "show_members", state.links),
    )
    draft.notes.clear()
    return draft.commit()


def unload(version: Version, destination: Tables) -> None:
    """Write a version's tables and logs as plain Parquet, for queries and other tools to read."""
    datasets = {name: version.table(name) for name in STATE_TABLES}
    datasets |= {name: version.log(name) for name in version.logs}
    writes = (
        partial(save, df, destination.path(name)) for name, df in datasets.items()
    )
    run_concurrently(destination.spark, *writes)


def _copy_and_validate_keys(draft: PendingVersion, name: str, rows: DataFrame) -> None:
    (key,) = STATE_TABLES[name].key
    key_counts = draft.overwrite(name, rows).groupBy(key).count()
    violation = key_counts.filter(F.isnull(key) | (F.col("count") > 1)).first()
    if violation is not None:
        raise InvalidStateError(
            f"{name} has {violation['count']} row(s) with {key} {violation[key]}"
        )
