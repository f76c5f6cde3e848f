"""Merge a batch of accepted records into a store, or preview the resulting changes."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.functions.schedules import is_rejected
from callboard.jobs.arrivals import (
    IncomingBatch,
    find_later_record_batches,
    find_unlogged_rows,
    without_superseded,
)
from callboard.jobs.publish import (
    changed_dates,
    record_changed_dates,
    publish_if_pending,
)
from callboard.jobs.store import read_state
from callboard.operators import merge
from callboard.operators.changes import effective_changes, record_feed
from callboard.operators.export import DEFAULT_CALENDAR, ExportCalendar
from callboard.operators.messages import build_outbox
from callboard.operators.records import (
    PROCESSING_ORDER,
    filter_accepted_records,
    validate_records,
    get_rejected_records,
    with_schedule_id,
)
from callboard.sinks.versions import PendingVersion, Version, VersionedStore
from callboard.state import State
from callboard.workspace import checkpoint, materialize, run_concurrently, save

_ROW_KEYS = {
    "shows": ["schedule_id"],
    "members": ["member_id"],
    "show_members": ["schedule_id", "member_id"],
}


def build_merge_actions(
    draft: PendingVersion,
    changes: DataFrame,
    calendar: ExportCalendar,
    code_corrections: DataFrame | None = None,
    later_changes: DataFrame | None = None,
) -> list[Callable[[], None]]:
    """Build the independent write actions that apply a feed's materialized, effective ``changes``.

    ``code_corrections`` updates the ``code`` of stored shows without triggering a message or export.
    ``later_changes`` holds changes applied before a late feed; their member entries may be newer.
    """
    shows, dates = merge.show_writes(changes), changed_dates(changes)
    if code_corrections is not None:
        shows_to_correct = checkpoint(draft.parent.table("shows", code_corrections))
        shows = merge.with_codes(
            merge.upsert(shows_to_correct, shows, ["schedule_id"]), code_corrections
        )
        dates = dates.unionByName(
            shows_to_correct.select("show_date", F.lit(False).alias("owed"))
        )

    def upsert_members() -> None:
        member_ids = changes.select(F.explode("members.member_id").alias("member_id"))
        stored = draft.parent.rows_around("members", member_ids)
        net_changes = merge.compute_net_row_changes(
            stored, merge.member_writes(changes, later_changes), "member_id"
        )
        draft.upsert("members", net_changes.drop("operation"))

    return [
        upsert_members,
        lambda: draft.upsert("shows", shows),
        lambda: draft.upsert(
            "show_members", merge.build_link_writes(merge.roster_writes(changes))
        ),
        lambda: record_changed_dates(draft, dates, calendar),
    ]


def append_messages(draft: PendingVersion, changes: DataFrame, *subject: str) -> None:
    """Append a batch's messages to the outbox with their commit version, so a sender can resume."""
    draft.append(
        "outbox",
        build_outbox(changes, *subject).withColumn("version", F.lit(draft.number)),
    )


def apply_records(
    store: VersionedStore,
    records: DataFrame,
    calendar: ExportCalendar = DEFAULT_CALENDAR,
    output: str | None = None,
    order: Sequence[str] = PROCESSING_ORDER,
) -> Version:
    """Merge decoded records, log rejected ones and queue messages in a single commit.

    Then publish to ``output`` if it is set and an export is pending. Records processed by an
    earlier version are skipped, so the call is idempotent and can be restarted at any point.

    Batches may arrive out of order: a record older than the latest one applied to its schedule
    changes no values and sends no message. Callers that pass a custom ``order`` must submit
    batches in that order.
    """
    version = store.latest()
    if batch := find_unlogged_rows(records, ["record_id"], version, "records"):
        version = _merge_records(version, batch, calendar, order)
    if output:
        publish_if_pending(store, output, calendar)
    return version


def write_change_sets(
    records: DataFrame, state: State, folder: str
) -> dict[str, DataFrame]:
    """Write, per table, the net operations that bring a copy of ``state`` up to date.

    Each row holds the new values and its ``operation``. Reverted changes produce no rows.
    """
    changes = materialize(
        _record_changes(records, state.restricted_to(with_schedule_id(records)))
    )
    stored = state.restricted_to(changes)
    shows = merge.show_writes(changes)
    members = merge.member_writes(changes)
    change_sets = {
        "shows": merge.compute_net_row_changes(stored.shows, shows, "schedule_id"),
        "members": merge.compute_net_row_changes(stored.members, members, "member_id"),
        "show_members": merge.compute_net_link_changes(
            stored.rosters(), merge.roster_writes(changes)
        ),
    }
    writes = (partial(save, df, f"{folder}/{name}") for name, df in change_sets.items())
    return dict(zip(change_sets, run_concurrently(records.sparkSession, *writes)))


def change_set_index(change_sets: dict[str, DataFrame]) -> DataFrame:
    """Return the ``table_name``, ``row_key`` and ``operation`` of every row in the change sets."""
    index_dfs = (
        df.select(
            F.lit(name).alias("table_name"),
            F.concat_ws(":", *_ROW_KEYS[name]).alias("row_key"),
            "operation",
        )
        for name, df in change_sets.items()
    )
    return reduce(DataFrame.unionByName, index_dfs)


def _merge_records(
    version: Version,
    batch: IncomingBatch,
    calendar: ExportCalendar,
    order: Sequence[str],
) -> Version:
    spark = version.store.spark
    draft = version.draft()
    records = with_schedule_id(batch.rows)
    later_batches = (
        find_later_record_batches(version, batch.first)
        if tuple(order) == PROCESSING_ORDER
        else None
    )
    # This log has few columns and holds only this batch, so steps that need no payload read it.
    outcomes = draft.append("records", _validate_records(records), up_to=batch.last)

    def append_journal() -> DataFrame:
        current_records = records
        if later_batches:
            joined = records.join(
                materialize(later_batches.newest_positions()), "schedule_id", "left"
            )
            current_records = without_superseded(joined, "record_id")
        feed = _record_changes(
            current_records, read_state(version, outcomes), order, census=outcomes
        )
        versioned_feed = feed.withColumn("version", F.lit(draft.number))
        return draft.append("record_journal", versioned_feed, up_to=batch.last)

    changes, code_corrections, _ = run_concurrently(
        spark,
        append_journal,
        lambda: (
            later_batches.earlier_codes(filter_accepted_records(records))
            if later_batches
            else None
        ),
        lambda: draft.append(
            "record_rejects", get_rejected_records(outcomes, are_judged=True)
        ),
    )
    queue_messages = partial(append_messages, draft, changes, "record_id")
    writes = build_merge_actions(
        draft,
        changes,
        calendar,
        code_corrections,
        later_batches and later_batches.journal,
    )
    run_concurrently(spark, queue_messages, *writes)
    return draft.commit()


def _validate_records(records: DataFrame) -> DataFrame:
    """Return each record's ``outcome``, with the reject log columns set only for rejected rows."""
    reject_cols = [
        F.when(is_rejected(), F.col(c)).alias(c)
        for c in ("run_id", "schedule_type", "code")
    ]
    return validate_records(records).select(
        "record_id", "schedule_id", "outcome", *reject_cols
    )


def _record_changes(
    records: DataFrame,
    state: State,
    order: Sequence[str] = PROCESSING_ORDER,
    census: DataFrame | None = None,
) -> DataFrame:
    passthrough_cols = ["run_id", "code", "date_text", "members"]
    return effective_changes(
        record_feed(records, state, *passthrough_cols, order=order, census=census)
    )
