"""Detect new and late-arriving data using the store's logs of previous batches.

Every log scan starts at the batch's minimum run or record id. In-order input therefore reads no
log data, and late input reads only as far back as that id.
"""

from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callboard.functions.schedules import detail_endpoint, is_accepted
from callboard.operators.changes import NEW
from callboard.operators.listings import item_position
from callboard.schemas import CAST, DETAIL_KEY, ITEM_KEY
from callboard.sinks.versions import Version
from callboard.workspace import checkpoint


@dataclass(frozen=True)
class IncomingBatch:
    """A non-empty batch with its row count and its minimum and maximum run or record id."""

    rows: DataFrame
    count: int
    first: int
    last: int


def summarize_batch(
    rows: DataFrame, id_col: str, copies: str | None = None
) -> IncomingBatch | None:
    """Return the batch with its row count and id range, or None if it is empty.

    For pre-aggregated input, ``copies`` names the column holding each group's row count.
    """
    count_expr = F.sum(copies) if copies else F.count("*")
    count, min_id, max_id = rows.agg(count_expr, F.min(id_col), F.max(id_col)).first()
    return IncomingBatch(rows, count, min_id, max_id) if count else None


def find_unlogged_rows(
    rows: DataFrame, key_cols: list[str], version: Version, log_name: str
) -> IncomingBatch | None:
    """Return the rows whose key is not yet in the log, including duplicates."""
    incoming = summarize_batch(rows, key_cols[0])
    if incoming is None or not version.log_folders(log_name, since=incoming.first):
        return incoming
    new_keys = (
        rows.groupBy(*key_cols)
        .count()
        .join(version.log(log_name, incoming.first), key_cols, "left_anti")
    )
    unlogged = summarize_batch(checkpoint(new_keys), key_cols[0], copies="count")
    if unlogged is None:
        return None
    if unlogged.count == incoming.count:
        # The batch is late but entirely new, so a semi join would only drop rows with null keys.
        return replace(unlogged, rows=rows.dropna(subset=key_cols))
    # The range filter is pushed down to the scan, which skips response bodies from earlier days.
    in_range = rows.filter(F.col(key_cols[0]).between(unlogged.first, unlogged.last))
    return replace(unlogged, rows=in_range.join(unlogged.rows, key_cols, "left_semi"))


def find_newly_answered_items(
    version: Version, responses: DataFrame
) -> IncomingBatch | None:
    """Return the listing items that were awaiting a response and now have one in ``responses``."""
    batch = (
        summarize_batch(responses, "run_id") if version.log_folders("items") else None
    )
    if batch is None or not version.log_folders("items", since=batch.first):
        return None
    # An item is logged when it becomes pending, and again under the same non-null key if retried.
    is_keyed_retry = reduce(and_, map(F.isnotnull, ITEM_KEY), F.col("is_retry"))
    retryable_items = (
        version.log("items", batch.first)
        .filter(F.isnull("status") | is_keyed_retry)
        .withColumn("endpoint", detail_endpoint("schedule_type"))
        .join(responses.select(*DETAIL_KEY), DETAIL_KEY)
        .groupBy(*ITEM_KEY, "reference_code", "endpoint")
        .agg(F.count_if(is_keyed_retry).alias("retries"))
        .filter("retries = 0")
        .drop("retries")
    )
    return summarize_batch(checkpoint(retryable_items), "run_id")


@dataclass(frozen=True)
class LaterBatches:
    """Newer batches that were applied before a late-arriving batch.

    ``spans`` holds the ``oldest`` and ``newest`` accepted position per schedule. ``journal`` holds
    the resulting changes, each with its ``position`` and the roster it wrote.
    """

    spans: DataFrame
    journal: DataFrame

    def newest_positions(self) -> DataFrame:
        """Return the ``newest`` applied item or record position for each schedule."""
        return self.spans.select("schedule_id", "newest")

    def earlier_codes(self, accepted: DataFrame) -> DataFrame:
        """Return the ``code`` of shows these batches inserted whose earliest item arrived late."""
        oldest_positions = self.spans.select("schedule_id", "oldest")
        return checkpoint(
            accepted.groupBy("schedule_id")
            .agg(F.min(F.struct("position", "code")).alias("first"))
            .join(oldest_positions, "schedule_id")
            .filter("first.position < oldest")
            .join(
                self.journal.filter(F.col("change_kind") == NEW),
                "schedule_id",
                "left_semi",
            )
            .select("schedule_id", "first.code")
        )


def find_later_item_batches(version: Version, min_run_id: int) -> LaterBatches | None:
    """Return the listing batches applied from ``min_run_id`` on, or None for in-order input."""
    if not version.log_folders("items", since=min_run_id):
        return None
    items = version.log("items", min_run_id).filter(is_accepted())
    applied = items.select("schedule_id", item_position().alias("position"))
    return LaterBatches(
        _position_ranges(applied),
        _read_journal(version, "journal", min_run_id, item_position()),
    )


def find_later_record_batches(
    version: Version, min_record_id: int
) -> LaterBatches | None:
    """Return the record batches applied from ``min_record_id`` on, or None for in-order input."""
    if not version.log_folders("records", since=min_record_id):
        return None
    records = version.log("records", min_record_id).filter(is_accepted())
    applied = records.select("schedule_id", F.col("record_id").alias("position"))
    journal = _read_journal(
        version, "record_journal", min_record_id, F.struct("record_id")
    )
    return LaterBatches(_position_ranges(applied), journal)


def without_superseded(rows: DataFrame, position: str = "position") -> DataFrame:
    """Keep rows whose position is after ``newest``, or whose ``newest`` is null."""
    return rows.filter(F.isnull("newest") | (F.col(position) > F.col("newest"))).drop(
        "newest"
    )


def _position_ranges(applied: DataFrame) -> DataFrame:
    """Compute each schedule's minimum and maximum applied position in one pass over the log."""
    bounds = F.min("position").alias("oldest"), F.max("position").alias("newest")
    return checkpoint(applied.groupBy("schedule_id").agg(*bounds))


def _read_journal(
    version: Version, log_name: str, since: int, position: Column
) -> DataFrame:
    """Read a journal, including the stored roster columns that its default schema omits."""
    schema = f"{version.store.logs[log_name]}, roster_replaced boolean, members {CAST}"
    changes = version.store.read(schema, version.log_folders(log_name, since))
    return changes.withColumn("position", position)
