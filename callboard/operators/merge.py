"""Reduce ordered records to the net writes for each table and apply them as upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.functions.rosters import ids_or_empty
from callboard.operators.skew import prepare_key_filter

DELETED = "_deleted"

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


def upsert(
    table: DataFrame, writes: DataFrame, key: Sequence[str], *, large: bool = False
) -> DataFrame:
    """Replace all rows for each key in ``writes``, leaving other rows unchanged.

    ``writes`` may have a boolean ``DELETED`` column marking tombstones, which delete their key.
    For a ``large`` table, the written keys are gathered first to avoid sorting the table's rows.
    """
    keys = writes.select(*key)
    unchanged = table.join(
        prepare_key_filter(keys) if large else keys, list(key), "left_anti"
    )
    return unchanged.unionByName(live_rows(writes)).select(*table.columns)


def live_rows(writes: DataFrame) -> DataFrame:
    """Filter out tombstones and drop the ``DELETED`` column, if present."""
    return (
        writes.filter(~F.col(DELETED)).drop(DELETED)
        if DELETED in writes.columns
        else writes
    )


def show_writes(feed: DataFrame) -> DataFrame:
    """Return the final show row for each schedule in a change feed.

    Title, date and type come from the latest record. The code is set on insert only: an existing
    schedule keeps its stored code, even if null, and a new one uses the code of its first record.
    """
    return _to_show_rows(_aggregate_first_and_last(feed, "is_stored", "stored_code"))


def show_writes_from_records(records: DataFrame, shows: DataFrame) -> DataFrame:
    """Like :func:`show_writes`, but computed from accepted records without a change feed."""
    stored = shows.selectExpr(
        "schedule_id", "true AS is_stored", "reference_code AS stored_code"
    )
    return _to_show_rows(
        _aggregate_first_and_last(records).join(stored, "schedule_id", "left")
    )


def with_codes(shows: DataFrame, codes: DataFrame) -> DataFrame:
    """Overwrite ``reference_code`` for shows that have a non-null ``code`` in ``codes``."""
    joined = shows.join(codes, "schedule_id", "left")
    return joined.withColumn(
        "reference_code", F.coalesce("code", "reference_code")
    ).drop("code")


def member_writes(feed: DataFrame, applied_feed: DataFrame | None = None) -> DataFrame:
    """Return each member's latest cast entry among the feed rows that replace a roster.

    For a late-arriving ``feed``, ``applied_feed`` holds the changes merged ahead of it. Members
    already written from a later position are excluded to preserve their newer name and type.
    """
    writes = _get_latest_member_entries(feed)
    if applied_feed is not None:
        applied = _get_latest_member_entries(applied_feed).selectExpr(
            "member_id AS known", "position AS newest"
        )
        writes = writes.join(
            applied, F.expr("member_id = known AND position < newest"), "left_anti"
        )
    return writes.select("member_id", "last.*")


def roster_writes(feed: DataFrame) -> DataFrame:
    """Return the latest ``member_ids`` for each schedule whose roster the feed replaces."""
    latest_ids = F.max_by("member_ids", "position").alias("member_ids")
    return feed.filter("roster_replaced").groupBy("schedule_id").agg(latest_ids)


def build_link_writes(rosters: DataFrame) -> DataFrame:
    """Explode rosters into link table writes; an empty roster deletes its schedule's links."""
    links = rosters.select(
        "schedule_id", F.explode_outer("member_ids").alias("member_id")
    )
    return links.withColumn(DELETED, F.isnull("member_id"))


def compute_net_row_changes(table: DataFrame, writes: DataFrame, key: str) -> DataFrame:
    """Return the writes that change the table, each with its ``operation``: insert or update."""
    values = F.struct(*(column for column in table.columns if column != key))
    operation = F.when(F.isnull("stored"), INSERT).when(
        values != F.col("stored"), UPDATE
    )
    return (
        writes.join(table.select(key, values.alias("stored")), key, "left")
        .select(*table.columns, operation.alias("operation"))
        .filter(F.isnotnull("operation"))
    )


def compute_net_link_changes(
    stored_rosters: DataFrame, rosters: DataFrame
) -> DataFrame:
    """Return the link inserts and deletes needed to apply each roster in ``rosters``."""
    stored = stored_rosters.withColumnRenamed("member_ids", "stored_ids")
    old = ids_or_empty("stored_ids")
    new = F.col("member_ids")
    ids_by_operation = F.create_map(
        F.lit(INSERT), F.array_except(new, old), F.lit(DELETE), F.array_except(old, new)
    )
    return (
        rosters.join(stored, "schedule_id", "left")
        .select("schedule_id", F.explode(ids_by_operation).alias("operation", "ids"))
        .select("schedule_id", F.explode("ids").alias("member_id"), "operation")
    )


def _get_latest_member_entries(feed: DataFrame) -> DataFrame:
    roster_changes = feed.filter("roster_replaced")
    entries = roster_changes.select(
        "position", F.posexplode("members").alias("place", "entry")
    )
    latest = F.max_by(
        F.struct("entry.name", "entry.member_type"), F.struct("position", "place")
    )
    return entries.groupBy("entry.member_id").agg(
        latest.alias("last"), F.max("position").alias("position")
    )


def _aggregate_first_and_last(records: DataFrame, *group_columns: str) -> DataFrame:
    values = F.struct("title", "show_date", F.col("schedule_type").alias("event_type"))
    return records.groupBy("schedule_id", *group_columns).agg(
        F.min_by("code", "position").alias("first_code"),
        F.max_by(values, "position").alias("last"),
    )


def _to_show_rows(aggregated: DataFrame) -> DataFrame:
    code_expr = "if(is_stored, stored_code, first_code) AS reference_code"
    return aggregated.selectExpr("schedule_id", code_expr, "last.*")
