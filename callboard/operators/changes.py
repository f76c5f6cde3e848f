"""Build the change feed: the changes each record would make if applied sequentially."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callboard.functions.dates import iso_text
from callboard.functions.rosters import join_ids
from callboard.operators.records import PROCESSING_ORDER, build_schedule_timelines
from callboard.operators.timelines import Timelines
from callboard.state import State

NEW = "new"
UPDATED = "updated"
UNCHANGED = "unchanged"

# Fields that trigger a notification when changed, as report name -> column name.
COMPARED_FIELDS = {"title": "title", "date": "show_date", "roster": "member_ids"}


def changed_fields() -> Column:
    """Return the names of the compared fields that differ from ``previous`` (null-safe)."""
    names = (
        F.when(F.expr(f"{column} IS DISTINCT FROM previous.{column}"), name)
        for name, column in COMPARED_FIELDS.items()
    )
    return F.array_compact(F.array(*names))


def triggers_notification() -> Column:
    """Return whether a change feed row triggers a message and an export."""
    return F.col("change_kind") != UNCHANGED


def added_ids() -> Column:
    """Return the member IDs added since the previous record, in ascending order."""
    return F.array_except("member_ids", "previous.member_ids")


def removed_ids() -> Column:
    """Return the member IDs removed since the previous record, in ascending order."""
    return F.array_except("previous.member_ids", "member_ids")


def with_stored_roster(schedules: Timelines, state: State) -> Timelines:
    """Add ``stored_ids`` to rows without a ``previous`` value; null if no links are stored."""
    rosters = state.rosters().withColumnRenamed("member_ids", "stored_ids")
    return schedules.with_lookup(rosters, only_where="previous IS NULL")


def change_feed(schedules: Timelines, state: State) -> DataFrame:
    """Compare each accepted record with its schedule's previous record, or else the stored state.

    Adds ``previous``, ``change_kind`` and the flags ``title_changed``, ``date_changed`` and
    ``roster_changed``, all false for a new record. Dates are compared as instants. Two more flags
    mark writes that do not trigger a notification: ``type_changed``, and ``roster_replaced``,
    which is also true for a new schedule whose cast differs from orphaned links with its ID.
    ``is_stored`` and ``stored_code`` describe the schedule as it was before the batch.
    """
    stored_shows = state.shows.selectExpr(
        "schedule_id", "struct(title, show_date, event_type, reference_code) AS stored"
    )
    schedules = schedules.with_previous(
        "title", "show_date", "schedule_type", "member_ids"
    )
    previous_exprs = {
        "is_stored": "stored IS NOT NULL",
        "stored_code": "stored.reference_code",
        "is_known": "stored IS NOT NULL OR previous IS NOT NULL",
        "previous": """coalesce(previous, struct(
            stored.title, stored.show_date, stored.event_type AS schedule_type,
            coalesce(stored_ids, array()) AS member_ids))""",
    }
    flag_exprs = {
        "title_changed": "is_known AND title IS DISTINCT FROM previous.title",
        "date_changed": "is_known AND show_date IS DISTINCT FROM previous.show_date",
        "roster_changed": "is_known AND member_ids != previous.member_ids",
        "type_changed": "is_known AND schedule_type IS DISTINCT FROM previous.schedule_type",
        "roster_replaced": "member_ids != previous.member_ids",
    }
    change_kind = f"""CASE
        WHEN NOT is_known THEN '{NEW}'
        WHEN title_changed OR date_changed OR roster_changed THEN '{UPDATED}'
        ELSE '{UNCHANGED}' END"""
    return (
        with_stored_roster(schedules.with_lookup(stored_shows), state)
        .rows()
        .withColumns({name: F.expr(sql) for name, sql in previous_exprs.items()})
        .withColumns({name: F.expr(sql) for name, sql in flag_exprs.items()})
        .withColumn("change_kind", F.expr(change_kind))
        .drop("stored", "stored_ids", "is_known")
    )


def record_feed(
    records: DataFrame,
    state: State,
    *columns: str,
    order: Sequence[str] = PROCESSING_ORDER,
    census: DataFrame | None = None,
) -> DataFrame:
    """Build the change feed for a batch of decoded records, passing through ``columns``.

    Skewed schedule IDs are detected from ``census``, which defaults to ``records``.
    """
    compared_columns = ["schedule_type", *COMPARED_FIELDS.values()]
    schedules = build_schedule_timelines(
        records, *compared_columns, *columns, order=order, census=census
    )
    return change_feed(schedules, state).withColumn("position", F.struct(*order))


def roster_feed(records: DataFrame, state: State, *columns: str) -> DataFrame:
    """Compute only ``roster_replaced`` from :func:`record_feed`, without shows, titles or dates."""
    rosters = build_schedule_timelines(records, "member_ids", *columns).with_previous(
        "member_ids"
    )
    joined = with_stored_roster(rosters, state).rows()
    return joined.selectExpr(
        "schedule_id",
        "record_id AS position",
        "member_ids",
        *columns,
        "member_ids != coalesce(previous.member_ids, stored_ids, array()) AS roster_replaced",
    )


def effective_changes(feed: DataFrame) -> DataFrame:
    """Filter a feed to the rows needed for merges and messages.

    The result is usually small because most polls repeat stored data. ``members`` is null unless
    the roster was replaced, since cast entries are only written in that case.
    """
    changes = feed.filter(triggers_notification() | F.col("type_changed"))
    return changes.withColumn(
        "members", F.when(F.col("roster_replaced"), F.col("members"))
    )


def field_changes(feed: DataFrame, *columns: str) -> DataFrame:
    """Return one row per changed field of each updated record, with the given feed columns.

    ``change_no`` follows the order title, date, members added, members removed.
    """
    null_string = F.lit(None).cast("string")
    added = added_ids()
    removed = removed_ids()
    old_date = iso_text("previous.show_date")
    new_date = iso_text("show_date")

    def build_change(name: str, condition: Column, old: Column, new: Column) -> Column:
        fields = (
            F.lit(name).alias("field_name"),
            old.alias("old_value"),
            new.alias("new_value"),
        )
        return F.when(condition, F.struct(*fields))

    changes = F.array(
        build_change(
            "title", F.col("title_changed"), F.col("previous.title"), F.col("title")
        ),
        build_change("date", F.col("date_changed"), old_date, new_date),
        build_change("members_added", F.size(added) > 0, null_string, join_ids(added)),
        build_change(
            "members_removed", F.size(removed) > 0, join_ids(removed), null_string
        ),
    )
    return (
        feed.filter(F.col("change_kind") == UPDATED)
        .select(
            *columns, F.posexplode(F.array_compact(changes)).alias("place", "change")
        )
        .select(*columns, (F.col("place") + 1).alias("change_no"), "change.*")
    )
