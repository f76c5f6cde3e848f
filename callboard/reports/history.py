"""Change history rebuilt from the accepted records, since the upsert overwrites old values."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callboard.functions.dates import minutes_until, month_of
from callboard.functions.rosters import join_ids, ids_or_empty
from callboard.operators.changes import (
    COMPARED_FIELDS,
    added_ids,
    removed_ids,
    with_stored_roster,
)
from callboard.operators.records import (
    FETCH_ORDER,
    filter_accepted_records,
    explode_cast_entries,
    build_schedule_timelines,
    with_schedule_id,
)
from callboard.operators.skew import with_group_totals
from callboard.operators.timelines import Timelines
from callboard.state import State


def schedule_history(records: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each schedule, with validity periods based on fetch time."""
    tracked_cols = ["title", "show_date", "schedule_type", "member_ids"]
    versions = _build_versions(
        build_schedule_timelines(records, *tracked_cols, order=FETCH_ORDER),
        tracked_cols,
    )
    return versions.withColumnRenamed("schedule_type", "event_type")


def member_history(records: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each member's name and type from their cast entries."""
    cast_entries = explode_cast_entries(
        filter_accepted_records(records), *FETCH_ORDER
    ).filter("is_last")
    timelines = Timelines.of(
        cast_entries.drop("entry_no", "is_last"),
        keys=["member_id"],
        order=FETCH_ORDER,
        drop_copies=True,
        census=records.select(F.explode("members.member_id").alias("member_id")),
    )
    return _build_versions(timelines, ["name", "member_type"])


def schedules_as_of(
    records: DataFrame, state: State, timestamps: Sequence[datetime]
) -> DataFrame:
    """Return upcoming schedules as of each timestamp, from the latest record or the stored row."""
    content_cols = ["title", "show_date", "member_ids"]
    as_of = [F.lit(ts) for ts in sorted(set(timestamps))]
    known_from = F.coalesce(*(F.when(F.col("fetched_at") <= ts, ts) for ts in as_of))
    # Between two as-of timestamps, only a schedule's latest record can affect the result.
    fetched = (
        filter_accepted_records(records.filter(F.col("fetched_at") <= as_of[-1]))
        .groupBy("schedule_id", known_from.alias("known_from"))
        .agg(F.max(F.struct(*FETCH_ORDER, *content_cols)).alias("version"))
    )
    # A stored row has null ordering columns, so any record supersedes it.
    stored_version = F.struct(
        *(F.lit(None).alias(column) for column in FETCH_ORDER), *content_cols
    )
    stored = (
        state.shows.filter(F.col("show_date") >= as_of[0])
        .join(state.rosters(), "schedule_id", "left")
        .withColumn("member_ids", ids_or_empty("member_ids"))
        .select(
            "schedule_id", as_of[0].alias("known_from"), stored_version.alias("version")
        )
    )
    return (
        fetched.unionByName(stored)
        .withColumn("as_of", F.explode(F.array(*as_of)))
        .filter("as_of >= known_from")
        .groupBy("as_of", "schedule_id")
        .agg(F.max("version").alias("version"))
        .filter("version.show_date >= as_of")
        .select("as_of", "schedule_id", "version.*")
        .drop("fetched_at")
    )


def late_roster_corrections(records: DataFrame) -> DataFrame:
    """Find schedules whose final cast differs from the last one announced before the show date."""
    record = F.struct(*FETCH_ORDER, "member_ids")
    with_final_date = with_group_totals(
        filter_accepted_records(records).select(
            "schedule_id", "show_date", record.alias("record")
        ),
        ["schedule_id"],
        census=with_schedule_id(records),
        final_date=F.max_by("show_date", "record"),
    )
    advance_record = F.when(
        F.col("record.fetched_at") <= F.col("final_date"), F.col("record")
    )
    advance_ids = F.col("advance.member_ids")
    final_ids = F.col("final.member_ids")
    return (
        with_final_date.groupBy("schedule_id", "final_date")
        .agg(F.max(advance_record).alias("advance"), F.max("record").alias("final"))
        .filter(advance_ids != final_ids)
        .select(
            "schedule_id",
            F.col("final_date").alias("show_date"),
            F.col("advance.record_id").alias("advance_record_id"),
            F.col("final.record_id").alias("final_record_id"),
            join_ids(F.array_except(final_ids, advance_ids)).alias("added_ids"),
            join_ids(F.array_except(advance_ids, final_ids)).alias("removed_ids"),
        )
    )


def reverted_changes(records: DataFrame) -> DataFrame:
    """Find title, date and roster changes that were reverted by the field's next change."""
    compared_cols = COMPARED_FIELDS.values()
    # Collapse unchanged polls first, which leaves far fewer rows to track per field.
    field_history = (
        build_schedule_timelines(records, *compared_cols)
        .stretches(*compared_cols, record_id=F.min("record_id"), sightings=F.count("*"))
        .per_field(
            title=F.col("title"),
            date=F.unix_micros("show_date").cast("string"),
            roster=join_ids("member_ids"),
        )
        .stretches("value", record_id=F.min("record_id"), sightings=F.sum("sightings"))
    )
    return (
        field_history.with_previous("value")
        .with_next("value", "record_id")
        .rows()
        .filter(
            "previous IS NOT NULL AND next IS NOT NULL AND previous.value <=> next.value"
        )
        .select(
            F.col("record_id").alias("changed_record_id"),
            "field_name",
            "schedule_id",
            F.col("next.record_id").alias("reverted_record_id"),
            "sightings",
        )
    )


def roster_wipes(records: DataFrame, state: State) -> DataFrame:
    """Find records whose empty cast clears a roster, and flag whether that roster was restored."""
    cast_history = (
        build_schedule_timelines(records, "member_ids")
        .stretches("member_ids", record_id=F.min("record_id"))
        .with_previous("member_ids")
        .with_next("record_id", "member_ids")
    )
    return (
        with_stored_roster(cast_history, state)
        .rows()
        .withColumn("lost", F.coalesce("previous.member_ids", "stored_ids"))
        .filter("size(member_ids) = 0 AND size(lost) > 0")
        .select(
            "record_id",
            "schedule_id",
            join_ids("lost").alias("lost_ids"),
            F.col("next.record_id").alias("refilled_record_id"),
            (F.col("next.member_ids") == F.col("lost")).alias("same_cast"),
        )
    )


def cast_substitutions(records: DataFrame) -> DataFrame:
    """Count the cast changes that replace exactly one member with another, per member pair."""
    return (
        build_schedule_timelines(records, "fetched_at", "member_ids")
        .with_previous("member_ids")
        .rows()
        .filter(F.col("member_ids") != F.col("previous.member_ids"))
        .filter((F.size(removed_ids()) == 1) & (F.size(added_ids()) == 1))
        .groupBy(
            removed_ids()[0].alias("out_member_id"),
            added_ids()[0].alias("in_member_id"),
        )
        .agg(
            F.count("*").alias("substitutions"),
            F.count_distinct("schedule_id").alias("schedules"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def roster_lead_time(records: DataFrame) -> DataFrame:
    """Summarize cast lead time in minutes by month and type, for schedules first seen with no cast.

    The percentiles are exact. They are computed from a per-minute histogram, whose size per month
    is bounded by the length of the polling period.
    """
    group_cols = ["month_key", "schedule_type"]
    has_cast = F.size("member_ids") > 0
    announcement = F.when(
        has_cast, F.struct(*FETCH_ORDER, "show_date", "schedule_type")
    )
    histogram = (
        filter_accepted_records(records)
        .groupBy("schedule_id")
        .agg(
            F.min(F.struct(*FETCH_ORDER)).alias("first"),
            F.min(announcement).alias("cast"),
        )
        .filter(F.col("first.record_id") != F.col("cast.record_id"))
        .groupBy(
            month_of("cast.show_date").alias("month_key"),
            "cast.schedule_type",
            minutes_until("cast.show_date", "cast.fetched_at").alias("minutes"),
        )
        .count()
    )
    minutes = F.col("minutes")
    window = Window.partitionBy(*group_cols)
    cumulative_counts = histogram.withColumns(
        {
            "place": F.sum("count").over(window.orderBy(minutes)),
            "total": F.sum("count").over(window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("place") * 100 >= F.col("total") * percent, minutes))

    return cumulative_counts.groupBy(*group_cols).agg(
        F.sum("count").alias("schedules"),
        F.sum(F.when(minutes < 0, F.col("count")).otherwise(0)).alias("late_schedules"),
        F.min(minutes).alias("min_minutes"),
        percentile(50).alias("median_minutes"),
        percentile(90).alias("p90_minutes"),
        F.max(minutes).alias("max_minutes"),
    )


def _build_versions(timelines: Timelines, tracked_cols: Sequence[str]) -> DataFrame:
    return (
        timelines.stretches(
            *tracked_cols, valid_from=F.min("fetched_at"), sightings=F.count("*")
        )
        .with_next("valid_from")
        .rows()
        .select(
            *timelines.keys,
            F.col("stretch_no").cast("int").alias("version_no"),
            *tracked_cols,
            "valid_from",
            F.col("next.valid_from").alias("valid_to"),
            "sightings",
        )
    )
