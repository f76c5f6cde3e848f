"""Reports on the changes in a batch of decoded records, including those the sync does not flag."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callboard.functions.dates import local_month
from callboard.functions.rosters import join_ids, ids_or_empty
from callboard.functions.schedules import (
    EVENT_FLAG,
    SHOW,
    SHOW_FLAG,
    is_accepted,
    is_event,
)
from callboard.operators.changes import roster_feed
from callboard.operators.records import (
    filter_accepted_records,
    validate_records,
    build_schedule_timelines,
    with_schedule_id,
)
from callboard.operators.timelines import Timelines
from callboard.state import State


def new_schedules(records: DataFrame, shows: DataFrame) -> DataFrame:
    """Return the first record and record count of each schedule missing from ``shows``."""
    record = F.struct(
        "record_id",
        "run_id",
        F.col("code").alias("reference_code"),
        "title",
        "show_date",
        F.col("schedule_type").alias("event_type"),
        F.size("member_ids").alias("roster_size"),
    )
    return (
        filter_accepted_records(records)
        .select("schedule_id", record.alias("record"))
        .distinct()
        .groupBy("schedule_id")
        .agg(F.min("record").alias("first"), F.count("*").alias("sightings"))
        .join(shows, "schedule_id", "left_anti")
        .select("schedule_id", "first.*", "sightings")
    )


def new_counts_by_month(records: DataFrame, shows: DataFrame) -> DataFrame:
    """Count new schedules by their first record's local month, numbered in first-seen order."""
    record = F.struct(
        "record_id",
        "run_id",
        is_event("schedule_type").alias("is_event"),
        local_month("date_text").alias("month_key"),
    )
    monthly_counts = (
        filter_accepted_records(records)
        .groupBy("schedule_id")
        .agg(F.min(record).alias("first"))
        .join(shows, "schedule_id", "left_anti")
        .groupBy("first.month_key")
        .agg(
            F.count("*").alias("new_schedules"),
            F.count_if("first.is_event").alias("new_events"),
            F.count_distinct("first.run_id").alias("runs"),
            F.min("first.record_id").alias("first_record_id"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per calendar month.
    line_no = F.row_number().over(Window.orderBy("first_record_id"))
    return monthly_counts.withColumn("line_no", line_no).drop("first_record_id")


def roster_diff(records: DataFrame, state: State) -> DataFrame:
    """Report added, removed and retained members of stored shows whose latest cast differs."""
    old_ids = ids_or_empty("member_ids")
    new_ids = F.col("last.member_ids")
    return (
        filter_accepted_records(records)
        .groupBy("schedule_id")
        .agg(F.max(F.struct("record_id", "member_ids")).alias("last"))
        .join(state.shows.select("schedule_id"), "schedule_id")
        .join(state.rosters(), "schedule_id", "left")
        .filter(old_ids != new_ids)
        .select(
            "schedule_id",
            "last.record_id",
            join_ids(F.array_except(new_ids, old_ids)).alias("added_ids"),
            join_ids(F.array_except(old_ids, new_ids)).alias("removed_ids"),
            F.size(F.array_intersect(old_ids, new_ids)).alias("kept"),
        )
    )


def silent_changes(records: DataFrame, shows: DataFrame) -> DataFrame:
    """Return every change to a schedule's type or code; neither triggers a sync notification."""
    stored_values = F.struct(
        F.coalesce("event_type", F.lit(SHOW)).alias("schedule_type"),
        F.col("reference_code").alias("code"),
    )
    unpivoted = F.expr(
        "stack(2, 'type', previous.schedule_type, schedule_type, 'code', previous.code, code)"
    )
    return (
        build_schedule_timelines(records, "schedule_type", "code")
        .with_previous("schedule_type", "code")
        .with_lookup(shows.select("schedule_id", stored_values.alias("stored")))
        .rows()
        .withColumn("previous", F.coalesce("previous", "stored"))
        .filter(F.isnotnull("previous"))
        .select(
            "record_id",
            "schedule_id",
            unpivoted.alias("field_name", "old_value", "new_value"),
        )
        .filter("old_value IS DISTINCT FROM new_value")
        .select("record_id", "field_name", "schedule_id", "old_value", "new_value")
    )


def id_collisions(records: DataFrame, shows: DataFrame) -> DataFrame:
    """Find ids used by both a show and an event, which overwrite each other's row."""
    stored_rows = shows.select(
        "schedule_id",
        F.lit(None).cast("long").alias("record_id"),
        is_event("event_type").alias("is_event"),
        F.col("reference_code").alias("code"),
    )
    incoming_rows = filter_accepted_records(records).withColumn(
        "is_event", is_event("schedule_type")
    )
    # The stored row has a null record id, so it sorts first.
    timelines = Timelines.of(
        stored_rows.unionByName(incoming_rows.select(*stored_rows.columns)),
        keys=["schedule_id"],
        order=["record_id"],
        drop_copies=True,
        census=with_schedule_id(records),
    )
    latest_is_event = F.max(F.struct("record_id", "is_event"))["is_event"]
    return (
        timelines.with_previous("is_event")
        .rows()
        .groupBy("schedule_id")
        .agg(
            F.count_if(~F.col("is_event")).alias("show_claims"),
            F.count_if("is_event").alias("event_claims"),
            F.count_if(F.col("is_event") != F.col("previous.is_event")).alias("flips"),
            F.count_distinct("code").alias("codes"),
            F.bool_or(F.isnull("record_id")).alias("is_stored"),
            F.when(latest_is_event, EVENT_FLAG)
            .otherwise(SHOW_FLAG)
            .alias("final_flag"),
        )
        .filter("show_claims > 0 AND event_claims > 0")
    )


def stale_members(records: DataFrame, state: State) -> DataFrame:
    """Find members that are still ``missing`` or ``outdated`` after a merge.

    A merge upserts members only when a roster is replaced, so it misses member updates in an
    unchanged roster.
    """
    entries = roster_feed(records, state, "members").select(
        "position", "roster_replaced", F.posexplode("members").alias("place", "entry")
    )
    attributes = F.struct("entry.name", "entry.member_type")
    sort_key = F.struct("position", "place")
    stored = state.members.select(
        "member_id", F.struct("name", "member_type").alias("stored")
    )
    return (
        entries.groupBy("entry.member_id")
        .agg(
            F.max_by(attributes, sort_key).alias("seen"),
            F.max_by(attributes, F.when(F.col("roster_replaced"), sort_key)).alias(
                "written"
            ),
        )
        .join(stored, "member_id", "left")
        .withColumn("synced", F.coalesce("written", "stored"))
        .filter("synced IS DISTINCT FROM seen")
        .select(
            "member_id",
            F.when(F.isnull("synced"), "missing")
            .otherwise("outdated")
            .alias("problem"),
            F.col("synced.name").alias("synced_name"),
            F.col("synced.member_type").alias("synced_type"),
            F.col("seen.name").alias("seen_name"),
            F.col("seen.member_type").alias("seen_type"),
        )
    )


def events_left_scope(records: DataFrame, shows: DataFrame) -> DataFrame:
    """Find stored or previously accepted events that upstream no longer flags as in the theater."""
    events = records.filter(is_event("schedule_type") & F.isnotnull("event_id"))
    validated_events = validate_records(events).select(
        "event_id",
        "record_id",
        "title",
        "is_in_theater",
        F.col("is_in_theater").eqNullSafe(True).alias("in_scope"),
        is_accepted().alias("accepted"),
    )
    scope_streaks = Timelines.of(
        validated_events, ["event_id"], ["record_id"], drop_copies=True, census=events
    ).stretches(
        "in_scope",
        since_record_id=F.min("record_id"),
        sightings=F.count("*"),
        last_flag=F.max_by("is_in_theater", "record_id"),
        title=F.max_by("title", "record_id"),
        accepted=F.count_if("accepted"),
    )
    stored_events = shows.filter(is_event("event_type")).select(
        F.col("schedule_id").alias("event_id"), F.lit(True).alias("is_stored")
    )
    return (
        scope_streaks.with_running_sums(ever_accepted=F.col("accepted"))
        .with_next("stretch_no")
        .with_lookup(stored_events)
        .rows()
        .filter("next IS NULL AND NOT in_scope AND (is_stored OR ever_accepted > 0)")
        .select("event_id", "since_record_id", "sightings", "last_flag", "title")
    )
