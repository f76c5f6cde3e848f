"""Aggregate reports on the stored schedules by member, title and period.

Appearances are always pre-aggregated by day or month before window functions are applied, so a
member's window partition has at most one row per calendar day, even if they are in every show.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callboard.functions.dates import day_of, month_of_day, rollup_periods
from callboard.functions.schedules import is_event, type_flag
from callboard.operators.export import DEFAULT_CALENDAR, ExportCalendar
from callboard.state import State


def member_year_recap(state: State) -> DataFrame:
    """Summarize shows, events, stage days, date range and top title per member and UTC year."""
    group_keys = ["member_id", "show_year"]
    appearances = state.appearances().withColumn("day", day_of("show_date"))
    per_title = (
        appearances.groupBy("member_id", F.year("day").alias("show_year"), "title")
        .agg(
            F.count("*").alias("played"),
            F.count_if(is_event("event_type")).alias("events"),
            F.collect_set("day").alias("days"),
            F.min("show_date").alias("first_date"),
            F.max("show_date").alias("last_date"),
        )
        .select("*", F.posexplode("days").alias("place", "day"))
    )
    # Exploding repeats a title's totals for each day; use only its first row to avoid overcounting.
    is_first_row = F.col("place") == 0
    title_sort_key = F.when(F.isnotnull("title"), F.struct(-F.col("played"), "title"))
    recap = per_title.groupBy(*group_keys).agg(
        F.sum(F.when(is_first_row, F.col("played") - F.col("events"))).alias(
            "show_count"
        ),
        F.sum(F.when(is_first_row, F.col("events"))).alias("event_count"),
        F.size(F.collect_set("day")).cast("long").alias("stage_days"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.count_if(is_first_row & F.isnotnull("title")).alias("title_count"),
        F.min_by("title", title_sort_key).alias("top_title"),
    )
    return recap.join(state.members, "member_id").select(
        *group_keys, "name", *recap.drop(*group_keys).columns
    )


def top_members_by_month(state: State, top_n: int = 10) -> DataFrame:
    """Rank each month's top members by appearances, with share of shows and prior-month count."""
    month = F.trunc(day_of("show_date"), "month").alias("month")
    member_window = Window.partitionBy("member_id").orderBy("month")
    is_consecutive = F.add_months(F.lag("month").over(member_window), 1) == F.col(
        "month"
    )
    previous_count = F.when(
        is_consecutive, F.lag("appearances").over(member_window)
    ).otherwise(0)
    rank_window = Window.partitionBy("month").orderBy(
        F.desc("appearances"), "member_id"
    )
    return (
        state.appearances()
        .groupBy("member_id", month)
        .agg(F.count("*").alias("appearances"))
        .withColumn("previous_appearances", previous_count)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(state.shows.groupBy(month).count(), "month")
        .join(state.members, "member_id")
        .select(
            month_of_day("month").alias("month_key"),
            "place",
            "member_id",
            "name",
            "appearances",
            "previous_appearances",
            (F.col("appearances") / F.col("count")).alias("share"),
        )
    )


def member_active_spells(state: State, max_gap_days: int = 30) -> DataFrame:
    """Sessionize each member's appearances; a gap over ``max_gap_days`` starts a new spell."""
    member_window = Window.partitionBy("member_id").orderBy("stage_day")
    is_spell_start = F.coalesce(F.col("pause") > max_gap_days, F.lit(True))
    return (
        _count_daily_appearances(state)
        .withColumn(
            "pause", F.datediff("stage_day", F.lag("stage_day").over(member_window))
        )
        .withColumn(
            "spell_no", F.count_if(is_spell_start).over(member_window).cast("int")
        )
        .groupBy("member_id", "spell_no")
        .agg(
            F.min("stage_day").alias("first_day"),
            F.max("stage_day").alias("last_day"),
            F.sum("on_day").alias("appearances"),
            F.min_by("pause", "stage_day").alias("break_days"),
        )
    )


def member_rolling_load(state: State) -> DataFrame:
    """Count daily, rolling 7- and 28-day, and cumulative appearances per member and stage day."""
    member_window = Window.partitionBy("member_id").orderBy("day_no")

    def rolling_sum(start_offset: int) -> Column:
        return F.sum("on_day").over(
            member_window.rangeBetween(start_offset, Window.currentRow)
        )

    return (
        _count_daily_appearances(state)
        .withColumn("day_no", F.unix_date("stage_day"))
        .select(
            "member_id",
            "stage_day",
            "on_day",
            rolling_sum(-6).alias("last_7_days"),
            rolling_sum(-27).alias("last_28_days"),
            rolling_sum(Window.unboundedPreceding).alias("career_total"),
        )
    )


def run_recap(state: State, group_key: str) -> DataFrame:
    """Summarize performances, dates, longest gap, performers and mean cast size by a show column."""
    shows = state.shows.select("schedule_id", group_key, "show_date").dropna()
    casts = state.casts()
    gap_days = F.datediff(
        "day", F.lag("day").over(Window.partitionBy(group_key).orderBy("day"))
    )
    runs = (
        shows.join(casts.groupBy("schedule_id").count(), "schedule_id", "left")
        .groupBy(group_key, day_of("show_date").alias("day"))
        .agg(
            F.count("*").alias("performances"),
            F.min("show_date").alias("first_date"),
            F.max("show_date").alias("last_date"),
            F.sum("count").alias("appearances"),
            F.count("count").alias("casts"),
        )
        .withColumn("pause", gap_days)
        .groupBy(group_key)
        .agg(
            F.sum("performances").alias("performances"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.max("pause").alias("longest_pause_days"),
            F.try_divide(F.sum("appearances"), F.sum("casts")).alias("mean_cast"),
        )
    )
    appearances = casts.join(shows, "schedule_id")
    performers = appearances.groupBy(group_key).agg(
        F.count_distinct("member_id").alias("performers")
    )
    return (
        runs.join(performers, group_key, "left")
        .fillna({"performers": 0})
        .select(*runs.drop("mean_cast").columns, "performers", "mean_cast")
    )


def schedule_rollup(
    state: State, calendar: ExportCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Roll up the published schedules by month, year and overall, per type and in total."""
    shows = state.shows.filter(calendar.includes("show_date")).select(
        "schedule_id",
        calendar.month("show_date").alias("month"),
        type_flag("event_type").alias("flag"),
    )
    # A show with no cast yields one row with a null member_id, so those rows count empty casts.
    show_members = shows.join(state.casts(), "schedule_id", "left")
    per_member = show_members.groupBy("month", "flag", "member_id").count()
    per_month = shows.groupBy("month", "flag").agg(F.count("*").alias("schedules"))

    def sum_counts_if(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

    return (
        per_member.unionByName(per_month, allowMissingColumns=True)
        .withColumn("period_key", F.explode(rollup_periods("month")))
        .withColumn("type_flag", F.explode(F.array("flag", F.lit("ALL"))))
        .groupBy("period_key", "type_flag")
        .agg(
            F.sum("schedules").alias("schedules"),
            sum_counts_if(F.isnull("member_id")).alias("empty_casts"),
            sum_counts_if(F.isnotnull("member_id")).alias("appearances"),
            F.count_distinct("member_id").alias("performers"),
        )
    )


def _count_daily_appearances(state: State) -> DataFrame:
    grouped = state.appearances().groupBy(
        "member_id", day_of("show_date").alias("stage_day")
    )
    return grouped.agg(F.count("*").alias("on_day"))
