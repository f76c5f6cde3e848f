"""Build the published export: one tuple per schedule, partitioned by the month of its date."""

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callboard.functions.dates import UTC, epoch_seconds, start_of_day, month_of
from callboard.functions.rosters import ids_or_empty
from callboard.functions.schedules import type_flag
from callboard.state import State


@dataclass(frozen=True)
class ExportCalendar:
    """The earliest exported date and the time zone used for day and month boundaries."""

    cutoff: date = date(2024, 1, 1)
    zone: str = UTC

    def includes(self, date_column: str) -> Column:
        """Return whether ``date_column`` is on or after the cutoff; null for a null date."""
        return F.col(date_column) >= start_of_day(self.cutoff, self.zone)

    def month(self, date_column: str) -> Column:
        """Return the month key of the export file for ``date_column``."""
        return month_of(date_column, self.zone)

    def months(self, date_column: str) -> Column:
        """Aggregate ``date_column`` into the set of exported months it covers."""
        return F.collect_set(
            F.when(self.includes(date_column), self.month(date_column))
        )


DEFAULT_CALENDAR = ExportCalendar()


def filter_shows_by_month(
    shows: DataFrame, months: Collection[str], calendar: ExportCalendar
) -> DataFrame:
    """Return the exported shows in ``months``, pushing the earliest start date down to the scan."""
    month_starts = [
        date.fromisoformat(f"{month}-01") for month in months if month[0].isdigit()
    ]
    narrowed = replace(
        calendar, cutoff=max(calendar.cutoff, min(month_starts, default=date.min))
    )
    return shows.filter(
        narrowed.includes("show_date") & calendar.month("show_date").isin([*months])
    )


def export_rows(state: State, calendar: ExportCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Return ``month_key``, the six exported fields and ``show_date`` per show since the cutoff.

    ``member_ids`` holds one ID per link to a stored member, in ascending order.
    """
    shows = state.shows.filter(calendar.includes("show_date"))
    member_ids = F.sort_array(F.collect_list("member_id"))
    rosters = state.per_schedule(state.known_links()).agg(member_ids.alias("ids"))
    return shows.join(rosters, "schedule_id", "left").select(
        "schedule_id",
        calendar.month("show_date").alias("month_key"),
        "reference_code",
        "title",
        epoch_seconds("show_date").alias("epoch_seconds"),
        type_flag("event_type").alias("type_flag"),
        ids_or_empty("ids").alias("member_ids"),
        "show_date",
    )


def month_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count the added, removed and altered tuples for each month in which two exports differ."""

    def select_tuples(df: DataFrame, alias: str) -> DataFrame:
        fields = F.struct(
            "reference_code", "title", "epoch_seconds", "type_flag", "member_ids"
        )
        return df.select("schedule_id", "month_key", fields.alias(alias))

    return (
        select_tuples(before, "old")
        .join(select_tuples(after, "new"), ["schedule_id", "month_key"], "full")
        .groupBy("month_key")
        .agg(
            F.count_if(F.isnull("old")).alias("added"),
            F.count_if(F.isnull("new")).alias("removed"),
            F.count_if(F.col("old") != F.col("new")).alias("altered"),
            F.count("new").alias("tuples_after"),
        )
        .filter("added + removed + altered > 0")
    )
