"""Build each run's notifications as an outbox table for downstream delivery."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callboard.functions.dates import iso_text, local_month
from callboard.functions.rosters import join_ids
from callboard.operators.changes import (
    NEW,
    UPDATED,
    added_ids,
    triggers_notification,
    removed_ids,
)
from callboard.operators.timelines import Timelines

# Message templates. Recipients are already familiar with this wording.
SUMMARY_HEADER = "**[NEW DATA]** Schedules added this sync:"
SUMMARY_LINE = "- %s: %s new schedules"
UPDATE_HEADER = "**[UPDATE] %s %s (%s)**"
TITLE_LINE = "- Title: `%s` -> `%s`"
DATE_LINE = "- Date: `%s` -> `%s`"
ADDED_LINE = "- Members Added (IDs): {%s}"
REMOVED_LINE = "- Members Removed (IDs): {%s}"
NULL_TEXT = "None"


def build_outbox(feed: DataFrame, *columns: str) -> DataFrame:
    """Return ``run_id``, ``message_no`` and ``content`` for every message a change feed triggers.

    Each run starts with a summary of its new schedules, if any, followed by one message per update
    in processing order. Update messages also carry the given ``columns`` from their record, which
    are null for summaries. The feed is read more than once, so it should be materialized.
    """
    messages = _build_summary_messages(feed).unionByName(
        _build_update_messages(feed, columns), allowMissingColumns=True
    )
    return (
        Timelines.of(messages, ["run_id"], ["is_update", "position"], census=feed)
        .with_running_sums(message_no=F.lit(1))
        .rows()
        .select("run_id", F.col("message_no").cast("int"), "content", *columns)
    )


def build_announcements(journal: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each new or updated record with the number and ``heading`` of its message."""
    is_update = F.col("change_kind") == UPDATED
    batch_key = ["version", "run_id"]
    changes = journal.filter(triggers_notification()).withColumn(
        "about", F.when(is_update, F.col("record_id"))
    )
    keyed_messages = messages.select(
        *batch_key, F.struct("record_id").alias("about"), "message_no", "content"
    )
    # Extract the heading by length, since a title may contain text that looks like a bullet line.
    header = F.when(is_update, _format_update_header()).otherwise(SUMMARY_HEADER)
    return (
        changes.withColumn("about", F.struct(F.col("about").alias("record_id")))
        .join(keyed_messages, [*batch_key, "about"])
        .withColumn("heading", F.left("content", F.length(header)))
        .select(
            "record_id", "run_id", "schedule_id", "change_kind", "message_no", "heading"
        )
    )


def _build_summary_messages(feed: DataFrame) -> DataFrame:
    monthly_counts = (
        feed.filter(F.col("change_kind") == NEW)
        .groupBy("run_id", local_month("date_text").alias("month_key"))
        .agg(F.min("position").alias("position"), F.count("*").alias("schedules"))
        .withColumn("line", F.format_string(SUMMARY_LINE, "month_key", "schedules"))
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("position", "line")))
    return monthly_counts.groupBy("run_id").agg(
        F.lit(False).alias("is_update"),
        F.min("position").alias("position"),
        F.concat_ws("\n", F.lit(SUMMARY_HEADER), sorted_lines["line"]).alias("content"),
    )


def _build_update_messages(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    is_update = F.lit(True).alias("is_update")
    content = _format_update_text().alias("content")
    updates = feed.filter(F.col("change_kind") == UPDATED)
    return updates.select("run_id", is_update, "position", content, *columns)


def _format_update_header() -> Column:
    return _format_line(UPDATE_HEADER, "schedule_type", "code", "title")


@cache
def _format_update_text() -> Column:
    old_date = iso_text("previous.show_date")
    return F.concat_ws(
        "\n",
        _format_update_header(),
        F.when(
            F.col("title_changed"), _format_line(TITLE_LINE, "previous.title", "title")
        ),
        F.when(F.col("date_changed"), _format_line(DATE_LINE, old_date, "date_text")),
        _format_members_line(ADDED_LINE, added_ids()),
        _format_members_line(REMOVED_LINE, removed_ids()),
    )


def _format_line(template: str, *values: Column | str) -> Column:
    return F.format_string(
        template, *(F.coalesce(value, F.lit(NULL_TEXT)) for value in values)
    )


def _format_members_line(template: str, ids: Column) -> Column:
    return F.when(F.size(ids) > 0, F.format_string(template, join_ids(ids, ", ")))
