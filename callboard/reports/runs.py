"""Sync run history, read from the logs committed with each run's changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.functions.schedules import OUT_OF_SCOPE, is_accepted, is_rejected
from callboard.operators.changes import NEW, UPDATED, triggers_notification
from callboard.operators.listings import is_listing_month, listing_month_key
from callboard.sinks.versions import Version


def announced_changes(version: Version) -> DataFrame:
    """Return the listed items that inserted or updated a schedule."""
    return version.log("journal").filter(triggers_notification())


def run_summaries(version: Version, year: int, month: int) -> DataFrame:
    """Count item outcomes for each run that synced a listing for the month, even an empty one."""
    # An item with a late-arriving response is logged twice, first as a failed fetch.
    change_kind = F.col("change_kind")
    retries = F.count_if("is_retry")
    return (
        version.log("listings")
        .unionByName(version.log("items"), allowMissingColumns=True)
        .unionByName(announced_changes(version), allowMissingColumns=True)
        .filter(is_listing_month(year, month))
        .groupBy("run_id")
        .agg(
            (F.count("outcome") - retries).alias("listed"),
            F.count_if(F.col("outcome") == OUT_OF_SCOPE).alias("out_of_scope"),
            (F.count_if(is_rejected()) - retries).alias("rejected"),
            F.count_if(change_kind == NEW).alias("inserted"),
            F.count_if(change_kind == UPDATED).alias("updated"),
            (F.count_if(is_accepted()) - F.count(change_kind)).alias("unchanged"),
            (F.count(change_kind) > 0).alias("has_changes"),
        )
    )


def listing_spans(version: Version) -> DataFrame:
    """Return the first and last listing month in which each schedule was accepted."""
    month = listing_month_key()
    accepted = version.log("items").filter(is_accepted())
    months = accepted.select("schedule_id", "listing_year", "listing_month").distinct()
    return months.groupBy("schedule_id").agg(
        F.min(month).alias("first_month"), F.max(month).alias("last_month")
    )


def applied_items(version: Version) -> DataFrame:
    """Return the latest run id and the count of each schedule's accepted items."""
    accepted = version.log("items").filter(is_accepted())
    return accepted.groupBy("schedule_id").agg(
        F.max("run_id").alias("last_run_id"), F.count("*").alias("applied_items")
    )
