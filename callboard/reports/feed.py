"""Data quality reports on the landed feed: coverage gaps, recurring failures and schema drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callboard.functions.dates import day_of, iso_text, month_of, parse_instant
from callboard.functions.json_values import json_type
from callboard.functions.schedules import is_rejected
from callboard.operators.details import (
    decode_and_deduplicate,
    detail_failed,
    is_throttled,
    with_payload,
)
from callboard.operators.listings import (
    item_position,
    listed_items,
    listing_failed,
    parse_listings,
)
from callboard.operators.skew import with_group_totals
from callboard.operators.timelines import Timelines
from callboard.schemas import DETAIL_KEY
from callboard.workspace import materialize

CALENDAR_KEY = ["site_id", "listing_year", "listing_month", "schedule_type"]


def detail_lookup(listings: DataFrame, details: DataFrame) -> DataFrame:
    """Reconcile listed and fetched codes per run, with listing count, status and match state."""
    listed = listed_items(parse_listings(listings)).select(*DETAIL_KEY, "item_no")
    match_state = (
        F.when(F.isnull("status"), "not_fetched")
        .when(F.col("times_listed") == 0, "not_listed")
        .otherwise("matched")
    )
    return (
        listed.unionByName(
            details.select(*DETAIL_KEY, "status"), allowMissingColumns=True
        )
        .groupBy(*DETAIL_KEY)
        .agg(F.count("item_no").alias("times_listed"), F.max("status").alias("status"))
        .withColumn("match_state", match_state)
    )


def refetch_queue(validated_items: DataFrame) -> DataFrame:
    """Return the codes whose latest item was rejected, with their current failure streak."""
    key_cols = ["schedule_type", "reference_code"]
    attempts = validated_items.select(
        *key_cols,
        "status",
        item_position().alias("position"),
        is_rejected().alias("failed"),
    )
    streaks = Timelines.of(materialize(attempts), key_cols, ["position"]).stretches(
        "failed",
        failures=F.count("*"),
        first_run_id=F.min("position.run_id"),
        last_run_id=F.max("position.run_id"),
        last_status=F.max_by("status", "position"),
    )
    return (
        streaks.with_next("stretch_no")
        .rows()
        .filter(F.col("failed") & F.isnull("next"))
        .withColumn("ever_passed", F.col("stretch_no") > 1)
        .select(
            *key_cols,
            "failures",
            "first_run_id",
            "last_run_id",
            "last_status",
            "ever_passed",
        )
    )


def compact_details(details: DataFrame) -> DataFrame:
    """Collapse each code's consecutive identical responses into one row, keeping the full body."""
    key_cols = ["endpoint", "reference_code"]
    return (
        Timelines.of(details.drop("fetched_at"), key_cols, ["run_id"], drop_copies=True)
        .stretches(
            "status",
            "body",
            first_run_id=F.min("run_id"),
            last_run_id=F.max("run_id"),
            responses=F.count("*"),
        )
        .rows()
        .select(*key_cols, "first_run_id", "last_run_id", "responses", "status", "body")
    )


def payload_key_drift(details: DataFrame) -> DataFrame:
    """Profile payload keys by JSON type, with share of payloads and first and last seen times."""

    def extract_key_types(responses: DataFrame) -> DataFrame:
        payloads = with_payload(responses, "map<string, variant>").filter(
            F.isnotnull("payload")
        )
        types = F.transform_values("payload", lambda _, value: json_type(value))
        return payloads.withColumn("payload", types)

    payload_keys = decode_and_deduplicate(details, extract_key_types).selectExpr(
        "endpoint",
        "fetched_at",
        "posexplode_outer(payload) AS (place, key_name, json_type)",
    )
    # Count each payload once: at its first key, or at its single null-key row if it is empty.
    key_stats = payload_keys.groupBy("endpoint", "key_name", "json_type").agg(
        F.count("*").alias("payloads"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count_if(F.zeroifnull("place") == 0).alias("leading"),
    )
    return (
        with_group_totals(
            materialize(key_stats), ["endpoint"], all_payloads=F.sum("leading")
        )
        .filter(F.isnotnull("key_name"))
        .withColumn("share", F.col("payloads") / F.col("all_payloads"))
        .select(
            "endpoint",
            "key_name",
            "json_type",
            "payloads",
            "share",
            "first_seen",
            "last_seen",
        )
    )


def date_format_profile(records: DataFrame) -> DataFrame:
    """Profile date formats per fetch month: total and parseable records, most common UTC time."""
    date_counts = (
        records.select("record_id", "fetched_at", "date_text")
        .distinct()
        .groupBy(month_of("fetched_at").alias("fetch_month"), "date_text")
        .count()
    )
    pattern = F.coalesce(
        F.translate("date_text", "0123456789", "9" * 10), F.lit("(null)")
    )
    time_of_day = F.regexp_substr(
        iso_text(parse_instant("date_text")), F.lit(r"\d\d:\d\d")
    )
    parseable_count = F.when(F.isnotnull("time"), F.col("records"))
    frequency_order = F.when(F.isnotnull("time"), F.struct(-F.col("records"), "time"))
    return (
        date_counts.groupBy(
            "fetch_month", pattern.alias("shape"), time_of_day.alias("time")
        )
        .agg(F.sum("count").alias("records"))
        .groupBy("fetch_month", "shape")
        .agg(
            F.sum("records").alias("record_count"),
            F.zeroifnull(F.sum(parseable_count)).alias("readable_count"),
            F.min_by("time", frequency_order).alias("usual_time"),
        )
    )


def fetch_health_daily(listings: DataFrame, details: DataFrame) -> DataFrame:
    """Count unique, duplicate, failed, throttled and malformed responses per UTC day and feed."""
    listings = listings.withColumns(
        {"fetch_day": day_of("fetched_at"), "feed": F.lit("listing")}
    )
    details = details.withColumns(
        {"fetch_day": day_of("fetched_at"), "feed": F.col("endpoint")}
    )
    group_cols = ["fetch_day", "feed"]

    def flag_errors(responses: DataFrame, failed: Column, usable: Column) -> DataFrame:
        flags = {
            "failed": failed,
            "throttled": is_throttled(),
            "broken": ~failed & ~usable,
        }
        return responses.withColumns(flags).select(*group_cols, *flags)

    def with_usable_flag(responses: DataFrame) -> DataFrame:
        return with_payload(responses, "struct<>").withColumn(
            "usable", F.isnotnull("payload")
        )

    raw_counts = (
        listings.select(*group_cols)
        .union(details.select(*group_cols))
        .groupBy(*group_cols)
        .count()
    )
    return (
        flag_errors(parse_listings(listings), listing_failed(), F.col("readable"))
        .union(
            flag_errors(
                decode_and_deduplicate(details, with_usable_flag),
                detail_failed(),
                F.col("usable"),
            )
        )
        .unionByName(raw_counts, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            F.count("failed").alias("responses"),
            (F.sum("count") - F.count("failed")).alias("extra_copies"),
            *(
                F.count_if(flag).alias(flag)
                for flag in ("failed", "throttled", "broken")
            ),
        )
        .withColumn(
            "bad_share", (F.col("failed") + F.col("broken")) / F.col("responses")
        )
    )


def listing_gaps(listings: DataFrame) -> DataFrame:
    """Find gaps, in UTC days, between consecutive parseable listings of each theater and type."""
    key_cols = ["site_id", "schedule_type"]
    day_window = Window.partitionBy(*key_cols).orderBy("day")
    day = F.col("day")
    prev_covered_day = F.lag("day").over(day_window)
    failed_attempts = F.when(F.col("covered"), 0).otherwise(F.col("responses"))
    return (
        parse_listings(listings)
        .groupBy(*key_cols, day_of("fetched_at").alias("day"))
        .agg(F.bool_or("readable").alias("covered"), F.count("*").alias("responses"))
        .withColumn("futile_so_far", F.sum(failed_attempts).over(day_window))
        .filter("covered")
        .select(
            *key_cols,
            (prev_covered_day + 1).alias("first_day"),
            (day - 1).alias("last_day"),
            (F.datediff(day, prev_covered_day) - 1).alias("gap_days"),
            (F.col("futile_so_far") - F.lag("futile_so_far").over(day_window)).alias(
                "attempts"
            ),
        )
        .filter("gap_days > 0")
    )


def delisted_codes(listings: DataFrame) -> DataFrame:
    """Find previously listed codes that are missing from a calendar's latest parseable listing.

    A calendar is one theater's listing of one month and type. ``moved`` is true if another
    calendar of the same theater listed the code afterwards.
    """
    valid_listings = (
        parse_listings(listings)
        .filter("readable")
        .select(*CALENDAR_KEY, "run_id", "codes")
    )
    polls = (
        Timelines.of(valid_listings, CALENDAR_KEY, ["run_id"], census=listings)
        .with_next("run_id")
        .rows()
    )
    site_code_window = Window.partitionBy("site_id", "reference_code")
    return (
        polls.withColumn("reference_code", F.explode(F.array_distinct("codes")))
        .filter(F.col("reference_code") != "")
        .groupBy(*CALENDAR_KEY, "reference_code")
        .agg(
            F.max("run_id").alias("last_run_id"),
            F.max_by("next.run_id", "run_id").alias("missing_run_id"),
            F.count("*").alias("times_listed"),
        )
        .withColumn(
            "moved", F.max("last_run_id").over(site_code_window) > F.col("last_run_id")
        )
        .filter(F.isnotnull("missing_run_id"))
    )
