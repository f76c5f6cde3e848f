"""Approximate aggregates over the full decoded feed, computed with fixed-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.functions.dates import minutes_until, month_of, rollup_periods
from callboard.operators.changes import COMPARED_FIELDS, changed_fields
from callboard.operators.records import (
    deduplicate_accepted_records,
    build_schedule_timelines,
)

# 2^14 HyperLogLog buckets: 16 KB per sketch and a standard error under 1%.
HLL_LOG_BUCKETS = 14
NOTICE_PERCENTILES = (10, 50, 90, 99)


def monthly_sketches(records: DataFrame) -> DataFrame:
    """Return the exact record count and mergeable HLL sketches of the ids per UTC show month."""
    # Exploding repeats a record for each member; use only its first row to avoid overcounting.
    first_row_schedule_id = F.when(F.zeroifnull("place") == 0, F.col("schedule_id"))
    return (
        deduplicate_accepted_records(records, "schedule_id", "show_date", "member_ids")
        .withColumn("month_key", month_of("show_date"))
        .select("*", F.posexplode_outer("member_ids").alias("place", "member_id"))
        .groupBy("month_key")
        .agg(
            F.count(first_row_schedule_id).alias("record_count"),
            F.hll_sketch_agg("member_id", HLL_LOG_BUCKETS).alias("members"),
            F.hll_sketch_agg(first_row_schedule_id, HLL_LOG_BUCKETS).alias("schedules"),
        )
    )


def distinct_estimates(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct members and schedules by month, year and overall."""
    return (
        sketches.withColumn("period_key", F.explode(rollup_periods("month_key")))
        .groupBy("period_key")
        .agg(
            F.sum("record_count").alias("record_count"),
            F.hll_sketch_estimate(F.hll_union_agg("members")).alias("member_estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("schedules")).alias(
                "schedule_estimate"
            ),
        )
    )


def change_notice(records: DataFrame) -> DataFrame:
    """Estimate per-field percentiles of the minutes between detecting a change and the show."""
    compared_columns = COMPARED_FIELDS.values()
    quantiles = F.percentile_approx("notice", [pct / 100 for pct in NOTICE_PERCENTILES])
    percentile_map = F.map_from_arrays(F.lit(list(NOTICE_PERCENTILES)), "quantiles")
    return (
        build_schedule_timelines(records, "fetched_at", *compared_columns)
        .with_previous(*compared_columns)
        .rows()
        .filter(F.col("previous") != F.struct(*compared_columns))
        .withColumn("notice", minutes_until("show_date", "fetched_at"))
        .withColumn("field_name", F.explode(changed_fields()))
        .groupBy("field_name")
        .agg(F.count("*").alias("changes"), quantiles.alias("quantiles"))
        .select(
            "field_name",
            "changes",
            F.explode(percentile_map).alias("pct", "notice_minutes"),
        )
        .select("field_name", "pct", "changes", "notice_minutes")
    )


def frequent_members(records: DataFrame, inverse_support: int = 1_000) -> DataFrame:
    """Return the heavy hitters: members with at least ``1 / inverse_support`` of all cast mentions.

    The result may include false positives, but none below half that minimum support.

    A frequent-items sketch with ``k`` counters has an error below ``3.5 / k`` of all mentions.
    With ``20 * inverse_support`` counters that is less than a quarter of the minimum support, so
    the filter threshold is three quarters of it.
    """
    top_k = F.call_function(
        "approx_top_k",
        "member_id",
        F.lit(2 * inverse_support),
        F.lit(20 * inverse_support),
    )
    return (
        deduplicate_accepted_records(records, "member_ids")
        .select(F.explode("member_ids").alias("member_id"))
        .agg(top_k.alias("top"), F.count("*").alias("total_mentions"))
        .select(
            F.inline("top").alias("member_id", "mention_estimate"), "total_mentions"
        )
        .filter(
            F.col("mention_estimate")
            >= F.col("total_mentions") * (0.75 / inverse_support)
        )
    )
