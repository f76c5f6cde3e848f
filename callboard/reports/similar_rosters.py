"""Exact set-similarity join that finds schedules with similar casts without a cross join.

Identical rosters are deduplicated first. Two rosters can only be similar if their least frequent
members overlap (prefix filtering; Xiao et al., "Efficient similarity joins for near duplicate
detection", 2008), so only those are used as join keys, which excludes a member who is in every
show. Length and positional filters and a 64-bit parity bitmap then prune almost all false
positives before the full rosters are joined. No filter introduces false negatives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callboard.operators.skew import tiled_join, with_group_totals
from callboard.state import State
from callboard.workspace import materialize


def similar_roster_pairs(
    state: State, min_percent: int = 80, min_size: int = 5
) -> DataFrame:
    """Return show pairs whose rosters have a Jaccard similarity of at least ``min_percent``%."""
    eligible_rosters = state.rosters().filter(F.size("member_ids") >= min_size)
    shows = materialize(
        with_group_totals(
            eligible_rosters.join(state.shows.select("schedule_id"), "schedule_id"),
            ["member_ids"],
            roster_id=F.min("schedule_id"),
            shows=F.count("*"),
        )
    )
    rosters = shows.filter("schedule_id = roster_id")
    self_pairs = rosters.filter("shows > 1").selectExpr(
        "roster_id", "roster_id AS other_roster_id"
    )
    candidates = _find_candidate_pairs(
        _select_prefix_members(rosters, min_percent), min_percent
    ).union(self_pairs)

    intersection_size = F.size(F.array_intersect("member_ids", "other_member_ids"))
    union_size = (
        F.size("member_ids") + F.size("other_member_ids") - F.col("shared_members")
    )
    casts = rosters.select("roster_id", "member_ids")
    ids = shows.select("roster_id", "schedule_id")
    matches = materialize(
        candidates.join(casts, "roster_id")
        .join(_with_other_prefix(casts), "other_roster_id")
        .withColumn("shared_members", intersection_size)
        .filter(
            F.col("shared_members").cast("long") * 100
            >= union_size.cast("long") * min_percent
        )
        .withColumn("similarity", F.col("shared_members") / union_size)
        .drop("member_ids", "other_member_ids")
    )
    return (
        tiled_join(
            tiled_join(matches, ids, ["roster_id"]),
            _with_other_prefix(ids),
            ["other_roster_id"],
        )
        .filter("roster_id != other_roster_id OR schedule_id < other_schedule_id")
        .select(
            F.least("schedule_id", "other_schedule_id").alias("schedule_id"),
            F.greatest("schedule_id", "other_schedule_id").alias("other_id"),
            "shared_members",
            "similarity",
        )
    )


def _select_prefix_members(rosters: DataFrame, min_percent: int) -> DataFrame:
    """Select enough of each roster's least frequent members that any similar roster shares one."""
    roster_members = rosters.select(
        "roster_id", F.explode("member_ids").alias("member_id")
    )
    with_frequency = with_group_totals(
        roster_members, ["member_id"], rosters=F.count("*")
    )
    size = F.col("size")
    prefix_length = size - _ceil_div(size * min_percent, 100) + 1
    prefix = F.slice("by_rarity.member_id", 1, prefix_length)
    return materialize(
        with_frequency.groupBy("roster_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("rosters", "member_id"))).alias(
                "by_rarity"
            ),
            F.count("*").alias("size"),
            F.bit_xor(F.expr("shiftleft(1L, hash(member_id) & 63)")).alias("parity"),
        )
        .select(
            "roster_id",
            "size",
            "parity",
            F.posexplode(prefix).alias("place", "member_id"),
        )
    )


def _find_candidate_pairs(prefixes: DataFrame, min_percent: int) -> DataFrame:
    """Return the pairs of distinct rosters that pass all filters, smaller roster first."""
    size = F.col("size")
    other_size = F.col("other_size")

    def required_overlap(combined_size: Column) -> Column:
        return _ceil_div(combined_size * min_percent, 100 + min_percent)

    # The smaller roster only matches rosters at least as large, so a shorter prefix is sufficient.
    smaller = prefixes.filter(size - F.col("place") >= required_overlap(size * 2))
    larger = _with_other_prefix(prefixes).withColumnRenamed(
        "other_member_id", "member_id"
    )
    min_overlap = required_overlap(size + other_size)
    hamming_distance = F.bit_count(F.col("parity").bitwiseXOR(F.col("other_parity")))
    return (
        tiled_join(smaller, larger, ["member_id"])
        .filter(
            "size < other_size OR size = other_size AND roster_id < other_roster_id"
        )
        .filter(hamming_distance <= size + other_size - min_overlap * 2)
        .filter(
            F.least(size - F.col("place"), other_size - F.col("other_place"))
            >= min_overlap
        )
        .select("roster_id", "other_roster_id")
        .distinct()
    )


def _ceil_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend + (divisor - 1), F.lit(divisor))


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{column}" for column in df.columns))
