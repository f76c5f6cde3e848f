"""Exact co-appearance counts that avoid quadratic cost in the size of a large cast.

Ordinary casts are small enough to explode into member pairs at a bounded cost per link. Large
casts (``crowds``) are never exploded into pairs. Instead, members of exactly the same large casts
form an equivalence class (``circle``), and shared shows are counted once per pair of classes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callboard.operators.skew import (
    choose_fixed_partition_count,
    tiled_join,
    with_group_totals,
)
from callboard.state import State
from callboard.workspace import materialize

MAX_ORDINARY_CAST_SIZE = 128


@dataclass(frozen=True)
class LargeCasts:
    """Co-appearances in large casts, grouped by equivalence class.

    ``seats`` holds the schedule-member links, ``circles`` maps each member to a class, and
    ``overlaps`` counts the shows that each pair of classes shares (``crowd_shows``).
    """

    seats: DataFrame
    circles: DataFrame
    overlaps: DataFrame


@dataclass(frozen=True)
class CostarNetwork:
    """The co-appearance graph of members.

    ``members`` holds each member's ``appearances`` and ``strength`` (weighted degree). ``pairs``
    holds the pairs that share an ordinary cast, in both directions, with their ``ordinary_shows``
    and ``crowd_shows``. Pairs that share only large casts can be derived from ``crowds``.
    """

    members: DataFrame
    pairs: DataFrame
    crowds: LargeCasts | None


def build_costar_network(
    state: State, largest_ordinary: int = MAX_ORDINARY_CAST_SIZE
) -> CostarNetwork:
    """Build the co-appearance graph from stored members and shows that have a date."""
    pair_key = ["member_id", "partner_id"]
    links = links_with_cast_size(
        state.appearances().select("schedule_id", "member_id"), state.links
    )
    members = links.groupBy("member_id").agg(
        F.count("*").alias("appearances"),
        F.sum(F.col("cast_size") - 1).alias("strength"),
    )
    pairs = ordinary_cast_pairs(links, F.lit(1), largest_ordinary).toDF(
        *pair_key, "ordinary_shows"
    )
    large_cast_links = links.filter(F.col("cast_size") > largest_ordinary).drop(
        "cast_size"
    )
    if large_cast_links.isEmpty():
        return CostarNetwork(members, pairs.withColumn("crowd_shows", F.lit(0)), None)

    large_casts = _build_large_casts(large_cast_links)
    pairs = materialize(pairs)
    large_cast_counts = (
        pairs.join(large_casts.circles, "member_id")
        .join(large_casts.circles.toDF("partner_id", "other_circle"), "partner_id")
        .join(large_casts.overlaps, ["circle", "other_circle"])
        .select(*pair_key, "crowd_shows")
    )
    pairs = pairs.join(large_cast_counts, pair_key, "left").fillna({"crowd_shows": 0})
    return CostarNetwork(members, pairs, large_casts)


def links_with_cast_size(links: DataFrame, census: DataFrame) -> DataFrame:
    """Add each show's ``cast_size`` to already distinct links and materialize the result."""
    sized_links = with_group_totals(
        links, ["schedule_id"], census=census, cast_size=F.count("*")
    )
    return materialize(sized_links)


def ordinary_cast_pairs(
    links: DataFrame,
    show_weight: Column,
    largest_ordinary: int = MAX_ORDINARY_CAST_SIZE,
) -> DataFrame:
    """Sum the ``weight`` of shared ordinary casts per ``member_id`` and ``partner_id``.

    Each pair is aggregated once, with a map-side combine, before being emitted in both directions.
    """
    cast_ids = F.sort_array(F.collect_list("member_id"))
    return (
        links.filter(F.col("cast_size").between(2, largest_ordinary))
        # Use a fixed partition count: Spark would size tasks by input, not by exploded output.
        .repartition(choose_fixed_partition_count(links), "schedule_id")
        .groupBy("schedule_id")
        .agg(cast_ids.alias("ids"), F.first(show_weight).alias("weight"))
        .selectExpr("ids", "weight", "posexplode(ids) AS (place, a)")
        .selectExpr("a", "weight", "explode(slice(ids, place + 2, size(ids))) AS b")
        .groupBy("a", "b")
        .agg(F.sum("weight").alias("weight"))
        .selectExpr("stack(2, a, b, b, a) AS (member_id, partner_id)", "weight")
    )


def _build_large_casts(links: DataFrame) -> LargeCasts:
    # Identify each class by a 128-bit hash of its set of shows to avoid collecting them in a list.
    digest = F.sha2(F.col("schedule_id").cast("string"), 256)
    hash_parts = (
        F.bit_xor(F.xxhash64(F.lit(part), digest)).alias(part)
        for part in ("high", "low")
    )
    member_classes = materialize(
        links.groupBy("member_id").agg(F.struct(*hash_parts).alias("circle"))
    )
    class_links = materialize(
        links.join(member_classes, "member_id").drop("member_id").distinct()
    )
    overlaps = (
        tiled_join(
            class_links,
            class_links.withColumnRenamed("circle", "other_circle"),
            ["schedule_id"],
        )
        .groupBy("circle", "other_circle")
        .agg(F.count("*").alias("crowd_shows"))
    )
    return LargeCasts(links, member_classes, materialize(overlaps))
