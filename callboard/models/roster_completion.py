"""Suggest the missing members of an incomplete cast from past co-appearances.

The model is a one-step random walk: from a member to one of their past shows, weighted by recency,
and on to another member of that show. A candidate's score for a cast is the sum of the transition
probabilities from each of its members. All past casts and member pairs contribute.

A member who is in every show has everyone as a partner, so scoring all partners for all casts does
not scale. Partners are stored in lists sorted by descending weight, and a cast's lists are scanned
further only while an unseen candidate could still reach its top k (Fagin, Lotem and Naor, "Optimal
aggregation algorithms for middleware", 2001). A member's list holds the partners from their
ordinary-sized casts. A large cast is never expanded into pairs: it is stored as one list shared by
all its members. Only scanned candidates that can still reach the top k are looked up in the cast's
other lists.
"""

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callboard.functions.dates import day_of
from callboard.functions.rosters import join_ids, ids_or_empty
from callboard.operators.costars import (
    MAX_ORDINARY_CAST_SIZE,
    ordinary_cast_pairs,
    links_with_cast_size,
)
from callboard.operators.skew import choose_fixed_partition_count, salted_join
from callboard.operators.timelines import Timelines
from callboard.state import State
from callboard.workspace import materialize

RECENCY_DAYS = 60

# Lists are scanned in tiers: this many partners first, then eight times as many each iteration.
FIRST_TIER_PARTNERS = 32
_TIER_GROWTH = 8

# Round scores so that floating-point summation order does not affect tie-breaking.
_DIGITS = 9
# Scores that differ by more than this cannot round to the same value.
_NEAR_TIE = 10.0 ** (1 - _DIGITS)

_LIST_KEY = ["is_crowd", "list_id"]
_SUGGESTION_KEY = ["schedule_id", "partner_id"]


@dataclass(frozen=True)
class CastModel:
    """Partner ``lists``, each member's ``shares`` in them, and each candidate's show count.

    A transition probability is the member's ``share`` in a list times the partner's ``weight`` in it.
    """

    lists: DataFrame
    shares: DataFrame
    candidates: DataFrame

    @classmethod
    def fit(cls, state: State, train_before: datetime) -> "CastModel":
        """Fit the model on the rosters of shows dated before ``train_before``."""
        age_days = F.datediff(day_of(F.lit(train_before)), day_of("show_date"))
        shows = state.shows.filter(F.col("show_date") < F.lit(train_before)).select(
            "schedule_id", F.pow(1 + age_days / RECENCY_DAYS, -2).alias("recency")
        )
        appearances = links_with_cast_size(
            state.seats().join(shows, "schedule_id"), state.links
        )
        members = materialize(
            appearances.groupBy("member_id").agg(
                (1 / F.sum("recency")).alias("share"), F.count("*").alias("shows")
            )
        )
        weight = F.col("recency") / (F.col("cast_size") - 1)
        large_cast_links = appearances.filter(
            F.col("cast_size") > MAX_ORDINARY_CAST_SIZE
        )
        entries = materialize(
            ordinary_cast_pairs(appearances, weight)
            .select(F.lit(False), "member_id", "partner_id", "weight")
            .union(
                large_cast_links.select(F.lit(True), "schedule_id", "member_id", weight)
            )
            .toDF(*_LIST_KEY, "partner_id", "weight")
            .withColumn("lightness", -F.col("weight"))
        )
        lists = (
            Timelines.of(entries, _LIST_KEY, ["lightness", "partner_id"])
            .with_running_sums(rank=F.lit(1))
            .rows()
            .withColumn("tier", _tier(F.col("rank")))
            .withColumn("opens_tier", F.col("tier") > _tier(F.col("rank") - 1))
            .drop("lightness", "rank")
        )
        large_cast_shares = large_cast_links.join(members, "member_id")
        member_shares = members.selectExpr(
            "false AS is_crowd", "member_id AS list_id", "member_id", "share"
        )
        shares = member_shares.union(
            large_cast_shares.select(F.lit(True), "schedule_id", "member_id", "share")
        )
        return cls(
            materialize(lists),
            materialize(shares),
            members.select("member_id", "shows"),
        )

    def suggest(self, casts: DataFrame, k: int) -> DataFrame:
        """Return the ranked top ``k`` ``suggested_ids`` per schedule, excluding its ``member_ids``.

        Ties go to the smaller id. If too few candidates have a score, the list is padded with the
        members who have the most shows.
        """
        cast_members = casts.select(
            "schedule_id", F.explode("member_ids").alias("partner_id")
        )
        fallback_candidates = (
            casts.withColumn(
                "rank", F.explode(F.sequence(F.lit(1), F.size("member_ids") + k))
            )
            .join(self._busiest(casts, k), "rank")
            .select(*_SUGGESTION_KEY, "rank")
            .join(cast_members, _SUGGESTION_KEY, "left_anti")
        )
        ranked = (
            self._best_partners(casts, cast_members, k)
            .unionByName(fallback_candidates, allowMissingColumns=True)
            .groupBy(*_SUGGESTION_KEY)
            .agg(F.max("score").alias("score"), F.min("rank").alias("rank"))
        )
        order_by = F.desc_nulls_last("score"), F.when(F.isnull("score"), F.col("rank"))
        sorted_ids = F.sort_array(F.collect_list(F.struct("place", "partner_id")))[
            "partner_id"
        ]
        top_candidates = _top_n(ranked, k, *order_by)
        return top_candidates.groupBy("schedule_id").agg(
            sorted_ids.alias("suggested_ids")
        )

    def _best_partners(
        self, casts: DataFrame, cast_members: DataFrame, k: int
    ) -> DataFrame:
        """Return the top ``k`` partners of each cast by ``score``."""
        depth = _tier(F.size("member_ids") + k).alias("depth")
        cursors = (
            casts.select(
                "schedule_id", depth, F.explode("member_ids").alias("member_id")
            )
            .join(self.shares, "member_id")
            .groupBy("schedule_id", "depth", *_LIST_KEY)
            .agg(F.sum("share").alias("share"))
        )
        next_entries = self.lists.filter("opens_tier").selectExpr(
            *_LIST_KEY,
            "tier - 1 AS depth",
            "weight AS next_weight",
            "partner_id AS next_id"
        )
        resolved = []
        while True:
            cursors = materialize(
                cursors.join(next_entries, [*_LIST_KEY, "depth"], "left")
            )
            scores = self._scores(
                materialize(self._contenders(cursors, cast_members, k)), cursors
            )
            top_partners = materialize(_top_n(scores, k, F.desc("score")))
            unresolved = materialize(
                _find_unresolved_casts(
                    top_partners.filter(F.col("place") == k), cursors
                )
            )
            resolved.append(
                top_partners.join(unresolved, "schedule_id", "left_anti").drop("place")
            )
            if unresolved.isEmpty():
                return reduce(DataFrame.unionByName, resolved)
            cursors = cursors.join(unresolved, "schedule_id").selectExpr(
                "schedule_id", "depth + 1 AS depth", *_LIST_KEY, "share"
            )

    def _contenders(
        self, cursors: DataFrame, cast_members: DataFrame, k: int
    ) -> DataFrame:
        """Return scanned candidates that may reach the top ``k``, with partial score ``chance``.

        A list in which a partner has not been seen yet can add at most its next entry's
        contribution. Candidates whose upper bound is below the partial scores of ``k`` others are
        pruned. The number of hash buckets per cast grows with the scan depth, so that no single
        task processes all of a long list.
        """
        max_gain = F.zeroifnull(F.col("share") * F.col("next_weight"))
        cast_bounds = materialize(
            cursors.groupBy("schedule_id", "depth").agg(F.sum(max_gain).alias("reach"))
        )
        tiers = cursors.join(cast_bounds.drop("depth"), "schedule_id").select(
            "*",
            max_gain.alias("gain"),
            F.explode(F.sequence(F.lit(0), "depth")).alias("tier"),
        )
        entries = salted_join(tiers, self.lists, [*_LIST_KEY, "tier"]).selectExpr(
            *_SUGGESTION_KEY, "depth", "share * weight AS chance", "gain", "reach"
        )
        excluded_members = cast_members.join(
            cast_bounds.drop("reach"), "schedule_id"
        ).withColumn("is_own", F.lit(True))
        num_buckets = F.pow(F.lit(_TIER_GROWTH), "depth").cast("long")
        bucket_window = Window.partitionBy("schedule_id", "part").orderBy(
            F.desc("chance")
        )
        threshold = F.nth_value("chance", k).over(
            bucket_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            entries.unionByName(excluded_members, allowMissingColumns=True)
            .withColumn("part", F.pmod(F.xxhash64("partner_id"), num_buckets))
            .repartition(choose_fixed_partition_count(entries), "schedule_id", "part")
            .groupBy(*_SUGGESTION_KEY, "part")
            .agg(
                F.sum("chance").alias("chance"),
                (F.max("reach") - F.sum("gain")).alias("reach"),
                F.max("is_own").alias("is_own"),
            )
            .filter(F.isnull("is_own"))
            .withColumn("bar", F.zeroifnull(threshold))
            .filter(F.col("chance") + F.col("reach") + _NEAR_TIE >= F.col("bar"))
            .select(*_SUGGESTION_KEY, "chance")
        )

    def _scores(self, candidates: DataFrame, cursors: DataFrame) -> DataFrame:
        """Compute each candidate's full score by adding contributions from unscanned tiers."""
        remaining_scores = (
            candidates.select(*_SUGGESTION_KEY)
            .join(cursors.filter(F.isnotnull("next_id")), "schedule_id")
            .join(self.lists.filter("tier > 0"), [*_LIST_KEY, "partner_id"])
            .filter("tier > depth")
            .selectExpr(*_SUGGESTION_KEY, "share * weight AS chance")
        )
        score = F.round(F.sum("chance"), _DIGITS).alias("score")
        return (
            candidates.unionByName(remaining_scores)
            .groupBy(*_SUGGESTION_KEY)
            .agg(score)
        )

    def _busiest(self, casts: DataFrame, k: int) -> DataFrame:
        """Rank candidates by show count, keeping enough to leave ``k`` after excluding any cast."""
        max_cast_size = casts.agg(F.max(F.size("member_ids"))).first()[0] or 0
        order_by = [F.desc("shows"), F.asc("member_id")]
        top_members = self.candidates.orderBy(*order_by).limit(max_cast_size + k)
        rank = F.row_number().over(Window.orderBy(*order_by))
        return top_members.select(
            F.col("member_id").alias("partner_id"), rank.alias("rank")
        )


def suggest_held_out_members(
    state: State, train_before: datetime, k: int = 5, min_cast_size: int = 5
) -> DataFrame:
    """Fit on shows before ``train_before``, then predict one held-out member of each later cast."""
    holdout_index = F.pmod("schedule_id", F.size("member_ids")).cast("int")
    test_casts = materialize(
        state.rosters()
        .filter(F.size("member_ids") >= min_cast_size)
        .join(
            state.shows.filter(F.col("show_date") >= F.lit(train_before)),
            "schedule_id",
            "left_semi",
        )
        .withColumn("hidden_member_id", F.get("member_ids", holdout_index))
        .withColumn(
            "member_ids", F.array_remove("member_ids", F.col("hidden_member_id"))
        )
    )
    suggestions = CastModel.fit(state, train_before).suggest(
        test_casts.drop("hidden_member_id"), k
    )
    return test_casts.join(suggestions, "schedule_id", "left").select(
        "schedule_id",
        "hidden_member_id",
        join_ids("suggested_ids").alias("suggested_ids"),
        F.array_contains(
            ids_or_empty("suggested_ids"), F.col("hidden_member_id")
        ).alias("hit"),
    )


def _tier(rank: Column) -> Column:
    return F.ceil(
        F.log(float(_TIER_GROWTH), F.greatest(rank / FIRST_TIER_PARTNERS, F.lit(1)))
    )


def _top_n(df: DataFrame, n: int, *order_by: Column) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("schedule_id").orderBy(*order_by, "partner_id")
    )
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def _find_unresolved_casts(kth_partners: DataFrame, cursors: DataFrame) -> DataFrame:
    """Return the casts in which an unseen candidate could still outrank the k-th partner.

    An unseen candidate reaches the upper bound only by matching the next weight in every
    unfinished list. Ties are sorted by id, so its id is at least the largest of those entries' ids.
    """
    upper_bounds = (
        cursors.filter(F.isnotnull("next_id"))
        .groupBy("schedule_id")
        .agg(
            F.round(F.sum(F.col("share") * F.col("next_weight")), _DIGITS).alias(
                "reach"
            ),
            F.max("next_id").alias("rival_id"),
        )
    )
    is_unresolved = (
        "score IS NULL OR reach > score OR reach = score AND rival_id < partner_id"
    )
    return (
        upper_bounds.join(kth_partners, "schedule_id", "left")
        .filter(is_unresolved)
        .select("schedule_id")
    )
