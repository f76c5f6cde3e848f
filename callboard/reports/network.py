"""Top partners, teams and centrality in the co-appearance graph."""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callboard.operators.components import connected_components
from callboard.operators.costars import CostarNetwork, LargeCasts
from callboard.operators.grid import grid_join
from callboard.operators.skew import repeated_join, tiled_join, with_group_totals
from callboard.workspace import checkpoint, materialize

_ITERATIONS_PER_CHECKPOINT = 5


def top_partners(
    network: CostarNetwork, members: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each member's top partners by number of shared shows, breaking ties by lowest id."""
    shared_shows = F.col("ordinary_shows") + F.col("crowd_shows")
    candidates = network.pairs.select(
        "member_id", "partner_id", shared_shows.alias("shared_shows")
    )
    if network.crowds is not None:
        candidates = (
            candidates.unionByName(_get_large_cast_candidates(network.crowds, top_n))
            .groupBy("member_id", "partner_id")
            .agg(F.max("shared_shows").alias("shared_shows"))
        )
    partner_names = members.selectExpr(
        "member_id AS partner_id", "name AS partner_name"
    )
    return (
        _top_n_per_key(
            candidates, "member_id", top_n, F.desc("shared_shows"), "partner_id"
        )
        .join(network.members, "member_id")
        .join(partner_names, "partner_id")
        .withColumn("share", F.col("shared_shows") / F.col("appearances"))
        .select(
            "member_id", "place", "partner_id", "partner_name", "shared_shows", "share"
        )
    )


def teams(
    network: CostarNetwork, min_shared: int = 5, min_percent: int = 40
) -> DataFrame:
    """Assign each member to a team: their connected component in the graph of close pairs.

    Two members are close if they share at least ``min_shared`` shows and these are at least
    ``min_percent`` of the shows in which either appears (Jaccard similarity).
    """

    def is_close(shared_shows: Column) -> Column:
        union_size = F.col("appearances") + F.col("other_appearances") - shared_shows
        return (shared_shows >= min_shared) & (
            shared_shows * 100 >= union_size * min_percent
        )

    members = materialize(network.members.select("member_id", "appearances"))
    shared_shows = F.col("ordinary_shows") + F.col("crowd_shows")
    # Pairs that are close through large casts alone are handled by _build_large_cast_edges.
    edges = (
        network.pairs.join(members, "member_id")
        .join(members.toDF("partner_id", "other_appearances"), "partner_id")
        .filter(is_close(shared_shows) & ~is_close(F.col("crowd_shows")))
        .select("member_id", "partner_id", F.lit(1).alias("close_members"))
    )
    if network.crowds is not None:
        edges = edges.unionByName(
            _build_large_cast_edges(network.crowds, members, is_close)
        )
    edges = materialize(edges)

    components = connected_components(edges.drop("close_members")).toDF(
        "member_id", "team_id"
    )
    degrees = edges.groupBy("member_id").agg(
        F.sum("close_members").alias("close_members")
    )
    assignments = (
        members.join(components, "member_id", "left")
        .join(degrees, "member_id", "left")
        .withColumn("team_id", F.coalesce("team_id", "member_id"))
        .fillna({"close_members": 0})
    )
    with_sizes = with_group_totals(
        assignments, ["team_id"], census=components, team_size=F.count("*")
    )
    return with_sizes.select("member_id", "team_id", "team_size", "close_members")


def centrality(
    network: CostarNetwork, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the degree, strength and weighted PageRank of every member who shares a show."""
    pairs = materialize(network.pairs)
    nodes = materialize(
        network.members.join(_count_partners(pairs, network.crowds), "member_id")
    )
    node_count = nodes.count()
    uniform_score = 1 / max(node_count, 1)
    edges = pairs.drop("crowd_shows")
    strengths = nodes.select("member_id", "strength")
    next_score = ((1 - damping) * uniform_score + damping * F.sum("flow")).alias(
        "score"
    )

    with ExitStack() as stack:
        join_edges = stack.enter_context(
            grid_join(edges, "member_id", "partner_id", node_count)
        )
        compute_large_cast_contribs = (
            network.crowds and _build_large_cast_contributions(network.crowds, stack)
        )
        scores = strengths.withColumn("score", F.lit(uniform_score))
        for remaining in reversed(range(iterations)):
            normalized_scores = scores.selectExpr(
                "member_id", "score / strength AS paid"
            )
            contribs = join_edges(normalized_scores).selectExpr(
                "partner_id AS member_id", "ordinary_shows * paid AS flow"
            )
            if compute_large_cast_contribs:
                contribs = contribs.unionByName(
                    compute_large_cast_contribs(normalized_scores)
                )
            scores = (
                contribs.unionByName(strengths, allowMissingColumns=True)
                .groupBy("member_id")
                .agg(F.max("strength").alias("strength"), next_score)
            )
            if (
                compute_large_cast_contribs
                or remaining % _ITERATIONS_PER_CHECKPOINT == 0
            ):
                scores = checkpoint(scores)
    return nodes.select("member_id", "partners").join(scores, "member_id")


def _top_n_per_key(
    df: DataFrame, key: str, top_n: int, *order_by: Column | str
) -> DataFrame:
    """Return the top rows per key, ranked in ``place``. Spark prunes them before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= top_n)


def _get_large_cast_candidates(large_casts: LargeCasts, top_n: int) -> DataFrame:
    """Return the partners who could rank in the top N through large casts alone.

    All members of a ``circle`` rank others identically by large-cast shows and id, and ordinary
    shows only improve a partner's rank. ``top_n + 1`` candidates are kept because one of them may
    be the member being ranked for.
    """
    partners = large_casts.circles.toDF("partner_id", "other_circle")
    lowest_ids = _top_n_per_key(partners, "other_circle", top_n + 1, "partner_id")
    candidates = large_casts.overlaps.join(materialize(lowest_ids), "other_circle")
    top_candidates = _top_n_per_key(
        candidates, "circle", top_n + 1, F.desc("crowd_shows"), "partner_id"
    )
    return (
        large_casts.circles.join(materialize(top_candidates), "circle")
        .filter("member_id != partner_id")
        .select("member_id", "partner_id", F.col("crowd_shows").alias("shared_shows"))
    )


def _build_large_cast_edges(
    large_casts: LargeCasts, members: DataFrame, is_close: Callable[[Column], Column]
) -> DataFrame:
    """Build a reduced edge set and degree counts for pairs close through large casts alone.

    Members with the same ``circle`` and appearance count form a cohort and have the same neighbors.
    So it is enough to link each to their cohort's representative (its lowest member id), and the
    representatives of close cohorts to one another.
    """
    cohort_cols = ["circle", "appearances"]
    aggregations = {"head": F.min("member_id"), "size": F.count("*")}
    large_cast_members = large_casts.circles.join(members, "member_id")
    cohort_members = materialize(
        with_group_totals(large_cast_members, cohort_cols, **aggregations)
    )
    cohorts = cohort_members.filter("member_id = head").select(
        *cohort_cols, "head", "size"
    )
    other_cohorts = cohorts.toDF(*(f"other_{column}" for column in cohorts.columns))
    cohort_overlaps = materialize(tiled_join(large_casts.overlaps, cohorts, ["circle"]))
    close_cohorts = materialize(
        tiled_join(cohort_overlaps, other_cohorts, ["other_circle"])
        .filter(is_close(F.col("crowd_shows")))
        .select(
            "head",
            "other_head",
            F.expr("other_size - int(head = other_head)").alias("others"),
        )
    )
    degrees = materialize(
        close_cohorts.groupBy("head").agg(F.sum("others").alias("close_members"))
    )
    member_edges = cohort_members.join(degrees, "head").select(
        "member_id", "head", "close_members"
    )
    cohort_edges = close_cohorts.select("head", "other_head", F.lit(0))
    return member_edges.union(cohort_edges).toDF(
        "member_id", "partner_id", "close_members"
    )


def _count_partners(pairs: DataFrame, large_casts: LargeCasts | None) -> DataFrame:
    partners = pairs.filter("crowd_shows = 0").select(
        "member_id", F.lit(1).alias("partners")
    )
    if large_casts is not None:
        sizes = materialize(
            large_casts.circles.groupBy(F.col("circle").alias("other_circle")).count()
        )
        overlaps = large_casts.overlaps.join(sizes, "other_circle")
        degrees = materialize(
            overlaps.groupBy("circle").agg((F.sum("count") - 1).alias("partners"))
        )
        partners = partners.unionByName(
            large_casts.circles.join(degrees, "circle").drop("circle")
        )
    return partners.groupBy("member_id").agg(F.sum("partners").alias("partners"))


def _build_large_cast_contributions(
    large_casts: LargeCasts, stack: ExitStack
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that computes PageRank contributions within large casts.

    Each member receives the sum of the whole cast's contributions minus their own.
    """
    join_by_member = stack.enter_context(repeated_join(large_casts.seats, "member_id"))
    join_by_show = stack.enter_context(repeated_join(large_casts.seats, "schedule_id"))

    def compute_contribs(normalized_scores: DataFrame) -> DataFrame:
        outgoing = join_by_member(normalized_scores)
        incoming = join_by_show(
            outgoing.groupBy("schedule_id").agg(F.sum("paid").alias("flow"))
        )
        return incoming.select("member_id", "flow").union(
            outgoing.select("member_id", -F.col("paid"))
        )

    return compute_contribs
