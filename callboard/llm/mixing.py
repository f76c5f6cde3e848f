"""Mix sources to target weights using capped water-filling and seeded sampling.

A document's size is its word count. The word budget is allocated to sources in proportion to their
weights. A source that would exceed ``max_epochs`` epochs is capped, and the excess is redistributed
by weight until no source exceeds its cap. Each document is then emitted once per whole epoch, and
the fractional epoch is filled with the documents that come first in a seeded random order.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callboard.llm.columns import (
    WORD_PATTERN,
    find_matches,
    text_or_empty,
    with_exploded_fields,
)
from callboard.llm.groups import with_position
from callboard.workspace import materialize

# Each source's sampling threshold is found by radix selection on the 63-bit draws. These are the
# low bits still ignored after each pass, which narrows the search 1,024-fold, 65,536-fold and fully.
_IGNORED_BITS = (63, 53, 37, 0)


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan that determines how many times each document is emitted.

    ``sources`` has one row per source, with ``weight``, ``source_size``, ``target``,
    ``whole_epochs`` and ``last_draw``, the largest draw that gets an extra repetition. It is
    materialized, so Spark broadcasts it if it is small enough and otherwise splits skewed sources.
    """

    sizes: DataFrame
    sources: DataFrame
    seed: int

    def allocation(self) -> DataFrame:
        """Return each input row's size, source size and target, ``repeats`` and words ``taken``."""
        return _join_on_source(self.sizes, self.sources).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * _repeat_count()).alias("taken"),
            "source",
            "weight",
            _repeat_count().alias("repeats"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus: each row of ``docs`` once per repeat, numbered by ``epoch``."""
        packed = docs.select(
            "source", _random_draw(self.seed), F.struct("*").alias("row")
        )
        sampled = _join_on_source(packed, self.sources).filter(_repeat_count() > 0)
        epochs = F.arrays_zip(F.sequence(F.lit(1), _repeat_count()).alias("epoch"))
        return with_exploded_fields(sampled, epochs, packed_in="row")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus word count, given ``source`` and ``weight`` rows.

    Each source's sampled word count differs from its target by at most half its largest document.
    The plan depends only on the rows and the seed, not on row order or partitioning.

    A null text has size 0, and a null source is treated as a regular source. Sources without a
    positive weight are not sampled, and multiple weights for a source are summed. If every source
    is capped, the mix stays below its budget. Duplicate rows all count, and rows with the same id
    (including null) and text are sampled together, like one larger document. Empty input produces
    an empty mix.
    """
    word_count = F.size(find_matches(text_or_empty(), WORD_PATTERN)).cast("long")
    sizes = materialize(
        docs.select("doc_id", "source", word_count.alias("size"), _random_draw(seed))
    )
    sources = materialize(
        sizes.select("source", "size")
        .unionByName(weights.select("source", "weight").filter("weight > 0"), True)
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            F.coalesce(F.sum("weight"), F.lit(0)).cast("double").alias("weight"),
        )
        .filter("source_size IS NOT NULL")
    )
    cap = F.col("source_size").cast("double") * max_epochs
    target = F.least(cap, F.col("weight") * _words_per_unit_weight(sources, cap, share))
    whole_epochs = F.coalesce(F.floor(F.try_divide(target, "source_size")), F.lit(0))
    targets = sources.withColumns({"target": target, "whole_epochs": whole_epochs})
    source_plans = _join_on_source(
        targets, _find_draw_thresholds(sizes, targets), "left"
    )
    return MixPlan(sizes, materialize(source_plans), seed)


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    sources = with_position(
        docs.select("source").distinct(), F.asc_nulls_last("source")
    )
    weight_index = (F.col("position") % len(weights)).cast("int")
    return sources.select("source", F.lit(list(weights))[weight_index].alias("weight"))


def _words_per_unit_weight(sources: DataFrame, cap: Column, share: float) -> float:
    """Compute the water-filling level: words allocated per unit of weight to uncapped sources."""
    level, prev_num_capped = 0.0, None
    while True:
        is_capped = cap <= F.col("weight") * level
        num_capped, remaining_words, remaining_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * share - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not remaining_weight:
            return level
        level = max(level, remaining_words / remaining_weight)
        prev_num_capped = num_capped


def _find_draw_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the draw at which each source's cumulative size is closest to its fractional epoch.

    Radix selection avoids sorting any source. Each pass sums sizes per bucket of draws, and keeps
    the bucket in which the cumulative sum reaches the remaining word budget, ``wanted``.
    """
    buckets = targets.selectExpr(
        "source", "0L AS prefix", "target - whole_epochs * source_size AS wanted"
    )
    offset = F.sum("words").over(
        Window.partitionBy("source").orderBy("prefix")
    ) - F.col("words")
    for coarse_shift, fine_shift in pairwise(_IGNORED_BITS):
        buckets = materialize(
            _join_on_source(sizes, buckets)
            .filter(F.shiftright("draw", coarse_shift) == F.col("prefix"))
            .groupBy(
                "source", "wanted", F.shiftright("draw", fine_shift).alias("prefix")
            )
            .agg(F.sum("size").alias("words"))
            .withColumn("wanted", F.col("wanted") - offset)
            .filter("wanted > 0 AND wanted <= words")
        )
    return buckets.selectExpr(
        "source", "if(2 * wanted > words, prefix, prefix - 1) AS last_draw"
    )


def _random_draw(seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1).alias(
        "draw"
    )


def _repeat_count() -> Column:
    return F.expr("whole_epochs + if(draw <= last_draw, 1, 0)")


def _join_on_source(
    df: DataFrame, per_source: DataFrame, how: str = "inner"
) -> DataFrame:
    other = per_source.withColumnRenamed("source", "other_source")
    return df.join(other, F.expr("source <=> other_source"), how).drop("other_source")
