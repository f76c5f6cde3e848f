"""Range partitioning of a table by its leading key, with one Parquet folder per range, so a batch
reads and rewrites only the ranges that contain its keys."""

from __future__ import annotations

import json
from bisect import bisect_right
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANGE = "range_no"

# Keys sampled per subrange to pick split points; enough to balance sizes within a few percent.
_KEYS_PER_PIECE = 1_000


@dataclass(frozen=True)
class KeyRanges:
    """The boundaries and storage folders of a table's key ranges.

    Range n is stored in ``folders[n]`` (None if empty) and has exclusive upper bound ``bounds[n]``.
    The first range also contains null keys, and the last has no upper bound.
    """

    bounds: list[int] = field(default_factory=list)
    folders: list[str | None] = field(default_factory=lambda: [None])

    def range_of(self, key: str) -> Column:
        """Return the index of the range containing each key, using binary search."""
        bounds = F.from_json(F.lit(json.dumps(self.bounds)), "array<bigint>")
        key_value = F.col(key).cast("long")

        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.get(bounds, index + step - 1) <= key_value, index + step
            ).otherwise(index)

        steps = [1 << bit for bit in range(len(self.bounds).bit_length(), -1, -1)]
        return F.aggregate(F.lit(steps), F.lit(0), advance).alias(RANGE)

    def row_counts(self, df: DataFrame, key: str) -> dict[int, int]:
        """Count the rows of ``df`` per range, omitting ranges with no rows."""
        return dict(df.groupBy(self.range_of(key)).count().collect())

    def one_task_each(self, df: DataFrame, key: str) -> DataFrame:
        """Add the range index and repartition into one sorted partition per range with no folder."""
        partition_ids = [0, *accumulate(int(folder is None) for folder in self.folders)]
        partition_id = F.get(
            F.from_json(F.lit(json.dumps(partition_ids)), "array<int>"), F.col(RANGE)
        )
        with_range = df.select("*", self.range_of(key))
        return with_range.repartitionById(
            partition_ids[-1], partition_id
        ).sortWithinPartitions(RANGE, key)

    def split(
        self,
        df: DataFrame,
        key: str,
        split_counts: dict[int, int],
        sizes: dict[int, int],
    ) -> KeyRanges:
        """Split each range in ``split_counts`` into roughly that many evenly sized subranges.

        ``sizes`` gives the approximate row count of each range. In the result, these ranges and
        their subranges have no folder because they still need to be written.
        """
        bounds = set(self.bounds)
        if oversized := {
            range_no: count for range_no, count in split_counts.items() if count > 1
        }:
            num_splits = sum(oversized.values())
            sample_size = num_splits * _KEYS_PER_PIECE
            total_rows = sum(sizes[range_no] for range_no in oversized)
            sampled_keys = df.select(key).sample(
                min(1.0, sample_size / total_rows), seed=0
            )
            probabilities = [i / num_splits for i in range(1, num_splits)]
            quantiles = F.percentile_approx(
                F.col(key).cast("long"), probabilities, accuracy=sample_size
            )
            (split_points,) = (
                sampled_keys.filter(self.range_of(key).isin(list(oversized)))
                .agg(quantiles)
                .first()
            )
            bounds.update(split_points or [])
        parent_ranges = [
            0,
            *(bisect_right(self.bounds, start) for start in sorted(bounds)),
        ]
        folders = [
            None if parent in split_counts else self.folders[parent]
            for parent in parent_ranges
        ]
        return KeyRanges(sorted(bounds), folders)
