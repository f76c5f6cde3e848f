"""Ordered per-key window operations that stay parallel on skewed data.

Regular keys (``light``) use a standard window, with one shuffle shared by all later steps. Hot
keys (``heavy``) are range-partitioned into slices that are windowed independently. Values that
cross slice boundaries, such as the previous row or a running total, come from a summary with
one row per slice. Both paths produce the same result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from callboard.operators.skew import (
    HotKeys,
    repartition_by_keys,
    find_hot_keys,
    prepare_hot_key_lookup,
    get_hot_key_threshold,
    get_shuffle_partitions,
)
from callboard.workspace import checkpoint

_SLICE = "_slice"
_CARRIED = "_carried"

# Use several slices per partition to reduce imbalance from hash collisions.
_SLICES_PER_PARTITION = 4


@dataclass(frozen=True)
class Timelines:
    """Rows partitioned by key and ordered within each key. Create instances with :meth:`of`."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    light: DataFrame
    heavy: DataFrame | None = None
    hot: HotKeys | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        drop_copies: bool = False,
        census: DataFrame | None = None,
    ) -> Timelines:
        """Partition ``df`` by non-null ``keys``. ``order`` must be unique within each key.

        ``drop_copies`` deduplicates on the key and order columns, with no extra shuffle for
        regular keys. Hot keys are detected from ``census``, which defaults to ``df``.
        """
        spark, keys, order = df.sparkSession, tuple(keys), tuple(order)

        def maybe_deduplicate(subset_df: DataFrame) -> DataFrame:
            return (
                subset_df.dropDuplicates([*keys, *order]) if drop_copies else subset_df
            )

        hot_keys = find_hot_keys(df if census is None else census, keys)
        if hot_keys is None:
            return cls(keys, order, maybe_deduplicate(repartition_by_keys(df, keys)))

        num_partitions = min(
            get_shuffle_partitions(spark),
            math.ceil(hot_keys.rows / get_hot_key_threshold(spark)),
        )
        sliced_df = (
            maybe_deduplicate(df.filter(hot_keys.test))
            .repartitionByRange(num_partitions * _SLICES_PER_PARTITION, *keys, *order)
            .withColumn(_SLICE, F.spark_partition_id())
        )
        regular_df = maybe_deduplicate(
            repartition_by_keys(df.filter(~hot_keys.test), keys)
        )
        # Range boundaries are sampled, so checkpoint to keep the slices stable across reads.
        checkpointed_df = checkpoint(sliced_df)
        # Fix the partition count: a key's slices compress so well that Spark would coalesce them.
        return cls(
            keys,
            order,
            regular_df,
            checkpointed_df.repartition(num_partitions, *keys, _SLICE),
            hot_keys,
        )

    def rows(self) -> DataFrame:
        """Return all rows as a single DataFrame, including any added columns."""
        if self.heavy is None:
            return self.light
        return self.light.unionByName(self.heavy.drop(_SLICE))

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> Timelines:
        """Filter rows or add columns. ``transform`` must preserve columns it does not recognize."""
        return self._apply(transform, transform)

    def with_previous(self, *columns: str) -> Timelines:
        """Add ``previous``: a struct of the preceding row's columns, null on a key's first row."""
        return self._with_neighbour("previous", F.struct(*columns), F.lag, F.max_by)

    def with_next(self, *columns: str) -> Timelines:
        """Add ``next``: a struct of the following row's columns, null on a key's last row."""
        return self._with_neighbour("next", F.struct(*columns), F.lead, F.min_by)

    def with_running_sums(self, **amounts: Column) -> Timelines:
        """Add per-key running sums of non-null ``amounts``, including the current row."""

        def add_sums(df: DataFrame, *extra_keys: str) -> DataFrame:
            window = self._window(*extra_keys).rowsBetween(Window.unboundedPreceding, 0)
            return df.withColumns(
                {n: F.sum(a).over(window) for n, a in amounts.items()}
            )

        def add_sums_across_slices(hot_df: DataFrame) -> DataFrame:
            preceding_slices = self._slices().rowsBetween(Window.unboundedPreceding, -1)
            offsets = [
                F.sum(F.sum(a)).over(preceding_slices).alias(n)
                for n, a in amounts.items()
            ]
            joined_df = self._carry(
                hot_df, add_sums(hot_df, _SLICE), F.struct(*offsets)
            )
            totals = {n: F.col(n) + F.zeroifnull(F.col(_CARRIED)[n]) for n in amounts}
            return joined_df.withColumns(totals).drop(_CARRIED)

        return self._apply(add_sums, add_sums_across_slices)

    def with_lookup(self, lookup_df: DataFrame, only_where: str = "true") -> Timelines:
        """Left join a lookup table with at most one row per key to rows matching ``only_where``.

        For hot key rows, the lookup table is filtered to the hot keys before joining.
        """
        # Align key types, since hot keys are matched by a type-dependent hash.
        schema = self.light.schema
        lookup_df = lookup_df.withColumns(
            {k: F.col(k).cast(schema[k].dataType) for k in self.keys}
        )
        key_aliases = {key: f"_looked_up_{key}" for key in self.keys}
        conditions = [
            F.expr(only_where),
            *(F.col(a) == F.col(b) for a, b in key_aliases.items()),
        ]

        def join_lookup(left: DataFrame, right: DataFrame) -> DataFrame:
            joined_df = left.join(
                right.withColumnsRenamed(key_aliases), conditions, "left"
            )
            return joined_df.drop(*key_aliases.values())

        return self._apply(
            lambda df: join_lookup(df, lookup_df),
            lambda df: join_lookup(
                df, prepare_hot_key_lookup(lookup_df.filter(self.hot.test))
            ),
        )

    def stretches(self, *columns: str, **aggregates: Column) -> Timelines:
        """Aggregate consecutive rows with equal ``columns`` into one row (gaps and islands).

        The result contains the keys, ``columns`` and the aggregates, ordered by a 1-based
        ``stretch_no``. Comparisons are null-safe.
        """
        is_start = ~F.struct(*columns).eqNullSafe(F.col("previous"))
        numbered = self.with_previous(*columns).with_running_sums(
            stretch_no=is_start.cast("long")
        )

        def aggregate(df: DataFrame, *extra_aggs: Column) -> DataFrame:
            aliased_aggs = (agg.alias(name) for name, agg in aggregates.items())
            return df.groupBy(*self.keys, "stretch_no", *columns).agg(
                *aliased_aggs, *extra_aggs
            )

        result = numbered._apply(
            aggregate,
            lambda hot_df: checkpoint(aggregate(hot_df, F.min(_SLICE).alias(_SLICE))),
        )
        return replace(result, order=("stretch_no",))

    def per_field(self, **fields: Column) -> Timelines:
        """Unpivot ``fields`` into one timeline per field, adding ``field_name`` to the keys.

        All fields must have the same type. Their values go in the ``value`` column.
        """
        stack_args = [
            arg for name, value in fields.items() for arg in (F.lit(name), value)
        ]
        stacked = F.stack(F.lit(len(fields)), *stack_args).alias("field_name", "value")
        unpivoted = self.map(lambda df: df.select("*", stacked))
        return replace(unpivoted, keys=(*self.keys, "field_name"))

    def _with_neighbour(
        self,
        name: str,
        value: Column,
        offset_fn: Callable[..., Column],
        boundary_fn: Callable[..., Column],
    ) -> Timelines:
        def add_neighbour(df: DataFrame, *extra_keys: str) -> DataFrame:
            return df.withColumn(name, offset_fn(value).over(self._window(*extra_keys)))

        def add_neighbour_across_slices(hot_df: DataFrame) -> DataFrame:
            boundary = offset_fn(boundary_fn(value, F.struct(*self.order))).over(
                self._slices()
            )
            joined_df = self._carry(hot_df, add_neighbour(hot_df, _SLICE), boundary)
            return joined_df.withColumn(name, F.coalesce(name, _CARRIED)).drop(_CARRIED)

        return self._apply(add_neighbour, add_neighbour_across_slices)

    def _carry(
        self, hot_df: DataFrame, windowed_df: DataFrame, summary: Column
    ) -> DataFrame:
        """Compute ``summary`` for each slice and join it to ``windowed_df``."""
        summary_df = hot_df.groupBy(*self.keys, _SLICE).agg(summary.alias(_CARRIED))
        return windowed_df.join(summary_df, [*self.keys, _SLICE])

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)

    def _slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE)

    def _apply(
        self,
        regular_fn: Callable[[DataFrame], DataFrame],
        hot_fn: Callable[[DataFrame], DataFrame],
    ) -> Timelines:
        hot_df = None if self.heavy is None else hot_fn(self.heavy)
        return replace(self, light=regular_fn(self.light), heavy=hot_df)
