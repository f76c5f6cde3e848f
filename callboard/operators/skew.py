"""Utilities for handling data skew caused by hot keys.

Map-side aggregation and Spark's skew join optimization already cover aggregates and lookup joins.
This module handles the remaining cases: whole-group windows and many-to-many joins.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callboard.filesystem import FileSystem
from callboard.workspace import checkpoint

# Row count at which a key is considered hot. If unset, the threshold is the larger of the
# default and the average number of rows per shuffle partition.
HOT_KEY_ROWS_SETTING = "spark.callboard.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Any key outside the top 1,000 accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000
_SAMPLED_ROWS_PER_HOT_KEY = 50

_MIN_TASK_BYTES = 1 << 20

# Inputs below this size fit in one task, so the row count is skipped.
_LEAST_COUNTED_BYTES = 4 << 20

# The driver reads Parquet footers sequentially, so above this many files the executors count rows.
MAX_FOOTERS = 1_000

# Broadcast up to this many filter keys, so that filtered-out rows are never shuffled.
MAX_BROADCAST_KEYS = 1_000_000

# Approximate number of row pairs a join compares in the time it takes to shuffle and sort one row.
_PAIRS_PER_ROW = 50


@dataclass(frozen=True)
class HotKeys:
    """A predicate matching up to ``MAX_HOT_KEYS`` hot keys, and their estimated total row count."""

    test: Column
    rows: int


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the minimum row count for a key to be considered hot."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, None) or DEFAULT_HOT_KEY_ROWS)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_fixed_partition_count(rows: DataFrame) -> int:
    """Choose a partition count for a stage that Spark cannot or should not resize at runtime.

    Uses the session's shuffle partition count, capped at the number of cores for small inputs.
    """
    spark = rows.sparkSession
    max_tasks = max(
        spark.sparkContext.defaultParallelism,
        _estimate_input_bytes(rows) // _MIN_TASK_BYTES,
    )
    return min(get_shuffle_partitions(spark), max_tasks)


def repartition_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition ``rows`` by ``keys`` for an operation that buffers them in memory.

    Spark coalesces partitions by compressed size, which is a poor proxy for memory usage, so
    coalescing is only allowed for small inputs.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    if _estimate_input_bytes(rows) < num_partitions * _MIN_TASK_BYTES:
        return rows.repartition(*keys)
    return rows.repartition(num_partitions, *keys)


def estimate_task_count(
    rows: DataFrame, rows_per_task: int, max_rows: int | None = None
) -> int:
    """Estimate the number of tasks needed to process ``rows`` at ``rows_per_task`` each.

    Triggers a count unless the input is small or ``max_rows`` provides an upper bound.
    """
    if _estimate_input_bytes(rows) < _LEAST_COUNTED_BYTES:
        return 1
    return max(
        1, math.ceil((rows.count() if max_rows is None else max_rows) / rows_per_task)
    )


def count_rows_from_metadata(rows: DataFrame) -> int | None:
    """Sum the row counts in the input files' Parquet footers, or return None for too many files."""
    # Skip summary files, which Spark lists as inputs but reads no rows from.
    paths = [
        unquote(uri) for uri in rows.inputFiles() if uri.rpartition("/")[2][0] != "_"
    ]
    if len(paths) > MAX_FOOTERS:
        return None
    return sum(FileSystem(rows.sparkSession, path).parquet_rows(path) for path in paths)


def prepare_lookup(ids: DataFrame) -> DataFrame:
    """Prepare ``ids`` for a join with a much larger DataFrame, avoiding a sort of the large side.

    Spark sizes join tasks by compressed bytes, and a few megabytes can hold a million narrow rows.
    If ``ids`` is too large to broadcast, hint a shuffle hash join so the large side is streamed.
    """
    broadcast_threshold = ids.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        ids
        if _estimate_input_bytes(ids) <= broadcast_threshold
        else ids.hint("shuffle_hash")
    )


def prepare_key_filter(keys: DataFrame) -> DataFrame:
    """Prepare a batch's ``keys`` for a semi or anti join, similar to :func:`prepare_lookup`.

    Counts distinct keys because Spark estimates from the batch size, which includes duplicates.
    """
    keys = checkpoint(keys.distinct())
    return (
        F.broadcast(keys)
        if keys.count() <= MAX_BROADCAST_KEYS
        else keys.hint("shuffle_hash")
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Detect hot keys by sampling, or return None if there are none.

    Detection only affects the execution strategy, never query results, so ``rows`` can be any
    cheaper DataFrame with the same keys.
    """
    spark = rows.sparkSession
    threshold = get_hot_key_threshold(spark)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    key_hash = F.xxhash64(*keys)
    estimated_counts = dict(
        rows.select(key_hash.alias("key_hash"))
        .sample(fraction, seed=0)
        .rollup("key_hash")
        .agg(F.ceil(F.count("*") / fraction).alias("estimate"))
        .orderBy(F.desc("estimate"))
        .take(MAX_HOT_KEYS + 1)
    )
    total_rows = estimated_counts.pop(None, 0)
    if spark.conf.get(HOT_KEY_ROWS_SETTING, None) is None:
        threshold = max(threshold, total_rows / get_shuffle_partitions(spark))
    hot_counts = {
        hashed: count
        for hashed, count in estimated_counts.items()
        if count >= threshold
    }
    return (
        HotKeys(key_hash.isin(list(hot_counts)), sum(hot_counts.values()))
        if hot_counts
        else None
    )


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    census: DataFrame | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add group-level aggregates to each row, like an unordered window. Keys must not be null.

    Hot keys are aggregated separately and joined back using :func:`prepare_hot_key_lookup`.
    They are detected from ``census``, which defaults to ``rows``.
    """
    hot_keys = find_hot_keys(rows if census is None else census, keys)
    window_cols = {
        name: agg.over(Window.partitionBy(*keys)) for name, agg in aggregates.items()
    }
    if hot_keys is None:
        return rows.withColumns(window_cols)
    hot_df = checkpoint(rows.filter(hot_keys.test))
    totals_df = hot_df.groupBy(*keys).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    regular_df = rows.filter(~hot_keys.test).withColumns(window_cols)
    return regular_df.unionByName(
        hot_df.join(prepare_hot_key_lookup(totals_df), list(keys))
    )


def prepare_hot_key_lookup(lookup_df: DataFrame) -> DataFrame:
    """Checkpoint a lookup table with one row per hot key before joining it to those keys' rows.

    There is no broadcast hint because a single row can contain an entire roster. Spark broadcasts
    the table if its measured size is small, and otherwise splits the other side of the join.
    """
    return checkpoint(lookup_df)


def salted_join(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join with salting, for keys where many ``rows`` match several rows of ``table``.

    Spark misses this skew because it is in the join output. Hot key rows are salted across all
    partitions, and matching ``table`` rows are replicated per salt. ``rows`` is read twice.
    """
    hot_keys = find_hot_keys(rows, keys)
    if hot_keys is None:
        return rows.join(table, list(keys))
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    salted_keys = [*keys, "_salt"]
    num_salts = F.when(hot_keys.test, num_partitions).otherwise(1).cast("long")

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        return df.withColumn("_salt", salt).repartition(num_partitions, *salted_keys)

    # Align key types, since hot keys are matched by a type-dependent hash.
    table = table.withColumns({k: F.col(k).cast(rows.schema[k].dataType) for k in keys})
    salted_df = salt_and_repartition(rows, F.pmod(F.xxhash64(*rows.columns), num_salts))
    replicated_df = salt_and_repartition(
        table, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, salted_keys).drop("_salt")


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on keys that may have many rows on both sides.

    Spark detects skew from task input size, but here the cost is the product of both row counts.
    Keys with a large product are split into a grid of tiles, each joining a bounded part of each
    side. Both inputs are read more than once, so they should be cheap to compute or materialized.
    """
    keys = list(keys)
    tile_size = math.isqrt(get_hot_key_threshold(left.sparkSession) * _PAIRS_PER_ROW)
    tagged_keys_df = left.select(*keys, F.lit(True).alias("_is_left")).unionByName(
        right.select(*keys, F.lit(False).alias("_is_left"))
    )
    grid_sizes_df = checkpoint(
        tagged_keys_df.groupBy(*keys)
        .agg(
            F.ceil(F.count_if("_is_left") / tile_size).alias("_left_parts"),
            F.ceil(F.count_if(~F.col("_is_left")) / tile_size).alias("_right_parts"),
        )
        .filter("_left_parts * _right_parts > 1")
    )
    if grid_sizes_df.isEmpty():
        return left.join(right, keys)

    tile_keys = [*keys, "_left", "_right"]
    num_partitions = get_shuffle_partitions(left.sparkSession)

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        num_salts, num_replicas = (
            F.coalesce(f"{axis}_parts", F.lit(1)) for axis in (salt_col, replica_col)
        )
        tiled_df = df.join(grid_sizes_df, keys, "left").select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), num_salts).alias(salt_col),
            F.explode(F.sequence(F.lit(0), num_replicas - 1)).alias(replica_col),
        )
        return tiled_df.repartition(num_partitions, *tile_keys)

    left_tiles = assign_tiles(left, "_left", "_right")
    return left_tiles.join(assign_tiles(right, "_right", "_left"), tile_keys).drop(
        "_left", "_right"
    )


@contextmanager
def repeated_join(
    rows: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Repartition and cache ``rows``, and yield a function joining them to one value row per key.

    Intended for iterative algorithms where only the values change. Hot key rows are salted
    across all partitions, and their value rows are replicated per salt.
    """
    num_partitions = choose_fixed_partition_count(rows)
    hot_keys = find_hot_keys(rows, [key])
    join_keys = [key] if hot_keys is None else [key, "_salt"]
    if hot_keys is not None:
        num_salts = F.when(hot_keys.test, num_partitions).otherwise(1).cast("long")
        rows = rows.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), num_salts))
    cached_df = rows.repartition(num_partitions, *join_keys).persist()

    def join_values(values_df: DataFrame) -> DataFrame:
        if hot_keys is not None:
            values_df = values_df.withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
            )
        copartitioned_df = values_df.repartition(num_partitions, *join_keys).hint(
            "shuffle_hash"
        )
        return cached_df.join(copartitioned_df, join_keys).drop("_salt")

    try:
        cached_df.count()
        yield join_values
    finally:
        cached_df.unpersist()


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the plan's sources. Spark reports unknown sizes as very large."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
