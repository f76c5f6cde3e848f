"""2D edge partitioning for iterative message passing, with shuffle cost that scales by node count.

When edges are partitioned by source alone, every task has edges to almost every target, so summing
per target shuffles nearly one row per edge. Here each task holds one tile of a grid: the edges from
one source bucket to one target bucket. A node's value is replicated to each tile in its row, and
each tile in its column produces one partial sum, regardless of the node's degree.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Limits bucket size: a task holds one bucket's values and another bucket's sums in memory.
_BAND_NODES = 2_000_000

_TILE = "_tile"


@contextmanager
def grid_join(
    edges: DataFrame, source: str, target: str, nodes: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Shuffle ``edges`` once, and yield a function that joins them with one value row per source.

    Node IDs must be integers. There is about one tile per core, or more if the node count
    ``nodes`` would make the buckets too large.
    """
    cores = edges.sparkSession.sparkContext.defaultParallelism
    min_buckets = nodes // _BAND_NODES + 1
    height = max(math.isqrt(cores), min_buckets)
    width = max(cores // height, min_buckets)

    def hash_to_bucket(node_column: str, num_buckets: int) -> Column:
        return F.pmod(
            F.xxhash64(F.col(node_column).cast("long")), F.lit(num_buckets)
        ).cast("int")

    def partition_by_tile(df: DataFrame, tile: Column) -> DataFrame:
        return df.withColumn(_TILE, tile).repartitionById(height * width, _TILE)

    row_offset = hash_to_bucket(source, height) * width
    row_tiles = F.explode(F.sequence(row_offset, row_offset + width - 1))
    cached_edges = partition_by_tile(
        edges, row_offset + hash_to_bucket(target, width)
    ).persist()

    def join_values(values: DataFrame) -> DataFrame:
        replicated_values = partition_by_tile(values, row_tiles).hint("shuffle_hash")
        return cached_edges.join(replicated_values, [_TILE, source]).drop(_TILE)

    try:
        cached_edges.count()
        yield join_values
    finally:
        cached_edges.unpersist()
