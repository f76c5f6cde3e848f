"""Exact top-k inner product search using cover trees over both queries and data.

Each side is hash-partitioned into blocks of bounded size, and each block is indexed once. A
dual-tree search runs on every pair of query and data trees, and the results are merged per query.
"""

import io
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from callboard.llm.cover_tree import CoverTree, DualTreeSearch, build_tree
from callboard.operators.skew import get_shuffle_partitions
from callboard.workspace import materialize


def quantize(vector: Column, levels: int) -> Column:
    """Multiply each component by ``levels`` and round down. Non-finite components become null."""
    return F.transform(
        vector.cast("array<double>"),
        lambda x: F.when(_is_finite(x), F.floor(x * levels)),
    )


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    block_rows: int = 8_192,
    leaf_size: int = 64,
) -> DataFrame:
    """Return the top ``k`` matches for each query by inner product.

    Both inputs need an integer ``vec_id`` and an ``embedding``; other columns are ignored. The
    output has ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties go to the smaller id,
    and a query with fewer than ``k`` candidates returns them all. Scores are exact bigints (null on
    overflow) for integer vectors and doubles otherwise. ``block_rows`` and ``leaf_size`` only
    affect memory use and speed.

    Rows with a null id, a null vector, or a null or non-finite component are excluded. Shorter
    vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically smallest
    vector. If either input is empty, the result is empty.
    """
    (valid_queries, query_count, query_dim), (valid_data, data_count, data_dim) = map(
        _filter_valid_vectors, (queries, data)
    )
    dim = max(query_dim, data_dim)
    num_query_blocks, num_data_blocks = (
        count // block_rows + 1 for count in (query_count, data_count)
    )
    query_trees = _build_trees(valid_queries, num_query_blocks, dim, leaf_size)
    data_trees = _build_trees(valid_data, num_data_blocks, dim, leaf_size)

    def search_tree_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(*batch.columns):
                trees = (
                    CoverTree(**np.load(io.BytesIO(tree.as_py()))) for tree in pair
                )
                *ids, scores = DualTreeSearch(*trees, k, skip_own_id).run()
                rounded = scores.astype(np.float64)
                columns = [*ids, rounded, (scores - rounded).astype(np.float64)]
                yield pa.record_batch(
                    columns, names=["query_id", "vec_id", "rounded", "rest"]
                )

    rank_window = Window.partitionBy("query_id").orderBy(
        F.desc("rounded"), F.desc("rest"), "vec_id"
    )
    score = F.col("rounded")
    if _has_integer_embeddings(queries) and _has_integer_embeddings(data):
        score = F.try_add(score.try_cast("long"), F.col("rest").try_cast("long"))
    return (
        _cross_join_trees(query_trees, num_query_blocks, data_trees, num_data_blocks)
        .mapInArrow(
            search_tree_pairs,
            "query_id bigint, vec_id bigint, rounded double, rest double",
        )
        .withColumn("score", score)
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _has_integer_embeddings(rows: DataFrame) -> bool:
    return isinstance(rows.schema["embedding"].dataType.elementType, IntegralType)


def _is_finite(number: Column) -> Column:
    return F.abs(number) < math.inf


def _filter_valid_vectors(rows: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the valid vectors deduplicated by id, their count, and their maximum dimension."""
    valid_vectors = materialize(
        rows.selectExpr(
            "bigint(vec_id) AS id", "cast(embedding AS array<double>) AS vector"
        )
        .filter(F.col("id").isNotNull() & F.forall("vector", _is_finite))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    count, dim = valid_vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return valid_vectors, count, dim or 1


def _build_trees(
    rows: DataFrame, num_blocks: int, dim: int, leaf_size: int
) -> DataFrame:
    """Build a serialized ``tree`` per ``block``, hashing on id to spread identical vectors evenly."""

    def index_block(block: pa.Table) -> pa.Table:
        vectors = block["vector"].combine_chunks()
        points = np.zeros((len(block), dim))
        has_value = np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]
        points[has_value] = vectors.flatten().to_numpy()
        buffer = io.BytesIO()
        np.savez(buffer, **vars(build_tree(block["id"].to_numpy(), points, leaf_size)))
        return pa.table({"block": block["block"][:1], "tree": [buffer.getvalue()]})

    rows_with_block = rows.withColumn(
        "block", F.pmod(F.xxhash64("id"), F.lit(num_blocks)).cast("int")
    )
    return materialize(
        rows_with_block.groupBy("block").applyInArrow(
            index_block, "block int, tree binary"
        )
    )


def _cross_join_trees(
    query_trees: DataFrame,
    num_query_blocks: int,
    data_trees: DataFrame,
    num_data_blocks: int,
) -> DataFrame:
    """Cross join query and data trees using a grid with about one tile per shuffle partition.

    Each tree is shuffled once per grid row or column, rather than once per tree it is paired with.
    """
    num_partitions = get_shuffle_partitions(query_trees.sparkSession)
    grid_rows = max(
        1,
        min(
            num_query_blocks,
            num_partitions,
            math.isqrt(num_partitions * num_query_blocks // num_data_blocks),
        ),
    )
    grid_cols = min(num_data_blocks, num_partitions // grid_rows)
    query_tiles_sql = f"transform(sequence(0, {grid_cols - 1}), place -> block % {grid_rows} * {grid_cols} + place)"
    data_tiles_sql = f"transform(sequence(0, {grid_rows - 1}), place -> place * {grid_cols} + block % {grid_cols})"

    def replicate(trees: DataFrame, alias: str, tiles_sql: str) -> DataFrame:
        replicas = trees.selectExpr(f"tree AS {alias}", f"explode({tiles_sql}) AS tile")
        return replicas.repartition(num_partitions, "tile").hint("merge")

    pairs = replicate(data_trees, "data", data_tiles_sql).join(
        replicate(query_trees, "queries", query_tiles_sql), "tile"
    )
    return pairs.select("queries", "data")
