import math

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from callboard.llm.cover_tree import SCALE, DualTreeSearch, build_tree
from callboard.llm.queries import nearest_vectors
from callboard.llm.sql import NEAREST_VECTORS
from callboard.llm.tables import SCHEMAS
from callboard.llm.top_k import top_inner_products
from tests.llm import support


def brute_force_top_k(points: np.ndarray, query_ids, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = points @ points[query_id]
        top_ids = [
            i for i in np.argsort(-scores, kind="stable")[: k + 1] if i != query_id
        ][:k]
        results += [(query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, 1)]
    return results


def generate_clustered_points(count: int, dim: int) -> np.ndarray:
    rng = np.random.default_rng(dim)
    centres = rng.integers(-100, 100, (30, dim))
    return (
        centres[rng.integers(30, size=count)] + rng.integers(-3, 4, (count, dim))
    ) * 1.0


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["embeddings"])


def test_tree_satisfies_covering_nesting_and_separation_invariants():
    tree = build_tree(
        np.arange(1_000), generate_clustered_points(1_000, 5), leaf_size=4
    )
    assert sorted(tree.ids) == list(range(1_000))
    for node, centre in enumerate(tree.points[tree.centre]):
        radius = np.linalg.norm(tree.points[tree.rows([node])] - centre, axis=1).max()
        assert radius == pytest.approx(tree.radius[node])
        if len(children := tree.children([node])):
            assert tree.centre[children[0]] == tree.centre[node]
            assert tree.rows(children).tolist() == tree.rows([node]).tolist()
            centres = tree.points[tree.centre[children]]
            distances = np.linalg.norm(centres[:, None] - centres, axis=2)
            assert distances[~np.eye(len(centres), dtype=bool)].min() > radius / SCALE


@pytest.mark.parametrize("width", [2, 16])
def test_search_prunes_most_pairs_and_returns_exact_results(width):
    points = generate_clustered_points(6_000, width)
    ids = np.arange(6_000)
    trees = build_tree(ids[::10], points[::10], 8), build_tree(ids, points, 8)
    search = DualTreeSearch(*trees, k=5, skip_own_id=True)
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(points, ids[::10], 5)
    ]
    assert sorted(zip(*search.run())) == sorted(expected)
    assert search.scored < 0.2 * 600 * 6_000


def test_handles_multiple_blocks_ties_and_heavily_duplicated_vector(spark):
    points = np.random.default_rng(1).integers(-2, 3, (900, 4)) * 1.0
    points[::3], points[1] = 2, 0
    embeddings_df = make_embeddings_df(spark, list(enumerate(points.tolist())))
    result_df = top_inner_products(
        embeddings_df.filter("vec_id < 400"),
        embeddings_df,
        5,
        block_rows=70,
        leaf_size=4,
    )
    assert sorted(result_df.collect()) == brute_force_top_k(points, range(400), 5)


def test_query_matches_reference_sql(spark, medium_dir, tmp_path):
    table = pq.read_table(
        f"{medium_dir}/embeddings.parquet", columns=["vec_id", "embedding"]
    )
    invalid_vectors = [
        None,
        *([value, *[9.0] * 63] for value in (None, math.nan, math.inf, -math.inf)),
    ]
    invalid_table = pa.table(
        [[-50 * (i + 1) for i in range(len(invalid_vectors))], invalid_vectors],
        schema=table.schema,
    )
    pq.write_table(
        pa.concat_tables([table, invalid_table]), tmp_path / "embeddings.parquet"
    )
    source = duckdb.read_parquet(f"{tmp_path}/embeddings.parquet")
    expected = source.query("embeddings", NEAREST_VECTORS).fetchall()
    assert sorted(nearest_vectors(spark, str(tmp_path)).collect()) == sorted(expected)


def test_handles_null_ids_duplicates_ragged_vectors_and_column_collisions(spark):
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (2, [4.0]),
        (3, []),
        (None, [9.0]),
    ]
    embeddings_df = support.with_clashing_columns(
        make_embeddings_df(spark, rows), "score", "id", "vector"
    )
    result_df = top_inner_products(
        embeddings_df.filter("vec_id = 1"), embeddings_df, 5, skip_own_id=False
    )
    assert sorted(result_df.collect()) == [(1, 1, 1, 5), (1, 2, 2, 3), (1, 3, 3, 0)]


def test_integer_scores_are_exact_beyond_double_precision(spark):
    rows = [(0, [2**30, 1]), (1, [2**30, 2]), (2, [2**30, 3]), (3, [2**60, 0])]
    embeddings_df = spark.createDataFrame(
        rows, "vec_id bigint, embedding array<bigint>"
    )
    result_df = top_inner_products(embeddings_df.filter("vec_id = 0"), embeddings_df, 3)
    assert sorted(result_df.collect()) == [
        (0, 1, 3, None),
        (0, 2, 2, 2**60 + 3),
        (0, 3, 1, 2**60 + 2),
    ]


def test_handles_empty_corpus(spark):
    assert (
        top_inner_products(
            make_embeddings_df(spark, [(1, [1.0])]), make_embeddings_df(spark, []), 5
        ).collect()
        == []
    )
