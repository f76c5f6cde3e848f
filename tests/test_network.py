from itertools import islice, repeat
from math import isqrt
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from callboard.operators.components import (
    CHUNK_EDGES,
    iter_chunks,
    connected_components,
)
from callboard.operators.costars import build_costar_network
from callboard.operators.grid import grid_join
from callboard.reports import network
from callboard.reports.similar_rosters import similar_roster_pairs
from callboard.sources.tables import Tables
from tests.support import links, make_member, collect_rows, show, run_sql_query


def test_iter_chunks_lazily_yields_bounded_chunks():
    infinite_batches = repeat(pa.record_batch({"node": range(7)}))
    assert [len(chunk) for chunk in islice(iter_chunks(infinite_batches, 10), 3)] == [
        10
    ] * 3
    assert [len(chunk) for chunk in iter_chunks(islice(infinite_batches, 2), 4)] == [
        4,
        4,
        4,
        2,
    ]


@pytest.mark.parametrize("chunk_edges", [CHUNK_EDGES, 20])
def test_connected_components_of_chains_and_stars_across_partitions(spark, chunk_edges):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    random_ids = Random(0).sample(range(-(10**12), -1), 150)
    chains = [list(range(1_000)), random_ids, [2**63 - 1, -(2**63)]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    star = range(2_000, 2_300)
    edges += [(star[-1], node) for node in star] + [(5_000, 5_000)]

    edges_df = session.createDataFrame(edges, "a bigint, b bigint")
    components_df = connected_components(edges_df, chunk_edges=chunk_edges)

    assert dict(components_df.collect()) == {
        n: min(nodes) for nodes in [*chains, star] for n in nodes
    }


@pytest.mark.parametrize("largest_ordinary", [1, 3, 5])
def test_large_cast_handling_preserves_partners_and_teams(
    spark, awkward_dir, largest_ordinary
):
    state = Tables(spark, awkward_dir).state
    graph = build_costar_network(state, largest_ordinary)
    assert graph.crowds is not None
    partners_df = network.top_partners(graph, state.members)
    assert (
        collect_rows(partners_df)
        == run_sql_query("member_top_partners", awkward_dir)[1]
    )
    assert (
        collect_rows(network.teams(graph))
        == run_sql_query("member_teams", awkward_dir)[1]
    )


def test_large_cast_handling_and_salting_preserve_centrality(skewed_spark, awkward_dir):
    graph = build_costar_network(
        Tables(skewed_spark, awkward_dir).state, largest_ordinary=4
    )
    assert (
        collect_rows(network.centrality(graph))
        == run_sql_query("member_centrality", awkward_dir)[1]
    )


def test_grid_join_bounds_partial_sums_per_node(spark):
    session, num_nodes = spark.newSession(), 60
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "50")
    edges_df = session.range(num_nodes**2).selectExpr(
        f"id DIV {num_nodes} AS a", f"id % {num_nodes} AS b"
    )
    values_df = session.range(num_nodes).selectExpr("int(id) AS a", "id * 7 AS value")

    with grid_join(edges_df, "a", "b", num_nodes) as join:
        joined_rows = (
            join(values_df).select("a", "b", "value", F.spark_partition_id()).collect()
        )

    expected = [(a, b, a * 7) for a in range(num_nodes) for b in range(num_nodes)]
    assert sorted(row[:3] for row in joined_rows) == expected
    partial_sums = {(b, partition_id) for _, b, _, partition_id in joined_rows}
    assert len(partial_sums) <= num_nodes * isqrt(spark.sparkContext.defaultParallelism)


def test_large_cast_is_not_expanded_into_pairs(make_tables):
    member_ids = range(20_000)
    state = make_tables(
        shows=[show(1), show(2)],
        members=[make_member(m) for m in member_ids],
        show_members=links(1, *member_ids) + links(2, 10, 19_999),
    ).state
    graph = build_costar_network(state)
    assert (graph.pairs.count(), graph.crowds.overlaps.count()) == (2, 1)
    partners_df = (
        network.top_partners(graph, state.members)
        .filter("member_id = 10")
        .orderBy("place")
    )
    assert [row.partner_id for row in partners_df.collect()] == [19_999, 0, 1, 2, 3]


def test_finds_all_similar_pairs_across_roster_sizes(make_tables):
    rng = Random(2)
    casts = [
        rng.sample(range(size + size // 6), size - rng.randrange(size // 4))
        for size in (5, 6, 10, 40, 200)
        for _ in range(25)
    ]
    tables = make_tables(
        shows=[show(schedule_id) for schedule_id in range(len(casts))],
        show_members=[
            link
            for schedule_id, cast in enumerate(casts)
            for link in links(schedule_id, *cast)
        ],
    )
    _, expected = run_sql_query("similar_rosters", tables.folder)
    assert any(similarity == 0.8 for *_, similarity in expected)
    assert collect_rows(similar_roster_pairs(tables.state)) == expected
