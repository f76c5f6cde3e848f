"""Test that skew-aware operators match the standard operations and distribute hot keys."""

from collections import Counter
from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from callboard.operators.skew import (
    find_hot_keys,
    repeated_join,
    salted_join,
    tiled_join,
    with_group_totals,
)
from callboard.operators.timelines import Timelines
from tests.support import collect_rows

SCHEMA = "key string, place int, value int"
SIZES = {"hot": 60, "warm": 15, "cold": 5, "single": 1}
VALUES = {
    key: Random(size).choices([None, 1, 1, 1, 2], k=size) for key, size in SIZES.items()
}
ROWS = [
    (key, position, value)
    for key in VALUES
    for position, value in enumerate(VALUES[key])
]


@pytest.fixture(params=["spark", "skewed_spark"])
def timelines(request) -> Timelines:
    rows_with_duplicates = ROWS[::-1] + ROWS[::7] + ROWS[:1] * 40
    df = request.getfixturevalue(request.param).createDataFrame(
        rows_with_duplicates, SCHEMA
    )
    return Timelines.of(df, ["key"], ["place"], drop_copies=True)


def test_only_high_frequency_keys_are_hot(spark, skewed_spark):
    assert find_hot_keys(spark.createDataFrame(ROWS, SCHEMA), ["key"]) is None
    df = skewed_spark.createDataFrame(ROWS, SCHEMA)
    hot_keys = find_hot_keys(df, ["key"])
    assert {row.key for row in df.filter(hot_keys.test).collect()} == {"hot", "warm"}


def test_default_settings_detect_and_slice_hot_key_in_large_table(spark):
    df = spark.range(1_500_000).withColumn(
        "key", F.expr("if(id % 3 = 0, -1, id div 20)")
    )
    slices = (
        Timelines.of(df, ["key"], ["id"])
        .heavy.groupBy("key", "_slice")
        .count()
        .collect()
    )
    assert {row.key for row in slices} == {-1}
    assert sum(row["count"] for row in slices) == 500_000
    assert max(row["count"] for row in slices) < 100_000


def test_lag_lead_and_running_sums(timelines):
    result_df = (
        timelines.with_previous("value")
        .with_next("value")
        .with_running_sums(number=F.lit(1), total=F.zeroifnull("value"))
        .rows()
        .select("key", "place", "previous", "next", "number", "total")
    )
    expected = Counter()
    for key, values in VALUES.items():
        padded = [None, *((value,) for value in values), None]
        for index, total in enumerate(accumulate(value or 0 for value in values)):
            expected[
                key, index, padded[index], padded[index + 2], index + 1, total
            ] += 1
    assert collect_rows(result_df) == expected


def test_consecutive_runs_span_slices_and_support_further_windowing(timelines):
    runs_df = (
        timelines.stretches("value", length=F.count("*")).with_next("length").rows()
    )
    expected = Counter()
    for key, values in VALUES.items():
        runs = [(value, len(list(run))) for value, run in groupby(values)]
        for run_no, (run, next_run) in enumerate(
            zip(runs, [*runs[1:], (None, None)]), start=1
        ):
            expected[key, run_no, *run, next_run[1]] += 1
    result_df = runs_df.select("key", "stretch_no", "value", "length", "next.length")
    assert collect_rows(result_df) == expected


def test_lookup_keeps_unmatched_rows(timelines):
    spark = timelines.light.sparkSession
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("cold", 2), ("unseen", 3)], "key string, tag int"
    )
    tagged_df = timelines.with_lookup(lookup_df).rows().select("key", "tag")
    tags = {"hot": 1, "cold": 2}
    assert collect_rows(tagged_df) == {
        (key, tags.get(key)): size for key, size in SIZES.items()
    }


def test_lookup_matches_hot_key_with_narrower_type(skewed_spark):
    df = skewed_spark.createDataFrame(
        [(7, n) for n in range(20)], "key bigint, place int"
    )
    lookup_df = skewed_spark.createDataFrame([(7, "found")], "key int, tag string")
    tagged_df = Timelines.of(df, ["key"], ["place"]).with_lookup(lookup_df).rows()
    assert collect_rows(tagged_df.select("tag")) == {("found",): 20}


def test_group_totals(skewed_spark):
    df = skewed_spark.createDataFrame(ROWS, SCHEMA)
    result_df = with_group_totals(df, ["key"], size=F.count("*"))
    assert collect_rows(result_df) == Counter((*row, SIZES[row[0]]) for row in ROWS)


def test_hot_key_slices_are_not_coalesced_into_one_partition(skewed_spark):
    df = skewed_spark.range(400).selectExpr("id DIV 399 AS key", "id AS place")
    lagged_df = Timelines.of(df, ["key"], ["place"]).with_previous("place").rows()
    partition_sizes = Counter(
        row[-1] for row in lagged_df.select("*", F.spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 400
    assert max(partition_sizes.values()) < 399


def test_large_timelines_keep_partition_count_regardless_of_compressed_size(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64m")
    df = session.range(300_000).selectExpr("id DIV 10 AS key", "id AS place")
    lagged_df = Timelines.of(df, ["key"], ["place"]).with_previous("place").rows()
    assert lagged_df.rdd.getNumPartitions() == 2


def test_tiled_join_matches_inner_join_and_distributes_hot_key(skewed_spark):
    left_df = skewed_spark.createDataFrame(ROWS + ROWS[:3], SCHEMA)
    right_df = left_df.filter("key != 'cold'").toDF("key", "other_place", "other_value")
    joined_df = tiled_join(left_df, right_df, ["key"])
    assert collect_rows(joined_df) == collect_rows(left_df.join(right_df, "key"))
    partitions_df = (
        joined_df.select("key", F.spark_partition_id()).filter("key = 'hot'").distinct()
    )
    assert partitions_df.count() > 1


def test_salted_join_matches_inner_join_and_distributes_hot_key(skewed_spark):
    df = skewed_spark.range(100).selectExpr(
        "greatest(id - 95, 0) AS key", "id AS reader"
    )
    lookup_df = skewed_spark.range(12).selectExpr("int(id % 3) AS key", "id AS entry")
    joined_df = salted_join(df, lookup_df, ["key"])
    assert collect_rows(joined_df) == collect_rows(df.join(lookup_df, "key"))
    key_partitions = joined_df.select("key", F.spark_partition_id()).collect()
    assert len({partition_id for key, partition_id in key_partitions if key == 0}) > 1


def test_repeated_join_matches_each_row_once(skewed_spark):
    df = skewed_spark.createDataFrame(ROWS, SCHEMA)
    sizes_df = skewed_spark.createDataFrame(list(SIZES.items()), "key string, size int")
    with repeated_join(df, "key") as join:
        assert collect_rows(join(sizes_df)) == collect_rows(df.join(sizes_df, "key"))
