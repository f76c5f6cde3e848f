"""Skew-resistant aggregates and row numbering that never send a whole key or table to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callboard.workspace import materialize


def materialize_sharded(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage, adding each row's partition id as ``shard``.

    The shard acts as a salt under any skew: a key's rows in one shard never exceed one partition.
    """
    return materialize(df.withColumn("shard", F.spark_partition_id()))


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *, having: str = "true", **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to a sharded DataFrame, keeping groups that satisfy ``having``.

    Spark aggregates map-side first. Each group's result is then replicated to every shard that
    contains the group, and joined back on key and shard. Keys must not be null.
    """
    groups = (
        df.groupBy(*keys)
        .agg(
            F.collect_set("shard").alias("shard"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .filter(having)
        .withColumn("shard", F.explode("shard"))
    )
    return df.join(groups, [*keys, "shard"])


def with_position(df: DataFrame, order_by: Column) -> DataFrame:
    """Add ``position``, a zero-based global row number under the total order ``order_by``.

    Rows are numbered within range partitions, and only the partition counts are combined globally.
    """
    partitioned = materialize_sharded(df.repartitionByRange(order_by))
    counts = partitioned.groupBy("shard").count()
    offsets = counts.select(
        "shard",
        (F.sum("count").over(Window.orderBy("shard")) - F.col("count")).alias(
            "position"
        ),
    )
    local_position = (
        F.row_number().over(Window.partitionBy("shard").orderBy(order_by)) - 1
    )
    with_offsets = partitioned.join(offsets, "shard")
    return with_offsets.select(
        *df.columns, (F.col("position") + local_position).alias("position")
    )
