"""Streaming fetch metrics, built on Spark's native stateful operators.

Responses can arrive days late with no bound on the delay, so by default no watermark is set and
no late row is dropped. The state, a few narrow columns per response, is stored in RocksDB. If the
delay is bounded, ``max_lateness`` (such as ``"14 days"``) lets Spark evict older state.
"""

from collections.abc import Sequence
from datetime import timedelta
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from callboard.operators.details import detail_failed, is_throttled
from callboard.operators.listings import listed_items, with_codes
from callboard.schemas import DETAIL_KEY, ITEM_KEY, LISTING_KEY
from callboard.session import configured
from callboard.sinks.versions import KeyedTable, VersionedStore

DEFAULT_WAIT = timedelta(hours=1)

ERROR_WINDOWS = KeyedTable(
    "window_start timestamp, endpoint string, responses bigint, failed bigint, throttled bigint, "
    "failed_share double",
    ["window_start", "endpoint"],
)

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_SETTINGS = {
    _STATE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would require a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Use one state store per join partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
_stream_start_lock = Lock()


def start_with_state_on_disk(
    spark: SparkSession, writer: DataStreamWriter, partitions: int
) -> StreamingQuery:
    """Start a query with RocksDB state, unless the session sets its own state store provider.

    RocksDB lets the state exceed memory. The number of state ``partitions`` is fixed permanently
    at the first start. A query copies the session's settings when it starts, so they are
    overridden only during startup.
    """
    with _stream_start_lock:
        settings = {"spark.sql.shuffle.partitions": str(partitions)}
        if spark.conf.get(_STATE_PROVIDER, None) is None:
            settings |= ROCKSDB_STATE_SETTINGS
        with configured(spark, settings):
            return writer.start()


def error_windows(
    details: DataFrame,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
    max_lateness: str | None = None,
) -> DataFrame:
    """Count total, failed and throttled responses per endpoint in sliding fetch-time windows."""
    return (
        _deduplicate_responses(details.drop("body"), DETAIL_KEY, max_lateness)
        .groupBy(F.window("fetched_at", window_duration, slide_duration), "endpoint")
        .agg(
            F.count("*").alias("responses"),
            F.count_if(detail_failed()).alias("failed"),
            F.count_if(is_throttled()).alias("throttled"),
        )
        .selectExpr(
            "window.start AS window_start",
            "endpoint",
            "responses",
            "failed",
            "throttled",
        )
        .withColumn("failed_share", F.col("failed") / F.col("responses"))
    )


def error_window_store(spark: SparkSession, root: str) -> VersionedStore:
    """Return the store whose ``windows`` table holds the current metrics for every window."""
    return VersionedStore(spark, root, {"windows": ERROR_WINDOWS})


def error_window_writer(
    windows: DataFrame, store: VersionedStore, checkpoint_path: str
) -> DataStreamWriter:
    """Build a writer that upserts each micro-batch's updated windows, including open ones."""

    def upsert_windows(updates: DataFrame, _: int) -> None:
        pending = store.latest().draft()
        pending.upsert("windows", updates)
        pending.commit()

    writer = windows.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_path
    )
    return writer.foreachBatch(upsert_windows)


def fetch_waits(
    listings: DataFrame,
    details: DataFrame,
    max_wait: timedelta = DEFAULT_WAIT,
    max_lateness: str | None = None,
) -> DataFrame:
    """Return the latency of each item whose detail was fetched within ``max_wait`` of its listing.

    Either side of the stream-stream join may arrive first.
    """
    items = listed_items(
        with_codes(_deduplicate_responses(listings, LISTING_KEY, max_lateness))
    ).select(
        *ITEM_KEY, "reference_code", "endpoint", F.col("fetched_at").alias("listed_at")
    )
    responses = _deduplicate_responses(details.drop("body"), DETAIL_KEY, max_lateness)
    listed_at = F.col("listed_at")
    return (
        items.join(responses, DETAIL_KEY)
        .filter(F.col("fetched_at").between(listed_at, listed_at + F.lit(max_wait)))
        .select(
            *ITEM_KEY,
            "reference_code",
            F.col("status").alias("detail_status"),
            (F.unix_micros("fetched_at") - F.unix_micros(listed_at)).alias(
                "wait_micros"
            ),
        )
    )


def _deduplicate_responses(
    responses: DataFrame, key: Sequence[str], max_lateness: str | None
) -> DataFrame:
    """Drop duplicates. They share a fetch time, which lets a watermark expire their keys."""
    if max_lateness is not None:
        responses = responses.withWatermark("fetched_at", max_lateness)
    return responses.dropDuplicates([*key, "fetched_at"])
