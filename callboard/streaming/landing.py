"""Read Parquet landing folders as streams and replay tables into them in batches."""

from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from callboard.filesystem import FileSystem
from callboard.session import configured

# With a single writer, each task would first sort its split's uncompressed bodies by batch.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def read_landing_stream(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Stream the files under ``folder`` with an explicit schema, creating the folder if needed."""
    FileSystem(spark, folder).make_folder(folder)
    return spark.readStream.schema(schema).parquet(folder, recursiveFileLookup=True)


def landed_rows(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read all files currently under ``folder`` as a batch DataFrame."""
    return spark.read.schema(schema).parquet(folder, recursiveFileLookup=True)


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume a stream from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def compute_batch_boundaries(df: DataFrame, column: str, num_batches: int) -> list[int]:
    """Return inclusive upper bounds of ``column`` for roughly equal batches, or [] if no rows."""
    quantiles = [(i + 1) / num_batches for i in range(num_batches)]
    return df.agg(F.percentile_approx(column, quantiles)).first()[0] or []


def assign_ordered_batches(df: DataFrame, column: str, num_batches: int) -> Column:
    """Assign rows to roughly equal batches ordered by ``column``, keeping equal values together."""
    exceeds_bound = (
        (F.col(column) > bound).cast("int")
        for bound in compute_batch_boundaries(df, column, num_batches)
    )
    return sum(exceeds_bound, F.lit(0))


def assign_random_batches(num_batches: int, seed: int = 0) -> Column:
    """Assign rows to random batches to simulate out-of-order data and cross-batch duplicates."""
    return F.floor(F.rand(seed) * num_batches)


def replay_batches(df: DataFrame, batch_col: Column, folder: str) -> Iterator[int]:
    """Replay ``df`` into ``folder`` one complete batch at a time, yielding each ID once landed."""
    fs = FileSystem(df.sparkSession, folder)
    with fs.staging_folder(folder) as staging:
        with configured(df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            df.withColumn("batch", batch_col).write.partitionBy("batch").parquet(
                f"{staging}/rows"
            )
        partition_dirs = [
            name for name in fs.entries(f"{staging}/rows") if name.startswith("batch=")
        ]
        for batch_id in sorted(
            int(name.removeprefix("batch=")) for name in partition_dirs
        ):
            fs.rename(
                f"{staging}/rows/batch={batch_id}",
                f"{folder}/batch-{batch_id}-{uuid4().hex}",
            )
            yield batch_id
