"""Reader for monthly files of unknown origin, validated in chunks where their layout allows.

Every file is split on the delimiter between two compact tuples. If each chunk is a well-formed
sequence of array elements, and only the first opens and only the last closes the document, then
the chunks form the complete file and it is parsed in parallel regardless of size. Any other file,
such as a pretty-printed or truncated one, falls back to whole-file validation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.functions.json_values import with_file_document
from callboard.operators import archive
from callboard.operators.timelines import Timelines
from callboard.sinks.static_api import MONTH_CLOSING, MONTH_OPENING, TUPLE_BOUNDARY
from callboard.sources.static_api import file_id, read_files, relative_path
from callboard.workspace import materialize

_ORDER = ["split", "read_order"]


def read_monthly_files(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> DataFrame:
    """Read the files under ``folder`` into the schema of :func:`archive.parse_monthly_files`.

    A file may span several rows; ``tuples_before`` is each row's tuple offset within the file.
    """
    chunks = materialize(_read_parsed_chunks(spark, folder, pattern))
    position = F.struct(*_ORDER)
    is_complete = (
        F.bool_and(F.isnotnull("tuples"))
        & (F.max(F.when(F.col("opens"), position)) == F.min(position))
        & (F.min(F.when(F.col("closes"), position)) == F.max(position))
        & (
            F.sum("bytes") + len(TUPLE_BOUNDARY) * (F.count("*") - 1)
            == F.max("file_size")
        )
    )
    complete_files = materialize(
        chunks.groupBy("file_id").agg(is_complete.alias("adds_up")).filter("adds_up")
    )
    chunked_df = (
        Timelines.of(
            chunks.join(complete_files, "file_id", "left_semi"),
            ["file_id"],
            _ORDER,
            census=chunks,
        )
        .with_running_sums(so_far=F.size("tuples"))
        .rows()
        .withColumn("tuples_before", F.expr("int(so_far - size(tuples))"))
    )
    # Safe to collect: one id per file, and Spark already holds the full file listing.
    parsed_ids = [row.file_id for row in complete_files.collect()]
    fallback_df = archive.parse_monthly_files(
        read_files(spark, folder, pattern, parsed_ids)
    )
    return fallback_df.unionByName(chunked_df.select(*fallback_df.columns))


def _read_parsed_chunks(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    chunk = F.col("value")
    has_opening = chunk.startswith(MONTH_OPENING)
    has_closing = chunk.endswith(MONTH_CLOSING)
    tuple_end, tuple_start = TUPLE_BOUNDARY.split(",")
    chunk_json = F.concat(
        F.when(has_opening, "").otherwise(MONTH_OPENING + tuple_start),
        chunk,
        F.when(has_closing, "").otherwise(tuple_end + MONTH_CLOSING),
    )
    chunks = spark.read.text(
        folder, lineSep=TUPLE_BOUNDARY, recursiveFileLookup=True, pathGlobFilter=pattern
    ).select(
        file_id().alias("file_id"),
        relative_path(spark, folder, F.col("_metadata.file_path")),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        "_metadata.file_size",
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("read_order"),
        F.octet_length(chunk).alias("bytes"),
        has_opening.alias("opens"),
        has_closing.alias("closes"),
        chunk_json.alias("text"),
    )
    with_month = chunks.withColumn("month_key", archive.file_month("file_path"))
    parsed = with_file_document(
        with_month, "document", F.col("text"), "map<string, array<variant>>"
    )
    # A chunk containing a second key would end inside a different array.
    is_valid_chunk = F.isnotnull("month_key") & (F.size("document") == 1)
    tuples = archive.decode_tuples(F.when(is_valid_chunk, F.map_values("document")[0]))
    return parsed.withColumn("tuples", tuples).drop("text", "document")
