"""Readers for a published folder.

Files written by this library are split at their tuple boundaries and read in parallel, regardless
of size. Files of unknown origin may be pretty-printed or truncated, and are handled by
:mod:`callboard.sources.monthly_files`, which validates them.
"""

import re
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callboard.filesystem import FileSystem
from callboard.sinks.static_api import (
    ENTRY_BOUNDARY,
    EXTENSION,
    MEMBERS_FILE,
    MEMBERS_FOLDER,
    MONTH_CLOSING,
    MONTH_OPENING,
    SCHEDULES_FOLDER,
    TUPLE_BOUNDARY,
)

_MONTH_NAME = re.compile(rf"\+?\d{{4,}}-(0[1-9]|1[0-2]){re.escape(EXTENSION)}")
_SCHEME_AND_HOST = "^[^/]*(//[^/]*)?"

# Match the JSON wrapper that remains on a document's first and last chunks.
_MONTH_WRAPPER_PATTERN = (
    rf"^{re.escape(MONTH_OPENING)}\[?|(\]\])?{re.escape(MONTH_CLOSING)}\z"
)
_DICTIONARY_WRAPPER_PATTERN = r'^\{"?|\}\z'


def list_published_months(spark: SparkSession, folder: str) -> list[str]:
    """List the months that have a file in a published folder."""
    names = FileSystem(spark, folder).entries(f"{folder}/{SCHEDULES_FOLDER}")
    return sorted(
        name.removesuffix(EXTENSION) for name in names if _MONTH_NAME.fullmatch(name)
    )


def read_months(
    spark: SparkSession,
    folder: str,
    months: list[str] | None = None,
    *,
    numbered: bool = True,
) -> DataFrame:
    """Read ``month_key``, ``tuple_no`` and the fields of each tuple in ``months`` (default: all).

    With ``numbered=False``, ``tuple_no`` is omitted and files are scanned once without a shuffle.
    """
    months = list_published_months(spark, folder) if months is None else months
    paths = [f"{folder}/{SCHEDULES_FOLDER}/{month}{EXTENSION}" for month in months]
    chunks = spark.read.text(paths, lineSep=TUPLE_BOUNDARY).select(
        F.substring_index("_metadata.file_name", EXTENSION, 1).alias("month_key"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("read_order"),
        F.regexp_replace("value", _MONTH_WRAPPER_PATTERN, "").alias("piece"),
    )
    fields = F.from_json(F.concat(F.lit("["), "piece", F.lit("]]")), "array<string>")
    parse_error = F.raise_error(
        F.concat(F.lit("malformed tuple in the file for "), "month_key")
    )
    return (
        (_with_tuple_numbers(chunks) if numbered else chunks)
        .filter("piece != ''")
        .withColumn("slots", F.coalesce(fields, parse_error))
        .selectExpr(
            "bigint(slots[0]) AS schedule_id",
            "month_key",
            *(["tuple_no"] if numbered else []),
            "slots[1] AS reference_code",
            "slots[2] AS title",
            "bigint(slots[3]) AS epoch_seconds",
            "slots[4] AS type_flag",
            "from_json(slots[5], 'array<bigint>') AS member_ids",
        )
    )


def read_member_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Read a published folder's member dictionary as ``member_id`` and ``name`` columns."""
    chunks = spark.read.text(
        f"{folder}/{MEMBERS_FOLDER}/{MEMBERS_FILE}", lineSep=ENTRY_BOUNDARY
    )
    text = F.concat(
        F.lit('{"'),
        F.regexp_replace("value", _DICTIONARY_WRAPPER_PATTERN, ""),
        F.lit("}"),
    )
    entry = F.from_json(text, "map<string, string>", {"mode": "FAILFAST"})
    return (
        chunks.filter(F.col("value") != "{}")
        .select(F.explode(entry).alias("member_id", "name"))
        .withColumn("member_id", F.col("member_id").cast("bigint"))
    )


def read_files(
    spark: SparkSession,
    folder: str,
    pattern: str = "*",
    excluded_ids: Collection[int] = (),
) -> DataFrame:
    """Read every file under ``folder`` whose name matches the glob ``pattern``, one per row.

    The columns are ``file_path`` (relative to the folder), ``modified_at`` (null for empty files)
    and ``content``. Files whose :func:`file_id` is in ``excluded_ids`` are not opened.
    """
    files = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    path = relative_path(spark, folder, F.col("_metadata.file_path"))
    nonempty = files.filter(~file_id().isin(list(excluded_ids))).select(
        path,
        F.col("modificationTime").alias("modified_at"),
        F.col("content").cast("string"),
    )
    # Spark lists empty files but produces no rows for them.
    listed = spark.createDataFrame(
        pa.table({"uri": pa.array(files.inputFiles(), pa.string())})
    )
    empty = listed.select(relative_path(spark, folder, F.col("uri"))).subtract(
        files.select(path)
    )
    return nonempty.unionByName(
        empty.withColumn("content", F.lit("")), allowMissingColumns=True
    )


def file_id() -> Column:
    """Return a numeric id for a row's source file, hashed from its path."""
    return F.xxhash64("_metadata.file_path")


def relative_path(spark: SparkSession, folder: str, uri: Column) -> Column:
    """Convert a percent-encoded ``uri`` to a ``file_path`` column relative to ``folder``."""
    root = re.sub(
        _SCHEME_AND_HOST, "", FileSystem(spark, folder).qualify(folder)
    ).rstrip("/")
    path = F.replace(
        F.regexp_replace(uri, _SCHEME_AND_HOST, ""), F.lit("+"), F.lit("%2B")
    )
    return F.substr(F.url_decode(path), F.lit(len(root) + 2)).alias("file_path")


def _with_tuple_numbers(chunks: DataFrame) -> DataFrame:
    """Add ``tuple_no``: the row number within a file split plus the row count of earlier splits."""
    split_key = ["month_key", "split"]
    running_count = F.sum("count").over(
        Window.partitionBy("month_key").orderBy("split")
    )
    offsets = (
        chunks.groupBy(*split_key)
        .count()
        .withColumn("offset", running_count - F.col("count"))
    )
    row_number = F.row_number().over(
        Window.partitionBy(*split_key).orderBy("read_order")
    )
    numbered_df = chunks.withColumn("place", row_number).join(offsets, split_key)
    return numbered_df.withColumn("tuple_no", F.col("offset") + F.col("place"))
