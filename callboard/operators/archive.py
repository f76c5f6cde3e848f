"""Parse published files back into typed rows, regardless of their age or source.

The input has one row per file: ``file_path``, ``modified_at`` and ``content``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callboard.functions.evaluation import with_columns_once
from callboard.functions.json_values import (
    as_array,
    as_text,
    is_integer,
    is_text_or_null,
    with_file_document,
)
from callboard.functions.schedules import EVENT_FLAG, SHOW_FLAG

MONTHLY_FILE_PATTERN = r"(?:^|/)(\d{4}-(?:0[1-9]|1[0-2]))\.json\z"
MONTHLY_DOCUMENT_SCHEMA = "struct<schedules: array<variant>>"
MEMBER_DICTIONARY_SCHEMA = "map<string, variant>"

TUPLE_SLOTS = [
    "schedule_id",
    "reference_code",
    "title",
    "epoch_seconds",
    "type_flag",
    "member_ids",
]


def file_month(path: Column | str) -> Column:
    """Extract ``yyyy-MM`` from a monthly file's name; return null for any other name."""
    return F.nullif(F.regexp_extract(path, MONTHLY_FILE_PATTERN, 1), F.lit(""))


def decode_tuple(slots: Column) -> Column:
    """Decode an array of JSON values into a ``TUPLE_SLOTS`` struct; null unless all six are valid."""
    schedule_id, code, title, epoch, flag, member_ids = (
        F.get(slots, i) for i in range(len(TUPLE_SLOTS))
    )
    is_valid = (
        (F.size(slots) == len(TUPLE_SLOTS))
        & is_integer(schedule_id)
        & is_text_or_null(code)
        & is_text_or_null(title)
        & is_integer(epoch)
        & as_text(flag).isin(EVENT_FLAG, SHOW_FLAG)
        & F.forall(as_array(member_ids), is_integer)
    )
    decoded = F.struct(
        schedule_id.try_cast("bigint").alias("schedule_id"),
        code.try_cast("string").alias("reference_code"),
        title.try_cast("string").alias("title"),
        epoch.try_cast("bigint").alias("epoch_seconds"),
        flag.try_cast("string").alias("type_flag"),
        as_array(member_ids, "bigint").alias("member_ids"),
    )
    return F.when(is_valid, decoded)


def decode_tuples(elements: Column) -> Column:
    """Apply :func:`decode_tuple` to each JSON value in an array."""
    return F.transform(
        F.transform(elements, lambda element: as_array(element)), decode_tuple
    )


def parse_monthly_files(files: DataFrame) -> DataFrame:
    """Replace each file's content with ``month_key`` and ``tuples``.

    ``month_key`` is null for an unrecognized file name, and ``tuples`` is null for an unparseable
    file. Invalid tuples become null elements, which preserves the positions of the others.
    """
    files_with_month = files.withColumn("month_key", file_month("file_path"))
    content = F.when(F.isnotnull("month_key"), F.col("content"))
    return (
        with_file_document(
            files_with_month, "document", content, MONTHLY_DOCUMENT_SCHEMA
        )
        .withColumn("tuples", decode_tuples(F.col("document.schedules")))
        .withColumn("tuples_before", F.lit(0))
        .drop("content", "document")
    )


def sound_tuples(monthly_files: DataFrame) -> DataFrame:
    """Return one row per valid tuple, with the file's columns, ``tuple_no`` and the tuple fields."""
    return (
        _explode_tuples(monthly_files)
        .filter(F.isnotnull("tuple"))
        .select("*", "tuple.*")
        .drop("tuple")
    )


def quarantined_tuples(monthly_files: DataFrame) -> DataFrame:
    """Return ``file_path``, ``tuple_no`` and ``reason`` for input that :func:`sound_tuples` rejects."""
    reason = (
        F.when(F.isnull("month_key"), "stray_file")
        .when(~F.col("readable"), "unreadable_file")
        .when(F.isnotnull("tuple_no") & F.isnull("tuple"), "unsound_tuple")
    )
    return (
        _explode_tuples(monthly_files.withColumn("readable", F.isnotnull("tuples")))
        .select("file_path", "tuple_no", reason.alias("reason"))
        .filter(F.isnotnull("reason"))
    )


def get_latest_tuples(tuples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest tuple per key, by ``modified_at``, then ``file_path``, then ``tuple_no``."""
    value_fields = F.struct(*(field for field in TUPLE_SLOTS if field not in keys))
    latest = F.max_by(value_fields, F.struct("modified_at", "file_path", "tuple_no"))
    return tuples.groupBy(*keys).agg(latest.alias("newest")).select(*keys, "newest.*")


def parse_dictionaries(files: DataFrame) -> DataFrame:
    """Replace each file's content with ``entries``, null unless the content is a JSON object.

    An entry is kept if its key is a canonical decimal id and its value is a string or null. For
    duplicate keys, only the last value is considered.
    """

    def parse_entry(key: Column, index: Column) -> Column:
        member_id = key["text"].try_cast("bigint")
        name = F.map_values("document")[key["place"]]
        is_last = ~key["text"].eqNullSafe(F.get("keys", index + 1)["text"])
        is_valid = (member_id.cast("string") == key["text"]) & is_text_or_null(name)
        entry = F.struct(member_id.alias("member_id"), as_text(name).alias("name"))
        return F.when(is_last & is_valid, entry)

    parsed = with_file_document(
        files, "document", F.col("content"), MEMBER_DICTIONARY_SCHEMA
    )
    sorted_keys_sql = "sort_array(transform(map_keys(document), (text, place) -> struct(text, place)))"
    return (
        with_columns_once(parsed, keys=F.expr(sorted_keys_sql))
        .withColumn("entries", F.array_compact(F.transform("keys", parse_entry)))
        .drop("content", "document", "keys")
    )


def dictionary_entries(dictionaries: DataFrame) -> DataFrame:
    """Explode parsed dictionaries into one row per entry, with its ``member_id`` and ``name``."""
    entries = dictionaries.select("file_path", "modified_at", F.inline_outer("entries"))
    return entries.filter(F.isnotnull("member_id"))


def quarantined_dictionaries(dictionaries: DataFrame) -> DataFrame:
    """Return ``file_path`` and ``reason`` for each dictionary that cannot be parsed."""
    unreadable = dictionaries.filter(F.isnull("entries"))
    return unreadable.select("file_path", F.lit("unreadable_file").alias("reason"))


def get_latest_names(entries: DataFrame) -> DataFrame:
    """Return each member's latest name and its source file, with file and distinct name counts."""
    latest = F.max(F.struct("modified_at", "file_path", "name"))
    return entries.groupBy("member_id").agg(
        latest["name"].alias("name"),
        latest["file_path"].alias("file_path"),
        F.count("*").alias("file_count"),
        F.count_distinct("name").alias("name_count"),
    )


def _explode_tuples(monthly_files: DataFrame) -> DataFrame:
    exploded = monthly_files.select(
        "*", F.posexplode_outer("tuples").alias("tuple_no", "tuple")
    )
    numbered = exploded.withColumn("tuple_no", F.expr("tuples_before + tuple_no + 1"))
    return numbered.drop("tuples", "tuples_before")
