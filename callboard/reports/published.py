"""Reports on the published files: validation, member name resolution and drift detection."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.functions.dates import day_of, from_epoch_seconds, month_of
from callboard.functions.rosters import sorted_distinct_ids
from callboard.operators import archive
from callboard.operators.export import (
    DEFAULT_CALENDAR,
    ExportCalendar,
    export_rows,
    filter_shows_by_month,
)
from callboard.operators.skew import with_group_totals
from callboard.sinks.static_api import (
    MEMBERS_FILE,
    MEMBERS_FOLDER,
    MONTH_CLOSING,
    MONTH_OPENING,
    format_tuple_json,
)
from callboard.state import State
from callboard.workspace import materialize

DICTIONARY_PATH = f"/api/{MEMBERS_FOLDER}/{MEMBERS_FILE}"

# Tuple fields checked for drift, keyed by their label in the report.
_COMPARED_SLOTS = {
    "code": "reference_code",
    "title": "title",
    "date": "epoch_seconds",
    "flag": "type_flag",
    "members": "member_ids",
}


def resolve_rosters(schedule_files: DataFrame, member_files: DataFrame) -> DataFrame:
    """Look up each published cast member's name in the dictionary of the same top-level folder."""
    folder = F.substring_index("file_path", "/", 1)
    is_current = F.col("file_path") == F.concat(folder, F.lit(DICTIONARY_PATH))
    dictionaries = archive.parse_dictionaries(member_files.filter(is_current))
    member_names = archive.dictionary_entries(dictionaries).select(
        folder.alias("folder"), "member_id", F.lit(True).alias("resolved"), "name"
    )
    return (
        archive.sound_tuples(archive.parse_monthly_files(schedule_files))
        .withColumn("folder", folder)
        .withColumn("member_id", F.explode(F.array_distinct("member_ids")))
        .join(member_names, ["folder", "member_id"], "left")
        .select(
            "file_path",
            "tuple_no",
            "member_id",
            "schedule_id",
            "title",
            "resolved",
            "name",
        )
        .fillna({"resolved": False})
    )


def audit_files(schedule_files: DataFrame) -> DataFrame:
    """Return each file's ``verdict`` (stray, unreadable, faulty or ok) and validation counts."""
    epochs = F.col("sound.epoch_seconds")
    month = F.col("month_key")
    wrong_month = F.filter(
        epochs, lambda ts: ~month_of(from_epoch_seconds(ts)).eqNullSafe(month)
    )
    pairs = F.arrays_zip(
        epochs.alias("this"), F.array_prepend(epochs, None).alias("previous")
    )
    out_of_order = F.filter(pairs, lambda pair: pair.this < pair.previous)
    files = materialize(
        archive.parse_monthly_files(schedule_files)
        .withColumn("sound", F.array_compact("tuples"))
        .select(
            "file_path",
            "month_key",
            F.col("sound.schedule_id").alias("ids"),
            F.array_size("sound").alias("sound_tuples"),
            (F.array_size("tuples") - F.array_size("sound")).alias("unsound_tuples"),
            F.array_size(wrong_month).alias("wrong_month"),
            F.array_size(out_of_order).alias("order_breaks"),
        )
    )
    ids = files.select("file_path", F.explode("ids").alias("schedule_id"))
    duplicates = with_group_totals(ids, ["schedule_id"], uses=F.count("*")).filter(
        "uses > 1"
    )
    error_columns = ["unsound_tuples", "wrong_month", "order_breaks", "repeated_ids"]
    counts = [F.col(name).cast("long") for name in ["sound_tuples", *error_columns]]
    verdict = (
        F.when(F.isnull("month_key"), "stray")
        .when(F.isnull("ids"), "unreadable")
        .when(F.greatest(*error_columns) > 0, "faulty")
        .otherwise("ok")
    )
    return (
        files.join(duplicates.groupBy("file_path").count(), "file_path", "left")
        .withColumn("repeated_ids", F.when(F.isnotnull("ids"), F.zeroifnull("count")))
        .select("file_path", verdict.alias("verdict"), *counts)
    )


def publish_drift(
    schedule_files: DataFrame, state: State, calendar: ExportCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Diff the readable files from the cutoff month onward against an export of ``state``."""
    join_keys = ["month_key", "schedule_id"]
    in_range = archive.file_month("file_path") >= calendar.cutoff.strftime("%Y-%m")
    files = materialize(archive.parse_monthly_files(schedule_files.filter(in_range)))
    months = (
        files.filter(F.isnotnull("tuples")).agg(F.collect_set("month_key")).first()[0]
    )

    def normalize_for_diff(df: DataFrame, name: str) -> DataFrame:
        normalized = df.withColumn("member_ids", sorted_distinct_ids("member_ids"))
        return normalized.select(
            *join_keys, F.struct(*_COMPARED_SLOTS.values()).alias(name)
        )

    shows = filter_shows_by_month(state.shows, months, calendar)
    links = state.restricted_to(shows).seats()
    exported = export_rows(replace(state, shows=shows, links=links), calendar)
    published = F.col("published")
    stored = F.col("stored")
    drift = (
        F.when(stored.isNull(), "only_published")
        .when(published.isNull(), "only_stored")
        .otherwise("differs")
    )
    mismatched_fields = [
        F.when(~published[column].eqNullSafe(stored[column]), label)
        for label, column in _COMPARED_SLOTS.items()
    ]
    return (
        normalize_for_diff(
            archive.get_latest_tuples(archive.sound_tuples(files), join_keys),
            "published",
        )
        .join(normalize_for_diff(exported, "stored"), join_keys, "full")
        .filter(~published.eqNullSafe(stored))
        .select(
            *join_keys,
            drift.alias("drift"),
            F.when(published != stored, F.concat_ws(",", *mismatched_fields))
            .otherwise("")
            .alias("slots"),
        )
    )


def document_sizes(export_df: DataFrame) -> DataFrame:
    """Return the tuple count, date range and exact file size in bytes for each exported month."""
    wrapper_bytes = len(MONTH_OPENING) + len(MONTH_CLOSING)
    separator_bytes = F.count("*") - 1
    return export_df.groupBy("month_key").agg(
        F.count("*").alias("tuples"),
        F.min("show_date").alias("first_date"),
        F.max("show_date").alias("last_date"),
        (
            F.sum(F.octet_length(format_tuple_json())) + separator_bytes + wrapper_bytes
        ).alias("file_bytes"),
    )


def local_month_shift(shows: DataFrame, local_calendar: ExportCalendar) -> DataFrame:
    """Return the shows whose month in the local time zone differs from their UTC month."""
    utc_calendar = ExportCalendar(local_calendar.cutoff)
    return shows.select(
        "schedule_id",
        utc_calendar.month("show_date").alias("utc_month"),
        local_calendar.month("show_date").alias("local_month"),
        day_of("show_date", local_calendar.zone).alias("local_day"),
        utc_calendar.includes("show_date").alias("in_utc_export"),
        local_calendar.includes("show_date").alias("in_local_export"),
    ).filter("utc_month != local_month")
