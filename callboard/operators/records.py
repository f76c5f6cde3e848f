"""Validate, deduplicate and order decoded records, which arrive typed but unvalidated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.functions.dates import parse_instant
from callboard.functions.evaluation import with_columns_once
from callboard.functions.rosters import sorted_distinct_ids
from callboard.functions.schedules import (
    EVENT,
    is_accepted,
    is_rejected,
    validation_outcome,
)
from callboard.operators.timelines import Timelines

PROCESSING_ORDER = ("record_id",)
FETCH_ORDER = ("fetched_at", "record_id")


def with_schedule_id(records: DataFrame) -> DataFrame:
    """Add ``schedule_id`` from the ID column for the record's type, with no fallback."""
    schedule_id = F.expr(f"if(schedule_type = '{EVENT}', event_id, theater_show_id)")
    return records.withColumn("schedule_id", schedule_id)


def validate_records(records: DataFrame) -> DataFrame:
    """Add ``schedule_id``, ``show_date``, ``member_ids``, ``position`` and ``outcome``."""
    decoded = with_columns_once(
        with_schedule_id(records).withColumn("entry_ids", F.col("members.member_id")),
        show_date=parse_instant("date_text"),
        member_ids=sorted_distinct_ids("entry_ids"),
    ).drop("entry_ids")
    # Null entries and IDs sort first. Missing and null titles are indistinguishable once decoded.
    has_null_id = "size(member_ids) > 0 AND get(member_ids, 0) IS NULL"
    outcome = validation_outcome(lacks_title="false", has_bad_roster=has_null_id)
    return decoded.withColumns({"position": F.col("record_id"), "outcome": outcome})


def filter_accepted_records(records: DataFrame) -> DataFrame:
    """Return valid, in-scope records. Duplicates are kept, as they don't affect most aggregates."""
    return validate_records(records).filter(is_accepted()).drop("outcome")


def deduplicate_accepted_records(records: DataFrame, *columns: str) -> DataFrame:
    """Return ``record_id`` and the given columns of each accepted record, deduplicated."""
    return filter_accepted_records(records).select("record_id", *columns).distinct()


def get_rejected_records(records: DataFrame, *, are_judged: bool = False) -> DataFrame:
    """Return the deduplicated in-scope records that fail validation, each with its ``reason``.

    Set ``are_judged`` if the records already have an ``outcome``; their content is then not needed.
    """
    validated = records if are_judged else validate_records(records)
    rejected = validated.filter(is_rejected()).withColumnRenamed("outcome", "reason")
    return rejected.select(
        "record_id", "run_id", "schedule_type", "code", "reason"
    ).distinct()


def build_schedule_timelines(
    records: DataFrame,
    *columns: str,
    order: Sequence[str] = PROCESSING_ORDER,
    census: DataFrame | None = None,
) -> Timelines:
    """Build per-schedule timelines of deduplicated accepted records with ``columns``, in ``order``.

    Skewed schedule IDs are detected from ``census``, which defaults to ``records``.
    """
    return Timelines.of(
        filter_accepted_records(records).select("schedule_id", *order, *columns),
        keys=["schedule_id"],
        order=order,
        drop_copies=True,
        census=with_schedule_id(records) if census is None else census,
    )


def explode_cast_entries(records: DataFrame, *columns: str) -> DataFrame:
    """Return one row per cast entry, with the given record columns, ``entry_no`` and ``is_last``.

    If a member has duplicate entries, ``is_last`` marks the final one, which takes precedence.
    """
    numbered_entries = F.arrays_zip(
        F.col("members.member_id").alias("member_id"),
        F.sequence(F.lit(1), F.size("members")).alias("entry_no"),
        F.col("members.name").alias("name"),
        F.col("members.member_type").alias("member_type"),
    )
    # After sorting by member and entry number, a superseded entry has the same ID as the next one.
    next_ids = F.slice("entry.member_id", 2, F.size("entry")).alias("next_id")
    is_last = ~F.col("entry.member_id").eqNullSafe(F.col("next_id"))
    return (
        records.filter(F.size("members") > 0)
        .select(*columns, F.sort_array(numbered_entries).alias("entry"))
        .select(*columns, F.inline(F.arrays_zip("entry", next_ids)))
        .select(*columns, "entry.*", is_last.alias("is_last"))
    )
