"""Queries on the change history of schedules, casts and members in the decoded feed."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from callboard.functions.rosters import with_ids_as_text
from callboard.reports import history, sketches
from callboard.sources.tables import Tables
from callboard.workspace import resolve_output_folder, save

SPRING_MONTH_STARTS = tuple(datetime(2025, month, 1, tzinfo=UTC) for month in (3, 4, 5))


def schedule_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return every version of each schedule with its validity period."""
    versions_df = history.schedule_history(Tables(spark, data_dir).records)
    return with_ids_as_text(
        save(versions_df, resolve_output_folder(spark, output, "schedule-history"))
    )


def member_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return each member's history of name changes and promotions."""
    versions_df = history.member_history(Tables(spark, data_dir).records)
    return save(versions_df, resolve_output_folder(spark, output, "member-history"))


def schedules_as_of(
    spark: SparkSession,
    data_dir: str,
    moments: Sequence[datetime] = SPRING_MONTH_STARTS,
) -> DataFrame:
    """Return a snapshot of the upcoming schedules as of each timestamp in ``moments``."""
    tables = Tables(spark, data_dir)
    return with_ids_as_text(
        history.schedules_as_of(tables.records, tables.state, moments)
    )


def late_roster_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cast corrections made after the show, which invalidate earlier recaps."""
    return history.late_roster_corrections(Tables(spark, data_dir).records)


def reverted_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that were immediately reverted upstream, e.g. because of a stale cache."""
    return history.reverted_changes(Tables(spark, data_dir).records)


def roster_wipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose empty cast clears a roster, and report whether it was restored."""
    tables = Tables(spark, data_dir)
    return history.roster_wipes(tables.records, tables.state)


def cast_substitutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count substitutions for each pair of replaced member and substitute."""
    return history.cast_substitutions(Tables(spark, data_dir).records)


def roster_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lead time from cast announcement to show date, by month and type."""
    return history.roster_lead_time(Tables(spark, data_dir).records)


def approx_change_notice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lead time of upstream changes, to help choose a polling interval."""
    return sketches.change_notice(Tables(spark, data_dir).records)


def approx_distinct_members(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write monthly sketches and use them to estimate distinct members and schedules per period."""
    sketches_df = sketches.monthly_sketches(Tables(spark, data_dir).records)
    return sketches.distinct_estimates(
        save(sketches_df, resolve_output_folder(spark, output, "sketches"))
    )


def approx_frequent_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members who account for at least 0.1% of all incoming cast entries."""
    return sketches.frequent_members(Tables(spark, data_dir).records)
