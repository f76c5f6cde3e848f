"""Queries that publish the static API, and load and audit previously published files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from callboard.functions.rosters import with_ids_as_text
from callboard.jobs import merge, publish
from callboard.jobs.store import open_seeded_store
from callboard.operators import archive
from callboard.operators.export import DEFAULT_CALENDAR, ExportCalendar, export_rows
from callboard.reports import published
from callboard.sinks.static_api import write_member_dictionary, write_months
from callboard.sources.monthly_files import read_monthly_files
from callboard.sources.static_api import read_member_dictionary, read_months
from callboard.sources.tables import Tables
from callboard.workspace import materialize, resolve_output_folder, save


def schedule_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the static API publishes, without writing any files."""
    return with_ids_as_text(
        export_rows(Tables(spark, data_dir).state).drop("show_date")
    )


def monthly_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the contents and download size of each monthly file, without writing it."""
    return published.document_sizes(export_rows(Tables(spark, data_dir).state))


def export_static_api(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CALENDAR.cutoff,
    output: str | None = None,
) -> DataFrame:
    """Publish the stored shows from ``cutoff`` on as monthly files, and read those files back."""
    state = Tables(spark, data_dir).state
    folder = resolve_output_folder(spark, output, "api")
    months = write_months(export_rows(state, ExportCalendar(cutoff)), folder)
    return with_ids_as_text(read_months(spark, folder, months))


def publish_member_dictionary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the dictionary that clients use to resolve member ids to names, and read it back."""
    folder = resolve_output_folder(spark, output, "api")
    write_member_dictionary(Tables(spark, data_dir).read("members"), folder)
    return read_member_dictionary(spark, folder)


def republish_changed_months(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the decoded records, rewrite only the changed files, and report the changes."""
    tables = Tables(spark, data_dir)
    output = resolve_output_folder(spark, output, "republish")
    store = open_seeded_store(tables, f"{output}/state")
    old_version = store.latest()
    new_version = merge.apply_records(store, tables.records)
    return publish.republish_changed_months(old_version, new_version, f"{output}/api")


def load_published_schedules(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load valid tuples from old monthly files as typed rows; quarantine the rest in ``output``.

    Reads the files under ``folder`` if given, otherwise the schedule files table in ``data_dir``.
    """
    if folder:
        files_df = materialize(read_monthly_files(spark, folder))
    else:
        files_df = materialize(
            archive.parse_monthly_files(Tables(spark, data_dir).schedule_files)
        )
    save(
        archive.quarantined_tuples(files_df),
        resolve_output_folder(spark, output, "quarantine"),
    )
    valid_df = with_ids_as_text(archive.sound_tuples(files_df))
    return valid_df.select("file_path", "tuple_no", "month_key", *archive.TUPLE_SLOTS)


def load_member_dictionary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each member's latest published name and quarantine unreadable files in ``output``."""
    files_df = materialize(
        archive.parse_dictionaries(Tables(spark, data_dir).member_files)
    )
    save(
        archive.quarantined_dictionaries(files_df),
        resolve_output_folder(spark, output, "quarantine"),
    )
    return archive.get_latest_names(archive.dictionary_entries(files_df))


def resolve_published_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve published cast member ids to names as a client would, keeping unresolved ids."""
    tables = Tables(spark, data_dir)
    return published.resolve_rosters(tables.schedule_files, tables.member_files)


def audit_published_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each published file against the expected format."""
    return published.audit_files(Tables(spark, data_dir).schedule_files)


def publish_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published tuples that are stale, missing or outdated relative to the stored tables."""
    tables = Tables(spark, data_dir)
    return published.publish_drift(tables.schedule_files, tables.state)


def local_month_shift(
    spark: SparkSession, data_dir: str, zone: str = "+07:00"
) -> DataFrame:
    """Find shows that would move to another monthly file if months used ``zone`` instead of UTC."""
    shows_df = Tables(spark, data_dir).shows
    return published.local_month_shift(shows_df, ExportCalendar(zone=zone))
