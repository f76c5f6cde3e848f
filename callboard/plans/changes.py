"""Queries that detect changes in a batch of decoded records and merge it into the stored tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.functions.dates import month_of
from callboard.functions.rosters import with_ids_as_text
from callboard.jobs import merge as merge_job
from callboard.jobs.retention import expire_versions
from callboard.jobs.store import open_seeded_store, read_state
from callboard.operators import changes, merge
from callboard.operators.messages import build_announcements, build_outbox
from callboard.operators.records import FETCH_ORDER, filter_accepted_records
from callboard.reports import batch, stored
from callboard.sources.tables import Tables
from callboard.workspace import materialize, resolve_output_folder, save


def change_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each accepted record as new, updated or unchanged, and flag the changed fields."""
    tables = Tables(spark, data_dir)
    return changes.record_feed(tables.records, tables.state, "run_id").select(
        "record_id",
        "run_id",
        "schedule_id",
        "change_kind",
        "title_changed",
        "date_changed",
        "roster_changed",
    )


def field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every title, date and cast change with its old and new values."""
    tables = Tables(spark, data_dir)
    feed_df = changes.record_feed(tables.records, tables.state)
    return changes.field_changes(feed_df, "record_id", "schedule_id").select(
        "record_id", "field_name", "schedule_id", "change_no", "old_value", "new_value"
    )


def message_outbox(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return each run's notifications in delivery order, without sending them."""
    tables = Tables(spark, data_dir)
    feed_df = changes.record_feed(
        tables.records, tables.state, "run_id", "code", "date_text"
    )
    notifiable_df = materialize(feed_df.filter(changes.triggers_notification()))
    return save(
        build_outbox(notifiable_df), resolve_output_folder(spark, output, "outbox")
    )


def upsert_shows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the upserted shows. The last write wins, but the original code is kept."""
    tables = Tables(spark, data_dir)
    shows_df = tables.shows
    updates_df = materialize(
        merge.show_writes_from_records(
            filter_accepted_records(tables.records), shows_df
        )
    )
    return save(
        merge.upsert(shows_df, updates_df, ["schedule_id"]),
        resolve_output_folder(spark, output, "shows"),
    )


def upsert_members(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert members from changed rosters only, then write and return the members table."""
    tables = Tables(spark, data_dir)
    state = tables.state
    updates_df = materialize(
        merge.member_writes(changes.roster_feed(tables.records, state, "members"))
    )
    merged_df = merge.upsert(state.members, updates_df, ["member_id"])
    return save(merged_df, resolve_output_folder(spark, output, "members"))


def replace_rosters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replace the show-member links of changed rosters only, then write and return all links."""
    tables = Tables(spark, data_dir)
    state = tables.state
    rosters_df = materialize(
        merge.roster_writes(changes.roster_feed(tables.records, state))
    )
    merged_df = merge.upsert(
        state.links, merge.build_link_writes(rosters_df), ["schedule_id"]
    )
    return save(merged_df, resolve_output_folder(spark, output, "show-members"))


def apply_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the batch into all three tables at once and return the new state, denormalized."""
    tables = Tables(spark, data_dir)
    store = open_seeded_store(tables, resolve_output_folder(spark, output, "state"))
    merge_job.apply_records(store, tables.records)
    return stored.shows_with_members(read_state(store.latest()))


def merge_and_notify(
    spark: SparkSession,
    data_dir: str,
    state: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Merge the batch, queue its messages and publish; return each change with its message."""
    tables = Tables(spark, data_dir)
    store = open_seeded_store(tables, resolve_output_folder(spark, state, "state"))
    folder = resolve_output_folder(spark, output, "api")
    version = merge_job.apply_records(store, tables.records, output=folder)
    return build_announcements(version.log("record_journal"), version.log("outbox"))


def expire_state_versions(
    spark: SparkSession, data_dir: str, state: str | None = None, keep: int = 2
) -> DataFrame:
    """Commit one version per fetch month, expire all but ``keep``, and return the retained data.

    Version 0 is the initial state of the stored tables. Only data written by this call is deleted.
    """
    tables = Tables(spark, data_dir)
    fetch_month = month_of("fetched_at")
    store = open_seeded_store(tables, resolve_output_folder(spark, state, "state"))
    for month in sorted(
        filter_accepted_records(tables.records)
        .agg(F.collect_set(fetch_month))
        .first()[0]
    ):
        merge_job.apply_records(
            store, tables.records.filter(fetch_month == month), order=FETCH_ORDER
        )
    version_dfs = (
        stored.shows_with_link_counts(read_state(version))
        .select(F.lit(version.number - 1).alias("version_no"), "*")
        .drop("link_rows")
        for version in expire_versions(store, keep)
    )
    return with_ids_as_text(reduce(DataFrame.unionByName, version_dfs))


def state_change_set(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the batch's net inserts, updates and deletes per table, and return an index of them."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output, "change-sets")
    change_sets = merge_job.write_change_sets(tables.records, tables.state, folder)
    return merge_job.change_set_index(change_sets)


def new_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first version of each new schedule in the batch."""
    tables = Tables(spark, data_dir)
    return batch.new_schedules(tables.records, tables.shows)


def new_counts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new schedules by the month of their show date."""
    tables = Tables(spark, data_dir)
    return batch.new_counts_by_month(tables.records, tables.shows)


def roster_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net cast change that the batch would make to each stored show."""
    tables = Tables(spark, data_dir)
    return batch.roster_diff(tables.records, tables.state)


def silent_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return type and code changes, which are not reported in notifications."""
    tables = Tables(spark, data_dir)
    return batch.silent_changes(tables.records, tables.shows)


def id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find schedule ids shared by a show and an event, causing them to overwrite each other."""
    tables = Tables(spark, data_dir)
    return batch.id_collisions(tables.records, tables.shows)


def stale_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members that would be stale or missing after merging the batch."""
    tables = Tables(spark, data_dir)
    return batch.stale_members(tables.records, tables.state)


def events_left_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored events that are no longer marked as in-theater upstream."""
    tables = Tables(spark, data_dir)
    return batch.events_left_scope(tables.records, tables.shows)
