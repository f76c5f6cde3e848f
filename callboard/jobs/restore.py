"""Restore schedules that exist only in archived export files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.functions.dates import from_epoch_seconds
from callboard.functions.rosters import sorted_distinct_ids
from callboard.functions.schedules import EVENT, EVENT_FLAG, SHOW
from callboard.jobs.publish import mark_full_export_pending
from callboard.operators import archive
from callboard.operators.merge import build_link_writes
from callboard.sinks.versions import Version, VersionedStore
from callboard.workspace import materialize, run_concurrently


def find_missing_shows(monthly_files: DataFrame, shows: DataFrame) -> DataFrame:
    """Return the latest published tuple per id not in ``shows``, as a show with ``member_ids``."""
    missing_tuples = archive.sound_tuples(monthly_files).join(
        shows, "schedule_id", "left_anti"
    )
    return archive.get_latest_tuples(missing_tuples, ["schedule_id"]).select(
        "schedule_id",
        "reference_code",
        "title",
        from_epoch_seconds("epoch_seconds").alias("show_date"),
        F.when(F.col("type_flag") == EVENT_FLAG, EVENT)
        .otherwise(SHOW)
        .alias("event_type"),
        sorted_distinct_ids("member_ids").alias("member_ids"),
    )


def restore_from_archive(store: VersionedStore, parsed_files: DataFrame) -> Version:
    """Insert the shows found only in the archive, with their links, in a single commit.

    Restored ids go to the ``restored`` log, and unreadable records to the ``quarantine`` log.
    """
    version = store.latest()
    draft = version.draft()
    monthly_files = materialize(parsed_files)
    restored, _ = run_concurrently(
        store.spark,
        lambda: draft.append(
            "restored", find_missing_shows(monthly_files, version.table("shows"))
        ),
        lambda: draft.append("quarantine", archive.quarantined_tuples(monthly_files)),
    )
    if not restored.isEmpty():
        run_concurrently(
            store.spark,
            lambda: draft.upsert("shows", restored.drop("member_ids")),
            lambda: draft.upsert("show_members", build_link_writes(restored)),
        )
        mark_full_export_pending(draft)
    return draft.commit()
