"""Remove schedules that were withdrawn upstream. The sync job itself never deletes them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.functions.schedules import OUT_OF_SCOPE, is_accepted
from callboard.jobs.publish import record_changed_dates
from callboard.jobs.store import read_state
from callboard.operators.export import DEFAULT_CALENDAR, ExportCalendar
from callboard.operators.listings import item_position
from callboard.operators.merge import DELETED
from callboard.operators.timelines import Timelines
from callboard.reports.stored import shows_with_rosters
from callboard.schemas import LISTING_KEY
from callboard.sinks.versions import Version, VersionedStore
from callboard.workspace import materialize, run_concurrently

LEFT_SCOPE, DELISTED = "left_scope", "delisted"


def find_withdrawn_schedules(listings: DataFrame, items: DataFrame) -> DataFrame:
    """Find the schedules withdrawn after their last accepted item, based on the synced data.

    An event is ``left_scope`` if a later payload places it outside the theater. A schedule is
    ``delisted`` if its listing was read again but its code never reappears in any listing. Failed
    fetches are not evidence. ``evidence_run_id`` is the first run that showed the ``reason``.
    """
    items = items.withColumn("position", item_position())
    latest_item = F.max(F.struct("position", "reference_code", *LISTING_KEY)).alias(
        "item"
    )
    per_schedule = items.filter(is_accepted()).groupBy("schedule_id").agg(latest_item)
    last_accepted = materialize(per_schedule.select("schedule_id", "item.*"))
    out_of_scope = items.filter(F.col("outcome") == OUT_OF_SCOPE)
    left_scope = (
        out_of_scope.select("schedule_id", F.col("position").alias("later"))
        .join(last_accepted, "schedule_id")
        .filter("position.is_event AND later > position")
        .groupBy("schedule_id")
        .agg(F.min("later.run_id").alias("left_in"))
    )
    partition_cols = ["site_id", "listing_year", "listing_month", "schedule_type"]
    polls = (
        Timelines.of(listings.filter("readable"), partition_cols, ["run_id"])
        .with_next("run_id")
        .rows()
    )
    last_listed = items.groupBy("reference_code").agg(
        F.max("position").alias("last_listed")
    )
    return (
        last_accepted.join(polls.select(*LISTING_KEY, "next"), LISTING_KEY)
        .join(materialize(last_listed), "reference_code")
        .join(left_scope, "schedule_id", "left")
        .selectExpr(
            "schedule_id",
            f"if(left_in IS NULL, '{DELISTED}', '{LEFT_SCOPE}') AS reason",
            "run_id AS last_run_id",
            "coalesce(left_in, if(last_listed = position, next.run_id, NULL)) AS evidence_run_id",
        )
        .filter(F.isnotnull("evidence_run_id"))
    )


def retire_withdrawn(
    store: VersionedStore, calendar: ExportCalendar = DEFAULT_CALENDAR
) -> Version:
    """Move withdrawn shows and their rosters to the ``retired`` log in a single commit.

    The affected months are marked for export. Nothing is written if no shows were withdrawn. A
    retired schedule that reappears upstream is treated as new.
    """
    version = store.existing()
    withdrawn = materialize(
        find_withdrawn_schedules(version.log("listings"), version.log("items"))
    )
    state = read_state(version, withdrawn)
    if state.shows.isEmpty():
        return version
    draft = version.draft()
    run_concurrently(
        store.spark,
        lambda: draft.append(
            "retired", shows_with_rosters(state).join(withdrawn, "schedule_id")
        ),
        lambda: draft.upsert("shows", state.shows.withColumn(DELETED, F.lit(True))),
        lambda: draft.upsert(
            "show_members", state.links.withColumn(DELETED, F.lit(True))
        ),
        lambda: record_changed_dates(
            draft, state.shows.withColumn("owed", F.lit(True)), calendar
        ),
    )
    return draft.commit()
