"""Sync job: process landed responses into merged tables, rejects, messages and monthly files."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.jobs.arrivals import (
    find_later_item_batches,
    find_newly_answered_items,
    find_unlogged_rows,
    without_superseded,
)
from callboard.jobs.merge import append_messages, build_merge_actions
from callboard.jobs.publish import publish_if_pending
from callboard.jobs.retention import expire_versions
from callboard.jobs.store import read_state
from callboard.operators.changes import change_feed, effective_changes
from callboard.operators.details import DEFAULT_ROSTER_FIELD, decode_details
from callboard.operators.export import DEFAULT_CALENDAR, ExportCalendar
from callboard.operators.items import (
    accepted_items,
    validate_joined_items,
    build_rejects,
)
from callboard.operators.listings import is_listing_month, listed_items, parse_listings
from callboard.operators.timelines import Timelines
from callboard.schemas import LISTING_KEY
from callboard.sinks.versions import PendingVersion, Version, VersionedStore
from callboard.workspace import run_concurrently

logger = logging.getLogger(__name__)

YearMonth = tuple[int, int]

# Up to this many listings, broadcast their run ids to drop other runs' details before the shuffle.
# Above it, shuffling those unused rows is cheaper than an extra shuffle of every response body.
MAX_BROADCAST_LISTINGS = 1_000_000


@dataclass(frozen=True)
class StagedBatch:
    """A batch whose items are validated and written to ``draft``, but not yet merged."""

    draft: PendingVersion
    listings: DataFrame
    items: DataFrame
    first_run: int
    last_run: int


@dataclass(frozen=True)
class SyncJob:
    """Merges landed listings and details into ``store`` and publishes to ``output``, if given.

    Each batch commits its tables, logs and processed listings as one version. Listings that were
    already processed are skipped, so every call is idempotent and can be restarted at any point.

    Responses may arrive out of order. An item older than the latest one applied to its schedule
    changes no values and sends no message. An item without a response is retried once the response
    arrives. Until then it counts as a failed fetch, unless ``patient`` is set.

    If ``keep_versions`` is set, the job expires its own versions once that many newer ones exist.
    """

    store: VersionedStore
    output: str | None = None
    calendar: ExportCalendar = DEFAULT_CALENDAR
    roster_field: str = DEFAULT_ROSTER_FIELD
    patient: bool = False
    keep_versions: int | None = None

    def run(
        self, listings: DataFrame, details: DataFrame, split_after: Sequence[int] = ()
    ) -> list[str]:
        """Merge all unprocessed input, publish any pending export, and return the months written.

        Runs as a single batch unless ``split_after`` lists run ids to use as batch boundaries.
        """
        for last_run in sorted(split_after):
            if batch := self.begin(
                listings.filter(F.col("run_id") <= last_run), details
            ):
                self.finish(batch)
        if batch := self.begin(listings, details, landed=details):
            self.finish(batch)
        return self.publish()

    def run_month(
        self, listings: DataFrame, details: DataFrame, year: int, month: int
    ) -> None:
        """Like :meth:`run`, for one month's listings. Items awaiting a response are not retried."""
        if batch := self.begin(listings.filter(is_listing_month(year, month)), details):
            self.finish(batch)
        self.publish()

    def backfill(
        self,
        listings: DataFrame,
        details: DataFrame,
        first: YearMonth | None = None,
        last: YearMonth | None = None,
    ) -> None:
        """Backfill the landed months from ``first`` to ``last``, oldest first, one version each.

        A restart skips the months recorded as finished. Publishes once at the end.
        """
        landed = listings.select("listing_year", "listing_month").distinct().collect()
        finished = {
            tuple(month)
            for month in self.store.latest().notes.get("finished_months", [])
        }
        for month in sorted({tuple(row) for row in landed} - finished):
            if not (first or month) <= month <= (last or month):
                continue
            if batch := self.begin(listings.filter(is_listing_month(*month)), details):
                batch.draft.notes.setdefault("finished_months", []).append(list(month))
                self.finish(batch, rebuilding=True)
        self.publish()

    def begin(
        self, listings: DataFrame, details: DataFrame, landed: DataFrame | None = None
    ) -> StagedBatch | None:
        """Validate and stage the items of unprocessed listings. Return None if there is no work.

        Earlier items still awaiting a response are retried if ``landed`` contains their key.
        """
        version = self.store.latest()
        pending = find_unlogged_rows(listings, LISTING_KEY, version, "listings")
        retries = None if landed is None else find_newly_answered_items(version, landed)
        if not (inputs := [part for part in (pending, retries) if part]):
            logger.info("Nothing is pending")
            return None
        first = min(part.first for part in inputs)
        last = max(part.last for part in inputs)
        logger.info("Syncing runs %d to %d", first, last)

        draft = version.draft()
        raw_listings = pending.rows if pending else listings.limit(0)
        parsed = draft.append("listings", parse_listings(raw_listings), up_to=last)
        items = listed_items(parsed).withColumn("is_retry", F.lit(False))
        runs = parsed
        if retries:
            items = items.unionByName(
                retries.rows.withColumn("is_retry", F.lit(True)), True
            )
            runs = runs.unionByName(retries.rows, True)
        # The range predicate is pushed down to the scan, so earlier days' bodies are never read.
        details = details.filter(F.col("run_id").between(first, last))
        if sum(part.count for part in inputs) <= MAX_BROADCAST_LISTINGS:
            details = details.join(
                F.broadcast(runs.select("run_id").distinct()), "run_id", "semi"
            )
        decoded = decode_details(details, self.roster_field, for_items=items)
        validated = validate_joined_items(decoded, "is_retry")
        return StagedBatch(
            draft, parsed, draft.append("items", validated, up_to=last), first, last
        )

    def finish(self, batch: StagedBatch, rebuilding: bool = False) -> Version:
        """Merge a batch's accepted items, log its rejects and messages, and commit.

        With ``rebuilding``, the batch overrides earlier batches regardless of run order and sends
        no notifications.
        """
        draft = batch.draft
        version = batch.draft.parent
        spark = self.store.spark
        accepted = accepted_items(batch.items)
        later_batches = (
            None if rebuilding else find_later_item_batches(version, batch.first_run)
        )
        reject_candidates = (
            batch.items.filter(F.isnotnull("status")) if self.patient else batch.items
        )

        def write_journal() -> DataFrame:
            schedules = Timelines.of(accepted, ["schedule_id"], ["position"])
            if later_batches:
                schedules = schedules.with_lookup(later_batches.newest_positions()).map(
                    without_superseded
                )
            feed = change_feed(schedules, read_state(version, batch.items))
            return draft.append(
                "journal", effective_changes(feed), up_to=batch.last_run
            )

        changes, codes, _ = run_concurrently(
            spark,
            write_journal,
            lambda: later_batches.earlier_codes(accepted) if later_batches else None,
            lambda: draft.append(
                "rejects", build_rejects(batch.listings, reject_candidates)
            ),
        )
        notify_actions = [] if rebuilding else [lambda: append_messages(draft, changes)]
        merge_actions = build_merge_actions(
            draft,
            changes,
            self.calendar,
            codes,
            later_batches and later_batches.journal,
        )
        run_concurrently(spark, *notify_actions, *merge_actions)
        committed = draft.commit()
        if self.keep_versions is not None:
            expire_versions(self.store, self.keep_versions)
        return committed

    def publish(self) -> list[str]:
        """Publish the latest version's pending export, if any, and return the months written."""
        return (
            publish_if_pending(self.store, self.output, self.calendar)
            if self.output
            else []
        )
