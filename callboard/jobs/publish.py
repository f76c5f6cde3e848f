"""Incremental publishing: export only after a notifiable change, and only the affected months.

The pending-export flag is committed atomically with the merge that sets it and cleared by a later
commit, so a job that fails between merging and publishing still publishes on restart.
"""

import logging
from collections.abc import Collection
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.jobs.store import read_state
from callboard.operators.changes import triggers_notification
from callboard.operators.export import (
    DEFAULT_CALENDAR,
    ExportCalendar,
    export_rows,
    month_changes,
    filter_shows_by_month,
)
from callboard.operators.skew import prepare_lookup, count_rows_from_metadata
from callboard.sinks.static_api import write_member_dictionary, write_months
from callboard.sinks.versions import PendingVersion, Version, VersionedStore
from callboard.sources.static_api import list_published_months
from callboard.state import State
from callboard.workspace import checkpoint, materialize, run_concurrently

logger = logging.getLogger(__name__)


@dataclass
class ExportNote:
    """Export metadata that tracks how far the published files lag behind a version.

    ``version`` is the last version published to ``folder``, and ``months`` lists its monthly files.
    ``changed_months`` lists the months of the shows written since then, and ``owed`` is true if a
    notifiable change left an export pending. ``links_indexed`` is true if the ``unresolved_links``
    table is complete.
    """

    owed: bool = False
    changed_months: list[str] = field(default_factory=list)
    calendar: str | None = None
    folder: str | None = None
    version: int = 0
    months: list[str] = field(default_factory=list)
    links_indexed: bool = False

    @classmethod
    def read(cls, notes: dict[str, Any], calendar: ExportCalendar) -> "ExportNote":
        """Load the note from ``notes``. A calendar change resets everything except ``owed``."""
        note = cls(**notes.get("export", {}))
        calendar_key = f"from {calendar.cutoff} in {calendar.zone}"
        return (
            note
            if note.calendar == calendar_key
            else cls(note.owed, calendar=calendar_key)
        )

    def write(self, notes: dict[str, Any]) -> None:
        notes["export"] = asdict(self)


def changed_dates(changes: DataFrame) -> DataFrame:
    """Return the old and new show dates in a change feed, with the pending-export flag ``owed``.

    A type-only change marks its month as stale, but is only published with the next notifiable
    change.
    """
    dates = F.explode(F.array("show_date", "previous.show_date"))
    return changes.select(
        dates.alias("show_date"), triggers_notification().alias("owed")
    )


def record_changed_dates(
    draft: PendingVersion, dates: DataFrame, calendar: ExportCalendar
) -> None:
    """Update the draft's export metadata from rows of ``show_date`` and ``owed``."""
    export_pending, months = dates.agg(
        F.bool_or("owed"), calendar.months("show_date")
    ).first()
    note = ExportNote.read(draft.notes, calendar)
    note.owed = note.owed or bool(export_pending)
    note.changed_months = sorted({*note.changed_months, *months})
    note.write(draft.notes)


def mark_full_export_pending(draft: PendingVersion) -> None:
    """Request a full export, for changes that are not captured in a change feed."""
    replace(ExportNote(**draft.notes.get("export", {})), owed=True, folder=None).write(
        draft.notes
    )


def publish_if_pending(
    store: VersionedStore, folder: str, calendar: ExportCalendar = DEFAULT_CALENDAR
) -> list[str]:
    """Update ``folder`` if an export is pending, and return the months written.

    The first export to a folder writes every month; later exports write only potentially stale
    months. A month with no remaining shows is rewritten as an empty document.
    """
    version = store.latest()
    note = ExportNote.read(version.notes, calendar)
    if not note.owed:
        logger.info("No export is owed")
        return []
    last_published = store.version(note.version) if note.folder == folder else None
    return _publish(version, folder, calendar, since=last_published)


def publish_all(
    store: VersionedStore, folder: str, calendar: ExportCalendar = DEFAULT_CALENDAR
) -> list[str]:
    """Run a full export, even if none is pending, and return the months written."""
    return _publish(store.existing(), folder, calendar)


def republish_changed_months(
    before: Version,
    after: Version,
    folder: str,
    calendar: ExportCalendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Rewrite only the months whose tuples changed in a merge, and return the per-month diff.

    Unlike :func:`publish_if_pending`, this compares the tuples of the stale months, so a month with
    no net change is not rewritten and client caches stay valid.
    """
    stale_months = set(ExportNote.read(after.notes, calendar).changed_months)
    if (new_members := _find_new_members(after, before)) is not None:
        links = after.table("show_members").join(new_members, "member_id", "left_semi")
        stale_months |= _months_for_links(after, links, calendar)
    new_rows = materialize(_export_rows_for_months(after, stale_months, calendar))
    changes = materialize(
        month_changes(_export_rows_for_months(before, stale_months, calendar), new_rows)
    )
    months = [row.month_key for row in changes.select("month_key").collect()]
    write_months(
        new_rows.filter(F.col("month_key").isin(months)), folder, even_if_empty=months
    )
    return changes


def _publish(
    version: Version,
    folder: str,
    calendar: ExportCalendar,
    since: Version | None = None,
) -> list[str]:
    spark = version.store.spark
    draft = version.draft()
    note = ExportNote.read(version.notes, calendar)
    outdated_months = set(note.changed_months) & set(
        list_published_months(spark, folder)
    )

    def publish_months() -> list[str]:
        if since is None:
            note.months, note.links_indexed = [], False
            return write_months(
                export_rows(read_state(version), calendar), folder, outdated_months
            )
        stale_months = set(note.changed_months)
        if (new_members := _find_new_members(version, since)) is not None:
            stale_months |= _months_for_links(
                version,
                _find_newly_resolved_links(new_members, since, draft, note),
                calendar,
            )
        return write_months(
            _export_rows_for_months(version, stale_months, calendar),
            folder,
            outdated_months,
        )

    def publish_member_dictionary() -> None:
        if since is None or since.ranges("members") != version.ranges("members"):
            write_member_dictionary(version.table("members"), folder)

    written_months, _ = run_concurrently(
        spark, publish_months, publish_member_dictionary
    )
    updated_note = replace(
        note, owed=False, changed_months=[], folder=folder, version=version.number
    )
    replace(updated_note, months=sorted({*note.months, *written_months})).write(
        draft.notes
    )
    draft.commit()
    logger.info("Published %d monthly files to %s", len(written_months), folder)
    return written_months


def _export_rows_for_months(
    version: Version, months: Collection[str], calendar: ExportCalendar
) -> DataFrame:
    """Build the export rows for ``months``, scanning only the key ranges of their shows' links."""
    shows = filter_shows_by_month(version.table("shows"), months, calendar)
    links = version.table("show_members", prepare_lookup(shows.select("schedule_id")))
    state = State(
        shows,
        version.table("members"),
        links,
        most_links=count_rows_from_metadata(links),
    )
    return export_rows(state, calendar)


def _find_new_members(version: Version, since: Version) -> DataFrame | None:
    """Return the members added after ``since``, or None. Existing links to them now resolve."""
    if since.ranges("members") == version.ranges("members"):
        return None
    current_ids = version.rows_not_shared("members", since).select("member_id")
    previous_members = since.rows_not_shared("members", version)
    new_members = checkpoint(
        current_ids.join(previous_members, "member_id", "left_anti")
    )
    return None if new_members.isEmpty() else new_members


def _find_newly_resolved_links(
    new_members: DataFrame, since: Version, draft: PendingVersion, note: ExportNote
) -> DataFrame:
    """Return the previously unresolved links that reference ``new_members``.

    A merge stores the member of every link it writes, so unresolved links only come from imported
    or restored data and need to be indexed only once after a full export.
    """
    if note.links_indexed:
        return draft.parent.table("unresolved_links", new_members)
    previous_state = read_state(since)
    unresolved = previous_state.links.dropna().join(
        previous_state.known_ids(), "member_id", "left_anti"
    )
    note.links_indexed = True
    return draft.overwrite("unresolved_links", unresolved).join(
        new_members, "member_id", "left_semi"
    )


def _months_for_links(
    version: Version, links: DataFrame, calendar: ExportCalendar
) -> set[str]:
    return set(
        version.table("shows", links).agg(calendar.months("show_date")).first()[0]
    )
