"""Version retention: expire old versions to limit the size of the state folder."""

import logging

from callboard.jobs.publish import ExportNote
from callboard.sinks.versions import Version, VersionedStore

logger = logging.getLogger(__name__)


def versions_to_keep(store: VersionedStore, retain_last: int) -> list[Version]:
    """Return the latest ``retain_last`` versions plus the baseline for the next export."""
    if retain_last < 1:
        raise ValueError("at least the newest version has to be kept")
    latest = store.existing()
    last_published = ExportNote(**latest.notes.get("export", {})).version
    version_numbers = sorted(
        {last_published, *range(latest.number, 0, -1)[:retain_last]}
    )
    return [
        store.version(n)
        for n in version_numbers
        if store.fs.exists(store.commit_path(n))
    ]


def expire_versions(store: VersionedStore, retain_last: int) -> list[Version]:
    """Delete this run's files that no retained version needs, and return the retained versions.

    Logs and notes belong to the latest version, so messages, rejects and progress are preserved.
    Unused files from earlier runs are only reported. Safe to call after every commit, just once,
    or again after a failure.
    """
    retained = versions_to_keep(store, retain_last)
    if remaining_paths := store.discard_own(store.unused_paths(retained)):
        logger.info(
            "%d unused paths of earlier runs remain; `unused` lists them",
            len(remaining_paths),
        )
    return retained
