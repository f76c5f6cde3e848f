"""The stored state: schedules, performers, and the links between them."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from callboard.operators.skew import (
    prepare_lookup,
    choose_fixed_partition_count,
    estimate_task_count,
)

LINKS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class State:
    """The three stored tables.

    ``shows`` and ``members`` are unique on their ids. ``links`` has no constraints: it may contain
    duplicates, nulls, and ids that are missing from the other two tables.

    Links are joined to members first and to shows second. No later step then relies on
    partitioning by member, so Spark can split the skewed partition of a member in every show.

    ``most_links`` is an optional upper bound on the number of links, used to avoid counting them.
    """

    shows: DataFrame
    members: DataFrame
    links: DataFrame
    most_links: int | None = None

    def restricted_to(self, batch: DataFrame) -> State:
        """Filter to the schedules in ``batch``, so that a small batch shuffles little state."""
        schedule_ids = batch.select("schedule_id").distinct()
        return replace(
            self,
            shows=self.shows.join(schedule_ids, "schedule_id", "left_semi"),
            links=self.links.join(schedule_ids, "schedule_id", "left_semi"),
        )

    def per_schedule(self, links: DataFrame) -> GroupedData:
        """Group some or all of the links by schedule, repartitioning to limit task size.

        A task that collects lists sorts all its rows, and a file split holds millions of links.
        """
        if (
            num_tasks := estimate_task_count(
                self.links, LINKS_PER_TASK, self.most_links
            )
        ) > 1:
            links = links.repartition(
                max(num_tasks, choose_fixed_partition_count(self.links)), "schedule_id"
            )
        return links.groupBy("schedule_id")

    def rosters(self) -> DataFrame:
        """Return sorted, distinct ``member_ids`` per linked schedule, including unknown members."""
        member_ids = F.sort_array(F.collect_set("member_id")).alias("member_ids")
        return self.per_schedule(self.links.dropna()).agg(member_ids)

    def known_ids(self) -> DataFrame:
        """Return every stored ``member_id`` as a lookup table for joining with links."""
        return prepare_lookup(self.members.select("member_id"))

    def known_links(self) -> DataFrame:
        """Return the links that reference a stored member, including duplicates."""
        return self.links.dropna().join(self.known_ids(), "member_id", "left_semi")

    def seats(self) -> DataFrame:
        """Return the deduplicated, non-null links: one row per schedule and member."""
        return self.links.dropna().distinct()

    def casts(self) -> DataFrame:
        """Return the deduplicated, non-null links that reference a stored member."""
        return self.seats().join(self.members.select("member_id"), "member_id")

    def appearances(self) -> DataFrame:
        """Return one row per stored member and linked, dated show, with the show's columns."""
        return self.casts().join(
            self.shows.filter(F.isnotnull("show_date")), "schedule_id"
        )
