"""Incremental booking counts over a stream of records, with retractions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.functions.dates import month_of
from callboard.functions.schedules import is_event
from callboard.operators.merge import DELETED
from callboard.operators.records import filter_accepted_records
from callboard.sinks.versions import PendingVersion, KeyedTable, Version
from callboard.streaming.folds import IncrementalRecordStore
from callboard.workspace import checkpoint, run_concurrently


class MemberBookings(IncrementalRecordStore):
    """Booking counts per member and month, from records that may arrive out of order.

    A schedule's latest record adds bookings for its members and retracts the previous record's.
    """

    tables = {
        "schedules": KeyedTable(
            "schedule_id bigint, record_id bigint, month_key string, is_event boolean, "
            "member_ids array<bigint>",
            ["schedule_id"],
        ),
        "counts": KeyedTable(
            "member_id bigint, month_key string, bookings bigint, event_bookings bigint",
            ["member_id", "month_key"],
        ),
    }

    def result(self) -> DataFrame:
        return self.store.latest().table("counts")

    def _write(
        self, records: DataFrame, version: Version, pending: PendingVersion
    ) -> None:
        booking = F.struct(
            "record_id",
            month_of("show_date").alias("month_key"),
            is_event("schedule_type").alias("is_event"),
            "member_ids",
        )
        updates = checkpoint(
            filter_accepted_records(records)
            .select("schedule_id", booking.alias("newest"))
            .groupBy("schedule_id")
            .agg(F.max("newest").alias("newest"))
            .join(
                self._remembered(version, "schedules", records), "schedule_id", "left"
            )
            .filter(
                F.isnull("known")
                | (F.col("newest.record_id") > F.col("known.record_id"))
            )
        )
        run_concurrently(
            self.store.spark,
            lambda: pending.upsert(
                "schedules", updates.select("schedule_id", "newest.*")
            ),
            lambda: pending.upsert("counts", self._recounted(updates, version)),
        )

    def _recounted(self, updates: DataFrame, version: Version) -> DataFrame:
        key = ["member_id", "month_key"]
        bookings_by_sign = F.create_map(F.lit(1), "newest", F.lit(-1), "known")
        deltas = (
            updates.select(F.explode(bookings_by_sign).alias("sign", "booking"))
            .select(
                "sign", "booking.*", F.explode("booking.member_ids").alias("member_id")
            )
            .groupBy(*key)
            .agg(
                F.expr("sum(sign) AS more"),
                F.expr("sum(if(is_event, sign, 0)) AS more_events"),
            )
            .filter("more != 0 OR more_events != 0")
        )
        counts = deltas.join(
            self._remembered(version, "counts", deltas), key, "left"
        ).select(
            *key,
            (F.zeroifnull("known.bookings") + F.col("more")).alias("bookings"),
            (F.zeroifnull("known.event_bookings") + F.col("more_events")).alias(
                "event_bookings"
            ),
        )
        return counts.withColumn(DELETED, F.col("bookings") == 0)
