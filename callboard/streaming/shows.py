"""Incrementally upsert a stream of records into the shows table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callboard import schemas
from callboard.operators.records import filter_accepted_records
from callboard.sinks.versions import PendingVersion, KeyedTable, Version
from callboard.streaming.folds import IncrementalRecordStore, stored_fields_struct


class ShowsUpsert(IncrementalRecordStore):
    """Upsert into the shows table, handling late, out-of-order and duplicate records.

    Each row tracks which record supplied its values (``last_record_id``) and its reference code
    (``first_record_id``). A preloaded show starts with neither ID, and its code never changes.
    """

    tables = {
        "shows": KeyedTable(
            f"{schemas.SHOWS}, last_record_id bigint, first_record_id bigint",
            ["schedule_id"],
        )
    }

    def result(self) -> DataFrame:
        return self.store.latest().table("shows").drop("first_record_id")

    def _write(
        self, records: DataFrame, version: Version, pending_version: PendingVersion
    ) -> None:
        origin_fields = ["first_record_id", "reference_code"]
        value_fields = ["last_record_id", "title", "show_date", "event_type"]
        changes_df = (
            filter_accepted_records(records)
            .withColumnsRenamed(
                {"code": "reference_code", "schedule_type": "event_type"}
            )
            .selectExpr(
                "*", "record_id AS first_record_id", "record_id AS last_record_id"
            )
            .groupBy("schedule_id")
            .agg(
                F.min(F.struct(*origin_fields)).alias("origin"),
                F.max(F.struct(*value_fields)).alias("values"),
            )
        )
        stored = F.col("known")
        is_earlier = stored.isNull() | (
            F.col("origin.first_record_id") < stored.first_record_id
        )
        is_later = F.coalesce(
            F.col("values.last_record_id") > stored.last_record_id, F.lit(True)
        )

        def merge_with_stored(
            struct_name: str, should_update: Column, fields: list[str]
        ) -> Column:
            return F.when(should_update, F.col(struct_name)).otherwise(
                stored_fields_struct(fields)
            )

        upserts_df = (
            changes_df.join(
                self._remembered(version, "shows", records), "schedule_id", "left"
            )
            .filter(is_earlier | is_later)
            .withColumn(
                "origin", merge_with_stored("origin", is_earlier, origin_fields)
            )
            .withColumn("values", merge_with_stored("values", is_later, value_fields))
            .select("schedule_id", "origin.*", "values.*")
        )
        pending_version.upsert("shows", upserts_df)
