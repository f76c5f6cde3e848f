"""Change data capture over a stream of polled records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.operators.changes import COMPARED_FIELDS, NEW, UPDATED, changed_fields
from callboard.operators.records import build_schedule_timelines
from callboard.sinks.versions import PendingVersion, KeyedTable, Version
from callboard.streaming.folds import IncrementalRecordStore, stored_fields_struct
from callboard.workspace import checkpoint, run_concurrently


class ChangeFeed(IncrementalRecordStore):
    """A feed of new and updated schedules, from records that arrive in processing order."""

    tables = {
        "schedules": KeyedTable(
            "schedule_id bigint, record_id bigint, change_no bigint, title string, "
            "show_date timestamp, member_ids array<bigint>",
            ["schedule_id"],
        )
    }
    logs = {
        "changes": "record_id bigint, schedule_id bigint, change_no bigint, change_kind string, "
        "changed_fields string"
    }

    def result(self) -> DataFrame:
        return self.store.latest().log("changes")

    def _write(
        self, records: DataFrame, version: Version, pending: PendingVersion
    ) -> None:
        compared_cols = list(COMPARED_FIELDS.values())
        stored = F.col("known")
        stored_values = F.when(stored.isNotNull(), stored_fields_struct(compared_cols))
        is_new = F.isnull("previous")
        changed_field_names = F.when(is_new, "").otherwise(
            F.array_join(changed_fields(), ",")
        )
        change_kind = F.when(is_new, NEW).when(F.col("changed_fields") != "", UPDATED)

        def classify_changes(df: DataFrame) -> DataFrame:
            return (
                df.withColumn("previous", F.coalesce("previous", stored_values))
                .withColumn("changed_fields", changed_field_names)
                .withColumn("change_kind", change_kind)
            )

        # Only the changes and each schedule's latest record are needed downstream.
        history = checkpoint(
            build_schedule_timelines(records, *compared_cols)
            .with_lookup(self._remembered(version, "schedules", records))
            .map(
                lambda df: df.filter(
                    stored.isNull() | (F.col("record_id") > stored.record_id)
                )
            )
            .with_previous(*compared_cols)
            .with_next("record_id")
            .map(classify_changes)
            .with_running_sums(changes=F.isnotnull("change_kind").cast("long"))
            .rows()
            .filter(F.isnotnull("change_kind") | F.isnull("next"))
            .withColumn("change_no", F.col("changes") + F.zeroifnull(stored.change_no))
            .drop("known", "previous")
        )
        id_cols = ["record_id", "schedule_id", "change_no"]
        changes = history.select(*id_cols, "change_kind", "changed_fields").dropna(
            subset="change_kind"
        )
        latest = history.filter(F.isnull("next")).select(*id_cols, *compared_cols)
        run_concurrently(
            self.store.spark,
            lambda: pending.append("changes", changes),
            lambda: pending.upsert("schedules", latest),
        )
