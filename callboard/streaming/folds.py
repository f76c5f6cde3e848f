"""Tables maintained incrementally from a stream of decoded records.

State is kept in a versioned store instead of Spark's state store. A hot schedule key can then be
pre-aggregated or split as in any batch job, and the state is a table that other jobs can read.
Updates are idempotent on record ids rather than batch ids, so a replayed batch or a late
duplicate has no effect.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from callboard.operators.records import with_schedule_id
from callboard.sinks.versions import PendingVersion, KeyedTable, Version, VersionedStore


class IncrementalRecordStore(ABC):
    """Base class for a store under ``folder`` that commits one version per batch of records."""

    tables: Mapping[str, KeyedTable]
    logs: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.store = VersionedStore(spark, f"{folder}/state", self.tables, self.logs)
        self._progress = f"{folder}/progress"

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Build a stream writer that applies each micro-batch of ``records`` to the store."""
        return records.writeStream.option(
            "checkpointLocation", self._progress
        ).foreachBatch(lambda batch, _: self.apply(batch))

    def apply(self, records: DataFrame) -> None:
        """Apply one batch atomically."""
        version = self.store.latest()
        pending = version.draft()
        self._write(with_schedule_id(records), version, pending)
        pending.commit()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the cumulative result of all committed batches."""

    @abstractmethod
    def _write(
        self, records: DataFrame, version: Version, pending: PendingVersion
    ) -> None:
        """Compute the changes that ``records`` make to ``version``; write them to ``pending``."""

    def _remembered(
        self, version: Version, name: str, lookup_keys: DataFrame
    ) -> DataFrame:
        """Return the stored rows for ``lookup_keys`` as key columns plus a ``known`` struct."""
        stored_df = version.table(name, lookup_keys)
        key = self.tables[name].key
        stored_values = F.struct(
            *(column for column in stored_df.columns if column not in key)
        )
        return stored_df.select(*key, stored_values.alias("known"))


def stored_fields_struct(fields: list[str]) -> Column:
    """Build a struct of the given ``fields`` from the stored row in the ``known`` column."""
    return F.struct(*(f"known.{field}" for field in fields))
