"""SparkSession setup for the CLI and for callers that don't provide their own session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Only affects how timestamps are displayed: no result depends on the session time zone.
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Decoding 1 MB of compressed JSON takes seconds, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # Unlike the default INT96, this type has statistics, so date filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every sync batch generates the same classes, but more than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The codegen cache is per class loader, and isolation creates a loader on each stream start.
    "spark.sql.artifact.isolation.enabled": "false",
    # Every AQE update renders the full plan as text for the Spark UI, even if the UI is disabled.
    "spark.sql.ui.explainMode": "simple",
    # Prevents unreferenced checkpoints from accumulating in a long-running stream.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    merged = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("callboard").config(map=merged).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` to a session, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    _apply_settings(spark, settings)
    try:
        yield
    finally:
        _apply_settings(spark, previous_settings)


def _apply_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
