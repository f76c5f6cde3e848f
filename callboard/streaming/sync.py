"""Run the end-to-end sync job on streams of landed responses."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from callboard.jobs.sync import SyncJob
from callboard.schemas import DETAIL_KEY


def sync_writer(
    listings: DataFrame,
    read_details: Callable[[], DataFrame],
    job: SyncJob,
    checkpoint_location: str,
    details: DataFrame | None = None,
) -> DataStreamWriter:
    """Build a checkpointed writer that runs ``job`` on each micro-batch of ``listings``.

    ``read_details`` returns all landed details and is called per batch to pick up new files. If
    details can arrive after their listing, also pass them as the ``details`` stream so that each
    batch of details triggers the items waiting for it. There is no watermark because late data is
    always accepted. A replayed batch skips completed work and only runs any pending export.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        if details is None:
            pending_sync = job.begin(batch_df, read_details())
        else:
            is_listing = F.isnull("endpoint")
            batch_listings_df = batch_df.filter(is_listing).select(*listings.columns)
            pending_sync = job.begin(
                batch_listings_df, read_details(), landed=batch_df.filter(~is_listing)
            )
        if pending_sync:
            job.finish(pending_sync)
        job.publish()

    stream_df = (
        listings
        if details is None
        else listings.unionByName(details.select(*DETAIL_KEY), True)
    )
    return stream_df.writeStream.option(
        "checkpointLocation", checkpoint_location
    ).foreachBatch(process_batch)
