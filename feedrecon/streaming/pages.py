"""Structured Streaming landing of raw feed pages into the event log.

Each micro-batch of pages is decoded, its unusable pages quarantined, and
its new seqs appended to the log, committed under Spark's batch id (see
:func:`feedrecon.plans.pages.land_pages`). A replayed batch reads only the
log of earlier batches, so each seq is appended once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedrecon import schemas
from feedrecon.plans import pages as page_jobs
from feedrecon.sources.store import SyncStore, stream_batch


def read_pages_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, name_filter: str | None = None
) -> DataFrame:
    """Raw feed page files under ``path`` as a stream, with the pages' explicit schema."""
    reader = spark.readStream.schema(schemas.FEED_PAGES)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if name_filter is not None:
        reader = reader.option("pathGlobFilter", name_filter)
    return reader.parquet(path)


def stream_pages(
    pages: DataFrame, store: SyncStore, checkpoint: str, available_now: bool = False, processing_time: str = "60 seconds"
) -> StreamingQuery:
    """Start the page-landing stream."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        page_jobs.land_pages(store, batch, stream_batch(batch_id))

    writer = pages.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
