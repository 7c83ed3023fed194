"""Structured Streaming ingestion and enrichment of the change feed.

Landed feed files are read with ``readStream`` and an explicit schema. Each
micro-batch is handled in ``foreachBatch`` by the same steps as the batch
jobs (:mod:`feedrecon.plans.sync`) and committed to a
:class:`~feedrecon.sources.store.SyncStore` under Spark's batch id. The
stream's checkpoint records which batches are done; the store's commit
rows make a batch's log, state changes and cursor visible together. After a
stop or a failure, Spark runs the unfinished batch again with the same id
and rows: it reads only earlier batches and writes a new attempt, so nothing
is lost or applied twice. The handler is the only writer of the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedrecon import schemas
from feedrecon.operators import documents as docs_ops
from feedrecon.plans import sync
from feedrecon.sources.store import RECORD_ID, SyncStore, stream_batch

COUNT_DELTA = T.StructType([T.StructField("status", T.StringType()), T.StructField("delta", T.LongType())])


def read_feed_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, name_filter: str | None = None
) -> DataFrame:
    """Landed feed files under ``path`` as a stream, with the feed's explicit schema."""
    reader = spark.readStream.schema(schemas.LANDED_EVENT)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if name_filter is not None:
        reader = reader.option("pathGlobFilter", name_filter)
    return reader.parquet(path)


def status_deltas(state_before: DataFrame, changed: DataFrame) -> DataFrame:
    """Per status, how a batch's changed rows move the count: +1 for the new status, -1 for the old."""
    old = state_before.join(changed.select("entity_id"), "entity_id", "left_semi").select(
        "status", F.lit(-1).cast("bigint").alias("delta")
    )
    new = changed.select("status", F.lit(1).cast("bigint").alias("delta"))
    return old.unionByName(new).groupBy("status").agg(F.sum("delta").alias("delta"))


def batch_handler(
    store: SyncStore,
    payloads: DataFrame | None = None,
    count_statuses: bool = False,
    fetch=None,
    limit: int | None = None,
):
    """The ``foreachBatch`` function: ingest, optionally enrich pending rows, and commit.

    Enrichment uses the ``payloads`` table, or the remote ``fetch`` function
    when one is given; with ``limit`` only that many of the oldest pending
    rows per batch (run :func:`drain_pending` for the rest when the feed is quiet).
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Only earlier batches are compacted, so that running this one again finds the same state.
        store.compact_if_due(before=stream_batch(batch_id))
        work = sync.begin_batch(store, stream_batch(batch_id))
        ingested = sync.ingest_into(work, batch)
        if count_statuses:
            store.write_extra("counts", work.batch, work.attempt, status_deltas(work.state_before, ingested))
        if payloads is not None or fetch is not None:
            sync.enrich_into(work, payloads, fetch=fetch, limit=limit)
        work.commit()

    return handle


def stream_ingest(
    feed: DataFrame,
    store: SyncStore,
    checkpoint: str,
    payloads: DataFrame | None = None,
    count_statuses: bool = False,
    processing_time: str | None = "60 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """Start the ingestion stream; with ``payloads`` every batch also enriches all pending rows.

    ``available_now`` processes what is there and stops; otherwise the
    stream polls every ``processing_time``.
    """
    writer = feed.writeStream.foreachBatch(batch_handler(store, payloads, count_statuses)).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def stream_enrich(
    feed: DataFrame,
    store: SyncStore,
    checkpoint: str,
    payloads: DataFrame | None = None,
    fetch=None,
    limit: int | None = None,
    processing_time: str | None = "60 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """Start ingestion with enrichment of pending rows after each batch, from a table or a service."""
    writer = feed.writeStream.foreachBatch(batch_handler(store, payloads, fetch=fetch, limit=limit)).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def running_status_counts(store: SyncStore, base_state: DataFrame) -> DataFrame:
    """Rows per status: the base state's counts plus every committed batch's deltas, all four listed."""
    base = base_state.groupBy("status").agg(F.count("*").alias("delta"))
    deltas = store.read_extra("counts", COUNT_DELTA)
    totals = base.unionByName(deltas).groupBy("status").agg(F.sum("delta").alias("documents"))
    pivot = totals.agg(
        *[F.sum(F.when(F.col("status") == s, F.col("documents"))).alias(f"c{i}") for i, s in enumerate(schemas.STATUSES)]
    )
    pairs = ", ".join(f"'{s}', coalesce(c{i}, 0)" for i, s in enumerate(schemas.STATUSES))
    return pivot.select(F.expr(f"stack({len(schemas.STATUSES)}, {pairs}) AS (status, documents)")).select(
        "status", F.col("documents").cast("bigint")
    )


def drain_pending(store: SyncStore, payloads: DataFrame | None = None, fetch=None) -> sync.BatchWork:
    """Enrich every pending row as a batch of its own, for a quiet feed, after a requeue or a limited stream."""
    work = sync.begin_batch(store)
    sync.enrich_into(work, payloads, fetch=fetch)
    work.commit()
    return work


def flat_state(store: SyncStore) -> DataFrame:
    return docs_ops.flatten_state(store.state(record_fields=RECORD_ID))
