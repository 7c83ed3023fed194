"""Streaming jobs over a folder of landed tables, run until the landed files are consumed.

Each job starts its stream with an ``availableNow`` trigger, waits for it to
finish, and returns what the stream committed. A rerun with the same
checkpoint would find nothing new and change nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feedrecon import schemas
from feedrecon.plans import pages as page_jobs
from feedrecon.session import new_run_dir
from feedrecon.sources import tables as tb
from feedrecon.sources.store import SyncStore
from feedrecon.streaming import ingest as stream_ingest_ops
from feedrecon.streaming import pages as stream_pages_ops

STATE_OUTPUT = (
    "entity_id",
    "seq",
    "event_uuid",
    "source_id",
    "registered_at",
    "event_type",
    "municipality",
    "status",
    "comment",
    "updated_at",
    "payload_uuid",
)


def _stream_source(tables_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file-name filter to stream one landed table from.

    A table stored as a single file is streamed from its folder with a
    name filter; a table stored as a folder of files is streamed as is.
    """
    path = tb.table_path(tables_dir, name)
    scheme_free = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in scheme_free and os.path.isfile(scheme_free):
        return os.path.dirname(scheme_free), os.path.basename(scheme_free)
    return path, None


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _ingest_stream(spark: SparkSession, tables_dir: str, job: str, payloads=None, count_statuses=False) -> SyncStore:
    root = new_run_dir(spark, job)
    store = SyncStore(spark, f"{root}/store", tb.property_state(spark, tables_dir))
    folder, name_filter = _stream_source(tables_dir, "feed_events")
    feed = stream_ingest_ops.read_feed_stream(spark, folder, name_filter=name_filter)
    query = stream_ingest_ops.stream_ingest(
        feed, store, f"{root}/checkpoint", payloads=payloads, count_statuses=count_statuses, available_now=True
    )
    _run(query)
    return store


def ingest_feed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the landed feed as a stream; return the state the stream committed."""
    store = _ingest_stream(spark, tables_dir, "ingest_feed_stream")
    return stream_ingest_ops.flat_state(store).select(*STATE_OUTPUT)


def enrich_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the landed feed as a stream, enriching every pending row after each batch."""
    store = _ingest_stream(spark, tables_dir, "enrich_stream", payloads=tb.payloads(spark, tables_dir))
    return stream_ingest_ops.flat_state(store).select(
        "entity_id", "seq", "event_uuid", "event_type", "status", "comment", "updated_at", "payload_uuid"
    )


def stream_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running rows per status while the feed is ingested as a stream."""
    store = _ingest_stream(spark, tables_dir, "stream_status_counts", count_statuses=True)
    return stream_ingest_ops.running_status_counts(store, tb.property_state(spark, tables_dir))


def stream_land_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land raw feed pages as a stream into a log seeded with the landed feed; return the log."""
    root = new_run_dir(spark, "stream_land_pages")
    store = page_jobs.pages_store(spark, tables_dir, f"{root}/store")
    folder, name_filter = _stream_source(tables_dir, "feed_pages")
    pages = stream_pages_ops.read_pages_stream(spark, folder, name_filter=name_filter)
    _run(stream_pages_ops.stream_pages(pages, store, f"{root}/checkpoint", available_now=True))
    return store.log().select(*schemas.EVENT_FIELDS)
