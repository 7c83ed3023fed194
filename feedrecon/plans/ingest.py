"""Feed ingestion jobs over a folder of landed tables.

Each function takes the Spark session and the folder holding the landed
tables and returns a DataFrame. Jobs that keep state write it under a new
run folder of the shared checkpoint root and return what they wrote.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrecon import schemas
from feedrecon.operators import documents as docs_ops
from feedrecon.operators import log as log_ops
from feedrecon.functions.clock import local_timestamp
from feedrecon.plans import sql_parts as _sql
from feedrecon.plans import sync
from feedrecon.session import new_run_dir
from feedrecon.sources import feed
from feedrecon.sources import tables as tb
from feedrecon.sources.store import RECORD_ID, SyncStore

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


def ingested_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The state after applying the whole landed feed, as a lazy plan (nothing written)."""
    state = tb.property_state(spark, tables_dir)
    log = log_ops.event_log(tb.feed_events(spark, tables_dir))
    return docs_ops.apply_events(state, log)


def run_ingest(spark: SparkSession, tables_dir: str, job: str = "ingest_feed") -> SyncStore:
    """Ingest the whole landed feed into a new store over the stored state, as one batch."""
    store = SyncStore(spark, new_run_dir(spark, job), tb.property_state(spark, tables_dir))
    sync.ingest_batch(store, tb.feed_events(spark, tables_dir))
    return store


def ingest_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the whole landed change feed to the state table.

    Logs each ``seq`` once (first landing wins), quarantines events without
    ``seq``, entity or type, applies each entity's latest accepted event if
    it is newer than the stored one, saves the cursor, and writes the
    changed rows as a committed batch. Returns the new state, flat.
    """
    store = run_ingest(spark, tables_dir)
    return docs_ops.flatten_state(store.state(record_fields=RECORD_ID)).select(*STATE_OUTPUT)


def document_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the state rows the feed changes, with ``inserted`` for properties seen for the first time."""
    state = tb.property_state(spark, tables_dir)
    log = log_ops.event_log(tb.feed_events(spark, tables_dir))
    changed = docs_ops.document_upsert(state, log)
    return changed.select(
        "entity_id",
        F.col("event.seq").alias("seq"),
        F.col("event.event_uuid").alias("event_uuid"),
        F.col("event.event_type").alias("event_type"),
        F.col("event.registered_at").alias("registered_at"),
        "status",
        "comment",
        "updated_at",
        F.col("payload.hendelsesidentifikator").alias("payload_uuid"),
        "inserted",
    )


def event_log_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the landed feed to a new, empty event log and return the log.

    Each non-null ``seq`` is logged once with its first landed row; rejected
    events are logged too. Appending the same rows again adds nothing,
    because only seqs absent from the log are written.
    """
    store = SyncStore(spark, new_run_dir(spark, "event_log_append"))
    landed = tb.feed_events(spark, tables_dir)
    attempt = store.new_attempt()
    store.write_log(0, attempt, log_ops.new_log_rows(store.log(), landed))
    store.commit(0, attempt, landed.agg(F.max("seq")).first()[0], 0)
    return store.log().select(*schemas.EVENT_FIELDS)


def event_triage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row with the first reason it cannot update the state, or null."""
    triaged = log_ops.event_triage(tb.feed_events(spark, tables_dir))
    return triaged.select("seq", "event_uuid", "entity_id", "event_type", "registered_at", "landed_at", "reject_reason")


def cursor_advance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cursor after ingesting the whole feed from cursor 1: the highest ``seq`` seen."""
    return log_ops.cursor_advance(tb.feed_events(spark, tables_dir), cursor=1)


def feed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One page of 1,000 logged events after the last ``seq`` registered before December 2023."""
    landed = tb.feed_events(spark, tables_dir)
    cutoff = datetime(2023, 12, 1)
    after = landed.where(F.col("registered_at") < local_timestamp(cutoff)).agg(F.max("seq")).first()[0]
    return feed.feed_scan(landed, after, limit=1000).select(*schemas.EVENT_FIELDS)


def revived_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deleted properties that a later event in the feed brings back to pending."""
    deleted = tb.property_state(spark, tables_dir).where(F.col("status") == schemas.STATUS_DELETED)
    latest = docs_ops.latest_events(log_ops.event_log(tb.feed_events(spark, tables_dir)))
    applied = deleted.join(latest, "entity_id", "inner").where(F.col("e.seq") > F.col("event.seq"))
    return applied.where(F.col("e.event_type") != schemas.EVENT_DELETED).select(
        "entity_id",
        F.col("event.seq").alias("deleted_seq"),
        F.col("e.seq").alias("revived_seq"),
        F.col("payload").isNotNull().alias("payload_kept"),
    )


def catch_up_in_pages(spark: SparkSession, tables_dir: str, page_size: int = 1000) -> DataFrame:
    """Follow the feed from an unset cursor in pages of ``page_size`` until caught up.

    Pages are consecutive runs of ``page_size`` logged seqs in ascending
    order. Every page's closing cursor is saved first (one row per round,
    never moving back); then all pages are applied in one pass over the log.
    That gives the same state as applying them one after another, because an
    event applies only when its ``seq`` is above the stored one. Returns the
    final state with the number of rounds the paged reader needs.
    :func:`catch_up_paged` reads and applies page by page.
    """
    store = SyncStore(spark, new_run_dir(spark, "catch_up_in_pages"), tb.property_state(spark, tables_dir))
    landed = tb.feed_events(spark, tables_dir)
    log = log_ops.event_log(landed)
    paged = feed.assign_pages(log, page_size)
    cursors = feed.page_cursors(paged)
    cursor_path = f"{store.root}/cursors"
    cursors.write.mode("errorifexists").parquet(cursor_path)
    logged = spark.read.parquet(cursor_path).agg(F.sum("events")).first()[0] or 0
    rounds = logged // page_size + 1
    sync.ingest_batch(store, landed)
    state = docs_ops.flatten_state(store.state(record_fields=RECORD_ID))
    return state.select(
        "entity_id", "seq", "event_type", "status", "updated_at", F.lit(rounds).cast("bigint").alias("rounds")
    )


def catch_up_paged(store: SyncStore, landed: DataFrame, page_size: int = 1000, max_rounds: int | None = None) -> int:
    """Read the feed page by page from the store's cursor, committing each page as a batch.

    This is the reader for a feed that can only be read in pages: each round
    reads at most ``page_size`` logged events above the cursor in ``seq``
    order, ingests them and commits, then moves on; it stops after a short
    page. Returns the number of rounds run.
    """
    log = log_ops.event_log(landed)
    rounds = 0
    while max_rounds is None or rounds < max_rounds:
        cursor = store.cursor()
        page = feed.feed_scan(log, cursor, page_size, logged=True)
        work = sync.begin_batch(store)
        sync.ingest_into(work, page)
        work.commit()
        rounds += 1
        if page.count() < page_size:
            break
    return rounds



# Reference SQL (DuckDB) for the ingestion jobs, over the landed tables.
_STATE_COLUMNS_SQL = (
    "entity_id, seq, event_uuid, source_id, registered_at, event_type, municipality, status, comment, "
    "updated_at, payload.hendelsesidentifikator AS payload_uuid"
)
INGEST_FEED_SQL = "WITH " + _sql.INGESTED + f"\nSELECT {_STATE_COLUMNS_SQL} FROM ingested"
DOCUMENT_UPSERT_SQL = (
    "WITH "
    + _sql.INGESTED
    + """
SELECT entity_id, seq, event_uuid, event_type, registered_at, status, comment, updated_at,
       payload.hendelsesidentifikator AS payload_uuid, inserted
FROM applied"""
)
EVENT_LOG_APPEND_SQL = (
    "WITH "
    + _sql.LOG
    + "\nSELECT seq, event_uuid, source_id, entity_id, registered_at, event_type, municipality FROM log"
)
EVENT_TRIAGE_SQL = """SELECT seq, event_uuid, entity_id, event_type, registered_at, landed_at,
       CASE WHEN seq IS NULL THEN 'null_seq' WHEN entity_id IS NULL THEN 'null_entity_id'
            WHEN event_type IS NULL THEN 'null_event_type' END AS reject_reason
FROM feed_events"""
CURSOR_ADVANCE_SQL = "SELECT greatest(coalesce(max(seq), 1), 1) AS cursor FROM feed_events"
FEED_SCAN_SQL = (
    "WITH "
    + _sql.LOG
    + """
SELECT seq, event_uuid, source_id, entity_id, registered_at, event_type, municipality FROM log
WHERE seq > (SELECT max(seq) FROM feed_events WHERE registered_at < TIMESTAMP '2023-12-01 00:00:00')
ORDER BY seq LIMIT 1000"""
)
REVIVED_PROPERTIES_SQL = (
    "WITH "
    + _sql.INGESTED
    + """
SELECT s.entity_id, s.event.seq AS deleted_seq, i.seq AS revived_seq, i.payload IS NOT NULL AS payload_kept
FROM property_state s JOIN ingested i ON i.entity_id = s.entity_id
WHERE s.status = 'SLETTET' AND i.status = 'KREVER_SYNKRONISERING'"""
)
CATCH_UP_IN_PAGES_SQL = (
    "WITH "
    + _sql.INGESTED
    + """
SELECT entity_id, seq, event_type, status, updated_at,
       CAST((SELECT count(*) FROM log) // 1000 + 1 AS BIGINT) AS rounds
FROM ingested"""
)
