"""Jobs over raw feed pages: decoding, landing health and landing into the event log."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedrecon import schemas
from feedrecon.operators import calls
from feedrecon.operators import log as log_ops
from feedrecon.plans import sql_parts as _sql
from feedrecon.session import new_run_dir
from feedrecon.sources import feed
from feedrecon.sources import tables as tb
from feedrecon.sources.store import SyncStore


def feed_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed events of every usable page, with page id and list position.

    Pages with an error status or an unusable body are written to a
    quarantine table with their ``page_id`` and reason, in a new run folder.
    """
    pages = tb.feed_pages(spark, tables_dir)
    feed.page_quarantine(pages).write.mode("errorifexists").parquet(f"{new_run_dir(spark, 'feed_decode')}/quarantine")
    return feed.feed_decode(pages)


def feed_page_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages per outcome, events carried, and cursors fetched more than once."""
    pages = tb.feed_pages(spark, tables_dir)
    outcomes = feed.page_outcomes(pages)
    repeated = (
        pages.groupBy("after_seq").agg(F.count("*").alias("n")).where(F.col("n") > 1).select("after_seq", F.lit(True).alias("rep"))
    )
    events = F.when(F.col("outcome") == feed.OUTCOME_OK, F.size("items")).otherwise(F.lit(0))
    return (
        outcomes.join(repeated, "after_seq", "left")
        .groupBy("outcome")
        .agg(
            F.count("*").alias("pages"),
            F.sum(events).cast("bigint").alias("events"),
            F.count_distinct(F.when(F.col("rep"), F.col("after_seq"))).alias("repeated_cursors"),
        )
    )


def land_pages(store: SyncStore, pages: DataFrame, batch: int | None = None, attempt: str | None = None) -> None:
    """Decode ``pages``, quarantine what is unusable, and append their new seqs to the store's log, as one commit.

    A seq already in the log keeps its row; a new one takes its first
    occurrence by page, then list position. Landing the same pages again
    adds nothing. Unusable pages and events without a seq go to tables of
    their own. The pages' events are written once, and compared only with
    logged seqs in their own range. ``attempt`` may name a folder that holds
    more tables to publish with the same commit.
    """
    again = batch is not None and attempt is None  # a stream's batch may be repeated
    batch = store.next_batch() if batch is None else batch
    attempt = attempt or store.new_attempt()
    decoded = store.write_extra("page_events", batch, attempt, feed.feed_decode(pages))
    low, high = decoded.agg(F.min("seq"), F.max("seq")).first()
    prior = store.log(before=batch, low=low, high=high).select("seq")
    new = feed.first_occurrences(decoded).join(prior, "seq", "left_anti")
    store.write_log(batch, attempt, new.select(*schemas.EVENT_FIELDS, F.lit(None).cast("timestamp_ntz").alias("landed_at")))
    store.write_extra("event_quarantine", batch, attempt, decoded.where(F.col("seq").isNull()))
    store.write_extra("page_quarantine", batch, attempt, feed.page_quarantine(pages))
    added = store.read_log_rows(batch, attempt).agg(F.min("seq"), F.max("seq")).first()
    seen = [v for v in (added[1], store.cursor(before=batch)) if v is not None]
    store.commit(batch, attempt, max(seen) if seen else None, 0, seqs=tuple(added), again=again)


EXHAUSTED = T.StructType().add("after_seq", "long").add("reason", "string")


def remote_pages(fetch_page: Callable[[int, int], str], limit: int = 1000, concurrency: int = calls.CONCURRENCY) -> calls.Service:
    """The feed service behind ``fetch_page(after_seq, limit)``, which returns a page's text."""
    return calls.remote_service(lambda request: fetch_page(request.after_seq, limit), concurrency)


def fetch_pages(store: SyncStore, cursors: DataFrame, service: calls.Service, **retries) -> DataFrame:
    """Ask for the page after each cursor, ``after_seq``, and land those that come, as one commit; returns all calls.

    A usable page ends a cursor's calls, an empty one too. A cursor whose last attempt fails stops no other: it is kept
    in the store's ``exhausted_cursors``, for a later run. ``retries`` are the attempts and waits of
    :func:`feedrecon.operators.calls.call_in_rounds`. A call's ``page_id`` is the service's, if it gives one, or else a
    number of this run.
    """
    store.refresh()
    batch, attempt = store.next_batch(), store.new_attempt()

    def judge(answers: DataFrame) -> DataFrame:
        if "page_id" not in answers.columns:
            answers = answers.withColumn("page_id", F.monotonically_increasing_id())
        read = feed.page_outcomes(answers.withColumn("body", F.col("response_body")))
        events = F.greatest(F.coalesce(F.size("items"), F.lit(0)), F.lit(0)).cast("long")
        return read.withColumn("succeeded", F.col("reason").isNull()).withColumn("hopeless", F.lit(False)).withColumn("events", events).drop("items", "outcome")

    log = calls.call_in_rounds(
        cursors.select("after_seq"), service, judge, lambda rows, k: store.write_extra(f"page_calls_{k}", batch, attempt, rows), **retries
    )
    given_up = log.where(F.col("outcome") == calls.EXHAUSTED).select("after_seq", "reason")
    store.write_extra("exhausted_cursors", batch, attempt, given_up)
    pages = log.where(F.col("outcome") == calls.SUCCESS).select(
        "page_id", "after_seq", F.col("started_at").alias("fetched_at"), "http_status", F.col("response_body").alias("body")
    )
    land_pages(store, pages, batch, attempt)
    return log


def exhausted_cursors(store: SyncStore) -> DataFrame:
    """The cursors given up by the newest run, with the last reason, to be asked for again."""
    runs = [c for c in store.commits() if c.wrote("exhausted_cursors")]
    return store.read_extra("exhausted_cursors", EXHAUSTED, since=runs[-1].batch if runs else None)


def pages_store(spark: SparkSession, tables_dir: str, root: str) -> SyncStore:
    """A store whose log starts as the landed feed, one row per seq."""
    return SyncStore(spark, root, base_log=log_ops.event_log(tb.feed_events(spark, tables_dir)))


def land_feed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every raw page into an event log seeded with the landed feed; return the log.

    The log starts as the landed feed reduced to one row per seq; the pages'
    new seqs are appended with their first occurrence.
    """
    store = pages_store(spark, tables_dir, new_run_dir(spark, "land_feed_pages"))
    land_pages(store, tb.feed_pages(spark, tables_dir))
    return store.log().select(*schemas.EVENT_FIELDS)


# Reference SQL (DuckDB) for the page jobs, over the landed tables.
_DECODED = """usable AS (
  SELECT page_id, body FROM feed_pages
  WHERE http_status = 200
    AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_exists(body, '$.hendelser') ELSE false END),
items AS (
  SELECT page_id, unnest(from_json(json_extract(body, '$.hendelser'), '["JSON"]')) AS e,
         generate_subscripts(from_json(json_extract(body, '$.hendelser'), '["JSON"]'), 1) - 1 AS item_pos
  FROM usable),
decoded AS (
  SELECT page_id, CAST(item_pos AS INTEGER) AS item_pos, CAST(e->>'sekvensnummer' AS BIGINT) AS seq,
         e->>'hendelseidentifikator' AS event_uuid,
         CAST(e->>'skatteetatensEiendomsidentifikator' AS BIGINT) AS source_id,
         CAST(e->>'matrikkelUnikIdentifikator' AS BIGINT) AS entity_id,
         CAST(regexp_replace(e->>'registreringstidspunkt', '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$', '') AS TIMESTAMP)
           AS registered_at,
         e->>'hendelsestype' AS event_type, e->>'kommunenummer' AS municipality
  FROM items)"""

FEED_DECODE_SQL = "WITH " + _DECODED + "\nSELECT * FROM decoded"
FEED_PAGE_HEALTH_SQL = """WITH o AS (
  SELECT page_id, after_seq,
         CASE WHEN http_status <> 200 THEN 'error'
              WHEN NOT CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_exists(body, '$.hendelser')
                            ELSE false END THEN 'corrupt'
              WHEN coalesce(json_array_length(body, '$.hendelser'), 0) = 0 THEN 'empty'
              ELSE 'ok' END AS outcome,
         body
  FROM feed_pages),
rep AS (SELECT after_seq FROM feed_pages GROUP BY after_seq HAVING count(*) > 1)
SELECT outcome, count(*) AS pages,
       CAST(coalesce(sum(CASE WHEN outcome = 'ok' THEN json_array_length(body, '$.hendelser') ELSE 0 END), 0) AS BIGINT)
         AS events,
       count(DISTINCT CASE WHEN after_seq IN (SELECT after_seq FROM rep) THEN after_seq END) AS repeated_cursors
FROM o GROUP BY outcome"""
LAND_FEED_PAGES_SQL = (
    "WITH "
    + _sql.LOG
    + ",\n"
    + _DECODED
    + """,
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY seq ORDER BY page_id, item_pos) AS rn
    FROM decoded WHERE seq IS NOT NULL)
  WHERE rn = 1 AND seq NOT IN (SELECT seq FROM log))
SELECT seq, event_uuid, source_id, entity_id, registered_at, event_type, municipality FROM log
UNION ALL
SELECT seq, event_uuid, source_id, entity_id, registered_at, event_type, municipality FROM firsts"""
)
