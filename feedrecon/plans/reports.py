"""Reporting jobs over a folder of landed tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedrecon import schemas
from feedrecon.functions import validation as va
from feedrecon.functions.clock import local_timestamp
from feedrecon.operators import documents as docs_ops
from feedrecon.operators import log as log_ops
from feedrecon.operators import reconcile as rec
from feedrecon.operators import reports as rep
from feedrecon.plans import enrich
from feedrecon.plans import reconcile as rec_plans
from feedrecon.plans import sql_parts as _sql
from feedrecon.plans import versions
from feedrecon.session import new_run_dir
from feedrecon.sources import tables as tb

# Clock of the backlog report and the requeue.
BACKLOG_AS_OF = dt.datetime(2023, 5, 27)
REQUEUE_AT = dt.datetime(2024, 1, 31)
# Lag figures: the cursor as of the start of 2024, measured against 2024-01-13.
LAG_CURSOR_BEFORE = dt.datetime(2024, 1, 1)
LAG_TODAY = dt.date(2024, 1, 13)
# The note set on deleted properties for a manual check.
DELETED_NOTE = "Slettet i kilden – kontrolleres"


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_ops.event_log(tb.feed_events(spark, tables_dir))


def status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the stored state per sync status, all four statuses listed."""
    return rep.status_counts(tb.property_state(spark, tables_dir))


def backlog_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backlog size and age per status as of 2023-05-27."""
    return rep.backlog_by_status(tb.property_state(spark, tables_dir), BACKLOG_AS_OF)


def work_queue(spark: SparkSession, tables_dir: str, status: str = schemas.STATUS_PENDING, limit: int = 100) -> DataFrame:
    """The ``limit`` least recently updated properties in ``status``, ranked."""
    top = docs_ops.oldest_by_status(tb.property_state(spark, tables_dir), status, limit)
    return top.select(
        F.row_number().over(Window.orderBy("updated_at", "entity_id")).cast("int").alias("rank"),
        "entity_id",
        "updated_at",
        F.col("event.event_uuid").alias("event_uuid"),
    )


def document_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored state of the properties that the feed reports deleted."""
    ids = tb.feed_events(spark, tables_dir).where(F.col("event_type") == schemas.EVENT_DELETED).select("entity_id")
    found = docs_ops.document_lookup(tb.property_state(spark, tables_dir), ids)
    return found.select(
        "entity_id",
        F.col("event.seq").alias("seq"),
        F.col("event.event_type").alias("event_type"),
        "status",
        "comment",
        "updated_at",
        F.col("payload.hendelsesidentifikator").alias("payload_uuid"),
    )


def requeue_failed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state row after moving failed rows back to pending."""
    moved = docs_ops.requeue(tb.property_state(spark, tables_dir), schemas.STATUS_FAILED, schemas.STATUS_PENDING, REQUEUE_AT)
    return moved.select("entity_id", "status", "comment", "updated_at", "changed")


def set_comment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state row after noting deleted properties for a manual check."""
    noted = docs_ops.comment_status(tb.property_state(spark, tables_dir), schemas.STATUS_DELETED, DELETED_NOTE)
    return noted.select("entity_id", "status", "comment", "updated_at")


def fetch_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed properties per kind of recorded error."""
    return rep.fetch_failure_summary(tb.property_state(spark, tables_dir))


def event_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged events per type."""
    return rep.event_type_counts(_log(spark, tables_dir))


def feed_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and range of the event log."""
    return rep.feed_summary(_log(spark, tables_dir))


def recent_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 newest logged events."""
    return rep.recent_events(_log(spark, tables_dir), 20)


def daily_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged events per registration day and type."""
    return rep.daily_event_counts(_log(spark, tables_dir))


def entity_event_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted event history per property."""
    return rep.entity_event_history(_log(spark, tables_dir))


def event_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated seqs and reused event ids in the landed feed."""
    return rep.event_repeats(tb.feed_events(spark, tables_dir))


def late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged events that landed late or out of order."""
    return rep.late_events(_log(spark, tables_dir))


def invalid_municipality_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows with a missing or malformed municipality code."""
    return rep.invalid_municipality_events(tb.feed_events(spark, tables_dir))


def start_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First ``seq`` on or after each valid date asked of the feed API, plus the null date."""
    asked = tb.feed_requests(spark, tables_dir).select(va.strict_iso_date(F.col("dato")).alias("day"))
    return rep.start_sequence(_log(spark, tables_dir), asked)


def feed_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cursor's lag behind the first event of 2024-01-13."""
    return rep.feed_lag(tb.feed_events(spark, tables_dir), LAG_TODAY, cursor_before=LAG_CURSOR_BEFORE)


def fetch_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call counts, total time and latency buckets from the call log."""
    return rep.fetch_latency_report(tb.fetch_attempts(spark, tables_dir))


def fetch_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate latency quantiles per API and outcome."""
    return rep.fetch_latency_quantiles(tb.fetch_attempts(spark, tables_dir))


def payload_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored records filed under the wrong property or event."""
    return rep.payload_mismatches(tb.property_state(spark, tables_dir))


def payload_owner_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every owner of every stored record, all fields."""
    return rep.payload_owner_rows(tb.property_state(spark, tables_dir))


def payload_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buildings and units of every stored record."""
    return rep.payload_units(tb.property_state(spark, tables_dir))


def owner_share_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored records whose owner shares are incomplete or do not add up to one."""
    return rep.owner_share_check(tb.property_state(spark, tables_dir))


def fetch_retry_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetches per API and outcome from the call log, with the attempts they used."""
    return rep.fetch_retry_outcomes(tb.fetch_attempts(spark, tables_dir))


def sync_health_gauges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of the service's gauges after ingestion and enrichment.

    Documents per status, discrepancies past grace as of 2024-01-14 (the
    rows the correction export would hold), the cursor and the feed lag.
    Each figure is a one-row aggregate; they are combined by a union and one
    more aggregate, without joins.
    """
    root = new_run_dir(spark, "sync_health_gauges")
    state = enrich.written_enriched_state(spark, tables_dir, root)
    table = versions.publish_discrepancies(spark, state, *versions.register_snapshots(spark, tables_dir), f"{root}/snapshots")
    past = rec.grace_filter(table, state, rec_plans.EXPORT_AS_OF)
    landed = tb.feed_events(spark, tables_dir)
    start = local_timestamp(LAG_TODAY)
    names = ("pending", "synced", "failed", "deleted", "discrepancies", "cursor", "first_today")
    nulls = {name: F.lit(None).cast("bigint").alias(name) for name in names}

    def one_row(**figures):
        return [figures.get(name, nulls[name]).cast("bigint").alias(name) for name in names]

    by_status = state.agg(
        *one_row(
            pending=F.count_if(F.col("status") == schemas.STATUS_PENDING),
            synced=F.count_if(F.col("status") == schemas.STATUS_SYNCED),
            failed=F.count_if(F.col("status") == schemas.STATUS_FAILED),
            deleted=F.count_if(F.col("status") == schemas.STATUS_DELETED),
        )
    )
    open_count = past.agg(*one_row(discrepancies=F.count("*")))
    feed = landed.agg(
        *one_row(cursor=F.max("seq"), first_today=F.min(F.when(F.col("registered_at") >= start, F.col("seq"))))
    )
    combined = by_status.unionByName(open_count).unionByName(feed).agg(*[F.max(n).alias(n) for n in names])
    return combined.select(
        "pending",
        "synced",
        "failed",
        "deleted",
        "discrepancies",
        "cursor",
        (F.coalesce("first_today", F.lit(0).cast("bigint")) - F.col("cursor")).alias("lag"),
    )


# Reference SQL (DuckDB) for the reports, over the landed tables.
_LOG = "WITH " + _sql.LOG + "\n"

STATUS_COUNTS_SQL = """SELECT s.status, count(p.status) AS documents
FROM (VALUES ('KREVER_SYNKRONISERING'), ('SYNKRONISERT'), ('FEIL'), ('SLETTET')) AS s(status)
LEFT JOIN property_state p ON p.status = s.status
GROUP BY s.status"""
BACKLOG_BY_STATUS_SQL = """SELECT status, count(*) AS documents, min(updated_at) AS oldest_update,
       max(updated_at) AS newest_update,
       count(*) FILTER (WHERE updated_at < TIMESTAMP '2023-05-20 00:00:00') AS older_than_7_days
FROM property_state GROUP BY status"""
WORK_QUEUE_SQL = """SELECT CAST(row_number() OVER (ORDER BY updated_at, entity_id) AS INTEGER) AS rank,
       entity_id, updated_at, event.event_uuid AS event_uuid
FROM property_state WHERE status = 'KREVER_SYNKRONISERING'
ORDER BY updated_at, entity_id LIMIT 100"""
DOCUMENT_LOOKUP_SQL = """SELECT entity_id, event.seq AS seq, event.event_type AS event_type, status, comment,
       updated_at, payload.hendelsesidentifikator AS payload_uuid
FROM property_state
WHERE entity_id IN (SELECT entity_id FROM feed_events WHERE event_type = 'slettet' AND entity_id IS NOT NULL)"""
REQUEUE_FAILED_SQL = """SELECT entity_id,
       CASE WHEN status = 'FEIL' THEN 'KREVER_SYNKRONISERING' ELSE status END AS status, comment,
       CASE WHEN status = 'FEIL' THEN TIMESTAMP '2024-01-31 00:00:00' ELSE updated_at END AS updated_at,
       status = 'FEIL' AS changed
FROM property_state"""
SET_COMMENT_SQL = """SELECT entity_id, status,
       CASE WHEN status = 'SLETTET' THEN 'Slettet i kilden – kontrolleres' ELSE comment END AS comment, updated_at
FROM property_state"""
FETCH_FAILURE_SUMMARY_SQL = """SELECT CASE WHEN contains(comment, 'FFE-005') THEN 'FFE-005'
            WHEN contains(comment, 'FFE-007') THEN 'FFE-007'
            WHEN comment = 'Mangler hendelseId' THEN 'missing_event_id'
            WHEN contains(comment, 'Timeout') OR contains(comment, 'timeout') THEN 'timeout'
            WHEN comment IS NULL OR comment = 'Ukjent feil' THEN 'unknown'
            ELSE 'other' END AS error_kind,
       count(*) AS documents, min(updated_at) AS oldest_update
FROM property_state WHERE status = 'FEIL' GROUP BY 1"""
EVENT_TYPE_COUNTS_SQL = _LOG + "SELECT coalesce(event_type, 'ukjent') AS event_type, count(*) AS events FROM log GROUP BY 1"
FEED_SUMMARY_SQL = _LOG + """SELECT count(*) AS events, min(seq) AS first_seq, max(seq) AS last_seq,
       coalesce(max(seq) + 1, 1) AS next_seq FROM log"""
RECENT_EVENTS_SQL = _LOG + """, top AS (
  SELECT *, CAST(row_number() OVER (ORDER BY seq DESC) AS INTEGER) AS rank FROM log ORDER BY seq DESC LIMIT 20)
SELECT rank, seq, event_uuid, entity_id, coalesce(event_type, 'ukjent') AS event_type,
       CASE WHEN registered_at IS NULL THEN ''
            WHEN strftime(registered_at, '%f') = '000000' THEN strftime(registered_at, '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(registered_at, '%Y-%m-%dT%H:%M:%S.%f') END AS registered_at
FROM top WHERE event_uuid IS NOT NULL"""
DAILY_EVENT_COUNTS_SQL = _LOG + """SELECT CAST(registered_at AS DATE) AS day, coalesce(event_type, 'ukjent') AS event_type,
       count(*) AS events, count(DISTINCT entity_id) AS entities
FROM log GROUP BY 1, 2"""
ENTITY_EVENT_HISTORY_SQL = _LOG + """SELECT entity_id, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'ny') AS new_events,
       count(*) FILTER (WHERE event_type = 'endret') AS changed_events,
       count(*) FILTER (WHERE event_type = 'slettet') AS deleted_events,
       min(seq) AS first_seq, max(seq) AS last_seq, arg_max(event_type, seq) AS last_type
FROM log WHERE entity_id IS NOT NULL AND event_type IS NOT NULL GROUP BY entity_id"""
EVENT_REPEATS_SQL = """SELECT 'seq' AS kind, CAST(seq AS VARCHAR) AS id_text, count(*) AS rows,
       count(DISTINCT {'a': seq, 'b': event_uuid, 'c': source_id, 'd': entity_id, 'e': registered_at,
                       'f': event_type, 'g': municipality}) AS distinct_values
FROM feed_events WHERE seq IS NOT NULL GROUP BY seq HAVING count(*) > 1
UNION ALL
SELECT 'uuid', event_uuid, count(*), count(DISTINCT seq)
FROM feed_events WHERE event_uuid IS NOT NULL GROUP BY event_uuid HAVING count(DISTINCT seq) >= 2"""
LATE_EVENTS_SQL = _LOG + """, timed AS (
  SELECT *, max(registered_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_max
  FROM log WHERE registered_at IS NOT NULL)
SELECT seq, entity_id, registered_at, landed_at,
       CAST(floor((epoch_us(landed_at) - epoch_us(registered_at)) / 1000000) AS BIGINT) AS delay_seconds,
       coalesce(earlier_max > registered_at, false) AS out_of_order
FROM timed
WHERE landed_at > registered_at + INTERVAL 1 HOUR OR coalesce(earlier_max > registered_at, false)"""
INVALID_MUNICIPALITY_EVENTS_SQL = """SELECT seq, entity_id, municipality, landed_at,
       CASE WHEN municipality IS NULL THEN 'missing' ELSE 'malformed' END AS problem
FROM feed_events
WHERE municipality IS NULL OR NOT regexp_full_match(municipality, '[0-9]{4}')"""
START_SEQUENCE_SQL = _LOG + """, asked AS (
  SELECT DISTINCT CAST(try_strptime(dato, '%Y-%m-%d') AS DATE) AS day FROM feed_requests
  WHERE regexp_full_match(dato, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND strftime(try_strptime(dato, '%Y-%m-%d'), '%Y-%m-%d') = dato)
SELECT day, (SELECT min(seq) FROM log WHERE registered_at >= asked.day) AS start_seq FROM asked
UNION ALL
SELECT NULL, (SELECT min(seq) FROM log)"""
FEED_LAG_SQL = """WITH f AS (
  SELECT coalesce(min(seq) FILTER (WHERE registered_at >= TIMESTAMP '2024-01-13 00:00:00'), 0) AS first_today,
         max(seq) FILTER (WHERE registered_at < TIMESTAMP '2024-01-01 00:00:00') AS cursor
  FROM feed_events)
SELECT first_today, cursor, first_today - cursor AS lag FROM f"""
FETCH_LATENCY_REPORT_SQL = """SELECT api, method, coalesce(CAST(http_status AS VARCHAR), 'IO_ERROR') AS status,
       coalesce(exception, '') AS exception, count(*) AS calls, sum(elapsed_ms) AS total_ms,
       count(*) FILTER (WHERE elapsed_ms <= 100) AS le_100ms, count(*) FILTER (WHERE elapsed_ms <= 500) AS le_500ms,
       count(*) FILTER (WHERE elapsed_ms <= 1000) AS le_1s, count(*) FILTER (WHERE elapsed_ms <= 2000) AS le_2s,
       count(*) FILTER (WHERE elapsed_ms <= 5000) AS le_5s
FROM fetch_attempts GROUP BY 1, 2, 3, 4"""
PAYLOAD_MISMATCHES_SQL = """SELECT entity_id, status,
       payload.identifikator.matrikkelUnikIdentifikator IS DISTINCT FROM entity_id AS wrong_entity,
       status = 'SYNKRONISERT' AND payload.hendelsesidentifikator IS DISTINCT FROM event.event_uuid AS wrong_event
FROM property_state
WHERE payload IS NOT NULL
  AND (payload.identifikator.matrikkelUnikIdentifikator IS DISTINCT FROM entity_id
       OR (status = 'SYNKRONISERT' AND payload.hendelsesidentifikator IS DISTINCT FROM event.event_uuid))"""
PAYLOAD_OWNER_ROWS_SQL = """WITH o AS (
  SELECT entity_id, CAST(generate_subscripts(payload.eieropplysninger, 1) - 1 AS INTEGER) AS owner_pos,
         unnest(payload.eieropplysninger) AS o
  FROM property_state WHERE payload IS NOT NULL)
SELECT entity_id, owner_pos, o.personidentifikator.foedselsnummer AS foedselsnummer,
       o.personidentifikator.dNummer AS dNummer, o.personidentifikator.organisasjonsnummer AS organisasjonsnummer,
       o.personidentifikator.loepenummer AS loepenummer, o.personidentifikator.ukjentRettighetshaver AS unknown_holder,
       o.erTinglyst AS registered, o.eierforhold.eiernivaa AS level_name,
       o.eierforhold.eierandel.teller AS share_num, o.eierforhold.eierandel.nevner AS share_den,
       o.eierforhold.tinglysing.overdragelsesdato AS transfer_date,
       o.eierforhold.tinglysing.tinglysningsdato AS registration_date,
       o.eierforhold.tinglysing.omsetningstype AS transaction_type
FROM o"""
PAYLOAD_UNITS_SQL = """WITH b AS (
  SELECT entity_id, CAST(generate_subscripts(payload.eiendomsopplysninger.bygning, 1) - 1 AS INTEGER) AS building_pos,
         unnest(payload.eiendomsopplysninger.bygning) AS b
  FROM property_state WHERE payload IS NOT NULL),
u AS (
  SELECT entity_id, building_pos, b, CAST(generate_subscripts(b.bruksenheter, 1) - 1 AS INTEGER) AS unit_pos,
         unnest(b.bruksenheter) AS u
  FROM b WHERE len(b.bruksenheter) > 0)
SELECT entity_id, building_pos, unit_pos, b.bygningsnummer AS building_number,
       b.matrikkelUnikIdentifikator AS building_id, u.bruksenhetsnummer AS unit_number,
       u.matrikkelUnikIdentifikator AS unit_id
FROM u
UNION ALL
SELECT entity_id, building_pos, NULL, b.bygningsnummer, b.matrikkelUnikIdentifikator, NULL, NULL
FROM b WHERE b.bruksenheter IS NULL OR len(b.bruksenheter) = 0"""
OWNER_SHARE_CHECK_SQL = """WITH c AS (
  SELECT entity_id, status, CAST(len(payload.eieropplysninger) AS BIGINT) AS owners,
         CAST(len(list_filter(payload.eieropplysninger, lambda o: o.eierforhold.eierandel.teller IS NOT NULL
              AND o.eierforhold.eierandel.nevner IS NOT NULL AND o.eierforhold.eierandel.nevner <> 0)) AS BIGINT) AS with_share,
         list_reduce(list_prepend(0.0::DOUBLE, list_transform(
              list_filter(payload.eieropplysninger, lambda o: o.eierforhold.eierandel.teller IS NOT NULL
                  AND o.eierforhold.eierandel.nevner IS NOT NULL AND o.eierforhold.eierandel.nevner <> 0),
              lambda o: o.eierforhold.eierandel.teller / o.eierforhold.eierandel.nevner)), lambda a, b: a + b) AS share_total
  FROM property_state WHERE payload IS NOT NULL AND len(payload.eieropplysninger) > 0)
SELECT entity_id, status, owners, owners - with_share AS owners_without_share, share_total,
       CASE WHEN owners > with_share THEN 'owner_without_share'
            WHEN abs(share_total - 1.0) > 1e-9 THEN 'shares_not_whole' END AS issue
FROM c WHERE owners > with_share OR abs(share_total - 1.0) > 1e-9"""
FETCH_RETRY_OUTCOMES_SQL = """WITH a AS (
  SELECT *, CASE WHEN http_status BETWEEN 200 AND 299 THEN 'success'
                 WHEN (http_status = 403 AND contains(coalesce(response_body, ''), 'FFE-005'))
                   OR (http_status = 404 AND contains(coalesce(response_body, ''), 'FFE-007')) THEN 'stopped'
                 WHEN attempt >= 3 AND (coalesce(contains(lower(exception), 'timeout'), false) OR elapsed_ms >= 30000)
                   THEN 'timed_out'
                 WHEN attempt >= 3 THEN 'exhausted' END AS outcome
  FROM fetch_attempts)
SELECT api, outcome, count(*) AS fetches, CAST(sum(attempt) AS BIGINT) AS attempts,
       CAST(max(attempt) AS INTEGER) AS max_attempt, sum(elapsed_ms) AS final_attempt_ms
FROM a WHERE outcome IS NOT NULL GROUP BY api, outcome"""
