"""Common table expressions of the reference SQL (DuckDB dialect) that the jobs are tested against.

Each query's reference SQL is a constant beside its job; the pieces shared
by many (the event log, the state after ingestion or enrichment, the
reconciliation chain) are written once here. The SQL reads the landed tables
as views of the same names.
"""

from __future__ import annotations

# One row per non-null seq: the row that landed first (ties by the other fields, nulls first).
LOG = """log AS (
  SELECT seq, event_uuid, source_id, entity_id, registered_at, event_type, municipality, landed_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY seq
      ORDER BY landed_at NULLS FIRST, event_uuid NULLS FIRST, source_id NULLS FIRST, entity_id NULLS FIRST,
               registered_at NULLS FIRST, event_type NULLS FIRST, municipality NULLS FIRST) AS rn
    FROM feed_events WHERE seq IS NOT NULL)
  WHERE rn = 1)"""

# The stored state, flat, with the record kept as a struct.
STORED = """st AS (
  SELECT entity_id, event.seq AS seq, event.event_uuid AS event_uuid, event.source_id AS source_id,
         event.registered_at AS registered_at, event.event_type AS event_type, event.municipality AS municipality,
         status, comment, updated_at, payload
  FROM property_state)"""

# The state after applying each entity's latest accepted logged event when newer than the stored one.
INGESTED = (
    LOG
    + """,
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY seq DESC) AS rn
    FROM log WHERE entity_id IS NOT NULL AND event_type IS NOT NULL)
  WHERE rn = 1),
applied AS (
  SELECT l.entity_id, l.seq, l.event_uuid, l.source_id, l.registered_at, l.event_type, l.municipality,
         CASE WHEN l.event_type = 'slettet' THEN 'SLETTET' ELSE 'KREVER_SYNKRONISERING' END AS status,
         s.comment, coalesce(l.registered_at, l.landed_at) AS updated_at, s.payload,
         s.entity_id IS NULL AS inserted
  FROM latest l LEFT JOIN property_state s ON s.entity_id = l.entity_id
  WHERE s.entity_id IS NULL OR l.seq > s.event.seq),
ingested AS (
  SELECT entity_id, seq, event_uuid, source_id, registered_at, event_type, municipality, status, comment,
         updated_at, payload
  FROM applied
  UNION ALL
  SELECT s.entity_id, s.event.seq, s.event.event_uuid, s.event.source_id, s.event.registered_at,
         s.event.event_type, s.event.municipality, s.status, s.comment, s.updated_at, s.payload
  FROM property_state s
  WHERE NOT EXISTS (SELECT 1 FROM applied a WHERE a.entity_id = s.entity_id))"""
)

# Lookup of every pending row after ingestion, then the state with the results applied.
ENRICHED = (
    INGESTED
    + """,
best AS (
  SELECT event_uuid, max(fetched_at) AS fetched_at, arg_max(payload, fetched_at) AS payload
  FROM payloads GROUP BY event_uuid),
lookup AS (
  SELECT i.entity_id, i.seq, i.event_uuid, b.payload, b.fetched_at,
         CASE WHEN i.event_uuid IS NULL THEN 'Mangler hendelseId'
              WHEN b.event_uuid IS NULL THEN 'Ukjent feil' END AS error
  FROM ingested i LEFT JOIN best b ON b.event_uuid = i.event_uuid
  WHERE i.status = 'KREVER_SYNKRONISERING'),
enriched AS (
  SELECT i.entity_id, i.seq, i.event_uuid, i.source_id, i.registered_at, i.event_type, i.municipality,
         CASE WHEN k.entity_id IS NULL THEN i.status WHEN k.error IS NULL THEN 'SYNKRONISERT' ELSE 'FEIL' END AS status,
         CASE WHEN k.entity_id IS NULL THEN i.comment WHEN k.error IS NULL THEN NULL
              ELSE coalesce(nullif(k.error, ''), 'Ukjent feil') END AS comment,
         CASE WHEN k.entity_id IS NOT NULL AND k.error IS NULL THEN k.fetched_at ELSE i.updated_at END AS updated_at,
         CASE WHEN k.entity_id IS NOT NULL AND k.error IS NULL THEN k.payload ELSE i.payload END AS payload
  FROM ingested i LEFT JOIN lookup k ON k.entity_id = i.entity_id AND k.seq = i.seq)"""
)
