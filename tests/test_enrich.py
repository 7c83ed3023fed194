"""Enrichment: lookup of pending rows, applying results, remote fetches with retries."""

from __future__ import annotations

import json
import os
import tempfile
import time
from datetime import timedelta

from feedrecon import schemas
from feedrecon.operators import documents as docs_ops
from feedrecon.plans import sync
from feedrecon.sources.store import SyncStore

from .builders import T0, frame, landed, owner, payload, state_row


def payload_row(uuid, entity_id, fetched_at=T0):
    return {"event_uuid": uuid, "fetched_at": fetched_at, "payload": payload(entity_id, [owner("1")], uuid)}


def test_results_apply_only_to_the_same_event(spark):
    docs = frame(spark, [state_row(1, [owner("9")], status=schemas.STATUS_PENDING, seq=5, comment="old")], schemas.STATE)
    results = spark.createDataFrame(
        [(1, 4, None, None, None), (1, 5, None, T0, None)],
        "entity_id bigint, seq bigint, event_uuid string, fetched_at timestamp_ntz, error string",
    ).withColumn("payload", __import__("pyspark.sql.functions", fromlist=["lit"]).lit(None).cast(schemas.PAYLOAD))
    changed = docs_ops.apply_fetch_results(docs, results).collect()
    assert len(changed) == 1
    row = changed[0]
    assert (row.status, row.comment, row.updated_at) == (schemas.STATUS_SYNCED, None, T0)


def test_failure_keeps_record_and_time(spark):
    docs = frame(spark, [state_row(1, [owner("9")], status=schemas.STATUS_PENDING, seq=5)], schemas.STATE)
    results = spark.createDataFrame(
        [(1, 5, "", None)], "entity_id bigint, seq bigint, error string, fetched_at timestamp_ntz"
    ).withColumn("payload", __import__("pyspark.sql.functions", fromlist=["lit"]).lit(None).cast(schemas.PAYLOAD))
    row = docs_ops.apply_fetch_results(docs, results).collect()[0]
    assert (row.status, row.comment, row.payload is not None) == (schemas.STATUS_FAILED, schemas.ERROR_UNKNOWN, True)
    assert row.updated_at == T0 - timedelta(days=2)


def test_event_fetch_event_cycle(spark):
    store = SyncStore(spark, tempfile.mkdtemp(prefix="store-"), frame(spark, [], schemas.STATE))
    pays = frame(spark, [payload_row("uuid-1", 1)], schemas.PAYLOADS)
    sync.ingest_and_enrich_batch(store, frame(spark, [landed(1, 1, "ny")], schemas.LANDED_EVENT), pays)
    assert [r.status for r in store.state().collect()] == [schemas.STATUS_SYNCED]
    sync.ingest_batch(store, frame(spark, [landed(2, 1, "endret")], schemas.LANDED_EVENT))
    row = store.state().collect()[0]
    assert (row.status, row.payload.hendelsesidentifikator) == (schemas.STATUS_PENDING, "uuid-1")


def test_comment_survives_an_event_and_success_clears_it(spark):
    store = SyncStore(spark, tempfile.mkdtemp(prefix="store-"), frame(spark, [], schemas.STATE))
    none = frame(spark, [], schemas.PAYLOADS)
    sync.ingest_and_enrich_batch(store, frame(spark, [landed(1, 1, "ny")], schemas.LANDED_EVENT), none)
    assert store.state().collect()[0].comment == schemas.ERROR_UNKNOWN
    sync.ingest_batch(store, frame(spark, [landed(2, 1, "endret")], schemas.LANDED_EVENT))
    assert store.state().collect()[0].comment == schemas.ERROR_UNKNOWN
    work = sync.begin_batch(store)
    sync.enrich_into(work, frame(spark, [payload_row("uuid-2", 1)], schemas.PAYLOADS))
    work.commit()
    row = store.state().collect()[0]
    assert (row.status, row.comment) == (schemas.STATUS_SYNCED, None)


ODD_ANSWERS = {
    "error": '{"message": "try later"}', "page": "<html>made-up error page</html>", "none": None, "list": "[]", "empty": "{}",
    "other": '{"hendelsesidentifikator": "another"}', "quotes": "{'hendelsesidentifikator': 'quotes'}",
}
