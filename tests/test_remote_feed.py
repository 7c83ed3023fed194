"""The remote feed source: paged backfill in parallel ranges, retries, and the stream reader."""

from __future__ import annotations

import json
import tempfile

from feedrecon.plans import sync
from feedrecon.sources import remote_feed
from feedrecon.sources.store import SyncStore
from feedrecon import schemas

# A made-up feed service for the tests: seqs 1..57, every seventh page call fails once.
SEQS = list(range(1, 58))


def feed_page(after_seq, limit):
    start = 0 if after_seq is None else after_seq
    items = [
        {
            "sekvensnummer": s,
            "hendelseidentifikator": f"u-{s}",
            "skatteetatensEiendomsidentifikator": 7,
            "matrikkelUnikIdentifikator": 100 + s % 5,
            "registreringstidspunkt": f"2024-01-0{1 + s % 3}T10:00:{s % 60:02d}.5+01:00",
            "hendelsestype": "slettet" if s % 11 == 0 else "endret",
            "kommunenummer": "0301",
        }
        for s in SEQS
        if s > start
    ][:limit]
    return json.dumps({"hendelser": items})


def flaky_page(after_seq, limit, calls={}):
    key = (after_seq, limit)
    calls[key] = calls.get(key, 0) + 1
    if (after_seq or 0) % 7 == 3 and calls[key] == 1:
        raise OSError("made-up transient failure for the test")
    return feed_page(after_seq, limit)


def test_page_rows_drop_offsets_and_keep_fractions():
    rows = remote_feed.page_rows(feed_page(None, 2), remote_feed.datetime(2024, 1, 1))
    assert rows[0][0] == 1 and rows[0][4] == remote_feed.datetime(2024, 1, 2, 10, 0, 1, 500000)
    assert remote_feed.page_rows('{"hendelser": null}', None) == []


def test_backfill_in_ranges_reads_every_event_once(spark):
    source = remote_feed.make_remote_feed_source(flaky_page, name="test_remote_feed", sleep=lambda s: None)
    spark.dataSource.register(source)
    df = (
        spark.read.format("test_remote_feed")
        .option("after_seq", "0")
        .option("until_seq", "57")
        .option("partitions", "4")
        .option("page_size", "5")
        .load()
    )
    assert df.rdd.getNumPartitions() == 4
    assert sorted(r.seq for r in df.collect()) == SEQS


def test_stream_from_the_remote_feed_ingests_everything(spark):
    source = remote_feed.make_remote_feed_source(feed_page, name="test_remote_stream", sleep=lambda s: None)
    spark.dataSource.register(source)
    root = tempfile.mkdtemp(prefix="remote-")
    store = SyncStore(spark, f"{root}/store", spark.createDataFrame([], schemas.STATE))

    def handle(batch, batch_id):
        sync.ingest_batch(store, batch, batch=batch_id)

    stream = spark.readStream.format("test_remote_stream").option("page_size", "10").load()
    query = stream.writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/cp").trigger(processingTime="0 seconds").start()
    query.processAllAvailable()
    query.stop()
    assert store.cursor() == 57
    assert sorted(r.seq for r in store.log().collect()) == SEQS
    assert len(store.commits()) >= 6


def test_an_unreadable_page_is_asked_for_again():
    answers = iter(["<html>made-up error page</html>", '{"kode": "X"}', '{"hendelser": [{"sekvensnummer": "9", "hendelsestype": {"a": 1}, "kommunenummer": 301}, 5]}'])
    waits = []
    rows = remote_feed.fetch_with_retry(lambda *_: next(answers), 0, 10, sleep=waits.append)
    assert waits == [4.0, 8.0] and [(r[0], r[5], r[6]) for r in rows] == [(9, None, "301"), (None, None, None)]
