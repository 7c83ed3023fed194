"""Streaming ingestion: any split into files, stops, restarts and a failed batch give the batch result."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedrecon import schemas
from feedrecon.plans import ingest as ingest_jobs
from feedrecon.plans import pages as page_jobs
from feedrecon.sources import tables as tb
from feedrecon.sources.store import SyncStore, stream_batch
from feedrecon.streaming import ingest as stream_ops
from feedrecon.streaming import pages as stream_pages


def write_parts(spark, df, folder, parts, order):
    """Write ``df`` as ``parts`` parquet files in ``order``, linked into ``folder`` one file per slice."""
    ranked = df.withColumn("_k", F.row_number().over(Window.orderBy(*order)))
    total = df.count()
    step = -(-total // parts)
    scratch = tempfile.mkdtemp(prefix="parts-")
    for i in range(parts):
        out = os.path.join(scratch, f"slice-{i:03d}")
        ranked.where((F.col("_k") > i * step) & (F.col("_k") <= (i + 1) * step)).drop("_k").coalesce(1).write.parquet(out)
        (name,) = [f for f in os.listdir(out) if f.endswith(".parquet")]
        os.symlink(os.path.join(out, name), os.path.join(folder, f"part-{i:03d}.parquet"))


def flat(store):
    return sorted(tuple(r) for r in stream_ops.flat_state(store).select(*ingest_jobs.STATE_OUTPUT).collect())


@pytest.fixture(scope="module")
def feed_dir(spark, tables_dirs):
    folder = tempfile.mkdtemp(prefix="feed-parts-")
    landed = tb.feed_events(spark, tables_dirs["odd"])
    write_parts(spark, landed, folder, 4, ["landed_at", "seq", "event_uuid"])
    return folder


def expected_state(spark, tables_dirs):
    return sorted(tuple(r) for r in ingest_jobs.ingest_feed(spark, tables_dirs["odd"]).collect())


def run_stream(spark, source, store, checkpoint, handler=None, max_files=1):
    feed = stream_ops.read_feed_stream(spark, source, max_files_per_trigger=max_files)
    if handler is None:
        query = stream_ops.stream_ingest(feed, store, checkpoint, available_now=True)
    else:
        query = feed.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def test_stream_with_restart_equals_batch(spark, tables_dirs, feed_dir):
    base = tb.property_state(spark, tables_dirs["odd"])
    root = tempfile.mkdtemp(prefix="stream-")
    store = SyncStore(spark, f"{root}/store", base)
    # First run sees only two of the four files, then stops.
    partial = f"{root}/landing"
    os.makedirs(partial)
    names = sorted(os.listdir(feed_dir))
    for name in names[:2]:
        os.symlink(os.path.join(feed_dir, name), os.path.join(partial, name))
    run_stream(spark, partial, store, f"{root}/checkpoint")
    assert len(store.commits()) == 2
    for name in names[2:]:
        os.symlink(os.path.join(feed_dir, name), os.path.join(partial, name))
    run_stream(spark, partial, SyncStore(spark, f"{root}/store", base), f"{root}/checkpoint")
    resumed = SyncStore(spark, f"{root}/store", base)
    assert len(resumed.commits()) == 4
    assert flat(resumed) == expected_state(spark, tables_dirs)
    landed = tb.feed_events(spark, tables_dirs["odd"])
    assert resumed.cursor() == landed.agg(F.max("seq")).first()[0]
    assert resumed.log().count() == resumed.log().select("seq").distinct().count() == landed.where("seq is not null").select("seq").distinct().count()


def test_failed_batch_changes_nothing_and_is_read_again(spark, tables_dirs, feed_dir):
    base = tb.property_state(spark, tables_dirs["odd"])
    root = tempfile.mkdtemp(prefix="stream-")
    store = SyncStore(spark, f"{root}/store", base)
    inner = stream_ops.batch_handler(store)
    failed = []

    def flaky(batch, batch_id):
        if batch_id == 2 and not failed:
            failed.append(batch_id)
            raise RuntimeError("made-up failure for the test")
        inner(batch, batch_id)

    with pytest.raises(Exception):
        run_stream(spark, feed_dir, store, f"{root}/checkpoint", handler=flaky)
    assert [c.batch for c in SyncStore(spark, f"{root}/store", base).commits()] == [stream_batch(0), stream_batch(1)]
    restarted = SyncStore(spark, f"{root}/store", base)
    run_stream(spark, feed_dir, restarted, f"{root}/checkpoint", handler=stream_ops.batch_handler(restarted))
    final = SyncStore(spark, f"{root}/store", base)
    assert flat(final) == expected_state(spark, tables_dirs)


def test_stream_status_counts_match_the_batch_state(spark, tables_dirs, feed_dir):
    base = tb.property_state(spark, tables_dirs["odd"])
    root = tempfile.mkdtemp(prefix="stream-")
    store = SyncStore(spark, f"{root}/store", base)
    feed = stream_ops.read_feed_stream(spark, feed_dir, max_files_per_trigger=1)
    stream_ops.stream_ingest(feed, store, f"{root}/checkpoint", count_statuses=True, available_now=True).awaitTermination()
    counts = {r.status: r.documents for r in stream_ops.running_status_counts(store, base).collect()}
    state = ingest_jobs.ingest_feed(spark, tables_dirs["odd"])
    want = {s: state.where(F.col("status") == s).count() for s in schemas.STATUSES}
    assert counts == want


def test_page_stream_lands_each_seq_once_across_restarts(spark, tables_dirs):
    pages = tb.feed_pages(spark, tables_dirs["odd"])
    folder = tempfile.mkdtemp(prefix="pages-")
    write_parts(spark, pages, folder, 3, ["page_id"])
    root = tempfile.mkdtemp(prefix="pages-stream-")
    for _ in range(2):
        store = page_jobs.pages_store(spark, tables_dirs["odd"], f"{root}/store")
        stream = stream_pages.read_pages_stream(spark, folder, max_files_per_trigger=1)
        stream_pages.stream_pages(stream, store, f"{root}/checkpoint", available_now=True).awaitTermination()
    store = page_jobs.pages_store(spark, tables_dirs["odd"], f"{root}/store")
    got = sorted(tuple(r) for r in store.log().select(*schemas.EVENT_FIELDS).collect())
    want = sorted(tuple(r) for r in page_jobs.land_feed_pages(spark, tables_dirs["odd"]).collect())
    assert got == want
    assert len(got) == len({r[0] for r in got})
