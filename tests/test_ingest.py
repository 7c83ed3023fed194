"""Feed ingestion: triage, event log, state upsert, cursor and idempotent batches."""

from __future__ import annotations

import tempfile
from datetime import timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedrecon import schemas
from feedrecon.operators import documents as docs_ops
from feedrecon.operators import log as log_ops
from feedrecon.plans import sync
from feedrecon.sources.store import SyncStore

from .builders import T0, frame, landed, state_row


def new_store(spark, docs=()):
    base = frame(spark, list(docs), schemas.STATE)
    return SyncStore(spark, tempfile.mkdtemp(prefix="store-"), base)


def states(store):
    return {r.entity_id: (r.event.seq, r.status) for r in store.state().collect()}


def test_new_and_deleted_events(spark):
    store = new_store(spark)
    rows = [landed(10, 1001, "ny"), landed(11, 1002, "slettet")]
    work = sync.ingest_batch(store, frame(spark, rows, schemas.LANDED_EVENT))
    assert states(store) == {1001: (10, schemas.STATUS_PENDING), 1002: (11, schemas.STATUS_DELETED)}
    assert work.cursor == 11 and store.cursor() == 11


def test_event_without_entity_is_rejected_and_batch_goes_on(spark):
    store = new_store(spark)
    rows = [landed(12, 2001, "ny"), landed(13, None, "endret"), landed(14, 2002, "slettet")]
    sync.ingest_batch(store, frame(spark, rows, schemas.LANDED_EVENT))
    assert set(states(store)) == {2001, 2002}
    assert [(r.seq, r.reject_reason) for r in store.quarantine().collect()] == [(13, "null_entity_id")]
    assert sorted(r.seq for r in store.log().collect()) == [12, 13, 14]
    assert store.cursor() == 14


def test_triage_order_and_strict_mode(spark):
    rows = [landed(None, None, None), landed(5, None, None), landed(6, 1, None), landed(7, 1, "ny")]
    triaged = log_ops.event_triage(frame(spark, rows, schemas.LANDED_EVENT))
    assert [r.reject_reason for r in triaged.orderBy("landed_at").collect()] == [
        "null_seq",
        "null_entity_id",
        "null_event_type",
        None,
    ]
    strict = log_ops.event_triage(frame(spark, rows, schemas.LANDED_EVENT), strict=True)
    with pytest.raises(Exception, match="sequence number"):
        strict.collect()


def test_older_and_repeated_events_change_nothing(spark):
    docs = [state_row(1, [], status=schemas.STATUS_SYNCED, seq=50)]
    rows = [landed(40, 1, "endret"), landed(50, 1, "slettet")]
    changed = docs_ops.document_upsert(frame(spark, docs, schemas.STATE), log_ops.event_log(frame(spark, rows, schemas.LANDED_EVENT)))
    assert changed.count() == 0


def test_event_applies_from_any_status_and_keeps_record_and_comment(spark):
    docs = [state_row(1, [], status=schemas.STATUS_DELETED, seq=5, comment="note")]
    rows = [landed(9, 1, "endret")]
    changed = docs_ops.document_upsert(frame(spark, docs, schemas.STATE), log_ops.event_log(frame(spark, rows, schemas.LANDED_EVENT)))
    row = changed.collect()[0]
    assert (row.event.seq, row.status, row.comment, row.payload is not None, row.inserted) == (
        9,
        schemas.STATUS_PENDING,
        "note",
        True,
        False,
    )
    assert row.updated_at == rows[0]["registered_at"]


def test_update_time_falls_back_to_landing_time(spark):
    row = landed(3, 7, "ny")
    row["registered_at"] = None
    changed = docs_ops.document_upsert(frame(spark, [], schemas.STATE), log_ops.event_log(frame(spark, [row], schemas.LANDED_EVENT)))
    assert changed.collect()[0].updated_at == row["landed_at"]


def test_first_landing_wins_in_the_log(spark):
    first = landed(8, 1, "ny", landed_at=T0)
    resend = landed(8, 2, "endret", landed_at=T0 + timedelta(days=3))
    log = log_ops.event_log(frame(spark, [resend, first, first], schemas.LANDED_EVENT)).collect()
    assert [(r.seq, r.entity_id) for r in log] == [(8, 1)]


def test_replaying_a_batch_changes_nothing(spark):
    store = new_store(spark, [state_row(1, [], seq=3)])
    batch = frame(spark, [landed(4, 1, "endret"), landed(5, 2, "ny")], schemas.LANDED_EVENT)
    sync.ingest_batch(store, batch)
    before = states(store)
    work = sync.ingest_batch(store, batch)
    assert work.changes[0].count() == 0
    assert store.log().count() == 2
    assert states(store) == before


def test_rerun_of_the_same_batch_id_after_a_crash(spark):
    store = new_store(spark)
    batch = frame(spark, [landed(1, 1, "ny"), landed(2, 1, "endret")], schemas.LANDED_EVENT)
    crashed = sync.begin_batch(store, 0)
    sync.ingest_into(crashed, batch)
    # No commit: the attempt stays invisible.
    assert store.log().count() == 0 and store.cursor() is None
    sync.ingest_batch(store, batch, batch=0)
    assert store.log().count() == 2 and store.cursor() == 2
    assert states(store) == {1: (2, schemas.STATUS_PENDING)}


events_strategy = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(1, 30)),
        st.one_of(st.none(), st.integers(1, 4)),
        st.sampled_from(["ny", "endret", "slettet", None]),
        st.integers(0, 50),
    ),
    min_size=1,
    max_size=25,
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=events_strategy, cut=st.integers(0, 25))
def test_any_split_gives_the_same_state(spark, events, cut):
    rows = [landed(seq, ent, typ, landed_at=T0 + timedelta(minutes=m)) for seq, ent, typ, m in events]
    rows.sort(key=lambda r: r["landed_at"])
    docs = [state_row(2, [], seq=10)]
    whole = new_store(spark, docs)
    sync.ingest_batch(whole, frame(spark, rows, schemas.LANDED_EVENT))
    split = new_store(spark, docs)
    for part in (rows[:cut], rows[cut:]):
        sync.ingest_batch(split, frame(spark, part, schemas.LANDED_EVENT))
    assert states(split) == states(whole)
    assert split.cursor() == whole.cursor()
    assert sorted(r.seq for r in split.log().collect()) == sorted(r.seq for r in whole.log().collect())


def test_compaction_keeps_state_log_and_cursor(spark):
    store = new_store(spark, [state_row(1, [], seq=3)])
    sync.ingest_batch(store, frame(spark, [landed(4, 1, "endret"), landed(5, 2, "ny")], schemas.LANDED_EVENT))
    sync.ingest_batch(store, frame(spark, [landed(6, 2, "slettet"), landed(None, 3, "ny")], schemas.LANDED_EVENT))
    before = states(store)
    snap = store.compact()
    reopened = SyncStore(spark, store.root, store.base_state)
    assert reopened.commits()[-1].snapshot and reopened.commits()[-1].batch == snap
    assert states(reopened) == before and reopened.cursor() == 6
    assert sorted(r.seq for r in reopened.log().collect()) == [4, 5, 6]
    assert reopened.changes() is None
    sync.ingest_batch(reopened, frame(spark, [landed(7, 1, "slettet"), landed(5, 2, "ny")], schemas.LANDED_EVENT))
    assert states(reopened) == {1: (7, schemas.STATUS_DELETED), 2: (6, schemas.STATUS_DELETED)}


def test_state_reads_stay_steady_over_many_batches(spark):
    store = new_store(spark, [state_row(1, [], seq=1)])
    for seq in range(2, 8):
        store.compact_if_due(every=3)
        sync.ingest_batch(store, frame(spark, [landed(seq, seq % 2)], schemas.LANDED_EVENT))
    assert sum(c.snapshot for c in store.commits()) == 1
    plan = store.changes()._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 1 and {r.batch for r in store.changes().collect()} == {4, 5, 6}
    assert states(store) == {0: (6, schemas.STATUS_PENDING), 1: (7, schemas.STATUS_PENDING)}


def test_pages_follow_seq_rank(spark):
    from feedrecon.sources import feed

    seqs = [-5, 3, 4, 70000, 70001, 140000, 9, 65535, 65536]
    log = spark.createDataFrame([(s,) for s in seqs], "seq bigint")
    got = {r.seq: r.page for r in feed.assign_pages(log, 2, bucket_size=1 << 16).collect()}
    want = {s: i // 2 + 1 for i, s in enumerate(sorted(seqs))}
    assert got == want


def test_paged_reader_ends_in_the_same_state(spark):
    from feedrecon.plans import ingest as ingest_jobs

    rows = [landed(s, s % 4, ["ny", "endret", "slettet"][s % 3], landed_at=T0 + timedelta(minutes=s)) for s in range(1, 12)]
    rows.append(landed(5, 9, "ny", landed_at=T0 + timedelta(hours=5)))
    rows.append(landed(None, 2, "ny"))
    docs = [state_row(1, [], seq=2)]
    paged = new_store(spark, docs)
    rounds = ingest_jobs.catch_up_paged(paged, frame(spark, rows, schemas.LANDED_EVENT), page_size=3)
    whole = new_store(spark, docs)
    sync.ingest_batch(whole, frame(spark, rows, schemas.LANDED_EVENT))
    assert rounds == 11 // 3 + 1
    assert states(paged) == states(whole)
    cursors = [c.cursor for c in paged.commits()]
    assert cursors == sorted(cursors) and cursors[-1] == 11
