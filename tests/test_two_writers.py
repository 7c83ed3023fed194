"""Two writers of one store: a running stream and an operator, on made-up rows."""

from __future__ import annotations

import pytest

from feedrecon import schemas
from feedrecon.operators import reconcile
from feedrecon.plans import sync
from feedrecon.sources.store import OWNERS, BatchTaken, SyncStore, stream_batch
from feedrecon.streaming.ingest import batch_handler

from .builders import frame, landed, owner, state_row


def test_a_batch_of_another_writer_is_not_replaced(spark, tmp_path):
    stores = [SyncStore(spark, str(tmp_path), frame(spark, [], schemas.STATE)) for _ in range(2)]
    first, second = (sync.begin_batch(store) for store in stores)
    assert first.batch == second.batch
    first.commit()
    with pytest.raises(BatchTaken):
        second.commit()


def test_a_batch_opens_only_log_folders_in_its_range(spark, tmp_path):
    store = SyncStore(spark, str(tmp_path), frame(spark, [], schemas.STATE))
    for i in range(4):
        sync.ingest_batch(store, frame(spark, [landed(10 * i + 1, 5), landed(10 * i + 2, 5)], schemas.LANDED_EVENT), stream_batch(i))
    assert len(store.log(low=21, high=29).inputFiles()) == len(store.log(low=1, high=2).inputFiles()) < len(store.log().inputFiles())
    assert {r.seq for r in store.log(low=12, high=21).collect()} == {12, 21}


def test_pending_rows_are_found_without_reading_the_others(spark, tmp_path):
    states = [state_row(i, [], status=schemas.STATUS_PENDING if i < 3 else schemas.STATUS_SYNCED) for i in range(1, 7)]
    store = SyncStore(spark, str(tmp_path), frame(spark, states, schemas.STATE))
    store.compact()
    sync.ingest_batch(store, frame(spark, [landed(10, 2, "slettet"), landed(11, 5), landed(12, 9)], schemas.LANDED_EVENT))
    assert {r.entity_id for r in store.state().collect()} == {1, 2, 3, 4, 5, 6, 9}
    # Deliberately corrupted: whoever reads the settled rows of the snapshot fails.
    for part in tmp_path.glob("snapshot_state/*/*/pending=false/*.parquet"):
        part.write_bytes(b"not a table")
    assert {r.entity_id for r in store.pending().collect()} == {1, 5, 9}
    assert {r.entity_id for r in sync.begin_batch(store).pending().collect()} == {1, 5, 9}


def test_state_moves_only_the_wanted_fields_of_records(spark, tmp_path):
    store = SyncStore(spark, str(tmp_path), frame(spark, [state_row(i, [owner(str(i))]) for i in (5, 6)], schemas.STATE))
    sync.ingest_batch(store, frame(spark, [landed(10, 5)], schemas.LANDED_EVENT))
    slim = store.state(record_fields=OWNERS)
    assert slim.schema["payload"].dataType.fieldNames() == list(OWNERS)
    rows = lambda state: {(r.entity_id, r.nr) for r in reconcile.owner_normalize(state).collect()}
    assert rows(slim) == rows(store.state()) == {(5, "5"), (6, "6")}
