"""Ingestion and enrichment steps over a :class:`~feedrecon.sources.store.SyncStore`.

:func:`ingest_batch` is one unit of feed ingestion: log each ``seq`` once,
quarantine rejected events, apply each entity's latest accepted event to
the state, and advance the cursor, all published by one commit.
:func:`enrich_pending` looks up the record of every pending row, writes the
results, and applies them to the rows whose stored event is still the one
looked up. Batch jobs and streaming ``foreachBatch`` handlers both call
these, so a micro-batch behaves exactly like a batch run on the same rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrecon import schemas
from feedrecon.operators import calls
from feedrecon.operators import documents as docs_ops
from feedrecon.operators import enrich as enrich_ops
from feedrecon.operators import log as log_ops
from feedrecon.sources.store import SyncStore


@dataclass
class BatchWork:
    """An uncommitted batch: its id, attempt folder and the steps written so far."""

    store: SyncStore
    batch: int
    attempt: str
    state_before: DataFrame
    changes: list[DataFrame]
    cursor: int | None
    seqs: tuple[int | None, int | None] = (None, None)
    again: bool = False
    results: DataFrame | None = None
    calls: DataFrame | None = None

    def state(self) -> DataFrame:
        """State as of the steps written so far in this batch."""
        return self.store.state(before=self.batch, steps=self.changes)

    def pending(self) -> DataFrame:
        """The pending rows of that state without their records, found without reading the others."""
        return self.store.pending(before=self.batch, steps=self.changes)

    def commit(self) -> None:
        self.store.commit(self.batch, self.attempt, self.cursor, len(self.changes), seqs=self.seqs, again=self.again)


def begin_batch(store: SyncStore, batch: int | None = None) -> BatchWork:
    """Open a batch on the state as all writers have left it; one given by its id may repeat an earlier attempt."""
    store.refresh()
    again = batch is not None
    batch = store.next_batch() if batch is None else batch
    return BatchWork(
        again=again,
        store=store,
        batch=batch,
        attempt=store.new_attempt(),
        state_before=store.state(before=batch),
        changes=[],
        cursor=store.cursor(before=batch),
    )


def ingest_into(work: BatchWork, landed: DataFrame, strict: bool = False, now=None) -> DataFrame:
    """Ingest ``landed`` feed rows into an open batch; returns the changed rows as written.

    Only seqs not yet in the log are logged and applied, so a repeated or
    replayed batch changes nothing. An event leaves the stored record alone, so
    records are neither read nor written here.
    """
    store = work.store
    triaged = log_ops.event_triage(landed, strict)
    store.write_quarantine(work.batch, work.attempt, log_ops.rejected(triaged))
    low, high = landed.agg(F.min("seq"), F.max("seq")).first()
    work.seqs = (low, high)
    # Only logged seqs inside the batch's own range can repeat one of its seqs.
    prior_log = store.log(before=work.batch, low=low, high=high)
    store.write_log(work.batch, work.attempt, log_ops.new_log_rows(prior_log, landed))
    added = store.read_log_rows(work.batch, work.attempt)
    changed = docs_ops.document_upsert(work.state(), added, now)
    written = store.write_state_step(work.batch, work.attempt, len(work.changes), changed, records_kept=F.lit(True))
    work.changes.append(written)
    candidates = [v for v in (work.cursor, high) if v is not None]
    work.cursor = max(candidates) if candidates else None
    return written


def enrich_into(
    work: BatchWork,
    payloads: DataFrame | None = None,
    fetch: Callable[[str], str] | None = None,
    service: calls.Service | None = None,
    limit: int | None = None,
    **retries,
) -> DataFrame:
    """Enrich the pending rows of an open batch, from a table of records or a record service.

    All pending rows are enriched, or with ``limit`` the ``limit`` least
    recently updated ones. The claimed rows are written first, unless the
    batch's own step has them all, so the lookup and the write-back read them
    instead of deriving the whole state twice. With ``payloads`` the records are looked up by event id. Otherwise
    they are asked for: with ``fetch``, which returns an event's record as
    text, from the executors with at most ten calls at once, or from any other
    ``service``; ``retries`` are the attempts and waits of
    :func:`feedrecon.operators.calls.call_in_rounds`. Every call is logged and
    the results are written and read back before use, so a recomputed plan
    never calls the service again. They are matched to the claimed rows on
    ``(entity_id, seq)``. Returns the changed rows as written.
    """
    store = work.store
    if limit is None and len(work.changes) == 1 and store.all_settled(work.batch):
        # All pending rows stand in the batch's one step so far, one per entity, and are read from there.
        claimed = work.changes[0].where(F.col("status") == schemas.STATUS_PENDING).select(*docs_ops.STATE_COLUMNS)
    else:
        claimed = work.pending()
        if limit is not None:
            claimed = docs_ops.oldest_by_status(claimed, schemas.STATUS_PENDING, limit).select(*docs_ops.STATE_COLUMNS)
        claimed = store.write_claimed(work.batch, work.attempt, claimed)
    if payloads is None:
        results, log = enrich_ops.payload_fetch(
            enrich_ops.pending_rows(claimed),
            service or enrich_ops.remote_records(fetch),
            lambda rows, attempt: store.write_extra(f"answers_{attempt}", work.batch, work.attempt, rows),
            **retries,
        )
        work.calls = store.write_extra("calls", work.batch, work.attempt, enrich_ops.call_log(log))
    else:
        results = enrich_ops.payload_lookup(claimed, payloads)
    stored = store.write_results(work.batch, work.attempt, results)
    work.results = stored
    changed = docs_ops.apply_fetch_results(claimed, stored)
    failed = F.col("status") == schemas.STATUS_FAILED
    written = store.write_state_step(work.batch, work.attempt, len(work.changes), changed, records_kept=failed)
    work.changes.append(written)
    if limit is None and payloads is not None:
        store.mark_settled(work.batch, work.attempt)
    return written


def change_state(store: SyncStore, change: Callable[[DataFrame], DataFrame], records_kept: bool = False) -> DataFrame:
    """Commit the rows that ``change`` makes of the current state, such as requeues or comments, as a batch of their own.

    ``change`` returns only the rows to replace. Returns them as written. With ``records_kept`` their records stay as they
    are, and are neither read nor written.
    """
    work = begin_batch(store)
    written = store.write_state_step(work.batch, work.attempt, 0, change(work.state_before), records_kept=F.lit(records_kept))
    work.changes.append(written)
    work.commit()
    return written


def ingest_batch(store: SyncStore, landed: DataFrame, batch: int | None = None, strict: bool = False) -> BatchWork:
    """Ingest one batch of landed feed rows and commit it."""
    work = begin_batch(store, batch)
    ingest_into(work, landed, strict)
    work.commit()
    return work


def ingest_and_enrich_batch(
    store: SyncStore, landed: DataFrame, payloads: DataFrame, batch: int | None = None
) -> BatchWork:
    """Ingest one batch, enrich every pending row, and commit both as one batch."""
    work = begin_batch(store, batch)
    ingest_into(work, landed)
    enrich_into(work, payloads)
    work.commit()
    return work
