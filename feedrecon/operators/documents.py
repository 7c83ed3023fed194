"""Keyed updates of the per-property state table.

Each operator maps the old state rows to the rows it changes; callers write
those as a new version (see :mod:`feedrecon.sources.store`) or fold them into
the old rows with :func:`replace_rows`. State rows keep the landed table's
shape: ``entity_id``, ``event`` struct, ``payload`` struct, ``status``,
``comment`` and ``updated_at``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrecon import schemas
from feedrecon.functions import events as ev
from feedrecon.functions.clock import local_timestamp
from feedrecon.operators import log as event_log

STATE_COLUMNS = ("entity_id", "event", "payload", "status", "comment", "updated_at")


def _clock(now: dt.datetime | Column | None) -> Column | None:
    if now is None:
        return None
    return local_timestamp(now)


def latest_events(log: DataFrame) -> DataFrame:
    """Per entity, its accepted logged event with the highest ``seq``.

    A max over a struct led by ``seq``: Spark aggregates partially on each
    map side, so an entity that holds a large share of the feed is reduced
    before the shuffle instead of landing whole in one task.
    """
    others = [c for c in event_log.LOG_COLUMNS if c != "seq"]
    return (
        event_log.accepted_log(log)
        .groupBy("entity_id")
        .agg(F.max(F.struct("seq", *others)).alias("e"))
        .select("entity_id", "e")
    )


def _upsert_columns(stamp: Column, applies: Column) -> list[Column]:
    """State columns after applying the latest event ``e`` where ``applies``, else the stored row."""
    new_event = ev.event_struct("e.")
    return [
        F.col("entity_id"),
        F.when(applies, new_event).otherwise(F.col("event")).alias("event"),
        F.col("payload"),
        F.when(applies, ev.status_for_event(F.col("e.event_type"))).otherwise(F.col("status")).alias("status"),
        F.col("comment"),
        F.when(applies, stamp).otherwise(F.col("updated_at")).alias("updated_at"),
    ]


def _joined(docs: DataFrame, log: DataFrame, how: str, now) -> tuple[DataFrame, Column, Column]:
    latest = latest_events(log)
    stored = docs.select(*STATE_COLUMNS, F.lit(True).alias("_stored"))
    if how == "left":
        # Only state rows of the batch's entities can change: a semi-join to the
        # batch's keys first lets adaptive execution broadcast a small key set
        # and scan the state without shuffling it.
        stored = stored.join(latest.select("entity_id"), "entity_id", "left_semi")
    joined = latest.join(stored, "entity_id", how)
    clock = _clock(now)
    stamp = clock if clock is not None else F.coalesce(F.col("e.registered_at"), F.col("e.landed_at"))
    applies = F.col("e").isNotNull() & (F.col("_stored").isNull() | (F.col("e.seq") > F.col("event.seq")))
    return joined, stamp, applies


def document_upsert(docs: DataFrame, log: DataFrame, now: dt.datetime | Column | None = None) -> DataFrame:
    """State rows changed by each entity's latest accepted event, with an ``inserted`` flag.

    An event applies if its entity has no row or its ``seq`` is higher than
    the stored event's; older and repeated events change nothing. Applying
    stores the event, sets status pending ('ny', 'endret') or deleted
    ('slettet') from any prior status, and keeps payload and comment (null
    for a new entity). The update time is ``now`` or, by default, the event's
    registration time (its landing time if that is missing).

    The state is first cut to the batch's entities by a semi-join (a
    broadcast of the batch's keys when they are small, so the state is read
    but not shuffled), then the latest events are left-joined to those rows.
    """
    joined, stamp, applies = _joined(docs, log, "left", now)
    # Every row left takes the event, so of the stored one only the seq is read.
    return joined.where(applies).select(
        *_upsert_columns(stamp, F.lit(True)), F.col("_stored").isNull().alias("inserted")
    )


def apply_events(docs: DataFrame, log: DataFrame, now: dt.datetime | Column | None = None) -> DataFrame:
    """The whole state after :func:`document_upsert`, in one full outer join of state and latest events."""
    joined, stamp, applies = _joined(docs, log, "full", now)
    return joined.select(*_upsert_columns(stamp, applies))


def replace_rows(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The state after ``changed`` rows replace the rows of the same entity."""
    keep = docs.join(changed.select("entity_id"), "entity_id", "left_anti")
    return keep.select(*STATE_COLUMNS).unionByName(changed.select(*STATE_COLUMNS))


def apply_fetch_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """State rows changed by fetch results ``(entity_id, seq, payload, fetched_at, error)``.

    A result applies only to the row with the same entity and stored ``seq``,
    so a late answer never overwrites a newer event. Success (null error)
    stores the record, marks the row synced, clears the comment and sets the
    update time to the fetch time. Failure marks it failed with the error
    text ('Ukjent feil' when empty) and keeps record and update time. Rows
    are never inserted.
    """
    res = results.select(
        "entity_id",
        F.col("seq").alias("r_seq"),
        F.col("payload").alias("r_payload"),
        F.col("fetched_at").alias("r_fetched_at"),
        F.col("error").alias("r_error"),
    )
    ok = F.col("r_error").isNull()
    message = F.coalesce(F.nullif(F.col("r_error"), F.lit("")), F.lit(schemas.ERROR_UNKNOWN))
    return (
        docs.join(res, "entity_id", "inner")
        .where(F.col("event.seq") == F.col("r_seq"))
        .select(
            "entity_id",
            "event",
            F.when(ok, F.col("r_payload")).otherwise(F.col("payload")).alias("payload"),
            F.when(ok, F.lit(schemas.STATUS_SYNCED)).otherwise(F.lit(schemas.STATUS_FAILED)).alias("status"),
            F.when(ok, F.lit(None).cast("string")).otherwise(message).alias("comment"),
            F.when(ok, F.col("r_fetched_at")).otherwise(F.col("updated_at")).alias("updated_at"),
        )
    )


def set_status(docs: DataFrame, changes: DataFrame, now: dt.datetime | Column) -> DataFrame:
    """State rows of the listed entities ``(entity_id, status)`` with the new status and ``now``."""
    return docs.join(changes.select("entity_id", F.col("status").alias("new_status")), "entity_id", "inner").select(
        "entity_id", "event", "payload", F.col("new_status").alias("status"), "comment", _clock(now).alias("updated_at")
    )


def set_comment(docs: DataFrame, changes: DataFrame) -> DataFrame:
    """State rows of the listed entities ``(entity_id, comment)`` with the new comment.

    Status and update time are left as they are.
    """
    return docs.join(changes.select("entity_id", F.col("comment").alias("new_comment")), "entity_id", "inner").select(
        "entity_id", "event", "payload", "status", F.col("new_comment").alias("comment"), "updated_at"
    )


def document_lookup(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The state rows of the entities in ``ids`` (column ``entity_id``); unknown ids give nothing."""
    return docs.join(ids.select("entity_id").where(F.col("entity_id").isNotNull()), "entity_id", "left_semi")


def oldest_by_status(docs: DataFrame, status: str, limit: int = 100) -> DataFrame:
    """The work queue: the ``limit`` least recently updated rows in ``status``, oldest first.

    Ties on the update time are broken by ``entity_id``. Spark plans the
    ordered limit as a per-partition top-k followed by a merge, without a
    global sort.
    """
    return docs.where(F.col("status") == F.lit(status)).orderBy("updated_at", "entity_id").limit(limit)


def flatten_state(docs: DataFrame) -> DataFrame:
    """State rows as flat columns: stored event fields, status, comment, time, record id."""
    return docs.select(*ev.flat_state_columns())


def requeue(docs: DataFrame, from_status: str, to_status: str, now: dt.datetime | Column) -> DataFrame:
    """Every state row, with rows in ``from_status`` moved to ``to_status`` at ``now``; adds ``changed``.

    Event, record and comment are kept. A projection, so the state is read
    once and never shuffled.
    """
    hit = F.col("status") == F.lit(from_status)
    return docs.select(
        "entity_id",
        "event",
        "payload",
        F.when(hit, F.lit(to_status)).otherwise(F.col("status")).alias("status"),
        "comment",
        F.when(hit, _clock(now)).otherwise(F.col("updated_at")).alias("updated_at"),
        hit.alias("changed"),
    )


def comment_status(docs: DataFrame, status: str, comment: str) -> DataFrame:
    """Every state row, with ``comment`` set on the rows in ``status``; status and time are kept."""
    hit = F.col("status") == F.lit(status)
    return docs.select(
        "entity_id",
        "event",
        "payload",
        "status",
        F.when(hit, F.lit(comment)).otherwise(F.col("comment")).alias("comment"),
        "updated_at",
    )
