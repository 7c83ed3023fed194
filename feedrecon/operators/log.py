"""The event log: each sequence number logged once, first landing wins.

The landed feed may carry the same ``seq`` several times (exact repeats and
later resends). The log keeps, per ``seq``, the row that landed first. The
reduction is an aggregation on ``seq`` with a struct minimum, so Spark
combines repeats map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrecon import schemas
from feedrecon.functions import events as ev

LOG_COLUMNS = (*schemas.EVENT_FIELDS, "landed_at")


def event_triage(events: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``reject_reason``: null seq, then null entity_id, then null event_type.

    With ``strict`` a null ``seq`` fails the job, as a whole batch, when the
    rows are computed.
    """
    reason = ev.reject_reason()
    if strict:
        reason = F.when(
            F.col("seq").isNull(), F.raise_error(F.lit("feed batch has an event without a sequence number"))
        ).otherwise(reason)
    return events.withColumn("reject_reason", reason)


def accepted(triaged: DataFrame) -> DataFrame:
    return triaged.where(F.col("reject_reason").isNull())


def rejected(triaged: DataFrame) -> DataFrame:
    return triaged.where(F.col("reject_reason").isNotNull())


def event_log(landed: DataFrame) -> DataFrame:
    """One row per non-null ``seq``: the row with the earliest ``landed_at``.

    Ties on ``landed_at`` are broken by the remaining fields, so the result
    does not depend on partitioning.
    """
    others = [c for c in LOG_COLUMNS if c not in ("seq", "landed_at")]
    first = F.min(F.struct("landed_at", *others)).alias("first")
    return (
        landed.where(F.col("seq").isNotNull())
        .groupBy("seq")
        .agg(first)
        .select("seq", *[F.col(f"first.{c}").alias(c) for c in others], F.col("first.landed_at").alias("landed_at"))
    )


def new_log_rows(log: DataFrame | None, landed: DataFrame) -> DataFrame:
    """The log rows a batch adds: its first row per ``seq``, for seqs not yet logged."""
    batch = event_log(landed)
    if log is None:
        return batch
    return batch.join(log.select("seq"), "seq", "left_anti")


def accepted_log(log: DataFrame) -> DataFrame:
    """Logged events that can update a state row (entity and type known)."""
    return log.where(F.col("entity_id").isNotNull() & F.col("event_type").isNotNull())


def cursor_advance(events: DataFrame, cursor: int | None = None) -> DataFrame:
    """One row: the greater of ``cursor`` and the batch's highest ``seq``, rejected rows included."""
    old: Column = F.lit(cursor).cast("bigint")
    return events.agg(F.greatest(F.max("seq"), old).alias("cursor"))
