"""Column expressions over change-feed events and state rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedrecon import schemas

# Reject reasons of event triage, in the order they are checked.
REJECT_NULL_SEQ = "null_seq"
REJECT_NULL_ENTITY = "null_entity_id"
REJECT_NULL_TYPE = "null_event_type"


def reject_reason(seq: str = "seq", entity_id: str = "entity_id", event_type: str = "event_type") -> Column:
    """The first reason an event cannot update the state table, or null."""
    return (
        F.when(F.col(seq).isNull(), F.lit(REJECT_NULL_SEQ))
        .when(F.col(entity_id).isNull(), F.lit(REJECT_NULL_ENTITY))
        .when(F.col(event_type).isNull(), F.lit(REJECT_NULL_TYPE))
    )


def status_for_event(event_type: Column) -> Column:
    """State status an applied event gives: deleted for 'slettet', else pending."""
    return F.when(event_type == F.lit(schemas.EVENT_DELETED), F.lit(schemas.STATUS_DELETED)).otherwise(
        F.lit(schemas.STATUS_PENDING)
    )


def event_struct(prefix: str = "") -> Column:
    """The seven event fields packed as the state table's ``event`` struct."""
    return F.struct(*[F.col(f"{prefix}{name}").alias(name) for name in schemas.EVENT_FIELDS])


def type_or_unknown(event_type: Column) -> Column:
    """An event type, with a missing one shown as 'ukjent'."""
    return F.coalesce(event_type, F.lit(schemas.UNKNOWN_TYPE))


def municipality_problem(municipality: Column) -> Column:
    """'missing' for a null code, 'malformed' unless exactly four ASCII digits, else null."""
    return F.when(municipality.isNull(), F.lit("missing")).when(
        ~municipality.rlike(r"^[0-9]{4}\z"), F.lit("malformed")
    )


def iso_local_text(ts: Column) -> Column:
    """A local timestamp as 'YYYY-MM-DDTHH:MM:SS', plus '.ffffff' when the fraction is not zero.

    A null timestamp gives an empty string.
    """
    # Through text, as date_format would move times that the session's zone skips.
    text = F.replace(ts.cast("timestamp_ntz").cast("string"), F.lit(" "), F.lit("T"))
    whole = F.substring(text, 1, 19)
    fraction = F.rpad(F.substring(text, 21, 6), 6, "0")
    return F.when(ts.isNull(), F.lit("")).when(
        fraction == F.lit("000000"), whole
    ).otherwise(F.concat(whole, F.lit("."), fraction))


def flat_state_columns() -> list[Column]:
    """The flat columns of a state row: key, stored event fields, status and record id."""
    return [
        F.col("entity_id"),
        *[F.col(f"event.{name}").alias(name) for name in schemas.EVENT_FIELDS if name != "entity_id"],
        F.col("status"),
        F.col("comment"),
        F.col("updated_at"),
        F.col("payload.hendelsesidentifikator").alias("payload_uuid"),
    ]
