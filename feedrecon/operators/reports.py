"""Operating reports over the event log, the state table and the call log.

All are aggregations that Spark computes partially on each partition and
combines after one shuffle on the report's key (or none, for one-row
figures). Where an order over the whole feed matters (``late_events``) the
order is split into bounded ranges instead of one global window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedrecon import schemas
from feedrecon.functions import events as ev
from feedrecon.functions import ordered
from feedrecon.functions.clock import local_timestamp, micros_between
from feedrecon.operators import log as log_ops


def _ts(value: dt.datetime | Column) -> Column:
    return local_timestamp(value)


def status_counts(docs: DataFrame, statuses: Sequence[str] = schemas.STATUSES) -> DataFrame:
    """One row per status in ``statuses`` with its number of rows, zero included.

    A single aggregation counts all statuses at once; the one-row result is
    unpivoted, so no join with a list of statuses is needed.
    """
    counts = docs.agg(*[F.count_if(F.col("status") == F.lit(s)).alias(f"c{i}") for i, s in enumerate(statuses)])
    pairs = ", ".join(f"'{s}', c{i}" for i, s in enumerate(statuses))
    return counts.select(F.expr(f"stack({len(statuses)}, {pairs}) AS (status, documents)"))


def backlog_by_status(docs: DataFrame, as_of: dt.datetime | Column, age: str = "7 days") -> DataFrame:
    """Per status: rows, oldest and newest update, and rows older than ``age`` before ``as_of``."""
    cutoff = _ts(as_of) - F.expr(f"INTERVAL {age}")
    return docs.groupBy("status").agg(
        F.count("*").alias("documents"),
        F.min("updated_at").alias("oldest_update"),
        F.max("updated_at").alias("newest_update"),
        F.count_if(F.col("updated_at") < cutoff).alias("older_than_7_days"),
    )


def error_kind(comment: Column) -> Column:
    """Kind of a failed fetch's error text: stop code, missing id, timeout, unknown or other."""
    return (
        F.when(comment.contains("FFE-005"), F.lit("FFE-005"))
        .when(comment.contains("FFE-007"), F.lit("FFE-007"))
        .when(comment == F.lit(schemas.ERROR_MISSING_EVENT_ID), F.lit("missing_event_id"))
        .when(comment.contains("Timeout") | comment.contains("timeout"), F.lit("timeout"))
        .when(comment.isNull() | (comment == F.lit(schemas.ERROR_UNKNOWN)), F.lit("unknown"))
        .otherwise(F.lit("other"))
    )


def fetch_failure_summary(docs: DataFrame) -> DataFrame:
    """Failed rows per kind of error, with the oldest update time."""
    return (
        docs.where(F.col("status") == F.lit(schemas.STATUS_FAILED))
        .groupBy(error_kind(F.col("comment")).alias("error_kind"))
        .agg(F.count("*").alias("documents"), F.min("updated_at").alias("oldest_update"))
    )


def event_type_counts(log: DataFrame) -> DataFrame:
    """Logged events per type, a missing type counted as 'ukjent'."""
    return log.groupBy(ev.type_or_unknown(F.col("event_type")).alias("event_type")).agg(F.count("*").alias("events"))


def feed_summary(log: DataFrame) -> DataFrame:
    """Count, first, last and next ``seq`` of the log (next is 1 for an empty log)."""
    return log.agg(
        F.count("*").alias("events"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.coalesce(F.max("seq") + 1, F.lit(1).cast("bigint")).alias("next_seq"),
    )


def recent_events(log: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest logged events, newest first, with those lacking an id dropped after the cut.

    The cut is a top-k; ``rank`` is numbered over the ``n`` rows only.
    """
    top = log.orderBy(F.desc("seq")).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("seq"))).cast("int"))
    return ranked.where(F.col("event_uuid").isNotNull()).select(
        "rank",
        "seq",
        "event_uuid",
        "entity_id",
        ev.type_or_unknown(F.col("event_type")).alias("event_type"),
        ev.iso_local_text(F.col("registered_at")).alias("registered_at"),
    )


def daily_event_counts(log: DataFrame) -> DataFrame:
    """Logged events and distinct entities per registration day and type."""
    return log.groupBy(
        F.to_date("registered_at").alias("day"), ev.type_or_unknown(F.col("event_type")).alias("event_type")
    ).agg(F.count("*").alias("events"), F.countDistinct("entity_id").alias("entities"))


def entity_event_history(log: DataFrame) -> DataFrame:
    """Per entity: accepted events by type, first and last ``seq``, and the type of the last."""
    accepted = log_ops.accepted_log(log)
    return accepted.groupBy("entity_id").agg(
        F.count("*").alias("events"),
        F.count_if(F.col("event_type") == F.lit(schemas.EVENT_NEW)).alias("new_events"),
        F.count_if(F.col("event_type") == F.lit(schemas.EVENT_CHANGED)).alias("changed_events"),
        F.count_if(F.col("event_type") == F.lit(schemas.EVENT_DELETED)).alias("deleted_events"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.max_by("event_type", "seq").alias("last_type"),
    )


def event_repeats(landed: DataFrame) -> DataFrame:
    """Seqs landed more than once, and event ids reused by different seqs."""
    fields = F.struct(*schemas.EVENT_FIELDS)
    seqs = (
        landed.where(F.col("seq").isNotNull())
        .groupBy("seq")
        .agg(F.count("*").alias("rows"), F.count_distinct(fields).alias("distinct_values"))
        .where(F.col("rows") > 1)
        .select(F.lit("seq").alias("kind"), F.col("seq").cast("string").alias("id_text"), "rows", "distinct_values")
    )
    uuids = (
        landed.where(F.col("event_uuid").isNotNull())
        .groupBy("event_uuid")
        .agg(F.count("*").alias("rows"), F.count_distinct("seq").alias("distinct_values"))
        .where(F.col("distinct_values") >= 2)
        .select(F.lit("uuid").alias("kind"), F.col("event_uuid").alias("id_text"), "rows", "distinct_values")
    )
    return seqs.unionByName(uuids)


def late_events(log: DataFrame, delay: str = "1 hour", bucket_size: int = 1 << 16) -> DataFrame:
    """Logged events that landed more than ``delay`` after registration, or after a lower ``seq`` registered later.

    "Some lower seq registered later" is a running maximum of
    ``registered_at`` in ``seq`` order, put together from ranges of
    ``bucket_size`` seqs (:mod:`feedrecon.functions.ordered`).
    """
    timed = log.where(F.col("registered_at").isNotNull())
    flagged = ordered.before_each(timed, "seq", "registered_at", F.max, F.greatest, bucket_size)
    out_of_order = F.coalesce(F.col(ordered.BEFORE) > F.col("registered_at"), F.lit(False))
    late = F.col("landed_at") > F.col("registered_at") + F.expr(f"INTERVAL {delay}")
    seconds = F.floor(micros_between(F.col("registered_at"), F.col("landed_at")) / F.lit(1_000_000))
    return flagged.where(late | out_of_order).select(
        "seq",
        "entity_id",
        "registered_at",
        "landed_at",
        seconds.cast("bigint").alias("delay_seconds"),
        out_of_order.alias("out_of_order"),
    )


def invalid_municipality_events(landed: DataFrame) -> DataFrame:
    """Landed rows whose municipality is missing or not exactly four ASCII digits."""
    problem = ev.municipality_problem(F.col("municipality"))
    return landed.select("seq", "entity_id", "municipality", "landed_at", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def start_sequence(log: DataFrame, dates: DataFrame) -> DataFrame:
    """For each date in ``dates`` (column ``day``), the lowest ``seq`` registered on or after it.

    One more row, for the null date, holds the lowest ``seq`` overall. The log is reduced to one
    row per registration day first; each requested date then takes the
    minimum over the days from it on, a suffix minimum over a table with one
    row per calendar day, whose size is bounded by the feed's span in days.
    """
    daily = (
        log.where(F.col("registered_at").isNotNull())
        .groupBy(F.to_date("registered_at").alias("day"))
        .agg(F.min("seq").alias("day_min"))
        .select("day", "day_min", F.lit(False).alias("asked"))
    )
    asked = dates.where(F.col("day").isNotNull()).select("day").distinct().select(
        "day", F.lit(None).cast("bigint").alias("day_min"), F.lit(True).alias("asked")
    )
    suffix = Window.orderBy(F.desc("day"), F.asc("asked")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dated = (
        daily.unionByName(asked)
        .withColumn("start_seq", F.min("day_min").over(suffix))
        .where(F.col("asked"))
        .select("day", "start_seq")
    )
    overall = log.agg(F.min("seq").alias("start_seq")).select(F.lit(None).cast("date").alias("day"), "start_seq")
    return dated.unionByName(overall)


def feed_lag(
    landed: DataFrame, today: dt.date, cursor: int | None = None, cursor_before: dt.datetime | None = None
) -> DataFrame:
    """First ``seq`` registered today (0 if none), the consumer's cursor, and their difference.

    The cursor is given, or taken as the highest ``seq`` registered before
    ``cursor_before``. The lag is negative once the consumer has caught up.
    """
    start = local_timestamp(today)
    if cursor is not None:
        cursor_col = F.lit(cursor).cast("bigint")
    elif cursor_before is not None:
        cursor_col = F.max(F.when(F.col("registered_at") < _ts(cursor_before), F.col("seq")))
    else:
        raise ValueError("give cursor or cursor_before")
    figures = landed.agg(
        F.coalesce(F.min(F.when(F.col("registered_at") >= start, F.col("seq"))), F.lit(0).cast("bigint")).alias(
            "first_today"
        ),
        cursor_col.alias("cursor"),
    )
    return figures.select("first_today", "cursor", (F.col("first_today") - F.col("cursor")).alias("lag"))


# Upper bounds, in milliseconds, of the call-latency buckets.
LATENCY_BOUNDS_MS = (("le_100ms", 100), ("le_500ms", 500), ("le_1s", 1000), ("le_2s", 2000), ("le_5s", 5000))


def fetch_latency_report(attempts: DataFrame) -> DataFrame:
    """Per API, method, status (or 'IO_ERROR') and exception: calls, total time and bucket counts."""
    status = F.coalesce(F.col("http_status").cast("string"), F.lit("IO_ERROR"))
    exception = F.coalesce(F.col("exception"), F.lit(""))
    return attempts.groupBy("api", "method", status.alias("status"), exception.alias("exception")).agg(
        F.count("*").alias("calls"),
        F.sum("elapsed_ms").alias("total_ms"),
        *[F.count_if(F.col("elapsed_ms") <= F.lit(bound)).alias(name) for name, bound in LATENCY_BOUNDS_MS],
    )


def fetch_latency_quantiles(attempts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile latency per API and outcome, exact count and max.

    ``percentile_approx`` keeps a bounded sketch per group, so a group as
    large as a third of all calls costs no more memory than a small one.
    """
    outcome = (
        F.when(F.col("http_status").isNull(), F.lit("io_error"))
        .when(F.col("http_status").between(200, 299), F.lit("ok"))
        .otherwise(F.lit("error"))
    )
    q = F.percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], accuracy)
    return (
        attempts.groupBy("api", outcome.alias("outcome"))
        .agg(F.count("*").alias("calls"), q.alias("q"), F.max("elapsed_ms").alias("max_ms"))
        .select(
            "api",
            "outcome",
            "calls",
            F.col("q")[0].alias("p50_ms"),
            F.col("q")[1].alias("p95_ms"),
            F.col("q")[2].alias("p99_ms"),
            "max_ms",
        )
    )


def payload_mismatches(docs: DataFrame) -> DataFrame:
    """Stored records whose property id or (for synced rows) event id differs from the row's."""
    wrong_entity = ~F.col("payload.identifikator.matrikkelUnikIdentifikator").eqNullSafe(F.col("entity_id"))
    wrong_event = (F.col("status") == F.lit(schemas.STATUS_SYNCED)) & ~F.col(
        "payload.hendelsesidentifikator"
    ).eqNullSafe(F.col("event.event_uuid"))
    return (
        docs.where(F.col("payload").isNotNull())
        .select("entity_id", "status", wrong_entity.alias("wrong_entity"), wrong_event.alias("wrong_event"))
        .where(F.col("wrong_entity") | F.col("wrong_event"))
    )


def payload_owner_rows(docs: DataFrame) -> DataFrame:
    """Every owner of every stored record with all its fields and its 0-based position."""
    exploded = docs.where(F.col("payload").isNotNull()).select(
        "entity_id", F.posexplode("payload.eieropplysninger").alias("owner_pos", "o")
    )
    return exploded.select(
        "entity_id",
        F.col("owner_pos").cast("int"),
        *[F.col(f"o.personidentifikator.{name}").alias(name) for name in schemas.ID_PRIORITY],
        F.col("o.personidentifikator.ukjentRettighetshaver").alias("unknown_holder"),
        F.col("o.erTinglyst").alias("registered"),
        F.col("o.eierforhold.eiernivaa").alias("level_name"),
        F.col("o.eierforhold.eierandel.teller").alias("share_num"),
        F.col("o.eierforhold.eierandel.nevner").alias("share_den"),
        F.col("o.eierforhold.tinglysing.overdragelsesdato").alias("transfer_date"),
        F.col("o.eierforhold.tinglysing.tinglysningsdato").alias("registration_date"),
        F.col("o.eierforhold.tinglysing.omsetningstype").alias("transaction_type"),
    )


def payload_units(docs: DataFrame) -> DataFrame:
    """Buildings and their units from stored records; a building without units gives one row."""
    buildings = docs.where(F.col("payload").isNotNull()).select(
        "entity_id", F.posexplode("payload.eiendomsopplysninger.bygning").alias("building_pos", "b")
    )
    units = buildings.select(
        "entity_id", "building_pos", "b", F.posexplode_outer("b.bruksenheter").alias("unit_pos", "u")
    )
    return units.select(
        "entity_id",
        F.col("building_pos").cast("int"),
        F.col("unit_pos").cast("int"),
        F.col("b.bygningsnummer").alias("building_number"),
        F.col("b.matrikkelUnikIdentifikator").alias("building_id"),
        F.col("u.bruksenhetsnummer").alias("unit_number"),
        F.col("u.matrikkelUnikIdentifikator").alias("unit_id"),
    )


def owner_share_check(docs: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Stored records whose owners' shares do not add up to one whole, or have owners without a share.

    The sum runs over each record's own owner list with array functions, so
    nothing is shuffled. Shares are fractions ``teller / nevner``; an owner
    with a missing part or a zero denominator counts as without a share. The
    total is a double, so it is compared with one within ``tolerance``.
    """
    owners = F.col("payload.eieropplysninger")

    def valid(o: Column) -> Column:
        share = o["eierforhold"]["eierandel"]
        return share["teller"].isNotNull() & share["nevner"].isNotNull() & (share["nevner"] != 0)

    with_share = F.filter(owners, valid)
    total = F.aggregate(
        with_share,
        F.lit(0.0),
        lambda acc, o: acc + o["eierforhold"]["eierandel"]["teller"] / o["eierforhold"]["eierandel"]["nevner"],
    )
    checked = docs.where(F.col("payload").isNotNull() & (F.size(owners) > 0)).select(
        "entity_id",
        "status",
        F.size(owners).cast("bigint").alias("owners"),
        (F.size(owners) - F.size(with_share)).cast("bigint").alias("owners_without_share"),
        total.alias("share_total"),
    )
    issue = F.when(F.col("owners_without_share") > 0, F.lit("owner_without_share")).when(
        F.abs(F.col("share_total") - F.lit(1.0)) > F.lit(tolerance), F.lit("shares_not_whole")
    )
    return checked.withColumn("issue", issue).where(F.col("issue").isNotNull())


# Record service stop codes by HTTP status: a failure carrying one is not retried.
def _stopped(status: Column, body: Column) -> Column:
    return ((status == 403) & body.contains("FFE-005")) | ((status == 404) & body.contains("FFE-007"))


def fetch_retry_outcomes(attempts: DataFrame, max_attempts: int = 3) -> DataFrame:
    """Per API and outcome, the fetches the call log shows and the attempts they used.

    A fetch ends with its final attempt: a success, a failure with a stop
    code, or the last allowed attempt. Classifying final attempts needs no
    grouping by URL or event, so a URL polled very often is no hot key.
    Outcomes: 'success', 'stopped' (stop code), 'timed_out' (last attempt
    failed by a timeout) and 'exhausted' (last attempt failed otherwise).
    """
    status = F.col("http_status")
    body = F.coalesce(F.col("response_body"), F.lit(""))
    ok = status.between(200, 299)
    stopped = _stopped(status, body)
    last = F.col("attempt") >= F.lit(max_attempts)
    timed_out = F.coalesce(F.lower(F.col("exception")).contains("timeout"), F.lit(False)) | (
        F.col("elapsed_ms") >= F.lit(30_000)
    )
    outcome = (
        F.when(ok, F.lit("success"))
        .when(stopped, F.lit("stopped"))
        .when(last & timed_out, F.lit("timed_out"))
        .when(last, F.lit("exhausted"))
    )
    return (
        attempts.withColumn("outcome", outcome)
        .where(F.col("outcome").isNotNull())
        .groupBy("api", "outcome")
        .agg(
            F.count("*").alias("fetches"),
            F.sum("attempt").cast("bigint").alias("attempts"),
            F.max("attempt").cast("int").alias("max_attempt"),
            F.sum("elapsed_ms").alias("final_attempt_ms"),
        )
    )
