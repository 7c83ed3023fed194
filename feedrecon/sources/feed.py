"""The change feed as a source: scans past a cursor, and decoding of raw feed pages.

A raw page is the feed service's JSON response ``{"hendelser": [...]}``.
Pages are decoded with an explicit schema; pages with an error status or a
body that is not a JSON object with key ``hendelser`` are quarantined with a
reason instead of failing the job. Each page holds at most one request's
worth of events, so exploding a page keeps tasks bounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedrecon import schemas
from feedrecon.functions import ordered
from feedrecon.operators import log as log_ops

# JSON field names of a feed event and our column names.
FIELD_MAP = (
    ("sekvensnummer", "seq"),
    ("hendelseidentifikator", "event_uuid"),
    ("skatteetatensEiendomsidentifikator", "source_id"),
    ("matrikkelUnikIdentifikator", "entity_id"),
    ("registreringstidspunkt", "registered_at"),
    ("hendelsestype", "event_type"),
    ("kommunenummer", "municipality"),
)

# Events and their fields are read as text, so that a badly typed one doesn't cost its whole page.
PAGES_JSON = T.ArrayType(T.StructType([T.StructField("hendelser", T.ArrayType(T.StringType()))]))
EVENT_JSON = T.StructType([T.StructField(json_name, T.StringType()) for json_name, _ in FIELD_MAP])
STRICT = {"allowSingleQuotes": "false"}

OUTCOME_OK = "ok"
OUTCOME_EMPTY = "empty"
OUTCOME_ERROR = "error"
OUTCOME_CORRUPT = "corrupt"


def feed_scan(events: DataFrame, after_seq: int | None, limit: int | None = None, logged: bool = False) -> DataFrame:
    """Logged events with ``seq > after_seq`` in ``seq`` order, at most ``limit`` of them.

    The cursor is exclusive: an event at ``after_seq`` itself is never
    returned. ``events`` are landed rows reduced here to one per ``seq``, or,
    with ``logged``, rows of the event log already. The cursor filter comes
    first so it reaches the scan; a limit plans as a top-k, not a full sort.
    """
    rows = events if after_seq is None else events.where(F.col("seq") > F.lit(after_seq))
    if not logged:
        rows = log_ops.event_log(rows)
    else:
        rows = rows.where(F.col("seq").isNotNull())
    rows = rows.orderBy("seq")
    return rows.limit(limit) if limit is not None else rows


def local_time(text: Column) -> Column:
    """An ISO date-time text as a local timestamp: a trailing 'Z' or offset is dropped."""
    bare = F.regexp_replace(text, r"(:[0-9.]+)(Z|[+-][0-9]{2}(:?[0-9]{2})?)$", "$1")
    return bare.try_cast("timestamp_ntz")


def page_outcomes(pages: DataFrame) -> DataFrame:
    """Pages with ``outcome`` ('ok', 'empty', 'error', 'corrupt'), ``reason`` and ``items``, each event's JSON text.

    A body is parsed once, as the only element of a list: text after the
    page's closing bracket would otherwise go unnoticed. Only when its list comes out null is the body
    checked again for the key itself, to tell ``{"hendelser": null}``
    (usable, empty) from an object without the key (unusable).
    """
    parsed = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), PAGES_JSON, STRICT)
    with_parse = pages.withColumn("parsed", parsed)
    items = F.get("parsed", F.lit(0))["hendelser"]
    well_formed = F.coalesce(F.size("parsed") == 1, F.lit(False))
    has_key = F.when(items.isNotNull(), F.lit(True)).otherwise(
        F.coalesce(F.array_contains(F.json_object_keys("body"), F.lit("hendelser")), F.lit(False))
    )
    usable = (F.col("http_status") == 200) & well_formed & has_key
    outcome = (
        F.when(F.col("http_status") != 200, F.lit(OUTCOME_ERROR))
        .when(~usable, F.lit(OUTCOME_CORRUPT))
        .when(F.coalesce(F.size(items), F.lit(0)) <= 0, F.lit(OUTCOME_EMPTY))
        .otherwise(F.lit(OUTCOME_OK))
    )
    reason = (
        F.when(F.col("http_status") != 200, F.concat(F.lit("http_status_"), F.col("http_status").cast("string")))
        .when(~usable, F.lit("unparsable_body"))
    )
    return with_parse.select(
        *[c for c in pages.columns if c != "body"],
        outcome.alias("outcome"),
        reason.alias("reason"),
        F.when(usable, items).alias("items"),
    )


def feed_decode(pages: DataFrame) -> DataFrame:
    """One typed event row per list element of every usable page, with ``page_id`` and ``item_pos``.

    A field of the wrong type is null: text where a number belongs, or an object or list where text does.
    """
    usable = page_outcomes(pages).where(F.col("items").isNotNull())
    exploded = usable.select("page_id", F.posexplode("items").alias("item_pos", "item"))
    exploded = exploded.withColumn("e", F.from_json("item", EVENT_JSON, STRICT))
    cols = []
    for json_name, name in FIELD_MAP:
        text = F.col(f"e.{json_name}")
        value = F.when(~text.rlike(r"^[\[{]"), text)
        typed = local_time(value) if name == "registered_at" else value.try_cast(schemas.LANDED_EVENT[name].dataType)
        cols.append(typed.alias(name))
    return exploded.select("page_id", F.col("item_pos").cast("int"), *cols)


def page_quarantine(pages: DataFrame) -> DataFrame:
    """Pages that cannot be used: their ``page_id``, status and reason."""
    return page_outcomes(pages).where(F.col("reason").isNotNull()).select(
        "page_id", "after_seq", "fetched_at", "http_status", "reason"
    )


def first_occurrences(decoded: DataFrame) -> DataFrame:
    """One event per non-null ``seq``: its first occurrence by page, then list position."""
    fields = [name for _, name in FIELD_MAP if name != "seq"]
    first = F.min(F.struct("page_id", "item_pos", *fields)).alias("f")
    return (
        decoded.where(F.col("seq").isNotNull())
        .groupBy("seq")
        .agg(first)
        .select("seq", *[F.col(f"f.{c}").alias(c) for c in fields], F.col("f.page_id").alias("page_id"))
    )


def assign_pages(log: DataFrame, page_size: int, bucket_size: int = 1 << 16) -> DataFrame:
    """Each logged ``seq`` with ``page``: the 1-based page a paged reader from an unset cursor reads it in.

    The page follows from the seq's rank in the log, which is counted over
    ranges of ``bucket_size`` seqs (:mod:`feedrecon.functions.ordered`).
    """
    seqs = log.select("seq", F.lit(1).cast("bigint").alias("events")).where(F.col("seq").isNotNull())
    ranked = ordered.before_each(seqs, "seq", "events", F.sum, ordered.add_counts, bucket_size)
    page = F.floor(F.coalesce(F.col(ordered.BEFORE), F.lit(0)) / F.lit(page_size)) + 1
    return ranked.select("seq", page.cast("bigint").alias("page"))


def page_cursors(paged: DataFrame) -> DataFrame:
    """Per page: the cursor saved after reading it (its highest ``seq``) and its event count."""
    return paged.groupBy("page").agg(F.max("seq").alias("cursor"), F.count("*").alias("events"))
