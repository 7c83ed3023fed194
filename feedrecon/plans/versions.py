"""The published discrepancy table: refreshed whole, kept up to date from changes, and followed over time.

Every refresh is a version of its own under one root. Beside the discrepancies it keeps what they were made from: the
register's snapshots and all owner differences, those that the known-party filter hides included. With these, an update
compares again only what a change can affect.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrecon import schemas
from feedrecon.functions.owners import compared_parts
from feedrecon.operators import enrich as enrich_ops
from feedrecon.operators import history
from feedrecon.operators import reconcile as rec
from feedrecon.plans import sync
from feedrecon.session import new_run_dir
from feedrecon.sources import sinks
from feedrecon.sources import tables as tb
from feedrecon.sources.store import SyncStore

DISCREPANCY = ("entity_id", "nr", "level_code", "diff_type", "person_class")


def publish_discrepancies(spark: SparkSession, state: DataFrame, register: DataFrame, persons: DataFrame, root: str) -> DataFrame:
    """Compare all of ``state`` with the register and publish the result as a new version; returns the discrepancies.

    ``register`` and ``persons`` are snapshots of the register's owners and persons, from files or a database. The
    tables are written one after another, each from those before as stored, so a version is consistent.
    """
    source = rec.comparable_owners(rec.owner_normalize(state))
    steps = [
        ("register_persons", persons),
        ("register_owners", register),
        ("differences", lambda written: rec.symmetric_diff(source, written["register_owners"])),
        ("discrepancies", lambda written: rec.filter_and_label(written["differences"], written["register_persons"]).select(*DISCREPANCY)),
    ]
    return sinks.publish_snapshots(spark, root, steps)[1]["discrepancies"]


def _marked(rows: DataFrame, keys: DataFrame, name: str, mark: str) -> DataFrame:
    """``rows`` with a flag ``mark``: whether ``keys`` has their value of ``name``, null included.

    Joined on the plain column, the rows lie where a later grouping by it and others needs them.
    """
    hits = keys.select(name).where(F.col(name).isNotNull()).withColumn("_hit", F.lit(True))
    null_hit = keys.where(F.col(name).isNull()).agg(F.count("*") > 0).scalar()
    return rows.join(hits, name, "left").withColumn(mark, F.when(F.col(name).isNull(), null_hit).otherwise(F.col("_hit").isNotNull())).drop("_hit")


def update_discrepancies(
    spark: SparkSession, state: DataFrame, changed: DataFrame, root: str, register: DataFrame | None = None, persons: DataFrame | None = None
) -> DataFrame:
    """Publish a new version of the discrepancies that differs from the last one only where something has changed.

    ``changed`` has the ``entity_id`` of every property whose record or status may have changed since. New snapshots of
    the register's owners or persons are compared with the old ones to find the properties and owner ids they affect;
    without one, that part of the register is as it was. Only the differences of affected properties are computed again,
    and only their discrepancies and those of affected ids are filtered and labelled again; all others are carried over.
    """
    names = ("register_persons", "register_owners", "differences", "discrepancies")
    old = {name: sinks.read_published(spark, root, name) for name in names}

    def affected(written: dict[str, DataFrame]) -> DataFrame:
        moved = [changed.select("entity_id")]
        if register is not None:
            moved.append(history.changes(old["register_owners"], written["register_owners"]).select("entity_id"))
        return reduce(DataFrame.unionByName, moved).distinct()

    def relabelled(written: dict[str, DataFrame]) -> DataFrame:
        if persons is None:
            return spark.createDataFrame([], "nr string")
        return history.changes(old["register_persons"], written["register_persons"]).where("nr is not null").select("nr").distinct()

    def differences(written: dict[str, DataFrame]) -> DataFrame:
        inside = lambda rows: _marked(rows, written["affected_properties"], "entity_id", "hit")
        # Cut by property before its owners are spread out, the state stays where its own rows were put together.
        moved = state.join(written["affected_properties"], "entity_id", "left_semi")
        source = rec.comparable_owners(rec.owner_normalize(moved))
        again = rec.symmetric_diff(source, inside({**old, **written}["register_owners"]).where("hit"))
        return inside(old["differences"]).where("not hit").drop("hit").unionByName(again)

    def discrepancies(written: dict[str, DataFrame]) -> DataFrame:
        def both(rows: DataFrame) -> DataFrame:
            rows = _marked(rows, written["affected_properties"], "entity_id", "moved")
            return rows.withColumn("renamed", F.lit(False)) if persons is None else _marked(rows, written["affected_ids"], "nr", "renamed")

        again = rec.filter_and_label(both(written["differences"]).where("moved or renamed"), {**old, **written}["register_persons"])
        return both(old["discrepancies"]).where("not (moved or renamed)").select(*DISCREPANCY).unionByName(again.select(*DISCREPANCY))

    given = [(name, rows) for name, rows in (("register_persons", persons), ("register_owners", register)) if rows is not None]
    steps = [*given, ("affected_properties", affected), ("affected_ids", relabelled), ("differences", differences), ("discrepancies", discrepancies)]
    return sinks.publish_snapshots(spark, root, steps)[1]["discrepancies"]


def register_snapshots(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The landed register's owners and persons as snapshots."""
    return rec.register_owner_snapshot(tb.register_owners(spark, tables_dir)), rec.register_person_snapshot(tb.register_persons(spark, tables_dir))


def changed_properties(work: sync.BatchWork) -> DataFrame:
    """The ``entity_id`` of every state row that a batch has changed."""
    return reduce(DataFrame.unionByName, [rows.select("entity_id") for rows in work.changes])


def records_by_month(events: DataFrame, pending: DataFrame, payloads: DataFrame) -> DataFrame:
    """The latest record of every event (``event_uuid``, ``fetched_at``, ``payload``), once for each ``month`` that may ask for it.

    A month asks for the records of the ``events`` (event_uuid, month) landed in it, and the first one also for those of the
    state rows that are ``pending`` before.
    """
    first = events.agg(F.min("month").alias("month"))
    waiting = pending.select(F.col("event.event_uuid").alias("event_uuid")).crossJoin(first)
    asked = events.select("event_uuid", "month").unionByName(waiting).where("event_uuid is not null")
    months = asked.groupBy("event_uuid").agg(F.collect_set("month").alias("months"))
    found = enrich_ops.latest_records(payloads).join(months, "event_uuid")
    return found.select("event_uuid", "fetched_at", "payload", F.explode("months").alias("month"))


MONTH_ROW = "month date, events long, synced long, failed long, deleted long, discrepancies long, opened long, closed long"


def replay_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the state and the discrepancies would have developed, had the feed been synced once a month.

    Each month's events, by landing time, are ingested and enriched as a committed batch, and its discrepancy table is
    published as a version of its own, updated from the properties that the month has changed. Opened and closed
    discrepancies are counted per property, owner id, level and direction, the first month's against the state as it was
    before. The fetched records are laid out by month once, so that a month reads only those that it may ask for. Only one
    row of counts per month goes through the driver.
    """
    root = new_run_dir(spark, "replay_by_month")
    state = tb.property_state(spark, tables_dir)
    events = tb.feed_events(spark, tables_dir).withColumn("month", F.trunc("landed_at", "month"))
    records = records_by_month(events, state.where(F.col("status") == schemas.STATUS_PENDING), tb.payloads(spark, tables_dir))
    records.write.partitionBy("month").parquet(f"{root}/records")
    records = spark.read.schema(records.schema).parquet(f"{root}/records")
    store = SyncStore(spark, f"{root}/store", state)
    before = publish_discrepancies(spark, state, *register_snapshots(spark, tables_dir), f"{root}/versions")

    open_now = before.select(*history.DISCREPANCY_KEY).distinct().count()

    owners = compared_parts(F.col("payload.eieropplysninger")).alias("eieropplysninger")
    kept = state.select("entity_id", "payload", "status")  # what the comparison needs of the state, brought forward month by month
    rows = []
    for (first,) in events.select("month").distinct().orderBy("month").collect():
        this_month = F.col("month") == first
        work = sync.ingest_and_enrich_batch(store, events.where(this_month).drop("month"), records.where(this_month).drop("month"))
        kept = SyncStore.newest(kept, None, work.changes, [owners])
        kept.write.parquet(f"{root}/compared/month={first}")
        kept = spark.read.schema(kept.schema).parquet(f"{root}/compared/month={first}")
        after = update_discrepancies(spark, kept, changed_properties(work), f"{root}/versions")
        statuses = {r.status: r["count"] for r in kept.groupBy("status").count().collect()}
        moved = history.changes(before.select(*history.DISCREPANCY_KEY), after.select(*history.DISCREPANCY_KEY))
        opened, closed = moved.agg(F.count_if(F.col("change") == history.OPENED), F.count_if(F.col("change") == history.CLOSED)).first()
        counts = [statuses.get(s, 0) for s in (schemas.STATUS_SYNCED, schemas.STATUS_FAILED, schemas.STATUS_DELETED)]
        logged = store.read_log_rows(work.batch, work.attempt).count()
        open_now += opened - closed
        rows.append((first, logged, *counts, open_now, opened, closed))
        before = after
    return spark.createDataFrame(rows, MONTH_ROW)
