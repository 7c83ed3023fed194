"""How owners and discrepancies develop from one stored version to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedrecon import schemas
from feedrecon.operators import reconcile as rec

DISCREPANCY_KEY = ("entity_id", "nr", "level_code", "diff_type")
OPENED = "opened"
CLOSED = "closed"


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The distinct rows that only one of two versions of a table holds, nulls equal, with their ``change``.

    'opened' are those of ``after``, 'closed' those of ``before``. Both are read once, in one aggregation.
    """
    sides = before.withColumn("_new", F.lit(False)).unionByName(after.withColumn("_new", F.lit(True)))
    held = sides.groupBy(*before.columns).agg(F.min("_new").alias("_least"), F.max("_new").alias("_most"))
    return held.where(F.col("_least") == F.col("_most")).select(*before.columns, F.when(F.col("_least"), OPENED).otherwise(CLOSED).alias("change"))


def owner_changes(versions: DataFrame) -> DataFrame:
    """Owners that appear, vanish, or gain or lose a level between consecutive record versions of a property.

    Versions are ordered by ``fetched_at``, then ``version_id``; a property's
    first version gives no rows. Only ids and times are sorted per property,
    and the owners are compared per version, so a property with very many
    versions doesn't gather its records in one task.
    """
    in_order = Window.partitionBy("entity_id").orderBy("fetched_at", "version_id")
    step = F.struct("version_id", "entity_id", F.lag("fetched_at").over(in_order).alias("previous_fetched_at"), "fetched_at")
    steps = versions.select("entity_id", "version_id", "fetched_at").select("version_id", "entity_id", "fetched_at", step.alias("step"))
    steps = steps.withColumn("next_step", F.lead("step").over(in_order)).select("version_id", "step", "next_step")

    as_states = versions.select(F.col("version_id").alias("entity_id"), "payload", F.lit(schemas.STATUS_SYNCED).alias("status"))
    owners = rec.owner_normalize(as_states).select(F.col("entity_id").alias("version_id"), "nr", "level_code")
    # A version's owners count as the new ones of its own step and as the old ones of the next.
    sides = F.array(F.struct(F.col("step").alias("at"), F.lit(True).alias("new")), F.struct(F.col("next_step").alias("at"), F.lit(False).alias("new")))
    compared = (
        owners.join(steps, "version_id")
        .select("nr", "level_code", F.explode(sides).alias("side"))
        .where("side.at.previous_fetched_at is not null")
        .groupBy("side.at", "nr")
        .agg(
            F.collect_set(F.when(F.col("side.new"), F.col("level_code"))).alias("now"),
            F.collect_set(F.when(~F.col("side.new"), F.col("level_code"))).alias("before"),
        )
    )
    gained = F.transform(F.array_except("now", "before"), lambda level: F.struct(
        level.alias("level_code"), F.when(F.size("before") == 0, "appeared").otherwise("level_gained").alias("change")))
    lost = F.transform(F.array_except("before", "now"), lambda level: F.struct(
        level.alias("level_code"), F.when(F.size("now") == 0, "vanished").otherwise("level_lost").alias("change")))
    return compared.select("at", "nr", F.explode(F.concat(gained, lost)).alias("c")).select(
        "at.entity_id", "at.version_id", "at.previous_fetched_at", "at.fetched_at", "nr", "c.level_code", "c.change"
    )


def discrepancy_age(published: DataFrame) -> DataFrame:
    """Per discrepancy of the latest refresh: for how many refreshes in a row it has been there, and since when.

    The refreshes are numbered backwards from the latest, in a table with one
    row each. A discrepancy's sorted numbers equal their positions for as long
    as no refresh lacks it.
    """
    backwards = Window.orderBy(F.desc("refreshed_at"))
    refreshes = published.select("refreshed_at").distinct().withColumn("back", F.row_number().over(backwards) - 1)
    seen = published.select("refreshed_at", *DISCREPANCY_KEY).join(refreshes, "refreshed_at")
    times = F.array_sort(F.collect_set(F.struct("back", "refreshed_at")))
    unbroken = seen.groupBy(*DISCREPANCY_KEY).agg(times.alias("times")).select(
        *DISCREPANCY_KEY, F.filter("times", lambda time, place: time["back"] == place).alias("times")
    )
    return unbroken.where(F.size("times") > 0).select(
        *DISCREPANCY_KEY, F.size("times").cast("long").alias("refreshes"), F.element_at("times", -1)["refreshed_at"].alias("open_since")
    )
