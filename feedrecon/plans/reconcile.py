"""Reconciliation jobs: owner discrepancies between the stored records and the external register.

The building blocks run over ``property_state`` as it stands;
:func:`refresh_discrepancies` runs over the state after ingestion and
enrichment and publishes the snapshots it builds as one new version.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedrecon import schemas
from feedrecon.functions import pseudonyms
from feedrecon.functions.keys import join_spread
from feedrecon.operators import history
from feedrecon.operators import reconcile as rec
from feedrecon.plans import enrich, versions
from feedrecon.session import new_run_dir
from feedrecon.sources import sinks
from feedrecon.sources import tables as tb

# Clock of the grace-period reports over the stored state.
STATE_AS_OF = datetime(2023, 5, 27)
# Clock of the correction export over the enriched state.
EXPORT_AS_OF = datetime(2024, 1, 14)

DISCREPANCY = versions.DISCREPANCY


def _sides(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    source = rec.comparable_owners(rec.owner_normalize(tb.property_state(spark, tables_dir)))
    register = rec.register_owner_snapshot(tb.register_owners(spark, tables_dir))
    return source, register


def owner_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct owners of every non-deleted stored record, with level code and id kind."""
    return rec.owner_normalize(tb.property_state(spark, tables_dir))


def comparable_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised owners without serial-number ids, on the diff key."""
    return rec.comparable_owners(rec.owner_normalize(tb.property_state(spark, tables_dir)))


def owner_change_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner changes between consecutive stored records, which explain discrepancies that settle by themselves."""
    return history.owner_changes(tb.read_table(spark, tables_dir, "record_versions"))


def discrepancy_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each open discrepancy has lasted, to tell lasting differences from passing ones."""
    return history.discrepancy_age(tb.read_table(spark, tables_dir, "discrepancy_versions"))


def register_owner_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct register owners of level code 18 and above."""
    return rec.register_owner_snapshot(tb.register_owners(spark, tables_dir))


def register_person_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct register persons ``(person_class, nr)``."""
    return rec.register_person_snapshot(tb.register_persons(spark, tables_dir))


def register_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every register owner row, typed, repeats kept."""
    return rec.register_scan_typed(tb.register_owners(spark, tables_dir))


def missing_in_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owners in the records that the register lacks."""
    return rec.missing_in_register(*_sides(spark, tables_dir))


def extra_in_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owners in the register that the records lack."""
    return rec.extra_in_register(*_sides(spark, tables_dir))


def symmetric_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both directions of the owner difference, from one aggregation."""
    return rec.symmetric_diff(*_sides(spark, tables_dir))


def reconcile_four_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The discrepancy table without person classes or the known-party filter."""
    return rec.reconcile(
        tb.property_state(spark, tables_dir), tb.register_owners(spark, tables_dir), None, with_class=False
    )


def known_party_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every extra owner, and missing owners the register knows as a real person."""
    persons = rec.register_person_snapshot(tb.register_persons(spark, tables_dir))
    return rec.known_party_filter(rec.symmetric_diff(*_sides(spark, tables_dir)), persons)


def party_class_attach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known-party-filtered discrepancies, one row per person class of the owner id."""
    persons = rec.register_person_snapshot(tb.register_persons(spark, tables_dir))
    return rec.party_class_attach(rec.known_party_filter(rec.symmetric_diff(*_sides(spark, tables_dir)), persons), persons)


def reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The owner discrepancy table over the stored state, labelled with person classes."""
    return rec.reconcile(
        tb.property_state(spark, tables_dir),
        tb.register_owners(spark, tables_dir),
        tb.register_persons(spark, tables_dir),
    )


def grace_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discrepancies whose property was not updated in the day before 2023-05-27."""
    state = tb.property_state(spark, tables_dir)
    return rec.grace_filter(reconcile(spark, tables_dir), state, STATE_AS_OF)


def discrepancy_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of discrepancies past the grace period, as one row."""
    return grace_filter(spark, tables_dir).agg(F.count("*").alias("discrepancies"))


def discrepancies_by_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discrepancies past grace per municipality of the stored event and direction."""
    past = grace_filter(spark, tables_dir)
    places = tb.property_state(spark, tables_dir).select(
        F.col("entity_id").alias("s_entity_id"), F.col("event.municipality").alias("municipality")
    )
    spread = F.xxhash64("nr", "level_code", "diff_type", "person_class")
    return (
        join_spread(past, places, F.col("entity_id"), F.col("s_entity_id"), spread, "left")
        .groupBy("municipality", "diff_type")
        .agg(F.count("*").alias("rows"), F.countDistinct("entity_id").alias("entities"))
    )


def level_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owners on both sides of a property at different level codes."""
    source, register = _sides(spark, tables_dir)
    diff = rec.symmetric_diff(source, register).where(F.col("nr").isNotNull())
    missing = diff.where(F.col("diff_type") == schemas.DIFF_MISSING).select(
        "entity_id", "nr", F.col("level_code").alias("record_level")
    )
    extra = diff.where(F.col("diff_type") == schemas.DIFF_EXTRA).select(
        "entity_id", "nr", F.col("level_code").alias("register_level")
    )
    return missing.join(extra, ["entity_id", "nr"], "inner")


def register_only_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Properties with register owners but no state row."""
    snapshot = rec.register_owner_snapshot(tb.register_owners(spark, tables_dir))
    known = tb.property_state(spark, tables_dir).select(F.col("entity_id").alias("s_entity_id"))
    spread = F.xxhash64("nr", "level_code")
    return (
        join_spread(snapshot, known, F.col("entity_id"), F.col("s_entity_id"), spread, "left_anti")
        .groupBy("entity_id")
        .agg(F.count("*").alias("owners"), F.count_if(F.col("nr").isNull()).alias("null_nr_owners"))
    )


def deleted_with_register_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deleted properties that still have owners in the register."""
    snapshot = rec.register_owner_snapshot(tb.register_owners(spark, tables_dir))
    per_entity = snapshot.groupBy("entity_id").agg(F.count("*").alias("owners"))
    deleted = tb.property_state(spark, tables_dir).where(F.col("status") == schemas.STATUS_DELETED)
    return deleted.join(per_entity, "entity_id", "inner").select(
        "entity_id", "owners", F.col("updated_at").alias("deleted_at")
    )


def register_class_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner ids the person register lists under two or more classes."""
    snapshot = rec.register_person_snapshot(tb.register_persons(spark, tables_dir))
    return (
        snapshot.where(F.col("nr").isNotNull())
        .groupBy("nr")
        .agg(
            F.count("person_class").alias("classes"),
            F.max(F.col("person_class") == F.lit(schemas.CLASS_OTHER)).alias("has_other"),
            F.max(F.col("person_class").isNull()).alias("has_null"),
        )
        .where(F.col("classes") >= 2)
        .select("nr", "classes", F.coalesce("has_other", F.lit(False)).alias("has_other"), "has_null")
    )


def register_repeated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register owner rows that occur more than once, with their number of copies."""
    owners = tb.register_owners(spark, tables_dir)
    return (
        owners.groupBy("id", "class", "eierforholdkodeid", "nr")
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )


def top_owners(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` owner ids holding the most properties in the stored records."""
    owners = rec.owner_normalize(tb.property_state(spark, tables_dir))
    per_nr = owners.groupBy("nr").agg(F.countDistinct("entity_id").alias("properties"))
    top = per_nr.orderBy(F.desc("properties"), F.asc("nr")).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("properties"), F.asc("nr"))).cast("int").alias("rank"),
        "nr",
        "properties",
    )


def refresh_discrepancies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the person snapshot, owner snapshot and discrepancy table over the enriched state.

    They are written in that order as a new version and published together,
    so readers of the previous version see it unchanged until the new one is
    complete. Returns the published discrepancy table.
    """
    root = new_run_dir(spark, "refresh_discrepancies")
    state = enrich.written_enriched_state(spark, tables_dir, root)
    return versions.publish_discrepancies(spark, state, *versions.register_snapshots(spark, tables_dir), f"{root}/snapshots")


def _past_grace(spark: SparkSession, tables_dir: str, root: str) -> tuple[DataFrame, DataFrame]:
    """The enriched state, and its discrepancies past the grace period, both as written under ``root``."""
    state = enrich.written_enriched_state(spark, tables_dir, root)
    table = versions.publish_discrepancies(spark, state, *versions.register_snapshots(spark, tables_dir), f"{root}/snapshots")
    past = rec.grace_filter(table, state, EXPORT_AS_OF).select(*DISCREPANCY, "updated_at")
    past.write.mode("errorifexists").parquet(f"{root}/past_grace")
    return state, spark.read.schema(past.schema).parquet(f"{root}/past_grace")


def export_patch_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the refreshed discrepancies past the one-day grace period as CSV with a header.

    The export carries each property's last update time (empty without a
    state row). Returns the exported rows.
    """
    root = new_run_dir(spark, "export_patch_file")
    _, past = _past_grace(spark, tables_dir, root)
    sinks.write_csv_export(past, f"{root}/export")
    return past


def preview_register_correction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the register's owners would be once the exported discrepancies are put right; the register stays as it is.

    The corrected register is compared with the same records again and the result published as the next version, which
    shows what the correction would leave open: only what the grace period has held back.
    """
    root = new_run_dir(spark, "preview_register_correction")
    state, past = _past_grace(spark, tables_dir, root)
    preview = rec.correct_register(sinks.read_published(spark, f"{root}/snapshots", "register_owners"), past)
    preview.write.mode("errorifexists").parquet(f"{root}/preview")
    preview = spark.read.schema(preview.schema).parquet(f"{root}/preview")
    corrected = preview.where("action <> 'removed'").drop("action")
    versions.update_discrepancies(spark, state, spark.createDataFrame([], "entity_id long"), f"{root}/snapshots", register=corrected)
    return preview


def pseudonymised_copy(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """The discrepancies of a copy of the records and the register that holds no owner id, only pseudonyms.

    The copy's three tables are written to a new folder, to be studied in place of the originals. Ids are replaced row by
    row, with nothing to look up. Without a ``secret`` of the caller's own, one is made up and forgotten.
    """
    spark.conf.set(pseudonyms.REDACTION, pseudonyms.SECRET_TEXT)
    secret, root = secret or pseudonyms.new_secret(), new_run_dir(spark, "pseudonymised_copy")
    owners = pseudonyms.pseudonymise_owners(F.col("payload.eieropplysninger"), secret)
    # A missing record stays missing.
    records = F.when(F.col("payload").isNotNull(), F.col("payload").withField("eieropplysninger", owners))
    copies = {
        "property_state": tb.property_state(spark, tables_dir).withColumn("payload", records),
        **{name: tb.read_table(spark, tables_dir, name).withColumn("nr", pseudonyms.pseudonym(F.col("nr"), secret)) for name in ("register_owners", "register_persons")},
    }
    for name, copy in copies.items():
        copy.write.mode("errorifexists").parquet(tb.table_path(root, name))
    return reconcile(spark, root)


# Reference SQL (DuckDB) for the reconciliation jobs, over the landed tables.


REGISTER_PERSON_SNAPSHOT_SQL = "SELECT DISTINCT class AS person_class, nr FROM register_persons"
REGISTER_SCAN_SQL = """SELECT CAST(id AS BIGINT) AS entity_id, class AS person_class,
       CAST(eierforholdkodeid AS INTEGER) AS level_code, nr FROM register_owners"""
REGISTER_CLASS_CONFLICTS_SQL = """WITH persons AS (SELECT DISTINCT class AS person_class, nr FROM register_persons)
SELECT nr, count(person_class) AS classes,
       coalesce(bool_or(person_class = 'AnnenPerson'), false) AS has_other,
       bool_or(person_class IS NULL) AS has_null
FROM persons WHERE nr IS NOT NULL GROUP BY nr HAVING count(person_class) >= 2"""
REGISTER_REPEATED_ROWS_SQL = """SELECT id, class, eierforholdkodeid, nr, count(*) AS copies
FROM register_owners GROUP BY ALL HAVING count(*) > 1"""
