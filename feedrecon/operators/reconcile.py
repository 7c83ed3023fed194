"""Owner reconciliation between stored property records and the external register.

The chain: flatten the owners of every non-deleted record
(:func:`owner_normalize`), drop serial-number owners
(:func:`comparable_owners`), take the register's owners of level 18 and up
(:func:`register_owner_snapshot`), diff both ways on
``(entity_id, nr, level_code)`` with nulls equal (:func:`symmetric_diff`),
keep a missing owner only if the register knows its id as a real person
(:func:`known_party_filter`), label rows with person classes
(:func:`party_class_attach`), and hide properties updated within the grace
period (:func:`grace_filter`).

Plan shape: the diff is a single aggregation on its key over both sides
tagged and unioned (one shuffle, instead of two anti-joins). Class labels and
the known-party test come from one per-``nr`` aggregate of the person
snapshot, joined once; that aggregate holds at most one entry per distinct
class of an id, so it stays small per key even for an id that owns a large
share of all properties. Nothing is broadcast by force: adaptive execution
broadcasts a side only when its measured size is under the threshold.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrecon import schemas
from feedrecon.functions import owners as ow
from feedrecon.functions.clock import local_timestamp
from feedrecon.functions.keys import join_spread

DIFF_KEY = ("entity_id", "nr", "level_code")


def owner_normalize(
    docs: DataFrame,
    id_priority: Sequence[str] = schemas.ID_PRIORITY,
    level_codes: Mapping[str, int] = schemas.LEVEL_CODES,
) -> DataFrame:
    """Distinct ``(entity_id, nr, level_code, id_kind)`` of the owners of non-deleted records.

    Pending and failed rows take part with the record they still store. The
    owner id is the first non-null id field; owners without an id, with an
    unmapped level or flagged as unknown holders are dropped.
    """
    person = F.col("o.personidentifikator")
    flat = (
        docs.where(F.col("status") != F.lit(schemas.STATUS_DELETED))
        .where(F.col("payload").isNotNull())
        .select("entity_id", F.explode("payload.eieropplysninger").alias("o"))
        .select(
            "entity_id",
            ow.owner_id(person, id_priority).alias("nr"),
            ow.level_code(F.col("o.eierforhold.eiernivaa"), level_codes).alias("level_code"),
            ow.owner_id_kind(person, id_priority).alias("id_kind"),
            person.getField("ukjentRettighetshaver").alias("unknown_holder"),
        )
    )
    return (
        flat.where(F.col("nr").isNotNull() & F.col("level_code").isNotNull())
        .where(~F.coalesce(F.col("unknown_holder"), F.lit(False)))
        .select("entity_id", "nr", "level_code", "id_kind")
        .distinct()
    )


def comparable_owners(normalized: DataFrame, skip_kinds: Sequence[str] = (schemas.SERIAL_ID_KIND,)) -> DataFrame:
    """Normalised owners without the id kinds the register never stores, distinct on the diff key."""
    return normalized.where(~F.col("id_kind").isin(*skip_kinds)).select(*DIFF_KEY).distinct()


def register_scan_typed(owners: DataFrame) -> DataFrame:
    """Register owner rows with typed columns: 64-bit ``entity_id`` and integer ``level_code``.

    Casts are exact: an id outside the 64-bit range is an error, not a null.
    """
    return owners.select(
        F.col("id").cast("bigint").alias("entity_id"),
        F.col("class").alias("person_class"),
        F.col("eierforholdkodeid").cast("int").alias("level_code"),
        F.col("nr"),
    )


def register_owner_snapshot(owners: DataFrame, min_code: int = schemas.MIN_REGISTER_LEVEL) -> DataFrame:
    """Distinct ``(entity_id, nr, level_code)`` of register owners with a code of ``min_code`` or more.

    The filter is on the register's own column, so it reaches the scan.
    """
    return (
        owners.where(F.col("eierforholdkodeid") >= F.lit(min_code))
        .select(
            F.col("id").cast("bigint").alias("entity_id"),
            F.col("nr"),
            F.col("eierforholdkodeid").cast("int").alias("level_code"),
        )
        .distinct()
    )


def register_person_snapshot(persons: DataFrame) -> DataFrame:
    """Distinct ``(person_class, nr)``; one id may have several classes."""
    return persons.select(F.col("class").alias("person_class"), "nr").distinct()


def symmetric_diff(source: DataFrame, register: DataFrame) -> DataFrame:
    """Rows on one side only, tagged 'missing_in_…' (source only) or 'extra_in_…' (register only).

    Both inputs are ``(entity_id, nr, level_code)``. Grouping treats nulls as
    equal, as a set difference does. One aggregation over the union replaces
    two anti-joins, so each input is shuffled once.
    """
    tagged = source.select(*DIFF_KEY, F.lit(1).alias("src"), F.lit(0).alias("reg")).unionByName(
        register.select(*DIFF_KEY, F.lit(0).alias("src"), F.lit(1).alias("reg"))
    )
    sides = tagged.groupBy(*DIFF_KEY).agg(F.max("src").alias("in_src"), F.max("reg").alias("in_reg"))
    return sides.where(F.col("in_src") + F.col("in_reg") == 1).select(
        *DIFF_KEY,
        F.when(F.col("in_src") == 1, F.lit(schemas.DIFF_MISSING)).otherwise(F.lit(schemas.DIFF_EXTRA)).alias("diff_type"),
    )


def missing_in_register(source: DataFrame, register: DataFrame) -> DataFrame:
    """Source owners absent from the register (set difference, nulls equal)."""
    return source.select(*DIFF_KEY).subtract(register.select(*DIFF_KEY)).withColumn(
        "diff_type", F.lit(schemas.DIFF_MISSING)
    )


def extra_in_register(source: DataFrame, register: DataFrame) -> DataFrame:
    """Register owners absent from the source (set difference, nulls equal)."""
    return register.select(*DIFF_KEY).subtract(source.select(*DIFF_KEY)).withColumn(
        "diff_type", F.lit(schemas.DIFF_EXTRA)
    )


def person_classes(person_snapshot: DataFrame, other_class: str = schemas.CLASS_OTHER) -> DataFrame:
    """Per non-null ``nr``: its distinct classes (a null class kept as an entry) and whether it is known.

    ``known`` is true when some class is non-null and not ``other_class``.
    """
    return (
        person_snapshot.where(F.col("nr").isNotNull())
        .groupBy("nr")
        .agg(
            F.collect_set(F.struct("person_class")).alias("classes"),
            F.max(F.col("person_class").isNotNull() & (F.col("person_class") != F.lit(other_class))).alias("known"),
        )
    )


def _diff_row_spread() -> Column:
    """Distinguishes diff rows that share a null ``nr`` (the rest of their key differs)."""
    return F.xxhash64("entity_id", "level_code", "diff_type")


def _join_on_nr(diff: DataFrame, per_nr: DataFrame) -> DataFrame:
    right = per_nr.withColumnRenamed("nr", "p_nr")
    return join_spread(diff, right, F.col("nr"), F.col("p_nr"), _diff_row_spread(), "left").drop("p_nr")


def known_party_filter(diff: DataFrame, person_snapshot: DataFrame, other_class: str = schemas.CLASS_OTHER) -> DataFrame:
    """Every extra row, and the missing rows whose ``nr`` the register knows as a non-other person."""
    known = person_classes(person_snapshot, other_class).where(F.col("known")).select("nr", F.lit(True).alias("k"))
    return (
        _join_on_nr(diff, known)
        .where((F.col("diff_type") == F.lit(schemas.DIFF_EXTRA)) | F.col("k").isNotNull())
        .select(*DIFF_KEY, "diff_type")
    )


def party_class_attach(diff: DataFrame, person_snapshot: DataFrame) -> DataFrame:
    """One row per distinct class of the row's ``nr`` (null class included); unmatched rows get a null class."""
    classes = person_classes(person_snapshot).select("nr", "classes")
    return (
        _join_on_nr(diff, classes)
        .select(*DIFF_KEY, "diff_type", F.explode_outer("classes").alias("c"))
        .select(*DIFF_KEY, "diff_type", F.col("c.person_class").alias("person_class"))
    )


def filter_and_label(diff: DataFrame, person_snapshot: DataFrame, other_class: str = schemas.CLASS_OTHER) -> DataFrame:
    """:func:`known_party_filter` then :func:`party_class_attach`, with a single join on ``nr``."""
    classes = person_classes(person_snapshot, other_class)
    return (
        _join_on_nr(diff, classes)
        .where((F.col("diff_type") == F.lit(schemas.DIFF_EXTRA)) | F.coalesce(F.col("known"), F.lit(False)))
        .select(*DIFF_KEY, "diff_type", F.explode_outer("classes").alias("c"))
        .select(*DIFF_KEY, "diff_type", F.col("c.person_class").alias("person_class"))
    )


def reconcile(
    docs: DataFrame,
    owners: DataFrame,
    persons: DataFrame,
    with_class: bool = True,
    id_priority: Sequence[str] = schemas.ID_PRIORITY,
    level_codes: Mapping[str, int] = schemas.LEVEL_CODES,
    skip_kinds: Sequence[str] = (schemas.SERIAL_ID_KIND,),
    min_code: int = schemas.MIN_REGISTER_LEVEL,
) -> DataFrame:
    """The owner discrepancy table.

    With ``with_class`` (the default): ``(entity_id, nr, level_code,
    diff_type, person_class)`` after the known-party filter. Without it: the
    earlier four-column table, every difference and no filter.
    """
    source = comparable_owners(owner_normalize(docs, id_priority, level_codes), skip_kinds)
    register = register_owner_snapshot(owners, min_code)
    diff = symmetric_diff(source, register)
    if not with_class:
        return diff
    return filter_and_label(diff, register_person_snapshot(persons))


def correct_register(register: DataFrame, discrepancies: DataFrame) -> DataFrame:
    """What putting ``discrepancies`` right makes of the register's owners: each with its ``action``.

    A missing owner is 'added', an extra one 'removed', all others are 'kept'. Rows are distinct on the diff key, nulls
    equal. Correcting again changes nothing: an owner that is there is not added, one that is gone not removed.
    """
    column = lambda name: F.col("diff_type") == F.lit(name)
    sides = register.select(*DIFF_KEY, F.lit(True).alias("held"), F.lit(False).alias("add"), F.lit(False).alias("drop")).unionByName(
        discrepancies.select(*DIFF_KEY, F.lit(False).alias("held"), column(schemas.DIFF_MISSING).alias("add"), column(schemas.DIFF_EXTRA).alias("drop"))
    )
    merged = sides.groupBy(*DIFF_KEY).agg(*(F.max(name).alias(name) for name in ("held", "add", "drop")))
    action = F.when(~F.col("held"), "added").when(F.col("drop"), "removed").otherwise("kept")
    return merged.where("held or add").select(*DIFF_KEY, action.alias("action"))


def _as_of(as_of: dt.datetime | Column) -> Column:
    return local_timestamp(as_of)


def grace_filter(
    disc: DataFrame, docs: DataFrame, as_of: dt.datetime | Column, grace: str = "1 day"
) -> DataFrame:
    """Discrepancies whose property has no state row or was last updated before ``as_of - grace``.

    The test is strict: a row updated exactly ``grace`` before ``as_of`` is
    hidden. Adds the state row's ``updated_at`` (null without one).
    """
    cutoff = _as_of(as_of) - F.expr(f"INTERVAL {grace}")
    state = docs.select(F.col("entity_id").alias("s_entity_id"), "updated_at")
    # Rows without a property id (register rows with a null id) are spread by the rest of their key.
    spread = F.xxhash64(*[c for c in disc.columns if c != "entity_id"])
    joined = join_spread(disc, state, F.col("entity_id"), F.col("s_entity_id"), spread, "left")
    return joined.where(F.col("updated_at").isNull() | (F.col("updated_at") < cutoff)).select(*disc.columns, "updated_at")


def discrepancy_count(disc: DataFrame, docs: DataFrame, as_of: dt.datetime | Column, grace: str = "1 day") -> DataFrame:
    """One row: the number of discrepancies past the grace period."""
    return grace_filter(disc, docs, as_of, grace).agg(F.count("*").alias("discrepancies"))
