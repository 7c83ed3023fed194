"""Column expressions over the owners inside a property record."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedrecon import schemas


def owner_id(person: Column, id_priority: Sequence[str] = schemas.ID_PRIORITY) -> Column:
    """The first non-null id field of an owner; an empty string counts as an id."""
    return F.coalesce(*[person.getField(name) for name in id_priority])


def owner_id_kind(person: Column, id_priority: Sequence[str] = schemas.ID_PRIORITY) -> Column:
    """The name of the id field that :func:`owner_id` took."""
    expr = None
    for name in id_priority:
        test = person.getField(name).isNotNull()
        expr = F.when(test, F.lit(name)) if expr is None else expr.when(test, F.lit(name))
    return expr


def level_code(level_name: Column, level_codes: Mapping[str, int] = schemas.LEVEL_CODES) -> Column:
    """The register's numeric code of an ownership level name; null when unmapped."""
    expr = None
    for name, code in level_codes.items():
        test = level_name == F.lit(name)
        value = F.lit(code).cast("int")
        expr = F.when(test, value) if expr is None else expr.when(test, value)
    return expr


def compared_parts(owners: Column) -> Column:
    """The owners of a record with only their ids and ownership level, which is all that the reconciliation compares."""
    return F.transform(
        owners,
        lambda o: F.struct(
            o["personidentifikator"].alias("personidentifikator"),
            F.struct(o["eierforhold"]["eiernivaa"].alias("eiernivaa")).alias("eierforhold"),
        ),
    )
