"""Reading the external owner register.

The register's owner table has wide numeric types (``decimal(19,0)`` ids,
``decimal(5,0)`` level codes) and no key. From a database it is read over
JDBC in parallel ranges of ``id``, and its persons in ranges of ``nr``; from landed files it is read as Parquet,
which Spark splits by file and row group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrecon import schemas


def register_owners_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    num_partitions: int,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """The register's owner table over JDBC, read as ``num_partitions`` parallel ranges of ``id``.

    Without bounds, the id range is asked of the database first with one
    small ``min``/``max`` query. Rows outside the bounds are still read (the
    first and last ranges are open), so the bounds only shape the split.
    """
    props = dict(properties or {})
    if lower_bound is None or upper_bound is None:
        bounds = (
            spark.read.jdbc(url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) b", properties=props).first()
        )
        lower_bound = int(bounds.lo) if bounds.lo is not None else 0
        upper_bound = int(bounds.hi) if bounds.hi is not None else 0
    owners = spark.read.jdbc(
        url,
        table,
        column="id",
        lowerBound=lower_bound,
        upperBound=max(upper_bound, lower_bound + 1),
        numPartitions=num_partitions,
        properties=props,
    )
    return owners.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.REGISTER_OWNERS.fields])


def text_ranges(column: str, bounds: Sequence[str]) -> list[str]:
    """Conditions that split a table by a text column; every row, one with null there too, meets exactly one.

    ``bounds`` must ascend in the database's own order of texts, as those made of digits do in any.
    """
    edges = ["'" + bound.replace("'", "''") + "'" for bound in bounds]
    if not edges:
        return ["1 = 1"]
    between = [f"{column} >= {low} AND {column} < {high}" for low, high in zip(edges, edges[1:])]
    return [f"{column} < {edges[0]} OR {column} IS NULL", *between, f"{column} >= {edges[-1]}"]


def digit_bounds(parts: int) -> list[str]:
    """Bounds that split numbers written as text into ``parts`` ranges by their first four digits."""
    return sorted({f"{10_000 * i // parts:04d}" for i in range(1, parts)})


def register_persons_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    num_partitions: int = 16,
    bounds: Sequence[str] | None = None,
) -> DataFrame:
    """The register's person table over JDBC, with its declared types, read in parallel ranges of ``nr``.

    The ranges split the ids evenly by their first digits; ``bounds`` names other limits, if the ids are not spread evenly.
    """
    ranges = text_ranges("nr", digit_bounds(num_partitions) if bounds is None else bounds)
    persons = spark.read.jdbc(url, table, predicates=ranges, properties=dict(properties or {}))
    return persons.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.REGISTER_PERSONS.fields])
