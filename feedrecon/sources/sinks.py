"""Sinks: published snapshot versions and the CSV correction export."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

# Timestamps in exports: local time with microseconds.
CSV_TIMESTAMP = "yyyy-MM-dd HH:mm:ss.SSSSSS"

PUBLISHED = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("published_at", T.TimestampNTZType()),
        T.StructField("tables", T.ArrayType(T.StringType())),
    ]
)


def new_version() -> str:
    """A version id that sorts by time and is unique across writers."""
    return f"{datetime.now().strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"


def publish_snapshots(
    spark: SparkSession,
    root: str,
    steps: Sequence[tuple[str, DataFrame | Callable[[dict[str, DataFrame]], DataFrame]]],
) -> tuple[str, dict[str, DataFrame]]:
    """Write each table in order as a new version, then publish them together.

    ``steps`` are ``(name, frame)`` pairs; a frame may be a function of the
    tables written before it (read back from storage), so a later table is
    built from the stored snapshot rather than recomputed. Each table goes to
    ``{root}/{name}/version=V``; only after all are written does
    ``{root}/_published/version=V`` appear, so readers that follow the marker
    keep seeing the previous version until the new one is complete. Returns
    the version and the written tables.
    """
    root = root.rstrip("/")
    version = new_version()
    written: dict[str, DataFrame] = {}
    for name, make in steps:
        frame = make(written) if callable(make) else make
        path = f"{root}/{name}/version={version}"
        frame.write.mode("errorifexists").parquet(path)
        written[name] = spark.read.parquet(path)
    marker = [(version, datetime.now(), [name for name, _ in steps])]
    spark.createDataFrame(marker, PUBLISHED).coalesce(1).write.mode("errorifexists").parquet(
        f"{root}/_published/version={version}"
    )
    return version, written


def _published(spark: SparkSession, root: str) -> list[tuple[str, list[str]]]:
    """The published versions under ``root``, oldest first, each with the tables it wrote."""
    try:
        rows = spark.read.schema(PUBLISHED).parquet(f"{root.rstrip('/')}/_published/*").collect()
    except AnalysisException:
        return []
    return sorted((r.version, r.tables) for r in rows)


def latest_published(spark: SparkSession, root: str) -> str | None:
    """The newest published version under ``root``, or None."""
    found = _published(spark, root)
    return found[-1][0] if found else None


def read_published(spark: SparkSession, root: str, name: str, version: str | None = None) -> DataFrame:
    """One table as of a published version (the newest by default).

    A version that did not write the table has it as the version before.
    """
    held = [v for v, tables in _published(spark, root) if name in tables and (version is None or v <= version)]
    if not held:
        raise FileNotFoundError(f"no {name} published under {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/{name}/version={held[-1]}")


def write_csv_export(frame: DataFrame, path: str) -> str:
    """Write ``frame`` as CSV with a header to a new folder; nulls as empty fields.

    Every column is written as text, so ids keep their leading zeros; an
    empty (non-null) string is written quoted, ``""``, to tell it from a null.
    """
    text = frame.select(*[F.col(c).cast("string").alias(c) for c in frame.columns])
    (
        text.write.mode("errorifexists")
        .option("header", True)
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", CSV_TIMESTAMP)
        .csv(path)
    )
    return path


# Stands in, while reading, for a quoted empty field, so it stays an empty string rather than a null.
_EMPTY_MARK = "\u0001"


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read an export back with its declared schema: empty fields are nulls, ``""`` is an empty string."""
    frame = (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)  # a line break inside a quoted field is part of it
        .option("nullValue", "")
        .option("emptyValue", _EMPTY_MARK)
        .option("timestampNTZFormat", CSV_TIMESTAMP)
        .csv(path)
    )
    return frame.select(
        *[
            F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in frame.schema.fields
        ]
    )
