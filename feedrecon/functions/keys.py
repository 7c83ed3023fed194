"""Join keys that keep null keys from piling up in one partition.

In an outer or anti join, rows whose key is null match nothing, but a
shuffle still sends them all to the one partition of the null hash. When
such rows are many (non-pending rows in a lookup, owners without an id),
that partition becomes a hot spot. :func:`spread_key` gives each null-key
row a distinct key that cannot match, built from a column that is unique
among those rows; :func:`match_key` is the same key shape for the other side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = "_join_key"


def spread_key(key: Column, spread: Column) -> Column:
    """The key for the side that keeps its unmatched rows; null keys become ``(true, null, spread)``."""
    missing = key.isNull()
    return F.struct(
        missing.alias("missing"),
        key.alias("value"),
        F.when(missing, spread.cast("bigint")).otherwise(F.lit(0).cast("bigint")).alias("spread"),
    )


def match_key(key: Column) -> Column:
    """The key for the side with only non-null keys; it never equals a spread null key."""
    return F.struct(F.lit(False).alias("missing"), key.alias("value"), F.lit(0).cast("bigint").alias("spread"))


def join_spread(
    left: DataFrame, right: DataFrame, left_key: Column, right_key: Column, spread: Column, how: str
) -> DataFrame:
    """``left`` joined to ``right`` on the keys, with ``left``'s null keys spread by ``spread``.

    ``right`` should carry no null keys (they could never match anyway).
    The key column is dropped from the result.
    """
    keyed_left = left.withColumn(KEY, spread_key(left_key, spread))
    keyed_right = right.withColumn(KEY, match_key(right_key))
    return keyed_left.join(keyed_right, KEY, how).drop(KEY)
