"""Running totals over a whole table, in the order of a whole-number key, without sorting it in one task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BEFORE = "before"
WIDTH = 1 << 16


def add_counts(a: Column, b: Column) -> Column:
    return F.coalesce(a + b, a, b)


def before_each(
    rows: DataFrame,
    key: str,
    value: str,
    total: Callable[[str], Column],
    add: Callable[[Column, Column], Column],
    width: int = WIDTH,
    levels: int = 2,
) -> DataFrame:
    """``rows`` with ``before``: the ``total`` of ``value`` over all rows of a lower ``key``; null if there are none.

    ``key`` holds each whole number at most once. It is cut into ranges of
    ``width`` numbers. The totals before each range are found in the same way
    from one row per range, ``levels`` times over, so a task orders at most
    ``width`` rows. Only the last table is ordered as a whole: it has one row
    per ``width ** levels`` numbers, four thousand million by default.
    ``add`` joins two totals, either of which may be null.
    """
    lower = (Window.unboundedPreceding, -1)
    if not levels:
        return rows.withColumn(BEFORE, total(value).over(Window.orderBy(key).rowsBetween(*lower)))
    number = F.col(key).cast("bigint")
    split = rows.withColumn("_range", F.call_function("div", number - F.pmod(number, F.lit(width)), F.lit(width)))
    ranges = split.groupBy(F.col("_range").alias(key)).agg(total(value).alias(value))
    outside = before_each(ranges, key, value, total, add, width, levels - 1).select(F.col(key).alias("_range"), F.col(BEFORE).alias("_outside"))
    inside = total(value).over(Window.partitionBy("_range").orderBy(key).rowsBetween(*lower))
    return split.withColumn("_inside", inside).join(outside, "_range").withColumn(BEFORE, add(F.col("_outside"), F.col("_inside"))).drop("_range", "_inside", "_outside")
