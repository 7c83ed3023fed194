"""Text that is easily changed on the way: line breaks at the end, padding, error pages in place of records."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedrecon.functions import validation
from feedrecon.sources.feed import local_time
from feedrecon.sources.sinks import write_csv_export


def test_a_line_break_is_no_part_of_a_number_or_date(spark):
    rows = spark.createDataFrame([("7\n", "2024-01-15\n")], "n string, d string")
    assert rows.select(F.col("n").rlike(validation.INTEGER_TEXT), F.col("d").rlike(validation.ISO_DATE_TEXT)).first() == (False, False)


def test_export_keeps_padding(spark, tmp_path):
    write_csv_export(spark.createDataFrame([(" 0012 ",)], "nr string"), str(tmp_path / "out"))
    assert spark.read.text(str(tmp_path / "out")).where("value like '%12%'").first().value == " 0012 "


def test_only_an_offset_after_a_time_is_dropped(spark):
    rows = spark.createDataFrame([("2024-01-15",), ("2024-01-15T10:00:00+01:00",), ("2024-01-15T10:00:00.5Z",)], "t string")
    got = [r.x for r in rows.select(local_time(F.col("t")).cast("string").alias("x")).collect()]
    assert got == ["2024-01-15 00:00:00", "2024-01-15 10:00:00", "2024-01-15 10:00:00.5"]
