"""Sinks: the CSV export keeps ids and nulls; snapshots are published only when complete."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from feedrecon.sources import sinks


def test_csv_round_trip_keeps_leading_zeros_and_nulls(spark):
    rows = [(1, "00012345678", 18, None, datetime(2024, 1, 2, 3, 4, 5, 6)), (2, None, None, "x", None), (3, "", 19, "y", None), (4, "12\n34", 19, "y", None)]
    schema = "entity_id bigint, nr string, level_code int, person_class string, updated_at timestamp_ntz"
    df = spark.createDataFrame(rows, schema)
    path = sinks.write_csv_export(df, os.path.join(tempfile.mkdtemp(), "export"))
    lines = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert lines.splitlines()[0] == "entity_id,nr,level_code,person_class,updated_at"
    assert "00012345678" in lines
    back = sorted(tuple(r) for r in sinks.read_csv_export(spark, path, schema).collect())
    assert back == sorted(rows, key=lambda r: r[0])


def test_readers_see_the_old_version_until_publish(spark):
    root = tempfile.mkdtemp()
    first, _ = sinks.publish_snapshots(spark, root, [("t", spark.range(3))])
    assert sinks.latest_published(spark, root) == first

    def failing(written):
        raise RuntimeError("made-up failure for the test")

    try:
        sinks.publish_snapshots(spark, root, [("t", spark.range(5)), ("u", failing)])
    except RuntimeError:
        pass
    assert sinks.latest_published(spark, root) == first
    assert sinks.read_published(spark, root, "t").count() == 3
    second, written = sinks.publish_snapshots(spark, root, [("t", spark.range(7)), ("u", lambda w: w["t"].limit(2))])
    assert sinks.latest_published(spark, root) == second
    assert sinks.read_published(spark, root, "u").count() == 2
    # A version has the tables that it did not write as the one before.
    sinks.publish_snapshots(spark, root, [("t", spark.range(1))])
    assert [sinks.read_published(spark, root, name).count() for name in ("t", "u")] == [1, 2]
    assert sinks.read_published(spark, root, "t", first).count() == 3
