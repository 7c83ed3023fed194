"""Running totals over ranges, and reads split by a text column, on made-up rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from feedrecon.functions import ordered
from feedrecon.sources import register


def test_totals_before_each_row_equal_a_plain_loop(spark):
    draw = random.Random(5)
    keys = sorted({draw.randrange(-400, 900) for _ in range(300)} | {-(1 << 62), (1 << 62) + 1, (1 << 62) + 3})
    rows = [(k, draw.choice([None, *range(50)])) for k in keys]
    frame = spark.createDataFrame(rows, "k bigint, v bigint")
    for total, add, plain in ((F.max, F.greatest, max), (F.sum, ordered.add_counts, sum)):
        got = {r.k: r.before for r in ordered.before_each(frame, "k", "v", total, add, width=8).collect()}
        for i, key in enumerate(keys):
            earlier = [v for _, v in rows[:i] if v is not None]
            assert got[key] == (plain(earlier) if earlier else None)


def test_every_row_meets_one_text_range(spark):
    ids = [None, "", "00000000001", "0625", "06250000000", "31129912345", "999999999", "abc", "o'x"]
    frame = spark.createDataFrame([(i,) for i in ids], "nr string")
    for bounds in ([], register.digit_bounds(1), register.digit_bounds(16), ["3", "o'x"]):
        parts = [frame.where(c).collect() for c in register.text_ranges("nr", bounds)]
        assert len(parts) == len(bounds) + 1
        assert sorted(str(r.nr) for part in parts for r in part) == sorted(map(str, ids))
    assert len(register.digit_bounds(16)) == 15
