"""Removal of shared word windows against a direct search; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from feedrecon.llm import shared_windows

PASSAGE = " ".join(f"word{i}" for i in range(40))


def direct(rows, width=13):
    """For each document the number of words, of removed words and the kept words."""
    seen, want = {}, {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for k in range(len(words) - width + 1):
            if seen.setdefault(tuple(words[k : k + width]), i) < i:
                gone.update(range(k, k + width))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        want[i] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept)
    return want


def removed(df, **options):
    return {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256, r.text) for r in shared_windows.remove_shared(df, **options).collect()}


def test_odd_texts(spark):
    rows = [
        (1, None), (2, ""), (3, PASSAGE), (4, PASSAGE), (5, PASSAGE.replace("word20 ", "word20\n\t")), (6, PASSAGE.upper()), (7, "one"),
        (8, "again " * 300), (9, "before " + "again " * 13 + "after"), (10, " \t\n "), (11, "é x " * 40), (12, " ".join(f"x{i}" for i in range(20000))),
        (13, " ".join(PASSAGE.split()[:13])), (14, " ".join(PASSAGE.split()[:12])), (15, "Ünder " + PASSAGE + " ende"),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    clashing = df.select("*", *(F.lit("x").alias(c) for c in ("starts", "first", "window", "check", "settled", "n_words")))
    assert removed(clashing.repartition(4)) == direct(rows)
    assert removed(df.union(df)) == direct(rows)
    assert removed(df.limit(0)) == {}


def test_random_texts_and_a_full_sketch(spark):
    """With eight cells nearly every window is taken for repeated, and the second pass still decides rightly."""
    chance = random.Random(5)
    parts = [" ".join(chance.choices("abcdefgh", k=9)) for _ in range(12)]
    rows = [(i, " ".join(chance.choices(parts, k=chance.randrange(9)))) for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for bits in (3, 24):
        assert removed(df, bits=bits) == direct(rows)


def test_the_sketch_settles_single_windows(spark):
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(60))) for i in range(50)] + [(90, PASSAGE), (91, PASSAGE)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    sketch = shared_windows.merged_sketch(df, bits=24)
    text = "".join(t for _, t in rows).encode()
    hashes = shared_windows.window_hashes(np.frombuffer(text, np.uint8), np.cumsum([0] + [len(t) for _, t in rows]))[0]
    assert shared_windows.met_again(sketch, hashes, bits=24).sum() == 2 * 28


def test_steps_hold_any_sorted_places():
    places = np.array([0, 0, 1, 254, 255, 510, 510, 5000, 70000], dtype=np.uint32)
    assert shared_windows.from_steps(shared_windows.to_steps(places)).tolist() == places.tolist()
