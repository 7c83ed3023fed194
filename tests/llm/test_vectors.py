"""Hard negatives and whitening against direct calculations; all vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedrecon.llm import hard_negatives, whitening

SCHEMA = "vec_id long, label int, embedding array<float>"


@pytest.fixture(scope="module")
def rows():
    """Clusters of near vectors with mixed labels, exact copies, and rows that take no part."""
    chance = np.random.default_rng(3)
    centres = chance.normal(size=(12, 6))
    vectors = centres[chance.integers(0, 12, 900)] + 0.1 * chance.normal(size=(900, 6))
    vectors[100:130] = vectors[100]
    rows = [(i, int(chance.integers(0, 4)), v.tolist()) for i, v in enumerate(vectors)]
    return rows + [(900, None, [1.0] * 6), (950, 1, None), (1000, 1, [1.0, None] * 3), (1050, 1, [float("nan")] * 6), (1100, 2, [float("inf")] * 6), (1150, 2, [1.0]), (1200, 2, [])]


def whole(rows, scale):
    kept = [(i, l, v) for i, l, v in rows if v and len(v) == 6 and None not in v and np.isfinite(v).all()]
    return [(i, l) for i, l, _ in kept], np.floor(scale * np.array([v for *_, v in kept], dtype=np.float32).astype(float))


def direct_negatives(rows):
    named, x = whole([r for r in rows if r[1] is not None], 256)
    ids, labels = (np.array(c) for c in zip(*named))
    out = set()
    for a in np.flatnonzero(ids % 50 == 0):
        scores = (x @ x[a]).astype(int)
        order = np.lexsort((ids, -scores))
        for p in [r for r in order if labels[r] == labels[a] and r != a][:5]:
            fit = [r for r in order if labels[r] != labels[a] and 50 * scores[p] <= 100 * scores[r] <= 95 * scores[p]]
            out |= {tuple(map(int, (ids[a], ids[p], k + 1, ids[r], scores[p], scores[r]))) for k, r in enumerate(fit[:3])}
    return out


def test_hard_negatives(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    clashing = df.select("*", *(F.lit("x").alias(c) for c in ("piece", "leaf", "vector", "low", "high", "rank", "window", "friends")))
    want = direct_negatives(rows)
    assert len(want) > 100
    for table in (clashing.repartition(3), df.union(df)):
        found = hard_negatives.mine(table, F.col("vec_id") % 50 == 0).collect()
        assert len(found) == len(want) and {tuple(r) for r in found} == want
    assert hard_negatives.mine(df.limit(0), F.col("vec_id") % 50 == 0).collect() == []
    assert hard_negatives.mine(df.where("vec_id = 50"), F.lit(True)).collect() == []


def test_the_tree_passes_over_leaves(spark, rows):
    """Among clustered vectors most leaves cannot hold a query's best scores, and no leaf that does is passed over."""
    index = hard_negatives.build_index(spark.createDataFrame(rows, SCHEMA))
    _, x = whole([r for r in rows if r[1] is not None], 256)
    leaf, _ = index.tree.descend(x)
    scores = x @ x.T
    lowest, highest = index.tree.score_bounds(x)
    assert (lowest[:, leaf] <= scores).all() and (scores <= highest[:, leaf]).all()
    fifth = np.sort(scores, axis=1)[:, -5:-4]
    assert index.tree.open_leaves(x, fifth, np.full_like(fifth, np.inf)).mean() < 0.5


def test_whitening(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    named, x = whole(rows, whitening.SCALE)
    n, centred = len(x), x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    want = (centred @ vectors / np.sqrt(values))[:, ::-1][:, :4]
    clashing = df.select("*", *(F.lit("x").alias(c) for c in ("n", "place", "value", "component")))
    found = whitening.whiten(clashing, 4).toPandas().sort_values(["vec_id", "component"])
    got = found["whitened"].to_numpy().reshape(n, 4)
    assert found["vec_id"].unique().tolist() == [i for i, _ in named]
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-9)
    assert found["deviation"].tolist()[::4] == ((n * x - x.sum(axis=0)) ** 2).sum(axis=1).astype(int).tolist()
    assert np.allclose(found["explained"][:4], values[::-1][:4] / values.sum()) and found["identity_error"].max() < 1e-9
    assert whitening.whiten(df.limit(0)).collect() == []
    assert whitening.whiten(df.where("vec_id between 100 and 120")).collect() == []  # copies of one vector


@pytest.mark.parametrize("spectrum", [[5, 4, 3, 2, 1], [5, 5, 5, 2, 2, 1, 0, 0], [1, 1 + 1e-12, 1 - 1e-12, 3], [1] * 10, [0, 0, 0], [7]])
def test_spectrum_slicing(spectrum):
    turn, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(len(spectrum),) * 2))
    matrix = turn * spectrum @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = whitening.leading_eigenpairs(matrix)
    want = sorted((v for v in spectrum if v), reverse=True)
    assert np.allclose(values, want, atol=1e-13) and np.allclose(vectors @ vectors.T, np.eye(len(want)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12)
    assert [whitening.above(matrix, s) for s in (-0.5, 0.5, 2.5)] == [sum(v > s for v in spectrum) for s in (-0.5, 0.5, 2.5)]
