"""Hard negatives for contrastive training, found with a multiway hyperplane tree (GNAT).

A node of the tree has several split points and gives each vector to the nearest. For every pair of its subtrees it keeps
the least and greatest distance from one's split point to the other's vectors, taken over all rows. A search wants scores
inside a window; with a query's distance to each split point, the ranges bound the scores that a leaf can hold, and leaves
whose bounds miss the window are passed over. The others are compared row by row, so results are exact.

The tree's shape comes from a bounded sample, its ranges and leaves from every row. Leaves are dealt out to pieces of
about equal size, large ones to several, and each query goes to the pieces with a leaf that it cannot pass over.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedrecon.llm import common
from feedrecon.llm.vectors import dimensions, in_steps

SCALE = 256  # steps per unit to which vectors are rounded down
SAMPLE = 4_096  # vectors that shape the tree and give first bounds
WAYS = 16  # split points of a node
LEAF = 64  # sampled vectors that no longer need a split
PIECE = 400_000  # vectors compared by one task at most, about
QUERIES = 512  # anchors compared at once


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T, 0)


@dataclass
class Tree:
    """Nodes with their split points and, for each, the node below it, or ``~leaf``. The root is node 0."""

    points: list[np.ndarray] = field(default_factory=list)
    below: list[list[int]] = field(default_factory=list)
    leaves: int = 0
    low: np.ndarray | None = None  # [node, i, j]: least distance from split point i to a vector under j
    high: np.ndarray | None = None
    norms: np.ndarray | None = None  # [leaf]: least and greatest squared length
    counts: np.ndarray | None = None

    def grow(self, sample: np.ndarray) -> int:
        """Add the tree over ``sample``; split points are taken one by one, each farthest from those before."""
        chosen, apart = [0], None
        while len(sample) > LEAF and len(chosen) < WAYS:
            last = squared_distances(sample, sample[chosen[-1:]])[:, 0]
            apart = last if apart is None else np.minimum(apart, last)
            if not apart.max():
                break
            chosen.append(int(np.argmax(apart)))
        if len(chosen) == 1:
            self.leaves += 1
            return ~(self.leaves - 1)
        node = len(self.points)
        self.points.append(sample[chosen])
        self.below.append([])
        nearest = np.argmin(squared_distances(sample, sample[chosen]), axis=1)
        self.below[node] = [self.grow(sample[nearest == j]) for j in range(len(chosen))]
        return node

    def descend(self, vectors: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, np.ndarray]]]:
        """Each vector's leaf, and per (node, subtree) the squared distances of its vectors to the node's split points."""
        leaf, met = np.zeros(len(vectors), dtype=np.int32), []
        todo = [(0, np.arange(len(vectors)))] if self.points else []
        while todo:
            node, rows = todo.pop()
            apart = squared_distances(vectors[rows], self.points[node])
            nearest = np.argmin(apart, axis=1)
            for j, below in enumerate(self.below[node]):
                inside = nearest == j
                if inside.any():
                    met.append((node, j, apart[inside]))
                    if below < 0:
                        leaf[rows[inside]] = ~below
                    else:
                        todo.append((below, rows[inside]))
        return leaf, met

    def measure(self, vectors: DataFrame, size: int) -> None:
        """Fill in the distance ranges, lengths and counts from all rows; they are as many as the tree is large."""
        split = len(self.points) * WAYS * WAYS

        def work(batches):
            low, high = np.full(split + self.leaves, np.inf), np.full(split + self.leaves, -np.inf)
            counts = np.zeros(split + self.leaves, dtype=np.int64)
            for _, x in in_steps(batches, size, SCALE):
                leaf, met = self.descend(x)
                for node, j, apart in met:
                    at = (node * WAYS + np.arange(apart.shape[1])) * WAYS + j
                    low[at], high[at] = np.minimum(low[at], apart.min(axis=0)), np.maximum(high[at], apart.max(axis=0))
                lengths = (x * x).sum(axis=1)
                np.minimum.at(low, split + leaf, lengths)
                np.maximum.at(high, split + leaf, lengths)
                counts += np.bincount(split + leaf, minlength=len(counts))
            seen = np.flatnonzero(low <= high)
            yield pa.RecordBatch.from_arrays([pa.array(x[seen]) for x in (np.arange(len(low)), low, high, counts)], ["place", "low", "high", "n"])

        found = vectors.select("embedding").mapInArrow(work, "place long, low double, high double, n long")
        found = found.groupBy("place").agg(F.min("low"), F.max("high"), F.sum("n")).toPandas().to_numpy(dtype=float)
        ranges = np.tile([np.inf, -np.inf, 0.0], (split + self.leaves, 1))
        ranges[found[:, 0].astype(int)] = found[:, 1:]
        self.low, self.high = (np.sqrt(np.abs(ranges[:split, k])).reshape(-1, WAYS, WAYS) for k in (0, 1))
        self.norms, self.counts = ranges[split:, :2], ranges[split:, 2].astype(np.int64)

    def score_bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per query and leaf the least and greatest inner product possible, from the triangle inequality."""
        near, far = np.zeros((len(queries), self.leaves)), np.full((len(queries), self.leaves), np.inf)
        todo = [(0, np.zeros((len(queries), 1)), np.full((len(queries), 1), np.inf))] if self.points else []
        while todo:
            node, least, most = todo.pop()
            apart = np.sqrt(squared_distances(queries, self.points[node]))
            ways = apart.shape[1]
            for j, below in enumerate(self.below[node]):
                low, high = self.low[node, :ways, j], self.high[node, :ways, j]
                a = np.maximum(least, np.maximum(low - apart, apart - high).max(axis=1, keepdims=True))
                b = np.minimum(most, (apart + high).min(axis=1, keepdims=True))
                if below < 0:
                    near[:, ~below], far[:, ~below] = a[:, 0], b[:, 0]
                else:
                    todo.append((below, a, b))
        lengths = (queries * queries).sum(axis=1)[:, None]
        with np.errstate(invalid="ignore"):
            lowest, highest = (lengths + self.norms[:, 0] - far**2) / 2, (lengths + self.norms[:, 1] - near**2) / 2
        slack = 1e-6 * (1 + lengths + np.where(self.counts, self.norms[:, 1], 0))  # far above rounding errors
        return np.where(self.counts, lowest - slack, np.inf), np.where(self.counts, highest + slack, -np.inf)

    def open_leaves(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Marks per query the leaves that may hold a score in one of its windows [low, high]."""
        lowest, highest = self.score_bounds(queries)
        found = np.zeros(lowest.shape, dtype=bool)
        for k in range(low.shape[1]):
            found |= (highest >= low[:, k, None]) & (lowest <= high[:, k, None])
        return found


def best(scores: np.ndarray, ids: np.ndarray, group: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` best entries of each group: high scores first, ties by smaller id."""
    order = np.lexsort((ids, -scores, group))
    new = np.ones(len(order), dtype=bool)
    new[1:] = group[order[1:]] != group[order[:-1]]
    heads = np.flatnonzero(new)
    return order[np.arange(len(order)) - heads[np.cumsum(new) - 1] < most] if len(order) else order


def matches(scores: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, window, row) of every allowed score inside a window of its query."""
    found = []
    for k in range(low.shape[1]):
        q, r = np.nonzero(allowed & (scores >= low[:, k, None]) & (scores <= high[:, k, None]))
        found.append((q, np.full(len(q), k), r))
    return tuple(np.concatenate(x) for x in zip(*found))


@dataclass
class Index:
    """All vectors, dealt out to pieces by their leaf in a tree."""

    tree: Tree
    rows: DataFrame  # piece, leaf, vec_id, label, vector
    sample: tuple[np.ndarray, np.ndarray, np.ndarray]  # vec_id, label, vector
    pieces: int

    def ends(self) -> np.ndarray:
        """Per leaf its first and last piece."""
        after = np.cumsum(self.tree.counts)
        total = max(int(after[-1]), 1) if len(after) else 1
        return np.stack([(after - self.tree.counts) * self.pieces // total, np.maximum(after - 1, 0) * self.pieces // total], axis=1)

    def search(self, anchors: DataFrame, same_label: bool, most: int) -> DataFrame:
        """The ``most`` best rows in each window of each anchor (vec_id, label, vector, low, high), by piece.

        Returns ``anchor_id``, ``window`` (its place in low and high), ``vec_id`` and ``score``.
        """
        tree, ends, (sample_ids, sample_labels, sample) = self.tree, self.ends(), self.sample

        def arrays(part: pa.RecordBatch) -> tuple[np.ndarray, ...]:
            vectors, low, high = (np.asarray(part.column(c).flatten()).reshape(part.num_rows, -1) for c in ("vector", "low", "high"))
            return np.asarray(part.column("vec_id")), np.asarray(part.column("label")), vectors, low.copy(), high

        def allowed(ids, labels, other_ids, other_labels):
            return ((labels[:, None] == other_labels) == same_label) & (ids[:, None] != other_ids)

        def route(batches):
            """Raise each window's lower end to what the sample offers already, and name the pieces still to search."""
            for batch in batches:
                for start in range(0, batch.num_rows, QUERIES):
                    part = batch.slice(start, QUERIES)
                    ids, labels, vectors, low, high = arrays(part)
                    scores = vectors @ sample.T
                    q, k, r = matches(scores, allowed(ids, labels, sample_ids, sample_labels), low, high)
                    group = q * low.shape[1] + k
                    kept = best(scores[q, r], sample_ids[r], group, most)
                    enough = np.bincount(group[kept], minlength=low.size) == most
                    least = np.full(low.size, np.inf)
                    np.minimum.at(least, group[kept], scores[q, r][kept])
                    low = np.where(enough, least, low.ravel()).reshape(low.shape)
                    wanted = np.zeros((len(ids), self_pieces + 1), dtype=np.int32)
                    q, leaf = np.nonzero(tree.open_leaves(vectors, low, high))
                    np.add.at(wanted, (q, ends[leaf, 0]), 1)
                    np.add.at(wanted, (q, ends[leaf, 1] + 1), -1)
                    q, piece = np.nonzero(np.cumsum(wanted, axis=1) > 0)
                    lows = pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1, dtype=np.int32) * low.shape[1]), pa.array(low.ravel()))
                    columns = [part.column("vec_id"), part.column("label"), part.column("vector"), lows, part.column("high")]
                    yield pa.RecordBatch.from_arrays([pa.array(piece.astype(np.int32)), *(c.take(pa.array(q)) for c in columns)], ["piece", "vec_id", "label", "vector", "low", "high"])

        def compare(batches):
            """The piece's rows come first and are kept, then its anchors pass by."""
            held, rows = [], None
            for batch in batches:
                query = np.asarray(batch.column("low").is_valid())
                if not query.all():
                    held.append(batch.filter(pa.array(~query)).select(["vec_id", "label", "vector", "leaf"]))
                if not query.any():
                    continue
                if rows is None:
                    rows = by_leaf(held)
                    held = []
                queries = batch.filter(pa.array(query))
                for start in range(0, queries.num_rows, QUERIES):
                    yield found(rows, *arrays(queries.slice(start, QUERIES)))

        def by_leaf(held):
            table = pa.Table.from_batches(held).combine_chunks() if held else None
            if table is None or not table.num_rows:
                return []
            ids, first = np.unique(table.column("vec_id").to_numpy(), return_index=True)  # of repeated rows one counts
            leaf, labels = table.column("leaf").to_numpy()[first], table.column("label").to_numpy()[first]
            vectors = np.asarray(table.column("vector").chunk(0).flatten()).reshape(table.num_rows, -1)
            return [(x, ids[leaf == x], labels[leaf == x], vectors[first[leaf == x]]) for x in np.unique(leaf)]

        def found(rows, ids, labels, vectors, low, high):
            parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
            open_ = tree.open_leaves(vectors, low, high)
            for leaf, other_ids, other_labels, others in rows:
                asked = np.flatnonzero(open_[:, leaf])
                if len(asked):
                    scores = vectors[asked] @ others.T
                    q, k, r = matches(scores, allowed(ids[asked], labels[asked], other_ids, other_labels), low[asked], high[asked])
                    parts.append((asked[q] * low.shape[1] + k, other_ids[r], scores[q, r]))
            group, other, scores = (np.concatenate(x) for x in zip(*parts))
            kept = best(scores, other, group, most)
            columns = [ids[group[kept] // low.shape[1]], (group[kept] % low.shape[1]).astype(np.int32), other[kept], scores[kept].astype(np.int64)]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "window", "vec_id", "score"])

        self_pieces = self.pieces
        routed = anchors.mapInArrow(route, "piece int, vec_id long, label int, vector array<double>, low array<double>, high array<double>")
        meeting = self.rows.unionByName(routed, allowMissingColumns=True).repartitionById(self.pieces, F.col("piece"))
        hits = meeting.sortWithinPartitions(F.col("low").isNotNull()).mapInArrow(compare, "anchor_id long, window int, vec_id long, score long")
        in_order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
        return hits.distinct().withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= most)


def build_index(vectors: DataFrame, piece: int = PIECE) -> Index | None:
    """An index over rows (vec_id, label, embedding) that have a label and a whole, finite vector; None if none has."""
    spark = vectors.sparkSession
    vectors = vectors.where("vec_id is not null and label is not null").select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("int").alias("label"), "embedding")
    size = dimensions(vectors)
    drawn = list(in_steps(vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow().combine_chunks().to_batches(), size, SCALE)) if size else []
    ids, labels = (np.concatenate([np.asarray(p.column(c)) for p, _ in drawn] or [np.zeros(0, np.int64)]) for c in ("vec_id", "label"))
    sample = np.concatenate([x for _, x in drawn] or [np.zeros((0, size))])
    ids, first = np.unique(ids, return_index=True)
    tree = Tree()
    tree.grow(sample[first])
    if size:
        tree.measure(vectors, size)
    if not size or not tree.counts.sum():
        return None
    total = int(tree.counts.sum())
    pieces = max(common.partitions(spark), math.ceil(total / piece))
    before = np.cumsum(tree.counts) - tree.counts

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in in_steps(batches, size, SCALE):
            leaf, _ = tree.descend(x)
            spread = common.mix(np.asarray(part.column("vec_id")).astype(np.uint64)) % tree.counts[leaf].astype(np.uint64)
            at = (before[leaf] + spread.astype(np.int64)) * pieces // total
            flat = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * size), pa.array(x.ravel()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(at.astype(np.int32)), pa.array(leaf), part.column("vec_id"), part.column("label"), flat], ["piece", "leaf", "vec_id", "label", "vector"]
            )

    rows = common.stored(vectors.mapInArrow(place, "piece int, leaf int, vec_id long, label int, vector array<double>"), "vector-pieces")
    return Index(tree, rows, (ids, labels[first], sample[first]), pieces)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95) -> DataFrame:
    """The hardest negatives of every anchor and each of its positives.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``. A score is the inner product of two vectors rounded down to
    steps of 1/256, in whole numbers, exact up to 2 ** 53. An anchor's ``positives`` are the best other rows of its
    label. A positive's negatives are the best rows of other labels that score between ``least`` and ``most`` per cent of
    it. Ties go to the smaller vec_id. Rows without id or label take no part, nor do those whose vector is null, has a
    null or non-finite entry, or fewer entries than the longest; a repeated row counts once. An anchor without positives,
    or a positive without negatives, gives no row. Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``. Other columns are ignored.
    """
    index = build_index(vectors)
    if index is None:
        return vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    anchors = index.rows.where(is_anchor).select("vec_id", "label", "vector")
    anything = (F.array(F.lit(sign * float("inf"))).alias(name) for sign, name in ((-1, "low"), (1, "high")))
    friends = index.search(anchors.select("*", *anything), True, positives)
    friends = common.stored(
        friends.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("rank", F.col("vec_id").alias("id"), "score"))).alias("friends")), "positives"
    )
    window = lambda share, limit: F.transform("friends", lambda x: limit(x["score"] * share / 100).cast("double"))
    padded = lambda bounds, fill: F.slice(F.concat(bounds, F.array_repeat(F.lit(fill), positives)), 1, positives)
    asking = anchors.join(friends, "vec_id").select(
        "vec_id", "label", "vector", padded(window(least, F.ceil), float("inf")).alias("low"), padded(window(most, F.floor), float("-inf")).alias("high")
    )
    found = index.search(asking, False, negatives).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
    positive = F.get("friends", F.col("window"))
    return found.join(friends.withColumnRenamed("vec_id", "anchor_id"), "anchor_id").select(
        "anchor_id", positive["id"].alias("positive_id"), "rank", "negative_id", positive["score"].alias("positive_score"), "negative_score"
    )
