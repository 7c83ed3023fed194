"""Benchmark passages in documents, paraphrased ones included, by latent semantic retrieval.

Passages are weighted by TF-IDF over the benchmark's terms and projected into
a latent space from a randomised singular value decomposition, whose matrix
products are summed over Spark tasks. Items longer than a window are indexed
as overlapping passages. Where a window of a document comes close to a
passage, the text around it is compared with the whole item word by word: the
longest common subsequence must cover most of the item, and its answer must be
present.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrecon.llm import common

PASSAGES_AT_ONCE = 20_000  # passages of benchmark items searched for in one pass; bounds what is sent to the tasks
WINDOW = 40  # words of a passage, in documents and in items; passages start every half window
DIMENSIONS = 256
TERMS_PER_ROW = 256  # terms whose sums travel together while the latent space is computed
LEAST_SHARE = 0.4  # of an item's passage that some window must hold; the window with most of a cut-up passage holds at least half

# Words are runs of letters, digits and bytes beyond ASCII.
_APART = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


@dataclass
class Index:
    """Benchmark items ready for the search, and the terms they are made of."""

    items: list[int]
    words: list[np.ndarray]  # word hashes of each item
    answers: list[set[int]]  # word hashes that stand for each item's answer
    need: float  # share of ``answers`` that a passage must hold
    terms: np.ndarray  # sorted hashes of all items' words
    idf: np.ndarray
    basis: np.ndarray  # latent directions, one row per term
    owners: np.ndarray  # the item that each passage belongs to
    latent: np.ndarray  # unit vectors of the passages
    norms: np.ndarray  # and their lengths before
    rare: np.ndarray  # marks the terms among some passage's rarest quarter
    least_rare: int  # such words that a window with half of a passage has at least


def _places(terms: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Each word's place among the terms, or the number of terms for an unknown word."""
    if not len(terms):
        return np.zeros(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    return np.where(terms[at] == hashes, at, len(terms))


def _words(texts: pa.Array) -> common.Words:
    return common.word_hashes(*common.buffer(texts), _APART)


def _passages(text: np.ndarray) -> list[np.ndarray]:
    """An item's words in overlapping passages of one window each, the last one flush with its end."""
    last = max(len(text) - WINDOW, 0)
    return [text[k : k + WINDOW] for k in (*range(0, last, WINDOW // 2), last)]


def _frequencies(documents: DataFrame, terms: np.ndarray) -> np.ndarray:
    """In how many of all documents each term occurs."""

    def count(batches):
        total = np.zeros(len(terms), dtype=np.int64)
        for batch in batches:
            for part in common.chunks(batch, "text"):
                words = _words(part.column("text"))
                places = _places(terms, words.hashes)
                known = places < len(terms)
                pairs = np.unique(words.owners[known] * len(terms) + places[known])
                total += np.bincount(pairs % len(terms), minlength=len(terms))
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there.astype(np.int32)), pa.array(total[there])], ["term", "total"])

    rows = documents.select("text").mapInArrow(count, "term int, total long").groupBy("term").agg(F.sum("total").alias("total")).toPandas()
    out = np.zeros(len(terms), dtype=np.int64)
    out[rows["term"]] = rows["total"]
    return out


def _latent_space(texts: DataFrame, terms: np.ndarray, idf: np.ndarray, dimensions: int, rounds: int = 2) -> np.ndarray:
    """An orthonormal basis of the leading right singular space of the passages' TF-IDF matrix, by power iteration."""
    width = min(dimensions, len(terms))
    basis = np.linalg.qr(np.random.default_rng(11).standard_normal((len(terms), width)))[0]
    for _ in range(rounds):

        def multiply(batches, basis=basis):
            total = np.zeros((len(terms), width))
            for batch in batches:
                for part in common.chunks(batch, "text"):
                    words = _words(part.column("text"))
                    places = _places(terms, words.hashes)
                    passages = words.owners * (1 << 32) + (np.arange(len(places)) - np.repeat(words.starts[:-1], words.counts)) // WINDOW
                    known = places < len(terms)
                    _, rows = np.unique(passages[known], return_inverse=True)
                    places = places[known]
                    weights = idf[places]
                    for d in range(width):
                        along = np.bincount(rows, weights * basis[places, d])
                        total[:, d] += np.bincount(places, weights * along[rows] if len(along) else None, minlength=len(terms))
            there = [k for k in range(0, len(terms), TERMS_PER_ROW) if total[k : k + TERMS_PER_ROW].any()]
            blocks = [total[k : k + TERMS_PER_ROW].tobytes() for k in there]
            yield pa.RecordBatch.from_arrays([pa.array(there, pa.int32()), pa.array(blocks, pa.binary())], ["first", "sums"])

        def add(rows: pa.Table) -> pa.Table:
            total = np.sum([np.frombuffer(x.as_buffer()) for x in rows["sums"]], axis=0)
            return pa.table({"first": rows["first"][:1], "sums": pa.array([total.tobytes()], pa.binary())})

        # Whole blocks of the product, not single numbers, so that little memory is needed where they are put together.
        schema = "first int, sums binary"
        sums = texts.select("text").mapInArrow(multiply, schema).groupBy("first").applyInArrow(add, schema).toArrow()
        product = np.zeros((len(terms), width))
        for first, block in zip(sums["first"].to_pylist(), sums["sums"]):
            product[first : first + TERMS_PER_ROW] = np.frombuffer(block.as_buffer()).reshape(-1, width)
        basis = np.linalg.qr(product + 1e-12 * basis)[0]
    return basis.astype(np.float32)


def build_index(documents: DataFrame, benchmark: DataFrame, dimensions: int = DIMENSIONS) -> Index | None:
    """The search index for benchmark items (item_id, text and, if there, answer); None without a usable text.

    Term frequencies are counted over all documents.
    """
    answered = "answer" in benchmark.columns
    rows = benchmark.select("item_id", "text", *(["answer"] if answered else [])).where("item_id is not null and text is not null").toPandas()
    words = _words(pa.array(rows["text"], pa.string()))
    kept = np.flatnonzero(words.counts)
    if not len(kept):
        return None
    texts = [words.hashes[words.starts[i] : words.starts[i + 1]] for i in kept]
    terms = np.unique(np.concatenate(texts))
    idf = np.log((documents.count() + 1) / (_frequencies(documents, terms) + 1)) + 0.01

    basis = _latent_space(benchmark, terms, idf, dimensions)
    passages = [_passages(x) for x in texts]
    owners = np.repeat(np.arange(len(texts)), [len(x) for x in passages])
    latent = np.stack([(idf[at := np.searchsorted(terms, x)][:, None] * basis[at]).sum(axis=0) for own in passages for x in own])
    norms = np.maximum(np.linalg.norm(latent, axis=1), 1e-9)
    latent /= norms[:, None]

    given = _words(pa.array(rows["answer"], pa.string())) if answered else None
    answers, least, marked = [], WINDOW, np.zeros(len(terms), dtype=bool)

    def rarest(text: np.ndarray) -> np.ndarray:
        own = np.searchsorted(terms, np.unique(text))
        return own[np.argsort(-idf[own], kind="stable")][: max(1, len(own) // 4)]

    for i, text, parts in zip(kept, texts, passages):
        for part in parts:
            telling = rarest(part)
            marked[telling] = True
            least = min(least, ceil(len(telling) / 4))
        answers.append(set((given.hashes[given.starts[i] : given.starts[i + 1]] if answered else terms[rarest(text)]).tolist()))
    return Index(
        [int(x) for x in rows["item_id"].iloc[kept]], texts, answers, 1.0 if answered else 0.5, terms, idf, basis,
        owners, latent.astype(np.float32), norms.astype(np.float32), marked, least,
    )


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit per word of ``a``."""
    places: dict[int, int] = {}
    for i, x in enumerate(a.tolist()):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for x in b.tolist():
        match = row & places.get(x, 0)
        row = ((row + match) | (row - match)) & full
    return len(a) - row.bit_count()


def _search(part: pa.RecordBatch, index: Index, cosine: float, cover: float) -> dict[tuple[int, int], tuple[float, float]]:
    """(row, item) with its closeness and covered share, for every item that a text of the batch holds."""
    words = _words(part.column("text"))
    places = _places(index.terms, words.hashes)
    known = places < len(index.terms)
    idf = np.append(index.idf, 0)[places]
    rare = np.concatenate(([0], np.cumsum(np.append(index.rare, False)[places])))
    counts = words.counts
    step = WINDOW // 2
    passages = np.where(counts > WINDOW, -(-(counts - WINDOW) // step) + 1, counts > 0)
    rows = np.repeat(np.arange(len(counts)), passages)
    first = words.starts[rows] + step * (np.arange(len(rows)) - np.repeat(np.cumsum(passages) - passages, passages))
    last = np.minimum(first + WINDOW, words.starts[rows + 1])
    telling = np.flatnonzero(rare[last] - rare[first] >= index.least_rare)
    found: dict[tuple[int, int], tuple[float, float]] = {}
    for some in np.array_split(telling, max(1, ceil(len(telling) / 2000))):
        if not len(some):
            continue
        sizes = last[some] - first[some]
        at = np.repeat(first[some] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        own = np.repeat(np.arange(len(some)), sizes)[known[at]]
        at = at[known[at]]
        starts = np.flatnonzero(np.diff(own, prepend=-1))
        vectors = np.add.reduceat(index.basis[places[at]] * idf[at][:, None].astype(np.float32), starts)
        share = vectors @ index.latent.T  # how much of each passage a window holds, in units of the passage's length
        close = share / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
        near, passage = np.nonzero((close >= cosine) & (share >= LEAST_SHARE * index.norms))
        compared = set()
        for k in np.argsort(-close[near, passage], kind="stable"):  # the closest first: once an item is found, no other is compared
            i, item = int(near[k]), int(index.owners[passage[k]])
            closeness = float(close[i, passage[k]])
            window = some[own[starts[i]]]
            row = int(rows[window])
            if (i, item) in compared or found.get((row, item), (-1.0, 0.0))[0] > closeness:
                continue
            compared.add((i, item))
            text = index.words[item]
            begin = max(words.starts[row], first[window] - len(text))
            around = words.hashes[begin : min(words.starts[row + 1], last[window] + len(text))]
            answer = index.answers[item]
            if len(answer.intersection(around.tolist())) < index.need * len(answer):
                continue
            covered = common_subsequence(text, around) / len(text)
            if covered >= cover:
                found[row, item] = max(found.get((row, item), (-1.0, 0.0)), (closeness, covered))
    return found


def leaks(documents: DataFrame, benchmark: DataFrame, cosine: float = 0.45, cover: float = 0.7) -> DataFrame:
    """``doc_id``, ``item_id``, ``cosine`` and ``covered`` for every benchmark item that a document holds.

    An item counts as held if a window's cosine to one of its passages is at least ``cosine``, its words in order cover at least the
    share ``cover`` of the item, and its answer is there: all words of the ``answer`` column, or without that column
    half of the item's rarest words. Null and empty texts hold nothing.
    """
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, item_id long, cosine double, covered double"
    documents = documents.select("doc_id", "text")
    length = F.size(F.split("text", r"[\x00-\x7F&&[^0-9A-Za-z]]+"))
    passages = benchmark.where("text is not null").agg(F.sum(F.ceil(length / (WINDOW // 2)))).first()[0]
    parts = max(1, ceil((passages or 0) / PASSAGES_AT_ONCE))
    out = documents.sparkSession.createDataFrame([], schema)
    for k in range(parts):
        index = build_index(documents, benchmark.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == k))
        if index is None:
            continue

        def work(batches, index=index):
            for batch in batches:
                for part in common.chunks(batch, "text"):
                    found = _search(part, index, cosine, cover)
                    if found:
                        keys, values = zip(*found.items())
                        yield pa.RecordBatch.from_arrays(
                            [part.column("doc_id").take(pa.array([x[0] for x in keys])), pa.array([index.items[x[1]] for x in keys]), *map(pa.array, zip(*values))],
                            ["doc_id", "item_id", "cosine", "covered"],
                        )

        out = out.unionByName(documents.mapInArrow(work, schema))
    return out


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, searched for in whole texts."""
    return leaks(common.table(spark, tables_dir, "documents"), common.table(spark, tables_dir, "benchmark"))
