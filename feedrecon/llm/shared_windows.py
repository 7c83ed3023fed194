"""Removal of word windows that earlier documents hold too, with a count-min sketch as prefilter.

Two passes over the texts. The first sketches every partition's windows: a window has one cell in each row of the
sketch, and a partition notes which of its cells are met once and which more often. Merged, the sketches tell for each
cell whether two windows or more fell into it. A count is never too low, so a window with a cell of its own in any row
stands in one place only and is done with. The second pass takes just the others, and groups them exactly, to find the
first document of each.

The sketch has a fixed size, 64 MB with the defaults, so it can be sent to every task. It tells most windows apart up to
about a thousand million of them; beyond that more windows than needed reach the second pass, which stays exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedrecon.llm import common

WIDTH = 13  # words in a window
ROWS = 2  # cells per window
CELL_BITS = 28  # each row has 2 ** 28 cells
BLOCK_BITS = 20  # cells are merged in blocks of 2 ** 20
HELD = 2_000_000  # windows that a task gathers before it passes on their sketch

SECOND_BASE = 0xC2B2AE3D27D4EB4F
SECOND_INVERSE = pow(SECOND_BASE, -1, 1 << 64)
AS_WRITTEN = np.arange(256, dtype=np.uint8)


def window_hashes(data: np.ndarray, offsets: np.ndarray, width: int = WIDTH) -> tuple[np.ndarray, ...]:
    """(hash, second hash, text index, first word) of every ``width`` consecutive words of one text."""
    words = common.word_hashes(data, offsets, letters=AS_WRITTEN)
    n = len(words.hashes)
    sizes = np.maximum(words.counts - width + 1, 0)
    owners = np.repeat(np.arange(len(sizes)), sizes)
    starts = np.arange(len(owners)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    places = starts + words.starts[:-1][owners]
    found = []
    for base, inverse in ((common.BASE, common.INVERSE), (SECOND_BASE, SECOND_INVERSE)):
        total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(words.hashes * common.cached_powers(base, n), out=total[1:])
        found.append(common.mix((total[places + width] - total[places]) * common.cached_powers(inverse, n)[places]))
    return *found, owners, starts


def cells(hashes: np.ndarray, row: int, bits: int = CELL_BITS) -> np.ndarray:
    """Each window's cell in one row of the sketch."""
    return (common.mix(hashes + np.uint64(row + 1) * np.uint64(common.BASE >> 1)) >> np.uint64(64 - bits)).astype(np.uint32)


def to_steps(places: np.ndarray) -> np.ndarray:
    """Sorted places as bytes: steps from one to the next, with 255 for a stretch of 255 that ends at none."""
    gaps = np.diff(places.astype(np.int64), prepend=0)
    ends = np.cumsum(gaps // 255 + 1)
    steps = np.full(ends[-1] if len(ends) else 0, 255, dtype=np.uint8)
    steps[ends - 1] = gaps % 255
    return steps


def from_steps(steps: np.ndarray) -> np.ndarray:
    return np.cumsum(steps, dtype=np.int64)[steps < 255]


def partition_sketches(documents: DataFrame, width: int, bits: int) -> DataFrame:
    """For each task, sketch row and block the cells its windows fall into, repeated ones twice or more."""
    block_bits = min(BLOCK_BITS, bits)

    def sketch(hashes: np.ndarray) -> pa.RecordBatch:
        rows, blocks, steps = [], [], []
        for row in range(ROWS):
            found = np.sort(cells(hashes, row, bits))
            edges = np.searchsorted(found, np.arange((1 << bits - block_bits) + 1, dtype=np.uint64) << np.uint64(block_bits))
            for block in np.flatnonzero(np.diff(edges)):
                rows.append(row)
                blocks.append(block)
                steps.append(to_steps(found[edges[block] : edges[block + 1]] - np.uint32(block << block_bits)).tobytes())
        return pa.RecordBatch.from_arrays([pa.array(rows, pa.int32()), pa.array(blocks, pa.int32()), pa.array(steps, pa.binary())], ["row", "block", "steps"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in common.chunks(batch, "text"):
                held.append(window_hashes(*common.buffer(part.column("text")), width)[0])
                size += len(held[-1])
                if size >= HELD:
                    yield sketch(np.concatenate(held))
                    held, size = [], 0
        if size:
            yield sketch(np.concatenate(held))

    return documents.select("text").mapInArrow(work, "row int, block int, steps binary")


def merged_sketch(documents: DataFrame, width: int = WIDTH, bits: int = CELL_BITS) -> np.ndarray:
    """Per sketch row a bit for every cell: whether two windows or more fell into it."""
    block_bits = min(BLOCK_BITS, bits)

    def merge(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = np.zeros(1 << block_bits, dtype=bool), np.zeros(1 << block_bits, dtype=bool)
        for batch in batches:
            for steps in batch.column("steps"):
                places = from_steps(np.frombuffer(steps.as_buffer(), dtype=np.uint8))
                again[places[1:][places[1:] == places[:-1]]] = True
                places = np.unique(places)
                again[places[once[places]]] = True
                once[places] = True
        bitmap = np.packbits(again, bitorder="little").tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([key[1].as_py()], pa.int32()), pa.array([bitmap], pa.binary())], ["row", "block", "again"])

    blocks = partition_sketches(documents, width, bits).groupBy("row", "block").applyInArrow(merge, "row int, block int, again binary")
    merged = np.zeros((ROWS, max(1, (1 << bits) // 8)), dtype=np.uint8)
    size = max(1, (1 << block_bits) // 8)
    for part in common.stored(blocks, "window-sketch").toArrow().to_batches():  # as large as the sketch, whatever the corpus
        for row, block, again in zip(*(part.column(c).to_pylist() for c in ("row", "block", "again"))):
            merged[row, block * size : (block + 1) * size] = np.frombuffer(again, dtype=np.uint8)
    return merged


def met_again(sketch: np.ndarray, hashes: np.ndarray, bits: int = CELL_BITS) -> np.ndarray:
    """Marks the windows that the sketch holds for repeated: all that are, and a few that are not."""
    found = np.ones(len(hashes), dtype=bool)
    for row in range(ROWS):
        at = cells(hashes, row, bits)
        found &= (sketch[row][at >> 3] >> (at & 7).astype(np.uint8)) & 1 > 0
    return found


def repeated_windows(documents: DataFrame, width: int = WIDTH, bits: int = CELL_BITS) -> DataFrame:
    """Per document (doc_id) the first words, ``starts``, of its windows that a smaller doc_id has too.

    A window that stands in several documents of one task is sent on from the first of them alone; the others are
    settled at once, so that a frequent window costs a row per task and not one per document.
    """
    documents = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketch = documents.sparkSession.sparkContext.broadcast(merged_sketch(documents, width, bits))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in common.chunks(batch, "text"):
                windows, checks, owners, starts = window_hashes(*common.buffer(part.column("text")), width)
                likely = np.flatnonzero(met_again(sketch.value, windows, bits))
                ids = np.asarray(part.column("doc_id"))[owners[likely]]
                order = np.lexsort((ids, windows[likely]))
                ids, likely = ids[order], likely[order]
                windows, checks, starts = windows[likely], checks[likely].view(np.int64).astype(np.int32), starts[likely].astype(np.int32)
                new = np.ones(len(ids), dtype=bool)
                new[1:] = (windows[1:] != windows[:-1]) | (checks[1:] != checks[:-1])
                later = ids > ids[np.flatnonzero(new)][np.cumsum(new) - 1]
                open_ = ~later
                yield pa.RecordBatch.from_arrays(
                    [pa.array(windows[open_].view(np.int64)), pa.array(checks[open_]), pa.array(ids[open_]), pa.array(starts[open_]), pa.nulls(open_.sum(), pa.list_(pa.int32()))], names
                )
                order = np.argsort(ids[later], kind="stable")
                docs, counts = np.unique(ids[later], return_counts=True)
                settled = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(starts[later][order]))
                spread = common.mix(docs.astype(np.uint64)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(spread), pa.nulls(len(docs), pa.int32()), pa.array(docs), pa.nulls(len(docs), pa.int32()), settled], names)

    names = ["window", "check", "doc_id", "start", "settled"]
    found = documents.mapInArrow(work, "window long, check int, doc_id long, start int, settled array<int>")
    in_order = Window.partitionBy("window", "check").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        found.withColumn("first", F.first("doc_id").over(in_order)).where("settled is not null or first < doc_id")
        .groupBy("doc_id").agg(F.concat(F.collect_list("start"), F.flatten(F.collect_list("settled"))).alias("starts"))
    )


def remove_shared(documents: DataFrame, width: int = WIDTH, keep_text: bool = True, bits: int = CELL_BITS) -> DataFrame:
    """Every document (doc_id, text) without the words of any window that a smaller doc_id has too.

    Words stand between ASCII white space and are compared as written; windows are judged on the texts as given.
    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` (of the kept words with one space between) and, if
    asked for, those words as ``text``. Null texts have no words, texts shorter than a window lose none. Of equal texts
    the one with the smallest doc_id stays whole. A row repeated in full gives the same result each time; a row without
    doc_id stays as it is. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in common.chunks(batch, "text"):
                out = []
                for text, starts in zip(part.column("text"), part.column("starts")):
                    words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                    kept = words
                    if starts.is_valid:
                        change = np.zeros(len(words) + width + 1, dtype=np.int32)
                        places = np.asarray(starts.values)
                        np.add.at(change, places, 1)
                        np.add.at(change, places + width, -1)
                        kept = list(compress(words, (np.cumsum(change) == 0).tolist()))
                    joined = b" ".join(kept)
                    out.append((len(words), len(words) - len(kept), hashlib.sha256(joined).hexdigest(), joined.decode() if keep_text else None))
                columns = [pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.string(), pa.string()))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "n_words", "n_removed", "kept_sha256", "text"])

    cut = texts.join(repeated_windows(texts, width, bits), "doc_id", "left").select("doc_id", "text", "starts").mapInArrow(
        work, "doc_id long, n_words long, n_removed long, kept_sha256 string, text string"
    )
    return cut if keep_text else cut.drop("text")


def documents_without_shared_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses when windows of 13 words that an earlier document has are removed."""
    return remove_shared(common.table(spark, tables_dir, "documents"), keep_text=False)
