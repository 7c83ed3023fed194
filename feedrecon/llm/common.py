"""Helpers shared by the operators: table access, shared scratch tables, Arrow text batches and word hashes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrecon.session import new_run_dir

# Text handled at once inside a task; bounds the working memory of the vectorised steps.
CHUNK_BYTES = 1_000_000

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new shared folder and read back, so that later steps neither repeat nor lose the work.

    What was shuffled on the way is deleted at once, as nothing reads it again; otherwise it would fill the disks.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before) if before is not None else spark.conf.unset(CLEANUP)
    return spark.read.schema(df.schema).parquet(path)


def join_ids(documents: DataFrame, ids: DataFrame, how: str = "inner", few: int = 1_000_000) -> DataFrame:
    """``documents`` joined to distinct ``ids`` (doc_id), which are sent to all tasks only if they are few (16 MB)."""
    ids = stored(ids.distinct(), "document-ids")
    return documents.join(F.broadcast(ids) if ids.count() <= few else ids, "doc_id", how)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


LABELLED = 200_000  # documents that a classifier learns from, about; their ids and labels take a few MB


def labelled(documents: DataFrame, labels: DataFrame, most: int = LABELLED) -> DataFrame:
    """``documents`` with their ``label``, for about ``most`` of the labelled ones, the same on every run.

    With fewer labels all are used. The ids are few enough to be sent to every task, so no text is shuffled.
    """
    labels = labels.where("doc_id is not null and label is not null")
    count = labels.count()
    if count > most:
        labels = labels.where(F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(1 << 30)) < (most << 30) // count)
    return documents.join(F.broadcast(labels), "doc_id")


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``."""
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


_powers: dict[int, np.ndarray] = {}


def cached_powers(base: int, n: int) -> np.ndarray:
    if base not in _powers or len(_powers[base]) < n:
        _powers[base] = powers(base, max(n, CHUNK_BYTES + 1))
    kept = _powers[base][:n]
    if n > 4 * CHUNK_BYTES:
        del _powers[base]
    return kept


def buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column end to end, and where each text begins; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else b"")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, places, data = texts.buffers()
    kind = np.int64 if wide else np.int32
    offsets = np.frombuffer(places, dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    content = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return content[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(batch: pa.RecordBatch, column: str, most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``most`` bytes of text each; a longer text comes alone."""
    if not batch.num_rows:
        return
    _, offsets = buffer(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


@dataclass
class Words:
    """Hashes of the words of several texts, in order; ``starts`` has each text's first word, and the end."""

    hashes: np.ndarray
    starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), self.counts)


def word_hashes(data: np.ndarray, offsets: np.ndarray, apart: np.ndarray = WHITE_SPACE, letters: np.ndarray = LOWER) -> Words:
    """64-bit hashes of the words between the bytes marked in ``apart``, with A-Z lower-cased by default."""
    n = len(data)
    if not n:
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    inside = np.zeros(n + 1, dtype=bool)
    inside[:n] = ~apart[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < n]
    first[cuts] = inside[cuts]
    begins = np.flatnonzero(first)
    last = np.zeros(n + 1, dtype=bool)
    last[1:] = inside[:-1] & ~inside[1:]
    last[cuts] |= inside[cuts - 1] & (cuts > 0)
    ends = np.flatnonzero(last)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[letters][data] * cached_powers(BASE, n), out=total[1:])
    hashes = mix((total[ends] - total[begins]) * cached_powers(INVERSE, n)[begins])
    return Words(hashes, np.searchsorted(begins, offsets))


def shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(text index, hash) of every run of ``width`` words; a text with fewer words has its whole sequence as one."""
    counts, h = words.counts, words.hashes
    size = np.where(counts >= width, counts - width + 1, (counts > 0).astype(np.int64))
    owners = np.repeat(np.arange(len(counts)), size)
    at = np.arange(len(owners)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(words.starts[:-1], size)
    length = np.repeat(np.minimum(counts, width), size)
    out = np.zeros(len(at), dtype=np.uint64)
    for i in range(width):
        there = at + i
        value = np.where(i < length, h[np.minimum(there, max(len(h) - 1, 0))] if len(h) else 0, np.uint64(i + 1))
        out = mix(out * np.uint64(BASE) + value.astype(np.uint64))
    return owners, out
