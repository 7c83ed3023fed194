"""Document fingerprints after the I-Match scheme, with randomised lexicons.

The lexicon holds the terms whose document frequency lies in a band: neither
so common that they tell nothing, nor so rare that one edit changes the
fingerprint. It is divided at random into small lexicons at several densities.
For each of them a text's distinct terms are sorted and hashed; equal hashes
show which parts of the vocabulary two texts share.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from feedrecon.llm import common

LEVELS = 5  # each level keeps a quarter of the terms of the one before, for longer texts
GROUPS = 32  # small lexicons per level
SLOT_BITS = 19  # hash slots of the table that rules out rare terms
BLOCK = 4096  # slots per row while tasks' tables are added up
_HEX = np.frombuffer(b"0123456789abcdef", dtype=np.uint8)


def _distinct(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text index, term hash) of each text's distinct terms, sorted."""
    words = common.word_hashes(*common.buffer(texts))
    owners, terms = words.owners, words.hashes
    order = np.lexsort((terms, owners))
    owners, terms = owners[order], terms[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (terms[1:] != terms[:-1]) | (owners[1:] != owners[:-1])
    return owners[new], terms[new]


def _slots(terms: np.ndarray) -> np.ndarray:
    return (terms >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _frequent_slots(documents: DataFrame, least: float) -> np.ndarray:
    """Marks the hash slots whose terms occur in ``least`` documents or more, all terms of a slot taken together."""

    def count(batches):
        total = np.zeros(1 << SLOT_BITS, dtype=np.int32)
        for batch in batches:
            for part in common.chunks(batch, "text"):
                total += np.bincount(_slots(_distinct(part.column("text"))[1]), minlength=1 << SLOT_BITS).astype(np.int32)
        blocks = total.reshape(-1, BLOCK)
        there = np.flatnonzero(blocks.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(there.astype(np.int32)), pa.array(list(blocks[there]), pa.list_(pa.int32()))], ["block", "totals"])

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"block": frame["block"].iloc[:1], "totals": [np.sum(frame["totals"].tolist(), axis=0, dtype=np.int64)]})

    counted = documents.select("text").mapInArrow(count, "block int, totals array<int>")
    # Added up in two steps, so that no group grows with the number of tasks.
    for keys in (["block", F.spark_partition_id() % 64], ["block"]):
        counted = counted.groupBy(*keys).applyInPandas(add, "block int, totals array<long>")
    frequent = np.zeros(1 << SLOT_BITS, dtype=bool).reshape(-1, BLOCK)
    for row in counted.toPandas().itertuples():
        frequent[row.block] = np.asarray(row.totals) >= least
    return frequent.ravel()


def lexicon(documents: DataFrame, least_share: float = 0.0005, most_share: float = 0.2) -> np.ndarray:
    """Sorted hashes of the terms that occur in a share of all documents within the band.

    Rare terms, which are most of them, are ruled out by a table of hash slots first; the others are counted exactly.
    A document of n terms adds n to the sum of all frequencies, so at most (mean n) / ``least_share`` terms pass,
    however many documents there are; that bounds what is sent to the tasks.
    """
    total = documents.count()
    frequent = _frequent_slots(documents, least_share * total)

    def count(batches):
        for batch in batches:
            for part in common.chunks(batch, "text", 8 * common.CHUNK_BYTES):
                terms = _distinct(part.column("text"))[1]
                terms, totals = np.unique(terms[frequent[_slots(terms)]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(totals)], ["term", "total"])

    frequency = (
        documents.select("text").mapInArrow(count, "term long, total long")
        .groupBy("term").agg(F.sum("total").alias("total"))
        .where(F.col("total").between(least_share * total, max(most_share * total, 1)))
    )
    return np.sort(frequency.select("term").toPandas()["term"].to_numpy(dtype=np.int64).view(np.uint64))


def _fingerprints(texts: pa.Array, terms_kept: np.ndarray) -> pa.Array:
    owners, terms = _distinct(texts)
    n = len(texts)
    if len(terms_kept):
        at = np.minimum(np.searchsorted(terms_kept, terms), len(terms_kept) - 1)
        known = terms_kept[at] == terms
    else:
        known = np.zeros(len(terms), dtype=bool)
    known |= ~(np.bincount(owners[known], minlength=n) > 0)[owners]  # a text outside the band keeps all its terms
    owners, terms = owners[known], terms[known]
    cells = np.zeros((n, LEVELS, GROUPS), dtype=np.uint8)
    draw = common.mix(terms + np.uint64(1))
    for level in range(LEVELS):
        group = (draw >> np.uint64(59)).astype(np.int64)
        place = (owners * GROUPS) + group
        order = np.argsort(place, kind="stable")  # the terms stay sorted within each small lexicon
        place, ordered = place[order], terms[order]
        starts = np.flatnonzero(np.diff(place, prepend=-1))
        if len(starts):
            rank = np.arange(len(place)) - np.repeat(starts, np.diff(np.append(starts, len(place))))
            hashes = common.mix(np.add.reduceat(common.mix(ordered + rank.astype(np.uint64) * np.uint64(common.BASE)), starts))
            owner, slot = np.divmod(place[starts], GROUPS)
            cells[owner, level, slot] = (hashes % np.uint64(255)).astype(np.uint8) + 1
        kept = (draw & np.uint64(3)) == 0
        owners, terms, draw = owners[kept], terms[kept], common.mix(draw[kept])
    flat = cells.reshape(n, -1)
    text = np.stack((_HEX[flat >> 4], _HEX[flat & 15]), axis=2).reshape(n, -1)
    width = text.shape[1]
    return pa.StringArray.from_buffers(n, pa.py_buffer(np.arange(0, (n + 1) * width, width, dtype=np.int32)), pa.py_buffer(np.ascontiguousarray(text)))


def fingerprint(documents: DataFrame, columns: dict[str, str], terms_kept: np.ndarray) -> DataFrame:
    """``documents`` with the text columns that ``columns`` names replaced by fingerprints under the given names.

    Each fingerprint has two hexadecimal digits per small lexicon, 00 where the text has no term of it; a null or
    empty text has only zeros. Equal texts have equal fingerprints. Texts are compared word by word, A-Z in lower
    case.
    """
    rest = [c for c in documents.columns if c not in columns]
    kinds = [f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in rest] + [f"`{c}` string" for c in columns.values()]

    def work(batches):
        for batch in batches:
            for part in common.chunks(batch, next(iter(columns))):
                made = [_fingerprints(part.column(c), terms_kept) for c in columns]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in rest), *made], [*rest, *columns.values()])

    return documents.select(*rest, *columns).mapInArrow(work, ", ".join(kinds))


@F.pandas_udf(DoubleType())
def _likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    left, right = (np.frombuffer("".join(x).encode(), np.uint8).reshape(len(x), LEVELS, GROUPS, 2) @ np.array([256, 1]) for x in (a, b))
    empty = ord("0") * 257
    some = ((left != empty) | (right != empty)).sum(axis=2)
    same = ((left == right) & (left != empty)).sum(axis=2)
    # Longer texts are compared on the sparser levels only: from the sparsest that is half full, or the densest.
    full = some >= GROUPS / 2
    first = np.where(full.any(axis=1), LEVELS - 1 - full[:, ::-1].argmax(axis=1), 0)
    used = np.arange(LEVELS) >= first[:, None]
    some, same = (some * used).sum(axis=1), (same * used).sum(axis=1)
    return pd.Series(np.where(some > 0, same / np.maximum(some, 1), 1.0))


def likeness(a: Column, b: Column) -> Column:
    """Share of small lexicons (0 to 1) in which two fingerprints agree; two empty texts are alike."""
    blank = F.lit("00" * (LEVELS * GROUPS))
    return _likeness(F.coalesce(a, blank), F.coalesce(b, blank))
