"""Language identification with error-correcting output codes.

Every language has a codeword of bits. For each bit a binary classifier over
hashed letter n-grams tells the languages with a 1 from those with a 0. The
classifiers' margins are decoded to the codeword with the least loss; a small
gap to the runner-up flags the text as ambiguous. The classifiers are built
from n-gram counts that Spark adds up over every labelled document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrecon.llm import common

SLOTS = 8192  # hash slots of the n-grams
UNKNOWN = "und"

# Bytes that belong to letters: A-Z, a-z and every byte of a character beyond ASCII. All else parts words.
_LETTERS = np.zeros(256, dtype=np.uint8)
_LETTERS[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[128:] = np.arange(128, 256)


def ngram_slots(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text index, slot) of every three-byte run that holds a letter; runs never join two texts."""
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    letters = _LETTERS[data].astype(np.uint32)
    slots = letters[:-2] * np.uint32(0x01000193) + letters[1:-1] * np.uint32(0x85EBCA6B) + letters[2:] * np.uint32(0xC2B2AE35)
    slots = (slots ^ (slots >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    owners = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    kept = (owners[:-2] == owners[2:]) & (letters[1:-1] > 0)
    return owners[:-2][kept], (slots[kept] >> np.uint32(32 - 13)).astype(np.int64)


def codewords(n: int) -> np.ndarray:
    """A -1/+1 codeword for each of ``n`` languages: every way to part up to five, else seeded random bits."""
    if n <= 5:
        bits = [[1 if i == 0 or (k >> (i - 1)) & 1 else -1 for i in range(n)] for k in range(max(2 ** (n - 1) - 1, 1))]
        return np.array(bits).T
    return np.random.default_rng(n).choice([-1, 1], size=(n, 8 * int(np.ceil(np.log2(n))) + 7))


@dataclass
class Codes:
    """The learned languages, their codewords and the classifiers' weights per n-gram slot and bit."""

    languages: list[str]
    words: np.ndarray
    weights: np.ndarray

    def decode(self, sums: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(best language index, its share of the decoding weight, gap to the next) from summed weights."""
        margins = sums / np.sqrt(np.maximum(counts, 1))[:, None]
        losses = np.stack([np.logaddexp(0, -margins * word).sum(axis=1) for word in self.words], axis=1)
        shares = np.exp(losses.min(axis=1, keepdims=True) - losses)
        shares /= shares.sum(axis=1, keepdims=True)
        ranked = np.sort(shares, axis=1)
        gap = ranked[:, -1] - (ranked[:, -2] if shares.shape[1] > 1 else 0)
        return losses.argmin(axis=1), ranked[:, -1], gap


def fit(documents: DataFrame) -> Codes:
    """Learn from every row of ``documents`` (text, lang); rows without a language are left out."""

    def count(batches):
        for batch in batches:
            for part in common.chunks(batch, "text"):
                named = part.column("lang").dictionary_encode()
                names, codes = named.dictionary, np.asarray(named.indices)
                owners, slots = ngram_slots(*common.buffer(part.column("text")))
                totals = np.bincount(codes[owners] * SLOTS + slots, minlength=len(names) * SLOTS)
                there = np.flatnonzero(totals)
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array(there // SLOTS)), pa.array((there % SLOTS).astype(np.int32)), pa.array(totals[there])],
                    ["lang", "slot", "total"],
                )

    rows = (
        documents.where("lang is not null").select("text", "lang").mapInArrow(count, "lang string, slot int, total long")
        .groupBy("lang", "slot").agg(F.sum("total").alias("total")).toPandas()
    )
    languages = sorted(rows["lang"].unique())
    totals = np.zeros((len(languages), SLOTS))
    totals[rows["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(dtype=int), rows["slot"]] = rows["total"]
    shares = (totals + 0.5) / (totals + 0.5).sum(axis=1, keepdims=True) if languages else totals
    words = codewords(len(languages)) if languages else np.zeros((0, 0))
    weights = np.zeros((SLOTS, words.shape[1]), dtype=np.float32)
    for b in range(words.shape[1]):
        ones, zeros = words[:, b] > 0, words[:, b] < 0
        if ones.any() and zeros.any():
            weights[:, b] = np.log(shares[ones].mean(axis=0)) - np.log(shares[zeros].mean(axis=0))
    return Codes(languages, words, weights)


def identify(documents: DataFrame, codes: Codes, least_gap: float = 0.2, carried: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``ambiguous`` of every document (doc_id, text).

    ``lang_pred`` is ``und`` with score 0 if the text is null or has no letter, or no language was learned.
    Columns named in ``carried`` are passed on.
    """

    def predict(batches):
        names = np.array([*codes.languages, UNKNOWN], dtype=object)
        for batch in batches:
            for part in common.chunks(batch, "text"):
                n = part.num_rows
                data, offsets = common.buffer(part.column("text"))
                best, share, gap = np.full(n, len(names) - 1), np.zeros(n), np.ones(n)
                lettered = _has_letter(part.column("text"), offsets, data)
                if codes.languages and lettered.any():
                    owners, slots = ngram_slots(data, offsets)
                    counts = np.bincount(owners, minlength=n)
                    sums = np.column_stack([np.bincount(owners, w[slots], minlength=n) for w in codes.weights.T])
                    found, own, apart = codes.decode(sums, counts)
                    best, share, gap = np.where(lettered, found, best), np.where(lettered, own, 0), np.where(lettered, apart, 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names[best], pa.string()), pa.array(share), pa.array(gap < least_gap),
                     *(part.column(c) for c in carried)],
                    ["doc_id", "lang_pred", "score", "ambiguous", *carried],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    more = "".join(f", `{c}` {documents.schema[c].dataType.simpleString()}" for c in carried)
    return documents.select("doc_id", *dict.fromkeys(("text", *carried))).mapInArrow(
        predict, f"doc_id {kind}, lang_pred string, score double, ambiguous boolean{more}"
    )


def _has_letter(texts: pa.Array, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Whether each text has a letter; only texts without A-Z are decoded, as other bytes may be marks."""
    plain = np.concatenate(([0], np.cumsum((_LETTERS[data] > 0) & (data < 128))))[offsets]
    out = np.diff(plain) > 0
    for i in np.flatnonzero(~out):
        out[i] = any(c.isalpha() for c in texts[i].as_py() or "")
    return out


def train(documents: DataFrame) -> Codes:
    """The model learned from the documents (doc_id, text, lang) that are not held out."""
    return fit(documents.where(~common.held_out(F.col("doc_id"))))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the languages noted on those not held out."""
    documents = common.table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    found = identify(documents, train(documents))
    return found.select("doc_id", common.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous")
