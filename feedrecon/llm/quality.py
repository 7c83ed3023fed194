"""Document quality by a regularised quadratic discriminant over simple text statistics.

Each class is a Gaussian over transformed statistics of the text. Its mean and
covariance come from sums that Spark adds up over every labelled document, so
no sample is drawn; the covariance is shrunk towards a diagonal one. A score
is the class probability from the difference of the two log densities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrecon.llm import common

STATISTICS = (
    "length", "words", "word_length", "upper", "digits", "exclamations", "bars", "symbols", "other_marks",
    "beyond_ascii", "line_breaks", "distinct_words", "repeats_before", "marked_words",
)


def _marks(characters: str) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[[ord(c) for c in characters]] = True
    return out


KINDS = (
    _marks("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _marks("0123456789"), _marks("!"), _marks("|"), _marks("#$%&*@^~=_+<>\\"),
    _marks("\"'()/:;?[]{}`-"), np.arange(256) >= 128, _marks("\n"),
)
WORD_ENDS = _marks("#$%&*!|@")


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics per text; an empty or null text has its own fixed row."""
    data, offsets = common.buffer(texts)
    n = np.diff(offsets).astype(float)
    words = common.word_hashes(data, offsets)
    counts = words.counts.astype(float)

    def per_text(marked: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(marked, dtype=np.int64)))[offsets]).astype(float)

    def per_word_text(owners: np.ndarray) -> np.ndarray:
        return np.bincount(owners, minlength=len(n)).astype(float)

    gaps = common.WHITE_SPACE[data]
    spaces = per_text(gaps)
    shares = [per_text(kind[data]) / np.maximum(n, 1) for kind in KINDS]
    owners = words.owners
    order = np.lexsort((words.hashes, owners))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (np.diff(words.hashes[order]) != 0) | (np.diff(owners[order]) != 0)
    again = np.zeros(len(owners), dtype=bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owners[1:] == owners[:-1])
    ended = np.zeros(len(data), dtype=bool)
    ended[:-1] = WORD_ENDS[data[:-1]] & gaps[1:]
    some = np.maximum(counts, 1)
    columns = [
        np.log1p(n), np.log1p(counts), np.log1p((n - spaces) / some),
        *(np.log(share + 0.002) for share in shares),
        per_word_text(owners[order][new]) / np.maximum(counts, 1) ** 0.9,
        np.log(per_word_text(owners[again]) / some + 0.002), np.log(per_text(ended) / some + 0.01),
    ]
    return np.column_stack(columns)


@dataclass
class Discriminant:
    """Per class (0, 1): log prior, mean, inverse Cholesky factor of the covariance and its log determinant."""

    prior: tuple[float, float]
    means: np.ndarray
    factors: np.ndarray
    log_dets: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        logs = []
        for k in (0, 1):
            z = (x - self.means[k]) @ self.factors[k].T
            logs.append(self.prior[k] - 0.5 * (z * z).sum(axis=1) - 0.5 * self.log_dets[k])
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def fit(documents: DataFrame, shrinkage: float = 0.05) -> Discriminant | float:
    """Fit on ``documents`` (text, label 0 or 1; rows with another label are left out).

    Returns a plain probability if one of the classes has no rows.
    """
    width = len(STATISTICS)

    def moments(batches):
        for batch in batches:
            for part in common.chunks(batch, "text"):
                x = np.column_stack((np.ones(part.num_rows), statistics(part.column("text"))))
                label = np.asarray(part.column("label"))
                for k in (0, 1):
                    own = x[label == k]
                    yield pa.RecordBatch.from_pydict({
                        "label": np.full((width + 1) ** 2, k, np.int32),
                        "place": np.arange((width + 1) ** 2, dtype=np.int32),
                        "total": (own.T @ own).ravel(),
                    })

    known = documents.where("label in (0, 1)").select("text", F.col("label").cast("int").alias("label"))
    rows = (
        known.mapInArrow(moments, "label int, place int, total double")
        .groupBy("label", "place").agg(F.sum("total").alias("total")).toPandas()
    )
    totals = np.zeros((2, width + 1, width + 1))
    totals.reshape(2, -1)[rows["label"], rows["place"]] = rows["total"]
    counts = totals[:, 0, 0]
    if counts.min() < 1:
        return float(counts[1] / counts.sum()) if counts.sum() else 0.5
    means = totals[:, 0, 1:] / counts[:, None]
    factors, log_dets = [], []
    pooled = sum(totals[k, 1:, 1:] - counts[k] * np.outer(means[k], means[k]) for k in (0, 1)) / counts.sum()
    for k in (0, 1):
        own = totals[k, 1:, 1:] / counts[k] - np.outer(means[k], means[k])
        weight = shrinkage + (1 - shrinkage) * width / (width + counts[k])
        spread = (1 - weight) * own + weight * np.diag(np.diag(pooled)) + 1e-4 * np.eye(width)
        lower = np.linalg.cholesky(spread)
        factors.append(np.linalg.inv(lower))
        log_dets.append(2 * np.log(np.diag(lower)).sum())
    return Discriminant(tuple(np.log(counts / counts.sum())), means, np.array(factors), np.array(log_dets))


def score(documents: DataFrame, model: Discriminant | float) -> DataFrame:
    """``doc_id`` and ``score`` of every document (doc_id, text); a null text scores as an empty one."""

    def scores(batches):
        for batch in batches:
            for part in common.chunks(batch, "text"):
                if isinstance(model, float):
                    values = np.full(part.num_rows, model)
                else:
                    values = model.score(statistics(part.column("text")))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(values)], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(scores, f"doc_id {kind}, score double")


def quality_scores(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """The quality score of every document, learned from labelled documents that are not held out.

    At most about ``common.LABELLED`` of them are used.

    Null text counts as empty; null labels are left out; without labels of both kinds every score is the share
    of label 1 (0.5 without labels).
    """
    documents = common.table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = common.table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = fit(common.labelled(documents, labels.where(~common.held_out(F.col("doc_id")))))
    return score(documents, model).select(
        "doc_id", common.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
