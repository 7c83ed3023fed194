"""Toxicity by compression distance: does text compress better with a dictionary of toxic or of ordinary text?

Two zstandard dictionaries are built from labelled text. The ordinary one
holds the commonest words; the toxic one holds the same words and the word
beginnings and endings that are over-represented in toxic text. Every window
of a document, a word with the gaps around it, is compressed with both. The
bytes that the toxic dictionary saves are summed up per document and turned
into a probability by thresholds calibrated on labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrecon.llm import common

WINDOW = re.compile(r"[^\W\d_]+")
LONGEST = 64  # letters; a longer run of letters is cut into windows of this length
# Both dictionaries begin with this text and every window starts with it. The fixed costs of a compressed block are
# then paid on both sides, even for a window too short to be worth compressing alone.
LEAD_IN = bytes(range(1, 32))
LEAD_OUT = bytes(range(244, 256))  # the compressor looks for no matches in a window's last bytes
DICTIONARY_END = bytes(range(224, 240))  # nor are the last bytes of a dictionary ever matched
KEPT_WINDOWS = 200_000  # results remembered per task


def windows(text: str) -> list[str]:
    found = WINDOW.findall(text.lower())
    if any(len(w) > LONGEST for w in found):
        found = [w[i : i + LONGEST] for w in found for i in range(0, len(w), LONGEST)]
    return found


def segments(word: str) -> set[str]:
    """The beginnings and endings of a word from five letters up, gaps included, and the whole word."""
    wide = f" {word} "
    return {wide, *(wide[:n] for n in range(5, min(len(wide), 13))), *(wide[-n:] for n in range(5, min(len(wide), 13)))}


@dataclass
class Compressors:
    """The contents of both dictionaries and the weights of the calibrated decision."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray | None = None

    def saved(self):
        """A function from a window to the bytes that the toxic dictionary saves on it."""
        settings = zstandard.ZstdCompressionParameters(
            window_log=17, hash_log=15, chain_log=15, search_log=6, min_match=4, target_length=32,
            strategy=zstandard.STRATEGY_GREEDY, write_content_size=False, write_checksum=False, write_dict_id=False,
        )
        plain, toxic = (
            zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(x, dict_type=zstandard.DICT_TYPE_RAWCONTENT), compression_params=settings
            ).compress
            for x in (self.ordinary, self.toxic)
        )
        return lambda word: len(plain(w := LEAD_IN + f" {word} ".encode() + LEAD_OUT)) - len(toxic(w))


def measure(texts: list[str | None], saved, seen: dict[str, int]) -> np.ndarray:
    """Per text: words whose windows the toxic dictionary shortens clearly and strongly, in number and share, and the most."""
    out = np.zeros((len(texts), 5))
    for i, text in enumerate(texts):
        words = set(windows(text or ""))
        gains = []
        for word in words:
            gain = seen.get(word)
            if gain is None:
                if len(seen) >= KEPT_WINDOWS:
                    seen.clear()
                gain = seen[word] = saved(word)
            if gain >= 2:
                gains.append(gain)
        if gains:
            size = len(words) + 20
            clear, strong = sum(g >= 3 for g in gains), sum(g >= 4 for g in gains)
            out[i] = np.log1p(clear), np.log1p(strong), np.log1p(100 * clear / size), np.log1p(100 * strong / size), max(gains)
    return out


def _unlike(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``label`` of labelled documents without most near copies, whose odd words would count as evidence.

    Texts that share one of two minimum shingle hashes count as copies; the smallest doc_id of each group stays.
    """

    def keys(batches):
        for batch in batches:
            for part in common.chunks(batch, "text"):
                owners, h = common.shingle_hashes(common.word_hashes(*common.buffer(part.column("text"))), 3)
                least = np.zeros((2, part.num_rows), dtype=np.uint64)
                if len(h):
                    starts = np.flatnonzero(np.diff(owners, prepend=-1))
                    for k in (0, 1):
                        least[k, owners[starts]] = np.minimum.reduceat(common.mix(h + np.uint64(k)), starts)
                columns = [part.column("doc_id"), part.column("label"), *(pa.array(x.view(np.int64)) for x in least)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "label", "one", "two"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    found = documents.select("doc_id", "label", "text").mapInArrow(keys, f"doc_id {kind}, label int, one long, two long")
    for key in ("one", "two"):
        found = found.groupBy("label", key).agg(F.min_by(F.struct("doc_id", "one", "two"), "doc_id").alias("first")).select("label", "first.*")
    return found.select("doc_id", "label")


def _sample(documents: DataFrame, ids: DataFrame, most: int) -> DataFrame:
    """Up to ``most`` of the documents in ``ids`` for each label, the same ones on every run."""
    chosen = [ids.where(F.col("label") == k).select("doc_id").orderBy(F.xxhash64("doc_id")).limit(most) for k in (0, 1)]
    return documents.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")


def _dictionaries(documents: DataFrame, chosen: int, least_evidence: float) -> Compressors:
    def count(batches):
        for batch in batches:
            for part in common.chunks(batch, "text"):
                found = {0: Counter(), 1: Counter()}
                for text, label in zip(part.column("text").to_pylist(), part.column("label").to_pylist()):
                    found[label].update(set().union(*map(segments, set(windows(text or "")))))
                keys = list(found[0].keys() | found[1].keys())
                yield pa.RecordBatch.from_pydict({"segment": keys, "ordinary": [found[0][k] for k in keys], "toxic": [found[1][k] for k in keys]})

    sizes = {r["label"]: r["count"] for r in documents.groupBy("label").count().collect()}
    totals = documents.select("text", "label").mapInArrow(count, "segment string, ordinary long, toxic long").groupBy("segment").agg(
        F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")
    )
    in_toxic, in_plain = (F.col("toxic") + 0.5) / (sizes[1] + 1), (F.col("ordinary") + 0.5) / (sizes[0] + 1)
    evidence = F.when(in_toxic > in_plain, F.col("toxic") * F.log(in_toxic / in_plain) - sizes[1] * (in_toxic - in_plain)).otherwise(0.0)
    totals = common.stored(totals.where("ordinary + toxic > 2"), "toxicity-segments")
    best = totals.withColumn("evidence", evidence).where(F.col("evidence") >= least_evidence).orderBy(F.desc("evidence"), F.desc(F.length("segment")), "segment").limit(8 * chosen)
    toxic: list[str] = []
    for segment in [r["segment"] for r in best.collect()]:
        if len(toxic) < chosen and not any(s in segment or segment in s for s in toxic):
            toxic.append(segment)
    words = totals.where("segment rlike '^ .* $'").orderBy(F.desc("ordinary"), "segment").limit(1500).collect()
    ordinary = LEAD_IN + "".join(r["segment"] for r in reversed(words)).encode()
    return Compressors(ordinary + DICTIONARY_END, ordinary + "".join(reversed(toxic)).encode() + DICTIONARY_END)


def _calibrate(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic function of the measures, shifted so that 0.5 is the threshold with the best F1."""
    design = np.column_stack((np.ones(len(x)), x))
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ weights))
        slope = design.T @ (y - p) - 0.01 * weights
        curve = (design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    margin = design @ weights
    order = np.argsort(-margin, kind="stable")
    hits = np.cumsum(y[order])
    last = np.append(np.diff(margin[order]) != 0, True)
    f1 = np.where(last, 2 * hits / (np.arange(1, len(y) + 1) + y.sum()), 0)
    at = int(f1.argmax())
    below = margin[order][at + 1] if at + 1 < len(y) else margin[order][at] - 1
    weights[0] -= (margin[order][at] + below) / 2
    return weights


def fit(documents: DataFrame, most: int = 6000, chosen: int = 300, least_evidence: float = 9.0) -> Compressors | float:
    """Learn from ``documents`` (doc_id, text, label 0 or 1).

    The dictionaries come from at most ``most`` documents of each label and the calibration from as many others;
    with fewer documents, a third of them calibrates. Returns the share of label 1 if either label is missing.
    """
    known = documents.where("label in (0, 1)").select("doc_id", "text", F.col("label").cast("int").alias("label"))
    unlike = common.stored(_unlike(known), "toxicity-labels")
    counts = {r["label"]: r["count"] for r in unlike.groupBy("label").count().collect()}
    if len(counts) < 2:
        return float(next(iter(counts), 0))
    aside = F.pmod(F.xxhash64(F.lit(7), "doc_id"), F.lit(3)) == 0
    few = min(counts.values()) <= 10
    sample = common.stored(_sample(known, unlike if few else unlike.where(~aside), most), "toxicity-sample")
    if sample.select("label").distinct().count() < 2:
        return counts[1] / sum(counts.values())
    model = _dictionaries(sample, chosen, least_evidence)
    ids = (unlike if few else unlike.where(aside)).select("doc_id").orderBy(F.xxhash64("doc_id")).limit(2 * most)
    measured = _measured(known.join(F.broadcast(ids), "doc_id"), model).toPandas()
    if measured["label"].nunique() < 2:
        return counts[1] / sum(counts.values())
    model.weights = _calibrate(np.stack(measured["measures"]), measured["label"].to_numpy(dtype=float))
    return model


def _measured(documents: DataFrame, model: Compressors) -> DataFrame:
    def work(batches):
        saved, seen = model.saved(), {}
        for batch in batches:
            for part in common.chunks(batch, "text"):
                found = measure(part.column("text").to_pylist(), saved, seen)
                yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(list(found))], ["label", "measures"])

    return documents.select("label", "text").mapInArrow(work, "label int, measures array<double>")


def score(documents: DataFrame, model: Compressors | float) -> DataFrame:
    """``doc_id`` and ``score`` of every document (doc_id, text); a null text scores as an empty one."""

    def work(batches):
        plain = isinstance(model, float)
        saved, seen = None if plain else model.saved(), {}
        for batch in batches:
            for part in common.chunks(batch, "text"):
                if plain:
                    values = np.full(part.num_rows, model)
                else:
                    x = measure(part.column("text").to_pylist(), saved, seen)
                    values = 1 / (1 + np.exp(-np.clip(model.weights[0] + x @ model.weights[1:], -500, 500)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(values)], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(work, f"doc_id {kind}, score double")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, learned from labelled documents that are not held out.

    At most about ``common.LABELLED`` of them are used.

    Null text counts as empty and null labels are left out. With labels of one kind only, every score is that label.
    """
    documents = common.table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = common.table(spark, tables_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = fit(common.labelled(documents, labels.where(~common.held_out(F.col("doc_id")))))
    return score(documents, model).select(
        "doc_id", common.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
