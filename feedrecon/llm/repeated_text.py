"""Exact removal of repeated passages by prefix-free parsing.

A rolling hash cuts every text into phrases: neighbouring windows of ``length``
bytes belong to one phrase as long as the same trigger, the least hash of the
shorter runs inside the window, holds. Phrases overlap, so every window lies
whole in one phrase, and equal windows always lie in phrases with the same
trigger. In highly repetitive text most phrases are in the dictionary already
and are settled by one comparison, whole. Only where phrases share a trigger
but differ, at the edges of repeats, are the suffixes of the dictionary's
phrases sorted; equal neighbours, put into corpus order, show which windows
came before.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedrecon.llm import common

TRIGGER_SHARE = 0.48  # length of the hashed runs as a share of the window
GROUP_BYTES = 1 << 18  # phrases of one trigger that are sorted together; those of larger groups are split into windows


class Rolling:
    """Hashes of any run of bytes in a buffer of texts, from running sums."""

    def __init__(self, data: np.ndarray):
        self.size = len(data)
        self.sums = np.zeros(self.size + 1, dtype=np.uint64)
        np.cumsum(common.BYTE_VALUES[data] * common.cached_powers(common.BASE, self.size), out=self.sums[1:])
        self.scale = common.cached_powers(common.INVERSE, self.size + 1)

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return common.mix((self.sums[ends] - self.sums[starts]) * self.scale[starts])

    def all_runs(self, length: int) -> np.ndarray:
        return common.mix((self.sums[length:] - self.sums[:-length]) * self.scale[: self.size - length + 1])


def phrases(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(trigger, hash, text index, start in the text, number of windows, whether it repeats itself) of every phrase."""
    none = np.zeros(0, np.int64)
    nothing = none.view(np.uint64), none.view(np.uint64), none, none, none, none.astype(bool)
    if len(data) < length:
        return nothing
    rolling = Rolling(data)
    short = max(1, int(length * TRIGGER_SHARE))
    runs, width, span = rolling.all_runs(short), length - short + 1, 1
    least = runs
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    owners = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    windows = np.flatnonzero(owners[: len(data) - length + 1] == owners[length - 1 :])
    if not len(windows):
        return nothing
    new = np.ones(len(windows), dtype=bool)
    new[1:] = (least[windows[1:]] != least[windows[:-1]]) | (np.diff(windows) != 1)
    firsts = np.flatnonzero(new)
    starts = windows[firsts]
    counts = np.diff(np.append(firsts, len(windows)))
    # A window that begins with the trigger is its phrase's last, unless the trigger occurs again: only then can two
    # windows of one phrase be equal.
    again = runs[windows] == least[windows]
    again[:-1] &= ~new[1:]
    again[-1] = False
    hashes = rolling.runs(starts, starts + counts + length - 1)
    return least[starts], hashes, owners[starts], starts - offsets[owners[starts]], counts, np.add.reduceat(again, firsts) > 0


def _later(hashes: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Marks all but the first place, by document and start, of each hash."""
    order = np.lexsort((starts, docs, hashes))
    out = np.zeros(len(order), dtype=bool)
    out[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
    return out


def _alone(docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Keys of their own for places already settled, so that a frequent phrase sends one row per chunk to its group."""
    return common.mix(common.mix(docs.astype(np.uint64)) + starts.astype(np.uint64))


def _phrase_rows(documents: DataFrame, length: int) -> DataFrame:
    def work(batches):
        for batch in batches:
            for part in common.chunks(batch, "text"):
                triggers, hashes, owners, starts, counts, cyclic = phrases(*common.buffer(part.column("text")), length)
                docs = np.asarray(part.column("doc_id"))[owners]
                known = _later(hashes, docs, starts)
                triggers = np.where(known, _alone(docs, starts), triggers)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(triggers.view(np.int64)), pa.array(hashes.view(np.int64)), pa.array(docs),
                     pa.array(starts.astype(np.int32)), pa.array(np.where(known, -counts, counts).astype(np.int32)), pa.array(cyclic)],
                    ["trigger", "phrase", "doc_id", "start", "windows", "cyclic"],
                )

    return documents.select("doc_id", "text").mapInArrow(work, "trigger long, phrase long, doc_id long, start int, windows int, cyclic boolean")


def run_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """The rank of the ``length`` bytes from each place on among all such runs: a suffix array's order, by prefix doubling."""
    if len(data) < length:
        return np.zeros(0, np.int64)
    width = min(7, length)
    ranks = np.zeros(len(data) - width + 1, np.int64)
    for i in range(width):
        ranks = (ranks << 8) | data[i : i + len(ranks)]
    while True:
        order = np.argsort(ranks)
        inside = ranks[order]
        ranks[order] = np.cumsum(np.concatenate(([0], inside[1:] != inside[:-1])))
        if width == length:
            return ranks
        step = min(width, length - width)
        ranks = ranks[:-step] * len(data) + ranks[step:]
        width += step


def repeated_runs(data: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes from each of the ascending ``places`` on also stand at an earlier one."""
    ranks = run_ranks(data, length)[places]
    earliest = np.zeros(len(data) + 1, np.int64)
    earliest[ranks[::-1]] = places[::-1]
    return earliest[ranks] != places


def _places(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts`` places from each start on."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _stretches(owners: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where unbroken stretches of places begin, and how many places each has."""
    firsts = np.flatnonzero((np.diff(owners, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
    return firsts, np.diff(np.append(firsts, len(starts)))


def _dictionary(marked: DataFrame, length: int) -> DataFrame:
    """The phrases in ``open`` with their bytes; those with negative ``windows`` window by window.

    Rows without bytes are stretches of windows that came before in the same chunk of documents.
    """

    def work(batches):
        for batch in batches:
            for part in common.chunks(batch, "text"):
                data, offsets = common.buffer(part.column("text"))
                docs = np.asarray(part.column("doc_id"))
                lists = part.column("open")
                owners = np.repeat(np.arange(part.num_rows), np.diff(np.asarray(lists.offsets)))
                found = lists.flatten()
                starts, windows = (np.asarray(found.field(x)).astype(np.int64) for x in ("start", "windows"))
                keys = np.asarray(found.field("trigger"))
                large = windows < 0
                none = np.zeros(0, np.int64)
                known = none, none, none
                if large.any():
                    ordered = np.flatnonzero(large)[np.lexsort((starts[large], docs[owners[large]]))]
                    counts = -windows[ordered]
                    sizes = counts + length - 1
                    own = data[_places(starts[ordered] + offsets[owners[ordered]], sizes)]
                    places, at, who = _places(np.cumsum(sizes) - sizes, counts), _places(starts[ordered], counts), np.repeat(owners[ordered], counts)
                    before = repeated_runs(own, places, length)
                    firsts, counts = _stretches(who[before], at[before])
                    known = who[before][firsts], at[before][firsts], counts
                    hashes = Rolling(own).runs(places, places + length).view(np.int64)
                    keys, owners, starts, windows = (
                        np.concatenate((x[~large], y[~before])) for x, y in ((keys, hashes), (owners, who), (starts, at), (windows, np.ones(len(at), np.int64)))
                    )
                yield rows(_alone(docs[known[0]], known[1]).view(np.int64), docs[known[0]], *known[1:], pa.nulls(len(known[0]), pa.binary()))
                sizes = windows + length - 1
                ends = np.cumsum(sizes)
                cuts = np.searchsorted(ends, np.arange(common.CHUNK_BYTES, ends[-1] if len(ends) else 0, common.CHUNK_BYTES))
                for some in np.split(np.arange(len(sizes)), np.unique(cuts)):
                    content = data[_places((starts + offsets[owners])[some], sizes[some])]
                    limits = np.concatenate(([0], np.cumsum(sizes[some]))).astype(np.int32)
                    texts = pa.Array.from_buffers(pa.binary(), len(some), [None, pa.py_buffer(limits), pa.py_buffer(content)])
                    yield rows(keys[some], docs[owners[some]], starts[some], windows[some], texts)

    def rows(keys, docs, starts, windows, content):
        columns = [pa.array(keys), pa.array(docs), pa.array(starts.astype(np.int32)), pa.array(windows.astype(np.int32)), content]
        return pa.RecordBatch.from_arrays(columns, ["key", "doc_id", "start", "windows", "content"])

    return marked.select("doc_id", "text", "open").mapInArrow(work, "key long, doc_id long, start int, windows int, content binary")


def _repeated_windows(dictionary: DataFrame, length: int) -> DataFrame:
    """Stretches of windows (doc_id, start, windows) that came before in a phrase with the same key."""

    def work(batches):
        kept = None  # what the last group has shown so far, as it may go on
        for batch in batches:
            for part in common.chunks(batch, "content"):
                old = kept.num_rows if kept is not None else 0
                rows = pa.concat_batches([kept, part]) if old else part
                keys, docs, starts = (np.asarray(rows.column(x)) for x in ("key", "doc_id", "start"))
                data, offsets = common.buffer(rows.column("content"))
                counts = np.maximum(np.diff(offsets) - length + 1, 0)
                owners, places = np.repeat(np.arange(len(counts)), counts), _places(offsets[:-1], counts)
                again = repeated_runs(data, places, length)  # rows come in corpus order
                fresh = again & (owners >= old)
                who, at = owners[fresh], (places - offsets[owners] + starts[owners])[fresh]
                firsts, many = _stretches(who, at)
                settled = np.flatnonzero(counts == 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate((docs[who[firsts]], docs[settled]))),
                     pa.array(np.concatenate((at[firsts], starts[settled])).astype(np.int32)),
                     pa.array(np.concatenate((many, np.asarray(rows.column("windows"))[settled])).astype(np.int32))],
                    ["doc_id", "start", "windows"],
                )
                adds = np.bincount(owners[~again], minlength=len(counts)) > 0
                kept = rows.filter(pa.array(adds & (keys == keys[-1])))

    in_order = dictionary.repartition("key").sortWithinPartitions("key", "doc_id", "start")
    return in_order.mapInArrow(work, "doc_id long, start int, windows int")


def repeats(documents: DataFrame, length: int = 100) -> DataFrame:
    """For each document with repeats, the stretches (start, windows) that came before: ``whole`` phrases and ``parts`` of others."""
    in_phrase = Window.partitionBy("trigger").orderBy("phrase", "doc_id", "start")
    in_group = Window.partitionBy("trigger")
    settled = (
        _phrase_rows(documents, length)
        .withColumn("before", F.lag("phrase").over(in_phrase))
        .withColumn("whole", (F.col("windows") < 0) | F.coalesce(F.col("before") == F.col("phrase"), F.lit(False)))
        .withColumn("other", F.max("phrase").over(in_group) != F.min("phrase").over(in_group))
        .withColumn("bytes", F.sum(F.when(~F.col("whole"), F.col("windows").cast("long") + length)).over(in_group))
        .where("whole or other or cyclic")
    )
    place = F.struct("start", F.abs("windows").alias("windows"))
    phrase = F.struct("start", F.when(F.col("bytes") > GROUP_BYTES, -F.col("windows")).otherwise(F.col("windows")).alias("windows"), "trigger")
    marks = common.stored(
        settled.groupBy("doc_id").agg(F.collect_list(F.when(F.col("whole"), place)).alias("whole"), F.collect_list(F.when(~F.col("whole"), phrase)).alias("open")),
        "repeated-phrases",
    )
    edges = documents.join(marks.where("size(open) > 0").select("doc_id", "open"), "doc_id")
    parts = _repeated_windows(_dictionary(edges, length), length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("parts"))
    return marks.select("doc_id", "whole").join(common.stored(parts, "repeated-windows"), "doc_id", "left")


def remove_repeats(documents: DataFrame, length: int = 100, keep_text: bool = True, carried: tuple[str, ...] = ()) -> DataFrame:
    """Every document (doc_id, text) without the bytes that a repeated run of ``length`` bytes covers.

    A run is repeated if it also starts earlier: in a document with a smaller doc_id, or further up in the same one.
    All runs are judged on the texts as given. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (unbroken
    removed stretches), ``kept_sha256`` and, if asked for, the remaining ``text``, in which a character that lost some
    of its bytes is left out. Columns named in ``carried`` are passed on. Null texts count as empty.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *carried)
    found = documents.join(repeats(documents.select("doc_id", "text"), length), "doc_id", "left")

    def work(batches):
        for batch in batches:
            for part in common.chunks(batch, "text"):
                data, offsets = common.buffer(part.column("text"))
                rows = []
                for i in range(part.num_rows):
                    text = data[offsets[i] : offsets[i + 1]]
                    change = np.zeros(len(text) + 1, dtype=np.int32)
                    for name in ("whole", "parts"):
                        if (found := part.column(name)[i]).is_valid and len(found):
                            starts = np.asarray(found.values.field("start"))
                            np.add.at(change, starts, 1)
                            np.add.at(change, starts + np.asarray(found.values.field("windows")) + length - 1, -1)
                    removed = np.cumsum(change[:-1]) > 0
                    kept = text[~removed].tobytes()
                    spans = int(removed[:1].sum() + (removed[1:] & ~removed[:-1]).sum())
                    rows.append((len(text), int(removed.sum()), spans, hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore") if keep_text else None))
                columns = [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns, *(part.column(c) for c in carried)], [*names, *carried])

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"]
    more = "".join(f", `{c}` {documents.schema[c].dataType.simpleString()}" for c in carried)
    out = found.select("doc_id", "text", "whole", "parts", *carried).mapInArrow(
        work, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string" + more
    )
    return out if keep_text else out.drop("text")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses when passages of 100 bytes and more that came before are removed."""
    return remove_repeats(common.table(spark, tables_dir, "documents"), keep_text=False)
