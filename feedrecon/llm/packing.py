"""Best-fit packing of tokenised documents into training sequences of a fixed length.

Bin completion plans the packing on the histogram of piece lengths, which has
at most as many entries as a sequence has tokens, however large the corpus
is. Around the longest length left, a branch-and-bound search looks for the
best undominated filling; that filling is then used for as many sequences as
the histogram allows. The pieces themselves take their places in parallel:
each is numbered among those of its length, and the number says where it goes.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache
from itertools import islice, pairwise
from string import ascii_lowercase, ascii_uppercase, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedrecon.llm import common

CAPACITY = 4096
END_OF_TEXT = 1
TOKENIZER = "word_bpe_49k.json"
KEPT_WORDS = 200_000  # whose ids a Python worker remembers, in about 40 MB, and as many from before
MARK = "\x01"  # between white space, a control character becomes one id of its own

# By the last byte of an ASCII character or both bytes of a longer one: whether it is a letter. A capital that becomes a small
# letter and an accent does not count, as the accent belongs to the punctuation after it.
SHORT = np.where(np.arange(256) < 0x80, 0, 256)
LETTERS = np.zeros(1 << 16, dtype=bool)
LETTERS[[int.from_bytes(chr(i).encode()) for i in range(0x800) if chr(i).lower().isalpha()]] = True


class WordTokens:
    """Token ids of whole texts from a tokenizer that drops white space, so that words can be encoded once each.

    Texts are split and put together as columns, and only the distinct words of a call are looked up one by one.
    New words go through the tokenizer many at a time: words of letters alone, most of all, are told apart by the tokens
    that end a word, if the tokenizer has such, and others by a mark in between. When as many as are to be remembered
    have come, those that have been used since the last time are kept, so frequent words are never forgotten. Punctuation
    after a letter is cut off where the tokenizer does so too, and capitals become small letters where it makes them so;
    thus a word is the same at either end of a sentence.
    """

    def __init__(self, path: str, kept: int = KEPT_WORDS):
        from tokenizers import Tokenizer

        self.tokenizer, self.kept = Tokenizer.from_file(path), kept
        (self.mark,) = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        cut, form = self.tokenizer.pre_tokenizer, self.tokenizer.normalizer
        ends = [c for c in punctuation if cut and all(cut.pre_tokenize_str(x)[0][0] == "a" for x in (f"a{c}", f"a{c}a"))]
        ends = set(ends).difference(*self.special)
        self.ends = np.isin(np.arange(256), [ord(c) for c in ends])
        self.lowers = bool(form) and form.normalize_str(ascii_uppercase) == ascii_lowercase
        suffix, vocabulary = getattr(self.tokenizer.model, "end_of_word_suffix", None), self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, dtype=bool)  # by id: whether it ends a word
        self.last[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.seen: dict[str, bytes] = {"": b""}
        self.before: dict[str, bytes] = {}

    def __call__(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """Ids as little-endian unsigned 32-bit values, one string of bytes per text."""
        parts = pc.split_pattern(self._spaced(pa.array(texts, pa.string()) if isinstance(texts, list) else texts), " ")
        distinct = parts.flatten().dictionary_encode()
        # To split one long string is far quicker than to fetch words from a column one by one.
        data, offsets = common.buffer(distinct.dictionary)
        words = np.insert(data, offsets[1:-1], ord(" ")).tobytes().decode().split(" ")
        if len(self.seen) > self.kept:
            self.before, self.seen = self.seen, {"": b""}
        found = list(map(self.seen.get, words))
        new = [i for i, ids in enumerate(found) if ids is None]
        if self.before:
            self.seen.update([(words[i], self.before[words[i]]) for i in new if words[i] in self.before])
        self._encode([words[i] for i in new if words[i] not in self.seen])
        for i in new:
            found[i] = self.seen[words[i]]
        _, places, data = pa.array(found, pa.large_binary()).take(distinct.indices).buffers()
        cuts = np.frombuffer(places, dtype=np.int64)[parts.offsets.to_numpy()].tolist()
        data = memoryview(data or b"")
        return [bytes(data[start:end]) for start, end in pairwise(cuts)]

    def _spaced(self, texts: pa.Array) -> pa.Array:
        """Texts of the same tokens, with spaces as the only white space and between letters and punctuation after them."""
        data, offsets = common.buffer(texts)
        data = np.where(common.WHITE_SPACE[data], np.uint8(ord(" ")), data)
        if self.lowers:
            after = np.append(data[1:], np.uint8(0))
            # Other letters than these may be accents, with which a capital can become one letter where a small one cannot.
            small = np.where((after < 0x80) | (after == 0xC3), common.LOWER[data], data)
            text = small.tobytes()
            if not any(token.encode() in text for token in self.special):
                data = small
        ends = np.flatnonzero(self.ends[data])
        ends = ends[ends > 1]
        cuts = ends[LETTERS[data[ends - 2].astype(np.int64) * SHORT[data[ends - 1]] + data[ends - 1]]]
        offsets = offsets + np.searchsorted(cuts, offsets)
        return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(np.insert(data, cuts, ord(" "))))

    def rest(self, kept: int = 50_000) -> None:
        """Between tasks, remember only the words met first, most of them frequent ones."""
        self.before, self.seen = {}, dict(islice(self.seen.items(), kept))

    def _encode(self, words: list[str]) -> None:
        letters = [word for word in words if word.isalpha()]
        words = [word for word in words if not word.isalpha()]
        for i in range(0, len(letters), 5_000):
            some = letters[i : i + 5_000]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, dtype="<u4")
            ends = np.flatnonzero(self.last[ids]) + 1
            if len(ends) != len(some):  # the tokenizer splits one of them
                words += some
                continue
            data, start = ids.tobytes(), 0
            for word, end in zip(some, (4 * ends).tolist()):
                self.seen[word] = data[start:end]
                start = end
        marked = [word for word in words if MARK in word]
        for word, found in zip(marked, self.tokenizer.encode_batch_fast(marked, add_special_tokens=False)):
            self.seen[word] = np.array(found.ids, dtype="<u4").tobytes()
        plain = [word for word in words if MARK not in word]
        for i in range(0, len(plain), 5_000):
            some = plain[i : i + 5_000]
            ids = np.array(self.tokenizer.encode_batch_fast([f" {MARK} ".join(some)], add_special_tokens=False)[0].ids, dtype="<u4")
            data, start = ids.tobytes(), 0
            for word, end in zip(some, [*np.flatnonzero(ids == self.mark).tolist(), len(ids)], strict=True):
                self.seen[word] = data[start : 4 * end]
                start = 4 * end + 4


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordTokens:
    """One encoder per Python worker, so that later tasks find the words of earlier ones."""
    return WordTokens(path)


def pieces(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of every document (doc_id, text): its ids and an end-of-text id, cut every ``capacity`` ids.

    Null text counts as empty and gives one piece with the end-of-text id alone.
    """
    end = np.array([END_OF_TEXT], dtype="<u4").tobytes()

    def work(batches):
        encode = _encoder(tokenizer)
        for batch in batches:
            for part in common.chunks(batch, "text"):
                rows = []
                for doc, ids in zip(part.column("doc_id").to_pylist(), encode(part.column("text"))):
                    ids += end
                    for i, at in enumerate(range(0, len(ids), 4 * capacity)):
                        piece = ids[at : at + 4 * capacity]
                        rows.append((doc, i, at // 4, len(piece) // 4, zlib.crc32(piece)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows), (part.column("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )
        encode.rest()

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(work, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_filling(room: int, left: np.ndarray, longest: int, effort: int = 400) -> list[int]:
    """Lengths that fill ``room`` best, from ``left`` (pieces left of each length), none above ``longest``.

    Lengths are tried from the longest down (best fit), so the first leaf is the incumbent; a branch is dropped when
    even filling it up to its bound would waste as much. Only undominated fillings count: a length is passed over
    only for a shorter one, and no filling is left to which another piece could be added. ``effort`` bounds the nodes.
    """
    lengths = np.flatnonzero(left[: min(room, longest) + 1])
    if not len(lengths):
        return []
    best, least, nodes = [], room + 1, 0
    stack = [(room, len(lengths), ())]
    while stack and least and nodes < effort:
        space, below, chosen = stack.pop()
        nodes += 1
        at = int(np.searchsorted(lengths[:below], space, side="right")) - 1
        while at >= 0 and chosen.count(int(lengths[at])) >= left[lengths[at]]:
            at -= 1
        if at < 0:
            if space < least:
                best, least = list(chosen), space
            continue
        length = int(lengths[at])
        if at > 0:
            shorter = int(lengths[at - 1])
            # One piece alone fills up to ``shorter``; two or more may fill everything.
            if (space - shorter if space < 2 * int(lengths[0]) else 0) < least:
                stack.append((space, at, chosen))
        stack.append((space - length, at + 1, (*chosen, length)))
    return best


def plan(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[int]]]:
    """(number of sequences, lengths in each) that together use every piece of the histogram exactly once."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in histogram.items():
        left[length] = count
    out = []
    while left.any():
        longest = int(np.flatnonzero(left)[-1])
        left[longest] -= 1
        filling = [longest, *best_filling(capacity - longest, left, longest)]
        left[longest] += 1
        used, need = np.unique(filling, return_counts=True)
        times = int((left[used] // need).min())
        left[used] -= times * need
        out.append((times, filling))
    return out


def pack(found: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``found`` (doc_id, piece, length and more; one row per piece) with ``sequence_id`` and ``offset``.

    Read more than once, so ``found`` should be a stored table.
    """
    spark = found.sparkSession
    salts = common.partitions(spark)
    salted = found.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)).cast("int"))
    counts = common.stored(salted.groupBy("length", "salt").agg(F.count("*").alias("n")), "packing-counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    # For each length, in the order of the plan: how many pieces each filling takes, and where in a sequence they go.
    slots: dict[int, list[tuple[int, int, int]]] = {}
    first = 0
    for times, filling in plan(histogram, capacity):
        offset = 0
        for length in filling:
            slots.setdefault(length, []).append((times, first, offset))
            offset += length
        first += times
    places = {k: (np.cumsum([0] + [x[0] for x in v]), np.array([x[1:] for x in v])) for k, v in slots.items()}

    before = counts.withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("salt")) - F.col("n")).drop("n")
    numbered = (
        salted.withColumn("number", F.row_number().over(Window.partitionBy("length", "salt").orderBy("doc_id", "piece")))
        .join(before, ["length", "salt"]).withColumn("number", F.col("number") - 1 + F.col("before")).drop("salt", "before")
    )

    def seat(frames):
        for frame in frames:
            sequence, offset = np.zeros(len(frame), np.int64), np.zeros(len(frame), np.int64)
            lengths, numbers = frame["length"].to_numpy(), frame["number"].to_numpy()
            for length in np.unique(lengths):
                own = lengths == length
                starts, where = places[int(length)]
                slot = np.searchsorted(starts, numbers[own], side="right") - 1
                sequence[own] = where[slot, 0] + numbers[own] - starts[slot]
                offset[own] = where[slot, 1]
            yield frame.drop(columns="number").assign(sequence_id=sequence, offset=offset)[names]

    names = [*found.columns, "sequence_id", "offset"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in found.schema) + ", sequence_id long, offset long"
    return numbered.mapInPandas(seat, schema)


def packed_documents(
    spark: SparkSession, tables_dir: str, documents: DataFrame | None = None, tokenizer: str | None = None
) -> DataFrame:
    """Every piece of every document with its place in the packed sequences.

    ``tokenizer`` is the path of a tokenizer file; by default the word tokenizer in the folder ``TOKENIZER_DIR``.
    """
    if documents is None:
        documents = common.table(spark, tables_dir, "documents")
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    found = common.stored(pieces(documents, path), "packing-pieces")
    return pack(found).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
