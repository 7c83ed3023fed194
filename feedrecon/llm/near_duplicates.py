"""Near-duplicate documents: an exact Jaccard join of word n-gram sets, and the groups that its links form.

Two sets that are alike enough share one of the first few n-grams of a common
order, rarest first. Documents that share such a prefix n-gram are candidates,
unless too little of their sets is left from there on; a filter on the sets'
sizes per hash range drops more of them, and each pair left is verified once on
its whole sets. As only the groups are asked for, pairs whose documents a chain
of links already joins need no check. So each document first meets the least
edited one that it shares n-grams with, which brings a large group of near
copies together without its pairs being listed; then all candidates that are
still apart are compared, so no link between groups is lost.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedrecon.llm import common
from feedrecon.llm.components import components

SLOT_BITS = 20
SLOTS = 1 << SLOT_BITS  # hash slots of the frequency table that orders the n-grams
BLOCK = 4096  # slots per row while tasks' tables are added up
RANGES = 64  # hash ranges whose sizes the suffix filter compares


def _frequencies(documents: DataFrame, width: int) -> np.ndarray:
    """A rank per hash slot, rarest first, from the n-grams of all documents; its size doesn't depend on theirs."""

    def count(batches):
        total = np.zeros(SLOTS, dtype=np.int64)
        for batch in batches:
            for part in common.chunks(batch, "text"):
                words = common.word_hashes(*common.buffer(part.column("text")))
                _, h = common.shingle_hashes(words, width)
                total += np.bincount((h >> np.uint64(64 - SLOT_BITS)).astype(np.int64), minlength=SLOTS)
        blocks = total.reshape(-1, BLOCK)
        there = np.flatnonzero(blocks.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(there.astype(np.int32)), pa.array(list(blocks[there]), pa.list_(pa.int64()))], ["block", "totals"]
        )

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"block": frame["block"].iloc[:1], "totals": [np.sum(frame["totals"].tolist(), axis=0)]})

    schema = "block int, totals array<long>"
    counted = documents.select("text").mapInArrow(count, schema)
    # Added up in two steps, so that no group grows with the number of tasks.
    counted = counted.groupBy("block", F.spark_partition_id() % 64).applyInPandas(add, schema).groupBy("block").applyInPandas(add, schema)
    totals = np.zeros((SLOTS // BLOCK, BLOCK), dtype=np.int64)
    for row in counted.toPandas().itertuples():
        totals[row.block] = row.totals
    ranks = np.empty(SLOTS, dtype=np.uint64)
    ranks[np.argsort(totals.ravel(), kind="stable")] = np.arange(SLOTS) >> (SLOT_BITS - 16)
    return ranks


def _summaries(documents: DataFrame, width: int, percent: int, ranks: np.ndarray) -> DataFrame:
    """Per document: the size of its set, two hashes of the whole set, the prefix, and the set's size per hash range."""

    def work(batches):
        for batch in batches:
            for part in common.chunks(batch, "text"):
                words = common.word_hashes(*common.buffer(part.column("text")))
                owners, h = common.shingle_hashes(words, width)
                bounds = np.searchsorted(owners, np.arange(part.num_rows + 1))
                sizes, keys = np.zeros(part.num_rows, np.int64), np.zeros((2, part.num_rows), np.uint64)
                prefixes, spreads = [], np.zeros((part.num_rows, RANGES), np.int32)
                for i in range(part.num_rows):
                    own = np.unique(h[bounds[i] : bounds[i + 1]])
                    n = sizes[i] = len(own)
                    if not n:
                        prefixes.append(np.zeros(0, np.int64))
                        continue
                    keys[0, i], keys[1, i] = own.sum(), (own * (own >> np.uint64(7) | np.uint64(1))).sum()
                    spreads[i] = np.bincount((own >> np.uint64(58)).astype(np.int64), minlength=RANGES)
                    ordered = np.sort((ranks[(own >> np.uint64(64 - SLOT_BITS)).astype(np.int64)] << np.uint64(47)) | (own & np.uint64((1 << 47) - 1)))
                    prefixes.append(ordered[: n - -(-percent * n // 100) + 1].view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes), *(pa.array(k.view(np.int64)) for k in keys), pa.array(prefixes, pa.list_(pa.int64())),
                     pa.array(list(spreads), pa.list_(pa.int32()))],
                    ["doc_id", "n", "key", "key2", "prefix", "spread"],
                )

    return documents.select("doc_id", "text").mapInArrow(
        work, "doc_id long, n long, key long, key2 long, prefix array<long>, spread array<int>"
    )


def _sets(documents: DataFrame, width: int) -> DataFrame:
    def work(batches):
        for batch in batches:
            for part in common.chunks(batch, "text"):
                owners, h = common.shingle_hashes(common.word_hashes(*common.buffer(part.column("text"))), width)
                bounds = np.searchsorted(owners, np.arange(part.num_rows + 1))
                own = [np.unique(h[a:b]).view(np.int64) for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(own, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    return documents.select("doc_id", "text").mapInArrow(work, "doc_id long, shingles array<long>")


def _enough(shared: Column, n: Column, m: Column, percent: int) -> Column:
    return 100 * shared >= percent * (n + m - shared)


def _linked(pairs: DataFrame, summaries: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are alike enough, each verified once; only texts in likely pairs are read again."""
    sized = summaries.select("doc_id", "n", "spread")
    a, b = (sized.toDF(x, f"n_{x}", f"spread_{x}") for x in "ab")
    most = F.aggregate(F.zip_with("spread_a", "spread_b", lambda x, y: F.least(x, y).cast("long")), F.lit(0).cast("long"), lambda x, y: x + y)
    likely = common.stored(
        pairs.join(a, "a").join(b, "b").where(_enough(most, F.col("n_a"), F.col("n_b"), percent)).select("a", "b", "n_a", "n_b"), "ngram-pairs"
    )
    members = likely.select(F.explode(F.array("a", "b")).alias("doc_id"))
    sets = common.stored(_sets(common.join_ids(documents, members), width), "ngram-sets")
    shared = F.size(F.array_intersect("set_a", "set_b")).cast("long")
    return common.stored(
        likely.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
        .where(_enough(shared, F.col("n_a"), F.col("n_b"), percent)).select("a", "b"), "ngram-links"
    )


def _apart(postings: DataFrame, joined: DataFrame) -> DataFrame:
    """The postings (token, doc_id, n, left) of n-grams whose documents are not all in one component yet."""
    labelled = postings.join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "doc_id"))
    mixed = labelled.groupBy("token").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least <> most")
    return common.stored(labelled.join(mixed.select("token"), "token").select("token", "doc_id", "n", "left", "component"), "ngram-apart")


def _alike(a: str, b: str, n_a: str, n_b: str, percent: int) -> Column:
    """Whether two sets can be alike if an n-gram is the first that they share; ``a`` and ``b`` are what is left from it on.

    A linked pair meets this at its first shared n-gram, so pairs that meet it at none need no comparison.
    """
    return _enough(F.least(a, b), F.col(n_a), F.col(n_b), percent)


def _partners(shared: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of each document and the ``centre`` that it shares most n-grams with."""
    met = shared.where("doc_id <> centre.doc_id").where(_alike("left", "centre.left", "n", "centre.n", percent))
    met = met.groupBy("doc_id", F.col("centre.doc_id").alias("other")).count()
    best = met.groupBy("doc_id").agg(F.max_by("other", F.struct("count", "other")).alias("other"))
    return best.select(F.greatest("doc_id", "other").alias("a"), F.least("doc_id", "other").alias("b")).distinct()


def _candidates(apart: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of different components that may link."""
    a, b = (apart.select("token", *(F.col(c).alias(f"{c}_{x}") for c in ("doc_id", "n", "left", "component"))) for x in "ab")
    met = a.join(b, "token").where("doc_id_a > doc_id_b and component_a <> component_b").where(_alike("left_a", "left_b", "n_a", "n_b", percent))
    return met.select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct()


def group(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document (doc_id, text).

    A document's set holds its distinct runs of ``width`` words (A-Z in lower case), or its whole word sequence if it
    is shorter. Documents link if their sets' Jaccard similarity is at least ``percent`` hundredths; a component is
    named after its smallest doc_id. Null texts and texts without words have empty sets and link with nothing.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    everything = common.stored(_summaries(documents, width, percent, _frequencies(documents, width)), "ngram-summaries")

    # Equal sets form a class, and only its smallest doc_id goes on.
    classes = everything.where("n > 0").groupBy("n", "key", "key2").agg(F.min("doc_id").alias("first"))
    classes = common.stored(classes, "ngram-classes")
    firsts = everything.join(classes.select(F.col("first").alias("doc_id")), "doc_id")
    postings = firsts.select("doc_id", "n", F.posexplode("prefix").alias("place", "token")).withColumn("left", F.col("n") - F.col("place"))

    # The rarest n-grams come first, and those of edits are rare: where few come before a shared one, few edits were made.
    by_edits = Window.partitionBy("token").orderBy(F.col("place") / F.col("n"), "doc_id")
    shared = (
        postings.withColumn("before", F.lag("doc_id").over(by_edits)).withColumn("after", F.lead("doc_id").over(by_edits))
        .withColumn("centre", F.first(F.struct("doc_id", "n", "left")).over(by_edits))
        .where("before is not null or after is not null")
    )
    shared = common.stored(shared.select("token", "doc_id", "n", "left", "centre"), "ngram-postings")

    pairs = common.stored(_partners(shared, percent), "ngram-partners")
    joined = components(_linked(pairs, everything, documents, width, percent), "ngram-components")
    rest = _candidates(_apart(shared.drop("centre"), joined), percent).join(pairs, ["a", "b"], "left_anti")
    more = _linked(rest, everything, documents, width, percent)
    if not more.isEmpty():
        joined = components(joined.toDF("a", "b").unionByName(more), "ngram-components")

    named = classes.join(joined.withColumnRenamed("node", "first"), "first", "left")
    named = named.select("n", "key", "key2", F.coalesce("component", "first").alias("component"))
    return everything.select("doc_id", "n", "key", "key2").join(named, ["n", "key", "key2"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near duplicates: distinct runs of four words, similarity 0.85 or more."""
    return group(common.table(spark, tables_dir, "documents"), width=4, percent=85)
