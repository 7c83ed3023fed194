"""From raw documents to packed training sequences, one stage at a time.

Every stage takes ``(spark, docs, sf_dir)``, with ``docs`` in the columns of the documents table, and returns what it
keeps in the same columns; the last returns the packed pieces. Tables such as the benchmark are read from ``sf_dir``.

Further columns are passed on up to the last stage, whatever their names. ``doc_id`` is never null or repeated. Null and
empty texts go in the first stage. Of equal texts the one with the smallest ``doc_id`` stays. Very long texts are treated
whole. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrecon.llm import common, decontamination, language, near_duplicates, packing, repeated_text


def _named_apart(docs: DataFrame, *needed: str) -> DataFrame:
    """``docs`` with neutral names for all columns but the ``needed`` ones, so that none clashes with an operator's own."""
    return docs.toDF(*(c if c in needed else f"carried_{i}" for i, c in enumerate(docs.columns)))


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and note the language found on the others.

    If no document that may be learned from has a language, the others keep the one they had, null included.
    """
    codes = language.train(docs)
    if not codes.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    plain = _named_apart(docs, "doc_id", "text", "lang")
    found = language.identify(plain, codes, carried=tuple(c for c in plain.columns if c not in ("doc_id", "lang")))
    return found.where(F.col("lang_pred") != language.UNKNOWN).withColumn("lang", F.col("lang_pred")).select(plain.columns).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    others = near_duplicates.group(docs).where("component_id <> doc_id").select("doc_id")
    return common.join_ids(docs, others, "left_anti").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that came before, and drop documents of which nothing else is left."""
    plain = _named_apart(docs, "doc_id", "text", "n_chars")
    rest = tuple(c for c in plain.columns if c not in ("doc_id", "text", "n_chars"))
    found = repeated_text.remove_repeats(plain, carried=rest).where("n_removed = 0 or trim(text) <> ''")
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(plain.columns).toDF(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    leaks = decontamination.leaks(docs, common.table(spark, sf_dir, "benchmark")).select("doc_id")
    return common.join_ids(docs, leaks, "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and give every piece its place in a training sequence."""
    return packing.packed_documents(spark, sf_dir, docs)


STAGES = [
    ("identify languages", identify_languages),
    ("drop near duplicates", drop_near_duplicates),
    ("remove repeated passages", remove_repeated_passages),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again by the next."""
    docs = common.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = common.stored(stage(spark, docs, sf_dir), "corpus")
    return docs
