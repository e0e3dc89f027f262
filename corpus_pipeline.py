"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. Between stages
the documents are written as Parquet to the cluster's shared folder and read
again, so a lost executor never costs more than a part of one stage.

    from corpus_pipeline import run
    sequences = run(spark, "/data/corpus")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.llm import decontamination, fertility, packing, secrets, similarity_join
from creatorlens.llm.common import bounded, persisted, table
from creatorlens.llm.jobs import SEQUENCE, vocabulary
from creatorlens.session import scratch_path

# Texts are left out for benchmark items from so many matched words on.
LEAST_LEAKED = 8


def _without(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """``docs`` without the listed ids."""
    return docs.join(bounded(persisted(doc_ids.distinct())), "doc_id", "left_anti").select(docs.columns)


def good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out short, repetitive and noisy documents."""
    return fertility.keep_good_texts(docs, vocabulary("piece_bpe_32k.model"))


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = similarity_join.similar_groups(docs, ngram=5, percent=80)
    return _without(docs, groups.where("doc_id <> component_id").select("doc_id"))


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold benchmark items, in at least ``LEAST_LEAKED`` words.

    Shorter items, down to a single common word, stand in many texts by chance.
    """
    leaks = decontamination.find_leaks(docs, table(spark, folder, "benchmark")).where(F.col("matched_words") >= LEAST_LEAKED)
    return _without(docs, leaks.select("doc_id"))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials inside texts; every document stays. A column ``n_chars`` follows the new text."""
    clean = secrets.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into sequences of 2,048 tokens."""
    return packing.pack_documents(docs, vocabulary("word_bpe_49k.json"), 0, SEQUENCE)


STAGES = [
    ("quality rules", good_texts),
    ("near copies", distinct_texts),
    ("benchmark decontamination", clean_of_benchmarks),
    ("secret redaction", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces.

    ``documents.parquet`` needs doc_id, text and lang; other columns go
    along. NULL and empty texts, and texts of few words, are left out by the
    first stage. An empty table gives no pieces.
    """
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
