"""The text operators applied to the tables of a folder, with production settings.

Every job takes the session and a folder with ``documents.parquet``,
``pages.parquet``, ``benchmark.parquet`` and ``conversations.parquet``.
Vocabulary files are read from the folder named by TOKENIZER_DIR, which has
to exist on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from creatorlens.llm import (
    collocations,
    decontamination,
    fertility,
    license_scan,
    packing,
    page_text,
    ranked_search,
    secrets,
    sharding,
    simhash,
    similarity_join,
    token_file,
)
from creatorlens.llm.common import table
from creatorlens.session import scratch_path

# Sequences are limited by their tokens alone: the other two capacities are as
# large as 2,048 tokens can ever need.
SEQUENCE = packing.Capacities(tokens=2048, documents=2048, attention=2048.0**2)


def vocabulary(name: str) -> str:
    """The path of a vocabulary file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into 16 shards that keep their rows when a shard is added."""
    return sharding.shard_documents(table(spark, folder, "documents"), sharding.uniform_tree(16))


def fertility_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by word counts, repetition and tokenizer fertility."""
    return fertility.score_texts(table(spark, folder, "documents"), vocabulary("piece_bpe_32k.model"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"), 0, SEQUENCE)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token file in the shared folder and list them as read back."""
    path = scratch_path(spark, "token-file")
    token_file.write_token_file(table(spark, folder, "documents"), path, vocabulary("byte_bpe_50k.json"), 2)
    return token_file.read_token_file(spark, path)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find the secrets in all documents."""
    return secrets.secret_report(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of all web pages."""
    return page_text.extract_pages(table(spark, folder, "pages"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label all documents with the licenses they state."""
    return license_scan.find_licenses(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find all documents that hold benchmark items, verbatim or with other numbers, names and units."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose three-word n-grams agree by 90 percent or more."""
    return similarity_join.similar_groups(table(spark, folder, "documents"), ngram=3, percent=90)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose fingerprints differ in at most four bits."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all documents for every benchmark item and return the best ones."""
    return ranked_search.search_texts(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Find the phrases of every language in the documents whose words belong together."""
    return collocations.find_collocations(table(spark, folder, "documents"))
