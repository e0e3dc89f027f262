"""License statements in texts by diagonal voting.

Every run of three words in a text is hashed and joined to the places where
it stands in a library of license statements. Matches whose position in the
text and in the statement differ by the same offset lie on one diagonal; each
is a vote for the statement beginning there. Neighbouring diagonals are
merged, so that a few words put in or left out do no harm, and a span counts
when it covers enough of the statement's places within a plausible length.
Statements that differ in a license's name need that name inside the span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creatorlens.llm.common import ascii_lower, let, persisted, row_key

GRAM = 3
NOT_WORD = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"

# Short phrases that settle the license; they have to match word by word.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Names of licenses; the words that follow each other tell one variant from another.
NAMES = {
    **{f"creative commons attribution {version}": "cc-by" for version in ("4", "3", "2", "license", "international", "unported")},
    **{f"creative commons attribution {nc} {version}": "cc-by-nc"
       for nc in ("noncommercial", "non commercial") for version in ("4", "3", "2", "license", "international", "unported")},
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution noncommercial sharealike": "cc-by-nc-sa",
    "creative commons attribution non commercial share alike": "cc-by-nc-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noderivs": "cc-by-nd",
    "creative commons attribution noncommercial noderivatives": "cc-by-nc-nd",
    "creative commons attribution noncommercial noderivs": "cc-by-nc-nd",
}

# Characteristic sentences of common licenses; most of their words have to match.
_GNU = "this program is free software you can redistribute it and or modify it under the terms of the {} as published by the free software foundation"
STATEMENTS = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance "
    "with the license": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted provided that "
    "the following conditions are met": "bsd",
    _GNU.format("gnu general public license"): "gpl",
    _GNU.format("gnu lesser general public license"): "lgpl",
    _GNU.format("gnu affero general public license"): "agpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "all rights reserved no part of this publication may be reproduced": "all-rights-reserved",
}
# Statements that differ in a name alone count only where that name stands in them.
KEYS = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
}
# Diagonals at most this far apart belong to one span.
SLACK = 4
LEAST_COVERED = 0.6


def words_of(text: Column) -> Column:
    """The words of a text in lower case; NULL has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), NOT_WORD), "")


def grams(words: Column) -> Column:
    """The hash of every run of ``GRAM`` words, in order."""
    starts = F.when(F.size(words) >= GRAM, F.sequence(F.lit(0), F.size(words) - GRAM)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + n) for n in range(GRAM))))


def template_grams(spark: SparkSession) -> DataFrame:
    """Every run of words of the library of phrases, names and statements: a few hundred rows."""
    kinds = {"phrase": PHRASES, "name": NAMES, "key": KEYS, "statement": STATEMENTS}
    rows = [(text, label, kind) for kind, texts in kinds.items() for text, label in texts.items()]
    templates = spark.createDataFrame(rows, "template string, label string, kind string")
    hashed = templates.select(
        F.xxhash64("template", "kind").alias("template"), "label", "kind", let(words_of(F.col("template")), grams).alias("grams")
    )
    return hashed.select("template", "label", "kind", F.size("grams").alias("n_grams"), F.posexplode("grams").alias("place", "gram"))


def find_licenses(docs: DataFrame) -> DataFrame:
    """License labels for every row of ``docs`` (doc_id, text).

    Next to the labels stand the number of exact phrases, the first and last
    word where one starts, and the best coverage of any statement as score.
    NULL, empty and short texts have no label and a score of 0. Rows that are
    equal each get the same result, and an empty table gives none.
    """
    # One more entry, without a hash, stands for the text itself.
    hashed = lambda words: F.struct(F.size(words).alias("n_words"), F.array_append(grams(words), F.lit(None).cast("long")).alias("grams"))
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("row_key"),
        let(words_of(F.col("text").cast("string")), hashed).alias("text"),
    )
    runs = texts.select("doc_id", "row_key", "text.n_words", F.posexplode("text.grams").alias("at", "gram"))
    hits = persisted(
        runs.join(F.broadcast(template_grams(docs.sparkSession)), "gram", "left")
        .where("gram is null or template is not null")
        .select("doc_id", "row_key", "n_words", "at", "template", "label", "kind", "n_grams", "place")
    )
    # A statement has fewer than 64 places, one bit each, so that repeated words count once.
    place = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("place"))
    votes = (
        hits.where("template is not null")
        .groupBy("row_key", "template", "label", "kind", "n_grams", (F.col("at") - F.col("place")).alias("diagonal"))
        .agg(F.bit_or(place).alias("places"), F.min("at").alias("first"), F.max("at").alias("last"))
    )
    exact = votes.where("kind <> 'statement' and bit_count(places) = n_grams").select(
        "row_key", "label", "kind", F.col("diagonal").alias("start"), F.lit(1.0).alias("covered")
    )
    order = Window.partitionBy("row_key", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > SLACK, F.lit(True))
    spans = (
        votes.where("kind = 'statement'")
        .withColumn("span", F.sum(apart.cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("row_key", "template", "label", "n_grams", "span")
        .agg(F.bit_count(F.bit_or("places")).alias("votes"), F.min("first").alias("start"), F.max("last").alias("last"))
    )
    covered = F.col("votes") / F.col("n_grams")
    close = spans.where((covered >= LEAST_COVERED) & (F.col("last") - F.col("start") <= 2 * F.col("n_grams")))
    keys = exact.where("kind = 'key'").select("row_key", "label", F.col("start").alias("key_at"))
    inside = F.col("key_at").between(F.col("start"), F.col("last") + GRAM)
    keyed = F.col("label").isin(*KEYS.values())
    close = close.where(~keyed).select("row_key", "label", "start", covered.alias("covered")).unionByName(
        close.where(keyed).join(keys, ["row_key", "label"]).where(inside).select("row_key", "label", "start", covered.alias("covered")).distinct()
    )
    labels = lambda which: F.array_join(F.sort_array(F.collect_set(which)), ",")
    is_phrase = F.col("kind") == "phrase"
    phrase_start = F.when(is_phrase, F.col("start")).cast("long")
    found = exact.where("kind <> 'key'").unionByName(close.withColumn("kind", F.lit("statement"))).groupBy("row_key").agg(
        F.count(phrase_start).alias("n_base"), F.min(phrase_start).alias("first_word"), F.max(phrase_start).alias("last_word"),
        labels(F.when(is_phrase, F.col("label"))).alias("base_labels"), labels(F.col("label")).alias("labels"),
        F.max("covered").alias("score"),
    )
    return hits.where("template is null").join(found, "row_key", "left").select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        "first_word", "last_word", F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"),
    )
