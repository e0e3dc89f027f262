"""Phrases whose words belong together, from stripes of next-word counts.

A stripe belongs to a prefix and counts the words that follow it; the end of a
piece of text counts as one more word. Tasks build stripes for their texts, and
stripes of one prefix are merged element by element. One such structure answers
everything: its elements are the counts of the phrases one word longer, its sum
is the count of the prefix, and its largest elements tell whether the prefix
mostly stands inside a longer phrase.

First come stripes of single words, then those of pairs. The second round only
follows pairs that are frequent enough, since no frequent phrase holds a rare
one. A bit table of fixed size tells tasks which pairs those are. Where the
table errs, a phrase is counted for nothing, never the other way round.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.llm.common import persisted

LEAST_COUNT = 30
LONGEST_PHRASE = 4
# A phrase is dropped when a longer one around it has at least this share of its occurrences.
COVERED_PERCENT = 80
TOP = 2000
NO_LANGUAGE = "und"
# Words that a task gathers before it sends its stripes on, texts it splits and stripes it sends at once.
WORDS_AT_ONCE = 3_000_000
TEXTS_AT_ONCE = 500
ROWS_AT_ONCE = 20_000
# A prefix is dealt out by its next words, over this many parts.
PARTS = 16
# Size of the table of frequent pairs: 8 MB, whatever the size of the corpus.
TABLE_BITS = 1 << 26

# The end of a piece; no word holds a full stop.
END = "."
PIECE_ENDS = r"[.,;:!?\n\x0b\x0c\r]"
_STRIPES = "lang string, prefix string, part int, nexts string, counts array<int>"
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def words_of(texts: pa.Array) -> pa.Array:
    """The words of all texts in order, A to Z in lower case, with ``END`` after every piece.

    Empty words, as between two spaces, are still among them.
    """
    spaced = pc.replace_substring(pc.ascii_lower(pc.fill_null(texts, "")), "\t", " ")
    pieces = pc.binary_join_element_wise(pc.replace_substring_regex(spaced, PIECE_ENDS, " . "), END, " ")
    return pc.split_pattern(pieces, " ").flatten()


def _hashes(words: pa.Array) -> np.ndarray:
    from xxhash import xxh3_64_intdigest

    return np.fromiter(map(xxh3_64_intdigest, words.to_pylist()), dtype=np.uint64, count=len(words))


def _mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Places of pairs in the bit table, from the hashes of their words."""
    value = (first * _A) ^ (second + _B)
    value = (value ^ (value >> np.uint64(32))) * _A
    return (value >> np.uint64(20)) & np.uint64(TABLE_BITS - 1)


class Words:
    """Words of one language as numbers, in the order of the text."""

    def __init__(self, texts: list[pa.Array]):
        coded = pa.chunked_array(texts).dictionary_encode().combine_chunks()
        coded = coded.chunk(0) if isinstance(coded, pa.ChunkedArray) else coded
        hashes = _hashes(coded.dictionary)
        # Words of one part have consecutive numbers, so that sorting by number sorts by part as well.
        part = (hashes % np.uint64(PARTS)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        number = np.empty_like(order)
        number[order] = np.arange(len(order))
        self.names, self.part, self.hashes = coded.dictionary.take(pa.array(order)), part[order], hashes[order]
        ids = number[coded.indices.to_numpy()]
        named = {name: pc.index(self.names, name).as_py() for name in ("", END)}
        self.end = named[END]
        self.ids = ids if named[""] < 0 else ids[ids != named[""]]

    def __len__(self) -> int:
        return len(self.names)

    def named(self, ids: np.ndarray) -> pa.Array:
        return self.names.take(pa.array(ids))


def _stripes(lang: str, words: Words, prefix: np.ndarray, nexts: np.ndarray, named: Callable[[np.ndarray], pa.Array]) -> pa.RecordBatch:
    """Stripes from the prefix and next word of every occurrence, both as numbers."""
    code, counts = np.unique(prefix * len(words) + nexts, return_counts=True)
    prefix, nexts = np.divmod(code, len(words))
    part = words.part[nexts]
    starts = np.flatnonzero(np.r_[len(code) > 0, (np.diff(prefix) != 0) | (np.diff(part) != 0)][: len(code)])
    offsets = pa.array(np.r_[starts, len(code)].astype(np.int32))
    following = pc.binary_join(pa.ListArray.from_arrays(offsets, words.named(nexts)), " ")
    # Most stripes of a task count every word once; they go without numbers.
    once = np.maximum.reduceat(counts, starts) == 1 if len(starts) else np.empty(0, dtype=bool)
    numbers = pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int32)), mask=pa.array(once))
    columns = [pa.repeat(pa.scalar(lang), len(starts)), named(prefix[starts]), pa.array(part[starts]), following, numbers]
    return pa.RecordBatch.from_arrays(columns, names=["lang", "prefix", "part", "nexts", "counts"])


def _word_stripes(lang: str, words: Words, _: np.ndarray | None) -> pa.RecordBatch:
    """Stripes of single words."""
    at = np.flatnonzero(words.ids[:-1] != words.end)
    return _stripes(lang, words, words.ids[at], words.ids[at + 1], words.named)


def _longer_stripes(lang: str, words: Words, frequent: np.ndarray) -> pa.RecordBatch:
    """Stripes of triples whose pairs are both in the bit table.

    Of the words that follow only those are named that make another such pair; the others count as an end.
    """
    seed = np.uint64(_hashes(pa.array([lang]))[0])
    hashes = (words.hashes ^ seed)[words.ids]
    place = _mixed(hashes[:-1], hashes[1:])
    known = (frequent[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1
    pair = np.r_[known.astype(bool) & (words.ids[:-1] != words.end) & (words.ids[1:] != words.end), np.zeros(2, dtype=bool)]
    at = np.flatnonzero(pair[:-1] & pair[1:])
    ids = np.r_[words.ids, words.end]
    firsts, first = np.unique(ids[at] * len(words) + ids[at + 1], return_inverse=True)
    triples, triple = np.unique(first * len(words) + ids[at + 2], return_inverse=True)

    def named(found: np.ndarray) -> pa.Array:
        begin, third = np.divmod(triples[found], len(words))
        one, two = np.divmod(firsts[begin], len(words))
        return pc.binary_join_element_wise(words.named(one), words.named(two), words.named(third), " ")

    return _stripes(lang, words, triple, np.where(pair[at + 2], ids[at + 3], words.end), named)


def _counting(build: Callable, frequent: Callable[[], np.ndarray] | None = None):
    """The task that gathers the texts of (lang, text) rows by language and gives their stripes."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = frequent() if frequent else None
        gathered: dict[str, list[pa.Array]] = {}
        held = 0

        def stripes() -> Iterator[pa.RecordBatch]:
            for lang in list(gathered):
                found = build(lang, Words(gathered.pop(lang)), table)
                yield from (found.slice(at, ROWS_AT_ONCE) for at in range(0, found.num_rows, ROWS_AT_ONCE))

        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                for lang in part.column(0).unique().to_pylist():
                    words = words_of(part.filter(pc.equal(part.column(0), lang)).column(1))
                    gathered.setdefault(lang, []).append(words)
                    held += len(words)
                if held >= WORDS_AT_ONCE:
                    yield from stripes()
                    held = 0
        yield from stripes()

    return task


def _merged(texts: DataFrame, task: Callable) -> DataFrame:
    """All stripes of ``texts``, merged: (lang, prefix, next, n)."""
    stripes = texts.mapInArrow(task, _STRIPES).repartition("lang", "prefix", "part")
    nexts = F.split("nexts", " ")
    counted = F.zip_with(nexts, F.coalesce("counts", F.array().cast("array<int>")), lambda word, n: F.struct(word.alias("next"), F.coalesce(n, F.lit(1)).cast("long").alias("n")))
    elements = stripes.select("lang", "prefix", "part", F.inline(counted))
    return elements.groupBy("lang", "prefix", "part", "next").agg(F.sum("n").alias("n")).drop("part")


def _bit_table(pairs: DataFrame) -> bytes:
    """The bit table of frequent ``pairs`` (lang, prefix, next), of at most ``TABLE_BITS`` bits."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, first, second = map(_hashes, batch.columns)
            hashes = first ^ lang, second ^ lang
            yield pa.RecordBatch.from_arrays([pa.array(_mixed(*hashes).astype(np.int64))], names=["place"])

    table = np.zeros(TABLE_BITS // 8, dtype=np.uint8)
    bits = pairs.select("lang", "prefix", "next").mapInArrow(places, "place long")
    word = F.shiftright("place", 5)
    mask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("place").bitwiseAND(F.lit(31)).cast("int")))
    words = table.view("<u4")
    # One number for 32 bits of the table, read a partition at a time.
    for number, value in bits.groupBy(word.alias("word")).agg(mask.alias("mask")).toLocalIterator():
        words[number] = value
    return table.tobytes()


def phrase_counts(texts: DataFrame, least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to four words with at least ``least`` occurrences, and all words per language.

    ``texts`` has (lang, text). The results are (lang, phrase, size, n) and
    (lang, n).
    """
    spark = texts.sparkSession
    words = persisted(_merged(texts, _counting(_word_stripes)))
    singles = persisted(words.groupBy("lang", "prefix").agg(F.sum("n").alias("n")))
    pairs = persisted(words.where((F.col("next") != END) & (F.col("n") >= least)))
    table = spark.sparkContext.broadcast(_bit_table(pairs))
    triples = persisted(_merged(texts, _counting(_longer_stripes, lambda: np.frombuffer(table.value, dtype=np.uint8))))
    phrase = F.concat_ws(" ", "prefix", "next").alias("phrase")
    counted = (
        singles.select("lang", F.col("prefix").alias("phrase"), F.lit(1).alias("size"), "n")
        .unionByName(pairs.select("lang", phrase, F.lit(2).alias("size"), "n"))
        .unionByName(triples.groupBy("lang", F.col("prefix").alias("phrase")).agg(F.lit(3).alias("size"), F.sum("n").alias("n")))
        .unionByName(triples.where(F.col("next") != END).select("lang", phrase, F.lit(LONGEST_PHRASE).alias("size"), "n"))
    )
    return persisted(counted.where(F.col("n") >= least)), singles.groupBy("lang").agg(F.sum("n").alias("n"))


def _part(start: Column | int, length: Column | int) -> Column:
    """Some words of ``phrase``."""
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")


def find_collocations(docs: DataFrame) -> DataFrame:
    """The ``TOP`` phrases of every language in ``docs`` (text, lang) whose words belong together most.

    A phrase of two to four words is scored at each cut by its count over the
    counts of both sides, and the lowest such score is its own. Phrases that
    mostly stand inside a longer one are left out. NULL languages count as
    ``NO_LANGUAGE``; NULL and empty texts have no words. Repeated rows count
    as often as they stand there, and an empty table gives no phrases.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col("text").cast("string"))
    counts, totals = phrase_counts(texts)
    candidates = counts.where("size > 1")
    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")
    side = lambda name: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(f"{name}_n"))
    cuts = (
        candidates.select("lang", "phrase", "size", "n", cut)
        .select("lang", "phrase", "n", "k", _part(F.lit(1), F.col("k")).alias("first"), _part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
        .join(side("first"), ["lang", "first"])
        .join(side("rest"), ["lang", "rest"])
    )
    # The product takes more than 64 bits in large corpora.
    score = F.call_function("div", F.col("n").cast("decimal(20,0)") * F.lit(2_000_000).cast("decimal(7,0)"), F.col("first_n") + F.col("rest_n"))
    scored = cuts.groupBy("lang", "phrase").agg(
        F.first("n").alias("a"), F.min(F.struct(score.alias("score"), "k", F.col("first_n").alias("l"), F.col("rest_n").alias("r"))).alias("cut")
    )
    inner = F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length")
    begin = F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("begin")
    around = (
        candidates.where("size > 2").select("phrase", "lang", "size", "n", inner).select("phrase", "lang", "n", "length", begin)
        .select("lang", _part(F.col("begin"), F.col("length")).alias("phrase"), "n")
        .groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    )
    covered = F.coalesce(100 * F.col("longer").cast("decimal(20,0)") >= COVERED_PERCENT * F.col("a").cast("decimal(20,0)"), F.lit(False))
    own = scored.join(around, ["lang", "phrase"], "left").where(~covered).select("lang", "phrase", "a", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
