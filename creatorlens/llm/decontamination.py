"""Benchmark questions in training texts, re-parameterised ones included.

Texts and benchmark items are reduced to templates: numbers, capitalised
names and units become typed placeholders, and case is folded in all other
words. A second template keeps names as words, so that copies in capitals or
small letters are found too. Runs of template words are hashed and joined, and
hits on the same offset between text and item are counted together. A match
stands when a long run of words is the same, or when the slots agree: wherever
the item repeats a number, name or unit, the text has to repeat what it put in
its place. Only Spark SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.common import bounded, let, persisted

WINDOW = 8
# A template run with fewer words of its own says nothing.
LEAST_LITERAL = 3
# An item counts as found when this many words in a row match, or all of a shorter one.
LEAST_WORDS = 12
# So many windows lie in that many words.
LEAST_HITS = LEAST_WORDS - WINDOW + 1
# Items with few informative windows are looked up by their first words, at most this many.
FIRST_WORDS = 4
NOT_WORD = "[\\s\\p{Punct}]+"
UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers "
    "mg g kg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons ml l liter liters litre litres "
    "s sec second seconds min minute minutes h hour hours day days week weeks month months year years "
    "dollar dollars cent cents euro euros percent degrees"
).split()


def words_of(text: Column) -> Column:
    """The words of a text without punctuation; NULL has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), NOT_WORD), "")


def folded(text: Column) -> Column:
    """A text or word without its case: in capitals, which alone make "ß" and "SS" the same."""
    return F.upper(text)


def _code(slot: str) -> Column:
    """The code of a placeholder."""
    return F.xxhash64(F.lit(f"<{slot}>"))


def _is_number(word: Column) -> Column:
    return (word >= "0") & (word < ":")


def _is_name(word: Column) -> Column:
    return (word >= "A") & (word < "[")


def _is_unit(folded_word: Column) -> Column:
    return folded_word.isin(*map(str.upper, UNITS))


def folded_template(text: Column) -> Column:
    """A code for every word without its case; all numbers share one, and so do all units."""
    return F.transform(
        words_of(folded(text)),
        lambda word: F.when(_is_number(word), _code("number")).when(_is_unit(word), _code("unit")).otherwise(F.xxhash64(word)),
    )


def named_template(words: Column, template: Column) -> Column:
    """The folded template of ``words`` with one code for all capitalised names."""
    return F.transform(words, lambda word, i: F.when(_is_name(word), _code("name")).otherwise(F.get(template, i)))


def windows(codes: Column, length: int = WINDOW) -> Column:
    """The hash of the run of ``length`` codes from every place on; the last ones are shorter."""
    return F.transform(codes, lambda _, i: F.xxhash64(F.slice(codes, i + 1, length)))


def _informative(codes: Column) -> Column:
    """The places where a whole window begins that has enough words of its own."""
    own = lambda i: F.size(F.filter(F.slice(codes, i + 1, WINDOW), lambda code: ~code.isin(*map(_code, ("number", "name", "unit")))))
    return F.filter(F.transform(codes, lambda _, i: F.when((i + WINDOW <= F.size(codes)) & (own(i) >= LEAST_LITERAL), i)), lambda i: i.isNotNull())


def _same_slot(pair: Column) -> Column:
    """Whether item and text have a slot of the same kind in a place, whatever their case."""
    both = lambda kind, a, b: F.coalesce(kind(a) & kind(b), F.lit(False))
    return (
        both(_is_number, pair.item, pair.text) | both(_is_name, pair.item, pair.text) | both(_is_unit, folded(pair.item), folded(pair.text))
    )


def _same_word(pair: Column) -> Column:
    return F.coalesce(folded(pair.item) == folded(pair.text), F.lit(False))


def _slots_agree(pairs: Column) -> Column:
    """Whether the text repeats a slot's value wherever the item does.

    ``pairs`` holds the aligned words. Only places where both have a slot of
    the same kind are compared, without case. Different values of the item may
    have become the same one in the text.
    """
    slots = F.array_distinct(F.transform(F.filter(pairs, _same_slot), lambda p: F.struct(folded(p.item).alias("item"), folded(p.text).alias("text"))))
    return let(slots, lambda slots: F.size(slots) == F.size(F.array_distinct(F.transform(slots, lambda p: p.item))))


def _longest_run(pairs: Column) -> Column:
    """The most words in a row that are the same in item and text."""
    start = F.struct(F.lit(0).alias("now"), F.lit(0).alias("most"))
    step = lambda state, p: let(
        F.when(_same_word(p), state.now + 1).otherwise(F.lit(0)), lambda now: F.struct(now.alias("now"), F.greatest(state.most, now).alias("most"))
    )
    return F.aggregate(pairs, start, step, lambda state: state.most)


def _template_hits(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Offsets between texts and items at which template windows agree."""
    words = F.col("item_words")
    both = let(folded_template(F.array_join(words, " ")), lambda codes: F.array(codes, named_template(words, codes)))
    run = lambda codes: F.transform(_informative(codes), lambda i: F.struct(i.alias("place"), F.xxhash64(F.slice(codes, i + 1, WINDOW)).alias("window")))
    needed = F.greatest(F.lit(1), F.least(F.lit(LEAST_HITS), F.col("windows"))).alias("needed")
    item_windows = persisted(
        items.select("item_id", "item_size", needed, F.explode(both).alias("codes"))
        .select("item_id", "item_size", "needed", F.inline(let(F.col("codes"), run)))
        .distinct()
    )
    # The windows of the second template stand after those of the first, as many of each as the text has words.
    hashed = lambda codes: F.struct(
        F.size(codes).alias("n_words"), F.concat(windows(codes), let(named_template(words_of(F.col("text")), codes), lambda named: windows(named))).alias("windows")
    )
    runs = texts.select("row", let(folded_template(F.col("text")), hashed).alias("text")).select(
        "row", "text.n_words", F.posexplode("text.windows").alias("number", "window")
    )
    hits, span = F.col("hits"), F.col("last") - F.col("first") + WINDOW
    # With fewer hits than LEAST_HITS, the whole item has to be there.
    whole, offset = hits < LEAST_HITS, F.col("offset")
    return (
        runs.join(bounded(item_windows), "window")
        .withColumn("at", F.col("number") % F.col("n_words"))
        .groupBy("row", "item_id", "item_size", "needed", (F.col("at") - F.col("place")).alias("offset"))
        .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count_distinct("at").alias("hits"))
        .where(((hits >= F.col("needed")) & (~whole | (offset >= 0))) | (span >= LEAST_WORDS))
        .select(
            "row", "item_id", "offset", whole.alias("whole"), F.when(whole, F.greatest(offset, F.lit(0))).otherwise(F.col("first")).alias("first"),
            F.when(whole, F.col("item_size")).otherwise(span).alias("length"),
            F.when(whole, F.col("item_size")).otherwise(F.least(hits + (WINDOW - 1), F.col("item_size"))).alias("matched"),
        )
    )


def _short_item_hits(texts: DataFrame, items: DataFrame) -> DataFrame | None:
    """Places where items with few informative windows begin, by their first words; texts are read once for all."""
    few = persisted(
        items.where((F.col("windows") < LEAST_HITS) & (F.col("item_size") > 0)).select(
            "item_id", "item_size", F.least("item_size", F.lit(FIRST_WORDS)).alias("length"), F.transform("item_words", folded).alias("item_words")
        )
    )
    # No more than FIRST_WORDS different lengths.
    lengths = sorted(row.length for row in few.select("length").distinct().collect())
    if not lengths:
        return None
    begins = few.select("item_id", "item_size", "length", F.xxhash64(F.slice("item_words", 1, F.col("length"))).alias("window"))
    hashed = lambda words: F.array(*(F.struct(F.lit(length).alias("length"), windows(words, length).alias("windows")) for length in lengths))
    places = (
        texts.select("row", F.inline(let(words_of(folded(F.col("text"))), hashed)))
        .select("row", "length", F.posexplode("windows").alias("offset", "window"))
        .join(bounded(begins), ["length", "window"])
    )
    return places.select(
        "row", "item_id", "offset", F.lit(True).alias("whole"), F.col("offset").alias("first"), F.col("item_size").alias("length"),
        F.col("item_size").cast("long").alias("matched"),
    )


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents (doc_id, text) that hold items of ``benchmark`` (item_id, text).

    One row per document, item and place: the first matching word in the
    document, how many words match in all, their share of the item, and
    whether the wording is the same down to the slots, case aside.
    ``LEAST_WORDS`` words of an item in a row count whatever stands around
    them. Otherwise slots have to agree. Items with fewer than ``LEAST_HITS``
    informative windows, as short ones, have to match as a whole; those
    without any only verbatim, even if they are one word.

    Documents without a leak, NULL texts and empty tables give no rows. Equal
    rows are read as one document, and other columns are ignored.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), words_of(F.col("text").cast("string")).alias("item_words"))
    named = let(folded_template(F.array_join("item_words", " ")), lambda codes: named_template(F.col("item_words"), codes))
    items = persisted(items.withColumn("item_size", F.size("item_words")).withColumn("windows", F.size(let(named, _informative))))
    # Different rows may share a doc_id, so matches are tied to the text as well.
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("row"), F.col("text").cast("string").alias("text")
    )
    found, short = _template_hits(texts, items), _short_item_hits(texts, items)
    found = persisted(found if short is None else found.unionByName(short))
    # The words themselves are compared next, read again for the matching documents: all of the item that the text can hold.
    text_words = let(words_of(F.col("text")), lambda words: F.slice(words, F.greatest(F.col("offset"), F.lit(0)) + 1, F.col("item_size")))
    aligned = (
        texts.join(bounded(found), "row")
        .join(items, "item_id")
        .select("doc_id", "item_id", "item_size", "offset", "first", "length", "matched", "whole", "item_words", text_words.alias("text"))
        .withColumn("item", F.slice("item_words", F.greatest(-F.col("offset"), F.lit(0)) + 1, F.least(F.col("item_size") + F.least("offset", F.lit(0)), F.size("text"))))
        .withColumn("pairs", F.arrays_zip("item", F.slice("text", F.lit(1), F.size("item")).alias("text")))
    )
    pairs = F.slice("pairs", F.col("first") - F.greatest("offset", F.lit(0)) + 1, F.col("length"))
    complete = (F.size("pairs") == F.col("item_size")) & F.forall("pairs", lambda p: _same_word(p) | _same_slot(p))
    run, matched = F.col("run"), F.greatest("matched", "run")
    return (
        aligned.withColumn("run", _longest_run(F.col("pairs")))
        .where((run >= LEAST_WORDS) | (_slots_agree(pairs) & (~F.col("whole") | complete)))
        .select(
            "doc_id", "item_id", F.col("first").cast("long").alias("first_word"), matched.cast("long").alias("matched_words"),
            (matched / F.col("item_size")).alias("share"), F.forall(pairs, _same_word).alias("verbatim"),
        )
        .distinct()
    )
