"""Text quality from tokenizer fertility.

A vocabulary trained on ordinary prose spends few tokens on prose and many on
symbol noise, shouting or data dumps. For every text the job measures

- characters per token,
- the share of tokens that are single-byte fallbacks,
- the entropy of the token distribution in bits,

and rejects texts outside the band of their language. Languages without a
band of their own use the band of the text's script. Plain counts of words,
symbols, repeated lines and repeated phrases go with the measures.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.common import map_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Texts judged and sent back at once.
SLICE = 128

# Entropy grows with length: the least entropy, in bits, of texts of so many tokens.
ENTROPY_FLOOR = {64: 4.8, 128: 5.4, 256: 5.75, 512: 6.05, 1024: 6.27, 2048: 6.42, 4096: 6.5}


@dataclass(frozen=True)
class Band:
    """Accepted range of characters per token, and the largest accepted share of byte fallbacks."""

    least: float
    most: float
    byte_share: float


# By language, for a 32,000-piece vocabulary of European languages.
LANGUAGE_BANDS = {
    "en": Band(2.0, 12.0, 0.1),
    "de": Band(2.0, 12.0, 0.1),
    "fr": Band(1.65, 12.0, 0.1),
    "es": Band(1.75, 12.0, 0.1),
}
# By script, for every other language.
SCRIPT_BANDS = {
    "latin": Band(1.5, 12.0, 0.2),
    "greek": Band(0.8, 10.0, 0.5),
    "cyrillic": Band(1.0, 12.0, 0.3),
    "other": Band(0.25, 10.0, 1.0),
}
SCRIPTS = {"latin": "A-Za-z\u00c0-\u024f", "greek": "\u0370-\u03ff", "cyrillic": "\u0400-\u04ff"}

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, n_tokens long, chars_per_token double, byte_share double, token_entropy double, "
    "script string, kept boolean"
)


@lru_cache(maxsize=2)
def _vocabulary(path: str):
    """The vocabulary, with the set of its byte-fallback ids as a mask."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return model, np.array([model.is_byte(i) for i in range(model.vocab_size())])


def repeated_words(words: list[str]) -> int:
    """How many words lie in three-word windows that occur at least twice, first ones included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    total, reached = 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            total += start + 3 - max(start, reached)
            reached = start + 3
    return total


def repeated_lines(text: str) -> int:
    """How many lines with a word in them equal an earlier line."""
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(lines) - len(set(lines))


def fertility(words: list[str], vocabulary_path: str) -> tuple[int, float, float, float]:
    """Tokens, characters per token, byte-fallback share and token entropy of a text's words."""
    model, is_byte = _vocabulary(vocabulary_path)
    ids = np.array(model.encode(" ".join(words)), dtype=np.int64)
    if not len(ids):
        return 0, 0.0, 0.0, 0.0
    counts = np.bincount(ids)
    counts = counts[counts > 0]
    entropy = math.log2(len(ids)) - float((counts * np.log2(counts)).sum()) / len(ids)
    return len(ids), sum(map(len, words)) / len(ids), float(is_byte[ids].mean()), entropy


def dominant_script(text: str) -> str:
    """The script with the most letters in ``text``; "other" where no known script has any."""
    letters = {name: len(re.sub(f"[^{ranges}]+", "", text)) for name, ranges in SCRIPTS.items()}
    unknown = sum(map(str.isalpha, text)) - sum(letters.values()) if not text.isascii() else 0
    best = max(letters, key=letters.get)
    return best if letters[best] > unknown else "other"


def entropy_floor(n_tokens: int) -> float:
    """The least entropy accepted for a text of ``n_tokens`` tokens; shorter texts than the table covers pass."""
    if n_tokens < min(ENTROPY_FLOOR):
        return 0.0
    return float(np.interp(math.log2(n_tokens), np.log2(list(ENTROPY_FLOOR)), list(ENTROPY_FLOOR.values())))


def measure(row: tuple, vocabulary_path: str) -> tuple:
    """All measures and the verdict for one (doc_id, text, lang) row, in the order of ``SCHEMA``."""
    doc_id, text, lang = row
    text = text or ""
    words = WORD.findall(text)
    repeated = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
    n_tokens, chars_per_token, byte_share, entropy = fertility(words, vocabulary_path)
    script = "latin" if text.isascii() else dominant_script(text)
    band = LANGUAGE_BANDS.get(lang) or SCRIPT_BANDS[script]
    in_band = (
        band.least <= chars_per_token <= band.most
        and byte_share <= band.byte_share
        and entropy >= entropy_floor(n_tokens)
    )
    return (
        doc_id, len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), repeated_lines(text), repeated,
        failed, n_tokens, chars_per_token, byte_share, entropy, script, not failed and in_band,
    )


def score_texts(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """One row of measures for every row of ``docs`` (doc_id, text, lang); other columns are ignored.

    ``kept`` is the verdict. NULL and empty texts have no words and fail, a
    NULL or unknown language is judged by its script, and repeated rows each
    get their own result. ``vocabulary_path`` is a sentencepiece model with
    byte fallback, readable under the same path on every machine.
    """
    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"))
    return map_rows(columns, lambda row: [measure(row, vocabulary_path)], SCHEMA)


def keep_good_texts(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """The rows of ``docs`` whose text passes, with all their columns.

    Texts are judged and sent back a few at a time, so a task never holds
    more than one batch of its input.
    """
    columns = [docs.columns.index(name) for name in ("doc_id", "text", "lang")]

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                rows = zip(*(part.column(i) for i in columns))
                yield part.filter(pa.array([measure(tuple(v.as_py() for v in row), vocabulary_path)[-1] for row in rows], pa.bool_()))

    return docs.mapInArrow(passing, docs.schema)
