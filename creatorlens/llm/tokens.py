"""Fast encoding with the BPE vocabularies of the tokenizers library.

Calling ``Tokenizer.encode`` on a long text spends most of its time on
offsets and on merging the same words again. ``PieceEncoder`` cuts a text at
white space, where neither vocabulary ever merges, encodes each different
chunk once with the library's own splitting rule and merge model, and joins
the stored ids. The ids equal those of ``encode(text,
add_special_tokens=False)``. The few texts that hold an added token, such as
"<|endoftext|>", are left to that method itself.

The store of chunks is bounded and belongs to the worker process, so it stays
warm from task to task.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

# White space as the vocabularies define it (the Unicode White_Space property).
WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
MAX_STORED_CHUNKS = 250_000
ID_BYTES = 4

# A Latin word, perhaps after one space and before plain punctuation. The capital dotted I (U+0130) is left
# out: its small form has a combining dot, at which words are split.
_PLAIN = re.compile("( ?)([A-Za-z\\u00c0-\\u00d6\\u00d8-\\u00f6\\u00f8-\\u012f\\u0131-\\u024f]+)([.,;:!?]*)")


@lru_cache(maxsize=1)
def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write each byte as one printable character."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}


class PieceEncoder(dict):
    """Maps chunks of text to their ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.model._resize_cache(0)
        self._encode_whole = tokenizer.encode
        self._added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self._merge = tokenizer.model.tokenize
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else None
        # Vocabularies that mark word ends drop white space; the others keep a leading space.
        self._drops_space = tokenizer.model.end_of_word_suffix is not None
        keep = "" if self._drops_space else f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+"
        self._chunks = re.compile(keep or f"[^{WHITE}]+").findall
        self._letters = _byte_letters()

    def _ids(self, piece: str) -> list[int]:
        return [token.id for token in self._merge(piece)]

    def __missing__(self, chunk: str) -> bytes:
        plain = _PLAIN.fullmatch(chunk)
        if plain:
            space, word, marks = plain.groups()
            if marks:
                return self[space + word] + self[marks]
            piece = word.lower() if self._drops_space else space + word
            if not piece.isascii() or space:
                piece = piece.encode().decode("latin-1").translate(self._letters)
            ids = self._ids(piece)
        else:
            text = self._normalize(chunk) if self._normalize else chunk
            ids = [i for piece, _ in self._split(text) for i in self._ids(piece)]
        encoded = array("I", ids).tobytes()
        if len(self) >= MAX_STORED_CHUNKS:
            return encoded
        self[chunk] = encoded
        return encoded

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, four bytes each."""
        if any(token in text for token in self._added):
            return array("I", self._encode_whole(text, add_special_tokens=False).ids).tobytes()
        if self._drops_space:
            text = text.encode().lower().decode()
        return b"".join(map(self.__getitem__, self._chunks(text)))


@lru_cache(maxsize=4)
def encoder(path: str) -> PieceEncoder:
    """The worker process's encoder for a vocabulary file."""
    return PieceEncoder(path)
