"""Best-fit packing of documents into training sequences under several capacities.

A sequence has room for so many tokens, so many documents and so much
attention cost (the sum of squared piece lengths). Every piece goes, longest
first, to the open sequence that suits it best among those with room in every
respect: either the one it leaves with the smallest weighted residual, or the
one whose residual has the largest weighted dot product with its demand.

Pieces are dealt by hash into groups of a bounded size, each packed in one
task. A group leaves about one sequence part-filled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.common import map_rows, persisted
from creatorlens.llm.tokens import ID_BYTES, encoder

GROUP_PIECES = 20_000

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED_SCHEMA = f"{PIECE_SCHEMA}, sequence_id long, offset long"


@dataclass(frozen=True)
class Capacities:
    """What a sequence holds, and how much each kind of room weighs in the choice of a sequence."""

    tokens: int
    documents: int
    attention: float
    weights: tuple[float, float, float] = (1.0, 0.05, 0.05)
    rule: str = "norm"


def token_pieces(docs: DataFrame, vocabulary_path: str, end_id: int, most: int) -> DataFrame:
    """Encode ``docs`` (doc_id, text), end each with ``end_id`` and cut those longer than ``most`` ids."""
    end = int(end_id).to_bytes(ID_BYTES, "little")

    def pieces(row: tuple) -> Iterator[tuple]:
        doc_id, text = row
        ids = encoder(vocabulary_path).encode(text or "") + end
        for piece, at in enumerate(range(0, len(ids), most * ID_BYTES)):
            part = ids[at : at + most * ID_BYTES]
            yield doc_id, piece, at // ID_BYTES, len(part) // ID_BYTES, zlib.crc32(part)

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_rows(columns, pieces, PIECE_SCHEMA)


def best_fit(lengths: np.ndarray, room: Capacities) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and offset of each piece; ``lengths`` must not increase."""
    total = np.array([room.tokens, room.documents, room.attention], dtype=float)
    weights = np.array(room.weights) / total**2
    least = lengths[-1] if len(lengths) else 0
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    left = np.zeros((3, 1024))
    number = np.zeros(1024, dtype=np.int64)
    n_open = opened = 0
    for i, length in enumerate(lengths):
        demand = np.array([length, 1.0, float(length) ** 2])
        after = left[:, :n_open] - demand[:, None]
        fits = np.flatnonzero((after >= 0).all(axis=0))
        if len(fits):
            if room.rule == "norm":
                best = fits[np.argmin(weights @ after[:, fits] ** 2)]
            else:
                best = fits[np.argmax((weights * demand) @ left[:, fits])]
        else:
            if n_open == left.shape[1]:
                left, number = np.hstack([left, np.zeros_like(left)]), np.hstack([number, np.zeros_like(number)])
            best, number[n_open], left[:, n_open] = n_open, opened, total
            n_open, opened = n_open + 1, opened + 1
        sequence[i], offset[i] = number[best], room.tokens - left[0, best]
        left[:, best] -= demand
        if left[0, best] < least or left[1, best] < 1:  # no piece fits any more
            n_open -= 1
            left[:, best], number[best] = left[:, n_open], number[n_open]
    return sequence, offset


def pack_pieces(pieces: DataFrame, room: Capacities) -> DataFrame:
    """Give every piece (see ``PIECE_SCHEMA``) a sequence and its place there.

    No piece may need more than a whole sequence. Rows that repeat are pieces
    of their own. Sequence numbers are unique, not consecutive.
    """
    pieces = persisted(pieces)
    groups = -(-pieces.count() // GROUP_PIECES) or 1

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
        sequence, offset = best_fit(group["length"].to_numpy(), room)
        return group.assign(sequence_id=group["_group"] * 2**32 + sequence, offset=offset).drop(columns="_group")

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("_group").applyInPandas(pack, PACKED_SCHEMA)


def pack_documents(docs: DataFrame, vocabulary_path: str, end_id: int, room: Capacities) -> DataFrame:
    """Pack all ``docs`` (doc_id, text) into sequences; only documents longer than a sequence are cut.

    NULL and empty texts are pieces of one token, the end id. Other columns
    are ignored, and an empty table gives an empty result.
    """
    return pack_pieces(token_pieces(docs, vocabulary_path, end_id, room.tokens), room)
