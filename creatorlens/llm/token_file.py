"""Token-id files with Elias-Fano document boundaries.

A token file is a Parquet dataset whose rows are segments of the corpus in
ascending doc_id order. A segment holds the ids of its documents as one array
of little-endian 16- or 32-bit integers, and the positions where documents
begin as an Elias-Fano code: the low bits of each position stored as they
are, the high bits in unary. That takes about two bits per document more than
the low bits alone. Every 256th set bit has its place recorded, so that any
boundary can be looked up without decoding the others.

Spark writes and commits the dataset, so a lost executor costs a segment
task, not the file, and any store that Spark reaches can hold it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creatorlens.llm.common import map_rows
from creatorlens.llm.tokens import ID_BYTES, encoder

SELECT_STEP = 256
# A segment ends with the document that reaches this many ids.
SEGMENT_IDS = 2_000_000

SEGMENT_SCHEMA = (
    "first_doc_id long, task int, segment int, doc_ids array<long>, n_ids long, id_bytes int, ids binary, "
    "low_bits int, low binary, high binary, samples binary"
)
ARROW_SEGMENT = pa.schema([
    ("first_doc_id", pa.int64()), ("task", pa.int32()), ("segment", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
    ("n_ids", pa.int64()), ("id_bytes", pa.int32()), ("ids", pa.binary()), ("low_bits", pa.int32()),
    ("low", pa.binary()), ("high", pa.binary()), ("samples", pa.binary()),
])


class EliasFano:
    """A non-decreasing sequence of integers from 0 up, in near-minimal space."""

    def __init__(self, low_bits: int, low: bytes, high: bytes, samples: bytes):
        self.low_bits, self.low, self.high, self.samples = low_bits, low, high, samples

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, dtype=np.int64)
        n, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, int(top // max(1, n)).bit_length() - 1)
        bits = (values[:, None] >> np.arange(low_bits)) & 1
        ones = (values >> low_bits) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, dtype=np.uint8)
        high[ones] = 1
        return cls(
            low_bits,
            np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes(),
            np.packbits(high, bitorder="little").tobytes(),
            ones[::SELECT_STEP].astype("<u4").tobytes(),
        )

    def _low(self, first: int, count: int) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(count, dtype=np.int64)
        start, stop = first * self.low_bits, (first + count) * self.low_bits
        packed = np.frombuffer(self.low, dtype=np.uint8)[start // 8 : -(-stop // 8)]
        bits = np.unpackbits(packed, bitorder="little")[start % 8 :][: stop - start]
        return bits.reshape(count, self.low_bits) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def select(self, index: int) -> int:
        """The value at ``index``; reads the code from the nearest recorded place on."""
        place = int(np.frombuffer(self.samples, dtype="<u4")[index // SELECT_STEP])
        missing, start = index % SELECT_STEP, place // 8
        high = np.frombuffer(self.high, dtype=np.uint8)
        skip = place % 8
        while True:
            ones = np.flatnonzero(np.unpackbits(high[start : start + SELECT_STEP], bitorder="little")[skip:])
            if missing < len(ones):
                return int(((start * 8 + skip + ones[missing] - index) << self.low_bits) + self._low(index, 1)[0])
            missing, start, skip = missing - len(ones), start + SELECT_STEP, 0

    def values(self, count: int) -> np.ndarray:
        """The first ``count`` values."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, dtype=np.uint8), bitorder="little"))[:count]
        return ((ones - np.arange(count)) << self.low_bits) + self._low(0, count)


def write_token_file(docs: DataFrame, path: str, vocabulary_path: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text), end every document with ``end_id`` and write the token file at ``path``.

    NULL and empty texts consist of the end id. Rows that repeat a doc_id are
    documents of their own, next to each other. An empty table gives a file
    without segments. Fails if ``path`` exists.
    """
    end = int(end_id).to_bytes(ID_BYTES, "little")

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, task = encoder(vocabulary_path).encode, TaskContext.get().partitionId()
        doc_ids: list[int] = []
        parts: list[bytes] = []
        size = number = 0

        def finish() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), dtype="<u4")
            width = 2 if ids.max() < 1 << 16 else ID_BYTES
            starts = np.cumsum([0, *(len(part) // ID_BYTES for part in parts)])
            code = EliasFano.of(starts)
            row = (doc_ids[0], task, number, doc_ids, len(ids), width, ids.astype(f"<u{width}").tobytes(),
                   code.low_bits, code.low, code.high, code.samples)
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, ARROW_SEGMENT)], schema=ARROW_SEGMENT)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                doc_ids.append(doc_id.as_py())
                parts.append(encode(text.as_py() or "") + end)
                size += len(parts[-1]) // ID_BYTES
                if size >= SEGMENT_IDS:
                    yield finish()
                    doc_ids, parts, size, number = [], [], 0, number + 1
        if parts:
            yield finish()

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = columns.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(segments, SEGMENT_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a token file: its start in the corpus, its number of ids and their checksum.

    The checksum is the CRC-32 of the ids as little-endian unsigned 32-bit
    integers.
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    order = Window.orderBy("first_doc_id", "task", "segment").rowsBetween(Window.unboundedPreceding, -1)
    # One narrow row per segment of millions of ids.
    bases = segments.select("first_doc_id", "task", "segment", "n_ids").select(
        "task", "segment", F.coalesce(F.sum("n_ids").over(order), F.lit(0)).alias("base")
    )

    def documents(row: tuple) -> Iterator[tuple]:
        task, segment, doc_ids, id_bytes, ids, *code = row
        starts = EliasFano(*code).values(len(doc_ids) + 1).tolist()
        wide = np.frombuffer(ids, dtype=f"<u{id_bytes}").astype("<u4")
        for doc_id, start, stop in zip(doc_ids, starts, starts[1:]):
            yield task, segment, doc_id, start, stop - start, zlib.crc32(wide[start:stop])

    columns = segments.select("task", "segment", "doc_ids", "id_bytes", "ids", "low_bits", "low", "high", "samples")
    found = map_rows(columns, documents, "task int, segment int, doc_id long, place long, n_tokens long, ids_crc32 long")
    return found.join(bases, ["task", "segment"]).select(
        "doc_id", (F.col("base") + F.col("place")).alias("start"), "n_tokens", "ids_crc32"
    )
