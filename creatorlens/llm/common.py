"""Helpers shared by the text operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.session import storage_root



# Rows of up to some 50 bytes: 50 MB in each executor.
MOST_BROADCAST_ROWS = 1_000_000

BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 1000


def persisted(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, into the cluster's shared checkpoint folder.

    Meanwhile, rows travel to Python workers in batches of ``BATCH_ROWS`` at
    most. Whole texts are large, and every batch is held several times over.
    """
    spark = df.sparkSession
    storage_root(spark)
    before = spark.conf.get(BATCH_SETTING)
    if not 0 < int(before) <= BATCH_ROWS:
        spark.conf.set(BATCH_SETTING, BATCH_ROWS)
    try:
        return df.checkpoint(eager=True)
    finally:
        spark.conf.set(BATCH_SETTING, before)


def bounded(df: DataFrame, most_rows: int = MOST_BROADCAST_ROWS) -> DataFrame:
    """``df``, marked for broadcast if it has at most ``most_rows`` rows.

    For tables of a few numbers per row that are cheap to count, such as
    persisted ones. Larger ones keep their ordinary, shuffled joins.
    """
    return F.broadcast(df) if df.count() <= most_rows else df


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A key that tells apart rows that share an id but not a text."""
    return F.concat_ws(":", F.col(doc_id).cast("string"), F.xxhash64(F.col(text)).cast("string"))


def ascii_lower(text: Column) -> Column:
    """``text`` with the letters A to Z in lower case and all others as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, expression: Callable[[Column], Column]) -> Column:
    """``expression`` of ``value``, which is computed once however often the expression uses it."""
    return F.get(F.transform(F.array(value), expression), F.lit(0))


def map_rows(df: DataFrame, function: Callable[[tuple], Iterator[tuple] | list[tuple]], schema: str) -> DataFrame:
    """Apply ``function`` to every row inside the tasks; it yields any number of output rows.

    Rows travel as Arrow batches. Results are sent back in small batches, so
    a task's memory does not depend on how much it reads.
    """
    from pyspark.sql.types import _parse_datatype_string
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in source:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                for row in zip(*(column.to_pylist() for column in part.columns)):
                    rows.extend(function(row))
                if len(rows) >= 256:
                    yield record_batch(rows, arrow)
                    rows = []
        if rows:
            yield record_batch(rows, arrow)

    return df.mapInArrow(batches, schema)


def whole_groups(
    batches: Iterator[pa.RecordBatch], n_keys: int, weigh: Callable[[pa.RecordBatch], np.ndarray], most: int
) -> Iterator[pa.Table]:
    """Sorted rows, cut between groups of equal keys into tables of about the weight ``most``.

    The first ``n_keys`` columns are the keys, all of them integers. A task
    holds little more than one such table or one group, however large the
    batches are that Spark sends.
    """
    waiting: list[pa.RecordBatch] = []
    held, last = 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(i).to_numpy().astype(np.int64) for i in range(n_keys)])
        first = np.r_[last is not None and bool((keys[:, 0] != last).any()), (np.diff(keys) != 0).any(axis=0)]
        reached = held + np.cumsum(weigh(batch))
        at, passed = 0, 0
        for cut in np.flatnonzero(first):
            before = int(reached[cut - 1]) if cut else held
            if before - passed >= most:
                yield pa.Table.from_batches([*waiting, batch.slice(at, cut - at)])
                waiting, at, passed = [], int(cut), before
        waiting.append(batch.slice(at))
        held, last = int(reached[-1]) - passed, keys[:, -1]
    if waiting:
        yield pa.Table.from_batches(waiting)


def record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Rows as one Arrow batch of the given schema."""
    columns = [pa.array(values, type=field.type) for values, field in zip(zip(*rows), schema)]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
