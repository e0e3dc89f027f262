"""Chat formatting by a finite-state machine over roles.

A declarative template says how each role's turn opens and closes, which
texts a model is trained on, and which role may follow which. The machine
walks through a conversation turn by turn and emits text segments, each with
a flag that says whether it counts towards the loss. Turns out of order are
marked and still written, so no text is lost.

Control strings inside texts are escaped: every ``<`` with bars behind it
gets one more bar, so that ``<|`` can only come from the template.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.common import record_batch

SEGMENT_SCHEMA = "conv_id long, segment long, turn long, text string, loss boolean, in_order boolean"
ARROW_SEGMENT = pa.schema([
    ("conv_id", pa.int64()), ("segment", pa.int64()), ("turn", pa.int64()), ("text", pa.string()),
    ("loss", pa.bool_()), ("in_order", pa.bool_()),
])


@dataclass(frozen=True)
class Template:
    """How turns look, which roles are trained on, and which role may follow which state."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    trained: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, frozenset[str]] = field(default_factory=lambda: {
        "start": frozenset({"system", "user"}),
        "system": frozenset({"user"}),
        "user": frozenset({"assistant"}),
        "assistant": frozenset({"user"}),
    })


def escape(text: str) -> str:
    """Make ``text`` free of control strings; ``unescape`` undoes it."""
    return re.sub(r"<(?=\|)", "<|", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return text.replace("<||", "<|")


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """The text segments of all conversations in ``turns`` (conv_id, turn, role, text).

    Each turn gives an opening, its text and a closing. Within a conversation
    turns go by number, then role and text; repeated rows are turns of their
    own. NULL texts and roles are empty. ``in_order`` is false for turns whose
    role may not follow the one before, and for unknown roles. Conversations
    stream through their task, so their length is not limited.
    """
    columns = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, number = object(), "start", 0
        for batch in batches:
            rows = []
            for conv_id, turn, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if conv_id != current:
                    current, state, number = conv_id, "start", 0
                in_order = role in template.follows.get(state, ())
                for part, loss in (
                    (template.opening.format(role=escape(role)), False),
                    (escape(text), role in template.trained),
                    (template.closing, False),
                ):
                    rows.append((conv_id, number, turn, part, loss, in_order))
                    number += 1
                state = role
            if rows:
                yield record_batch(rows, ARROW_SEGMENT)

    ordered = columns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(segments, SEGMENT_SCHEMA)


DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
    "in_order boolean"
)


def read_conversations(segments: DataFrame, template: Template = Template()) -> DataFrame:
    """Parse formatted conversations and summarise what they hold.

    Roles and texts are read from the segments' text alone: an opening starts
    a turn and a closing ends it. The digests cover all turns, and all text
    that counts towards the loss.
    """
    import hashlib

    before, after = (re.escape(part) for part in template.opening.split("{role}"))
    opening = re.compile(f"{before}(.*?){after}", re.DOTALL)
    schema = pa.schema([
        ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("in_order", pa.bool_()),
    ])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, inside, in_order = None, False, True
        turns = loss = None
        counts = {"turns": 0, "loss": 0, "all": 0}

        def row() -> tuple:
            return (current, counts["turns"], turns.hexdigest(), counts["loss"], loss.hexdigest(), counts["all"], in_order)

        for batch in batches:
            rows = []
            for conv_id, text, counted, ordered in zip(*(column.to_pylist() for column in batch.columns)):
                if turns is None or conv_id != current:
                    if turns is not None:
                        rows.append(row())
                    current, inside, in_order = conv_id, False, True
                    turns, loss, counts = hashlib.sha256(), hashlib.sha256(), {"turns": 0, "loss": 0, "all": 0}
                counts["all"] += len(text)
                in_order = in_order and ordered
                start = None if inside else opening.fullmatch(text)
                if start:
                    turns.update(f"{unescape(start[1])}\n".encode())
                    counts["turns"], inside = counts["turns"] + 1, True
                elif text == template.closing:
                    turns.update(b"\n")
                    inside = False
                else:
                    plain = unescape(text)
                    turns.update(plain.encode())
                    if counted:
                        loss.update(plain.encode())
                        counts["loss"] += len(plain)
            if rows:
                yield record_batch(rows, schema)
        if turns is not None:
            yield record_batch([row()], schema)

    ordered = segments.repartition("conv_id").sortWithinPartitions("conv_id", "segment")
    return ordered.select("conv_id", "text", "loss", "in_order").mapInArrow(digests, DIGEST_SCHEMA)
