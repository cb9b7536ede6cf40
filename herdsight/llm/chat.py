"""Chat formatting: conversations as one training text each, with a loss mask.

A turn reads `<|turn|>role<|text|>text<|end|>`.  Inside roles and texts, `<|` becomes `<\\|`, and a
`<\\|` that was there gets one more backslash, so no content can pass for a control string and every
text can be read back.  The loss mask covers the assistant's texts, as code point ranges.

Texts are assembled by column: from the lengths of all segments follow their places in one
preallocated buffer, into which each column's bytes are scattered at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
BYTES_AT_ONCE = 8 << 20


def format_conversations(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text", trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: its id, formatted (string) and loss (array of start, end).

    Turns stand in the order of turn_col, null first; turns of one number are ordered by role, then
    text, and repeated rows stay.  Null roles and texts count as empty.  Rows with a null conversation
    id form one conversation.
    """
    rows = turns.select(F.col(conversation_col).alias("conversation"), F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text")).alias("said"))
    gathered = rows.groupBy("conversation").agg(F.sort_array(F.collect_list("said")).alias("said"))
    kind = turns.schema[conversation_col].dataType.simpleString()
    return gathered.select("conversation", F.col("said.role"), F.col("said.text")).mapInArrow(
        lambda batches: _format(batches, trained_role),
        f"conversation {kind}, formatted string, loss array<struct<start:long,end:long>>").withColumnRenamed("conversation", conversation_col)


def read_conversations(formatted: DataFrame) -> DataFrame:
    """formatted with `turns` (array of role, text) and `trained_text` (the text under the loss mask) read back from it."""
    turns = F.transform(F.expr(f"filter(split(formatted, '{re.escape(END)}', -1), t -> t != '')".replace("\\", "\\\\")), lambda t: F.struct(
        _unescape(F.substring_index(F.substring(t, len(TURN) + 1, 1 << 30), TEXT, 1)).alias("role"),
        _unescape(F.substring_index(t, TEXT, -1)).alias("text")))
    trained = F.transform("loss", lambda s: _unescape(F.substring("formatted", s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int"))))
    return formatted.withColumn("turns", turns).withColumn("trained_text", F.array_join(trained, ""))


def _unescape(text):
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\1\\|")


def _format(batches: Iterator[pa.RecordBatch], trained_role: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for some in _slices(batch):
            ends = some.column(1).offsets.to_numpy().astype(np.int64)
            ends -= ends[0]
            roles, texts = (some.column(i).flatten() for i in (1, 2))
            data, places, chars = assemble([TURN, _escape(roles), TEXT, _escape(texts), END])
            first, char_first = places[ends * 5], chars[ends * 5]
            trained = np.flatnonzero(pc.equal(roles, trained_role).to_numpy(zero_copy_only=False))
            owner = np.searchsorted(ends, trained, "right") - 1
            spans = pa.StructArray.from_arrays([pa.array(chars[trained * 5 + 3 + i] - char_first[owner]) for i in (0, 1)], ["start", "end"])
            loss = pa.ListArray.from_arrays(pa.array(np.searchsorted(trained, ends).astype(np.int32)), spans)
            formatted = pa.StringArray.from_buffers(some.num_rows, pa.py_buffer(first.astype(np.int32)), pa.py_buffer(data))
            yield pa.RecordBatch.from_arrays([some.column(0), formatted, loss], ["conversation", "formatted", "loss"])


def assemble(columns: Sequence[str | pa.Array]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join the columns row by row: the bytes, and where each segment starts in bytes and in code points.

    A string stands for a column of that constant.  Both lists of places end with the total.
    """
    rows = max(len(c) for c in columns if not isinstance(c, str))
    sizes = np.empty((rows, len(columns)), np.int64)
    for i, column in enumerate(columns):
        sizes[:, i] = len(column.encode()) if isinstance(column, str) else pc.binary_length(column).to_numpy(zero_copy_only=False)
    places = np.append(0, np.cumsum(sizes))
    starts, out = places[:-1].reshape(sizes.shape), np.empty(places[-1], np.uint8)
    for i, column in enumerate(columns):
        if isinstance(column, str):
            constant = np.frombuffer(column.encode(), np.uint8)
            out[starts[:, i, None] + np.arange(len(constant))] = constant
        else:
            ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + rows + 1]
            source = np.frombuffer(column.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
            out[np.arange(len(source)) + np.repeat(starts[:, i] - (ends[:-1] - ends[0]), sizes[:, i])] = source
    points = np.append(0, np.cumsum((out & 0xC0) != 0x80))
    return out, places, points[places]


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive conversations of about BYTES_AT_ONCE, or one longer conversation."""
    texts = batch.column(2)
    sizes = np.append(0, np.cumsum(pc.binary_length(texts.flatten()).to_numpy(zero_copy_only=False)))
    part = sizes[texts.offsets.to_numpy()[:-1] - texts.offsets[0].as_py()] // BYTES_AT_ONCE if batch.num_rows else np.zeros(0)
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a)
