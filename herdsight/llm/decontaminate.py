"""Benchmark passages in documents, found by winnowing.

A text's fingerprints are, for each window of consecutive k-grams, the k-gram with the smallest
hash.  Two texts that share a run of words as long as a window thereby share a fingerprint
(Schleimer, Wilkerson and Aiken, "Winnowing", 2003).  Fingerprints of benchmark items and
documents are joined, and each hit is extended to the runs of SPAN words around it that an item
holds.  Items shorter than SPAN words count as one run of their own length.

Fingerprints of the benchmark first pass through a bit table of fixed size.  Documents keep only
the runs around fingerprints that the table holds, so few runs remain to be joined, and only
documents that have some are shuffled.  The join compares whole runs: a full table costs time,
never results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from herdsight.llm.shared import materialize

SPAN = 10
GRAM = 5
FILTER_BITS = 27  # the bit table has 2 ** FILTER_BITS places: 16 MB
NEAR = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("span", T.IntegerType()), T.StructField("run", T.LongType())]))

_NOT_WORD = bytes(range(0x30)) + bytes(range(0x3A, 0x41)) + bytes(range(0x5B, 0x61)) + bytes(range(0x7B, 0x80))
_FOLD = bytes.maketrans(_NOT_WORD + bytes(range(0x41, 0x5B)), b" " * len(_NOT_WORD) + bytes(range(0x61, 0x7B)))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document: row (all columns of docs as a struct), n_words, spans, items.

    Words are runs of ASCII letters and digits, A to Z lower-cased, and of all characters beyond
    ASCII.  spans lists the word positions (end exclusive) covered by runs shared with the
    benchmark, items the ids of the items that hold them.  Null and empty texts have no words;
    items without an id or without words match nothing; repeated items are reported once.
    """
    item = benchmark.schema[item_col].dataType.simpleString()
    items = benchmark.where(F.col(item_col).isNotNull()).select(F.col(item_col).alias("item"), F.col(item_text_col).cast("binary").alias("text"))
    index = materialize(items.mapInArrow(_index, f"item {item}, span int, prints array<long>, runs array<long>"), "benchmark-runs")
    lengths = sorted(r["span"] for r in index.select("span").distinct().collect())
    table = docs.sparkSession.sparkContext.broadcast(_bit_table(index.select(F.explode("prints").alias("print")), FILTER_BITS))

    rows = docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("id"))
    marked = T.StructType([*rows.schema, T.StructField("n_words", T.LongType()), T.StructField("near", NEAR)])
    texts = materialize(rows.mapInArrow(lambda batches: _mark(batches, lengths, table.value, text_col), marked), "benchmark-candidates")

    runs = index.select("item", "span", F.explode("runs").alias("run"))
    shared = texts.select("id", F.inline("near")).join(runs, ["span", "run"])
    places = F.collect_set(F.struct("start", (F.col("start") + F.col("span")).alias("end")))
    found = shared.groupBy("id").agg(places.alias("spans"), F.array_sort(F.collect_set("item")).alias("items"))
    hits = materialize(found.mapInArrow(_merge, found.schema), "benchmark-hits")

    none = {c: F.array().cast(found.schema[c].dataType) for c in ("spans", "items")}
    suspects = texts.where(F.size("near") > 0).join(hits, "id", "left")
    return (suspects.select("row", "n_words", *[F.coalesce(c, empty).alias(c) for c, empty in none.items()])
            .union(texts.where(F.size("near") == 0).select("row", "n_words", *[empty.alias(c) for c, empty in none.items()])))


def words(text: bytes | None) -> np.ndarray:
    """The hashes of a text's words, in order."""
    parts = (text or b"").translate(_FOLD).split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of size words."""
    if len(hashes) < size:
        return hashes[:0]
    out = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        out = (out ^ hashes[i:len(hashes) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def winnow(hashes: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the k-grams kept, so that any run of span words holds a kept one."""
    size = min(GRAM, span)
    found, window = grams(hashes, size), span - size + 1
    if len(found) < window:
        return np.zeros(0, np.int64), found[:0]
    least = np.lib.stride_tricks.sliding_window_view(found, window)
    at = np.unique(np.arange(len(least)) + least.argmin(axis=1))
    return at, found[at]


def runs_near(hashes: np.ndarray, span: int, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of a text's runs of span words that hold a fingerprint found in the bit table."""
    at, kept = winnow(hashes, span)
    place = kept & np.uint64(len(table) * 64 - 1)
    at = at[(table[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1]
    if not len(at):
        return at, kept[:0]
    starts = np.unique((at[:, None] - np.arange(span - min(GRAM, span) + 1)).ravel())
    starts = starts[(starts >= 0) & (starts + span <= len(hashes))]
    return starts, grams(hashes, span)[starts]


def _bit_table(prints: DataFrame, bits: int) -> np.ndarray:
    """A table of 2 ** bits bits, in words of 64, with those set to which a fingerprint belongs."""
    place = F.col("print").bitwiseAND(F.lit((1 << bits) - 1))
    words = prints.select(F.shiftright(place, 6).alias("at"), F.expr("shiftleft(1L, cast(print & 63 as int))").alias("bit"))
    filled = words.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(1 << (bits - 6), np.uint64)
    table[filled["at"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
    return table


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints and runs of the items that have words."""
    for batch in batches:
        hashed = [words(text.as_py()) for text in batch.column(1)]
        kept = [i for i, h in enumerate(hashed) if len(h)]
        spans = [min(SPAN, len(hashed[i])) for i in kept]
        prints = [np.unique(winnow(hashed[i], span)[1]).view(np.int64) for i, span in zip(kept, spans)]
        runs = [np.unique(grams(hashed[i], span)).view(np.int64) for i, span in zip(kept, spans)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(kept, pa.int64())), pa.array(spans, pa.int32()), pa.array(prints, pa.list_(pa.int64())), pa.array(runs, pa.list_(pa.int64()))],
            names=["item", "span", "prints", "runs"])


def _mark(batches: Iterator[pa.RecordBatch], lengths: list[int], table: np.ndarray, text_col: str) -> Iterator[pa.RecordBatch]:
    """Add each document's number of words, and its runs that the benchmark may hold."""
    for batch in batches:
        counts, ends, starts, spans, runs = [], [0], [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [np.zeros(0, np.uint64)]
        for text in batch.column(0).field(text_col).cast(pa.binary()):
            hashes = words(text.as_py())
            counts.append(len(hashes))
            ends.append(ends[-1])
            for span in lengths:
                at, run = runs_near(hashes, span, table)
                starts.append(at)
                spans.append(np.full(len(at), span, np.int32))
                runs.append(run)
                ends[-1] += len(at)
        near = pa.StructArray.from_arrays([pa.array(np.concatenate(starts)), pa.array(np.concatenate(spans)), pa.array(np.concatenate(runs).view(np.int64))],
                                          names=NEAR.elementType.names)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), near)],
                                         names=[*batch.schema.names, "n_words", "near"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join each document's spans that overlap or touch."""
    for batch in batches:
        merged = []
        for spans in batch.column(1):
            start, end = (np.sort(spans.values.field(c).to_numpy()) for c in ("start", "end"))
            gap = np.flatnonzero(start[1:] > end[:-1])  # all spans begun so far have ended
            merged.append([{"start": a, "end": b} for a, b in zip(start[np.append(0, gap + 1)].tolist(), end[np.append(gap, len(end) - 1)].tolist())])
        yield batch.set_column(1, batch.schema.field(1), pa.array(merged, batch.schema.field(1).type))
