"""Near-duplicate groups by SimHash, compared exactly in tiles.

Each text becomes one 64-bit fingerprint of its word shingles; documents whose fingerprints
differ in few bits are linked, and linked documents form groups.  Distinct fingerprints are
dealt into tiles by the population counts of their four 16-bit quarters.  Two fingerprints
within the radius cannot differ by more than the radius in these counts taken together, so
only neighbouring tiles meet; there, exclusive-or and bit counts compare every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdsight.llm.components import connected_components
from herdsight.llm.shared import materialize

QUARTERS = 4
TILE_ROWS = 2048
HASHES_AT_ONCE = 1 << 15


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, fingerprint (long) and component_id.

    component_id is the smallest id reachable over links of max_bits or fewer differing
    bits.  Null and empty texts have fingerprint zero and are linked like any other; rows
    without an id take part and get the group's smallest id, if it has one.  Repeated rows
    come out as often as they came in.  Ids are integers; other columns are ignored.
    """
    marked = materialize(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
                         .mapInArrow(lambda batches: _fingerprint_batches(batches, shingle_words), "id long, fingerprint long"),
                         "fingerprints")
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(close_pairs(distinct.select("fingerprint"), max_bits), "a", "b")
    labelled = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = labelled.select("fingerprint", "root").join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(classes, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Bit i is set if more than half of the shingles' XXH64 values (seed 42) have it set."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    total, ones = len(words) - size + 1, np.zeros(64, np.int64)
    for start in range(0, total, HASHES_AT_ONCE):
        some = islice(shingles, HASHES_AT_ONCE)
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in some), np.uint64).astype(">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total).view(">u8")[0])


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        marks = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], ["id", "fingerprint"])


def close_pairs(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within max_bits of each other.

    Within a pair of tiles with more links than fingerprints, a spanning forest stands for them.
    """
    cells = fingerprints.withColumn("cell", _cell(F.col("fingerprint")))
    parts = cells.groupBy("cell").agg(F.ceil(F.count("*") / TILE_ROWS).alias("parts"))  # at most 17 ** 4 rows
    tiles = materialize(cells.join(F.broadcast(parts), "cell")
                        .groupBy("cell", F.expr("pmod(xxhash64(fingerprint), parts)").alias("part"))
                        .agg(F.collect_list("fingerprint").alias("tile")), "tiles")
    steps = F.explode(F.array(*[F.lit(s) for s in _steps(max_bits)]))
    left = tiles.select(F.col("cell").alias("own"), F.col("part").alias("own_part"), F.col("tile").alias("x"), steps.alias("step"))
    met = left.join(tiles, F.col("own") + F.col("step") == F.col("cell")).where("step > 0 or part >= own_part")
    return met.select("x", F.col("tile").alias("y")).mapInArrow(
        lambda batches: _compare(batches, max_bits), "a long, b long")


def _cell(mark: Column) -> Column:
    """The quarters' population counts (0 to 16) as digits of a number of base 64."""
    quarter = [F.bit_count(F.shiftrightunsigned(mark, 16 * i).bitwiseAND(F.lit(0xFFFF))) for i in range(QUARTERS)]
    return sum((q * 64 ** i for i, q in enumerate(quarter)), F.lit(0)).cast("long")


def _steps(max_bits: int) -> list[int]:
    """Differences between the cells of fingerprints within max_bits, one of each opposite pair."""
    span = range(-max_bits, max_bits + 1)
    codes = (sum(d * 64 ** i for i, d in enumerate(ds)) for ds in product(span, repeat=QUARTERS) if sum(map(abs, ds)) <= max_bits)
    return sorted(c for c in codes if c >= 0)


def _compare(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        sides = [(c.flatten().to_numpy(zero_copy_only=False), c.offsets.to_numpy() - c.offsets[0].as_py()) for c in batch.columns]
        for i in range(batch.num_rows):
            x, y = (values[ends[i]:ends[i + 1]] for values, ends in sides)
            near = np.nonzero(np.bitwise_count((x[:, None] ^ y[None, :]).view(np.uint64)) <= max_bits)
            if len(near[0]):
                found.append(_forest(x, y, *near))
        a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _forest(x: np.ndarray, y: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The links x[i]-y[j], or fewer that connect the same fingerprints."""
    differ = x[i] != y[j]
    i, j = i[differ], j[differ]
    if len(i) <= len(x) + len(y):
        return np.stack([x[i], y[j]])
    values, at = np.unique(np.concatenate([x, y]), return_inverse=True)
    i, j = at[i], at[len(x) + j]
    root = np.arange(len(values))
    while True:
        low = np.minimum(root[i], root[j])
        after = root.copy()
        np.minimum.at(after, i, low)
        np.minimum.at(after, j, low)
        after = after[after]
        if (after == root).all():
            break
        root = after
    moved = root != np.arange(len(values))
    return np.stack([values[moved], values[root[moved]]])
