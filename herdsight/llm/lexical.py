"""Ranked lexical search for many queries at once, which share the work on their common terms.

Documents are read once for each block of items: each keeps the counts of the block's terms.  Term weights
follow from all documents.  The terms of each item stand in one order, the most shared first, and
neighbours that recur in several items are joined into a node of their own, again and again.  The nodes
form a graph in which an item is the sum of a few nodes.  For each document, every node is added up once
and serves all items that contain it.

A task keeps the best k documents of each item; only these are ranked together.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from herdsight.llm.shared import materialize
from herdsight.llm.words import LETTERS_AND_DIGITS, words

BLOCK_TERMS = 100_000
SUMS_AT_ONCE = 4 << 20
NO_ID = np.iinfo(np.int64).max


def search_documents(docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
                     item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """For each item its k highest scores above zero: item_id, rank (from 1), id, score; ties go to the smaller id.

    Terms are runs of ASCII letters and digits, A to Z lower-cased, and of all characters beyond ASCII.
    A term counts more the fewer documents hold it, and more the more often it occurs in a document, up to
    a limit that long documents reach later.  Scores are whole numbers.

    Ids are integers.  Null and empty texts have no terms and are never found.  A document without an id
    is ranked, behind those of equal score.  Repeated documents and repeated items are ranked each.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    blocks = [_search_block(texts, block, k, items.schema[item_col].dataType.simpleString())
              for block in _blocks(items.select(item_col, F.col(item_text_col).cast("binary")).toLocalIterator())]
    return reduce(DataFrame.unionByName, blocks).select(F.col("item_id").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def _blocks(rows: Iterable) -> Iterator[list[tuple[object, list[bytes]]]]:
    """The items with their distinct terms, at least one block of them."""
    block, size = [], 0
    for item, text in rows:
        block.append((item, sorted(set(words(text, LETTERS_AND_DIGITS)))))
        size += len(block[-1][1]) + 1
        if size >= BLOCK_TERMS:
            yield block
            block, size = [], 0
    yield block


def _search_block(texts: DataFrame, block: list[tuple[object, list[bytes]]], k: int, item_type: str) -> DataFrame:
    context = texts.sparkSession.sparkContext
    numbers = {term: i for i, term in enumerate(sorted({t for _, terms in block for t in terms}))}
    vocabulary = context.broadcast(numbers)
    postings = materialize(texts.mapInArrow(lambda batches: _count_terms(batches, vocabulary.value), "id long, size long, terms array<int>, counts array<int>"), "postings")
    documents, total = postings.where("size > 0").agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    found_in = postings.select(F.explode("terms").alias("term")).groupBy("term").count()
    weight = F.floor(1000 * F.ln((F.lit(2 * documents + 2)) / (2 * F.col("count") + 1))).cast("long")
    weights = np.zeros(len(numbers), np.int64)
    for term, value in found_in.select("term", weight).toLocalIterator():  # at most the block's terms
        weights[term] = value
    shared = context.broadcast((SharedSums([[numbers[t] for t in terms] for _, terms in block], len(numbers)), weights))
    best = postings.where("size > 0").mapInArrow(lambda batches: _rank(batches, *shared.value, documents, total, k), "item int, id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("id").asc_nulls_last())
    names = texts.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], f"item int, item_id {item_type}")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).join(F.broadcast(names), "item")


def _count_terms(batches: Iterator[pa.RecordBatch], vocabulary: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Each document's number of words, and how often it holds each term of the vocabulary."""
    for batch in batches:
        sizes, terms, counts = [], [], []
        for text in batch.column(1):
            found = words(text.as_py(), LETTERS_AND_DIGITS)
            held = Counter(found)
            both = held.keys() & vocabulary.keys()
            sizes.append(len(found))
            terms.append([vocabulary[t] for t in both])
            counts.append([held[t] for t in both])
        ints = pa.list_(pa.int32())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms, ints), pa.array(counts, ints)], ["id", "size", "terms", "counts"])


class SharedSums:
    """Sums over sets of terms, in which what several sets share is added up once."""

    def __init__(self, sets: list[list[int]], terms: int) -> None:
        """terms is the number of terms; further numbers are nodes, each the sum of two earlier numbers."""
        uses = Counter(t for s in sets for t in s)
        rows = [sorted(s, key=lambda t: (-uses[t], t)) for s in sets]
        self.terms, self.steps = terms, []
        while max((pairs := Counter(p for row in rows for p in zip(row, row[1:]))).values(), default=0) > 1:
            nodes: dict[tuple[int, int], int] = {}
            rows = [self._join(row, pairs, nodes) for row in rows]
        self.rows = [np.array(row, np.int64) for row in rows]

    def _join(self, row: list[int], pairs: Counter, nodes: dict[tuple[int, int], int]) -> list[int]:
        """The row with pairs that recur elsewhere joined, unless the next pair recurs more often."""
        out, i = [], 0
        while i < len(row):
            pair = tuple(row[i:i + 2])
            if pairs[pair] > 1 and pairs[tuple(row[i + 1:i + 3])] <= pairs[pair]:
                if pair not in nodes:
                    nodes[pair] = self.terms + len(self.steps)
                    self.steps.append(pair)
                out.append(nodes[pair])
                i += 2
            else:
                out.append(row[i])
                i += 1
        return out

    def totals(self, values: np.ndarray, term: np.ndarray, document: np.ndarray, documents: int) -> np.ndarray:
        """The sum of each set for each document, from the values of terms in documents."""
        sums = np.zeros((self.terms + len(self.steps), documents), np.int64)
        sums[term, document] = values
        for node, (a, b) in enumerate(self.steps, self.terms):
            np.add(sums[a], sums[b], out=sums[node])
        return np.array([sums[row].sum(axis=0) for row in self.rows], np.int64).reshape(len(self.rows), documents)


def _rank(batches: Iterator[pa.RecordBatch], sums: SharedSums, weights: np.ndarray, documents: int, total: int, k: int) -> Iterator[pa.RecordBatch]:
    """The k best documents of each item among those of this task."""
    items = len(sums.rows)
    best, least = np.zeros((3, 0), np.int64), np.ones(items, np.int64)
    at_once = max(1, SUMS_AT_ONCE // (sums.terms + len(sums.steps) + items + 1))
    for batch in batches:
        for start in range(0, batch.num_rows, at_once):
            some = batch.slice(start, at_once)
            ids = some.column(0).fill_null(NO_ID).to_numpy()
            length = 50 + 50 * some.column(1).to_numpy() * documents // total
            held = np.diff(some.column(2).offsets.to_numpy())
            document = np.repeat(np.arange(len(ids)), held)
            term, count = (some.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
            values = weights[term] * (1_000_000_000 * count // (1000 * count + 20 * length[document]))
            scores = sums.totals(values, term, document, len(ids))
            item, at = np.nonzero(scores >= least[:, None])
            best = np.concatenate([best, [item, scores[item, at], ids[at]]], axis=1)
            best = _highest(best, k)
            full = np.flatnonzero(np.bincount(best[0], minlength=items) == k)
            least[full] = best[1, np.searchsorted(best[0], full, "right") - 1]
    item, score, ids = best
    yield pa.RecordBatch.from_arrays([pa.array(item.astype(np.int32)), pa.array(ids, mask=ids == NO_ID), pa.array(score)], ["item", "id", "score"])


def _highest(found: np.ndarray, k: int) -> np.ndarray:
    """The k highest scores of each item, from rows item, score and id; sorted by item, highest first."""
    item, score, ids = found = found[:, np.lexsort((found[2], -found[1], found[0]))]
    return found[:, np.arange(len(item)) - np.searchsorted(item, item) < k]
