"""Ranked search against scoring every document for every item."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from herdsight.llm import lexical
from herdsight.llm.lexical import SharedSums, search_documents
from tests.llm.conftest import sentence


def terms_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, k=50):
    held = [(i, Counter(terms_of(t))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    total, df = sum(c.total() for _, c in held), Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, count in held:
            m = 50 + 50 * count.total() * len(held) // total
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1))) * (10 ** 9 * count[t] // (1000 * count[t] + 20 * m)) for t in set(terms_of(text)) & count.keys())
            if score > 0:
                scores.append((-score, doc is None, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=repr)


def check(spark, docs, items, k=50):
    table = spark.createDataFrame(items, "item_id int, text string")
    got = search_documents(docs, table, k)
    assert got.columns == ["item_id", "rank", "doc_id", "score"] and got.schema["item_id"].dataType == table.schema["item_id"].dataType
    want = plain_search([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], items, k)
    assert sorted(map(tuple, got.collect()), key=repr) == want
    return want


ITEMS = [(i, sentence(1000 + i, 3 + i)) for i in range(20)] + [(20, None), (21, ""), (None, "fox river"), (3, "The FOX naïve"), (22, "unheard-of zebra"), (22, "cats cats cats")]


def test_matches_scoring_every_document(spark):
    docs = spark.createDataFrame([(i, sentence(i, 1 + i * 7 % 90)) for i in range(400)], "doc_id long, text string").repartition(4)
    assert len(check(spark, docs, ITEMS)) > 500
    check(spark, docs, ITEMS, k=3)


def test_several_blocks_of_items_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(lexical, "BLOCK_TERMS", 40)
    check(spark, spark.createDataFrame([(i, sentence(i, 30)) for i in range(60)], "doc_id long, text string"), ITEMS)


def test_odd_rows_and_empty_tables(spark, odd_documents, no_documents):
    check(spark, odd_documents, ITEMS)
    assert check(spark, no_documents, ITEMS) == []
    assert check(spark, odd_documents, []) == []


def test_the_best_are_kept_over_many_steps(monkeypatch):
    random, ints = np.random.default_rng(1), pa.list_(pa.int32())
    held = [random.permutation(6)[:random.integers(1, 6)].tolist() for _ in range(300)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(300)), pa.array([len(h) for h in held]), pa.array(held, ints), pa.array([[1] * len(h) for h in held], ints)],
                                       ["id", "size", "terms", "counts"])
    once, often = [], []
    for found, at_once in ((once, 1 << 20), (often, 100)):
        monkeypatch.setattr(lexical, "SUMS_AT_ONCE", at_once)
        found += lexical._rank(iter([batch, batch.slice(0, 0)]), SharedSums([[0, 1, 2], [1, 2, 5], [3]], 6), np.arange(10, 16), 300, 1000, 7)
    assert once == often and once[0].num_rows == 21


def test_shared_terms_are_added_up_once():
    sets = [[1, 2, 3, 4], [4, 3, 2, 1, 9], [2, 3, 1, 4, 7, 8], [7, 8], [], [5]]
    sums = SharedSums(sets, 10)
    assert len(sums.steps) + sum(max(0, len(r) - 1) for r in sums.rows) < sum(max(0, len(s) - 1) for s in sets)
    values = np.random.default_rng(0).integers(1, 100, (10, 3))
    term, document = np.indices((10, 3)).reshape(2, -1)
    got = sums.totals(values.ravel(), term, document, 3)
    assert got.tolist() == [values[s].sum(axis=0).tolist() for s in sets]
