"""Benchmark passages against a comparison of all runs of words."""

import random
import re

from herdsight.llm import decontaminate
from herdsight.llm.decontaminate import benchmark_hits
from tests.llm.conftest import sentence


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items):
    words, hit, found = split(text), set(), set()
    for i, item in items:
        own = split(item)
        size = min(10, len(own))
        runs = {tuple(own[a:a + size]) for a in range(len(own) - size + 1)} if own else set()
        for a in range(len(words) - size + 1):
            if tuple(words[a:a + size]) in runs:
                hit.update(range(a, a + size))
                found.add(i)
    return len(words), hit, found


def test_hits_match_all_runs(spark, odd_documents, monkeypatch):
    pick = random.Random(2)
    items = [(i, sentence(1000 + i, pick.choice([1, 3, 5, 7, 9, 10, 11, 40]))) for i in range(30)]
    items = [(i, t) for i, t in items if len(t.split()) > 2] + [(90, "Fox"), (91, "la " * 30), (92, None), (93, " . "), (94, sentence(99, 25)), (94, sentence(99, 25)), (95, "日本語 🙂 été")]
    docs = [(i, " ".join(t.upper() if pick.random() < 0.5 else t for t in (sentence(i, 30), (pick.choice(items)[1] or "")[pick.randrange(9):], "la " * pick.randrange(40), sentence(-i, 9))))
            for i in range(80)] + [(r.doc_id, r.text) for r in odd_documents.select("doc_id", "text").collect()]
    rows = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    bench = spark.createDataFrame([*items, (None, "no id at all")], "item_id long, text string")
    want = sorted((repr(i), *map(repr, (n, sorted(hit), sorted(found)))) for i, (n, hit, found) in ((i, plain(t, items)) for i, t in docs))
    for bits in (decontaminate.FILTER_BITS, 6):  # a large benchmark fills the whole bit table
        monkeypatch.setattr(decontaminate, "FILTER_BITS", bits)
        got = benchmark_hits(rows, bench).collect()
        assert sorted((repr(r.row.doc_id), repr(r.n_words), repr([w for s in r.spans for w in range(s.start, s.end)]), repr(r["items"])) for r in got) == want


def test_empty_tables(odd_documents, no_documents, spark):
    bench = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_hits(odd_documents, bench).where("size(items) = 0").count() == odd_documents.count()
    assert benchmark_hits(no_documents, bench).count() == 0
