"""Source distances against counting and pricing every term of every pair."""

import re
from collections import Counter, defaultdict

import pytest

from herdsight.llm import divergence
from herdsight.llm.divergence import source_divergence
from tests.llm.conftest import sentence


def plain_divergence(rows, least):
    """(lang, source, part, item, value, rank) from (lang, source, text), term by term."""
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(found)
        documents[lang or ""].update(set(found))
    out = []
    for lang in documents:
        terms = [t for t, n in documents[lang].items() if n >= least]
        groups = {s: c for (of, s), c in counts.items() if of == lang}
        groups[None] = sum(groups.values(), Counter())

        def level(group, term):
            total = sum(groups[group][t] for t in terms)
            return 1 + 1_000_000_000 * (groups[group][term] + 2) // (total + 2 * len(terms))

        p = {g: {t: level(g, t) for t in terms} for g in groups}

        def price(a, b):
            return (a - b) ** 2 // (a + b)

        for source in groups.keys() - {None}:
            pairs = [(-sum(price(p[source][t], p[other][t]) for t in terms), other) for other in groups.keys() - {None, source}]
            telling = [(-price(p[source][t], p[None][t]), t) for t in terms if groups[source][t] and p[source][t] > p[None][t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(telling, key=lambda x: (x[0], x[1].encode()))[:10])):
                out += [(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


def check(docs, least, **options):
    got = source_divergence(docs, least_documents=least, **options)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    want = plain_divergence([(r.lang, r.source, r.text) for r in docs.collect()], least)
    assert sorted(map(tuple, got.collect())) == want
    return want


def test_matches_pricing_every_term(spark):
    rows = [("en" if i % 4 else "de", f"s{i % 5}", sentence(i, 5 + i % 40) + (" Über" * (i % 3))) for i in range(200)]
    rows += [("en", "hot", sentence(i, 30)) for i in range(100)] + [("fr", "a", "rare words"), ("fr", "b", None), ("fr", None, "123")]
    assert len(check(spark.createDataFrame(rows, "lang string, source string, text string"), 10)) > 80


def test_small_blocks_and_panels_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK", 4)
    own = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda".split()  # words of one source each
    rows = [("en", f"s{i % 11}", f"{sentence(i, 5 + i % 40)} {own[i % 11]}") for i in range(200)]
    check(spark.createDataFrame(rows, "lang string, source string, text string"), 2, panel_sources=3)


def test_one_block_multiplies_indicators_exactly():
    import numpy as np
    level = np.array([[5, 7, 5], [5, 9, 6], [8, 7, 5]])
    hot, prices, owner = divergence._indicators(level)
    assert prices.tolist() == [5, 8, 7, 9, 5, 6] and owner.tolist() == [0, 0, 1, 1, 2, 2]
    assert (hot.T @ hot)[0].tolist() == [2, 0, 1, 1, 1, 1]


@pytest.mark.parametrize("least", [1, 10])
def test_odd_rows(odd_documents, least):
    check(odd_documents, least)


def test_empty_table(no_documents):
    assert source_divergence(no_documents).count() == 0
