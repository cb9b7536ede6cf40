"""Mixtures against plain apportionment, word by word."""

import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from herdsight.llm.mixing import BLOCK, apportion, mix_sources
from tests.llm.conftest import sentence


def plain_seats(weights, seats):
    """The highest quotients, one seat at a time; ties go to the first party."""
    quota = [0] * len(weights)
    for _ in range(seats if sum(weights) else 0):
        best = max(range(len(weights)), key=lambda i: (Fraction(weights[i]) / (2 * quota[i] + 1), -i))
        quota[best] += 1
    return quota


def plain_targets(sizes, weights, total):
    """Share by weight; what lies above a source's limit goes to the others, until none is above."""
    target, free = {}, dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), [w for _ in sizes for w in weights]))
    while free:
        unit = (total - sum(target.values())) / sum(free.values())
        above = [s for s in free if unit * free[s] > 2 * sizes[s]]
        if not above:
            return target | {s: unit * w for s, w in free.items()}
        target |= {s: 2.0 * sizes[s] for s in above}
        free = {s: w for s, w in free.items() if s not in above}
    return target


def test_seats_go_by_the_highest_quotients(spark):
    houses = {"a": ([5.0, 3.0, 1.0], 9), "b": ([1.0] * 7, 3), "c": ([1000.0] + [1.6] * 40, 700), "d": ([0.0, 0.0], 0), "e": ([2.0, 0.0, 7.5, 7.5], 11), "f": ([3.0, 1.0], 1)}
    rows = [(h, f"p{i:02}", w, n) for h, (weights, n) in houses.items() for i, w in enumerate(weights)]
    got = apportion(spark.createDataFrame(rows, "house string, party string, weight double, seats long"), "house", "party").orderBy("house", "party").collect()
    assert {h: [r.quota for r in got if r.house == h] for h in houses} == {h: plain_seats(*case) for h, case in houses.items()}


@pytest.fixture(scope="module")
def documents(spark):
    sizes = {"a": 40, "b": 3, "c": 25, None: 12, "": 1, "d": 30}
    rows = [(i, sentence(i, 20 + i * 7 % 300), s) for s, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)


def test_each_shard_is_on_target_and_parts_never_overlap(documents):
    shards = 8
    got = mix_sources(documents, weights=(3, 1, 2), shards=shards).collect()
    sizes = Counter()
    for r in documents.collect():
        sizes[r.source] += len(r.text.split())
    want, taken, by_shard = plain_targets(sizes, (3, 1, 2), 1.5 * sum(sizes.values())), Counter(), defaultdict(Counter)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        assert r.taken == sum(p.words for p in r.parts) <= 2 * r.size
        spread = Counter(w for p in r.parts for w in range(p.start, p.start + p.words))
        assert not spread or (max(spread.values()) <= 2 and max(spread) < r.size)
        taken[r.source] += r.taken
        for p in r.parts:
            by_shard[p.shard][r.source] += p.words
    assert all(abs(taken[s] - want[s]) <= BLOCK for s in sizes)
    for j in range(shards):
        so_far = Counter()
        for i in range(j + 1):
            so_far += by_shard[i]
        assert all(abs(so_far[s] - want[s] * (j + 1) / shards) <= 2 * BLOCK for s in sizes)


def test_the_layout_of_the_files_does_not_matter(documents):
    first, second = (sorted(map(repr, mix_sources(d, weights=(3, 1, 2)).collect())) for d in (documents, documents.orderBy("text").coalesce(2)))
    assert first == second
    assert first != sorted(map(repr, mix_sources(documents, weights=(3, 1, 2), seed=1).collect()))


def test_odd_rows_and_empty_tables(odd_documents, no_documents):
    got = mix_sources(odd_documents, weights=(3, 1, 2)).collect()
    want = Counter((r.doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))) for r in odd_documents.collect())
    assert Counter((r.doc_id, r.size) for r in got) == want
    assert all(r.taken <= 2 * r.size for r in got)
    assert mix_sources(no_documents).count() == 0
    assert {r.taken for r in mix_sources(odd_documents.where("text is null")).collect()} == {0}
