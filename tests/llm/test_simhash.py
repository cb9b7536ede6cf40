"""Fingerprints and groups against a comparison of all pairs."""

import random
import re

import numpy as np
import xxhash

from herdsight.llm.components import connected_components
from herdsight.llm.simhash import _forest, close_pairs, near_duplicate_groups


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    n = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + n]).encode(), 42) for i in range(len(words) - n + 1)]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(marks, radius):
    root = {m: m for m in marks}
    for a in sorted(root):
        for b in sorted(root):
            if a != b and (a ^ b).bit_count() <= radius:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if v == old else v for k, v in root.items()}
    return root


def test_groups_match_all_pairs(odd_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.select("doc_id", "text").collect()]
    root = plain_groups({plain_fingerprint(t) for _, t in rows}, 3)
    smallest = {}
    for i, t in rows:
        if i is not None:
            group = root[plain_fingerprint(t)]
            smallest[group] = min(i, smallest.get(group, i))
    want = [(i, plain_fingerprint(t), smallest.get(root[plain_fingerprint(t)])) for i, t in rows]
    got = [(r.doc_id, r.fingerprint % 2 ** 64, r.component_id) for r in near_duplicate_groups(odd_documents).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert near_duplicate_groups(odd_documents.where("false")).count() == 0


def test_links_connect_exactly_the_close_fingerprints(spark):
    pick = random.Random(5)
    marks = {pick.getrandbits(64) for _ in range(300)}
    for m in list(marks)[:60]:  # chains of one to four changed bits
        for _ in range(4):
            m ^= sum(1 << b for b in pick.sample(range(64), pick.randint(1, 4)))
            marks.add(m)
    signed = [(m - 2 ** 64 if m >= 2 ** 63 else m,) for m in marks]
    links = close_pairs(spark.createDataFrame(signed, "fingerprint long"), 3)
    roots = {r.node % 2 ** 64: r.root % 2 ** 64 for r in connected_components(links, "a", "b").collect()}
    want = plain_groups(marks, 3)
    same = {(want[a], roots.get(a, a)) for a in marks}
    assert len(same) == len({a for a, _ in same}) == len({b for _, b in same})


def test_forest_connects_what_the_links_connect():
    x, y = np.arange(40), np.arange(20, 60)
    i, j = np.nonzero(np.abs(x[:, None] - y[None, :]) % 7 == 0)
    links = _forest(x, y, i, j).T.tolist()
    assert len(links) < len(i) and all((a - b) % 7 == 0 for a, b in links)
    group = {n: n for n in range(60)}
    for a, b in links:
        group = {k: group[b] if v == group[a] else v for k, v in group.items()}
    assert len(set(group.values())) == 7


def test_components_of_chains_stars_and_null_ends(spark):
    links = [(i, i + 1) for i in range(50)] + [(1000, i) for i in range(1001, 1100)] + [(7, 7), (None, 3), (2000, None), (2001, 2000)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "x long, y long"), "x", "y").collect()}
    assert roots == {i: 0 for i in range(1, 51)} | {i: 1000 for i in range(1001, 1100)} | {2001: 2000}
