"""Balanced shards: even sizes, gapless slots, and copies kept together."""

from collections import Counter, defaultdict

from herdsight.llm.sharding import shard_documents
from tests.llm.conftest import sentence


def test_sizes_are_even_and_copies_stay_together(spark):
    keys = [i if i % 3 else -i // 9 for i in range(3000)]
    rows = [(i, sentence(key, 20 + key % 60)) for i, key in enumerate(keys)]
    rows += [(i, sentence(-1, 40)) for i in range(3000, 4500)]  # a third of all rows are one text
    got = shard_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(6), shards=8).collect()
    text, shard, size, slots = dict(rows), {}, Counter(), defaultdict(list)
    for r in got:
        shard[r.doc_id] = r.shard
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
        assert r.size == len(text[r.doc_id].encode()) + 1
    assert len(shard) == len(rows) and set(size) == set(range(8))
    assert max(size.values()) - min(size.values()) < 2 * max(r.size for r in got)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    groups = defaultdict(list)
    for i, t in rows:
        groups[t].append(shard[i])
    small = [g for g in groups.values() if 1 < len(g) < 100]
    assert sum(len(set(g)) == 1 for g in small) > 0.9 * len(small) > 0
    hot = Counter(max(groups.values(), key=len))
    assert hot.most_common(1)[0][1] > 2 * len(rows) / 3 / 8 / 2


def test_odd_rows_and_empty_tables(odd_documents, no_documents):
    got = shard_documents(odd_documents).collect()
    assert len(got) == odd_documents.count() and len({(r.shard, r.slot) for r in got}) == len(got)
    assert shard_documents(no_documents).count() == 0
