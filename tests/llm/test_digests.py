"""The folder queries' digests against plain Python over the same tables."""

import hashlib
import os
import re
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from herdsight.llm import queries


@pytest.fixture(scope="module")
def documents(spark, odd_dir):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").dropDuplicates(["doc_id"]).collect()}


def token_ids(name, text):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name)).encode(text, add_special_tokens=False).ids + [2]


def checksum(ids):
    return crc32(np.array(ids, "<u4").tobytes())


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_credentials(spark, odd_dir, documents):
    kinds = {"assign": (r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8, re.I | re.A),
             "access": ("AKIA[A-Z0-9]+", 0, 16, 0), "hex": ("[0-9a-f]+", 0, 32, 0)}
    found = 0
    for r in queries.documents_with_credentials(spark, odd_dir).collect():
        spans = [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for order, (kind, (pattern, group, least, flags)) in enumerate(kinds.items())
                 for m in re.finditer(pattern, documents[r.doc_id], flags) if len(m[group]) >= least]
        assert r.base_sha256 == sha256(",".join(s for *_, s in sorted(spans)))
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s[1] == i for s in spans) for i in range(3)]
        assert {s for *_, s in spans} <= set(r.spans.split(","))
        found += len(spans)
    assert found


def test_shards(spark, odd_dir, documents):
    rows, slots = queries.sharded_documents(spark, odd_dir).collect(), defaultdict(list)
    for r in rows:
        data = documents[r.doc_id].encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, crc32(data))
        slots[r.shard].append(r.slot)
    assert len(slots) == 16 and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_packed_and_stored_tokens(spark, odd_dir, documents):
    some = set(sorted(documents, key=lambda i: len(documents[i]))[::20])  # short and long ones
    ids = {i: token_ids("word_bpe_49k.json", documents[i]) for i in some}
    for r in queries.packed_documents(spark, odd_dir).where(f"doc_id in ({','.join(map(str, some))})").collect():
        assert r.doc_tokens == len(ids[r.doc_id]) and r.ids_crc32 == checksum(ids[r.doc_id][r.start:r.start + r.length])
    before = 0
    for r in queries.document_token_files(spark, odd_dir).orderBy("start").collect():
        assert r.start == before
        before += r.n_tokens
        if r.doc_id in some:
            own = token_ids("byte_bpe_50k.json", documents[r.doc_id])
            assert (r.n_tokens, r.ids_crc32) == (len(own), checksum(own))


def test_contaminated_documents(spark, odd_dir, documents):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))

    windows = defaultdict(set)
    for r in spark.read.parquet(f"{odd_dir}/benchmark.parquet").collect():
        item = words(r.text)
        for i in range(max(1, len(item) - 9) if item else 0):
            windows[tuple(item[i:i + 10])].add(str(r.item_id))
    sizes = {len(w) for w in windows}
    for r in queries.contaminated_documents(spark, odd_dir).collect():
        own, hit, items = words(documents[r.doc_id]), set(), set()
        for size in sizes:
            for i in range(len(own) - size + 1):
                if found := windows.get(tuple(own[i:i + size])):
                    hit.update(range(i, i + size))
                    items |= found
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (len(own), len(hit), len(items), sha256(",".join(sorted(items))), bool(hit))


def test_nearest_embeddings(spark, odd_dir):
    rows = [(r.vec_id, np.floor(np.array(r.embedding, np.float64) * 64)) for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()
            if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all()]
    ids, vectors = np.array([i for i, _ in rows]), np.stack([v for _, v in rows])
    want = []
    for i, v in rows:
        if i % 20 == 0:
            scores = sorted((-s, j) for s, j in zip((vectors @ v).astype(int).tolist(), ids.tolist()) if j != i)[:20]
            want += [(i, rank, j, -s) for rank, (s, j) in enumerate(scores, 1)]
    assert sorted(map(tuple, queries.nearest_embeddings(spark, odd_dir).collect())) == sorted(want)
