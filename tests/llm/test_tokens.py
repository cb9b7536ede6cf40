"""Column encoding, token files and packing against the tokenizer applied text by text."""

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from herdsight.llm.encode import column_encoder
from herdsight.llm.packing import TurnClock, pack_documents
from herdsight.llm.token_files import open_part, read_token_files, write_token_files

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "word_bpe_49k.json")]
PARTS = ["a", "B", "é", "ß", "İ", "日本", "🙂", " ", "  ", "\n", "\n\n", "\t", " ", "'", "'s", "'ll", ",", ".", "...", "|", "1", "23", "word", "Word", "́", "<|endoftext|>"]


@lru_cache
def fresh(path):
    """The tokenizer as the library loads it."""
    return Tokenizer.from_file(path)


def plain(path, text):
    return fresh(path).encode(text or "", add_special_tokens=False).ids + [2]


@pytest.mark.parametrize("path", FILES)
@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PARTS), max_size=12).map("".join) | st.none(), max_size=5))
def test_columns_encode_like_single_texts(path, some):
    ids, counts = column_encoder(path).encode(pa.array(some, pa.string()), 2)
    got = [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] if some else []
    assert got == [plain(path, t) for t in some]


@pytest.mark.parametrize("path", FILES)
def test_added_tokens_become_one_id(path):
    some = ["one<|endoftext|>two", " <|endoftext|> ", "<|endof", "text|>"]
    ids, counts = column_encoder(path).encode(pa.array(some), 2)
    assert ids.tolist() == sum((plain(path, t) for t in some), []) and ids.tolist().count(fresh(path).token_to_id("<|endoftext|>")) == 2 and len(counts) == 4


def test_token_files_hold_all_documents_in_order(odd_documents, tmp_path):
    parts = write_token_files(odd_documents, f"file://{tmp_path}/tokens", FILES[0], 2)
    got = sorted(read_token_files(parts).collect(), key=lambda r: r.start)
    rows = [(r.doc_id, r.text) for r in odd_documents.select("doc_id", "text").collect()]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    at = 0
    for r, (doc_id, text) in zip(got, rows, strict=True):
        want = plain(FILES[0], text)
        assert (r.doc_id, r.start, r.n_tokens, np.frombuffer(r.tokens, "<u4").tolist()) == (doc_id, at, len(want), want)
        at += len(want)
    tokens, offsets, names = open_part(parts.first().path)
    assert isinstance(tokens, np.memmap) and tokens.dtype == np.uint16 and len(offsets) == len(names) + 1


def test_no_documents_give_no_parts(no_documents, tmp_path):
    parts = write_token_files(no_documents, str(tmp_path / "tokens"), FILES[0], 2)
    assert parts.count() == 0 and read_token_files(parts).count() == 0


@pytest.mark.parametrize("length", [64, 4096])
def test_packing_places_every_token_once(odd_documents, no_documents, length):
    pieces = pack_documents(odd_documents.where("doc_id is not null").dropDuplicates(["doc_id"]), FILES[1], 2, length).collect()
    texts = {r.doc_id: r.text for r in odd_documents.select("doc_id", "text").where("doc_id is not null").collect()}
    for doc_id, text in texts.items():
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        want = plain(FILES[1], text)
        assert np.frombuffer(b"".join(p.tokens for p in own), "<u4").tolist() == want and {p.doc_tokens for p in own} == {len(want)}
    at = 0
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):  # no gaps; all sequences but the last are full
        assert p.sequence_id * length + p.offset == at and p.offset + p.length <= length
        at += p.length
    assert pack_documents(no_documents, FILES[1], 2, length).count() == 0


def test_sequences_hold_the_target_shares(spark):
    rows = [(i, "fox " * 300, "web" if i % 4 else "books") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(7)
    source = {i: s for i, _, s in rows}
    for shares, books in ((None, 0.25), ({"books": 1.0, "web": 1.0}, 0.5)):
        pieces = pack_documents(docs, FILES[1], 2, 4096, shares).where("sequence_id < 5").collect()
        for sequence in range(5):
            held = sum(p.length for p in pieces if p.sequence_id == sequence and source[p.doc_id] == "books")
            assert abs(held - books * 4096) <= 512


def test_turns_follow_one_another_without_gaps():
    totals = {3: 10_000, 8: 777, 9: 1, 20: 5_120}
    clock = TurnClock(totals, {q: float(n) for q, n in totals.items()}, 512)
    turns = [(q, k) for q, n in totals.items() for k in range(-(-n // 512))]
    starts = clock.served_before(np.array([q for q, _ in turns]), np.array([k for _, k in turns]))
    order = np.argsort(starts)
    sizes = np.array([min(512, totals[q] - k * 512) for q, k in turns])[order]
    assert starts[order].tolist() == (np.cumsum(sizes) - sizes).tolist()


def test_thousands_of_sources_keep_their_shares(spark):
    sources, length = 5000, 8
    docs = spark.range(sources).selectExpr("id as doc_id", "repeat('fox ', 23) as text", "concat('s', id) as source")
    pieces = pack_documents(docs, FILES[1], 2, length).collect()
    assert sum(p.length for p in pieces) == sources * 24
    for third in range(3):  # each source's turns of 8 tokens come evenly spread
        some = [p for p in pieces if p.sequence_id // sources == third]
        assert len({p.doc_id for p in some}) == sources and all(p.start == third * length for p in some)
