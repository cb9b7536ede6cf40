"""Columnar tokenization: whole Arrow columns to flat arrays of token ids.

Texts repeat their words.  A column is cut where no token can cross, each distinct piece is
encoded once, and the ids are gathered back into the order of the texts.  Cuts lie before a
space that precedes a visible character, between ASCII letters and punctuation other than an
apostrophe, and around a single line feed between such characters; tokenizers that first split
text into words, numbers and punctuation runs never join these.  Tokens that the file adds to its
vocabulary, such as <|endoftext|>, are pieces of their own and become one id, as in the library.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

SPACE, FEED, LETTER, MARK = 1, 2, 5, 7
PIECES_AT_ONCE = 4096
BYTES_AT_ONCE = 32 << 20

_CLASS = np.zeros(256, np.uint8)
_CLASS[[ord(c) for c in map(chr, range(33, 127)) if not c.isalnum() and c != "'"]] = MARK
_CLASS[[ord(c) for c in map(chr, range(128)) if c.isalpha()]] = LETTER
_CLASS[32], _CLASS[10] = SPACE, FEED
_VISIBLE = np.zeros(256, bool)
_VISIBLE[33:127] = True
_VISIBLE[0xC3:0xE0] = True  # first bytes of characters from U+00C0 to U+07FF, none of them white space


class ColumnEncoder:
    """Encodes text columns with one tokenizer file, without adding special tokens."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        added = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.added = pa.array(added, pa.large_string())
        self.find_added = re.compile("|".join(map(re.escape, added)).encode()).finditer if added else lambda _: ()
        self.letters = self._letters()
        self.plain = "^ ?[" + re.escape("".join(map(chr, self.letters))) + "]+$"
        self.lead = self._split(" a")[0][:-1]

    def _split(self, text: str) -> list[str]:
        normalizer = self.tokenizer.normalizer
        return [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)]

    def _letters(self) -> dict[int, str]:
        """How the tokenizer rewrites each Latin letter before it merges; words of these need no splitting."""
        letters = [c for c in map(chr, range(0x41, 0x180)) if c.isalpha()]
        return {ord(c): parts[0] for c in letters if len(parts := self._split(c)) == 1}

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one array, each text's followed by end_id; and the number of ids per text.  Nulls count as empty."""
        ids, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for part in _slices(pc.fill_null(texts.cast(pa.large_string()), "")):
            some, each = self._encode(part, end_id)
            ids.append(some)
            counts.append(each)
        return np.concatenate(ids), np.concatenate(counts)

    def _encode(self, texts: pa.LargeStringArray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
        ends = ends - ends[0]
        starts = _cuts(data, ends, self._added_places(texts, data, ends))
        pieces = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)).dictionary_encode()
        known, sizes = self._distinct(pieces.dictionary)
        code = pieces.indices.to_numpy()
        per_piece = sizes[code]
        before = np.concatenate([[0], np.cumsum(per_piece)])
        at = before[np.searchsorted(starts, ends)]  # ids before each text's end
        counts = np.diff(at) + 1
        source = np.arange(before[-1]) + np.repeat((np.cumsum(sizes) - sizes)[code] - before[:-1], per_piece)
        out = np.full(before[-1] + len(texts), end_id, np.uint32)
        is_end = np.zeros(len(out), bool)
        is_end[np.cumsum(counts) - 1] = True
        out[~is_end] = known[source]
        return out, counts

    def _added_places(self, texts: pa.LargeStringArray, data: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
        """Start and end in data of each added token that stands in a text."""
        holds = np.zeros(len(texts), bool)
        for token in self.added.to_pylist():
            holds |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        return [(ends[i] + m.start(), ends[i] + m.end()) for i in np.flatnonzero(holds) for m in self.find_added(data[ends[i]:ends[i + 1]])]

    def _distinct(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct pieces one after another, and the number of ids of each."""
        is_plain = pc.and_not(pc.match_substring_regex(pieces, self.plain), pc.is_in(pieces, self.added)).to_numpy(zero_copy_only=False)
        table, merge = {**self.letters, 32: self.lead}, self.tokenizer.model.tokenize
        encoded = np.empty(len(pieces), object)
        for i, word in zip(np.flatnonzero(is_plain), pieces.filter(pa.array(is_plain)).to_pylist()):
            encoded[i] = [t.id for t in merge(word.translate(table))]
        others = np.flatnonzero(~is_plain)
        for start in range(0, len(others), PIECES_AT_ONCE):
            some = others[start:start + PIECES_AT_ONCE]
            for i, e in zip(some, self.tokenizer.encode_batch_fast(pieces.take(pa.array(some)).to_pylist(), add_special_tokens=False)):
                encoded[i] = e.ids
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        return np.fromiter((x for ids in encoded for x in ids), np.uint32, int(sizes.sum())), sizes


def _slices(texts: pa.Array) -> list[pa.Array]:
    """Consecutive parts of about BYTES_AT_ONCE, or of one longer text."""
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    part = (ends[:-1] - ends[0]) // BYTES_AT_ONCE
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(texts)]
    return [texts.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a]


def _cuts(data: np.ndarray, ends: np.ndarray, whole: list[tuple[int, int]]) -> np.ndarray:
    """Offsets at which pieces start, the end of the data included.  Each stretch in whole is one piece."""
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 2:
        kind, solid = _CLASS[data], _VISIBLE[data]
        cut[:-2] |= (kind[:-1] == SPACE) & solid[1:]
        cut[1:-1] |= kind[:-1] * kind[1:] == LETTER * MARK
        plain = kind >= LETTER
        feed = np.flatnonzero((kind[1:-1] == FEED) & plain[:-2] & plain[2:]) + 1
        cut[feed] = cut[feed + 1] = True
    for start, end in whole:
        cut[start:end] = False
        cut[start] = cut[end] = True
    cut[ends] = True
    return np.flatnonzero(cut).astype(np.int64)


@lru_cache(maxsize=2)
def column_encoder(path: str) -> ColumnEncoder:
    """The encoder of a tokenizer file, loaded once per Python worker."""
    return ColumnEncoder(path)
