"""Line deduplication against a comparison of all pairs of lines."""

import random

import pytest

from herdsight.llm.lines import deduplicate_lines
from tests.llm.conftest import WORDS, sentence


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(docs, near_words=5):
    """docs: (id, text), ids unique."""
    seen, out = [], {}
    for i, text in sorted(docs):
        kept = []
        for line in text.split("\n"):
            words = line.split()
            near = any(w == words or min(len(w), len(words)) >= near_words and edits(w, words) <= 1 for w in seen)
            if not words or not near:
                kept.append(line)
            if words:
                seen.append(words)
        out[i] = "\n".join(kept)
    return out


def changed(line, pick):
    words, at = line.split(), pick.randrange(len(line.split()))
    return " ".join(pick.choice([words[:at] + words[at + 1:], words[:at] + ["new"] + words[at:], words[:at] + [pick.choice(WORDS)] + words[at + 1:]]))


@pytest.mark.parametrize("options, near_words", [({}, 5), ({"near_words": 11}, 11), ({"edits": 0}, 1000)])
def test_lines_match_all_pairs(spark, options, near_words):
    pick, docs = random.Random(3), []
    lines = [sentence(i, pick.choice([1, 4, 5, 9, 10, 11, 12, 15, 30])) for i in range(40)] + ["one two " * 6, "one two " * 7 + "one", ""]
    for i in range(60):
        some = [pick.choice(lines) for _ in range(4)]
        docs.append((i, "\n".join(changed(x, pick) if x.split() and pick.random() < 0.6 else x for x in some)))
    got = deduplicate_lines(spark.createDataFrame(docs, "doc_id long, text string").repartition(5), **options).collect()
    assert {r.row.doc_id: r.text for r in got} == plain(docs, near_words)
    assert sum(r.n_removed for r in got) > 20 and all(len(r.text.split("\n")) == max(1, r.n_lines - r.n_removed) for r in got)


def test_short_lines_go_too(spark):
    docs = [(0, "All rights reserved.\n\nReleased under the MIT License.\nChapter 1"), (1, "All rights reserved.\n\n\t\r\nReleased under the BSD License.\nChapter 2\n\t\r")]
    got = deduplicate_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.row.doc_id: r.text for r in got} == {0: docs[0][1], 1: "\n\t\r\nChapter 2\n\t\r"}


def test_reordered_lines_do_not_hide_an_earlier_near_one(spark):
    lines = ["the red box and the blue box weigh 5 kilograms each today", "the blue box and the red box weigh 5 kilograms each today",
             "the blue box and the red box weigh 6 kilograms each today"]
    got = deduplicate_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
    assert {r.row.doc_id: r.text for r in got} == {0: lines[0], 1: lines[1], 2: ""}


def test_odd_rows_and_empty_tables(odd_documents, no_documents):
    got = deduplicate_lines(odd_documents).collect()
    assert len(got) == odd_documents.count()
    assert all((r.text is None) == (r.row.text is None) for r in got)
    repeated = [r.text for r in got if r.row.doc_id == 3]
    assert len(repeated) == 2 and len(set(repeated)) == 1
    assert [r.text for r in got if (r.row.text or "").startswith("line one")] == ["line one is here now\n\nend"]
    assert deduplicate_lines(no_documents).count() == 0
