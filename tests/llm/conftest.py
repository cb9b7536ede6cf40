"""Small document tables with odd rows."""

import random

import pytest

WORDS = "the quick brown fox jumps over a lazy dog while seven grey cats sleep near an old river bank and nobody cares".split()
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, id long, row string, shard int, tokens string, mark int"


def sentence(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def texts() -> list[str | None]:
    """Copies, near copies, ties, and texts that are null, empty, blank, short, long or not ASCII."""
    base = [sentence(i, 60) for i in range(12)]
    near = [t.replace("river", "stream", 1) for t in base[:6]]
    return [*base, *near, base[0], base[0], None, None, "", "", " \t\n", "fox", "fox", "The Fox", "naïve Straße 日本語 🙂 été",
            "a " * 3000, "x" * 5000, sentence(99, 20_000), "line one is here now\nline one is here now\n\nend"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Columns named like intermediate ones, null ids and sources, and a row that repeats."""
    rows = [(i, t, "en", f"src{i % 3}" if i % 7 else None, len(t or ""), -i, "r", 1, "t", 2) for i, t in enumerate(texts())]
    rows += [rows[3], (None, sentence(1, 60), None, None, None, None, None, None, None, None), (None,) * 10]
    return spark.createDataFrame(rows, COLUMNS).repartition(5)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)
