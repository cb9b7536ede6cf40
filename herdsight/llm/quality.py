"""Quality scores by attention-based multiple-instance learning.

A document is a bag of passages; only the document has a label.  Every passage is encoded by the
frequencies of its characters and character pairs, a gated attention layer learns from the document
labels how much each passage matters, and the score is read from the weighted sum of the passages
(Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning", 2018).

The model is fitted on a bounded sample of labelled documents and applied to every passage of every
document.  It sees nothing but text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSAGE = 1000  # bytes
SINGLES, PAIRS = 128, 256
WIDTH = SINGLES + PAIRS + 2
SLICE = 4 << 20


def fit_quality_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                      max_documents: int = 8000, max_passages: int = 50_000, seed: int = 7) -> "AttentionModel":
    """Learn label_col (0 or 1) from at most max_documents documents and max_passages of their passages.

    The sample is drawn by a hash of the id.  Rows with a null label are left out; null texts count as
    empty.  Without any labelled row, every score is 0.5.
    """
    sample = labelled.where(F.col(label_col).isNotNull()).select(
        F.xxhash64(id_col, text_col).alias("bag"), F.col(text_col).alias("text"), F.col(label_col).cast("double").alias("label"))
    sample = sample.orderBy("bag").limit(max_documents).repartition("bag").mapInArrow(_sample_passages, "bag long, label double, passage binary")
    table = sample.limit(max_passages).toArrow()
    order = np.argsort(table["bag"].to_numpy(), kind="stable")
    passages = np.frombuffer(b"".join(table["passage"].to_pylist()), np.float16).reshape(-1, WIDTH)[order]
    bags, first = np.unique(table["bag"].to_numpy()[order], return_index=True)
    return AttentionModel(seed).fit(passages.astype(np.float32), first, table["label"].to_numpy()[order][first] if len(bags) else np.zeros(0))


def score_documents(docs: DataFrame, model: "AttentionModel", text_col: str = "text") -> DataFrame:
    """row (all columns of docs as a struct) and score, from 0 to 1.

    A null or empty text is one empty passage.  Equal texts get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    out = docs.select(F.struct("*").alias("row"), F.lit(0.0).alias("score"))
    return out.mapInArrow(lambda batches: _score(batches, shared.value, text_col), out.schema)


def encode_passages(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For consecutive groups of texts: their passages' encodings, and each text's first passage."""
    values = [t.as_py() or b"" for t in texts.cast(pa.binary())]
    group, size = [], 0
    for value in values:
        group.append(value)
        size += len(value)
        if size >= SLICE:
            yield _encode(group)
            group, size = [], 0
    if group:
        yield _encode(group)


def _encode(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    counts = np.maximum(-(-sizes // PASSAGE), 1)
    first = np.cumsum(counts) - counts
    data = np.frombuffer(b"".join(texts), np.uint8)
    rows = np.zeros((counts.sum(), WIDTH), np.float32)
    if len(data):
        passage = (np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)) // PASSAGE + np.repeat(first, sizes)
        single = np.where(data < SINGLES, data, 0).astype(np.int64)  # characters beyond ASCII count as one
        pair = (data[:-1].astype(np.int64) * 31 + data[1:] * np.int64(7)) % PAIRS
        rows[:, :SINGLES] = np.bincount(passage * SINGLES + single, minlength=len(rows) * SINGLES).reshape(-1, SINGLES)
        within = np.ones(len(data), bool)  # the last character of a text has no pair
        within[(np.cumsum(sizes) - 1)[sizes > 0]] = False
        within = within[:-1]
        rows[:, SINGLES:-2] = np.bincount((passage[:-1] * PAIRS + pair)[within], minlength=len(rows) * PAIRS).reshape(-1, PAIRS)
    total = np.maximum(rows[:, :SINGLES].sum(1, keepdims=True), 1)
    rows[:, :-2] = np.sqrt(rows[:, :-2] / total)
    rows[:, -2] = (rows[:, SINGLES:-2] ** 4).sum(1)  # high where few pairs repeat
    rows[:, -1] = np.log1p(total[:, 0]) / 7
    return rows, first


class AttentionModel:
    """Gated attention over encoded passages, with a logistic output."""

    HIDDEN, GATES, BAGS, EPOCHS, RATE = 32, 16, 64, 12, 0.003

    def __init__(self, seed: int) -> None:
        self.random = np.random.default_rng(seed)
        shapes = {"encode": (WIDTH, self.HIDDEN), "encode_bias": (self.HIDDEN,), "value": (self.HIDDEN, self.GATES),
                  "gate": (self.HIDDEN, self.GATES), "weight": (self.GATES,), "out": (self.HIDDEN,), "out_bias": (1,)}
        self.p = {k: (self.random.normal(0, s[0] ** -0.5, s) if len(s) > 1 else np.zeros(s)).astype(np.float32) for k, s in shapes.items()}
        self.p["weight"] += 0.1
        self.mean, self.scale = np.zeros(WIDTH, np.float32), np.ones(WIDTH, np.float32)

    def fit(self, passages: np.ndarray, first: np.ndarray, labels: np.ndarray) -> "AttentionModel":
        """Adam on the logistic loss, in batches of bags; first holds each bag's first passage."""
        if not len(labels):
            return self
        self.mean, self.scale = passages.mean(0), 1 / (passages.std(0) + 0.01)
        ends = np.append(first[1:], len(passages))
        moments, step = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}, 0
        for _ in range(self.EPOCHS):
            order = self.random.permutation(len(labels))
            for start in range(0, len(order), self.BAGS):
                bags, step = order[start:start + self.BAGS], step + 1
                rows = np.concatenate([np.arange(first[b], ends[b]) for b in bags])
                sizes = (ends - first)[bags]
                for k, g in self._gradients(passages[rows], np.cumsum(sizes) - sizes, sizes, labels[bags]).items():
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    self.p[k] -= self.RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        return self

    def score(self, passages: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self._forward(passages, first, np.diff(np.append(first, len(passages))))["score"]

    def _forward(self, x: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
        p, x = self.p, (x - self.mean) * self.scale
        h = np.tanh(x @ p["encode"] + p["encode_bias"])
        value, gate = np.tanh(h @ p["value"]), 1 / (1 + np.exp(-(h @ p["gate"])))
        energy = (value * gate) @ p["weight"]
        energy = np.exp(energy - np.repeat(np.maximum.reduceat(energy, first), sizes))
        attention = energy / np.repeat(np.add.reduceat(energy, first), sizes)
        bag = np.add.reduceat(attention[:, None] * h, first)
        score = 1 / (1 + np.exp(-np.clip(bag @ p["out"] + p["out_bias"], -30, 30)))
        return {"x": x, "h": h, "value": value, "gate": gate, "attention": attention, "bag": bag, "score": score}

    def _gradients(self, x: np.ndarray, first: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        p, f = self.p, self._forward(x, first, sizes)
        error = ((f["score"] - labels) / len(labels)).astype(np.float32)
        to_bag = np.repeat(error[:, None] * p["out"], sizes, 0)
        pull = (f["h"] * to_bag).sum(1)
        energy = f["attention"] * (pull - np.repeat(np.add.reduceat(f["attention"] * pull, first), sizes))
        gated = energy[:, None] * p["weight"]
        value, gate = gated * f["gate"] * (1 - f["value"] ** 2), gated * f["value"] * f["gate"] * (1 - f["gate"])
        h = (f["attention"][:, None] * to_bag + value @ p["value"].T + gate @ p["gate"].T) * (1 - f["h"] ** 2)
        return {"encode": f["x"].T @ h, "encode_bias": h.sum(0), "value": f["h"].T @ value, "gate": f["h"].T @ gate,
                "weight": (f["value"] * f["gate"]).T @ energy, "out": f["bag"].T @ error, "out_bias": error.sum(keepdims=True)}


def _sample_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for rows, first in encode_passages(batch.column(1)):
            owner = pa.array(at + np.repeat(np.arange(len(first)), np.diff(np.append(first, len(rows)))))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(owner), batch.column(2).take(owner),
                                              pa.array([r.tobytes() for r in rows.astype(np.float16)])], ["bag", "label", "passage"])
            at += len(first)


def _score(batches: Iterator[pa.RecordBatch], model: AttentionModel, text_col: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = [model.score(rows, first) for rows, first in encode_passages(batch.column(0).field(text_col))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([np.zeros(0), *scores]))], ["row", "score"])
