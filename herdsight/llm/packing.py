"""Packing documents into training sequences with a controlled mixture of sources.

Each source is a queue of tokens.  Queues are served by deficit round-robin: per unit of time a
queue earns credit in proportion to its target share, and whenever it has earned a whole turn
(TURN tokens) it is served one; what it has earned beyond that carries over.  Turns follow one
another without gaps and are cut into sequences, so every sequence is full but the last, and at
any point each queue is within about a turn of its share.

The time at which a queue's k-th turn is due depends on nothing but its share.  So any task can
place any document: its place in its queue comes from prefix sums over the partitions, and the
tokens served before each of its turns are counted from the other queues' shares.  Credit
thereby carries over sequences and partitions without one task that sees all documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from herdsight.llm.encode import column_encoder
from herdsight.llm.shared import materialize
from herdsight.llm.token_files import binary_column

TURN = 512


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, length: int = 4096,
                   shares: Mapping[str | None, float] | None = None, id_col: str = "doc_id",
                   text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per piece of a document: id, start, length, doc_tokens, sequence_id, offset, tokens.

    start counts the document's tokens before the piece, offset the sequence's; tokens holds
    little-endian unsigned 32-bit ids.  A document's tokens end with end_id; null and empty texts
    consist of it.  Each token lies in one piece, and a document is cut only where its turn or the
    sequence ends.

    shares gives sources a relative share of each sequence; by default, and for sources it does not
    name, the share is the source's number of tokens, so that all end together.  A source that runs
    out leaves its share to the others.  Null is a source like any other.  One number per source reaches
    the driver and every task.  Repeated rows are packed as often as they occur.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    queues = materialize(docs.select(F.col(source_col).alias("source")).distinct().select("source", (F.row_number().over(by_name) - 1).alias("queue")), "sources")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(source_col).alias("of")) \
        .join(queues, F.col("of").eqNullSafe(F.col("source"))).select("id", "text", "queue")
    count = queues.count()
    spool = materialize(texts.mapInArrow(lambda batches: _encode(batches, tokenizer_path, end_id, count),
                                         f"id {docs.schema[id_col].dataType.simpleString()}, queue int, part int, before long, n long, tokens binary"), "tokens")
    by_part = spool.groupBy("queue", "part").agg(F.sum("n").alias("n"))
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = materialize(by_part.select("queue", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base")), "bases")
    totals = {r.queue: r.n for r in by_part.groupBy("queue").agg(F.sum("n").alias("n")).collect()}
    weights = {q: float(n) for q, n in totals.items()}
    if shares:
        named = docs.sparkSession.createDataFrame([(s, float(w)) for s, w in shares.items()], "name string, w double")
        weights |= {r.queue: r.w for r in named.join(queues, F.col("name").eqNullSafe(F.col("source"))).select("queue", "w").collect()}
    clock = TurnClock(totals, weights, min(TURN, length))
    placed = spool.join(bases, ["queue", "part"]).select("id", "queue", (F.col("base") + F.col("before")).alias("at"), "n", "tokens")
    return placed.mapInArrow(lambda batches: _place(batches, clock, length),
                             f"id {docs.schema[id_col].dataType.simpleString()}, start long, length long, doc_tokens long, "
                             "sequence_id long, offset long, tokens binary").withColumnRenamed("id", id_col)


class TurnClock:
    """When each queue's turns are due, and how many tokens are served before a turn."""

    def __init__(self, totals: Mapping[int, int], weights: Mapping[int, float], turn: int) -> None:
        self.turn = turn
        self.queues = np.array(sorted(totals), np.int64)
        self.totals = np.array([totals[q] for q in self.queues], np.int64)
        self.weights = np.array([weights[q] for q in self.queues])

    def served_before(self, queue: np.ndarray, turn: np.ndarray) -> np.ndarray:
        """Tokens served before the given turns; turns due at once go in the order of the queues."""
        own = np.searchsorted(self.queues, queue)
        time, served = _due(turn, self.weights[own]), np.zeros(len(turn), np.int64)
        for other, (total, weight) in enumerate(zip(self.totals, self.weights)):

            def earlier(k: np.ndarray) -> np.ndarray:
                return (_due(k, weight) < time) | ((_due(k, weight) == time) & (other < own))

            turns = np.ceil(time * weight - 0.5).astype(np.int64)
            turns = turns + earlier(turns) - ~earlier(turns - 1)  # rounding may put the estimate one off
            served += np.minimum(np.where(own == other, turn, turns) * self.turn, total)
        return served


def _due(turn: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A turn is due when half of it is earned, which spreads the queues' turns evenly."""
    return (turn + 0.5) / weight


def _encode(batches: Iterator[pa.RecordBatch], tokenizer_path: str, end_id: int, queues: int) -> Iterator[pa.RecordBatch]:
    """Token ids of each text, with the tokens of its queue before it in this partition."""
    encoder, part = column_encoder(tokenizer_path), TaskContext.get().partitionId()
    totals = np.zeros(queues, np.int64)
    for batch in batches:
        ids, counts = encoder.encode(batch.column(1), end_id)
        queue = batch.column(2).to_numpy()
        order = np.argsort(queue, kind="stable")
        running = np.cumsum(counts[order]) - counts[order]
        first = np.searchsorted(queue[order], queue[order])
        before = np.empty_like(running)
        before[order] = running - running[first] + totals[queue[order]]
        np.add.at(totals, queue, counts)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(np.full(len(counts), part, np.int32)), pa.array(before), pa.array(counts),
             binary_column(ids, counts)], ["id", "queue", "part", "before", "n", "tokens"])


def _place(batches: Iterator[pa.RecordBatch], clock: TurnClock, length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        queue, at, counts = (batch.column(i).to_numpy() for i in (1, 2, 3))
        first = at // clock.turn
        turns = (at + counts - 1) // clock.turn - first + 1
        doc = np.repeat(np.arange(len(at)), turns)  # one piece for each document and turn
        turn = np.arange(len(doc)) - np.repeat(np.cumsum(turns) - turns - first, turns)
        begin = np.maximum(turn * clock.turn, at[doc])
        end = np.minimum((turn + 1) * clock.turn, (at + counts)[doc])
        place = clock.served_before(queue[doc], turn) + begin - turn * clock.turn

        room = length - place % length  # a piece is no longer than a sequence, so it crosses one end at most
        crosses = end - begin > room
        piece = np.repeat(np.arange(len(doc)), 1 + crosses)
        second = np.append(False, piece[1:] == piece[:-1])[:len(piece)]
        end = np.where(crosses[piece] & ~second, (begin + room)[piece], end[piece])
        doc, begin, place = doc[piece], begin[piece] + second * room[piece], place[piece] + second * room[piece]

        size = end - begin  # pieces that follow one another in document and sequence are one
        starts = np.append(True, (doc[1:] != doc[:-1]) | (place[1:] != (place + size)[:-1]) | (place[1:] % length == 0))[:len(doc)]
        doc, begin, place, end = doc[starts], begin[starts], place[starts], end[np.append(starts[1:], True)[:len(starts)]]
        ids = np.frombuffer(b"".join(batch.column(4).to_pylist()), "<u4")
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(doc)), pa.array(begin - at[doc]), pa.array(end - begin), pa.array(counts[doc]),
             pa.array(place // length), pa.array(place % length), binary_column(ids, end - begin)],
            ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"])
