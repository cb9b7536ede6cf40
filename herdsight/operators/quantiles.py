"""Exact and approximate quantiles of many numeric columns at once.

Exact discrete quantiles (the ceil(p * n)-th smallest of a column's n
non-null, non-NaN values) are found by brackets, so no task ever holds a
whole column:

1. One aggregate pass counts the values of every column.
2. A sketch of a bounded number of random rows gives each target rank a value
   bracket [lo, hi] that almost surely contains it.  Short columns need none.
3. One pass over all rows counts the values below every bracket and each
   distinct value inside it.  Their running total shows the value at the rank,
   or that the bracket missed it; then a wider one is tried.

The rows are read three times, whatever their number and that of the columns.
The last pass works on whole Arrow columns, and the shuffle carries only values
inside brackets, about a hundredth of a long column.  Only the statistics (a few
numbers per column) reach the driver.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from herdsight.functions.columns import col, value_or_null

DEFAULT_ACCURACY = 10000
DEFAULT_GRID = 1000
DEFAULT_MAX_CANDIDATES = 20000
SKETCHED_ROWS = 100_000


def _values(df: DataFrame, name: str):
    return value_or_null(name, df.schema[name].dataType).cast(T.DoubleType())


def _project_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """The columns as doubles with NaN as NULL, each computed once per row.

    Every pass reads a value several times (counts, brackets, sketches); a
    projection below the aggregate keeps the upstream expressions (casts,
    mean filling, rounding) from being evaluated once per reader.
    """
    return df.select(*[_values(df, c).alias(c) for c in columns])


def target_rank(p: float, n: int) -> int:
    """1-based rank of the discrete p-quantile among n values: ceil(p * n), at least 1."""
    return max(1, math.ceil(Fraction(p) * n))


class _Target:
    """Search state for one (column, probability) pair."""

    def __init__(self, column: str, p: float, n: int):
        self.column = column
        self.p = p
        self.n = n
        self.k = target_rank(p, n)
        self.lo = None
        self.hi = None
        self.sketch = None
        self.widen = 1

    def restart(self):
        """Search the whole column again, allowing the sketch twice the error."""
        self.lo, self.hi = None, None
        self.widen *= 2

    def narrow(self, accuracy: float, grid: int):
        """Pick a bracket from the sketch, whose ranks are off by up to n / accuracy."""
        slack = self.widen * (self.n / accuracy + 1)
        i_lo = math.floor((self.k - 1 - slack) / self.n * grid) - 1
        i_hi = math.ceil((self.k + slack) / self.n * grid) + 1
        return (self.sketch[i_lo] if i_lo > 0 else None), (self.sketch[i_hi] if i_hi < grid else None)


def _grid_probs(grid: int) -> list[float]:
    return [i / grid for i in range(grid + 1)]


def exact_quantiles(df: DataFrame, columns, probs=(0.25, 0.75), *,
                    accuracy: int = DEFAULT_ACCURACY, grid: int = DEFAULT_GRID,
                    max_candidates: int = DEFAULT_MAX_CANDIDATES) -> dict[str, dict]:
    """Exact discrete quantiles of each column: {column: {"n": n, "q": [values]}}.

    NaN counts as missing.  Columns without values are left out.
    """
    columns = list(columns)
    if not columns:
        return {}
    df = _project_values(df, columns)
    row = df.agg(F.count("*").alias("rows"), *[F.count(col(c)).alias(f"n{i}") for i, c in enumerate(columns)]).collect()[0]
    counts = {c: row[f"n{i}"] for i, c in enumerate(columns) if row[f"n{i}"]}
    targets = [_Target(c, p, n) for c, n in counts.items() for p in probs]
    long = [t for t in targets if t.n > max_candidates]
    share = min(1.0, SKETCHED_ROWS / max(row["rows"], 1))
    if long:
        _sketch(df, long, share, grid)

    values, missing = {}, targets
    while missing:
        for t in missing:
            if t.sketch:
                # Five standard deviations of a random sample's rank, on top of the error allowed anyway.
                sampled = 0.0 if share == 1.0 else 2.5 / math.sqrt(t.n * share)
                t.lo, t.hi = t.narrow(1 / (1 / accuracy + sampled), grid)
        values |= _select_in_brackets(df, missing)
        missing = [t for t in missing if t not in values]
        for t in missing:
            t.restart()
    return {c: {"n": n, "q": [values[t] for t in targets if t.column == c]} for c, n in counts.items()}


def _sketch(df: DataFrame, targets: list[_Target], share: float, grid: int) -> None:
    """Give the targets their columns' values at a grid of probabilities, from a share of the rows."""
    names = list(dict.fromkeys(t.column for t in targets))
    rows = df.select(*[col(c) for c in names])
    drawn = (rows if share == 1.0 else rows.sample(share, seed=42)).toArrow()
    for i, name in enumerate(names):
        v = drawn.column(i).to_numpy()
        v = np.sort(v[~np.isnan(v)])
        sketch = [float(x) for x in v[np.linspace(0, len(v) - 1, grid + 1).astype(int)]] if len(v) else None
        for t in targets:
            if t.column == name:
                t.sketch = sketch


def _select_in_brackets(df: DataFrame, targets: list[_Target]) -> dict[_Target, float]:
    """The k-th value of every target whose bracket holds it.

    Targets of one column with the same bracket (typically both quartiles of
    a short column) share one stream of candidates.
    """
    streams: dict[tuple, int] = {}
    stream_of = [streams.setdefault((t.column, t.lo, t.hi), len(streams)) for t in targets]
    brackets = [(df.columns.index(c), -np.inf if lo is None else lo, np.inf if hi is None else hi) for c, lo, hi in streams]

    def candidates(batches):
        below = np.zeros(len(brackets), np.int64)
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            found = []
            for s, (i, lo, hi) in enumerate(brackets):
                v = columns[i]
                below[s] += np.count_nonzero(v < lo)
                found.append(np.unique(v[(v >= lo) & (v <= hi)], return_counts=True))
            sizes = [len(v) for v, _ in found]
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(brackets), dtype=np.int32), sizes)),
                                              pa.array(np.concatenate([v for v, _ in found]).astype(np.float64)),
                                              pa.array(np.concatenate([c for _, c in found]).astype(np.int64))], ["s", "v", "c"])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(brackets), dtype=np.int32)),
                                          pa.nulls(len(brackets), pa.float64()), pa.array(below)], ["s", "v", "c"])

    counted = df.mapInArrow(candidates, "s int, v double, c bigint").groupBy("s", "v").agg(F.sum("c").alias("c"))
    # The values below a bracket come first, as one row without a value.
    w = Window.partitionBy("s").orderBy(F.col("v").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    cum = counted.select("s", "v", F.sum("c").over(w).alias("cum"))
    # One (stream, rank) row per target: two per measure column, bounded by the schema, so it is broadcast.
    wanted = df.sparkSession.createDataFrame([(j, stream_of[j], t.k) for j, t in enumerate(targets)], "t int, s int, r bigint")
    picked = (cum.join(F.broadcast(wanted), "s")
                 .where(F.col("cum") >= F.col("r"))
                 .groupBy("t").agg(F.min(F.struct("cum", "v")).alias("first")))
    return {targets[r["t"]]: r["first"]["v"] for r in picked.collect() if r["first"]["v"] is not None}


def approx_quantiles(df: DataFrame, columns, probs=(0.25, 0.75), *,
                     relative_error: float = 0.01) -> dict[str, dict]:
    """Sketched quantiles in one pass: each is a column value within relative_error * n ranks."""
    columns = list(columns)
    if not columns:
        return {}
    accuracy = max(1, math.ceil(1.0 / relative_error)) if relative_error > 0 else DEFAULT_ACCURACY
    df = _project_values(df, columns)
    exprs = []
    for i, c in enumerate(columns):
        v = col(c)
        exprs += [F.count(v).alias(f"n{i}"),
                  F.percentile_approx(v, list(probs), accuracy).alias(f"q{i}")]
    row = df.agg(*exprs).collect()[0]
    return {c: {"n": row[f"n{i}"], "q": list(row[f"q{i}"])}
            for i, c in enumerate(columns) if row[f"n{i}"]}


def quartiles(df: DataFrame, columns, relative_error: float = 0.0) -> dict[str, dict]:
    """First and third quartiles; exact when relative_error is 0, sketched otherwise."""
    if relative_error and relative_error > 0:
        return approx_quantiles(df, columns, (0.25, 0.75), relative_error=relative_error)
    return exact_quantiles(df, columns, (0.25, 0.75))


def iqr_fences(stats: dict[str, dict], factor: float = 1.5) -> dict[str, dict]:
    """Per column: q1, q3 and the fences q1 - factor * iqr and q3 + factor * iqr."""
    out = {}
    for c, s in stats.items():
        q1, q3 = float(s["q"][0]), float(s["q"][1])
        iqr = q3 - q1
        out[c] = {"n": s["n"], "q1": q1, "q3": q3,
                  "lower": q1 - factor * iqr, "upper": q3 + factor * iqr}
    return out
