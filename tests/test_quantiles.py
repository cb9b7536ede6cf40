"""Exact quartiles by bracket narrowing against a brute-force sort."""

import math
import random

import pytest
from pyspark.sql import types as T

from herdsight.operators import quantiles as Q


def brute(values, p):
    vals = sorted(v for v in values if v is not None and not math.isnan(v))
    if not vals:
        return None
    return vals[max(1, math.ceil(p * len(vals))) - 1]


def frame(spark, cols):
    names = list(cols)
    rows = list(zip(*[cols[n] for n in names]))
    schema = T.StructType([T.StructField(n, T.DoubleType()) for n in names])
    return spark.createDataFrame(rows, schema).repartition(4)


@pytest.mark.parametrize("max_candidates", [3, 20000])
def test_exact_quartiles_match_sort(spark, max_candidates):
    rnd = random.Random(7)
    n = 3000
    skewed = [rnd.lognormvariate(3, 1.5) for _ in range(n)]
    skewed[::97] = [None] * len(skewed[::97])
    skewed[5] = float("nan")
    mostly_zero = [0.0 if rnd.random() < 0.9 else float(rnd.randint(1, 400)) for _ in range(n)]
    ties = [float(rnd.randint(0, 5)) for _ in range(n)]
    cols = {"skewed": skewed, "mostly_zero": mostly_zero, "ties": ties, "empty": [None] * n}
    df = frame(spark, cols)
    got = Q.exact_quantiles(df, list(cols), (0.25, 0.75), max_candidates=max_candidates,
                            accuracy=100, grid=20)
    assert "empty" not in got
    for c in ("skewed", "mostly_zero", "ties"):
        assert got[c]["q"] == [brute(cols[c], 0.25), brute(cols[c], 0.75)], c
        assert got[c]["n"] == sum(1 for v in cols[c] if v is not None and not math.isnan(v))


def test_single_value_and_small_columns(spark):
    df = frame(spark, {"x": [5.0, None], "y": [1.0, 2.0]})
    got = Q.exact_quantiles(df, ["x", "y"])
    assert got["x"]["q"] == [5.0, 5.0]
    assert got["y"]["q"] == [1.0, 2.0]


def test_approx_quartiles_within_rank_error(spark):
    rnd = random.Random(3)
    vals = [rnd.expovariate(0.1) for _ in range(5000)]
    df = frame(spark, {"v": vals})
    got = Q.approx_quantiles(df, ["v"], relative_error=0.01)["v"]["q"]
    s = sorted(vals)
    for p, q in zip((0.25, 0.75), got):
        assert q in set(vals)
        k = math.ceil(p * len(s))
        below = sum(1 for v in s if v < q)
        at_or_below = sum(1 for v in s if v <= q)
        assert below <= k + 0.05 * len(s) and at_or_below >= k - 0.05 * len(s)


def test_fences():
    f = Q.iqr_fences({"x": {"n": 5, "q": [2.0, 4.0]}})["x"]
    assert (f["lower"], f["upper"]) == (-1.0, 7.0)


def test_long_columns_are_read_three_times(spark, monkeypatch):
    monkeypatch.setattr(Q, "SKETCHED_ROWS", 2000)
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for b in batches:
            read.add(b.num_rows)
            yield b

    df = spark.range(50_000).selectExpr("double(hash(id)) / 7 AS x", "double(id % 3) AS y").mapInArrow(count, "x double, y double")
    values = sorted(r.x for r in df.collect())
    read.value = 0
    got = Q.exact_quantiles(df, ["x", "y"], (0.1, 0.5, 0.75))
    assert got["x"]["q"] == [values[Q.target_rank(p, 50_000) - 1] for p in (0.1, 0.5, 0.75)] and got["y"]["q"] == [0.0, 1.0, 2.0]
    assert read.value == 150_000
