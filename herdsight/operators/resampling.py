"""What chance does to a model's measured error, and what each input adds to its accuracy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from herdsight.functions.columns import col
from herdsight.operators.scoring import ColumnScorer

SUMS = ["n", "squares", "errors", "labels", "label_squares"]
ROWS_AT_ONCE = 512
CYCLE_ROWS = 20_000


def error_intervals(scored: DataFrame, key: str, label: str, prediction: str = "prediction",
                    level: float = 0.95, resamples: int = 2000, seed: int = 42) -> DataFrame:
    """(metric, value, lower, upper) for rmse, mae and r2: bootstrap percentile intervals.

    All rows of one key are drawn together.  Each key counts in a resample as often as a Poisson draw of
    mean one says, so that resamples need no more than one pass over sums per key.
    """
    y, e = col(label).cast("double"), col(prediction).cast("double") - col(label).cast("double")
    middle = scored.agg(F.avg(y)).first()[0] or 0.0  # r2 loses no digits when labels lie around zero
    by_key = scored.groupBy(col(key).alias("key")).agg(
        F.count("*").cast("double").alias("n"), F.sum(e * e).alias("squares"), F.sum(F.abs(e)).alias("errors"),
        F.sum(y - middle).alias("labels"), F.sum((y - middle) * (y - middle)).alias("label_squares"))
    drawn = by_key.sortWithinPartitions("key").select(*SUMS).mapInArrow(
        lambda batches: _resample(batches, resamples, seed), "resample int, " + ", ".join(f"{s} double" for s in SUMS))
    sums = drawn.groupBy("resample").agg(*[F.sum(s).alias(s) for s in SUMS]).orderBy("resample").toPandas()[SUMS].to_numpy()
    rows = []
    if len(sums):
        value, *others = _metrics(sums)
        for name, v, draws in zip(("rmse", "mae", "r2"), value, np.array(others).T):
            draws = draws[np.isfinite(draws)]
            ends = np.quantile(draws, [(1 - level) / 2, (1 + level) / 2]).tolist() if len(draws) else [None, None]
            rows.append((name, float(v) if np.isfinite(v) else None, *ends))
    return scored.sparkSession.createDataFrame(rows, "metric string, value double, lower double, upper double")


def _metrics(sums: np.ndarray) -> np.ndarray:
    """rmse, mae and r2 for each row of sums."""
    n, squares, errors, labels, label_squares = sums.T
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.stack([np.sqrt(squares / n), errors / n, 1 - squares / (label_squares - labels ** 2 / n)], axis=1)


def _resample(batches: Iterator[pa.RecordBatch], resamples: int, seed: int) -> Iterator[pa.RecordBatch]:
    """This partition's part of each resample's sums; resample 0 holds every key once."""
    random = np.random.default_rng([seed, TaskContext.get().partitionId()])
    sums = np.zeros((resamples + 1, len(SUMS)))
    for batch in batches:
        rows = np.stack([c.to_numpy() for c in batch.columns], axis=1)
        sums[0] += rows.sum(axis=0)
        for start in range(0, len(rows), ROWS_AT_ONCE):
            some = rows[start:start + ROWS_AT_ONCE]
            sums[1:] += random.poisson(1, (resamples, len(some))) @ some
    if sums[0, 0]:
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums), dtype=np.int32)), *map(pa.array, sums.T)], ["resample", *SUMS])


def scrambled_errors(rows: DataFrame, inputs: dict[str, str], model: PipelineModel | ColumnScorer, label: str, seed: int = 42) -> DataFrame:
    """(feature, mae, shuffled_mae, increase): the error once an input's values are shuffled among all rows.

    inputs names the column that holds each input; model takes these columns to a prediction.  Rows are
    dealt at random into cycles of about CYCLE_ROWS, and for each input in turn a row takes the value of
    the next row of its cycle: no value is lost or used twice.
    """
    cycles = max(1, rows.count() // CYCLE_ROWS)
    names = list(inputs.values())
    dealt = rows.select(*[col(c) for c in names], col(label).cast("double").alias("_label"), F.rand(seed).alias("_place"))
    cycle = Window.partitionBy(F.floor(F.col("_place") * cycles)).orderBy("_place")
    own = F.struct(*[col(c) for c in names])
    first = F.first(own).over(cycle.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    paired = dealt.withColumn("_next", F.coalesce(F.lead(own).over(cycle), first))
    found = model.swapped_errors(paired, "_label", "_next") if isinstance(model, ColumnScorer) else _errors_by_turn(paired, names, model)
    result = [(f, found[None], found[c], found[c] - found[None]) for f, c in inputs.items()] if found else []
    return rows.sparkSession.createDataFrame(result, "feature string, mae double, shuffled_mae double, increase double")


def _errors_by_turn(paired: DataFrame, names: list[str], model: PipelineModel) -> dict[str | None, float]:
    """What `ColumnScorer.swapped_errors` gives, for any model: each row is predicted once per input."""
    turns = paired.withColumn("_turn", F.explode(F.sequence(F.lit(-1), F.lit(len(names) - 1))))
    mixed = turns.select("_turn", "_label", *[F.when(F.col("_turn") == i, F.col("_next")[c]).otherwise(col(c)).alias(c) for i, c in enumerate(names)])
    error = F.avg(F.abs(F.col("prediction") - F.col("_label")))
    return {[*names, None][r[0]]: r[1] for r in model.transform(mixed).groupBy("_turn").agg(error).collect()}  # one number per input
