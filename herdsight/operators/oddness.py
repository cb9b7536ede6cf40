"""How unusual a row's combination of values is, however normal each value is alone."""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdsight.functions.columns import col

LEAST_SPREAD = 1e-9  # of a direction, where a single measure has 1


def mahalanobis(df: DataFrame, columns, name: str = "oddness") -> DataFrame:
    """df with each row's Mahalanobis distance from the mean of the columns, which hold numbers only.

    Means and covariances are one aggregate.  Constant columns are left out, and so are directions in
    which the others do not vary, as when one column is the sum of two.
    """
    columns = list(columns)
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    row = df.agg(*[F.avg(col(c)).alias(f"m{i}") for i, c in enumerate(columns)],
                 *[F.covar_samp(col(columns[i]), col(columns[j])).alias(f"s{i}_{j}") for i, j in pairs]).first()
    spread = np.array([row[f"s{i}_{i}"] or 0.0 for i in range(len(columns))]) ** 0.5
    used = np.flatnonzero(spread > 0)
    if not len(used):
        return df.withColumn(name, F.lit(0.0))
    alike = np.array([[row[f"s{min(i, j)}_{max(i, j)}"] / (spread[i] * spread[j]) for j in used] for i in used])
    sizes, directions = np.linalg.eigh(alike)
    axes = (directions / np.sqrt(np.maximum(sizes, LEAST_SPREAD)))[:, sizes > LEAST_SPREAD]
    scaled = [(col(columns[i]) - row[f"m{i}"]) / float(spread[i]) for i in used]
    along = [reduce(add, [float(w) * z for w, z in zip(axis, scaled)]) for axis in axes.T]
    return df.withColumn(name, F.sqrt(reduce(add, [a * a for a in along])))
