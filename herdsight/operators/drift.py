"""How far two tables' values of the same fields lie apart.

Both tables are reduced to counts per field and distinct value first.  A
numeric field's distance is the largest difference between the two running
shares (Kolmogorov-Smirnov), a category's is half the sum of the differences
between the values' shares (total variation).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdsight.functions.columns import col, is_missing
from herdsight.operators.ordering import running_totals


def value_drift(left: DataFrame, right: DataFrame, numbers: list[str], categories: list[str]) -> DataFrame:
    """(field, n_left, n_right, distance) for every field; distance is NULL if a side has no values.

    Missing values (NULL, NaN, and the missing tokens of text) are left out on both sides.
    """
    number_counts = _counts(left, right, numbers, "double")
    running = running_totals(number_counts, "field", "value", ["n_left", "n_right"])
    apart = [_distance(number_counts, running, F.max), _distance(counts := _counts(left, right, categories, "string"), counts,
                                                                  lambda difference: F.sum(difference) / 2)]
    fields = left.sparkSession.createDataFrame([(f,) for f in numbers + categories], "field string")
    return fields.join(reduce(DataFrame.unionByName, apart), "field", "left").select(
        "field", F.coalesce("n_left", F.lit(0)).alias("n_left"), F.coalesce("n_right", F.lit(0)).alias("n_right"), "distance")


def _counts(left: DataFrame, right: DataFrame, columns: list[str], kind: str) -> DataFrame:
    """(field, value, n_left, n_right) per distinct value."""
    def side(df: DataFrame, own: str, other: str) -> DataFrame:
        values = [F.struct(F.lit(c).alias("field"), F.when(~is_missing(c, df.schema[c].dataType), col(c).cast(kind)).alias("value"))
                  for c in columns]
        return (df.select(F.inline(F.array(*values))).where(F.col("value").isNotNull())
                  .groupBy("field", "value").agg(F.count("*").alias(own)).withColumn(other, F.lit(0).cast("bigint")))

    both = side(left, "n_left", "n_right").unionByName(side(right, "n_right", "n_left"))
    return both.groupBy("field", "value").agg(F.sum("n_left").alias("n_left"), F.sum("n_right").alias("n_right"))


def _distance(counts: DataFrame, compared: DataFrame, combine) -> DataFrame:
    """Per field the totals, and the combined differences between the shares in compared."""
    totals = counts.groupBy("field").agg(F.sum("n_left").alias("all_left"), F.sum("n_right").alias("all_right"))
    difference: Column = F.abs(F.try_divide("n_left", "all_left") - F.try_divide("n_right", "all_right"))
    return (compared.join(totals, "field").groupBy("field")
                    .agg(F.first("all_left").alias("n_left"), F.first("all_right").alias("n_right"),
                         combine(difference).cast("double").alias("distance")))
