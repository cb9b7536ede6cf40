"""Reports, ranks, sequence windows, splits and metrics on small tables."""

import math
import random

from pyspark.sql import functions as F
from herdsight.operators import regression as RG
from herdsight.operators import reports as R


def test_null_group_keys_dropped_and_empty_sum_is_zero(spark):
    df = spark.createDataFrame([(2020, "a", None), (None, None, 1.0)],
                               "year int, k string, qty_prod_milk double")
    df = df.withColumn("qty_sold_milk", F.col("qty_prod_milk")).withColumn(
        "qty_consumed_milk", F.col("qty_prod_milk"))
    rows = R.yearly_trend(df).collect()
    assert [tuple(r) for r in rows] == [(2020, 0.0, 0.0, 0.0)]


def test_death_labels_and_sums(spark):
    df = spark.createDataFrame([(2020, "X", 1, 2), (2020, "X", None, 3), (2021, "Y", 4, 0)],
                               "year int, dzongkhag string, no_death_b_swiss_pure bigint, "
                               "no_death_sheep bigint")
    got = sorted(tuple(r) for r in R.deaths_by_year(df).collect())
    assert got == [(2020, "b swiss pure", 1),
                   (2020, "sheep", 5), (2021, "b swiss pure", 4), (2021, "sheep", 0)]


def test_metrics_match_definitions(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (3.0, 3.0), (4.0, 2.0)],
                               "qty_sold_milk double, prediction double")
    m = RG.regression_metrics(df).collect()[0]
    assert m["n_rows"] == 4
    assert math.isclose(m["mse"], 1.25) and math.isclose(m["rmse"], math.sqrt(1.25))
    assert math.isclose(m["mae"], 0.75) and math.isclose(m["r2"], 0.0, abs_tol=1e-12)
    const = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "qty_sold_milk double, prediction double")
    assert RG.regression_metrics(const).collect()[0]["r2"] is None
