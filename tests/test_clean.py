"""Cleaning steps on small tables with the dirt the survey extracts carry."""

import pytest
from pyspark.sql import functions as F

from herdsight.operators import clean as C
from herdsight.sources import extracts as X


def values(df, c):
    return [r[0] for r in df.select(c).collect()]


def test_dirty_and_near_miss_categories(spark):
    dirty = [None, "", "null", "12", "1.2.3", "...", "NULL", " ", "-1", "1e5", "Thimphu",
             "12\n", " 12", "\n12"]
    df = spark.createDataFrame([(v,) for v in dirty], "c string")
    out = C.mask_numeric_strings(C.fill_categorical(df, ["c"]), ["c"])
    assert values(out, "c") == ["unknown"] * 6 + ["NULL", " ", "-1", "1e5", "Thimphu",
                                                  "12\n", " 12", "\n12"]
    again = C.mask_numeric_strings(C.fill_categorical(out, ["c"]), ["c"])
    assert values(again, "c") == values(out, "c")


def test_respelling_and_area_domain(spark):
    df = spark.createDataFrame([("Monggar", "Yes"), ("monggar", "Rural"), (None, None),
                                ("Lhuentse", " Urban"), ("Mongar", "unknown")],
                               "dzongkhag string, area string")
    out = C.enforce_domain(C.canonicalize_values(df))
    assert values(out, "dzongkhag") == ["Mongar", "monggar", None, "Lhuntse", "Mongar"]
    assert values(out, "area") == ["unknown", "Rural", "unknown", "unknown", "unknown"]


def test_integer_mean_truncates_and_nan_is_missing(spark):
    df = spark.createDataFrame([(1, 1.0), (2, float("nan")), (None, None), (None, 3.0)],
                               "i int, d double")
    out = C.impute_mean(df, ["i", "d"])
    assert values(out, "i") == [1, 2, 1, 1]
    assert values(out, "d") == [1.0, 2.0, 2.0, 3.0]
    assert dict(out.dtypes) == {"i": "int", "d": "double"}


def test_empty_measure_is_left_alone(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    assert values(C.impute_mean(df, ["x"]), "x") == [None, None]
    assert values(C.winsorize(df, ["x"]), "x") == [None, None]


def test_round_keeps_integers(spark):
    df = spark.createDataFrame([(1, 1.005), (2, 2.344), (3, -2.345)], "i int, d double")
    out = C.round_numeric(df, ["i", "d"])
    assert values(out, "i") == [1, 2, 3]
    assert values(out, "d") == [1.01, 2.34, -2.35]


def test_winsorize_outlier_and_zero_iqr(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 3, 4, 100, None]], "x int")
    out = C.winsorize(df, ["x"])
    assert values(out, "x") == [1.0, 2.0, 3.0, 4.0, 7.0, None]
    zeros = spark.createDataFrame([(v,) for v in [0, 0, 0, 0, 5]], "x int")
    assert values(C.winsorize(zeros, ["x"]), "x") == [0.0] * 5
    assert values(C.winsorize(zeros, ["x"], skip_zero_iqr=True), "x") == [0, 0, 0, 0, 5]


def test_sanitize_collision_fails(spark):
    df = spark.createDataFrame([(1, 2)], "`a.b` int, a_b int")
    with pytest.raises(C.NameCollisionError):
        C.sanitize_names(df)
    ok = spark.createDataFrame([(1,)], "`herd.size` int")
    assert C.sanitize_names(ok).columns == ["herd_size"]


def test_type_drift_union(spark):
    a = spark.createDataFrame([(1,), (2,), (None,)], "x int")
    b = spark.createDataFrame([("Yes",)], "x string")
    c = spark.createDataFrame([(7,)], "x bigint")
    out = X.merge_extracts({2020: a, 2021: b})
    assert dict(out.dtypes)["x"] == "string"
    assert sorted(values(out, "x"), key=lambda v: (v is None, v or "")) == ["1", "2", "Yes", None]
    wide = X.merge_extracts({2020: a, 2023: c})
    assert dict(wide.dtypes)["x"] == "bigint"
    assert sorted(values(wide.where(F.col("year") == 2023), "year")) == [2023]
