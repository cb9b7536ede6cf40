"""Trained models on small tables: laws of their reports, features, and the distributed sequence regressor."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from herdsight.operators import features as FE
from herdsight.plans import models as M


def test_dense_slots_mark_each_rows_values(spark):
    df = spark.createDataFrame([("b", "x"), ("a", "y"), ("b", None)], "p string, q string")
    slots = FE.dense_vocabulary(df, ["p", "q"])
    assert [tuple(r) for r in slots.orderBy("position").collect()] == [(1, "p", "a", 1), (2, "p", "b", 2), (3, "q", "x", 1), (4, "q", "y", 1)]
    got = FE.with_dense_slots(df, slots, ["p", "q"], 4).collect()
    assert sorted((r.p, r.q or "", r.slots) for r in got) == [("a", "y", [1, 0, 0, 1]), ("b", "", [0, 1, 0, 0]), ("b", "x", [0, 1, 1, 0])]


def test_scaled_features_span_zero_to_one(spark, small_dir):
    out = M.minmax_scale(spark, small_dir)
    names = [c for c in out.columns if c not in ("interview_key", "year")]
    row = out.agg(*[f(c).alias(f"{k}{i}") for i, c in enumerate(names) for k, f in (("lo", F.min), ("hi", F.max))]).first()
    assert names and all(row[f"lo{i}"] == 0.0 and row[f"hi{i}"] in (0.0, 1.0) for i in range(len(names)))


def test_assembled_vectors_hold_one_slot_per_category(spark, small_dir):
    out = M.assemble_features(spark, small_dir)
    n_numeric = len(M.feature_manifest(spark, small_dir).collect()) - 10
    hot = F.aggregate(F.slice("features", n_numeric + 1, 10_000), F.lit(0.0), lambda s, x: s + x)
    row = out.agg(F.min(F.size("features")).alias("a"), F.max(F.size("features")).alias("b"), F.min(hot).alias("c"), F.max(hot).alias("d")).first()
    assert row.a == row.b and row.c == row.d == 10.0


def test_forest_report_laws(spark, small_dir):
    row = M.train_forest_regressor(spark, small_dir, write_outputs=False).first()
    assert row.model == "random_forest" and row.mae <= row.rmse and 0 < row.r2 <= 1
    assert row.mse == pytest.approx(row.rmse ** 2)


def test_selected_model_has_the_lower_error_and_is_saved(spark, small_dir):
    rows = {r.model: r for r in M.select_milk_model(spark, small_dir).collect()}
    forest, boosted = rows["random_forest"], rows["boosted_trees"]
    assert forest.selected != boosted.selected and boosted.selected == (boosted.mae <= forest.mae)
    assert (forest.n_train, forest.n_test) == (boosted.n_train, boosted.n_test)
    assert all(r.mae <= r.rmse for r in rows.values())
    assert boosted.r2 > 0
    assert M.sinks.load_model(M.model_path(spark, small_dir, "selected")).stages
