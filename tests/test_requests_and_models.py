"""Request validation, scoring defaults, tree models and the streaming scorer."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from herdsight.operators import requests as RQ
from herdsight.plans import models as M
from herdsight.plans import survey as S
from herdsight.streaming import jobs as ST


def test_validation_rules(spark):
    domains = RQ.category_domains(["Thimphu", "Paro"])
    rows = [(1, 5.0, -1.0, "Thimphu", "Rural"), (2, None, float("nan"), "thimphu", None),
            (3, 0.0, None, None, "unknown"), (3, 0.0, None, None, "unknown")]
    df = spark.createDataFrame(rows, "request_id bigint, qty_prod_milk double, "
                                     "qty_consumed_milk double, dzongkhag string, area string")
    got = {r["request_id"]: (r["errors"], r["valid"])
           for r in RQ.validate_requests(df, domains).collect()}
    assert got == {1: (["qty_consumed_milk"], False),
                   2: (["dzongkhag", "qty_consumed_milk"], False),
                   3: ([], True)}


def test_request_defaults(spark):
    df = spark.createDataFrame([(1, 3.0, None)], "request_id bigint, qty_prod_milk double, area string")
    out = RQ.fill_request_defaults(df, ["qty_prod_milk", "hh_size", "area", "dzongkhag"]).collect()[0]
    assert (out["qty_prod_milk"], out["hh_size"], out["area"], out["dzongkhag"],
            out["assignment_id"]) == (3.0, 0.0, "unknown", "unknown", 0)


@pytest.fixture(scope="module")
def boosted(spark, small_dir):
    return M.fitted(spark, small_dir, M.BOOSTED)


def test_boosted_model_invariants(spark, small_dir, boosted):
    metrics = M.train_boosted_regressor(spark, small_dir, write_outputs=False).collect()[0]
    assert metrics["mae"] <= metrics["rmse"] and 0 < metrics["r2"] <= 1
    assert abs(metrics["mse"] - metrics["rmse"] ** 2) < 1e-6 * metrics["mse"]
    imp = M.feature_importances(spark, small_dir).collect()
    assert abs(sum(r["importance"] for r in imp) - 1.0) < 1e-9
    inputs = set(r["input"] for r in M.feature_manifest(spark, small_dir).collect())
    assert {r["feature"] for r in imp} <= inputs and "year" not in inputs
    top3 = [r["feature"] for r in M.top_feature_importances(spark, small_dir, 3).collect()]
    assert "qty_prod_milk" in top3


def test_saved_model_predicts_the_same(spark, small_dir, boosted):
    row = M.model_save_and_reload(spark, small_dir).collect()[0]
    assert row["n_different"] == 0 and row["n_rows"] > 0


def test_stream_scoring_survives_restart(spark, small_dir, boosted):
    landing = tempfile.mkdtemp(prefix="requests-landing-")
    out = tempfile.mkdtemp(prefix="requests-scored-")
    model_uri = M.model_path(spark, small_dir)
    M.train_boosted_regressor(spark, small_dir, write_outputs=False)
    reqs = spark.read.parquet(os.path.join(small_dir, "prediction_requests.parquet"))
    days = sorted(r[0] for r in reqs.select(F.to_date("received_at")).distinct().collect())
    cut = days[len(days) // 2]
    early = reqs.where(F.to_date("received_at") < F.lit(cut))
    late = reqs.where(F.to_date("received_at") >= F.lit(cut))
    early.write.parquet(os.path.join(landing, "part1"))
    ST.score_request_stream(spark, small_dir, model_uri, out, landing, file_glob="*.parquet")
    # A redelivery of early requests arrives with the later ones.
    late.unionByName(early.limit(5)).write.parquet(os.path.join(landing, "part2"))
    got = ST.score_request_stream(spark, small_dir, model_uri, out, landing, file_glob="*.parquet")
    batch = M.predict_milk_sale(spark, small_dir, model_uri, tempfile.mkdtemp(prefix="pred-"))
    a = sorted((r["request_id"], tuple(r["errors"]), r["prediction"]) for r in got.collect())
    b = sorted((r["request_id"], tuple(r["errors"]), r["prediction"]) for r in batch.collect())
    assert a == b
