"""Odd answer combinations, the effect of insemination services, and what a model's error says."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from herdsight.operators import oddness, reports, resampling
from herdsight.plans import models, survey


def test_distance_from_the_usual_combination(spark):
    random = np.random.default_rng(3)
    a = random.normal(10, 2, 500)
    x = np.stack([a, 3 * a + random.normal(0, 1, 500), np.full(500, 4.0), random.exponential(1, 500)], axis=1)
    x[0] = [10, 60, 4, 1]  # each value is usual, together they are not
    rows = [(i, *map(float, r)) for i, r in enumerate(x)]
    got = [r.oddness for r in oddness.mahalanobis(spark.createDataFrame(rows, "i int, a double, b double, c double, d double"), "abcd").orderBy("i").collect()]
    used = x[:, [0, 1, 3]]
    gap = used - used.mean(axis=0)
    want = np.sqrt(np.einsum("ij,jk,ik->i", gap, np.linalg.inv(np.cov(used.T)), gap))
    assert got == pytest.approx(want.tolist()) and max(got) == got[0]
    in_grams = spark.createDataFrame(rows, "i int, a double, b double, c double, d double").withColumn("a", F.col("a") * 1000)
    assert [r.oddness for r in oddness.mahalanobis(in_grams, "abcd").orderBy("i").collect()] == pytest.approx(got)


def test_constant_single_and_dependent_columns(spark):
    one = spark.createDataFrame([(1.0, 2.0)], "a double, b double")
    assert [r.oddness for r in oddness.mahalanobis(one, "ab").collect()] == [0.0]
    assert oddness.mahalanobis(one.where("a > 1"), "ab").count() == 0
    twice = spark.range(10).selectExpr("cast(id as double) a", "2.0d * id b")
    assert sum(r.oddness ** 2 for r in oddness.mahalanobis(twice, "ab").collect()) == pytest.approx(9)


def test_squared_oddness_adds_up(spark, odd_dir):
    got = [r.oddness ** 2 for r in survey.odd_answer_combinations(spark, odd_dir).collect()]
    assert sum(got) == pytest.approx((len(got) - 1) * 6)


def test_difference_between_comparable_households(spark):
    random = np.random.default_rng(5)
    rows = [(str(random.choice(["p", "q", "r"])), str(random.choice(["Yes", "No", "yes", "unknown"])), int(random.integers(6)), float(random.integers(100)) / 4) for _ in range(120)]
    rows += [("only", "No", 1, 3.0), ("alone", "Yes", 9, 3.0)]
    got = reports.matched_difference(spark.createDataFrame(rows, "place string, answer string, herd int, milk double"), "answer", "milk", "place", ["herd"])
    milk = defaultdict(list)
    for place, answer, herd, value in rows:
        milk[place, answer, herd].append(value)
        milk[place, answer].append(value)
    want = {}
    for place in {r[0] for r in rows}:
        yes, no = milk.get((place, "Yes"), []), milk.get((place, "No"), [])
        gaps = [v - np.mean(milk[place, "No", h]) for h in range(10) for v in milk.get((place, "Yes", h), []) if (place, "No", h) in milk]
        want[place] = (len(yes), len(gaps), np.mean(yes) - np.mean(no) if yes and no else None, np.mean(gaps) if gaps else None)
    assert got.columns == ["place", "n_yes", "n_matched", "plain_difference", "difference"]
    rows = {r.place: tuple(r)[1:] for r in got.collect()}
    assert rows.keys() == want.keys()
    for place, values in want.items():
        assert rows[place] == pytest.approx(values)


def scored(spark, copies=1):
    random = np.random.default_rng(1)
    label = random.lognormal(3, 1, 800)
    rows = [(f"k{i}", float(y), float(y + e)) for i, (y, e) in enumerate(zip(label, random.normal(0, 10, 800))) for _ in range(copies)]
    return spark.createDataFrame(rows, "key string, y double, prediction double").repartition(5), label


def test_intervals_are_those_of_endless_resampling(spark):
    df, _ = scored(spark)
    got = {r.metric: r for r in resampling.error_intervals(df, "key", "y").collect()}
    rows = np.array([(r.y, r.prediction) for r in df.collect()])
    random = np.random.default_rng(2)

    def metrics(some):
        e, y = some[:, 1] - some[:, 0], some[:, 0]
        return (e ** 2).mean() ** 0.5, np.abs(e).mean(), 1 - (e ** 2).sum() / ((y - y.mean()) ** 2).sum()

    draws = np.array([metrics(rows[random.integers(0, len(rows), len(rows))]) for _ in range(8000)])
    for i, name in enumerate(("rmse", "mae", "r2")):
        low, high = np.quantile(draws[:, i], [0.025, 0.975])
        assert got[name].value == pytest.approx(metrics(rows)[i])
        assert abs(got[name].lower - low) < (high - low) / 10 and abs(got[name].upper - high) < (high - low) / 10


def test_repeated_uploads_do_not_narrow_the_intervals(spark):
    once, twice = ({r.metric: r for r in resampling.error_intervals(scored(spark, n)[0], "key", "y").collect()} for n in (1, 2))
    for name, r in once.items():
        assert twice[name].value == pytest.approx(r.value)
        assert abs(twice[name].lower - r.lower) + abs(twice[name].upper - r.upper) < (r.upper - r.lower) / 5
    assert resampling.error_intervals(scored(spark)[0].where("y < 0"), "key", "y").count() == 0


def test_scrambled_inputs_cost_what_the_model_takes_from_them(spark):
    random = np.random.default_rng(4)
    rows = [(float(a), float(b), float(i), 1.0, float(10 * a + b)) for i, (a, b) in enumerate(random.normal(0, 1, (2000, 2)))]
    df = spark.createDataFrame(rows, "a double, b double, code double, same double, y double").repartition(3)
    vectors = VectorAssembler(inputCols=["a", "b", "code", "same"], outputCol="features")
    model = PipelineModel(stages=[vectors, LinearRegression(labelCol="y", regParam=0.0).fit(vectors.transform(df))])
    got = {r.feature: r for r in resampling.scrambled_errors(df, {"A": "a", "B": "b", "code": "code", "same": "same"}, model, "y").collect()}
    expected = 2 / np.pi ** 0.5  # mean distance of two standard normal values
    assert got["A"].increase == pytest.approx(10 * expected, rel=0.1) and got["B"].increase == pytest.approx(expected, rel=0.1)
    assert abs(got["code"].increase) < 0.01 and got["same"].increase == pytest.approx(0, abs=1e-9)
    assert len({r.mae for r in got.values()}) == 1


def test_tuned_settings_have_the_lowest_error_and_are_saved(spark, small_dir):
    rows = models.tune_boosted_model(spark, small_dir, rounds=(2, 4), trees=((2, 0.1), (2, 0.5)), test_years=(2023, 2024)).collect()
    assert {(r.rounds, r.max_depth, r.step) for r in rows} == {(2, 2, 0.1), (4, 2, 0.1), (2, 2, 0.5), (4, 2, 0.5)}
    best, = (r for r in rows if r.selected)
    assert best.mae == min(r.mae for r in rows) and len({r.n_test for r in rows}) == 1 and all(r.mae <= r.rmse for r in rows)
    saved = models.sinks.load_model(models.model_path(spark, small_dir, "tuned"))
    assert saved.stages[-1].getNumTrees == best.rounds
