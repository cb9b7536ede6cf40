"""Drift between two tables, spelling suggestions and running totals, against plain Python."""

import math
import random

from pyspark.sql import functions as F

from herdsight.operators import drift as D
from herdsight.operators import reports as R
from herdsight.plans import models, survey


def largest_gap(a, b):
    return max(abs(sum(x <= v for x in a) / len(a) - sum(x <= v for x in b) / len(b)) for v in a + b)


def half_gap(a, b):
    return sum(abs(a.count(v) / len(a) - b.count(v) / len(b)) for v in set(a + b)) / 2


def test_distances_match_their_definitions(spark):
    rnd = random.Random(5)
    left = [(float(rnd.randint(0, 30)), rnd.choice("abc"), None) for _ in range(300)] + [(None, "", None), (math.nan, "null", None)]
    right = [(float(rnd.randint(10, 45)), rnd.choice("bcd"), 1.0) for _ in range(70)] + [(None, None, 2.0)]
    schema = "n double, c string, one_sided double"
    got = {r.field: r for r in D.value_drift(spark.createDataFrame(left, schema).repartition(5), spark.createDataFrame(right, schema),
                                             ["n", "one_sided"], ["c"]).collect()}
    n, c = ([[r[i] for r in rows if r[i] not in (None, "", "null") and r[i] == r[i]] for rows in (left, right)] for i in (0, 1))
    assert (got["n"].n_left, got["n"].n_right) == (300, 70) and math.isclose(got["n"].distance, largest_gap(*n))
    assert (got["c"].n_left, got["c"].n_right) == (300, 70) and math.isclose(got["c"].distance, half_gap(*c))
    assert tuple(got["one_sided"]) == ("one_sided", 0, 71, None)


def test_drift_of_empty_tables(spark):
    empty = spark.createDataFrame([], "n double, c string")
    assert sorted(map(tuple, D.value_drift(empty, empty, ["n"], ["c"]).collect())) == [("c", 0, 0, None), ("n", 0, 0, None)]


def test_drift_report_covers_every_shared_field_once(spark, odd_dir):
    rows = models.request_drift_report(spark, odd_dir).collect()
    fields = [r.field for r in rows]
    assert len(set(fields)) == len(fields) == 53 and "no_death_zo" not in fields
    assert all(0 <= r.distance <= 1 for r in rows if r.distance is not None)


def test_nearest_listed_name(spark):
    listed = spark.createDataFrame([("Paro", []), ("Mongar", ["Monggar", None]), ("Haa", None), ("Hab", None)],
                                   "district_name string, alt_spellings array<string>")
    found = spark.createDataFrame([(" PARO ", 3), ("Mongarr", 2), ("Monggars", 1), ("Hax", 1), ("", 1)], "dzongkhag string, n_rows bigint")
    got = {r.dzongkhag: (r.suggestion, r.distance) for r in R.suggest_spellings(found, listed).collect()}
    assert got == {" PARO ": ("Paro", 0), "Mongarr": ("Mongar", 1), "Monggars": ("Mongar", 1), "Hax": ("Haa", 1), "": ("Haa", 3)}


def test_fences_are_refitted_on_the_rows_left(spark):
    # 1000 in a takes its row along, so b = 900 is judged without b = 500, and stays out too.
    rows = [(float(i), float(i % 3)) for i in range(12)] + [(1000.0, 500.0), (5.0, 900.0), (None, 1.0), (6.0, math.nan)]
    df = spark.createDataFrame(rows, "a double, b double")
    assert sorted(map(tuple, survey.within_fences_in_turn(df, ["a", "b"]).collect())) == rows[:12]


def test_reports_fit_statistics_for_their_columns_alone(spark, small_dir, monkeypatch):
    fitted = []
    means, fences = survey.P.means_dict, survey.P.fitted_fences
    monkeypatch.setattr(survey.P, "means_dict", lambda df, columns: fitted.extend(columns) or means(df, columns))
    monkeypatch.setattr(survey.P, "fitted_fences", lambda df, columns, *a: fitted.extend(columns) or fences(df, columns, *a))
    survey.category_options(spark, small_dir)
    survey.unlisted_districts(spark, small_dir)
    models.category_vocabulary(spark, small_dir)
    models.feature_manifest(spark, small_dir)
    assert fitted == []
    survey.yearly_milk_trend_winsorized(spark, small_dir)
    assert set(fitted) == {"year", *R.MILK_MEASURES}
