"""Feature, outlier and model reports against plain Python over the collected rows."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from herdsight.plans import models, survey
from herdsight.schema import FORM_CATEGORIES
from tests.conftest import approx_rows


@pytest.fixture(scope="module")
def cleaned(spark, small_dir):
    return survey.cleaned(spark, small_dir).toPandas()


@pytest.fixture(scope="module")
def vocabulary(cleaned):
    return {c: sorted(counts := Counter(cleaned[c]), key=lambda v: (-counts[v], v)) for c in FORM_CATEGORIES}


@pytest.fixture(scope="module")
def requests(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/prediction_requests.parquet").collect()
    return {r.request_id: r for r in rows}


def test_vocabularies_go_by_frequency(spark, small_dir, cleaned, vocabulary):
    want = [(c, i, v, (cleaned[c] == v).sum()) for c, values in vocabulary.items() for i, v in enumerate(values)]
    assert sorted(map(tuple, models.category_vocabulary(spark, small_dir).collect())) == sorted(want)


def test_requests_are_indexed_and_encoded(spark, small_dir, vocabulary, requests):
    slot = {(i, c): vocabulary[c].index(r[c]) if r[c] in vocabulary[c] else None for i, r in requests.items() for c in FORM_CATEGORIES}
    width = {c: len(values) for c, values in vocabulary.items()}
    indexed = {(r.request_id, c): r[f"{c}_indexed"] for r in models.index_categories(spark, small_dir).collect() for c in FORM_CATEGORIES}
    assert indexed == {(i, c): float(width[c] if s is None else s) for (i, c), s in slot.items()}
    keep, default = ({(r.request_id, r.column): (r.width, r.hot_slot) for r in f(spark, small_dir).collect()} for f in (models.one_hot_keep, models.one_hot_default))
    assert keep == {(i, c): (width[c] + 1, width[c] if s is None else s) for (i, c), s in slot.items()}
    assert default == {(i, c): (width[c], s) for (i, c), s in slot.items()}
    assert None in slot.values()


def test_request_profile_counts_each_request_once(spark, small_dir, requests):
    invalid = Counter(f for r in models.validate_requests(spark, small_dir).collect() for f in r.errors)
    for r in models.request_input_profile(spark, small_dir).collect():
        assert r.n_requests == len(requests) and r.n_absent == sum(q[r.field] is None for q in requests.values())
        assert r.n_invalid == invalid[r.field]


def test_roles_follow_the_merged_types(spark, small_dir):
    roles = {r.column: (r.position, r.sql_type, r.role) for r in survey.column_roles(spark, small_dir).collect()}
    assert roles["interview_key"] == (1, "string", "id") and roles["assignment_id"] == (2, "bigint", "id")
    assert roles["interview_start"][1:] == ("timestamp_ntz", "other") and roles["year"][1:] == ("int", "period")
    assert roles["qty_sold_milk"][2] == "label" and roles["qty_prod_milk"][1:] == ("double", "measure")
    assert roles["no_death_zo"][1:] == ("string", "category") and roles["no_death_cat"][1:] == ("bigint", "measure")


def test_outliers_after_clamping(spark, small_dir):
    train = survey.training(spark, small_dir).toPandas()
    for r in survey.outlier_recheck(spark, small_dir).collect():
        values = sorted(v for v in train[r.column] if not math.isnan(v))
        q1, q3 = (values[math.ceil(p * len(values)) - 1] for p in (0.25, 0.75))
        low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert tuple(r)[1:] == pytest.approx((q1, q3, low, high, sum(v < low or v > high for v in values)))


def test_listing_and_district_errors_follow_the_scored_rows(spark, small_dir):
    scored = models.fitted(spark, small_dir, models.FOREST)[1].select("dzongkhag", "year", "interview_key", "qty_sold_milk", "prediction").collect()
    assert approx_rows(models.prediction_listing(spark, small_dir).collect()) == approx_rows(sorted(map(tuple, scored))[:20])
    errors = defaultdict(list)
    for r in models.fitted(spark, small_dir, models.BOOSTED)[1].select("dzongkhag", "qty_sold_milk", "prediction").collect():
        errors[r.dzongkhag].append(r.prediction - r.qty_sold_milk)
    want = [(d, len(e), math.sqrt(sum(x * x for x in e) / len(e)), sum(map(abs, e)) / len(e)) for d, e in errors.items()]
    assert approx_rows(models.error_by_district(spark, small_dir).collect(), 4) == approx_rows(want, 4)


def test_a_new_round_is_found_and_models_are_fitted_anew(spark, small_dir, tmp_path):
    for year in (2020, 2021):
        spark.read.parquet(f"{small_dir}/survey_{year}.parquet").write.parquet(str(tmp_path / f"survey_{year}.parquet"))
    before = survey.merged(spark, str(tmp_path)).count()
    fits = []

    def fit():
        fits.append(1)
        return (len(fits),)

    assert models.once(spark, str(tmp_path), ("test",), fit) == models.once(spark, str(tmp_path), ("test",), fit) == (1,)
    spark.read.parquet(f"{small_dir}/survey_2024.parquet").write.parquet(str(tmp_path / "survey_2025.parquet"))
    assert models.once(spark, str(tmp_path), ("test",), fit) == (2,)
    merged = survey.merged(spark, str(tmp_path))
    assert merged.where(F.col("year") == 2025).count() == merged.count() - before > 0
