"""Reports on the raw extracts and the yearly panel, against plain Python over the same files."""

import math

import pyarrow.parquet as pq
import pytest

from herdsight.plans import survey

YEARS = range(2020, 2025)
SQL_NAMES = {"int32": "int", "int64": "bigint", "double": "double", "string": "string", "large_string": "string", "timestamp[us]": "timestamp_ntz"}


def is_missing(value):
    return value is None or value in ("", "null") or value != value


def test_profile_of_each_extract(spark, odd_dir):
    want = []
    for year in YEARS:
        table = pq.read_table(f"{odd_dir}/survey_{year}.parquet")
        want += [(year, name, table.num_rows, sum(map(is_missing, table[name].to_pylist()))) for name in table.column_names]
    assert sorted(map(tuple, survey.yearly_extract_profile(spark, odd_dir).collect())) == sorted(want)


def test_drift_names_each_column_with_its_years_and_types(spark, odd_dir):
    seen = {}
    for year in YEARS:
        for field in pq.read_schema(f"{odd_dir}/survey_{year}.parquet"):
            seen.setdefault(field.name, []).append((year, SQL_NAMES[str(field.type)]))
    got = {r.column: r for r in survey.schema_drift_report(spark, odd_dir).collect()}
    assert {c: list(zip(r.years, r.types)) for c, r in got.items()} == seen
    assert all(r.kept == (len(r.years) == 5) == (r.merged_type is not None) for r in got.values())
    assert [got[c].merged_type for c in ("qty_prod_milk", "no_death_cat", "no_death_zo")] == ["double", "bigint", "string"]


def test_approximate_fences_stay_near_their_ranks(spark, odd_dir):
    merged = survey.survey(spark, odd_dir).toPandas()
    got = survey.approx_outlier_summary(spark, odd_dir).collect()
    assert {r.column for r in got} == {r.column for r in survey.outlier_summary(spark, odd_dir).collect()}
    for r in got:
        values = [float(v) for v in merged[r.column] if not is_missing(v)]
        n = len(values)
        for p, q in ((0.25, r.q1), (0.75, r.q3)):
            assert q in values and sum(v < q for v in values) <= math.ceil(p * n) + 0.05 * n and sum(v <= q for v in values) >= math.ceil(p * n) - 0.05 * n
        assert (r.lower, r.upper) == pytest.approx((r.q1 - 1.5 * (r.q3 - r.q1), r.q3 + 1.5 * (r.q3 - r.q1)))
        assert r.n_outliers == sum(v < r.lower or v > r.upper for v in values)
