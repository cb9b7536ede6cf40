"""Fieldwork reports on small hand-built rows, checked against brute force."""

import datetime as dt

import numpy as np

from herdsight.operators import fieldwork as FW


def test_outlier_share_uses_whole_table_fences(spark):
    # Made-up households: district A holds one wild value and a NaN, B a NULL.
    rows = [("A", 2020, float(v)) for v in (10, 11, 12, 13, 500)] + [
        ("A", 2020, float("nan")), ("B", 2020, None), ("B", 2020, 12.0),
        ("B", 2021, -400.0), (None, 2021, 11.0)]
    df = spark.createDataFrame(rows, "dzongkhag string, year int, qty_prod_milk double")
    got = {(r.dzongkhag, r.year): r for r in FW.outlier_share(df, "qty_prod_milk").collect()}

    values = sorted(v for _, _, v in rows if v is not None and not np.isnan(v))
    n = len(values)
    q1, q3 = values[int(np.ceil(0.25 * n)) - 1], values[int(np.ceil(0.75 * n)) - 1]
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    for key in {(d, y) for d, y, _ in rows}:
        vals = [v for d, y, v in rows if (d, y) == key]
        present = [v for v in vals if v is not None and not np.isnan(v)]
        outside = sum(1 for v in present if v < lo or v > hi)
        r = got[key]
        assert (r.n_rows, r.n_values, r.n_outside) == (len(vals), len(present), outside)
        assert r.share == (outside / len(present) if present else None)
    assert got[("A", 2020)].n_outside == 1 and got[("B", 2021)].n_outside == 1


def test_outlier_share_without_values_is_null(spark):
    df = spark.createDataFrame([("A", 2020, None)], "dzongkhag string, year int, qty_prod_milk double")
    (r,) = FW.outlier_share(df, "qty_prod_milk").collect()
    assert (r.n_rows, r.n_values, r.n_outside, r.share) == (1, 0, 0, None)


def test_assignment_load_counts_null_assignment_and_repeats(spark):
    # Made-up interviews: assignment 7 holds most of 2020, one key is uploaded twice.
    rows = ([(2020, 7, f"k{i}") for i in range(8)] + [(2020, 7, "k0"), (2020, 8, "x"),
            (2020, None, "y"), (2021, 8, "z")])
    df = spark.createDataFrame(rows, "year int, assignment_id bigint, interview_key string")
    got = {(r.year, r.assignment_id): r for r in FW.assignment_load(df).collect()}
    assert got[(2020, 7)].n_interviews == 9 and got[(2020, 7)].n_keys == 8
    assert got[(2020, 7)].n_round == 11 and got[(2020, None)].n_interviews == 1
    assert abs(sum(r.share for k, r in got.items() if k[0] == 2020) - 1.0) < 1e-12
    assert got[(2021, 8)].share == 1.0 and got[(2021, 8)].outsized
    assert not FW.assignment_load(df, outsized=0.95).where("year = 2020 AND outsized").count()


def test_arrival_lag_profile_matches_brute_force(spark):
    # Made-up deliveries: on-time senders, a week-late one, a clock ahead, no device time.
    day = dt.datetime(2025, 3, 1, 12, 0, 0)
    lags = [2.0, 3.5, 1.0, 7 * 86400.0, -30.0, 4.0, 0.25]
    rows = [(day, day - dt.timedelta(seconds=s)) for s in lags] + [(day, None),
            (day + dt.timedelta(days=1), day + dt.timedelta(days=1, seconds=5))]
    df = spark.createDataFrame(rows, "received_at timestamp, submitted_at timestamp")
    got = {r.day: r for r in FW.arrival_lag_profile(df).collect()}
    first = got[day.date()]
    assert (first.n_requests, first.n_timed, first.n_late) == (8, 7, 1)
    assert first.min_lag == -30.0 and first.max_lag == 7 * 86400.0
    ordered = sorted(lags)
    for p, name in [(0.5, "p50_lag"), (0.9, "p90_lag"), (0.99, "p99_lag")]:
        # percentile_approx returns the smallest value whose rank reaches p * n.
        want = ordered[max(int(np.ceil(p * len(ordered))) - 1, 0)]
        assert getattr(first, name) == want
    second = got[(day + dt.timedelta(days=1)).date()]
    assert second.p50_lag == -5.0 and second.n_late == 0


def test_milk_balance_against_brute_force(spark):
    # Made-up households: uses above, equal to and just within production, gaps and NaN.
    nan = float("nan")
    rows = [("A", 2020, 10.0, 6.0, 3.0, 1.0),      # equal: not over
            ("A", 2020, 10.0, 6.0, 3.0, 1.01),     # within the tolerance
            ("A", 2020, 10.0, 8.0, 3.0, 0.5),      # over by 1.5
            ("A", 2020, None, 8.0, 3.0, 0.5),      # production missing: not checked
            ("A", 2020, 5.0, nan, 1.0, 0.0),       # NaN use: not checked
            ("B", 2021, 0.0, 2.25, 0.0, 0.0),      # over by 2.25
            ("B", 2021, 0.0, 2.25, 0.0, 0.0),      # repeated row counts again
            ("C", 2021, None, None, None, None)]
    df = spark.createDataFrame(
        rows, "dzongkhag string, year int, qty_prod_milk double, qty_sold_milk double, "
              "qty_consumed_milk double, qty_processed_milk double")
    got = {(r.dzongkhag, r.year): r for r in FW.milk_balance(df).collect()}

    def present(v):
        return v is not None and not np.isnan(v)

    for key in {(d, y) for d, y, *_ in rows}:
        group = [vals for d, y, *vals in rows if (d, y) == key]
        checked = [v for v in group if all(present(x) for x in v)]
        over = [v for v in checked if v[1] + v[2] + v[3] > v[0] + FW.BALANCE_TOLERANCE]
        r = got[key]
        assert (r.n_rows, r.n_checked, r.n_over) == (len(group), len(checked), len(over))
        assert r.share == (len(over) / len(checked) if checked else None)
        assert abs(r.excess_litres - sum(v[1] + v[2] + v[3] - v[0] for v in over)) < 1e-9
    assert (got[("A", 2020)].n_over, got[("B", 2021)].n_over) == (1, 2)
