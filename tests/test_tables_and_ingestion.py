"""Stored tables, CSV extracts, ingestion that loses no round, and quartile searches that must start again."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from herdsight.operators import fieldwork, quantiles
from herdsight.plans import survey
from herdsight.sources import extracts, sinks
from herdsight.streaming import jobs


def same_rows(a, b):
    assert a.dtypes == b.dtypes
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_ingestion_keeps_rounds_and_reads_folders(spark, small_dir, tmp_path):
    landing, out = tmp_path / "landing", str(tmp_path / "out")

    def land(year):
        spark.read.parquet(f"{small_dir}/survey_{year}.parquet").repartition(3).write.parquet(f"{landing}/survey_{year}.parquet")

    def years(df):
        return {r[0]: r[1] for r in df.groupBy("year").count().collect()}

    land(2020)
    first = years(jobs.ingest_extracts_stream(spark, str(landing), out))
    land(2021)
    record = next(p for p in (tmp_path / "out/rounds").rglob("part-*.parquet"))
    kept = record.read_bytes()
    record.write_bytes(b"made-up damage for the test")
    (record.parent / f".{record.name}.crc").unlink()
    with pytest.raises(Exception):
        jobs.ingest_extracts_stream(spark, str(landing), out)
    assert years(spark.read.parquet(f"{out}/combined")) == first
    record.write_bytes(kept)
    both = years(jobs.ingest_extracts_stream(spark, str(landing), out))
    assert set(both) == {2020, 2021} and both[2020] == first[2020]


def test_daily_counts_from_a_folder_of_part_files(spark, small_dir, tmp_path):
    landing = tmp_path / "landing"
    requests = spark.read.parquet(f"{small_dir}/prediction_requests.parquet")
    requests.repartition(4).write.parquet(f"{landing}/prediction_requests.parquet")
    got = jobs.request_validation_stream(spark, small_dir, str(tmp_path / "out"), str(landing))
    again = jobs.request_validation_stream(spark, small_dir, str(tmp_path / "out"), str(landing))
    want = {r[0]: r[1] for r in requests.dropDuplicates(["request_id"]).groupBy(F.to_date("received_at")).count().collect()}
    assert {r.day: r.n_requests for r in got.collect()} == {r.day: r.n_requests for r in again.collect()} == want


def test_quartiles_when_a_bracket_fails(spark, monkeypatch):
    values = [(i * 7919) % 10007 / 3 for i in range(10007)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    narrow, missed = quantiles._Target.narrow, []

    def wrong_once(target, *args):
        if target.p not in missed:
            missed.append(target.p)
            return -2.0, -1.0
        return narrow(target, *args)

    monkeypatch.setattr(quantiles._Target, "narrow", wrong_once)
    got = quantiles.exact_quantiles(df, ["x"], max_candidates=200, grid=20)["x"]["q"]
    values.sort()
    assert len(missed) == 2 and got == [values[quantiles.target_rank(p, len(values)) - 1] for p in (0.25, 0.75)]


def test_lag_across_a_clock_change(spark):
    rows = [(datetime(2025, 3, 10, 12), datetime(2025, 3, 8, 12))]
    df = spark.createDataFrame(rows, "received_at timestamp_ntz, submitted_at timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert fieldwork.arrival_lag_profile(df).first().max_lag == 172_800
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
