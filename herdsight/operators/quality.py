"""Data-quality checks on the raw extracts and the merged table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdsight.functions.columns import col, is_missing
from herdsight.operators.ordering import global_rank
from herdsight.schema import DISTRICT, PERIOD

KEY = "interview_key"


def extract_profile(df: DataFrame, year: int) -> DataFrame:
    """(year, column, n_rows, n_missing) for every column of one raw extract, one pass."""
    fields = df.schema.fields
    agg = df.agg(F.count("*").alias("n_rows"),
                 *[F.count_if(is_missing(f.name, f.dataType)).alias(f"m{i}")
                   for i, f in enumerate(fields)])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(year).cast("int").alias("year"), F.lit(f.name).alias("column"),
                 F.col("n_rows").cast("bigint").alias("n_rows"),
                 F.col(f"m{i}").cast("bigint").alias("n_missing"))
        for i, f in enumerate(fields)])))


def yearly_extract_profile(extracts: dict[int, DataFrame]) -> DataFrame:
    """Profiles of every extract, stacked."""
    return reduce(DataFrame.unionByName,
                  [extract_profile(extracts[y], y) for y in sorted(extracts)])


def duplicate_interviews(merged: DataFrame, key: str = KEY) -> DataFrame:
    """(year, key, n_rows, n_versions) for (year, key) pairs that occur more than once.

    A first pass counts the keys alone; whole rows are read only for keys that
    repeat.  These rows are grouped (NULL equals NULL and NaN equals NaN as
    grouping keys), so each distinct version becomes one row with its count;
    the last aggregate then counts versions per interview.  All are partial
    aggregates, so a key repeated many times never gathers in one task as raw
    rows.
    """
    repeated = (merged.groupBy(col(PERIOD).alias("_period"), col(key).alias("_key"))
                      .agg(F.count("*").alias("_n")).where("_n > 1"))
    suspects = merged.join(repeated, col(PERIOD).eqNullSafe(F.col("_period")) & col(key).eqNullSafe(F.col("_key")), "left_semi")
    versions = suspects.groupBy(*[col(c) for c in merged.columns]).agg(F.count("*").alias("_c"))
    return (versions.groupBy(col(PERIOD), col(key))
                    .agg(F.sum("_c").cast("bigint").alias("n_rows"),
                         F.count("*").cast("bigint").alias("n_versions")))


def late_interviews(merged: DataFrame, start: str = "interview_start") -> DataFrame:
    """Rows whose start time is outside the calendar year of their extract."""
    ts = col(start)
    lo = F.make_timestamp_ntz(col(PERIOD), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    hi = F.make_timestamp_ntz(col(PERIOD) + 1, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return merged.where((ts < lo) | (ts >= hi)).select(col(KEY), col(PERIOD), ts)


def missing_value_rows(merged: DataFrame, name: str = DISTRICT) -> DataFrame:
    """Rows whose value is NULL, '' or exactly 'null'."""
    return (merged.where(is_missing(name, merged.schema[name].dataType))
                  .select(col(KEY), col(PERIOD), col(name)))


def sorted_panel(merged: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """(rank, dzongkhag, year, interview_key) in district, year, key order; NULL districts last."""
    narrow = merged.select(col(DISTRICT), col(PERIOD), col(KEY))
    order = [F.col(DISTRICT).asc_nulls_last(), F.col(PERIOD).asc_nulls_last(),
             F.col(KEY).asc_nulls_last()]
    ranked = global_rank(narrow, order, "rank", n_partitions)
    return ranked.select("rank", DISTRICT, PERIOD, KEY)


def consolidate(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per combination of the keys: n_rows, disputed, and what the other columns' values agree on.

    A column is NULL where no row has a value or the values differ; disputed names, in order,
    those that differ.  Text is compared exactly.
    """
    others = [f for f in df.schema.fields if f.name not in keys]
    values = {f.name: F.when(~is_missing(f.name, f.dataType), col(f.name)) for f in others}
    found = df.groupBy(*[col(k) for k in keys]).agg(
        F.count("*").alias("n_rows"), *[e for i, f in enumerate(others) for e in (F.min(values[f.name]).alias(f"lo{i}"), F.max(values[f.name]).alias(f"hi{i}"))])
    at = {f.name: i for i, f in enumerate(others)}
    differ = [F.when(F.col(f"lo{at[name]}") != F.col(f"hi{at[name]}"), F.lit(name)) for name in sorted(at)]
    disputed = F.array_compact(F.array(*differ)) if differ else F.array().cast("array<string>")
    return found.select(*[col(k) for k in keys], "n_rows", disputed.alias("disputed"),
                        *[F.when(F.col(f"lo{i}") == F.col(f"hi{i}"), F.col(f"lo{i}")).alias(name) for name, i in at.items()])
