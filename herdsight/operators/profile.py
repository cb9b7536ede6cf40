"""Profiling of wide survey tables: missing values, means, quartiles, outliers.

Every profile is one aggregate over all columns at once (map-side partial
aggregation, a single tiny shuffle), followed by an `inline` that turns the
one wide result row into one row per column.  The number of jobs does not
grow with the number of columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from herdsight.functions.columns import is_missing, numeric_columns, value_or_null
from herdsight.operators import quantiles as Q
from herdsight.schema import ID_COLUMNS


def measure_columns(df: DataFrame, exclude=()) -> list[str]:
    """Numeric columns that are measures: every number except the id columns."""
    return numeric_columns(df, exclude=tuple(ID_COLUMNS) + tuple(exclude))


def _inline(agg: DataFrame, structs: list) -> DataFrame:
    return agg.select(F.inline(F.array(*structs)))


def null_profile(df: DataFrame) -> DataFrame:
    """(position, column, n_missing) for every column, in one pass."""
    fields = df.schema.fields
    agg = df.agg(*[F.count_if(is_missing(f.name, f.dataType)).alias(f"m{i}")
                   for i, f in enumerate(fields)])
    return _inline(agg, [F.struct(F.lit(i + 1).alias("position"),
                                  F.lit(f.name).alias("column"),
                                  F.col(f"m{i}").cast("bigint").alias("n_missing"))
                         for i, f in enumerate(fields)])


def watch_missing(df: DataFrame) -> tuple[DataFrame, Callable[[], DataFrame]]:
    """df, and a function that gives its null profile once df has been written: counted on the way, without a scan."""
    seen, fields = Observation(), df.schema.fields
    watched = df.observe(seen, *[F.count_if(is_missing(f.name, f.dataType)).alias(f"m{i}") for i, f in enumerate(fields)])
    return watched, lambda: df.sparkSession.createDataFrame(
        [(i + 1, f.name, seen.get[f"m{i}"]) for i, f in enumerate(fields)], "position int, column string, n_missing bigint")


def empty_columns(df: DataFrame) -> DataFrame:
    """(column, n_missing, n_rows) for the columns missing in every row."""
    fields = df.schema.fields
    agg = df.agg(F.count("*").alias("n_rows"),
                 *[F.count_if(is_missing(f.name, f.dataType)).alias(f"m{i}")
                   for i, f in enumerate(fields)])
    long = _inline(agg, [F.struct(F.lit(f.name).alias("column"),
                                  F.col(f"m{i}").cast("bigint").alias("n_missing"),
                                  F.col("n_rows").cast("bigint").alias("n_rows"))
                         for i, f in enumerate(fields)])
    return long.where(F.col("n_missing") == F.col("n_rows"))


def column_means(df: DataFrame, columns=None) -> DataFrame:
    """(column, n_values, mean) per numeric column; NaN is treated as NULL."""
    columns = measure_columns(df) if columns is None else list(columns)
    vals = {c: value_or_null(c, df.schema[c].dataType) for c in columns}
    agg = df.agg(*[e for i, c in enumerate(columns)
                   for e in (F.count(vals[c]).alias(f"n{i}"),
                             F.avg(vals[c]).cast("double").alias(f"a{i}"))])
    return _inline(agg, [F.struct(F.lit(c).alias("column"),
                                  F.col(f"n{i}").cast("bigint").alias("n_values"),
                                  F.col(f"a{i}").alias("mean"))
                         for i, c in enumerate(columns)])


def means_dict(df: DataFrame, columns) -> dict[str, float | None]:
    """Whole-table means, for filling gaps: {column: mean or None}."""
    columns = list(columns)
    if not columns:
        return {}
    row = df.agg(*[F.avg(value_or_null(c, df.schema[c].dataType)).alias(f"a{i}")
                   for i, c in enumerate(columns)]).collect()[0]
    return {c: row[f"a{i}"] for i, c in enumerate(columns)}


_QUARTILE_SCHEMA = T.StructType([
    T.StructField("column", T.StringType(), False),
    T.StructField("n_values", T.LongType(), False),
    T.StructField("q1", T.DoubleType(), False),
    T.StructField("q3", T.DoubleType(), False),
])

_FENCE_SCHEMA = T.StructType([
    T.StructField("column", T.StringType(), False),
    T.StructField("q1", T.DoubleType(), False),
    T.StructField("q3", T.DoubleType(), False),
    T.StructField("lower", T.DoubleType(), False),
    T.StructField("upper", T.DoubleType(), False),
])


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def quartile_table(df: DataFrame, columns=None, relative_error: float = 0.0) -> DataFrame:
    """(column, n_values, q1, q3) for every measure with at least one value."""
    columns = measure_columns(df) if columns is None else list(columns)
    stats = Q.quartiles(df, columns, relative_error)
    rows = [(c, int(stats[c]["n"]), float(stats[c]["q"][0]), float(stats[c]["q"][1]))
            for c in columns if c in stats]
    return _spark(df).createDataFrame(rows, _QUARTILE_SCHEMA)


def fitted_fences(df: DataFrame, columns, relative_error: float = 0.0) -> dict[str, dict]:
    return Q.iqr_fences(Q.quartiles(df, columns, relative_error))


def fence_table(df: DataFrame, columns=None, relative_error: float = 0.0) -> DataFrame:
    """(column, q1, q3, lower, upper) for every measure with at least one value."""
    columns = measure_columns(df) if columns is None else list(columns)
    fences = fitted_fences(df, columns, relative_error)
    rows = [(c, fences[c]["q1"], fences[c]["q3"], fences[c]["lower"], fences[c]["upper"])
            for c in columns if c in fences]
    return _spark(df).createDataFrame(rows, _FENCE_SCHEMA)


def outside_fences(df: DataFrame, name: str, lower: float, upper: float):
    """True when the value lies strictly outside [lower, upper]; NULL and NaN never do."""
    v = value_or_null(name, df.schema[name].dataType).cast("double")
    return v.isNotNull() & ((v < F.lit(lower)) | (v > F.lit(upper)))


def outlier_summary(df: DataFrame, columns=None, relative_error: float = 0.0,
                    fences: dict | None = None) -> DataFrame:
    """(column, q1, q3, lower, upper, n_outliers): fences fitted on df unless given."""
    columns = measure_columns(df) if columns is None else list(columns)
    if fences is None:
        fences = fitted_fences(df, columns, relative_error)
    kept = [c for c in columns if c in fences]
    if not kept:
        return _spark(df).createDataFrame(
            [], "column string, q1 double, q3 double, lower double, upper double, n_outliers bigint")
    agg = df.agg(*[F.count_if(outside_fences(df, c, fences[c]["lower"], fences[c]["upper"]))
                   .alias(f"o{i}") for i, c in enumerate(kept)])
    return _inline(agg, [F.struct(F.lit(c).alias("column"),
                                  F.lit(fences[c]["q1"]).alias("q1"),
                                  F.lit(fences[c]["q3"]).alias("q3"),
                                  F.lit(fences[c]["lower"]).alias("lower"),
                                  F.lit(fences[c]["upper"]).alias("upper"),
                                  F.col(f"o{i}").cast("bigint").alias("n_outliers"))
                         for i, c in enumerate(kept)])


def table_shape(df: DataFrame) -> DataFrame:
    """One row: n_rows (repeats included) and n_columns."""
    return df.agg(F.count("*").cast("bigint").alias("n_rows"),
                  F.lit(len(df.columns)).cast("int").alias("n_columns"))
