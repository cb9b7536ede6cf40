"""Yearly survey extracts: reading, schema drift and the merged table.

Each survey round arrives as its own extract, and the export tool lets
column names, order and types drift between rounds.  The merged table keeps
the columns every round has, in the first round's order, casts each to one
merged type (the widest number when all rounds hold numbers, the common type
when all agree, text otherwise), tags each row with its round's year and
stacks the rounds with a by-name UNION ALL.  Repeated rows are kept.

Casting before the union matters under ANSI rules: unioning an int column
with a text column would otherwise be resolved at the action, far from here.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from herdsight.functions.columns import col, is_numeric, sql_type_name
from herdsight.schema import PERIOD

# Numeric types from narrowest to widest, for picking the merged type.
_NUMERIC_WIDTH = [T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType(),
                  T.FloatType(), T.DoubleType()]


def extract_path(base_dir: str, year: int) -> str:
    return os.path.join(base_dir, f"survey_{year}.parquet")


def survey_years(spark: SparkSession, base_dir: str) -> list[int]:
    """The rounds that have an extract survey_<year>.parquet under base_dir."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(base_dir, "survey_[0-9][0-9][0-9][0-9].parquet"))
    found = pattern.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(pattern)
    return sorted(int(f.getPath().getName()[len("survey_"):][:4]) for f in found)


def read_extracts(spark: SparkSession, base_dir: str, years=None) -> dict[int, DataFrame]:
    """One DataFrame per survey round: of the given years, or of all rounds found under base_dir."""
    return {y: spark.read.parquet(extract_path(base_dir, y)) for y in years or survey_years(spark, base_dir)}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def merged_type(types: list[T.DataType]) -> T.DataType:
    """Widest number if all are numeric, the common type if all agree, else text."""
    if all(t == types[0] for t in types):
        return types[0]
    if all(is_numeric(t) for t in types):
        if any(isinstance(t, T.DecimalType) for t in types):
            return T.DoubleType()
        return max(types, key=lambda t: _NUMERIC_WIDTH.index(t))
    return T.StringType()


def shared_columns(extracts: dict[int, DataFrame]) -> list[str]:
    """Columns that every extract has, in the order of the earliest extract."""
    frames = [extracts[y] for y in sorted(extracts)]
    names = [set(df.columns) for df in frames[1:]]
    return [c for c in frames[0].columns if c != PERIOD and all(c in n for n in names)]


def merged_schema(extracts: dict[int, DataFrame]) -> list[tuple[str, T.DataType]]:
    cols = shared_columns(extracts)
    out = []
    for c in cols:
        types = [extracts[y].schema[c].dataType for y in sorted(extracts)]
        out.append((c, merged_type(types)))
    return out


def tag_period(df: DataFrame, year: int) -> DataFrame:
    """Add a constant year, replacing any year column the extract already carries."""
    return df.withColumn(PERIOD, F.lit(year).cast(T.IntegerType()))


def merge_extracts(extracts: dict[int, DataFrame], years=None) -> DataFrame:
    """UNION ALL by name of the tagged extracts over their shared columns.

    The shared columns and merged types come from all extracts; `years`
    limits the rows to some of them (to add one round to a stored table).
    """
    schema = merged_schema(extracts)
    parts = []
    for y in sorted(extracts if years is None else years):
        df = extracts[y]
        parts.append(tag_period(df, y).select(
            *[col(c).cast(t).alias(c) for c, t in schema],
            col(PERIOD)))
    return reduce(lambda a, b: a.unionByName(b), parts)


def merge_yearly_extracts(spark: SparkSession, base_dir: str, years=None) -> DataFrame:
    """The merged survey table of the rounds stored under base_dir."""
    return merge_extracts(read_extracts(spark, base_dir, years))


def schema_drift_report(spark: SparkSession, base_dir: str, years=None) -> DataFrame:
    """Every column seen in any round: its years, its type per year, whether it survives.

    Built from the extracts' schemas alone; no data is scanned.
    """
    extracts = read_extracts(spark, base_dir, years)
    merged = dict(merged_schema(extracts))
    seen: dict[str, list[tuple[int, str]]] = {}
    for y in sorted(extracts):
        for f in extracts[y].schema.fields:
            seen.setdefault(f.name, []).append((y, sql_type_name(f.dataType)))
    rows = []
    for name, entries in seen.items():
        kept = len(entries) == len(extracts)
        rows.append((name, [y for y, _ in entries], [t for _, t in entries], kept,
                     sql_type_name(merged[name]) if kept and name in merged else None))
    schema = T.StructType([
        T.StructField("column", T.StringType(), False),
        T.StructField("years", T.ArrayType(T.IntegerType(), False), False),
        T.StructField("types", T.ArrayType(T.StringType(), False), False),
        T.StructField("kept", T.BooleanType(), False),
        T.StructField("merged_type", T.StringType(), True),
    ])
    return spark.createDataFrame(rows, schema)
