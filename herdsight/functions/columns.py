"""Column expressions shared by the cleaning, profiling and report jobs.

All helpers return built-in Spark expressions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from herdsight.schema import DEATH_PREFIX, MISSING_TOKENS

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)
INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FRACTIONAL_TYPES = (T.FloatType, T.DoubleType)

# A category made only of digits and dots is a data-entry slip.  \z anchors at
# the very end: '$' would also match before a trailing newline, masking '12\n'.
NUMERIC_SLIP_PATTERN = r"^[0-9.]+\z"


def col(name: str) -> Column:
    """Reference a column by literal name, whatever punctuation it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def is_integral(dtype: T.DataType) -> bool:
    return isinstance(dtype, INTEGRAL_TYPES)


def value_or_null(name: str, dtype: T.DataType) -> Column:
    """The column with NaN turned into NULL, for statistics that skip both."""
    c = col(name)
    if isinstance(dtype, FRACTIONAL_TYPES):
        return F.when(F.isnan(c), F.lit(None).cast(dtype)).otherwise(c)
    return c


def is_missing(name: str, dtype: T.DataType) -> Column:
    """NULL, '' or exactly 'null' for text; NULL or NaN for numbers; NULL otherwise.

    The tokens are compared on text columns only: comparing a number with ''
    would fail under ANSI casting rules.
    """
    c = col(name)
    if isinstance(dtype, T.StringType):
        return c.isNull() | c.isin(*MISSING_TOKENS)
    if isinstance(dtype, FRACTIONAL_TYPES):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def string_columns(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields
            if is_numeric(f.dataType) and f.name not in exclude]


def death_columns(df: DataFrame) -> list[str]:
    """Numeric columns named no_death_<animal>; a text column of that family is not one."""
    return [f.name for f in df.schema.fields
            if f.name.startswith(DEATH_PREFIX) and is_numeric(f.dataType)]


def tidy_animal_label(c: Column) -> Column:
    """Readable animal label: remove every 'no_death_', then turn every '_' into a space."""
    return F.replace(F.replace(c, F.lit(DEATH_PREFIX), F.lit("")), F.lit("_"), F.lit(" "))


def sql_type_name(dtype: T.DataType) -> str:
    """SQL type name as written in reports: int, bigint, double, string, timestamp_ntz, ..."""
    return dtype.simpleString()
