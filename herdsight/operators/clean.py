"""Cleaning of the merged survey table.

The recipe, in order:

1. `sanitize_names`: '.' becomes '_' in every column name (a collision fails).
2. `fill_categorical`: in every text column but the interview key, NULL,
   '' and 'null' become 'unknown'.
3. `mask_numeric_strings`: a text value made only of digits and dots is a
   data-entry slip and becomes 'unknown'.
4. `canonicalize_values`: the four old district spellings are respelt.
5. `enforce_domain`: an area outside Rural, Urban and unknown becomes unknown.
6. `impute_mean`: numeric gaps take the whole-table mean (truncated for
   integer columns).
7. `round_numeric`: fractional measures are rounded to two places.

Steps 1 to 7 give the cleaned table; `winsorize` then clamps each measure
but the year to its interquartile fences, giving the training table.  Each
step is a single projection of built-in expressions; fitted statistics
(means, fences) are computed in one aggregate pass and inlined as literals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from herdsight.functions.columns import (
    NUMERIC_SLIP_PATTERN, col, is_integral, is_missing, string_columns, value_or_null)
from herdsight.operators import profile
from herdsight.schema import (
    AREA, AREA_VALUES, DISTRICT, DISTRICT_RESPELLINGS, ID_COLUMNS, PERIOD, UNKNOWN)


class NameCollisionError(ValueError):
    """Two columns map to the same name after sanitizing."""


def sanitized_name(name: str) -> str:
    return name.replace(".", "_")


def sanitized_names(names) -> list[tuple[str, str]]:
    """(original, sanitized) pairs; raises NameCollisionError when two sanitized names agree."""
    pairs = [(n, sanitized_name(n)) for n in names]
    seen: dict[str, str] = {}
    for orig, new in pairs:
        if new in seen:
            raise NameCollisionError(
                f"columns {seen[new]!r} and {orig!r} both become {new!r} after sanitizing")
        seen[new] = orig
    return pairs


def sanitize_names(df: DataFrame) -> DataFrame:
    """Replace '.' with '_' in every column name."""
    pairs = sanitized_names(df.columns)
    if all(o == n for o, n in pairs):
        return df
    return df.toDF(*[n for _, n in pairs])


def category_columns(df: DataFrame) -> list[str]:
    """Text columns that are categories: every string column but the id columns."""
    return string_columns(df, exclude=ID_COLUMNS)


def unknown_if_missing(c: Column) -> Column:
    return F.when(c.isNull() | c.isin("", "null"), F.lit(UNKNOWN)).otherwise(c)


def unknown_if_numeric(c: Column) -> Column:
    return F.when(c.rlike(NUMERIC_SLIP_PATTERN), F.lit(UNKNOWN)).otherwise(c)


def fill_categorical(df: DataFrame, columns=None) -> DataFrame:
    """NULL, '' and exactly 'null' become 'unknown'; nothing is trimmed or case-folded."""
    columns = category_columns(df) if columns is None else [c for c in columns if c in df.columns]
    return df.withColumns({c: unknown_if_missing(col(c)) for c in columns}) if columns else df


def mask_numeric_strings(df: DataFrame, columns=None) -> DataFrame:
    """A value of only digits and dots ('12', '2.5', '1.2.3', '...') becomes 'unknown'."""
    columns = category_columns(df) if columns is None else [c for c in columns if c in df.columns]
    return df.withColumns({c: unknown_if_numeric(col(c)) for c in columns}) if columns else df


def respell(c: Column, mapping: dict[str, str]) -> Column:
    """Exact-match respelling; other values, NULL included, are kept."""
    out = None
    for old, new in mapping.items():
        out = (F.when(c == F.lit(old), F.lit(new)) if out is None
               else out.when(c == F.lit(old), F.lit(new)))
    return c if out is None else out.otherwise(c)


def canonicalize_values(df: DataFrame, name: str = DISTRICT,
                        mapping: dict[str, str] = DISTRICT_RESPELLINGS) -> DataFrame:
    if name not in df.columns:
        return df
    return df.withColumn(name, respell(col(name), mapping))


def in_domain(c: Column, allowed) -> Column:
    return F.when(c.isin(*allowed), c).otherwise(F.lit(UNKNOWN))


def enforce_domain(df: DataFrame, name: str = AREA, allowed=AREA_VALUES) -> DataFrame:
    """Values outside `allowed` (NULL included) become 'unknown'; an absent column is skipped."""
    if name not in df.columns:
        return df
    return df.withColumn(name, in_domain(col(name), allowed))


def impute_expr(df: DataFrame, name: str, mean: float | None) -> Column:
    """The value, or the mean where it is NULL or NaN; integer columns take the truncated mean."""
    dtype = df.schema[name].dataType
    if mean is None:
        return col(name)
    fill = F.lit(float(mean)).cast(dtype)
    return F.coalesce(value_or_null(name, dtype), fill).cast(dtype)


def impute_mean(df: DataFrame, columns=None, means: dict | None = None) -> DataFrame:
    """Fill numeric gaps with whole-table means (fitted here unless given)."""
    columns = profile.measure_columns(df) if columns is None else list(columns)
    if means is None:
        means = profile.means_dict(df, columns)
    cols = {c: impute_expr(df, c, means.get(c)) for c in columns
            if c in df.columns and means.get(c) is not None}
    return df.withColumns(cols) if cols else df


def round_expr(df: DataFrame, name: str, places: int = 2) -> Column:
    dtype = df.schema[name].dataType
    if is_integral(dtype):
        return col(name)
    return F.round(col(name), places).cast(dtype)


def round_numeric(df: DataFrame, columns=None, places: int = 2) -> DataFrame:
    """Round fractional measures to `places` (halves away from zero); integers are unchanged."""
    columns = profile.measure_columns(df) if columns is None else list(columns)
    cols = {c: round_expr(df, c, places) for c in columns
            if c in df.columns and not is_integral(df.schema[c].dataType)}
    return df.withColumns(cols) if cols else df


def clamp_expr(name: str, lower: float, upper: float) -> Column:
    """Clamp to [lower, upper] as a double; NULL stays NULL."""
    v = col(name).cast(T.DoubleType())
    return (F.when(v < F.lit(lower), F.lit(lower))
             .when(v > F.lit(upper), F.lit(upper))
             .otherwise(v))


def winsorize(df: DataFrame, columns=None, fences: dict | None = None,
              exclude=(PERIOD,), skip_zero_iqr: bool = False,
              relative_error: float = 0.0) -> DataFrame:
    """Clamp each measure to its IQR fences (fitted on df unless given); year is skipped.

    A column without values is left unchanged.  When q1 equals q3 the whole
    column is set to that value, unless skip_zero_iqr leaves it alone.
    """
    if columns is None:
        columns = profile.measure_columns(df, exclude=exclude)
    columns = [c for c in columns if c in df.columns and c not in exclude]
    if fences is None:
        fences = profile.fitted_fences(df, columns, relative_error)
    cols = {}
    for c in columns:
        f = fences.get(c)
        if f is None or (skip_zero_iqr and f["q1"] == f["q3"]):
            continue
        cols[c] = clamp_expr(c, f["lower"], f["upper"])
    return df.withColumns(cols) if cols else df


def clean_categories(df: DataFrame) -> DataFrame:
    """Steps 2 to 5 of the recipe: fill, mask, respell, enforce the area domain."""
    cats = category_columns(df)
    exprs = {}
    for c in cats:
        e = unknown_if_numeric(unknown_if_missing(col(c)))
        if c == DISTRICT:
            e = respell(e, DISTRICT_RESPELLINGS)
        if c == AREA:
            e = in_domain(e, AREA_VALUES)
        exprs[c] = e
    return df.withColumns(exprs) if exprs else df


def clean_survey_table(merged: DataFrame, means: dict | None = None) -> DataFrame:
    """The cleaned table: sanitized names, clean categories, mean-filled and rounded measures."""
    df = clean_categories(sanitize_names(merged))
    measures = profile.measure_columns(df)
    if means is None:
        means = profile.means_dict(df, measures)
    exprs = {}
    for c in measures:
        e_df = df
        dtype = e_df.schema[c].dataType
        mean = means.get(c)
        e = impute_expr(e_df, c, mean) if mean is not None else col(c)
        if not is_integral(dtype):
            e = F.round(e, 2).cast(dtype)
        exprs[c] = e
    return df.withColumns(exprs) if exprs else df


def training_measures(df: DataFrame) -> list[str]:
    """Measures that are winsorized for training: every measure but the year."""
    return profile.measure_columns(df, exclude=(PERIOD,))


def prepare_training_table(clean: DataFrame, fences: dict | None = None) -> DataFrame:
    """The training table: the cleaned table with every measure but the year clamped."""
    return winsorize(clean, training_measures(clean), fences)


def missing_rows(df: DataFrame, name: str) -> DataFrame:
    """Rows where the column is NULL, '' or exactly 'null' (strings) or NULL/NaN (numbers)."""
    return df.where(is_missing(name, df.schema[name].dataType))
