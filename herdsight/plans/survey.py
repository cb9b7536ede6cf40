"""Survey jobs: each takes a session and the folder holding the tables and
returns a lazy DataFrame (statistics that a plan needs, such as means or
fences, are fitted on the way).  These are the jobs a data team schedules;
their building blocks live in `herdsight.operators`.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from herdsight.functions.columns import col, death_columns, sql_type_name, value_or_null
from herdsight.operators import clean as C
from herdsight.operators import fieldwork as FW
from herdsight.operators import oddness as O
from herdsight.operators import profile as P
from herdsight.operators import quality as QA
from herdsight.operators import reports as R
from herdsight.schema import AREA, DISTRICT, ID_COLUMNS, LABEL, PERIOD
from herdsight.sources import extracts as X
from herdsight.sources import sinks

KEY = "interview_key"
MILK_AND_HERD = ("qty_prod_milk", "qty_consumed_milk", "qty_processed_milk", "qty_sold_milk", "milching_jersey_cross", "milching_jersey_pure")
MILK_BY_PLACE = (DISTRICT, PERIOD) + R.MILK_MEASURES


def merged(spark: SparkSession, base_dir: str) -> DataFrame:
    """The merged table of the yearly extracts under base_dir."""
    return X.merge_yearly_extracts(spark, base_dir)


def survey(spark: SparkSession, base_dir: str) -> DataFrame:
    """The merged table with '.' replaced by '_' in column names."""
    return C.sanitize_names(merged(spark, base_dir))


def cleaned(spark: SparkSession, base_dir: str, columns=None) -> DataFrame:
    """The cleaned table, or some of its columns; means are fitted for these alone."""
    table = survey(spark, base_dir)
    return C.clean_survey_table(table if columns is None else table.select(*[col(c) for c in columns]))


def training(spark: SparkSession, base_dir: str, columns=None) -> DataFrame:
    """The training table, or some of its columns; fences are fitted for these alone."""
    return C.prepare_training_table(cleaned(spark, base_dir, columns))


# ---------------------------------------------------------------- merge and schema

def schema_drift_report(spark, base_dir):
    return X.schema_drift_report(spark, base_dir)


def sanitize_column_names(spark, base_dir):
    names = merged(spark, base_dir).columns
    pairs = C.sanitized_names(names)
    rows = [(i + 1, o, n) for i, (o, n) in enumerate(pairs)]
    return spark.createDataFrame(rows, "position int, original string, sanitized string")


def role_of(name: str, dtype: T.DataType) -> str:
    from herdsight.functions.columns import is_numeric
    if name in ID_COLUMNS:
        return "id"
    if name == PERIOD:
        return "period"
    if name == LABEL:
        return "label"
    if isinstance(dtype, T.StringType):
        return "category"
    if is_numeric(dtype):
        return "measure"
    return "other"


def column_roles(spark, base_dir):
    df = survey(spark, base_dir)
    rows = [(i + 1, f.name, sql_type_name(f.dataType), role_of(f.name, f.dataType))
            for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column string, sql_type string, role string")


def table_shape(spark, base_dir):
    return P.table_shape(merged(spark, base_dir))


# ---------------------------------------------------------------- profiles

def null_profile(spark, base_dir):
    return P.null_profile(survey(spark, base_dir))


def empty_columns(spark, base_dir):
    return P.empty_columns(survey(spark, base_dir))


def column_means(spark, base_dir):
    return P.column_means(survey(spark, base_dir))


def column_quartiles(spark, base_dir):
    return P.quartile_table(survey(spark, base_dir))


def approx_quartiles(spark, base_dir, relative_error: float = 0.01):
    return P.quartile_table(survey(spark, base_dir), relative_error=relative_error)


def iqr_fences(spark, base_dir):
    return P.fence_table(survey(spark, base_dir))


def outlier_summary(spark, base_dir):
    return P.outlier_summary(survey(spark, base_dir))


def approx_outlier_summary(spark, base_dir, relative_error: float = 0.01):
    return P.outlier_summary(survey(spark, base_dir), relative_error=relative_error)


def outlier_recheck(spark, base_dir):
    train = training(spark, base_dir)
    return P.outlier_summary(train, C.training_measures(train))


def outlier_rows(spark, base_dir, column: str = "qty_prod_milk"):
    df = survey(spark, base_dir)
    f = P.fitted_fences(df, [column])
    if column not in f:
        return df.where(F.lit(False)).select(col(KEY), col(PERIOD), col(column))
    return (df.where(P.outside_fences(df, column, f[column]["lower"], f[column]["upper"]))
              .select(col(KEY), col(PERIOD), col(column)))


def odd_answer_combinations(spark, base_dir, columns=MILK_AND_HERD):
    """Every household's distance from the usual combination of milk and herd answers.

    Rows without all the answers are left out.  Values are clamped to their fences first, so that no
    single extreme one decides.
    """
    df = survey(spark, base_dir)
    values = [value_or_null(c, df.schema[c].dataType) for c in columns]
    complete = df.where(reduce(and_, [v.isNotNull() for v in values]))
    return O.mahalanobis(C.winsorize(complete, columns, P.fitted_fences(df, columns)), columns).select(col(KEY), col(PERIOD), "oddness")


def remove_outliers_sequential(spark, base_dir):
    """Per measure in table order (year last), drop rows outside fences refitted on the survivors."""
    df = survey(spark, base_dir)
    measures = [c for c in P.measure_columns(df) if c != PERIOD] + [PERIOD]

    def store(rows: DataFrame) -> DataFrame:
        return spark.read.schema(rows.schema).parquet(sinks.write_table(rows, sinks.new_folder(spark, base_dir, "surviving-rows")))

    left = within_fences_in_turn(df.select(col(KEY), *[col(c) for c in measures]), measures, store)
    return left.select(col(KEY), col(PERIOD), col("qty_prod_milk"), col("qty_sold_milk"))


def within_fences_in_turn(df: DataFrame, measures: list[str], store=lambda rows: rows, store_every: int = 8) -> DataFrame:
    """Rows that lie within every measure's fences, each fitted on the rows left by those before it.

    NULL lies within no fences, nor does NaN, which Spark orders above all numbers.  Fitted fences are
    numbers, so the rows left are one filter.  After store_every measures they are stored, which keeps
    the filter short and spares later steps the rows that are gone.
    """
    within = F.lit(True)
    for i, c in enumerate(measures, 1):
        fence = P.fitted_fences(df.where(within).select(col(c)), [c]).get(c)
        if fence:
            within &= col(c).cast("double").between(fence["lower"], fence["upper"])
        if i % store_every == 0:
            df, within = store(df.where(within)), F.lit(True)
    return df.where(within)


def yearly_extract_profile(spark, base_dir):
    return QA.yearly_extract_profile(X.read_extracts(spark, base_dir))


def duplicate_interviews(spark, base_dir):
    return QA.duplicate_interviews(merged(spark, base_dir))


def late_interviews(spark, base_dir):
    return QA.late_interviews(merged(spark, base_dir))


def missing_district_rows(spark, base_dir):
    return QA.missing_value_rows(merged(spark, base_dir), DISTRICT)


def sorted_panel(spark, base_dir):
    return QA.sorted_panel(merged(spark, base_dir))


# ---------------------------------------------------------------- cleaning steps

def _ids(df):
    return [col(KEY), col(PERIOD)]


def fill_categorical_unknown(spark, base_dir):
    df = survey(spark, base_dir)
    cats = C.category_columns(df)
    return C.fill_categorical(df, cats).select(*_ids(df), *[col(c) for c in cats])


def mask_numeric_categories(spark, base_dir):
    df = survey(spark, base_dir)
    cats = C.category_columns(df)
    return C.mask_numeric_strings(df, cats).select(*_ids(df), *[col(c) for c in cats])


def canonicalize_districts(spark, base_dir):
    df = merged(spark, base_dir)
    return C.canonicalize_values(df).select(*_ids(df), col(DISTRICT))


def enforce_area_domain(spark, base_dir):
    df = merged(spark, base_dir)
    return C.enforce_domain(df).select(*_ids(df), col("area"))


def impute_column_means(spark, base_dir):
    df = survey(spark, base_dir)
    measures = P.measure_columns(df)
    out = C.impute_mean(df, measures)
    return out.select(*_ids(df), *[col(c) for c in measures if c != PERIOD])


def round_measures(spark, base_dir):
    df = survey(spark, base_dir)
    measures = P.measure_columns(df)
    out = C.round_numeric(df, measures)
    return out.select(*_ids(df), *[col(c) for c in measures if c != PERIOD])


def winsorize_measures(spark, base_dir):
    df = survey(spark, base_dir)
    measures = P.measure_columns(df, exclude=(PERIOD,))
    out = C.winsorize(df, measures)
    return out.select(*_ids(df), *[col(c) for c in measures])


def distinct_districts_raw(spark, base_dir):
    df = merged(spark, base_dir)
    d = C.unknown_if_numeric(C.unknown_if_missing(col(DISTRICT)))
    return df.select(d.alias(DISTRICT)).distinct()


def category_options(spark, base_dir):
    return R.category_options(cleaned(spark, base_dir, [DISTRICT]), DISTRICT)


def unlisted_districts(spark, base_dir):
    districts = X.read_table(spark, base_dir, "districts")
    return R.unlisted_values(cleaned(spark, base_dir, [DISTRICT]), districts)


def suggest_district_respellings(spark, base_dir):
    """For every unlisted district spelling of the cleaned table, the listed district nearest to it."""
    return R.suggest_spellings(unlisted_districts(spark, base_dir), X.read_table(spark, base_dir, "districts"))


# ---------------------------------------------------------------- reports

def milk_production_vs_sale(spark, base_dir):
    return R.production_vs_sale(cleaned(spark, base_dir, MILK_BY_PLACE))


def _cleaned_deaths(spark, base_dir):
    return cleaned(spark, base_dir, [DISTRICT, PERIOD, *death_columns(survey(spark, base_dir))])


def deaths_by_year(spark, base_dir):
    return R.deaths_by_year(_cleaned_deaths(spark, base_dir))


def deaths_by_year_for_district(spark, base_dir, district: str = "Thimphu"):
    return R.deaths_by_year(_cleaned_deaths(spark, base_dir), district)


def deaths_heatmap(spark, base_dir):
    return R.deaths_heatmap(_cleaned_deaths(spark, base_dir))


def death_counts_long(spark, base_dir):
    return R.death_counts_long(merged(spark, base_dir))


def death_rate_by_district_year(spark, base_dir):
    return R.death_rate_by_district_year(merged(spark, base_dir))


def mean_milk_by_ai_service(spark, base_dir):
    answer, measure = "ai_services_used", "qty_prod_milk"
    return R.mean_by_category(cleaned(spark, base_dir, [answer, measure]), answer, measure)


def yearly_milk_trend(spark, base_dir):
    return R.yearly_trend(cleaned(spark, base_dir, MILK_BY_PLACE))


def yearly_milk_trend_winsorized(spark, base_dir):
    return R.yearly_trend(training(spark, base_dir, MILK_BY_PLACE))


def ai_service_effect(spark, base_dir):
    """Per district, how much more milk households with insemination services produce than comparable ones without."""
    herd = ["milching_jersey_cross", "milching_jersey_pure", "milching_doethra"]
    answer, measure = "ai_services_used", "qty_prod_milk"
    clean = C.winsorize(cleaned(spark, base_dir, [answer, measure, DISTRICT, PERIOD, AREA, *herd]), [measure])
    return R.matched_difference(clean, answer, measure, DISTRICT, [PERIOD, AREA, *herd])


def district_year_panel(spark, base_dir):
    return R.district_year_panel(cleaned(spark, base_dir, MILK_BY_PLACE))


# ---------------------------------------------------------------- fieldwork quality

def district_year_outlier_share(spark, base_dir, column: str = "qty_prod_milk"):
    """Share of each district's and round's households whose raw value lies outside
    the whole-table fences of `column`: where entry errors cluster.

    Districts are cleaned with the category rules (missing and digit-only
    names become 'unknown', old spellings are respelled); the measure is the
    raw value, before mean filling or clamping.
    """
    df = C.clean_categories(survey(spark, base_dir))
    return FW.outlier_share(df, column).orderBy(DISTRICT, PERIOD)


def milk_balance_check(spark, base_dir):
    """Per cleaned district and round, households whose milk sold, consumed and processed
    add up to more than they produced: answers that contradict each other, measured on
    the raw values."""
    df = C.clean_categories(survey(spark, base_dir))
    return FW.milk_balance(df).orderBy(DISTRICT, PERIOD)


def assignment_load_report(spark, base_dir):
    """Interviews per fieldwork assignment and round, flagging outsized assignments."""
    return FW.assignment_load(survey(spark, base_dir))
