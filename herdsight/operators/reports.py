"""Grouped reports over the cleaned survey table.

Reports always aggregate before they reshape: death counts are summed per
group in the wide layout (one partial aggregate per task), and only the
small aggregated result is unpivoted into long form.  Group keys that are
NULL are dropped and a sum over no values is 0, which is what a chart of the
report expects.  Double sums go through DECIMAL so that the result does not
depend on the order in which partitions are added.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from herdsight.functions.columns import col, death_columns, tidy_animal_label
from herdsight.schema import DISTRICT, PERIOD, UNKNOWN

MILK_MEASURES = ("qty_prod_milk", "qty_sold_milk", "qty_consumed_milk")
# Precise enough for sums of two- and three-place values over 10^12 rows.
SUM_DECIMAL = T.DecimalType(38, 6)


def exact_sum(c: Column) -> Column:
    """Order-independent sum of a double column, 0 over no values."""
    return F.coalesce(F.sum(c.cast(SUM_DECIMAL)).cast(T.DoubleType()), F.lit(0.0))


def production_vs_sale(clean: DataFrame) -> DataFrame:
    """Scatter data, one row per household: district, year, produced, sold, consumed."""
    return clean.select(col(DISTRICT), col(PERIOD), *[col(m) for m in MILK_MEASURES])


def filter_optional(df: DataFrame, name: str, value: str | None, all_value: str = "All") -> DataFrame:
    """Equality filter that `None` or the value 'All' turns off."""
    if value is None or value == all_value:
        return df
    return df.where(col(name) == F.lit(value))


def _sum_deaths(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    deaths = death_columns(df)
    keep = F.lit(True)
    for k in keys:
        keep = keep & col(k).isNotNull()
    agg = (df.where(keep)
             .groupBy(*[col(k) for k in keys])
             .agg(*[F.coalesce(F.sum(col(d).cast("bigint")), F.lit(0)).alias(d) for d in deaths]))
    return agg, deaths


def _unpivot(df: DataFrame, ids: list[str], columns: list[str], var: str, value: str) -> DataFrame:
    return df.unpivot([col(i) for i in ids], [col(c) for c in columns], var, value)


def deaths_by_year(clean: DataFrame, district: str | None = None) -> DataFrame:
    """(year, animal, deaths): deaths per year and animal, optionally in one district."""
    kept = filter_optional(clean, DISTRICT, district)
    agg, deaths = _sum_deaths(kept, [PERIOD])
    long = _unpivot(agg, [PERIOD], deaths, "column", "deaths")
    return (long.withColumn("animal", tidy_animal_label(F.col("column")))
                .groupBy(PERIOD, "animal")
                .agg(F.sum("deaths").cast("bigint").alias("deaths")))


def deaths_heatmap(clean: DataFrame) -> DataFrame:
    """(dzongkhag, livestock_type, deaths) per district and death column, long form."""
    agg, deaths = _sum_deaths(clean, [DISTRICT])
    long = _unpivot(agg, [DISTRICT], deaths, "livestock_type", "deaths")
    return long.select(DISTRICT, "livestock_type", F.col("deaths").cast("bigint").alias("deaths"))


def death_counts_long(merged: DataFrame, ids=("interview_key", PERIOD, DISTRICT)) -> DataFrame:
    """One row per household and death column, NULL counts kept."""
    deaths = death_columns(merged)
    narrowed = merged.select(*[col(i) for i in ids], *[col(d).cast("bigint").alias(d) for d in deaths])
    return _unpivot(narrowed, list(ids), deaths, "animal", "deaths")


def death_rate_by_district_year(merged: DataFrame) -> DataFrame:
    """Per (district, year): rows, rows reporting any death count, rows with a death, share."""
    deaths = death_columns(merged)
    reporting = F.greatest(*[col(d).isNotNull() for d in deaths]) if deaths else F.lit(False)
    with_death = (F.coalesce(F.greatest(*[col(d) > 0 for d in deaths]), F.lit(False))
                  if deaths else F.lit(False))
    out = (merged.where(col(DISTRICT).isNotNull())
                 .groupBy(col(DISTRICT), col(PERIOD))
                 .agg(F.count("*").cast("bigint").alias("n_rows"),
                      F.count_if(reporting).cast("bigint").alias("n_reporting"),
                      F.count_if(with_death).cast("bigint").alias("n_with_death")))
    return out.withColumn("share", F.when(F.col("n_reporting") > 0,
                                          F.col("n_with_death") / F.col("n_reporting")))


def mean_by_category(clean: DataFrame, key: str = "ai_services_used",
                     measure: str = "qty_prod_milk") -> DataFrame:
    """(answer, mean_<measure>) per exact value of key; NULL keys are dropped."""
    return (clean.where(col(key).isNotNull())
                 .groupBy(col(key).alias("answer"))
                 .agg(F.avg(col(measure)).cast("double").alias(f"mean_{measure}")))


def yearly_trend(df: DataFrame, measures=MILK_MEASURES) -> DataFrame:
    """(year, sums of measures) per year."""
    return (df.where(col(PERIOD).isNotNull())
              .groupBy(col(PERIOD))
              .agg(*[exact_sum(col(m)).alias(m) for m in measures]))


def district_year_panel(clean: DataFrame, measures=MILK_MEASURES) -> DataFrame:
    """(dzongkhag, year, n_rows, sums of measures) per district and year."""
    return (clean.where(col(DISTRICT).isNotNull() & col(PERIOD).isNotNull())
                 .groupBy(col(DISTRICT), col(PERIOD))
                 .agg(F.count("*").cast("bigint").alias("n_rows"),
                      *[exact_sum(col(m)).alias(m) for m in measures]))


def matched_difference(clean: DataFrame, answer: str, measure: str, place: str, alike: list[str]) -> DataFrame:
    """(place, n_yes, n_matched, plain_difference, difference) of a measure between 'Yes' and 'No' rows.

    `difference` compares each 'Yes' row with the mean of the 'No' rows that agree with it in place and
    in the columns alike; those without such a row are not matched.  Groups of comparable rows are
    summed first, so no row meets another.
    """
    yes, no = col(answer) == "Yes", col(answer) == "No"
    value = col(measure).cast(SUM_DECIMAL)
    groups = clean.where(yes | no).groupBy(col(place), *[col(c) for c in alike]).agg(
        F.count_if(yes).alias("yes"), F.count_if(no).alias("no"), F.sum(F.when(yes, value)).alias("yes_sum"), F.sum(F.when(no, value)).alias("no_sum"))
    matched = (F.col("yes") > 0) & (F.col("no") > 0)
    gap = F.when(matched, F.col("yes_sum").cast("double") - F.col("yes") * (F.col("no_sum").cast("double") / F.nullif("no", F.lit(0))))
    n_matched = F.sum(F.when(matched, F.col("yes")).otherwise(0))

    def mean(part: str) -> Column:
        return F.sum(f"{part}_sum").cast("double") / F.nullif(F.sum(part), F.lit(0))

    return groups.groupBy(col(place)).agg(F.sum("yes").alias("n_yes"), n_matched.alias("n_matched"), (mean("yes") - mean("no")).alias("plain_difference"),
                                          (F.sum(gap) / F.nullif(n_matched, F.lit(0))).alias("difference"))


def report_cube(clean: DataFrame, answer: str = "ai_services_used", measures=MILK_MEASURES) -> DataFrame:
    """Sums of deaths and milk per district, year and answer: one scan that serves all grouped reports."""
    deaths = death_columns(clean)
    return clean.groupBy(col(DISTRICT), col(PERIOD), col(answer).alias("answer")).agg(
        *[F.coalesce(F.sum(col(d).cast("bigint")), F.lit(0)).alias(d) for d in deaths],
        *[F.sum(col(m).cast(SUM_DECIMAL)).alias(m) for m in measures], F.count(col(measures[0])).alias("_n"))


def report_rows(cube: DataFrame, measures=MILK_MEASURES) -> DataFrame:
    """(report, dzongkhag, year, series, value) of the grouped reports, from their cube.

    `deaths_by_year` comes for all districts together (a NULL district) and for each one.
    """
    deaths = death_columns(cube)

    def rows(report: str, figures: DataFrame, district: Column, year: Column, series: Column, value: Column) -> DataFrame:
        return figures.select(F.lit(report).alias("report"), district.cast("string").alias(DISTRICT), year.cast("int").alias(PERIOD),
                              series.alias("series"), value.cast("double").alias("value"))

    def long(columns: list[str], *keys: str) -> DataFrame:
        sums = cube.where(reduce(and_, [col(k).isNotNull() for k in keys])).groupBy(*[col(k) for k in keys]).agg(*[F.coalesce(F.sum(col(c)), F.lit(0)).alias(c) for c in columns])
        return _unpivot(sums, list(keys), columns, "series", "value")

    everywhere, always = F.lit(None), F.lit(None)
    animal, value = tidy_animal_label(F.col("series")), F.sum("value")
    yearly = long(deaths, PERIOD).groupBy(col(PERIOD), animal.alias("series")).agg(value.alias("value"))
    local = long(deaths, DISTRICT, PERIOD).groupBy(col(DISTRICT), col(PERIOD), animal.alias("series")).agg(value.alias("value"))
    means = cube.where("answer is not null").groupBy("answer").agg((F.sum(measures[0]).cast("double") / F.nullif(F.sum("_n"), F.lit(0))).alias("value"))
    plain = F.col("series"), F.col("value")
    return reduce(DataFrame.unionByName, [
        rows("deaths_by_year", yearly, everywhere, col(PERIOD), *plain),
        rows("deaths_by_year", local, col(DISTRICT), col(PERIOD), *plain),
        rows("deaths_heatmap", long(deaths, DISTRICT), col(DISTRICT), always, *plain),
        rows("mean_milk_by_ai_service", means, everywhere, always, F.col("answer"), F.col("value")),
        rows("yearly_milk_trend", long(list(measures), PERIOD), everywhere, col(PERIOD), *plain)])


def distinct_values(df: DataFrame, name: str) -> DataFrame:
    return df.select(col(name)).distinct()


def category_options(df: DataFrame, name: str = DISTRICT) -> DataFrame:
    """(position, value): sorted distinct non-null values, binary order.

    The distinct values are few, so numbering them with a window over the
    already-aggregated result costs nothing.
    """
    from pyspark.sql import Window

    vals = df.where(col(name).isNotNull()).select(col(name)).distinct()
    w = Window.orderBy(F.col(name))
    return vals.select(F.row_number().over(w).cast("int").alias("position"), F.col(name))


def unlisted_values(df: DataFrame, listed: DataFrame, name: str = DISTRICT,
                    listed_name: str = "district_name") -> DataFrame:
    """(value, n_rows) for values neither listed nor 'unknown'."""
    counts = (df.where(col(name).isNotNull() & (col(name) != F.lit(UNKNOWN)))
                .groupBy(col(name)).agg(F.count("*").cast("bigint").alias("n_rows")))
    names = listed.select(F.col(listed_name).alias("_listed")).distinct()
    return (counts.join(F.broadcast(names), counts[name] == names["_listed"], "left_anti"))


def suggest_spellings(unlisted: DataFrame, listed: DataFrame, name: str = DISTRICT,
                      listed_name: str = "district_name", variants: str = "alt_spellings") -> DataFrame:
    """(value, n_rows, suggestion, distance): the listed name nearest to each unlisted value.

    Values, listed names and their known variants are compared in lower case,
    without white space around them, by edit distance; ties go to the first name.
    The spellings of the fixed list are one array, so each value stays one row.
    """
    spellings = F.concat(F.array(listed_name), F.coalesce(F.col(variants), F.array().cast("array<string>")))
    known = (listed.select(F.col(listed_name).alias("name"), F.explode(spellings).alias("spelling"))
                   .where("name is not null and spelling is not null")
                   .agg(F.collect_set(F.struct("name", _bare(F.col("spelling")).alias("spelling"))).alias("known")))
    nearest = F.array_min(F.transform("known", lambda k: F.struct(
        F.levenshtein(_bare(col(name)), k["spelling"]).alias("distance"), k["name"].alias("name"))))
    return (unlisted.withColumn("known", known.scalar()).withColumn("nearest", nearest)
                    .select(col(name), "n_rows", F.col("nearest.name").alias("suggestion"), F.col("nearest.distance").alias("distance")))


def _bare(text: Column) -> Column:
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+\z", ""))

