"""Prediction-form requests: validation, input profile and scoring.

A request is valid when every measure is NULL or a number of at least 0
(NaN is invalid) and every category is NULL or exactly one listed value.
Validation is a projection of built-in expressions: the names of the
violating fields are gathered with `array_compact(array(when(...)))`, so it
runs inside whole-stage code generation at any volume.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from herdsight.functions.columns import col
from herdsight.schema import (
    ANSWER_VALUES, ANSWERS, AREA, AREA_VALUES, DISTRICT, FORM_CATEGORIES, UNKNOWN)

REQUEST_ID = "request_id"
RECEIVED_AT = "received_at"


def request_measures(requests: DataFrame) -> list[str]:
    """The double columns of a request table: the form's measures."""
    return [f.name for f in requests.schema.fields if isinstance(f.dataType, T.DoubleType)]


def category_domains(district_names: list[str]) -> dict[str, list[str]]:
    domains = {DISTRICT: list(district_names) + [UNKNOWN], AREA: list(AREA_VALUES)}
    for a in ANSWERS:
        domains[a] = list(ANSWER_VALUES)
    return domains


def listed_districts(districts: DataFrame, name: str = "district_name") -> list[str]:
    """The district list is a fixed reference table of 20 names."""
    return sorted(r[0] for r in districts.select(name).distinct().collect())


def measure_invalid(c: Column) -> Column:
    return c.isNotNull() & (F.isnan(c) | (c < F.lit(0.0)))


def category_invalid(c: Column, allowed: list[str]) -> Column:
    return c.isNotNull() & ~c.isin(*allowed)


def field_violations(requests: DataFrame, domains: dict[str, list[str]]) -> dict[str, Column]:
    out = {m: measure_invalid(col(m)) for m in request_measures(requests)}
    for c in FORM_CATEGORIES:
        if c in requests.columns:
            out[c] = category_invalid(col(c), domains[c])
    return out


def with_errors(requests: DataFrame, domains: dict[str, list[str]]) -> DataFrame:
    """Add `errors`: sorted names of violating fields, empty when the request is valid."""
    checks = field_violations(requests, domains)
    names = sorted(checks)
    errors = F.array_compact(F.array(*[F.when(checks[n], F.lit(n)) for n in names]))
    return requests.withColumn("errors", errors)


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id; redelivered copies are identical."""
    return requests.dropDuplicates([REQUEST_ID])


def validate_requests(requests: DataFrame, domains: dict[str, list[str]]) -> DataFrame:
    out = with_errors(distinct_requests(requests), domains)
    return out.select(REQUEST_ID, "errors", (F.size("errors") == 0).alias("valid"))


def request_input_profile(requests: DataFrame, domains: dict[str, list[str]]) -> DataFrame:
    """(field, n_requests, n_absent, n_invalid) per form field, one pass."""
    reqs = distinct_requests(requests)
    checks = field_violations(reqs, domains)
    fields = request_measures(reqs) + [c for c in FORM_CATEGORIES if c in reqs.columns]
    agg = reqs.agg(F.count("*").alias("n"),
                   *[e for i, f in enumerate(fields)
                     for e in (F.count_if(col(f).isNull()).alias(f"a{i}"),
                               F.count_if(checks[f]).alias(f"v{i}"))])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col("n").cast("bigint").alias("n_requests"),
                 F.col(f"a{i}").cast("bigint").alias("n_absent"),
                 F.col(f"v{i}").cast("bigint").alias("n_invalid"))
        for i, f in enumerate(fields)])))


def fill_request_defaults(requests: DataFrame, model_inputs: list[str]) -> DataFrame:
    """Absent measures become 0.0, absent categories 'unknown', assignment_id 0.

    Inputs the request table lacks altogether are added with the same defaults.
    """
    exprs = {}
    for name in model_inputs:
        if name in FORM_CATEGORIES:
            base = col(name) if name in requests.columns else F.lit(None).cast("string")
            exprs[name] = F.coalesce(base, F.lit(UNKNOWN))
        else:
            base = col(name).cast("double") if name in requests.columns else F.lit(None).cast("double")
            exprs[name] = F.coalesce(base, F.lit(0.0))
    exprs["assignment_id"] = F.lit(0).cast("bigint")
    return requests.withColumns(exprs)


def score_requests(requests: DataFrame, model: PipelineModel, model_inputs: list[str],
                   domains: dict[str, list[str]], keep=(REQUEST_ID,)) -> DataFrame:
    """(keep..., errors, prediction): the model's litres sold for valid requests, NULL otherwise."""
    checked = with_errors(requests, domains)
    filled = fill_request_defaults(checked, model_inputs)
    scored = model.transform(filled)
    pred = F.when(F.size("errors") == 0, F.col("prediction")).cast("double")
    return scored.select(*[col(k) for k in keep], "errors", pred.alias("prediction"))
