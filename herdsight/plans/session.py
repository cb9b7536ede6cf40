"""Fitted models that several jobs of one session share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

from herdsight.sources import extracts as X
from herdsight.sources import sinks

_FITTED: dict[tuple, tuple[str, tuple]] = {}


def once(spark: SparkSession, base_dir: str, name: tuple, fit: Callable[[], tuple]) -> tuple:
    """What fit returns, kept for the session until one of the extracts changes."""
    key = (spark.sparkContext.applicationId, base_dir, *name)
    version = sinks.version(spark, [X.extract_path(base_dir, y) for y in X.survey_years(spark, base_dir)])
    if key not in _FITTED or _FITTED[key][0] != version:
        _FITTED[key] = version, fit()
    return _FITTED[key][1]
