"""Stored tables that follow new survey rounds: interviews, report figures, running fences and the training table."""

import math

import numpy as np
import pytest
from herdsight.operators import quality as QA
from herdsight.plans import survey


def test_interviews_keep_only_undisputed_answers(spark):
    nan = float("nan")
    rows = [(1, "a", "x", 1.0, None), (1, "a", "null", nan, None), (1, "a", "x", 1.0, ""),
            (1, "b", "x", 1.0, "t"), (1, "b", "X", 2.0, "t"), (2, "a", "y", None, "null"), (2, None, "z", 0.0, "u"), (2, None, " z", 0.0, "u")]
    got = QA.consolidate(spark.createDataFrame(rows, "year int, k string, text string, n double, last string"), ["year", "k"])
    assert got.columns == ["year", "k", "n_rows", "disputed", "text", "n", "last"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted([
        (1, "a", 3, [], "x", 1.0, None), (1, "b", 2, ["n", "text"], None, None, "t"),
        (2, "a", 1, [], "y", None, None), (2, None, 2, ["text"], None, 0.0, "u")], key=repr)
