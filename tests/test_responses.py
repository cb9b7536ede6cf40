"""Mean predictions under changed inputs, against changing the inputs one at a time."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from herdsight.operators import regression
from herdsight.plans import models


def test_milk_sold_follows_milk_produced(spark, small_dir):
    got = models.milk_sale_responses(spark, small_dir).collect()
    produced = sorted((r.amount, r.mean_prediction) for r in got if r.feature == "qty_prod_milk")
    assert len({r.feature for r in got}) == 5 and produced[0][1] < produced[-1][1]
    assert all((r.answer is None) != (r.amount is None) for r in got)
    model, _, test = models.holdout(spark, small_dir, models.BOOSTED, 2024)
    predict = regression.split_at_indexes(model)[1]
    amount, mean = produced[len(produced) // 2]
    assert predict.transform(test.withColumn("qty_prod_milk", F.lit(amount))).agg(F.avg("prediction")).first()[0] == pytest.approx(mean)
