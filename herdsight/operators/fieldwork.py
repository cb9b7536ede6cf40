"""Fieldwork quality reports: where entry errors cluster, how interviews are
spread over assignments, and how late the prediction form's senders are.

Every report aggregates first, with partial aggregation on the map side, so a
district, assignment or day that holds a large share of the rows costs one
small partial record per task rather than one hot shuffle partition.  Only
the aggregated rows (one per group) are joined or reshaped afterwards.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdsight.functions.columns import col, value_or_null
from herdsight.operators import profile
from herdsight.operators.reports import exact_sum
from herdsight.schema import DISTRICT, PERIOD

ASSIGNMENT = "assignment_id"
# An assignment is flagged when it holds more than this share of its round.
OUTSIZED_SHARE = 0.05
# Quantiles of the arrival lag reported per day.
LAG_PROBS = (0.5, 0.9, 0.99)
# Rank-error bound of the lag quantiles: 1 / LAG_ACCURACY of the day's rows.
LAG_ACCURACY = 10000


# Milk uses that must not add up to more than the milk produced.
MILK_USES = ("qty_sold_milk", "qty_consumed_milk", "qty_processed_milk")
# Litres by which the uses may exceed production before a household is
# flagged: quantities are entered to two decimal places.
BALANCE_TOLERANCE = 0.01


def _share(part, whole):
    return F.when(whole > 0, part / whole)


def outlier_share(df: DataFrame, name: str, keys=(DISTRICT, PERIOD),
                  fences: dict | None = None) -> DataFrame:
    """Per group: rows, rows with a value of `name`, rows outside its fences, and their share.

    The fences are fitted once on the whole table (exact quartiles), so the
    shares of all groups are measured against the same yardstick.  The share
    is NULL for a group without any value of the column.
    """
    keys = list(keys)
    if fences is None:
        fences = profile.fitted_fences(df, [name])
    if name in fences:
        outside = profile.outside_fences(df, name, fences[name]["lower"], fences[name]["upper"])
    else:
        outside = F.lit(False)
    value = value_or_null(name, df.schema[name].dataType)
    agg = (df.groupBy(*[col(k) for k in keys])
             .agg(F.count(F.lit(1)).alias("n_rows"),
                  F.count(value).alias("n_values"),
                  F.count_if(outside).alias("n_outside")))
    return agg.withColumn("share", _share(F.col("n_outside"), F.col("n_values")))


def assignment_load(df: DataFrame, assignment: str = ASSIGNMENT, period: str = PERIOD,
                    outsized: float = OUTSIZED_SHARE) -> DataFrame:
    """Interviews per assignment and round, the round's total and the assignment's share.

    Rows without an assignment are counted as their own group (NULL key), so
    the shares of a round add up to one.  The per-round totals are a second
    aggregate of the per-assignment counts: one row per round, joined back
    without touching the interview rows again.
    """
    per = df.groupBy(col(period).alias(period), col(assignment).alias(assignment)).agg(
        F.count(F.lit(1)).alias("n_interviews"),
        F.count_distinct(col("interview_key")).alias("n_keys"))
    totals = per.groupBy(period).agg(F.sum("n_interviews").alias("n_round"))
    out = per.join(totals, on=period)
    share = F.col("n_interviews") / F.col("n_round")
    return out.select(period, assignment, "n_interviews", "n_keys", "n_round",
                      share.alias("share"), (share > F.lit(outsized)).alias("outsized"))


def arrival_lag_profile(requests: DataFrame, received: str = "received_at",
                        submitted: str = "submitted_at", probs=LAG_PROBS,
                        accuracy: int = LAG_ACCURACY) -> DataFrame:
    """Per arrival day: deliveries, those with a device time, late ones, and lag quantiles.

    The lag is arrival time minus device time in seconds; a negative lag
    (device clock ahead) is kept as it is, since telling clock drift from late
    sending is the point of the report.  A delivery counts as late when it
    lags by an hour or more.  Quantiles use a bounded sketch per day
    (`percentile_approx`), so a day holding a third of all deliveries never
    buffers its values in one task.
    """
    # Subtracted without a zone: a clock change between the two times adds nothing.
    lag = (col(received) - col(submitted)).cast("interval second").cast("decimal(18,6)").cast("double")
    df = requests.select(F.to_date(col(received)).alias("day"), lag.alias("lag_seconds"))
    quantiles = F.percentile_approx("lag_seconds", list(probs), accuracy)
    agg = df.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count("lag_seconds").alias("n_timed"),
        F.count_if(F.col("lag_seconds") >= 3600).alias("n_late"),
        F.min("lag_seconds").alias("min_lag"),
        quantiles.alias("_q"),
        F.max("lag_seconds").alias("max_lag"))
    names = [f"p{int(round(p * 100))}_lag" for p in probs]
    return agg.select("day", "n_requests", "n_timed", "n_late", "min_lag",
                      *[F.col("_q")[i].alias(n) for i, n in enumerate(names)], "max_lag")


def milk_balance(df: DataFrame, produced: str = "qty_prod_milk", uses=MILK_USES,
                 keys=(DISTRICT, PERIOD), tolerance: float = BALANCE_TOLERANCE) -> DataFrame:
    """Per group: households whose reported uses of milk exceed what they produced.

    A row is checked when production and every use are present (NULL and NaN
    count as missing; no gap is filled, since a filled mean would invent
    imbalances).  It is over-reported when the uses add up to more than
    production plus `tolerance`.  excess_litres sums (uses - production) over
    the over-reported rows through DECIMAL, so it does not depend on how rows
    are partitioned; share is NULL for a group with no checked row.
    """
    keys = list(keys)
    p = value_or_null(produced, df.schema[produced].dataType).cast("double")
    u = [value_or_null(c, df.schema[c].dataType).cast("double") for c in uses]
    total = reduce(add, u)
    checked = reduce(lambda a, b: a & b, [v.isNotNull() for v in u], p.isNotNull())
    over = checked & (total > p + F.lit(tolerance))
    agg = (df.groupBy(*[col(k) for k in keys])
             .agg(F.count(F.lit(1)).alias("n_rows"),
                  F.count_if(checked).alias("n_checked"),
                  F.count_if(over).alias("n_over"),
                  exact_sum(F.when(over, total - p)).alias("excess_litres")))
    return agg.select(*[col(k) for k in keys], "n_rows", "n_checked", "n_over",
                      _share(F.col("n_over"), F.col("n_checked")).alias("share"),
                      "excess_litres")
