"""Feature, model and request jobs.

Training jobs fit one `PipelineModel` from the raw merged rows (cleaning
statistics included) and write their by-products (cleaned and winsorized tables, outlier reports,
a prediction listing, the feature list, the saved model) under a job folder.
Within one session a fitted model is reused by the jobs that report on it,
as long as the extracts stay the same.
"""

from __future__ import annotations

import math
from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdsight.functions.columns import col, value_or_null
from herdsight.operators import clean as C
from herdsight.operators import drift as D
from herdsight.operators import features as FE
from herdsight.operators import fieldwork as FW
from herdsight.operators import profile as P
from herdsight.operators import regression as RG
from herdsight.operators import requests as RQ
from herdsight.operators import resampling as RS
from herdsight.operators import responses as RP
from herdsight.operators import stages as ST
from herdsight.operators.lineage import cut_lineage, store_rows
from herdsight.plans import survey as S
from herdsight.plans.session import once
from herdsight.schema import AREA, DISTRICT, FORM_CATEGORIES, LABEL, PERIOD
from herdsight.sources import extracts as X
from herdsight.sources import sinks

KEY = "interview_key"
RAW_LABEL = "_raw_label"
FOREST, BOOSTED = "random_forest", "boosted_trees"


def _requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.read_table(spark, base_dir, "prediction_requests")


def _domains(spark: SparkSession, base_dir: str) -> dict:
    return RQ.category_domains(RQ.listed_districts(X.read_table(spark, base_dir, "districts")))


# ---------------------------------------------------------------- features

def category_vocabulary(spark, base_dir):
    return FE.vocabulary_table(S.cleaned(spark, base_dir, FORM_CATEGORIES))


def _indexed_requests(spark, base_dir):
    """The fitted vocabulary, and the distinct requests with its indexes."""
    vocab = FE.fit_vocabulary(S.cleaned(spark, base_dir, FORM_CATEGORIES))
    return vocab, vocab.transform(RQ.distinct_requests(_requests(spark, base_dir)))


def index_categories(spark, base_dir):
    _, out = _indexed_requests(spark, base_dir)
    return out.select(RQ.REQUEST_ID, *[F.col(FE.indexed_name(c)) for c in FORM_CATEGORIES])


def one_hot_keep(spark, base_dir):
    _, indexed = _indexed_requests(spark, base_dir)
    encoder = FE.one_hot_encoder(FORM_CATEGORIES, keep_unseen=True).fit(indexed)
    return FE.hot_slots(encoder.transform(indexed), RQ.REQUEST_ID)


def one_hot_default(spark, base_dir):
    vocab, indexed = _indexed_requests(spark, base_dir)
    sizes = {c: len(l) for c, l in zip(vocab.getInputCols(), vocab.labelsArray)}
    structs = []
    for c in FORM_CATEGORIES:
        k = sizes[c]
        idx = F.col(FE.indexed_name(c))
        structs.append(F.struct(F.lit(c).alias("column"), F.lit(k).cast("int").alias("width"),
                                F.when(idx < F.lit(k), idx).cast("int").alias("hot_slot")))
    return indexed.select(RQ.REQUEST_ID, F.inline(F.array(*structs)))


def one_hot_dense(spark, base_dir):
    """The 0/1 columns of district and area: a column holds as many ones as its value has rows."""
    slots = FE.dense_vocabulary(S.cleaned(spark, base_dir, [DISTRICT, AREA]), [DISTRICT, AREA])
    return slots.select("position", F.concat_ws("_", "column", "value").alias("name"), F.col("n_rows").alias("n_ones"))


def minmax_scale(spark, base_dir):
    clean = S.cleaned(spark, base_dir)
    scaled_cols = FE.numeric_features(clean)
    return FE.minmax_scale(clean, scaled_cols).select(
        col(KEY), col(PERIOD), *[col(c) for c in scaled_cols])


def assemble_features(spark, base_dir):
    train = S.training(spark, base_dir)
    numeric = FE.numeric_features(train)
    idx = FE.fit_vocabulary(train)
    indexed = idx.transform(train)
    ohe = FE.one_hot_encoder(FORM_CATEGORIES, keep_unseen=True).fit(indexed)
    assembled = FE.assembler(numeric).transform(ohe.transform(indexed))
    return assembled.select(col(KEY), col(PERIOD), col(LABEL).cast("double").alias("label"),
                            vector_to_array("features").alias("features"))


def feature_manifest(spark, base_dir):
    inputs = FE.model_inputs(S.survey(spark, base_dir))  # cleaning keeps names and order
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(inputs)],
                                 "position int, input string")


def regression_metrics(spark, base_dir):
    clean = S.cleaned(spark, base_dir, [LABEL, "qty_prod_milk", "qty_consumed_milk", "qty_processed_milk"])
    stand_in = F.greatest(F.lit(0.0), col("qty_prod_milk") - col("qty_consumed_milk")
                          - col("qty_processed_milk"))
    return RG.regression_metrics(clean.withColumn("prediction", stand_in))


# ---------------------------------------------------------------- requests

def validate_requests(spark, base_dir):
    return RQ.validate_requests(_requests(spark, base_dir), _domains(spark, base_dir))


def request_input_profile(spark, base_dir):
    return RQ.request_input_profile(_requests(spark, base_dir), _domains(spark, base_dir))


def request_latency_profile(spark, base_dir):
    """Per arrival day, how far the sender's device time lags arrival.

    Redelivered requests repeat identically, so each request id counts once
    (a shuffle on the id, which spreads evenly).  Late senders show as a long
    upper tail on a few days; clock drift shows as a shifted median or
    negative lags.
    """
    once = _requests(spark, base_dir).select("request_id", "received_at", "submitted_at") \
        .dropDuplicates(["request_id"])
    return FW.arrival_lag_profile(once).orderBy("day")


def request_drift_report(spark, base_dir):
    """Per form field, how far the values that requests hold lie from the survey's answers."""
    survey, reqs = S.survey(spark, base_dir), RQ.distinct_requests(_requests(spark, base_dir))
    numbers = [c for c in P.measure_columns(survey) if c in RQ.request_measures(reqs)]
    return (D.value_drift(survey, reqs, numbers, list(FORM_CATEGORIES))
             .select("field", F.col("n_left").alias("n_survey"), F.col("n_right").alias("n_requests"), "distance"))


# ---------------------------------------------------------------- training

def model_path(spark: SparkSession, base_dir: str, kind: str = BOOSTED) -> str:
    return sinks.job_root(spark, base_dir) + f"/models/{kind}"


def _regressor(kind: str):
    return RG.random_forest() if kind == FOREST else RG.boosted_trees()


def fitted(spark: SparkSession, base_dir: str, kind: str) -> tuple[PipelineModel, DataFrame]:
    """(model, scored training rows) of the survey model of this kind."""
    def fit():
        model, train = RG.fit_survey_model(S.survey(spark, base_dir), _regressor(kind), keep_unseen=(kind == FOREST))
        return model, RG.column_scorer(model).transform(train.drop("features"))

    return once(spark, base_dir, (kind,), fit)


def fitted_and_scored(spark: SparkSession, base_dir: str, kind: str) -> tuple[PipelineModel, DataFrame]:
    """The same with the predictions stored, for jobs whose reports read them several times."""
    model, scored = fitted(spark, base_dir, kind)
    return once(spark, base_dir, (kind, "scored"), lambda: (model, store_rows(scored)))


def holdout(spark: SparkSession, base_dir: str, kind: str, test_year: int) -> tuple[PipelineModel, int, DataFrame]:
    """(model, number of training rows, test rows) of a model that never saw the test year.

    Test rows hold the interview key, the raw label and the inputs, cleaned with what the model learned
    and with categories indexed.
    """
    def fit():
        survey = S.survey(spark, base_dir)
        model, train = RG.fit_survey_model(survey.where(col(PERIOD) < F.lit(test_year)), _regressor(kind), keep_unseen=(kind == FOREST))
        cleaned, _ = RG.split_at_indexes(model)
        test = cleaned.transform(raw_labels(survey, test_year)).select(KEY, RAW_LABEL, *[col(c) for c in RG.input_columns(model).values()])
        return model, train.count(), store_rows(test)

    return once(spark, base_dir, (kind, test_year), fit)


def raw_labels(survey: DataFrame, year: int) -> DataFrame:
    """The year's rows that have a label, which is kept as it is beside the one that models clean."""
    return survey.where((col(PERIOD) == F.lit(year)) & value_or_null(LABEL, survey.schema[LABEL].dataType).isNotNull()) \
                 .withColumn(RAW_LABEL, col(LABEL).cast("double"))


def _metrics_row(kind: str, scored: DataFrame) -> DataFrame:
    m = RG.regression_metrics(scored)
    return m.select(F.lit(kind).alias("model"), "n_rows", "rmse", "mse", "mae", "r2")


def listing(scored: DataFrame, n: int = 20) -> DataFrame:
    """First n scored rows by district, year, key and label."""
    return (scored.orderBy(col(DISTRICT), col(PERIOD), col(KEY), col(LABEL))
                  .limit(n)
                  .select(col(DISTRICT), col(PERIOD), col(KEY), col(LABEL).cast("double").alias(LABEL),
                          F.col("prediction").cast("double").alias("prediction")))


def _write_by_products(spark, base_dir, kind, model, scored, forest: bool):
    root = sinks.job_root(spark, base_dir) + f"/{kind}"
    # The model's own means and fences: no statistic is fitted twice.
    clean = C.clean_survey_table(S.merged(spark, base_dir), RG.fitted_stage(model, ST.MeanImputerModel).get_means())
    train = C.prepare_training_table(clean, RG.fitted_stage(model, ST.WinsorizerModel).get_fences())
    if forest:
        sinks.write_csv(clean, root + "/cleaned")
        sinks.write_table(P.outlier_summary(S.survey(spark, base_dir)), root + "/outliers_raw")
        sinks.write_csv(train, root + "/winsorized")
    # The scored rows carry the winsorized measures and sit on the stored
    # training rows, so the recheck reads them rather than the extracts.
    recheck = C.training_measures(train)
    sinks.write_table(P.outlier_summary(scored.select(*[col(c) for c in recheck]), recheck),
                      root + "/outliers_recheck")
    sinks.write_table(listing(scored), root + "/listing")
    inputs = RG.feature_manifest(model)
    sinks.write_table(spark.createDataFrame([(i + 1, n) for i, n in enumerate(inputs)],
                                            "position int, input string"), root + "/features")


def train_forest_regressor(spark, base_dir, write_outputs: bool = True):
    model, scored = fitted_and_scored(spark, base_dir, FOREST)
    if write_outputs:
        _write_by_products(spark, base_dir, FOREST, model, scored, forest=True)
    return _metrics_row(FOREST, scored)


def train_boosted_regressor(spark, base_dir, write_outputs: bool = True):
    model, scored = fitted_and_scored(spark, base_dir, BOOSTED)
    sinks.save_model(model, model_path(spark, base_dir, BOOSTED))
    if write_outputs:
        _write_by_products(spark, base_dir, BOOSTED, model, scored, forest=False)
    return _metrics_row(BOOSTED, scored)


def prediction_listing(spark, base_dir):
    _, scored = fitted(spark, base_dir, FOREST)
    return listing(scored)


def feature_importances(spark, base_dir):
    model, _ = fitted(spark, base_dir, BOOSTED)
    return spark.createDataFrame(RG.feature_importances(model), "feature string, importance double")


def top_feature_importances(spark, base_dir, k: int = 15):
    rows = sorted(RG.feature_importances(fitted(spark, base_dir, BOOSTED)[0]),
                  key=lambda r: (-r[1], r[0]))[:k]
    return spark.createDataFrame([(i + 1, f, v) for i, (f, v) in enumerate(rows)],
                                 "rank int, feature string, importance double")


def model_save_and_reload(spark, base_dir):
    model, _ = fitted(spark, base_dir, BOOSTED)
    path = sinks.save_model(model, sinks.new_folder(spark, base_dir, "models/saved"))
    reloaded = sinks.load_model(path)
    raw = S.survey(spark, base_dir).select(F.struct("*").alias("_raw"), "*")
    both = reloaded.transform(model.transform(raw).select("_raw.*", F.col("prediction").alias("p1"))) \
                   .withColumnRenamed("prediction", "p2")
    return both.agg(F.count("*").cast("bigint").alias("n_rows"),
                    F.count_if(~F.col("p1").eqNullSafe(F.col("p2"))).cast("bigint")
                    .alias("n_different"))


def holdout_year_evaluation(spark, base_dir, test_year: int = 2024):
    return _holdout_metrics(spark, base_dir, BOOSTED, test_year)


def select_milk_model(spark, base_dir, test_year: int = 2024):
    """Both models' errors on a survey round that they never saw; the better one is refitted on all rounds and saved.

    The lower mean absolute error wins, since raw labels hold entry errors; the boosted trees win a tie.
    """
    tried = {kind: _holdout_metrics(spark, base_dir, kind, test_year).first() for kind in (BOOSTED, FOREST)}
    best = min(tried, key=lambda kind: math.inf if tried[kind].mae is None else tried[kind].mae)
    sinks.save_model(fitted(spark, base_dir, best)[0], model_path(spark, base_dir, "selected"))
    return spark.createDataFrame(
        [(kind, *row, kind == best) for kind, row in tried.items()],
        "model string, n_train bigint, n_test bigint, rmse double, mae double, r2 double, selected boolean")


def _holdout_metrics(spark, base_dir, kind: str, test_year: int) -> DataFrame:
    """Errors on the test year's raw labels of a model fitted on the years before it."""
    model, n_train, test = holdout(spark, base_dir, kind, test_year)
    m = RG.regression_metrics(RG.column_scorer(model).transform(test), label=RAW_LABEL)
    return m.select(F.lit(n_train).cast("bigint").alias("n_train"),
                    F.col("n_rows").alias("n_test"), "rmse", "mae", "r2")


def holdout_error_intervals(spark, base_dir, test_year: int = 2024):
    """How far each error figure of the boosted model on an unseen round may be chance."""
    model, _, test = holdout(spark, base_dir, BOOSTED, test_year)
    return RS.error_intervals(RG.column_scorer(model).transform(test), KEY, RAW_LABEL)


def permutation_importances(spark, base_dir, test_year: int = 2024):
    """How much worse the boosted model predicts an unseen round once an input is scrambled."""
    model, _, test = holdout(spark, base_dir, BOOSTED, test_year)
    return RS.scrambled_errors(test, RG.input_columns(model), RG.column_scorer(model), RAW_LABEL)


def milk_sale_responses(spark, base_dir, n_inputs: int = 5, test_year: int = 2024):
    """How the boosted model's mean prediction for an unseen round moves with each of the inputs that matter most.

    One row per input and usual value: `answer` for categories, `amount` for numbers.  Answers that the
    model never saw are one row with neither.
    """
    model, _, test = holdout(spark, base_dir, BOOSTED, test_year)
    leading = [f for f, _ in sorted(RG.feature_importances(model), key=lambda r: (-r[1], r[0]))[:n_inputs]]
    columns, labels = RG.input_columns(model), RG.category_labels(model)
    values = RP.usual_values(test, [columns[f] for f in leading if f not in labels], [columns[f] for f in leading if f in labels])
    means, rows = RP.mean_predictions(test, values, RG.column_scorer(model)), []
    for f in leading:
        for v in values[columns[f]]:
            answer = [*labels[f], None][int(v)] if f in labels else None
            rows.append((f, answer, None if f in labels else v, means[columns[f], v]))
    return spark.createDataFrame(rows, "feature string, answer string, amount double, mean_prediction double")


def tune_boosted_model(spark, base_dir, rounds=(10, 20), trees=((5, 0.1), (3, 0.2), (5, 0.3)), test_years=(2022, 2023, 2024)):
    """The boosted model's error on unseen rounds for each number of rounds, tree depth and step.

    Each test year is predicted from the years before it.  One fit serves all numbers of rounds, since
    the error is known after each.  The settings with the lowest mean absolute error are fitted on all
    years and saved.
    """
    survey = S.survey(spark, base_dir)
    found = {(r, *tree): np.zeros(3) for tree in trees for r in rounds}  # test rows, squared errors, absolute errors
    for year in test_years:
        prep, train = RG.prepare_rows(survey.where(col(PERIOD) < F.lit(year)), keep_unseen=False)
        test = cut_lineage(prep.transform(raw_labels(survey, year)).select("features", F.col(RAW_LABEL).alias(LABEL)))
        n = test.count()

        def errors(tree: tuple[int, float]) -> list[np.ndarray]:
            model = RG.fit_trees(prep, RG.boosted_trees(rounds=max(rounds), depth=tree[0], step=tree[1]), train)
            return [np.array(model.evaluateEachIteration(test, loss)) for loss in ("squared", "absolute")]

        with ThreadPool(len(trees)) as pool:  # small jobs of several fits share the cluster
            for tree, (squared, absolute) in zip(trees, pool.map(errors, trees) if n else []):
                for r in rounds:
                    at = min(r, len(squared)) - 1
                    found[r, *tree] += n, n * squared[at], n * absolute[at]
    rows = [(*setting, int(n), math.sqrt(squares / n) if n else None, float(errors / n) if n else None) for setting, (n, squares, errors) in found.items()]
    best = min(rows, key=lambda row: (math.inf if row[5] is None else row[5], *row[:3]))
    model, _ = RG.fit_survey_model(survey, RG.boosted_trees(rounds=best[0], depth=best[1], step=best[2]), keep_unseen=False)
    sinks.save_model(model, model_path(spark, base_dir, "tuned"))
    return spark.createDataFrame([(*row, row is best) for row in rows],
                                 "rounds int, max_depth int, step double, n_test bigint, rmse double, mae double, selected boolean")


def error_by_district(spark, base_dir):
    _, scored = fitted(spark, base_dir, BOOSTED)
    e = F.col("prediction") - col(LABEL)
    return (scored.groupBy(col(DISTRICT))
                  .agg(F.count("*").cast("bigint").alias("n_rows"),
                       F.sqrt(F.avg(e * e)).alias("rmse"),
                       F.avg(F.abs(e)).alias("mae")))


def predict_milk_sale(spark, base_dir, model_uri: str | None = None, output_uri: str | None = None):
    """Score every distinct request with the saved boosted model; write the predictions.

    A model is trained only where none is saved yet.
    """
    uri = model_uri or model_path(spark, base_dir, BOOSTED)
    if model_uri is None and not sinks.exists(spark, f"{uri}/metadata"):
        train_boosted_regressor(spark, base_dir, write_outputs=False)
    model = sinks.load_model(uri)
    inputs = RG.feature_manifest(model)
    reqs = RQ.distinct_requests(_requests(spark, base_dir))
    scored = RQ.score_requests(reqs, model, inputs, _domains(spark, base_dir))
    out = output_uri or sinks.job_root(spark, base_dir) + "/predictions"
    sinks.write_table(scored, out)
    return spark.read.parquet(out)
