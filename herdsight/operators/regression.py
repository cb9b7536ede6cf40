"""Regression models for the litres of milk a household sells.

`fit_survey_model` fits one `PipelineModel` from raw merged rows: cleaning
stages (categories, means, rounding, fences), the category indexer and
one-hot encoder, the feature assembler and a tree regressor.  The cleaned
training rows are stored, so that fences, vocabularies, the learners and the
reports on a model read them without cleaning them again.  Metrics are one
aggregate over the scored rows.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoderModel, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdsight.functions.columns import col
from herdsight.operators import clean as C
from herdsight.operators import features as FE
from herdsight.operators import profile as P
from herdsight.operators import stages as ST
from herdsight.operators import trees as TR
from herdsight.operators.lineage import store_rows
from herdsight.operators.scoring import ColumnScorer
from herdsight.schema import DISTRICT, FORM_CATEGORIES, ID_COLUMNS, LABEL, PERIOD

SEED = 42


def random_forest(seed: int = SEED) -> RandomForestRegressor:
    """20 trees, depth 5, 32 bins, bootstrap, variance impurity."""
    return RandomForestRegressor(featuresCol="features", labelCol=LABEL, numTrees=20,
                                 maxDepth=5, maxBins=32, bootstrap=True, impurity="variance",
                                 seed=seed)


def boosted_trees(seed: int = SEED, rounds: int = 20, depth: int = 5, step: float = 0.1) -> GBTRegressor:
    """32 bins, squared loss, all features per split."""
    return GBTRegressor(featuresCol="features", labelCol=LABEL, maxIter=rounds, maxDepth=depth,
                        maxBins=32, stepSize=step, lossType="squared", seed=seed)


def preparation(df: DataFrame, keep_unseen: bool) -> Pipeline:
    """Stages from a sanitized merged table to a feature vector."""
    cats = C.category_columns(df)
    measures = P.measure_columns(df)
    clamp = P.measure_columns(df, exclude=(PERIOD,))
    numeric = FE.numeric_features(df)
    return Pipeline(stages=[
        ST.CategoryCleaner(cats),
        ST.MeanImputer(measures),
        ST.Rounder(measures),
        ST.Winsorizer(clamp),
        FE.category_indexer(FORM_CATEGORIES),
        FE.one_hot_encoder(FORM_CATEGORIES, keep_unseen=keep_unseen),
        FE.assembler(numeric, FORM_CATEGORIES),
    ])


def fit_survey_model(survey: DataFrame, regressor, keep_unseen: bool) -> tuple[PipelineModel, DataFrame]:
    """Fit cleaning, encoding and the regressor on a sanitized merged table.

    Returns the whole model and the prepared training rows.
    """
    prep, train = prepare_rows(survey, keep_unseen)
    return PipelineModel(stages=[*prep.stages, fit_trees(prep, regressor, train)]), train


def fit_trees(prep: PipelineModel, regressor, train: DataFrame):
    """The regressor's model of prepared rows."""
    labels, inputs = category_labels(prep), input_columns(prep)
    sizes = {inputs[c]: len(labels[c]) for c in inputs if c in labels}
    spare = int(fitted_stage(prep, OneHotEncoderModel).getHandleInvalid() == "keep")
    return TR.fit(regressor, train, [c for c in inputs if c not in labels], sizes, [n + spare for n in sizes.values()],
                  order=[ID_COLUMNS[0], PERIOD, LABEL])


def prepare_rows(survey: DataFrame, keep_unseen: bool) -> tuple[PipelineModel, DataFrame]:
    """The fitted preparation, and the prepared rows: interview key, district, measures, category indexes and features.

    Only cleaned rows are stored.  The later stages are cheap, and feature vectors would take more space than all else.
    """
    stages = preparation(survey, keep_unseen).getStages()
    at = next(i for i, s in enumerate(stages) if isinstance(s, ST.Winsorizer))
    cleaning, key = Pipeline(stages=stages[:at]).fit(survey), ID_COLUMNS[0]
    measures = P.measure_columns(survey)
    clean = store_rows(cleaning.transform(survey).select(*[col(c) for c in dict.fromkeys([key, *measures, *FORM_CATEGORIES, DISTRICT])]))
    rest = Pipeline(stages=stages[at:]).fit(clean)
    kept = [key, DISTRICT, *measures, *map(FE.indexed_name, FORM_CATEGORIES), "features"]
    return PipelineModel(stages=[*cleaning.stages, *rest.stages]), rest.transform(clean).select(*[col(c) for c in kept])


def input_columns(model: PipelineModel) -> dict[str, str]:
    """The column that holds each input once categories are indexed."""
    categories = set(fitted_stage(model, StringIndexerModel).getInputCols())
    return {c: FE.indexed_name(c) if c in categories else c for c in feature_manifest(model)}


def category_labels(model: PipelineModel) -> dict[str, list[str]]:
    """The answers of each category, in the order of their indexes."""
    indexer = fitted_stage(model, StringIndexerModel)
    return dict(zip(indexer.getInputCols(), map(list, indexer.labelsArray)))


def column_scorer(model: PipelineModel) -> ColumnScorer:
    """What predicts from prepared columns as the model's trees do from vectors."""
    labels, spare = category_labels(model), int(fitted_stage(model, OneHotEncoderModel).getHandleInvalid() == "keep")
    slots = [(column, code) for name, column in input_columns(model).items()
             for code in (range(len(labels[name]) + spare) if name in labels else [None])]
    return ColumnScorer(model.stages[-1], slots)


def split_at_indexes(model: PipelineModel) -> tuple[PipelineModel, PipelineModel]:
    """The stages up to the indexed categories, and those from there to the prediction."""
    at = model.stages.index(fitted_stage(model, OneHotEncoderModel))
    return PipelineModel(stages=model.stages[:at]), PipelineModel(stages=model.stages[at:])


def regression_metrics(scored: DataFrame, label: str = LABEL,
                       prediction: str = "prediction") -> DataFrame:
    """(n_rows, rmse, mse, mae, r2) in one pass; rows with a NULL label or prediction are left out.

    r2 uses the identity sum((y - mean)^2) = n * var_pop(y); it is NULL for a constant label.
    """
    y, p = col(label).cast("double"), col(prediction).cast("double")
    e = p - y
    kept = scored.where(y.isNotNull() & p.isNotNull())
    agg = kept.agg(F.count("*").cast("bigint").alias("n_rows"),
                   F.avg(e * e).alias("mse"),
                   F.avg(F.abs(e)).alias("mae"),
                   F.sum(e * e).alias("sse"),
                   (F.var_pop(y) * F.count("*")).alias("sst"))
    return agg.select("n_rows", F.sqrt("mse").alias("rmse"), "mse", "mae",
                      F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst")).alias("r2"))


def fitted_stage(model: PipelineModel, kind):
    for s in model.stages:
        if isinstance(s, kind):
            return s
    raise ValueError(f"model has no {kind.__name__} stage")


def feature_manifest(model: PipelineModel) -> list[str]:
    """Input columns in feature-vector order (category blocks named by their source column)."""
    asm = fitted_stage(model, VectorAssembler)
    idx = fitted_stage(model, StringIndexerModel)
    by_vec = {FE.vector_name(c): c for c in idx.getInputCols()}
    return [by_vec.get(c, c) for c in asm.getInputCols()]


def slot_owners(model: PipelineModel) -> list[str]:
    """The input column that owns each feature-vector slot."""
    ohe = fitted_stage(model, OneHotEncoderModel)
    labels = category_labels(model)
    keep = ohe.getHandleInvalid() == "keep"
    owners = []
    for name in feature_manifest(model):
        if name in labels:
            k = len(labels[name])
            owners += [name] * (k + 1 if keep else k)
        else:
            owners.append(name)
    return owners


def feature_importances(model: PipelineModel) -> list[tuple[str, float]]:
    """(input, importance) with one-hot slots summed to their source column; zeros dropped."""
    reg = model.stages[-1]
    imp = reg.featureImportances.toArray()
    owners = slot_owners(model)
    if len(owners) != len(imp):
        raise ValueError(f"{len(imp)} importances for {len(owners)} feature slots")
    total: dict[str, float] = {}
    for o, v in zip(owners, imp):
        total[o] = total.get(o, 0.0) + float(v)
    return [(k, v) for k, v in total.items() if v > 0 and not math.isnan(v)]
