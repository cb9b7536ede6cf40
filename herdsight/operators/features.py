"""Feature engineering: vocabularies, category indexes, one-hot blocks, scaling.

Vocabularies are fitted with MLlib's `StringIndexer` (values by falling
frequency, ties in ascending order; unseen and NULL values take index k),
so the same fitted stage serves reports, encoders and the saved models.
"""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from herdsight.functions.columns import col
from herdsight.operators import profile as P
from herdsight.schema import FORM_CATEGORIES, ID_COLUMNS, LABEL, PERIOD


def indexed_name(c: str) -> str:
    return f"{c}_indexed"


def vector_name(c: str) -> str:
    return f"{c}_vec"


def numeric_features(df: DataFrame) -> list[str]:
    """Measures that are model inputs: every number but ids, the year and the label."""
    return P.measure_columns(df, exclude=(PERIOD, LABEL) + tuple(ID_COLUMNS))


def model_inputs(df: DataFrame, categories=FORM_CATEGORIES) -> list[str]:
    """Model input columns in feature-vector order: numeric features, then categories."""
    return numeric_features(df) + [c for c in categories]


def category_indexer(categories=FORM_CATEGORIES) -> StringIndexer:
    return StringIndexer(inputCols=list(categories),
                         outputCols=[indexed_name(c) for c in categories],
                         handleInvalid="keep", stringOrderType="frequencyDesc")


def fit_vocabulary(df: DataFrame, categories=FORM_CATEGORIES) -> StringIndexerModel:
    return category_indexer(categories).fit(df)


def vocabulary_table(df: DataFrame, categories=FORM_CATEGORIES) -> DataFrame:
    """(column, index, label, n_rows): each category's values by falling count, ties ascending.

    One pass counts every (column, value) pair with map-side combining; the
    numbering window then runs over the distinct values only.
    """
    cats = list(categories)
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), col(c).alias("label")) for c in cats])))
    counts = (long.where(F.col("label").isNotNull())
                  .groupBy("column", "label").agg(F.count("*").cast("bigint").alias("n_rows")))
    w = Window.partitionBy("column").orderBy(F.col("n_rows").desc(), F.col("label").asc())
    return counts.select("column", (F.row_number().over(w) - 1).cast("int").alias("index"),
                         "label", "n_rows")


def one_hot_encoder(categories=FORM_CATEGORIES, keep_unseen: bool = True) -> OneHotEncoder:
    """keep_unseen: width k + 1 with a last slot for unseen values; else width k and all zeros."""
    return OneHotEncoder(inputCols=[indexed_name(c) for c in categories],
                         outputCols=[vector_name(c) for c in categories],
                         handleInvalid="keep" if keep_unseen else "error",
                         dropLast=True)


def assembler(numeric: list[str], categories=FORM_CATEGORIES) -> VectorAssembler:
    return VectorAssembler(inputCols=list(numeric) + [vector_name(c) for c in categories],
                           outputCol="features")


def hot_slots(encoded: DataFrame, key: str, categories=FORM_CATEGORIES) -> DataFrame:
    """(key, column, width, hot_slot) per row and category from one-hot vectors."""
    structs = []
    for c in categories:
        arr = vector_to_array(F.col(vector_name(c)))
        pos = F.array_position(arr, F.lit(1.0))
        structs.append(F.struct(F.lit(c).alias("column"), F.size(arr).cast("int").alias("width"),
                                F.when(pos > 0, pos - 1).cast("int").alias("hot_slot")))
    return encoded.select(F.col(key), F.inline(F.array(*structs)))


def minmax_scale(df: DataFrame, columns: list[str]) -> DataFrame:
    """(x - min) / (max - min) as double, 0 for a constant column; NULL stays NULL."""
    if not columns:
        return df
    row = df.agg(*[e for i, c in enumerate(columns)
                   for e in (F.min(col(c)).cast("double").alias(f"lo{i}"),
                             F.max(col(c)).cast("double").alias(f"hi{i}"))]).collect()[0]
    exprs = {}
    for i, c in enumerate(columns):
        lo, hi = row[f"lo{i}"], row[f"hi{i}"]
        x = col(c).cast("double")
        if lo is None or hi is None:
            exprs[c] = x
        elif hi == lo:
            exprs[c] = F.when(x.isNotNull(), F.lit(0.0))
        else:
            exprs[c] = (x - F.lit(lo)) / F.lit(hi - lo)
    return df.withColumns(exprs)


def dense_vocabulary(df: DataFrame, columns: list[str]) -> DataFrame:
    """(position, column, value, n_rows): the slots of a dense one-hot over some text columns.

    Each column has a block of slots, one for each of its distinct values in
    ascending order.  Only these are numbered in one task, never rows.
    """
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("block"), F.lit(c).alias("column"), col(c).alias("value")) for i, c in enumerate(columns)])))
    counts = (long.where(F.col("value").isNotNull())
                  .groupBy("block", "column", "value").agg(F.count("*").cast("bigint").alias("n_rows")))
    position = F.row_number().over(Window.orderBy("block", "value")).cast("int")
    return counts.select(position.alias("position"), "column", "value", "n_rows")


def with_dense_slots(df: DataFrame, vocabulary: DataFrame, columns: list[str], width: int,
                     name: str = "slots") -> DataFrame:
    """Append an array of width numbers: 1.0 in the slots of the row's own values, 0.0 elsewhere."""
    for i, c in enumerate(columns):
        own = vocabulary.where(F.col("column") == c).select(F.col("value").alias("_value"), F.col("position").alias(f"_slot{i}"))
        df = df.join(own, col(c) == F.col("_value"), "left").drop("_value")
    held = F.array(*[F.col(f"_slot{i}") for i in range(len(columns))])
    slots = F.transform(F.sequence(F.lit(1), F.lit(width)), lambda p: F.exists(held, lambda h: h.eqNullSafe(p)).cast("double"))
    return df.withColumn(name, slots).drop(*[f"_slot{i}" for i in range(len(columns))])
