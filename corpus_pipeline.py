"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns the next stage's documents; the last one returns
the pieces of the packed sequences with their tokens.  `folder` holds the labels and the benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdsight.llm import decontaminate, lines, quality, queries, simhash
from herdsight.llm.shared import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scores = quality.score_documents(docs, queries.quality_model(docs, folder))
    return scores.where(F.col("score") >= queries.ACCEPTED).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines seen earlier; a document of which nothing is left goes, n_chars follows the text."""
    out = lines.deduplicate_lines(docs)
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return out.where("n_removed = 0 or trim(both '\n ' from text) != ''").select(
        *[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: that of the smallest id, null last.

    Ids may be null or repeat, so documents are told apart by a key that is written with them.
    """
    keyed = materialize(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("key")), "keyed-documents")
    groups = simhash.near_duplicate_groups(keyed.select("key", "row.text"), shingle_words=3, max_bits=3, id_col="key")
    rank = F.struct(F.col("row.doc_id").isNull().alias("no_id"), "row.doc_id", "key")
    kept = groups.join(keyed.select("key", rank.alias("rank")), "key").groupBy("component_id").agg(F.min("rank").alias("first"))
    return keyed.join(kept.select("first.key"), "key", "left_semi").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    hits = decontaminate.benchmark_hits(docs, queries.table(spark, folder, "benchmark"))
    return hits.where(F.size("items") == 0).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of the remaining documents in training sequences."""
    return queries.packed(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, writing each one's result before the next."""
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
