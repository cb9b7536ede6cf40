"""Each operator applied to the tables of one folder, with digests of its results."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from herdsight.llm import chat, credentials, decontaminate, divergence, lexical, lines, mixing, packing, quality, sharding, simhash, token_files, topk
from herdsight.llm.shared import shared_folder

END_ID = 2
HELD_OUT_FOLDS = 5
ACCEPTED = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint (hexadecimal) and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(table(spark, folder, "documents"), shingle_words=3, max_bits=3)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")).select("doc_id", "fingerprint", "component_id")


def documents_with_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of credentials in every document; spans also lists linked weak parts."""
    found = credentials.credential_spans(table(spark, folder, "documents"))
    kinds = F.transform("certain", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in credentials.CERTAIN]
    return found.select("doc_id", *counts, F.sha2(_places(F.col("certain")), 256).alias("base_sha256"),
                        _places(F.array_sort(F.concat("certain", "linked"))).alias("spans"))


def _places(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of 4096 tokens that mix the sources evenly."""
    return packed(table(spark, folder, "documents")).drop("tokens")


def packed(docs: DataFrame) -> DataFrame:
    """The pieces with their tokens, and a checksum of these."""
    pieces = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "tokens")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard (of 16 of equal bytes) and slot, with copies of a text kept together."""
    placed = sharding.shard_documents(table(spark, folder, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of conversations read back from their formatted texts and loss masks."""
    back = chat.read_conversations(chat.format_conversations(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("trained_text").cast("long").alias("loss_chars"), F.sha2("trained_text", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels, chosen by id, is never learned from."""
    docs = table(spark, folder, "documents")
    scores = quality.score_documents(docs.select("doc_id", "text"), quality_model(docs, folder))
    return scores.select("row.doc_id", (_fold(F.col("row.doc_id")) == 0).alias("held_out"), "score",
                         (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def quality_model(docs: DataFrame, folder: str) -> quality.AttentionModel:
    labels = table(docs.sparkSession, folder, "labels").where(F.col("quality").isNotNull() & (_fold(F.col("doc_id")) != 0))
    drawn = labels.orderBy(F.xxhash64("doc_id")).limit(8000).select("doc_id", "quality")
    return quality.fit_quality_model(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"))


def _fold(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_FOLDS


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without lines that repeat an earlier one, exactly or but for a word."""
    return lines.deduplicate_lines(table(spark, folder, "documents").select("doc_id", "text")).select("row.doc_id", "text", "n_lines", "n_removed")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many of its words lie in benchmark passages, and in those of which items."""
    hits = decontaminate.benchmark_hits(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    covered = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return hits.select("row.doc_id", "n_words", covered.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                       F.sha2(names, 256).alias("items_sha256"), (covered > 0).alias("contaminated"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files and returns each document's place and digest, read back from them."""
    parts = token_files.write_token_files(table(spark, folder, "documents"), shared_folder(spark, "token-files"),
                                          tokenizer_file("byte_bpe_50k.json"), END_ID)
    return token_files.read_token_files(parts).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others, over components rounded down to 1/64."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = table(spark, folder, "embeddings").where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double")).alias("vector"))
    return topk.top_inner_products(vectors, vectors.where("vec_id % 20 = 0"), k=20).select("query_id", "rank", "vec_id", "score")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A mixture half as large again as all documents, with sources weighing 3, 1 and 2 in turn: what it takes of each document."""
    mix = mixing.mix_sources(table(spark, folder, "documents"), weights=(3, 1, 2), total_share=1.5, most_repeats=2)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "parts")


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """For every source of every language, the other sources by how far their words differ, and its ten most telling words."""
    return divergence.source_divergence(table(spark, folder, "documents"), least_documents=10, top_terms=10)


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by their words."""
    return lexical.search_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"), k=50)
