"""Stages of the corpus pipeline on small document tables."""

import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.conftest import sentence


def test_packed_pieces_hold_the_tokens(spark, odd_documents):
    docs = odd_documents.where("doc_id < 12 and doc_id != 3")  # 3 occurs twice
    pieces = corpus_pipeline.pack(spark, docs, "").collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for r in docs.collect():
        own = sorted((p for p in pieces if p.doc_id == r.doc_id), key=lambda p: p.start)
        want = tokenizer.encode(r.text, add_special_tokens=False).ids + [2]
        assert np.frombuffer(b"".join(p.tokens for p in own), "<u4").tolist() == want


def test_groups_keep_one_document_whatever_its_id(spark):
    first, second, third, fourth = (sentence(i, 60) for i in range(4))
    rows = [(5, first), (2, first), (None, first), (None, second), (None, third), (7, fourth), (7, sentence(9, 60)), (8, second)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3).selectExpr("*", "'a' as key", "'b' as row", "3 as row_key")
    got = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.drop("key", "row", "row_key").collect()), key=str) == sorted([(2, first), (8, second), (None, third), (7, fourth), (7, sentence(9, 60))], key=str)


def test_all_stages_in_turn(spark, no_documents, tmp_path):
    """Good and bad prose by label; copies, a repeated line and a benchmark passage among the good."""
    passage = sentence(500, 30)
    good = [sentence(i, 80) for i in range(60)]
    texts = good + [good[0], good[1] + "\nshared words of a line here", good[2] + "\nshared words of a line here", f"{sentence(900, 40)} {passage} {sentence(901, 40)}"]
    texts += ["$$ ## 0x " * 40 + str(i) for i in range(60)]
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate(texts)]
    tables = {"documents": spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"),
              "labels": spark.createDataFrame([(i, int(i < 64)) for i in range(124)], "doc_id long, quality int"),
              "benchmark": spark.createDataFrame([(1, passage)], "item_id int, text string")}
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == set(range(60)) | {61}  # of 61 only the line that 62 repeats is new
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_documents, str(tmp_path)).count() == 0
