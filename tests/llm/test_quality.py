"""The attention model: held-out accuracy, gradients, and odd rows."""

import os

import numpy as np
import pyarrow as pa

from herdsight.llm.quality import WIDTH, AttentionModel, encode_passages, fit_quality_model, score_documents
from herdsight.llm.queries import scored_documents, table


def test_unseen_documents_are_told_apart(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = scored_documents(spark, folder).where("held_out").join(table(spark, folder, "labels"), "doc_id").where("quality is not null").collect()
    good, bad = ([r.score for r in scores if r.quality == q] for q in (1, 0))
    ranked = np.mean([[g > b for b in bad] for g in good])
    right = np.mean([r.predicted == r.quality for r in scores])
    assert len(scores) > 500 and ranked > 0.98 and right > 0.97


def test_gradients_match_differences():
    random = np.random.default_rng(1)
    model = AttentionModel(3)
    model.p = {k: v.astype(np.float64) + random.normal(0, 0.1, v.shape) for k, v in model.p.items()}
    x, sizes, labels = random.normal(0, 1, (9, WIDTH)), np.array([2, 4, 3]), np.array([1.0, 0.0, 1.0])
    first = np.cumsum(sizes) - sizes

    def loss():
        score = model._forward(x, first, sizes)["score"]
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    for name, gradient in model._gradients(x, first, sizes, labels).items():
        at = tuple(random.integers(0, n) for n in gradient.shape)
        model.p[name][at] += 1e-5
        up = loss()
        model.p[name][at] -= 2e-5
        assert np.isclose((up - loss()) / 2e-5, gradient[at], atol=1e-5), name
        model.p[name][at] += 1e-5


def test_whole_texts_are_encoded():
    texts = pa.array(["a" * 2500, None, "", "é" * 600])
    rows, first = next(encode_passages(texts))
    assert first.tolist() == [0, 3, 4, 5] and len(rows) == 7


def test_odd_rows_and_empty_tables(odd_documents, no_documents):
    labelled = odd_documents.selectExpr("doc_id", "text", "if(doc_id % 5 = 0, null, doc_id % 2) as quality")
    scored = score_documents(odd_documents, fit_quality_model(labelled)).select("row.*", "score").collect()
    assert len(scored) == odd_documents.count() and all(0 <= r.score <= 1 for r in scored)
    assert len({r.score for r in scored if not r.text}) == 1
    model = fit_quality_model(labelled.where("false"))
    assert {r.score for r in score_documents(odd_documents, model).collect()} == {0.5}
    assert score_documents(no_documents, model).count() == 0


def test_scores_do_not_depend_on_other_rows(spark):
    docs = table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents").select("doc_id", "text")
    model = fit_quality_model(docs.selectExpr("doc_id", "text", "doc_id % 2 as quality"))
    scores = [{r.doc_id: r.score for r in score_documents(rows, model).select("row.doc_id", "score").collect()}
              for rows in (docs.orderBy("doc_id"), docs.orderBy("text"), docs.repartition(7))]
    for other in scores[1:]:
        assert other.keys() == scores[0].keys() and max(abs(other[k] - s) for k, s in scores[0].items()) < 1e-5
