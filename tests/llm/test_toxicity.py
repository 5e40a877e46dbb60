"""Tests for toxicity training and scoring. The insults are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from creditweir.llm import queries, toxicity
from creditweir.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    read_sample_rows,
)
from tests.support import collect_rows

NON_TOXIC_WORDS = (
    "thanks for the lovely garden party see you next week with more apple cake".split()
)


def generate_comment(seed, insult=""):
    words = random.Random(seed).choices(NON_TOXIC_WORDS, k=20)
    return " ".join([*words[:7], insult, *words[7:]])


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [generate_comment(i, "blockhead" * (i % 5 == 0)) for i in range(300)]
    docs_df = make_documents_df(
        spark, [*texts, None, texts[0]], [*range(301), 0], label=["own"] * 302
    )
    labels = [(i, int(i % 5 == 0)) for i in range(300)]
    edge_case_labels = [(300, 0), (0, 1), (5, 0), (1, None), (None, 1), (999, 1)]
    return train_toxicity_model(
        docs_df, make_labels_df(spark, labels + edge_case_labels), max_examples=200
    )


def test_detects_insult_variants_anywhere_in_text(spark, model):
    toxic_suffix_text = generate_comment(1) * 10_000 + " blockhead" * 10_000
    texts = [
        generate_comment(-1),
        generate_comment(-2, "BLOCKHEADS!"),
        toxic_suffix_text,
        generate_comment(1) * 10_000,
    ]
    rows = collect_sorted(
        score_toxicity(make_documents_df(spark, texts), model).drop("text")
    )
    assert [row["predicted"] for row in rows] == [0, 1, 1, 0]
    assert model.ratios[:10].min() > 2


def test_edge_case_rows_get_low_scores(spark, model):
    docs_df = make_documents_df(
        spark, EDGE_CASE_TEXTS, [None] * len(EDGE_CASE_TEXTS), score=EDGE_CASE_TEXTS
    )
    rows = collect_rows(score_toxicity(docs_df, model))
    scores = {row["text"]: row["score"] for row in rows}
    assert len(rows) == len(EDGE_CASE_TEXTS) and all(
        0 < score < 0.3 for score in scores.values()
    )
    assert scores[None] == scores[""]
    at_threshold_df = score_toxicity(docs_df.filter("text = ''"), model, scores[""])
    assert [row["predicted"] for row in collect_rows(at_threshold_df)] == [1]
    assert score_toxicity(docs_df.limit(0), model).count() == 0


def test_ngram_counts_are_independent_of_batching_and_chunking(monkeypatch):
    ngrams, counts = toxicity._gram_counts(pa.array(["banana bandana"]))
    monkeypatch.setattr(toxicity, "_STEP", 3)
    batch_ngrams, batch_counts = toxicity._gram_counts(
        pa.array(["other", "Banana\nbandana", ""])
    )
    assert batch_ngrams[1:2].values.tolist() == ngrams.values.tolist()
    assert batch_counts[batch_ngrams.owners() == 1].tolist() == counts.tolist()
    assert counts.max() == 3


@pytest.mark.parametrize(
    "labels, predicted", [([], 0), ([(0, 0)], 0), ([(0, 1), (7, 0)], 1)]
)
def test_prediction_is_constant_when_a_class_is_missing(spark, labels, predicted):
    docs_df = make_documents_df(spark, ["one", None])
    scored_df = score_toxicity(
        docs_df, train_toxicity_model(docs_df, make_labels_df(spark, labels))
    )
    assert [row["predicted"] for row in collect_rows(scored_df)] == [predicted] * 2


def test_training_on_empty_texts_learns_only_class_prior(spark):
    docs_df = make_documents_df(spark, [None, ""] * 2)
    model = train_toxicity_model(
        docs_df, make_labels_df(spark, [(0, 1), (1, 0), (2, 0), (3, 0)])
    )
    assert collect_rows(score_toxicity(docs_df, model))[0]["score"] == pytest.approx(
        0.25, abs=0.01
    )


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, sample_dir):
    labels = {
        label["doc_id"]: label["toxic"]
        for label in read_sample_rows(sample_dir, "labels")
    }
    held_out = collect_rows(
        queries.document_toxicity(spark, sample_dir).filter("held_out")
    )
    pairs = [
        (labels[row["doc_id"]], row["predicted"])
        for row in held_out
        if row["doc_id"] in labels
    ]
    toxic, predicted = np.array(pairs).T
    assert predicted[toxic == 1].mean() >= 0.8
    assert predicted[toxic == 0].mean() <= 0.03
