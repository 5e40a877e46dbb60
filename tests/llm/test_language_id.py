import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from creditweir.llm import ppm, queries
from creditweir.llm.arrays import Ragged
from creditweir.llm.language_id import identify_language, train_language_models
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    read_sample_rows,
)
from tests.support import collect_rows

MODEL_ORDER = 3
TRAINING_SAMPLES = [
    ("en", "the cat sat on the mat and then the dog ate the hat"),
    ("en", "that is the thing"),
    ("en", "that is the thing"),
    ("de", "der Hund läuft über die Straße und die Katze schläft"),
    ("de", None),
    ("xx", ""),
    (None, "zzz zzz zzz"),
]


@pytest.fixture(scope="module")
def lessons(spark):
    languages, texts = zip(*TRAINING_SAMPLES)
    return make_documents_df(spark, texts, lang=languages)


@pytest.fixture(scope="module")
def models(lessons):
    return train_language_models(lessons, MODEL_ORDER)


def compute_expected_bits(language, text):
    def get_context_byte_pairs(text):
        padded = b"\xff" * MODEL_ORDER + (text or "").encode()
        return [
            (padded[i - MODEL_ORDER : i], padded[i])
            for i in range(MODEL_ORDER, len(padded))
        ]

    counts_by_context = defaultdict(Counter)
    for sample in (sample for lang, sample in TRAINING_SAMPLES if lang == language):
        for context, byte in get_context_byte_pairs(sample):
            for start in range(MODEL_ORDER + 1):
                counts_by_context[context[start:]][byte] += 1

    def compute_probability(context, byte, excluded):
        byte_counts = counts_by_context[context]
        total = sum(
            n for symbol, n in byte_counts.items() if symbol not in excluded
        ) + len(byte_counts)
        if byte in byte_counts:
            return byte_counts[byte] / total
        escape_prob = len(byte_counts) / total if byte_counts else 1
        excluded = excluded | set(byte_counts)
        backoff_prob = (
            compute_probability(context[1:], byte, excluded)
            if context
            else 1 / (256 - len(excluded))
        )
        return escape_prob * backoff_prob

    return -sum(
        math.log2(compute_probability(context, byte, set()))
        for context, byte in get_context_byte_pairs(text)
    )


def test_code_lengths_match_reference_ppm_regardless_of_chunk_size(models, monkeypatch):
    texts = [*EDGE_CASE_TEXTS, "the dog läuft", "that that thing"]
    expected = [
        [compute_expected_bits(lang, text) for lang in ("de", "en")] for text in texts
    ]
    for chunk_bytes in (2**20, 7):
        monkeypatch.setattr(ppm, "_BYTES_PER_STEP", chunk_bytes)
        assert np.allclose(
            models.code_lengths(Ragged.from_binary(pa.array(texts))), expected
        )


def test_probabilities_sum_to_one_in_full_and_pruned_trees(lessons, models):
    pruned_models = train_language_models(lessons, MODEL_ORDER, max_grams=100)
    byte_values = np.arange(255)
    for tree in (models.trees["en"], pruned_models.trees["en"]):
        for context in (b" th", b"xat", b"qqq"):
            probabilities = 2.0 ** -tree.bits(
                int.from_bytes(context, "big") * 256 + byte_values, MODEL_ORDER
            )
            assert probabilities.sum() + probabilities[-1] == pytest.approx(1)
    text = Ragged.from_binary(pa.array([TRAINING_SAMPLES[0][1]]))
    assert (
        pruned_models.code_lengths(text)[:, 1] > models.code_lengths(text)[:, 1]
    ).all()


def test_predictions_use_full_text_and_ignore_other_columns(spark, models):
    mostly_german = "the cat sat " * 2000 + "der Hund schläft " * 300_000
    texts = [None, "", "12 + 34!", "the hat", "the hat", mostly_german]
    docs_df = make_documents_df(
        spark, texts, [None, 1, 2, 3, 3, 4], lang=["de"] * 6, score=["own"] * 6
    )
    rows = collect_sorted(identify_language(docs_df, models).drop("text"))
    assert [row["lang_pred"] for row in rows] == ["und"] * 3 + ["en", "en", "de"]
    assert [round(row["score"], 3) for row in rows] == [0, 0, 0, 1, 1, 1]
    assert identify_language(docs_df.limit(0), models).count() == 0


def test_identical_models_tie_and_no_models_predict_undetermined(spark):
    docs_df = make_documents_df(spark, ["same", "same"], lang=["b", "a"])
    for training_df, expected in (
        (docs_df, ("a", 0.5)),
        (docs_df.limit(0), ("und", 0)),
    ):
        rows = collect_rows(
            identify_language(docs_df, train_language_models(training_df))
        )
        assert {(row["lang_pred"], row["score"]) for row in rows} == {expected}


def test_accuracy_on_held_out_documents(spark, sample_dir):
    label_by_id = {
        doc["doc_id"]: doc["lang"] for doc in read_sample_rows(sample_dir, "documents")
    }
    held_out = collect_rows(
        queries.document_languages(spark, sample_dir).filter("held_out")
    )
    assert len(held_out) > len(label_by_id) / 5
    assert (
        np.mean([row["lang_pred"] == label_by_id[row["doc_id"]] for row in held_out])
        > 0.97
    )
