import base64
import math
import random
import re
from collections import Counter

import pytest
import sentencepiece

from creditweir.llm import queries
from creditweir.llm.arrays import Ragged
from creditweir.llm.fertility import (
    SCRIPT_BANDS,
    QualityBand,
    drop_low_quality,
    evaluate_quality,
    compute_token_entropy,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    generate_random_words,
    read_sample_rows,
    get_tokenizer_path,
)
from tests.support import index_by_key, collect_rows

# The first article of the Universal Declaration of Human Rights.
TEXT_BY_SCRIPT = {
    "Latin": "All human beings are born free and equal in dignity and rights. They are endowed "
    "with reason and conscience and should act towards one another in a spirit of brotherhood.",
    "Cyrillic": "Все люди рождаются свободными и равными в своем достоинстве и правах. Они "
    "наделены разумом и совестью и должны поступать в отношении друг друга в духе братства.",
    "Greek": "Όλοι οι άνθρωποι γεννιούνται ελεύθεροι και ίσοι στην αξιοπρέπεια και τα δικαιώματα. "
    "Είναι προικισμένοι με λογική και συνείδηση.",
    "Hebrew": "כל בני האדם נולדו בני חורין ושווים בערכם ובזכויותיהם. כולם חוננו בתבונה ובמצפון.",
    "Arabic": "يولد جميع الناس أحرارا متساوين في الكرامة والحقوق. وقد وهبوا عقلا وضميرا.",
    "Devanagari": "सभी मनुष्यों को गौरव और अधिकारों के मामले में जन्मजात "
    "स्वतन्त्रता और समानता प्राप्त है।",
    "Thai": "มนุษย์ ทั้งหลาย เกิดมา มีอิสระ และเสมอภาคกัน ในเกียรติศักดิ์ และสิทธิ "
    "ต่างมี เหตุผล และมโนธรรม",
    "Hangul": "모든 인간은 태어날 때부터 자유로우며 그 존엄과 권리에 있어 동등하다.",
    "Han": "人人生而自由， 在尊严 和权利上 一律平等。 他们赋有 理性和良心， 并应以 兄弟关系 的精神 相对待。",
    "Other": "ყველა ადამიანი დაბადებულია თავისუფალი და თანასწორი თავისი ღირსებითა და უფლებებით.",
}


def compute_expected_counts(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def test_counts_match_brute_force_on_edge_case_and_long_texts(spark):
    text_at_threshold = " ".join(
        ["a b c d e", *generate_random_words(1, 40), "a b c d e"]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a a",
        "a a a a a",
        "<b> # 5% |\n<b> # 5% |\n \n \n<b> # 5% |\r",
        text_at_threshold,
        text_at_threshold.replace(generate_random_words(1, 1)[0], ""),
        " ".join(generate_random_words(2, 300_000, vocabulary=15)),
        "x" * 500_000,
    ]
    rows = collect_sorted(evaluate_quality(make_documents_df(spark, texts)))
    for text, row in zip(texts, rows, strict=True):
        assert compute_expected_counts(text or "").items() <= row.items()
        assert not (row["kept"] and row["base_failed"])
    assert [row["base_failed"] for row in rows[-4:-2]] == [False, True]


def test_token_metrics_match_sentencepiece(spark):
    text = f"{TEXT_BY_SCRIPT['Latin']} {TEXT_BY_SCRIPT['Hangul']} 𓀀"
    tokenizer = sentencepiece.SentencePieceProcessor(
        str(get_tokenizer_path("piece_bpe_32k.model"))
    )
    token_ids = [
        token_id for word in text.split() for token_id in tokenizer.encode(word)
    ]
    [row] = collect_rows(evaluate_quality(make_documents_df(spark, [text])))
    assert row["piece_chars_per_token"] == len(text.replace(" ", "")) / len(token_ids)
    assert (
        0
        < row["byte_fallback_share"]
        == sum(map(tokenizer.is_byte, token_ids)) / len(token_ids)
    )


def test_entropy_is_normalized_per_window():
    token_ids = [[], [1], [7] * 100, list(range(200)), [1, 2] * 64]
    assert compute_token_entropy(Ragged.from_lists(token_ids)) == pytest.approx(
        [0, 0, 0, 1, 1 / math.log2(64)]
    )


def test_prose_passes_quality_band_for_its_script(spark):
    rows = collect_sorted(
        evaluate_quality(make_documents_df(spark, list(TEXT_BY_SCRIPT.values())))
    )
    assert [(row["script"], row["reason"]) for row in rows] == [
        (script, None) for script in TEXT_BY_SCRIPT
    ]


def test_low_quality_text_is_rejected_with_reason(spark):
    # Synthetic texts, deliberately corrupted for this test.
    rng = random.Random(0)
    words = TEXT_BY_SCRIPT["Latin"].split()
    text_by_reason = {
        "too few words": "Hello there",
        "repeated passages": "buy it now or never " * 9,
        "no band": " ".join(map(str, range(30))),
        "byte fallback": " ".join(
            word + chr(0x13000 + i) for i, word in enumerate(words)
        ),
        "short tokens": " ".join(
            base64.b64encode(rng.randbytes(30)).decode() for _ in words
        ),
        "low token entropy": " | ".join(words),
    }
    rows = collect_sorted(
        evaluate_quality(make_documents_df(spark, list(text_by_reason.values())))
    )
    assert [(row["reason"], row["kept"]) for row in rows] == [
        (reason, False) for reason in text_by_reason
    ]


def test_language_band_overrides_script_band(spark):
    docs_df = make_documents_df(
        spark, [TEXT_BY_SCRIPT["Latin"]] * 3, lang=["xx", "en", None]
    )
    rows = collect_sorted(
        evaluate_quality(docs_df, SCRIPT_BANDS | {"xx": QualityBand(1, 2, 1, 0)})
    )
    assert [row["reason"] for row in rows] == ["long tokens", None, None]


def test_filter_preserves_duplicate_rows_null_ids_and_conflicting_columns(spark):
    texts = [TEXT_BY_SCRIPT["Latin"], TEXT_BY_SCRIPT["Latin"], None]
    conflicting_columns = dict.fromkeys(
        ["kept", "row", "doc", "n_words", "a.b"], ["own"] * 3
    )
    docs_df = make_documents_df(spark, texts, [None, None, 1], **conflicting_columns)
    assert collect_rows(drop_low_quality(docs_df)) == collect_rows(
        docs_df.filter("doc_id IS NULL")
    )
    assert [row["kept"] for row in collect_sorted(evaluate_quality(docs_df))] == [
        True,
        True,
        False,
    ]
    assert drop_low_quality(docs_df.limit(0)).count() == 0


def test_keeps_most_high_quality_and_drops_most_low_quality_sample_docs(
    spark, sample_dir
):
    report = index_by_key(queries.fertility_quality(spark, sample_dir), "doc_id")
    for doc in read_sample_rows(sample_dir, "documents"):
        assert (
            compute_expected_counts(doc["text"]).items()
            <= report[doc["doc_id"]].items()
        )
    labels = read_sample_rows(sample_dir, "labels")
    confusion_matrix = Counter(
        (label["quality"], report[label["doc_id"]]["kept"]) for label in labels
    )
    assert confusion_matrix[1, True] > 20 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 4 * confusion_matrix[0, True]
