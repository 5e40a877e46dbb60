"""All addresses, numbers and secrets in these tests are synthetic or published examples."""

import hashlib
import random
import re

from creditweir.llm import queries
from creditweir.llm.personal_data import find_personal_data, redact
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    read_sample_rows,
)
from tests.support import index_by_key

CARD_NUMBER = "4111 1111-1111 1111"


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_card(match):
    luhn_terms = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(match)))
    ]
    return 16 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


BASIC_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def compute_expected_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASIC_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def detect_spans(spark, texts):
    return [
        row["spans"]
        for row in collect_sorted(find_personal_data(make_documents_df(spark, texts)))
    ]


def test_basic_spans_match_reference_regexes_on_fuzzed_texts(spark):
    rng = random.Random(0)
    fragments = [
        CARD_NUMBER,
        "a@b.c",
        "10.0.0.1",
        "256",
        "+1 (555) 010-9999",
        " order ",
        *"😀é_.@- +0\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "00000000000001.2.3.4",
        f"1 {CARD_NUMBER}",
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(600)]
    for text, spans in zip(texts, detect_spans(spark, texts), strict=True):
        basic_spans = [
            (s["kind"], s["start"], s["end"])
            for s in spans
            if s["kind"] in BASIC_PII_RULES
        ]
        assert basic_spans == compute_expected_spans(text), text


def test_validators_and_context_determine_detections_and_scores(spark):
    cases = {
        "GB82 WEST 1234 5698 7654 32": [("iban", 0.9)],
        "GB83 WEST 1234 5698 7654 32": [],
        CARD_NUMBER: [("card", 0.8)],
        f"my VISA: {CARD_NUMBER}": [("card", 1.0)],
        f"{CARD_NUMBER} is the serial": [("card", 0.6)],
        f"visa {'x ' * 30}{CARD_NUMBER}": [("card", 0.8)],
        "version 1.2.3.4": [("ip", 0.5)],
        "378282246310005": [],
        "amex 378282246310005": [("short_card", 0.7)],
        "amex 378282246310006": [],
        "CPF 111.444.777-35": [("cpf", 0.7)],
        "CPF 111.444.777-36 CPF 00000000000": [],
        "ssn 123-45-6789": [("ssn", 0.6)],
        "ssn 666-45-6789": [],
        "call (555) 010-9999": [("local_phone", 0.6)],
        "recall (555) 010-9999": [],
        "call +1 (555) 010-9999": [("phone", 1.0)],
        'api_key = "a1b2c3d4e5f6a7b8c9d0e1f2"': [("secret", 0.5)],
        "commit a1b2c3d4e5f6a7b8c9d0e1f2": [],
    }
    results = [
        [(s["kind"], s["score"]) for s in spans]
        for spans in detect_spans(spark, list(cases))
    ]
    assert dict(zip(cases, results)) == cases


def test_handles_long_runs_and_many_spans(spark):
    long_runs = [
        "7" * 500_000,
        "7 " * 250_000,
        "a" * 500_000 + " @",
        "a@" + "b." * 250_000 + "c",
    ]
    *spans_by_run, email_spans = detect_spans(spark, [*long_runs, "é a@b.cd " * 50_000])
    assert list(map(len, spans_by_run)) == [0, 0, 0, 1]
    assert [span["start"] for span in email_spans] == list(range(2, 450_000, 9))


def test_redaction_replaces_overlapping_spans_once(spark):
    cases = {
        None: None,
        "": "",
        "nothing here": "nothing here",
        f"😀 {CARD_NUMBER}, a@b.cd": "😀 <CARD>, <EMAIL>",
        "x@10.0.0.1 and 10.0.0.2!": "<EMAIL> and <IP>!",
    }
    rows = collect_sorted(
        redact(find_personal_data(make_documents_df(spark, list(cases))))
    )
    assert {row["text"]: row["redacted"] for row in rows} == cases


def test_preserves_duplicate_rows_and_plan_has_no_python_udf_or_shuffle(spark):
    docs_df = make_documents_df(
        spark, ["a@b.cd"] * 2, [None] * 2, spans=[1, 1], doc=[2, 2], added=[3, 3]
    )
    result_df = find_personal_data(
        docs_df.selectExpr("*", "0 AS match", "0 AS digits", "0 AS i")
    )
    assert [
        (len(r["spans"]), r["doc"], r["added"]) for r in collect_sorted(result_df)
    ] == [(1, 2, 3)] * 2
    assert not re.search(
        "Python|Exchange", result_df._jdf.queryExecution().executedPlan().toString()
    )
    assert find_personal_data(docs_df.limit(0)).count() == 0


def test_report_hashes_basic_spans(spark, sample_dir):
    report = index_by_key(queries.personal_data_spans(spark, sample_dir), "doc_id")
    for doc in read_sample_rows(sample_dir, "documents"):
        spans, row = compute_expected_spans(doc["text"]), report[doc["doc_id"]]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert (
            row["base_sha256"] == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert row["spans"].startswith(serialized_spans)
        assert sum(row[f"n_{kind}"] for kind in BASIC_PII_RULES) == len(spans)
