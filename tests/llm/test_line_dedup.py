import random
from collections import Counter

import pytest

from creditweir.llm import duckdb_sql, queries
from creditweir.llm.line_dedup import dedup_lines, drop_common_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    make_documents_df,
    collect_sorted,
)
from tests.support import assert_same_rows, collect_rows


def compute_expected_results(texts, min_documents):
    def normalize(line):
        return line.encode().strip().lower()

    lines_by_doc = [(text or "").split("\n") for text in texts]
    doc_frequency = Counter(
        key for lines in lines_by_doc for key in set(map(normalize, lines)) if key
    )
    for lines in lines_by_doc:
        kept_lines = [
            line for line in lines if doc_frequency[normalize(line)] < min_documents
        ]
        yield "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


def collect_results(df):
    return [
        (row["kept_text"], row["n_lines"], row["n_dropped"])
        for row in collect_sorted(df)
    ]


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_dedup_lines_matches_brute_force(spark, settings, broadcast_bytes):
    settings("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    rng = random.Random(0)
    lines = [
        "",
        " \t",
        "Menu",
        " menu\r",
        "\x0bMENU",
        "Été",
        "été",
        "éTé",
        "\u00a0menu",
    ]
    lines += [f"line {i}" for i in range(60)]
    texts = [*EDGE_CASE_TEXTS, *("\n".join(rng.choices(lines, k=5)) for _ in range(40))]
    texts.append("\n".join(f"own {i}\nmenu" for i in range(100_000)))
    assert collect_results(dedup_lines(make_documents_df(spark, texts), 3)) == list(
        compute_expected_results(texts, 3)
    )


def test_document_frequency_ignores_repeated_lines_and_duplicate_rows(spark):
    rows = [(None, "b\nc"), (1, "a\na\na\nb"), (1, "a\na\na\nb"), (2, "a\nb")]
    ids, texts = zip(*rows)
    expected = [("c", 2, 1), ("a\na\na", 4, 1), ("a\na\na", 4, 1), ("a", 2, 1)]
    assert (
        collect_results(dedup_lines(make_documents_df(spark, texts, ids), 3))
        == expected
    )


def test_keeps_lines_shorter_than_min_chars(spark):
    result_df = dedup_lines(
        make_documents_df(spark, ["é\nab"] * 2), min_documents=2, min_chars=2
    )
    assert collect_results(result_df) == [("é", 2, 1)] * 2


def test_filter_modifies_only_text_column(spark):
    conflicting_columns = dict.fromkeys(
        ["positions", "fingerprint", "doc", "added", "n_lines"], [7] * 3
    )
    docs_df = make_documents_df(spark, ["a\nb", "a", None], **conflicting_columns)
    expected = [
        row | {"text": text}
        for row, text in zip(collect_sorted(docs_df), ["b", "", None])
    ]
    assert collect_sorted(drop_common_lines(docs_df, 2)) == expected
    assert collect_results(dedup_lines(docs_df, 2)) == [
        ("b", 2, 1),
        ("", 1, 1),
        ("", 1, 0),
    ]
    assert drop_common_lines(docs_df.limit(0)).count() == 0


def test_report_matches_duckdb(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, duckdb_sql.COMMON_LINE_REMOVAL)
    assert_same_rows(
        collect_rows(queries.common_line_removal(spark, sample_dir)), expected
    )
