import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditweir.llm import duckdb_sql, queries
from creditweir.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    find_longest_matches,
)
from creditweir.llm.suffix_arrays import sort_suffixes
from creditweir.llm.tasks import BATCH_BYTES, make_batched_udf, prepare_session
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_benchmark_df,
    run_corpus_sql,
    make_documents_df,
    collect_sorted,
    generate_random_words,
)
from tests.support import assert_same_rows, index_by_key, collect_rows


def words_of(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def generate_overlapping_texts(seed, count, length_limit):
    rng = random.Random(seed)
    lengths = (rng.randrange(3, length_limit) for _ in range(count))
    return [
        " ".join(rng.choices(["a", "B,", "b", "é", "É"], k=length))
        for length in lengths
    ]


def find_common_runs(item_words, doc_words):
    """Yield ``(length, item_start, doc_start)`` for the longest match at each pair of offsets."""
    for i in range(len(item_words)):
        for j in range(len(doc_words)):
            matches = [a == b for a, b in zip(item_words[i:], doc_words[j:])]
            yield [*matches, False].index(False), i, j


@settings(deadline=None)
@given(st.lists(st.integers(1, 3)))
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 0]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert sort_suffixes(np.array(symbols)).tolist() == expected


@pytest.mark.parametrize("shard_bytes", [50, 2**20, 2**24])
def test_contamination_matches_brute_force(spark, shard_bytes):
    texts = [*EDGE_CASE_TEXTS, *generate_overlapping_texts(0, 60, 30)]
    items = [*EDGE_CASE_TEXTS, *generate_overlapping_texts(1, 12, 12)]
    result_df = find_contamination(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, items),
        window=5,
        shard_bytes=shard_bytes,
    )
    for doc_words, row in zip(
        map(words_of, texts), collect_sorted(result_df), strict=True
    ):
        runs = [
            (str(item_id), range(j, j + length))
            for item_id, item_words in enumerate(map(words_of, items))
            for length, _, j in find_common_runs(item_words, doc_words)
            if length >= min(5, len(item_words))
        ]
        hit_positions = {position for _, run in runs for position in run}
        assert (row["n_words"], row["n_hit"]) == (len(doc_words), len(hit_positions))
        assert row["item_ids"] == sorted({item_id for item_id, _ in runs})
        assert {
            m["start"] + k for m in row["matches"] for k in range(m["length"])
        } == hit_positions


def test_shard_can_exceed_spark_batch_size(spark):
    texts_df = (
        prepare_session(spark)
        .range(0, 25, 1, 1)
        .selectExpr("repeat(string(id % 10), 1000000) AS text")
    )
    shard_size_udf = make_batched_udf(
        lambda shard: [len(shard)] * len(shard), "long", 3 * BATCH_BYTES
    )
    assert [size for (size,) in texts_df.select(shard_size_udf("text")).collect()] == [
        12
    ] * 24 + [1]


def test_longest_matches_across_shards_equal_brute_force(spark):
    texts = [None, *generate_overlapping_texts(2, 30, 20)]
    items = [*generate_overlapping_texts(3, 10, 15), "unseen", None]
    result_df = find_longest_matches(
        make_documents_df(spark, texts), make_benchmark_df(spark, items), shard_bytes=80
    )
    match_by_item = index_by_key(result_df, "item_id")
    assert len(match_by_item) == 10
    for item_id, row in match_by_item.items():
        expected = min(
            (-length, i, doc_id, j)
            for doc_id, text in enumerate(texts)
            for length, i, j in find_common_runs(
                words_of(items[int(item_id)]), words_of(text)
            )
        )
        assert (
            -row["length"],
            row["item_start"],
            row["doc_id"],
            row["doc_start"],
        ) == expected


def test_flags_five_percent_overlap_and_scans_long_texts_fully(spark):
    passage = [f"p{i}" for i in range(13)]
    fillers = [
        generate_random_words(0, 247),
        generate_random_words(0, 248),
        ["same"] * 1_000_000,
    ]
    texts = [" ".join(filler + passage) for filler in fillers] + [
        " ".join(passage[:12]),
        "p12",
    ]
    benchmark_df = make_benchmark_df(
        spark, [" ".join([*passage, "more"])] * 3, [None, 10, 10]
    )
    rows = collect_sorted(
        find_contamination(make_documents_df(spark, texts), benchmark_df).drop("text")
    )
    assert [row["contaminated"] for row in rows] == [True] + [False] * 4
    assert [row["item_ids"] for row in rows] == [["", "10"]] * 3 + [[]] * 2
    assert rows[2]["matches"] == [{"start": 1_000_000, "length": 13}]


def test_filter_preserves_duplicate_rows_null_ids_and_conflicting_columns(spark):
    conflicting_columns = dict.fromkeys(["contaminated", "row", "n_hit"], [True] * 4)
    docs_df = make_documents_df(
        spark,
        ["fine", "fine", None, "a leak"],
        [None, None, 1, 2],
        **conflicting_columns,
    )
    assert (
        collect_sorted(drop_contaminated(docs_df, make_benchmark_df(spark, ["LEAK!"])))
        == collect_sorted(docs_df)[:3]
    )
    assert drop_contaminated(docs_df, make_benchmark_df(spark, [])).count() == 4
    assert (
        drop_contaminated(docs_df.limit(0), make_benchmark_df(spark, ["leak"])).count()
        == 0
    )


def test_report_matches_duckdb(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, duckdb_sql.BENCHMARK_CONTAMINATION)
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(
        collect_rows(queries.benchmark_contamination(spark, sample_dir)), expected
    )
