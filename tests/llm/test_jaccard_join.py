import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from creditweir.llm import jaccard_join, lsh_forest, queries
from creditweir.llm.jaccard_join import JaccardJoin
from creditweir.llm.lsh_forest import LshForest
from creditweir.llm.shingles import hash_shingles
from creditweir.llm.tiles import map_tiles
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    generate_random_words,
    read_sample_rows,
)
from tests.support import collect_rows

SMALL_BLOCK_JOIN = JaccardJoin(LshForest(block_texts=8), block_texts=7)


def compute_expected_links(texts):
    def get_shingles(text):
        words = (text or "").lower().encode().split()
        return {
            tuple(words[i : i + 5])
            for i in range(max(len(words) - 4, text is not None))
        }

    shingle_sets = [
        (i, shingles) for i, shingles in enumerate(map(get_shingles, texts)) if shingles
    ]
    for (i, a), (j, b) in itertools.combinations(shingle_sets, 2):
        overlap = len(a & b)
        if 5 * overlap >= 4 * (len(a) + len(b) - overlap):
            yield i, j, overlap / (len(a) + len(b) - overlap)


def compute_expected_classes(texts):
    class_ids, link_counts = list(range(len(texts))), [0] * len(texts)
    for i, j, _ in compute_expected_links(texts):
        low, high = sorted([class_ids[i], class_ids[j]])
        class_ids = [low if class_id == high else class_id for class_id in class_ids]
        link_counts[i] += 1
        link_counts[j] += 1
    return list(zip(class_ids, link_counts))


def collect_results(df):
    return [(row["class_id"], row["n_links"]) for row in collect_sorted(df)]


@pytest.fixture(scope="module")
def texts():
    """Return a near-duplicate cluster, a chain, pairs around the threshold, and exact duplicates."""
    rng = random.Random(0)
    base_words = generate_random_words(1, 150)
    chain_words = generate_random_words(2, 400)
    cluster = [
        [w if rng.random() > 0.015 else f"edit{n}" for w in base_words]
        for n in range(50)
    ]
    chain = [chain_words[start : start + 100] for start in range(0, 300, 8)]
    sources = [generate_random_words(seed, 104) for seed in range(10, 30)]
    borderline = [
        words[:length] for words in sources for length in (104, rng.choice([83, 84]))
    ]
    corpus = [
        " ".join(words) for words in cluster + chain + borderline + cluster[:3] * 10
    ]
    corpus += [*EDGE_CASE_TEXTS, "WORD\n", corpus[0].upper()]
    rng.shuffle(corpus)
    return corpus


@pytest.fixture
def dealt_rows(monkeypatch):
    """Record how many rows are assigned to tiles, first in the LSH forest, then for comparison."""
    row_counts = []

    def spy_map_tiles(members_df, *args):
        row_counts.append(members_df.groupBy().sum("blocks_met").first()[0] or 0)
        return map_tiles(members_df, *args)

    for module in (lsh_forest, jaccard_join):
        monkeypatch.setattr(module, "map_tiles", spy_map_tiles)
    return row_counts


def test_prefix_is_shortened_to_meet_target_recall():
    assert [
        LshForest(target_recall=r).shortest_prefix() for r in (0.8, 0.99, 0.9999)
    ] == [12, 9, 6]
    with pytest.raises(ValueError):
        LshForest(threshold=0.1, trees=2).shortest_prefix()


def test_prefix_collision_rate_matches_recall_estimate():
    forest = LshForest()
    sources = [generate_random_words(seed, 104) for seed in range(500)]
    pairs = pa.array(
        [" ".join(words[:length]) for words in sources for length in (104, 84)]
    )
    labels = b"".join(forest.sign(hash_shingles(pairs, 5))["labels"].to_pylist())
    labels = np.frombuffer(labels, np.uint8).reshape(-1, 2, forest.trees, forest.depth)
    collisions = (labels[:, 0] == labels[:, 1]).cumprod(axis=2)
    prefix_lengths = np.arange(1, forest.depth + 1)
    assert collisions.mean(axis=(0, 1)) == pytest.approx(0.8**prefix_lengths, abs=0.015)
    assert collisions.any(axis=1).mean(axis=0) == pytest.approx(
        forest.recall(prefix_lengths), abs=0.04
    )


@pytest.mark.parametrize("join", [JaccardJoin(), SMALL_BLOCK_JOIN])
def test_classes_and_link_counts_match_brute_force(spark, texts, join):
    assert collect_results(
        join.classes(make_documents_df(spark, texts))
    ) == compute_expected_classes(texts)


def test_distinct_text_pairs_are_emitted_once_with_exact_similarity(spark, texts):
    links = list(compute_expected_links(texts))
    duplicate_ids = {j for _, j, jaccard in links if jaccard == 1}
    rows = collect_rows(SMALL_BLOCK_JOIN.pairs(make_documents_df(spark, texts)))
    actual = [
        (*sorted([row["left_id"], row["right_id"]]), row["jaccard"]) for row in rows
    ]
    assert sorted(actual) == [
        link for link in links if not duplicate_ids & set(link[:2])
    ]


def test_dense_cluster_has_exact_counts_without_pairwise_comparison(spark, dealt_rows):
    base_words = generate_random_words(5, 120)
    cluster = [
        [*base_words[: n % 120], f"edit{n}", *base_words[n % 120 + 1 :]]
        for n in range(600)
    ]
    texts = [
        " ".join(words)
        for words in (
            *cluster,
            base_words[:100],
            base_words[:85] + generate_random_words(6, 20),
        )
    ]
    join = JaccardJoin(LshForest(block_texts=20), block_texts=20)
    assert collect_results(
        join.classes(make_documents_df(spark, texts))
    ) == compute_expected_classes(texts)
    forest_row_count, comparison_row_count = dealt_rows
    assert forest_row_count < 2 * 32 * len(texts) and comparison_row_count < 2 * len(
        texts
    )


def test_templates_at_and_below_threshold_skip_pairwise_comparison(spark, dealt_rows):
    def render_pages(template, slots, count):
        format_parts = [
            f"value{{0}}-{i}" if i in slots else word for i, word in enumerate(template)
        ]
        return list(map(" ".join(format_parts).format, range(count)))

    at_threshold = render_pages(generate_random_words(7, 94), {20, 50}, 250)
    below_threshold = render_pages(generate_random_words(8, 130), {20, 50, 80}, 250)
    # These two have few unique shingles, so they must be compared with every page of the template.
    outliers = [" ".join(generate_random_words(8, 130)), f"{below_threshold[0]} again"]
    texts = at_threshold + below_threshold + outliers
    actual = collect_results(
        JaccardJoin(block_texts=20).classes(make_documents_df(spark, texts))
    )
    assert actual == compute_expected_classes(texts)
    assert actual[0] == (0, 249) and actual[250] == (250, 1) and actual[251] == (251, 0)
    assert dealt_rows[-1] < len(texts)


def test_keeps_one_row_per_class_regardless_of_id_length_and_columns(spark):
    long_doc_words = generate_random_words(3, 200_000)
    rows = [
        (None, "no id and alone", True),
        (None, "no id and a copy", False),
        (1, "no id and a copy", True),
        (2, "a repeated row", True),
        (2, "a repeated row", False),
        (3, None, True),
        (4, "", True),
        (5, " ".join(long_doc_words), True),
        (6, " ".join(long_doc_words[9000:]), False),
        (
            7,
            " ".join(long_doc_words[:100_000] + generate_random_words(4, 100_000)),
            True,
        ),
        (8, " \n", False),
        (9, None, True),
    ]
    ids, contents, keep_flags = zip(*rows)
    conflicting_columns = dict.fromkeys(
        ["fingerprint", "doc", "row", "n_links", "leads"], keep_flags
    )
    docs_df = make_documents_df(
        spark, contents, ids, **conflicting_columns
    ).withColumnRenamed("leads", "stays")
    deduplicated_df = JaccardJoin().one_per_class(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(doc_id, text) for doc_id, text, should_keep in rows if should_keep]
    assert [
        (row["doc_id"], row["text"]) for row in collect_sorted(deduplicated_df)
    ] == expected


def test_empty_input_has_no_classes(spark):
    assert JaccardJoin().classes(make_documents_df(spark, [])).count() == 0


def test_sample_classes_match_brute_force(spark, sample_dir):
    docs = sorted(
        read_sample_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    classes_by_index = compute_expected_classes([doc["text"] for doc in docs])
    expected = [
        (docs[index]["doc_id"], link_count) for index, link_count in classes_by_index
    ]
    assert (
        collect_results(queries.near_duplicate_classes(spark, sample_dir)) == expected
    )
