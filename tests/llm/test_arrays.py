import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from creditweir.llm.arrays import Ragged, iter_bounded_slices, merge_components
from creditweir.llm.tasks import rebatch_by_group
from creditweir.llm.vocabularies import WordCache
from creditweir.llm.words import split_words


def ragged_to_lists(ragged):
    return [
        ragged.values[start:end].tolist()
        for start, end in zip(ragged.starts, ragged.ends)
    ]


def split_texts_into_words(texts):
    return split_words(Ragged.from_binary(pa.array(["sliced off", *texts])[1:]))


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab é\n\t")))
def test_split_words_matches_per_text_split(texts):
    words = split_texts_into_words(texts)
    vocabulary = words.vocabulary.to_pylist()
    actual = [
        [vocabulary[word_id] for word_id in row] for row in ragged_to_lists(words.ids)
    ]
    assert actual == [(text or "").encode().split() for text in texts]


def test_slices_cover_all_items_and_exceed_limit_only_for_single_item():
    slices = list(iter_bounded_slices(np.array([0, 3, 2, 9, 0, 5, 0, 1]), 5))
    assert [(part.start, part.stop) for part in slices] == [
        (0, 3),
        (3, 4),
        (4, 7),
        (7, 8),
    ]


def test_merge_components_labels_shuffled_chain_with_min_id():
    chain = np.random.default_rng(0).permutation(np.arange(2, 200))
    assert (
        merge_components(np.arange(200), chain[:-1], chain[1:]).tolist()
        == [0, 1] + [2] * 198
    )


def test_rebatch_merges_groups_spanning_batches():
    keys_by_batch = [[1, 1], [1], [], [1, 2, 3], [3]]
    batches = (
        pa.record_batch({"key": pa.array(keys, pa.int64())}) for keys in keys_by_batch
    )
    groups = [
        group
        for _, bounds in rebatch_by_group(batches, ["key"])
        for group in ragged_to_lists(bounds)
    ]
    assert groups == [[1, 1, 1, 1], [2], [3, 3]]


def test_word_cache_encodes_each_word_once_until_full():
    for capacity, expected in ((2**20, ["ab", "c", "d"]), (0, ["ab", "c", "d", "ab"])):
        cache_misses = []

        def encode(words, cache_misses=cache_misses):
            cache_misses.extend(words)
            return [list(word.encode()) for word in words]

        cache = WordCache(encode, capacity)
        assert ragged_to_lists(
            cache.tokens(split_texts_into_words(["ab c ab", ""]))
        ) == [[97, 98, 99, 97, 98], []]
        assert ragged_to_lists(cache.tokens(split_texts_into_words(["d ab"]))) == [
            [100, 97, 98]
        ]
        assert cache_misses == expected
