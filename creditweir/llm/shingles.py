"""Build word shingles for a batch of texts: hashes for signatures and exact ids for comparison.

Texts are lowercased and split on ASCII whitespace. A text with at least one word but fewer than
the shingle width produces a single shingle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from creditweir.llm.arrays import (
    Ragged,
    factorize_rows,
    group_sorted_keys,
    hash_splitmix64,
    count_by_key,
)
from creditweir.llm.words import Words, split_words, sliding_windows

_CELLS_PER_STEP = 2**22


def hash_shingles(texts: pa.Array, width: int) -> Ragged:
    """Return a 64-bit hash of each shingle, in order. Hashes are stable across batches."""
    words = _words(texts)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, np.asarray(words.vocabulary)), np.uint64
    )
    padded_hashes = np.append(word_hashes, np.uint64(0))
    windows = sliding_windows(words.ids, width)
    shingle_hashes = np.zeros(len(windows.values), np.uint64)
    for position, word_ids in enumerate(windows.values.T):
        shingle_hashes += hash_splitmix64(padded_hashes + position)[word_ids]
    return Ragged(shingle_hashes, windows.offsets)


def build_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's distinct shingles as collision-free integer ids."""
    windows = sliding_windows(_words(texts).ids, width)
    text_indices, shingle_ids = np.divmod(
        count_by_key(windows.owners() << 32 | factorize_rows(windows.values))[0], 2**32
    )
    return Ragged.from_lengths(
        shingle_ids, np.bincount(text_indices, minlength=len(texts))
    )


def compute_jaccard_matrix(sets: Ragged, left: slice, right: slice) -> np.ndarray:
    """Compute exact pairwise Jaccard similarity between non-empty sets in ``left`` and ``right``.

    Intersection sizes come from products of an incidence matrix with a column per shared shingle.
    """
    packed_pairs = np.sort(sets.values << 32 | sets.owners())
    postings = group_sorted_keys(packed_pairs >> 32)
    postings = Ragged(packed_pairs % 2**32, postings.offsets).take(
        np.flatnonzero(postings.lengths > 1)
    )
    sizes = sets.lengths
    intersections = np.zeros((len(sizes[left]), len(sizes[right])))
    chunk_size = max(_CELLS_PER_STEP // len(sets), 1)
    for start in range(0, len(postings), chunk_size):
        chunk = postings[start : start + chunk_size]
        incidence = np.zeros((len(sets), len(chunk)), np.float32)
        incidence[chunk.values, chunk.owners()] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections / (sizes[left, None] + sizes[right] - intersections)


def _words(texts: pa.Array) -> Words:
    return split_words(Ragged.from_binary(pc.utf8_lower(texts)))
