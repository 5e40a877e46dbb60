"""Load tokenizer files for use on executors, and cache tokenization results per word."""

import os
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from creditweir.llm.arrays import Ragged
from creditweir.llm.tasks import iter_text_slices
from creditweir.llm.words import Words
from creditweir.sources.folders import Folder

_BYTES_PER_CALL = 2**15


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file, given either its path or its file name in ``TOKENIZER_DIR``.

    The file only needs to be accessible from the driver.
    """
    folder, _, name = path.rpartition("/")
    folder = folder or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return Folder(spark, folder).read(name)


class WordCache:
    """A cache of token ids per distinct word, cleared when it exceeds ``max_bytes``."""

    def __init__(
        self,
        encode: Callable[[list[str]], Sequence[Sequence[int]]],
        max_bytes: int = 2**26,
    ):
        self._encode = encode
        self._capacity = max_bytes
        self._clear()

    def tokens(self, words: Words) -> Ragged:
        """Return each text's token ids by concatenating the token ids of its words."""
        # Build the hash table on the batch, which has fewer words than the cache.
        batch_indices = (
            pc.index_in(self._words, words.vocabulary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(words.vocabulary), -1)
        cache_indices[batch_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._add(words.vocabulary.take(misses))
        tokens = words.ids.substitute(self._tokens.take(cache_indices))
        cache_bytes = (
            self._words.nbytes
            + self._tokens.values.nbytes
            + self._tokens.offsets.nbytes
        )
        if cache_bytes > self._capacity:
            self._clear()
        return tokens

    def _add(self, words: pa.Array) -> None:
        texts = words.cast(pa.large_string())
        token_chunks = [self._tokens]
        for row_slice in iter_text_slices(texts, _BYTES_PER_CALL):
            token_chunks.append(
                Ragged.from_lists(self._encode(np.asarray(texts[row_slice]).tolist()))
            )
        self._words = pa.concat_arrays([self._words, words])
        self._tokens = Ragged.concatenate(token_chunks)

    def _clear(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._tokens = Ragged.from_lists([])
