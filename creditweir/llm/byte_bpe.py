"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

import base64
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditweir.llm.arrays import Ragged, iter_bounded_slices
from creditweir.llm.columns import with_struct_fields
from creditweir.llm.tasks import (
    make_batched_udf,
    to_list_array,
    prepare_session,
    sanitize_text,
)
from creditweir.llm.vocabularies import read_vocabulary

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
# The pre-tokenization pattern the rank files were trained with. Tokens never span two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions where a split pattern match ends regardless of the surrounding context: before a
# run of whitespace, and between a letter or digit and punctuation.
_SAFE_BOUNDARY = regex.compile(r"(?<=\S)(?=\s)|(?<=[\p{L}\p{N}])(?=\p{P})")
_CHUNK_CHARS = 2**15
_BYTES_PER_STEP = 2**18
_TOKENS_PER_STEP = 2**18


class ByteBpe:
    """A tokenizer backed by a rank file. Lookup tables are built lazily where it is first used."""

    def __init__(self, rank_file: bytes, chunk_chars: int = _CHUNK_CHARS):
        self._rank_file = rank_file
        self._chunk_chars = chunk_chars

    def encode(self, text: str) -> list[int]:
        """Encode text of any length as token ids. Special tokens are treated as ordinary text."""
        if len(text) <= self._chunk_chars:
            return self._by_pattern.encode_ordinary(text)
        ids = []
        for chunk in self._chunks(text):
            if len(chunk) <= 2 * self._chunk_chars:
                ids += self._by_pattern.encode_ordinary(chunk)
            else:
                # tiktoken's regex engine overflows its stack on very long runs of whitespace.
                for match in regex.finditer(SPLIT_PATTERN, chunk):
                    ids += self._unsplit.encode_ordinary(match[0])
        return ids

    def decode(self, ids: Ragged) -> Ragged:
        """Decode each row of token ids to raw bytes, which may not be valid UTF-8."""
        if not np.all((ids.values >= 0) & (ids.values < len(self._token_bytes))):
            raise ValueError("a token id is null or not in the rank file")
        return ids.substitute(self._token_bytes)

    def _chunks(self, text: str) -> Iterator[str]:
        start = 0
        while boundary := _SAFE_BOUNDARY.search(text, start + self._chunk_chars):
            yield text[start : boundary.start()]
            start = boundary.start()
        yield text[start:]

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        lines = map(bytes.split, self._rank_file.strip().splitlines())
        return {base64.b64decode(token): int(rank) for token, rank in lines}

    @cached_property
    def _token_bytes(self) -> Ragged:
        token_by_rank = {rank: token for token, rank in self._ranks.items()}
        return Ragged.from_binary(
            pa.array(map(token_by_rank.get, range(max(token_by_rank) + 1)))
        )

    @cached_property
    def _by_pattern(self) -> tiktoken.Encoding:
        return self._encoding(SPLIT_PATTERN)

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._encoding("(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


def encode_texts(
    docs: DataFrame, rank_file: str = MULTILINGUAL_RANKS, verify: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` for each row's full ``text``, without special tokens.

    Null or empty text produces no ids. Long text is encoded in chunks split at safe boundaries,
    which gives the same ids as encoding it in one call. Duplicate rows are encoded independently.

    ``verify`` decodes the ids in the same pass and adds a ``lossless`` round-trip flag.
    """
    tokenizer = _broadcast_tokenizer(docs, rank_file)

    def encode(texts: pa.Array) -> dict:
        ids = Ragged.from_lists(
            [tokenizer.value.encode(text) for text in texts.to_pylist()]
        )
        fields = {"token_ids": to_list_array(ids), "n_tokens": ids.lengths}
        if verify:
            fields["lossless"] = pc.equal(
                tokenizer.value.decode(ids).to_binary(), texts
            )
        return fields

    schema = "token_ids array<int>, n_tokens long" + ", lossless boolean" * verify
    return with_struct_fields(
        docs, make_batched_udf(encode, schema, _BYTES_PER_STEP)(sanitize_text())
    )


def decode_ids(df: DataFrame, rank_file: str = MULTILINGUAL_RANKS) -> DataFrame:
    """Add ``decoded``, the raw bytes of ``token_ids``, which may end mid-character.

    A null or empty list decodes to empty bytes. A null or out-of-range id fails the job.
    """
    tokenizer = _broadcast_tokenizer(df, rank_file)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            lengths = batch.value_lengths().fill_null(0).to_numpy()
            for chunk in iter_bounded_slices(lengths, _TOKENS_PER_STEP):
                ids = Ragged.from_lengths(
                    np.asarray(batch[chunk].flatten()), lengths[chunk]
                )
                yield tokenizer.value.decode(ids).to_binary().cast(pa.binary())

    return df.withColumn("decoded", F.arrow_udf(decode, "binary")("token_ids"))


def _broadcast_tokenizer(df: DataFrame, rank_file: str) -> Broadcast:
    spark = prepare_session(df.sparkSession)
    return spark.sparkContext.broadcast(ByteBpe(read_vocabulary(spark, rank_file)))
