"""Batch text encoding with the Hugging Face ``tokenizers`` library."""

import json
import os
from functools import cached_property

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from creditweir.llm.arrays import Ragged
from creditweir.llm.vocabularies import WordCache
from creditweir.llm.words import byte_class, split_before, match_byte_class

_VISIBLE = byte_class(rb"[!-~]")
_WHITE_SPACE = byte_class(rb"[\x20\x09-\x0D]")
_ALPHANUMERIC = byte_class(rb"[A-Za-z0-9]")
_PUNCTUATION = byte_class(rb"[!-/:-@\[-`{-~]")
# UTF-8 leading bytes that never start a whitespace character.
_NEVER_WHITE_SPACE = byte_class(rb"[!-~\xC3-\xE0\xE4-\xF4]")


class JsonTokenizer:
    """Encodes without special tokens, treating special token strings in the input as plain text.

    A plain byte-level tokenizer only merges within matches of its pre-tokenizer regex. In that
    case, texts are split at guaranteed match boundaries and each distinct segment is encoded once,
    which is several times faster and produces the same IDs. Other tokenizers receive full texts.
    """

    def __init__(self, definition: bytes):
        self._definition = definition
        self.vocabulary_size = (
            max(Tokenizer.from_buffer(definition).get_vocab().values()) + 1
        )
        self._splits_by_pattern = _is_plain_byte_level(json.loads(definition))

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token IDs for each text, without truncation."""
        text_bytes = Ragged.from_binary(texts)
        is_boundary = _find_safe_boundaries(text_bytes) & self._splits_by_pattern
        return self._cache.tokens(split_before(text_bytes, is_boundary))

    @cached_property
    def _cache(self) -> WordCache:
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

        def encode(segments: list[str]) -> list[list[int]]:
            encodings = tokenizer.encode_batch_fast(segments, add_special_tokens=False)
            return [encoding.ids for encoding in encodings]

        return WordCache(encode)


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(token["special"] for token in definition["added_tokens"])
    )


def _find_safe_boundaries(texts: Ragged) -> np.ndarray:
    """Return a mask of bytes that are guaranteed to start a pre-tokenizer match.

    These are a space before a word, whitespace after a word, and punctuation after an
    alphanumeric character.
    """
    is_boundary = np.zeros(len(texts.values), bool)
    left, right = texts.values[:-1], texts.values[1:]
    is_boundary[:-1] = (left == ord(" ")) & match_byte_class(right, _NEVER_WHITE_SPACE)
    is_boundary[texts.ends[texts.lengths > 0] - 1] = False
    is_boundary[1:] |= match_byte_class(left, _VISIBLE) & match_byte_class(
        right, _WHITE_SPACE
    )
    is_boundary[1:] |= match_byte_class(left, _ALPHANUMERIC) & match_byte_class(
        right, _PUNCTUATION
    )
    return is_boundary
