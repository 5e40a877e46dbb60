"""Text quality filters based on tokenization metrics from public tokenizers.

Vocabularies trained on prose cover prose well. Encoded data and corrupted text split into very
short tokens or single bytes, while lists and decorative text repeat a few tokens. Typical values
depend on the script, so each script or language has its own band of accepted values.
"""

from collections.abc import Mapping
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditweir.llm.arrays import (
    Ragged,
    iter_bounded_slices,
    concat_ranges,
    count_by_key,
)
from creditweir.llm.byte_bpe import MULTILINGUAL_RANKS, ByteBpe
from creditweir.llm.columns import with_struct_fields
from creditweir.llm.tasks import make_batched_udf, prepare_session, sanitize_text
from creditweir.llm.text_statistics import compute_basic_counts, detect_dominant_scripts
from creditweir.llm.vocabularies import WordCache, read_vocabulary
from creditweir.llm.words import split_words


class QualityBand(NamedTuple):
    """Inclusive thresholds for the quality metrics."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_byte_fallback_share: float
    min_token_entropy: float


# Scripts with little more than character-level vocabulary coverage yield short, repetitive tokens.
SCRIPT_BANDS = {
    "Latin": QualityBand(1.5, 8.0, 0.15, 0.83),
    "Cyrillic": QualityBand(1.3, 8.0, 0.15, 0.80),
    "Greek": QualityBand(1.0, 6.0, 0.30, 0.60),
    "Hebrew": QualityBand(0.9, 6.0, 0.30, 0.55),
    "Arabic": QualityBand(0.9, 6.0, 0.30, 0.55),
    "Devanagari": QualityBand(0.6, 4.0, 0.50, 0.55),
    "Thai": QualityBand(0.6, 4.0, 0.50, 0.55),
    "Hangul": QualityBand(0.6, 4.0, 0.70, 0.60),
    "Han": QualityBand(0.5, 4.0, 0.70, 0.70),
    "Other": QualityBand(0.2, 6.0, 1.00, 0.35),
}
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

_METRICS_SCHEMA = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,
    n_repeat_words bigint, script string, piece_chars_per_token double, bpe_chars_per_token double,
    byte_fallback_share double, token_entropy double"""
_ENTROPY_WINDOW_TOKENS = 64
_TOKENS_PER_STEP = 2**15
# Half the usual sizes, because each worker holds tokens for two vocabularies.
_BATCH_BYTES = 2**21
_CACHE_BYTES = 2**25


def evaluate_quality(
    docs: DataFrame,
    bands: Mapping[str, QualityBand] = SCRIPT_BANDS,
    piece_model: str = "piece_bpe_32k.model",
    rank_file: str = MULTILINGUAL_RANKS,
) -> DataFrame:
    """Add quality metrics for each full ``text``, a ``kept`` flag and a rejection ``reason``.

    Words are split on ASCII whitespace. The counts are ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words`` (words in repeated 5-grams). ``base_failed`` is true if
    a text has fewer than 10 words or more than 20% of its words are in repeated 5-grams.

    Each word is tokenized separately with a SentencePiece model and a byte-level BPE rank file,
    giving ``piece_chars_per_token`` and ``bpe_chars_per_token``. The higher value must be within
    the band, so poor coverage in one vocabulary does not reject a language.
    ``byte_fallback_share`` and ``token_entropy`` (0 to 1) use the SentencePiece tokens.

    The band is looked up by ``lang`` if that column exists and its value is in ``bands``, falling
    back to ``script``. Texts with no band, such as those without letters, are rejected. Null or
    empty texts get zero metrics and are rejected. Duplicate rows are evaluated independently.
    """
    spark = prepare_session(docs.sparkSession)
    vocabularies = (read_vocabulary(spark, file) for file in (piece_model, rank_file))
    calculator = spark.sparkContext.broadcast(_MetricsCalculator(*vocabularies))
    metrics_udf = make_batched_udf(
        lambda texts: calculator.value.measure(texts), _METRICS_SCHEMA, _BATCH_BYTES
    )
    is_repetitive = f"100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    lookup_keys = ["lang", "script"] if "lang" in docs.columns else ["script"]
    return (
        with_struct_fields(docs, metrics_udf(sanitize_text()))
        .withColumn("base_failed", F.expr(f"n_words < {MIN_WORDS} OR {is_repetitive}"))
        .withColumn(
            "reason",
            _get_rejection_reason(
                F.coalesce(*(_lookup_band(bands, key) for key in lookup_keys))
            ),
        )
        .withColumn("kept", F.col("reason").isNull())
    )


def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that pass ``evaluate_quality`` with the given options, unchanged."""
    input_columns = [name for name in docs.columns if name in ("text", "lang")]
    evaluated = evaluate_quality(
        docs.select(F.struct("*").alias("row"), *input_columns), **options
    )
    return evaluated.filter("kept").select("row.*")


def compute_token_entropy(tokens: Ragged) -> np.ndarray:
    """Return each text's token entropy normalized to [0, 1], or 0 for fewer than two tokens.

    Entropy grows with length, so each text is split into equal windows of at most 64 tokens and
    entropy is computed per window. The same thresholds then apply to texts of any length.
    """
    n_windows = -(-tokens.lengths // _ENTROPY_WINDOW_TOKENS)
    text_indices = np.repeat(np.arange(len(tokens)), n_windows)
    offsets = (
        concat_ranges(np.zeros_like(n_windows), n_windows)
        * tokens.lengths[text_indices]
        // n_windows[text_indices]
    )
    windows = Ragged(
        tokens.values,
        np.append(tokens.starts[text_indices] + offsets, len(tokens.values)),
    )
    keys, counts = count_by_key(windows.owners() << 32 | windows.values)
    max_entropy = np.bincount(
        text_indices, windows.lengths * np.log2(windows.lengths), len(tokens)
    )
    redundancy = np.bincount(
        text_indices[keys >> 32], counts * np.log2(counts), len(tokens)
    )
    return (max_entropy - redundancy) / np.maximum(max_entropy, 1)


class _MetricsCalculator:
    """Computes quality metrics with both tokenizers, which are loaded lazily on first use."""

    def __init__(self, piece_model: bytes, rank_file: bytes):
        self._piece_model = piece_model
        self._bpe = ByteBpe(rank_file)

    def measure(self, texts: pa.Array) -> dict[str, np.ndarray]:
        words = split_words(Ragged.from_binary(texts))
        counts = compute_basic_counts(texts, words)
        pieces, bpe_tokens = (cache.tokens(words) for cache in self._caches)
        n_pieces = np.maximum(pieces.lengths, 1)
        chunks = iter_bounded_slices(pieces.lengths, _TOKENS_PER_STEP)
        return counts | {
            "script": detect_dominant_scripts(texts),
            "piece_chars_per_token": counts["word_chars"] / n_pieces,
            "bpe_chars_per_token": counts["word_chars"]
            / np.maximum(bpe_tokens.lengths, 1),
            "byte_fallback_share": pieces.sums(self._is_byte[pieces.values]) / n_pieces,
            "token_entropy": np.concatenate(
                [compute_token_entropy(pieces[chunk]) for chunk in chunks]
            ),
        }

    @cached_property
    def _pieces(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._piece_model)

    @cached_property
    def _is_byte(self) -> np.ndarray:
        return np.array(
            [self._pieces.is_byte(piece_id) for piece_id in range(len(self._pieces))]
        )

    @cached_property
    def _caches(self) -> tuple[WordCache, WordCache]:
        # Avoid a reference cycle so the caches are freed as soon as a worker drops the calculator.
        processor, bpe = self._pieces, self._bpe
        return (
            WordCache(
                lambda words: processor.encode(words, num_threads=1), _CACHE_BYTES
            ),
            WordCache(lambda words: list(map(bpe.encode, words)), _CACHE_BYTES),
        )


def _lookup_band(bands: Mapping[str, QualityBand], key_column: str) -> Column:
    names = F.array(*map(F.lit, bands))
    thresholds = [
        F.struct(
            *(F.lit(float(value)).alias(name) for name, value in band._asdict().items())
        )
        for band in bands.values()
    ]
    return F.try_element_at(
        F.map_from_arrays(names, F.array(*thresholds)), F.col(key_column).cast("string")
    )


def _get_rejection_reason(band: Column) -> Column:
    chars_per_token = F.greatest("piece_chars_per_token", "bpe_chars_per_token")
    return (
        F.when(F.col("n_words") < MIN_WORDS, "too few words")
        .when(F.col("base_failed"), "repeated passages")
        .when(band.isNull(), "no band")
        .when(
            F.col("byte_fallback_share") > band["max_byte_fallback_share"],
            "byte fallback",
        )
        .when(chars_per_token < band["min_chars_per_token"], "short tokens")
        .when(chars_per_token > band["max_chars_per_token"], "long tokens")
        .when(F.col("token_entropy") < band["min_token_entropy"], "low token entropy")
    )
