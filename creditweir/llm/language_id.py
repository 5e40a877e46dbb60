"""Language identification: predict the language whose PPM model compresses the text best."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditweir.llm import ppm
from creditweir.llm.arrays import Ragged, count_by_key
from creditweir.llm.columns import with_struct_fields
from creditweir.llm.tasks import (
    Batches,
    make_batched_udf,
    prepare_session,
    sanitize_text,
)
from creditweir.operators.grouping import aggregate
from creditweir.operators.joins import broadcast_if_small
from creditweir.sources.scratch import Scratch

UNDETERMINED = "und"


class LanguageModels(NamedTuple):
    """A context tree for each language, in alphabetical order."""

    trees: dict[str, ppm.ContextTree]
    max_order: int

    def code_lengths(self, texts: Ragged) -> np.ndarray:
        """Return the code length in bits of each full text (row) for each language (column)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for chunk in ppm.iter_histories(texts, self.max_order):
            encoded = pa.array(chunk.values).dictionary_encode()
            histories = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy().astype(np.intp)
            sort_order = np.argsort(histories)
            costs = np.empty(len(histories))
            for lang_index, tree in enumerate(self.trees.values()):
                costs[sort_order] = tree.bits(histories[sort_order], self.max_order)
                bits[:, lang_index] += chunk.sums(costs[indices])
        return bits


def train_language_models(
    labeled_docs: DataFrame, max_order: int = 4, max_grams: int = 2_000_000
) -> LanguageModels:
    """Train one model per ``lang`` by counting byte n-grams over each full ``text``.

    Rows without a language or text are ignored, and duplicate rows are each counted. The models
    keep at most ``max_grams`` n-grams in total, at 32 bytes each. If a language exceeds its equal
    share, its rarest n-grams are pruned, so its tree is deep only for frequent contexts.
    """
    if not 0 <= max_order <= ppm.MAX_ORDER:
        raise ValueError(f"max_order must be from 0 to {ppm.MAX_ORDER}")
    spark = prepare_session(labeled_docs.sparkSession)
    texts = labeled_docs.select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    )
    partial_counts = texts.filter("lang IS NOT NULL").mapInArrow(
        lambda batches: _count_histories(batches, max_order),
        "lang string, history long, n long",
    )
    ngrams = F.array(
        *(ppm.get_last_bytes(F.col("history"), k + 1) for k in range(max_order + 1))
    )
    exploded_ngrams = aggregate(partial_counts, ["lang", "history"], n="sum(n)").select(
        "lang", F.explode(ngrams).alias("gram"), "n"
    )
    with Scratch(spark) as scratch:
        counts = scratch.materialize(
            aggregate(exploded_ngrams, ["lang", "gram"], n="sum(n)")
        )
        table = (
            _prune_rare_ngrams(counts, max_grams).select("lang", "gram", "n").toArrow()
        )
    trees = {}
    for lang in sorted(table["lang"].unique().to_pylist()):
        lang_counts = table.filter(pc.equal(table["lang"], lang))
        trees[lang] = ppm.ContextTree(
            lang_counts["gram"].to_numpy(), lang_counts["n"].to_numpy()
        )
    return LanguageModels(trees, max_order)


def identify_language(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte``, based only on each row's full ``text``.

    The score is the language's posterior probability under a uniform prior, with ties broken
    alphabetically. A high ``bits_per_byte`` means that no model fits well. Null texts and texts
    without letters get ``und``, a score of 0 and null bits, as do all texts if there are no
    models. Duplicate rows are scored independently.
    """
    broadcast_models = prepare_session(docs.sparkSession).sparkContext.broadcast(models)
    predict_udf = make_batched_udf(
        lambda texts: _predict_languages(texts, broadcast_models.value),
        "lang_pred string, score double, bits_per_byte double",
    )
    return with_struct_fields(docs, predict_udf(sanitize_text()))


def _count_histories(batches: Batches, max_order: int) -> Batches:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = Ragged.from_binary(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            )
            for chunk in ppm.iter_histories(texts, max_order):
                histories, counts = count_by_key(chunk.values)
                columns = {
                    "lang": pa.repeat(lang, len(histories)),
                    "history": histories,
                    "n": counts,
                }
                yield pa.record_batch(columns).filter(ppm.ends_within_text(histories))


def _prune_rare_ngrams(counts: DataFrame, max_grams: int) -> DataFrame:
    """Prune each language's n-grams at the lowest power-of-two count that fits its quota.

    An n-gram is never more frequent than its lower-order n-grams, so those are retained with it.
    """
    bucketed = counts.withColumn("level", F.length(F.bin("n")))
    n_languages = counts.select("lang").distinct().count()
    cumulative_window = Window.partitionBy("lang").orderBy(F.desc("level"))
    retained_levels = (
        aggregate(bucketed, ["lang", "level"], grams="count(*)")
        .withColumn("grams", F.sum("grams").over(cumulative_window))
        .filter(F.col("grams") * n_languages <= max_grams)
    )
    return bucketed.join(
        broadcast_if_small(retained_levels, 64 * n_languages),
        ["lang", "level"],
        "left_semi",
    )


def _predict_languages(texts: pa.Array, models: LanguageModels) -> dict:
    n_texts = len(texts)
    if not models.trees:
        return {
            "lang_pred": [UNDETERMINED] * n_texts,
            "score": np.zeros(n_texts),
            "bits_per_byte": [None] * n_texts,
        }
    text_bytes = Ragged.from_binary(texts)
    bits = models.code_lengths(text_bytes)
    min_bits = bits.min(axis=1)
    has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
    predictions = np.array(list(models.trees), object)[bits.argmin(axis=1)]
    return {
        "lang_pred": np.where(has_letter, predictions, UNDETERMINED),
        "score": has_letter / np.exp2(min_bits[:, None] - bits).sum(axis=1),
        "bits_per_byte": pa.array(
            min_bits / np.maximum(text_bytes.lengths, 1), mask=~has_letter
        ),
    }
