"""Toxicity scoring with logistic regression over naive Bayes-weighted character n-grams.

Each n-gram count is multiplied by its log-count ratio between toxic and clean texts, so
regularization favours the n-grams that naive Bayes finds informative (Wang and Manning, "Baselines
and Bigrams", 2012). Unlike word features, character n-grams also match inflected and misspelled
insults. Counts are normalized per 1,000 characters; otherwise a few long examples would make all
their n-grams look predictive.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from creditweir.llm.arrays import (
    Ragged,
    group_sorted_keys,
    iter_ngram_chunks,
    count_by_key,
)
from creditweir.llm.columns import with_struct_fields
from creditweir.llm.tasks import (
    Batches,
    to_arrow_array,
    make_batched_udf,
    to_list_array,
    prepare_session,
    iter_text_slices,
    sanitize_text,
)
from creditweir.llm.words import code_points
from creditweir.operators.grouping import aggregate
from creditweir.operators.joins import broadcast_if_small
from creditweir.sources.scratch import Scratch

GRAM_SIZES = (3, 4, 5)

_BUCKET_BITS = 22
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_STEP = 2**17
# Smoothing term added to each text's length, so very short texts do not inflate n-gram rates.
_PRIOR_CHARS = 500
_EXAMPLES_PER_TASK = 4000
_MAX_LOG_ODDS = 40.0


class ToxicityModel(NamedTuple):
    """Hash buckets and log-count ratios of the selected n-grams, with the fitted coefficients."""

    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_features: int = 1024,
    l2_penalty: float = 0.5,
) -> ToxicityModel:
    """Train on the full text of the documents whose ``toxic`` value in ``labels`` is 1 or 0.

    Each class is sampled to at most half of ``max_examples`` by a hash of ``doc_id``, then
    reweighted to its original proportion. The ``max_features`` most discriminative n-grams are
    selected. Rows with a null id or label are ignored, an id with conflicting labels counts as
    toxic, and only one text is used per id. If only one class is present, the model always predicts
    that class; with no examples, it always predicts clean.
    """
    spark = prepare_session(docs.sparkSession)
    with Scratch(spark) as scratch:
        doc_labels = aggregate(
            labels.where("toxic IN (0, 1)"), ["doc_id"], label="double(max(toxic))"
        )
        doc_labels = scratch.materialize(
            doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        class_counts = dict(doc_labels.groupBy("label").count().collect())
        if len(class_counts) < 2:
            empty = np.zeros(0, np.int64)
            return ToxicityModel(
                empty,
                empty,
                empty,
                _MAX_LOG_ODDS if 1 in class_counts else -_MAX_LOG_ODDS,
            )

        sample_sizes = {
            label: min(size, max(max_examples // 2, 1))
            for label, size in class_counts.items()
        }
        examples = scratch.materialize(
            _sample_examples(docs, doc_labels, class_counts, sample_sizes)
        )
        buckets, ratios = _select_ngram_features(examples, max_features, scratch)
        num_examples = sum(sample_sizes.values())
        vectors = scratch.materialize(_vectorize_examples(examples, buckets, ratios))
        # Standardization would undo the naive Bayes feature scaling.
        classifier = LogisticRegression(
            regParam=l2_penalty / num_examples,
            standardization=False,
            weightCol="weight",
            tol=1e-4,
        )
        model = classifier.fit(vectors.coalesce(-(-num_examples // _EXAMPLES_PER_TASK)))
    return ToxicityModel(buckets, ratios, model.coefficients.toArray(), model.intercept)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score``, the toxicity probability of the full ``text``, and ``predicted``, 1 or 0.

    The threshold is inclusive. A null text is treated as empty, so its score depends only on the
    intercept. Duplicate rows are scored independently.
    """
    broadcast_index = prepare_session(docs.sparkSession).sparkContext.broadcast(
        _build_feature_index(model.buckets)
    )

    def score(texts: pa.Array) -> dict:
        features, rates = _gram_rates(texts, broadcast_index.value)
        contributions = rates * (model.ratios * model.weights)[features.values]
        log_odds = features.sums(contributions) + model.intercept
        scores = np.exp(-np.logaddexp(0, -log_odds))
        return {"score": scores, "predicted": (scores >= threshold).astype(np.int32)}

    return with_struct_fields(
        docs,
        make_batched_udf(score, "score double, predicted int", _STEP)(sanitize_text()),
    )


def _sample_examples(
    docs: DataFrame, doc_labels: DataFrame, class_counts: dict, sample_sizes: dict
) -> DataFrame:
    clean, toxic = (
        doc_labels.where(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_sizes[label])
        .withColumn("weight", F.lit(class_counts[label] / sample_sizes[label]))
        for label in (0, 1)
    )
    sampled_labels = broadcast_if_small(clean.union(toxic), sum(sample_sizes.values()))
    texts = docs.select("doc_id", sanitize_text().alias("text")).join(
        sampled_labels, "doc_id"
    )
    return aggregate(texts, ["doc_id", "label", "weight"], text="max(text)").drop(
        "doc_id"
    )


def _select_ngram_features(
    examples: DataFrame, max_features: int, scratch: Scratch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets most correlated with the label, and their log-count ratios."""

    def sum_rates(batches: Batches) -> Batches:
        # Per bucket: sum of rates in clean texts, sum in toxic texts, and sum of squared rates.
        sums = np.zeros((2**_BUCKET_BITS, 3))
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], _STEP):
                ngrams, rates = _gram_rates(batch["text"][row_slice])
                labels = np.asarray(batch["label"][row_slice], np.int64)[
                    ngrams.owners()
                ]
                np.add.at(sums.ravel(), 3 * ngrams.values + labels, rates)
                np.add.at(sums.ravel(), 3 * ngrams.values + 2, rates**2)
        seen_buckets = np.flatnonzero(sums[:, 2])
        yield pa.record_batch(
            [seen_buckets, *sums[seen_buckets].T], ["bucket", *sum_exprs]
        )

    sum_exprs = {name: f"sum({name})" for name in ("clean", "toxic", "squares")}
    partial_sums = examples.mapInArrow(
        sum_rates, "bucket long, clean double, toxic double, squares double"
    )
    bucket_stats = scratch.materialize(aggregate(partial_sums, ["bucket"], **sum_exprs))
    toxic_share = bucket_stats.agg(
        F.sum("toxic") / F.sum(F.col("clean") + F.col("toxic"))
    ).first()[0]
    clean, toxic = F.col("clean"), F.col("toxic")
    feature_score = F.round(
        (toxic - (clean + toxic) * toxic_share) ** 2 / (F.col("squares") + 1), 6
    )
    # Smooth with two pseudo-counts, split by class share, to shrink rare n-grams towards zero.
    ratio = F.log((toxic / toxic_share + 2) / (clean / (1 - toxic_share) + 2)).alias(
        "ratio"
    )
    top_features = (
        bucket_stats.orderBy(feature_score.desc(), "bucket")
        .limit(max_features)
        .select("bucket", ratio)
    )
    buckets, ratios = zip(*top_features.collect())
    return np.array(buckets), np.array(ratios)


def _vectorize_examples(
    examples: DataFrame, buckets: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    vector_type = to_arrow_type(VectorUDT.sqlType())

    def vectorize(batches: Batches) -> Batches:
        feature_index = _build_feature_index(buckets)
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], _STEP):
                features, rates = _gram_rates(batch["text"][row_slice], feature_index)
                sparse_fields = {
                    "type": np.zeros(len(features), np.int8),
                    "size": np.full(len(features), len(buckets)),
                    "indices": to_list_array(features),
                    "values": to_list_array(features, rates * ratios[features.values]),
                }
                vectors = to_arrow_array(sparse_fields, vector_type)
                yield batch[row_slice].select(["label", "weight"]).append_column(
                    "features", vectors
                )

    schema = StructType.fromDDL("label double, weight double").add(
        "features", VectorUDT()
    )
    return examples.mapInArrow(vectorize, schema)


def _build_feature_index(buckets: np.ndarray) -> np.ndarray:
    """Map each hash bucket to its feature index, or to -1 if it was not selected."""
    feature_index = np.full(2**_BUCKET_BITS, -1, np.min_scalar_type(-len(buckets) - 1))
    feature_index[buckets] = np.arange(len(buckets))
    return feature_index


def _gram_rates(
    texts: pa.Array, feature_index: np.ndarray | None = None
) -> tuple[Ragged, np.ndarray]:
    """Return the result of ``_gram_counts`` with counts normalized per 1,000 characters."""
    ngrams, counts = _gram_counts(texts, feature_index)
    smoothed_lengths = pc.utf8_length(texts).to_numpy() + _PRIOR_CHARS
    return ngrams, 1000 * counts / smoothed_lengths[ngrams.owners()]


def _gram_counts(
    texts: pa.Array, feature_index: np.ndarray | None = None
) -> tuple[Ragged, np.ndarray]:
    """Return each text's distinct n-gram hash buckets in ascending order, and their counts.

    If ``feature_index`` is given, return the indices of selected features instead of buckets.
    Case is ignored, and line breaks and text boundaries are treated as spaces.
    """
    chars = code_points(pc.utf8_lower(texts))
    chars = Ragged(np.maximum(chars.values, ord(" ")), chars.offsets)
    keys = counts = np.zeros(0, np.int64)
    for chunk, lagged_symbols in iter_ngram_chunks(
        chars, max(GRAM_SIZES) - 1, ord(" "), 2 * _STEP
    ):
        row_prefixes = chunk.owners() << _BUCKET_BITS
        hashes = np.zeros(len(row_prefixes), np.uint64)
        chunk_keys = []
        for size, symbols in enumerate(lagged_symbols, 1):
            hashes += symbols
            hashes *= _HASH_MULTIPLIER
            if size in GRAM_SIZES:
                ngrams = (hashes >> (64 - _BUCKET_BITS)).view(np.int64)
                ngrams = ngrams if feature_index is None else feature_index[ngrams]
                selected = np.flatnonzero(ngrams >= 0)
                chunk_keys.append(row_prefixes[selected] | ngrams[selected])
        keys, counts = _merge_counts(
            keys, counts, *count_by_key(np.concatenate(chunk_keys))
        )
    lengths = np.bincount(keys >> _BUCKET_BITS, minlength=len(texts))
    return Ragged.from_lengths(keys % 2**_BUCKET_BITS, lengths), counts


def _merge_counts(keys, counts, new_keys, new_counts) -> tuple[np.ndarray, np.ndarray]:
    keys = np.append(keys, new_keys)
    counts = np.append(counts, new_counts)
    order = np.argsort(keys, kind="stable")
    groups = group_sorted_keys(keys[order])
    return groups.values[groups.starts], groups.sums(counts[order])
