"""Store segmentation by approval rate, applicant score and evaluation time."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditweir.functions.evaluation import KPI_AGGS
from creditweir.operators.grouping import aggregate, columns
from creditweir.session import run_concurrently
from creditweir.sources.scratch import materialize

_FEATURE_COLUMNS = ("approval_rate", "avg_bvs_score", "avg_duration_ms")
# K-means converges to a local optimum, so fit with several seeds and keep the best model.
_SEEDS = (1, 2, 3)


def segment_stores(staging: DataFrame, num_segments: int = 4) -> DataFrame:
    """Assign a k-means segment to each store with all three features, weighting stores equally."""
    profiles = aggregate(
        staging.filter("store_id IS NOT NULL"),
        ["store_id"],
        **{feature: KPI_AGGS[feature] for feature in _FEATURE_COLUMNS},
    )
    stores = materialize(profiles.dropna())
    feature_exprs = _standardize_features(stores)
    if not feature_exprs:
        return stores.selectExpr("*", "0L AS segment")

    features_df = stores.withColumn(
        "features", array_to_vector(F.array(*columns(*feature_exprs)))
    )
    estimators = [
        KMeans(k=num_segments, seed=seed, maxIter=100, solver="row") for seed in _SEEDS
    ]
    models = run_concurrently(
        staging.sparkSession,
        *(partial(kmeans.fit, features_df) for kmeans in estimators),
    )
    best_model = min(models, key=_model_sort_key)
    return best_model.transform(features_df).selectExpr(
        "store_id", *_FEATURE_COLUMNS, "bigint(prediction) AS segment"
    )


def _standardize_features(stores: DataFrame) -> list[str]:
    """Return a z-score expression for each feature with nonzero variance across stores."""
    stats = stores.selectExpr(
        *(f"array(avg({c}), stddev_pop({c}))" for c in _FEATURE_COLUMNS)
    ).first()
    return [
        f"({feature} - {mean}D) / {stddev}D"
        for feature, (mean, stddev) in zip(_FEATURE_COLUMNS, stats, strict=True)
        if stddev
    ]


def _model_sort_key(model: KMeansModel) -> tuple[int, float]:
    """Rank models by most non-empty clusters, then by lowest training cost."""
    return (
        -sum(size > 0 for size in model.summary.clusterSizes),
        model.summary.trainingCost,
    )
