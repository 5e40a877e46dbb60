"""Feature engineering shared by the linear models. It is stateless, so it cannot leak labels."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Transformer
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.sql import DataFrame

from creditweir.functions.evaluation import VALID_CONVENTIONAL_SCORE
from creditweir.operators.grouping import alias_expressions

_NUM_HASH_FEATURES = 2**10

# Log-odds of the lender's score, smoothed to stay finite at 0 and 1; 0 if there is no valid score.
CONVENTIONAL_LOG_ODDS = f"""if({VALID_CONVENTIONAL_SCORE},
    ln((conventional_score + 0.01) / (1.01 - conventional_score)), 0)"""


def build_feature_stages(
    numeric_exprs: Mapping[str, str], categorical_cols: Sequence[str]
) -> list[Transformer]:
    """Build the stages that encode numeric expressions and categorical columns as ``features``.

    Categories are hashed into a fixed-size vector. This avoids a vocabulary that would grow with
    the data, and handles null or unseen values.
    """
    double_exprs = alias_expressions(
        **{name: f"double({expr})" for name, expr in numeric_exprs.items()}
    )
    return [
        SQLTransformer(statement=f"SELECT *, {', '.join(double_exprs)} FROM __THIS__"),
        FeatureHasher(
            inputCols=[*numeric_exprs, *categorical_cols],
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
        ),
    ]


def with_prior(train_df: DataFrame, label_col: str, labels: Sequence[int]) -> DataFrame:
    """Add one pseudo-observation with null features per label, so empty input has a finite fit."""
    label_literals = ", ".join(f"{label}L" for label in labels)
    prior = train_df.sparkSession.range(1, numPartitions=1).selectExpr(
        f"explode(array({label_literals})) AS {label_col}"
    )
    return train_df.unionByName(prior, allowMissingColumns=True)
