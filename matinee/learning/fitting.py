"""Helpers for fitting MLlib models on plain columns, with fallbacks for insufficient training data."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.session import run_concurrently

# A small ridge penalty keeps the fit well-defined under collinearity or perfect separation.
L2_PENALTY = 1e-4

# K-means converges when no centroid moves further than this. Feature vectors have a norm of at most 1.
CONVERGENCE_TOLERANCE = 2e-3


def count_by_label(df: DataFrame, label_col: str) -> dict[int, int]:
    """Collect row counts per value of a low-cardinality column, such as the category, sorted by value."""
    return dict(sorted(df.groupBy(label_col).count().collect()))


def with_clusters(
    df: DataFrame,
    features: Column,
    num_clusters: int,
    max_iterations: int,
    starts: int = 1,
) -> DataFrame:
    """Add ``segment``, the 0-based k-means cluster of the ``features`` array, using the lowest-cost of ``starts`` fits."""
    if df.isEmpty():
        return df.withColumn("segment", F.lit(0))
    features_df = df.withColumn("features", array_to_vector(features))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=max_iterations,
            tol=CONVERGENCE_TOLERANCE,
            predictionCol="segment",
        ).fit(features_df)

    models = run_concurrently(
        df.sparkSession, *(partial(fit, seed) for seed in range(starts))
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )


def with_predictions(
    df: DataFrame, train_df: DataFrame, features: Sequence[Column], family: str
) -> DataFrame:
    """Add ``prediction`` from a generalized linear model fit on ``train_df``, which needs ``label`` and ``weight``.

    If all training rows have the same label, predict that label. If there are no training rows, predict null.
    """
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return df.withColumn("prediction", F.lit(min_label).cast("double"))
    feature_vector = array_to_vector(
        F.array(*[feature.cast("double") for feature in features])
    )
    regression = GeneralizedLinearRegression(
        family=family, regParam=L2_PENALTY, weightCol="weight"
    )
    model = regression.fit(train_df.withColumn("features", feature_vector))
    return model.transform(df.withColumn("features", feature_vector)).drop("features")
