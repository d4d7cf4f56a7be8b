"""Helpers for using MLlib with column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column
from pyspark.sql import functions as F


def assemble_features(feature_cols: Sequence[Column]) -> Column:
    """Assemble numeric columns into the `features` vector column that MLlib expects."""
    return array_to_vector(F.array(*feature_cols)).alias("features")


def linear_score(
    model: LinearRegressionModel | LogisticRegressionModel,
    feature_cols: Sequence[Column],
) -> Column:
    """Return a fitted model's linear predictor as a column expression, so that scoring needs no feature vectors."""
    return model.intercept + sum(
        feature * float(weight)
        for feature, weight in zip(feature_cols, model.coefficients)
    )


def build_kmeans(num_clusters: int, seed: int) -> KMeans:
    """Build a k-means estimator with the row solver. The block solver fails on fewer distinct points than clusters."""
    return KMeans(k=num_clusters, seed=seed, solver="row", maxIter=50, tol=0.005)
