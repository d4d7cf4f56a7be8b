"""Audio feature models: k-means clustering for mood playlists, and regression of energy on the other features."""

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from fractions import Fraction

import numpy as np
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tunetable.functions.numbers import clamp, decimal_mean
from tunetable.functions.times import timestamp_literal
from tunetable.plans.catalog.tracks import SCALED_MEASURES
from tunetable.plans.learning.estimators import assemble_features, linear_score
from tunetable.sources.schemas import Table
from tunetable.sources.store import Store
from tunetable.sources.tables import table_from_rows

SOUND_MODEL = Table(
    "sound_model",
    {
        "cluster": "int",
        "centre": "array<double>",
        "means": "array<double>",
        "deviations": "array<double>",
    },
    key=("cluster",),
)

ENERGY_PREDICTORS = ("danceability", "valence", "tempo")

# K-means centres are initialized from a sample of this size. The algorithm then iterates over all tracks until no
# centre moves by more than `CONVERGENCE_TOLERANCE` standard deviations.
INIT_SAMPLE_SIZE = 4000
CONVERGENCE_TOLERANCE = 0.02
MAX_ITERATIONS = 50

Point = Sequence[float]


@dataclass(frozen=True)
class SoundModel:
    """Scaling parameters for danceability, energy, valence and tempo, and the cluster centres in standardized units."""

    means: Point
    deviations: Point
    centres: Sequence[Point] = ()

    def standardize(self, values: Sequence[float] | Sequence[Column]) -> list:
        """Convert feature values to z-scores. Zero-variance features map to 0."""
        scales = [1 / stddev if stddev else 0.0 for stddev in self.deviations]
        return [
            (value - mean) * scale
            for value, mean, scale in zip(values, self.means, scales)
        ]

    def point(self) -> list[Column]:
        """Return the standardized audio feature columns."""
        return self.standardize(
            [F.col(name).cast("double") for name in SCALED_MEASURES]
        )

    def measure(self, features: DataFrame) -> DataFrame:
        """Add each row's standardized `point` and an array of its Euclidean `distances` to all centres."""
        squared_diffs = [
            [f"pow(point[{axis}] - {coord!r}D, 2)" for axis, coord in enumerate(centre)]
            for centre in self.centres
        ]
        distances = F.array(
            *[F.expr(f"sqrt({' + '.join(terms)})") for terms in squared_diffs]
        ).cast("array<double>")
        return features.withColumn("point", F.array(*self.point())).withColumn(
            "distances", distances
        )

    def assign(self, features: DataFrame) -> DataFrame:
        """Add the nearest `cluster` and the `distance` to its centre, dropping tracks with missing features."""
        with_distances = self.measure(features.dropna(subset=list(SCALED_MEASURES)))
        nearest_cluster = (
            "int(array_position(distances, array_min(distances)) - 1) AS cluster"
        )
        return with_distances.selectExpr(
            *features.columns, nearest_cluster, "array_min(distances) AS distance"
        )

    def save(self, store: Store) -> None:
        """Publish the model to `store`, so that new tracks can be assigned without retraining."""
        rows = [
            (cluster, centre, self.means, self.deviations)
            for cluster, centre in enumerate(self.centres)
        ]
        with store.publishing():
            store.replace(SOUND_MODEL, table_from_rows(store.spark, SOUND_MODEL, rows))

    @classmethod
    def load(cls, store: Store) -> "SoundModel":
        """Load the most recently saved model from `store`."""
        rows = sorted(store.read(SOUND_MODEL).collect())
        if not rows:
            raise LookupError(f"{store.location} holds no sound model")
        return cls(rows[0].means, rows[0].deviations, [row.centre for row in rows])


def _fit_scaler(features: DataFrame) -> SoundModel | None:
    """Fit means and standard deviations from exact, order-independent decimal sums. Return None for empty input."""
    sums = F.array(*[F.sum(name) for name in SCALED_MEASURES])
    sums_of_squares = F.array(
        *[F.sum(F.col(name) * F.col(name)) for name in SCALED_MEASURES]
    )
    count, sums, sums_of_squares = features.agg(
        F.count("*"), sums, sums_of_squares
    ).first()
    if not count:
        return None
    variances = [
        (Fraction(sum_sq) * count - Fraction(total) ** 2) / count**2
        for total, sum_sq in zip(sums, sums_of_squares)
    ]
    return SoundModel(
        [float(total / count) for total in sums],
        [math.sqrt(variance) for variance in variances],
    )


def _members(model: SoundModel, features: DataFrame) -> list[Row]:
    """Collect the feature means and farthest point of each non-empty cluster, sorted by ascending mean energy."""
    farthest = F.max(
        F.struct("distance", F.array(*model.point()).alias("point"))
    ).alias("farthest")
    means = [decimal_mean(name).alias(name) for name in SCALED_MEASURES]
    cluster_stats = (
        model.assign(features).groupBy("cluster").agg(farthest, *means).collect()
    )
    return sorted(
        cluster_stats,
        key=lambda row: [row[name] for name in ("energy", *SCALED_MEASURES)],
    )


def _initialize_centres(
    model: SoundModel, features: DataFrame, num_clusters: int, num_runs: int
) -> list[Point]:
    """Return the best centres from several k-means++ runs on a hash sample, as one run often merges two clusters."""
    sample = features.orderBy(F.xxhash64("track_id"), *SCALED_MEASURES).limit(
        INIT_SAMPLE_SIZE
    )
    points = np.array(sample.select(*model.point()).collect())
    runs = []

    def squared_distances(centres: Sequence[Point]) -> np.ndarray:
        return ((points[:, None] - np.array(centres)) ** 2).sum(axis=2)

    for rng in map(np.random.default_rng, range(num_runs)):
        centres = [rng.choice(points)]
        while (
            len(centres) < num_clusters
            and (min_sq_distances := squared_distances(centres).min(axis=1)).any()
        ):
            centres.append(
                rng.choice(points, p=min_sq_distances / min_sq_distances.sum())
            )
        for _ in range(20):
            labels = squared_distances(centres).argmin(axis=1)
            centres = [
                points[labels == cluster].mean(axis=0).tolist()
                for cluster in np.unique(labels)
            ]
        runs.append((squared_distances(centres).min(axis=1).sum(), centres))
    return min(runs)[1]


def fit_clusters(
    features: DataFrame, num_clusters: int = 8, num_init_runs: int = 8
) -> tuple[SoundModel, DataFrame]:
    """Run k-means on the tracks with complete audio features, numbering the clusters by ascending mean energy.

    Returns:
        The model, whose centres are the cluster means, and each track's `cluster` and `distance`.
    """
    complete_features = features.select("track_id", *SCALED_MEASURES).dropna()
    model = _fit_scaler(complete_features)
    if model is None:
        empty_model = SoundModel([], [])
        return empty_model, empty_model.assign(complete_features).drop(*SCALED_MEASURES)
    model = replace(
        model,
        centres=_initialize_centres(
            model, complete_features, num_clusters, num_init_runs
        ),
    )

    # Run Lloyd's algorithm on all tracks. The means are exact, so partitioning and settings do not affect the result.
    for iteration in itertools.count():
        cluster_stats = _members(model, complete_features)
        active_centres = [model.centres[row.cluster] for row in cluster_stats]
        new_centres = [
            model.standardize([row[name] for name in SCALED_MEASURES])
            for row in cluster_stats
        ]
        farthest = max(row.farthest for row in cluster_stats)
        if len(cluster_stats) < num_clusters and farthest.distance > 1e-7:
            # Reinitialize an empty cluster at the point farthest from its assigned centre.
            model = replace(model, centres=[*active_centres, farthest.point])
        elif (
            iteration < MAX_ITERATIONS
            and max(map(math.dist, active_centres, new_centres)) > CONVERGENCE_TOLERANCE
        ):
            model = replace(model, centres=new_centres)
        else:
            break

    assignment_model = replace(model, centres=active_centres)
    final_model = replace(model, centres=new_centres)
    assignments = final_model.measure(assignment_model.assign(complete_features))
    return final_model, assignments.selectExpr(
        "track_id", "cluster", "distances[cluster] AS distance"
    )


def estimate_energy(features: DataFrame, train_before: datetime) -> DataFrame:
    """Regress energy on the other features using labelled rows created before `train_before`, and score the rest.

    Rows missing danceability, valence or tempo are dropped. The result is empty if there are no training rows.
    """
    valid_df = features.dropna(subset=list(ENERGY_PREDICTORS))
    predictors = [F.col(name).cast("double") for name in ENERGY_PREDICTORS]
    is_training = F.coalesce(
        F.isnotnull("energy") & (F.col("created_at") < timestamp_literal(train_before)),
        F.lit(False),
    )
    train_df = valid_df.filter(is_training).select(
        assemble_features(predictors), F.col("energy").cast("double").alias("label")
    )
    if train_df.isEmpty():
        valid_df = valid_df.filter("false")
        estimate = F.lit(0.0)
    else:
        # Minimal regularization keeps the fit well-defined when a feature is constant or there are very few rows.
        estimate = linear_score(
            LinearRegression(regParam=1e-9).fit(train_df), predictors
        )
    return valid_df.filter(~is_training).select(
        "track_id",
        F.col("energy").alias("known_energy"),
        clamp(estimate, 0.0, 1.0).alias("estimated_energy"),
    )


def evaluate_energy_estimates(estimates: DataFrame) -> DataFrame:
    """Return one row with the count and RMSE of the estimates whose actual energy is known."""
    return estimates.selectExpr(
        "count(known_energy) AS checked_tracks",
        "sqrt(avg(pow(estimated_energy - known_energy, 2))) AS rmse",
    )
