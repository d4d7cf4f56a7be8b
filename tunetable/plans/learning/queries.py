"""Entry points for running the models on a data directory.

Predictive models are trained on historical data and evaluated on a later holdout period. Their metrics are logged and
saved as JSON in the session's shared scratch directory.
"""

import json
import logging
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetable.functions.times import timestamp_literal
from tunetable.plans.defaults import create_store
from tunetable.plans.learning import (
    embeddings,
    forecasts,
    recommendations,
    removals,
    sound,
)
from tunetable.session import run_concurrently
from tunetable.sources.files import HadoopFileSystem
from tunetable.sources.readers import read_catalog, read_table
from tunetable.sources.schemas import AUDIO_FEATURES, EVENTS, PLAYLIST_TRACKS
from tunetable.sources.scratch import materialize, new_scratch_path
from tunetable.sources.store import Store

log = logging.getLogger(__name__)


def _report_metrics(model_name: str, metrics: DataFrame) -> None:
    spark = metrics.sparkSession
    path = f"{new_scratch_path(spark, model_name)}/quality.json"
    metrics_json = json.dumps(metrics.first().asDict())
    HadoopFileSystem(spark, path).create(path, metrics_json)
    log.info("%s: %s, saved as %s", model_name, metrics_json, path)


def track_sound_clusters(
    spark: SparkSession, data_dir: str, model_location: str | None = None
) -> DataFrame:
    """Group tracks with complete audio features into eight clusters, and save the model for scoring new tracks."""
    model, assignments = sound.fit_clusters(read_table(spark, data_dir, AUDIO_FEATURES))
    store = (
        Store(spark, model_location)
        if model_location
        else create_store(spark, "sound-clusters")
    )
    model.save(store)
    log.info("sound clusters saved in %s", store.location)
    return assignments


def estimate_track_energy(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = datetime(2023, 7, 1, tzinfo=UTC),
) -> DataFrame:
    """Estimate energy from the other audio features for tracks that lack it or were created since `train_before`."""
    estimates = sound.estimate_energy(
        read_table(spark, data_dir, AUDIO_FEATURES), train_before
    )
    _report_metrics("energy-estimates", sound.evaluate_energy_estimates(estimates))
    return estimates


def recommend_playlist_tracks(
    spark: SparkSession,
    data_dir: str,
    history_before: datetime = datetime(2023, 11, 1, tzinfo=UTC),
) -> DataFrame:
    """Recommend ten new tracks per playlist based on its history, and flag those added in the holdout period."""
    memberships = read_table(spark, data_dir, PLAYLIST_TRACKS)
    is_history = F.col("added_at") < timestamp_literal(history_before)
    history = memberships.filter(is_history)
    holdout = memberships.filter(~is_history)
    model_results, baseline_results = run_concurrently(
        spark,
        [
            lambda: materialize(
                recommendations.mark_hits(recommendations.recommend(history), holdout)
            ),
            lambda: materialize(
                recommendations.mark_hits(
                    recommendations.recommend_by_popularity(history), holdout
                )
            ),
        ],
    )
    _report_metrics(
        "recommendations", recommendations.count_hits(model_results, baseline_results)
    )
    return model_results


def predict_early_removal(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = datetime(2024, 1, 1, tzinfo=UTC),
    start: datetime = datetime(2024, 1, 8, tzinfo=UTC),
    end: datetime = datetime(2024, 1, 27, tzinfo=UTC),
) -> DataFrame:
    """Return the probability of removal within a week, and the actual outcome, for each holdout addition."""
    predictions = removals.predict(
        read_table(spark, data_dir, EVENTS), train_before, start, end
    )
    _report_metrics("early-removals", removals.evaluate_predictions(predictions))
    return predictions


def forecast_artist_additions(
    spark: SparkSession, data_dir: str, first_day: date = date(2024, 1, 27)
) -> DataFrame:
    """Return forecast and actual daily additions per artist for the week starting on `first_day`."""
    forecast = forecasts.forecast_week(read_table(spark, data_dir, EVENTS), first_day)
    _report_metrics("forecasts", forecasts.evaluate_forecast(forecast))
    return forecast


def track_embeddings(
    spark: SparkSession, data_dir: str, dimensions: int = 32
) -> DataFrame:
    """Compute an embedding for every track that appears in a playlist, based on its neighbouring tracks."""
    return embeddings.compute_track_embeddings(
        read_table(spark, data_dir, PLAYLIST_TRACKS), dimensions
    )


def artist_communities(
    spark: SparkSession, data_dir: str, scenes: int = 16
) -> DataFrame:
    """Cluster artists into communities by playlist co-occurrence, as a proxy for the genres that the catalog lacks."""
    catalog = read_catalog(spark, data_dir)
    artist_contexts = embeddings.build_artist_contexts(catalog)
    communities = materialize(
        embeddings.cluster_artists(catalog, scenes, listings=artist_contexts)
    )
    _report_metrics(
        "artist-communities",
        embeddings.compute_community_cohesion(catalog, communities, artist_contexts),
    )
    return communities
