"""Test that models beat simple baselines on held-out data, avoid data leakage and handle very small inputs."""

import json
import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    FORCE_LARGE_GROUPS_CONF,
    assert_same_rows,
    make_catalog,
    make_df,
    records,
    run_sql,
    collect_sorted,
    utc,
)
from tunetable.plans.catalog.tracks import SCALED_MEASURES
from tunetable.plans.events.sql import ADDS
from tunetable.plans.learning import (
    embeddings,
    forecasts,
    queries,
    recommendations,
    removals,
    sound,
)
from tunetable.session import session_settings
from tunetable.sources.readers import read_table
from tunetable.sources.schemas import AUDIO_FEATURES, EVENTS, PLAYLIST_TRACKS
from tunetable.sources.store import Store

TRAINING_CUTOFF = utc("2023-11-01T00:00")


@pytest.fixture
def reported(caplog):
    """Return a function that reads the most recently logged model metrics."""
    caplog.set_level("INFO", queries.__name__)
    return lambda: json.loads(
        [record for record in caplog.records if record.name == queries.__name__][
            -1
        ].args[1]
    )


def test_sound_clusters_are_compact_ordered_deterministic_and_persisted(
    spark, sample_dir, location
):
    result = collect_sorted(queries.track_sound_clusters(spark, sample_dir, location))
    features_df = read_table(spark, sample_dir, AUDIO_FEATURES)
    complete_rows = collect_sorted(
        features_df.select("track_id", *SCALED_MEASURES).dropna()
    )
    assert [row[0] for row in result] == [row[0] for row in complete_rows]

    points = np.array([row[1:] for row in complete_rows], dtype=float)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row[1] for row in result])
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(8)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), labels]
    octants = (points[:, [0, 2, 3]] > 0) @ [1, 2, 4]
    assert (np.diff(centroids[:, 1]) > 0).all()
    assert np.allclose([row[2] for row in result], assigned_distances)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (assigned_distances**2).sum() < sum(
        points[octants == n].var(axis=0).sum() * (octants == n).sum() for n in range(8)
    )

    with session_settings(spark, FORCE_LARGE_GROUPS_CONF):
        assert (
            collect_sorted(sound.fit_clusters(features_df.repartition(5))[1]) == result
        )
    assignments = collect_sorted(
        sound.SoundModel.load(Store(spark, location)).assign(features_df),
        "track_id",
        "cluster",
    )
    assert [cluster for _, cluster in assignments] == distances.argmin(axis=1).tolist()


@pytest.mark.parametrize("distinct", [1, 3, 8, 9])
def test_cluster_count_is_capped_by_distinct_points(spark, distinct):
    energies = [Decimal(0)] * 30 + [Decimal(2**n) / 1000 for n in range(distinct - 1)]
    rows = [
        (str(n), Decimal(1), energy, Decimal(100), 0, 0, Decimal(0))
        for n, energy in enumerate(energies)
    ]
    _, assignments_df = sound.fit_clusters(make_df(spark, AUDIO_FEATURES, rows))
    assert set(collect_sorted(assignments_df, "cluster")) == {
        (cluster,) for cluster in range(min(distinct, 8))
    }


def test_energy_estimates_match_least_squares_accuracy_without_label_leakage(
    spark, sample_dir, reported
):
    estimates_df = queries.estimate_track_energy(spark, sample_dir)
    rows = run_sql(
        sample_dir,
        """SELECT track_id, COLUMNS('danceability|valence|tempo|energy')::DOUBLE, 1 AS intercept,
                  (energy IS NOT NULL AND created_at < '2023-07-01') IS TRUE AS trains
           FROM audio_features WHERE danceability + valence + tempo IS NOT NULL ORDER BY track_id""",
    ).to_pandas()
    training = rows[rows.trains]
    holdout = rows[~rows.trains]
    predictors = [*sound.ENERGY_PREDICTORS, "intercept"]
    ols_predictions = (
        holdout[predictors] @ np.linalg.lstsq(training[predictors], training.energy)[0]
    )
    ids, predictions = zip(
        *collect_sorted(estimates_df, "track_id", "estimated_energy")
    )
    rmse = math.sqrt(((holdout.energy - predictions) ** 2).mean())
    assert (
        list(ids) == holdout.track_id.tolist()
        and 0 <= min(predictions) <= max(predictions) <= 1
    )
    assert reported()["rmse"] == pytest.approx(rmse)
    assert rmse <= 1.1 * math.sqrt(((holdout.energy - ols_predictions) ** 2).mean())

    cutoff = utc("2023-07-01T00:00")
    masked_energy = F.when(F.col("created_at") < cutoff, F.col("energy"))
    masked_estimates_df = sound.estimate_energy(
        read_table(spark, sample_dir, AUDIO_FEATURES).withColumn(
            "energy", masked_energy
        ),
        cutoff,
    )
    assert_same_rows(
        collect_sorted(masked_estimates_df, "track_id", "estimated_energy"),
        list(zip(ids, predictions)),
    )


@pytest.mark.parametrize("energies", [[], ["0"], ["0.4"], ["0.2", "0.6"]])
def test_energy_estimates_with_few_or_no_training_rows(spark, energies):
    def make_row(track_id, energy, created_at):
        return (
            track_id,
            Decimal(1),
            energy,
            Decimal(100),
            0,
            0,
            Decimal(0),
            created_at,
        )

    rows = [
        make_row(energy, Decimal(energy), utc("2020-01-01T00:00"))
        for energy in energies
    ] + [make_row("new", None, None)]
    estimates = collect_sorted(
        sound.estimate_energy(make_df(spark, AUDIO_FEATURES, rows), TRAINING_CUTOFF),
        "estimated_energy",
    )
    assert estimates == (
        [pytest.approx((np.mean(list(map(float, energies))),), abs=1e-4)]
        if energies
        else []
    )


def evaluate_recommendations(spark, data_dir) -> tuple[int, int]:
    """Validate the recommendations and return the hit counts for the model and the popularity baseline."""
    history, holdout = defaultdict(set), set()
    for playlist_id, track_id, added_at, *_ in collect_sorted(
        read_table(spark, data_dir, PLAYLIST_TRACKS)
    ):
        if added_at < TRAINING_CUTOFF:
            history[playlist_id].add(track_id)
        else:
            holdout.add((playlist_id, track_id))
    playlist_counts = Counter(track for tracks in history.values() for track in tracks)
    popular_tracks = sorted(
        sorted(playlist_counts), key=playlist_counts.get, reverse=True
    )

    recommended = defaultdict(list)
    hits = 0
    baseline_hits = 0
    for playlist_id, rank, track_id, score, later_added in collect_sorted(
        queries.recommend_playlist_tracks(spark, data_dir)
    ):
        recommended[playlist_id].append((rank, track_id, score))
        assert math.isfinite(score) and later_added == (
            (playlist_id, track_id) in holdout
        )
        hits += later_added
    assert recommended.keys() <= history.keys()
    for playlist_id, existing_tracks in history.items():
        candidates, rows = [
            track for track in popular_tracks if track not in existing_tracks
        ], recommended[playlist_id]
        assert [rank for rank, _, _ in rows] == list(range(1, len(candidates[:10]) + 1))
        assert len({track for _, track, _ in rows}.intersection(candidates)) == len(
            rows
        )
        assert rows == sorted(rows, key=lambda row: -row[2])
        baseline_hits += sum(
            (playlist_id, track) in holdout for track in candidates[:10]
        )
    return hits, baseline_hits


def test_recommendations_beat_popularity_baseline(spark, sample_dir, reported):
    hits, baseline_hits = evaluate_recommendations(spark, sample_dir)
    assert hits > baseline_hits and reported() == {
        "hits": hits,
        "baseline_hits": baseline_hits,
    }


def test_recommendations_handle_edge_case_data(
    spark, awkward_dir, every_group_is_large, reported
):
    assert evaluate_recommendations(spark, awkward_dir) == tuple(reported().values())


def test_playlists_with_no_votes_or_nearly_all_tracks_fall_back_to_remaining_tracks(
    spark,
):
    rows = [("all", f"t{n}") for n in range(1500)] + [("alone", "x")]
    result_df = recommendations.recommend(
        make_df(spark, PLAYLIST_TRACKS, rows), limit=2
    )
    assert collect_sorted(result_df, "playlist_id", "track_id") == [
        ("all", "x"),
        ("alone", "t0"),
        ("alone", "t1"),
    ]


def outcomes(data_dir: str) -> pd.DataFrame:
    statement = f"""
    SELECT playlist_id, track_id, added_at, max(popularity) AS popularity, EXISTS (
        FROM playlist_track_events r
        WHERE r.action = 'remove' AND r.playlist_id = a.playlist_id AND r.track_id = a.track_id
          AND epoch_us(r.added_at) - epoch_us(a.added_at) BETWEEN 0 AND 604800000000) AS removed_early
    FROM {ADDS} a GROUP BY playlist_id, track_id, added_at ORDER BY ALL"""
    return run_sql(data_dir, statement).to_pandas()


def test_early_removal_labels_use_inclusive_seven_day_window(spark, awkward_dir):
    labelled_df = removals.label_additions(read_table(spark, awkward_dir, EVENTS))
    assert collect_sorted(labelled_df.drop("energy")) == list(
        outcomes(awkward_dir).itertuples(index=False, name=None)
    )


def test_early_removal_predictions_beat_base_rate_and_match_popularity_auc(
    spark, sample_dir, reported
):
    labelled = outcomes(sample_dir)
    holdout = labelled[
        (labelled.added_at >= utc("2024-01-08T00:00"))
        & (labelled.added_at < utc("2024-01-27T00:00"))
    ]
    result = collect_sorted(queries.predict_early_removal(spark, sample_dir))
    assert [row[:4] for row in result] == list(
        holdout.drop(columns="popularity").itertuples(index=False, name=None)
    )
    is_removed = holdout.removed_early.to_numpy()
    probabilities = np.array([row[4] for row in result])

    def log_loss(probability) -> float:
        return -np.log(np.where(is_removed, probability, 1 - probability)).mean()

    def roc_auc(scores: np.ndarray) -> float:
        return (
            np.sign(np.subtract.outer(scores[is_removed], scores[~is_removed])).mean()
            + 1
        ) / 2

    assert 0 < probabilities.min() and probabilities.max() < 1
    assert log_loss(probabilities) < log_loss(
        labelled[labelled.added_at < utc("2024-01-01T00:00")].removed_early.mean()
    )
    assert roc_auc(probabilities) >= roc_auc(-holdout.popularity.to_numpy()) - 0.02
    assert reported() == pytest.approx(
        {"log_loss": log_loss(probabilities), "area_under_roc": roc_auc(probabilities)},
        abs=1e-4,
    )

    start = utc("2024-01-08T00:00")
    cutoff = utc("2024-01-16T09:00")
    history_df = read_table(spark, sample_dir, EVENTS).where(F.col("added_at") < cutoff)
    backtest_df = removals.predict(
        history_df, utc("2024-01-01T00:00"), start, cutoff
    ).drop("removed_early")
    assert [row[3] for row in collect_sorted(backtest_df)] == pytest.approx(
        [row[4] for row in result if row[2] < cutoff]
    )


def test_early_removal_probability_defaults_to_half_without_training_rows(spark):
    events_df = make_df(
        spark,
        EVENTS,
        [("p", "t", "a", utc("2024-01-09T00:00"), "add", 65535, float("nan"))],
    )
    predictions_df = removals.predict(
        events_df, TRAINING_CUTOFF, utc("2024-01-08T00:00"), utc("2024-01-27T00:00")
    )
    assert collect_sorted(predictions_df, "probability") == [(0.5,)]


def test_forecasts_beat_seasonal_naive_baseline_without_leakage(
    spark, sample_dir, reported
):
    first_day, week = date(2024, 1, 27), timedelta(7)
    daily_rows = run_sql(
        sample_dir, f"SELECT artist_id, date, count(*) AS n FROM {ADDS} GROUP BY ALL"
    ).to_pylist()
    counts = Counter({(row["artist_id"], row["date"]): row["n"] for row in daily_rows})
    artists = sorted({artist for artist, day in counts if day < first_day})
    days = [first_day + timedelta(offset) for offset in range(7)]

    result = collect_sorted(queries.forecast_artist_additions(spark, sample_dir))
    assert [row[:4] for row in result] == [
        (a, d, counts[a, d], counts[a, d - week]) for a in artists for d in days
    ]
    actual, last_week, forecast = np.array([row[2:] for row in result]).T
    errors = [((predicted - actual) ** 2).sum() for predicted in (forecast, last_week)]
    assert (
        forecast.min() >= 0
        and errors[0] < errors[1]
        and list(reported().values()) == pytest.approx(errors)
    )

    history_df = read_table(spark, sample_dir, EVENTS).where(
        F.col("added_at") < utc("2024-01-27T00:00")
    )
    assert np.allclose(
        [
            row[4]
            for row in collect_sorted(forecasts.forecast_week(history_df, first_day))
        ],
        forecast,
    )


def test_forecasts_preserve_weekly_seasonality_despite_outage_and_spike(spark):
    monday = utc("2024-01-01T12:00")
    weekly_pattern = [10, 10, 10, 10, 20, 40, 30]
    counts = {day: weekly_pattern[day % 7] for day in range(84)} | {30: 0, 40: 20_000}
    rows = [
        ("p", "t", "a", monday + timedelta(day), "add")
        for day, count in counts.items()
        for _ in range(count)
    ]
    forecast_df = forecasts.forecast_week(
        make_df(spark, EVENTS, rows), (monday + timedelta(84)).date()
    )
    assert [
        forecast for _, forecast in collect_sorted(forecast_df, "date", "forecast")
    ] == pytest.approx(weekly_pattern, rel=0.1)


def test_forecasts_use_full_year_of_history_and_preserve_new_artist_volume(spark):
    first_day = utc("2024-01-01T12:00")

    def compute_mean_forecast(
        daily_counts: dict[tuple[str, int], int],
    ) -> dict[str, float]:
        rows = [
            ("p", "t", artist, first_day - timedelta(days_ago), "add")
            for artist, days_ago in Counter(daily_counts).elements()
        ]
        forecast_df = forecasts.forecast_week(
            make_df(spark, EVENTS, rows), first_day.date()
        )
        return dict(collect_sorted(forecast_df.groupBy("artist_id").avg("forecast")))

    history = {("a", days_ago): 10 for days_ago in range(1, 366)}
    assert (
        compute_mean_forecast(history)["a"]
        == pytest.approx(10)
        != compute_mean_forecast(history | {("a", 365): 13})["a"]
    )
    assert compute_mean_forecast({("new", 1): 10_000, ("new", 2): 10_000, ("a", 1): 2})[
        "new"
    ] == pytest.approx(10_000, rel=0.01)


def test_embeddings_are_similar_for_adjacent_tracks_and_independent_of_config(spark):
    rows = [
        (f"p{n}", f"t{n}-{pos}", TRAINING_CUTOFF, None, pos)
        for n in range(12)
        for pos in range(100)
    ]
    memberships_df = make_df(
        spark,
        PLAYLIST_TRACKS,
        rows + [(f"p{n}", "hit", TRAINING_CUTOFF, None, 100) for n in range(12)],
    )
    vectors = dict(
        collect_sorted(
            embeddings.compute_track_embeddings(memberships_df), "track_id", "embedding"
        )
    )
    assert (
        min(np.dot(vectors[f"t0-{pos}"], vectors[f"t0-{pos + 1}"]) for pos in range(99))
        > 0.7
    )
    assert abs(np.dot(vectors["t0-49"], vectors["t1-50"])) < 0.3
    with session_settings(spark, FORCE_LARGE_GROUPS_CONF):
        recomputed = collect_sorted(
            embeddings.compute_track_embeddings(memberships_df.repartition(5)),
            "track_id",
            "embedding",
        )
    assert np.allclose(
        [vector for _, vector in recomputed], list(vectors.values()), atol=1e-5
    )


def test_artists_at_opposite_ends_of_long_playlist_share_community(spark):
    memberships = [
        (f"p{n}", f"t{n}-{pos}", TRAINING_CUTOFF, None, pos)
        for n in range(3)
        for pos in range(300)
    ]
    endpoint_ids = [f"t{n}-{pos}" for n in range(3) for pos in (0, 299)]
    pairs = list(zip(endpoint_ids, endpoint_ids))
    catalog = make_catalog(
        spark, artists=pairs, track_artists=pairs, playlist_tracks=memberships
    )
    communities = collect_sorted(
        embeddings.cluster_artists(catalog, scenes=3), "artist_id", "community"
    )
    assert (
        len({(artist_id[:2], label) for artist_id, label in communities})
        == 3
        == len({label for _, label in communities})
    )


def test_embeddings_place_held_out_tracks_near_their_playlists(spark, sample_dir):
    memberships_df = read_table(spark, sample_dir, PLAYLIST_TRACKS)
    is_history = F.col("added_at") < TRAINING_CUTOFF
    vectors = dict(
        collect_sorted(
            embeddings.compute_track_embeddings(memberships_df.where(is_history)),
            "track_id",
            "embedding",
        )
    )
    history = defaultdict(set)
    for playlist_id, track_id in collect_sorted(
        memberships_df.where(is_history), "playlist_id", "track_id"
    ):
        history[playlist_id].add(track_id)
    matrix = np.array(list(vectors.values()))
    assert vectors.keys() == set().union(*history.values()) and np.allclose(
        np.linalg.norm(matrix, axis=1), 1
    )

    percentile_ranks = []
    for playlist_id, track_id in collect_sorted(
        memberships_df.where(~is_history), "playlist_id", "track_id"
    ):
        if playlist_id in history and track_id in vectors:
            centroid = np.mean(
                [vectors[track] for track in history[playlist_id]], axis=0
            )
            percentile_ranks.append(
                (matrix @ centroid < centroid @ vectors[track_id]).mean()
            )
    assert np.mean(percentile_ranks) > 0.7


def test_artist_clustering_recovers_synthetic_communities(spark, every_group_is_large):
    rng = np.random.default_rng(1)
    ids = [f"{community}{n:02}" for community in "abc" for n in range(12)]
    memberships = [
        (
            f"{community}{playlist_index}",
            f"{community}{n:02}",
            TRAINING_CUTOFF,
            None,
            int(n),
        )
        for community in "abc"
        for playlist_index in range(60)
        for n in rng.choice(12, 8, replace=False)
    ]
    catalog = make_catalog(
        spark,
        artists=[(key, key) for key in [*ids, "unlisted"]],
        track_artists=[(key, key) for key in ids * 2],
        playlist_tracks=memberships,
    )
    labels = dict(
        collect_sorted(
            embeddings.cluster_artists(catalog, scenes=3), "artist_id", "community"
        )
    )
    assert labels.pop("unlisted") is None
    assert (
        len({(artist_id[0], label) for artist_id, label in labels.items()})
        == 3
        == len(set(labels.values()))
    )


def test_community_cohesion_exceeds_random_baseline(spark, sample_dir, reported):
    rows = records(queries.artist_communities(spark, sample_dir))
    sizes = Counter(row["community"] for row in rows if row["community"] is not None)
    assert (
        len(rows)
        == len({row["artist_id"] for row in rows})
        == len(run_sql(sample_dir, "FROM artists"))
    )
    assert all(row["community_size"] == sizes.get(row["community"]) for row in rows)
    assert [sizes[label] for label in range(len(sizes))] == sorted(
        sizes.values(), reverse=True
    )
    assert reported()["cohesion"] > 2 * reported()["cohesion_by_chance"]
