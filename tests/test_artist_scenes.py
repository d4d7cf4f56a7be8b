"""Tests that artist clustering shuffles playlist tracks only a few times, not on every iteration."""

from hashlib import sha256
from unittest.mock import patch

import numpy as np
import pytest

from tests.support import make_catalog, shuffled, collect_sorted
from tunetable.plans.learning import embeddings, queries
from tunetable.session import session_settings


def test_playlist_tracks_are_not_shuffled_on_every_iteration(spark, tmp_path):
    rng = np.random.default_rng(1)
    id_pairs = [
        (f"{community}{n}", f"{community}{n}") for community in "ab" for n in range(100)
    ]
    playlist_tracks = [
        (f"{community}{playlist_index}", f"{community}{n}")
        for community in "ab"
        for playlist_index in range(200)
        for n in rng.choice(100, 50, replace=False)
    ]
    catalog = make_catalog(
        spark, artists=id_pairs, track_artists=id_pairs, playlist_tracks=playlist_tracks
    )
    with (
        session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        shuffled(spark, tmp_path) as shuffle_metrics,
    ):
        assignments = collect_sorted(
            embeddings.cluster_artists(catalog, scenes=2), "artist_id", "community"
        )
    assert (
        len({(artist_id[0], community) for artist_id, community in assignments})
        == 2
        == len({community for _, community in assignments})
    )
    assert 0 < shuffle_metrics["rows"] < 4 * len(playlist_tracks)


def test_clustering_and_cohesion_share_one_playlist_tracks_join(spark, tmp_path):
    rng = np.random.default_rng(1)
    id_pairs = [
        (f"{community}{n}", f"{community}{n}") for community in "ab" for n in range(100)
    ]
    playlist_tracks = [
        (sha256(f"{community}{playlist_index}".encode()).hexdigest(), f"{community}{n}")
        for community in "ab"
        for playlist_index in range(200)
        for n in rng.choice(100, 50, replace=False)
    ]
    catalog = make_catalog(
        spark, artists=id_pairs, track_artists=id_pairs, playlist_tracks=playlist_tracks
    )
    with (
        patch.object(queries, "read_catalog", return_value=catalog),
        session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        shuffled(spark, tmp_path) as shuffle_metrics,
    ):
        assignments = collect_sorted(
            queries.artist_communities(spark, "unused", scenes=2),
            "artist_id",
            "community",
        )
    assert (
        len({(artist_id[0], community) for artist_id, community in assignments})
        == 2
        == len({community for _, community in assignments})
    )
    assert 0 < shuffle_metrics["rows"] < 4 * len(playlist_tracks)


def test_leaders_rank_by_playlist_count_and_cohesion_counts_each_playlist_track_credit_once(
    spark,
):
    catalog = make_catalog(
        spark,
        artists=[("a", "A"), ("b", "B")],
        track_artists=[
            ("a1", "a"),
            ("a1", "a"),
            ("a2", "a"),
            ("b1", "b"),
            ("b1", "unknown"),
        ],
        playlist_tracks=[
            ("p", "a1"),
            ("p", "a2"),
            ("p", "a2"),
            ("p", "b1"),
            (None, "b1"),
        ],
    )
    communities_df = embeddings.cluster_artists(catalog, scenes=2, dimensions=1)
    assert collect_sorted(
        communities_df, "artist_id", "community_size", "leader_id"
    ) == [("a", 2, "b"), ("b", 2, "b")]
    singletons_df = communities_df.selectExpr(
        "artist_id", "ascii(artist_id) AS community"
    )
    assert collect_sorted(
        embeddings.compute_community_cohesion(catalog, singletons_df)
    ) == [pytest.approx((6 / 12, 8 / 20))]
