"""Tests that track embeddings match a dense reference and shuffle far less than one vector per playlist entry."""

from collections import defaultdict
from unittest.mock import patch

import numpy as np
import pytest

from tests.support import make_df, shuffled, collect_sorted
from tunetable.operators import subspace
from tunetable.plans.learning import embeddings
from tunetable.sources.schemas import PLAYLIST_TRACKS
from tunetable.sources.scratch import materialize


def random_listings(playlist_sizes: list[int], num_tracks: int) -> list[tuple]:
    rng = np.random.default_rng(1)
    return [
        (f"p{playlist_index}", f"t{track_index:04}", None, None, position)
        for playlist_index, size in enumerate(playlist_sizes)
        for position, track_index in enumerate(
            rng.choice(num_tracks, size, replace=False)
        )
    ]


@pytest.mark.parametrize("blocks", [1, 5])
def test_embeddings_match_dense_subspace_iteration(spark, blocks):
    rows = random_listings([1, 2, 3, 4, 6, 7, 20] * 4, 40)
    window_stride = 3
    dimensions = 6
    memberships = make_df(spark, PLAYLIST_TRACKS, rows)
    initial_vector_expr = f"transform(sequence(1, {dimensions}), axis -> xxhash64(0, track_id, axis) / 1e19) AS first"
    track_ids, expected = zip(
        *collect_sorted(
            memberships.select("track_id")
            .distinct()
            .selectExpr("track_id", initial_vector_expr)
        )
    )
    windows = defaultdict(set)
    for playlist_id, track_id, _, _, position in rows:
        for window in (position // window_stride, position // window_stride + 1):
            windows[playlist_id, window].add(track_id)
    incidence = np.array(
        [[track in window for window in windows.values()] for track in track_ids]
    )
    weights = (
        incidence * np.outer(incidence.sum(axis=1), incidence.sum(axis=0)) ** -0.25
    )
    for iteration, steps in enumerate(embeddings.ITERATION_STEPS):
        if iteration:
            u, _, vt = np.linalg.svd(expected, full_matrices=False)
            expected = u @ vt
        expected = np.linalg.matrix_power(weights @ weights.T, steps) @ expected

    with patch.object(subspace, "FEWEST_BLOCKS", blocks):
        actual = dict(
            collect_sorted(
                embeddings.compute_track_embeddings(
                    memberships, dimensions, window_stride
                ),
                "track_id",
                "embedding",
            )
        )
    assert tuple(actual) == track_ids
    assert np.allclose(
        list(actual.values()),
        expected / np.linalg.norm(expected, axis=1)[:, None],
        rtol=0,
        atol=1e-7,
    )


def test_does_not_shuffle_a_vector_per_playlist_entry(spark, tmp_path):
    rows = random_listings([25] * 800, 8000)
    memberships = materialize(make_df(spark, PLAYLIST_TRACKS, rows).repartition(8))
    with shuffled(spark, tmp_path) as shuffle_metrics:
        embeddings.compute_track_embeddings(memberships).collect()
    assert 0 < shuffle_metrics["rows"] < 4 * len(rows) and shuffle_metrics[
        "bytes"
    ] < 1000 * len(rows)
