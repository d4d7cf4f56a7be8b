"""Test that recommendations aggregate all votes without shuffling one row per vote."""

import numpy as np
import pytest

from tests.support import make_df, shuffled, collect_sorted
from tunetable.operators.skew import TASK_LIMIT_SETTING
from tunetable.plans.learning.recommendations import recommend
from tunetable.session import session_settings
from tunetable.sources.schemas import PLAYLIST_TRACKS


def check_votes(
    spark, membership_matrix: np.ndarray, limit: int = 2, num_neighbours: int = 60
) -> None:
    """Assert that recommendations match a NumPy reference computed from a track-by-playlist membership matrix."""
    history_df = make_df(
        spark,
        PLAYLIST_TRACKS,
        [
            (f"p{playlist:04}", f"t{track:04}")
            for track, playlist in np.argwhere(membership_matrix)
        ],
    )
    cooccurrences = membership_matrix.astype(float) @ membership_matrix.T
    votes = np.zeros(cooccurrences.shape)
    expected = []
    for track, counts in enumerate(cooccurrences):
        ranked = np.lexsort((cooccurrences.diagonal(), -counts))
        neighbours = ranked[(ranked != track) & (counts[ranked] > 0)][:num_neighbours]
        votes[track, neighbours] = counts[neighbours] / counts[track]
    for playlist, scores in enumerate(
        (membership_matrix.T @ votes).round(9) * ~membership_matrix.T
    ):
        for rank, track in enumerate(np.argsort(-scores, kind="stable")[:limit], 1):
            expected.append(
                (
                    f"p{playlist:04}",
                    rank,
                    f"t{track:04}",
                    pytest.approx(scores[track], abs=1e-9),
                )
            )
    assert collect_sorted(recommend(history_df, limit, num_neighbours)) == expected


def test_individual_votes_are_not_shuffled(spark, tmp_path):
    membership_matrix = np.random.default_rng(1).random((1500, 1000)) < 0.01
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), shuffled(spark, tmp_path) as shuffle_metrics:
        check_votes(spark, membership_matrix)
    assert 0 < shuffle_metrics["rows"] < 25 * membership_matrix.sum()


def test_votes_match_reference_for_playlists_over_task_limit(spark):
    with session_settings(spark, {TASK_LIMIT_SETTING: "20"}):
        check_votes(spark, np.random.default_rng(2).random((100, 40)) < 0.2)
