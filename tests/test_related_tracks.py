"""Test that track co-occurrences are counted exactly without materialising one row per pair."""

import numpy as np
import pytest

from tests.support import make_df, shuffled, collect_sorted
from tunetable.operators.skew import PAIRING_LIMIT_SETTING
from tunetable.plans.discovery.similarity import related_tracks
from tunetable.session import session_settings
from tunetable.sources.schemas import PLAYLIST_TRACKS


def check_related_tracks(spark, membership_matrix: np.ndarray, limit: int) -> None:
    """Assert that related tracks match a NumPy reference computed from a track-by-playlist membership matrix."""
    memberships_df = make_df(
        spark,
        PLAYLIST_TRACKS,
        [
            (f"p{playlist}", f"t{track:04}")
            for track, playlist in np.argwhere(membership_matrix)
        ],
    )
    cooccurrences = membership_matrix.astype(float) @ membership_matrix.T
    expected = []
    for track, counts in enumerate(cooccurrences):
        ranked = np.lexsort((cooccurrences.diagonal(), -counts))
        top_related = ranked[(ranked != track) & (counts[ranked] > 0)][:limit]
        expected += [
            (f"t{track:04}", rank, f"t{related:04}", counts[related])
            for rank, related in enumerate(top_related, 1)
        ]
    result_df = related_tracks(memberships_df, limit)
    assert (
        collect_sorted(
            result_df, "track_id", "related_rank", "related_id", "shared_playlists"
        )
        == expected
    )


def test_track_pairs_are_not_shuffled(spark, tmp_path):
    """These 12,000 playlist memberships produce over a million distinct track pairs."""
    membership_matrix = np.random.default_rng(1).random((2000, 30)) < 0.2
    with shuffled(spark, tmp_path) as shuffle_metrics:
        check_related_tracks(spark, membership_matrix, 3)
    assert 0 < shuffle_metrics["rows"] < 10 * membership_matrix.sum()


@pytest.mark.parametrize("pairing_limit", ["4", "9"])
def test_popular_tracks_in_large_and_small_playlists_are_counted_exactly(
    spark, pairing_limit
):
    membership_matrix = (
        np.random.default_rng(2).random((40, 200))
        < np.array([0.9, 0.7, 0.5] + [0.15] * 37)[:, None]
    )
    with session_settings(spark, {PAIRING_LIMIT_SETTING: pairing_limit}):
        check_related_tracks(spark, membership_matrix, 5)
