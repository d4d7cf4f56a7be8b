"""Tests that approximate queries stay within their documented error bounds."""

import math

import numpy as np
import pytest

from tests.support import assert_same_rows, make_df, records, run_sql, collect_sorted
from tunetable.operators.neighbours import find_nearest_neighbours
from tunetable.plans.discovery.queries import similar_sounding_tracks
from tunetable.plans.events import audiences, queries, rollup, sql
from tunetable.streaming import queries as streaming

ROLLUPS = {
    queries.backfill_artist_daily: sql.ARTIST_DAYS,
    queries.compact_artist_daily: sql.COMPACTED_ARTIST_DAYS,
    queries.artist_daily_report: sql.LEADING_ARTIST_DAYS,
    queries.artist_monthly_from_rollup: sql.ARTIST_MONTHS,
    streaming.stream_artist_daily: sql.ARTIST_DAYS,
    streaming.stream_feed_to_rollup: sql.ARTIST_DAYS_WITH_FEED,
}


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("query", ROLLUPS, ids=lambda query: query.__name__)
def test_rollups_are_exact_except_for_distinct_track_counts(spark, data_dir, query):
    actual = records(query(spark, data_dir))
    expected = run_sql(data_dir, ROLLUPS[query]).to_pylist()
    estimates, exact_counts = (
        {tuple(row.values())[:2]: row.pop("unique_tracks") for row in rows}
        for rows in (actual, expected)
    )
    assert_same_rows(actual, expected)
    assert all(
        abs(estimates[key] - count) <= max(0.05 * count, 1)
        for key, count in exact_counts.items()
    )


def make_large_additions_df(spark, artist: str, playlist: str, track: str):
    return spark.range(900_000).selectExpr(
        f"string({artist}) AS artist_id",
        f"string({playlist}) AS playlist_id",
        f"string({track}) AS track_id",
        "timestamp_seconds(id) AS added_at",
        "'add' AS action",
        "1 AS popularity",
        "0.5F AS energy",
    )


def test_merged_sketches_are_accurate_at_high_cardinality(spark):
    states = rollup.build_daily_states(
        make_large_additions_df(
            spark, artist="id % 30", playlist="0", track="id % 300000"
        )
    )
    for artist_id, estimate in collect_sorted(
        rollup.compute_monthly_metrics(states), "artist_id", "unique_tracks"
    ):
        assert estimate == pytest.approx(
            300_000 if artist_id is None else 10_000, rel=0.05
        )


def test_audience_overlap_is_accurate_beyond_sketch_capacity(spark):
    events = make_large_additions_df(
        spark, artist="id % 3", playlist="id div 3 + id % 3 * 150000", track="0"
    )
    exact = {
        ("0", "1"): (150_000, 450_000),
        ("0", "2"): (0, 600_000),
        ("1", "2"): (150_000, 450_000),
    }
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted(audiences.estimate_audience_overlap(events))
    }
    assert estimates == {
        pair: pytest.approx(sizes, abs=0.03 * sizes[1]) for pair, sizes in exact.items()
    }


def test_top_artist_overlap_is_within_tolerance(spark, data_dir):
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted(
            queries.artist_playlist_overlap_approx(spark, data_dir)
        )
    }
    exact = [
        tuple(row.values())
        for row in run_sql(data_dir, sql.AUDIENCE_OVERLAP).to_pylist()
    ]
    assert estimates == {
        row[:2]: pytest.approx(row[2:], abs=max(0.03 * row[3], 1)) for row in exact
    }


def test_approximate_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    exact = {
        row["playlist_id"]: row
        for row in run_sql(data_dir, sql.SORTED_ENERGIES).to_pylist()
    }
    estimates = collect_sorted(
        queries.playlist_energy_quantiles_approx(spark, data_dir)
    )
    assert [row[0] for row in estimates] == sorted(exact)
    for playlist_id, count, mean, *quantiles in estimates:
        energies = exact[playlist_id]["energies"]
        assert (count, mean) == (
            len(energies),
            pytest.approx(exact[playlist_id]["avg_energy"]),
        )
        assert quantiles == sorted(quantiles)
        for level, estimate in zip((0.25, 0.5, 0.9), quantiles):
            min_rank = math.floor((level - 0.01) * count)
            max_rank = math.ceil((level + 0.01) * count) + 1
            assert (
                energies[max(min_rank, 1) - 1]
                <= estimate
                <= energies[min(max_rank, count) - 1]
            )


def check_neighbour_precision(
    rows: list[tuple], points: dict[str, list[float]]
) -> float:
    """Validate sorted (id, rank, neighbour, distance) rows and return precision@5 against an exact search."""
    assert [row[:2] for row in rows] == [
        (key, rank) for key in sorted(points) for rank in range(1, 6)
    ]
    assert len(
        {(key, neighbour) for key, _, neighbour, _ in rows if key != neighbour}
    ) == len(rows)
    distances = np.array([row[3] for row in rows]).reshape(-1, 5)
    assert np.allclose(
        distances.ravel(),
        [math.dist(points[key], points[neighbour]) for key, _, neighbour, _ in rows],
    )
    assert (np.diff(distances) >= 0).all()
    vectors = np.array([points[key] for key in sorted(points)])
    kth_distances = np.array(
        [
            np.partition(np.linalg.norm(vectors - point, axis=1), 5)[5]
            for point in vectors
        ]
    )
    return (distances <= kth_distances[:, None] + 1e-9).mean()


def test_similar_sounding_tracks_meets_precision_threshold(spark, data_dir):
    statement = "SELECT track_id, [danceability, energy, valence, tempo / 200]::DOUBLE[] AS point FROM audio_features"
    rows = run_sql(data_dir, statement).to_pylist()
    points = {row["track_id"]: row["point"] for row in rows if None not in row["point"]}
    assert (
        check_neighbour_precision(
            collect_sorted(similar_sounding_tracks(spark, data_dir)), points
        )
        >= 0.9
    )


def test_neighbour_precision_with_many_blocks_and_duplicate_points(spark):
    random_points = np.random.default_rng(1).random((8000, 4)).tolist()
    points = {
        str(index): point
        for index, point in enumerate(random_points + [[0.5] * 4] * 4000)
    }
    neighbours = find_nearest_neighbours(
        make_df(spark, "id string, point array<double>", points.items()),
        5,
        cell_size=0.0001,
    )
    assert (
        check_neighbour_precision(
            collect_sorted(neighbours, "id", "rank", "neighbour", "distance"), points
        )
        >= 0.95
    )
