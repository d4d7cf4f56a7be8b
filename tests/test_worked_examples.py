"""Tests queries against hand-computed results on a small dataset with ties, nulls and boundary values."""

import json
from datetime import date, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.exports import make_artist, make_playlist_item, playlist
from tests.support import make_arrow_table, assert_same_rows, collect_sorted, utc
from tunetable.cli import QUERIES
from tunetable.sources import schemas


def noon(day: int):
    """Return noon UTC on a day of January 2024. Day 1 is a Monday and day 0 is the preceding Sunday."""
    return utc("2023-12-31T12:00") + timedelta(day)


def january(day: int) -> date:
    return noon(day).date()


def event(
    day: int,
    playlist_id: str,
    track_id: str,
    artist_id: str,
    action: str = "add",
    delay: int = 0,
) -> tuple:
    return (
        playlist_id,
        track_id,
        artist_id,
        noon(day),
        action,
        50,
        0.5,
        noon(day) + timedelta(seconds=delay),
    )


EXPORTS = [
    playlist("p", make_playlist_item("t1")),
    playlist(
        "p",
        make_playlist_item("t3"),
        make_playlist_item("t2"),
        None,
        make_playlist_item("t5", popularity=101),
        make_playlist_item("t3"),
    ),
    playlist(
        "q",
        make_playlist_item("t9", duration_ms=0, artists=[make_artist("z", name="")]),
    ),
    playlist("q"),
]

TABLES = {
    schemas.ARTISTS: [
        ("a", "Élan", 5),
        ("b", "élan", None),
        ("c", "X", 9),
        ("d", "", 1),
    ],
    schemas.ALBUMS: [("m", "Listed", None, "album"), ("n", "Unlisted", None, "single")],
    schemas.TRACKS: [
        ("t1", "A", 100, True, 10, "m"),
        ("t2", "a", 200, None, None, "m"),
        ("t3", "A", 400, False, 40, "m"),
        ("t4", "A", 800, True, 40, "m"),
        ("t5", "A", 1600, False, 70, "n"),
        ("t6", "A", 3200, False, None, None),
    ],
    schemas.PLAYLISTS: [("p", "P", "o1"), ("q", "Q", None), ("empty", "E", "o1")],
    schemas.PLAYLIST_TRACKS: [
        ("p", "t1", noon(2), None, 0),
        ("p", "t2", noon(1), None, 1),
        ("p", "t3", noon(1), None, 0),
        ("p", "gone", noon(1), None, 2),
        ("q", "t1", noon(3), None, 0),
        ("q", "t2", noon(4), None, 1),
        ("lost", "t6", noon(5), None, 0),
    ],
    schemas.AUDIO_FEATURES: [
        ("t1", None, Decimal("0.7")),
        ("t2", None, None),
        ("t3", None, Decimal(0)),
    ],
    schemas.TRACK_ARTISTS: [
        ("t1", "a"),
        ("t1", "a"),
        ("t3", "a"),
        ("t2", "b"),
        ("gone", "b"),
        ("t6", "c"),
    ],
    schemas.EVENTS: [
        event(0, "p", "t1", "a"),
        event(0, "p", "t1", "a", delay=86400),
        event(1, "p", "t1", "a", "remove", delay=3600),
        event(1, "q", "t1", "a", delay=3601),
        event(1, "p", "t2", "b"),
        event(1, "p", "t2", "b", "remove"),
        event(7, "p", "t1", "a", delay=-5),
        event(8, "q", "t9", "a"),
    ],
    schemas.CATALOG_REQUESTS: [
        (request_id, "playlist_tracks", *arguments)
        for request_id, arguments in enumerate(
            [
                ("p", None),
                ("p", " 0.7 "),
                ("p", "0.7000001"),
                ("p", "1e-999999999"),
                ("empty", ".25"),
                ("P", "1"),
            ]
            + [("", "junk"), ("nowhere", "NaN"), ("p", "-1e-99")]
        )
    ],
    schemas.PLAYLIST_FILES: [
        (run_id, "", json.dumps(export)) for run_id, export in enumerate(EXPORTS)
    ]
    + [(4, "", "{")],
    schemas.FEATURE_FILES: [
        (0, "", '[{"id": "t6"}]'),
        (3, "", '[{"id": "t9"}, {"id": "t1", "mode": 2}]'),
        (4, "", ""),
    ],
}

EXPECTED_RESULTS = {
    "answer_playlist_requests": [
        (0, "ok", 3, ["t1", "t3", "t2"]),
        (1, "ok", 2, ["t1", "t2"]),
        (2, "ok", 1, ["t2"]),
        (3, "ok", 2, ["t1", "t2"]),
        (4, "ok", 0, []),
        (5, "not_found", None, None),
        (6, "missing_id", None, None),
        (7, "bad_threshold", None, None),
        (8, "bad_threshold", None, None),
    ],
    "artist_reach": [
        ("a", 3, 2, 2, 1, 1),
        ("b", 3, 2, 2, 1, 1),
        ("c", 0, 0, 0, 0, 3),
        ("d", 0, 0, 0, 0, 3),
    ],
    "listed_album_summary": [("m", "Listed", "album", None, 4, 1500, 3, 2, "t1")],
    "playlist_profile": [
        ("p", 3, 700, 1, 2, 25.0, 0.35, 0.7),
        ("q", 2, 300, 1, 2, 10.0, 0.7, None),
        ("empty", 0, 0, 0, 0, None, None, None),
    ],
    "name_autocomplete": [
        *[("artist", prefix, 1, "a", "Élan", 5, 2) for prefix in ("é", "él", "éla")],
        *[("artist", prefix, 2, "b", "élan", None, 2) for prefix in ("é", "él", "éla")],
        ("artist", "x", 1, "c", "X", 9, 1),
        ("track", "a", 1, "t5", "A", 70, 6),
        ("track", "a", 2, "t3", "A", 40, 6),
        ("track", "a", 3, "t4", "A", 40, 6),
        ("track", "a", 4, "t1", "A", 10, 6),
        ("track", "a", 5, "t6", "A", None, 6),
    ],
    "duplicate_track_releases": [("t1", "t3", 1, 300, "t3")],
    "merge_duplicate_tracks": [
        ("p", "t3", noon(2), None, 0, None, "t1", 2),
        ("p", "t2", noon(1), None, 1, None, "t2", 1),
        ("p", "gone", noon(1), None, 2, None, "gone", 1),
        ("q", "t3", noon(3), None, 0, None, "t1", 1),
        ("q", "t2", noon(4), None, 1, None, "t2", 1),
        ("lost", "t6", noon(5), None, 0, None, "t6", 1),
    ],
    "tracks_missing_features": [
        ("t2", "a", "no_energy", 2, noon(4), 1),
        ("t6", "A", "no_row", 1, noon(5), 2),
    ],
    "playlist_snapshot_diff": [
        ("p", "t1", "removed", 0, None),
        ("p", "gone", "removed", 2, None),
        ("p", "t3", "moved", 0, 4),
        ("p", "t5", "added", None, 3),
        ("q", "t1", "removed", 0, None),
        ("q", "t2", "removed", 1, None),
    ],
    "ingest_strict_verdicts": [
        (0, 0, None, 0),
        (1, 1, "tracks", 1),
        (2, 1, "artists", 1),
        (3, 1, "audio_features", 2),
        (4, 1, "read", 2),
    ],
    "rising_artists": [
        (january(-6), "a", 1, 0, 1, 1),
        (january(1), "b", 1, 0, 1, 1),
        (january(1), "a", 2, 1, 1, 2),
    ],
    "artist_chart_streaks": [
        ("a", january(0), january(1), 2, 1, 2),
        ("b", january(1), january(1), 1, 2, 0),
        ("a", january(7), january(8), 2, 1, 2),
    ],
    "artist_rolling_reach": [
        ("a", january(0), 2, 1, 1),
        ("a", january(1), 3, 2, 1),
        ("a", january(7), 2, 2, 1),
        ("a", january(8), 2, 2, 2),
        ("b", january(1), 1, 1, 1),
    ],
    "late_event_report": [
        (january(0), 1, 0, 0, 0, 0),
        (january(1), 5, 2, 86400, 1, 1),
        (january(7), 1, 0, -5, 0, 0),
        (january(8), 1, 0, 0, 0, 0),
    ],
    "playlist_track_stays": [
        ("p", "t1", 1, noon(0), noon(1), 86400),
        ("p", "t1", 2, noon(7), None, None),
        ("p", "t2", 1, noon(1), noon(1), 0),
        ("q", "t1", 1, noon(1), None, None),
        ("q", "t9", 1, noon(8), None, None),
    ],
    "track_retention_curves": [
        (40, 0, 5, 1, 0, 0.8),
        (40, 1, 4, 1, 0, 0.6),
        (40, 25, 3, 0, 1, 0.6),
        (40, 26, 2, 0, 1, 0.6),
        (40, 32, 1, 0, 1, 0.6),
    ],
    "reconcile_log_with_catalog": [
        ("p", "t2", "removed_in_log", noon(1), noon(1)),
        ("p", "t3", "never_logged", None, noon(1)),
        ("p", "gone", "never_logged", None, noon(1)),
        ("q", "t2", "never_logged", None, noon(4)),
        ("q", "t9", "missing_in_catalog", noon(8), None),
        ("lost", "t6", "never_logged", None, noon(5)),
    ],
    "playlist_monthly_churn": [
        ("p", 202312, 2, 0, 2, 2, 0.0, 1),
        ("p", 202401, 2, 2, 0, 2, 1.0, 2),
        ("q", 202401, 2, 0, 2, 2, 0.0, 2),
    ],
}


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("example")
    for table, rows in TABLES.items():
        pq.write_table(
            make_arrow_table(table, rows), data_dir / f"{table.name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows(spark, example_dir, name):
    assert_same_rows(
        collect_sorted(QUERIES[name](spark, example_dir)), EXPECTED_RESULTS[name]
    )
