"""Tests for catalog query parameters and edge cases, and for maintenance job guarantees."""

import json
from decimal import Decimal

import pytest

from tests.exports import SAMPLE_AUDIO_FEATURES
from tests.support import (
    make_catalog,
    read_catalog_rows,
    make_df,
    records,
    stopping_before_publish,
    collect_sorted,
    utc,
)
from tunetable.plans.catalog import (
    artists,
    lookups,
    maintenance,
    playlists,
    quality,
    queries,
)
from tunetable.sources import schemas
from tunetable.sources.store import Store

THEN = utc("2023-09-01T12:00")
NOW = utc("2024-02-02T12:00")
ADDITIONS_SCHEMA = "request_id bigint, playlist_id string, track_id string, position int, added_by string, added_at timestamp"


@pytest.fixture
def catalog(spark):
    """Build a catalog with three playlist tracks, an artist with no tracks and an empty playlist.

    Each track has its own artist and album.
    """
    feature_names = ("danceability", "energy", "valence", "tempo")
    return make_catalog(
        spark,
        artists=[(f"ar{n}", "Artist") for n in (1, 2, 3, 4)],
        albums=[(f"al{n}", "Album", None, "album") for n in (1, 2, 3)],
        tracks=[
            (f"t{n}", "Track", 1000, False, 80 + 5 * n, f"al{n}", THEN, THEN)
            for n in (1, 2, 3)
        ],
        playlists=[("p1", "Mix"), ("p2", "Empty")],
        playlist_tracks=[("p1", f"t{n}", THEN, "u1", 2 * n, THEN) for n in (1, 2, 3)],
        audio_features=[
            {
                "track_id": entry["id"],
                **{name: Decimal(str(entry[name])) for name in feature_names},
            }
            for entry in SAMPLE_AUDIO_FEATURES
        ],
        track_artists=[(f"t{n}", f"ar{n}") for n in (1, 2, 3)],
    )


@pytest.fixture
def store(spark, location, catalog) -> Store:
    store = Store(spark, location)
    maintenance.import_catalog(store, catalog)
    return store


@pytest.mark.parametrize(
    "arguments, expected",
    [
        ((), ["t3", "t2", "t1"]),
        ((0.7,), ["t3"]),
        (("0.73", "p1"), ["t3"]),
        ((0.7301,), []),
        ((0, ["P1", "p2"]), []),
    ],
)
def test_tracks_by_energy(catalog, arguments, expected):
    for query in (playlists.tracks_by_energy, playlists.tracks_with_artists):
        assert collect_sorted(query(catalog, *arguments), "track_rank", "id") == list(
            enumerate(expected, 1)
        )


@pytest.mark.parametrize(
    "threshold", [-0.1, 1.001, float("nan"), float("inf"), "high", "", None, True]
)
def test_rejects_invalid_energy_threshold(catalog, threshold):
    with pytest.raises(ValueError, match="from 0 to 1"):
        playlists.tracks_by_energy(catalog, threshold)


def test_documents_are_paginated_and_empty_playlist_has_one_page(catalog):
    pages_df = playlists.build_playlist_documents(catalog, page_size=2)
    assert collect_sorted(
        pages_df.selectExpr("playlist.id", "page", "tracks.id AS ids", "total")
    ) == [
        ("p1", 1, ["t3", "t2"], 3),
        ("p1", 2, ["t1"], 3),
        ("p2", 1, [], 0),
    ]


def test_artist_scope_uses_credits(catalog):
    (row,) = collect_sorted(
        artists.build_artist_summaries(catalog, "ar1"),
        "id",
        *artists.MEAN_COLUMNS,
        "tracks_with_features",
    )
    assert row == ("t1", 0.757, 0.298, 0.334, 144.041, 1)
    assert collect_sorted(
        artists.compute_average_features(catalog, ["ar4", "unknown"])
    ) == [("ar4", None, None, None, None, 0)]


def test_catalog_scope_ignores_credits(catalog):
    expected_means = pytest.approx((0.6986667, 0.56, 0.5316667, 137.0076667, 3))
    summary_df = artists.build_artist_summaries(catalog, "ar4", "catalog")
    assert collect_sorted(summary_df, "rank_by_popularity", "id") == [
        (1, "t3"),
        (2, "t2"),
        (3, "t1"),
    ]
    assert (
        collect_sorted(summary_df, *artists.MEAN_COLUMNS, "tracks_with_features")
        == [expected_means] * 3
    )
    assert collect_sorted(
        artists.compute_average_features(catalog, "ar4", "catalog").drop("artist_id")
    ) == [expected_means]
    assert collect_sorted(
        artists.get_top_tracks(catalog, 2, "ar4", "catalog"), "track_rank", "id"
    ) == [(1, "t3"), (2, "t2")]
    assert collect_sorted(
        artists.build_artist_documents(catalog, "ar4", "catalog"), "top_tracks.id"
    ) == [(["t3", "t2", "t1"],)]
    with pytest.raises(ValueError, match="scope"):
        artists.build_artist_summaries(catalog, scope="album")


def test_breaks_track_ties_by_code_point_or_named_collation(spark):
    names = ["b", "C", "á"]
    tied_catalog = make_catalog(
        spark,
        artists=[("ar", "Artist")],
        albums=[("al", "Album")],
        tracks=[(name, name, 1, False, 50, "al") for name in names],
        playlist_tracks=[("p", name) for name in names],
        track_artists=[(name, "ar") for name in names],
    )
    for collation, expected in [
        (None, ["C", "b", "á"]),
        ("UNICODE_CI_AI", ["á", "b", "C"]),
    ]:
        assert collect_sorted(
            artists.get_artists_with_tracks(tied_catalog, collation=collation),
            "top_tracks.name",
        ) == [(expected,)]


def test_json_export_contains_full_document(spark, awkward_dir):
    docs_df = queries.artist_document(spark, awkward_dir)
    expected = {row["artist"]["id"]: row for row in records(docs_df)}

    def to_json_value(value):
        return float(value) if isinstance(value, Decimal) else str(value)

    exported = {
        artist_id: json.loads(text)
        for artist_id, text in collect_sorted(queries.artist_json(spark, awkward_dir))
    }
    assert exported == json.loads(json.dumps(expected, default=to_json_value))


def test_find_matches_ids_exactly(catalog):
    assert collect_sorted(
        lookups.find(catalog, schemas.AUDIO_FEATURES, ["t1", "T2", "t3 "]), "track_id"
    ) == [("t1",)]


def test_add_tracks_updates_positions_quarantines_rejects_and_is_idempotent(
    spark, store, location
):
    additions_df = make_df(
        spark,
        ADDITIONS_SCHEMA,
        [
            (2, "p1", "t1", 9),
            (1, "p1", "t1", 5, "u2"),
            (3, "p2", "t1", 0),
            (4, "p2", "t9", 0),
            (5, None, "t1", -1),
        ],
    )
    maintenance.add_tracks(store, additions_df, NOW)
    assert collect_sorted(store.catalog.playlist_tracks.filter("track_id = 't1'")) == [
        ("p1", "t1", NOW, None, 9, THEN),
        ("p2", "t1", NOW, None, 0, NOW),
    ]
    rejected_rows = collect_sorted(
        store.read(maintenance.REJECTED_REQUESTS).drop("table_name", "record")
    )
    assert rejected_rows == [(4, "orphan", "track_id"), (5, "missing", "playlist_id")]
    after_first_run = read_catalog_rows(spark, location)
    maintenance.add_tracks(store, additions_df, NOW)
    assert (
        read_catalog_rows(spark, location) == after_first_run
        and store.read(maintenance.REJECTED_REQUESTS).count() == 2
    )


def test_upsert_updates_only_provided_columns_and_applies_defaults_only_on_insert(
    spark, store
):
    rows = [
        (1, "t1", "Renamed", 5),
        (2, "t4", "New", 6),
        (3, "t2", "Silent", 0),
        (4, "t3", "Track", 1000),
    ]
    requests_df = make_df(
        spark, "request_id bigint, id string, name string, duration_ms int", rows
    )
    maintenance.upsert_rows(store, schemas.TRACKS, requests_df, NOW)
    assert collect_sorted(store.catalog.tracks) == [
        ("t1", "Renamed", 5, False, 85, "al1", THEN, NOW),
        ("t2", "Track", 1000, False, 90, "al2", THEN, THEN),
        ("t3", "Track", 1000, False, 95, "al3", THEN, THEN),
        ("t4", "New", 6, False, 0, None, NOW, NOW),
    ]
    assert collect_sorted(store.read(maintenance.REJECTED_REQUESTS).drop("record")) == [
        (3, "tracks", "invalid", "duration_ms")
    ]


def test_cascading_delete_is_atomic(spark, store, location):
    before = read_catalog_rows(spark, location)
    with stopping_before_publish():
        maintenance.delete(store, track_ids="t1")
    assert read_catalog_rows(spark, location) == before

    for _ in range(2):
        maintenance.delete(Store(spark, location), track_ids="t1")
        assert read_catalog_rows(spark, location) == {
            name: [row for row in rows if "t1" not in row]
            for name, rows in before.items()
        }
    assert quality.find_orphans(Store(spark, location).catalog).isEmpty()


def test_deleting_album_preserves_its_tracks(store):
    assert not any(
        detached
        for (detached,) in collect_sorted(
            maintenance.delete_albums(store, None), "detached"
        )
    )
    maintenance.delete_albums(store, ["al1", "al2"])
    assert collect_sorted(store.catalog.albums, "id") == [("al3",)]
    assert collect_sorted(store.catalog.tracks, "album_id", "updated_at") == [
        (None, THEN),
        (None, THEN),
        ("al3", THEN),
    ]


def test_renumbering_changes_only_positions_and_is_idempotent(store):
    assert collect_sorted(
        maintenance.renumber_positions(store), "old_position", "position"
    ) == [(2, 0), (4, 1), (6, 2)]
    assert collect_sorted(store.catalog.playlist_tracks) == [
        ("p1", f"t{n}", THEN, "u1", n - 1, THEN) for n in (1, 2, 3)
    ]
    assert set(collect_sorted(maintenance.renumber_positions(store), "changed")) == {
        (False,)
    }
