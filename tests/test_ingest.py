"""Tests for ingest parsing, validation and upsert rules, using handwritten exports."""

import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.awkward import INVALID_JSON_BODIES
from tests.exports import (
    SAMPLE_AUDIO_FEATURES,
    SAMPLE_PLAYLIST,
    make_album,
    make_artist,
    make_export_df,
    make_playlist_item,
    playlist,
)
from tests.support import (
    read_catalog_rows,
    records,
    stopping_before_publish,
    collect_sorted,
    utc,
)
from tunetable.functions.times import parse_export_time
from tunetable.plans.defaults import create_working_catalog
from tunetable.plans.ingest.load import QUARANTINE, IngestError, ingest, rebuild
from tunetable.sources import schemas
from tunetable.sources.exports import (
    explode_feature_entries,
    explode_playlist_entries,
    read_export_files,
)
from tunetable.sources.readers import read_table
from tunetable.sources.store import Store

NOW = utc("2024-02-02T12:00")
LATER = utc("2024-03-01T00:00")

FIRST_RUN = {
    "playlists": [
        playlist(
            "p1",
            make_playlist_item(
                "a",
                "u1",
                popularity=60,
                artists=[make_artist("x", name=" First\t", followers={"total": 2**40})],
            ),
            {"track": None},
            make_playlist_item(
                "b",
                album=make_album(
                    "m",
                    release_date="2012",
                    artists=[make_artist("x", name="Second"), make_artist("y")],
                ),
            ),
            make_playlist_item(
                "a", None, "junk", name="Ignored copy", artists=[make_artist("z")]
            ),
            owner={"id": "o1"},
            snapshot_id="s1",
        ),
        None,
        playlist(None, make_playlist_item("c", popularity="85", explicit=True)),
        playlist(
            "p2",
            make_playlist_item("blank", name=" ", duration_ms=None),
            make_playlist_item("range", duration_ms=0, popularity=101),
            make_playlist_item("stray", album=make_album("bad", album_type="ep")),
        ),
    ]
}
SECOND_RUN = playlist(
    "p1",
    make_playlist_item("b", artists=[make_artist("y", name="Renamed")]),
    make_playlist_item("d", album=make_album("m")),
    make_playlist_item("c"),
)
FIRST_FEATURES = [
    None,
    {"id": "a", "energy": 1.0004, "mode": 1, "tempo": 90},
    {"id": "b"},
    {"id": "nowhere"},
]
SECOND_FEATURES = {
    "audio_features": [
        {"id": "a", "mode": 0, "valence": 0},
        {"id": "a", "tempo": 1000, "key": 12},
    ]
}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> Store:
    store = Store(spark, str(tmp_path_factory.mktemp("catalog")))
    ingest(
        store,
        make_export_df(spark, FIRST_RUN, SECOND_RUN, "{"),
        make_export_df(spark, FIRST_FEATURES, SECOND_FEATURES),
        NOW,
    )
    return store


def test_deduplication_keeps_first_within_file_and_last_across_files(loaded):
    assert collect_sorted(
        loaded.catalog.artists, "id", "name", "popularity", "followers"
    ) == [
        ("x", "First", 0, 2**40),
        ("y", "Renamed", 0, 0),
        ("z", "Artist z", 0, 0),
    ]


def test_nulls_preserve_existing_values_but_defaults_overwrite_them(loaded):
    assert collect_sorted(
        loaded.catalog.albums, "id", "release_date", "album_type"
    ) == [("m", date(2012, 1, 1), "album")]
    assert collect_sorted(loaded.catalog.playlists, "id", "owner", "snapshot") == [
        ("p1", "o1", "s1"),
        ("p2", None, None),
    ]
    assert collect_sorted(
        loaded.catalog.tracks, "id", "popularity", "explicit", "album_id"
    ) == [
        ("a", 60, False, None),
        ("b", 0, False, "m"),
        ("c", 0, False, None),
        ("d", 0, False, "m"),
    ]


def test_last_playlist_item_overwrites_membership_even_with_null(loaded):
    memberships = loaded.catalog.playlist_tracks
    assert collect_sorted(memberships, "track_id", "position") == [
        ("a", 3),
        ("b", 0),
        ("c", 2),
        ("d", 1),
    ]
    assert collect_sorted(
        memberships.filter("track_id = 'a'"), "added_by", "added_at"
    ) == [(None, NOW)]


def test_track_artists_use_first_occurrence_and_exclude_album_artists(loaded):
    assert collect_sorted(loaded.catalog.track_artists) == [("a", "x"), ("b", "y")]


def test_audio_features_are_merged_per_column(loaded):
    assert collect_sorted(
        loaded.catalog.audio_features, "track_id", "energy", "valence", "tempo", "mode"
    ) == [
        ("a", Decimal(1), Decimal(0), Decimal(90), 0),
        ("b", None, None, None, None),
    ]


def test_rejected_records_and_child_rows_are_quarantined_with_reasons(loaded):
    assert collect_sorted(
        loaded.read(QUARANTINE), "table_name", "record_id", "problem", "fields"
    ) == [
        ("albums", "bad", "invalid", "album_type"),
        ("audio_features", "a", "invalid", "key_signature,tempo"),
        ("audio_features", "nowhere", "orphan", "track_id"),
        ("playlist_files", None, "malformed", None),
        *[
            ("playlist_tracks", track, "orphan", "track_id")
            for track in ("blank", "range", "stray")
        ],
        ("tracks", "blank", "missing", "duration_ms,name"),
        ("tracks", "range", "invalid", "duration_ms,popularity"),
        ("tracks", "stray", "orphan", "album_id"),
    ]
    (rejected_track,) = records(loaded.read(QUARANTINE).filter("message IS NOT NULL"))
    assert (
        rejected_track["message"]
        == "Validation failed: Required field missing: name, Required field missing: duration_ms"
    )
    (rejected_features,) = records(loaded.read(QUARANTINE).filter("record_id = 'a'"))
    assert json.loads(rejected_features["record"])["tempo"] == "1000"


def test_parsing_requires_strict_json_with_supported_root(spark):
    assert set(
        collect_sorted(
            explode_playlist_entries(
                make_export_df(spark, *INVALID_JSON_BODIES, [SAMPLE_PLAYLIST])
            ),
            "shape",
        )
    ) == {("malformed",)}
    assert set(
        collect_sorted(
            explode_feature_entries(
                make_export_df(spark, *INVALID_JSON_BODIES, {"audio_features": {}})
            ),
            "shape",
        )
    ) == {("malformed",)}
    edge_cases_df = make_export_df(
        spark,
        {"playlists": []},
        {"playlists": 5, "id": "p"},
        '\n{"id": "first", "id": "last"}\n',
    )
    assert collect_sorted(
        explode_playlist_entries(edge_cases_df), "run_id", "shape", "playlist_id"
    ) == [
        (0, "wrapper", None),
        (1, "single", "p"),
        (2, "single", "last"),
    ]


def test_valid_export_passes_strict_ingest_and_updates_change_updated_at_not_created_at(
    spark, location
):
    store = Store(spark, location)
    report = ingest(
        store,
        make_export_df(spark, SAMPLE_PLAYLIST),
        make_export_df(spark, SAMPLE_AUDIO_FEATURES),
        NOW,
        strict=True,
    )
    row_counts = {
        table.name: 1 if table is schemas.PLAYLISTS else 3
        for table in schemas.CATALOG_TABLES
    }
    assert collect_sorted(report) == sorted(
        (name, count, 0, count, 0, count) for name, count in row_counts.items()
    )

    ingest(
        store,
        make_export_df(
            spark,
            playlist(
                "p1",
                make_playlist_item("t1", popularity=85),
                make_playlist_item("t2", popularity=1),
            ),
        ),
        None,
        LATER,
    )
    audit_rows = collect_sorted(store.catalog.tracks, "id", "created_at", "updated_at")
    assert audit_rows == [("t1", NOW, NOW), ("t2", NOW, LATER), ("t3", NOW, NOW)]


def test_strict_ingest_fails_before_any_write(spark, location):
    with pytest.raises(IngestError, match="run 0, audio_features t9: orphan track_id"):
        ingest(
            Store(spark, location),
            make_export_df(spark, SAMPLE_PLAYLIST),
            make_export_df(spark, [{"id": "t9"}]),
            NOW,
            strict=True,
        )
    assert not Path(location).exists()


def test_ingest_is_atomic_and_idempotent(spark, awkward_dir):
    exports = [
        read_table(spark, awkward_dir, table)
        for table in (schemas.PLAYLIST_FILES, schemas.FEATURE_FILES)
    ]
    location = create_working_catalog(spark, awkward_dir).location
    before = read_catalog_rows(spark, location)
    with stopping_before_publish():
        ingest(Store(spark, location), *exports, NOW)
    assert read_catalog_rows(spark, location) == before

    ingest(Store(spark, location), *exports, NOW)
    after_first_run = read_catalog_rows(spark, location)
    rejected_rows = collect_sorted(Store(spark, location).read(QUARANTINE))
    reordered = [df.orderBy("body").repartition(3) for df in exports]
    report = ingest(Store(spark, location), *reordered, NOW)
    assert before != after_first_run == read_catalog_rows(spark, location)
    assert set(collect_sorted(report, "inserted", "updated")) == {(0, 0)}
    assert collect_sorted(Store(spark, location).read(QUARANTINE)) == rejected_rows


def test_rebuild_replaces_existing_data_and_registers_tables_for_sql(
    spark, awkward_dir
):
    rebuild(
        create_working_catalog(spark, awkward_dir),
        make_export_df(spark, SAMPLE_PLAYLIST),
        None,
        NOW,
    )
    track_ids = spark.sql("SELECT id FROM tracks JOIN playlist_tracks ON track_id = id")
    assert (
        collect_sorted(track_ids) == [("t1",), ("t2",), ("t3",)]
        and spark.table("audio_features").isEmpty()
    )


def test_failed_rebuild_does_not_truncate_catalog_on_next_publish(spark, awkward_dir):
    store = create_working_catalog(spark, awkward_dir)
    with pytest.raises(IngestError, match="malformed"):
        rebuild(store, make_export_df(spark, "{"), None, NOW, strict=True)
    store.publish()
    assert not Store(spark, store.location).catalog.tracks.isEmpty()


@pytest.mark.parametrize(
    "runs",
    [
        {"p-9.json": 9, "p-10.json": 10, "v2 é-11.json": 11},
        {
            "p-2024-01-31.json": 20240131,
            "p-2024-02-01.json": 20240201,
            "p-2024-2-3.json": 20240203,
        },
        {"jazz.json": 1, "rock 2.json": 2, "rock 10.json": 3, "soul-1.json": 4},
    ],
    ids=["numbered", "dated", "free"],
)
def test_run_ids_follow_natural_sort_order_of_file_names(spark, tmp_path, runs):
    bodies = {
        name: "" if index == 2 else '{"name": "é"}' for index, name in enumerate(runs)
    }
    for name, body in bodies.items():
        (tmp_path / name).write_text(body, encoding="utf-8")
    assert collect_sorted(read_export_files(spark, str(tmp_path))) == [
        (run_id, name, bodies[name]) for name, run_id in runs.items()
    ]


def test_string_fields_preserve_numeric_literals_and_serialize_objects_as_json(spark):
    body = r"""{"id": 1.50, "name": "a \" 1.0", "owner": {"id": 1e3}, "snapshot_id": {"a": [1, true]},
        "tracks": {"items": [{"added_at": 20230901}, {"added_at": "20230901"}]}}"""
    entries = explode_playlist_entries(make_export_df(spark, body))
    assert set(
        collect_sorted(entries, "playlist_id", "playlist_name", "owner", "snapshot")
    ) == {("1.50", 'a " 1.0', "1e3", '{"a":[1,true]}')}
    timestamps = entries.select("position", parse_export_time(F.col("added_at")))
    assert collect_sorted(timestamps) == [
        (0, utc("1970-01-01T05:37:10")),
        (1, utc("2023-09-01T00:00")),
    ]
    malformed_df = make_export_df(
        spark, '{"id": 01.5}', '{"id": 1.}', "{1.5: 2}", '{"id": 1e}', '{"id": --1.0}'
    )
    assert set(collect_sorted(explode_playlist_entries(malformed_df), "shape")) == {
        ("malformed",)
    }


def test_extreme_exponent_rejects_only_affected_record(spark, location):
    tiny = "1e-999999999"
    store = Store(spark, location)
    export = playlist(
        "p",
        make_playlist_item("a", added_at=tiny, popularity="0e50"),
        make_playlist_item("b", popularity="1e-20000000"),
    )
    features = f'[{{"id": "a", "energy": {tiny}}}, {{"id": "a", "key": {tiny}}}]'
    ingest(store, make_export_df(spark, export), make_export_df(spark, features), NOW)
    assert collect_sorted(store.catalog.tracks, "id", "popularity") == [("a", 0)]
    assert collect_sorted(store.catalog.audio_features, "energy", "key_signature") == [
        (0, None)
    ]
    invalid_df = store.read(QUARANTINE).filter("problem = 'invalid'")
    assert collect_sorted(invalid_df, "fields") == [("key_signature",), ("popularity",)]
