"""End-to-end CLI tests, from input files to printed output."""

import json
import re

import pytest

from tests.exports import (
    SAMPLE_AUDIO_FEATURES,
    SAMPLE_PLAYLIST,
    make_playlist_item,
    playlist,
)
from tests.support import make_df, collect_sorted, utc
from tunetable.cli import main
from tunetable.plans.defaults import create_working_catalog
from tunetable.plans.events.rollup import ROLLUP
from tunetable.sources.schemas import CATALOG_REQUESTS, EVENT_FEED
from tunetable.sources.store import Store


@pytest.fixture
def run(spark, capsys):
    """Run a command, check its exit code and return its stdout."""

    def run_command(*arguments: object, exit_code: int = 0) -> str:
        assert main(list(map(str, arguments))) == exit_code
        return capsys.readouterr().out

    return run_command


def test_ingest_then_query_playlist_and_artist(run, tmp_path, location):
    playlists = tmp_path / "playlist.json"
    features = tmp_path / "features.json"
    playlists.write_text(json.dumps(SAMPLE_PLAYLIST, indent=2))
    features.write_text(json.dumps({"audio_features": SAMPLE_AUDIO_FEATURES}))
    assert "rows_after" in run(
        "ingest",
        "--playlists",
        playlists,
        "--features",
        features,
        "--catalog",
        location,
    )

    document = json.loads(
        run("playlist", "p1", "--catalog", location, "--min-energy", 0.7)
    )
    assert (document["total"], document["filters"]) == (1, {"energyMin": 0.7})
    assert document["tracks"][0]["audio_features"]["energy"] == 0.73
    summary = json.loads(run("artist", "ar1", "--catalog", location))
    assert list(summary["average_audio_features"].values()) == [
        0.757,
        0.298,
        0.334,
        144.041,
    ]
    run("artist", "ar1", "--catalog", tmp_path / "nowhere", exit_code=1)
    run("playlist", "P1", "--catalog", location, exit_code=1)
    run("playlist", "p1", "--catalog", location, "--min-energy", 2, exit_code=1)


@pytest.mark.parametrize("body", ["{", ""])
def test_strict_ingest_of_malformed_file_exits_with_1(run, tmp_path, location, body):
    (tmp_path / "playlist.json").write_text(body)
    run(
        "ingest",
        "--strict",
        "--playlists",
        tmp_path / "playlist.json",
        "--catalog",
        location,
        exit_code=1,
    )


def test_append_events_maintain_rollup_and_query_log(spark, run, tmp_path, location):
    row = (
        1,
        "p",
        "t",
        "a",
        "2020-05-05 10:00:00",
        "add",
        "50",
        "0.5",
        utc("2020-05-05T10:05"),
    )
    feed = tmp_path / "feed"
    output = tmp_path / "chart"
    make_df(spark, EVENT_FEED, [row]).write.parquet(str(feed))
    store_args = ["--log", location, "--rollup", location]
    for batch_id in (2, 1, 1):
        run("append-events", "--feed", feed, "--batch", batch_id, *store_args)
    run("watch-events", "--inbox", feed, *store_args)
    run("compact-rollup", "--rollup", location)
    assert collect_sorted(
        Store(spark, location).read(ROLLUP), "total_additions", "merged_states"
    ) == [(3, 3)]
    run("backfill-rollup", *store_args)
    assert collect_sorted(
        Store(spark, location).read(ROLLUP), "total_additions", "merged_states"
    ) == [(3, 1)]

    run(
        "query",
        "top_artists",
        "--data",
        location,
        "--set",
        "as_of=2020-05-06",
        "--set",
        "days=1",
        "--output",
        output,
    )
    assert collect_sorted(spark.read.parquet(str(output))) == [("a", 1, 50.0, 3, 1)]
    run("query", "top_artists", "--data", location, "--set", "colour=red", exit_code=1)


def test_nightly_charts_and_reports_print_sorted_from_rollup_without_log(
    spark, run, tmp_path, location
):
    additions = [
        ("t1", "low", "05"),
        ("t1", "top", "05"),
        ("t2", "top", "05"),
        ("t3", "low", "06"),
    ]
    rows = [
        (
            line_id,
            "p",
            track,
            artist,
            f"2020-05-{day} 10:00:00",
            "add",
            "50",
            "0.5",
            utc(f"2020-05-{day}T11:00"),
        )
        for line_id, (track, artist, day) in enumerate(additions)
    ]
    make_df(spark, EVENT_FEED, rows).write.parquet(str(tmp_path / "feed"))

    def run_and_parse(*arguments: object) -> list[tuple]:
        return re.findall(r"2020-?05-?(\d*)\| *(\w+)\| *(\d+)", run(*arguments))

    charts = run_and_parse(
        "nightly-charts",
        "--feed",
        tmp_path / "feed",
        "--log",
        tmp_path / "log",
        "--rollup",
        location,
    )
    assert charts == [
        ("06", "low", "2"),
        ("06", "top", "2"),
        ("05", "top", "2"),
        ("05", "low", "1"),
    ]
    report = run_and_parse(
        "query", "artist_daily_report", "--data", location, "--set", "as_of=2020-05-07"
    )
    assert report == [("06", "low", "1"), ("05", "top", "2"), ("05", "low", "1")]
    monthly_report = run_and_parse(
        "query", "artist_monthly_from_rollup", "--data", location
    )
    assert monthly_report == [("", "NULL", "3"), ("", "low", "2"), ("", "top", "2")]


def test_ingest_folder_with_arbitrary_file_names_then_add_track(
    spark, run, tmp_path, location
):
    folder = tmp_path / "exports"
    folder.mkdir()
    for name in ("rock", "jazz"):
        (folder / f"{name}.json").write_text(
            json.dumps(
                playlist(
                    name,
                    make_playlist_item("both", name=name),
                    make_playlist_item(name),
                )
            )
        )
    report = run("ingest-folder", "--playlists", folder, "--catalog", location)
    assert re.findall(r"(\w+)\.json", report) == ["jazz", "rock"]
    run("add-track", "rock", "jazz", "--position", 7, "--catalog", location)
    run(
        "add-track",
        "rock",
        "unknown",
        "--position",
        8,
        "--catalog",
        location,
        exit_code=1,
    )
    for catalog in (
        Store(spark, location).catalog,
        create_working_catalog(spark, location).catalog,
    ):
        assert collect_sorted(catalog.tracks.filter("id = 'both'"), "name") == [
            ("rock",)
        ]
        assert collect_sorted(
            catalog.playlist_tracks.filter("position > 1"), "playlist_id", "track_id"
        ) == [("rock", "jazz")]


def test_watch_repair_export_sync_serve_and_purge(spark, run, tmp_path, location):
    inbox, backup, copy, requests = (
        tmp_path / name for name in ("inbox", "backup", "copy", "requests")
    )
    (inbox / "playlists").mkdir(parents=True)
    (inbox / "playlists/export-2024-02-01.json").write_text(json.dumps(SAMPLE_PLAYLIST))
    (inbox / "playlists/export-2024-01-31.json").write_text(
        json.dumps(playlist("p1", name="January"))
    )
    run("watch-exports", "--inbox", inbox, "--catalog", location)
    for command in ("repair", "merge-releases"):
        run(command, "--catalog", location)
    run("export", "--catalog", location, "--output", backup)

    store_args = ["--log", copy, "--rollup", copy]
    run(
        "sync-exports",
        "--playlists",
        backup,
        "--features",
        backup,
        "--catalog",
        copy,
        *store_args,
    )
    make_df(spark, CATALOG_REQUESTS, [(1, "delete_track", "t2")]).write.parquet(
        str(requests)
    )
    assert "deleted" in run("serve", "--requests", requests, "--catalog", copy)
    run("purge-events", "--requests", requests, *store_args)
    store = Store(spark, str(copy))
    assert collect_sorted(store.catalog.playlists, "name") == [("Playlist p1",)]
    assert collect_sorted(store.catalog.playlist_tracks, "track_id") == [
        ("t1",),
        ("t3",),
    ]
    assert collect_sorted(store.read(ROLLUP), "artist_id") == [("ar1",), ("ar3",)]


def test_queries_are_listed_with_descriptions(run):
    assert (
        "top_artists: The artists with the most distinct tracks added lately."
        in run("queries").splitlines()
    )
