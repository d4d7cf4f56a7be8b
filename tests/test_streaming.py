"""Streaming jobs end with the same tables whatever the order of batches, and across stops and replays."""

import json
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.exports import make_playlist_item, playlist
from tests.support import (
    assert_matches_sql,
    make_df,
    run_sql,
    stopping_before_publish,
    collect_sorted,
    utc,
)
from tunetable.operators.joins import filter_by_ids
from tunetable.plans.catalog.tracks import with_album
from tunetable.plans.events import log, rollup
from tunetable.plans.events import sql as events_sql
from tunetable.plans.ingest.load import QUARANTINE
from tunetable.sources.readers import read_catalog, read_table
from tunetable.sources.schemas import EVENT_FEED, EVENT_LOG, EVENTS
from tunetable.sources.store import Store
from tunetable.streaming import charts, loading, matching, playlists, sql
from tunetable.streaming.exports import finish_ingest, watch_inbox
from tunetable.streaming.replay import replay
from tunetable.streaming.sinks import STREAM
from tunetable.streaming.sources import read_stream

JOBS = {
    loading.start_rollup: (rollup.ROLLUP, events_sql.ARTIST_DAYS),
    matching.start_deduplication: (matching.DISTINCT_EVENTS, sql.DISTINCT_EVENTS),
    matching.start_quick_removals: (matching.QUICK_REMOVALS, sql.QUICK_REMOVALS),
    playlists.start_playlist_sizes: (playlists.PLAYLIST_SIZES, sql.PLAYLIST_SIZES),
    playlists.start_edit_sessions: (playlists.EDIT_SESSIONS, sql.EDIT_SESSIONS),
    charts.start_daily_chart: (charts.DAILY_CHART, sql.DAILY_CHART),
    charts.start_energy_windows: (charts.ENERGY_WINDOWS, sql.ENERGY_WINDOWS),
    charts.start_album_additions: (charts.ALBUM_WEEKS, sql.ALBUM_WEEKS),
}


def delete_last_commit(location: str) -> None:
    """Leave a checkpoint as if the job had died after publishing a batch, so that Spark runs the batch again."""
    last = max(
        Path(location).glob("_checkpoints/*/commits/[0-9]*"),
        key=lambda path: int(path.name),
    )
    for path in (last, last.with_name(f".{last.name}.crc")):
        path.unlink(missing_ok=True)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_shuffled_batches_a_stop_a_replay_and_compaction(
    spark, awkward_dir, tmp_path, location, job
):
    table, statement = JOBS[job]
    inbox = str(tmp_path / "inbox")
    extra = (
        {"catalog": read_catalog(spark, awkward_dir)}
        if table is charts.ALBUM_WEEKS
        else {}
    )

    def deliver(events) -> None:
        events.write.mode("append").parquet(inbox)
        catch_up()

    def catch_up() -> None:
        job(
            read_stream(spark, inbox, EVENTS), location=location, **extra
        ).awaitTermination()

    first, second, third = read_table(spark, awkward_dir, EVENTS).randomSplit(
        [1.0] * 3, seed=1
    )
    with patch("tunetable.sources.store.MAX_FOLDERS", 1):
        deliver(first)
        delete_last_commit(location)
        catch_up()
        readable = Store(spark, location).read(table).count()
        with stopping_before_publish():
            deliver(second)
        assert Store(spark, location).read(table).count() == readable > 0
        catch_up()
        deliver(third)

    result = Store(spark, location).read(table)
    result = rollup.compute_daily_metrics(result) if table is rollup.ROLLUP else result
    assert_matches_sql(
        result.select(run_sql(awkward_dir, statement).column_names),
        awkward_dir,
        statement,
    )


def test_window_state_carries_through_many_batches_of_one_run(
    spark, awkward_dir, tmp_path, location
):
    inbox = str(tmp_path / "inbox")
    read_table(spark, awkward_dir, EVENTS).repartition(4).write.parquet(inbox)
    query = charts.start_energy_windows(
        spark.readStream.load(inbox, schema=EVENTS.ddl, maxFilesPerTrigger=1), location
    )
    query.awaitTermination()
    assert query.lastProgress.batchId == 3
    windows = Store(spark, location).read(charts.ENERGY_WINDOWS).drop("month")
    assert_matches_sql(windows, awkward_dir, sql.ENERGY_WINDOWS)


@pytest.mark.parametrize("layout", ["folder", "store"])
def test_a_log_of_many_files_is_replayed_in_batches_where_it_lies(
    spark, awkward_dir, tmp_path, location, layout
):
    events = read_table(spark, awkward_dir, EVENTS)
    if layout == "store":
        log.append_events(Store(spark, location), events, "history", 0)
        # Files that were never published must not be streamed.
        Store(spark, location).append(EVENT_LOG, log.with_month(events))
    else:
        events.repartition(3).write.parquet(f"{location}/{EVENTS.name}.parquet")
    with patch("tunetable.streaming.sources.BATCH_BYTES_PER_CORE", 1):
        query = loading.start_rollup(
            replay(spark, location, EVENTS), str(tmp_path / "rollup")
        )
    query.awaitTermination()
    figures = rollup.compute_daily_metrics(
        Store(spark, str(tmp_path / "rollup")).read(rollup.ROLLUP)
    )
    assert query.lastProgress.batchId >= 2
    assert_matches_sql(figures, awkward_dir, events_sql.ARTIST_DAYS)


def count_stored_rows(location: str) -> int:
    """All rows that were ever written to a store."""
    return sum(
        pq.read_metadata(file).num_rows for file in Path(location).rglob("*.parquet")
    )


@pytest.mark.parametrize(
    "job",
    [
        playlists.start_playlist_sizes,
        playlists.start_edit_sessions,
        charts.start_album_additions,
    ],
    ids=lambda job: job.__name__,
)
def test_a_batch_of_one_late_event_writes_a_few_rows(
    spark, small_dir, tmp_path, location, job
):
    inbox = str(tmp_path / "inbox")
    events = read_table(spark, small_dir, EVENTS)
    written = []
    catalog = read_catalog(spark, small_dir)
    extra = {"catalog": catalog} if job is charts.start_album_additions else {}
    on_albums = filter_by_ids(
        events, "track_id", with_album(catalog.tracks, catalog, "inner").select("id")
    )
    for batch in (
        events,
        on_albums.filter("action = 'add'").orderBy("added_at").limit(1),
    ):
        batch.write.mode("append").parquet(inbox)
        job(
            read_stream(spark, inbox, EVENTS), location=location, **extra
        ).awaitTermination()
        written.append(count_stored_rows(location))
    assert written[0] > 100 and 1 <= written[1] - written[0] <= 2


def test_a_job_refuses_to_start_without_the_checkpoint_of_its_table(
    spark, tmp_path, location
):
    rollup.add_batch(Store(spark, location), make_df(spark, EVENTS, []), STREAM, 0)
    with pytest.raises(ValueError, match="checkpoint"):
        loading.start_rollup(
            read_stream(spark, str(tmp_path / "inbox-*"), EVENTS), location
        )


def test_a_late_event_joins_two_sessions_across_weeks_in_a_running_job(
    spark, tmp_path, location
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    query = playlists.start_edit_sessions(
        read_stream(spark, str(inbox), EVENTS), location, interval="0 seconds"
    )

    def sessions_after(*times: str) -> list[tuple]:
        make_df(
            spark, EVENTS, [("p", "t", "a", utc(time), "add") for time in times]
        ).write.parquet(str(inbox), "append")
        query.processAllAvailable()
        return collect_sorted(
            Store(spark, location).read(playlists.EDIT_SESSIONS),
            "session_start",
            "additions",
        )

    try:
        sunday = "2023-12-31T23:30"
        monday = "2024-01-01T00:30"
        assert sessions_after(sunday, monday) == [(utc(sunday), 1), (utc(monday), 1)]
        assert sessions_after("2024-01-01T00:00") == [(utc(sunday), 3)]
    finally:
        query.stop()


def test_a_feed_that_stops_between_log_and_rollup_ends_with_each_row_once(
    spark, awkward_dir, tmp_path
):
    inbox, log_location, rollup_location = (
        str(tmp_path / name) for name in ("inbox", "log", "rollup")
    )
    log.append_events(
        Store(spark, log_location), read_table(spark, awkward_dir, EVENTS), "history", 0
    )
    read_table(spark, awkward_dir, EVENT_FEED).write.parquet(inbox)

    def catch_up() -> None:
        loading.start_feed(
            read_stream(spark, inbox, EVENT_FEED), log_location, rollup_location
        ).awaitTermination()

    with stopping_before_publish(after=2):
        catch_up()
    assert Store(spark, log_location).has_applied(EVENT_LOG, STREAM, 0)
    assert not Store(spark, rollup_location).has_applied(rollup.ROLLUP, STREAM, 0)
    catch_up()
    assert_matches_sql(
        Store(spark, log_location).read(EVENT_LOG),
        awkward_dir,
        events_sql.LOG_WITH_FEED,
    )
    figures = rollup.compute_daily_metrics(
        Store(spark, rollup_location).read(rollup.ROLLUP)
    )
    assert_matches_sql(figures, awkward_dir, events_sql.ARTIST_DAYS_WITH_FEED)


@pytest.fixture
def deliver_exports(spark, tmp_path, location):
    """Put files into an inbox, in the given order, and let the ingest catch up."""

    def deliver(documents: dict[str, object]) -> Store:
        for name, document in documents.items():
            path = tmp_path / "inbox" / f"{name}.json"
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text(json.dumps(document) if document else "")
        watch_inbox(spark, str(tmp_path / "inbox"), location).awaitTermination()
        return Store(spark, location)

    return deliver


@pytest.mark.parametrize("batches", [[(2, 1)], [(1,), (2,)]], ids=["together", "apart"])
def test_a_parent_from_a_later_run_does_not_count(deliver_exports, location, batches):
    runs = {
        1: {
            "playlists": playlist("p", make_playlist_item("a"), name="First"),
            "features": [{"id": "a"}, {"id": "b"}],
        },
        2: {"playlists": playlist("p", make_playlist_item("b"), name="Second")},
    }
    with patch("tunetable.streaming.sources.BATCH_BYTES_PER_CORE", 1):
        for batch in batches:
            deliver_exports(
                {
                    f"{kind}/run-{run}": body
                    for run in batch
                    for kind, body in runs[run].items()
                }
            )
            delete_last_commit(location)
            store = deliver_exports({})

    assert collect_sorted(store.catalog.tracks, "id") == [("a",), ("b",)]
    assert collect_sorted(store.catalog.playlists, "name") == [("Second",)]
    assert collect_sorted(store.catalog.audio_features, "track_id") == [("a",)]
    assert collect_sorted(store.read(QUARANTINE), "run_id", "record_id", "problem") == [
        (1, "b", "orphan")
    ]


def test_features_wait_for_their_run_and_files_that_cannot_be_applied_are_reported(
    deliver_exports, location
):
    assert deliver_exports(
        {"features/run-2": [{"id": "t0"}]}
    ).catalog.audio_features.isEmpty()
    deliver_exports(
        {
            "playlists/no features-2": playlist(
                "p", *(make_playlist_item(f"t{n}") for n in range(200))
            )
        }
    )
    before = count_stored_rows(location)
    older = playlist("p", make_playlist_item("t0", name="Older"))
    arrivals = {
        "run-1": older,
        "rock": older,
        "run-3": playlist("p", make_playlist_item("t0", name="Newer")),
        "twice-3": older,
    }
    deliver_exports({f"playlists/{name}": body for name, body in arrivals.items()})
    store = deliver_exports({"playlists/run-4": None})
    assert count_stored_rows(location) - before < 10
    assert collect_sorted(store.catalog.audio_features, "track_id") == [("t0",)]
    assert collect_sorted(store.catalog.tracks.filter("id = 't0'"), "name") == [
        ("Newer",)
    ]
    assert collect_sorted(store.read(QUARANTINE), "file_name", "problem") == [
        ("rock.json", "unnumbered"),
        ("run-1.json", "late"),
        ("run-4.json", "malformed"),
        ("twice-3.json", "late"),
    ]


def test_features_without_playlists_are_applied_when_the_stream_is_finished(
    deliver_exports,
):
    store = deliver_exports(
        {
            "playlists/run-1": playlist("p", make_playlist_item("a")),
            "features/run-2": [{"id": "a"}],
        }
    )
    assert store.catalog.audio_features.isEmpty()
    finish_ingest(store)
    assert collect_sorted(store.catalog.audio_features, "track_id") == [("a",)]
