"""Predefined queries that replay a data directory's history through a streaming job and return the resulting table."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tunetable.plans.catalog.tracks import compute_track_usage
from tunetable.plans.defaults import AS_OF, create_working_catalog, create_working_log
from tunetable.plans.events import rollup
from tunetable.sources.readers import read_catalog
from tunetable.sources.schemas import EVENT_FEED, EVENTS, Table
from tunetable.sources.scratch import new_scratch_path
from tunetable.sources.store import Store
from tunetable.streaming import charts, exports, loading, matching, playlists
from tunetable.streaming.replay import replay
from tunetable.streaming.sources import union_export_files

Job = Callable[[DataFrame, str], StreamingQuery]


def _run_replay_job(
    spark: SparkSession, data_dir: str, job: Job, table: Table
) -> DataFrame:
    location = new_scratch_path(spark, table.name)
    job(replay(spark, data_dir, EVENTS), location).awaitTermination()
    return Store(spark, location).read(table)


def stream_artist_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily artist rollup incrementally and return its metrics."""
    return rollup.compute_daily_metrics(
        _run_replay_job(spark, data_dir, loading.start_rollup, rollup.ROLLUP)
    )


def stream_feed_to_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw feed into the event log and its rollup, and return the daily artist metrics."""
    log_location = create_working_log(spark, data_dir).location
    rollup_location = new_scratch_path(spark, "rollup")
    loading.start_feed(
        replay(spark, data_dir, EVENT_FEED), log_location, rollup_location
    ).awaitTermination()
    return rollup.compute_daily_metrics(
        Store(spark, rollup_location).read(rollup.ROLLUP)
    )


def stream_ingest_catalog(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Stream export files into the catalog and return each track with its energy, playlist count and artist count."""
    location = create_working_catalog(spark, data_dir).location
    files = union_export_files(
        lambda table: replay(spark, data_dir, table, in_any_order=False)
    )
    exports.start_ingest(files, location, as_of).awaitTermination()
    exports.finish_ingest(Store(spark, location), as_of)
    return compute_track_usage(Store(spark, location).catalog)


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated event log."""
    return _run_replay_job(
        spark, data_dir, matching.start_deduplication, matching.DISTINCT_EVENTS
    ).drop("date", "month")


def stream_quick_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tracks removed from a playlist within ten minutes of being added."""
    return _run_replay_job(
        spark, data_dir, matching.start_quick_removals, matching.QUICK_REMOVALS
    ).drop("month")


def stream_playlist_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each playlist's current and removed track counts, handling out-of-order events."""
    return _run_replay_job(
        spark, data_dir, playlists.start_playlist_sizes, playlists.PLAYLIST_SIZES
    ).drop("bucket")


def stream_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each playlist's edit sessions, separated by more than 30 minutes of inactivity."""
    return _run_replay_job(
        spark, data_dir, playlists.start_edit_sessions, playlists.EDIT_SESSIONS
    ).drop("end_week")


def stream_daily_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five artists per day, updating past days as late events arrive."""
    return _run_replay_job(
        spark, data_dir, charts.start_daily_chart, charts.DAILY_CHART
    ).drop("month")


def stream_energy_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edit counts and the mean energy of additions in 24-hour windows that slide every six hours."""
    return _run_replay_job(
        spark, data_dir, charts.start_energy_windows, charts.ENERGY_WINDOWS
    ).drop("month")


def stream_album_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the event stream to the catalog and return weekly additions per album."""

    def start_job(events: DataFrame, location: str) -> StreamingQuery:
        return charts.start_album_additions(
            events, read_catalog(spark, data_dir), location
        )

    return _run_replay_job(spark, data_dir, start_job, charts.ALBUM_WEEKS)
