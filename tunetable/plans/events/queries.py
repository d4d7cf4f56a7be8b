"""Predefined event queries over a data directory. Any writes go to the session's shared directory."""

from datetime import UTC, datetime, time

from pyspark.sql import DataFrame, SparkSession

from tunetable.functions.times import timestamp_literal, utc_date
from tunetable.plans.defaults import AS_OF, create_store, create_working_log
from tunetable.plans.events import (
    audiences,
    charts,
    energy,
    filters,
    history,
    log,
    rollup,
    upkeep,
)
from tunetable.sources.readers import read_catalog, read_table
from tunetable.sources.schemas import (
    CATALOG_REQUESTS,
    EVENT_FEED,
    EVENT_LOG,
    EVENTS,
    PLAYLIST_TRACKS,
)
from tunetable.sources.scratch import new_scratch_path
from tunetable.sources.store import Store

NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)


def _materialize_states(events: DataFrame) -> DataFrame:
    store = create_store(events.sparkSession, "rollup")
    rollup.backfill(store, events)
    return store.read(rollup.ROLLUP)


def _load_rollup(
    spark: SparkSession, data_dir: str, since: datetime | None = None
) -> DataFrame:
    """Read the stored rollup from `data_dir`, or build it from the events if there is none."""
    store = Store(spark, data_dir)
    if store.has(rollup.ROLLUP):
        return store.read(rollup.ROLLUP)
    events = read_table(spark, data_dir, EVENTS)
    return _materialize_states(
        events if since is None else filters.filter_since(events, since)
    )


def append_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the stored events to a log partitioned by month, append the valid feed rows, and return the full log."""
    store = create_working_log(spark, data_dir)
    log.append_feed(
        store, read_table(spark, data_dir, EVENT_FEED), EVENT_FEED.name, batch=0
    )
    return store.read(EVENT_LOG)


def event_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed fields that fail validation, for reporting back to their producers."""
    return log.get_feed_rejects(read_table(spark, data_dir, EVENT_FEED)).drop("record")


def events_from_catalog(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write catalog memberships to a month-partitioned log as add events ingested at `as_of`, and return them."""
    store = create_store(spark, "log")
    events = log.build_catalog_events(read_catalog(spark, data_dir)).withColumn(
        "inserted_at", timestamp_literal(as_of)
    )
    log.append_events(store, events, PLAYLIST_TRACKS.name, batch=0)
    return store.read(EVENT_LOG).drop("inserted_at")


def top_artists(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days: int | None = 30,
    limit: int = 10,
) -> DataFrame:
    """The artists with the most distinct tracks added lately."""
    return charts.top_artists(read_table(spark, data_dir, EVENTS), as_of, days, limit)


def daily_top_artists(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days: int | None = 7,
    limit: int = 5,
) -> DataFrame:
    """Return the top artists by distinct tracks added for each of the last `days` days."""
    return charts.daily_top_artists(
        read_table(spark, data_dir, EVENTS), as_of, days, limit
    )


def rising_artists(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the artists with the largest week-over-week gain in distinct playlists for each week."""
    return charts.rising_artists(read_table(spark, data_dir, EVENTS), limit)


def artist_chart_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's streaks of consecutive days in the daily top five."""
    return charts.find_chart_streaks(read_table(spark, data_dir, EVENTS))


def artist_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each artist's additions, distinct playlists and distinct tracks over a rolling seven-day window."""
    return charts.compute_rolling_reach(read_table(spark, data_dir, EVENTS))


def playlist_energy_distribution(
    spark: SparkSession, data_dir: str, min_events: int = 5, limit: int = 20
) -> DataFrame:
    """Return the top playlists by mean energy, with exact energy quantiles and their most frequent artists."""
    return energy.compute_energy_distribution(
        read_table(spark, data_dir, EVENTS), min_events, limit
    )


def energy_trend(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int | None = 30
) -> DataFrame:
    """Return the daily mean energy of additions, with a moving average and the day-over-day change."""
    return energy.energy_trend(read_table(spark, data_dir, EVENTS), as_of, days)


def playlist_energy_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate energy quantiles for every playlist in one pass."""
    return energy.estimate_quantiles(read_table(spark, data_dir, EVENTS))


def playlist_top_artists_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequently added artists per playlist. The estimated counts are currently exact."""
    ranked_artists = energy.get_playlist_top_artists(
        read_table(spark, data_dir, EVENTS)
    )
    return ranked_artists.withColumnRenamed("additions", "estimated_additions")


def artist_playlist_overlap_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of playlists shared by each pair of the 50 most added artists."""
    return audiences.estimate_audience_overlap(read_table(spark, data_dir, EVENTS))


def backfill_artist_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily rollup from the full log and return the metrics of its stored states."""
    return _materialize_states(read_table(spark, data_dir, EVENTS)).select(
        *rollup.ROLLUP.key, *rollup.final_metric_columns()
    )


def compact_artist_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rollup with separate states per arrival date, compact it, and return the resulting metrics."""
    store = create_store(spark, "rollup")
    events = read_table(spark, data_dir, EVENTS).withColumn(
        "arrived", utc_date("inserted_at")
    )
    with store.publishing():
        store.append(rollup.ROLLUP, rollup.build_daily_states(events, "arrived"))
    rollup.compact(store)
    return store.read(rollup.ROLLUP).select(
        *rollup.ROLLUP.key, *rollup.final_metric_columns(), "merged_states"
    )


def artist_daily_report(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days: int = 7,
    limit: int = 50,
) -> DataFrame:
    """Return the top artist-day rows from the daily rollup for the last `days` days, newest first."""
    start_time = datetime.combine(rollup.first_report_day(as_of, days), time(), UTC)
    return rollup.build_daily_report(
        _load_rollup(spark, data_dir, start_time), as_of, days, limit
    )


def artist_monthly_from_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the daily rollup's states into monthly metrics, per artist and overall."""
    return rollup.compute_monthly_metrics(_load_rollup(spark, data_dir))


def maintained_rollup_charts(
    spark: SparkSession, data_dir: str, days: int = 7, limit: int = 50
) -> DataFrame:
    """Load the feed into a copy of the log and its rollup, and return the recent top artists for each arrival date."""
    locations = create_working_log(spark, data_dir).location, new_scratch_path(
        spark, "rollup"
    )
    return upkeep.load_and_chart(
        read_table(spark, data_dir, EVENT_FEED), *locations, days, limit
    )


def purge_deleted_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge events for deleted playlists and tracks from a copy of the log, and return the corrected rollup."""
    locations = create_working_log(spark, data_dir).location, new_scratch_path(
        spark, "rollup"
    )
    return upkeep.purge(read_table(spark, data_dir, CATALOG_REQUESTS), *locations)


def playlist_contents_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = NEW_YEAR
) -> DataFrame:
    """Return a point-in-time snapshot of every playlist's tracks at `moment`."""
    return history.get_contents_as_of(read_table(spark, data_dir, EVENTS), moment)


def playlist_track_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the membership intervals of each track in each playlist."""
    return history.build_membership_intervals(read_table(spark, data_dir, EVENTS))


def track_retention_curves(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate the fraction of added tracks still in their playlist after each number of days, per popularity band."""
    return history.compute_retention_curves(read_table(spark, data_dir, EVENTS), as_of)


def reconcile_log_with_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the playlist membership mismatches between the event log and the catalog."""
    return history.reconcile(
        read_table(spark, data_dir, EVENTS),
        read_table(spark, data_dir, PLAYLIST_TRACKS),
    )


def playlist_monthly_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each playlist's additions, removals and net growth by month."""
    return history.compute_monthly_churn(read_table(spark, data_dir, EVENTS))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late events, duplicate events and affected rollup rows of earlier days, per arrival date."""
    return history.build_delivery_report(read_table(spark, data_dir, EVENTS))
