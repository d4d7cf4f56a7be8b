"""Energy metrics for added tracks, per playlist and over time. Only add events with known energy are included."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetable.functions.arrays import collect_in_order
from tunetable.functions.times import utc_date
from tunetable.operators.joins import filter_by_ids
from tunetable.operators.ordering import global_window, top_global, top_per_group
from tunetable.operators.quantiles import exact_quantiles
from tunetable.plans.events.filters import (
    filter_additions_with_energy,
    filter_trailing_days,
)

QUANTILES = {"energy_p25": 0.25, "energy_p50": 0.5, "energy_p90": 0.9}


def _energy_aggregates() -> list[Column]:
    return [F.count("*").alias("total_tracks"), F.avg("energy").alias("avg_energy")]


def _rank_artists_by_additions(add_events: DataFrame, limit: int) -> DataFrame:
    counts = add_events.groupBy("playlist_id", "artist_id").agg(
        F.count("*").alias("additions")
    )
    return top_per_group(
        counts,
        ["playlist_id"],
        [F.desc("additions"), "artist_id"],
        limit,
        "artist_rank",
    )


def compute_playlist_totals(events: DataFrame, min_events: int = 1) -> DataFrame:
    """Compute the addition count and mean energy for each playlist with at least `min_events` additions."""
    return (
        filter_additions_with_energy(events)
        .groupBy("playlist_id")
        .agg(*_energy_aggregates())
        .filter(F.col("total_tracks") >= min_events)
    )


def compute_energy_distribution(
    events: DataFrame, min_events: int = 5, limit: int = 20, num_artists: int = 5
) -> DataFrame:
    """Return the top playlists by mean energy, with exact energy quantiles and their most frequent artists.

    The top `limit` playlists are selected using only counts and means. Their ids then filter the scan for the
    expensive aggregations, which skips most of the data if the log is sorted by playlist.
    """
    sort_order = [F.desc("avg_energy"), "playlist_id"]
    top_playlists_arrow = top_global(
        compute_playlist_totals(events, min_events), sort_order, limit, "playlist_rank"
    ).toArrow()
    top_playlists = events.sparkSession.createDataFrame(top_playlists_arrow)
    top_playlist_events = filter_by_ids(
        filter_additions_with_energy(events),
        "playlist_id",
        top_playlists_arrow["playlist_id"].to_pylist(),
    )
    events_with_totals = top_playlist_events.join(
        top_playlists.select("playlist_id", "total_tracks"), "playlist_id"
    )
    quantiles = exact_quantiles(
        events_with_totals, "playlist_id", "energy", "total_tracks", QUANTILES
    )
    top_artists = (
        _rank_artists_by_additions(top_playlist_events, num_artists)
        .groupBy("playlist_id")
        .agg(
            collect_in_order(F.col("artist_id"), F.col("artist_rank")).alias(
                "top_artists_by_frequency"
            )
        )
    )
    return (
        top_playlists.join(quantiles, "playlist_id")
        .join(top_artists, "playlist_id")
        .select(
            "playlist_id",
            "total_tracks",
            *QUANTILES,
            "avg_energy",
            "top_artists_by_frequency",
            "playlist_rank"
        )
    )


def estimate_quantiles(events: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate energy quantiles for every playlist in one pass, with a relative rank error of 1 / `accuracy`."""
    estimates = F.percentile_approx(
        F.col("energy").cast("double"), list(QUANTILES.values()), accuracy
    )
    quantile_cols = [
        estimates[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return (
        filter_additions_with_energy(events)
        .groupBy("playlist_id")
        .agg(*_energy_aggregates(), *quantile_cols)
    )


def get_playlist_top_artists(events: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most frequently added artists per playlist, with the playlist's total additions.

    Exact counts are affordable because they are partially aggregated before the first shuffle and limited to the top
    `limit` in each task before the next. A frequent-items sketch would return too few artists for a playlist with no
    heavy hitters.
    """
    return (
        _rank_artists_by_additions(filter_additions_with_energy(events), limit)
        .join(compute_playlist_totals(events), "playlist_id")
        .select("playlist_id", "artist_rank", "artist_id", "additions", "total_tracks")
    )


def compute_daily_energy(events: DataFrame) -> DataFrame:
    """Compute the mean energy, addition count and distinct playlist count per day."""
    return (
        filter_additions_with_energy(events)
        .groupBy(utc_date("added_at").alias("date"))
        .agg(
            F.avg("energy").alias("daily_avg_energy"),
            F.count("*").alias("daily_additions"),
            F.count_distinct("playlist_id").alias("active_playlists"),
        )
    )


def energy_trend(
    events: DataFrame,
    as_of: datetime,
    days: int | None = 30,
    lag_default: float | None = None,
) -> DataFrame:
    """Return `compute_daily_energy` for the last `days` days, with a seven-row moving average and the daily change.

    Both are row-based, so they skip days without additions. The first row is compared with `lag_default`.
    """
    date_window = global_window(["date"])
    daily_avg = F.col("daily_avg_energy")
    return compute_daily_energy(filter_trailing_days(events, as_of, days)).withColumns(
        {
            "energy_7day_moving_avg": F.avg(daily_avg).over(
                date_window.rowsBetween(-6, 0)
            ),
            "energy_day_change": daily_avg
            - F.lag(daily_avg, 1, lag_default).over(date_window),
        }
    )
