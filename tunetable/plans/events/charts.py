"""Artist charts built from add events: overall, daily, weekly and over a rolling window.

Distinct counts are exact. Spark first groups by the counted column as well, which reduces skew from popular artists.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunetable.functions.numbers import round_half_even
from tunetable.functions.times import utc_date, week_start
from tunetable.operators.ordering import top_global, top_per_group
from tunetable.plans.events.filters import additions, filter_trailing_days

CHART_SIZE = 5


def chart_order() -> list[Column]:
    """Return the chart sort order: distinct tracks, then unrounded mean popularity (both descending), then artist id."""
    return [F.desc("unique_tracks_added"), F.desc("avg_popularity"), F.col("artist_id")]


def compute_artist_metrics(events: DataFrame, *period_cols: Column) -> DataFrame:
    """Aggregate add events into distinct tracks, mean popularity and event count per artist and optional period."""
    return (
        additions(events)
        .groupBy(*period_cols, "artist_id")
        .agg(
            F.count_distinct("track_id").alias("unique_tracks_added"),
            F.avg("popularity").alias("avg_popularity"),
            F.count("*").alias("total_additions"),
        )
    )


def top_artists(
    events: DataFrame, as_of: datetime, days: int | None = 30, limit: int = 10
) -> DataFrame:
    """Return the artists with the most distinct tracks added in the last `days` days."""
    return top_global(
        compute_artist_metrics(filter_trailing_days(events, as_of, days)),
        chart_order(),
        limit,
        "artist_rank",
    )


def _build_daily_chart(events: DataFrame, limit: int) -> DataFrame:
    daily_metrics = compute_artist_metrics(events, utc_date("added_at").alias("date"))
    return top_per_group(daily_metrics, ["date"], chart_order(), limit, "daily_rank")


def daily_top_artists(
    events: DataFrame, as_of: datetime, days: int | None = 7, limit: int = CHART_SIZE
) -> DataFrame:
    """Return the top artists per day for the last `days` days (all days if None). The first day may be partial."""
    chart = _build_daily_chart(filter_trailing_days(events, as_of, days), limit)
    return chart.withColumn(
        "avg_popularity", round_half_even(F.col("avg_popularity"), 2)
    )


def find_chart_streaks(events: DataFrame, limit: int = CHART_SIZE) -> DataFrame:
    """Find each artist's streaks of consecutive calendar days on the daily chart."""
    # Gaps and islands: the date minus the row number is constant within a streak.
    row_number = F.row_number().over(Window.partitionBy("artist_id").orderBy("date"))
    return (
        _build_daily_chart(events, limit)
        .withColumn("run", F.unix_date("date") - row_number)
        .groupBy("artist_id", "run")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").cast("int").alias("days"),
            F.min("daily_rank").alias("best_rank"),
            F.count_if(F.col("daily_rank") == 1).cast("int").alias("days_at_top"),
        )
        .drop("run")
    )


def rising_artists(events: DataFrame, limit: int = 10) -> DataFrame:
    """Find the artists with the largest week-over-week gain in distinct playlists for each calendar week."""
    weekly_counts = (
        additions(events)
        .groupBy(week_start("added_at").alias("week_start"), "artist_id")
        .agg(F.count_distinct("playlist_id").alias("playlists"))
    )
    previous_week_window = (
        Window.partitionBy("artist_id")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    rising_artists = (
        weekly_counts.withColumn(
            "previous_playlists",
            F.coalesce(F.max("playlists").over(previous_week_window), F.lit(0)),
        )
        .withColumn("gain", F.col("playlists") - F.col("previous_playlists"))
        .filter("gain > 0")
    )
    sort_order = [F.desc("gain"), "previous_playlists", "artist_id"]
    return top_per_group(rising_artists, ["week_start"], sort_order, limit, "rise_rank")


def compute_rolling_reach(events: DataFrame, days: int = 7) -> DataFrame:
    """Compute rolling counts of additions, distinct playlists and distinct tracks per artist and day with additions.

    Each occurrence of a playlist or track emits a +1 delta on its date and a -1 delta when it leaves the window or
    occurs again, whichever is first. Running sums of the deltas give exact distinct counts without collecting sets.
    Every window partition has at most one row per calendar day.
    """
    occurrences = (
        additions(events)
        .select(
            "artist_id",
            utc_date("added_at").alias("date"),
            F.posexplode(F.array("playlist_id", "track_id")),
        )
        .groupBy(
            "artist_id",
            "date",
            (F.col("pos") == 0).alias("is_playlist"),
            F.col("col").alias("id"),
        )
        .count()
    )
    next_date = F.lead("date").over(
        Window.partitionBy("artist_id", "is_playlist", "id").orderBy("date")
    )
    deltas = occurrences.withColumn(
        "ends", F.least(next_date, F.date_add("date", days))
    ).selectExpr(
        "artist_id",
        "is_playlist",
        "stack(2, date, 1, count, ends, -1, 0L) AS (date, step, events)",
    )
    daily_deltas = deltas.groupBy("artist_id", "date").agg(
        F.expr("sum(if(is_playlist, events, 0)) AS additions"),
        F.expr("sum(if(is_playlist, step, 0)) AS playlists"),
        F.expr("sum(if(is_playlist, 0, step)) AS tracks"),
    )
    cumulative_window = Window.partitionBy("artist_id").orderBy(F.unix_date("date"))
    return (
        daily_deltas.select(
            "artist_id",
            "date",
            "additions",
            F.sum("additions")
            .over(cumulative_window.rangeBetween(1 - days, 0))
            .alias(f"additions_{days}d"),
            F.sum("playlists").over(cumulative_window).alias(f"playlists_{days}d"),
            F.sum("tracks").over(cumulative_window).alias(f"tracks_{days}d"),
        )
        .filter("additions > 0")
        .drop("additions")
    )
