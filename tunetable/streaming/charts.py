"""Streaming aggregates by period: the daily artist chart, sliding energy windows and weekly album counts.

Late events update the period that contains their event time. Each batch writes only the rows it changes.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tunetable.functions.times import year_month, utc_date, week_start
from tunetable.operators.ordering import top_per_group
from tunetable.plans.catalog.tracks import with_album
from tunetable.plans.events.charts import CHART_SIZE, chart_order
from tunetable.plans.events.filters import (
    action_counts,
    additions,
    filter_edits,
    has_energy,
    is_add,
)
from tunetable.session import run_concurrently
from tunetable.sources.schemas import Table
from tunetable.sources.scratch import staging
from tunetable.sources.store import Store
from tunetable.sources.tables import Catalog
from tunetable.streaming.sinks import (
    collect_distinct_values,
    filter_by_keys,
    read_days,
    start_table_updates,
    with_day,
)

_ARTIST_DAY = {"date": "date", "artist_id": "string", "month": "int"}

# Tracks already counted per artist and day, so that distinct counts stay exact across batches.
COUNTED_TRACKS = Table(
    "counted_tracks",
    {**_ARTIST_DAY, "track_id": "string"},
    key=("date", "artist_id", "track_id"),
    partition="month",
)

# Per-batch deltas for each artist and day, summed on read.
ARTIST_DELTAS = Table(
    "artist_gains",
    {
        **_ARTIST_DAY,
        "new_tracks": "bigint",
        "additions": "bigint",
        "popularity_sum": "bigint",
    },
    partition="month",
    order=("date", "artist_id"),
)

DAILY_CHART = Table(
    "daily_chart",
    {
        **_ARTIST_DAY,
        "unique_tracks_added": "bigint",
        "avg_popularity": "double",
        "daily_rank": "int",
    },
    key=("date", "daily_rank"),
    partition="month",
)

ENERGY_WINDOWS = Table(
    "energy_windows",
    {
        "window_start": "timestamp",
        "window_end": "timestamp",
        "additions": "bigint",
        "removals": "bigint",
        "avg_energy": "double",
        "month": "int",
    },
    key=("window_start",),
    partition="month",
)

ALBUM_WEEKS = Table(
    "album_weeks",
    {
        "week_start": "date",
        "album_id": "string",
        "album_name": "string",
        "album_type": "string",
        "additions": "bigint",
        "added_duration_ms": "bigint",
    },
    key=("week_start", "album_id"),
    partition="week_start",
)


def _sum_deltas(gains: DataFrame) -> DataFrame:
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("new_tracks", "additions", "popularity_sum")
    ]
    return gains.groupBy(*_ARTIST_DAY).agg(*sum_exprs)


def _update_chart(store: Store, events: DataFrame, limit: int) -> None:
    additions_df = with_day(additions(events))
    dates = collect_distinct_values(additions_df, "date")
    tracks_df = additions_df.groupBy(*COUNTED_TRACKS.columns).agg(
        F.count("*").alias("additions"), F.sum("popularity").alias("popularity_sum")
    )
    counted_df = read_days(store, COUNTED_TRACKS, dates).withColumn(
        "new_tracks", F.lit(0)
    )
    with staging(store.spark) as stage:
        flagged_df = stage(
            tracks_df.join(counted_df, list(COUNTED_TRACKS.columns), "left").fillna(
                1, ["new_tracks"]
            )
        )
        new_tracks_df = flagged_df.filter("new_tracks = 1").select(
            *COUNTED_TRACKS.columns
        )
        run_concurrently(
            store.spark,
            [
                partial(store.append, COUNTED_TRACKS, new_tracks_df),
                partial(store.append, ARTIST_DELTAS, _sum_deltas(flagged_df)),
            ],
        )
    store.compact(COUNTED_TRACKS)
    store.compact(ARTIST_DELTAS, _sum_deltas)
    metrics_df = _sum_deltas(read_days(store, ARTIST_DELTAS, dates)).selectExpr(
        *_ARTIST_DAY,
        "new_tracks AS unique_tracks_added",
        "popularity_sum / additions AS avg_popularity"
    )
    store.patch(
        DAILY_CHART,
        top_per_group(metrics_df, ["date"], chart_order(), limit, "daily_rank"),
    )


def start_daily_chart(
    events: DataFrame,
    location: str,
    limit: int = CHART_SIZE,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates `DAILY_CHART` with each day's top artists by exact distinct track count."""
    return start_table_updates(
        events, location, DAILY_CHART, partial(_update_chart, limit=limit), interval
    )


def start_energy_windows(
    events: DataFrame,
    location: str,
    length: str = "24 hours",
    slide: str = "6 hours",
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates `ENERGY_WINDOWS` with edit counts and mean energy of additions per sliding window.

    Spark keeps only one small state row per window, so no watermark is needed.
    """
    windows_df = (
        filter_edits(events)
        .groupBy(F.window("added_at", length, slide))
        .agg(
            *action_counts(),
            F.avg(F.when(is_add() & has_energy(), F.col("energy"))).alias("avg_energy")
        )
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
        .withColumn("month", year_month(utc_date("window_start")))
    )

    def upsert_batch(store: Store, batch_df: DataFrame) -> None:
        store.patch(ENERGY_WINDOWS, batch_df)

    return start_table_updates(
        windows_df, location, ENERGY_WINDOWS, upsert_batch, interval
    )


def start_album_additions(
    events: DataFrame, catalog: Catalog, location: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates `ALBUM_WEEKS` with weekly track additions per album.

    Events are pre-aggregated by track and week so that popular tracks do not skew the catalog join. Events
    whose track or album is not in the catalog are dropped.
    """

    def upsert_batch(store: Store, batch_df: DataFrame) -> None:
        by_track = additions(batch_df).groupBy(
            week_start("added_at").alias("week_start"), F.col("track_id").alias("id")
        )
        counts_df = (
            by_track.count()
            .join(catalog.tracks.filter("album_id IS NOT NULL"), "id")
            .selectExpr(
                "week_start",
                "album_id",
                "count AS additions",
                "count * duration_ms AS added_duration_ms",
            )
        )
        sum_exprs = [
            F.sum(name).alias(name) for name in ("additions", "added_duration_ms")
        ]
        with staging(store.spark) as stage:
            deltas_df = stage(counts_df)
            existing_df = filter_by_keys(
                store.read(
                    ALBUM_WEEKS, collect_distinct_values(deltas_df, "week_start")
                ),
                deltas_df,
                [*ALBUM_WEEKS.key],
            )
            totals_df = (
                deltas_df.union(existing_df.select(*deltas_df.columns))
                .groupBy(*ALBUM_WEEKS.key)
                .agg(*sum_exprs)
            )
            store.patch(ALBUM_WEEKS, with_album(totals_df, catalog, "inner"))

    return start_table_updates(events, location, ALBUM_WEEKS, upsert_batch, interval)
