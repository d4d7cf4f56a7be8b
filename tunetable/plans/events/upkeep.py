"""Maintenance jobs that keep the event log and daily rollup in sync: the nightly load with charts, and event purges."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetable.functions.text import is_filled
from tunetable.functions.times import month_number, utc_date
from tunetable.operators.joins import lookup, union_all
from tunetable.operators.ordering import top_per_group
from tunetable.plans.events import log, rollup
from tunetable.plans.events.filters import is_add
from tunetable.plans.events.rollup import ROLLUP
from tunetable.sources.schemas import EVENT_LOG, Table
from tunetable.sources.scratch import materialize, staging
from tunetable.sources.store import Store

WEEKLY_CHARTS = Table(
    "weekly_charts",
    {
        "report_date": "date",
        "artist_id": "string",
        "unique_tracks": "bigint",
        "total_additions": "bigint",
        "avg_popularity": "double",
        "avg_energy": "double",
        "chart_rank": "int",
    },
)

# Source name under which a table tracks its load progress, as arrival times (in microseconds) or report dates.
_NIGHTLY_SOURCE = "nightly"

PURGE_OPS = {"delete_playlist": "playlist_id", "delete_track": "track_id"}


def _claim_new_feed_rows(
    store: Store, table: Table, feed: DataFrame, high_watermark: int
) -> DataFrame:
    """Return the feed rows not yet loaded into `table`, and advance its recorded progress to `high_watermark`."""
    loaded_ranges = store.progress(table).get(_NIGHTLY_SOURCE)
    store.add_progress(table, {_NIGHTLY_SOURCE: [(-(2**63), high_watermark)]})
    return (
        feed.filter(
            F.col("inserted_at") > F.timestamp_micros(F.lit(loaded_ranges[-1][1]))
        )
        if loaded_ranges
        else feed
    )


def _build_charts(
    states: DataFrame, report_dates: Sequence[date], lookback_days: int, limit: int
) -> DataFrame:
    start_date = min(report_dates) - timedelta(lookback_days)
    recent_states = states.filter(
        (F.col("month") >= month_number(start_date))
        & (F.col("date") >= F.lit(start_date))
    )
    windowed_states = recent_states.withColumn(
        "report_date", F.explode(F.lit(list(report_dates)))
    ).filter(
        f"date >= date_sub(report_date, {lookback_days:d}) AND (arrived > report_date) IS NOT TRUE"
    )
    metrics = rollup.compute_metrics_by(windowed_states, "report_date", "artist_id")
    return top_per_group(
        metrics,
        ["report_date"],
        [F.desc("unique_tracks"), "artist_id"],
        limit,
        "chart_rank",
    )


def load_and_chart(
    feed: DataFrame,
    log_location: str,
    rollup_location: str,
    lookback_days: int = 7,
    limit: int = 50,
) -> DataFrame:
    """Incrementally load the feed into the event log and rollup, and build a chart for each new arrival date.

    Each chart ranks artists by distinct tracks added since `lookback_days` days before the report date, counting only
    events that had arrived by that date. Charts are computed from rollup states alone and are immutable. A multi-day
    backlog is processed in a single pass.

    Returns:
        All charts in the rollup store, ordered by report date descending, then by rank.
    """
    spark = feed.sparkSession
    sort_order = [F.desc("report_date"), "chart_rank"]
    log.create_rollup(spark, log_location, rollup_location)
    watermarks = dict(
        feed.groupBy(utc_date("inserted_at"))
        .agg(F.max(F.unix_micros("inserted_at")))
        .collect()
    )
    if watermarks:
        store, high_watermark = Store(spark, log_location), max(watermarks.values())
        with store.publishing():
            log.write_feed(
                store, _claim_new_feed_rows(store, EVENT_LOG, feed, high_watermark)
            )

        store = Store(spark, rollup_location)
        pending_dates = sorted(
            day
            for day in watermarks
            if not store.has_applied(WEEKLY_CHARTS, _NIGHTLY_SOURCE, day.toordinal())
        )
        with store.publishing(), staging(spark) as stage:
            events = log.get_valid_events(
                _claim_new_feed_rows(store, ROLLUP, feed, high_watermark)
            )
            new_states = stage(
                rollup.build_daily_states(
                    events.withColumn("arrived", utc_date("inserted_at")), "arrived"
                )
            )
            if pending_dates:
                charts = _build_charts(
                    union_all([store.read(ROLLUP), new_states]),
                    pending_dates,
                    lookback_days,
                    limit,
                )
                store.append(WEEKLY_CHARTS, charts.orderBy(*sort_order))
                store.add_progress(
                    WEEKLY_CHARTS,
                    {
                        _NIGHTLY_SOURCE: [
                            (day.toordinal(),) * 2 for day in pending_dates
                        ]
                    },
                )
            store.append(ROLLUP, new_states)
            store.compact(ROLLUP, rollup.merge_states)
    return Store(spark, rollup_location).read(WEEKLY_CHARTS).orderBy(*sort_order)


def _with_erased_flag(events: DataFrame, requests: DataFrame) -> DataFrame:
    for op, join_key in PURGE_OPS.items():
        delete_requests = requests.filter((F.col("op") == op) & is_filled("target_id"))
        target_ids = delete_requests.selectExpr(
            f"target_id AS {join_key}", f"true AS {op}"
        ).distinct()
        events = lookup(events, target_ids, join_key, "left")
    return events.withColumn("is_erased", F.coalesce(*PURGE_OPS, F.lit(False)))


def purge(requests: DataFrame, log_location: str, rollup_location: str) -> DataFrame:
    """Delete all events for the playlists and tracks in delete requests, rewriting only the affected month partitions.

    Sketches do not support deletion, so the affected rollup partitions are rebuilt. The rollup is published before
    the log, so that a retry after a failure between the two finds the same events again.

    Returns:
        Metrics per date and artist from the updated rollup, with the add events this run deleted as `purged_additions`.
    """
    spark = requests.sparkSession
    log_store = Store(spark, log_location)
    rollup_store = Store(spark, rollup_location)
    if not rollup_store.has(ROLLUP) or rollup_store.progress(
        ROLLUP
    ) != log_store.progress(EVENT_LOG):
        rollup.backfill(
            rollup_store, log_store.read(EVENT_LOG), log_store.progress(EVENT_LOG)
        )

    events_to_purge = _with_erased_flag(log_store.read(EVENT_LOG), requests).filter(
        "is_erased"
    )
    by_artist_day = events_to_purge.groupBy(
        "month", utc_date("added_at").alias("date"), "artist_id"
    )
    purge_counts = materialize(
        by_artist_day.agg(F.count_if(is_add()).alias("purged_additions"))
    )
    affected_months = [
        month for (month,) in purge_counts.select("month").distinct().collect()
    ]
    retained_events = _with_erased_flag(
        log_store.read(EVENT_LOG, affected_months), requests
    ).filter("NOT is_erased")
    with rollup_store.publishing():
        rollup_store.replace_partitions(
            ROLLUP, affected_months, rollup.build_daily_states(retained_events)
        )
    log_store = Store(spark, log_location)
    with log_store.publishing():
        log_store.replace_partitions(EVENT_LOG, affected_months, retained_events)

    purged_additions = purge_counts.filter("purged_additions > 0").drop("month")
    metrics = purged_additions.join(
        rollup.compute_daily_metrics(rollup_store.read(ROLLUP)),
        list(ROLLUP.key),
        "full",
    )
    return metrics.fillna(0, ["purged_additions", "unique_tracks", "total_additions"])
