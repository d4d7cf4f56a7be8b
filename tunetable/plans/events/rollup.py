"""Daily rollup of additions per artist, stored as partial aggregate states that merge without rereading events.

A state holds a sketch of the distinct tracks, plus sums and counts instead of means. Loads are append-only and
readers merge states by key, so late events need no updates. Compaction speeds up reads without changing results.
"""

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetable.functions.times import (
    count_distinct_days_in_month,
    to_utc,
    month_number,
    year_month,
    utc_date,
)
from tunetable.operators.ordering import top_global
from tunetable.plans.events.filters import additions
from tunetable.sources.schemas import Table
from tunetable.sources.store import Progress, Store

ROLLUP = Table(
    "artist_daily_stats",
    {
        "date": "date",
        "artist_id": "string",
        "tracks_sketch": "binary",
        "total_additions": "bigint",
        "popularity_sum": "bigint",
        "energy_sum": "double",
        "merged_states": "bigint",
        "month": "int",
    },
    key=("date", "artist_id"),
    partition="month",
)

# HyperLogLog with 2^14 registers has a standard error of 0.8%. Small sets use a sparse encoding and are nearly exact.
SKETCH_BITS = 14


def build_daily_states(events: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate add events into one state per date, artist and any additional grouping columns in `extra_keys`."""
    # Hash the ids first, because the sketch ignores empty strings.
    states = (
        additions(events)
        .groupBy(utc_date("added_at").alias("date"), "artist_id", *extra_keys)
        .agg(
            F.hll_sketch_agg(F.xxhash64("track_id"), SKETCH_BITS).alias(
                "tracks_sketch"
            ),
            F.count("*").alias("total_additions"),
            F.sum("popularity").alias("popularity_sum"),
            F.sum("energy").alias("energy_sum"),
        )
    )
    derived_cols = {
        "merged_states": F.lit(1).cast("bigint"),
        "month": year_month("date"),
    }
    return states.withColumns(derived_cols).select(*ROLLUP.columns, *extra_keys)


def _merge_aggregates() -> list[Column]:
    sums = [
        F.sum(name).alias(name)
        for name in ("total_additions", "popularity_sum", "energy_sum", "merged_states")
    ]
    return [F.hll_union_agg("tracks_sketch").alias("tracks_sketch"), *sums]


def final_metric_columns() -> list[Column]:
    """Return the expressions that compute the final metrics from an aggregate state."""
    return [
        F.hll_sketch_estimate("tracks_sketch").alias("unique_tracks"),
        F.col("total_additions"),
        (F.col("popularity_sum") / F.col("total_additions")).alias("avg_popularity"),
        (F.col("energy_sum") / F.col("total_additions")).alias("avg_energy"),
    ]


def merge_states(states: DataFrame) -> DataFrame:
    """Merge partial states into one state per date and artist."""
    return (
        states.groupBy(*ROLLUP.key, "month")
        .agg(*_merge_aggregates())
        .select(*ROLLUP.columns)
    )


def compute_metrics_by(states: DataFrame, *keys: str) -> DataFrame:
    """Compute approximate distinct tracks, total additions, mean popularity and mean energy, grouped by `keys`."""
    return (
        states.groupBy(*keys)
        .agg(*_merge_aggregates())
        .select(*keys, *final_metric_columns())
    )


def compute_daily_metrics(states: DataFrame) -> DataFrame:
    """Compute the metrics per date and artist."""
    return compute_metrics_by(states, *ROLLUP.key)


def backfill(store: Store, events: DataFrame, progress: Progress | None = None) -> None:
    """Overwrite the rollup with states built from `events`.

    Args:
        progress: The batches already included in `events`, which `add_batch` will then skip.
    """
    with store.publishing():
        store.replace(ROLLUP, build_daily_states(events))
        store.add_progress(ROLLUP, progress or {})


def add_batch(store: Store, events: DataFrame, source: str, batch: int) -> None:
    """Append the states for a numbered batch of events, unless that batch is already committed."""
    if store.has_applied(ROLLUP, source, batch):
        return
    with store.publishing():
        store.append(ROLLUP, build_daily_states(events))
        store.compact(ROLLUP, merge_states)
        store.mark_applied(ROLLUP, source, batch)


def compact(store: Store, months: Iterable[int] | None = None) -> None:
    """Atomically compact the given month partitions (all by default) to one state per date and artist."""
    months = list(store.partitions(ROLLUP) if months is None else months)
    with store.publishing():
        store.replace_partitions(
            ROLLUP, months, merge_states(store.read(ROLLUP, months))
        )


def first_report_day(as_of: datetime, days: int) -> date:
    """Return the report's start date, `days` days before the UTC date of `as_of`."""
    return to_utc(as_of).date() - timedelta(days=days)


def build_daily_report(
    states: DataFrame, as_of: datetime, days: int = 7, limit: int = 50
) -> DataFrame:
    """Return the top artist-day rows since `first_report_day`, by date and then distinct tracks, both descending."""
    start_date = first_report_day(as_of, days)
    recent_states = states.filter(
        (F.col("month") >= month_number(start_date))
        & (F.col("date") >= F.lit(start_date))
    )
    sort_order = [F.desc("date"), F.desc("unique_tracks"), "artist_id"]
    return top_global(
        compute_daily_metrics(recent_states), sort_order, limit, "report_rank"
    )


def compute_monthly_metrics(states: DataFrame) -> DataFrame:
    """Compute the metrics and active days per month and artist, plus a monthly total row with a null `artist_id`."""
    active_days = count_distinct_days_in_month("date").alias("active_days")
    monthly_states = states.groupingSets(
        [["month", "artist_id"], ["month"]], "month", "artist_id"
    ).agg(*_merge_aggregates(), active_days)
    return monthly_states.select(
        "month", "artist_id", *final_metric_columns(), "active_days"
    )
