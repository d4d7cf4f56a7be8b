"""Streaming jobs that match events against each other: deduplication and quick-removal detection.

A duplicate or matching event can arrive arbitrarily late, so Spark's built-in deduplication and stream-stream joins
would have to keep the whole log in operator state. These jobs look up earlier events in Parquet instead, reading
only the relevant days.
"""

import math
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tunetable.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    seconds_between,
    time_bucket,
)
from tunetable.plans.events.filters import MEMBERSHIP_KEY, filter_edits, is_add
from tunetable.session import run_concurrently
from tunetable.sources.schemas import EVENT_FIELDS, Table
from tunetable.sources.scratch import staging
from tunetable.sources.store import Store
from tunetable.streaming.sinks import (
    collect_distinct_values,
    read_days,
    start_table_updates,
    with_day,
)

_DAY = {"date": "date", "month": "int"}
_PAIR_TIME_COLUMNS = {
    "playlist_id": "string",
    "track_id": "string",
    "added_at": "timestamp",
}

DISTINCT_EVENTS = Table(
    "distinct_events", {**EVENT_FIELDS, **_DAY}, partition="month", order=("date",)
)

EDIT_TIMES = Table(
    "edit_times",
    {**_PAIR_TIME_COLUMNS, "action": "string", **_DAY},
    partition="month",
    order=("date",),
)

QUICK_REMOVALS = Table(
    "quick_removals",
    {
        **_PAIR_TIME_COLUMNS,
        "removed_at": "timestamp",
        "seconds_kept": "int",
        "month": "int",
    },
    key=(*_PAIR_TIME_COLUMNS, "removed_at"),
    partition="month",
)


def _append_new_events(store: Store, events: DataFrame) -> None:
    incoming = with_day(events.select(*EVENT_FIELDS))
    stored = read_days(
        store, DISTINCT_EVENTS, collect_distinct_values(incoming, "date")
    )
    # Spark broadcasts a small batch for this semi join, which avoids shuffling the stored events.
    duplicates = stored.join(incoming.distinct(), list(EVENT_FIELDS), "left_semi")
    store.append(
        DISTINCT_EVENTS,
        incoming.distinct().join(duplicates, list(EVENT_FIELDS), "left_anti"),
    )
    store.compact(DISTINCT_EVENTS)


def start_deduplication(
    events: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that deduplicates events into `DISTINCT_EVENTS`, no matter how late a duplicate arrives."""
    return start_table_updates(
        events, location, DISTINCT_EVENTS, _append_new_events, interval
    )


def _find_new_quick_removals(edit_times: DataFrame, seconds: int) -> DataFrame:
    """Find quick removals in deduplicated edits, keeping pairs where at least one edit is flagged `is_new`.

    The join key includes a time bucket. This reduces skew from tracks that are added and removed frequently,
    and compares each removal only with additions in the same or the previous bucket.
    """
    slot = time_bucket("added_at", max(seconds, 1) * MICROS_PER_SECOND)
    additions = edit_times.filter(is_add()).withColumn("slot", slot)
    removals = edit_times.filter(~is_add()).select(
        *MEMBERSHIP_KEY,
        F.explode(F.array(slot, slot - 1)).alias("slot"),
        F.col("added_at").alias("removed_at"),
        F.col("is_new").alias("removal_is_new"),
    )
    return (
        additions.join(removals, [*MEMBERSHIP_KEY, "slot"])
        .filter(
            f"removed_at BETWEEN added_at AND added_at + INTERVAL {seconds:d} SECONDS"
        )
        .filter("is_new OR removal_is_new")
        .withColumn(
            "seconds_kept", seconds_between("added_at", "removed_at").cast("int")
        )
        .select(*QUICK_REMOVALS.columns)
    )


def _append_quick_removals(store: Store, events: DataFrame, seconds: int) -> None:
    incoming = with_day(filter_edits(events)).select(*EDIT_TIMES.columns)
    margin_days = math.ceil(seconds * MICROS_PER_SECOND / MICROS_PER_DAY)
    days = {
        day + timedelta(offset)
        for day in collect_distinct_values(incoming, "date")
        for offset in range(-margin_days, margin_days + 1)
    }
    stored = read_days(store, EDIT_TIMES, days).join(
        incoming.select(*MEMBERSHIP_KEY).distinct(), MEMBERSHIP_KEY, "left_semi"
    )
    flagged = incoming.withColumn("is_new", F.lit(True)).unionByName(
        stored.withColumn("is_new", F.lit(False))
    )
    with staging(store.spark) as stage:
        edit_times = stage(
            flagged.groupBy(*EDIT_TIMES.columns).agg(
                F.bool_and("is_new").alias("is_new")
            )
        )
        appends = {
            EDIT_TIMES: edit_times.filter("is_new").drop("is_new"),
            QUICK_REMOVALS: _find_new_quick_removals(edit_times, seconds),
        }
        run_concurrently(
            store.spark,
            [partial(store.append, table, df) for table, df in appends.items()],
        )
    for table in appends:
        store.compact(table)


def start_quick_removals(
    events: DataFrame, location: str, seconds: int = 600, interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends each distinct add/remove pair at most `seconds` apart to `QUICK_REMOVALS`."""
    update = partial(_append_quick_removals, seconds=seconds)
    return start_table_updates(events, location, QUICK_REMOVALS, update, interval)
