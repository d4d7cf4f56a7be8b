"""Streaming playlist metrics: current sizes and edit sessions.

Both depend on arbitrarily old events, so their state is stored in Parquet tables rather than Spark's operator state.
"""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tunetable.functions.times import MICROS_PER_SECOND, time_bucket, week_start
from tunetable.operators.joins import union_all
from tunetable.plans.events.filters import MEMBERSHIP_KEY, action_counts, filter_edits
from tunetable.plans.events.history import is_in_playlist, get_latest_edits
from tunetable.session import run_concurrently
from tunetable.sources.schemas import Table
from tunetable.sources.scratch import staging
from tunetable.sources.store import Store
from tunetable.streaming.sinks import (
    collect_distinct_values,
    filter_by_keys,
    start_table_updates,
)

# Number of hash partitions for playlists. It must stay the same for the lifetime of an output location.
NUM_BUCKETS = 16

# The latest edits per (playlist, track) pair in each batch. Rows for the same pair are merged on read.
PAIR_EDITS = Table(
    "pair_edits",
    {
        "playlist_id": "string",
        "track_id": "string",
        "last_added_at": "timestamp",
        "last_removed_at": "timestamp",
        "bucket": "int",
    },
    partition="bucket",
    order=tuple(MEMBERSHIP_KEY),
)

PLAYLIST_SIZES = Table(
    "playlist_sizes",
    {
        "playlist_id": "string",
        "current_tracks": "bigint",
        "removed_tracks": "bigint",
        "last_event_at": "timestamp",
        "bucket": "int",
    },
    key=("playlist_id",),
    partition="bucket",
)

# Sessions are partitioned by end week, with this sentinel date for the few that last over a week. An event can
# therefore only affect sessions in the neighboring weeks or in this partition.
LONG_SESSION_PARTITION = date(9999, 12, 31)

EDIT_SESSIONS = Table(
    "edit_sessions",
    {
        "playlist_id": "string",
        "session_start": "timestamp",
        "session_end": "timestamp",
        "additions": "bigint",
        "removals": "bigint",
        "end_week": "date",
    },
    key=("playlist_id", "session_start"),
    partition="end_week",
)


def _merge_edits(pair_edits: DataFrame) -> DataFrame:
    max_exprs = [
        F.max(name).alias(name)
        for name in ("last_added_at", "last_removed_at", "bucket")
    ]
    return pair_edits.groupBy(*MEMBERSHIP_KEY).agg(*max_exprs)


def _compute_size_deltas(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Compute the change in playlist track counts for each (playlist, track) pair edited in the batch."""
    previous_edits = _merge_edits(
        filter_by_keys(stored, incoming, MEMBERSHIP_KEY)
    ).selectExpr(
        *MEMBERSHIP_KEY,
        "last_added_at AS added_before",
        "last_removed_at AS removed_before",
        "true AS known",
    )
    was_present = is_in_playlist(F.col("added_before"), F.col("removed_before"))
    is_present = is_in_playlist(
        F.greatest("added_before", "last_added_at"),
        F.greatest("removed_before", "last_removed_at"),
    )
    size_delta = is_present.cast("bigint") - was_present.cast("bigint")
    return incoming.join(previous_edits, MEMBERSHIP_KEY, "left").select(
        "playlist_id",
        size_delta.alias("current_tracks"),
        (F.isnull("known").cast("bigint") - size_delta).alias("removed_tracks"),
        F.greatest("last_added_at", "last_removed_at").alias("last_event_at"),
        "bucket",
    )


def _update_sizes(store: Store, events: DataFrame) -> None:
    with staging(store.spark) as stage:
        incoming = stage(
            get_latest_edits(events).withColumn(
                "bucket", F.pmod(F.hash("playlist_id"), F.lit(NUM_BUCKETS))
            )
        )
        buckets = collect_distinct_values(incoming, "bucket")
        sizes = (
            filter_by_keys(
                store.read(PLAYLIST_SIZES, buckets), incoming, ["playlist_id"]
            )
            .unionByName(
                _compute_size_deltas(incoming, store.read(PAIR_EDITS, buckets))
            )
            .groupBy("playlist_id", "bucket")
            .agg(
                F.sum("current_tracks").alias("current_tracks"),
                F.sum("removed_tracks").alias("removed_tracks"),
                F.max("last_event_at").alias("last_event_at"),
            )
        )
        write_sizes = partial(store.patch, PLAYLIST_SIZES, sizes)
        run_concurrently(
            store.spark, [write_sizes, partial(store.append, PAIR_EDITS, incoming)]
        )
    store.compact(PAIR_EDITS, _merge_edits)


def start_playlist_sizes(
    events: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains each playlist's current and removed track counts in `PLAYLIST_SIZES`.

    A track's state is set by its latest event in event time, and removals win ties. Counts are updated
    incrementally from the tracks edited in each batch, so one edit to a large playlist does not trigger a recount.
    """
    return start_table_updates(
        events, location, PLAYLIST_SIZES, _update_sizes, interval
    )


def _sessionize(spans: DataFrame, gap: Column) -> DataFrame:
    """Assign each time span a per-playlist `session` number, starting a new one after inactivity longer than `gap`."""
    playlist_window = Window.partitionBy("playlist_id").orderBy(
        "session_start", "session_end"
    )
    max_previous_end = F.max("session_end").over(
        playlist_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("session_start") > max_previous_end + gap
    return spans.withColumn("opens", is_new_session).withColumn(
        "session", F.count_if("opens").over(playlist_window)
    )


def _update_sessions(store: Store, events: DataFrame, gap_seconds: int) -> None:
    gap = F.expr(f"INTERVAL {gap_seconds:d} SECONDS")
    # Events in the same gap-sized time bucket share a session, so pre-aggregate to a few rows per playlist per day.
    slots = (
        filter_edits(events)
        .groupBy(
            "playlist_id",
            time_bucket("added_at", gap_seconds * MICROS_PER_SECOND).alias("slot"),
        )
        .agg(
            F.min("added_at").alias("session_start"),
            F.max("added_at").alias("session_end"),
            *action_counts(),
        )
    )
    with staging(store.spark) as stage:
        incoming = stage(slots)
        one_week = F.lit(timedelta(weeks=1))
        first_week = week_start(F.col("session_start") - gap)
        last_week = week_start(F.col("session_end") + gap + one_week)
        candidate_week = F.explode(
            F.sequence(first_week, last_week, F.expr("INTERVAL 7 DAYS"))
        ).alias("week")
        weeks = collect_distinct_values(incoming.select(candidate_week), "week")
        stored = filter_by_keys(
            store.read(EDIT_SESSIONS, [*weeks, LONG_SESSION_PARTITION]),
            incoming,
            ["playlist_id"],
        )
        is_affected = (
            F.count("slot").over(Window.partitionBy("playlist_id", "session")) > 0
        )
        spans = _sessionize(union_all([incoming, stored]), gap)
        affected_spans = stage(
            spans.withColumn("touched", is_affected).filter("touched")
        )

        start = F.min("session_start")
        end = F.max("session_end")
        sessions = affected_spans.groupBy("playlist_id", "session").agg(
            start.alias("session_start"),
            end.alias("session_end"),
            F.sum("additions").alias("additions"),
            F.sum("removals").alias("removals"),
            F.when(end > start + one_week, LONG_SESSION_PARTITION)
            .otherwise(week_start(end))
            .alias("end_week"),
            F.lit(False).alias("deleted"),
        )
        superseded = affected_spans.filter("slot IS NULL").join(
            sessions, list(EDIT_SESSIONS.key), "left_anti"
        )
        store.patch(
            EDIT_SESSIONS,
            union_all([sessions, superseded.withColumn("deleted", F.lit(True))]),
        )


def start_edit_sessions(
    events: DataFrame,
    location: str,
    gap_seconds: int = 1800,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that sessionizes playlist edits into `EDIT_SESSIONS`, splitting on gaps over `gap_seconds`.

    Open sessions are included. A late event may extend a session or merge two, and the result replaces the originals.
    """
    if gap_seconds < 1:
        raise ValueError(f"gap_seconds must be at least 1, not {gap_seconds}")
    update = partial(_update_sessions, gap_seconds=gap_seconds)
    return start_table_updates(events, location, EDIT_SESSIONS, update, interval)
