"""Playlist history and event delivery metrics derived from the event log.

Events are ordered by event time rather than arrival time. On equal timestamps, a removal takes precedence.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunetable.functions.numbers import clamp
from tunetable.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    count_distinct_days_in_month,
    timestamp_literal,
    year_month,
    seconds_between,
    utc_date,
)
from tunetable.operators.ordering import prepare_ordered_groups
from tunetable.plans.events.filters import (
    MEMBERSHIP_KEY,
    action_counts,
    additions,
    filter_edits,
    is_add,
    filter_until,
)
from tunetable.sources.schemas import EVENT_FIELDS


def get_latest_edits(events: DataFrame) -> DataFrame:
    """Return the latest add and remove timestamps per playlist and track."""
    return (
        filter_edits(events)
        .groupBy(*MEMBERSHIP_KEY)
        .agg(
            F.max(F.when(is_add(), F.col("added_at"))).alias("last_added_at"),
            F.max(F.when(~is_add(), F.col("added_at"))).alias("last_removed_at"),
        )
    )


def is_in_playlist(last_added_at: Column, last_removed_at: Column) -> Column:
    """Return whether a track is in its playlist, given its latest add and remove timestamps. Never null."""
    return F.coalesce(last_added_at > last_removed_at, last_added_at.isNotNull())


def get_contents_as_of(events: DataFrame, as_of: datetime) -> DataFrame:
    """Return each playlist's tracks at `as_of`, with zero-based positions ordered by latest add time."""
    past_events = filter_until(events, as_of)
    active_memberships = (
        get_latest_edits(past_events)
        .filter(is_in_playlist(F.col("last_added_at"), F.col("last_removed_at")))
        .drop("last_removed_at")
    )
    ordered_groups = prepare_ordered_groups(
        active_memberships,
        ["playlist_id"],
        ["last_added_at", "track_id"],
        sized_like=past_events,
    ).row_number("place")
    return ordered_groups.rows.select(
        *MEMBERSHIP_KEY,
        "last_added_at",
        (F.col("place") - 1).cast("int").alias("position"),
    )


def build_membership_intervals(events: DataFrame) -> DataFrame:
    """Build one row per membership interval of a track in a playlist, from an addition to the next removal, if any.

    An interval starts at each addition that does not directly follow another addition. It covers all events until
    the next interval starts, and its bounds are the earliest addition and the earliest removal among them.
    """
    edits = filter_edits(events).select(
        *MEMBERSHIP_KEY, F.col("added_at").alias("time"), is_add().alias("adds")
    )
    ordered_groups = (
        prepare_ordered_groups(
            edits.distinct(), MEMBERSHIP_KEY, ["time", F.desc("adds")], sized_like=edits
        )
        .previous("added_before", "adds")
        .running_sum("stay_number", F.expr("int(adds AND added_before IS NOT TRUE)"))
    )
    return (
        ordered_groups.rows.filter("stay_number > 0")
        .groupBy(*MEMBERSHIP_KEY, F.col("stay_number").cast("int").alias("stay_number"))
        .agg(
            F.min("time").alias("added_at"),
            F.min(F.when(~F.col("adds"), F.col("time"))).alias("removed_at"),
        )
        .withColumn("stay_seconds", seconds_between("added_at", "removed_at"))
    )


def compute_retention_curves(
    events: DataFrame, as_of: datetime, band_width: int = 20
) -> DataFrame:
    """Compute Kaplan-Meier survival curves of membership duration, in whole days, per popularity band.

    Intervals still open at `as_of` are right-censored at that time. An interval's popularity is the maximum among
    the add events at its start time.
    """
    past_events = filter_until(events, as_of)
    popularity_at_add = (
        additions(past_events)
        .groupBy(*MEMBERSHIP_KEY, "added_at")
        .agg(F.max("popularity").alias("popularity"))
    )
    band = (F.floor(clamp(F.col("popularity"), 0, 99) / band_width) * band_width).cast(
        "int"
    )
    duration_days = F.floor(
        seconds_between("added_at", F.coalesce("removed_at", timestamp_literal(as_of)))
        / (MICROS_PER_DAY // MICROS_PER_SECOND)
    ).cast("int")
    duration_counts = (
        build_membership_intervals(past_events)
        .join(popularity_at_add, [*MEMBERSHIP_KEY, "added_at"])
        .groupBy(band.alias("popularity_band"), duration_days.alias("days"))
        .agg(F.count("*").alias("stays"), F.count("removed_at").alias("removed"))
    )
    band_window = Window.partitionBy("popularity_band")
    return duration_counts.withColumn(
        "at_risk", F.sum("stays").over(band_window.orderBy(F.desc("days")))
    ).select(
        "popularity_band",
        "days",
        "at_risk",
        "removed",
        (F.col("stays") - F.col("removed")).alias("still_open"),
        F.product(1 - F.col("removed") / F.col("at_risk"))
        .over(band_window.orderBy("days"))
        .alias("retention"),
    )


def reconcile(events: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return the playlist-track pairs whose membership differs between the event log and the catalog."""
    catalog_memberships = memberships.select(
        *MEMBERSHIP_KEY, F.col("added_at").alias("catalog_added_at")
    )
    in_log = is_in_playlist(F.col("last_added_at"), F.col("last_removed_at"))
    in_catalog = F.isnotnull("catalog_added_at")
    last_event_at = F.greatest("last_added_at", "last_removed_at")
    mismatch_type = F.when(in_log, "missing_in_catalog").when(
        last_event_at.isNull(), "never_logged"
    )
    return (
        get_latest_edits(events)
        .join(catalog_memberships, MEMBERSHIP_KEY, "full")
        .filter(in_log != in_catalog)
        .select(
            *MEMBERSHIP_KEY,
            mismatch_type.otherwise("removed_in_log").alias("finding"),
            last_event_at.alias("last_event_at"),
            "catalog_added_at",
        )
    )


def compute_monthly_churn(events: DataFrame) -> DataFrame:
    """Compute additions, removals, cumulative net growth and active days per playlist and month."""
    monthly_counts = (
        filter_edits(events)
        .withColumn("date", utc_date("added_at"))
        .groupBy("playlist_id", year_month("date").alias("month"))
        .agg(
            *action_counts(), count_distinct_days_in_month("date").alias("active_days")
        )
    )
    net_change = F.col("additions") - F.col("removals")
    return monthly_counts.select(
        "playlist_id",
        "month",
        "additions",
        "removals",
        net_change.alias("net_change"),
        F.sum(net_change)
        .over(Window.partitionBy("playlist_id").orderBy("month"))
        .alias("running_net"),
        F.try_divide("removals", "additions").alias("removal_ratio"),
        "active_days",
    )


def build_delivery_report(
    events: DataFrame, late_after_seconds: int = 3600
) -> DataFrame:
    """Count late events, duplicate events and affected rollup rows of earlier days, per arrival date."""
    arrivals = events.withColumns(
        {"arrival_date": utc_date("inserted_at"), "date": utc_date("added_at")}
    )
    delay_seconds = seconds_between("added_at", "inserted_at")
    affected_date = F.when(
        is_add() & (F.col("date") < F.col("arrival_date")), F.col("date")
    )
    totals = arrivals.groupBy("arrival_date").agg(
        F.count("*").alias("events"),
        F.count_if(delay_seconds > late_after_seconds).alias("late_events"),
        F.max(delay_seconds).alias("max_delay_seconds"),
        F.count_distinct(
            affected_date, F.when(affected_date.isNotNull(), F.col("artist_id"))
        ).alias("reopened"),
    )
    deduplicated_counts = (
        arrivals.groupBy(*EVENT_FIELDS)
        .agg(F.min("arrival_date").alias("arrival_date"))
        .groupBy("arrival_date")
        .agg(F.count("*").alias("originals"))
    )
    return totals.join(deduplicated_counts, "arrival_date", "left").selectExpr(
        "arrival_date",
        "events",
        "late_events",
        "max_delay_seconds",
        "events - coalesce(originals, 0) AS repeated_events",
        "reopened AS reopened_rollup_rows",
    )
