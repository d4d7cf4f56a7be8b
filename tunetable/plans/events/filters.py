"""Event filters shared by the analytics queries. They support both batch and streaming DataFrames."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetable.functions.times import to_utc, timestamp_literal, month_number

ADD = "add"
REMOVE = "remove"

MEMBERSHIP_KEY = ["playlist_id", "track_id"]


def is_add() -> Column:
    """Return a predicate that matches add events."""
    return F.col("action") == ADD


def has_energy() -> Column:
    """Return a predicate that matches events with known energy.

    Producers send 0 or less for unknown values. NaN is excluded explicitly because Spark orders it above every number.
    """
    return (F.col("energy") > 0) & ~F.isnan("energy")


def action_counts() -> list[Column]:
    """Return the aggregate expressions for the `additions` and `removals` counts."""
    return [
        F.count_if(is_add()).alias("additions"),
        F.count_if(F.col("action") == REMOVE).alias("removals"),
    ]


def additions(events: DataFrame) -> DataFrame:
    """Return the add events. Removals are ignored and do not cancel additions."""
    return events.filter(is_add())


def filter_additions_with_energy(events: DataFrame) -> DataFrame:
    """Return the add events with known energy."""
    return additions(events).filter(has_energy())


def filter_edits(events: DataFrame) -> DataFrame:
    """Return the add and remove events."""
    return events.filter(F.col("action").isin(ADD, REMOVE))


def filter_since(events: DataFrame, start_time: datetime) -> DataFrame:
    """Return the events at or after `start_time`, pruning earlier partitions if the log is partitioned by month."""
    if "month" in events.columns:
        events = events.filter(F.col("month") >= month_number(to_utc(start_time)))
    return events.filter(F.col("added_at") >= timestamp_literal(start_time))


def filter_until(events: DataFrame, end_time: datetime) -> DataFrame:
    """Return the events at or before `end_time`, pruning later partitions if the log is partitioned by month."""
    if "month" in events.columns:
        events = events.filter(F.col("month") <= month_number(to_utc(end_time)))
    return events.filter(F.col("added_at") <= timestamp_literal(end_time))


def filter_trailing_days(
    events: DataFrame, as_of: datetime, days: int | None
) -> DataFrame:
    """Return the events since `days` * 24 hours before `as_of`, or all if `days` is None. There is no upper bound."""
    return (
        events
        if days is None
        else filter_since(events, to_utc(as_of) - timedelta(days=days))
    )
