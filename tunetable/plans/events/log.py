"""Event log ingestion: validate the raw feed, append to monthly partitions, and derive events from the catalog."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetable.functions.numbers import parse_digits, parse_float
from tunetable.functions.text import to_json_object
from tunetable.functions.times import year_month, parse_event_time, utc_date
from tunetable.operators.joins import lookup
from tunetable.operators.validation import INVALID, MISSING
from tunetable.plans.catalog.tracks import with_features
from tunetable.plans.events import rollup
from tunetable.plans.events.filters import ADD, REMOVE
from tunetable.session import run_concurrently
from tunetable.sources.schemas import EVENT_FEED, EVENT_FIELDS, EVENT_LOG, Table
from tunetable.sources.store import Store
from tunetable.sources.tables import Catalog

# An event's popularity is an unsigned 16-bit integer.
MAX_POPULARITY = 65535

FEED_QUARANTINE = Table(
    "event_quarantine",
    {
        "line_id": "bigint",
        "field": "string",
        "problem": "string",
        "raw_value": "string",
        "record": "string",
    },
    key=("line_id", "field"),
)


def with_month(events: DataFrame) -> DataFrame:
    """Add the `month` partition column, derived from event time rather than arrival time."""
    return events.withColumn("month", year_month(utc_date("added_at")))


def _with_typed_event(feed: DataFrame) -> DataFrame:
    """Add an `event` struct of parsed fields, with null for any invalid value."""
    fields = {name: F.col(name) for name in EVENT_FIELDS}
    fields |= {
        "added_at": parse_event_time(fields["added_at"]),
        "action": F.when(fields["action"].isin(ADD, REMOVE), fields["action"]),
        "popularity": parse_digits(fields["popularity"], MAX_POPULARITY),
        "energy": parse_float(fields["energy"]),
    }
    return feed.withColumn(
        "event", F.struct(*[value.alias(name) for name, value in fields.items()])
    )


def get_valid_events(feed: DataFrame) -> DataFrame:
    """Parse the feed and return the rows in which all seven event fields are valid. Values are not trimmed."""
    return (
        _with_typed_event(feed)
        .select("event.*", "inserted_at")
        .dropna(subset=list(EVENT_FIELDS))
    )


def get_feed_rejects(feed: DataFrame) -> DataFrame:
    """Return one row per missing or invalid field, with the full feed row as JSON in `record`."""
    error_exprs = [
        f"if(event.{name} IS NULL, named_struct('field', '{name}', 'raw_value', {name}), NULL)"
        for name in EVENT_FIELDS
    ]
    field_errors = _with_typed_event(feed).selectExpr(
        *EVENT_FEED.columns, f"inline(array_compact(array({', '.join(error_exprs)})))"
    )
    return field_errors.select(
        "line_id",
        "field",
        F.when(F.isnull("raw_value"), MISSING).otherwise(INVALID).alias("problem"),
        "raw_value",
        to_json_object(*EVENT_FEED.columns).alias("record"),
    )


def append_events(store: Store, events: DataFrame, source: str, batch: int) -> None:
    """Append typed events to the log as new files. Duplicates are kept because the log has no primary key.

    Each source numbers its batches and may send them in any order. Batches that are already committed are skipped,
    so the write is idempotent and a job can be retried after failing at any point.
    """
    if store.has_applied(EVENT_LOG, source, batch):
        return
    with store.publishing():
        store.append(EVENT_LOG, with_month(events))
        store.mark_applied(EVENT_LOG, source, batch)


def write_feed(store: Store, feed: DataFrame) -> None:
    """Append valid feed rows to the log and invalid ones to the quarantine table, without committing."""
    rows_by_table = {
        EVENT_LOG: with_month(get_valid_events(feed)),
        FEED_QUARANTINE: get_feed_rejects(feed),
    }
    run_concurrently(
        store.spark,
        [partial(store.append, table, df) for table, df in rows_by_table.items()],
    )


def append_feed(store: Store, feed: DataFrame, source: str, batch: int) -> None:
    """Append raw feed rows idempotently, like `append_events`. Invalid rows are quarantined in the same commit."""
    if store.has_applied(EVENT_LOG, source, batch):
        return
    with store.publishing():
        write_feed(store, feed)
        store.mark_applied(EVENT_LOG, source, batch)


def compact(store: Store) -> None:
    """Compact small files in the log's monthly partitions and the quarantine table. Appends never trigger this."""
    with store.publishing():
        store.compact(EVENT_LOG)
        store.compact(FEED_QUARANTINE)


def insert_feed(
    feed: DataFrame, log_location: str, rollup_location: str, source: str, batch: int
) -> None:
    """Ingest a feed batch into the log with `append_feed`, then into the daily rollup.

    The log and the rollup track applied batches separately, so retrying a job that failed between the two writes
    performs only the missing one. The two tables may share a location.
    """
    spark = feed.sparkSession
    create_rollup(spark, log_location, rollup_location)
    append_feed(Store(spark, log_location), feed, source, batch)
    rollup.add_batch(
        Store(spark, rollup_location), get_valid_events(feed), source, batch
    )


def create_rollup(spark: SparkSession, log_location: str, rollup_location: str) -> None:
    """Backfill the rollup from the stored log if the rollup does not exist yet."""
    rollup_store = Store(spark, rollup_location)
    if not rollup_store.has(rollup.ROLLUP):
        log_store = Store(spark, log_location)
        rollup.backfill(
            rollup_store, log_store.read(EVENT_LOG), log_store.progress(EVENT_LOG)
        )


def build_catalog_events(catalog: Catalog) -> DataFrame:
    """Convert catalog memberships to add events, one per credited artist, using the log's sentinel values for nulls."""
    track_artists = catalog.track_artists.withColumnRenamed("track_id", "id").distinct()
    tracks = (
        with_features(catalog.tracks, catalog)
        .join(track_artists, "id", "left")
        .withColumnRenamed("id", "track_id")
    )
    return lookup(
        catalog.playlist_tracks.drop("created_at"), tracks, "track_id"
    ).selectExpr(
        "playlist_id",
        "track_id",
        "coalesce(artist_id, '') AS artist_id",
        "added_at",
        f"'{ADD}' AS action",
        "coalesce(popularity, 0) AS popularity",
        "CAST(coalesce(energy, 0) AS float) AS energy",
    )
