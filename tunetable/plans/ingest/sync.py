"""Diff successive playlist exports into add and remove events, and update the catalog, event log and rollup.

The three targets may be in different stores, which cannot commit atomically. Events are therefore committed with the
catalog in a transactional outbox and delivered from there as a numbered batch. A run that fails at any point loses no
events, and retrying it appends no duplicates.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetable.functions.times import timestamp_literal
from tunetable.operators.joins import lookup, union_all
from tunetable.operators.ordering import prepare_ordered_groups
from tunetable.operators.validation import get_accepted_records
from tunetable.plans.events import log, rollup
from tunetable.plans.events.filters import ADD, MEMBERSHIP_KEY, REMOVE
from tunetable.plans.ingest.load import Submission, ingesting
from tunetable.plans.ingest.records import is_playlist_header
from tunetable.sources.schemas import (
    EVENTS,
    FEATURE_FILES,
    PLAYLIST_FILES,
    PLAYLIST_TRACKS,
    Table,
)
from tunetable.sources.scratch import staging
from tunetable.sources.store import Store
from tunetable.sources.tables import Catalog, empty_table

OUTBOX = Table(
    "export_events", {"run_id": "bigint", "playlist_index": "int", **EVENTS.columns}
)

SYNCED_FILES = Table(
    "synced_files", {"table_name": "string", "run_id": "bigint", "file_name": "string"}
)

_SNAPSHOT_KEY = ["playlist_id", "number"]


def _extract_snapshots(submission: Submission, catalog: Catalog) -> DataFrame:
    """Return the occurrences of catalog playlists that have an item list, numbered from 1 per playlist."""
    headers = submission.exports.items.filter(
        is_playlist_header() & F.isnotnull("item_count")
    )
    matched_headers = headers.join(
        catalog.playlists.selectExpr("id AS playlist_id"), "playlist_id", "left_semi"
    )
    occurrences = matched_headers.select("playlist_id", "run_id", "playlist_index")
    return (
        prepare_ordered_groups(
            occurrences, ["playlist_id"], ["run_id", "playlist_index"], headers
        )
        .row_number("number")
        .rows
    )


def _get_snapshot_tracks(
    submission: Submission, snapshots: DataFrame, stored_memberships: DataFrame
) -> DataFrame:
    """Return each snapshot's tracks with the `added_at` of their last occurrence. Stored memberships are snapshot 0."""
    grouped_items = get_accepted_records(submission.checked[PLAYLIST_TRACKS]).groupBy(
        "run_id", "arrival.playlist_index", *MEMBERSHIP_KEY
    )
    deduplicated = grouped_items.agg(F.max_by("added_at", "position").alias("added_at"))
    exported = lookup(
        deduplicated, snapshots, ["playlist_id", "run_id", "playlist_index"]
    )
    baseline = stored_memberships.join(
        snapshots, "playlist_id", "left_semi"
    ).withColumn("number", F.lit(0))
    return union_all(
        df.select(*_SNAPSHOT_KEY, "track_id", "added_at") for df in (exported, baseline)
    )


def _build_change_events(
    snapshots: DataFrame, snapshot_tracks: DataFrame, catalog: Catalog, as_of: datetime
) -> DataFrame:
    previous_tracks = snapshot_tracks.selectExpr(
        "playlist_id", "number + 1 AS number", "track_id", "true AS was_held"
    )
    changes = snapshot_tracks.join(
        previous_tracks, [*_SNAPSHOT_KEY, "track_id"], "full"
    ).filter("added_at IS NULL OR was_held IS NULL")
    events = lookup(changes, snapshots, _SNAPSHOT_KEY)
    popularity = catalog.tracks.selectExpr("id AS track_id", "popularity")
    for lookup_df in (
        popularity,
        catalog.audio_features.select("track_id", "energy"),
        catalog.track_artists.distinct(),
    ):
        events = lookup(events, lookup_df, "track_id", "left")
    return events.fillna({"artist_id": "", "popularity": 0, "energy": 0}).withColumns(
        {
            "action": F.when(F.col("was_held"), REMOVE).otherwise(ADD),
            "added_at": F.coalesce("added_at", timestamp_literal(as_of)),
            "energy": F.col("energy").cast("float"),
            "inserted_at": timestamp_literal(as_of),
        }
    )


def _build_deletion_patch(
    snapshots: DataFrame, snapshot_tracks: DataFrame
) -> DataFrame:
    """Build a patch that deletes the memberships missing from each playlist's latest snapshot."""
    latest_snapshots = snapshots.groupBy("playlist_id").agg(
        F.max("number").alias("last")
    )
    removed = lookup(
        snapshot_tracks.groupBy(*MEMBERSHIP_KEY).agg(F.max("number").alias("seen")),
        latest_snapshots,
        "playlist_id",
    ).filter("seen < last")
    return union_all(
        [
            empty_table(removed.sparkSession, PLAYLIST_TRACKS),
            removed.withColumn("deleted", F.lit(True)),
        ]
    )


def _flush_outbox(store: Store, log_location: str, rollup_location: str) -> None:
    log.create_rollup(store.spark, log_location, rollup_location)
    if batches := store.progress(OUTBOX).get(OUTBOX.name):
        log.append_events(
            Store(store.spark, log_location),
            store.read(OUTBOX),
            OUTBOX.name,
            batches[-1][1],
        )
        rollup.add_batch(
            Store(store.spark, rollup_location),
            store.read(OUTBOX),
            OUTBOX.name,
            batches[-1][1],
        )


def sync(
    playlist_files: DataFrame,
    feature_files: DataFrame | None,
    catalog_location: str,
    log_location: str,
    rollup_location: str,
    as_of: datetime,
) -> DataFrame:
    """Incrementally ingest unsynced files and log the changes between consecutive exports of each playlist.

    A new track produces an add event at its item's `added_at`. A removed track produces a remove event at `as_of`,
    and its membership is deleted. One event is emitted for each of the track's artists.

    Returns:
        The events from the latest sync that had new files, with their source `run_id` and `playlist_index`.
    """
    spark = playlist_files.sparkSession
    _flush_outbox(Store(spark, catalog_location), log_location, rollup_location)
    store = Store(spark, catalog_location)

    def get_unsynced_files(table: Table, files: DataFrame | None) -> DataFrame:
        synced = store.read(SYNCED_FILES).filter(F.col("table_name") == table.name)
        return (
            empty_table(spark, table)
            if files is None
            else files.join(synced, ["run_id", "file_name"], "left_anti")
        )

    new_files = get_unsynced_files(PLAYLIST_FILES, playlist_files), get_unsynced_files(
        FEATURE_FILES, feature_files
    )
    if not all(df.isEmpty() for df in new_files):
        stored_memberships = store.read(PLAYLIST_TRACKS)
        with ingesting(store, *new_files, as_of) as submission, staging(spark) as stage:
            snapshots = stage(_extract_snapshots(submission, store.catalog))
            snapshot_tracks = stage(
                _get_snapshot_tracks(submission, snapshots, stored_memberships)
            )
            store.replace(
                OUTBOX,
                _build_change_events(snapshots, snapshot_tracks, store.catalog, as_of),
            )
            store.mark_applied(OUTBOX, OUTBOX.name, store.version + 1)
            store.patch(
                PLAYLIST_TRACKS, _build_deletion_patch(snapshots, snapshot_tracks)
            )
            store.append(SYNCED_FILES, submission.exports.file_names)
        _flush_outbox(store, log_location, rollup_location)
    return store.read(OUTBOX).drop("inserted_at")
