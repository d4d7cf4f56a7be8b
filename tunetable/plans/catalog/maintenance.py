"""Catalog maintenance jobs that run outside ingestion. Each job publishes all the tables it modifies together."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetable.functions.times import timestamp_literal
from tunetable.operators.joins import Ids, lookup, filter_by_ids
from tunetable.operators.ordering import prepare_ordered_groups
from tunetable.operators.upsert import changes
from tunetable.operators.validation import (
    get_accepted_records,
    validate_foreign_keys,
    validate_values,
    get_rejected_records,
    set_aside,
)
from tunetable.session import run_concurrently
from tunetable.sources.schemas import (
    ALBUMS,
    CATALOG_TABLES,
    PLAYLIST_TRACKS,
    PLAYLISTS,
    TRACKS,
    Table,
)
from tunetable.sources.scratch import materialize, staging
from tunetable.sources.store import Store
from tunetable.sources.tables import Catalog

REJECTED_REQUESTS = Table(
    "rejected_requests",
    {
        "request_id": "bigint",
        "table_name": "string",
        "problem": "string",
        "fields": "string",
        "record": "string",
    },
)


def _publish(store: Store, tables: Mapping[Table, DataFrame]) -> None:
    with store.publishing():
        run_concurrently(
            store.spark,
            [partial(store.replace, table, df) for table, df in tables.items()],
        )


def _get_existing_ids(store: Store, table: Table, ids: Ids) -> DataFrame:
    """Return the `ids` that exist in the table. None matches no rows, since the result is used for deletes."""
    return filter_by_ids(store.read(table), "id", [] if ids is None else ids).select(
        "id"
    )


def import_catalog(store: Store, catalog: Catalog) -> None:
    """Overwrite the store's seven tables with a copy of another catalog, writing files sorted by key."""
    _publish(
        store,
        {table: catalog.read(table).select(*table.columns) for table in CATALOG_TABLES},
    )


def validate_requests(catalog: Catalog, table: Table, requests: DataFrame) -> DataFrame:
    """Validate requests for `upsert_rows`, adding `problem` and `fields` columns that explain any rejection."""
    missing_columns = {
        name: F.lit(None).cast(table.columns[name])
        for name in table.values
        if name not in requests.columns
    }
    parents = {column: catalog.read(parent) for column, parent in table.links.items()}
    return validate_foreign_keys(
        validate_values(table, requests.withColumns(missing_columns)), parents
    )


def upsert_rows(
    store: Store, table: Table, requests: DataFrame, as_of: datetime
) -> None:
    """Upsert rows into a catalog table. For each key, the highest `request_id` takes precedence.

    Requests that fail value or foreign key validation are appended to `REJECTED_REQUESTS`.

    Args:
        requests: Rows with a bigint `request_id` and the table's columns, typed or as strings. A missing or null
            optional column keeps its stored value, except in playlist memberships, where the whole row is replaced.
        as_of: The timestamp for audit columns.
    """
    with store.publishing(), staging(store.spark) as stage:
        validated = stage(validate_requests(store.catalog, table, requests))
        rejected = get_rejected_records(validated).withColumn(
            "table_name", F.lit(table.name)
        )
        set_aside(store, REJECTED_REQUESTS, rejected, "request_id")
        store.patch(
            table,
            changes(
                table,
                store.read(table),
                get_accepted_records(validated),
                "request_id",
                as_of,
            ),
        )


def extract_additions(requests: DataFrame) -> DataFrame:
    """Select the `add_track` requests, in the schema that `add_tracks` expects."""
    return requests.filter("op = 'add_track'").selectExpr(
        "request_id",
        "target_id AS playlist_id",
        "track_id",
        "position",
        "added_by",
        "added_at",
    )


def fill_added_at(additions: DataFrame, as_of: datetime) -> DataFrame:
    """Fill null `added_at` values with `as_of`."""
    return additions.withColumn(
        "added_at", F.coalesce("added_at", timestamp_literal(as_of))
    )


def add_tracks(store: Store, additions: DataFrame, as_of: datetime) -> None:
    """Add or reposition playlist tracks without shifting other tracks; see `upsert_rows`.

    Args:
        additions: Rows with `request_id`, `playlist_id`, `track_id`, `position`, `added_by` and `added_at`.
        as_of: The timestamp for new rows, and the default for a null `added_at`.
    """
    upsert_rows(store, PLAYLIST_TRACKS, fill_added_at(additions, as_of), as_of)


def delete(store: Store, playlist_ids: Ids = None, track_ids: Ids = None) -> None:
    """Delete playlists and tracks, cascading to the memberships, features and credits that reference them.

    Ids that do not exist in the parent table are ignored, even if orphaned rows reference them.
    """
    remaining_by_table: dict[Table, DataFrame] = {}
    for parent, ids in {PLAYLISTS: playlist_ids, TRACKS: track_ids}.items():
        if ids is None:
            continue
        ids_to_delete = _get_existing_ids(store, parent, ids)
        children = [
            (table, name)
            for table in CATALOG_TABLES
            for name, target in table.links.items()
            if target is parent
        ]
        for table, column in [(parent, "id"), *children]:
            df = (
                remaining_by_table[table]
                if table in remaining_by_table
                else store.read(table)
            )
            remaining_by_table[table] = lookup(
                df, ids_to_delete.toDF(column), column, "left_anti"
            ).select(*table.columns)
    _publish(store, remaining_by_table)


def delete_albums(store: Store, album_ids: Ids) -> DataFrame:
    """Delete albums and set `album_id` to null on their tracks, leaving `updated_at` unchanged.

    Returns:
        The tracks as written, with `detached` true where the album was deleted.
    """
    ids_to_delete = _get_existing_ids(store, ALBUMS, album_ids)
    tracks = (
        lookup(
            store.read(TRACKS),
            ids_to_delete.selectExpr("id AS album_id", "true AS detached"),
            "album_id",
            "left",
        )
        .fillna(False, ["detached"])
        .withColumn("album_id", F.when(~F.col("detached"), F.col("album_id")))
        .select(*TRACKS.columns, "detached")
    )
    _publish(
        store,
        {
            ALBUMS: store.read(ALBUMS).join(ids_to_delete, "id", "left_anti"),
            TRACKS: tracks,
        },
    )
    return tracks


def renumber_positions(store: Store) -> DataFrame:
    """Renumber each playlist's tracks consecutively from 0, ordered by stored position, `added_at` and track id.

    Returns:
        The old and new position of every membership, with a `changed` flag.
    """
    memberships = store.read(PLAYLIST_TRACKS).withColumnRenamed(
        "position", "old_position"
    )
    numbered = prepare_ordered_groups(
        memberships, ["playlist_id"], ["old_position", "added_at", "track_id"]
    ).row_number("place")
    renumbered = materialize(
        numbered.rows.withColumn("position", (F.col("place") - 1).cast("int"))
    )
    _publish(store, {PLAYLIST_TRACKS: renumbered})
    changed_expr = "position != old_position AS changed"
    return renumbered.selectExpr(
        *PLAYLIST_TRACKS.key, "old_position", "position", changed_expr
    )
