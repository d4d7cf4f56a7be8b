"""Catalog repair jobs: quarantine rows that violate constraints and merge duplicate track releases."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetable.functions.text import to_json_object
from tunetable.operators.graph import connected_components
from tunetable.operators.joins import lookup, union_all
from tunetable.operators.ordering import first_per_group, prepare_ordered_groups
from tunetable.plans.catalog.quality import violates_limits, has_missing_value
from tunetable.session import run_concurrently
from tunetable.sources.schemas import (
    CATALOG_TABLES,
    PLAYLIST_TRACKS,
    Table,
    iter_dependency_levels,
)
from tunetable.sources.scratch import materialize, staging
from tunetable.sources.store import Store
from tunetable.sources.tables import Catalog

REPAIR_QUARANTINE = Table(
    "repair_quarantine",
    {
        "table_name": "string",
        "record_id": "string",
        "other_id": "string",
        "reason": "string",
        "record": "string",
    },
)

MERGED_TRACKS = Table(
    "merged_tracks", {"track_id": "string", "survivor_id": "string"}, key=("track_id",)
)

DETACHED = "detached"


def _diagnose_rows(store: Store, table: Table) -> DataFrame:
    """Return the table's distinct rows with a `copies` count and the `reason` to remove or detach them, if any."""
    df = store.read(table)
    if table.values:
        df = df.withColumn("copies", F.lit(1))
    else:
        df = df.groupBy(*table.key).agg(F.count("*").alias("copies"))
    reason = F.when(has_missing_value(table), "required").when(
        violates_limits(table), "limits"
    )
    for column, parent in table.links.items():
        found_column = f"{column}_found"
        df = lookup(
            df,
            store.read(parent).selectExpr(f"id AS {column}", f"true AS {found_column}"),
            column,
            "left",
        )
        reason = reason.when(
            F.isnotnull(column) & F.isnull(found_column),
            "orphan" if column in table.key else DETACHED,
        )
    return df.select(*table.columns, "copies", reason.alias("reason"))


def _build_quarantine_rows(table: Table, diagnosed: DataFrame) -> DataFrame:
    record_id = "id" if "id" in table.key else "track_id"
    other_id = next(
        (F.col(name) for name in table.key if name != record_id),
        F.lit(None).cast("string"),
    )
    affected_count = F.col("copies") - F.isnull("reason").cast("int")
    return (
        diagnosed.filter(affected_count > 0)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), affected_count)))
        .fillna("repeat", ["reason"])
        .select(
            F.lit(table.name),
            record_id,
            other_id,
            "reason",
            to_json_object(*table.columns),
        )
        .toDF(*REPAIR_QUARANTINE.columns)
    )


def repair(store: Store) -> DataFrame:
    """Repair constraint violations, and publish the catalog tables and the quarantine table together.

    A row is removed if it lacks a `required` value, violates its `limits`, is an `orphan` (its parent is missing or
    removed), or duplicates an artist credit (`repeat`). A track whose album is missing is kept with a null
    `album_id` and reported as `detached`.

    Returns:
        The rows this run appended to `REPAIR_QUARANTINE`: one per affected row, with the original row as JSON.
    """
    with store.publishing(), staging(store.spark) as stage:

        def repair_table(table: Table) -> DataFrame:
            diagnosed = stage(_diagnose_rows(store, table))
            foreign_key_updates = {
                name: F.when(F.isnull("reason"), F.col(name))
                for name in table.links
                if name not in table.key
            }
            retained = diagnosed.filter(
                F.isnull("reason") | (F.col("reason") == DETACHED)
            )
            store.replace(table, retained.withColumns(foreign_key_updates))
            return _build_quarantine_rows(table, diagnosed)

        quarantine_dfs = []
        for dependency_level in iter_dependency_levels(CATALOG_TABLES):
            quarantine_dfs += run_concurrently(
                store.spark,
                [partial(repair_table, table) for table in dependency_level],
            )
        quarantined = materialize(union_all(quarantine_dfs))
        store.append(REPAIR_QUARANTINE, quarantined)
    return quarantined


def survivors(catalog: Catalog, tolerance_ms: int = 2000) -> DataFrame:
    """Map each duplicate `track_id` to its `survivor_id`: the most popular release, with ties broken by smallest id.

    Duplicates are grouped by the connected components of the pairs in `quality.find_duplicate_releases`. Linking
    tracks adjacent in duration within each title and artist gives the same components without generating all pairs.
    """
    track_artists = catalog.track_artists.distinct().withColumnRenamed("track_id", "id")
    releases = track_artists.join(catalog.tracks, "id").selectExpr(
        "lower(name) AS title", "artist_id", "struct(duration_ms, id) AS own"
    )
    with_previous = (
        prepare_ordered_groups(materialize(releases), ["title", "artist_id"], ["own"])
        .previous("shorter", "own")
        .rows
    )
    within_tolerance = with_previous.filter(
        F.try_subtract("own.duration_ms", "shorter.duration_ms") <= tolerance_ms
    )
    components = connected_components(
        within_tolerance.selectExpr("own.id AS a", "shorter.id AS b")
    )
    component_tracks = materialize(
        components.join(catalog.tracks.selectExpr("id AS node", "popularity"), "node")
    )
    preferred_tracks = first_per_group(
        component_tracks, ["component"], [F.desc_nulls_last("popularity"), "node"]
    )
    survivor_mapping = lookup(
        component_tracks,
        preferred_tracks.selectExpr("component", "node AS survivor_id"),
        "component",
    )
    return survivor_mapping.filter("node != survivor_id").selectExpr(
        "node AS track_id", "survivor_id"
    )


def merge_releases(store: Store, tolerance_ms: int = 2000) -> DataFrame:
    """Remap playlist tracks to their `survivors` and publish the mapping as `MERGED_TRACKS`. No other table changes.

    Resulting duplicates within a playlist are deduplicated by keeping the row with the highest position, then the
    latest `added_at`, then the smallest original track id.

    Returns:
        The memberships as written, each with its `old_track_id` and its source row count in `merged_rows`.
    """
    with store.publishing():
        store.replace(MERGED_TRACKS, survivors(store.catalog, tolerance_ms))
        with_survivor_id = store.read(PLAYLIST_TRACKS).join(
            store.read(MERGED_TRACKS), "track_id", "left"
        )
        row_struct = F.expr(
            "struct(added_at, added_by, position, created_at, track_id AS old_track_id)"
        )
        precedence = F.expr(
            "struct(-bigint(position), -unix_micros(added_at), track_id)"
        )
        merged = with_survivor_id.groupBy(
            "playlist_id", F.coalesce("survivor_id", "track_id").alias("track_id")
        ).agg(
            F.min_by(row_struct, precedence).alias("row"),
            F.count("*").alias("merged_rows"),
        )
        memberships = materialize(
            merged.select(*PLAYLIST_TRACKS.key, "row.*", "merged_rows")
        )
        store.replace(PLAYLIST_TRACKS, memberships)
    return memberships
