"""Queries that inspect export files without modifying the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetable.functions.text import empty_to_null, is_filled, trim_name
from tunetable.functions.times import timestamp_literal, parse_export_time
from tunetable.operators.joins import lookup, union_all
from tunetable.operators.validation import (
    get_accepted_records,
    validate_values,
    get_rejected_records,
)
from tunetable.plans.ingest.records import (
    OCCURRENCE_ORDER,
    NESTED_ENTITIES,
    Exports,
    is_membership,
    is_playlist_header,
    item_credits,
)
from tunetable.sources.schemas import AUDIO_FEATURES, CATALOG_TABLES, TRACK_ARTISTS
from tunetable.sources.scratch import materialize

# Tables whose records appear directly in an export; artist credits are derived from tracks.
EXPORTED_TABLES = tuple(table for table in CATALOG_TABLES if table is not TRACK_ARTISTS)

STAGES = ("read", *(table.name for table in EXPORTED_TABLES))


def build_item_history(exports: Exports) -> DataFrame:
    """Return one row per playlist item, with its position in the file and a normalized timestamp, without validation."""
    items = exports.items.filter("position IS NOT NULL").withColumn(
        "time", parse_export_time(F.col("added_at"))
    )
    return items.select(
        "run_id",
        "playlist_index",
        "position",
        "playlist_id",
        F.col("track.id").alias("track_id"),
        trim_name("track.name").alias("track_name"),
        F.col("track.album.id").alias("album_id"),
        F.array_distinct(F.filter(item_credits().getField("id"), is_filled)).alias(
            "artist_ids"
        ),
        F.coalesce("time", timestamp_literal(exports.as_of)).alias("added_at"),
        F.col("time").isNull().alias("time_defaulted"),
        empty_to_null("added_by").alias("added_by"),
    )


def resolve_duplicate_records(exports: Exports) -> DataFrame:
    """Locate the retained (first) occurrence of each artist, album and track per file, and count its duplicates."""
    return union_all(
        exports.copies(table)
        .groupBy("run_id", F.lit(table.name).alias("table_name"), "id")
        .agg(
            F.min(F.struct(*OCCURRENCE_ORDER)).alias("first"),
            (F.count("*") - 1).alias("ignored_copies"),
        )
        for table in NESTED_ENTITIES
    ).select(
        "run_id",
        "table_name",
        "id",
        "first.playlist_index",
        "first.position",
        "ignored_copies",
    )


def compute_run_statistics(exports: Exports) -> DataFrame:
    """For each playlist file, return the JSON shapes of its run's files and the record counts submitted per table.

    Each group is one file, originally read as a single row, so the collected ID sets are smaller than that input row.
    """
    artist_ids = F.array_distinct(
        F.flatten(F.collect_set(item_credits().getField("id")))
    )
    playlist_stats = exports.items.groupBy(
        "run_id", F.col("shape").alias("playlist_shape")
    ).agg(
        F.size(F.filter(artist_ids, is_filled)).alias("artists"),
        F.size(F.collect_set(empty_to_null("track.album.id"))).alias("albums"),
        F.size(F.collect_set(empty_to_null("track.id"))).alias("tracks"),
        F.count_if(is_playlist_header()).alias("playlists"),
        F.count_if(is_membership()).alias("playlist_tracks"),
    )
    feature_stats = exports.features.groupBy(
        "run_id", F.col("shape").alias("feature_shape")
    ).agg(F.count_if(is_filled("id")).alias("audio_features"))
    counts = [
        F.coalesce(table.name, F.lit(0)).cast("bigint").alias(table.name)
        for table in EXPORTED_TABLES
    ]
    return playlist_stats.join(feature_stats, "run_id", "left").select(
        "run_id", "playlist_shape", "feature_shape", *counts
    )


def check_strict_ingest(exports: Exports, stored_tracks: DataFrame) -> DataFrame:
    """For each playlist file, report whether its run alone would pass a strict ingest, or its first failing stage.

    The exports are scanned once per stage, so materialize them first with `Exports.staged`.
    """
    features = validate_values(AUDIO_FEATURES, exports.audio_features())
    exported_tracks = exports.items.select(
        "run_id", F.col("track.id").alias("track_id")
    )
    orphaned_features = (
        get_accepted_records(features)
        .join(exported_tracks, ["run_id", "track_id"], "left_anti")
        .join(
            stored_tracks.select(F.col("id").alias("track_id")), "track_id", "left_anti"
        )
    )
    stage_errors = [
        ("read", exports.malformed_files()),
        *[
            (
                table.name,
                get_rejected_records(validate_values(table, exports.records(table))),
            )
            for table in EXPORTED_TABLES[:-1]
        ],
        (AUDIO_FEATURES.name, get_rejected_records(features)),
        (AUDIO_FEATURES.name, orphaned_features),
    ]
    error_counts = (
        union_all(
            errors.select("run_id", F.lit(STAGES.index(stage)).alias("stage"))
            for stage, errors in stage_errors
        )
        .groupBy("run_id", "stage")
        .count()
    )
    failures = error_counts.groupBy("run_id").agg(
        F.min("stage").alias("stage"), F.min_by("count", "stage").alias("count")
    )
    runs = exports.items.select("run_id").distinct()
    return runs.join(failures, "run_id", "left").select(
        "run_id",
        F.col("stage").isNotNull().cast("int").alias("exit_code"),
        F.get(F.lit(list(STAGES)), "stage").alias("failed_stage"),
        F.coalesce("count", F.lit(0)).alias("bad_records"),
    )


def diff_snapshots(exports: Exports, memberships: DataFrame) -> DataFrame:
    """Return the tracks added, removed or moved in each playlist's latest export, relative to its stored tracks.

    An ingest never deletes memberships, so tracks reported as removed remain in the catalog until deleted separately.
    """
    occurrence = F.struct("run_id", "playlist_index")
    snapshot_items = exports.items.filter(
        is_filled("playlist_id") & F.col("item_count").isNotNull()
    )
    # An empty item list retains a row with a null track, so it can still be selected as the latest snapshot.
    last_seen = snapshot_items.groupBy(
        "playlist_id", empty_to_null("track.id").alias("track_id")
    ).agg(F.max(F.struct(occurrence.alias("occurrence"), "position")).alias("seen"))
    last_seen = materialize(last_seen.select("playlist_id", "track_id", "seen.*"))
    latest_snapshots = last_seen.groupBy("playlist_id").agg(
        F.max("occurrence").alias("newest")
    )
    new_positions = (
        lookup(last_seen, latest_snapshots, "playlist_id")
        .filter("occurrence = newest AND track_id IS NOT NULL")
        .selectExpr("playlist_id", "track_id", "position AS new_position")
    )
    old_positions = lookup(
        memberships, latest_snapshots.select("playlist_id"), "playlist_id"
    ).selectExpr("playlist_id", "track_id", "position AS old_position")
    change = (
        F.when(F.isnull("old_position"), "added")
        .when(F.isnull("new_position"), "removed")
        .otherwise("moved")
    )
    return (
        old_positions.join(new_positions, ["playlist_id", "track_id"], "full")
        .filter("NOT (old_position <=> new_position)")
        .select(
            "playlist_id",
            "track_id",
            change.alias("change"),
            "old_position",
            "new_position",
        )
    )
