"""Export the catalog in the ingest file format, for backup or migration to another catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetable.functions.arrays import collect_in_order, null_to_empty_array
from tunetable.operators.joins import lookup
from tunetable.operators.ordering import prepare_sliced_groups
from tunetable.session import estimate_task_count
from tunetable.sources.schemas import FEATURE_FILES, PLAYLIST_FILES, Table
from tunetable.sources.scratch import materialize
from tunetable.sources.store import Store
from tunetable.sources.tables import Catalog

# File name prefix (followed by the run id) and body column for each of a playlist's two export files.
_EXPORT_FILES: dict[Table, tuple[str, str]] = {
    PLAYLIST_FILES: ("playlist", "playlist_body"),
    FEATURE_FILES: ("features", "feature_body"),
}

# Target number of playlist items per task, small enough to sort in memory along with their track details.
ITEMS_PER_TASK = 200_000


def _to_json(*fields: Column | str) -> Column:
    return F.to_json(
        F.struct(*fields),
        {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'"},
    )


def _build_track_objects(catalog: Catalog) -> DataFrame:
    """For each `track_id`, build the `track` struct used in playlist items and its audio feature `entry`, if any."""
    artists = catalog.artists.selectExpr(
        "id AS artist_id",
        "struct(id, name, popularity, struct(followers AS total) AS followers) AS artist",
    )
    credits = (
        catalog.track_artists.distinct()
        .join(artists, "artist_id")
        .groupBy(F.col("track_id").alias("id"))
        .agg(collect_in_order(F.col("artist"), F.col("artist_id")).alias("artists"))
    )
    albums = catalog.albums.selectExpr(
        "id AS album_id",
        "struct(id, name, release_date, album_type, CAST(array() AS array<string>) AS artists) AS album",
    )
    features = catalog.audio_features.selectExpr(
        "track_id AS id",
        "struct(track_id AS id, danceability, energy, valence, tempo, key_signature AS key, mode) AS entry",
    )
    fields = [
        "id",
        "name",
        "duration_ms",
        "explicit",
        "popularity",
        null_to_empty_array("artists").alias("artists"),
        "album",
    ]
    tracks = (
        catalog.tracks.join(albums, "album_id", "left")
        .join(credits, "id", "left")
        .join(features, "id", "left")
    )
    return tracks.select(
        F.col("id").alias("track_id"), F.struct(*fields).alias("track"), "entry"
    )


def _build_bodies(
    catalog: Catalog, playlists: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Build the JSON file bodies for the catalog's `playlists`, preserving `passthrough_cols`."""
    memberships = catalog.playlist_tracks
    member = F.struct(
        F.expr("struct(added_at, struct(added_by AS id) AS added_by, track) AS item"),
        "entry",
    )
    contents = (
        lookup(memberships, _build_track_objects(catalog), "track_id")
        .repartition(
            estimate_task_count(
                playlists.sparkSession, memberships.count(), ITEMS_PER_TASK
            ),
            "playlist_id",
        )
        .groupBy(F.col("playlist_id").alias("id"))
        .agg(
            collect_in_order(
                member, *map(F.col, ["position", "added_at", "track_id"])
            ).alias("members")
        )
    )
    array_cols = {
        "items": null_to_empty_array("members.item"),
        "audio_features": null_to_empty_array(F.array_compact("members.entry")),
    }
    header = [
        "id",
        "name",
        F.expr("struct(owner AS id) AS owner"),
        F.col("snapshot").alias("snapshot_id"),
    ]
    playlists = playlists.join(contents, "id", "left").withColumns(array_cols)
    return playlists.select(
        F.col("id").alias("playlist_id"),
        F.size("items").cast("bigint").alias("item_count"),
        F.size("audio_features").cast("bigint").alias("feature_count"),
        _to_json(*header, F.struct("items").alias("tracks")).alias("playlist_body"),
        _to_json("audio_features").alias("feature_body"),
        *passthrough_cols,
    )


def build_playlist_bodies(catalog: Catalog) -> DataFrame:
    """Serialize each playlist to a playlist file body and a feature file body, without validating stored values.

    Memberships whose track is missing are dropped. Each file contains a whole playlist, so each row does too.
    """
    return _build_bodies(catalog, catalog.playlists)


def export(catalog: Catalog, output: Store) -> DataFrame:
    """Publish `build_playlist_bodies` to the two export file tables, one run per playlist, and return the bodies.

    Both tables are published atomically once complete, so an interrupted export leaves no partial output to load.
    """
    # Assign run ids before building the bodies so that the bodies are never shuffled.
    runs = (
        prepare_sliced_groups(catalog.playlists, [], ["id"]).row_number("run_id").rows
    )
    bodies = materialize(
        _build_bodies(catalog, runs, "run_id"), PLAYLIST_FILES.compression
    )
    with output.publishing():
        for table, (prefix, body_col) in _EXPORT_FILES.items():
            file_cols = {
                "file_name": F.format_string(f"{prefix}-%d.json", "run_id"),
                "body": F.col(body_col),
            }
            output.replace(
                table, bodies.filter("playlist_id IS NOT NULL").withColumns(file_cols)
            )
    return bodies.drop("run_id")
