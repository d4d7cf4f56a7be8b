"""Track and album views shared by the playlist and artist queries.

A track is *listed* if it appears in at least one playlist. Tracks are enriched before they are joined to memberships
or credits, to avoid repeating the lookups for every playlist that contains a popular track.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetable.functions.arrays import collect_in_order
from tunetable.operators.joins import filter_by_ids
from tunetable.sources.tables import Catalog

MEASURES = ("danceability", "energy", "valence", "tempo", "key_signature", "mode")

# Continuous audio features that can be meaningfully averaged.
SCALED_MEASURES = MEASURES[:4]

ALBUM_COLUMNS = ("album_id", "album_name", "release_date", "album_type")


def get_listed_tracks(catalog: Catalog) -> DataFrame:
    """Return the tracks that appear in at least one playlist."""
    return filter_by_ids(
        catalog.tracks, "id", catalog.playlist_tracks.select("track_id")
    )


def with_album(tracks: DataFrame, catalog: Catalog, how: str) -> DataFrame:
    """Add `ALBUM_COLUMNS` with an inner or left join. A left join leaves all four null if the album is not found."""
    albums = catalog.albums.selectExpr(
        "id AS album_id",
        "id AS found_id",
        "name AS album_name",
        "release_date",
        "album_type",
    )
    return (
        tracks.join(albums, "album_id", how)
        .drop("album_id")
        .withColumnRenamed("found_id", "album_id")
    )


def with_features(tracks: DataFrame, catalog: Catalog, how: str = "left") -> DataFrame:
    """Add the six audio features and `has_features`. All are null for tracks with no `audio_features` row."""
    features = catalog.audio_features.selectExpr(
        "track_id AS id", *MEASURES, "true AS has_features"
    )
    return tracks.join(features, "id", how)


def get_listed_album_tracks(catalog: Catalog) -> DataFrame:
    """Return listed tracks with their album columns, excluding tracks whose album is not in the catalog."""
    return with_album(get_listed_tracks(catalog), catalog, "inner")


def get_credited_artists(catalog: Catalog) -> DataFrame:
    """Collect the distinct catalog artists of each track `id` into an `artists` array, sorted by artist id."""
    artists = catalog.artists.select(
        F.col("id").alias("artist_id"),
        F.struct("id", "name", "popularity").alias("row"),
    )
    return (
        catalog.track_artists.distinct()
        .join(artists, "artist_id")
        .groupBy(F.col("track_id").alias("id"))
        .agg(collect_in_order(F.col("row"), F.col("artist_id")).alias("artists"))
    )


def album_struct() -> Column:
    """Build the `album` struct from `ALBUM_COLUMNS`."""
    fields = [
        F.col("album_id").alias("id"),
        F.col("album_name").alias("name"),
        "release_date",
        "album_type",
    ]
    return F.struct(*fields).alias("album")


def features_struct() -> Column:
    """Build a struct of the six audio features, using the export field names."""
    return F.struct(*SCALED_MEASURES, F.col("key_signature").alias("key"), "mode")


def compute_track_usage(catalog: Catalog) -> DataFrame:
    """Return each track with its energy, playlist count and distinct artist count."""
    track_id = F.col("track_id").alias("id")
    playlist_counts = catalog.playlist_tracks.groupBy(track_id).agg(
        F.count("*").alias("playlist_count")
    )
    artist_counts = catalog.track_artists.groupBy(track_id).agg(
        F.count_distinct("artist_id").alias("artist_count")
    )
    return (
        with_features(catalog.tracks, catalog)
        .select("id", "name", "popularity", "album_id", "energy")
        .join(playlist_counts, "id", "left")
        .join(artist_counts, "id", "left")
        .fillna(0, ["playlist_count", "artist_count"])
    )


def build_album_summary(catalog: Catalog) -> DataFrame:
    """Summarize each album that has a listed track: track counts, total duration, playlist count and top track."""
    memberships = catalog.playlist_tracks.select(
        "playlist_id", F.col("track_id").alias("id")
    )
    tracks = catalog.tracks.filter("album_id IS NOT NULL")
    sort_key = F.struct(
        -F.col("count"),
        F.isnull("popularity"),
        -F.col("popularity").cast("bigint"),
        "id",
    )
    totals = (
        tracks.join(memberships.groupBy("id").count(), "id", "left")
        .fillna(0, ["count"])
        .groupBy("album_id")
        .agg(
            F.count("*").alias("track_count"),
            F.sum("duration_ms").alias("total_duration_ms"),
            F.count_if(F.col("count") > 0).alias("listed_tracks"),
            F.min_by("id", sort_key).alias("top_track_id"),
        )
    )
    playlist_counts = (
        memberships.join(tracks.select("id", "album_id"), "id")
        .groupBy("album_id")
        .agg(F.count_distinct("playlist_id").alias("playlist_count"))
    )
    albums = catalog.albums.selectExpr(
        "id AS album_id", "name", "album_type", "release_date"
    )
    return (
        albums.join(totals, "album_id")
        .join(playlist_counts, "album_id")
        .select(
            *albums.columns,
            "track_count",
            "total_duration_ms",
            "listed_tracks",
            "playlist_count",
            "top_track_id"
        )
    )
