"""Artist queries: top tracks, average audio features and playlist reach.

Only listed tracks whose album is in the catalog are considered. With `scope="artist"`, each artist gets the tracks
credited to it. With `scope="catalog"`, credits are ignored and every artist gets the catalog-wide result as a
baseline for comparison; that result is a single row, attached to each artist with a scalar subquery.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tunetable.functions.arrays import collect_in_order, null_to_empty_array
from tunetable.functions.numbers import decimal_mean
from tunetable.operators.joins import Ids, lookup, filter_by_ids
from tunetable.operators.ordering import global_window, top_global, top_per_group
from tunetable.plans.catalog.tracks import (
    ALBUM_COLUMNS,
    MEASURES,
    SCALED_MEASURES,
    album_struct,
    features_struct,
    get_listed_album_tracks,
    with_features,
)
from tunetable.sources.schemas import TRACKS
from tunetable.sources.scratch import materialize
from tunetable.sources.tables import Catalog

Scope = Literal["artist", "catalog"]

TOP_TRACKS_LIMIT = 5
TRACK_COLUMNS = ("id", "name", "popularity", "duration_ms", "explicit")
MEAN_COLUMNS = tuple(f"avg_{measure}" for measure in SCALED_MEASURES)


def _is_per_artist(scope: Scope) -> bool:
    if scope not in ("artist", "catalog"):
        raise ValueError(f"scope must be 'artist' or 'catalog', not {scope!r}")
    return scope == "artist"


def _select_artist_ids(catalog: Catalog, artist_ids: Ids) -> DataFrame:
    return filter_by_ids(catalog.artists, "id", artist_ids).select(
        F.col("id").alias("artist_id")
    )


def _get_credits(catalog: Catalog, artist_ids: Ids) -> DataFrame:
    """Return the distinct pairs of track `id` and `artist_id` for the requested artists."""
    credits = catalog.track_artists.withColumnRenamed("track_id", "id")
    return credits.join(
        _select_artist_ids(catalog, artist_ids), "artist_id", "left_semi"
    ).distinct()


def _feature_means(window: WindowSpec | None = None) -> list[Column]:
    return [
        decimal_mean(measure, window).alias(name)
        for measure, name in zip(SCALED_MEASURES, MEAN_COLUMNS)
    ]


def _attach_single_row(df: DataFrame, single_row: DataFrame) -> DataFrame:
    return df.withColumn("_row", single_row.select(F.struct("*")).scalar()).select(
        *df.columns, "_row.*"
    )


def popularity_order(collation: str | None = None) -> list[Column]:
    """Return sort keys: popularity descending, name, id. Names compare by code point unless `collation` is given."""
    name = F.collate("name", collation) if collation else F.col("name")
    return [F.desc_nulls_last("popularity"), name, F.col("id")]


def rank_tracks(
    catalog: Catalog,
    limit: int = TOP_TRACKS_LIMIT,
    artist_ids: Ids = None,
    scope: Scope = "artist",
    collation: str | None = None,
) -> DataFrame:
    """Return each artist's `limit` most popular tracks with their albums and `track_rank`."""
    tracks = get_listed_album_tracks(catalog)
    sort_keys = popularity_order(collation)
    if _is_per_artist(scope):
        artist_tracks = lookup(_get_credits(catalog, artist_ids), tracks, "id")
        return top_per_group(
            artist_tracks, ["artist_id"], sort_keys, limit, "track_rank"
        )
    top_tracks = top_global(tracks, sort_keys, limit, "track_rank").agg(
        F.collect_list(F.struct("*")).alias("leaders")
    )
    return _attach_single_row(
        _select_artist_ids(catalog, artist_ids), top_tracks
    ).select("artist_id", F.inline("leaders"))


def get_top_tracks(
    catalog: Catalog,
    limit: int = TOP_TRACKS_LIMIT,
    artist_ids: Ids = None,
    scope: Scope = "artist",
    collation: str | None = None,
) -> DataFrame:
    """Return each artist's `limit` most popular tracks with all track columns, album details and any audio features."""
    return with_features(
        rank_tracks(catalog, limit, artist_ids, scope, collation), catalog
    ).select(
        "artist_id",
        "track_rank",
        *TRACKS.columns,
        "album_name",
        "release_date",
        "album_type",
        *SCALED_MEASURES,
    )


def build_artist_summaries(
    catalog: Catalog,
    artist_ids: Ids = None,
    scope: Scope = "artist",
    collation: str | None = None,
) -> DataFrame:
    """Return each artist's top five tracks, with the feature means and the count of tracks with features on every row.

    In artist scope the means cover those five tracks; in catalog scope they cover all tracks with features.
    """
    top_tracks = with_features(
        rank_tracks(catalog, TOP_TRACKS_LIMIT, artist_ids, scope, collation), catalog
    )
    count_expr = F.count("has_features")
    if _is_per_artist(scope):
        artist_window = Window.partitionBy("artist_id")
        summaries = top_tracks.select(
            "*",
            *_feature_means(artist_window),
            count_expr.over(artist_window).alias("tracks_with_features"),
        )
    else:
        catalog_stats = with_features(catalog.tracks, catalog, "inner").agg(
            *_feature_means(), count_expr.alias("tracks_with_features")
        )
        summaries = _attach_single_row(top_tracks, catalog_stats)
    rank = F.col("track_rank").alias("rank_by_popularity")
    return summaries.select(
        "artist_id",
        *TRACK_COLUMNS,
        *ALBUM_COLUMNS,
        *MEASURES,
        rank,
        *MEAN_COLUMNS,
        "tracks_with_features",
    )


def build_artist_documents(
    catalog: Catalog,
    artist_ids: Ids = None,
    scope: Scope = "artist",
    collation: str | None = None,
) -> DataFrame:
    """Nest `build_artist_summaries` into one JSON-ready document per artist, including artists without tracks.

    Danceability determines whether features are treated as present. If it is null, a track's whole `audio_features`
    struct is null, as is each of an artist's means; otherwise any other null mean defaults to 0.
    """
    features = F.when(F.isnotnull("danceability"), features_struct()).alias(
        "audio_features"
    )
    nested_summaries = (
        build_artist_summaries(catalog, artist_ids, scope, collation)
        .groupBy(F.col("artist_id").alias("id"))
        .agg(
            collect_in_order(
                F.struct(*TRACK_COLUMNS, album_struct(), features),
                F.col("rank_by_popularity"),
            ).alias("top_tracks"),
            F.count("*").alias("total_top_tracks"),
            *[
                F.max(name).alias(name)
                for name in (*MEAN_COLUMNS, "tracks_with_features")
            ],
        )
    )
    means = [
        F.when(F.isnotnull("avg_danceability"), F.coalesce(name, F.lit(0.0))).alias(
            measure
        )
        for measure, name in zip(SCALED_MEASURES, MEAN_COLUMNS)
    ]
    count_cols = ["total_top_tracks", "tracks_with_features"]
    return (
        filter_by_ids(catalog.artists, "id", artist_ids)
        .join(nested_summaries, "id", "left")
        .fillna(0, count_cols)
        .select(
            F.struct("id", "name", "popularity", "followers").alias("artist"),
            null_to_empty_array("top_tracks").alias("top_tracks"),
            F.struct(*means).alias("average_audio_features"),
            F.struct(*count_cols).alias("stats"),
        )
    )


def get_artists_with_tracks(
    catalog: Catalog,
    artist_ids: Ids = None,
    scope: Scope = "artist",
    collation: str | None = None,
) -> DataFrame:
    """Return the `artists` rows that have tracks, each with an array of its top five tracks and their albums."""
    top_tracks = (
        rank_tracks(catalog, TOP_TRACKS_LIMIT, artist_ids, scope, collation)
        .groupBy("artist_id")
        .agg(
            collect_in_order(
                F.struct(*TRACK_COLUMNS, album_struct()), F.col("track_rank")
            ).alias("top_tracks")
        )
    )
    return filter_by_ids(catalog.artists, "id", artist_ids).join(
        top_tracks.withColumnRenamed("artist_id", "id"), "id"
    )


def catalog_average_features(catalog: Catalog) -> DataFrame:
    """Return one row with the feature means and count of all listed tracks that have an album and features."""
    tracks_with_features = with_features(
        get_listed_album_tracks(catalog), catalog, "inner"
    )
    return tracks_with_features.agg(
        *_feature_means(), F.count("*").alias("track_count")
    )


def compute_average_features(
    catalog: Catalog, artist_ids: Ids = None, scope: Scope = "artist"
) -> DataFrame:
    """Return each artist's feature means and track count, over all of its tracks that have features."""
    artists = _select_artist_ids(catalog, artist_ids)
    if not _is_per_artist(scope):
        return _attach_single_row(artists, catalog_average_features(catalog))
    tracks_with_features = with_features(
        get_listed_album_tracks(catalog), catalog, "inner"
    )
    means = (
        lookup(_get_credits(catalog, artist_ids), tracks_with_features, "id")
        .groupBy("artist_id")
        .agg(*_feature_means(), F.count("*").alias("track_count"))
    )
    return artists.join(means, "artist_id", "left").fillna(0, ["track_count"])


def compute_artist_reach(catalog: Catalog) -> DataFrame:
    """Count each artist's placements, listed tracks, playlists and playlist owners, and rank by playlist count."""
    playlists = catalog.playlists.selectExpr("id AS playlist_id", "owner")
    memberships = catalog.playlist_tracks.select("playlist_id", "track_id").join(
        playlists, "playlist_id"
    )
    credits = catalog.track_artists.distinct()
    playlist_stats = (
        memberships.join(credits, "track_id")
        .groupBy("artist_id", "owner", "playlist_id")
        .count()
        .groupBy("artist_id")
        .agg(
            F.sum("count").alias("placements"),
            F.count("*").alias("playlist_count"),
            F.count_distinct("owner").alias("owner_count"),
        )
    )
    track_counts = (
        filter_by_ids(credits, "track_id", memberships.select("track_id"))
        .groupBy("artist_id")
        .agg(F.count("*").alias("listed_tracks"))
    )
    count_cols = ["placements", "listed_tracks", "playlist_count", "owner_count"]
    artists = materialize(
        _select_artist_ids(catalog, None)
        .join(playlist_stats, "artist_id", "left")
        .join(track_counts, "artist_id", "left")
        .fillna(0)
    )
    # Rank the distinct playlist counts to keep the global window small: there are at most sqrt(2 * placements).
    preceding_count = F.sum("count").over(
        global_window([F.desc("playlist_count")])
    ) - F.col("count")
    ranks = (
        artists.groupBy("playlist_count")
        .count()
        .select("playlist_count", (preceding_count + 1).alias("reach_rank"))
    )
    return lookup(artists, ranks, "playlist_count").select(
        "artist_id", *count_cols, "reach_rank"
    )
