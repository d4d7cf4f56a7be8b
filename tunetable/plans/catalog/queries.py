"""Predefined catalog queries over a data directory. Any writes go to the session's shared directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tunetable.functions.text import to_json_object
from tunetable.operators.joins import Ids, union_all
from tunetable.plans.catalog import (
    artists,
    export,
    lookups,
    maintenance,
    playlists,
    quality,
    repair,
    serving,
    tracks,
)
from tunetable.plans.catalog.playlists import Threshold
from tunetable.plans.defaults import (
    AS_OF,
    DEFAULT_MIN_ENERGY,
    create_store,
    create_working_catalog,
)
from tunetable.sources import schemas
from tunetable.sources.readers import read_catalog, read_table


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, schemas.CATALOG_REQUESTS)


def _read_target_ids(spark: SparkSession, data_dir: str, op: str) -> DataFrame:
    return lookups.filter_requests_by_op(_read_requests(spark, data_dir), op).select(
        "target_id"
    )


def _additions(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintenance.extract_additions(_read_requests(spark, data_dir))


def playlist_tracks_by_energy(
    spark: SparkSession,
    data_dir: str,
    min_energy: Threshold = DEFAULT_MIN_ENERGY,
    playlist_ids: Ids = None,
) -> DataFrame:
    """Return each playlist's tracks with album and audio features, filtered and ranked by energy, highest first."""
    return playlists.tracks_by_energy(
        read_catalog(spark, data_dir), min_energy, playlist_ids
    )


def playlist_tracks_with_artists(
    spark: SparkSession,
    data_dir: str,
    min_energy: Threshold = DEFAULT_MIN_ENERGY,
    playlist_ids: Ids = None,
) -> DataFrame:
    """Return each playlist's tracks that pass the energy threshold, with all of their artists."""
    return playlists.tracks_with_artists(
        read_catalog(spark, data_dir), min_energy, playlist_ids
    )


def playlist_document(
    spark: SparkSession,
    data_dir: str,
    min_energy: Threshold = DEFAULT_MIN_ENERGY,
    playlist_ids: Ids = None,
) -> DataFrame:
    """Return each playlist as a nested document for serving, with the tracks that pass the energy threshold."""
    return playlists.build_playlist_documents(
        read_catalog(spark, data_dir), min_energy, playlist_ids
    )


def playlist_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-playlist statistics on length, explicit content, artists, popularity and energy."""
    return playlists.build_playlist_profiles(read_catalog(spark, data_dir))


def artist_summary(
    spark: SparkSession, data_dir: str, artist_ids: Ids = None
) -> DataFrame:
    """Return each artist's five most popular playlisted tracks, with audio features averaged over those five."""
    return artists.build_artist_summaries(read_catalog(spark, data_dir), artist_ids)


def artist_summary_catalog_scope(
    spark: SparkSession, data_dir: str, artist_ids: Ids = None
) -> DataFrame:
    """Return the catalog-wide top five tracks and average audio features, repeated for each artist as a baseline."""
    ranking_columns = [
        "artist_id",
        "rank_by_popularity",
        "id",
        "name",
        "popularity",
        "album_id",
        "album_name",
    ]
    summaries = artists.build_artist_summaries(
        read_catalog(spark, data_dir), artist_ids, "catalog"
    )
    return summaries.select(
        *ranking_columns, *artists.MEAN_COLUMNS, "tracks_with_features"
    )


def artist_document(
    spark: SparkSession, data_dir: str, artist_ids: Ids = None
) -> DataFrame:
    """Return each artist's summary as a nested document for serving."""
    return artists.build_artist_documents(read_catalog(spark, data_dir), artist_ids)


def artist_json(
    spark: SparkSession, data_dir: str, artist_ids: Ids = None
) -> DataFrame:
    """Return each artist's id and JSON-serialized summary, for loading into a cache or key-value store."""
    documents = artist_document(spark, data_dir, artist_ids)
    return documents.select(
        documents["artist.id"].alias("artist_id"), to_json_object("*").alias("document")
    )


def artist_with_tracks(
    spark: SparkSession, data_dir: str, artist_ids: Ids = None
) -> DataFrame:
    """Return each artist that has playlisted tracks, with an array of the top five."""
    return artists.get_artists_with_tracks(read_catalog(spark, data_dir), artist_ids)


def artist_with_tracks_catalog_scope(
    spark: SparkSession, data_dir: str, artist_ids: Ids = None
) -> DataFrame:
    """Return each artist with an array of the catalog-wide top five tracks."""
    return artists.get_artists_with_tracks(
        read_catalog(spark, data_dir), artist_ids, "catalog"
    )


def artist_top_tracks(
    spark: SparkSession,
    data_dir: str,
    limit: int = artists.TOP_TRACKS_LIMIT,
    artist_ids: Ids = None,
) -> DataFrame:
    """Return each artist's most popular playlisted tracks as full track rows with album and audio features."""
    return artists.get_top_tracks(read_catalog(spark, data_dir), limit, artist_ids)


def artist_average_features(
    spark: SparkSession, data_dir: str, artist_ids: Ids = None
) -> DataFrame:
    """Average the audio features over all of each artist's playlisted tracks."""
    return artists.compute_average_features(read_catalog(spark, data_dir), artist_ids)


def catalog_average_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the audio features over all playlisted tracks in the catalog."""
    return artists.catalog_average_features(read_catalog(spark, data_dir))


def artist_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all artists by the number of playlists that contain their tracks."""
    return artists.compute_artist_reach(read_catalog(spark, data_dir))


def listed_album_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the track coverage, playlist count and top track of each album that has a playlisted track."""
    return tracks.build_album_summary(read_catalog(spark, data_dir))


def find_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return responses to all pending artist, album, track, playlist and audio feature lookups."""
    return lookups.answer_find_requests(
        read_catalog(spark, data_dir), _read_requests(spark, data_dir)
    )


def answer_playlist_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return responses to all pending playlist track requests, applying each request's energy threshold."""
    return lookups.answer_playlist_tracks(
        read_catalog(spark, data_dir), _read_requests(spark, data_dir)
    )


def name_autocomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most popular artists and tracks for each search prefix of one to three characters."""
    return lookups.build_name_suggestions(read_catalog(spark, data_dir))


def catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the catalog into typed tables in a new store, register them as SQL views, and return row counts."""
    store = create_store(spark, "catalog")
    maintenance.import_catalog(store, read_catalog(spark, data_dir))
    store.catalog.create_views()
    return union_all(
        spark.sql(
            f"SELECT :name AS table_name, count(*) AS row_count FROM {table.name}",
            {"name": table.name},
        )
        for table in schemas.CATALOG_TABLES
    )


def add_playlist_tracks(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Apply pending requests to add or move tracks, and return the resulting playlist memberships."""
    store = create_working_catalog(spark, data_dir)
    maintenance.add_tracks(store, _additions(spark, data_dir), as_of)
    return store.read(schemas.PLAYLIST_TRACKS)


def addition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each pending `add_track` request and return its rejection reason, or nulls if it is valid."""
    additions = maintenance.fill_added_at(_additions(spark, data_dir), AS_OF)
    validated = maintenance.validate_requests(
        read_catalog(spark, data_dir), schemas.PLAYLIST_TRACKS, additions
    )
    return validated.select(
        "request_id", "playlist_id", "track_id", "problem", "fields"
    )


def delete_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending playlist and track deletes, and return the keys that remain in the affected tables."""
    store = create_working_catalog(spark, data_dir)
    maintenance.delete(
        store,
        _read_target_ids(spark, data_dir, "delete_playlist"),
        _read_target_ids(spark, data_dir, "delete_track"),
    )
    key_exprs = {
        schemas.PLAYLISTS: ["id AS playlist_id"],
        schemas.TRACKS: ["id AS track_id"],
        schemas.PLAYLIST_TRACKS: ["playlist_id", "track_id"],
        schemas.AUDIO_FEATURES: ["track_id"],
        schemas.TRACK_ARTISTS: ["track_id", "artist_id"],
    }
    return union_all(
        store.read(table).selectExpr(f"'{table.name}' AS table_name", *exprs)
        for table, exprs in key_exprs.items()
    )


def delete_albums_set_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending album deletes and return all tracks, flagging those whose `album_id` was set to null."""
    store = create_working_catalog(spark, data_dir)
    return maintenance.delete_albums(
        store, _read_target_ids(spark, data_dir, "delete_album")
    )


def renumber_playlist_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renumber each playlist's positions to remove gaps and duplicates, and return the old and new values."""
    return maintenance.renumber_positions(create_working_catalog(spark, data_dir))


def audit_catalog_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each table that violate required-value, limit and unique-key constraints."""
    return quality.audit(read_catalog(spark, data_dir))


def catalog_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing or out-of-range values with their row keys, so that they can be repaired."""
    return quality.find_bad_values(read_catalog(spark, data_dir))


def catalog_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keys in each catalog table."""
    return quality.find_duplicate_keys(read_catalog(spark, data_dir))


def catalog_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign key values that have no parent row."""
    return quality.find_orphans(read_catalog(spark, data_dir))


def tracks_missing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return playlisted tracks with null energy, prioritized for audio feature backfill."""
    return quality.find_missing_features(read_catalog(spark, data_dir))


def duplicate_track_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of track ids that are likely duplicate releases of the same recording."""
    return quality.find_duplicate_releases(read_catalog(spark, data_dir))


def merge_duplicate_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remap duplicate tracks to their preferred release, and return the resulting playlist memberships."""
    return repair.merge_releases(create_working_catalog(spark, data_dir))


def repair_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the catalog's constraint violations, and report each row that was removed or detached."""
    return repair.repair(create_working_catalog(spark, data_dir)).drop("record")


def serve_catalog_requests(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Serve all pending requests and return their outcomes. Each request sees the changes made by earlier ones."""
    return serving.serve(
        create_working_catalog(spark, data_dir), _read_requests(spark, data_dir), as_of
    )


def export_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each playlist as a playlist file and an audio features file in the ingestion format."""
    return export.export(read_catalog(spark, data_dir), create_store(spark, "export"))
