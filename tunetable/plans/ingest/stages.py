"""Intermediate ingest stages exposed as queries over a data directory, for debugging how a row was produced."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetable.functions.numbers import parse_decimal
from tunetable.functions.text import is_filled
from tunetable.operators.joins import union_all
from tunetable.operators.upsert import CHANGE_COLUMN
from tunetable.operators.validation import validate_values
from tunetable.plans.defaults import AS_OF
from tunetable.plans.ingest import inspection, load
from tunetable.plans.ingest.queries import read_exports
from tunetable.session import run_concurrently
from tunetable.sources import schemas
from tunetable.sources.readers import read_catalog
from tunetable.sources.schemas import Table
from tunetable.sources.scratch import materialize


def exported_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw playlist with its item count. A file without playlists produces a row of nulls."""
    entries = read_exports(spark, data_dir, features=False).items
    return entries.filter("coalesce(position, 0) = 0").drop(
        "position", "added_at", "added_by", "track"
    )


def exported_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every feature entry with a track id. Numeric values are not rounded; non-numeric values become null."""
    entries = read_exports(spark, data_dir).features.filter(is_filled("id"))
    feature_columns = ("danceability", "energy", "valence", "tempo", "key", "mode")
    return entries.withColumns(
        {name: parse_decimal(F.col(name), "double") for name in feature_columns}
    )


def exported_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's track credits followed by its album credits, indexed in artist deduplication order."""
    credits = read_exports(spark, data_dir, features=False).credits()
    return credits.selectExpr(
        "*", "artist.id AS artist_id", "artist.name AS artist_name"
    ).drop("artist")


def first_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return where each artist, album and track first occurs in each file, and the number of duplicates dropped."""
    return inspection.resolve_duplicate_records(
        read_exports(spark, data_dir, features=False).staged(materialize)
    )


def _normalize_table(
    spark: SparkSession, data_dir: str, table: Table, as_of: datetime = AS_OF
) -> DataFrame:
    exports = read_exports(
        spark, data_dir, as_of, features=table is schemas.AUDIO_FEATURES
    )
    valid_records = validate_values(table, exports.records(table)).filter(
        "problem IS NULL"
    )
    return valid_records.select("run_id", *table.key, *table.values)


def normalized_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's valid artist records after trimming, applying defaults and casting."""
    return _normalize_table(spark, data_dir, schemas.ARTISTS)


def normalized_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's valid album records, with partial release dates padded to full dates."""
    return _normalize_table(spark, data_dir, schemas.ALBUMS)


def normalized_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's valid track records, before the album foreign key check."""
    return _normalize_table(spark, data_dir, schemas.TRACKS)


def normalized_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's valid playlist records, including duplicates."""
    return _normalize_table(spark, data_dir, schemas.PLAYLISTS)


def normalized_memberships(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each run's valid memberships with UTC timestamps, before the playlist and track foreign key checks."""
    return _normalize_table(spark, data_dir, schemas.PLAYLIST_TRACKS, as_of)


def normalized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's valid feature records rounded to three decimals, before the track foreign key check."""
    return _normalize_table(spark, data_dir, schemas.AUDIO_FEATURES)


def normalized_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's distinct track-artist pairs, before foreign key checks."""
    return _normalize_table(spark, data_dir, schemas.TRACK_ARTISTS)


def submitted_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the number of records submitted to each table across all runs."""
    run_stats = inspection.compute_run_statistics(read_exports(spark, data_dir))
    return run_stats.agg(
        *[F.sum(table.name).alias(table.name) for table in inspection.EXPORTED_TABLES]
    ).fillna(0)


def _compute_changes(
    spark: SparkSession, data_dir: str, as_of: datetime, tables: list[Table]
) -> list[DataFrame]:
    catalog = read_catalog(spark, data_dir)
    exports = read_exports(
        spark, data_dir, as_of, features=schemas.AUDIO_FEATURES in tables
    )
    with load.check_exports(exports, catalog, tables) as submission:
        return run_concurrently(
            spark,
            [
                partial(materialize, submission.changes(catalog, table))
                for table in tables
            ],
        )


def changed_entities(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the artists, albums, tracks, playlists and features an ingest inserts or updates, with audit columns."""
    tables = [table for table in schemas.CATALOG_TABLES if len(table.key) == 1]
    return union_all(
        changes.selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.key[0]} AS id",
            CHANGE_COLUMN,
            *schemas.AUDIT_COLUMNS,
        )
        for table, changes in zip(
            tables, _compute_changes(spark, data_dir, as_of, tables)
        )
    )


def changed_memberships(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the memberships that an ingest inserts or updates."""
    return _compute_changes(spark, data_dir, as_of, [schemas.PLAYLIST_TRACKS])[0]
