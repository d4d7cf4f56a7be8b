"""Predefined ingest jobs over a data directory. Jobs that write output use the session's shared directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tunetable.operators.validation import set_aside
from tunetable.plans.catalog.playlists import compute_playlist_counts
from tunetable.plans.defaults import (
    AS_OF,
    DEFAULT_MIN_ENERGY,
    create_store,
    create_working_catalog,
    create_working_log,
)
from tunetable.plans.ingest import folders, inspection, load, sync, versions
from tunetable.plans.ingest.records import Exports
from tunetable.sources import schemas
from tunetable.sources.readers import read_catalog, read_table
from tunetable.sources.schemas import Table
from tunetable.sources.scratch import materialize, new_scratch_path


def _files(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, schemas.PLAYLIST_FILES), read_table(
        spark, data_dir, schemas.FEATURE_FILES
    )


def read_exports(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, features: bool = True
) -> Exports:
    """Read and parse a data directory's playlist files and, optionally, its feature files."""
    feature_files = (
        read_table(spark, data_dir, schemas.FEATURE_FILES) if features else None
    )
    return Exports.parse(
        read_table(spark, data_dir, schemas.PLAYLIST_FILES), feature_files, as_of
    )


def _ingest_table(
    spark: SparkSession, data_dir: str, as_of: datetime, table: Table
) -> DataFrame:
    """Load the exports into a table and its parent tables, in a working copy of the catalog."""
    store = create_working_catalog(spark, data_dir)
    exports = read_exports(
        spark, data_dir, as_of, features=table is schemas.AUDIO_FEATURES
    )
    with store.publishing(), load.check_exports(
        exports, store.catalog, [table]
    ) as submission:
        load.upsert_submission(store, submission)
    return store.read(table)


def ingest_catalog(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Load all export files into the seven catalog tables and report the changes per table."""
    return load.ingest(
        create_working_catalog(spark, data_dir), *_files(spark, data_dir), as_of
    )


def ingest_artists(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Upsert the artists credited on exported tracks and albums, and return the table."""
    return _ingest_table(spark, data_dir, as_of, schemas.ARTISTS)


def ingest_albums(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Upsert the exported albums and return the table. A missing release date does not overwrite an existing one."""
    return _ingest_table(spark, data_dir, as_of, schemas.ALBUMS)


def ingest_tracks(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Upsert the exported tracks and return the table. Tracks that reference an unknown album are rejected."""
    return _ingest_table(spark, data_dir, as_of, schemas.TRACKS)


def ingest_playlists(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Upsert the exported playlist names, owners and snapshot tokens, and return the table."""
    return _ingest_table(spark, data_dir, as_of, schemas.PLAYLISTS)


def ingest_playlist_tracks(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Upsert the exported memberships and return the table. A track's last item sets its position and timestamp."""
    return _ingest_table(spark, data_dir, as_of, schemas.PLAYLIST_TRACKS)


def ingest_audio_features(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Upsert the exported audio features, merging column by column, and return the table."""
    return _ingest_table(spark, data_dir, as_of, schemas.AUDIO_FEATURES)


def ingest_track_artists(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Add the artist credits from the exported tracks and return the deduplicated table."""
    return _ingest_table(spark, data_dir, as_of, schemas.TRACK_ARTISTS)


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return what an ingest would reject, with reasons, so the exports can be fixed before loading."""
    store = create_store(spark, "quarantine")
    exports = read_exports(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    with store.publishing(), load.check_exports(
        exports, catalog, inspection.EXPORTED_TABLES
    ) as submission:
        set_aside(store, load.QUARANTINE, submission.rejects(), "run_id")
    return store.read(load.QUARANTINE).drop("record", "file_name")


def ingest_strict_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exit code and first failing stage that a strict ingest of each run alone would produce."""
    exports = read_exports(spark, data_dir).staged(materialize)
    return inspection.check_strict_ingest(
        exports, read_table(spark, data_dir, schemas.TRACKS)
    )


def ingest_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that each run submits to each table, before validation."""
    return inspection.compute_run_statistics(read_exports(spark, data_dir))


def flatten_playlist_items(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Flatten the exports to one row per playlist item, including duplicates and null items."""
    return inspection.build_item_history(
        read_exports(spark, data_dir, as_of, features=False)
    )


def playlist_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each playlist's latest export against its stored tracks."""
    memberships = read_table(spark, data_dir, schemas.PLAYLIST_TRACKS)
    return inspection.diff_snapshots(
        read_exports(spark, data_dir, features=False), memberships
    )


def rebuild_catalog(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build a catalog from the export files alone and return per-playlist counts."""
    store = create_store(spark, "catalog")
    load.rebuild(store, *_files(spark, data_dir), as_of)
    return compute_playlist_counts(store.catalog, DEFAULT_MIN_ENERGY)


def ingest_export_folder(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Load export files in natural name order and count each file's accepted, rejected and non-superseded records."""
    return folders.ingest_by_name(
        create_working_catalog(spark, data_dir), *_files(spark, data_dir), as_of
    )


def popularity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of each artist's and track's name, popularity and followers across runs."""
    exports = read_exports(spark, data_dir, features=False)
    return versions.write_history(
        create_store(spark, "history"), read_catalog(spark, data_dir), exports
    )


def sync_exports_to_log(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Sync the catalog, event log and rollup with the exports, and return the events derived from those exports."""
    locations = [
        store.location
        for store in (
            create_working_catalog(spark, data_dir),
            create_working_log(spark, data_dir),
        )
    ]
    locations.append(new_scratch_path(spark, "rollup"))
    return sync.sync(*_files(spark, data_dir), *locations, as_of)
