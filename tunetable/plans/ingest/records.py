"""Extract flattened, trimmed and defaulted records for each catalog table from the exports, prior to validation.

Every record has a `run_id` and an `arrival` ordering column, which gives later records precedence. Ordering is
derived from the data and never depends on partitioning. Records without an id are skipped.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetable.functions.arrays import null_to_empty_array
from tunetable.functions.text import (
    empty_to_null,
    is_filled,
    default_if_empty,
    trim_name,
)
from tunetable.functions.times import timestamp_literal, parse_export_time
from tunetable.operators.joins import union_all
from tunetable.operators.ordering import first_per_group
from tunetable.session import run_concurrently
from tunetable.sources import schemas
from tunetable.sources.exports import (
    MALFORMED,
    explode_feature_entries,
    explode_playlist_entries,
)
from tunetable.sources.schemas import Table
from tunetable.sources.tables import empty_table

# Nested field path of each entity that can repeat within a file. Deduplication keeps the first occurrence per file.
NESTED_ENTITIES = {
    schemas.ARTISTS: "artist",
    schemas.ALBUMS: "track.album",
    schemas.TRACKS: "track",
}
OCCURRENCE_ORDER = ("playlist_index", "position", "credit_index")


def item_credits() -> Column:
    """Return an array of an item's track artists followed by its album artists."""
    return F.concat(
        null_to_empty_array("track.artists"), null_to_empty_array("track.album.artists")
    )


def is_playlist_header() -> Column:
    """Return a predicate that matches exactly one entry for each playlist with an id."""
    return (F.coalesce("position", F.lit(0)) == 0) & is_filled("playlist_id")


def is_membership() -> Column:
    """Return a predicate that matches entries with both a playlist id and a track id."""
    return is_filled("playlist_id") & is_filled("track.id")


@dataclass(frozen=True)
class Exports:
    """Parsed playlist and feature files.

    Attributes:
        file_names: Each file's `table_name`, `run_id` and `file_name`.
        as_of: The default for missing or unparseable timestamps.
    """

    items: DataFrame
    features: DataFrame
    file_names: DataFrame
    as_of: datetime

    @classmethod
    def parse(
        cls, playlist_files: DataFrame, feature_files: DataFrame | None, as_of: datetime
    ) -> "Exports":
        """Parse export rows. Feature files are optional."""
        if feature_files is None:
            feature_files = empty_table(
                playlist_files.sparkSession, schemas.FEATURE_FILES
            )
        file_names = union_all(
            files.select(F.lit(table.name).alias("table_name"), "run_id", "file_name")
            for table, files in {
                schemas.PLAYLIST_FILES: playlist_files,
                schemas.FEATURE_FILES: feature_files,
            }.items()
        )
        return cls(
            explode_playlist_entries(playlist_files),
            explode_feature_entries(feature_files),
            file_names,
            as_of,
        )

    def staged(self, stage: Callable[[DataFrame], DataFrame]) -> "Exports":
        """Materialize the exports with `stage`, so the JSON is parsed once and each table reads only its columns."""
        write_tasks = [partial(stage, self.items), partial(stage, self.features)]
        items, features = run_concurrently(self.items.sparkSession, write_tasks)
        return replace(self, items=items, features=features)

    def records(self, table: Table) -> DataFrame:
        """Return the records for the given catalog table."""
        extractors = {
            schemas.ARTISTS: self.artists,
            schemas.ALBUMS: self.albums,
            schemas.TRACKS: self.tracks,
            schemas.PLAYLISTS: self.playlists,
            schemas.PLAYLIST_TRACKS: self.playlist_tracks,
            schemas.AUDIO_FEATURES: self.audio_features,
            schemas.TRACK_ARTISTS: self.track_artists,
        }
        return extractors[table]()

    def malformed_files(self) -> DataFrame:
        """Return the `run_id` and `table_name` of each file that is not strict JSON with a recognized root."""
        sources = {
            schemas.PLAYLIST_FILES: self.items,
            schemas.FEATURE_FILES: self.features,
        }
        return union_all(
            entries.filter(F.col("shape") == MALFORMED).select(
                "run_id", F.lit(table.name).alias("table_name")
            )
            for table, entries in sources.items()
        )

    def credits(self) -> DataFrame:
        """Explode each item into one row per credit, with an `artist` struct and its `credit_index`."""
        return self.items.select(
            "run_id",
            "playlist_index",
            "position",
            F.posexplode(item_credits()).alias("credit_index", "artist"),
        )

    def copies(self, table: Table) -> DataFrame:
        """Return every occurrence of an artist, album or track, with its raw fields and `OCCURRENCE_ORDER` columns."""
        items = self.items.withColumn("credit_index", F.lit(0))
        entries = self.credits() if table is schemas.ARTISTS else items
        return entries.select(
            "run_id", *OCCURRENCE_ORDER, f"{NESTED_ENTITIES[table]}.*"
        ).filter(is_filled("id"))

    def _first_copies(self, table: Table) -> DataFrame:
        deduplicated = first_per_group(
            self.copies(table), ["run_id", "id"], OCCURRENCE_ORDER
        )
        return deduplicated.withColumn("arrival", F.col("run_id"))

    def _entities(self, table: Table, **nested_paths: str) -> DataFrame:
        """Build records deduplicated per file. Defaults are applied here, so they overwrite stored values on upsert."""
        columns = {name: F.col(nested_paths.get(name, name)) for name in table.values}
        columns |= {
            name: default_if_empty(columns[name], default)
            for name, default in table.defaults.items()
        }
        columns["name"] = trim_name("name")
        aliased_columns = [column.alias(name) for name, column in columns.items()]
        return self._first_copies(table).select(
            "run_id", "arrival", "id", *aliased_columns
        )

    def artists(self) -> DataFrame:
        """Return the first occurrence per file of each artist credited on a track or an album."""
        return self._entities(schemas.ARTISTS, followers="followers.total")

    def albums(self) -> DataFrame:
        """Return the first occurrence per file of each album."""
        return self._entities(schemas.ALBUMS)

    def tracks(self) -> DataFrame:
        """Return the first occurrence per file of each track, regardless of playlist."""
        return self._entities(schemas.TRACKS, album_id="album.id")

    def playlists(self) -> DataFrame:
        """Return every occurrence of each playlist."""
        return self.items.filter(is_playlist_header()).select(
            "run_id",
            F.struct("run_id", "playlist_index").alias("arrival"),
            F.col("playlist_id").alias("id"),
            trim_name("playlist_name").alias("name"),
            "owner",
            "snapshot",
        )

    def playlist_tracks(self) -> DataFrame:
        """Return every item with a playlist id and a track id. Skipped items leave gaps in `position`."""
        return self.items.filter(is_membership()).select(
            "run_id",
            F.struct("run_id", "playlist_index", "position").alias("arrival"),
            "playlist_id",
            F.col("track.id").alias("track_id"),
            F.coalesce(
                parse_export_time(F.col("added_at")), timestamp_literal(self.as_of)
            ).alias("added_at"),
            empty_to_null("added_by").alias("added_by"),
            "position",
        )

    def audio_features(self) -> DataFrame:
        """Return every feature entry with its six audio features. No defaults are applied."""
        return self.features.filter(is_filled("id")).select(
            "run_id",
            F.struct("run_id", "entry_index").alias("arrival"),
            F.col("id").alias("track_id"),
            "danceability",
            "energy",
            "tempo",
            F.col("key").alias("key_signature"),
            "mode",
            "valence",
        )

    def track_artists(self) -> DataFrame:
        """Return the distinct credits from each track's first occurrence per file, excluding album credits."""
        track_credits = self._first_copies(schemas.TRACKS).select(
            "run_id",
            "arrival",
            F.col("id").alias("track_id"),
            F.explode(F.array_distinct("artists.id")).alias("artist_id"),
        )
        return track_credits.filter(is_filled("artist_id"))
