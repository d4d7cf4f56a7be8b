"""Definitions of the tables that the jobs read and write: columns, keys, constraints and file layout."""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition.

    Parquet does not enforce constraints, so they are declared once here and used both to validate incoming
    rows during ingestion and to audit stored data.

    Attributes:
        columns: The SQL type of each column.
        key: The primary key columns.
        required: Non-key columns that must not be null.
        defaults: Default values, as strings, for columns that a new row has no value for.
        limits: A SQL check constraint per column. Nulls pass the check.
        links: Foreign keys, mapping each column to the parent table whose `id` it references.
        nulls_overwrite: Whether an update replaces the entire row. Otherwise a null keeps the stored value.
        partition: The partition column.
        order: The sort order within a file. Defaults to the key.
        compression: The Parquet compression codec. Defaults to the session's codec.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    limits: Mapping[str, str] = field(default_factory=dict)
    links: Mapping[str, "Table"] = field(default_factory=dict)
    nulls_overwrite: bool = False
    partition: str | None = None
    order: tuple[str, ...] = ()
    compression: str | None = None

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def values(self) -> list[str]:
        """The column names, excluding key columns and audit timestamps."""
        return [
            name
            for name in self.columns
            if name not in self.key and name not in AUDIT_COLUMNS
        ]

    def plus(self, **columns: str) -> "Table":
        """Return a copy of this definition with additional columns."""
        return replace(self, columns={**self.columns, **columns})


AUDIT_COLUMNS = {"created_at": "timestamp", "updated_at": "timestamp"}

# Maximum string lengths, in code points.
MAX_NAME_LENGTH = 500
MAX_TEXT_LENGTH = 255


def _build_length_constraints(*columns: str) -> dict[str, str]:
    return {
        name: f"length({name}) <= {MAX_NAME_LENGTH if name == 'name' else MAX_TEXT_LENGTH}"
        for name in columns
    }


ARTISTS = Table(
    "artists",
    {
        "id": "string",
        "name": "string",
        "popularity": "int",
        "followers": "bigint",
        **AUDIT_COLUMNS,
    },
    key=("id",),
    required=("name",),
    defaults={"popularity": "0", "followers": "0"},
    limits={
        **_build_length_constraints("id", "name"),
        "popularity": "popularity BETWEEN 0 AND 100",
        "followers": "followers >= 0",
    },
)

ALBUMS = Table(
    "albums",
    {
        "id": "string",
        "name": "string",
        "release_date": "date",
        "album_type": "string",
        **AUDIT_COLUMNS,
    },
    key=("id",),
    required=("name", "album_type"),
    defaults={"album_type": "album"},
    limits={
        **_build_length_constraints("id", "name"),
        "album_type": "album_type IN ('album', 'single', 'compilation')",
    },
)

TRACKS = Table(
    "tracks",
    {
        "id": "string",
        "name": "string",
        "duration_ms": "bigint",
        "explicit": "boolean",
        "popularity": "int",
        "album_id": "string",
        **AUDIT_COLUMNS,
    },
    key=("id",),
    required=("name", "duration_ms"),
    defaults={"explicit": "false", "popularity": "0"},
    limits={
        **_build_length_constraints("id", "name", "album_id"),
        "duration_ms": "duration_ms BETWEEN 1 AND 4294967295",
        "popularity": "popularity BETWEEN 0 AND 100",
    },
    links={"album_id": ALBUMS},
)

PLAYLISTS = Table(
    "playlists",
    {
        "id": "string",
        "name": "string",
        "owner": "string",
        "snapshot": "string",
        **AUDIT_COLUMNS,
    },
    key=("id",),
    required=("name",),
    limits=_build_length_constraints("id", "name", "owner", "snapshot"),
)

PLAYLIST_TRACKS = Table(
    "playlist_tracks",
    {
        "playlist_id": "string",
        "track_id": "string",
        "added_at": "timestamp",
        "added_by": "string",
        "position": "int",
        "created_at": "timestamp",
    },
    key=("playlist_id", "track_id"),
    required=("added_at", "position"),
    limits={
        **_build_length_constraints("playlist_id", "track_id", "added_by"),
        "position": "position >= 0",
    },
    links={"playlist_id": PLAYLISTS, "track_id": TRACKS},
    nulls_overwrite=True,
)

AUDIO_FEATURES = Table(
    "audio_features",
    {
        "track_id": "string",
        "danceability": "decimal(4,3)",
        "energy": "decimal(4,3)",
        "tempo": "decimal(6,3)",
        "key_signature": "tinyint",
        "mode": "tinyint",
        "valence": "decimal(4,3)",
        **AUDIT_COLUMNS,
    },
    key=("track_id",),
    limits={
        **_build_length_constraints("track_id"),
        "danceability": "danceability BETWEEN 0 AND 1",
        "energy": "energy BETWEEN 0 AND 1",
        "tempo": "tempo > 0",
        "key_signature": "key_signature BETWEEN -1 AND 11",
        "mode": "mode IN (0, 1)",
        "valence": "valence BETWEEN 0 AND 1",
    },
    links={"track_id": TRACKS},
)

TRACK_ARTISTS = Table(
    "track_artists",
    {"track_id": "string", "artist_id": "string"},
    key=("track_id", "artist_id"),
    limits=_build_length_constraints("track_id", "artist_id"),
    links={"track_id": TRACKS, "artist_id": ARTISTS},
)

# Dependency order: parent tables precede the tables that reference them.
CATALOG_TABLES = (
    ARTISTS,
    ALBUMS,
    TRACKS,
    PLAYLISTS,
    PLAYLIST_TRACKS,
    AUDIO_FEATURES,
    TRACK_ARTISTS,
)

PLAYLIST_FILES = Table(
    "playlist_files",
    {"run_id": "bigint", "file_name": "string", "body": "string"},
    key=("run_id",),
    compression="zstd",
)

FEATURE_FILES = replace(PLAYLIST_FILES, name="feature_files")

CATALOG_REQUESTS = Table(
    "catalog_requests",
    {
        "request_id": "bigint",
        "op": "string",
        "target_id": "string",
        "energy_min": "string",
        "track_id": "string",
        "position": "int",
        "added_by": "string",
        "added_at": "timestamp",
    },
    key=("request_id",),
)

# Event fields supplied by the producer. Rows that match on all of them are duplicates.
EVENT_FIELDS = {
    "playlist_id": "string",
    "track_id": "string",
    "artist_id": "string",
    "added_at": "timestamp",
    "action": "string",
    "popularity": "int",
    "energy": "float",
}

EVENTS = Table("playlist_track_events", {**EVENT_FIELDS, "inserted_at": "timestamp"})

# Storage layout for events, partitioned by month.
EVENT_LOG = replace(
    EVENTS,
    columns={**EVENTS.columns, "month": "int"},
    partition="month",
    order=("playlist_id", "track_id", "added_at"),
)

EVENT_FEED = Table(
    "event_feed",
    {
        "line_id": "bigint",
        **dict.fromkeys(EVENT_FIELDS, "string"),
        "inserted_at": "timestamp",
    },
    key=("line_id",),
)


def iter_dependency_levels(tables: Iterable[Table]) -> Iterator[list[Table]]:
    """Yield the given catalog tables and their transitive dependencies level by level, parents first."""
    pending = set(tables)
    if not pending.issubset(CATALOG_TABLES):
        raise ValueError("only catalog tables have generations")
    for table in reversed(CATALOG_TABLES):
        if table in pending:
            pending.update(table.links.values())
    while pending:
        ready = [
            table
            for table in CATALOG_TABLES
            if table in pending and pending.isdisjoint(table.links.values())
        ]
        pending.difference_update(ready)
        yield ready
