"""The results of the ingest queries, stated independently in DuckDB's SQL. The tests compare the two."""

_AS_OF = "TIMESTAMPTZ '2024-02-02 12:00:00+00'"
_NUMBER_PATTERN = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'"
_WHITESPACE_PATTERN = r"[\t\n\x0B\f\r\p{Zs}\x{2028}\x{2029}\x{FEFF}]+"


def _trim(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def _parse_decimal(text: str, scale: int = 18) -> str:
    return f"CASE WHEN regexp_full_match({text}, {_NUMBER_PATTERN}) THEN try_cast({text} AS DECIMAL(38, {scale})) END"


def _cast(text: str, sql_type: str) -> str:
    return f"({_parse_decimal(text, 3)})::{sql_type}"


def _is_integer_in_range(text: str, low: int, high: int) -> str:
    return f"({_parse_decimal(text)} BETWEEN {low} AND {high} AND {_parse_decimal(text)} = floor({_parse_decimal(text)}))"


def _failed_rules(**rules: str) -> str:
    """The list of the names whose rule is not true."""
    names = ", ".join(
        f"CASE WHEN ({rule}) IS NOT TRUE THEN '{name}' END"
        for name, rule in rules.items()
    )
    return f"list_filter([{names}]::VARCHAR[], lambda name: name IS NOT NULL)"


def _unnest_with_index(values: str, element: str, index: str) -> str:
    return f"unnest({values}) AS {element}, (generate_subscripts({values}, 1) - 1)::INT AS {index}"


def _build_upsert_sql(table: str, key: str, **values: str) -> str:
    latest = ", ".join(
        f"arg_max({value}, arrival) AS {name}" for name, value in values.items()
    )
    differs = " OR ".join(
        f"coalesce(n.{name}, s.{name}) IS DISTINCT FROM s.{name}" for name in values
    )
    return f"""
    SELECT {key}, {", ".join(f"coalesce(n.{name}, s.{name}) AS {name}" for name in values)},
           if(s.{key} IS NULL, {_AS_OF}, s.created_at) AS created_at,
           if(s.{key} IS NULL OR {differs}, {_AS_OF}, s.updated_at) AS updated_at
    FROM {table} s FULL JOIN (
        SELECT {key}, {latest} FROM checked_{table} WHERE len(missing || invalid || orphan) = 0 GROUP BY {key}
    ) n USING ({key})"""


# DuckDB's parser accepts trailing commas, NaN and Infinity, so those are looked for outside the strings.
_DOCUMENT = r"""CASE WHEN json_valid(body) AND NOT regexp_matches(
    regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf') THEN body::JSON END"""

_PARSED = rf"""
playlist_documents AS MATERIALIZED (
    SELECT run_id, doc, CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                             WHEN json_type(doc, '$.playlists') = 'ARRAY' THEN 'wrapper' ELSE 'single' END AS shape
    FROM (SELECT run_id, {_DOCUMENT} AS doc FROM playlist_files)
), feature_documents AS MATERIALIZED (
    SELECT run_id, doc, CASE WHEN json_type(doc) = 'ARRAY' THEN 'array'
                             WHEN json_type(doc, '$.audio_features') = 'ARRAY' THEN 'wrapper'
                             ELSE 'malformed' END AS shape
    FROM (SELECT run_id, {_DOCUMENT} AS doc FROM feature_files)
), exported AS MATERIALIZED (
    SELECT *, playlist ->> '$.id' AS playlist_id FROM (
        SELECT run_id, {_unnest_with_index("found", "playlist", "playlist_index")}
        FROM (SELECT run_id, if(shape = 'wrapper', json_extract(doc, '$.playlists[*]'), [doc]) AS found
              FROM playlist_documents WHERE shape <> 'malformed'))
), items AS MATERIALIZED (
    SELECT run_id, playlist_index, position, playlist_id, item -> '$.track' AS track,
           item ->> '$.track.id' AS track_id, item ->> '$.track.album.id' AS album_id,
           json_extract(item, '$.track.artists[*]') || json_extract(item, '$.track.album.artists[*]') AS credits,
           nullif(item ->> '$.added_by.id', '') AS added_by, item ->> '$.added_at' AS written,
           to_timestamp(floor(CASE
               WHEN regexp_full_match(written, {_NUMBER_PATTERN}) THEN try_cast(written AS DOUBLE) / 1000
               WHEN regexp_full_match(written, '\d{{4}}-\d\d-\d\d([T ][\d:.]+)?')
                   THEN epoch(try_cast(written AS TIMESTAMP))
               WHEN regexp_full_match(written, '\d{{4}}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
                   THEN epoch(try_cast(written AS TIMESTAMPTZ)) END)) AS readable_time
    FROM (SELECT run_id, playlist_index, playlist_id, {_unnest_with_index("found", "item", "position")}
          FROM (SELECT *, json_extract(playlist, '$.tracks.items[*]') AS found FROM exported))
), submitted_artists AS (
    SELECT run_id, run_id AS arrival, artist ->> '$.id' AS id, {_trim("artist ->> '$.name'")} AS name,
           coalesce(nullif(artist ->> '$.popularity', ''), '0') AS popularity,
           coalesce(nullif(artist ->> '$.followers.total', ''), '0') AS followers
    FROM (SELECT run_id, playlist_index, position, {_unnest_with_index("credits", "artist", "credit_index")} FROM items)
    WHERE id <> ''
    QUALIFY row_number() OVER (PARTITION BY run_id, id ORDER BY playlist_index, position, credit_index) = 1
), submitted_albums AS (
    SELECT run_id, run_id AS arrival, album_id AS id, {_trim("track ->> '$.album.name'")} AS name,
           track ->> '$.album.release_date' AS release_date,
           coalesce(nullif(track ->> '$.album.album_type', ''), 'album') AS album_type
    FROM items WHERE album_id <> ''
    QUALIFY row_number() OVER (PARTITION BY run_id, album_id ORDER BY playlist_index, position) = 1
), first_tracks AS (
    SELECT * FROM items WHERE track_id <> ''
    QUALIFY row_number() OVER (PARTITION BY run_id, track_id ORDER BY playlist_index, position) = 1
), submitted_tracks AS (
    SELECT run_id, run_id AS arrival, track_id AS id, {_trim("track ->> '$.name'")} AS name,
           track ->> '$.duration_ms' AS duration_ms, coalesce(nullif(track ->> '$.explicit', ''), 'false') AS explicit,
           coalesce(nullif(track ->> '$.popularity', ''), '0') AS popularity, album_id
    FROM first_tracks
), submitted_playlists AS (
    SELECT run_id, [run_id, playlist_index] AS arrival, playlist_id AS id, {_trim("playlist ->> '$.name'")} AS name,
           playlist ->> '$.owner.id' AS owner, playlist ->> '$.snapshot_id' AS snapshot
    FROM exported WHERE playlist_id <> ''
), submitted_playlist_tracks AS (
    SELECT run_id, [run_id, playlist_index, position] AS arrival, playlist_id, track_id,
           coalesce(readable_time, {_AS_OF}) AS added_at, added_by, position
    FROM items WHERE playlist_id <> '' AND track_id <> ''
), submitted_audio_features AS (
    SELECT run_id, [run_id, entry_index] AS arrival, entry ->> '$.id' AS track_id,
           entry ->> '$.danceability' AS danceability, entry ->> '$.energy' AS energy, entry ->> '$.tempo' AS tempo,
           entry ->> '$.key' AS key_signature, entry ->> '$.mode' AS mode, entry ->> '$.valence' AS valence
    FROM (SELECT run_id, {_unnest_with_index("found", "entry", "entry_index")}
          FROM (SELECT run_id, json_extract(doc, '$[*]') || json_extract(doc, '$.audio_features[*]') AS found
                FROM feature_documents))
    WHERE track_id <> ''
), submitted_track_artists AS (
    SELECT DISTINCT run_id, run_id AS arrival, track_id, artist ->> '$.id' AS artist_id
    FROM (SELECT run_id, track_id, unnest(json_extract(track, '$.artists[*]')) AS artist FROM first_tracks)
    WHERE artist_id <> ''
)"""

_RELEASE_DATE = r"""CASE WHEN regexp_full_match(release_date, '[1-9]\d{3}(-\d\d){0,2}')
    THEN try_cast(left(release_date || '-01-01', 10) AS DATE) END"""
_ID_NAME_RULES = {"id": "length(id) <= 255", "name": "length(name) <= 500"}
_MISSING_NAME = _failed_rules(name="name <> ''")
_NO_FAILURES = _failed_rules()
_ACCEPTED = "len(missing || invalid || orphan) = 0"
_UNIT_INTERVAL_FEATURES = ("danceability", "energy", "valence")

_VALUE_RULES = {
    "artists": {
        **_ID_NAME_RULES,
        "popularity": _is_integer_in_range("popularity", 0, 100),
        "followers": _is_integer_in_range("followers", 0, 2**63 - 1),
    },
    "albums": {
        **_ID_NAME_RULES,
        "release_date": f"release_date IS NULL OR {_RELEASE_DATE} IS NOT NULL",
        "album_type": "album_type IN ('album', 'single', 'compilation')",
    },
    "tracks": {
        **_ID_NAME_RULES,
        "duration_ms": _is_integer_in_range("duration_ms", 1, 2**32 - 1),
        "explicit": "explicit IN ('true', 'false')",
        "popularity": _is_integer_in_range("popularity", 0, 100),
    },
    "playlists": {
        **_ID_NAME_RULES,
        "owner": "coalesce(length(owner), 0) <= 255",
        "snapshot": "coalesce(length(snapshot), 0) <= 255",
    },
    "playlist_tracks": {"added_by": "coalesce(length(added_by), 0) <= 255"},
    "audio_features": {
        **{
            name: f"{name} IS NULL OR {_parse_decimal(name, 3)} BETWEEN 0 AND 1"
            for name in _UNIT_INTERVAL_FEATURES
        },
        "tempo": f"tempo IS NULL OR {_parse_decimal('tempo', 3)} BETWEEN 0.001 AND 999.999",
        "key_signature": f"key_signature IS NULL OR {_is_integer_in_range('key_signature', -1, 11)}",
        "mode": f"mode IS NULL OR {_is_integer_in_range('mode', 0, 1)}",
    },
    "track_artists": {},
}
_MISSING_FIELDS = {
    "artists": _MISSING_NAME,
    "albums": _MISSING_NAME,
    "tracks": _failed_rules(name="name <> ''", duration_ms="duration_ms <> ''"),
    "playlists": _MISSING_NAME,
}
_FOREIGN_KEYS = {
    "tracks": {"album_id": "albums"},
    "playlist_tracks": {"playlist_id": "playlists", "track_id": "tracks"},
    "audio_features": {"track_id": "tracks"},
    "track_artists": {"track_id": "tracks", "artist_id": "artists"},
}
_KEYS = {
    **dict.fromkeys(_VALUE_RULES, "id"),
    "playlist_tracks": "playlist_id, track_id",
    "audio_features": "track_id",
    "track_artists": "track_id, artist_id",
}
# Per table, the typed value of each column besides the key.
_TYPED_COLUMNS = {
    "artists": {
        "name": "name",
        "popularity": _cast("popularity", "INT"),
        "followers": _cast("followers", "BIGINT"),
    },
    "albums": {
        "name": "name",
        "release_date": _RELEASE_DATE,
        "album_type": "album_type",
    },
    "tracks": {
        "name": "name",
        "duration_ms": _cast("duration_ms", "BIGINT"),
        "explicit": "explicit = 'true'",
        "popularity": _cast("popularity", "INT"),
        "album_id": "album_id",
    },
    "playlists": {name: name for name in ("name", "owner", "snapshot")},
    "playlist_tracks": {name: name for name in ("added_at", "added_by", "position")},
    "audio_features": {
        "danceability": _cast("danceability", "DECIMAL(4, 3)"),
        "energy": _cast("energy", "DECIMAL(4, 3)"),
        "tempo": _cast("tempo", "DECIMAL(6, 3)"),
        "key_signature": _cast("key_signature", "TINYINT"),
        "mode": _cast("mode", "TINYINT"),
        "valence": _cast("valence", "DECIMAL(4, 3)"),
    },
    "track_artists": {},
}
_RESULTS = {
    **{
        table: _build_upsert_sql(table, key, **_TYPED_COLUMNS[table])
        for table, key in _KEYS.items()
        if "," not in key
    },
    "playlist_tracks": f"""
    SELECT playlist_id, track_id, added_at, added_by, position,
           first_value(created_at) OVER (PARTITION BY playlist_id, track_id ORDER BY arrival NULLS FIRST) AS created_at
    FROM (SELECT * FROM playlist_tracks UNION ALL BY NAME
          SELECT *, {_AS_OF} AS created_at FROM checked_playlist_tracks WHERE {_ACCEPTED})
    QUALIFY row_number() OVER (PARTITION BY playlist_id, track_id ORDER BY arrival DESC NULLS LAST) = 1""",
    "track_artists": f"""
    SELECT * FROM track_artists UNION SELECT track_id, artist_id FROM checked_track_artists WHERE {_ACCEPTED}""",
}


def build_ingest_ctes(parents_in_run_order: bool = False) -> str:
    """Common table expressions that end in `checked_<table>` and `final_<table>` for each catalog table."""
    in_time = "p.run_id <= r.run_id" if parents_in_run_order else "true"
    steps = [_PARSED]
    for table, rules in _VALUE_RULES.items():
        links = {
            column: f"""r.{column} IS NULL OR r.{column} IN (SELECT id FROM {parent}) OR EXISTS (
                FROM checked_{parent} p
                WHERE p.id = r.{column} AND len(p.missing || p.invalid || p.orphan) = 0 AND {in_time})"""
            for column, parent in _FOREIGN_KEYS.get(table, {}).items()
        }
        steps.append(f"""checked_{table} AS MATERIALIZED (
            SELECT *, {_MISSING_FIELDS.get(table, _NO_FAILURES)} AS missing, {_failed_rules(**rules)} AS invalid,
                   {_failed_rules(**links)} AS orphan
            FROM submitted_{table} r)""")
        steps.append(f"final_{table} AS ({_RESULTS[table]})")
    return ",\n".join(steps)


_INGESTED = f"WITH {build_ingest_ctes()}\n"
_EXPORTED_TABLES = [table for table in _VALUE_RULES if table != "track_artists"]

INGESTED_ARTISTS = _INGESTED + "SELECT * FROM final_artists"
INGESTED_ALBUMS = _INGESTED + "SELECT * FROM final_albums"
INGESTED_TRACKS = _INGESTED + "SELECT * FROM final_tracks"
INGESTED_PLAYLISTS = _INGESTED + "SELECT * FROM final_playlists"
INGESTED_MEMBERSHIPS = _INGESTED + "SELECT * FROM final_playlist_tracks"
INGESTED_FEATURES = _INGESTED + "SELECT * FROM final_audio_features"
INGESTED_CREDITS = _INGESTED + "SELECT * FROM final_track_artists"


def _build_normalized_sql(table: str) -> str:
    values = "".join(
        f", {value} AS {name}" for name, value in _TYPED_COLUMNS[table].items()
    )
    return f"{_INGESTED}SELECT run_id, {_KEYS[table]}{values} FROM checked_{table} WHERE len(missing || invalid) = 0"


NORMALIZED_ARTISTS = _build_normalized_sql("artists")
NORMALIZED_ALBUMS = _build_normalized_sql("albums")
NORMALIZED_TRACKS = _build_normalized_sql("tracks")
NORMALIZED_PLAYLISTS = _build_normalized_sql("playlists")
NORMALIZED_MEMBERSHIPS = _build_normalized_sql("playlist_tracks")
NORMALIZED_FEATURES = _build_normalized_sql("audio_features")
NORMALIZED_CREDITS = _build_normalized_sql("track_artists")

EXPORTED_PLAYLISTS = f"""WITH {_PARSED}
SELECT run_id, shape, playlist_index, playlist_id, playlist ->> '$.name' AS playlist_name,
       playlist ->> '$.owner.id' AS owner, playlist ->> '$.snapshot_id' AS snapshot,
       if(json_type(playlist, '$.tracks.items') = 'ARRAY', json_array_length(playlist, '$.tracks.items')::INT, NULL)
           AS item_count
FROM playlist_documents LEFT JOIN exported USING (run_id)"""

EXPORTED_FEATURES = f"""WITH {_PARSED}
SELECT run_id, shape, arrival[2]::INT AS entry_index, track_id AS id,
       try_cast(danceability AS DOUBLE) AS danceability, try_cast(energy AS DOUBLE) AS energy,
       try_cast(valence AS DOUBLE) AS valence, try_cast(tempo AS DOUBLE) AS tempo,
       try_cast(key_signature AS DOUBLE) AS key, try_cast(mode AS DOUBLE) AS mode
FROM submitted_audio_features JOIN feature_documents USING (run_id)"""

EXPORTED_CREDITS = f"""WITH {_PARSED}
SELECT * EXCLUDE (artist), artist ->> '$.id' AS artist_id, artist ->> '$.name' AS artist_name
FROM (SELECT run_id, playlist_index, position, {_unnest_with_index("credits", "artist", "credit_index")} FROM items)"""

FIRST_OCCURRENCES = f"""WITH {_PARSED}
SELECT run_id, table_name, id, playlist_index, position, count(*) OVER entity - 1 AS ignored_copies
FROM (SELECT *, 'tracks' AS table_name, track_id AS id FROM items
      UNION ALL SELECT *, 'albums', album_id FROM items
      UNION ALL SELECT *, 'artists', unnest(credits) ->> '$.id' FROM items)
WHERE id <> '' WINDOW entity AS (PARTITION BY run_id, table_name, id)
QUALIFY row_number() OVER (entity ORDER BY playlist_index, position) = 1"""


def _build_changes_sql(table: str) -> str:
    key = _KEYS[table]
    return f"""
SELECT *, if([{key}] IN (SELECT [{key}] FROM {table}), 'updated', 'inserted') AS last_change
FROM (FROM final_{table} EXCEPT FROM {table})"""


CHANGED_MEMBERSHIPS = _INGESTED + _build_changes_sql("playlist_tracks")

CHANGED_ENTITIES = _INGESTED + " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, {key} AS id, last_change, created_at, updated_at FROM ({_build_changes_sql(table)})"
    for table, key in _KEYS.items()
    if "," not in key
)

_WITHOUT_AUDIT = "COLUMNS(lambda name: name NOT IN ('created_at', 'updated_at'))"

INGEST_COUNTS = _INGESTED + " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, count(*) AS submitted, count(*) FILTER (NOT {_ACCEPTED}) AS rejected,
       (SELECT count(*) FROM final_{table} ANTI JOIN {table} USING ({key})) AS inserted,
       (SELECT count(*) FROM (SELECT {_WITHOUT_AUDIT} FROM {table} EXCEPT SELECT {_WITHOUT_AUDIT} FROM final_{table}))
           AS updated,
       (SELECT count(*) FROM final_{table}) AS rows_after
FROM checked_{table}""" for table, key in _KEYS.items())

_MALFORMED_FILES = """
SELECT run_id, 'playlist_files' AS table_name FROM playlist_documents WHERE shape = 'malformed'
UNION ALL SELECT run_id, 'feature_files' FROM feature_documents WHERE shape = 'malformed'"""

_ALL_CHECKED = " UNION ALL BY NAME ".join(
    f"SELECT run_id, '{table}' AS table_name, {_KEYS[table]}, missing, invalid, orphan FROM checked_{table}"
    for table in _EXPORTED_TABLES
)

QUARANTINED_RECORDS = f"""{_INGESTED}
SELECT run_id, table_name, coalesce(id, track_id) AS record_id, playlist_id,
       CASE WHEN missing <> [] THEN 'missing' WHEN invalid <> [] THEN 'invalid' ELSE 'orphan' END AS problem,
       array_to_string(list_sort(CASE WHEN missing <> [] THEN missing WHEN invalid <> [] THEN invalid ELSE orphan END),
                       ',') AS fields,
       CASE WHEN missing <> [] THEN 'Validation failed: Required field missing: '
                                    || array_to_string(missing, ', Required field missing: ') END AS message
FROM ({_ALL_CHECKED}) WHERE NOT {_ACCEPTED}
UNION ALL BY NAME SELECT *, 'malformed' AS problem FROM ({_MALFORMED_FILES})"""

STRICT_VALIDATION_RESULTS = f"""{_INGESTED}, faults AS (
    SELECT run_id, 'read' AS stage FROM ({_MALFORMED_FILES})
    UNION ALL
    SELECT run_id, table_name FROM ({_ALL_CHECKED}) r
    WHERE len(missing || invalid) > 0
       OR table_name = 'audio_features' AND track_id NOT IN (SELECT id FROM tracks)
          AND NOT EXISTS (FROM items i WHERE i.run_id = r.run_id AND i.track_id = r.track_id)
), failures AS (
    SELECT run_id, stage, count(*) AS bad FROM faults GROUP BY run_id, stage
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY list_position({["read", *_EXPORTED_TABLES]}, stage)) = 1
)
SELECT run_id, (stage IS NOT NULL)::INT AS exit_code, stage AS failed_stage, coalesce(bad, 0) AS bad_records
FROM playlist_files LEFT JOIN failures USING (run_id)"""

_SUBMITTED_IN_RUN = ", ".join(
    f"(SELECT count(*) FROM submitted_{table} s WHERE s.run_id = p.run_id) AS {table}"
    for table in _EXPORTED_TABLES
)

RUN_STATISTICS = f"""WITH {_PARSED}
SELECT run_id, p.shape AS playlist_shape, f.shape AS feature_shape, {_SUBMITTED_IN_RUN}
FROM playlist_documents p LEFT JOIN feature_documents f USING (run_id)"""

SUBMITTED_TOTALS = f"""
SELECT coalesce(sum(COLUMNS(* EXCLUDE (run_id, playlist_shape, feature_shape))), 0)::BIGINT FROM ({RUN_STATISTICS})"""

ITEM_HISTORY = f"""WITH {_PARSED}
SELECT run_id, playlist_index, position, playlist_id, track_id, {_trim("track ->> '$.name'")} AS track_name,
       album_id, list_filter(ids, lambda id, place: id <> '' AND list_position(ids, id) = place) AS artist_ids,
       coalesce(readable_time, {_AS_OF}) AS added_at, readable_time IS NULL AS time_defaulted, added_by
FROM (SELECT *, list_transform(credits, lambda artist: artist ->> '$.id') AS ids FROM items)"""

SNAPSHOT_DIFFERENCES = f"""WITH {_PARSED}, newest AS (
    SELECT run_id, playlist_index, playlist_id FROM exported
    WHERE playlist_id <> '' AND json_type(playlist, '$.tracks.items') = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY playlist_id ORDER BY run_id DESC, playlist_index DESC) = 1
), listed AS (
    SELECT playlist_id, track_id, max(position) AS new_position
    FROM items SEMI JOIN newest USING (run_id, playlist_index) WHERE track_id <> '' GROUP BY ALL
), stored AS (
    SELECT playlist_id, track_id, position AS old_position FROM playlist_tracks SEMI JOIN newest USING (playlist_id)
)
SELECT playlist_id, track_id,
       CASE WHEN old_position IS NULL THEN 'added' WHEN new_position IS NULL THEN 'removed' ELSE 'moved' END AS change,
       old_position, new_position
FROM stored FULL JOIN listed USING (playlist_id, track_id) WHERE old_position IS DISTINCT FROM new_position"""

_EMPTY_CATALOG_CTES = ", ".join(f"{table} AS (FROM {table} LIMIT 0)" for table in _KEYS)

REBUILT_PLAYLIST_COUNTS = f"""WITH {_EMPTY_CATALOG_CTES}, {build_ingest_ctes()}
SELECT p.id AS playlist_id, p.name, count(DISTINCT m.track_id) AS track_count,
       count(DISTINCT t.album_id) AS album_count, count(DISTINCT c.artist_id) AS artist_count,
       count(DISTINCT m.track_id) FILTER (f.energy IS NULL OR f.energy >= 0.7) AS matching_tracks
FROM final_playlists p
LEFT JOIN final_playlist_tracks m ON m.playlist_id = p.id
LEFT JOIN final_tracks t ON t.id = m.track_id
LEFT JOIN final_audio_features f ON f.track_id = m.track_id
LEFT JOIN final_track_artists c ON c.track_id = m.track_id
GROUP BY p.id, p.name"""


def _number_files_by_name(files: str) -> str:
    return rf"""SELECT row_number() OVER (ORDER BY array_to_string(list_transform(
        regexp_extract_all(file_name, '\d+|\D+'), lambda part: if(part ~ '\d+', lpad(part, 255, '0'), part)), ''),
        file_name, run_id) AS run_id, file_name, body FROM {files}"""


def _build_file_summary_sql(kind: str, files: str, table: str) -> str:
    records = f"FROM checked_{table} r WHERE r.run_id = f.run_id"
    return f"""
SELECT '{kind}' AS kind, run_id AS load_order, file_name, shape = 'malformed' AS malformed,
       (SELECT count(*) {records} AND {_ACCEPTED}) AS accepted_records,
       (SELECT count(*) {records} AND NOT {_ACCEPTED}) AS rejected_records,
       (SELECT count(*) FROM (SELECT max(run_id) AS last FROM checked_{table} WHERE {_ACCEPTED} GROUP BY {_KEYS[table]})
        WHERE last = f.run_id) AS standing_records
FROM {files}_files_by_name f JOIN {files}_documents USING (run_id)"""


FILE_SUMMARY = f"""
WITH playlist_files_by_name AS ({_number_files_by_name("playlist_files")}), feature_files_by_name AS ({_number_files_by_name("feature_files")}),
{build_ingest_ctes().replace("_files)", "_files_by_name)")}
{_build_file_summary_sql("playlists", "playlist", "playlist_tracks")}
UNION ALL {_build_file_summary_sql("features", "feature", "audio_features")}"""

POPULARITY_VERSIONS = f"""{_INGESTED}, observations AS (
    SELECT 'artist' AS kind, id, name, popularity, followers, NULL::BIGINT AS run_id FROM artists
    UNION ALL SELECT 'track', id, name, popularity, NULL, NULL FROM tracks
    UNION ALL SELECT 'artist', id, {", ".join(_TYPED_COLUMNS["artists"].values())}, run_id
              FROM checked_artists WHERE {_ACCEPTED}
    UNION ALL SELECT 'track', id, name, {_TYPED_COLUMNS["tracks"]["popularity"]}, NULL, run_id
              FROM checked_tracks WHERE {_ACCEPTED}
), openings AS (
    FROM observations QUALIFY (name, popularity, followers) IS DISTINCT FROM
        lag((name, popularity, followers)) OVER (PARTITION BY kind, id ORDER BY run_id NULLS FIRST)
)
SELECT kind, id, (row_number() OVER runs)::INT AS version, name, popularity, followers, run_id AS from_run_id,
       lead(run_id) OVER runs AS to_run_id, popularity::BIGINT - lag(popularity) OVER runs AS popularity_change
FROM openings WINDOW runs AS (PARTITION BY kind, id ORDER BY run_id NULLS FIRST)"""

SNAPSHOT_EVENTS = f"""{_INGESTED}, held AS (
    SELECT run_id, arrival[2]::INT AS playlist_index, track_id, arg_max(added_at, position) AS added_at
    FROM checked_playlist_tracks WHERE {_ACCEPTED} GROUP BY ALL
), snapshots AS (
    SELECT run_id, playlist_index, playlist_id, coalesce(list(track_id) FILTER (track_id IS NOT NULL), []) AS now
    FROM exported LEFT JOIN held USING (run_id, playlist_index)
    WHERE playlist_id <> '' AND playlist_id IN (SELECT id FROM final_playlists)
      AND json_type(playlist, '$.tracks.items') = 'ARRAY' GROUP BY ALL
), compared AS (
    SELECT *, coalesce(lag(now) OVER (PARTITION BY playlist_id ORDER BY run_id, playlist_index), stored, []) AS was
    FROM snapshots LEFT JOIN (SELECT playlist_id, list(track_id) AS stored FROM playlist_tracks GROUP BY ALL)
    USING (playlist_id)
)
SELECT DISTINCT run_id, playlist_index, playlist_id, track_id, coalesce(artist_id, '') AS artist_id,
       coalesce(added_at, {_AS_OF}) AS added_at, if(added_at IS NULL, 'remove', 'add') AS action,
       coalesce(popularity, 0) AS popularity, coalesce(energy, 0)::DOUBLE::FLOAT AS energy
FROM (SELECT *, unnest(now || was) AS track_id FROM compared)
LEFT JOIN held USING (run_id, playlist_index, track_id) LEFT JOIN final_tracks ON id = track_id
LEFT JOIN final_audio_features USING (track_id) LEFT JOIN final_track_artists USING (track_id)
WHERE list_contains(now, track_id) <> list_contains(was, track_id)"""
