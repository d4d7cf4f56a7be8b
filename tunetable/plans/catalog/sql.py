"""The results of the catalog queries, stated independently in DuckDB's SQL. The tests compare the two."""

_AS_OF = "TIMESTAMPTZ '2024-02-02 12:00:00+00'"
_MEASURES = "danceability, energy, valence, tempo, key_signature, mode"
_FEATURES = (
    "struct_pack(danceability, energy, valence, tempo, key := key_signature, mode)"
)
_ALBUM = "struct_pack(id := album_id, name := album_name, release_date, album_type)"
_BY_ENERGY = "coalesce(f.energy, 0) DESC, t.popularity DESC NULLS LAST, t.id"
_BY_POPULARITY = "popularity DESC NULLS LAST, name, id"


def _feature_means_sql(over: str = "") -> str:
    return ", ".join(
        f"avg({name}) {over} AS avg_{name}"
        for name in ("danceability", "energy", "valence", "tempo")
    )


TRACKS_BY_ENERGY = f"""
SELECT m.playlist_id, (row_number() OVER (PARTITION BY m.playlist_id ORDER BY {_BY_ENERGY}))::INT AS track_rank,
       t.id, t.name, t.duration_ms, t.explicit, t.popularity,
       struct_pack(id := a.id, name := a.name, release_date, album_type) AS album,
       {_MEASURES}, m.position, m.added_at, m.added_by
FROM playlist_tracks m
JOIN tracks t ON t.id = m.track_id
LEFT JOIN albums a ON a.id = t.album_id
LEFT JOIN audio_features f ON f.track_id = t.id
WHERE coalesce(f.energy >= 0.7, true)"""

CREDITED_ARTISTS = """
SELECT c.track_id AS id, list(struct_pack(id := a.id, name, popularity) ORDER BY a.id) AS artists
FROM (SELECT DISTINCT * FROM track_artists) c JOIN artists a ON a.id = c.artist_id GROUP BY c.track_id"""

TRACKS_WITH_ARTISTS = f"""
SELECT m.playlist_id, (row_number() OVER (PARTITION BY m.playlist_id ORDER BY {_BY_ENERGY}))::INT AS track_rank,
       t.id, t.name, t.duration_ms, t.explicit, t.popularity, t.album_id, a.name AS album_name, release_date,
       album_type, c.artists, {_MEASURES}, m.position, m.added_at, m.added_by
FROM playlist_tracks m
JOIN tracks t ON t.id = m.track_id
JOIN albums a ON a.id = t.album_id
JOIN ({CREDITED_ARTISTS}) c ON c.id = t.id
LEFT JOIN audio_features f ON f.track_id = t.id
WHERE coalesce(f.energy >= 0.7, true)"""

PLAYLIST_DOCUMENTS = f"""
WITH pages AS (
    SELECT playlist_id, ceil(track_rank / 10000)::INT AS page,
           list(struct_pack(id, name, duration_ms, explicit, popularity, album, audio_features := {_FEATURES},
                            position, added_at, added_by) ORDER BY track_rank) AS tracks
    FROM ({TRACKS_BY_ENERGY}) GROUP BY ALL
)
SELECT struct_pack(id, name, owner, snapshot) AS playlist, struct_pack(energyMin := 0.7::DOUBLE) AS filters,
       coalesce(page, 1) AS page, coalesce(pages.tracks, []) AS tracks,
       coalesce(sum(len(pages.tracks)) OVER (PARTITION BY id), 0)::BIGINT AS total
FROM playlists LEFT JOIN pages ON playlist_id = id"""

PLAYLIST_PROFILES = """
WITH members AS (
    SELECT m.playlist_id, m.track_id, m.position, m.added_at, t.duration_ms, t.explicit, t.popularity, f.energy
    FROM playlist_tracks m JOIN tracks t ON t.id = m.track_id LEFT JOIN audio_features f ON f.track_id = t.id
), jumps AS (
    SELECT playlist_id,
           abs(energy::DOUBLE - lag(energy) OVER (PARTITION BY playlist_id ORDER BY position, added_at, track_id))
               AS jump
    FROM members WHERE energy IS NOT NULL
)
SELECT p.id AS playlist_id, count(track_id) AS track_count, coalesce(sum(duration_ms), 0)::BIGINT AS total_duration_ms,
       count(*) FILTER (explicit) AS explicit_tracks,
       (SELECT count(DISTINCT artist_id) FROM members JOIN track_artists USING (track_id) WHERE playlist_id = p.id)
           AS artist_count,
       avg(popularity) AS avg_popularity, avg(energy) AS avg_energy,
       (SELECT avg(jump) FROM jumps WHERE playlist_id = p.id) AS avg_energy_jump
FROM playlists p LEFT JOIN members ON members.playlist_id = p.id GROUP BY p.id"""

LISTED_TRACKS = "SELECT * FROM tracks SEMI JOIN playlist_tracks ON track_id = id"

_RANKED = f"""
WITH candidates AS (
    SELECT t.*, a.name AS album_name, release_date, album_type, {_MEASURES}, f.track_id AS analysed
    FROM ({LISTED_TRACKS}) t JOIN albums a ON a.id = t.album_id LEFT JOIN audio_features f ON f.track_id = t.id
), credited AS (
    SELECT artist_id, candidates.* FROM (SELECT DISTINCT * FROM track_artists) JOIN candidates ON id = track_id
    WHERE artist_id IN (SELECT id FROM artists)
), own_top AS (
    SELECT *, (row_number() OVER (PARTITION BY artist_id ORDER BY {_BY_POPULARITY}))::INT AS place
    FROM credited QUALIFY place <= 5
), catalog_top AS (
    SELECT *, (row_number() OVER (ORDER BY {_BY_POPULARITY}))::INT AS place FROM candidates QUALIFY place <= 5
)"""

_TOP_TRACKS = f"list(struct_pack(id, name, popularity, duration_ms, explicit, album := {_ALBUM}) ORDER BY place)"

ARTIST_SUMMARIES = f"""{_RANKED}
SELECT artist_id, id, name, popularity, duration_ms, explicit, album_id, album_name, release_date, album_type,
       {_MEASURES}, place AS rank_by_popularity, {_feature_means_sql("OVER own")}, count(analysed) OVER own AS tracks_with_features
FROM own_top WINDOW own AS (PARTITION BY artist_id)"""

CATALOG_SUMMARY_PER_ARTIST = f"""{_RANKED}
SELECT artists.id AS artist_id, place AS rank_by_popularity, t.id, t.name, t.popularity, album_id, album_name, means.*
FROM artists, catalog_top t,
     (SELECT {_feature_means_sql()}, count(*) AS tracks_with_features
      FROM audio_features SEMI JOIN tracks ON id = track_id) means"""

ARTIST_DOCUMENTS = f"""{_RANKED}, nested AS (
    SELECT artist_id, {_feature_means_sql()}, count(*) AS found, count(analysed) AS analysed,
           list(struct_pack(id, name, popularity, duration_ms, explicit, album := {_ALBUM},
                            audio_features := if(danceability IS NULL, NULL, {_FEATURES})) ORDER BY place) AS top
    FROM own_top GROUP BY artist_id
)
SELECT struct_pack(id, name, popularity, followers) AS artist, coalesce(top, []) AS top_tracks,
       struct_pack(danceability := avg_danceability,
                   energy := if(avg_danceability IS NULL, NULL, coalesce(avg_energy, 0)),
                   valence := if(avg_danceability IS NULL, NULL, coalesce(avg_valence, 0)),
                   tempo := if(avg_danceability IS NULL, NULL, coalesce(avg_tempo, 0))) AS average_audio_features,
       struct_pack(total_top_tracks := coalesce(found, 0), tracks_with_features := coalesce(analysed, 0)) AS stats
FROM artists LEFT JOIN nested ON artist_id = id"""

ARTISTS_WITH_TRACKS = f"""{_RANKED}
SELECT artists.*, top_tracks
FROM artists JOIN (SELECT artist_id, {_TOP_TRACKS} AS top_tracks FROM own_top GROUP BY artist_id) ON artist_id = id"""

ARTISTS_WITH_CATALOG_TRACKS = f"""{_RANKED}
SELECT * FROM artists, (SELECT {_TOP_TRACKS} AS top_tracks FROM catalog_top HAVING count(*) > 0)"""

ARTIST_TOP_TRACKS = f"""{_RANKED}
SELECT artist_id, place AS track_rank, * EXCLUDE (artist_id, place, key_signature, mode, analysed) FROM own_top"""

ARTIST_FEATURE_MEANS = f"""{_RANKED}
SELECT artists.id AS artist_id, {_feature_means_sql()}, count(analysed) AS track_count
FROM artists LEFT JOIN credited ON credited.artist_id = artists.id GROUP BY artists.id"""

CATALOG_FEATURE_MEANS = f"{_RANKED} SELECT {_feature_means_sql()}, count(analysed) AS track_count FROM candidates"

ARTIST_REACH = """
SELECT *, rank() OVER (ORDER BY playlist_count DESC) AS reach_rank FROM (
    SELECT a.id AS artist_id, count(track_id) AS placements, count(DISTINCT track_id) AS listed_tracks,
           count(DISTINCT playlist_id) AS playlist_count, count(DISTINCT owner) AS owner_count
    FROM artists a LEFT JOIN (
        SELECT DISTINCT artist_id, track_id, playlist_id, owner
        FROM track_artists JOIN playlist_tracks USING (track_id) JOIN playlists ON id = playlist_id
    ) placed ON placed.artist_id = a.id
    GROUP BY a.id)"""

LISTED_ALBUMS = """
WITH counted AS (SELECT *, (SELECT count(*) FROM playlist_tracks WHERE track_id = id) AS listings FROM tracks)
SELECT a.id AS album_id, a.name, a.album_type, a.release_date, count(*) AS track_count,
       sum(duration_ms)::BIGINT AS total_duration_ms, count(*) FILTER (listings > 0) AS listed_tracks,
       (SELECT count(DISTINCT playlist_id) FROM playlist_tracks JOIN tracks ON tracks.id = track_id
        WHERE tracks.album_id = a.id) AS playlist_count,
       first(t.id ORDER BY listings DESC, popularity DESC NULLS LAST, t.id) AS top_track_id
FROM albums a JOIN counted t ON t.album_id = a.id
GROUP BY a.id, a.name, a.album_type, a.release_date HAVING listed_tracks > 0"""

FOUND_ROWS = """
SELECT request_id, op, coalesce(ar.id, al.id, t.id, p.id, f.track_id) IS NOT NULL AS found,
       if(ar.id IS NULL, NULL, ar) AS artist, if(al.id IS NULL, NULL, al) AS album, if(t.id IS NULL, NULL, t) AS track,
       if(p.id IS NULL, NULL, p) AS playlist, if(f.track_id IS NULL, NULL, f) AS features
FROM catalog_requests r
LEFT JOIN artists ar ON ar.id = if(op = 'find_artist', target_id, NULL)
LEFT JOIN albums al ON al.id = if(op = 'find_album', target_id, NULL)
LEFT JOIN tracks t ON t.id = if(op = 'find_track', target_id, NULL)
LEFT JOIN playlists p ON p.id = if(op = 'find_playlist', target_id, NULL)
LEFT JOIN audio_features f ON f.track_id = if(op = 'find_features', target_id, NULL)
WHERE op IN ('find_artist', 'find_album', 'find_track', 'find_playlist', 'find_features')"""

PLAYLIST_ANSWERS = rf"""
WITH asked AS (
    SELECT request_id, target_id, trim(coalesce(energy_min, '0'), ' ') AS typed,
           if(regexp_full_match(typed, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
              try_cast(typed AS DECIMAL(38, 24)), NULL) AS threshold,
           CASE WHEN coalesce(target_id, '') = '' THEN 'missing_id'
                WHEN (threshold BETWEEN 0 AND 1) IS NOT TRUE THEN 'bad_threshold'
                WHEN target_id NOT IN (SELECT id FROM playlists) THEN 'not_found' ELSE 'ok' END AS outcome
    FROM catalog_requests WHERE op = 'playlist_tracks'
), matching AS (
    SELECT request_id, list(t.id ORDER BY {_BY_ENERGY}) AS ids
    FROM asked JOIN playlist_tracks m ON m.playlist_id = target_id JOIN tracks t ON t.id = m.track_id
    LEFT JOIN audio_features f ON f.track_id = t.id
    WHERE f.energy IS NULL OR f.energy >= threshold GROUP BY request_id
)
SELECT request_id, outcome, len(track_ids)::INT AS total, track_ids
FROM (SELECT *, if(outcome = 'ok', coalesce(ids, []), NULL) AS track_ids
      FROM asked LEFT JOIN matching USING (request_id))"""

NAME_SUGGESTIONS = f"""
WITH matching AS (
    SELECT kind, lower(name)[:size] AS typed, id, name, popularity
    FROM (SELECT 'artist' AS kind, id, name, popularity FROM artists
          UNION ALL SELECT 'track', id, name, popularity FROM tracks), (VALUES (1), (2), (3)) sizes(size)
    WHERE length(lower(name)) >= size
)
SELECT kind, typed, (row_number() OVER (PARTITION BY kind, typed ORDER BY {_BY_POPULARITY}))::INT AS suggestion_rank,
       id, name, popularity, count(*) OVER (PARTITION BY kind, typed) AS match_count
FROM matching QUALIFY suggestion_rank <= 5"""

MEMBERSHIPS_AFTER_ADDITIONS = f"""
SELECT playlist_id, track_id, added_at, added_by, position,
       first_value(created_at) OVER (PARTITION BY playlist_id, track_id ORDER BY request_id NULLS FIRST) AS created_at
FROM (SELECT * FROM playlist_tracks UNION ALL BY NAME
      SELECT request_id, target_id AS playlist_id, track_id, coalesce(added_at, {_AS_OF}) AS added_at, added_by,
             position, {_AS_OF} AS created_at
      FROM catalog_requests
      WHERE op = 'add_track' AND position >= 0 AND coalesce(length(added_by), 0) <= 255
        AND target_id IN (SELECT id FROM playlists) AND track_id IN (SELECT id FROM tracks))
QUALIFY row_number() OVER (PARTITION BY playlist_id, track_id ORDER BY request_id DESC NULLS LAST) = 1"""

KEYS_AFTER_DELETIONS = """
SELECT table_name, playlist_id, track_id, artist_id FROM (
    SELECT 'playlists' AS table_name, id AS playlist_id FROM playlists
    UNION ALL BY NAME SELECT 'tracks' AS table_name, id AS track_id FROM tracks
    UNION ALL BY NAME SELECT 'playlist_tracks' AS table_name, playlist_id, track_id FROM playlist_tracks
    UNION ALL BY NAME SELECT 'audio_features' AS table_name, track_id FROM audio_features
    UNION ALL BY NAME SELECT 'track_artists' AS table_name, track_id, artist_id FROM track_artists)
ANTI JOIN (SELECT id AS playlist_id FROM playlists JOIN catalog_requests ON target_id = id
           WHERE op = 'delete_playlist') USING (playlist_id)
ANTI JOIN (SELECT id AS track_id FROM tracks JOIN catalog_requests ON target_id = id
           WHERE op = 'delete_track') USING (track_id)"""

TRACKS_AFTER_ALBUM_DELETIONS = """
SELECT * REPLACE (if(detached, NULL, album_id) AS album_id) FROM (
    SELECT *, EXISTS (FROM albums a JOIN catalog_requests ON target_id = a.id
                      WHERE op = 'delete_album' AND a.id = album_id) AS detached
    FROM tracks)"""

RENUMBERED_POSITIONS = """
SELECT *, position <> old_position AS changed FROM (
    SELECT playlist_id, track_id, m.position AS old_position,
           (row_number() OVER (PARTITION BY playlist_id ORDER BY m.position, added_at, track_id) - 1)::INT AS position
    FROM playlist_tracks m)"""

ADDITION_VALIDATION_RESULTS = """
SELECT request_id, target_id AS playlist_id, track_id,
       CASE WHEN missing <> '' THEN 'missing' WHEN invalid <> '' THEN 'invalid' WHEN orphan <> '' THEN 'orphan' END
           AS problem,
       coalesce(nullif(missing, ''), nullif(invalid, ''), nullif(orphan, '')) AS fields
FROM (SELECT *, concat_ws(',', if(target_id IS NULL, 'playlist_id', NULL), if(track_id IS NULL, 'track_id', NULL),
                          if(position IS NULL, 'position', NULL)) AS missing,
             concat_ws(',', if(length(added_by) > 255, 'added_by', NULL), if(position < 0, 'position', NULL))
                 AS invalid,
             concat_ws(',', if(target_id IN (SELECT id FROM playlists), NULL, 'playlist_id'),
                       if(track_id IN (SELECT id FROM tracks), NULL, 'track_id')) AS orphan
      FROM catalog_requests WHERE op = 'add_track')"""

# Per table, its key and the other columns that have a rule.
_AUDITED_COLUMNS = {
    "artists": (["id"], ["name", "popularity", "followers"]),
    "albums": (["id"], ["name", "album_type"]),
    "tracks": (["id"], ["name", "duration_ms", "popularity", "album_id"]),
    "playlists": (["id"], ["name", "owner", "snapshot"]),
    "playlist_tracks": (
        ["playlist_id", "track_id"],
        ["added_at", "added_by", "position"],
    ),
    "audio_features": (["track_id"], _MEASURES.split(", ")),
    "track_artists": (["track_id", "artist_id"], []),
}

_NOT_NULL_COLUMNS = ("album_type", "duration_ms", "added_at", "position")

# When a column exceeds its limit. Any other is text of at most 255 characters.
_LIMIT_VIOLATIONS = {
    "name": "length(name) > 500",
    "popularity": "popularity NOT BETWEEN 0 AND 100",
    "followers": "followers < 0",
    "album_type": "album_type NOT IN ('album', 'single', 'compilation')",
    "duration_ms": "duration_ms NOT BETWEEN 1 AND 4294967295",
    "added_at": "false",
    "position": "position < 0",
    **{
        name: f"{name} NOT BETWEEN 0 AND 1"
        for name in ("danceability", "energy", "valence")
    },
    "tempo": "tempo <= 0",
    "key_signature": "key_signature NOT BETWEEN -1 AND 11",
    "mode": "mode NOT IN (0, 1)",
}


def _violation_conditions(table: str) -> dict[str, dict[str, str]]:
    key, others = _AUDITED_COLUMNS[table]
    missing = {
        name: f"coalesce({name}, '') = ''"
        for name in key + others
        if name in (*key, "name")
    }
    missing |= {name: f"{name} IS NULL" for name in others if name in _NOT_NULL_COLUMNS}
    invalid = {
        name: _LIMIT_VIOLATIONS.get(name, f"length({name}) > 255")
        for name in key + others
    }
    return {"missing": missing, "invalid": invalid}


TABLE_SIZES = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in _AUDITED_COLUMNS
)

CONSTRAINT_VIOLATIONS = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, unnest(['required', 'limits', 'unique']) AS rule, count(*) AS rows_checked,
       unnest([count(*) FILTER ({" OR ".join(_violation_conditions(table)["missing"].values())}),
               count(*) FILTER ({" OR ".join(_violation_conditions(table)["invalid"].values())}),
               count(*) - count(DISTINCT [{", ".join(key)}])]) AS violations
FROM {table}""" for table, (key, _) in _AUDITED_COLUMNS.items())

BAD_VALUES = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, [{", ".join(key)}] AS key, '{name}' AS field, '{problem}' AS problem,
       {name}::VARCHAR AS value
FROM {table} WHERE {condition}"""
    for table, (key, _) in _AUDITED_COLUMNS.items()
    for problem, conditions in _violation_conditions(table).items()
    for name, condition in conditions.items()
)

DUPLICATE_KEYS = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, [{", ".join(key)}] AS key, count(*) AS copies
FROM {table} GROUP BY key HAVING copies > 1"""
    for table, (key, _) in _AUDITED_COLUMNS.items()
)

ORPHANED_FOREIGN_KEYS = " UNION ALL ".join(
    f"""
SELECT '{child}' AS child_table, '{column}' AS child_column, {column} AS missing_id, count(*) AS child_rows
FROM {child} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {parent}) GROUP BY {column}"""
    for child, column, parent in [
        ("tracks", "album_id", "albums"),
        ("playlist_tracks", "playlist_id", "playlists"),
        ("playlist_tracks", "track_id", "tracks"),
        ("audio_features", "track_id", "tracks"),
        ("track_artists", "track_id", "tracks"),
        ("track_artists", "artist_id", "artists"),
    ]
)

TRACKS_WITHOUT_ENERGY = """
SELECT *, row_number() OVER (ORDER BY playlist_count DESC, track_id) AS priority FROM (
    SELECT m.track_id, t.name, if(f.track_id IS NULL, 'no_row', 'no_energy') AS gap, count(*) AS playlist_count,
           max(m.added_at) AS last_added_at
    FROM playlist_tracks m JOIN tracks t ON t.id = m.track_id LEFT JOIN audio_features f ON f.track_id = t.id
    WHERE f.energy IS NULL GROUP BY ALL)"""

DUPLICATE_RELEASES = """
WITH credited AS (SELECT DISTINCT artist_id, tracks.* FROM tracks JOIN track_artists ON track_id = id)
SELECT a.id AS track_a, b.id AS track_b, count(*) AS shared_artists,
       abs(a.duration_ms - b.duration_ms) AS duration_gap_ms,
       if(coalesce(b.popularity, -1e99) > coalesce(a.popularity, -1e99), b.id, a.id) AS preferred_id
FROM credited a JOIN credited b ON a.artist_id = b.artist_id AND lower(a.name) = lower(b.name) AND a.id < b.id
WHERE abs(a.duration_ms - b.duration_ms) <= 2000 GROUP BY ALL"""

MERGED_MEMBERSHIPS = f"""
WITH RECURSIVE links AS (
    SELECT unnest([track_a, track_b]) AS id, unnest([track_b, track_a]) AS other FROM ({DUPLICATE_RELEASES})
), reached(id, other) AS (
    SELECT id, id FROM tracks UNION SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
), survivors AS (
    SELECT reached.id, first(other ORDER BY popularity DESC NULLS LAST, other) AS survivor
    FROM reached JOIN tracks ON tracks.id = other GROUP BY ALL
)
SELECT playlist_id, coalesce(survivor, m.track_id) AS track_id, added_at, added_by, position, created_at,
       m.track_id AS old_track_id, count(*) OVER merged AS merged_rows
FROM playlist_tracks m LEFT JOIN survivors ON id = m.track_id
WINDOW merged AS (PARTITION BY playlist_id, coalesce(survivor, m.track_id))
QUALIFY row_number() OVER (merged ORDER BY position DESC, added_at DESC, m.track_id) = 1"""


def _diagnosis_cte(
    table: str, record_id: str, other_id: str = "NULL", **parents: str
) -> str:
    stays = "coalesce(reason = 'detached', true)"
    lacking = [
        f"{name} NOT IN (SELECT record_id FROM {parent}_rows WHERE {stays})"
        for name, parent in parents.items()
    ]
    return f"""{table}_rows AS (
    SELECT '{table}' AS table_name, {record_id} AS record_id, {other_id}::VARCHAR AS other_id, CASE
        WHEN {" OR ".join(_violation_conditions(table)["missing"].values())} THEN 'required'
        WHEN {" OR ".join(_violation_conditions(table)["invalid"].values())} THEN 'limits'
        WHEN {" OR ".join(lacking) or "false"} THEN '{"detached" if table == "tracks" else "orphan"}'
        WHEN row_number() OVER (PARTITION BY record_id, other_id) > 1 THEN 'repeat' END AS reason
    FROM {table})"""


REPAIRED_ROWS = f"""
WITH {", ".join(_diagnosis_cte(table, "id") for table in ("artists", "albums", "playlists"))},
{_diagnosis_cte("tracks", "id", album_id="albums")},
{_diagnosis_cte("playlist_tracks", "track_id", "playlist_id", playlist_id="playlists", track_id="tracks")},
{_diagnosis_cte("audio_features", "track_id", track_id="tracks")},
{_diagnosis_cte("track_artists", "track_id", "artist_id", track_id="tracks", artist_id="artists")}
SELECT * FROM ({" UNION ALL ".join(f"FROM {table}_rows" for table in _AUDITED_COLUMNS)})
WHERE reason IS NOT NULL"""
