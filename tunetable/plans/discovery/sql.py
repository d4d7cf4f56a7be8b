"""Brute-force DuckDB SQL reference implementations that the tests compare with the exact discovery queries."""

RELATED_TRACKS = """
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY track_id) AS listings FROM playlist_tracks)
SELECT a.track_id,
       (row_number() OVER (PARTITION BY a.track_id ORDER BY count(*) DESC, b.listings, b.track_id))::INT
           AS related_rank,
       b.track_id AS related_id, count(*) AS shared_playlists, count(*) / sqrt(a.listings * b.listings) AS similarity
FROM counted a JOIN counted b ON a.playlist_id = b.playlist_id AND a.track_id <> b.track_id
GROUP BY a.track_id, a.listings, b.track_id, b.listings QUALIFY related_rank <= 10"""

SIMILAR_PLAYLISTS = """
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY playlist_id) AS size FROM playlist_tracks)
SELECT a.playlist_id AS playlist_a, b.playlist_id AS playlist_b, count(*) AS shared_tracks,
       a.size + b.size - count(*) AS all_tracks, shared_tracks / all_tracks AS similarity
FROM sized a JOIN sized b ON a.track_id = b.track_id AND a.playlist_id < b.playlist_id
GROUP BY a.playlist_id, a.size, b.playlist_id, b.size HAVING 2 * shared_tracks >= all_tracks"""

# Connected components: propagate the minimum label over the bidirectional edges in `links` until convergence.
_COMPONENTS = """
components(node, label) USING KEY (node) AS (
    SELECT DISTINCT a, a FROM links
    UNION ALL
    SELECT b, min(changed.label) FROM components changed
    JOIN links ON a = changed.node JOIN recurring.components known ON known.node = b
    WHERE changed.label < known.label GROUP BY b
)"""

PLAYLIST_CLUSTERS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([playlist_a, playlist_b]) AS a, unnest([playlist_b, playlist_a]) AS b FROM ({SIMILAR_PLAYLISTS})
), {_COMPONENTS}
SELECT playlist_id, label AS family_id, count(*) OVER (PARTITION BY label) AS family_size,
       first_value(playlist_id) OVER (PARTITION BY label ORDER BY min(added_at), playlist_id) AS original_id
FROM components JOIN playlist_tracks ON playlist_id = node GROUP BY playlist_id, label"""

_COLLABORATIONS = """
credits AS (SELECT DISTINCT * FROM track_artists WHERE artist_id IN (SELECT id FROM artists)),
links AS MATERIALIZED (
    SELECT x.artist_id AS a, y.artist_id AS b, count(*) AS weight
    FROM credits x JOIN credits y ON x.track_id = y.track_id AND x.artist_id <> y.artist_id GROUP BY ALL
)"""

COLLABORATION_GROUPS = f"""
WITH RECURSIVE {_COLLABORATIONS}, {_COMPONENTS}
SELECT id AS artist_id, coalesce(label, id) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       (SELECT count(*) FROM links WHERE a = id) AS collaborators
FROM artists LEFT JOIN components ON node = id"""

ARTIST_INFLUENCE = f"""
WITH RECURSIVE {_COLLABORATIONS}, nodes AS MATERIALIZED (
    SELECT id, (SELECT coalesce(sum(weight), 0)::BIGINT FROM links WHERE a = id) AS total, count(*) OVER () AS n
    FROM artists
), scores(step, id, total, score) AS (
    SELECT 0, id, total, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, id, total, 0.15::DOUBLE / n + 0.85 * (coalesce(received, 0) + unlinked / n)
    FROM (SELECT step, sum(if(total = 0, score, 0)) AS unlinked FROM scores WHERE step < 20 GROUP BY step), nodes
    LEFT JOIN (SELECT b, sum(score * weight / total) AS received FROM scores JOIN links ON a = id GROUP BY b) ON b = id
)
SELECT id AS artist_id, score AS influence, total AS link_weight FROM scores WHERE step = 20"""

COLLABORATION_DISTANCES = f"""
WITH RECURSIVE {_COLLABORATIONS}, reached(node, hops, via_id) USING KEY (node) AS (
    (SELECT id, 0, NULL::VARCHAR FROM artists ORDER BY followers DESC NULLS LAST, id LIMIT 1)
    UNION ALL
    SELECT b, min(hops) + 1, min(a) FROM reached JOIN links ON a = node
    WHERE b NOT IN (SELECT node FROM recurring.reached) GROUP BY b
)
SELECT id AS artist_id, hops, via_id FROM artists LEFT JOIN reached ON node = id"""
