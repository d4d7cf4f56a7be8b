"""DuckDB batch equivalents of the streaming jobs, used by the tests to verify each job's final output."""

from tunetable.plans.events.sql import (
    ADDS,
    EDITS,
    HAS_ENERGY,
    daily_chart,
    latest_edits_sql,
)
from tunetable.plans.ingest.sql import build_ingest_ctes

TRACK_USAGE_AFTER_INGEST = f"""WITH {build_ingest_ctes(parents_in_run_order=True)}
SELECT id, name, popularity, album_id, energy,
       (SELECT count(*) FROM final_playlist_tracks m WHERE m.track_id = id) AS playlist_count,
       (SELECT count(DISTINCT artist_id) FROM final_track_artists c WHERE c.track_id = id) AS artist_count
FROM final_tracks LEFT JOIN final_audio_features ON track_id = id"""

DISTINCT_EVENTS = "SELECT DISTINCT * EXCLUDE (inserted_at) FROM playlist_track_events"

QUICK_REMOVALS = f"""
SELECT DISTINCT playlist_id, track_id, a.added_at, r.added_at AS removed_at,
       ((epoch_us(r.added_at) - epoch_us(a.added_at)) // 1000000)::INT AS seconds_kept
FROM {ADDS} a JOIN playlist_track_events r USING (playlist_id, track_id)
WHERE r.action = 'remove' AND epoch_us(r.added_at) - epoch_us(a.added_at) BETWEEN 0 AND 600000000"""

PLAYLIST_SIZES = f"""
SELECT playlist_id, count(*) FILTER (action = 'add') AS current_tracks,
       count(*) FILTER (action = 'remove') AS removed_tracks, max(last_event_at) AS last_event_at
FROM ({latest_edits_sql()}) GROUP BY playlist_id"""

EDIT_SESSIONS = f"""
WITH moments AS (
    SELECT playlist_id, added_at, count(*) FILTER (action = 'add') AS adds, count(*) - adds AS removes,
           epoch_us(added_at) - lag(epoch_us(added_at)) OVER (PARTITION BY playlist_id ORDER BY added_at) AS pause
    FROM {EDITS} GROUP BY playlist_id, added_at
)
SELECT playlist_id, min(added_at) AS session_start, max(added_at) AS session_end,
       sum(adds)::BIGINT AS additions, sum(removes)::BIGINT AS removals
FROM (SELECT *, sum(if(pause > 1800000000, 1, 0)) OVER (PARTITION BY playlist_id ORDER BY added_at) AS session
      FROM moments)
GROUP BY playlist_id, session"""

DAILY_CHART = f"SELECT * EXCLUDE (total_additions) FROM ({daily_chart()})"

ENERGY_WINDOWS = f"""
SELECT to_timestamp(start) AS window_start, to_timestamp(start + 86400) AS window_end,
       count(*) FILTER (action = 'add') AS additions, count(*) FILTER (action = 'remove') AS removals,
       avg(energy) FILTER (action = 'add' AND {HAS_ENERGY}) AS avg_energy
FROM (SELECT *, (floor(epoch(added_at) / 21600) - unnest([0, 1, 2, 3])) * 21600 AS start FROM {EDITS})
GROUP BY start"""

ALBUM_WEEKS = f"""
SELECT date_trunc('week', date)::DATE AS week_start, album_id, a.name AS album_name, album_type,
       count(*) AS additions, sum(duration_ms)::BIGINT AS added_duration_ms
FROM {ADDS} JOIN tracks t ON t.id = track_id JOIN albums a ON a.id = album_id GROUP BY ALL"""
