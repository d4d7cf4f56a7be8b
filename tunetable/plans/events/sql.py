"""The results of the event queries, stated independently in DuckDB's SQL. The tests compare the two.

Where a query estimates, the statement gives the exact value, and the tests allow the estimate its error.
"""

DAY = "timezone('UTC', added_at)::DATE"
MONTH = f"(year({DAY}) * 100 + month({DAY}))::INT"
ADDS = f"(SELECT *, {DAY} AS date FROM playlist_track_events WHERE action = 'add')"
EDITS = "(SELECT * FROM playlist_track_events WHERE action IN ('add', 'remove'))"

# DuckDB answers isnan() from Parquet statistics, which leave NaN out, so NaN is recognized by its text.
HAS_ENERGY = "energy > 0 AND energy::VARCHAR NOT LIKE '%nan'"
ADDS_WITH_ENERGY = f"(SELECT * FROM {ADDS} WHERE {HAS_ENERGY})"

_FIELD_RULES = {
    "playlist_id": "playlist_id IS NOT NULL",
    "track_id": "track_id IS NOT NULL",
    "artist_id": "artist_id IS NOT NULL",
    "added_at": "strftime(try_cast(added_at AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = added_at"
    " AND year(try_cast(added_at AS TIMESTAMP)) BETWEEN 1970 AND 2105",
    "action": "action IN ('add', 'remove')",
    "popularity": r"regexp_full_match(popularity, '\d+') AND try_cast(popularity AS DOUBLE) <= 65535",
    "energy": r"regexp_full_match(energy, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    " AND isfinite(try_cast(energy AS FLOAT))",
}

FEED_REJECTS = " UNION ALL ".join(f"""
SELECT line_id, '{name}' AS field, if({name} IS NULL, 'missing', 'invalid') AS problem, {name} AS raw_value
FROM event_feed WHERE ({rule}) IS NOT TRUE""" for name, rule in _FIELD_RULES.items())

LOG_WITH_FEED = f"""
SELECT *, {MONTH} AS month FROM (
    SELECT * FROM playlist_track_events
    UNION ALL
    SELECT playlist_id, track_id, artist_id, timezone('UTC', try_cast(added_at AS TIMESTAMP)), action,
           try_cast(popularity AS INT), try_cast(energy AS FLOAT), inserted_at
    FROM event_feed WHERE {" AND ".join(_FIELD_RULES.values())})"""

CATALOG_EVENTS = f"""
SELECT DISTINCT m.playlist_id, m.track_id, coalesce(c.artist_id, '') AS artist_id, m.added_at, 'add' AS action,
       coalesce(t.popularity, 0) AS popularity, coalesce(f.energy, 0)::DOUBLE::FLOAT AS energy, {MONTH} AS month
FROM playlist_tracks m JOIN tracks t ON t.id = m.track_id
LEFT JOIN track_artists c ON c.track_id = t.id LEFT JOIN audio_features f ON f.track_id = t.id"""

_CHART_METRICS = """count(DISTINCT track_id) AS unique_tracks_added, avg(popularity) AS avg_popularity,
       count(*) AS total_additions"""
_CHART_ORDER = "unique_tracks_added DESC, avg_popularity DESC, artist_id"


def daily_chart(condition: str = "true") -> str:
    """The top five artists of each day, over the additions that meet a condition."""
    return f"""
SELECT *, (row_number() OVER (PARTITION BY date ORDER BY {_CHART_ORDER}))::INT AS daily_rank
FROM (SELECT date, artist_id, {_CHART_METRICS} FROM {ADDS} WHERE {condition} GROUP BY ALL) QUALIFY daily_rank <= 5"""


TOP_ARTISTS = f"""
SELECT *, (row_number() OVER (ORDER BY {_CHART_ORDER}))::INT AS artist_rank
FROM (SELECT artist_id, {_CHART_METRICS} FROM {ADDS} WHERE added_at >= '2024-01-03 12:00:00+00' GROUP BY ALL)
QUALIFY artist_rank <= 10"""

DAILY_TOP_ARTISTS = f"""
SELECT * REPLACE (round_even(avg_popularity * 100, 0) / 100 AS avg_popularity)
FROM ({daily_chart("added_at >= '2024-01-26 12:00:00+00'")})"""

CHART_STREAKS = f"""
SELECT artist_id, min(date) AS first_date, max(date) AS last_date, count(*)::INT AS days,
       min(daily_rank) AS best_rank, (count(*) FILTER (daily_rank = 1))::INT AS days_at_top
FROM (SELECT *, sum(starts) OVER (PARTITION BY artist_id ORDER BY date) AS streak
      FROM (SELECT *, (date - 1 IS DISTINCT FROM lag(date) OVER (PARTITION BY artist_id ORDER BY date))::INT AS starts
            FROM ({daily_chart()})))
GROUP BY artist_id, streak"""

RISING_ARTISTS = f"""
WITH weekly AS (
    SELECT date_trunc('week', date)::DATE AS week_start, artist_id, count(DISTINCT playlist_id) AS playlists
    FROM {ADDS} GROUP BY ALL
), gains AS (
    SELECT w.*, coalesce(p.playlists, 0) AS previous_playlists, w.playlists - previous_playlists AS gain
    FROM weekly w LEFT JOIN weekly p ON p.artist_id = w.artist_id AND p.week_start = w.week_start - 7
)
SELECT *, (row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, previous_playlists, artist_id))::INT
              AS rise_rank
FROM gains WHERE gain > 0 QUALIFY rise_rank <= 10"""

ROLLING_REACH = f"""
SELECT d.artist_id, d.date, count(*) AS additions_7d, count(DISTINCT playlist_id) AS playlists_7d,
       count(DISTINCT track_id) AS tracks_7d
FROM (SELECT DISTINCT artist_id, date FROM {ADDS}) d
JOIN {ADDS} e ON e.artist_id = d.artist_id AND e.date BETWEEN d.date - 6 AND d.date
GROUP BY ALL"""

PLAYLIST_TOP_ARTISTS = f"""
SELECT playlist_id,
       (row_number() OVER (PARTITION BY playlist_id ORDER BY count(*) DESC, artist_id))::INT AS artist_rank,
       artist_id, count(*) AS estimated_additions,
       (sum(count(*)) OVER (PARTITION BY playlist_id))::BIGINT AS total_tracks
FROM {ADDS_WITH_ENERGY} GROUP BY playlist_id, artist_id QUALIFY artist_rank <= 5"""

PLAYLIST_QUANTILES = f"""
SELECT playlist_id, count(*) AS total_tracks, quantile_cont(energy::DOUBLE, 0.25) AS energy_p25,
       quantile_cont(energy::DOUBLE, 0.5) AS energy_p50, quantile_cont(energy::DOUBLE, 0.9) AS energy_p90,
       avg(energy) AS avg_energy
FROM {ADDS_WITH_ENERGY} GROUP BY playlist_id"""

ENERGY_DISTRIBUTION = f"""
SELECT *, (row_number() OVER (ORDER BY avg_energy DESC, playlist_id))::INT AS playlist_rank
FROM ({PLAYLIST_QUANTILES})
JOIN (SELECT playlist_id, list(artist_id ORDER BY artist_rank) AS top_artists_by_frequency
      FROM ({PLAYLIST_TOP_ARTISTS}) GROUP BY playlist_id) USING (playlist_id)
WHERE total_tracks >= 5 QUALIFY playlist_rank <= 20"""

SORTED_ENERGIES = f"""
SELECT playlist_id, avg(energy) AS avg_energy, list(energy::DOUBLE ORDER BY energy) AS energies
FROM {ADDS_WITH_ENERGY} GROUP BY playlist_id"""

ENERGY_TREND = f"""
SELECT date, avg(energy) AS daily_avg_energy, count(*) AS daily_additions,
       count(DISTINCT playlist_id) AS active_playlists,
       avg(avg(energy)) OVER (ORDER BY date ROWS 6 PRECEDING) AS energy_7day_moving_avg,
       avg(energy) - lag(avg(energy)) OVER (ORDER BY date) AS energy_day_change
FROM {ADDS_WITH_ENERGY} WHERE added_at >= '2024-01-03 12:00:00+00' GROUP BY date"""

AUDIENCE_OVERLAP = f"""
WITH leaders AS (
    SELECT artist_id, list(DISTINCT playlist_id) AS audience FROM {ADDS}
    GROUP BY artist_id ORDER BY count(*) DESC, artist_id LIMIT 50
)
SELECT a.artist_id AS artist_a, b.artist_id AS artist_b,
       len(list_intersect(a.audience, b.audience)) AS shared_playlists,
       len(list_distinct(a.audience || b.audience)) AS either_playlists
FROM leaders a JOIN leaders b ON a.artist_id < b.artist_id"""

_ROLLUP_METRICS = """count(DISTINCT track_id) AS unique_tracks, count(*) AS total_additions,
       avg(popularity) AS avg_popularity, avg(energy) AS avg_energy"""

ARTIST_DAYS = f"SELECT date, artist_id, {_ROLLUP_METRICS} FROM {ADDS} GROUP BY ALL"

ARTIST_DAYS_WITH_FEED = f"""
SELECT {DAY} AS date, artist_id, {_ROLLUP_METRICS} FROM ({LOG_WITH_FEED}) WHERE action = 'add' GROUP BY ALL"""

COMPACTED_ARTIST_DAYS = f"""
SELECT date, artist_id, {_ROLLUP_METRICS}, count(DISTINCT timezone('UTC', inserted_at)::DATE) AS merged_states
FROM {ADDS} GROUP BY ALL"""

WEEKLY_CHARTS = f"""
WITH events AS (
    SELECT *, NULL::DATE AS arrived FROM playlist_track_events
    UNION ALL BY NAME
    SELECT *, timezone('UTC', inserted_at)::DATE AS arrived
    FROM ({LOG_WITH_FEED.replace("FROM playlist_track_events", "FROM playlist_track_events WHERE false")})
)
SELECT *, (row_number() OVER (PARTITION BY report_date ORDER BY unique_tracks DESC, artist_id))::INT AS chart_rank
FROM (SELECT report_date, artist_id, {_ROLLUP_METRICS}
      FROM (SELECT DISTINCT timezone('UTC', inserted_at)::DATE AS report_date FROM event_feed)
      JOIN events ON {DAY} >= report_date - 7 AND coalesce(arrived <= report_date, true)
      WHERE action = 'add' GROUP BY ALL)
QUALIFY chart_rank <= 50"""

PURGED_ARTIST_DAYS = f"""
SELECT date, artist_id, count(*) FILTER (erased) AS purged_additions,
       count(DISTINCT track_id) FILTER (NOT erased) AS unique_tracks, count(*) FILTER (NOT erased) AS total_additions,
       avg(popularity) FILTER (NOT erased) AS avg_popularity, avg(energy) FILTER (NOT erased) AS avg_energy
FROM (SELECT *, EXISTS (
          FROM catalog_requests r WHERE target_id <> '' AND (
              op = 'delete_playlist' AND target_id = e.playlist_id OR op = 'delete_track' AND target_id = e.track_id)
      ) AS erased FROM {ADDS} e)
GROUP BY date, artist_id"""

LEADING_ARTIST_DAYS = f"""
SELECT *, (row_number() OVER (ORDER BY date DESC, unique_tracks DESC, artist_id))::INT AS report_rank
FROM ({ARTIST_DAYS}) WHERE date >= '2024-01-26' QUALIFY report_rank <= 50"""

ARTIST_MONTHS = f"""
SELECT month, artist_id, {_ROLLUP_METRICS}, count(DISTINCT date)::INT AS active_days
FROM (SELECT *, {MONTH} AS month FROM {ADDS}) GROUP BY GROUPING SETS ((month, artist_id), (month))"""


def latest_edits_sql(condition: str = "true") -> str:
    """Per playlist and track, the time and action of the latest edit that meets a condition."""
    return f"""
SELECT playlist_id, track_id, added_at AS last_event_at, action FROM {EDITS} WHERE {condition}
QUALIFY row_number() OVER (PARTITION BY playlist_id, track_id ORDER BY added_at DESC, action DESC) = 1"""


CONTENTS_AT_NEW_YEAR = f"""
SELECT playlist_id, track_id, last_event_at AS last_added_at,
       (row_number() OVER (PARTITION BY playlist_id ORDER BY last_event_at, track_id) - 1)::INT AS position
FROM ({latest_edits_sql("added_at <= '2024-01-01 00:00:00+00'")}) WHERE action = 'add'"""

MEMBERSHIP_INTERVALS = f"""
WITH closed AS (
    SELECT a.playlist_id, a.track_id, a.added_at, r.added_at AS removed_at
    FROM {ADDS} a ASOF LEFT JOIN (SELECT * FROM playlist_track_events WHERE action = 'remove') r
      ON r.playlist_id = a.playlist_id AND r.track_id = a.track_id AND r.added_at >= a.added_at
)
SELECT playlist_id, track_id,
       (row_number() OVER (PARTITION BY playlist_id, track_id ORDER BY min(added_at)))::INT AS stay_number,
       min(added_at) AS added_at, removed_at,
       (epoch_us(removed_at) - epoch_us(min(added_at))) // 1000000 AS stay_seconds
FROM closed GROUP BY playlist_id, track_id, removed_at"""

RETENTION_CURVES = f"""
WITH past AS (
    FROM playlist_track_events WHERE added_at <= '2024-02-02 12:00:00+00'
), stays AS (
    SELECT least(greatest(max(e.popularity), 0), 99) // 20 * 20 AS popularity_band, removed_at,
           ((epoch_us(coalesce(removed_at, '2024-02-02 12:00:00+00')) - epoch_us(added_at)) // 86400000000)::INT AS days
    FROM ({MEMBERSHIP_INTERVALS.replace("playlist_track_events", "past")}) JOIN past e USING (playlist_id, track_id, added_at)
    WHERE action = 'add' GROUP BY playlist_id, track_id, added_at, removed_at
), lengths AS (
    SELECT popularity_band, days,
           (SELECT count(*) FROM stays o WHERE o.popularity_band = s.popularity_band AND o.days >= s.days) AS at_risk,
           count(removed_at) AS removed, count(*) FILTER (removed_at IS NULL) AS still_open
    FROM stays s GROUP BY popularity_band, days
)
SELECT *, product(1 - removed / at_risk) OVER (PARTITION BY popularity_band ORDER BY days) AS retention FROM lengths"""

LOG_MISMATCHES = f"""
SELECT playlist_id, track_id,
       CASE action WHEN 'add' THEN 'missing_in_catalog' WHEN 'remove' THEN 'removed_in_log' ELSE 'never_logged' END
           AS finding,
       last_event_at, added_at AS catalog_added_at
FROM ({latest_edits_sql()}) FULL JOIN playlist_tracks USING (playlist_id, track_id)
WHERE (action IS NOT DISTINCT FROM 'add') = (added_at IS NULL)"""

MONTHLY_CHURN = f"""
SELECT playlist_id, month, additions, removals, additions - removals AS net_change,
       (sum(additions - removals) OVER (PARTITION BY playlist_id ORDER BY month))::BIGINT AS running_net,
       removals / nullif(additions, 0) AS removal_ratio, active_days
FROM (SELECT playlist_id, {MONTH} AS month, count(*) FILTER (action = 'add') AS additions,
             count(*) FILTER (action = 'remove') AS removals, count(DISTINCT {DAY})::INT AS active_days
      FROM {EDITS} GROUP BY ALL)"""

DELIVERY_REPORT = f"""
SELECT arrival_date, count(*) AS events, count(*) FILTER (delay > 3600) AS late_events,
       max(delay) AS max_delay_seconds, count(*) FILTER (delivery > 1) AS repeated_events,
       count(DISTINCT (date, artist_id)) FILTER (action = 'add' AND date < arrival_date) AS reopened_rollup_rows
FROM (SELECT *, {DAY} AS date, timezone('UTC', inserted_at)::DATE AS arrival_date,
             (epoch_us(inserted_at) - epoch_us(added_at)) // 1000000 AS delay,
             row_number() OVER (PARTITION BY playlist_id, track_id, artist_id, added_at, action, popularity, energy
                                ORDER BY inserted_at) AS delivery
      FROM playlist_track_events)
GROUP BY arrival_date"""
