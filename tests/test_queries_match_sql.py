"""Test that every query with an exact result returns the same columns, types and rows as its reference SQL."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import FORCE_LARGE_GROUPS_CONF, assert_matches_sql
from tunetable.plans.catalog import queries as catalog
from tunetable.plans.catalog import sql as catalog_sql
from tunetable.plans.discovery import queries as discovery
from tunetable.plans.discovery import sql as discovery_sql
from tunetable.plans.events import queries as events
from tunetable.plans.events import sql as events_sql
from tunetable.plans.ingest import queries as ingest
from tunetable.plans.ingest import sql as ingest_sql
from tunetable.plans.ingest import stages as ingest_stages
from tunetable.session import session_settings
from tunetable.streaming import queries as streaming
from tunetable.streaming import sql as streaming_sql

REFERENCE_SQL = {
    ingest.ingest_catalog: ingest_sql.INGEST_COUNTS,
    ingest.ingest_artists: ingest_sql.INGESTED_ARTISTS,
    ingest.ingest_albums: ingest_sql.INGESTED_ALBUMS,
    ingest.ingest_tracks: ingest_sql.INGESTED_TRACKS,
    ingest.ingest_playlists: ingest_sql.INGESTED_PLAYLISTS,
    ingest.ingest_playlist_tracks: ingest_sql.INGESTED_MEMBERSHIPS,
    ingest.ingest_audio_features: ingest_sql.INGESTED_FEATURES,
    ingest.ingest_track_artists: ingest_sql.INGESTED_CREDITS,
    ingest.ingest_quarantine: ingest_sql.QUARANTINED_RECORDS,
    ingest.ingest_strict_verdicts: ingest_sql.STRICT_VALIDATION_RESULTS,
    ingest.ingest_run_stats: ingest_sql.RUN_STATISTICS,
    ingest.flatten_playlist_items: ingest_sql.ITEM_HISTORY,
    ingest.playlist_snapshot_diff: ingest_sql.SNAPSHOT_DIFFERENCES,
    ingest.ingest_export_folder: ingest_sql.FILE_SUMMARY,
    ingest.popularity_history: ingest_sql.POPULARITY_VERSIONS,
    ingest.sync_exports_to_log: ingest_sql.SNAPSHOT_EVENTS,
    ingest.rebuild_catalog: ingest_sql.REBUILT_PLAYLIST_COUNTS,
    ingest_stages.exported_playlists: ingest_sql.EXPORTED_PLAYLISTS,
    ingest_stages.exported_features: ingest_sql.EXPORTED_FEATURES,
    ingest_stages.exported_credits: ingest_sql.EXPORTED_CREDITS,
    ingest_stages.first_copies: ingest_sql.FIRST_OCCURRENCES,
    ingest_stages.normalized_artists: ingest_sql.NORMALIZED_ARTISTS,
    ingest_stages.normalized_albums: ingest_sql.NORMALIZED_ALBUMS,
    ingest_stages.normalized_tracks: ingest_sql.NORMALIZED_TRACKS,
    ingest_stages.normalized_playlists: ingest_sql.NORMALIZED_PLAYLISTS,
    ingest_stages.normalized_memberships: ingest_sql.NORMALIZED_MEMBERSHIPS,
    ingest_stages.normalized_features: ingest_sql.NORMALIZED_FEATURES,
    ingest_stages.normalized_credits: ingest_sql.NORMALIZED_CREDITS,
    ingest_stages.submitted_totals: ingest_sql.SUBMITTED_TOTALS,
    ingest_stages.changed_entities: ingest_sql.CHANGED_ENTITIES,
    ingest_stages.changed_memberships: ingest_sql.CHANGED_MEMBERSHIPS,
    catalog.catalog_tables: catalog_sql.TABLE_SIZES,
    catalog.playlist_tracks_by_energy: catalog_sql.TRACKS_BY_ENERGY,
    catalog.playlist_tracks_with_artists: catalog_sql.TRACKS_WITH_ARTISTS,
    catalog.playlist_document: catalog_sql.PLAYLIST_DOCUMENTS,
    catalog.playlist_profile: catalog_sql.PLAYLIST_PROFILES,
    catalog.artist_summary: catalog_sql.ARTIST_SUMMARIES,
    catalog.artist_summary_catalog_scope: catalog_sql.CATALOG_SUMMARY_PER_ARTIST,
    catalog.artist_document: catalog_sql.ARTIST_DOCUMENTS,
    catalog.artist_with_tracks: catalog_sql.ARTISTS_WITH_TRACKS,
    catalog.artist_with_tracks_catalog_scope: catalog_sql.ARTISTS_WITH_CATALOG_TRACKS,
    catalog.artist_top_tracks: catalog_sql.ARTIST_TOP_TRACKS,
    catalog.artist_average_features: catalog_sql.ARTIST_FEATURE_MEANS,
    catalog.catalog_average_features: catalog_sql.CATALOG_FEATURE_MEANS,
    catalog.artist_reach: catalog_sql.ARTIST_REACH,
    catalog.listed_album_summary: catalog_sql.LISTED_ALBUMS,
    catalog.find_by_id: catalog_sql.FOUND_ROWS,
    catalog.answer_playlist_requests: catalog_sql.PLAYLIST_ANSWERS,
    catalog.name_autocomplete: catalog_sql.NAME_SUGGESTIONS,
    catalog.add_playlist_tracks: catalog_sql.MEMBERSHIPS_AFTER_ADDITIONS,
    catalog.addition_verdicts: catalog_sql.ADDITION_VALIDATION_RESULTS,
    catalog.delete_cascade: catalog_sql.KEYS_AFTER_DELETIONS,
    catalog.delete_albums_set_null: catalog_sql.TRACKS_AFTER_ALBUM_DELETIONS,
    catalog.renumber_playlist_positions: catalog_sql.RENUMBERED_POSITIONS,
    catalog.audit_catalog_constraints: catalog_sql.CONSTRAINT_VIOLATIONS,
    catalog.catalog_bad_values: catalog_sql.BAD_VALUES,
    catalog.catalog_repeated_keys: catalog_sql.DUPLICATE_KEYS,
    catalog.catalog_orphans: catalog_sql.ORPHANED_FOREIGN_KEYS,
    catalog.tracks_missing_features: catalog_sql.TRACKS_WITHOUT_ENERGY,
    catalog.merge_duplicate_tracks: catalog_sql.MERGED_MEMBERSHIPS,
    catalog.repair_catalog: catalog_sql.REPAIRED_ROWS,
    catalog.duplicate_track_releases: catalog_sql.DUPLICATE_RELEASES,
    events.append_events: events_sql.LOG_WITH_FEED,
    events.event_feed_rejects: events_sql.FEED_REJECTS,
    events.events_from_catalog: events_sql.CATALOG_EVENTS,
    events.top_artists: events_sql.TOP_ARTISTS,
    events.daily_top_artists: events_sql.DAILY_TOP_ARTISTS,
    events.rising_artists: events_sql.RISING_ARTISTS,
    events.artist_chart_streaks: events_sql.CHART_STREAKS,
    events.artist_rolling_reach: events_sql.ROLLING_REACH,
    events.playlist_energy_distribution: events_sql.ENERGY_DISTRIBUTION,
    events.energy_trend: events_sql.ENERGY_TREND,
    events.playlist_top_artists_approx: events_sql.PLAYLIST_TOP_ARTISTS,
    events.playlist_contents_as_of: events_sql.CONTENTS_AT_NEW_YEAR,
    events.playlist_track_stays: events_sql.MEMBERSHIP_INTERVALS,
    events.track_retention_curves: events_sql.RETENTION_CURVES,
    events.reconcile_log_with_catalog: events_sql.LOG_MISMATCHES,
    events.playlist_monthly_churn: events_sql.MONTHLY_CHURN,
    events.late_event_report: events_sql.DELIVERY_REPORT,
    streaming.stream_ingest_catalog: streaming_sql.TRACK_USAGE_AFTER_INGEST,
    streaming.stream_dedup_events: streaming_sql.DISTINCT_EVENTS,
    streaming.stream_quick_removals: streaming_sql.QUICK_REMOVALS,
    streaming.stream_playlist_sizes: streaming_sql.PLAYLIST_SIZES,
    streaming.stream_edit_sessions: streaming_sql.EDIT_SESSIONS,
    streaming.stream_daily_top_artists: streaming_sql.DAILY_CHART,
    streaming.stream_energy_windows: streaming_sql.ENERGY_WINDOWS,
    streaming.stream_album_additions: streaming_sql.ALBUM_WEEKS,
    discovery.related_tracks: discovery_sql.RELATED_TRACKS,
    discovery.similar_playlists: discovery_sql.SIMILAR_PLAYLISTS,
    discovery.playlist_copy_families: discovery_sql.PLAYLIST_CLUSTERS,
    discovery.artist_collaboration_groups: discovery_sql.COLLABORATION_GROUPS,
    discovery.artist_influence: discovery_sql.ARTIST_INFLUENCE,
    discovery.artist_collaboration_distance: discovery_sql.COLLABORATION_DISTANCES,
}


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir"])
def comparisons(request, spark) -> dict[Callable, Future]:
    """Run the selected comparisons on a dataset concurrently, since a single small query leaves cores idle."""
    data_dir = request.getfixturevalue(request.param)
    settings = FORCE_LARGE_GROUPS_CONF if request.param == "awkward_dir" else {}

    def compare_with_reference(query: Callable) -> None:
        session = spark.newSession()
        with session_settings(session, settings):
            assert_matches_sql(query(session, data_dir), data_dir, REFERENCE_SQL[query])

    selected_queries = [
        test.callspec.params["query"]
        for test in request.session.items
        if test.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(compare_with_reference, query)
            for query in REFERENCE_SQL
            if query in selected_queries
        }


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
