"""Load playlist exports and events into Parquet tables, keep them up to date, and query them."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tunetable.functions.text import to_json_object
from tunetable.plans.catalog import (
    artists,
    export,
    maintenance,
    playlists,
    repair,
    serving,
)
from tunetable.plans.catalog import queries as catalog_queries
from tunetable.plans.discovery import queries as discovery_queries
from tunetable.plans.events import log as event_log
from tunetable.plans.events import queries as event_queries
from tunetable.plans.events import rollup, upkeep
from tunetable.plans.ingest import folders, load, stages, sync
from tunetable.plans.ingest import queries as ingest_queries
from tunetable.plans.learning import queries as learning_queries
from tunetable.session import build_session
from tunetable.sources.exports import read_export_files
from tunetable.sources.readers import read_catalog, read_table
from tunetable.sources.schemas import (
    CATALOG_REQUESTS,
    EVENT_FEED,
    EVENTS,
    FEATURE_FILES,
    PLAYLIST_FILES,
    PLAYLIST_TRACKS,
    Table,
)
from tunetable.sources.store import Store
from tunetable.sources.tables import table_from_rows
from tunetable.streaming import loading
from tunetable.streaming import queries as streaming_queries
from tunetable.streaming.exports import watch_inbox
from tunetable.streaming.sources import read_stream

log = logging.getLogger(__name__)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        ingest_queries,
        stages,
        catalog_queries,
        event_queries,
        discovery_queries,
        learning_queries,
        streaming_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and function.__annotations__["return"] is DataFrame
    and not name.startswith("_")
}

# Sort keys for queries with ordered output, applied before the result is shown or written.
RESULT_ORDER = {
    "artist_daily_report": ["report_rank"],
    "artist_monthly_from_rollup": ["month DESC", "artist_id"],
    "artist_reach": ["reach_rank", "artist_id"],
    "artist_summary": ["artist_id", "rank_by_popularity"],
    "artist_summary_catalog_scope": ["artist_id", "rank_by_popularity"],
    "artist_top_tracks": ["artist_id", "track_rank"],
    "daily_top_artists": ["date DESC", "daily_rank"],
    "energy_trend": ["date DESC"],
    "name_autocomplete": ["kind", "typed", "suggestion_rank"],
    "playlist_energy_distribution": ["avg_energy DESC", "playlist_id"],
    "playlist_top_artists_approx": ["playlist_id", "artist_rank"],
    "playlist_tracks_by_energy": ["playlist_id", "track_rank"],
    "playlist_tracks_with_artists": ["playlist_id", "track_rank"],
    "recommend_playlist_tracks": ["playlist_id", "recommendation_rank"],
    "related_tracks": ["track_id", "related_rank"],
    "rising_artists": ["week_start DESC", "rise_rank"],
    "similar_sounding_tracks": ["track_id", "neighbour_rank"],
    "stream_daily_top_artists": ["date DESC", "daily_rank"],
    "top_artists": ["artist_rank"],
    "track_retention_curves": ["popularity_band", "days"],
    "tracks_missing_features": ["priority"],
}


def _read_export_files(
    spark: SparkSession, args: argparse.Namespace
) -> list[DataFrame | None]:
    """Read the playlist and optional feature exports, each from JSON files or a store written by `export`."""

    def read(path: str, table: Table) -> DataFrame:
        store = Store(spark, path)
        return store.read(table) if store.has(table) else read_export_files(spark, path)

    return [
        read(args.playlists, PLAYLIST_FILES),
        read(args.features, FEATURE_FILES) if args.features else None,
    ]


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load playlist and feature files into a catalog and print a summary of the changes."""
    job = load.rebuild if args.rebuild else load.ingest
    job(
        Store(spark, args.catalog),
        *_read_export_files(spark, args),
        args.as_of,
        args.strict,
    ).show()


def _ingest_folder(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load directories of export files in file name order and print a per-file report."""
    file_report = folders.ingest_by_name(
        Store(spark, args.catalog), *_read_export_files(spark, args), args.as_of
    )
    file_report.orderBy(*folders.FILE_REPORT.key).show(truncate=60)


def _sync(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load new exports into a catalog and write the resulting change events to the log and the rollup."""
    events = sync.sync(
        *_read_export_files(spark, args),
        args.catalog,
        args.log,
        args.rollup,
        args.as_of,
    )
    events.groupBy("action").count().show()


def _watch_exports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest export files as they arrive in an inbox's `playlists` and `features` directories."""
    watch_inbox(spark, args.inbox, args.catalog, args.every).awaitTermination()


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export all playlists in a catalog to a store that `ingest` accepts as both playlist and feature input."""
    export.export(read_catalog(spark, args.catalog), Store(spark, args.output))


def _read_requests(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.read.schema(CATALOG_REQUESTS.ddl).parquet(args.requests)


def _serve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process a table of catalog requests in order and print counts by operation and outcome."""
    outcomes = serving.serve(
        Store(spark, args.catalog), _read_requests(spark, args), args.as_of
    )
    outcomes.groupBy("op", "outcome").count().orderBy("op", "outcome").show(100)


def _add_track(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a track to a catalog playlist, or update its position if it is already present."""
    request = (
        0,
        "add_track",
        args.playlist,
        None,
        args.track,
        args.position,
        args.added_by,
        None,
    )
    store = Store(spark, args.catalog)
    additions = maintenance.fill_added_at(
        maintenance.extract_additions(
            table_from_rows(spark, CATALOG_REQUESTS, [request])
        ),
        args.as_of,
    )
    validation_result = maintenance.validate_requests(
        store.catalog, PLAYLIST_TRACKS, additions
    ).first()
    if validation_result.problem:
        raise ValueError(f"{validation_result.problem} {validation_result.fields}")
    maintenance.add_tracks(store, additions, args.as_of)


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair a catalog's constraint violations and print affected row counts by table and reason."""
    repairs = repair.repair(Store(spark, args.catalog))
    repairs.groupBy("table_name", "reason").count().orderBy(
        "table_name", "reason"
    ).show(50)


def _merge_releases(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remap a catalog's playlist tracks to the canonical release of each recording."""
    repair.merge_releases(Store(spark, args.catalog))


def _nightly(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add new events to the log and the rollup, then print the charts, newest first."""
    feed = spark.read.schema(EVENT_FEED.ddl).parquet(args.feed)
    upkeep.load_and_chart(feed, args.log, args.rollup, args.days, args.limit).show(
        args.limit, truncate=40
    )


def _purge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Purge events from the log and the rollup for the playlists and tracks named in delete requests."""
    upkeep.purge(_read_requests(spark, args), args.log, args.rollup)


def _append_events(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate a numbered batch of raw events and append it to the log and the rollup."""
    feed = spark.read.schema(EVENT_FEED.ddl).parquet(args.feed)
    event_log.insert_feed(feed, args.log, args.rollup, EVENT_FEED.name, args.batch)


def _watch_events(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream raw events from a directory into the log and the rollup."""
    feed = read_stream(spark, args.inbox, EVENT_FEED)
    loading.start_feed(feed, args.log, args.rollup, args.every).awaitTermination()


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the daily rollup from the full event log."""
    progress = Store(spark, args.log).progress(EVENTS)
    rollup.backfill(
        Store(spark, args.rollup), read_table(spark, args.log, EVENTS), progress
    )


def _compact_log(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact monthly log partitions fragmented by repeated appends."""
    event_log.compact(Store(spark, args.log))


def _compact_rollup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the rollup's partial aggregates into one per day and artist."""
    rollup.compact(Store(spark, args.rollup))


def _print_documents(documents: DataFrame, entity_label: str) -> None:
    found = False
    for (document,) in documents.select(to_json_object("*")).toLocalIterator():
        found = True
        print(document)
    if not found:
        raise LookupError(f"{entity_label} was not found")


def _playlist(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print a playlist with its tracks as JSON, one line per page."""
    pages = playlists.build_playlist_documents(
        read_catalog(spark, args.catalog), args.min_energy, args.id
    )
    _print_documents(pages.orderBy("page"), f"playlist {args.id!r}")


def _artist(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print an artist's summary as JSON."""
    summary = artists.build_artist_documents(
        read_catalog(spark, args.catalog), args.id, args.scope
    )
    _print_documents(summary, f"artist {args.id!r}")


def _parse_parameter(
    query: Callable[..., DataFrame], name: str, raw_value: str
) -> object:
    """Parse a query parameter as an ISO datetime or date if annotated as one, otherwise as JSON or plain text."""
    if name not in list(inspect.signature(query).parameters)[2:]:
        raise ValueError(f"{query.__name__} has no parameter {name!r}")
    if (param_type := query.__annotations__[name]) in (datetime, date):
        return param_type.fromisoformat(raw_value)
    try:
        return json.loads(raw_value)
    except json.JSONDecodeError:
        return raw_value


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query and write its result to a new directory or show its first rows."""
    query = QUERIES[args.name]
    settings = [setting.partition("=") for setting in args.set]
    result = query(
        spark,
        args.data,
        **{
            name: _parse_parameter(query, name, raw_value)
            for name, _, raw_value in settings
        },
    )
    if sort_keys := RESULT_ORDER.get(args.name):
        result = result.orderBy(
            [key.split()[0] for key in sort_keys],
            ascending=["DESC" not in key for key in sort_keys],
        )
    if args.output:
        result.write.format(args.format).save(args.output)
    else:
        result.show(truncate=40)


def _list_queries(spark: SparkSession | None, args: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in sorted(QUERIES.items()):
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tunetable", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, metavar="PATH")
        return subparser

    ingest_parser = add_command("ingest", _ingest, "playlists", "catalog")
    ingest_folder_parser = add_command(
        "ingest-folder", _ingest_folder, "playlists", "catalog"
    )
    sync_parser = add_command(
        "sync-exports", _sync, "playlists", "catalog", "log", "rollup"
    )
    for load_parser in (ingest_parser, ingest_folder_parser, sync_parser):
        load_parser.add_argument("--features", metavar="PATH")
    ingest_parser.add_argument(
        "--strict",
        action="store_true",
        help="write nothing if any record would be rejected",
    )
    ingest_parser.add_argument(
        "--rebuild", action="store_true", help="start from empty tables"
    )

    add_track_parser = add_command("add-track", _add_track, "catalog")
    add_track_parser.add_argument("playlist")
    add_track_parser.add_argument("track")
    add_track_parser.add_argument("--position", type=int, required=True)
    add_track_parser.add_argument("--added-by", metavar="USER")
    for write_parser in (
        ingest_parser,
        ingest_folder_parser,
        sync_parser,
        add_track_parser,
        add_command("serve", _serve, "requests", "catalog"),
    ):
        write_parser.add_argument(
            "--as-of",
            type=datetime.fromisoformat,
            default=datetime.now(UTC).replace(microsecond=0),
        )
    add_command("export", _export, "catalog", "output")
    add_command("repair", _repair, "catalog")
    add_command("merge-releases", _merge_releases, "catalog")

    nightly_parser = add_command("nightly-charts", _nightly, "feed", "log", "rollup")
    nightly_parser.add_argument("--days", type=int, default=7)
    nightly_parser.add_argument("--limit", type=int, default=50)
    add_command("purge-events", _purge, "requests", "log", "rollup")
    append_parser = add_command(
        "append-events", _append_events, "feed", "log", "rollup"
    )
    append_parser.add_argument(
        "--batch",
        type=int,
        required=True,
        help="skipped if that number is already in the log",
    )
    add_command("backfill-rollup", _backfill, "log", "rollup")
    add_command("compact-log", _compact_log, "log")
    add_command("compact-rollup", _compact_rollup, "rollup")

    watch_exports_parser = add_command(
        "watch-exports", _watch_exports, "inbox", "catalog"
    )
    watch_events_parser = add_command(
        "watch-events", _watch_events, "inbox", "log", "rollup"
    )
    for watch_parser in (watch_exports_parser, watch_events_parser):
        watch_parser.add_argument(
            "--every",
            metavar="INTERVAL",
            help='such as "1 minute"; by default, catch up and stop',
        )

    playlist_parser = add_command("playlist", _playlist, "catalog")
    playlist_parser.add_argument("id")
    playlist_parser.add_argument("--min-energy", default="0")

    artist_parser = add_command("artist", _artist, "catalog")
    artist_parser.add_argument("id")
    artist_parser.add_argument(
        "--scope", choices=["artist", "catalog"], default="artist"
    )

    query_parser = add_command("query", _query, "data")
    query_parser.add_argument("name", choices=sorted(QUERIES), metavar="NAME")
    query_parser.add_argument(
        "--set", action="append", default=[], metavar="PARAMETER=VALUE"
    )
    query_parser.add_argument("--output", metavar="PATH")
    query_parser.add_argument(
        "--format", choices=["parquet", "json"], default="parquet"
    )
    add_command("queries", _list_queries)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on invalid input or a failed lookup."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tunetable").setLevel(logging.INFO)
    spark = (
        None
        if args.run is _list_queries
        else SparkSession.getActiveSession() or build_session()
    )
    try:
        args.run(spark, args)
    except (ValueError, LookupError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    return 0
