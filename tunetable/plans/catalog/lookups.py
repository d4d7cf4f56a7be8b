"""Process catalog read requests in batch and precompute search suggestions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetable.functions.arrays import collect_in_order, null_to_empty_array
from tunetable.functions.numbers import parse_unrounded
from tunetable.functions.text import is_filled
from tunetable.operators.joins import Ids, lookup, filter_by_ids, union_all
from tunetable.operators.ordering import top_per_group
from tunetable.plans.catalog.artists import popularity_order
from tunetable.plans.catalog.playlists import passes_energy_threshold
from tunetable.plans.catalog.tracks import with_features
from tunetable.sources import schemas
from tunetable.sources.schemas import Table
from tunetable.sources.tables import Catalog

# Maps each lookup operation to its source table and result column.
FIND_OPS = {
    "find_artist": (schemas.ARTISTS, "artist"),
    "find_album": (schemas.ALBUMS, "album"),
    "find_track": (schemas.TRACKS, "track"),
    "find_playlist": (schemas.PLAYLISTS, "playlist"),
    "find_features": (schemas.AUDIO_FEATURES, "features"),
}


def filter_requests_by_op(requests: DataFrame, op: str) -> DataFrame:
    """Return the requests for the given operation."""
    return requests.filter(F.col("op") == op)


def find(catalog: Catalog, table: Table, ids: Ids) -> DataFrame:
    """Return the table's rows with the given ids. Files are sorted by key, so a list of ids skips most of them."""
    return filter_by_ids(catalog.read(table), table.key[0], ids)


def answer_find_requests(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """Return a `found` flag for each lookup request, with the matching row in the operation's result column."""
    responses = []
    for op, (table, result_col) in FIND_OPS.items():
        targets = catalog.read(table).select(
            F.col(table.key[0]).alias("target_id"), F.struct("*").alias(result_col)
        )
        responses.append(
            filter_requests_by_op(requests, op)
            .join(targets, "target_id", "left")
            .select(
                "request_id", "op", F.isnotnull(result_col).alias("found"), result_col
            )
        )
    return union_all(responses)


def parse_playlist_requests(requests: DataFrame) -> DataFrame:
    """Parse `playlist_id` and `threshold` from each playlist tracks request, with any error code in `refusal`."""
    threshold = parse_unrounded(F.trim(F.coalesce("energy_min", F.lit("0"))), places=3)
    error_code = F.when(~is_filled("playlist_id"), "missing_id").when(
        F.expr("(threshold BETWEEN 0 AND 1) IS NOT TRUE"), "bad_threshold"
    )
    return (
        filter_requests_by_op(requests, "playlist_tracks")
        .select(
            "request_id",
            F.col("target_id").alias("playlist_id"),
            threshold.alias("threshold"),
        )
        .withColumn("refusal", error_code)
    )


def answer_playlist_tracks(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """Return the outcome of each playlist tracks request and the track ids that pass its energy threshold.

    The outcome is the first of missing_id, bad_threshold and not_found that applies, or ok otherwise. Each playlist
    is prefiltered by its lowest requested threshold and sorted once, however many requests refer to it.
    """
    parsed_requests = parse_playlist_requests(requests)
    distinct_requests = (
        parsed_requests.filter("refusal IS NULL")
        .select("playlist_id", "threshold")
        .distinct()
    )
    min_thresholds = distinct_requests.groupBy("playlist_id").agg(
        F.min("threshold").alias("lowest")
    )

    memberships = lookup(
        catalog.playlist_tracks.selectExpr("playlist_id", "track_id AS id"),
        min_thresholds,
        "playlist_id",
    )
    sort_keys = [
        -F.coalesce("energy", F.lit(0)),
        F.isnull("popularity"),
        -F.col("popularity").cast("bigint"),
    ]
    contents = (
        lookup(memberships, with_features(catalog.tracks, catalog), "id")
        .filter(passes_energy_threshold(F.col("energy"), F.col("lowest")))
        .groupBy("playlist_id")
        .agg(collect_in_order(F.struct("id", "energy"), *sort_keys).alias("tracks"))
    )
    playlists = catalog.playlists.selectExpr("id AS playlist_id", "'ok' AS found").join(
        contents, "playlist_id", "left"
    )

    matching_ids = F.filter(
        "tracks",
        lambda track: passes_energy_threshold(track["energy"], F.col("threshold")),
    ).getField("id")
    responses = (
        lookup(distinct_requests, playlists, "playlist_id")
        .withColumn("track_ids", null_to_empty_array(matching_ids))
        .drop("tracks")
    )
    return lookup(
        parsed_requests, responses, ["playlist_id", "threshold"], "left"
    ).select(
        "request_id",
        F.coalesce("refusal", "found", F.lit("not_found")).alias("outcome"),
        F.array_size("track_ids").alias("total"),
        "track_ids",
    )


def build_name_suggestions(
    catalog: Catalog, limit: int = 5, max_prefix_length: int = 3
) -> DataFrame:
    """Return the most popular artists and tracks for each name prefix of up to `max_prefix_length` code points.

    Matching ignores case but not accents or whitespace. `match_count` counts all matches, including those beyond
    `limit`.
    """
    candidates = union_all(
        df.select(
            F.lit(kind).alias("kind"),
            "id",
            "name",
            "popularity",
            F.lower("name").alias("folded"),
        )
        for kind, df in {"artist": catalog.artists, "track": catalog.tracks}.items()
    )
    prefixes = F.array(
        *[
            F.substring("folded", 1, length)
            for length in range(1, max_prefix_length + 1)
        ]
    )
    matches = candidates.filter(is_filled("name")).withColumn(
        "typed", F.explode(F.array_distinct(prefixes))
    )
    keys = ["kind", "typed"]
    return (
        top_per_group(matches, keys, popularity_order(), limit, "suggestion_rank")
        .join(matches.groupBy(*keys).agg(F.count("*").alias("match_count")), keys)
        .select(*keys, "suggestion_rank", "id", "name", "popularity", "match_count")
    )
