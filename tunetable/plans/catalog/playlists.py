"""Playlist queries: tracks ranked by energy, as rows or nested documents, and summary statistics."""

from decimal import ROUND_CEILING, Decimal, InvalidOperation

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetable.functions.arrays import collect_in_order, null_to_empty_array
from tunetable.functions.numbers import decimal_mean
from tunetable.operators.joins import Ids, lookup, filter_by_ids
from tunetable.operators.ordering import prepare_ordered_groups
from tunetable.plans.catalog.tracks import (
    ALBUM_COLUMNS,
    MEASURES,
    album_struct,
    get_credited_artists,
    features_struct,
    with_album,
    with_features,
)
from tunetable.sources.tables import Catalog

Threshold = float | str | Decimal

TRACK_COLUMNS = ("id", "name", "duration_ms", "explicit", "popularity")
MEMBERSHIP_COLUMNS = ("position", "added_at", "added_by")


def parse_energy_threshold(value: Threshold) -> Decimal:
    """Parse `value` and round it up to the energy column's scale. Using Decimal ensures that 0.7 matches 0.700.

    Raises:
        ValueError: `value` is not a number from 0 to 1.
    """
    try:
        threshold = Decimal(str(value))
    except InvalidOperation:
        threshold = Decimal("NaN")
    if not threshold.is_finite() or not 0 <= threshold <= 1:
        raise ValueError(
            f"the energy threshold must be a number from 0 to 1, not {value!r}"
        )
    return threshold.quantize(Decimal("0.001"), ROUND_CEILING)


def passes_energy_threshold(energy: Column, threshold: Column | Decimal) -> Column:
    """Return a predicate that is true when `energy` is null or at least `threshold`."""
    return energy.isNull() | (energy >= threshold)


def _get_matching_tracks(
    catalog: Catalog, min_energy: Threshold, playlist_ids: Ids
) -> tuple[DataFrame, DataFrame]:
    """Return the selected playlists' memberships and the candidate tracks, with features, that pass the threshold."""
    energy_filter = passes_energy_threshold(
        F.col("energy"), parse_energy_threshold(min_energy)
    )
    memberships = filter_by_ids(catalog.playlist_tracks, "playlist_id", playlist_ids)
    tracks = filter_by_ids(
        catalog.tracks,
        "id",
        None if playlist_ids is None else memberships.select("track_id"),
    )
    return memberships, with_features(
        tracks.select(*TRACK_COLUMNS, "album_id"), catalog
    ).filter(energy_filter)


def _rank_by_energy(memberships: DataFrame, tracks: DataFrame) -> DataFrame:
    joined = lookup(
        memberships.selectExpr("playlist_id", "track_id AS id", *MEMBERSHIP_COLUMNS),
        tracks,
        "id",
    )
    order_by = [
        F.coalesce("energy", F.lit(0)).desc(),
        F.desc_nulls_last("popularity"),
        "id",
    ]
    ranked = (
        prepare_ordered_groups(
            joined, ["playlist_id"], order_by, sized_like=memberships
        )
        .row_number("track_rank")
        .rows
    )
    return ranked.withColumn("track_rank", F.col("track_rank").cast("int"))


def tracks_by_energy(
    catalog: Catalog, min_energy: Threshold = 0, playlist_ids: Ids = None
) -> DataFrame:
    """Return each playlist's tracks whose energy is null or at least `min_energy`, with album and audio features.

    `track_rank` orders by descending energy, treating null as 0, then by descending popularity. A track without
    an album gets an `album` struct with null fields.
    """
    memberships, tracks = _get_matching_tracks(catalog, min_energy, playlist_ids)
    return _rank_by_energy(memberships, with_album(tracks, catalog, "left")).select(
        "playlist_id",
        "track_rank",
        *TRACK_COLUMNS,
        album_struct(),
        *MEASURES,
        *MEMBERSHIP_COLUMNS,
    )


def tracks_with_artists(
    catalog: Catalog, min_energy: Threshold = 0, playlist_ids: Ids = None
) -> DataFrame:
    """Rank tracks as in `tracks_by_energy` and add their artists, excluding tracks with no known album or artist."""
    memberships, tracks = _get_matching_tracks(catalog, min_energy, playlist_ids)
    enriched_tracks = with_album(
        tracks.join(get_credited_artists(catalog), "id"), catalog, "inner"
    )
    return _rank_by_energy(memberships, enriched_tracks).select(
        "playlist_id",
        "track_rank",
        *TRACK_COLUMNS,
        *ALBUM_COLUMNS,
        "artists",
        *MEASURES,
        *MEMBERSHIP_COLUMNS,
    )


def build_playlist_documents(
    catalog: Catalog,
    min_energy: Threshold = 0,
    playlist_ids: Ids = None,
    page_size: int = 10_000,
) -> DataFrame:
    """Nest the results of `tracks_by_energy` under each playlist, ready to be served as JSON.

    Results are paginated to bound row size: each row holds up to `page_size` tracks, and `page` starts at 1.
    `total` counts the matches across all pages. A playlist with no matches gets one empty page.
    """
    if page_size < 1:
        raise ValueError(f"page_size must be at least 1, not {page_size}")
    matches = tracks_by_energy(catalog, min_energy, playlist_ids)
    track_struct = F.struct(
        *TRACK_COLUMNS,
        "album",
        features_struct().alias("audio_features"),
        *MEMBERSHIP_COLUMNS,
    )
    pages = matches.groupBy(
        "playlist_id", F.ceil(F.col("track_rank") / page_size).cast("int").alias("page")
    ).agg(collect_in_order(track_struct, F.col("track_rank")).alias("tracks"))
    totals = matches.groupBy("playlist_id").agg(F.count("*").alias("total"))
    headers = filter_by_ids(catalog.playlists, "id", playlist_ids).select(
        F.col("id").alias("playlist_id"),
        F.struct("id", "name", "owner", "snapshot").alias("playlist"),
    )
    return lookup(
        pages, headers.join(totals, "playlist_id", "left"), "playlist_id", "right"
    ).select(
        "playlist",
        F.struct(F.lit(float(min_energy)).alias("energyMin")).alias("filters"),
        F.coalesce("page", F.lit(1)).alias("page"),
        null_to_empty_array("tracks").alias("tracks"),
        F.coalesce("total", F.lit(0)).alias("total"),
    )


def _members(catalog: Catalog, tracks: DataFrame) -> DataFrame:
    return lookup(
        catalog.playlist_tracks.selectExpr(
            "playlist_id", "track_id AS id", "position", "added_at"
        ),
        tracks,
        "id",
    )


def _count_artists(catalog: Catalog) -> DataFrame:
    track_artists = catalog.track_artists.withColumnRenamed("track_id", "id").distinct()
    return (
        _members(catalog, track_artists.join(catalog.tracks, "id", "left_semi"))
        .groupBy("playlist_id")
        .agg(F.count_distinct("artist_id").alias("artist_count"))
    )


def compute_playlist_counts(catalog: Catalog, min_energy: Threshold = 0) -> DataFrame:
    """Count each playlist's tracks, distinct albums, distinct artists and tracks that pass the energy threshold."""
    totals = (
        _members(catalog, with_features(catalog.tracks, catalog))
        .groupBy("playlist_id")
        .agg(
            F.count("*").alias("track_count"),
            F.count_distinct("album_id").alias("album_count"),
            F.count_if(
                passes_energy_threshold(
                    F.col("energy"), parse_energy_threshold(min_energy)
                )
            ).alias("matching_tracks"),
        )
    )
    return (
        catalog.playlists.selectExpr("id AS playlist_id", "name")
        .join(totals, "playlist_id", "left")
        .join(_count_artists(catalog), "playlist_id", "left")
        .select(
            "playlist_id",
            "name",
            "track_count",
            "album_count",
            "artist_count",
            "matching_tracks",
        )
        .fillna(0)
    )


def build_playlist_profiles(catalog: Catalog) -> DataFrame:
    """Compute each playlist's duration, track, explicit track and artist counts, and mean popularity and energy.

    `avg_energy_jump` is the mean absolute energy difference between consecutive tracks, skipping null energies.
    """
    playlist_tracks = _members(catalog, with_features(catalog.tracks, catalog))
    totals = playlist_tracks.groupBy("playlist_id").agg(
        F.count("*").alias("track_count"),
        F.sum("duration_ms").alias("total_duration_ms"),
        F.count_if("explicit").alias("explicit_tracks"),
        F.avg("popularity").alias("avg_popularity"),
        decimal_mean("energy").alias("avg_energy"),
    )
    tracks_with_energy = playlist_tracks.filter("energy IS NOT NULL").select(
        "playlist_id", "position", "added_at", "id", "energy"
    )
    energy_jumps = (
        prepare_ordered_groups(
            tracks_with_energy,
            ["playlist_id"],
            ["position", "added_at", "id"],
            sized_like=catalog.playlist_tracks,
        )
        .previous("energy_before", "energy")
        .rows.groupBy("playlist_id")
        .agg(
            decimal_mean(F.abs(F.col("energy") - F.col("energy_before"))).alias(
                "avg_energy_jump"
            )
        )
    )
    total_columns = [
        "track_count",
        "total_duration_ms",
        "explicit_tracks",
        "artist_count",
    ]
    return (
        catalog.playlists.selectExpr("id AS playlist_id")
        .join(totals, "playlist_id", "left")
        .join(_count_artists(catalog), "playlist_id", "left")
        .join(energy_jumps, "playlist_id", "left")
        .select(
            "playlist_id",
            *total_columns,
            "avg_popularity",
            "avg_energy",
            "avg_energy_jump",
        )
        .fillna(0, total_columns)
    )
