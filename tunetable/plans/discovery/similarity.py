"""Track similarity by co-occurrence or audio features, and playlist similarity by track overlap."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetable.operators.cooccurrence import find_top_partners
from tunetable.operators.graph import connected_components
from tunetable.operators.joins import lookup
from tunetable.operators.neighbours import find_nearest_neighbours
from tunetable.operators.ordering import prepare_ordered_groups
from tunetable.operators.set_similarity import SimilarSets, prepare_similar_sets
from tunetable.plans.catalog.tracks import SCALED_MEASURES
from tunetable.sources.scratch import materialize

# Divisor in BPM that normalizes tempo to roughly the same 0-1 range as the other features.
TEMPO_SCALE = 200


def encode_tracks(memberships: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return listed tracks with their `playlists` count and integer key `item`, and memberships as (`item`, `group`).

    Keys sort by playlist count, then track id. This matches the tie-break order, so a track pair needs only its two
    keys. Use `decode_playlist_count` and `decode_id_rank` to unpack a key.
    """
    playlist_counts = memberships.groupBy("track_id").agg(
        F.count("*").alias("playlists")
    )
    ranked = (
        prepare_ordered_groups(playlist_counts, [], ["track_id"])
        .row_number("place")
        .rows
    )
    tracks = materialize(
        ranked.selectExpr(
            "track_id", "playlists", "shiftleft(playlists, 32) + place AS item"
        )
    )
    return tracks, materialize(
        memberships.join(tracks, "track_id").selectExpr("item", "playlist_id AS group")
    )


def decode_playlist_count(key_col: str) -> Column:
    """Extract the playlist count from an encoded track key."""
    return F.shiftright(key_col, 32)


def decode_id_rank(key_col: str) -> Column:
    """Extract the track's rank in id order from an encoded track key."""
    return F.col(key_col).bitwiseAND(0xFFFFFFFF)


def related_tracks(memberships: DataFrame, limit: int = 10) -> DataFrame:
    """Find the tracks sharing the most playlists with each track. Ties go to the rarer, more informative track.

    `similarity` is the cosine similarity of the two tracks' playlist sets. `playlists` is the count for `track_id`.
    """
    tracks, encoded_memberships = encode_tracks(memberships)
    return (
        find_top_partners(encoded_memberships, limit)
        .join(tracks, "item")
        .join(
            tracks.selectExpr(
                "item AS partner", "track_id AS related_id", "playlists AS theirs"
            ),
            "partner",
        )
        .selectExpr(
            "track_id",
            "rank AS related_rank",
            "related_id",
            "shared AS shared_playlists",
            "shared / sqrt(double(playlists) * theirs) AS similarity",
            "playlists",
        )
    )


def _prepare_playlist_sets(memberships: DataFrame, threshold: float) -> SimilarSets:
    return prepare_similar_sets(
        memberships.selectExpr("playlist_id AS set", "track_id AS item"), threshold
    )


def find_similar_playlists(memberships: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Find all playlist pairs whose track sets have a Jaccard similarity of at least `threshold`."""
    pairs = _prepare_playlist_sets(memberships, threshold).pairs()
    return pairs.selectExpr(
        "a AS playlist_a",
        "b AS playlist_b",
        "shared AS shared_tracks",
        "either AS all_tracks",
        "shared / either AS similarity",
    )


def cluster_similar_playlists(
    memberships: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Group similar playlists into connected components. The likely original in each has the earliest `added_at`."""
    start_times = memberships.groupBy(F.col("playlist_id").alias("node")).agg(
        F.min("added_at").alias("started_at")
    )
    components = connected_components(
        _prepare_playlist_sets(memberships, threshold).spanning_pairs()
    )
    originals = (
        components.join(start_times, "node")
        .groupBy("component")
        .agg(F.min_by("node", F.struct("started_at", "node")).alias("original_id"))
    )
    return lookup(components, originals, "component").selectExpr(
        "node AS playlist_id",
        "component AS family_id",
        "component_size AS family_size",
        "original_id",
    )


def find_similar_sounding_tracks(features: DataFrame, limit: int = 5) -> DataFrame:
    """Find approximate nearest neighbours by danceability, energy, valence and tempo for tracks that have all four."""
    coordinates = [
        F.col(name).cast("double") / (TEMPO_SCALE if name == "tempo" else 1)
        for name in SCALED_MEASURES
    ]
    points = features.dropna(subset=list(SCALED_MEASURES)).select(
        F.col("track_id").alias("id"), F.array(*coordinates).alias("point")
    )
    return find_nearest_neighbours(points, limit, cell_size=0.0001).selectExpr(
        "id AS track_id",
        "rank AS neighbour_rank",
        "neighbour AS neighbour_id",
        "distance",
    )
