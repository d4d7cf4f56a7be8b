"""Track embeddings and artist communities learned from playlist co-occurrence.

Both use the leading singular vectors of an item-context matrix, computed by subspace iteration. Every playlist entry
is used, including those of popular tracks and very large playlists, and item pairs are never generated.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetable.operators.joins import lookup
from tunetable.operators.ordering import prepare_ordered_groups, global_window
from tunetable.operators.subspace import compute_unit_vectors
from tunetable.plans.learning.estimators import build_kmeans
from tunetable.sources.scratch import materialize, staging
from tunetable.sources.tables import Catalog

# Subspace iteration steps per round. Vectors are re-orthogonalized between rounds so that they do not all converge to
# the same direction.
ITERATION_STEPS = (2, 2, 2)


def compute_track_embeddings(
    memberships: DataFrame, dimensions: int = 32, stride: int = 25, seed: int = 0
) -> DataFrame:
    """Compute a unit-length `embedding` per playlist track. Tracks with similar contexts have a high dot product.

    Contexts are sliding windows of 2 * `stride` tracks that start every `stride` tracks. Any two tracks at most
    `stride` positions apart therefore share a window, and the overlaps connect the whole playlist.
    """
    entries = memberships.select("playlist_id", "track_id", "position", "added_at")
    numbered = (
        prepare_ordered_groups(
            entries, ["playlist_id"], ["position", "added_at", "track_id"]
        )
        .row_number("place")
        .rows
    )
    long_playlists = (
        entries.groupBy("playlist_id")
        .count()
        .filter(F.col("count") > stride)
        .toDF("long_id", "size")
    )
    # A playlist with at most `stride` tracks has two identical windows, so emit one and count it twice.
    numbered = numbered.join(
        long_playlists, F.col("playlist_id") == F.col("long_id"), "left"
    )
    numbered = numbered.withColumn(
        "copies", F.expr("if(size IS NULL AND playlist_id IS NOT NULL, 2, 1)")
    )
    window_index = f"(place - 1) div {stride:d}"
    contexts = f"slice(array(xxhash64(playlist_id, {window_index}), xxhash64(playlist_id, {window_index} + 1)), 1, 3 - copies)"
    windows = numbered.selectExpr(
        "track_id AS item", f"explode({contexts}) AS context", "copies"
    )
    with staging(memberships.sparkSession) as stage:
        vectors = compute_unit_vectors(
            stage(windows), dimensions, ITERATION_STEPS, seed
        )
    vectors = vectors.selectExpr("item AS track_id", "vector AS embedding")
    return (
        memberships.groupBy("track_id")
        .agg(F.count("*").alias("playlist_count"))
        .join(vectors, "track_id")
    )


def build_artist_contexts(catalog: Catalog) -> DataFrame:
    """Return `artist_id` and `context` (the hashed playlist ID) for each catalog artist of each playlist entry.

    This is the largest join in both artist clustering and the cohesion metric, so it is materialized for reuse.
    """
    artist_ids = catalog.artists.selectExpr("id AS artist_id")
    credits = (
        catalog.track_artists.select("track_id", "artist_id")
        .join(artist_ids, "artist_id", "left_semi")
        .distinct()
    )
    track_contexts = catalog.playlist_tracks.selectExpr(
        "track_id", "nvl2(playlist_id, xxhash64(playlist_id), NULL) AS context"
    )
    return materialize(
        track_contexts.join(credits, "track_id").select("artist_id", "context"), "zstd"
    )


def cluster_artists(
    catalog: Catalog,
    scenes: int = 16,
    dimensions: int = 16,
    seed: int = 0,
    listings: DataFrame | None = None,
) -> DataFrame:
    """Assign each artist a `community`, one of at most `scenes` clusters based on playlist-level co-occurrence.

    Communities are numbered from 0 by descending size and named after the artist with the most playlist entries.
    Artists with no playlist entries get nulls. Pass `listings` to reuse the output of `build_artist_contexts`.
    """
    artists = catalog.artists.selectExpr("id AS item", "name")
    listings = build_artist_contexts(catalog) if listings is None else listings
    vectors = compute_unit_vectors(
        listings.selectExpr("artist_id AS item", "context", "1 AS copies"),
        dimensions,
        ITERATION_STEPS,
        seed,
    )
    if vectors.isEmpty():
        assignments = vectors.withColumn("prediction", F.lit(0))
    else:
        # Seeded initialization is only deterministic if the partitioning and row order are also fixed.
        num_partitions = vectors.sparkSession.sparkContext.defaultParallelism
        features = array_to_vector("vector")
        points = (
            vectors.repartition(num_partitions, "item")
            .sortWithinPartitions("item")
            .withColumn("features", features)
        )
        assignments = (
            build_kmeans(scenes, seed)
            .fit(points)
            .transform(vectors.withColumn("features", features))
        )
    top_artist = F.min_by(F.struct("item", "name"), F.struct(-F.col("count"), "item"))
    communities = (
        assignments.join(artists, "item")
        .groupBy("prediction")
        .agg(F.count("*").alias("community_size"), top_artist.alias("leader"))
        .withColumn(
            "community",
            F.row_number().over(global_window([F.desc("community_size"), "leader"]))
            - 1,
        )
    )
    return artists.join(
        lookup(assignments, communities, "prediction"), "item", "left"
    ).selectExpr(
        "item AS artist_id",
        "community",
        "community_size",
        "leader.item AS leader_id",
        "leader.name AS leader_name",
    )


def compute_community_cohesion(
    catalog: Catalog, scenes: DataFrame, listings: DataFrame | None = None
) -> DataFrame:
    """Return one row with the probability that two artist credits share a community, within a playlist and overall.

    Pass `listings` to reuse the output of `build_artist_contexts`.
    """
    listings = build_artist_contexts(catalog) if listings is None else listings
    credit_counts = materialize(
        listings.join(scenes.filter("community IS NOT NULL"), "artist_id")
        .groupBy("context", "community")
        .agg(F.count("*").cast("double").alias("n"))
    )
    pair_counts = [
        F.expr("sum(n * (n - 1)) AS alike"),
        F.expr("sum(n) * (sum(n) - 1) AS pairs"),
    ]
    same_community_rate = F.expr("try_divide(sum(alike), sum(pairs))")
    baseline = (
        credit_counts.groupBy("community")
        .agg(F.sum("n").alias("n"))
        .agg(*pair_counts)
        .agg(same_community_rate)
    )
    observed = (
        credit_counts.groupBy("context")
        .agg(*pair_counts)
        .agg(same_community_rate.alias("cohesion"))
    )
    return observed.withColumn("cohesion_by_chance", baseline.scalar())
