"""Playlist recommendations based on track co-occurrence in other playlists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetable.operators.cooccurrence import find_top_partners
from tunetable.operators.joins import lookup, union_all
from tunetable.operators.ordering import prepare_ordered_groups, top_per_group
from tunetable.operators.skew import find_large_groups, get_task_limit
from tunetable.plans.discovery.similarity import (
    decode_id_rank,
    encode_tracks,
    decode_playlist_count,
)
from tunetable.plans.events.filters import MEMBERSHIP_KEY
from tunetable.session import estimate_task_count
from tunetable.sources.scratch import materialize

# Each playlist's range of popularity ranks is split into chunks of this size and rebalanced before it is exploded.
RANKS_PER_ROW = 1000

# Target number of votes per task, small enough to aggregate in memory.
VOTES_PER_TASK = 1_000_000


def _select_top_k(scored: DataFrame, limit: int) -> DataFrame:
    order_by = [F.desc("score"), "track_id"]
    ranked = top_per_group(
        scored, ["playlist_id"], order_by, limit, "recommendation_rank"
    )
    return ranked.select("playlist_id", "recommendation_rank", "track_id", "score")


def _get_popular_candidates(
    history: DataFrame, playlist_sizes: DataFrame, limit: int
) -> DataFrame:
    """Return at least the `limit` most popular tracks not in each playlist (all, if fewer), scored from -1 to 0.

    For a playlist with `size` tracks, only the top `size` + `limit` tracks by playlist count need to be checked.
    """
    track_counts = history.groupBy("track_id").count()
    ranked_tracks = (
        prepare_ordered_groups(track_counts, [], [F.desc("count"), "track_id"])
        .row_number("place")
        .rows
    )
    max_rank = F.col("size") + limit
    candidate_ranks = (
        playlist_sizes.withColumn(
            "first", F.explode(F.sequence(F.lit(1), max_rank, F.lit(RANKS_PER_ROW)))
        )
        .hint("rebalance")
        .withColumn(
            "place",
            F.explode(
                F.sequence(
                    "first", F.least(F.col("first") + RANKS_PER_ROW - 1, max_rank)
                )
            ),
        )
    )
    return (
        lookup(candidate_ranks, ranked_tracks, "place")
        .join(history, MEMBERSHIP_KEY, "left_anti")
        .selectExpr(*MEMBERSHIP_KEY, "-1 / count AS score")
    )


def _count_playlist_tracks(history: DataFrame) -> DataFrame:
    return history.groupBy("playlist_id").agg(F.count("*").alias("size"))


def recommend_by_popularity(history: DataFrame, limit: int = 10) -> DataFrame:
    """Return baseline recommendations: the top tracks by playlist count that are not already in each playlist."""
    return _select_top_k(
        _get_popular_candidates(history, _count_playlist_tracks(history), limit), limit
    )


def _count_votes(playlist_votes: DataFrame, limit: int) -> DataFrame:
    """Return each playlist's top `candidate` tracks. Existing tracks are excluded via a null vote for themselves."""
    explode_votes_expr = "inline(arrays_zip(array_append(candidates, own), shared)) AS (candidate, shared)"
    scored = (
        playlist_votes.selectExpr("playlist_id", "playlists", explode_votes_expr)
        .groupBy("playlist_id", "candidate")
        .agg(
            F.expr("round(sum(shared / playlists), 9) AS score"),
            F.expr("bool_or(shared IS NULL) AS is_held"),
        )
        .filter("NOT is_held OR playlist_id IS NULL")
    )
    return top_per_group(
        scored,
        ["playlist_id"],
        [F.desc("score"), "candidate"],
        limit,
        "recommendation_rank",
    )


def _get_top_voted_tracks(
    history: DataFrame, limit: int, num_neighbours: int
) -> DataFrame:
    """Return each playlist's top tracks among those with at least one vote.

    A track's votes are joined to its playlists as arrays in a single row, and exploded only in the task that
    aggregates them. Individual votes are shuffled only for playlists that are too large for one task.
    """
    spark = history.sparkSession
    tracks, memberships = encode_tracks(history)
    votes = materialize(
        find_top_partners(memberships, num_neighbours)
        .groupBy("item")
        .agg(
            F.collect_list(
                F.struct(decode_id_rank("partner").alias("candidate"), "shared")
            ).alias("votes")
        )
        .selectExpr("item", "votes.candidate AS candidates", "votes.shared AS shared")
    )
    memberships = memberships.withColumnRenamed("group", "playlist_id")
    num_partitions = estimate_task_count(
        spark, memberships.count() * num_neighbours, VOTES_PER_TASK
    )

    def rank_candidates(df: DataFrame, *partition_keys: str) -> DataFrame:
        playlist_votes = df.join(votes, "item").repartition(
            num_partitions, *partition_keys
        )
        return _count_votes(
            playlist_votes.withColumns(
                {
                    "own": decode_id_rank("item"),
                    "playlists": decode_playlist_count("item"),
                }
            ),
            limit,
        )

    large_playlists = find_large_groups(
        memberships, ["playlist_id"], get_task_limit(spark)
    )
    results = [
        rank_candidates(
            (
                memberships
                if large_playlists is None
                else memberships.join(large_playlists, "playlist_id", "left_anti")
            ),
            "playlist_id",
        )
    ]
    if large_playlists is not None:
        results.append(
            rank_candidates(
                memberships.join(large_playlists, "playlist_id", "left_semi"),
                "playlist_id",
                "item",
            )
        )
    track_id_lookup = tracks.select(
        decode_id_rank("item").alias("candidate"), "track_id"
    )
    return (
        union_all(results)
        .join(track_id_lookup, "candidate")
        .select("playlist_id", "recommendation_rank", "track_id", "score")
    )


def recommend(
    history: DataFrame, limit: int = 10, num_neighbours: int = 20
) -> DataFrame:
    """Recommend `limit` new tracks per playlist using item-based nearest neighbours (Deshpande and Karypis, 2004).

    Each track in a playlist votes for its `num_neighbours` most related tracks, weighted by the fraction of its own
    playlists that contain them. Tracks with no votes rank last, ordered by playlist count.
    """
    voted = materialize(_get_top_voted_tracks(history, limit, num_neighbours))
    playlists_at_limit = voted.filter(F.col("recommendation_rank") == limit)
    fallback = _get_popular_candidates(
        history,
        _count_playlist_tracks(history).join(
            playlists_at_limit, "playlist_id", "left_anti"
        ),
        limit,
    )
    return _select_top_k(
        voted.select(*MEMBERSHIP_KEY, "score").unionByName(
            fallback.join(voted, MEMBERSHIP_KEY, "left_anti")
        ),
        limit,
    )


def mark_hits(recommendations: DataFrame, holdout: DataFrame) -> DataFrame:
    """Add `later_added`, which is true if the playlist-track pair is in the holdout set."""
    hits = holdout.selectExpr(*MEMBERSHIP_KEY, "true AS later_added")
    flagged = recommendations.join(hits, MEMBERSHIP_KEY, "left").fillna(
        False, ["later_added"]
    )
    return flagged.select(*recommendations.columns, "later_added")


def count_hits(model_results: DataFrame, baseline_results: DataFrame) -> DataFrame:
    """Return one row with the model and baseline hit counts. Both inputs must come from `mark_hits`."""
    baseline_hits = baseline_results.agg(F.count_if("later_added")).scalar()
    return model_results.agg(F.count_if("later_added").alias("hits")).withColumn(
        "baseline_hits", baseline_hits
    )
