"""Built-in similarity and graph queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tunetable.plans.discovery import collaborations, similarity
from tunetable.sources.readers import read_catalog, read_table
from tunetable.sources.schemas import AUDIO_FEATURES, PLAYLIST_TRACKS


def related_tracks(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the tracks that co-occur most often in playlists with each listed track."""
    return similarity.related_tracks(
        read_table(spark, data_dir, PLAYLIST_TRACKS), limit
    ).drop("playlists")


def similar_playlists(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Return all playlist pairs whose track sets have a Jaccard similarity of at least `threshold`."""
    return similarity.find_similar_playlists(
        read_table(spark, data_dir, PLAYLIST_TRACKS), threshold
    )


def playlist_copy_families(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Cluster near-duplicate playlists and identify the likely original in each cluster."""
    return similarity.cluster_similar_playlists(
        read_table(spark, data_dir, PLAYLIST_TRACKS), threshold
    )


def similar_sounding_tracks(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return each analysed track's approximate nearest neighbours by audio features."""
    return similarity.find_similar_sounding_tracks(
        read_table(spark, data_dir, AUDIO_FEATURES), limit
    )


def artist_collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artists into connected components based on shared track credits."""
    return collaborations.find_collaboration_groups(read_catalog(spark, data_dir))


def artist_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's PageRank in the graph of shared track credits."""
    return collaborations.compute_artist_influence(read_catalog(spark, data_dir))


def artist_collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's hop count from the most followed artist in the collaboration graph."""
    return collaborations.compute_collaboration_distances(read_catalog(spark, data_dir))
