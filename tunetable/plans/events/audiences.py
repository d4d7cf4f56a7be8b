"""Audience overlap between the top artists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetable.operators.ordering import top_global
from tunetable.plans.events.filters import additions
from tunetable.session import get_shuffle_partitions
from tunetable.sources.scratch import materialize

# A theta sketch of 2^16 hashes takes at most 1 MB. It is exact up to that many playlists, with 0.4% error above that.
SKETCH_BITS = 16


def estimate_audience_overlap(events: DataFrame, num_artists: int = 50) -> DataFrame:
    """Estimate the playlist intersection and union sizes for each pair of the most added artists.

    Each artist's playlists are aggregated into a fixed-size sketch before the self-join, so the cost per pair is
    independent of the data volume.
    """
    add_events = additions(events)
    top_artists = top_global(
        add_events.groupBy("artist_id").count(),
        [F.desc("count"), "artist_id"],
        num_artists,
        "place",
    )
    # Hash the ids first, because the sketch ignores empty strings.
    sketch = F.theta_sketch_agg(F.xxhash64("playlist_id"), SKETCH_BITS).alias("sketch")
    artist_sketches = materialize(
        add_events.join(materialize(top_artists), "artist_id")
        .groupBy("place", "artist_id")
        .agg(sketch)
    )
    pairs = (
        artist_sketches.filter("place > 1")
        .withColumn("other_place", F.explode(F.sequence(F.lit(1), F.col("place") - 1)))
        .repartition(get_shuffle_partitions(events.sparkSession), "other_place")
        .join(
            artist_sketches.toDF("other_place", "other_id", "other_sketch"),
            "other_place",
        )
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch", "other_sketch", SKETCH_BITS)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch", "other_sketch")
    )
    return pairs.select(
        F.least("artist_id", "other_id").alias("artist_a"),
        F.greatest("artist_id", "other_id").alias("artist_b"),
        F.least(intersection_size, union_size).alias("shared_playlists"),
        union_size.alias("either_playlists"),
    )
