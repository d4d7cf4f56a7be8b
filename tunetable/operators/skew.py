"""Detect skewed keys whose groups are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetable.sources.scratch import materialize

# Session config keys that control when a group is split. They never affect exact results.
TASK_LIMIT_SETTING = "spark.tunetable.maxGroupRowsPerTask"
PAIRING_LIMIT_SETTING = "spark.tunetable.maxGroupRowsToPair"

GROUP_ROWS = "_group_rows"

# Expected number of sampled rows for a group right at the size limit. Determines the sampling fraction.
_SAMPLED_ROWS = 200


def get_task_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task should sort or hold."""
    return int(spark.conf.get(TASK_LIMIT_SETTING, "100000"))


def pairing_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task should process pairwise."""
    return int(spark.conf.get(PAIRING_LIMIT_SETTING, "1000"))


def find_large_groups(
    df: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame | None:
    """Return the keys estimated to exceed `limit` rows, with their estimated sizes, or None if there are none.

    Callers use this only to choose how a group is partitioned, so an inaccurate estimate never affects results.
    The keys are materialized so that every downstream join and retry sees the same set.
    """
    fraction = min(1.0, _SAMPLED_ROWS / limit)
    sizes = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg((F.count("*") / fraction).alias(GROUP_ROWS))
    )
    large_groups = sizes.filter(F.col(GROUP_ROWS) > limit)
    return None if large_groups.isEmpty() else materialize(large_groups)
