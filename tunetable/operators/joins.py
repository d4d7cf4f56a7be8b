"""Skew-aware joins that spread hot keys across tasks, plus join and union helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetable.operators.skew import GROUP_ROWS, find_large_groups, pairing_limit
from tunetable.session import get_shuffle_partitions

_BLOCK = "_block"

Ids = str | Iterable[str] | DataFrame | None


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a computed lookup table with few rows per key.

    Adaptive query execution splits a hot key only if both sides of the join come directly from a shuffle, but the
    result of an aggregation or join on the same key would skip its shuffle. Rewriting the key as `greatest(key, key)`
    preserves its value and forces the shuffle. Spark still broadcasts the lookup table if it turns out to be small.
    """
    keys = [on] if isinstance(on, str) else on
    return df.join(
        lookup_df.withColumns({key: F.greatest(key, key) for key in keys}), keys, how
    )


def join_in_blocks(
    left: DataFrame, right: DataFrame, keys: Sequence[str], num_tasks: int | None = None
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys to spread them across tasks.

    Spark sizes tasks by the input bytes of a join, so it misses keys whose output is far larger than their input.
    The left rows of a hot key are hashed into blocks, and its right rows are replicated to every block.
    """
    spark = left.sparkSession
    on = list(keys)
    limit = pairing_limit(spark)
    hot_keys = find_large_groups(left, keys, limit)
    if hot_keys is not None:
        num_blocks = F.coalesce(F.ceil(F.col(GROUP_ROWS) / limit), F.lit(1))
        left = left.join(hot_keys, on, "left").withColumn(
            _BLOCK, F.pmod(F.xxhash64(*left.columns), num_blocks)
        )
        right = right.join(hot_keys, on, "left").withColumn(
            _BLOCK, F.explode(F.sequence(F.lit(0), num_blocks - 1))
        )
        on = [*keys, _BLOCK]
    # An explicit partition count stops Spark from coalescing partitions because the inputs are small.
    num_tasks = num_tasks or get_shuffle_partitions(spark)
    left, right = (
        side.drop(GROUP_ROWS).repartition(num_tasks, *on) for side in (left, right)
    )
    return left.join(right, on).drop(_BLOCK)


def filter_by_ids(df: DataFrame, column: str, ids: Ids) -> DataFrame:
    """Keep the rows whose `column` is in `ids`: a single id, an iterable, a one-column DataFrame, or None for all."""
    if ids is None:
        return df
    if isinstance(ids, DataFrame):
        return df.join(ids.toDF(column).distinct(), column, "left_semi").select(
            *df.columns
        )
    return df.filter(F.col(column).isin([ids] if isinstance(ids, str) else list(ids)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
