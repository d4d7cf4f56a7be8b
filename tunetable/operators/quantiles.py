"""Exact quantiles computed without collecting a group's values in a single task."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetable.operators.ordering import prepare_ordered_groups


def exact_quantiles(
    df: DataFrame, key: str, value_col: str, size_col: str, levels: Mapping[str, float]
) -> DataFrame:
    """Compute each quantile p per key by linear interpolation at index p * (n - 1) of the key's n sorted values.

    Spark's `percentile` holds a group's distinct values in one task's memory. Here they remain rows: a cumulative
    count gives each value's index range, and an aggregation selects the two values around each target index.

    Args:
        value_col: The column of values, which must not contain nulls.
        size_col: The column holding the row count for each key.
        levels: A mapping from output column name to quantile level.
    """
    histogram = df.groupBy(
        key, size_col, F.col(value_col).cast("double").alias(value_col)
    ).count()
    cumulative = (
        prepare_ordered_groups(histogram, [key], [value_col], sized_like=df)
        .running_sum("through", F.col("count"))
        .rows
    )

    def value_at(index: Column) -> Column:
        return F.min(F.when(F.col("through") > index, F.col(value_col)))

    def quantile(level: float) -> Column:
        index = (F.col(size_col) - 1) * level
        lower = value_at(F.floor(index))
        upper = value_at(F.ceil(index))
        return F.when(lower == upper, lower).otherwise(
            lower + (upper - lower) * (index - F.floor(index))
        )

    return (
        cumulative.groupBy(key, size_col)
        .agg(*[quantile(level).alias(name) for name, level in levels.items()])
        .drop(size_col)
    )
