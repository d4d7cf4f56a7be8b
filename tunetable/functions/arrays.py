"""Column expressions for building arrays with deterministic ordering."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def collect_in_order(value: Column, *order_by: Column) -> Column:
    """Collect a group's values into an array sorted ascending by `order_by`. The caller must bound the group size."""
    sort_keys = [key.alias(f"key_{index}") for index, key in enumerate(order_by)]
    return F.sort_array(
        F.collect_list(F.struct(*sort_keys, value.alias("value")))
    ).getField("value")


def null_to_empty_array(array_col: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(array_col, F.array())
