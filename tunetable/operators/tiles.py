"""Tiled all-pairs set comparison. Tasks emit only their results, so candidate pairs never become rows."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tunetable.operators.joins import lookup, union_all
from tunetable.operators.skew import pairing_limit
from tunetable.session import get_shuffle_partitions
from tunetable.sources.scratch import materialize, ship_package

# When sizing blocks, a set counts as one extra row per this many elements.
ELEMENTS_PER_ROW = 500

_ELEMENTS_PER_BATCH = 2048


def count_overlaps(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Count the `elements` shared by each pair of left and right rows by multiplying incidence matrices."""
    sides = [table["elements"].combine_chunks() for table in (left, right)]
    common = sides[0].flatten().unique()
    common = common.filter(pc.is_in(common, value_set=sides[1].flatten()))
    col_indices = [
        pc.index_in(sets.flatten(), value_set=common).fill_null(-1).to_numpy()
        for sets in sides
    ]
    row_indices = [sets.value_parent_indices().to_numpy() for sets in sides]
    overlap_counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), _ELEMENTS_PER_BATCH):
        matrices = [
            np.zeros(
                (len(sets), min(_ELEMENTS_PER_BATCH, len(common) - start)), np.float32
            )
            for sets in sides
        ]
        for matrix, row_idx, col_idx in zip(matrices, row_indices, col_indices):
            in_batch = (start <= col_idx) & (col_idx < start + _ELEMENTS_PER_BATCH)
            matrix[row_idx[in_batch], col_idx[in_batch] - start] = 1
        overlap_counts += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlap_counts


def compare_in_tiles(
    left: DataFrame,
    right: DataFrame,
    key: str,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `compare` to blocks of left and right rows, covering each pair with the same key exactly once.

    Both sides must have an `elements` array without duplicates. Each key's rows are hash-partitioned into blocks of
    bounded size, and each pair of blocks forms a tile that any task can process.
    """
    spark = left.sparkSession
    tile_keys = [key, "lefts", "rights"]
    ship_package(spark)
    row_weights = union_all(
        df.select(key, (1 + F.floor(F.size("elements") / ELEMENTS_PER_ROW)).alias(side))
        for side, df in {"lefts": left, "rights": right}.items()
    )
    count_exprs = [
        F.ceil(F.sum(side) / (2 * pairing_limit(spark))).alias(side)
        for side in ("lefts", "rights")
    ]
    block_counts = materialize(row_weights.groupBy(key).agg(*count_exprs).dropna())

    def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
        tile_cols = {
            side: F.pmod(F.xxhash64(*df.columns), side),
            other_side: F.explode(F.sequence(F.lit(0), F.col(other_side) - 1)),
        }
        tiled = lookup(df, block_counts, key).withColumns(tile_cols)
        # Re-alias the columns to avoid ambiguous references when both sides come from the same table.
        return (
            tiled.toDF(*tiled.columns)
            .repartition(get_shuffle_partitions(spark), *tile_keys)
            .groupBy(*tile_keys)
        )

    def compare_blocks(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        return compare(left_block, right_block)

    return (
        group_by_tile(left, "lefts", "rights")
        .cogroup(group_by_tile(right, "rights", "lefts"))
        .applyInArrow(compare_blocks, schema)
    )
