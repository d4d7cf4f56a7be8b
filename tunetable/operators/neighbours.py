"""Approximate nearest neighbour search for four-dimensional points, using shifted Z-order curves.

Points that are close on a Z-order curve are close in space, and points that one curve separates are likely to be
close on a shifted one (Liao, Lopez and Leutenegger, 2001). Each curve is split into equal-sized blocks, so the
cost per point is independent of how the points cluster, even if a third of them coincide.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetable.operators.ordering import prepare_ordered_groups, top_per_group
from tunetable.session import get_shuffle_partitions

DIMENSIONS = 4

# Coordinates are quantized to 2^15 cells per axis, so a curve position takes 60 bits.
GRID_CELLS = 2**15


def _z_order_position(cell_size: float) -> Column:
    """Return the position of `point` on Z-order curve number `curve`. Each curve has its own shift and axis order."""
    position = F.lit(0)
    for axis in range(DIMENSIONS):
        coordinate = F.col("point")[(F.col("curve") + axis) % DIMENSIONS]
        cell = F.pmod(
            F.floor(coordinate / cell_size) + F.hash("curve", F.lit(axis)),
            F.lit(GRID_CELLS),
        )
        # Parsing binary digits as hexadecimal spaces them four bits apart for interleaving.
        position = position * 2 + F.conv(F.bin(cell), 16, 10).cast("bigint")
    return position


def find_nearest_neighbours(
    points: DataFrame,
    k: int,
    cell_size: float,
    num_curves: int = 3,
    block_size: int = 256,
) -> DataFrame:
    """Find `k` approximate nearest neighbours per row (string `id`, array `point`), or all others if there are fewer.

    Args:
        cell_size: Grid resolution. Coordinates that differ by less than this need not be distinguished.
        num_curves: Number of shifted curves. More curves improve recall at proportional cost.
        block_size: Minimum number of consecutive points that are compared pairwise.

    Returns:
        A DataFrame with columns `id`, `neighbour`, the exact Euclidean `distance`, and `rank`.
    """
    num_points = points.count()
    blocks_per_curve = max(num_points // max(block_size, k + 1), 1)
    curve_points = points.withColumn("curve", F.explode(F.lit(list(range(num_curves)))))
    curve_points = curve_points.withColumn("position", _z_order_position(cell_size))
    ranked = (
        prepare_ordered_groups(curve_points, [], ["curve", "position", "id"])
        .row_number("place")
        .rows
    )
    block = F.floor(
        (F.col("place") - 1 - F.col("curve").cast("bigint") * num_points)
        / max(block_size, k + 1)
    )

    def search_block(table: pa.Table) -> pa.Table:
        coordinates = (
            table["point"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        )
        sq_distances = sum(np.subtract.outer(axis, axis) ** 2 for axis in coordinates.T)
        np.fill_diagonal(sq_distances, np.inf)
        num_neighbours = min(k, len(table) - 1)
        src = np.repeat(np.arange(len(table)), num_neighbours)
        dst = np.argpartition(sq_distances, num_neighbours, axis=1)[
            :, :num_neighbours
        ].ravel()
        ids = table["id"]
        return pa.table(
            {
                "id": ids.take(src),
                "neighbour": ids.take(dst),
                "distance": np.sqrt(sq_distances[src, dst]),
            }
        )

    candidates = (
        ranked.select(
            "id",
            "point",
            "curve",
            F.least(block, F.lit(blocks_per_curve - 1)).alias("block"),
        )
        .repartition(get_shuffle_partitions(points.sparkSession), "curve", "block")
        .groupBy("curve", "block")
        .applyInArrow(search_block, "id string, neighbour string, distance double")
    )
    return top_per_group(
        candidates.repartition("id").distinct(),
        ["id"],
        ["distance", "neighbour"],
        k,
        "rank",
    )
