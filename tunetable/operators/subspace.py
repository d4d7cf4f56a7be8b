"""Compute the leading singular vectors of a sparse item-context matrix by subspace iteration on a block matrix.

Each iteration sums the item vectors per context, then sums the results per item (Halko, Martinsson and Tropp, 2011).
A join-based implementation would shuffle one vector per matrix cell, twice. Instead, items are hash-partitioned into
*blocks* and dimensions are split into *bands*. Cells are shuffled once to the task for each block and band, which
computes the item vectors locally. An iteration then shuffles only one partial sum per context and block, batched into
*pages* of contexts that other tasks aggregate.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tunetable.sources.scratch import materialize, ship_package, staging

# A block's cells are stored in chunks, at four bytes per cell. These sizes do not affect results.
CELLS_PER_CHUNK = 200_000
CHUNKS_PER_BLOCK = 120
FEWEST_BLOCKS = 3
AXES_PER_BAND = 4

# A shuffle record with one part of a task's input: (destination task id, (kind, index, value)).
Part = tuple[int, tuple[str, object, object]]


def _cogroup_by_task(num_tasks: int, func: Callable[..., Iterable], *rdds: RDD) -> RDD:
    """Call `func` with each task id and its parts grouped by kind. Co-partitioned inputs are not reshuffled."""

    def process_partition(parts: Iterable[Part]) -> Iterator:
        parts_by_task = defaultdict(lambda: defaultdict(dict))
        for task_id, (kind, index, value) in parts:
            parts_by_task[task_id][kind][index] = value
        for task_id, parts_by_kind in parts_by_task.items():
            yield from func(task_id, **parts_by_kind)

    return (
        reduce(RDD.union, (rdd.partitionBy(num_tasks) for rdd in rdds))
        .partitionBy(num_tasks)
        .mapPartitions(process_partition)
    )


def _pack_chunk(rows: pa.Table) -> pa.Table:
    """Pack a chunk into one row: `items`, `counts`, `lengths`, `weights` and the distinct cells in item order."""
    cells = rows.group_by(["item", "context", "copies"]).aggregate([]).sort_by("item")
    aggregations = [("context", "count"), ("copies", "sum"), ([], "count_all")]
    items = cells.group_by("item").aggregate(aggregations).sort_by("item")
    items, cells = items.filter(items["context_count"].to_numpy() > 0), cells.filter(
        cells["context"].is_valid()
    )
    numeric_arrays = {
        "lengths": items["context_count"].to_numpy().astype(np.int32),
        "weights": items["copies_sum"].to_numpy() ** -0.25
        * items["item"].is_valid().to_numpy(),
        "contexts": cells["context"].to_numpy(),
        "copies": cells["copies"].to_numpy(),
    }
    binary_cols = {name: [values.tobytes()] for name, values in numeric_arrays.items()}
    lists = {"items": items["item"], "counts": items["count_all"]}
    list_cols = {
        name: pa.ListArray.from_arrays([0, len(items)], col.combine_chunks())
        for name, col in lists.items()
    }
    return pa.table({"chunk": rows["chunk"][:1], **list_cols, **binary_cols}).slice(
        0, min(1, len(items))
    )


def _item_sums(cells: tuple, context_vectors: np.ndarray) -> np.ndarray:
    lengths, weights, indices = cells
    offsets = np.cumsum(lengths) - lengths
    return np.array(
        [
            np.add.reduceat(axis.take(indices), offsets) * weights
            for axis in context_vectors
        ]
    )


def _concat_pages(pages: dict) -> np.ndarray:
    return np.hstack([pages.pop(page) for page in sorted(pages)])


def _page_layout(contexts: dict) -> tuple[dict, np.ndarray]:
    """Return each block's context indices within a page, and the squared weights of the page's contexts."""
    unique_ids = np.unique(np.concatenate([ids for ids, _, _ in contexts.values()]))
    indices = {}
    item_counts = np.zeros(len(unique_ids))
    copies = np.zeros(len(unique_ids))
    for block, (ids, block_item_counts, block_copies) in contexts.items():
        indices[block] = np.searchsorted(unique_ids, ids)
        item_counts[indices[block]] += block_item_counts
        copies[indices[block]] = block_copies
    return indices, copies / np.sqrt(item_counts)


def _whitening_matrix(gram_matrix: np.ndarray) -> np.ndarray:
    """Return the transform that orthonormalizes a basis, given its Gram matrix."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    significant = eigenvalues > 1e-12 * eigenvalues.max()
    return (
        eigenvectors[:, significant]
        / np.sqrt(eigenvalues[significant])
        @ eigenvectors[:, significant].T
    )


def _normalize_vectors(chunk: pa.Table, bands: pa.Table) -> pa.Table:
    items = chunk["items"].combine_chunks().flatten()
    axes = np.frombuffer(b"".join(bands.sort_by("band")["values"].to_pylist())).reshape(
        -1, len(items)
    )
    values = (
        (axes / np.maximum(np.linalg.norm(axes, axis=0), 1e-300))
        .T.astype(np.float32)
        .ravel()
    )
    vectors = pa.ListArray.from_arrays(np.arange(len(items) + 1) * len(axes), values)
    return pa.table(
        {
            "item": items,
            "vector": vectors,
            "count": chunk["counts"].combine_chunks().flatten(),
        }
    )


@dataclass(frozen=True)
class _MatrixGrid:
    """Matrix partitioning scheme and per-partition operations. Vector arrays have one row per dimension."""

    blocks: int
    pages: int
    dimensions: int

    @property
    def bands(self) -> int:
        return ceil(self.dimensions / AXES_PER_BAND)

    def tile(self, block: int, band: int) -> int:
        return block * self.bands + band

    def list_contexts(self, block: int, chunks: dict) -> Iterator[Part]:
        """Emit a block's context ids, with their item counts in the block and their copies, keyed by page."""
        cell_contexts = np.concatenate(
            [np.frombuffer(row.contexts, np.uint64) for row in chunks.values()]
        )
        indices, ids = pd.factorize(cell_contexts, sort=True)
        item_counts = np.bincount(indices)
        copies = np.zeros(len(ids), np.int8)
        copies[indices] = np.concatenate(
            [np.frombuffer(row.copies, np.int8) for row in chunks.values()]
        )
        for page, span in self._spans(ids).items():
            yield page, (
                "contexts",
                block,
                (ids[span], item_counts[span], copies[span]),
            )

    def index_cells(self, block: int, chunks: dict) -> Iterator[Part]:
        """Replicate a block's cells to each of its bands, with contexts indexed in id order."""
        contexts = [np.frombuffer(row.contexts, np.uint64) for row in chunks.values()]
        indices, ids = pd.factorize(np.concatenate(contexts), sort=True)
        parts = [("spans", page, span) for page, span in self._spans(ids).items()]
        for (chunk, row), chunk_indices in zip(
            chunks.items(),
            np.split(indices.astype(np.int32), np.cumsum([*map(len, contexts)])),
        ):
            parts.append(
                (
                    "cells",
                    chunk,
                    (
                        np.frombuffer(row.lengths, np.int32),
                        np.frombuffer(row.weights),
                        chunk_indices,
                    ),
                )
            )
        return (
            (self.tile(block, band), part)
            for part in parts
            for band in range(self.bands)
        )

    def start(self, row: Row) -> Part:
        values = np.array(row["values"])
        return self.tile(row.chunk % self.blocks, row.band), (
            "start",
            row.chunk,
            values,
        )

    def multiply(
        self,
        tile: int,
        cells: dict,
        spans: dict,
        start: dict | None = None,
        vectors: dict | None = None,
    ) -> Iterator[Part]:
        """Sum a block's item vectors per context, taking them from `start` or deriving them from context `vectors`."""
        block, band = divmod(tile, self.bands)
        context_vectors = None if start else _concat_pages(vectors)
        sums = np.zeros(
            (len(range(self.dimensions)[self._axes(band)]), spans[max(spans)].stop)
        )
        for chunk, (lengths, weights, indices) in sorted(cells.items()):
            item_vectors = (
                start[chunk] if start else _item_sums(cells[chunk], context_vectors)
            )
            for total, axis in zip(sums, item_vectors):
                np.add.at(
                    total, indices, np.repeat(axis * weights, lengths).view(np.float64)
                )
        return (
            (page, ("sums", (block, band), sums[:, span]))
            for page, span in spans.items()
        )

    def share(
        self, transform: np.ndarray, page: int, contexts: dict, sums: dict
    ) -> Iterator[Part]:
        """Apply `transform` to a page's context vectors and send each block the vectors for its contexts."""
        indices, weights = _page_layout(contexts)
        vectors = transform @ self._total(sums, indices, len(weights)) * weights
        for block, band in sums:
            yield self.tile(block, band), (
                "vectors",
                page,
                vectors[self._axes(band)].take(indices[block], axis=1),
            )

    def products(
        self, _page: int, contexts: dict, sums: dict, earlier: dict
    ) -> Iterator[np.ndarray]:
        """Yield a page's partial Gram matrix of the item basis, from the context sums of two consecutive iterations."""
        indices, weights = _page_layout(contexts)
        previous_sums, current_sums = (
            self._total(parts, indices, len(weights)) for parts in (earlier, sums)
        )
        yield previous_sums * weights @ current_sums.T

    def finish(
        self, tile: int, cells: dict, spans: dict, vectors: dict
    ) -> Iterator[tuple[int, int, bytes]]:
        """Compute one band of the final item vectors for each chunk."""
        context_vectors = _concat_pages(vectors)
        return (
            (
                chunk,
                tile % self.bands,
                _item_sums(chunk_cells, context_vectors).tobytes(),
            )
            for chunk, chunk_cells in cells.items()
        )

    def _axes(self, band: int) -> slice:
        return slice(band * AXES_PER_BAND, (band + 1) * AXES_PER_BAND)

    def _spans(self, ids: np.ndarray) -> dict[int, slice]:
        """Map each page to its slice of the sorted `ids`. A page is a hash range, so its ids are contiguous."""
        pages, offsets, sizes = np.unique(
            (ids >> 32) * self.pages >> 32, return_index=True, return_counts=True
        )
        return {
            int(page): slice(offset, offset + size)
            for page, offset, size in zip(pages, offsets, sizes)
        }

    def _total(self, sums: dict, places: dict, size: int) -> np.ndarray:
        total = np.zeros((self.dimensions, size))
        for (block, band), values in sorted(sums.items()):
            total[self._axes(band), places[block]] += values
        return total


@contextmanager
def _partition_matrix(
    packed: DataFrame, grid: _MatrixGrid
) -> Iterator[tuple[RDD, RDD]]:
    """Yield cells partitioned by tile and contexts by page, cached to avoid refetching whatever fits in memory."""
    chunks = packed.drop("items", "counts").rdd.map(
        lambda row: (row.chunk % grid.blocks, ("chunks", row.chunk, row))
    )
    chunks = chunks.partitionBy(grid.blocks)
    cells = _cogroup_by_task(grid.blocks, grid.index_cells, chunks).partitionBy(
        grid.blocks * grid.bands
    )
    contexts = _cogroup_by_task(grid.blocks, grid.list_contexts, chunks).partitionBy(
        grid.pages
    )
    try:
        yield cells.cache(), contexts.cache()
    finally:
        cells.unpersist()
        contexts.unpersist()


def _run_subspace_iteration(
    packed: DataFrame,
    cells: RDD,
    contexts: RDD,
    grid: _MatrixGrid,
    steps: Sequence[int],
    seed: int,
) -> DataFrame:
    """Run all iterations and return the final `values` for each `chunk` and `band`."""
    num_tiles = grid.blocks * grid.bands
    axes_sql = f"sequence(band * {AXES_PER_BAND} + 1, least((band + 1) * {AXES_PER_BAND}, {grid.dimensions:d}))"
    init_sql = f"transform({axes_sql}, axis -> transform(items, item -> xxhash64({seed:d}, item, axis) / 1e19)) AS values"
    chunk_bands = packed.selectExpr(
        "chunk", "items", f"explode(sequence(0, {grid.bands - 1})) AS band"
    )
    vectors = chunk_bands.selectExpr("chunk", "band", init_sql).rdd.map(grid.start)
    sums = None
    for sweep, num_steps in enumerate(steps):
        for step in range(num_steps):
            previous_sums = sums
            sums = _cogroup_by_task(
                num_tiles, grid.multiply, cells, vectors
            ).partitionBy(grid.pages)
            transform = np.eye(grid.dimensions)
            if sweep and not step:
                earlier = previous_sums.mapValues(lambda part: ("earlier", *part[1:]))
                transform = _whitening_matrix(
                    _cogroup_by_task(
                        grid.pages, grid.products, contexts, sums, earlier
                    ).sum()
                )
            vectors = _cogroup_by_task(
                grid.pages, partial(grid.share, transform), contexts, sums
            )
    bands = _cogroup_by_task(num_tiles, grid.finish, cells, vectors)
    return packed.sparkSession.createDataFrame(
        bands, "chunk bigint, band int, values binary"
    )


def compute_unit_vectors(
    occurrences: DataFrame, dimensions: int, steps: Sequence[int], seed: int
) -> DataFrame:
    """Return a unit-length `vector` for each `item`, down-weighting frequent items and large contexts.

    An item's `count` is its number of distinct contexts, with null counted as one context.

    Args:
        occurrences: Rows of `item`, `context` and `copies`. `context` is a 64-bit hash and `copies` is its
            multiplicity: it counts as that many contexts with the same items. This DataFrame is read twice.
        steps: Number of iterations in each sweep. The vectors are reorthogonalized between sweeps.
    """
    spark = occurrences.sparkSession
    num_rows = occurrences.count()
    item_type = occurrences.schema["item"].dataType.simpleString()
    cores = spark.sparkContext.defaultParallelism
    schema = f"item {item_type}, vector array<float>, count bigint"
    ship_package(spark)
    num_blocks = max(
        FEWEST_BLOCKS, ceil(num_rows / (CELLS_PER_CHUNK * CHUNKS_PER_BLOCK))
    )
    num_chunks = num_blocks * ceil(max(cores, num_rows / CELLS_PER_CHUNK) / num_blocks)
    grid = _MatrixGrid(num_blocks, ceil(num_chunks / 3), dimensions)
    chunked = occurrences.withColumns(
        {
            "chunk": F.pmod(F.xxhash64("item"), num_chunks),
            "copies": F.expr("tinyint(copies)"),
        }
    )
    array_fields = f"items array<{item_type}>, counts array<bigint>"
    packed_schema = f"chunk bigint, {array_fields}, lengths binary, weights binary, contexts binary, copies binary"
    with staging(spark) as stage:
        packed = stage(
            chunked.repartition(num_chunks, "chunk")
            .groupBy("chunk")
            .applyInArrow(_pack_chunk, packed_schema)
        )
        if packed.isEmpty():
            return spark.createDataFrame([], schema)
        with _partition_matrix(packed, grid) as (cells, contexts):
            sides = packed.select("chunk", "items", "counts"), _run_subspace_iteration(
                packed, cells, contexts, grid, steps, seed
            )
            items, bands = (
                side.repartition(num_chunks, "chunk").groupBy("chunk") for side in sides
            )
            return materialize(
                items.cogroup(bands)
                .applyInArrow(_normalize_vectors, schema)
                .where("item IS NOT NULL")
            )
