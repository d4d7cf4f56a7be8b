"""Pack many narrow integer rows into a few compressed blocks for shuffling.

One Spark row per token would be many times larger than the text. A block holds the rows that one task sends to one
cell in a columnar, byte-plane layout, which compresses to a few bytes per row.
"""

from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard

from tunetable.llm.words import GOLDEN_GAMMA, mix64

BLOCKS_SCHEMA = "cell long, block binary"


def pack(columns: np.ndarray, width: int = 3) -> bytes:
    """Compress a matrix of unsigned 64-bit integers with shape (columns, rows).

    Values are stored as `width`-byte offsets (1 to 7) from the column minimum. Larger offsets take eight extra bytes.
    """
    min_values = columns.min(axis=1, keepdims=True)
    offsets = columns - min_values
    escape = (1 << 8 * width) - 1
    offset_bytes = (
        np.minimum(offsets, escape, order="C").view(np.uint8).reshape(*offsets.shape, 8)
    )
    planes = [
        offset_bytes[column, :, byte]
        for column in range(len(offsets))
        for byte in range(width)
    ]
    parts = [*planes, offsets[offsets >= escape]]
    # Flush the compression block after each part so that every byte plane is entropy-coded separately.
    stream = zstandard.ZstdCompressor(1).compressobj(sum(part.nbytes for part in parts))
    body = [
        stream.compress(part.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for part in parts
    ]
    return b"".join(
        [
            np.array([*offsets.shape, width], "<u4").tobytes(),
            min_values.tobytes(),
            *body,
            stream.flush(),
        ]
    )


def unpack(blocks: Iterable[bytes]) -> np.ndarray:
    """Decompress one or more blocks and concatenate their rows into a matrix with shape (columns, rows)."""
    decompressor = zstandard.ZstdDecompressor()
    matrices = []
    for block in blocks:
        num_columns, num_rows, width = np.frombuffer(block, "<u4", 3).tolist()
        body = decompressor.decompress(block[12 + 8 * num_columns :])
        planes = np.frombuffer(body, np.uint8, num_columns * width * num_rows).reshape(
            num_columns, width, num_rows
        )
        values = np.zeros((num_columns, num_rows), "<u8")
        for byte in range(width):
            values.view(np.uint8)[:, byte::8] = planes[:, byte]
        values[values == (1 << 8 * width) - 1] = np.frombuffer(
            body, "<u8", offset=planes.size
        )
        values += np.frombuffer(block, "<u8", num_columns, 12)[:, None]
        matrices.append(values)
    return np.concatenate(matrices, axis=1)


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash of each row."""
    hashes = np.zeros(1, np.uint64)
    for column in columns:
        hashes = mix64(hashes + column + GOLDEN_GAMMA)
    return hashes


def sum_by_key(columns: np.ndarray) -> np.ndarray:
    """Sum the last column, grouping by all other columns."""
    group_ids, keys = pd.factorize(hash_rows(columns[:-1]))
    if len(keys) == len(group_ids):
        return columns
    representative_idx = np.empty(len(keys), np.intp)
    sums = np.zeros(len(keys), np.uint64)
    representative_idx[group_ids] = np.arange(len(group_ids))
    np.add.at(sums, group_ids, columns[-1])
    aggregated = columns.take(representative_idx, axis=1)
    aggregated[-1] = sums
    return aggregated


def partition_by_cell(
    columns: np.ndarray, cells: np.ndarray, width: int = 3
) -> pa.RecordBatch:
    """Pack each cell into one `BLOCKS_SCHEMA` row, roughly sorted by the first two columns for better compression."""
    cell_codes, unique_cells = pd.factorize(cells)
    low_bits = (columns[0] & 0xFFFFF) << 20 | columns[1] & 0xFFFFF
    order = np.argsort(cell_codes << 40 | low_bits.view(np.int64))
    indices_by_cell = np.split(order, np.cumsum(np.bincount(cell_codes))[:-1])[
        : len(unique_cells)
    ]
    blocks = [pack(columns.take(row_idx, axis=1), width) for row_idx in indices_by_cell]
    return pa.record_batch(
        {"cell": unique_cells, "block": pa.array(blocks, pa.binary())}
    )
