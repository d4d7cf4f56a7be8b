"""Hierarchical multi-length packing of documents into training sequences.

Documents are hash-partitioned into pools of bounded size, and each pool is packed independently:

1. Each document is split into as many full windows of the longest tier as possible. The remainder is routed to the
   shortest tier that fits it.
2. From the longest tier down, each window starts with the tier's longest piece and is filled best-fit from its own
   tier, then from shorter tiers. If no piece fits the remaining space, a prefix of the shortest piece fills it.
3. Each tier's windows are grouped into steps of similar attention cost and distributed evenly across the ranks.

Every window therefore matches its tier's length exactly, except the last one in a pool.

Duplicate rows, such as those produced by mixing, are assigned to pools round-robin. Copies therefore do not share a
sequence or step unless they outnumber the pools, and heavy duplication cannot skew a single pool.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetable.llm.documents import select_texts
from tunetable.llm.tasks import Batches, to_binary_column, chunks, map_batches
from tunetable.llm.tokens import END_ID, broadcast_encoder
from tunetable.llm.words import Ragged

TIERS = (512, 1024, 2048)
POOL_BYTES = 8 << 20

_PIECES_PER_BATCH = 256

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "copy long, tier int, step long, rank int, ids binary"
)


class Piece(NamedTuple):
    """A contiguous token span of the document at index `doc`. Pieces sort by length."""

    length: int
    doc: int
    start: int


Window = list[Piece]


def _pop_fitting_piece(queues: Sequence[list[Piece]], free_space: int) -> Piece | None:
    for queue in reversed(queues):
        if queue and queue[0].length <= free_space:
            return queue.pop(bisect_left(queue, (free_space + 1,)) - 1)
    return None


def fill_windows(
    lengths: Sequence[int], tiers: Sequence[int]
) -> dict[int, list[Window]]:
    """Pack documents of the given lengths into windows, keyed by tier. `tiers` must be in ascending order."""
    windows: dict[int, list[Window]] = {tier: [] for tier in tiers}
    queues: list[list[Piece]] = [[] for _ in tiers]

    def enqueue(piece: Piece) -> None:
        insort(queues[bisect_left(tiers, piece.length)], piece)

    def split_shortest_piece(free_space: int) -> Piece:
        piece = next(filter(None, queues)).pop(0)
        enqueue(Piece(piece.length - free_space, piece.doc, piece.start + free_space))
        return piece._replace(length=free_space)

    max_tier = tiers[-1]
    for doc_index, length in enumerate(lengths):
        remainder = length % max_tier
        windows[max_tier] += (
            [Piece(max_tier, doc_index, start)]
            for start in range(0, length - remainder, max_tier)
        )
        if remainder:
            enqueue(Piece(remainder, doc_index, length - remainder))
    for tier, queue in zip(reversed(tiers), reversed(queues)):
        while queue:
            window = [queue.pop()]
            free_space = tier - window[0].length
            while free_space and any(queues):
                window.append(
                    _pop_fitting_piece(queues, free_space)
                    or split_shortest_piece(free_space)
                )
                free_space -= window[-1].length
            windows[tier].append(window)
    return windows


def attention_cost(window: Window) -> int:
    """Return a window's attention cost, assuming that attention between pieces is masked."""
    return sum(piece.length**2 for piece in window)


def balance_steps(
    windows: dict[int, list[Window]], ranks: int
) -> Iterator[list[tuple[int, int, Window]]]:
    """Group windows into training steps, each a list of (tier, rank, window) tuples.

    A step contains windows of the same tier and similar cost. They are assigned to ranks in snake order until each
    rank has as many tokens as one window of the longest tier. The last step of a tier may be incomplete.
    """
    snake_order = [*range(ranks), *reversed(range(ranks))]
    for tier, tier_windows in windows.items():
        sorted_windows = sorted(tier_windows, key=attention_cost, reverse=True)
        windows_per_step = ranks * (max(windows) // tier)
        for start in range(0, len(sorted_windows), windows_per_step):
            step_windows = sorted_windows[start : start + windows_per_step]
            yield [
                (tier, snake_order[index % (2 * ranks)], window)
                for index, window in enumerate(step_windows)
            ]


def _build_piece_batch(
    docs: pa.RecordBatch, tokens: Ragged, placements: list[tuple]
) -> pa.RecordBatch:
    length, doc_index, start, sequence_id, offset, tier, step, rank = np.array(
        placements, np.int64
    ).T
    token_starts = tokens.offsets[doc_index] + start
    ids = np.concatenate(
        [
            tokens.values[token_start : token_start + size]
            for token_start, size in zip(token_starts, length)
        ]
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_index),
            "start": start,
            "length": length,
            "doc_tokens": tokens.sizes[doc_index],
            "sequence_id": sequence_id,
            "offset": offset,
            "copy": docs["copy"].take(doc_index),
            "tier": tier.astype(np.int32),
            "step": step,
            "rank": rank.astype(np.int32),
            "ids": to_binary_column(ids, length),
        }
    )


def _pack_pools(
    encoder: Broadcast,
    tiers: Sequence[int],
    ranks: int,
    max_bytes: int,
    batches: Batches,
) -> Batches:
    text_chunks = chunks(batches, "text", max_bytes, ["pool"])
    for pool_id, pool_chunks in groupby(
        text_chunks, lambda chunk: chunk["pool"][0].as_py()
    ):
        sequence_id = step = pool_id << 32
        for chunk in pool_chunks:
            tokens = encoder.value.encode(chunk["text"])
            placements = []
            for step_windows in balance_steps(
                fill_windows(tokens.sizes.tolist(), tiers), ranks
            ):
                for tier, rank, window in step_windows:
                    offset = 0
                    for piece in window:
                        placements.append(
                            (*piece, sequence_id, offset, tier, step, rank)
                        )
                        offset += piece.length
                    sequence_id += 1
                step += 1
            for start in range(0, len(placements), _PIECES_PER_BATCH):
                yield _build_piece_batch(
                    chunk, tokens, placements[start : start + _PIECES_PER_BATCH]
                )
            # Release these so that they do not stay in memory while the next chunk is encoded.
            del tokens, placements


def _assign_pools(texts: DataFrame, pool_bytes: int) -> DataFrame:
    """Assign each row a `copy` number and `pool`, clustered by pool. A duplicated row is shuffled at most once per pool."""
    total_bytes, num_rows, num_distinct_ids = texts.agg(
        F.sum(F.octet_length("text") + 1), F.count("*"), F.count_distinct("doc_id")
    ).first()
    num_pools = F.lit(math.ceil((total_bytes or 1) / pool_bytes)).cast("long")
    counted = (
        texts.groupBy("doc_id", "text").count()
        if num_distinct_ids < num_rows
        else texts.withColumn("count", F.lit(1))
    )
    exploded = counted.withColumn(
        "first", F.explode(F.sequence(F.lit(0), F.least("count", num_pools) - 1))
    )
    with_pool = exploded.withColumn(
        "pool",
        F.pmod(F.xxhash64("doc_id", "text") % num_pools + F.col("first"), num_pools),
    )
    ordered = with_pool.repartition("pool").sortWithinPartitions(
        "pool", "doc_id", "text"
    )
    copy_index = F.explode(F.sequence("first", F.col("count") - 1, num_pools))
    return ordered.select("pool", "doc_id", "text", copy_index.alias("copy"))


def pack(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    tiers: Sequence[int] = TIERS,
    ranks: int = 8,
    end_id: int = END_ID,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize documents and assign every token to exactly one piece of a sequence.

    Null or empty text is encoded as just the end id. Every row is packed, so a duplicate row emits its pieces again
    under the next `copy` number, and a null `doc_id` stays null. Other columns are ignored, and empty input returns an
    empty result. The result does not depend on how the input is partitioned.

    Args:
        tiers: The context lengths.
        ranks: The number of data-parallel workers that share a step.
        pool_bytes: The mean text size per pool, in bytes. Pools over twice this size are packed in chunks.

    Returns:
        One row per piece: `doc_id`, `start` and `length` in the document, `doc_tokens`, `sequence_id`, `offset` in the
        sequence, `copy` (zero-based among rows with the same id and text), the sequence's `tier`, `step` and `rank`,
        and the `ids` as little-endian unsigned 32-bit integers. Sequences and steps are numbered consecutively within
        a pool.
    """
    if not tiers or min(tiers) < 1 or ranks < 1:
        raise ValueError("tiers and ranks must be positive")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)
    pack_partition = partial(
        _pack_pools, encoder, sorted(set(tiers)), ranks, 2 * pool_bytes
    )
    return map_batches(
        _assign_pools(select_texts(docs), pool_bytes), pack_partition, _PIECES_SCHEMA
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate the output of `pack` into one row per sequence, with its `ids` and the start `offsets` of its pieces."""
    grouped = pieces.groupBy("sequence_id", "tier", "step", "rank").agg(
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        )
    )
    columns = {
        "doc_ids": F.col("pieces.doc_id"),
        "offsets": F.col("pieces.offset"),
        "ids": F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ),
    }
    return grouped.withColumns(columns).drop("pieces")
