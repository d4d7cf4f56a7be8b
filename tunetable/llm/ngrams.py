"""N-gram encoding, partitioning into cells and per-cell lookup for a backoff language model.

An n-gram is stored as a column of codes: its history, most recent word first, followed by the predicted word. The
most recent history word is the shard key, and is shared by all lower-order n-grams that it backs off to. A shard has
one cell for each order from 2 up. If frequent words would make a shard too large, its higher-order n-grams are split
across several cells by the second history word, and these cells share the shard's bigram cell.

A task that shuffled its rows to too many cells would produce many tiny blocks. When the shard count exceeds the
fan-out limit, rows are therefore routed to groups of cells first, where intermediate shuffle stages (*relays*) merge
and redistribute them.
"""

import itertools
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from tunetable.llm.blocks import hash_rows
from tunetable.llm.words import Ragged, hash_words, mix64, concat_ranges

# Start- and end-of-text markers, which encode to themselves. Word hashes always have the top bit set to stay distinct.
START, END = 0, 1
_WORD_BIT = np.uint64(1 << 63)

# A cell id packs the shard, the partition within that shard and the n-gram order.
_PART_BITS, _ORDER_BITS = 24, 4
MAX_ORDER = (1 << _ORDER_BITS) - 1


def tokenize_texts(texts: pa.Array) -> Ragged:
    """Convert each text to word hashes followed by `END`."""
    word_hashes = hash_words(texts)
    return Ragged(
        np.insert(word_hashes.values | _WORD_BIT, word_hashes.offsets[1:], END),
        word_hashes.sizes + 1,
    )


def build_ngrams(codes: Ragged, order: int, extra_columns: int) -> np.ndarray:
    """Build the n-gram ending at each token, left-padded with `START`, plus `extra_columns` columns of ones."""
    columns = np.ones((order + extra_columns, len(codes.values)), np.uint64)
    columns[order - 1] = codes.values
    for lag in range(1, order):
        columns[lag - 1, lag:] = codes.values[:-lag]
        columns[
            lag - 1, concat_ranges(codes.offsets[:-1], np.minimum(codes.sizes, lag))
        ] = START
    return columns


def cell_order(cell_id):
    """Extract the n-gram order from a cell id, given as a number or a Spark column."""
    return cell_id % (1 << _ORDER_BITS)


def backoff_cell(cell_id: int) -> int | None:
    """Return the id of the cell that this cell's n-grams back off to, or None for bigrams."""
    if cell_order(cell_id) > 3:
        return cell_id - 1
    return (
        cell_id >> (_PART_BITS + _ORDER_BITS) << (_PART_BITS + _ORDER_BITS) | 2
        if cell_order(cell_id) == 3
        else None
    )


@dataclass(frozen=True)
class Layout:
    """The word encoding and n-gram partitioning scheme. Neither affects the model's probabilities.

    Attributes:
        words: `START`, `END` and a bounded number of the most frequent words, each encoded as its index here. Any
            other word is considered rare and is encoded as its hash.
        counts: The occurrence count of each entry in `words`, with `START` counted once per text.
        shards: The number of shards.
        cell_tokens: The number of frequent-word occurrences above which a shard is split.
        fan_out: The approximate maximum number of shuffle destinations per task.
    """

    words: np.ndarray
    counts: np.ndarray
    shards: int
    cell_tokens: int
    fan_out: int

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.words)

    @cached_property
    def _split_shards(self) -> pd.Series:
        codes = np.delete(np.arange(len(self.words), dtype=np.uint64), END)
        num_partitions = -(
            -pd.Series(self.counts[codes]).groupby(self._shard(codes)).sum()
            // self.cell_tokens
        )
        return num_partitions[num_partitions > 1].clip(upper=1 << _PART_BITS)

    def _shard(self, codes: np.ndarray) -> np.ndarray:
        return (mix64(codes) % np.uint64(self.shards)).view(np.int64)

    def encode(self, tokens: Ragged) -> Ragged:
        """Convert the output of `tokenize_texts` to word codes."""
        indices = self._index.get_indexer(tokens.values)
        return Ragged(
            np.where(indices < 0, tokens.values, indices.view(np.uint64)), tokens.sizes
        )

    def is_rare(self, codes: np.ndarray) -> np.ndarray:
        """Return whether each word's count has to be looked up in the vocabulary table."""
        return codes >= len(self.words)

    def cells(self, history: np.ndarray) -> np.ndarray:
        """Return the cell id for each n-gram history."""
        shard, partition = self._shard(history[0]), 0
        if len(history) > 1:
            num_partitions = np.append(self._split_shards.to_numpy(), 1)[
                self._split_shards.index.get_indexer(shard)
            ]
            partition = (hash_rows(history[1:2]) >> 32).view(
                np.int64
            ) * num_partitions >> 32
        return (shard << _PART_BITS | partition) << _ORDER_BITS | (len(history) + 1)

    @property
    def relays(self) -> int:
        """The number of intermediate shuffle stages before a row reaches its cell."""
        return next(
            num_relays
            for num_relays in itertools.count()
            if self.shards <= self.fan_out ** (num_relays + 1)
        )

    def addresses(self, history: np.ndarray, completed_relays: int = 0) -> np.ndarray:
        """Return the next shuffle key for each history: a smaller group of cells at each stage, and finally its cell."""
        cell_ids = self.cells(history)
        if completed_relays == self.relays:
            return cell_ids
        group_ids = mix64(cell_ids.view(np.uint64)) % np.uint64(
            self.fan_out ** (completed_relays + 1)
        )
        return group_ids.view(np.int64) << _ORDER_BITS | cell_order(cell_ids)


def good_turing_discounts(
    frequencies: dict[int, int], max_discounted: int
) -> np.ndarray:
    """Return the Katz discount factors for counts 0 to `max_discounted`, followed by 1 for all higher counts.

    `frequencies` maps each count to the number of n-grams with that count. A count is left undiscounted if its factor
    is not between 0 and 1, as happens in tiny or very repetitive corpora.
    """
    count_of_counts = np.array(
        [frequencies.get(count, 0) for count in range(max_discounted + 2)], float
    )
    counts = np.arange(1, max_discounted + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = (max_discounted + 1) * count_of_counts[-1] / count_of_counts[1]
        factors = (
            (counts + 1) * count_of_counts[2:] / (counts * count_of_counts[1:-1])
            - correction
        ) / (1 - correction)
    return np.concatenate(
        [[1.0], np.where((factors > 0) & (factors < 1), factors, 1.0), [1.0]]
    )


def discounted_mass(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    """Return the portion of each count that is reallocated to unseen words."""
    return counts * (1 - discounts)[np.minimum(counts, len(discounts) - 1)]


class Cell:
    """A lookup table of one cell's n-grams and discounted probabilities, built from history, word and count columns.

    If all of a history's counts are too high to be discounted, one pseudocount is added to its total and reserved for
    unseen words.
    """

    def __init__(self, columns: np.ndarray, discounts: np.ndarray):
        self.history = columns[:-2]
        self.word = columns[-2]
        counts = columns[-1].view(np.int64)
        history_keys = hash_rows(self.history)
        self.context, context_keys = pd.factorize(history_keys)
        ngram_discount = discounted_mass(counts, discounts)
        context_discount = np.bincount(self.context, ngram_discount)
        context_totals = np.bincount(self.context, counts)
        pseudocount = context_discount == 0
        self.probability = (counts - ngram_discount) / (context_totals + pseudocount)[
            self.context
        ]
        self.unseen_mass = (context_discount + pseudocount) / (
            context_totals + pseudocount
        )
        self._contexts, self._ngrams = pd.Index(context_keys), pd.Index(
            history_keys + self.word
        )

    def find(self, history: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Return each n-gram's index in `probability`, or -1 if it is missing."""
        return self._ngrams.get_indexer(hash_rows(history) + word)

    def find_context(self, history: np.ndarray) -> np.ndarray:
        """Return each history's index in `unseen_mass`, or -1 if it is missing."""
        return self._contexts.get_indexer(hash_rows(history))
