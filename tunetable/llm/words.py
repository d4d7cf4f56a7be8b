"""Vectorized 64-bit hashing of words and shingles, using flat NumPy arrays.

Words are delimited by ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return. Word hashes
are case-insensitive for ASCII letters.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

# Words are read in eight-byte blocks, so every text is padded with this many trailing spaces.
PADDING_BYTES = 8
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(PADDING_BYTES + 1)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    ends = np.cumsum(lengths)
    positions = np.repeat(starts - (ends - lengths), lengths)
    positions += np.arange(len(positions))
    return positions


@dataclass(frozen=True)
class Ragged:
    """A ragged array with one list per text, stored as flat `values` and per-list `sizes`."""

    values: np.ndarray
    sizes: np.ndarray

    @cached_property
    def offsets(self) -> np.ndarray:
        """The start offset of each list, followed by the end offset of the last."""
        return np.concatenate([[0], np.cumsum(self.sizes)])

    @cached_property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def lists(self) -> list[np.ndarray]:
        """Return each list as a view into `values`."""
        return [
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        ]

    def reduce(
        self, ufunc: np.ufunc, array: np.ndarray, dtype: type = np.int64
    ) -> np.ndarray:
        """Reduce an array aligned with `values` to one result per list. Empty lists reduce to 0."""
        reduced = np.zeros(len(self.sizes), dtype)
        non_empty = self.sizes > 0
        reduced[non_empty] = ufunc.reduceat(
            array, self.offsets[:-1][non_empty], dtype=dtype
        )
        return reduced

    def counted(self) -> tuple["Ragged", np.ndarray]:
        """Return each list's distinct values in ascending order, and their counts within that list."""
        ordered = Ragged(self.values.copy(), self.sizes)
        for values in ordered.lists():
            values.sort()
        is_run_start = np.ones(len(self.values) + 1, bool)
        is_run_start[1:-1] = ordered.values[1:] != ordered.values[:-1]
        is_run_start[self.offsets] = True
        run_starts = np.flatnonzero(is_run_start)
        return Ragged(
            ordered.values[run_starts[:-1]],
            np.diff(np.searchsorted(run_starts, self.offsets)),
        ), np.diff(run_starts)


def to_padded_bytes(texts: pa.Array) -> Ragged:
    """Return the UTF-8 bytes of each text, followed by `PADDING_BYTES` spaces. Nulls are treated as empty strings."""
    padded = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", " " * PADDING_BYTES
    )
    offsets = np.frombuffer(padded.buffers()[1], np.int32, len(padded) + 1).astype(
        np.int64
    )
    return Ragged(
        np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1]), np.diff(offsets)
    )


def find_word_spans(padded_bytes: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the start offsets and byte lengths of each text's words in the output of `to_padded_bytes`."""
    in_word = np.zeros(len(padded_bytes.values) + 1, bool)
    in_word[1:] = (padded_bytes.values != 0x20) & (
        padded_bytes.values - np.uint8(0x09) > 0x0D - 0x09
    )
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2].copy()
    return (
        Ragged(starts, np.diff(np.searchsorted(starts, padded_bytes.offsets))),
        boundaries[1::2] - starts,
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte spans of `data`. Each span must be followed by at least `PADDING_BYTES` more bytes."""
    blocks = np.ndarray(
        max(len(data) - PADDING_BYTES + 1, 0), "<u8", data, strides=(1,)
    )
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, PADDING_BYTES)])
    hashes += lengths.view(np.uint64) * GOLDEN_GAMMA
    long_spans = np.flatnonzero(lengths > PADDING_BYTES)
    n_tail_blocks = (lengths[long_spans] - 1) // PADDING_BYTES
    offsets = Ragged(concat_ranges(1, n_tail_blocks) * PADDING_BYTES, n_tail_blocks)
    span_ids = long_spans[offsets.owners]
    tail_blocks = (
        blocks[starts[span_ids] + offsets.values]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets.values, PADDING_BYTES)]
    )
    hashes[long_spans] += offsets.reduce(
        np.add,
        mix64(mix64(tail_blocks) + offsets.values.view(np.uint64) * GOLDEN_GAMMA),
        np.uint64,
    )
    return hashes


def hash_words(texts: pa.Array) -> Ragged:
    """Hash the words of each text, preserving their order."""
    padded_bytes = to_padded_bytes(pc.ascii_lower(texts))
    starts, lengths = find_word_spans(padded_bytes)
    return Ragged(hash_spans(padded_bytes.values, starts.values, lengths), starts.sizes)


def shingles(words: Ragged, width: int) -> Ragged:
    """Hash every n-gram of `width` words. A shorter text produces one shingle, and a text with no words produces none."""
    starts = words.offsets[:-1] + np.arange(len(words.sizes)) * width
    length = len(words.values) + len(words.sizes) * width
    padded = np.zeros(length + width, np.uint64)
    padded[concat_ranges(starts, words.sizes)] = words.values
    window_hashes = padded[:length].copy()
    for shift in range(1, width):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += padded[shift : length + shift]
    counts = np.maximum(words.sizes - width + 1, words.sizes > 0)
    return Ragged(mix64(window_hashes[concat_ranges(starts, counts)]), counts)
