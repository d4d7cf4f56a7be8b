"""Near-duplicate detection with BagMinHash (Ertl, 2018), which weights each shingle by its frequency.

The similarity of two texts is the weighted Jaccard index of their shingle counts: the sum of the minimum counts over
the sum of the maximum counts. Counts are integers, so the weight levels 1, 2, 3, ... discretise them exactly.

Each level of each shingle has a Poisson process of rate 1, whose points are assigned to random signature components.
A component keeps the earliest point from the levels up to the shingle's count. Two texts therefore match on a component
if and only if its earliest point comes from a shared level, which happens with probability equal to their similarity.

Levels are not simulated individually. They are grouped into ranges (0, 1], (1, 2], (2, 4], (4, 8], ..., each with one
process at the combined rate, and random bits bisect the range to select a point's level. A process stops once its time
passes the minimum of every component of its text. The number of points per text is roughly the number of distinct
shingles plus `size * ln(size)`, regardless of the counts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tunetable.llm.banding import DuplicateClusters, find_duplicates
from tunetable.llm.words import (
    GOLDEN_GAMMA,
    Ragged,
    hash_words,
    mix64,
    shingles,
    concat_ranges,
)

_MAX_POINTS_PER_STEP = 128


def compute_bag_signatures(
    elements: Ragged, weights: np.ndarray, size: int, seed: int = 0
) -> np.ndarray:
    """Compute a signature of `size` components for each bag of distinct elements with positive integer weights.

    Each component holds the hash of its earliest point, or 0 for an empty bag.
    """
    num_ranges = np.frexp(weights - 1)[1] + 1
    element_idx = np.repeat(np.arange(len(weights)), num_ranges)
    lower_bounds = (1 << concat_ranges(0, num_ranges)) >> 1
    rate = np.maximum(lower_bounds, 1)
    level_limits = weights[element_idx] - lower_bounds
    rng_state = mix64(
        mix64(elements.values + np.uint64(seed))[element_idx]
        + lower_bounds.view(np.uint64)
    )
    bag_idx, elapsed = elements.owners[element_idx], np.zeros(len(element_idx))

    min_times = np.full(len(elements.sizes) * size, np.inf)
    signatures = np.zeros(len(min_times), np.uint64)
    num_sampled = 0
    while len(rng_state):
        # All processes use the same step sizes, so a shingle's arrival times are bit-identical across texts.
        step_size = min(max(num_sampled // 2, 1), _MAX_POINTS_PER_STEP)
        point_hashes = mix64(
            rng_state[:, None]
            + np.arange(num_sampled + 1, num_sampled + step_size + 1, dtype=np.uint64)
            * GOLDEN_GAMMA
        )
        interarrival_times = (
            -np.log(((point_hashes >> 12).view(np.int64) + 0.5) / 2.0**52)
            / rate[:, None]
        )
        arrival_times = elapsed[:, None] + np.cumsum(interarrival_times, axis=1)
        random_bits = mix64(point_hashes)
        is_accepted = (random_bits.view(np.int64) & (rate - 1)[:, None]) < level_limits[
            :, None
        ]
        component_idx = (
            bag_idx[:, None] * size
            + ((random_bits >> 32) * np.uint64(size) >> 32).view(np.int64)
        )[is_accepted]
        np.minimum.at(min_times, component_idx, arrival_times[is_accepted])
        is_minimum = min_times[component_idx] == arrival_times[is_accepted]
        signatures[component_idx[is_minimum]] = point_hashes[is_accepted][is_minimum]

        elapsed, num_sampled = arrival_times[:, -1], num_sampled + step_size
        active_idx = np.flatnonzero(
            elapsed < min_times.reshape(-1, size).max(axis=1)[bag_idx]
        )
        rng_state, bag_idx, elapsed, rate, level_limits = (
            values[active_idx]
            for values in (rng_state, bag_idx, elapsed, rate, level_limits)
        )
    return signatures.reshape(-1, size)


@dataclass(frozen=True)
class BagMinHash:
    """Sketcher that computes signatures of `bands * rows` components over shingles of `width` words.

    With the defaults, a pair with similarity 0.8 shares an LSH bucket with probability 0.999997.
    """

    width: int = 5
    bands: int = 32
    rows: int = 5
    seed: int = 0

    def _bags(self, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
        return shingles(hash_words(texts), self.width).counted()

    def tokens(self, texts: pa.Array) -> Ragged:
        """Return one token per weight level of each shingle, so that set overlap equals multiset overlap."""
        elements, counts = self._bags(texts)
        levels = (
            np.repeat(elements.values, counts)
            + concat_ranges(0, counts).view(np.uint64) * GOLDEN_GAMMA
        )
        return Ragged(mix64(levels), elements.reduce(np.add, counts)).counted()[0]

    def signatures(self, texts: pa.Array) -> np.ndarray:
        """Compute the signature of each text."""
        return compute_bag_signatures(
            *self._bags(texts), self.bands * self.rows, self.seed
        )


def find_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, sketcher: BagMinHash = BagMinHash()
) -> DuplicateClusters:
    """Cluster documents whose shingle counts have a weighted Jaccard similarity of at least `threshold`.

    ASCII case and whitespace differences are ignored, and a text shorter than the shingle width is a single shingle.
    Null and empty texts form one cluster; see `find_duplicates` for other edge cases.
    """
    return find_duplicates(docs, sketcher, threshold)
