"""MinHash document fingerprints (Broder, 1997) and near-duplicate detection with LSH banding.

A fingerprint holds the minimum of each of many hash functions over the text's shingle set. The probability that two
texts match on a component equals their Jaccard similarity. The hash functions come from the universal
multiply-add-shift family: an odd multiplier and an addend permute the 64-bit shingle hashes, and the upper 32 bits
are kept.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetable.llm.banding import DuplicateClusters, find_duplicates
from tunetable.llm.tasks import prepare_session, chunk_texts
from tunetable.llm.words import GOLDEN_GAMMA, Ragged, hash_words, mix64, shingles

_HEX_DIGITS = 8

# Number of shingles permuted at a time, small enough to stay in the CPU cache between permutations.
_TILE_SIZE = 32_768


@dataclass(frozen=True)
class MinHash:
    """Computes MinHash signatures with `bands * rows` components over shingles of `width` words.

    With the defaults, the similarity estimate has a standard error of at most 0.04, and a pair with similarity 0.8
    collides in at least one band with probability 0.999997.
    """

    width: int = 5
    bands: int = 32
    rows: int = 5
    seed: int = 0

    def tokens(self, texts: pa.Array) -> Ragged:
        """Return the distinct shingles of each text."""
        return shingles(hash_words(texts), self.width).counted()[0]

    def signatures(self, texts: pa.Array) -> np.ndarray:
        """Return each text's signature as 32-bit components. All bits are set for a text with no words."""
        shingle_sets = self.tokens(texts)
        num_perm = self.bands * self.rows
        coefficients = mix64(
            np.arange(1, 2 * num_perm + 1, dtype=np.uint64) * GOLDEN_GAMMA
            + np.uint64(self.seed)
        )
        multipliers, addends = coefficients.reshape(2, num_perm)
        min_hashes = np.full((num_perm, len(texts)), np.iinfo(np.uint64).max)
        for start in range(0, len(shingle_sets.values), _TILE_SIZE):
            hashes = shingle_sets.values[start : start + _TILE_SIZE]
            text_indices, offsets = np.unique(
                shingle_sets.owners[start : start + _TILE_SIZE], return_index=True
            )
            permuted = np.empty_like(hashes)
            tile_minima = np.empty((num_perm, len(text_indices)), np.uint64)
            for multiplier, addend, minima in zip(
                multipliers | np.uint64(1), addends, tile_minima
            ):
                np.multiply(hashes, multiplier, out=permuted)
                permuted += addend
                np.minimum.reduceat(permuted, offsets, out=minima)
            min_hashes[:, text_indices] = np.minimum(
                min_hashes[:, text_indices], tile_minima
            )
        return (min_hashes.T >> 32).astype(np.uint32)


def with_fingerprint(
    df: DataFrame,
    text_col: str = "text",
    name: str = "fingerprint",
    sketcher: MinHash = MinHash(),
) -> DataFrame:
    """Add column `name` with the fingerprint of the full text in `text_col`, as eight hex digits per component.

    The fingerprint depends only on the text and ignores ASCII case and the type of whitespace. A text shorter than the
    shingle width forms a single shingle. Null texts and texts with no words share one fingerprint. Every row is
    returned, and an existing column with the same name is replaced.
    """

    @F.arrow_udf("string")
    def fingerprint(texts: pa.Array) -> pa.Array:
        batches = (
            sketcher.signatures(chunk).astype(">u4") for chunk in chunk_texts(texts)
        )
        return pa.array(
            [signature.tobytes().hex() for batch in batches for signature in batch],
            pa.string(),
        )

    prepare_session(df.sparkSession)
    return df.withColumn(name, fingerprint(F.col(text_col).cast("string")))


def estimate_jaccard(first: Column, second: Column) -> Column:
    """Estimate the Jaccard similarity of two texts as the fraction of matching components in their fingerprints."""

    def compute_match_fraction(pair: Column) -> Column:
        def component_matches(start: Column) -> Column:
            return F.substring(pair["first"], start, _HEX_DIGITS) == F.substring(
                pair["second"], start, _HEX_DIGITS
            )

        starts = F.sequence(F.lit(1), F.length(pair["first"]), F.lit(_HEX_DIGITS))
        return (
            F.size(F.filter(starts, component_matches))
            * _HEX_DIGITS
            / F.length(pair["first"])
        )

    # Cast to binary once so that substring can index by byte offset instead of scanning the preceding characters.
    binary_pair = F.struct(
        first.cast("binary").alias("first"), second.cast("binary").alias("second")
    )
    return F.transform(F.array(binary_pair), compute_match_fraction)[0]


def near_duplicates(
    docs: DataFrame, threshold: float = 0.8, sketcher: MinHash = MinHash()
) -> DuplicateClusters:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least `threshold`; see `find_duplicates`."""
    return find_duplicates(docs, sketcher, threshold)
