"""Exact Jaccard similarity join over sets, given as distinct (`set`, `item`) rows.

Identical sets are deduplicated before comparison. Candidates are generated only from each set's rarest items (the
prefix filter of Chaudhuri, Ganti and Kaushik, 2006, extended as in Wang, Li and Feng, 2012), so an item found in nearly
every set produces almost no pairs. Sets with similar prefixes form a block. A set with a candidate match in a block is
shuffled there once and compared with the whole block, so shuffle volume grows with the number of blocks, not pairs.
Only sets too large for one task remain in exploded form throughout.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetable.operators.graph import connected_components
from tunetable.operators.joins import join_in_blocks, lookup, union_all
from tunetable.operators.ordering import first_per_group, prepare_ordered_groups
from tunetable.operators.skew import find_large_groups, pairing_limit, get_task_limit
from tunetable.operators.tiles import compare_in_tiles, count_overlaps
from tunetable.sources.scratch import materialize

# Require one extra prefix match per this many items of required overlap, which prunes chance matches.
ITEMS_PER_EXTRA_MATCH = 5


def _ceil_fraction(ratio: Fraction, size: Column) -> Column:
    """Compute ceil(`ratio` * `size`) with integer arithmetic to avoid floating-point error."""
    return F.call_function(
        "div",
        size * ratio.numerator + (ratio.denominator - 1),
        F.lit(ratio.denominator),
    )


def _min_overlap(threshold: Fraction, size_a: Column, size_b: Column) -> Column:
    return _ceil_fraction(threshold / (1 + threshold), size_a + size_b)


def _min_prefix_matches(threshold: Fraction, smaller_size: Column) -> Column:
    return 1 + F.floor(
        _min_overlap(threshold, smaller_size, smaller_size) / ITEMS_PER_EXTRA_MATCH
    )


def _find_similar_in_tile(
    threshold: Fraction, visitors: pa.Table, block: pa.Table
) -> pa.Table:
    """Return the similar pairs in which the set from `visitors` is smaller, breaking size ties by id."""
    overlap = count_overlaps(visitors, block)
    size_a = visitors["size"].to_numpy()[:, None]
    size_b = block["size"].to_numpy()
    union_size = size_a + size_b - overlap
    a, b = np.nonzero(
        (overlap * threshold.denominator >= union_size * threshold.numerator)
        & (size_a <= size_b)
    )
    ids = {"a": visitors["set"].take(a), "b": block["set"].take(b)}
    pairs = pa.table(ids | {"shared": overlap[a, b], "either": union_size[a, b]})
    return pairs.filter(
        pc.or_(pa.array(size_a[a, 0] < size_b[b]), pc.less(pairs["a"], pairs["b"]))
    )


@dataclass(frozen=True)
class SimilarSets:
    """Sets prepared for a similarity join; see `prepare_similar_sets`.

    Attributes:
        copies: Every `set` with its `size` and its canonical set `model`, the identical set with the smallest id.
        rare: The prefix of each canonical set: its rarest items, ranked by `place`, which any similar set must overlap.
        arrays: The `elements` and `block` of each canonical set that fits in one task.
    """

    members: DataFrame
    copies: DataFrame
    rare: DataFrame
    arrays: DataFrame
    threshold: Fraction

    def pairs(self) -> DataFrame:
        """Return all similar pairs `a` < `b`, with their intersection size `shared` and union size `either`."""
        duplicates = self.copies.filter("set != model").selectExpr(
            "model AS a", "model AS b", "size AS shared", "size AS either"
        )
        if duplicates.isEmpty():
            links = self._links(self.rare, self.rare)
            return links.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b", "shared", "either"
            )
        links = materialize(
            self._links(self.rare, self.rare).unionByName(duplicates.distinct())
        )
        expanded_a = join_in_blocks(
            self.copies.selectExpr("model AS a", "set AS set_a"), links, ["a"]
        )
        expanded = join_in_blocks(
            self.copies.selectExpr("model AS b", "set AS set_b"), expanded_a, ["b"]
        )
        return expanded.filter("a != b OR set_a < set_b").selectExpr(
            "least(set_a, set_b) AS a",
            "greatest(set_a, set_b) AS b",
            "shared",
            "either",
        )

    def spanning_pairs(self) -> DataFrame:
        """Return a subset of `pairs`, as `a` and `b`, that yields the same connected components.

        When many sets share a prefix item, each is first compared with one pivot set. Sets connected this way are
        not compared with one another, so the cost of a large cluster of near-duplicates is linear, not quadratic.
        """
        duplicates = self.copies.filter("set != model").selectExpr(
            "model AS a", "set AS b"
        )
        hot_items = find_large_groups(
            self.rare, ["item"], pairing_limit(self.rare.sparkSession)
        )
        if hot_items is None:
            return union_all([duplicates, self._links(self.rare, self.rare)]).select(
                "a", "b"
            )
        hot_rows = self.rare.join(hot_items, "item", "left_semi")
        pivots = self.rare.join(
            first_per_group(hot_rows, ["item"], [F.xxhash64("set"), "set"]),
            "set",
            "left_semi",
        )
        pivots = materialize(pivots)
        pivot_links = materialize(
            self._links(self.rare, pivots).union(self._links(pivots, self.rare))
        )

        labelled = self.rare.join(
            connected_components(pivot_links).selectExpr("node AS set", "component"),
            "set",
            "left",
        )
        labelled = materialize(labelled)
        counts = (
            labelled.filter("component IS NOT NULL")
            .groupBy("item", "component")
            .count()
        )
        main = first_per_group(
            counts, ["item"], [F.desc("count"), "component"]
        ).selectExpr("item", "component AS main")
        with_main = materialize(lookup(labelled, main, "item", "left"))
        resolved = with_main.filter("component = main")
        unresolved = with_main.filter("(component = main) IS NOT TRUE")
        remaining_links = self._links(unresolved, with_main), self._links(
            resolved, unresolved
        )
        return union_all([duplicates, pivot_links, *remaining_links]).select("a", "b")

    def _links(self, smaller: DataFrame, larger: DataFrame) -> DataFrame:
        """Return at least the similar pairs whose smaller and larger sets match on the given prefix rows."""
        indexed_sets = self.arrays.join(larger, "set", "left_semi")
        probes = materialize(
            self._visits(
                smaller,
                lookup(larger, self.arrays.select("set", "block"), "set", "left"),
            )
        )
        probe_sets = lookup(
            probes.selectExpr("a AS set", "block").dropna(),
            self.arrays.drop("block"),
            "set",
        )
        oversized = self._verify(probes.filter("b IS NOT NULL"))
        compare = partial(_find_similar_in_tile, self.threshold)
        return compare_in_tiles(
            probe_sets, indexed_sets, "block", compare, oversized.schema.simpleString()
        ).union(oversized)

    def _visits(self, smaller: DataFrame, larger: DataFrame) -> DataFrame:
        """Pair each set `a` with the blocks, or oversized sets `b`, that pass the positional and prefix filters."""
        size_a = F.col("size_a")
        min_matches = _min_prefix_matches(self.threshold, size_a)
        min_suffix_size = (
            _min_overlap(self.threshold, size_a, F.greatest("size_a", "smallest"))
            - min_matches
        )
        a = smaller.selectExpr(
            "item", "set AS a", "size AS size_a", "size - place AS after_a"
        ).filter(
            F.col("after_a")
            >= _min_overlap(self.threshold, size_a, size_a) - min_matches
        )
        b = larger.groupBy(
            "item", "block", F.when(F.isnull("block"), F.col("set")).alias("b")
        ).agg(
            F.min("size").alias("smallest"),
            F.max(F.struct("size", "set")).alias("last"),
            F.max(F.col("size") - F.col("place")).alias("after_b"),
        )
        return (
            join_in_blocks(a, b, ["item"])
            .filter("struct(size_a AS size, a AS set) < last")
            .filter(F.least("after_a", "after_b") >= min_suffix_size)
            .groupBy("a", "size_a", "block", "b")
            .agg(F.count("*").alias("meetings"), F.min("smallest").alias("size_b"))
            .filter(F.col("meetings") >= min_matches)
        )

    def _verify(self, candidates: DataFrame) -> DataFrame:
        """Count each candidate pair's overlap with row-level joins, and keep the pairs that meet the threshold."""
        return (
            lookup(self.members.selectExpr("set AS a", "item"), candidates, "a")
            .join(
                self.members.selectExpr("set AS b", "item"), ["b", "item"], "left_semi"
            )
            .groupBy("a", "size_a", "b", "size_b")
            .agg(F.count("*").alias("shared"))
            .filter(
                F.col("shared")
                >= _min_overlap(self.threshold, F.col("size_a"), F.col("size_b"))
            )
            .selectExpr("a", "b", "shared", "size_a + size_b - shared AS either")
        )


def _group_into_blocks(members: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Collect sets into arrays and assign bounded-size blocks, keyed by the lowest-hash set sharing a prefix item."""
    spark = members.sparkSession
    min_hashes = prefixes.groupBy("item").agg(F.min(F.xxhash64("set")).alias("home"))
    block_keys = (
        lookup(prefixes, min_hashes, "item")
        .groupBy("set")
        .agg(F.min("home").alias("home"))
    )
    salt_counts = block_keys.groupBy("home").agg(
        F.ceil(F.count("*") / pairing_limit(spark)).alias("parts")
    )
    blocks = lookup(block_keys, salt_counts, "home").selectExpr(
        "set", "xxhash64(home, pmod(hash(set), parts)) AS block"
    )
    small_sets = members.filter(F.col("size") <= get_task_limit(spark))
    return (
        small_sets.groupBy("set", "size")
        .agg(F.collect_list("item").alias("elements"))
        .join(blocks, "set")
    )


def prepare_similar_sets(members: DataFrame, threshold: float) -> SimilarSets:
    """Prepare sets for finding pairs with a Jaccard similarity of at least `threshold`.

    Identical sets are detected by their size and two independent 64-bit hashes of their items.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the similarity threshold must be above 0 and at most 1, not {threshold}"
        )
    ratio = Fraction(threshold).limit_denominator(10**6)
    fingerprint = ["size", "hash_1", "hash_2"]
    sets = members.groupBy("set").agg(
        F.count("*").alias("size"),
        *[
            F.bit_xor(F.xxhash64(F.lit(seed), "item")).alias(f"hash_{seed}")
            for seed in (1, 2)
        ],
    )
    canonical_sets = sets.groupBy(*fingerprint).agg(F.min("set").alias("model"))
    canonical_map = materialize(
        lookup(sets, canonical_sets, fingerprint).select("set", "model", "size")
    )

    deduplicated = members.join(
        canonical_map.filter("set = model").drop("model"), "set"
    )
    with_counts = lookup(deduplicated, deduplicated.groupBy("item").count(), "item")
    ranked = (
        prepare_ordered_groups(
            with_counts, ["set"], ["count", "item"], sized_like=members
        )
        .row_number("place")
        .rows
    )
    size = F.col("size")
    prefixes = ranked.filter(
        F.col("place")
        <= size - _ceil_fraction(ratio, size) + _min_prefix_matches(ratio, size)
    )
    prefixes = materialize(prefixes.drop("count"))
    return SimilarSets(
        members,
        canonical_map,
        prefixes,
        materialize(_group_into_blocks(deduplicated, prefixes)),
        ratio,
    )
