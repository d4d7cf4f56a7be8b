"""Near-duplicate clustering using LSH banding, with exact verification of every edge.

Texts that match on a band share a bucket. A self-join would be quadratic in the bucket size, so edges are found in
two passes, which together connect everything that an all-pairs comparison within each bucket would:

1. Compare each text with the pivot (most central text) of each of its buckets. This connects most duplicates.
2. For unresolved buckets, which still span several clusters, pair texts across clusters only, applying prefix and
   positional filtering on their rarest tokens. These filters produce no false negatives (Xiao et al., 2008).
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetable.llm.documents import KeyedRows, join_lookup, add_row_key, label_clusters
from tunetable.llm.tasks import Batches, checkpoint, chunks, map_batches
from tunetable.llm.words import Ragged, mix64, concat_ranges
from tunetable.operators.graph import connected_components
from tunetable.operators.joins import join_in_blocks, lookup, union_all
from tunetable.session import get_shuffle_partitions, ensure_parallelism

# Approximate tokens per verification block. Blocking spreads a large duplicate cluster over many tasks.
BLOCK_TOKENS = 50_000

# Token frequencies are estimated with hashed counters. More counters reduce comparisons without changing the results.
COUNTER_BITS = 21


class Sketcher(Protocol):
    """Converts texts to token sets, and to signatures that estimate the Jaccard similarity of those sets."""

    bands: int

    def tokens(self, texts: pa.Array) -> Ragged:
        """Return the distinct 64-bit tokens of each text, in ascending order."""

    def signatures(self, texts: pa.Array) -> np.ndarray:
        """Return one row of unsigned integers per text, with a length that is a multiple of `bands`."""


def _sketch(sketcher: Sketcher, batches: Batches) -> Batches:
    for chunk in chunks(batches):
        tokens = sketcher.tokens(chunk["text"])
        banded_signatures = sketcher.signatures(chunk["text"]).reshape(
            len(chunk), sketcher.bands, -1
        )
        buckets = mix64(np.arange(1, sketcher.bands + 1, dtype=np.uint64))
        for row in range(banded_signatures.shape[2]):
            buckets = mix64(buckets + banded_signatures[:, :, row])
        columns = {
            "key": chunk["key"],
            "doc_id": chunk["doc_id"],
            "size": tokens.sizes,
            "digest": tokens.reduce(np.add, tokens.values, np.uint64).view(np.int64),
            "buckets": pa.FixedSizeListArray.from_arrays(
                buckets.view(np.int64).ravel(), sketcher.bands
            ),
        }
        yield pa.record_batch(
            columns | {"buckets": columns["buckets"].cast(pa.list_(pa.int64()))}
        )


def _get_bucket_memberships(nodes: DataFrame) -> DataFrame:
    """Return a row per `node` and `bucket`, with the bucket's node `count`, excluding singleton buckets."""
    memberships = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    return lookup(
        memberships, memberships.groupBy("bucket").count().filter("count > 1"), "bucket"
    )


def _select_pivots(memberships: DataFrame) -> DataFrame:
    """Return each node's `size`, the `pivots` of its buckets, and its most central pivot as `home`.

    A bucket's pivot is the node with the largest total bucket size. Among lightly edited copies, this is the original.
    """
    centrality = memberships.groupBy("node").agg(F.sum("count").alias("centrality"))
    pivot_expr = F.max(F.struct("centrality", "node")).alias("pivot")
    bucket_pivots = (
        memberships.join(centrality, "node").groupBy("bucket").agg(pivot_expr)
    )
    grouped_by_node = lookup(memberships, bucket_pivots, "bucket").groupBy(
        "node", "size"
    )
    return grouped_by_node.agg(
        F.collect_set("pivot.node").alias("pivots"),
        F.max("pivot")["node"].alias("home"),
    )


def _assign_blocks(pivots: DataFrame) -> DataFrame:
    """Assign each node a `block`, co-locating nodes with the same `home` pivot as far as `BLOCK_TOKENS` allows."""
    block_counts = pivots.groupBy("home").agg(
        F.ceil(F.sum(F.col("size") + 100) / BLOCK_TOKENS).alias("parts")
    )
    return lookup(pivots, block_counts, "home").selectExpr(
        "node", "xxhash64(home, pmod(xxhash64(node), parts)) AS block"
    )


def _verify_candidate_tiles(
    sketcher: Sketcher, threshold: Fraction, batches: Batches
) -> Batches:
    """Per tile, cache the build rows (null `partners`, sorted first), then compare each probe row with its partners."""
    current_tile, token_cache = None, {}
    for chunk in chunks(batches):
        edges = []
        columns = (chunk[name].to_pylist() for name in ("tile", "node"))
        for tile, node, partners, tokens in zip(
            *columns, chunk["partners"], sketcher.tokens(chunk["text"]).lists()
        ):
            if tile != current_tile:
                current_tile, token_cache = tile, {}
            if not partners.is_valid:
                token_cache[node] = tokens
            for partner in partners.as_py() or []:
                pair_tokens = np.concatenate([tokens, token_cache[partner]])
                pair_tokens.sort()
                overlap = int(np.count_nonzero(pair_tokens[1:] == pair_tokens[:-1]))
                if overlap * threshold.denominator >= threshold.numerator * (
                    len(pair_tokens) - overlap
                ):
                    edges.append((partner, node))
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T.copy()), ["a", "b"]
        )


def _verified(
    pairs: DataFrame, candidates: DataFrame, sketcher: Sketcher, threshold: Fraction
) -> DataFrame:
    """Return the pairs `a`, `b` whose Jaccard similarity meets the threshold.

    A tile holds the pairs between two blocks. A text is shuffled once per tile rather than once per pair.
    """
    blocks = candidates.select("node", "block")
    pairs_with_blocks = lookup(
        lookup(pairs, blocks.toDF("a", "block_a"), "a"),
        blocks.toDF("b", "block_b"),
        "b",
    )
    tiled_pairs = pairs_with_blocks.select(
        F.xxhash64("block_a", "block_b").alias("tile"), "a", "b"
    )
    build_side = tiled_pairs.selectExpr("tile", "a AS node").distinct()
    probe_side = tiled_pairs.groupBy("tile", F.col("b").alias("node")).agg(
        F.collect_set("a").alias("partners")
    )
    tile_rows = union_all([build_side, probe_side]).join(
        candidates.select("node", "text"), "node"
    )
    sorted_rows = tile_rows.repartition(
        get_shuffle_partitions(pairs.sparkSession), "tile"
    ).sortWithinPartitions("tile", F.col("partners").isNotNull())
    return checkpoint(
        map_batches(
            sorted_rows,
            partial(_verify_candidate_tiles, sketcher, threshold),
            "a long, b long",
        )
    )


def _find_unresolved_nodes(memberships: DataFrame, components: DataFrame) -> DataFrame:
    """Return each `node` that shares a bucket with another cluster, with its `component` and `component_size`."""
    labelled = memberships.join(components, "node", "left").selectExpr(
        "bucket",
        "node",
        "coalesce(component, node) AS component",
        "coalesce(component_size, 1) AS component_size",
    )
    unresolved_buckets = (
        labelled.groupBy("bucket")
        .agg((F.min("component") != F.max("component")).alias("is_open"))
        .filter("is_open")
    )
    return (
        lookup(labelled, unresolved_buckets, "bucket")
        .select("node", "component", "component_size")
        .distinct()
    )


def _counter_index(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> (64 - COUNTER_BITS)).view(np.int64)


def _count_tokens(sketcher: Sketcher, batches: Batches) -> Batches:
    counts = np.zeros(1 << COUNTER_BITS, np.int64)
    for chunk in chunks(batches):
        np.add.at(counts, _counter_index(sketcher.tokens(chunk["text"]).values), 1)
    nonzero_idx = np.flatnonzero(counts)
    yield from pa.table(
        {"counter": nonzero_idx.astype(np.int32), "count": counts[nonzero_idx]}
    ).to_batches(1 << 16)


def _broadcast_token_frequencies(texts: DataFrame, sketcher: Sketcher) -> Broadcast:
    """Broadcast each counter's log-scaled token frequency, after subtracting the noise floor from rare tokens."""
    partial_counts = map_batches(
        texts.select("text"),
        partial(_count_tokens, sketcher),
        "counter int, count long",
    )
    totals = (
        partial_counts.groupBy("counter").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.bincount(
        totals["counter"].to_numpy(), totals["count"].to_numpy(), 1 << COUNTER_BITS
    )
    log_frequencies = np.log2(1 + np.maximum(counts - np.median(counts), 0)) * 4
    return texts.sparkSession.sparkContext.broadcast(log_frequencies.astype(np.uint8))


def _extract_prefix_tokens(
    sketcher: Sketcher, threshold: Fraction, counters: Broadcast, batches: Batches
) -> Batches:
    """Yield each text's prefix tokens, with the number of tokens `remaining` from each position onward.

    A text shares at least one prefix token with each of its near duplicates.
    """
    for chunk in chunks(batches):
        tokens = sketcher.tokens(chunk["text"])
        frequency_order = np.argsort(
            tokens.owners << 8 | counters.value[_counter_index(tokens.values)],
            kind="stable",
        )
        min_overlap = -(-tokens.sizes * threshold.numerator // threshold.denominator)
        prefix_lengths = np.minimum(tokens.sizes - min_overlap + 1, tokens.sizes)
        positions = concat_ranges(tokens.offsets[:-1], prefix_lengths)
        row_idx = tokens.owners[positions]
        columns = {
            name: chunk[name].take(row_idx)
            for name in ("node", "component", "component_size")
        }
        columns["token"] = tokens.values[frequency_order[positions]].view(np.int64)
        columns |= {
            "size": tokens.sizes[row_idx],
            "remaining": tokens.offsets[row_idx + 1] - positions,
        }
        yield pa.record_batch(columns)


def _find_cross_cluster_candidates(
    texts: DataFrame, sketcher: Sketcher, threshold: Fraction
) -> DataFrame:
    """Return every pair `a`, `b` of texts in different clusters that could meet the threshold."""

    def meets_threshold(
        overlap: Column, size_column: str, other_size_column: str
    ) -> Column:
        union_size = F.col(size_column) + F.col(other_size_column) - overlap
        return overlap * threshold.denominator >= union_size * threshold.numerator

    extract_prefixes = partial(
        _extract_prefix_tokens,
        sketcher,
        threshold,
        _broadcast_token_frequencies(texts, sketcher),
    )
    schema = "node long, component long, component_size long, token long, size long, remaining long"
    prefix_tokens = checkpoint(map_batches(texts, extract_prefixes, schema))
    token_stats = prefix_tokens.groupBy("token").agg(
        F.min("size").alias("smallest"),
        (F.min("component") != F.max("component")).alias("is_open"),
    )
    postings = lookup(prefix_tokens, token_stats.filter("is_open"), "token").filter(
        meets_threshold(F.col("remaining"), "size", "smallest")
    )
    postings = postings.selectExpr(
        "token",
        "node",
        "size",
        "remaining",
        "struct(component_size, component) AS class",
    )
    postings = checkpoint(postings)
    # Exclude each token's largest cluster from the probe side to avoid a self-join of its many members.
    largest_clusters = postings.groupBy("token").agg(F.max("class").alias("largest"))
    probe_side = (
        lookup(postings, largest_clusters, "token")
        .filter("class < largest")
        .drop("largest")
    )
    joined = join_in_blocks(
        postings.toDF("token", "a", "size_a", "remaining_a", "class_a"),
        probe_side,
        ["token"],
    )
    candidate_pairs = joined.filter("class < class_a").filter(
        meets_threshold(F.least("remaining", "remaining_a"), "size", "size_a")
    )
    return checkpoint(candidate_pairs.selectExpr("a", "node AS b").distinct())


def _find_components(
    texts: DataFrame, nodes: DataFrame, sketcher: Sketcher, threshold: Fraction
) -> DataFrame:
    """Return the connected `component` of each `node` that has at least one edge."""
    memberships = checkpoint(_get_bucket_memberships(nodes))
    pivots = checkpoint(_select_pivots(memberships))
    candidates = checkpoint(
        join_lookup(texts, checkpoint(_assign_blocks(pivots)), "node")
    )
    pivot_pairs = pivots.select(
        F.explode("pivots").alias("a"), F.col("node").alias("b")
    ).filter("a != b")
    initial_components = checkpoint(
        connected_components(_verified(pivot_pairs, candidates, sketcher, threshold))
    )

    unresolved_nodes = checkpoint(
        _find_unresolved_nodes(memberships, initial_components)
    )
    unresolved_texts = ensure_parallelism(
        join_lookup(candidates.drop("block"), unresolved_nodes, "node"), "node"
    )
    edges = _verified(
        _find_cross_cluster_candidates(unresolved_texts, sketcher, threshold),
        candidates,
        sketcher,
        threshold,
    )
    for endpoint in "ab":
        endpoint_components = unresolved_nodes.selectExpr(
            f"node AS {endpoint}", "component"
        )
        edges = (
            lookup(edges, endpoint_components, endpoint)
            .withColumn(endpoint, F.col("component"))
            .drop("component")
        )
    merged_components = checkpoint(
        connected_components(edges.distinct()).select("node", "component")
    )
    remapped_nodes = lookup(
        initial_components,
        merged_components.toDF("component", "merged"),
        "component",
        "left",
    )
    return union_all(
        [
            remapped_nodes.selectExpr(
                "node", "coalesce(merged, component) AS component"
            ),
            merged_components.join(initial_components, "node", "left_anti"),
        ]
    )


@dataclass(frozen=True)
class DuplicateClusters:
    """Near-duplicate cluster assignments for a table of documents; see `find_duplicates`."""

    _docs: KeyedRows
    _members: DataFrame

    def classes(self) -> DataFrame:
        """Return one row per document: `doc_id`, `class_id` (the smallest id in its cluster), `class_size` and `kept`.

        `kept` flags the document with the smallest id, along with any exact duplicates of that row.
        """
        return self._members.selectExpr(
            "doc_id", "class_id", "class_size", "key = first_key AS kept"
        )

    def survivors(self) -> DataFrame:
        """Deduplicate to exactly one row per cluster, keeping the row with the smallest id unchanged."""
        representative_keys = (
            self._members.filter("key = first_key").select("key").distinct()
        )
        return self._docs.repeated(
            checkpoint(representative_keys.withColumn("copies", F.lit(1)))
        )


def find_duplicates(
    docs: DataFrame, sketcher: Sketcher, threshold: float
) -> DuplicateClusters:
    """Cluster documents into connected components of pairs with a Jaccard similarity of at least `threshold`.

    Texts with identical tokens collapse into one node, so any number of exact duplicates costs one comparison. Null
    texts and texts without words form one cluster. Rows with null or duplicate ids are treated as regular documents,
    and null ids sort last. Other columns do not affect clustering, and empty input produces no clusters.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    keyed_docs = add_row_key(docs)
    key = F.col(keyed_docs.key)
    text = F.col("text").cast("string")
    inputs = ensure_parallelism(
        keyed_docs.rows.select(key.alias("key"), F.col("doc_id").cast("long"), text),
        "key",
    )
    schema = "key long, doc_id long, size long, digest long, buckets array<long>"
    sketches = checkpoint(map_batches(inputs, partial(_sketch, sketcher), schema))
    sketches = sketches.withColumn("check", F.col("buckets")[0])
    fingerprint_columns = ["size", "digest", "check"]
    nodes = checkpoint(
        sketches.groupBy(*fingerprint_columns).agg(
            F.min("key").alias("node"), F.first("buckets").alias("buckets")
        )
    )
    texts = keyed_docs.distinct.select(key.alias("node"), text)
    components = _find_components(
        texts, nodes, sketcher, Fraction(threshold).limit_denominator(10**6)
    )
    members = lookup(
        sketches.drop("buckets"), nodes.drop("buckets"), fingerprint_columns
    ).select("key", "doc_id", "node")
    return DuplicateClusters(keyed_docs, label_clusters(members, components, "doc_id"))
