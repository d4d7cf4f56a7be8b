"""Near-duplicate embedding detection using an inverted multi-index, verified by exact cosine similarity.

1. Identical vectors are deduplicated into one node. Codebooks are fitted on a bounded sample, and all nodes are indexed.
2. The number of cells to probe is the smallest that reaches the target recall, both on the true neighbours of test
   queries, found by a brute-force scan, and on synthetic neighbours that lie exactly at the threshold.
3. Cells are packed into pages of bounded size; a large cell spans several. A node is shuffled once to each page that it
   probes, so pages are as large as memory allows. Each page is replicated to the tasks that split its queries.
4. A task multiplies each cell's query vectors by its indexed vectors. It emits a match count per node and a spanning
   forest of the matches, so that even a large duplicate cluster produces no more rows than probes.

All members of one of the `Balls` match each other, so they are counted without being compared. To skip those pairs,
each cell has two buckets (the `shelf` column): an odd one for members of the ball that overlaps the cell, and an even
one for the rest.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetable.llm.documents import join_lookup, add_row_key, label_clusters
from tunetable.llm.multi_index import Balls, MultiIndex, l2_normalise
from tunetable.llm.tasks import Batches, checkpoint, map_batches, prepare_session
from tunetable.llm.words import mix64, concat_ranges
from tunetable.operators.graph import connected_components
from tunetable.operators.joins import lookup, union_all
from tunetable.session import get_shuffle_partitions

# The index has at most MAX_CODEWORDS ** 2 cells, which bounds the per-cell counts that are collected and broadcast.
MAX_CODEWORDS = 2048

# Maximum total number of vector components in a page, which bounds task memory regardless of dimensionality.
PAGE_VALUES = 1 << 21

_BATCH_ROWS = 512
_MATCHES_SCHEMA = pa.schema(
    [("node", pa.int64()), ("links", pa.int64()), ("root", pa.int64())]
)
_MATCHES_DDL = "node long, links long, root long"


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for the near-duplicate search.

    Attributes:
        threshold: Minimum cosine similarity for two vectors to match.
        target_recall: Fraction of true matches to find.
        sample_rows: Maximum number of vectors sampled to fit the codebooks.
        test_queries: Number of sampled vectors compared with all vectors to measure recall.
        cell_rows: Average number of vectors per cell.
        page_rows: Maximum number of vectors per page. A task holds one page, plus queries twice the size of a full page.
    """

    threshold: float = 0.9
    target_recall: float = 0.99
    sample_rows: int = 20_000
    test_queries: int = 1000
    cell_rows: int = 32
    page_rows: int = 32_768
    seed: int = 0


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return l2_normalise(pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1))


def _split_batches(batches: Batches) -> Batches:
    return (
        batch.slice(start, _BATCH_ROWS)
        for batch in batches
        for start in range(0, len(batch), _BATCH_ROWS)
    )


def _cross_ball_mask(row_balls: np.ndarray, column_balls: np.ndarray) -> np.ndarray:
    """Return a mask of the pairs that do not share a ball and therefore need to be compared."""
    return (row_balls[:, None] != column_balls) | (column_balls < 0)


def _count_probes_to_neighbours(
    shared: Broadcast, threshold: float, batches: Batches
) -> Batches:
    index, balls, query_nodes, queries = shared.value
    query_balls = balls.around(queries)
    for batch in _split_batches(batches):
        vectors = _to_unit_vectors(batch["vector"])
        cells = index.cells(vectors)
        is_match = (queries @ vectors.T >= threshold) & (
            query_nodes[:, None] != batch["node"].to_numpy()
        )
        is_match &= _cross_ball_mask(query_balls, balls.around(vectors))
        probe_counts = [np.zeros(0, np.int64)]
        match_counts = [np.zeros(0, np.int64)]
        for query_idx in np.flatnonzero(is_match.any(axis=1)):
            matched_cells, counts = np.unique(
                cells[is_match[query_idx]], return_counts=True
            )
            probe_counts.append(index.steps_to(queries[query_idx], matched_cells))
            match_counts.append(counts)
        yield pa.record_batch(
            {
                "steps": np.concatenate(probe_counts),
                "links": np.concatenate(match_counts),
            }
        )


def _count_probes_at_threshold(
    index: MultiIndex, queries: np.ndarray, config: SearchConfig
) -> np.ndarray:
    """Count the probes each query needs to reach a random neighbour whose cosine similarity equals the threshold."""
    orthogonal = np.random.default_rng(config.seed).standard_normal(queries.shape)
    orthogonal -= (orthogonal * queries).sum(axis=1, keepdims=True) * queries
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    cells = index.cells(
        config.threshold * queries + math.sqrt(1 - config.threshold**2) * orthogonal
    )
    return np.concatenate(
        [index.steps_to(query, cell) for query, cell in zip(queries, cells[:, None])]
    )


@dataclass(frozen=True)
class _FittedIndex:
    """A fitted index with its balls, each cell's ball id (-1 if none) and the number of cells to probe per query."""

    index: MultiIndex
    balls: Balls
    ball_of_cell: np.ndarray
    steps: int


def _fit_index(nodes: DataFrame, num_nodes: int, config: SearchConfig) -> _FittedIndex:
    node_hash = F.xxhash64("node", F.lit(config.seed))
    fraction = min(1.0, (2 * config.sample_rows + 100) / num_nodes)
    sample = (
        nodes.filter(node_hash <= (2 * fraction - 1) * 2.0**63)
        .orderBy(node_hash)
        .limit(config.sample_rows)
        .toArrow()
    )
    vectors = _to_unit_vectors(sample["vector"])
    balls = Balls.find(vectors, config.threshold)
    ball_ids = balls.around(vectors)
    # Represent each ball by its centre so that no codewords are wasted on distinguishing its members.
    training_vectors = np.vstack([vectors[ball_ids < 0], balls.centres])
    codebook_size = min(
        math.ceil(math.sqrt(num_nodes / config.cell_rows)),
        len(training_vectors),
        MAX_CODEWORDS,
    )
    index = MultiIndex.fit(training_vectors, codebook_size)
    ball_of_cell = np.full(codebook_size**2, -1, np.int32)
    for ball_id in np.argsort(np.bincount(ball_ids[ball_ids >= 0])):
        ball_of_cell[index.cells(vectors[ball_ids == ball_id])] = ball_id

    # Take test queries from the end of the sample, because the first rows initialised the codebooks.
    query_nodes = sample["node"].to_numpy()[-config.test_queries :]
    queries = vectors[-config.test_queries :]
    shared = prepare_session(nodes.sparkSession).sparkContext.broadcast(
        (index, balls, query_nodes, queries)
    )
    matches = map_batches(
        nodes,
        partial(_count_probes_to_neighbours, shared, config.threshold),
        "steps long, links long",
    )
    ground_truth = matches.groupBy("steps").agg(F.sum("links").alias("links")).toArrow()
    quantile = partial(np.quantile, q=config.target_recall, method="inverted_cdf")
    nprobe = quantile(
        _count_probes_at_threshold(
            index, np.resize(queries, (config.test_queries, vectors.shape[1])), config
        )
    )
    if len(ground_truth):
        nprobe = max(
            nprobe,
            quantile(
                ground_truth["steps"].to_numpy(),
                weights=ground_truth["links"].to_numpy(),
            ),
        )
    return _FittedIndex(index, balls, ball_of_cell, int(nprobe))


def _assign_buckets(shared: Broadcast, batches: Batches) -> Batches:
    fitted = shared.value
    for batch in _split_batches(batches):
        vectors = _to_unit_vectors(batch["vector"])
        cells = fitted.index.cells(vectors)
        ball_ids = fitted.balls.around(vectors)
        buckets = 2 * cells + (
            (ball_ids >= 0) & (ball_ids == fitted.ball_of_cell[cells])
        )
        yield batch.append_column("ball", pa.array(ball_ids)).append_column(
            "shelf", pa.array(buckets, pa.int32())
        )


@dataclass(frozen=True)
class _PageLayout:
    """Buckets concatenated and split into fixed-size pages. `before` holds each bucket's starting row offset."""

    fitted: _FittedIndex
    before: np.ndarray
    rows: int

    def holding(self, nodes: pa.RecordBatch) -> np.ndarray:
        """Return the page that stores each node, hashing the node id to a position within its bucket."""
        buckets = nodes["shelf"].to_numpy()
        hashes = (mix64(nodes["node"].to_numpy().view(np.uint64)) >> 1).view(np.int64)
        return (
            self.before[buckets]
            + hashes % (self.before[buckets + 1] - self.before[buckets])
        ) // self.rows

    def visits(self, nodes: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return the query's row index, the page and the buckets to search, for each page that a node probes."""
        cells = np.sort(
            self.fitted.index.traverse(
                _to_unit_vectors(nodes["vector"]), self.fitted.steps
            ),
            axis=1,
        )
        buckets = np.stack([2 * cells, 2 * cells + 1], axis=2).ravel()
        first = self.before[buckets]
        last = self.before[buckets + 1] - 1
        page_counts = np.where(
            last < first, 0, last // self.rows - first // self.rows + 1
        )
        page_counts[1::2] *= (
            self.fitted.ball_of_cell[cells] != nodes["ball"].to_numpy()[:, None]
        ).ravel()
        query_rows = np.repeat(
            np.arange(len(buckets)) // (2 * self.fitted.steps), page_counts
        )
        pages = concat_ranges(first // self.rows, page_counts)
        starts = np.flatnonzero(
            np.diff(query_rows, prepend=-1) | np.diff(pages, prepend=-1)
        )
        offsets = np.append(starts, len(pages)).astype(np.int32)
        return (
            query_rows[starts],
            pages[starts],
            pa.ListArray.from_arrays(offsets, np.repeat(buckets, page_counts)),
        )


def _compute_probe_load(pages: Broadcast, batches: Batches) -> Batches:
    """Compute each page's query `load`: the number of query vector components plus the number of buckets probed."""
    for batch in _split_batches(batches):
        _, probed_pages, buckets = pages.value.visits(batch)
        page_ids, inverse = np.unique(probed_pages, return_inverse=True)
        loads = np.bincount(
            inverse,
            buckets.value_lengths().to_numpy() + pages.value.fitted.index.dimensions,
        )
        yield pa.record_batch({"page": page_ids, "load": loads.astype(np.int64)})


def _route_to_pages(pages: Broadcast, batches: Batches) -> Batches:
    """Emit a row for the page that stores each node, and a query row per probed page with its buckets in `shelves`."""
    for batch in _split_batches(batches):
        query_rows, probed_pages, buckets = pages.value.visits(batch)
        candidates = batch.append_column("page", pa.array(pages.value.holding(batch)))
        yield candidates.append_column("shelves", pa.nulls(len(batch), buckets.type))
        yield batch.take(query_rows).append_column(
            "page", pa.array(probed_pages)
        ).append_column("shelves", buckets)


def _bipartite_components(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column of a bipartite adjacency matrix with the lowest column index in its component."""
    sentinel = adjacency.shape[1]
    column_labels = np.arange(sentinel, dtype=np.int32)
    while True:
        row_labels = np.where(adjacency, column_labels, sentinel).min(axis=1)
        new_labels = np.minimum(
            column_labels,
            np.where(adjacency, row_labels[:, None], sentinel).min(axis=0),
        )
        if (new_labels == column_labels).all():
            return row_labels, column_labels
        column_labels = new_labels[new_labels]


def _compare_page(threshold: float, rows: pa.Table) -> pa.Table:
    """Match queries against the candidates in their probed buckets. Each pair counts once, from its lower node id."""
    vectors = _to_unit_vectors(rows["vector"])
    probe_lists = rows["shelves"].combine_chunks()
    nodes, copies, ball_ids = (
        rows[name].to_numpy() for name in ("node", "copies", "ball")
    )
    order = np.argsort(probe_lists.flatten().to_numpy(), kind="stable")
    probes = probe_lists.flatten().to_numpy()[order]
    query_rows = probe_lists.value_parent_indices().to_numpy()[order]
    candidate_buckets = np.where(
        probe_lists.is_null().to_numpy(zero_copy_only=False),
        rows["shelf"].to_numpy(),
        -1,
    )
    candidate_order = np.argsort(candidate_buckets, kind="stable")
    buckets, offsets, probe_counts = np.unique(
        probes, return_index=True, return_counts=True
    )
    bounds = (
        np.searchsorted(candidate_buckets[candidate_order], buckets, side)
        for side in ("left", "right")
    )
    matches = [np.zeros((3, 0), np.int64)]
    for offset, count, low, high in zip(offsets, probe_counts, *bounds):
        candidates = candidate_order[low:high]
        candidate_matrix = vectors[candidates].T
        batch_size = max(PAGE_VALUES // max(candidate_matrix.shape), 1)
        for start in range(offset, offset + count, batch_size):
            queries = query_rows[start : min(start + batch_size, offset + count)]
            is_match = (vectors[queries] @ candidate_matrix >= threshold) & (
                nodes[queries, None] < nodes[candidates]
            )
            is_match &= _cross_ball_mask(ball_ids[queries], ball_ids[candidates])
            if is_match.any():
                match_counts = is_match @ copies[candidates], copies[queries] @ is_match
                for side, counts, roots in zip(
                    (queries, candidates), match_counts, _bipartite_components(is_match)
                ):
                    matches.append(
                        [
                            nodes[side][counts > 0],
                            counts[counts > 0],
                            nodes[candidates[roots[counts > 0]]],
                        ]
                    )
    return pa.table(list(np.hstack(matches)), schema=_MATCHES_SCHEMA)


def _find_matches(nodes: DataFrame, num_nodes: int, config: SearchConfig) -> DataFrame:
    """Return rows of `node`, its match count from one comparison (`links`) and the `root` of its local component."""
    sc = nodes.sparkSession.sparkContext
    num_partitions = get_shuffle_partitions(nodes.sparkSession)
    fitted = _fit_index(nodes, num_nodes, config)
    schema = f"node long, copies long, vector {nodes.schema['vector'].dataType.simpleString()}, ball int, shelf int"
    repartitioned = nodes.select("node", "copies", "vector").repartition(
        num_partitions, "node"
    )
    indexed = checkpoint(
        map_batches(
            repartitioned, partial(_assign_buckets, sc.broadcast(fitted)), schema
        )
    )
    sizes = indexed.groupBy("shelf").count().toArrow()
    shifted_sizes = np.bincount(
        sizes["shelf"].to_numpy() + 1,
        sizes["count"].to_numpy(),
        2 * fitted.index.size**2 + 1,
    )

    # With too few rows to fill a page per core, split the work into a square grid, which minimises vector replication.
    grid_size = math.ceil(math.sqrt(2 * sc.defaultParallelism))
    max_rows = max(min(config.page_rows, PAGE_VALUES // fitted.index.dimensions), 1)
    page_rows = min(max_rows, math.ceil(num_nodes / grid_size))
    pages = sc.broadcast(
        _PageLayout(fitted, shifted_sizes.cumsum().astype(np.int64), page_rows)
    )
    loads = map_batches(
        indexed, partial(_compute_probe_load, pages), "page long, load long"
    )
    replicas = F.greatest(
        F.sum("load") / (2 * max_rows * fitted.index.dimensions),
        F.lit(grid_size**2 * page_rows // num_nodes),
    )
    tasks_per_page = loads.groupBy("page").agg(F.ceil(replicas).alias("tasks"))
    routed = map_batches(
        indexed,
        partial(_route_to_pages, pages),
        f"{schema}, page long, shelves array<int>",
    )
    all_salts = F.sequence(F.lit(0), F.col("tasks") - 1)
    query_salt = F.array(F.pmod(F.xxhash64("node"), "tasks"))
    salted = join_lookup(routed, checkpoint(tasks_per_page), "page").withColumn(
        "task",
        F.explode(F.when(F.col("shelves").isNull(), all_salts).otherwise(query_salt)),
    )

    def compare(rows: pa.Table) -> pa.Table:
        return _compare_page(config.threshold, rows)

    matches = (
        salted.repartition(num_partitions, "page", "task")
        .groupBy("page", "task")
        .applyInArrow(compare, _MATCHES_DDL)
    )
    ball_members = indexed.filter("ball >= 0")
    ball_stats = ball_members.groupBy("ball").agg(
        F.sum("copies").alias("total"), F.min("node").alias("root")
    )
    return matches.union(
        lookup(ball_members, ball_stats, "ball").selectExpr(
            "node", "total - copies", "root"
        )
    )


def find_embedding_duplicates(
    vectors: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Cluster rows of `vec_id` and `embedding`, matching only pairs whose cosine similarity meets the threshold.

    Similarity is computed in double precision. Vectors that are null, empty or zero, or have a null or non-finite
    component, never match. Nor do vectors of different dimensions; each dimension is indexed separately. Every row is
    treated as a separate vector, so duplicate rows match each other, and null ids sort last. Other columns are
    ignored, and empty input returns an empty result.

    Returns:
        One row per vector: `vec_id`, `n_links` (the number of other rows it matches directly), `component_id` (the
        smallest id in its connected component) and `kept` (whether `vec_id` equals `component_id`).
    """
    if not (-1 <= config.threshold <= 1 and 0 < config.target_recall <= 1):
        raise ValueError(
            "the threshold must be a cosine, and the target recall above 0 and at most 1"
        )
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    rows = add_row_key(
        vectors.select(F.col("vec_id").cast("long"), vector.alias("vector")), "vec_id"
    ).rows
    is_finite = F.forall(
        "vector", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = F.coalesce(
        is_finite & F.exists("vector", lambda value: value != 0), F.lit(False)
    )
    valid_rows = rows.filter(is_valid)
    nodes = checkpoint(
        valid_rows.groupBy("vector").agg(
            F.min("key").alias("node"), F.count("*").alias("copies")
        )
    )

    match_dfs = [
        nodes.filter("copies > 1").selectExpr(
            "node", "copies - 1 AS links", "node AS root"
        )
    ]
    for dimensions, num_nodes in (
        nodes.groupBy(F.size("vector")).count().filter("count > 1").collect()
    ):
        match_dfs.append(
            _find_matches(
                nodes.filter(F.size("vector") == dimensions), num_nodes, config
            )
        )
    matches = checkpoint(
        union_all(match_dfs).groupBy("node", "root").agg(F.sum("links").alias("links"))
    )

    components = connected_components(
        matches.filter("node != root").selectExpr("node AS a", "root AS b")
    )
    degrees = nodes.join(
        matches.groupBy("node").agg(F.sum("links").alias("n_links")), "node", "left"
    )
    members = union_all(
        [
            lookup(valid_rows, degrees, "vector"),
            rows.filter(~is_valid).withColumn("node", F.col("key")),
        ]
    )
    return label_clusters(
        checkpoint(members.drop("vector")), components, "vec_id"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "class_id AS component_id",
        "vec_id <=> class_id AS kept",
    )
