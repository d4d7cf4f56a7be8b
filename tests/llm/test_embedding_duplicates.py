"""Test multi-index search against a brute-force cosine similarity matrix."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import CONFLICTING_COLUMNS, reference_components
from tests.support import assert_same_rows, make_df, collect_sorted
from tunetable.llm.embedding_duplicates import SearchConfig, find_embedding_duplicates
from tunetable.llm.multi_index import MultiIndex, l2_normalise

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def random_vectors_at_cosine(
    rng: np.random.Generator, unit_vectors: np.ndarray, cosine: float
) -> np.ndarray:
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal = l2_normalise(
        orthogonal
        - (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_adjacency(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = l2_normalise(vectors)
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def test_traversal_visits_cells_in_distance_order():
    unit_vectors = l2_normalise(np.random.default_rng(0).standard_normal((300, 9)))
    index = MultiIndex.fit(unit_vectors, 7)
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    cells_by_distance = np.linalg.norm(
        unit_vectors[:, None] - centroids, axis=2
    ).argsort(axis=1)
    assert (index.cells(unit_vectors) == cells_by_distance[:, 0]).all()
    assert all(
        (index.traverse(unit_vectors, steps) == cells_by_distance[:, :steps]).all()
        for steps in (1, 5, 49)
    )
    assert index.steps_to(unit_vectors[0], cells_by_distance[0]).tolist() == list(
        range(1, 50)
    )


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(1)
    base = l2_normalise(rng.standard_normal((3000, 64)))
    above = random_vectors_at_cosine(rng, base[:600], 0.901)
    below = random_vectors_at_cosine(rng, base[600:1200], 0.899)
    vectors = np.vstack([base, above, below]).astype(np.float32)
    embeddings_df = make_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    actual = np.array(
        collect_sorted(find_embedding_duplicates(embeddings_df), "vec_id", "n_links")
    )
    expected = brute_force_adjacency(vectors).sum(axis=1)
    assert (
        expected.sum() == 1200
        and (actual[:, 1] <= expected).all()
        and actual[:, 1].sum() >= 0.96 * expected.sum()
    )


def test_oversized_cells_are_split_without_dropping_or_duplicating_edges(spark):
    rng = np.random.default_rng(2)
    base = l2_normalise(rng.standard_normal((300, 16)))
    dense_cluster = random_vectors_at_cosine(rng, np.tile(base[0], (400, 1)), 0.95)
    chain = [base[1:2]]
    for _ in range(30):
        chain.append(random_vectors_at_cosine(rng, chain[-1], 0.97))
    duplicates = [np.tile(dense_cluster[0], (200, 1)), np.tile(base[0], (3, 1))]
    duplicates += [
        random_vectors_at_cosine(rng, np.tile(base[i], (150, 1)), 0.99) for i in (0, 2)
    ]
    vectors = rng.permutation(
        np.vstack([base, dense_cluster, *duplicates, 3 * base[:5], *chain])
    ).astype(np.float32)
    adjacency = brute_force_adjacency(vectors)
    min_ids = map(min, reference_components(len(vectors), zip(*np.nonzero(adjacency))))
    expected = [
        (vec_id, degree, min_id, vec_id == min_id)
        for vec_id, (degree, min_id) in enumerate(zip(adjacency.sum(axis=1), min_ids))
    ]
    config = SearchConfig(target_recall=1.0, page_rows=50, cell_rows=8)
    assert (
        collect_sorted(
            find_embedding_duplicates(
                make_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist())), config
            )
        )
        == expected
    )


def test_large_dense_cluster_skips_pairwise_comparison(spark):
    """Comparing all pairs would require 45 billion cosine similarity computations."""
    embedding_expr = "transform(sequence(1, 8), axis -> float(axis + xxhash64(id, axis) / 1e20)) AS embedding"
    result_df = find_embedding_duplicates(
        spark.range(300_000).selectExpr("id AS vec_id", embedding_expr)
    )
    assert collect_sorted(result_df.groupBy("n_links", "component_id").count()) == [
        (299_999, 0, 300_000)
    ]


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [
        (1, [1e-300, 0.0]),
        (2, [1e300, 1e299]),
        (2, [1e300, 1e299]),
        (None, [1.0, 0.1]),
        (2, [0.0, 1.0]),
    ]
    rows += [
        (3, [1.0]),
        (4, [2.0]),
        (5, [-1.0]),
        (6, [1.0, 0.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    embeddings_df = make_df(
        spark, "vec_id long, embedding array<double>", rows
    ).withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit(0)))
    expected = [
        (1, 3, 1, True),
        (2, 3, 1, False),
        (2, 3, 1, False),
        (None, 3, 1, False),
        (2, 0, 2, True),
    ]
    expected += [
        (3, 1, 3, True),
        (4, 1, 3, False),
        *((vec_id, 0, vec_id, True) for vec_id in [5, 6, *range(10, 22)]),
    ]
    assert_same_rows(collect_sorted(find_embedding_duplicates(embeddings_df)), expected)


def test_empty_input_returns_no_rows_and_zero_target_recall_raises(spark):
    assert find_embedding_duplicates(make_df(spark, EMBEDDINGS_SCHEMA, [])).isEmpty()
    with pytest.raises(ValueError):
        find_embedding_duplicates(
            make_df(spark, EMBEDDINGS_SCHEMA, []), SearchConfig(target_recall=0)
        )
