"""Test MinHash and BagMinHash similarity estimates, and check their clusters against brute-force comparison."""

import random
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    brute_force_clusters,
    documents,
    replace_random_words,
    jaccard,
    edge_case_rows,
    random_text,
    shingle_counts,
)
from tests.support import assert_same_rows, make_df, collect_sorted
from tunetable.llm import bag_minhash, banding, minhash
from tunetable.llm.words import Ragged


def signatures(*bags: dict[int, int], size: int) -> np.ndarray:
    elements = Ragged(
        np.array([key for bag in bags for key in bag], np.uint64),
        np.array([len(bag) for bag in bags]),
    )
    return bag_minhash.compute_bag_signatures(
        elements, np.array([n for bag in bags for n in bag.values()], np.int64), size
    )


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ({1: 1}, {1: 3}),
        ({1: 5, 2: 7}, {1: 6, 2: 1, 3: 2}),
        ({1: 1_000_000_007, 2: 3}, {1: 700_000_000}),
        (dict.fromkeys(range(900), 1), dict.fromkeys(range(100, 1000), 1)),
        ({1: 2}, {2: 2}),
    ],
)
def test_bag_signatures_estimate_weighted_jaccard_similarity(first, second):
    size = 20_000
    expected = jaccard(Counter(first), Counter(second))
    first_sig, second_sig = signatures(first, second, size=size)
    assert (
        abs((first_sig == second_sig).mean() - expected)
        <= 4 * (expected * (1 - expected) / size) ** 0.5
    )


def test_bag_signature_is_independent_of_batching_and_early_termination():
    small = {1: 3}
    large = {1: 3} | dict.fromkeys(range(2, 40), 2)
    remainder = {key: count for key, count in large.items() if key != 1}
    small_sig, _, large_sig, remainder_sig = signatures(
        small, {}, large, remainder, size=256
    )
    assert (signatures(large, size=256)[0] == large_sig).all()
    assert ((large_sig == small_sig) != (large_sig == remainder_sig)).all()


def near_duplicate_edge_cases() -> list[tuple]:
    """Return variants on both sides of the threshold, an edit chain, shared boilerplate, and texts differing in shingle counts."""
    rng, texts = random.Random(2), []
    for length in (60, 120):
        original = random_text(rng, length)
        texts += [
            replace_random_words(rng, original, rng.randrange(1, 5)) for _ in range(50)
        ]
    chain = [random_text(rng, 100)]
    for _ in range(20):
        chain.append(replace_random_words(rng, chain[-1], 2))
    boilerplate = random_text(rng, 80)
    repeated_phrase = random_text(rng, 8)
    prefix = random_text(rng, 100)
    texts += [
        f"{boilerplate} {random_text(rng, rng.randrange(5, 40))}" for _ in range(40)
    ]
    texts += [
        f"{prefix} {(repeated_phrase + ' ') * num_repeats}"
        for num_repeats in (2, 3, 20, 21)
    ]
    threshold_words = random_text(rng, 54).split()
    texts += [" ".join(threshold_words[:length]) for length in (54, 44, 35)]
    texts += [
        *chain,
        chain[0].upper(),
        chain[0].replace(" ", "\n "),
        "a b",
        "A  b",
        "a b c",
    ]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


def test_bag_minhash_clusters_match_brute_force(spark):
    rows = near_duplicate_edge_cases() + edge_case_rows()
    expected = brute_force_clusters(rows, [shingle_counts(row[1]) for row in rows])
    docs = documents(spark, rows)
    result = bag_minhash.find_near_duplicates(docs)
    assert_same_rows(
        collect_sorted(result.classes(), "doc_id", "class_id", "class_size"), expected
    )
    deduplicated_df = result.survivors()
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        collect_sorted(deduplicated_df, "doc_id"),
        [(min_id,) for min_id, _ in {row[1:] for row in expected}],
    )


def test_minhash_clusters_match_brute_force_with_small_blocks(
    spark, every_group_is_large
):
    rows = near_duplicate_edge_cases() + edge_case_rows()
    with patch.object(banding, "BLOCK_TOKENS", 1500):
        actual = collect_sorted(
            minhash.near_duplicates(documents(spark, rows)).classes(),
            "doc_id",
            "class_id",
            "class_size",
        )
    assert_same_rows(
        actual,
        brute_force_clusters(
            rows, [Counter(set(shingle_counts(row[1]))) for row in rows]
        ),
    )


def test_candidate_pair_count_stays_linear_for_large_clusters_and_boilerplate(spark):
    rng = random.Random(3)
    original = random_text(rng, 150)
    boilerplate = random_text(rng, 60)
    rows = [(doc_id, f"{original} n{doc_id}") for doc_id in range(3000)] + [
        (n, original) for n in range(3000, 6000)
    ]
    rows += [
        (doc_id, f"{boilerplate} {random_text(rng, 25)}")
        for doc_id in range(6000, 9000)
    ]
    with patch.object(banding, "_verified", wraps=banding._verified) as verify_spy:
        clusters_df = bag_minhash.find_near_duplicates(documents(spark, rows)).classes()
    assert sum(call.args[0].count() for call in verify_spy.call_args_list) < 10 * len(
        rows
    )
    assert collect_sorted(clusters_df.groupBy("class_size").count()) == [
        (1, 3000),
        (6000, 6000),
    ]


def test_empty_input_returns_no_clusters(spark):
    result = bag_minhash.find_near_duplicates(documents(spark, []))
    assert result.classes().isEmpty() and result.survivors().isEmpty()
    assert minhash.with_fingerprint(documents(spark, [])).isEmpty()


def test_long_text_signature_is_elementwise_min_of_segment_signatures():
    words = random_text(random.Random(4), 100_000).split()
    texts = [
        "short",
        " ".join(words),
        " ".join(words[:70_000]),
        "",
        " ".join(words[69_996:]),
    ]
    _, full_sig, head_sig, _, tail_sig = minhash.MinHash().signatures(pa.array(texts))
    assert (full_sig == np.minimum(head_sig, tail_sig)).all() and (
        full_sig != head_sig
    ).any()


def test_estimate_jaccard_approximates_exact_similarity(spark):
    rng = random.Random(5)
    pairs = [
        (text, replace_random_words(rng, text, num_edits))
        for num_edits in range(60)
        for text in [random_text(rng, 200)]
    ]
    fingerprints_df = minhash.with_fingerprint(
        make_df(spark, "text string, other string", pairs)
    )
    fingerprints_df = minhash.with_fingerprint(fingerprints_df, "other", "its")
    estimates = collect_sorted(
        fingerprints_df.select(
            "text",
            "other",
            minhash.estimate_jaccard(F.col("fingerprint"), F.col("its")),
        )
    )
    errors = np.array(
        [
            estimate - jaccard(shingle_counts(text), shingle_counts(other))
            for text, other, estimate in estimates
        ]
    )
    assert abs(errors.mean()) < 0.02 and errors.std() < 0.05


def test_edge_case_fingerprints_match_iff_shingle_sets_match(spark):
    fingerprint_rows = collect_sorted(
        minhash.with_fingerprint(documents(spark, edge_case_rows()), name="size"),
        "text",
        "size",
    )
    pairs = {
        (frozenset(shingle_counts(text)), fingerprint)
        for text, fingerprint in fingerprint_rows
    }
    assert len(fingerprint_rows) == len(edge_case_rows()) and {
        len(fingerprint) for _, fingerprint in fingerprint_rows
    } == {160 * 8}
    assert (
        len(pairs)
        == len({shingles for shingles, _ in pairs})
        == len({fingerprint for _, fingerprint in pairs})
    )
