"""Test the generic operators against brute-force references on random, skewed data."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, combinations, permutations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_df, collect_sorted
from tunetable.operators import cooccurrence, graph
from tunetable.operators.joins import join_in_blocks, filter_by_ids
from tunetable.operators.neighbours import find_nearest_neighbours
from tunetable.operators.ordering import prepare_ordered_groups
from tunetable.operators.quantiles import exact_quantiles
from tunetable.operators.set_similarity import prepare_similar_sets
from tunetable.operators.skew import (
    PAIRING_LIMIT_SETTING,
    TASK_LIMIT_SETTING,
    find_large_groups,
)
from tunetable.session import session_settings

MEMBERS_SCHEMA = "item int, group int"


@pytest.fixture(params=["usual", "split"])
def either_route(request):
    """Run a test on both the default and the skew-handling code paths."""
    if request.param == "split":
        request.getfixturevalue("every_group_is_large")


def skewed_rows(num_rows: int) -> list[tuple]:
    rng = random.Random(num_rows)
    return [
        (rng.choice(["hot", "hot", f"k{rng.randrange(40)}"]), i, rng.randrange(-3, 9))
        for i in range(num_rows)
    ]


def random_groups() -> dict[int, set[int]]:
    """Generate overlapping groups of items, including several large groups."""
    rng = random.Random(5)
    sizes = [70, 60, 55, 40, 40, 30, 20, *rng.choices([1, 2, 3, 5], k=40)]
    return {
        group: set(rng.sample(range(90), size)) for group, size in enumerate(sizes)
    } | {99: {500}}


def make_members_df(spark, groups: dict[int, set[int]]):
    return make_df(
        spark,
        MEMBERS_SCHEMA,
        [(item, group) for group, items in groups.items() for item in items],
    )


def reference_cooccurrences(groups: dict[int, set[int]]) -> dict[int, Counter]:
    counts = defaultdict(Counter)
    for items in groups.values():
        for a, b in permutations(items, 2):
            counts[a][b] += 1
    return counts


def reference_components(edges: list[tuple]) -> dict:
    labels = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@pytest.mark.parametrize("keys", [["key"], []], ids=["grouped", "overall"])
def test_ordered_groups(spark, either_route, keys):
    rows = skewed_rows(300)
    ordered = prepare_ordered_groups(
        make_df(spark, "key string, id int, value int", rows),
        keys,
        [F.desc("value"), "id"],
    )
    result_df = (
        ordered.row_number("place")
        .running_sum("so_far", F.col("value"))
        .previous("id_before", "id")
        .rows
    )

    groups, expected = defaultdict(list), []
    for row in sorted(rows, key=lambda row: (-row[2], row[1])):
        groups[row[: len(keys)]].append(row)
    for group in groups.values():
        ids = [row[1] for row in group]
        expected += zip(
            ids,
            range(1, len(ids) + 1),
            accumulate(row[2] for row in group),
            [None, *ids],
        )
    assert_same_rows(
        collect_sorted(result_df, "id", "place", "so_far", "id_before"), expected
    )


def test_running_max_ignores_nulls_and_all_null_slices(spark, either_route):
    values = {30: 5, 31: 2, 150: 9}
    rows = [
        (key, position, values.get(position) if key == "a" else None)
        for key in "ab"
        for position in range(200)
    ]
    ordered = prepare_ordered_groups(
        make_df(spark, "key string, place int, value int", rows), ["key"], ["place"]
    )
    expected = [None] * 30 + [5] * 120 + [9] * 50 + [None] * 200
    assert [
        row[-1]
        for row in collect_sorted(ordered.running_max("top", F.col("value")).rows)
    ] == expected


def test_skewed_group_is_detected_and_partitioned_evenly(spark):
    df = spark.range(600_000).selectExpr("if(id % 3 = 0, -1, id div 50) AS key", "id")
    assert collect_sorted(find_large_groups(df, ["key"], 100_000), "key") == [(-1,)]
    assert find_large_groups(df, ["key"], 400_000) is None
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        slice_sizes = collect_sorted(
            prepare_ordered_groups(df, ["key"], ["id"])
            .sliced.groupBy("_slice")
            .count(),
            "count",
        )
    assert sum(size for (size,) in slice_sizes) == 200_000 and max(slice_sizes) < (
        40_000,
    )


def test_join_in_blocks_matches_inner_join(spark, either_route):
    left_df = make_df(
        spark, "key string, a int", [row[:2] for row in skewed_rows(80)] * 2
    )
    right_df = make_df(spark, "key string, b int", [row[:2] for row in skewed_rows(50)])
    assert collect_sorted(join_in_blocks(left_df, right_df, ["key"])) == collect_sorted(
        left_df.join(right_df, "key")
    )


def test_filter_by_ids_accepts_none_string_list_or_dataframe(spark):
    df = make_df(spark, "n int, id string", [(1, "ab"), (2, "a"), (3, "AB")])
    assert len(collect_sorted(filter_by_ids(df, "id", None))) == 3
    assert collect_sorted(filter_by_ids(df, "id", [])) == []
    for ids in (
        "ab",
        ["ab", "c"],
        make_df(spark, "wanted string", [("ab",), ("ab",), (None,)]),
    ):
        assert collect_sorted(filter_by_ids(df, "id", ids)) == [(1, "ab")]


def test_exact_quantiles_interpolate(spark, either_route):
    groups = defaultdict(list)
    for key, _, value in skewed_rows(200):
        groups[key].append(value)
    rows = [
        (key, value, len(values)) for key, values in groups.items() for value in values
    ]
    levels = {"lowest": 0.0, "quartile": 0.25, "high": 0.9, "highest": 1.0}
    result_df = exact_quantiles(
        make_df(spark, "key string, value int, size int", rows),
        "key",
        "value",
        "size",
        levels,
    )
    expected = [
        (key, *np.quantile(values, list(levels.values())).tolist())
        for key, values in groups.items()
    ]
    assert_same_rows(collect_sorted(result_df), expected)


def test_top_partners(spark, either_route):
    groups = random_groups()
    expected = [
        (item, partner, counts[partner], rank)
        for item, counts in reference_cooccurrences(groups).items()
        for rank, partner in enumerate(
            sorted(sorted(counts), key=counts.get, reverse=True)[:4], 1
        )
    ]
    assert_same_rows(
        collect_sorted(
            cooccurrence.find_top_partners(make_members_df(spark, groups), 4)
        ),
        expected,
    )


def test_partner_counts(spark, either_route):
    groups = random_groups()
    expected = [
        (item, len(counts)) for item, counts in reference_cooccurrences(groups).items()
    ]
    assert_same_rows(
        collect_sorted(cooccurrence.count_partners(make_members_df(spark, groups))),
        expected,
    )


def test_cooccurrence_avoids_pair_explosion_for_two_large_groups(spark):
    """Materializing all pairs would produce ten billion rows."""
    members_df = spark.range(100_000).selectExpr(
        "int(id) AS item", "explode(array(0, 1, int(2 + id div 2))) AS group"
    )
    top_partners_df = cooccurrence.find_top_partners(members_df, 2).filter(
        "item = 99999"
    )
    assert collect_sorted(top_partners_df, "rank", "partner", "shared") == [
        (1, 99998, 3),
        (2, 0, 2),
    ]
    assert collect_sorted(
        cooccurrence.count_partners(members_df).select("partners").distinct()
    ) == [(99_999,)]


def test_cooccurrence_is_exact_when_large_groups_per_item_exceed_limit(
    spark, every_group_is_large
):
    with patch.object(cooccurrence, "GROUPS_SET_ASIDE", 2):
        test_top_partners(spark, None)
        test_partner_counts(spark, None)


def test_cooccurrence_avoids_pair_explosion_for_many_overlapping_large_groups(spark):
    """Materializing all pairs for these 20 groups of 20,000 items would produce four billion rows."""
    membership = np.random.default_rng(1).random((25_000, 20)) < 0.8
    members_df = spark.createDataFrame(
        pa.table(list(np.nonzero(membership)), names=["item", "group"])
    )
    expected = []
    for item in range(0, len(membership), 500):
        shared_counts = membership.astype(int) @ membership[item]
        top_partners = [
            partner
            for partner in np.argsort(-shared_counts, kind="stable")[:4]
            if partner != item
        ][:3]
        expected += [
            (item, rank, partner, shared_counts[partner])
            for rank, partner in enumerate(top_partners, 1)
        ]
    top_partners_df = cooccurrence.find_top_partners(members_df, 3).filter(
        "item % 500 = 0"
    )
    assert (
        collect_sorted(top_partners_df, "item", "rank", "partner", "shared") == expected
    )


def near_duplicate_sets() -> dict[int, set[int]]:
    rng, sets = random.Random(3), {}
    for set_id in range(70):
        base = (
            sets[rng.randrange(set_id)]
            if set_id % 3
            else rng.sample(range(60), rng.choice([1, 2, 4, 12, 30]))
        )
        sets[set_id] = {item for item in base if rng.random() < 0.9} | {
            0,
            *rng.sample(range(60), rng.randrange(3)),
        }
    return sets


@pytest.mark.parametrize("threshold", ["0.3", "0.5", "1"])
def test_similar_sets_finds_every_pair_and_no_other(spark, threshold):
    sets = near_duplicate_sets()
    overlaps = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
    ]
    prepared = prepare_similar_sets(
        make_members_df(spark, sets).toDF("item", "set"), float(threshold)
    )
    assert collect_sorted(prepared.pairs()) == [
        pair for pair in overlaps if Fraction(*pair[2:]) >= Fraction(threshold)
    ]


def test_similar_sets_compares_row_by_row_when_sets_exceed_task_limit(spark):
    with session_settings(
        spark, {TASK_LIMIT_SETTING: "12", PAIRING_LIMIT_SETTING: "5"}
    ):
        test_similar_sets_finds_every_pair_and_no_other(spark, "0.5")


def test_spanning_pairs_preserve_connected_components(spark, either_route):
    sets = near_duplicate_sets()
    pairs = [
        (a, b)
        for a, b in combinations(sets, 2)
        if 2 * len(sets[a] & sets[b]) >= len(sets[a] | sets[b])
    ]
    spanning = collect_sorted(
        prepare_similar_sets(
            make_members_df(spark, sets).toDF("item", "set"), 0.5
        ).spanning_pairs()
    )
    assert {tuple(sorted(pair)) for pair in spanning} <= set(pairs)
    assert reference_components(spanning) == reference_components(pairs)


def test_connected_components_handles_chain_star_and_random_edges(spark):
    rng = random.Random(2)
    edges = [(node, node + 1) for node in range(1500)] + [
        (2500, node) for node in range(2000, 2300)
    ]
    edges += [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(150)
    ] + [(4000, 4000)]
    labels = reference_components(edges)
    sizes = Counter(labels.values())
    result_df = graph.connected_components(make_df(spark, "a int, b int", edges))
    assert collect_sorted(result_df) == sorted(
        (node, label, sizes[label]) for node, label in labels.items()
    )


def test_shortest_paths_break_ties_by_lowest_id_and_exclude_unreachable_nodes(spark):
    members_df = make_members_df(
        spark, {0: {1, 2, 3}, 1: {3, 4}, 2: {2, 4}, 3: {4, 5}, 4: {8, 9}}
    )
    result_df = graph.compute_shortest_paths(
        members_df, make_df(spark, "item int", [(1,)])
    )
    assert collect_sorted(result_df, "item", "hops", "via") == [
        (1, 0, None),
        (2, 1, 1),
        (3, 1, 1),
        (4, 2, 2),
        (5, 3, 4),
    ]


def test_pagerank_with_large_groups_matches_power_iteration(spark):
    groups = {
        group: items for group, items in random_groups().items() if max(items) < 100
    }
    adjacency = np.zeros((100, 100))
    for item, counts in reference_cooccurrences(groups).items():
        adjacency[item, list(counts)] = list(counts.values())
    weights = adjacency.sum(axis=1, keepdims=True)
    transition_matrix = np.where(weights > 0, adjacency / np.maximum(weights, 1), 0.01)
    scores = np.full(100, 0.01)
    for _ in range(7):
        scores = 0.0015 + 0.85 * scores @ transition_matrix
    result_df = graph.pagerank(
        spark.range(100).selectExpr("int(id) AS item"),
        make_members_df(spark, groups),
        7,
        0.85,
    )
    assert_same_rows(
        collect_sorted(result_df),
        list(zip(range(100), scores.tolist(), weights.ravel().astype(int).tolist())),
    )


@pytest.mark.parametrize("count", [0, 1, 3, 7])
def test_nearest_neighbours_returns_up_to_k_for_small_inputs(spark, count):
    points_df = make_df(
        spark,
        "id string, point array<double>",
        [(str(n), [-2.0 * n, 0, 0, 0]) for n in range(count)],
    )
    actual = collect_sorted(
        find_nearest_neighbours(points_df, 5, cell_size=0.01), "id", "rank", "distance"
    )
    distances = {
        a: sorted(2.0 * abs(a - b) for b in range(count) if b != a)[:5]
        for a in range(count)
    }
    assert actual == [
        (str(a), rank, distance)
        for a in distances
        for rank, distance in enumerate(distances[a], 1)
    ]
