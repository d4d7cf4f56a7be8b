"""Tests for weighted shard assignment and minimal data movement when the shard tree changes."""

from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import documents, edge_case_rows
from tests.support import assert_same_rows, collect_sorted
from tunetable.llm.sharding import (
    Shard,
    assign_shards,
    find_shard_moves,
    build_uniform_tree,
    write_shards,
)

NUM_ROWS = 48_000
TREE = build_uniform_tree(24)


@pytest.fixture
def ids(spark):
    return spark.range(NUM_ROWS).toDF("doc_id")


def test_shard_sizes_are_proportional_to_weights_and_slots_are_contiguous(ids):
    tree = [
        Shard(7, "east", "a", 1),
        Shard(3, "east", "a", 2),
        Shard(5, "east", "b", 4),
        Shard(1, "west", "a", 5),
    ]
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_sorted(
        assign_shards(ids, [*tree, Shard(9, "west", "c", 0)]), "shard", "slot"
    ):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    sizes = {shard: len(slots) for shard, slots in slots_by_shard.items()}
    assert sizes == pytest.approx(
        {shard.number: NUM_ROWS * shard.weight / 12 for shard in tree}, rel=0.05
    )


def test_adding_shard_in_new_region_moves_only_its_share_of_rows(ids):
    moves = collect_sorted(
        find_shard_moves(ids, TREE, build_uniform_tree(25)), "to_shard"
    )
    assert set(moves) == {(24,)} and len(moves) == pytest.approx(NUM_ROWS / 25, rel=0.1)


def test_reweighting_within_rack_moves_rows_only_within_that_rack(ids):
    reweighted_tree = [
        shard._replace(weight={8: 1.5, 9: 0.5}.get(shard.number, 1.0))
        for shard in reversed(TREE)
    ]
    moves = Counter(
        collect_sorted(
            find_shard_moves(ids, TREE, reweighted_tree), "from_shard", "to_shard"
        )
    )
    assert {shard for move in moves for shard in move} == {8, 9, 10, 11}
    assert all(source == 9 or target == 8 for source, target in moves)


def test_increasing_shard_weight_moves_rows_only_into_ancestor_subtrees(ids):
    reweighted_tree = [
        shard._replace(weight=3.0) if shard.number == 0 else shard for shard in TREE
    ]
    for source, target in set(
        collect_sorted(
            find_shard_moves(ids, TREE, reweighted_tree), "from_shard", "to_shard"
        )
    ):
        assert target < (1 if source < 4 else 4 if source < 8 else 8)


def test_writes_edge_case_rows_with_all_columns(spark, location):
    docs_df = documents(spark, edge_case_rows() + [(5, "the same row", None)] * 50)
    write_shards(docs_df.withColumnRenamed("size", "slot"), TREE, location)
    written_df = spark.read.parquet(location)
    assert set(written_df.columns) == {*docs_df.columns, "shard", "slot"} - {"size"}
    assert_same_rows(
        collect_sorted(written_df, "doc_id", "text", "source"),
        collect_sorted(docs_df, "doc_id", "text", "source"),
    )
    assert len(set(collect_sorted(written_df, "shard", "slot"))) == docs_df.count()
    assert len(set(collect_sorted(written_df, "doc_id", "shard"))) == len(
        set(collect_sorted(docs_df, "doc_id"))
    )
    assert assign_shards(documents(spark, []), TREE).isEmpty()


@pytest.mark.parametrize(
    "tree", [[], [Shard(0, "r", "a", -1)], [Shard(0, "r", "a"), Shard(0, "r", "b")]]
)
def test_rejects_invalid_trees(ids, tree):
    with pytest.raises(ValueError):
        assign_shards(ids, tree)
