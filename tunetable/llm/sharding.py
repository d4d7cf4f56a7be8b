"""Sharding by weighted rendezvous hashing over a tree of regions, racks and shards.

Each row is routed from the root to a leaf. At each level, every child gets an exponentially distributed score derived
from the hash of the row key and the child's path, with its subtree weight as the rate. The lowest score wins, so
children receive rows in proportion to their weights. Scores are independent of siblings, so after a weight change a
row is rerouted only at a level where it leaves or enters a subtree whose weight has changed.
"""

import json
import math
from collections import Counter
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetable.llm.tasks import checkpoint
from tunetable.operators.ordering import prepare_sliced_groups

_CHILDREN_TYPE = "array<array<struct<path: string, weight: double, number: int>>>"


class Shard(NamedTuple):
    """A leaf of the shard tree. Rack names are scoped to their region; a weight of 0 drains the shard."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def build_uniform_tree(
    n_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Build equally weighted shards, numbered from 0, filling racks and regions sequentially.

    Adding a shard in a new region moves rows only to that shard. Adding one to an existing region also moves rows to
    the other shards in that region.
    """
    racks = [
        divmod(number // shards_per_rack, racks_per_region)
        for number in range(n_shards)
    ]
    return [
        Shard(number, f"region-{region}", f"rack-{rack}")
        for number, (region, rack) in enumerate(racks)
    ]


def _build_levels(tree: Iterable[Shard]) -> list[list[list[dict]]]:
    """Return each level's nodes, grouped by parent. An internal node's `number` is its index into the next level."""
    leaves = [shard for shard in tree if shard.weight != 0]
    if not leaves or not all(0 < shard.weight < math.inf for shard in leaves):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )
    if len({shard.number for shard in leaves}) < len(leaves):
        raise ValueError("shard numbers must be distinct")
    levels, parent_ids = [], {(): 0}
    for depth in (1, 2, 3):
        weights: Counter[tuple] = Counter()
        for shard in sorted(leaves):
            weights[(shard.region, shard.rack, shard.number)[:depth]] += shard.weight
        node_ids = {
            path: path[-1] if depth == 3 else index
            for index, path in enumerate(weights)
        }
        children: list[list[dict]] = [[] for _ in parent_ids]
        for path, weight in weights.items():
            children[parent_ids[path[:-1]]].append(
                {"path": json.dumps(path), "weight": weight, "number": node_ids[path]}
            )
        levels.append(children)
        parent_ids = node_ids
    return levels


def shard_for_key(key: Column, tree: Iterable[Shard], seed: int = 0) -> Column:
    """Return the shard number for a key. Null keys are assigned like any other value."""

    def score_child(child: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), key, child["path"]), 12) + 0.5
        ) / 2.0**52
        return F.struct(
            (-F.ln(uniform) / child["weight"]).alias("time"),
            child["number"].alias("number"),
        )

    node = F.lit(0)
    for children in _build_levels(tree):
        node = F.array_min(
            F.transform(
                F.from_json(F.lit(json.dumps(children)), _CHILDREN_TYPE)[node],
                score_child,
            )
        )["number"]
    return node


def assign_shards(docs: DataFrame, tree: Sequence[Shard], seed: int = 0) -> DataFrame:
    """Add `shard`, derived from `doc_id`, and `slot`, a contiguous zero-based row index within the shard.

    Slots are ordered by a hash of the id, so each shard is read in shuffled order. Rows with duplicate or null ids
    share a shard and get distinct slots, with ties broken by a hash of all columns. Text is otherwise unused. Existing
    `shard` or `slot` columns are replaced, and empty input produces empty output.
    """
    doc_id = F.col("doc_id").cast("long")
    sharded = docs.select(
        F.struct("*").alias("row"),
        shard_for_key(doc_id, tree, seed).alias("shard"),
        F.xxhash64(doc_id, F.lit(seed)).alias("shuffled"),
        F.xxhash64(F.to_json(F.struct("*"))).alias("content"),
    )
    numbered = (
        prepare_sliced_groups(checkpoint(sharded), ["shard"], ["shuffled", "content"])
        .row_number("place")
        .rows
    )
    input_columns = [
        F.col("row")[name].alias(name) for name in docs.drop("shard", "slot").columns
    ]
    return numbered.select(*input_columns, "shard", (F.col("place") - 1).alias("slot"))


def find_shard_moves(
    docs: DataFrame, old_tree: Sequence[Shard], new_tree: Sequence[Shard], seed: int = 0
) -> DataFrame:
    """Return `doc_id`, `from_shard` and `to_shard` for rows whose shard differs between the two trees."""
    doc_id = F.col("doc_id").cast("long")
    shard_columns = shard_for_key(doc_id, old_tree, seed).alias(
        "from_shard"
    ), shard_for_key(doc_id, new_tree, seed).alias("to_shard")
    return docs.select(doc_id, *shard_columns).filter("from_shard != to_shard")


def write_shards(
    docs: DataFrame, tree: Sequence[Shard], location: str, seed: int = 0
) -> None:
    """Write the output of `assign_shards` to a new location as Parquet, partitioned by `shard` and sorted by `slot`."""
    sorted_docs = (
        assign_shards(docs, tree, seed)
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
    )
    sorted_docs.write.partitionBy("shard").parquet(location)
