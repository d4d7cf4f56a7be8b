"""Graph algorithms implemented as iterative joins. State is checkpointed to shared storage to truncate lineage.

Shortest paths and PageRank take distinct (`item`, `group`) rows, where two items are linked by every group that
contains both. Values are propagated through the group itself, so the cost of a large group is linear, not quadratic.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tunetable.operators.joins import lookup, union_all
from tunetable.session import get_shuffle_partitions
from tunetable.sources.scratch import materialize, new_scratch_path, staging

# PageRank expands groups up to this size into direct edges, which saves a shuffle per iteration if none is larger.
DIRECT_GROUP_SIZE = 16

# Number of PageRank iterations planned as one query between checkpoints.
CHECKPOINT_INTERVAL = 5


def _hash_order_key(node_col: str) -> Column:
    return F.struct(F.xxhash64(node_col).alias("hash"), F.col(node_col).alias("id"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges `a`-`b` with its `component` (smallest reachable node) and `component_size`.

    Each node picks the lowest-hash node among itself and its neighbours as its parent, and is contracted into its
    grandparent. This repeats until no edges remain. Hash order is effectively random, so the graph shrinks by a
    constant factor per iteration even if it is one long chain.
    """
    with staging(edges.sparkSession) as stage:
        mappings, remaining = [], stage(edges.select("a", "b"))
        while not mappings or not remaining.isEmpty():
            adjacency = remaining.selectExpr(
                "stack(2, a, b, b, a) AS (node, neighbour)"
            )
            min_hash_node = F.least(
                _hash_order_key("node"), F.min(_hash_order_key("neighbour"))
            )["id"]
            parents = stage(
                adjacency.groupBy("node").agg(min_hash_node.alias("choice"))
            )
            mapping = parents.join(parents.toDF("choice", "target"), "choice").select(
                "node", "target"
            )
            mappings.append(mapping)
            remaining = stage(
                remaining.join(mapping.toDF("a", "new_a"), "a")
                .join(mapping.toDF("b", "new_b"), "b")
                .filter("new_a != new_b")
                .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
                .distinct()
            )
        # A root belongs to its own component, so roots from different iterations cannot collide.
        roots = mappings.pop()
        while mappings:
            resolved = lookup(
                mappings.pop(), roots.toDF("target", "root"), "target", "left"
            )
            roots = resolved.selectExpr("node", "coalesce(root, target) AS target")
        roots = materialize(roots)
    components = roots.groupBy("target").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return lookup(roots, components, "target").drop("target")


def build_star_edges(members: DataFrame) -> DataFrame:
    """Link each `item` to the smallest item in its `group`, which gives the same connectivity as all pairs."""
    centres = members.groupBy("group").agg(F.min("item").alias("a"))
    return (
        lookup(members, centres, "group")
        .selectExpr("a", "item AS b")
        .filter("a != b")
        .distinct()
    )


def compute_shortest_paths(members: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute the `hops` from the nearest source to each reachable `item` using breadth-first search.

    `via` is the smallest neighbour that is one hop closer, or null for a source. Members are partitioned once by item
    and once by group, so each hop shuffles only its frontier. Each level is written as a partition of one table.
    """
    spark = members.sparkSession
    output_path = new_scratch_path(spark, "distances")
    num_partitions = get_shuffle_partitions(spark)
    by_item, by_group = (
        members.repartition(num_partitions, key).persist() for key in ("item", "group")
    )
    frontier = sources.selectExpr("item", "if(false, item, NULL) AS via")
    schema = frontier.schema
    previous_level = frontier.filter("false")
    try:
        for hops in count():
            write_metrics = Observation()
            frontier.observe(write_metrics, F.count("*").alias("items")).write.parquet(
                f"{output_path}/hops={hops}"
            )
            if not write_metrics.get["items"]:
                return spark.read.parquet(output_path)
            level = spark.read.schema(schema).parquet(f"{output_path}/hops={hops}")
            active_groups = (
                by_item.join(level, "item", "left_semi")
                .groupBy("group")
                .agg(F.min("item").alias("via"))
            )
            neighbours = (
                by_group.join(active_groups, "group")
                .groupBy("item")
                .agg(F.min("via").alias("via"))
            )
            # The graph is undirected, so any visited neighbour is in one of the last two levels.
            frontier, previous_level = (
                neighbours.join(level.union(previous_level), "item", "left_anti"),
                level,
            )
    finally:
        by_item.unpersist()
        by_group.unpersist()


def pagerank(
    items: DataFrame, members: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the weighted PageRank `score` and total edge `weight` for `items`, which must include all members.

    An edge's weight is the number of groups its items share. Dangling nodes distribute their score over all items.
    They all have the same score, so their contribution is a scalar that needs no Spark job.
    """
    sized = materialize(
        lookup(members, members.groupBy("group").count().filter("count > 1"), "group")
    )
    weights = sized.groupBy("item").agg(
        F.sum(F.col("count") - 1).alias("weight"), F.max("count").alias("largest")
    )
    nodes = materialize(items.join(weights, "item", "left"))
    num_nodes, num_linked, max_group_size = nodes.agg(
        F.count("*"), F.count("weight"), F.max("largest")
    ).first()

    small = sized.filter(F.col("count") <= DIRECT_GROUP_SIZE)
    large = sized.filter(F.col("count") > DIRECT_GROUP_SIZE)
    has_large = (max_group_size or 0) > DIRECT_GROUP_SIZE
    direct_edges = small.join(
        small.selectExpr("group", "item AS target"), "group"
    ).filter("item != target")
    # Each member of a large group receives the group total, so a negative self-loop cancels its own contribution.
    edges = union_all(
        [
            direct_edges.selectExpr("item", "target", "1 AS links"),
            large.selectExpr("item", "group", "1 AS links"),
            large.selectExpr("item", "item AS target", "-1 AS links"),
        ]
    )
    transitions = materialize(
        edges.groupBy("item", "target", "group")
        .agg(F.sum("links").alias("links"))
        .join(nodes, "item")
        .selectExpr("item", "target", "group", "links / weight AS share")
    )

    base = 1 / max(num_nodes, 1)
    scores = nodes.select("item", F.lit(base).alias("score"))
    for iteration in range(1, iterations + 1):
        base = (1 - damping + damping * base * (num_nodes - num_linked)) / max(
            num_nodes, 1
        )
        contribs = lookup(transitions, scores, "item").selectExpr(
            "target", "group", "share * score AS amount"
        )
        if has_large:
            totals = contribs.groupBy("target", "group").agg(
                F.sum("amount").alias("amount")
            )
            contribs = _distribute_group_totals(materialize(totals), large)
        scores = contribs.groupBy(F.col("target").alias("item")).agg(
            (base + damping * F.sum("amount")).alias("score")
        )
        if not has_large and iteration % CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
    return (
        nodes.join(scores, "item", "left")
        .select("item", "score", "weight")
        .fillna({"score": base, "weight": 0})
    )


def _distribute_group_totals(totals: DataFrame, members: DataFrame) -> DataFrame:
    """Convert item and group totals into per-item contributions, giving each member its group's total."""
    group_contribs = members.join(totals, "group").selectExpr(
        "item AS target", "amount"
    )
    return (
        totals.filter("group IS NULL")
        .select("target", "amount")
        .unionByName(group_contribs)
    )
