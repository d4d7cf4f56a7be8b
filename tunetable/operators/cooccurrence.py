"""Exact co-occurrence counts for items in groups, without a self-join on the large groups.

Inputs are distinct (`item`, `group`) rows. Each item *defers* its large groups, and a pair is never generated from a
group that both items have deferred. The contribution of those groups is computed from each item's deferred group list:
items with the same list form an equivalence class, and classes are compared by tiled matrix multiplication, skipping
comparisons that cannot affect the result.
"""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetable.functions.arrays import collect_in_order, null_to_empty_array
from tunetable.operators.joins import join_in_blocks, lookup, union_all
from tunetable.operators.ordering import prepare_ordered_groups, top_per_group
from tunetable.operators.skew import GROUP_ROWS, find_large_groups, pairing_limit
from tunetable.operators.tiles import compare_in_tiles, count_overlaps
from tunetable.session import estimate_task_count
from tunetable.sources.scratch import materialize, ship_package

# Maximum number of deferred groups per item. Any further large groups are paired directly, like small ones.
GROUPS_SET_ASIDE = 1024

# Approximate number of item pairs counted in one block, and the number of blocks per task.
PAIRS_PER_BLOCK = 1_000_000
BLOCKS_PER_TASK = 8

# An item whose group count exceeds this multiple of the pairing limit has its partners salted across blocks.
HOT_ITEM_FACTOR = 10


def _find_large_groups(members: DataFrame) -> DataFrame | None:
    return find_large_groups(members, ["group"], pairing_limit(members.sparkSession))


def _get_deferred_groups(
    members: DataFrame, large_groups: DataFrame | None
) -> DataFrame | None:
    """Collect each item's deferred groups into the array `aside`, largest first. Return None if no group is large."""
    if large_groups is None:
        return None
    order = [F.desc(GROUP_ROWS), "group"]
    largest = top_per_group(
        members.join(large_groups, "group"), ["item"], order, GROUPS_SET_ASIDE, "rank"
    )
    return materialize(
        largest.groupBy("item").agg(
            collect_in_order(F.col("group"), F.col("rank")).alias("aside")
        )
    )


def _count_direct_pairs(members: DataFrame, deferred: DataFrame | None) -> DataFrame:
    """Return the item pairs `a` < `b` that share a group which at least one of them has not deferred.

    `met` counts those groups, and `unmet` counts the groups that both items have deferred.
    """
    if deferred is None:
        pairs = join_in_blocks(
            members.selectExpr("group", "item AS a"),
            members.selectExpr("group", "item AS b"),
            ["group"],
        )
        return (
            pairs.where("a < b")
            .groupBy("a", "b")
            .agg(F.count("*").alias("met"), F.lit(0).alias("unmet"))
        )
    flagged = (
        members.join(deferred, "item", "left")
        .withColumn("aside", null_to_empty_array("aside"))
        .withColumn("is_aside", F.array_contains("aside", F.col("group")))
    )
    direct_members = flagged.where("NOT is_aside").selectExpr(
        "group", "item AS visitor", "aside AS visitor_aside"
    )
    return (
        join_in_blocks(flagged, direct_members, ["group"])
        .where("is_aside OR item < visitor")
        .groupBy(
            F.least("item", "visitor").alias("a"),
            F.greatest("item", "visitor").alias("b"),
        )
        .agg(
            F.count("*").alias("met"),
            F.max(F.size(F.array_intersect("aside", "visitor_aside"))).alias("unmet"),
        )
    )


def _build_member_lists(
    members: DataFrame, large_groups: DataFrame | None, deferred: DataFrame | None
) -> DataFrame:
    """Collect the members of each `group` into `partners` arrays, split by whether they deferred it (`is_aside`).

    `marks` encodes those partners' deferred groups as sparse bitmaps: each `word` holds its index in the upper 32 bits
    and one bit per group in the lower 32. A large group is split across several rows.
    """
    if large_groups is None:
        item_type = members.schema["item"].dataType.simpleString()
        empty_bitmaps = F.array().cast(
            f"array<struct<item: {item_type}, word: bigint>>"
        )
        member_lists = members.groupBy("group").agg(
            F.collect_list("item").alias("partners")
        )
        return member_lists.withColumns(
            {"marks": empty_bitmaps, "is_aside": F.lit(False), "is_large": F.lit(False)}
        )
    group_numbers = (
        prepare_ordered_groups(large_groups, [], [F.desc(GROUP_ROWS), "group"])
        .row_number("number")
        .rows
    )
    bitmaps = (
        deferred.selectExpr("item", "explode(aside) AS group")
        .join(group_numbers, "group")
        .groupBy("item", F.expr("shiftleft(number div 32, 32) AS index"))
        .agg(F.expr("bit_or(shiftleft(1L, int(number % 32))) AS bits"))
        .groupBy("item")
        .agg(F.expr("collect_list(struct(item, index | bits AS word)) AS marks"))
    )
    salt = F.pmod(
        F.xxhash64("item"),
        F.ceil(F.col(GROUP_ROWS) / pairing_limit(members.sparkSession)),
    )
    return (
        lookup(members, deferred.join(bitmaps, "item"), "item", "left")
        .join(large_groups, "group", "left")
        .groupBy(
            "group",
            F.array_contains(null_to_empty_array("aside"), F.col("group")).alias(
                "is_aside"
            ),
            salt.alias("piece"),
        )
        .agg(
            F.collect_list("item").alias("partners"),
            F.flatten(F.collect_list("marks")).alias("marks"),
        )
        .selectExpr(
            "group", "partners", "marks", "is_aside", "piece IS NOT NULL AS is_large"
        )
    )


def _count_common_bits(
    item_ids: np.ndarray, words: np.ndarray, items: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Count the bits set in both sparse bitmaps for each pair of zero-based item ids. Duplicate words are allowed."""
    keys, first_indices = np.unique(item_ids << 32 | words >> 32, return_index=True)
    bits = words[first_indices] & 0xFFFFFFFF
    lengths = np.bincount(keys >> 32, minlength=items)
    starts = np.cumsum(lengths) - lengths
    counts = np.zeros(len(a), np.int64)
    pairs = np.flatnonzero((lengths[a] > 0) & (lengths[b] > 0))
    shorter = np.where(lengths[a[pairs]] < lengths[b[pairs]], a[pairs], b[pairs])
    longer, offset = a[pairs] + b[pairs] - shorter, 0
    while len(pairs):
        probe_idx = starts[shorter] + offset
        search_keys = longer << 32 | keys[probe_idx] & 0xFFFFFFFF
        match_idx = np.searchsorted(keys, search_keys).clip(max=len(keys) - 1)
        counts[pairs] += np.bitwise_count(bits[probe_idx] & bits[match_idx]) * (
            keys[match_idx] == search_keys
        )
        offset += 1
        has_more = lengths[shorter] > offset
        pairs = pairs[has_more]
        shorter = shorter[has_more]
        longer = longer[has_more]
    return counts


def _top_partners_in_block(limit: int, rows: pa.Table) -> pa.Table:
    partners = rows["partners"].combine_chunks()
    bitmaps = rows["marks"].combine_chunks().flatten()
    all_items = pa.chunked_array(
        [*rows["item"].chunks, bitmaps.field("item"), partners.flatten()]
    )
    codes, uniques = pd.factorize(all_items.to_numpy(), sort=True)
    item_codes, bitmap_codes, partner_codes = np.split(
        codes, [len(rows), len(rows) + len(bitmaps)]
    )
    item_codes = np.repeat(item_codes, partners.value_lengths().to_numpy())
    pairs, shared = np.unique(
        (item_codes << 32 | partner_codes)[item_codes != partner_codes],
        return_counts=True,
    )
    item, partner = pairs >> 32, pairs & 0xFFFFFFFF
    shared += _count_common_bits(
        bitmap_codes, bitmaps.field("word").to_numpy(), len(uniques), item, partner
    )
    # Pairs are already sorted by item and partner, so a stable sort breaks count ties by partner.
    order = np.argsort((item << 32) - shared, kind="stable")
    sizes = np.bincount(item)
    top = order[np.arange(len(item)) - (np.cumsum(sizes) - sizes)[item] < limit]
    uniques = pa.array(uniques, all_items.type)
    return pa.table(
        {
            "item": uniques.take(item[top]),
            "partner": uniques.take(partner[top]),
            "shared": shared[top],
        }
    )


def _top_direct_partners(member_lists: DataFrame, limit: int) -> DataFrame:
    """Return at least the top `limit` direct partners of each `item`. The `shared` count includes deferred groups.

    Each item is joined to the member lists of its groups and counted within a task, so pairs are never shuffled as rows.
    """
    spark = member_lists.sparkSession
    ship_package(spark)
    sizes = member_lists.selectExpr(
        "group", "size(partners) AS size", "if(is_aside, size(partners), 0) AS aside"
    )
    pair_counts = sizes.groupBy("group").agg(
        F.expr("sum(size) * sum(size) - sum(aside) * sum(aside) AS meetings")
    )
    num_tasks = estimate_task_count(
        spark,
        pair_counts.agg(F.sum("meetings")).first()[0] or 0,
        PAIRS_PER_BLOCK * BLOCKS_PER_TASK,
    )

    probes = member_lists.selectExpr("group", "is_aside", "explode(partners) AS item")
    probe_flag_expr = "explode(if(is_large AND NOT is_aside, array(false, true), array(false))) AS is_aside"
    partner_lists = member_lists.selectExpr(
        "group", "partners", "marks", probe_flag_expr
    )
    joined = join_in_blocks(
        probes, partner_lists, ["group", "is_aside"], num_tasks
    ).withColumn("share", F.lit(0))
    hot_limit = HOT_ITEM_FACTOR * pairing_limit(spark)
    hot_items = find_large_groups(probes, ["item"], hot_limit)
    if hot_items is not None:
        partner_salts = "array_distinct(transform(partners, partner -> pmod(xxhash64(partner), shares)))"
        salt_filters = {
            "partners": "partner -> pmod(xxhash64(partner), shares) = share",
            "marks": "mark -> mark.item = item OR pmod(xxhash64(mark.item), shares) = share",
        }
        salted_cols = {
            name: F.expr(f"if(shares = 1, {name}, filter({name}, {pred}))")
            for name, pred in salt_filters.items()
        }
        joined = (
            joined.join(hot_items, "item", "left")
            .withColumn(
                "shares", F.coalesce(F.ceil(F.col(GROUP_ROWS) / hot_limit), F.lit(1))
            )
            .withColumn(
                "share", F.expr(f"explode(if(shares = 1, array(0L), {partner_salts}))")
            )
            .withColumns(salted_cols)
        )

    def process_block(rows: pa.Table) -> pa.Table:
        return _top_partners_in_block(limit, rows)

    block = F.pmod(F.xxhash64("item", "share"), num_tasks * BLOCKS_PER_TASK).alias(
        "block"
    )
    blocks = (
        joined.select(block, "item", "partners", "marks")
        .repartition(num_tasks, "block")
        .groupBy("block")
    )
    item_type = probes.schema["item"].dataType.simpleString()
    return blocks.applyInArrow(
        process_block, f"item {item_type}, partner {item_type}, shared bigint"
    )


def _top_partners_in_tile(
    limit: int, classes: pa.Table, candidates: pa.Table
) -> pa.Table:
    candidates = candidates.sort_by("partner")
    shared = count_overlaps(classes, candidates)
    k = min(limit, len(candidates))
    top = np.argpartition(
        np.arange(len(candidates)) - shared * len(candidates), k - 1, axis=1
    )[:, :k]
    return pa.table(
        {
            "class": classes["class"].take(np.repeat(np.arange(len(classes)), k)),
            "partner": candidates["partner"].take(top.ravel()),
            "shared": np.take_along_axis(shared, top, axis=1).ravel(),
        }
    )


def _top_partners_in_large_groups(deferred: DataFrame, limit: int) -> DataFrame:
    """Return the `limit` items that share the most deferred groups with each `item`, including the item itself.

    Each class searches its smallest group first. A partner first found in its n-th largest group shares at most n
    groups, so larger groups are searched only if n is at least the lowest count in the current top `limit`.
    """
    classes = deferred.groupBy("aside").agg(F.min("item").alias("class"))
    probes = classes.select(
        "class",
        F.col("aside").alias("elements"),
        F.posexplode("aside").alias("larger", "group"),
    )
    # Items in a class always tie and the smaller id wins, so only the smallest `limit` ids can be top partners.
    top_items = materialize(top_per_group(deferred, ["aside"], ["item"], limit, "rank"))
    candidates = top_items.selectExpr(
        "item AS partner", "aside AS elements", "explode(aside) AS group"
    )
    item_type = deferred.schema["item"].dataType.simpleString()

    def search_groups(probe_df: DataFrame, *previous_results: DataFrame) -> DataFrame:
        schema = f"class {item_type}, partner {item_type}, shared bigint"
        matches = compare_in_tiles(
            probe_df, candidates, "group", partial(_top_partners_in_tile, limit), schema
        )
        deduplicated = (
            union_all([matches, *previous_results]).select(*matches.columns).distinct()
        )
        return materialize(
            top_per_group(
                deduplicated, ["class"], [F.desc("shared"), "partner"], limit, "rank"
            )
        )

    first_pass = search_groups(probes.where("larger = size(elements) - 1"))
    cutoffs = first_pass.where(F.col("rank") == limit).selectExpr(
        "class", "shared AS to_beat"
    )
    unsearched = probes.where("larger < size(elements) - 1")
    remaining = unsearched.join(cutoffs, "class", "left").where(
        "larger + 1 >= coalesce(to_beat, 0)"
    )
    return lookup(
        lookup(deferred, classes, "aside"),
        search_groups(remaining, first_pass),
        "class",
    ).select("item", "partner", "shared")


def find_top_partners(members: DataFrame, limit: int) -> DataFrame:
    """Find the `limit` items that share the most groups with each `item`, breaking ties by the smaller `partner`.

    A partner that is never paired directly with an item shares only deferred groups with it, so it can rank in the
    top `limit` overall only if it does so on deferred groups alone.

    Returns:
        A DataFrame with columns `item`, `partner`, `shared` and `rank`.
    """

    def select_top(candidates: DataFrame) -> DataFrame:
        return top_per_group(
            candidates, ["item"], [F.desc("shared"), "partner"], limit, "rank"
        )

    large_groups = _find_large_groups(members)
    deferred = _get_deferred_groups(members, large_groups)
    direct_partners = _top_direct_partners(
        materialize(_build_member_lists(members, large_groups, deferred)), limit
    )
    if deferred is None:
        return select_top(direct_partners)
    deferred_partners = _top_partners_in_large_groups(deferred, limit + 1).where(
        "item != partner"
    )
    # Few candidates remain per item, so one shuffle covers both deduplication and ranking.
    candidates = direct_partners.unionByName(deferred_partners).repartition("item")
    return select_top(
        candidates.groupBy("item", "partner").agg(F.max("shared").alias("shared"))
    )


def _count_new_partners_in_tile(asking: pa.Table, others: pa.Table) -> pa.Table:
    new_partner_counts = (count_overlaps(asking, others) == 0) @ others[
        "items"
    ].to_numpy()
    return asking.select(["group", "class"]).append_column("term", [new_partner_counts])


def count_partners(members: DataFrame) -> DataFrame:
    """Count the distinct other items that share a group with each `item`, as `partners`. Items with none are omitted.

    A partner is counted in the largest deferred group that the pair shares. Within a group, this depends only on each
    member's larger groups, so members with the same larger groups form one equivalence class.
    """
    deferred = _get_deferred_groups(members, _find_large_groups(members))
    terms = [
        _count_direct_pairs(members, deferred)
        .where("unmet = 0")
        .selectExpr("explode(array(a, b)) AS item", "1L AS term")
    ]
    if deferred is not None:
        memberships = deferred.select(
            "*", F.posexplode("aside").alias("larger", "group")
        ).selectExpr("item", "group", "slice(aside, 1, larger) AS elements")
        grouped = memberships.groupBy("group", "elements")
        classes = materialize(
            grouped.agg(F.min("item").alias("class"), F.count("*").alias("items"))
        )
        schema = classes.selectExpr("group", "class", "items AS term").schema.toDDL()
        tile_counts = compare_in_tiles(
            classes, classes.drop("class"), "group", _count_new_partners_in_tile, schema
        )
        sums = classes.join(
            tile_counts.groupBy("group", "class").agg(F.sum("term").alias("term")),
            ["group", "class"],
        )
        # Subtract each item's single self-match.
        terms.append(deferred.selectExpr("item", "-1L AS term"))
        terms.append(
            lookup(memberships, sums, ["group", "elements"]).select("item", "term")
        )
    return union_all(terms).groupBy("item").agg(F.sum("term").alias("partners"))
