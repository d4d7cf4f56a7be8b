"""Assign surrogate keys to rows and join results back to them, regardless of their ids and other columns."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetable.llm.tasks import checkpoint
from tunetable.operators.joins import lookup

# Broadcast narrow lookup tables of up to this many rows to avoid shuffling the document texts.
BROADCAST_ROWS = 500_000


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as a bigint and `text`, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a helper column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join wide rows to a narrow, materialized lookup table, broadcasting it if it is small enough."""
    if lookup_df.count() <= BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), key, how)
    return lookup(df, lookup_df, key, how)


@dataclass(frozen=True)
class KeyedRows:
    """Rows with a bigint surrogate key column, named by `key`. Only identical rows share a key value."""

    rows: DataFrame
    key: str
    distinct: DataFrame

    def repeated(self, copy_counts: DataFrame) -> DataFrame:
        """Replicate each distinct row according to a materialized table of `key` and `copies`, then drop the key."""
        copies_column = unique_column_name(self.rows, "copies")
        positive_counts = copy_counts.filter("copies > 0").select(
            F.col("key").alias(self.key), F.col("copies").alias(copies_column)
        )
        joined = join_lookup(self.distinct, positive_counts, self.key)
        return joined.withColumn(
            copies_column, F.explode(F.sequence(F.lit(1), copies_column))
        ).drop(self.key, copies_column)


def add_row_key(df: DataFrame, id_column: str = "doc_id") -> KeyedRows:
    """Add a surrogate key: the id if it is unique, or a hash of the whole row if the id is null or duplicated."""
    key = unique_column_name(df, "key")
    row_id = F.col(id_column).cast("long")
    id_counts = df.select(row_id.alias(key)).groupBy(key).count()
    ambiguous_ids = checkpoint(
        id_counts.filter((F.col("count") > 1) | F.col(key).isNull()).select(key)
    )
    if ambiguous_ids.isEmpty():
        with_key = df.withColumn(key, row_id)
        return KeyedRows(with_key, key, with_key)
    hash_column = unique_column_name(df, "content")
    hashed = df.withColumn(hash_column, F.xxhash64(F.to_json(F.struct("*"))))
    joined = hashed.join(ambiguous_ids, row_id == F.col(key), "left")
    is_unique = row_id.isNotNull() & F.col(key).isNull()
    with_key = joined.withColumn(
        key, F.when(is_unique, row_id).otherwise(F.col(hash_column))
    ).drop(hash_column)
    is_keyed_by_id = row_id.eqNullSafe(F.col(key))
    return KeyedRows(
        with_key,
        key,
        with_key.filter(is_keyed_by_id).union(
            with_key.filter(~is_keyed_by_id).dropDuplicates([key])
        ),
    )


def label_clusters(
    members: DataFrame, components: DataFrame, id_column: str
) -> DataFrame:
    """Label each member with its cluster's `class_id` (smallest id) and `class_size` (row count).

    Members with the same `node` belong to one cluster, as do nodes with the same `component` in `components`.
    The result also includes that `component` and `first_key`, the key of the cluster's first row in id order.
    """
    with_component = lookup(
        members, components.select("node", "component"), "node", "left"
    )
    with_component = with_component.withColumn(
        "component", F.coalesce("component", "node")
    )
    cluster_stats = with_component.groupBy("component").agg(
        F.min(id_column).alias("class_id"),
        F.count("*").alias("class_size"),
        F.min_by("key", F.struct(F.col(id_column).isNull(), id_column, "key")).alias(
            "first_key"
        ),
    )
    return lookup(with_component, cluster_stats, "component")
