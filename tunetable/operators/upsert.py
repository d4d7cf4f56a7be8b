"""Set-based upserts that give the same result as applying ordered records one at a time."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetable.functions.times import timestamp_literal
from tunetable.sources.schemas import Table

CHANGE_COLUMN = "last_change"
INSERTED = "inserted"
UPDATED = "updated"


def _clean_stored_rows(table: Table, target: DataFrame) -> DataFrame:
    # A table with only key columns may have been stored with duplicate rows.
    return (target if table.values else target.distinct()).dropna(
        subset=list(table.key)
    )


def _merge_records(
    table: Table, target: DataFrame, updates: DataFrame, order_col: str, as_of: datetime
) -> DataFrame:
    """Return the merged rows for the keys present in `updates`."""
    keys = list(table.key)
    if table.nulls_overwrite:
        latest_exprs = [
            f"max_by(struct({', '.join(table.values)}), {order_col}).{name} AS new_{name}"
            for name in table.values
        ]
        merge_exprs = {name: f"new_{name}" for name in table.values}
    else:
        latest_exprs = [
            f"max_by({name}, if({name} IS NULL, NULL, {order_col})) AS new_{name}"
            for name in table.values
        ]
        merge_exprs = {name: f"coalesce(new_{name}, {name})" for name in table.values}
    deduplicated = (
        updates.groupBy(*keys).agg(*map(F.expr, latest_exprs))
        if latest_exprs
        else updates.select(*keys).distinct()
    )

    matched = _clean_stored_rows(
        table, target.join(deduplicated.select(*keys), keys, "left_semi")
    )
    joined = deduplicated.join(matched.withColumn("known", F.lit(True)), keys, "left")

    is_new = F.col("known").isNull()
    is_changed = F.expr(
        " OR ".join(f"NOT ({expr} <=> {name})" for name, expr in merge_exprs.items())
        or "false"
    )
    columns = {name: F.col(name) for name in keys} | {
        name: F.expr(expr) for name, expr in merge_exprs.items()
    }
    for name, default in table.defaults.items():
        columns[name] = F.coalesce(
            columns[name], F.when(is_new, F.lit(default).cast(table.columns[name]))
        )
    columns["created_at"] = F.when(is_new, timestamp_literal(as_of)).otherwise(
        F.col("created_at")
    )
    columns["updated_at"] = F.when(
        is_new | is_changed, timestamp_literal(as_of)
    ).otherwise(F.col("updated_at"))
    return joined.select(
        *[columns[name].alias(name) for name in table.columns],
        F.when(is_new, INSERTED).when(is_changed, UPDATED).alias(CHANGE_COLUMN),
    )


def upsert(
    table: Table, target: DataFrame, updates: DataFrame, order_col: str, as_of: datetime
) -> DataFrame:
    """Merge `updates` into `target` on the table's key.

    Updates are pre-aggregated to one row per key before the shuffle, so a hot key costs no more than any other in
    the join. The target is only filtered by the incoming keys, so it is copied without a shuffle whenever Spark
    can broadcast them.

    Inserted rows get the table's defaults, and `as_of` in their audit columns. An existing row's `updated_at` is set
    to `as_of` only if its values change, which makes the merge idempotent.

    Args:
        target: The current table contents, without null keys.
        updates: Incoming rows with the table's key and value columns.
        order_col: The column that orders `updates`. If the table has `nulls_overwrite`, the latest record is used
            as a whole; otherwise each column takes its latest non-null value.

    Returns:
        The table's columns and `last_change`, which is "inserted", "updated" or null.
    """
    unmatched = _clean_stored_rows(
        table,
        target.join(
            updates.select(*table.key).distinct(), list(table.key), "left_anti"
        ),
    )
    return _merge_records(table, target, updates, order_col, as_of).unionByName(
        unmatched, allowMissingColumns=True
    )


def changes(
    table: Table, target: DataFrame, updates: DataFrame, order_col: str, as_of: datetime
) -> DataFrame:
    """Return only the rows that `upsert` inserts or updates."""
    return _merge_records(table, target, updates, order_col, as_of).filter(
        F.isnotnull(CHANGE_COLUMN)
    )
