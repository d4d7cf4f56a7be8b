"""Validate incoming records against a table's declared types, check constraints and foreign keys.

Validated records have `problem` and `fields` columns. `problem` is null for a valid record and otherwise the first of
"missing", "invalid" and "orphan" that applies; `fields` is a comma-separated list of the affected columns.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetable.functions.numbers import parse_boolean, parse_decimal, parse_integer
from tunetable.functions.text import to_json_object
from tunetable.functions.times import parse_export_time, parse_release_date
from tunetable.operators.joins import lookup, filter_by_ids
from tunetable.sources.schemas import Table
from tunetable.sources.store import Store

MISSING = "missing"
INVALID = "invalid"
ORPHAN = "orphan"


def get_accepted_records(records: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return records.filter("problem IS NULL")


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the records that failed validation, with their submitted values as JSON in `record`."""
    typed_json = to_json_object(*records.schema["raw"].dataType.names)
    record_json = F.when(F.isnull("raw"), typed_json).otherwise(to_json_object("raw.*"))
    return records.filter("problem IS NOT NULL").withColumn("record", record_json)


def set_aside(store: Store, quarantine: Table, rejects: DataFrame, source: str) -> None:
    """Append rejects to a quarantine table, skipping any written by an earlier attempt for the same `source` values."""
    rejects = rejects.select(*quarantine.columns)
    if store.paths(quarantine):
        rejects = rejects.exceptAll(
            filter_by_ids(store.read(quarantine), source, rejects.select(source))
        )
    store.append(quarantine, rejects.hint("rebalance"))
    store.compact(quarantine)


def limit_violation_sql(table: Table, column: str) -> str:
    """Return a SQL predicate that is true when the column violates its check constraint in `table.limits`."""
    return f"({table.limits.get(column, 'true')}) IS FALSE"


def _join_matching_names(conditions: Mapping[str, str]) -> Column:
    """Return a comma-separated list of the names whose SQL condition is true."""
    args_sql = "".join(
        f", if({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return F.expr(f"concat_ws(','{args_sql})")


def _cast_text(text: Column, sql_type: str) -> Column:
    if sql_type == "boolean":
        return parse_boolean(text)
    if sql_type == "date":
        return parse_release_date(text)
    if sql_type == "timestamp":
        return parse_export_time(text)
    if sql_type.startswith("decimal"):
        return parse_decimal(text, sql_type)
    return text if sql_type == "string" else parse_integer(text, sql_type)


def validate_values(table: Table, records: DataFrame) -> DataFrame:
    """Cast columns to the table's types via strings, and validate required fields and check constraints.

    Foreign keys are handled by `validate_foreign_keys`. Rejected records keep their original values in the `raw`
    struct.
    """
    columns = [*table.key, *table.values]
    input_types = dict(records.dtypes)
    cast_exprs = {
        name: _cast_text(F.col(name).cast("string"), table.columns[name])
        for name in columns
        if input_types[name] != table.columns[name]
    }
    required = [name for name in table.required if name not in table.defaults]
    missing = {name: f"raw.{name} IS NULL" for name in (*table.key, *required)}
    missing |= {
        name: f"(raw.{name} != '') IS NOT TRUE"
        for name in required
        if input_types[name] == "string"
    }
    invalid = {
        name: f"{name} IS NULL AND raw.{name} IS NOT NULL OR {limit_violation_sql(table, name)}"
        for name in columns
        if name not in table.links
    }
    return (
        records.withColumns({"raw": F.struct(*columns), **cast_exprs})
        .withColumns(
            {
                "missing": _join_matching_names(missing),
                "invalid": _join_matching_names(invalid),
            }
        )
        .selectExpr(
            *records.columns,
            f"CASE WHEN missing != '' THEN '{MISSING}' WHEN invalid != '' THEN '{INVALID}' END AS problem",
            "CASE WHEN missing != '' THEN missing WHEN invalid != '' THEN invalid END AS fields",
            "if(missing != '' OR invalid != '', raw, NULL) AS raw",
        )
    )


def validate_foreign_keys(
    records: DataFrame, parents: Mapping[str, DataFrame], order_col: str | None = None
) -> DataFrame:
    """Flag records from `validate_values` as orphans if a non-null foreign key has no matching parent.

    Args:
        parents: Maps each foreign key column to a DataFrame of distinct parent ids in an `id` column.
        order_col: An ordering column present in both records and parents. If given, a parent matches only
            records at or after its position in that order.
    """
    if not parents:
        return records
    joined, orphan_conditions = records, {}
    for column, parent_ids in parents.items():
        parent_order_col = f"{column}_since"
        joined = lookup(
            joined,
            parent_ids.selectExpr(
                f"id AS {column}", f"{order_col or 0} AS {parent_order_col}"
            ),
            column,
            "left",
        )
        orphan_conditions[column] = (
            f"{column} IS NOT NULL AND ({parent_order_col} <= {order_col or 0}) IS NOT TRUE"
        )
    error_cols = {
        "problem": F.expr(f"coalesce(problem, if(lacking != '', '{ORPHAN}', NULL))"),
        "fields": F.expr("coalesce(fields, if(lacking != '', lacking, NULL))"),
    }
    return (
        joined.withColumn("lacking", _join_matching_names(orphan_conditions))
        .withColumns(error_cols)
        .select(*records.columns)
    )
