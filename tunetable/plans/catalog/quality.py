"""Catalog data quality checks: constraint violations, orphaned foreign keys, missing features and duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetable.operators.joins import join_in_blocks, union_all
from tunetable.operators.ordering import prepare_ordered_groups
from tunetable.operators.validation import INVALID, MISSING, limit_violation_sql
from tunetable.plans.catalog.tracks import with_features
from tunetable.sources.schemas import CATALOG_TABLES, Table
from tunetable.sources.tables import Catalog


def _missing_value_conditions(table: Table) -> dict[str, str]:
    """Map each required column to the SQL condition that detects a missing value."""
    null_conditions = {name: f"{name} IS NULL" for name in table.required}
    return null_conditions | {
        name: f"({name} != '') IS NOT TRUE"
        for name in (*table.key, "name")
        if name in table.columns
    }


def has_missing_value(table: Table) -> Column:
    """Return a predicate that matches stored rows missing a required value."""
    return F.expr(" OR ".join(_missing_value_conditions(table).values()))


def violates_limits(table: Table) -> Column:
    """Return a predicate that matches stored rows with a value outside its column's limits."""
    return F.expr(
        " OR ".join(limit_violation_sql(table, name) for name in table.limits)
    )


def _row_identifier_exprs(table: Table) -> list[str]:
    return [f"'{table.name}' AS table_name", f"array({', '.join(table.key)}) AS key"]


def audit_table(table: Table, df: DataFrame) -> DataFrame:
    """Count the rows that violate required-value, limit and unique-key constraints, in a single scan."""
    counts_by_key = df.groupBy(*table.key).agg(
        F.count("*").alias("copies"),
        F.count_if(has_missing_value(table)).alias("required"),
        F.count_if(violates_limits(table)).alias("limits"),
    )
    totals = counts_by_key.agg(
        F.lit(table.name).alias("table_name"),
        F.sum("copies").alias("rows_checked"),
        F.sum("required").alias("required"),
        F.sum("limits").alias("limits"),
        F.sum(F.col("copies") - 1).alias("unique"),
    )
    return (
        totals.fillna(0)
        .unpivot(
            ["table_name", "rows_checked"],
            ["required", "limits", "unique"],
            "rule",
            "violations",
        )
        .select("table_name", "rule", "rows_checked", "violations")
    )


def audit(catalog: Catalog) -> DataFrame:
    """Run `audit_table` on all seven catalog tables and union the results."""
    return union_all(
        audit_table(table, catalog.read(table)) for table in CATALOG_TABLES
    )


def find_bad_values(catalog: Catalog) -> DataFrame:
    """Return the detail for the audit counts: one row per stored value that is missing or outside its limits."""
    violation_dfs = []
    for table in CATALOG_TABLES:
        checks = [
            (name, MISSING, condition)
            for name, condition in _missing_value_conditions(table).items()
        ]
        checks += [
            (name, INVALID, limit_violation_sql(table, name)) for name in table.limits
        ]
        stack_args = ", ".join(
            f"'{name}', '{problem}', string({name}), {condition}"
            for name, problem, condition in checks
        )
        violation_dfs.append(
            catalog.read(table)
            .filter(" OR ".join(condition for _, _, condition in checks))
            .selectExpr(
                *_row_identifier_exprs(table),
                f"stack({len(checks)}, {stack_args}) AS (field, problem, value, applies)",
            )
        )
    return union_all(violation_dfs).filter("applies").drop("applies")


def find_duplicate_keys(catalog: Catalog) -> DataFrame:
    """Return each table's duplicate keys with their row counts."""
    counts = union_all(
        catalog.read(table)
        .groupBy(*table.key)
        .count()
        .selectExpr(*_row_identifier_exprs(table), "count AS copies")
        for table in CATALOG_TABLES
    )
    return counts.filter("copies > 1")


def find_orphans(catalog: Catalog) -> DataFrame:
    """Return the foreign key values that have no parent row, with the number of child rows referencing each."""
    return union_all(
        catalog.read(table)
        .filter(F.isnotnull(column))
        .groupBy(F.col(column).alias("id"))
        .count()
        .join(catalog.read(parent), "id", "left_anti")
        .selectExpr(
            f"'{table.name}' AS child_table",
            f"'{column}' AS child_column",
            "id AS missing_id",
            "count AS child_rows",
        )
        for table in CATALOG_TABLES
        for column, parent in table.links.items()
    )


def find_missing_features(catalog: Catalog) -> DataFrame:
    """Find playlist tracks with null energy, which pass every energy filter, ranked by descending playlist count."""
    usage = catalog.playlist_tracks.groupBy("track_id").agg(
        F.count("*").alias("playlist_count"), F.max("added_at").alias("last_added_at")
    )
    missing_energy = (
        with_features(catalog.tracks, catalog)
        .filter("energy IS NULL")
        .selectExpr(
            "id AS track_id", "name", "if(has_features, 'no_energy', 'no_row') AS gap"
        )
        .join(usage, "track_id")
    )
    return (
        prepare_ordered_groups(
            missing_energy, [], [F.desc("playlist_count"), "track_id"]
        )
        .row_number("priority")
        .rows
    )


def find_duplicate_releases(catalog: Catalog, tolerance_ms: int = 2000) -> DataFrame:
    """Find track pairs with the same case-insensitive name, a shared artist and durations within `tolerance_ms`.

    Durations are bucketed by the tolerance, and tracks are joined only within the same or an adjacent bucket, so
    cost stays proportional to the output even for very common names. `preferred_id` is the more popular track.
    """
    releases = (
        catalog.track_artists.distinct()
        .join(catalog.tracks.withColumnRenamed("id", "track_id"), "track_id")
        .select(
            F.lower("name").alias("title"),
            "artist_id",
            F.floor(F.col("duration_ms") / (tolerance_ms + 1)).alias("band"),
            F.struct("duration_ms", "track_id", "popularity").alias("track"),
        )
    )
    exploded_releases = releases.withColumn(
        "band", F.explode(F.array("band", F.col("band") + 1))
    )
    pairs = (
        join_in_blocks(
            releases.withColumnRenamed("track", "longer"),
            exploded_releases.withColumnRenamed("track", "shorter"),
            ["title", "artist_id", "band"],
        )
        .filter(
            f"shorter < longer AND longer.duration_ms - shorter.duration_ms <= {tolerance_ms:d}"
        )
        .selectExpr(
            "if(shorter.track_id < longer.track_id, shorter, longer) AS a",
            "if(shorter.track_id < longer.track_id, longer, shorter) AS b",
        )
    )
    b_is_preferred = "coalesce(b.popularity > a.popularity, b.popularity IS NOT NULL)"
    return (
        pairs.selectExpr(
            "a.track_id AS track_a",
            "b.track_id AS track_b",
            "abs(a.duration_ms - b.duration_ms) AS duration_gap_ms",
            f"if({b_is_preferred}, b.track_id, a.track_id) AS preferred_id",
        )
        .groupBy("track_a", "track_b", "duration_gap_ms", "preferred_id")
        .agg(F.count("*").alias("shared_artists"))
        .select(
            "track_a", "track_b", "shared_artists", "duration_gap_ms", "preferred_id"
        )
    )
