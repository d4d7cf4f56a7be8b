"""The ingest job: validate the records in a batch of export files and upsert them into a stored catalog."""

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce
from typing import TypeVar

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tunetable.operators.joins import filter_by_ids, union_all
from tunetable.operators.upsert import CHANGE_COLUMN, INSERTED, UPDATED, changes, upsert
from tunetable.operators.validation import (
    MISSING,
    get_accepted_records,
    validate_foreign_keys,
    validate_values,
    get_rejected_records,
    set_aside,
)
from tunetable.plans.ingest.records import Exports
from tunetable.session import run_concurrently
from tunetable.sources.exports import MALFORMED
from tunetable.sources.schemas import (
    AUDIO_FEATURES,
    CATALOG_TABLES,
    FEATURE_FILES,
    PLAYLIST_TRACKS,
    Table,
    iter_dependency_levels,
)
from tunetable.sources.scratch import staging
from tunetable.sources.store import Store
from tunetable.sources.tables import Catalog, table_from_rows

log = logging.getLogger(__name__)

T = TypeVar("T")

QUARANTINE = Table(
    "ingest_quarantine",
    {
        "run_id": "bigint",
        "table_name": "string",
        "record_id": "string",
        "playlist_id": "string",
        "problem": "string",
        "fields": "string",
        "message": "string",
        "record": "string",
        "file_name": "string",
    },
)

REPORT = Table(
    "ingest_report",
    {
        "table_name": "string",
        "submitted": "bigint",
        "rejected": "bigint",
        "inserted": "bigint",
        "updated": "bigint",
        "rows_after": "bigint",
    },
    key=("table_name",),
)

# The error message for missing required fields is the validation prefix followed by one entry per missing field.
VALIDATION_ERROR_PREFIX = "Validation failed: "
MISSING_FIELD_PREFIX = "Required field missing: "

# Sentinel run ID for parent rows already in the catalog, so that they precede every incoming run.
MIN_RUN_ID = -(2**63)


class IngestError(ValueError):
    """Raised when a strict ingest encounters a malformed file or an invalid record. Nothing is written."""


@dataclass(frozen=True)
class Submission:
    """Parsed exports and their records with validation results, keyed by table."""

    exports: Exports
    checked: Mapping[Table, DataFrame]

    def changes(self, catalog: Catalog, table: Table) -> DataFrame:
        """Return the rows that accepted records insert or update in `table`, with the change type in `last_change`."""
        return changes(
            table,
            catalog.read(table),
            get_accepted_records(self.checked[table]),
            "arrival",
            self.exports.as_of,
        )

    def rejects(self) -> DataFrame:
        """Return the malformed files and rejected records in the quarantine table's schema."""
        malformed_files = self.exports.malformed_files().withColumn(
            "problem", F.lit(MALFORMED)
        )
        rejected_records = [
            get_rejected_records(records).selectExpr(
                "run_id",
                f"'{table.name}' AS table_name",
                f"{'id' if 'id' in table.key else 'track_id'} AS record_id",
                (
                    "playlist_id"
                    if table is PLAYLIST_TRACKS
                    else "CAST(NULL AS string) AS playlist_id"
                ),
                "problem",
                "fields",
                "record",
            )
            for table, records in self.checked.items()
        ]
        field_names = F.split("fields", ",")
        field_errors = F.transform(
            field_names, lambda name: F.concat(F.lit(MISSING_FIELD_PREFIX), name)
        )
        message = F.when(
            F.col("problem") == MISSING,
            F.concat(F.lit(VALIDATION_ERROR_PREFIX), F.array_join(field_errors, ", ")),
        )
        is_features = (
            F.col("table_name")
            .isin(FEATURE_FILES.name, AUDIO_FEATURES.name)
            .alias("is_features")
        )
        return (
            union_all([malformed_files, *rejected_records])
            .withColumns(
                {
                    "fields": F.array_join(F.sort_array(field_names), ","),
                    "message": message,
                }
            )
            .select("*", is_features)
            .join(
                self.exports.file_names.select("run_id", is_features, "file_name"),
                ["run_id", "is_features"],
                "left",
            )
            .select(*QUARANTINE.columns)
        )


def _get_parent_ids(stored_rows: DataFrame, validated_records: DataFrame) -> DataFrame:
    """Return every ID in a parent table after the ingest, with the earliest run in which it exists."""
    existing_ids = stored_rows.select("id", F.lit(MIN_RUN_ID).alias("run_id"))
    all_ids = existing_ids.unionByName(
        get_accepted_records(validated_records).select("id", "run_id")
    )
    return all_ids.groupBy("id").agg(F.min("run_id").alias("run_id"))


@contextmanager
def check_exports(
    exports: Exports,
    catalog: Catalog,
    tables: Iterable[Table] = CATALOG_TABLES,
    parents_in_run_order: bool = False,
) -> Iterator[Submission]:
    """Validate the records for `tables` and their parent tables, keeping the results staged until the context exits.

    Parents are validated first, so rejecting a new parent also rejects its children. `parents_in_run_order` is
    intended for streaming micro-batches: a parent from a later run does not satisfy a foreign key, and stored parent
    rows are shuffled only if the incoming records reference them.
    """
    spark = exports.items.sparkSession
    with staging(spark) as stage:
        exports = exports.staged(stage)
        validated: dict[Table, DataFrame] = {}

        def validate_table(table: Table) -> DataFrame:
            records = validate_values(table, exports.records(table))
            parent_ids = {}
            for foreign_key, parent in table.links.items():
                referenced_ids = (
                    exports.records(table).select(foreign_key)
                    if parents_in_run_order
                    else None
                )
                parent_ids[foreign_key] = _get_parent_ids(
                    filter_by_ids(catalog.read(parent), "id", referenced_ids),
                    validated[parent],
                )
            return stage(
                validate_foreign_keys(
                    records, parent_ids, "run_id" if parents_in_run_order else None
                )
            )

        for level in iter_dependency_levels(tables):
            validated.update(
                zip(
                    level,
                    run_concurrently(
                        spark, [partial(validate_table, table) for table in level]
                    ),
                )
            )
        yield Submission(exports, validated)


def _write_all(
    store: Store, submission: Submission, write_table: Callable[[Table], T]
) -> dict[Table, T]:
    writes = [partial(write_table, table) for table in submission.checked]
    results = run_concurrently(
        store.spark,
        [*writes, lambda: set_aside(store, QUARANTINE, submission.rejects(), "run_id")],
    )
    return dict(zip(submission.checked, results))


def upsert_submission(
    store: Store, submission: Submission
) -> dict[Table, dict[str, int]]:
    """Upsert the accepted records by rewriting each table and quarantine the rest, without publishing.

    Returns:
        The `inserted`, `updated` and `rows_after` counts for each table, observed during the write.
    """

    def upsert_table(table: Table) -> dict[str, int]:
        records = get_accepted_records(submission.checked[table])
        merged_rows = upsert(
            table, store.read(table), records, "arrival", submission.exports.as_of
        )
        counts = [
            F.count_if(F.col(CHANGE_COLUMN) == change).alias(change)
            for change in (INSERTED, UPDATED)
        ]
        observation = Observation()
        store.replace(
            table,
            merged_rows.observe(observation, *counts, F.count("*").alias("rows_after")),
        )
        return observation.get

    return _write_all(store, submission, upsert_table)


def patch_submission(store: Store, submission: Submission) -> None:
    """Upsert like `upsert_submission`, writing only changed rows. Suits loads that are small relative to the tables."""
    _write_all(
        store,
        submission,
        lambda table: store.patch(table, submission.changes(store.catalog, table)),
    )


def _build_load_report(
    store: Store, submission: Submission, metrics: Mapping[Table, Mapping[str, int]]
) -> DataFrame:
    rows = [
        (table.name, 0, 0, counts[INSERTED], counts[UPDATED], counts["rows_after"])
        for table, counts in metrics.items()
    ]
    validation_counts = [
        records.selectExpr(
            f"'{table.name}'", "1", "int(problem IS NOT NULL)", "0", "0", "0"
        )
        for table, records in submission.checked.items()
    ]
    sums = [F.sum(name).alias(name) for name in REPORT.values]
    return (
        reduce(
            DataFrame.union,
            validation_counts,
            table_from_rows(store.spark, REPORT, rows),
        )
        .groupBy("table_name")
        .agg(*sums)
    )


@contextmanager
def ingesting(
    store: Store,
    playlist_files: DataFrame,
    feature_files: DataFrame | None,
    as_of: datetime,
    strict: bool = False,
) -> Iterator[Submission]:
    """Context manager form of `ingest`. The block sees the updated tables, and its changes are published with them."""
    exports = Exports.parse(playlist_files, feature_files, as_of)
    with store.publishing(), check_exports(exports, store.catalog) as submission:
        if strict and (
            first_error := submission.rejects()
            .orderBy("run_id", "table_name", "record_id")
            .first()
        ):
            detail = first_error.message or " ".join(
                filter(None, [first_error.problem, first_error.fields])
            )
            raise IngestError(
                f"run {first_error.run_id}, {first_error.table_name} {first_error.record_id or ''}".strip()
                + f": {detail}"
            )
        store.replace(
            REPORT,
            _build_load_report(store, submission, upsert_submission(store, submission)),
        )
        yield submission
    log.info("ingest succeeded: %s is at version %d", store.location, store.version)


def ingest(
    store: Store,
    playlist_files: DataFrame,
    feature_files: DataFrame | None,
    as_of: datetime,
    strict: bool = False,
) -> DataFrame:
    """Load export files into a store's catalog, as if they were applied in `run_id` order.

    Within a file, artists, albums and tracks are deduplicated to their first occurrence; across files, and for all
    other record types, the last record wins. Nulls do not overwrite stored values, except in memberships, and rows
    are never deleted. All tables and the quarantine are published together, and reloading the same files leaves
    them unchanged.

    Args:
        playlist_files: Export rows, from a table or from `read_export_files`.
        feature_files: Optional export rows containing audio features.
        as_of: The timestamp used for audit columns and for items without a parseable timestamp.
        strict: Whether to fail the whole load before any write, instead of quarantining rejects.

    Returns:
        Per-table counts of records submitted and rejected, keys inserted and updated, and rows after the load.

    Raises:
        IngestError: `strict` is set and a file or record would be rejected.
    """
    with ingesting(store, playlist_files, feature_files, as_of, strict):
        return store.read(REPORT)


def reset_catalog(store: Store) -> None:
    """Truncate the seven catalog tables and the quarantine. Readers see the change after the store's next `publish`."""
    for table in (*CATALOG_TABLES, QUARANTINE):
        store.clear(table)


def rebuild(
    store: Store,
    playlist_files: DataFrame,
    feature_files: DataFrame | None,
    as_of: datetime,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the catalog from the export files alone, register its SQL views, and return the `ingest` report.

    Readers continue to see the old catalog until the new one is complete.
    """
    reset_catalog(store)
    report = ingest(store, playlist_files, feature_files, as_of, strict)
    store.catalog.create_views()
    return report
