"""Streaming ingestion of export files into the catalog. Files may arrive out of order.

Files are applied in `run_id` order, with playlists before features within a run. A foreign key resolves only if its
parent row is already stored or comes from the same or an earlier run, so results are independent of batch boundaries.
Feature files are buffered in a table until playlists from the same or a later run arrive. Files that cannot be
applied are quarantined by name with one of these reasons:

- `late`: the catalog is already past the file's run, or already has a file of that kind for the run.
- `unnumbered`: the file name contains no run ID.
- `malformed`: the same as in batch ingestion. This includes zero-byte files.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tunetable.operators.joins import lookup
from tunetable.operators.validation import set_aside
from tunetable.plans.ingest.load import QUARANTINE, check_exports, patch_submission
from tunetable.plans.ingest.records import Exports
from tunetable.sources.exports import MALFORMED
from tunetable.sources.schemas import FEATURE_FILES, TRACKS, Table
from tunetable.sources.scratch import staging
from tunetable.sources.store import Store
from tunetable.sources.tables import empty_table, table_from_rows
from tunetable.streaming.sinks import start_table_updates
from tunetable.streaming.sources import (
    EXPORT_FILES,
    list_empty_exports,
    read_export_stream,
)

PENDING_FEATURES = Table("waiting_features", EXPORT_FILES.columns)

# High-water mark: the position of the last applied file.
INGEST_POSITION = Table(
    "ingest_position", {"run_id": "bigint", "is_features": "boolean"}
)


def _quarantine_files(store: Store, files_df: DataFrame, reason: Column) -> None:
    rejected_df = files_df.select(
        "run_id",
        F.col("kind").alias("table_name"),
        "file_name",
        reason.alias("problem"),
    )
    if not rejected_df.isEmpty():
        quarantine_df = empty_table(store.spark, QUARANTINE).unionByName(
            rejected_df, allowMissingColumns=True
        )
        set_aside(store, QUARANTINE, quarantine_df, "file_name")


def _classify_files(
    files_df: DataFrame,
    metadata_df: DataFrame,
    last_applied: Row | None,
    more_to_come: bool,
) -> list[DataFrame]:
    """Add a `verdict` column (`due`, `waiting`, `late` or `unnumbered`) to both the files and their metadata."""
    is_late = F.lit(False)
    if last_applied:
        is_late = F.struct(*INGEST_POSITION.columns) <= F.struct(
            *(F.lit(last_applied[key]).alias(key) for key in INGEST_POSITION.columns)
        )
    duplicates_df = metadata_df.groupBy("kind", "run_id").agg(
        F.min("file_name").alias("first"), F.count("*").alias("files")
    )
    if not (duplicates_df := duplicates_df.filter("files > 1")).isEmpty():
        files_df, metadata_df = (
            lookup(df, duplicates_df, ["kind", "run_id"], "left")
            for df in (files_df, metadata_df)
        )
        is_late |= F.col("file_name") != F.col("first")

    latest_playlist_run = (
        metadata_df.filter("NOT is_features").agg(F.max("run_id")).first()[0]
    )
    max_due_run = F.greatest(
        F.lit(latest_playlist_run), F.lit(last_applied.run_id if last_applied else None)
    )
    is_due = F.col("run_id") <= max_due_run if more_to_come else F.lit(True)
    status = (
        F.when(F.isnull("run_id"), "unnumbered")
        .when(is_late, "late")
        .when(is_due, "due")
        .otherwise("waiting")
    )
    return [df.withColumn("verdict", status) for df in (files_df, metadata_df)]


def _apply_batch(
    store: Store, batch_df: DataFrame, as_of: datetime | None, more_to_come: bool = True
) -> None:
    files_df = batch_df.unionByName(store.read(PENDING_FEATURES))
    files_df = files_df.withColumn("is_features", F.col("kind") == FEATURE_FILES.name)
    with staging(store.spark) as stage:
        # Every scan of the batch reads the file bodies, so stage a copy without them for metadata-only queries.
        files_df, metadata_df = _classify_files(
            files_df,
            stage(files_df.drop("body")),
            store.read(INGEST_POSITION).first(),
            more_to_come,
        )
        latest_by_status = dict(
            metadata_df.groupBy("verdict")
            .agg(F.max(F.struct(*INGEST_POSITION.columns)))
            .collect()
        )
        _quarantine_files(
            store,
            metadata_df.filter("verdict IN ('late', 'unnumbered')"),
            F.col("verdict"),
        )
        store.clear(PENDING_FEATURES)
        if "waiting" in latest_by_status:
            store.replace(PENDING_FEATURES, files_df.filter("verdict = 'waiting'"))
        if "due" in latest_by_status:
            due_df = files_df.filter("verdict = 'due'")
            now = as_of or datetime.now(UTC).replace(microsecond=0)
            exports = replace(
                Exports.parse(
                    due_df.filter("NOT is_features"), due_df.filter("is_features"), now
                ),
                file_names=metadata_df.filter("verdict = 'due'").withColumnRenamed(
                    "kind", "table_name"
                ),
            )
            with check_exports(
                exports, store.catalog, parents_in_run_order=True
            ) as submission:
                patch_submission(store, submission)
            store.replace(
                INGEST_POSITION,
                table_from_rows(
                    store.spark, INGEST_POSITION, [latest_by_status["due"]]
                ),
            )


def start_ingest(
    files_df: DataFrame,
    location: str,
    as_of: datetime | None = None,
    interval: str | None = None,
    unreadable: Callable[[SparkSession], DataFrame] | None = None,
) -> StreamingQuery:
    """Ingest a stream of `EXPORT_FILES`. Each batch writes only changed rows, and rejected records are not retried.

    Args:
        as_of: The value for audit columns and unparseable timestamps. Defaults to the current time of each batch.
        unreadable: A function that lists files that have arrived but are skipped by the streaming source.
    """

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        if unreadable:
            _quarantine_files(store, unreadable(store.spark), F.lit(MALFORMED))
        _apply_batch(store, batch_df, as_of)

    return start_table_updates(files_df, location, TRACKS, process_batch, interval)


def watch_inbox(
    spark: SparkSession, inbox: str, location: str, interval: str | None = None
) -> StreamingQuery:
    """Run `start_ingest` on the JSON files in the `playlists` and `features` subdirectories of `inbox`."""
    files_df = read_export_stream(spark, inbox)
    return start_ingest(
        files_df,
        location,
        interval=interval,
        unreadable=lambda session: list_empty_exports(session, inbox),
    )


def finish_ingest(store: Store, as_of: datetime | None = None) -> None:
    """Flush pending feature files. Call this once the stream has stopped and no more playlists are expected."""
    if not store.read(PENDING_FEATURES).isEmpty():
        with store.publishing():
            _apply_batch(
                store, empty_table(store.spark, EXPORT_FILES), as_of, more_to_come=False
            )
