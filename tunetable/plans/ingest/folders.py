"""Ingest arbitrarily named export files in natural sort order and produce a per-file report."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetable.operators.joins import union_all
from tunetable.operators.validation import get_accepted_records
from tunetable.plans.ingest.load import Submission, ingesting
from tunetable.sources.exports import sort_naturally
from tunetable.sources.schemas import (
    AUDIO_FEATURES,
    FEATURE_FILES,
    PLAYLIST_FILES,
    PLAYLIST_TRACKS,
    Table,
)
from tunetable.sources.scratch import materialize
from tunetable.sources.store import Store
from tunetable.sources.tables import empty_table

FILE_REPORT = Table(
    "file_account",
    {
        "kind": "string",
        "load_order": "bigint",
        "file_name": "string",
        "malformed": "boolean",
        "accepted_records": "bigint",
        "rejected_records": "bigint",
        "standing_records": "bigint",
    },
    key=("kind", "load_order"),
)

# Maps each file kind to its source table and the target table whose records are counted in the report.
_FILE_KINDS = {
    "playlists": (PLAYLIST_FILES, PLAYLIST_TRACKS),
    "features": (FEATURE_FILES, AUDIO_FEATURES),
}


def _renumber_files(files: DataFrame) -> DataFrame:
    load_order = (
        sort_naturally(files.select("run_id", "file_name"), "file_name", "run_id")
        .row_number("place")
        .rows
    )
    numbered_files = files.join(materialize(load_order.drop("file_name")), "run_id")
    return numbered_files.selectExpr("place AS run_id", "file_name", "body")


def _build_file_report(submission: Submission, kind: str) -> DataFrame:
    source_table, target_table = _FILE_KINDS[kind]
    records = submission.checked[target_table]
    matches_kind = F.col("table_name") == source_table.name
    malformed = (
        submission.exports.malformed_files()
        .filter(matches_kind)
        .selectExpr("run_id", "true AS malformed")
    )
    record_counts = records.groupBy("run_id").agg(
        F.count_if(F.isnull("problem")).alias("accepted_records"),
        F.count("problem").alias("rejected_records"),
    )
    latest_runs = (
        get_accepted_records(records)
        .groupBy(*target_table.key)
        .agg(F.max("run_id").alias("run_id"))
    )
    report = submission.exports.file_names.filter(matches_kind)
    for metrics in (
        malformed,
        record_counts,
        latest_runs.groupBy("run_id").agg(F.count("*").alias("standing_records")),
    ):
        report = report.join(metrics, "run_id", "left")
    return (
        report.fillna(0)
        .fillna(False)
        .withColumns({"kind": F.lit(kind), "load_order": F.col("run_id")})
    )


def ingest_by_name(
    store: Store,
    playlist_files: DataFrame,
    feature_files: DataFrame | None,
    as_of: datetime,
) -> DataFrame:
    """Ingest like `load.ingest`, numbering the files of each kind from 1 in natural name order (9 before 10).

    Returns:
        `FILE_REPORT`, which is published with the tables and counts each file's memberships or features.
        `standing_records` counts those not superseded by a later record.
    """
    features = (
        empty_table(store.spark, FEATURE_FILES)
        if feature_files is None
        else feature_files
    )
    with ingesting(
        store, _renumber_files(playlist_files), _renumber_files(features), as_of
    ) as submission:
        store.replace(
            FILE_REPORT,
            union_all(_build_file_report(submission, kind) for kind in _FILE_KINDS),
        )
    return store.read(FILE_REPORT)
