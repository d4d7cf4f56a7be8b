"""File-based streaming sources."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetable.operators.joins import union_all
from tunetable.session import configure
from tunetable.sources.exports import as_export_rows, list_empty_files
from tunetable.sources.files import HadoopFileSystem
from tunetable.sources.schemas import FEATURE_FILES, PLAYLIST_FILES, Table
from tunetable.sources.tables import empty_table

# Playlist and feature files share one stream, so a run's features are never processed ahead of earlier files.
EXPORT_FILES = Table("export_files", {"kind": "string", **PLAYLIST_FILES.columns})

# Inbox subfolders, in the order in which a run's files are applied.
INBOX_FOLDERS = {PLAYLIST_FILES: "playlists", FEATURE_FILES: "features"}

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Maximum input bytes per core in each micro-batch when processing a backlog.
BATCH_BYTES_PER_CORE = 256 * 2**20


def read_stream(
    spark: SparkSession, folder: str, table: Table, in_any_order: bool = True
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, using the table's declared schema.

    Spark splits a backlog into batches by file modification time, so the batch size is limited only when
    `in_any_order` is true. Otherwise, each batch includes all available files.
    """
    rate_limit = (
        {
            "maxBytesPerTrigger": BATCH_BYTES_PER_CORE
            * spark.sparkContext.defaultParallelism
        }
        if in_any_order
        else {}
    )
    return (
        configure(spark)
        .readStream.schema(table.ddl)
        .options(recursiveFileLookup=True, **rate_limit)
        .parquet(folder)
    )


def union_export_files(read_files: Callable[[Table], DataFrame]) -> DataFrame:
    """Union the playlist and feature files returned by `read_files`, using the `EXPORT_FILES` schema."""
    files = union_all(
        read_files(table).withColumn("kind", F.lit(table.name))
        for table in INBOX_FOLDERS
    )
    return files.select(*EXPORT_FILES.columns)


def read_export_stream(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream JSON files from an inbox's `playlists` and `features` folders, using the `EXPORT_FILES` schema.

    Each batch includes all available files. Spark skips zero-byte files; use `list_empty_exports` to find them.
    """

    def read_files(table: Table) -> DataFrame:
        reader = (
            configure(spark).readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
        )
        # Use a glob pattern so the folder does not have to exist yet.
        return as_export_rows(
            reader.load(f"{inbox}/{{{INBOX_FOLDERS[table]}}}", recursiveFileLookup=True)
        )

    return union_export_files(read_files)


def list_empty_exports(spark: SparkSession, inbox: str) -> DataFrame:
    """List the zero-byte files currently in an inbox, using the `EXPORT_FILES` schema."""

    def read_files(table: Table) -> DataFrame:
        folder = f"{inbox}/{INBOX_FOLDERS[table]}"
        if not HadoopFileSystem(spark, inbox).exists(folder):
            return empty_table(spark, table)
        return as_export_rows(list_empty_files(spark, folder))

    return union_export_files(read_files)
