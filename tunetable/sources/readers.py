"""Readers for a data directory: either a store location or a directory with one `<table>.parquet` per table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tunetable.sources.schemas import EVENT_LOG, EVENTS, Table
from tunetable.sources.store import Store
from tunetable.sources.tables import Catalog


def table_paths(folder: Store, table: Table) -> list[str]:
    """Return the paths of a table's files in a data directory."""
    return (
        folder.paths(table)
        if folder.has(table)
        else [f"{folder.location}/{table.name}.parquet"]
    )


def _read(folder: Store, table: Table) -> DataFrame:
    if folder.has(table):
        # The stored event log includes `month`, which event queries use for partition pruning.
        return folder.read(EVENT_LOG if table is EVENTS else table)
    return folder.spark.read.schema(table.ddl).parquet(*table_paths(folder, table))


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema."""
    return _read(Store(spark, data_dir), table)


def read_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Return the catalog in a data directory. For a store, all tables are read from the same version."""
    return Catalog(partial(_read, Store(spark, data_dir)))
