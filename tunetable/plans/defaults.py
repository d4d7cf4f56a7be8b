"""Default parameters and scratch stores for the built-in queries."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tunetable.plans.events.log import append_events
from tunetable.sources.readers import read_table, table_paths
from tunetable.sources.schemas import CATALOG_TABLES, EVENTS
from tunetable.sources.scratch import new_scratch_path
from tunetable.sources.store import Store

# Fixed timestamp used instead of the current time to keep query results deterministic.
AS_OF = datetime(2024, 2, 2, 12, tzinfo=UTC)

# Minimum energy for a track to be considered high-energy.
DEFAULT_MIN_ENERGY = 0.7


def create_store(spark: SparkSession, label: str) -> Store:
    """Create an empty store in the session's shared scratch directory."""
    return Store(spark, new_scratch_path(spark, label))


def create_working_catalog(spark: SparkSession, data_dir: str) -> Store:
    """Create a store from the catalog in `data_dir`, so jobs can modify it without changing the source data."""
    store = create_store(spark, "catalog")
    source_store = Store(spark, data_dir)
    for table in CATALOG_TABLES:
        store.adopt(table, table_paths(source_store, table))
        if source_store.patch_paths(table):
            store.patch(table, source_store.read_patches(table))
    store.publish()
    return store


def create_working_log(spark: SparkSession, data_dir: str) -> Store:
    """Create a store with the events from `data_dir` in a log partitioned by month."""
    store = create_store(spark, "log")
    append_events(store, read_table(spark, data_dir, EVENTS), EVENTS.name, batch=0)
    return store
