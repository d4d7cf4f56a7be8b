"""Helpers for building small tables and comparing results."""

import itertools
import json
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cache
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tunetable.operators.skew import PAIRING_LIMIT_SETTING, TASK_LIMIT_SETTING
from tunetable.sources.schemas import CATALOG_TABLES, Table
from tunetable.sources.store import Store
from tunetable.sources.tables import Catalog

# Session settings that force even small groups through the hot-key code paths.
FORCE_LARGE_GROUPS_CONF = {
    TASK_LIMIT_SETTING: "4",
    PAIRING_LIMIT_SETTING: "3",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
}


def utc(timestamp: str) -> datetime:
    """Parse a timezone-naive ISO timestamp as UTC."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def make_arrow_table(table: Table | str, rows: Iterable[tuple | Mapping]) -> pa.Table:
    """Build an Arrow table using a table's schema or a DDL string.

    Rows are dicts or tuples of the leading columns. Missing columns are null.
    """
    schema = to_arrow_schema(
        StructType.fromDDL(table if isinstance(table, str) else table.ddl)
    )
    return pa.Table.from_pylist(
        [
            row if isinstance(row, Mapping) else dict(zip(schema.names, row))
            for row in rows
        ],
        schema,
    )


def make_df(
    spark: SparkSession, table: Table | str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    """Build a DataFrame. See `make_arrow_table` for the schema and row formats."""
    return spark.createDataFrame(make_arrow_table(table, rows))


def make_catalog(
    spark: SparkSession, **rows_by_table: Iterable[tuple | Mapping]
) -> Catalog:
    """Build a catalog from rows keyed by table name."""
    return Catalog(
        lambda table: make_df(spark, table, rows_by_table.get(table.name, []))
    )


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row.values()) for row in records(df.select(*columns or ["*"]))),
        key=_sort_key,
    )


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before_publish(after: int = 0) -> Iterator[None]:
    """Allow `after` calls to `Store.publish`, crash before the next one, and assert that the block fails."""
    original_publish = Store.publish
    call_counter = itertools.count()

    def publish_or_crash(store: Store) -> None:
        if next(call_counter) >= after:
            raise SimulatedCrash("stopped for the test")
        original_publish(store)

    with patch.object(Store, "publish", publish_or_crash), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


def read_catalog_rows(spark: SparkSession, location: str) -> dict[str, list[tuple]]:
    """Return the catalog rows visible to a new reader at `location`, keyed by table name."""
    store = Store(spark, location)
    return {table.name: collect_sorted(store.read(table)) for table in CATALOG_TABLES}


@cache
def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET GLOBAL TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    return _connect_duckdb(data_dir).cursor().sql(query).to_arrow_table()


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, dict | list | tuple):
        return (
            1,
            tuple(map(_sort_key, value.values() if isinstance(value, dict) else value)),
        )
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 6))
    return (1, value)


def _equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(actual, dict) and isinstance(expected, dict):
        return list(actual) == list(expected) and all(
            map(_equal, actual.values(), expected.values())
        )
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(map(_equal, actual, expected))
    return actual == expected


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _equal(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} rows"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that `df` has the same columns, types and rows as the result of a DuckDB query."""
    expected = run_sql(data_dir, query)
    actual_schema = df.schema.simpleString()
    expected_schema = from_arrow_schema(expected.schema).simpleString()
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_same_rows(records(df), expected.to_pylist())


@contextmanager
def shuffled(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Yield a counter that is populated on exit with the `rows` and `bytes` shuffled in the block.

    The shuffle write metrics come from an event log written to `folder`, which must be empty.
    """
    sc = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm
    totals = Counter()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield totals
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "events").read_text().splitlines():
        if line.startswith('{"Event":"SparkListenerTaskEnd"') and (
            metrics := json.loads(line).get("Task Metrics")
        ):
            write_metrics = metrics["Shuffle Write Metrics"]
            totals.update(
                rows=write_metrics["Shuffle Records Written"],
                bytes=write_metrics["Shuffle Bytes Written"],
            )
