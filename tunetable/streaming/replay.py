"""Replay historical data as a stream to see what a streaming job would have produced."""

from os.path import commonprefix

from pyspark.sql import DataFrame, SparkSession

from tunetable.sources.readers import table_paths
from tunetable.sources.schemas import Table
from tunetable.sources.scratch import new_scratch_path
from tunetable.sources.store import Store
from tunetable.streaming.sources import read_stream


def _as_glob(paths: list[str]) -> str:
    """Build a glob that matches exactly these paths, since a file stream source accepts only one path."""
    parent = commonprefix(paths).rpartition("/")[0] + "/"
    return parent + "{" + ",".join(path.removeprefix(parent) for path in paths) + "}"


def replay(
    spark: SparkSession, data_dir: str, table: Table, in_any_order: bool = True
) -> DataFrame:
    """Read a table in `data_dir` as a stream without copying its files; see `read_stream`."""
    paths = table_paths(Store(spark, data_dir), table) or [
        new_scratch_path(spark, "no-files")
    ]
    return read_stream(spark, _as_glob(paths), table, in_any_order)
