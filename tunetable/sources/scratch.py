"""Scratch storage for intermediate results, accessible to all executors."""

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache, partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tunetable.sources.files import HadoopFileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_PACKAGE_DIR = Path(__file__).resolve().parents[1]


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tunetable-", ignore_cleanup_errors=True)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _get_local_temp_dir().name


def _get_application_dir(spark: SparkSession) -> str:
    return f"{get_shared_dir(spark)}/tunetable-{spark.sparkContext.applicationId}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's scratch directory."""
    return f"{_get_application_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def _write_and_read(
    rows: DataFrame, parent: str, compression: str | None = None
) -> DataFrame:
    path = f"{parent}/step-{uuid.uuid4().hex}"
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back.

    This truncates the lineage in a way that survives executor loss and gives the optimizer accurate size
    statistics for downstream joins. `compression` overrides the session's Parquet codec.
    """
    return _write_and_read(rows, _get_application_dir(rows.sparkSession), compression)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `materialize` whose files are deleted when the context exits."""
    app_dir = _get_application_dir(spark)
    with HadoopFileSystem(spark, app_dir).own_folder(app_dir) as staging_dir:
        yield partial(_write_and_read, parent=staging_dir)


@cache
def ship_package(spark: SparkSession) -> None:
    """Distribute this package so executors can import it even if it is installed only on the driver."""
    if not _PACKAGE_DIR.is_dir():
        # The package was submitted as an archive, which Spark distributes automatically.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'code')}.zip"
    fs = HadoopFileSystem(spark, path)
    fs.create(path, buffer.getvalue())
    spark.sparkContext.addPyFile(fs.qualified(path))
