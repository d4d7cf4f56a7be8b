"""Helpers for creating DataFrames from table definitions and accessing the catalog tables."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tunetable.sources import schemas
from tunetable.sources.schemas import Table


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema that the optimizer can prune from joins and unions."""
    null_exprs = [
        f"CAST(NULL AS {sql_type}) AS {name}"
        for name, sql_type in table.columns.items()
    ]
    return spark.range(0).selectExpr(*null_exprs).filter("false")


def table_from_rows(
    spark: SparkSession, table: Table, rows: Sequence[tuple]
) -> DataFrame:
    """Create a DataFrame from a small number of driver-side rows, such as model parameters."""
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(table.columns)
    }
    return (
        spark.createDataFrame(pa.table(columns), table.ddl)
        if rows
        else empty_table(spark, table)
    )


class Catalog:
    """Lazy access to the seven catalog tables."""

    def __init__(self, read: Callable[[Table], DataFrame]):
        self.read = read

    @property
    def artists(self) -> DataFrame:
        return self.read(schemas.ARTISTS)

    @property
    def albums(self) -> DataFrame:
        return self.read(schemas.ALBUMS)

    @property
    def tracks(self) -> DataFrame:
        return self.read(schemas.TRACKS)

    @property
    def playlists(self) -> DataFrame:
        return self.read(schemas.PLAYLISTS)

    @property
    def playlist_tracks(self) -> DataFrame:
        return self.read(schemas.PLAYLIST_TRACKS)

    @property
    def audio_features(self) -> DataFrame:
        return self.read(schemas.AUDIO_FEATURES)

    @property
    def track_artists(self) -> DataFrame:
        return self.read(schemas.TRACK_ARTISTS)

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name for use with `spark.sql`."""
        for table in schemas.CATALOG_TABLES:
            self.read(table).createOrReplaceTempView(table.name)
