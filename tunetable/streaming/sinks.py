"""Exactly-once streaming sinks, and helpers for reading only the stored rows that a micro-batch needs.

With `interval=None`, a job processes all available data and stops. With an interval such as "1 minute", it keeps
running on a processing-time trigger.
"""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tunetable.functions.times import month_number, year_month, utc_date
from tunetable.sources.files import HadoopFileSystem
from tunetable.sources.schemas import Table
from tunetable.sources.store import Store

# The progress key under which a store records the micro-batches applied to a table.
STREAM = "stream"

MAX_PUSHDOWN_KEYS = 500


def start_foreach_batch(
    stream: DataFrame,
    location: str,
    table: Table,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch's new or updated rows and its batch ID.

    A batch may be delivered again after a restart.

    Raises:
        ValueError: A stream has written `table` but its checkpoint is missing. Batch IDs would reset, and
            new batches would be treated as already applied.
    """
    spark = stream.sparkSession
    checkpoint = f"{location}/_checkpoints/{table.name}"
    if STREAM in Store(spark, location).progress(table) and not HadoopFileSystem(
        spark, location
    ).names(f"{checkpoint}/*"):
        raise ValueError(
            f"{table.name} was written by a stream whose checkpoint {checkpoint} is missing"
        )
    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(availableNow=True)
        if interval is None
        else writer.trigger(processingTime=interval)
    )
    return writer.option("checkpointLocation", checkpoint).start()


def start_table_updates(
    stream: DataFrame,
    location: str,
    table: Table,
    update: Callable[[Store, DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that applies `update` to a table and any related tables, committing changes with each batch ID."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        store = Store(batch.sparkSession, location)
        if store.has_applied(table, STREAM, batch_id):
            # Consume the batch anyway: Spark commits operator state only when the output is read.
            batch.write.format("noop").mode("append").save()
            return
        with store.publishing():
            update(store, batch)
            store.mark_applied(table, STREAM, batch_id)

    return start_foreach_batch(stream, location, table, process_batch, interval)


def collect_distinct_values(df: DataFrame, column: str) -> list:
    """Collect the distinct values of a low-cardinality column, such as a batch's dates or partitions."""
    return [value for (value,) in df.select(column).distinct().collect()]


def with_day(events: DataFrame) -> DataFrame:
    """Add the event-time `date` and `month` columns that `read_days` filters on."""
    return events.withColumn("date", utc_date("added_at")).withColumn(
        "month", year_month("date")
    )


def read_days(store: Store, table: Table, days: Collection[date]) -> DataFrame:
    """Read the given days from a table partitioned by `month` and sorted by `date`, skipping data for other days."""
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(days)) or "NULL"
    return store.read(table, map(month_number, days)).filter(
        F.expr(f"date IN ({date_literals})")
    )


def filter_by_keys(
    stored: DataFrame, incoming: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the rows of `stored` whose join keys appear in `incoming`.

    For a small batch, the keys are also pushed down to the scan, which skips most of a table sorted by those keys.
    """
    incoming_keys = incoming.select(*keys).distinct()
    pushdown_keys = incoming_keys.limit(MAX_PUSHDOWN_KEYS + 1).collect()
    if len(pushdown_keys) <= MAX_PUSHDOWN_KEYS:
        for key in keys:
            stored = stored.filter(F.col(key).isin({row[key] for row in pushdown_keys}))
    return stored.join(incoming_keys, keys, "left_semi")
