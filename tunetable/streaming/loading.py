"""Streaming ingestion of events into the event log and the daily rollup."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tunetable.plans.events import log, rollup
from tunetable.sources.schemas import EVENT_LOG
from tunetable.sources.store import Store
from tunetable.streaming.sinks import STREAM, start_foreach_batch


def start_rollup(
    events: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Append each batch's partial aggregates to the daily rollup.

    The query is stateless, so there is no watermark to drop late events.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rollup.add_batch(
            Store(batch_df.sparkSession, location), batch_df, STREAM, batch_id
        )

    return start_foreach_batch(events, location, rollup.ROLLUP, process_batch, interval)


def start_feed(
    feed_df: DataFrame,
    log_location: str,
    rollup_location: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Validate raw feed rows, append the valid ones to the event log and the rollup, and quarantine the rest.

    If the rollup does not exist yet, it is first backfilled from the stored event log.
    """
    log.create_rollup(feed_df.sparkSession, log_location, rollup_location)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        log.insert_feed(batch_df, log_location, rollup_location, STREAM, batch_id)

    return start_foreach_batch(
        feed_df, log_location, EVENT_LOG, process_batch, interval
    )
