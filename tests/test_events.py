"""Tests for event analytics on a small, hand-checkable dataset, and for event log and rollup write guarantees."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    make_df,
    stopping_before_publish,
    collect_sorted,
    utc,
)
from tunetable.plans.events import charts, energy, history, log, rollup
from tunetable.sources.readers import read_table
from tunetable.sources.schemas import EVENT_FEED, EVENT_LOG, EVENTS
from tunetable.sources.store import Store

AS_OF = utc("2024-01-03T00:00")
FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 2)


@pytest.fixture
def events(spark):
    return make_df(
        spark,
        EVENTS,
        [
            ("p1", "t1", "ar1", utc("2024-01-01T10:00"), "add", 85, 0.8),
            ("p1", "t2", "ar2", utc("2024-01-01T11:00"), "add", 92, 0.7),
            ("p2", "t1", "ar1", utc("2024-01-02T12:00"), "add", 85, 0.8),
            ("p2", "t3", "ar3", utc("2024-01-02T13:00"), "add", 78, 0.9),
            ("p1", "t2", "ar2", utc("2024-01-02T14:00"), "remove", 92, 0.7),
        ],
    )


def test_top_artists_ignores_removals_and_uses_timestamp_cutoff(events):
    chart = charts.top_artists(events, AS_OF)
    assert collect_sorted(chart) == [
        ("ar1", 1, 85, 2, 2),
        ("ar2", 1, 92, 1, 1),
        ("ar3", 1, 78, 1, 3),
    ]
    assert collect_sorted(
        charts.top_artists(events, utc("2024-01-03T12:00"), days=1, limit=1)
    ) == [("ar1", 1, 85, 1, 1)]


def test_daily_top_artists_with_and_without_lookback_window(events):
    future_as_of = utc("2030-01-01T00:00")
    assert charts.daily_top_artists(events, future_as_of).isEmpty()
    chart = charts.daily_top_artists(events, future_as_of, days=None)
    expected = [
        (FIRST, 1, "ar2"),
        (FIRST, 2, "ar1"),
        (SECOND, 1, "ar1"),
        (SECOND, 2, "ar3"),
    ]
    assert collect_sorted(chart, "date", "daily_rank", "artist_id") == expected


def test_energy_distribution_requires_min_events(events):
    assert energy.compute_energy_distribution(events).isEmpty()
    result = energy.compute_energy_distribution(events, min_events=1)
    assert collect_sorted(result, "playlist_rank", *energy.QUANTILES, "avg_energy") == [
        pytest.approx((1, 0.825, 0.85, 0.89, 0.85)),
        pytest.approx((2, 0.725, 0.75, 0.79, 0.75)),
    ]
    assert collect_sorted(result, "playlist_id", "top_artists_by_frequency") == [
        ("p1", ["ar1", "ar2"]),
        ("p2", ["ar1", "ar3"]),
    ]


@pytest.mark.parametrize("lag_default, first_change", [(None, None), (0.0, 0.75)])
def test_energy_trend(events, lag_default, first_change):
    trend = energy.energy_trend(events, AS_OF, lag_default=lag_default).drop("date")
    assert collect_sorted(trend) == [
        pytest.approx((0.75, 2, 1, 0.75, first_change)),
        pytest.approx((0.85, 2, 1, 0.8, 0.1)),
    ]


def test_contents_as_of_timestamp_is_inclusive(events):
    for as_of, expected in [
        ("2024-01-02T13:59:59", [("t1", 0), ("t2", 1)]),
        ("2024-01-02T14:00", [("t1", 0)]),
    ]:
        contents = history.get_contents_as_of(events, utc(as_of)).filter(
            "playlist_id = 'p1'"
        )
        assert collect_sorted(contents, "track_id", "position") == expected


def test_report_covers_full_days_and_backfill_is_idempotent(spark, location, events):
    for _ in range(2):
        rollup.backfill(Store(spark, location), events)
    states = Store(spark, location).read(rollup.ROLLUP)
    assert (
        collect_sorted(
            rollup.build_daily_report(states, AS_OF), "unique_tracks", "total_additions"
        )
        == [(1, 1)] * 4
    )
    report = rollup.build_daily_report(states, utc("2024-01-03T23:00"), days=1)
    assert collect_sorted(report, "report_rank", "date", "artist_id") == [
        (1, SECOND, "ar1"),
        (2, SECOND, "ar3"),
    ]


def test_compaction_preserves_metrics_even_if_interrupted(spark, location, awkward_dir):
    for batch_id, batch_df in enumerate(
        read_table(spark, awkward_dir, EVENTS).randomSplit([1.0] * 3, seed=1)
    ):
        rollup.add_batch(Store(spark, location), batch_df, "test", batch_id)

    def read_states():
        return Store(spark, location).read(rollup.ROLLUP)

    metrics = collect_sorted(rollup.compute_daily_metrics(read_states()))
    uncompacted_count = read_states().count()
    with stopping_before_publish():
        rollup.compact(Store(spark, location))
    assert read_states().count() == uncompacted_count > len(metrics)
    for _ in range(2):
        rollup.compact(Store(spark, location))
        assert read_states().count() == len(metrics)
        assert_same_rows(
            collect_sorted(rollup.compute_daily_metrics(read_states())), metrics
        )


def test_log_appends_are_sorted_partitioned_by_month_and_idempotent(
    spark, location, awkward_dir
):
    existing_events = read_table(spark, awkward_dir, EVENTS)
    feed = read_table(spark, awkward_dir, EVENT_FEED)

    def get_log_file_mtimes() -> dict[Path, int]:
        paths = Store(spark, location).paths(EVENT_LOG)
        return {
            file: file.stat().st_mtime_ns
            for path in paths
            for file in Path(path).glob("*.parquet")
        }

    log.append_events(Store(spark, location), existing_events, "history", 0)
    before = get_log_file_mtimes()
    writer = Store(spark, location)
    with stopping_before_publish():
        log.append_feed(writer, feed, "feed", 7)
    assert get_log_file_mtimes() == before
    log.append_feed(writer, feed, "feed", 7)
    assert get_log_file_mtimes() != before
    log.append_feed(Store(spark, location), feed, "feed", 7)

    store = Store(spark, location)
    rejected_count = (
        store.read(log.FEED_QUARANTINE).select("line_id").distinct().count()
    )
    assert (
        store.read(EVENT_LOG).count()
        == existing_events.count() + feed.count() - rejected_count
    )
    assert before.items() < get_log_file_mtimes().items()
    for file in get_log_file_mtimes():
        rows = [
            tuple(row.values())
            for row in pq.read_table(file, columns=list(EVENT_LOG.order)).to_pylist()
        ]
        assert rows == sorted(rows)
        assert {f"month={event_time:%Y%m}" for _, _, event_time in rows} == {
            file.parent.name
        }
