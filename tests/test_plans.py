"""Test physical plan properties that only matter at scale."""

import re

import pytest
from pyspark.sql import DataFrame

from tunetable.cli import QUERIES
from tunetable.operators.joins import lookup
from tunetable.plans.events import log
from tunetable.session import session_settings
from tunetable.sources.readers import read_table
from tunetable.sources.schemas import EVENTS
from tunetable.sources.store import Store

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        with session_settings(
            df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
        ):
            df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_time_filtered_query_prunes_partitions_and_columns_and_pushes_down_filters(
    spark, small_dir, location, plan_of
):
    log.append_events(
        Store(spark, location), read_table(spark, small_dir, EVENTS), "history", 0
    )
    plan = plan_of(QUERIES["top_artists"](spark, location))
    assert re.search(r"PartitionFilters: .*month#\d+ >= 202401", plan)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(added_at.*EqualTo\(action,add\)", plan
    )
    assert not re.search(r"ReadSchema: .*(playlist_id|energy|inserted_at)", plan)


def test_id_filters_are_pushed_down(spark, small_dir, plan_of):
    assert "EqualTo(playlist_id,p1)" in plan_of(
        QUERIES["playlist_document"](spark, small_dir, playlist_ids="p1")
    )
    assert "EqualTo(artist_id,a1)" in plan_of(
        QUERIES["artist_summary"](spark, small_dir, artist_ids="a1")
    )


def test_lookup_against_aggregate_uses_aqe_skew_join(spark, plan_of):
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id))"
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        joined_df = lookup(df, df.groupBy("key").count(), "key")
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize(
    "name",
    [
        "artist_summary",
        "daily_top_artists",
        "name_autocomplete",
        "playlist_top_artists_approx",
        "related_tracks",
    ],
)
def test_top_n_queries_apply_window_group_limit_before_shuffle(
    spark, small_dir, plan_of, name
):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan_of(QUERIES[name](spark, small_dir))
    )


@pytest.mark.parametrize(
    "name",
    [
        "playlist_tracks_with_artists",
        "artist_summary_catalog_scope",
        "artist_with_tracks_catalog_scope",
        "answer_playlist_requests",
        "find_by_id",
        "duplicate_track_releases",
        "ingest_run_stats",
    ],
)
def test_plan_has_no_forced_broadcast_cross_join_or_python_udf(
    spark, small_dir, plan_of, name
):
    with session_settings(spark, NO_BROADCAST_CONF):
        assert not re.search(
            "Broadcast|Cartesian|EvalPython", plan_of(QUERIES[name](spark, small_dir))
        )


@pytest.mark.parametrize("name", ["flatten_playlist_items", "normalized_features"])
def test_json_is_parsed_once(spark, small_dir, plan_of, name):
    assert plan_of(QUERIES[name](spark, small_dir)).count("parseJson") == 1
