"""Tests that stores commit atomically and never modify external files."""

from pathlib import Path
from unittest.mock import patch

import pytest

from tests.support import make_df, collect_sorted
from tunetable.session import session_settings
from tunetable.sources import scratch
from tunetable.sources.schemas import Table
from tunetable.sources.store import Store

UNPARTITIONED_TABLE = Table("plain", {"id": "int"}, key=("id",))
PARTITIONED_TABLE = Table(
    "monthly", {"id": "int", "month": "int"}, key=("id",), partition="month"
)


def test_changes_become_visible_atomically_on_publish(spark, location):
    writer = Store(spark, location)
    writer.replace(UNPARTITIONED_TABLE, make_df(spark, UNPARTITIONED_TABLE, [(1,)]))
    writer.append(PARTITIONED_TABLE, make_df(spark, PARTITIONED_TABLE, [(2, 202401)]))
    reader_before = Store(spark, location)
    writer.publish()
    reader_after = Store(spark, location)
    assert (
        collect_sorted(reader_before.read(UNPARTITIONED_TABLE))
        == collect_sorted(reader_before.read(PARTITIONED_TABLE))
        == []
    )
    assert (
        collect_sorted(reader_after.read(UNPARTITIONED_TABLE)),
        collect_sorted(reader_after.read(PARTITIONED_TABLE)),
    ) == ([(1,)], [(2, 202401)])


def test_reader_keeps_snapshot_when_table_is_replaced(spark, location):
    store = Store(spark, location)
    store.replace(UNPARTITIONED_TABLE, make_df(spark, UNPARTITIONED_TABLE, [(1,)]))
    snapshot_df = store.read(UNPARTITIONED_TABLE)
    old_paths = store.paths(UNPARTITIONED_TABLE)
    store.replace(UNPARTITIONED_TABLE, snapshot_df.selectExpr("id + 1 AS id"))
    store.publish()
    assert (
        collect_sorted(snapshot_df),
        collect_sorted(store.read(UNPARTITIONED_TABLE)),
    ) == ([(1,)], [(2,)])
    assert store.unused_folders() == old_paths


def test_replace_partitions_preserves_other_partitions(spark, location):
    store = Store(spark, location)
    store.append(
        PARTITIONED_TABLE, make_df(spark, PARTITIONED_TABLE, [(1, 202401), (2, 202402)])
    )
    january_path, february_path = store.paths(PARTITIONED_TABLE)
    store.replace_partitions(
        PARTITIONED_TABLE, [202402], make_df(spark, PARTITIONED_TABLE, [(3, 202402)])
    )
    assert collect_sorted(store.read(PARTITIONED_TABLE)) == [(1, 202401), (3, 202402)]
    assert collect_sorted(store.read(PARTITIONED_TABLE, [202401, 199901])) == [
        (1, 202401)
    ]
    assert january_path in store.paths(
        PARTITIONED_TABLE
    ) and store.unused_folders() == [february_path]


def test_compaction_rewrites_only_fragmented_partitions(spark, location):
    store = Store(spark, location)
    for row in [(0, 202312), (1, 202401), (2, 202401), (3, 202401)]:
        store.append(PARTITIONED_TABLE, make_df(spark, PARTITIONED_TABLE, [row]))
    rows_before = collect_sorted(store.read(PARTITIONED_TABLE))
    with patch("tunetable.sources.store.MAX_FOLDERS", 2):
        store.compact(PARTITIONED_TABLE)
    assert (
        store.partitions(PARTITIONED_TABLE) == {"202312": 1, "202401": 1}
        and len(store.unused_folders()) == 3
    )
    assert collect_sorted(store.read(PARTITIONED_TABLE)) == rows_before


def test_compaction_skips_large_old_folder(spark, location):
    store = Store(spark, location)
    for num_rows in (100_000, 1, 1):
        store.append(
            UNPARTITIONED_TABLE, spark.range(num_rows).selectExpr("int(id) AS id")
        )
    large_path = store.paths(UNPARTITIONED_TABLE)[0]
    with patch("tunetable.sources.store.MAX_FOLDERS", 2):
        store.compact(UNPARTITIONED_TABLE)
    assert (
        store.paths(UNPARTITIONED_TABLE)[0] == large_path
        and len(store.paths(UNPARTITIONED_TABLE)) == 2
        and store.read(UNPARTITIONED_TABLE).count() == 100_002
    )


def test_concurrent_publish_of_same_version_fails(spark, location):
    first_writer = Store(spark, location)
    second_writer = Store(spark, location)
    first_writer.publish()
    with pytest.raises(FileExistsError):
        second_writer.publish()


def test_applied_batches_are_tracked_per_table_and_source(spark, location):
    writer = Store(spark, location)
    for batch_id in (4, 1, 2, 4):
        writer.mark_applied(UNPARTITIONED_TABLE, "feed", batch_id)
        writer.publish()
    reader = Store(spark, location)
    assert [
        batch_id
        for batch_id in range(6)
        if reader.has_applied(UNPARTITIONED_TABLE, "feed", batch_id)
    ] == [1, 2, 4]
    assert not reader.has_applied(
        UNPARTITIONED_TABLE, "other", 1
    ) and not reader.has_applied(PARTITIONED_TABLE, "feed", 4)
    reader.mark_applied(UNPARTITIONED_TABLE, "feed", 3)
    assert reader.progress(UNPARTITIONED_TABLE) == {"feed": [(1, 4)]}


def test_store_opens_latest_version(spark, location):
    writer = Store(spark, location)
    for version in range(10):
        assert Store(spark, location).version == version
        writer.publish()


def test_patches_apply_upserts_and_deletes_on_read_until_merged(spark, location):
    store = Store(spark, location)
    patch_schema = PARTITIONED_TABLE.plus(deleted="boolean")
    store.append(
        PARTITIONED_TABLE,
        make_df(spark, PARTITIONED_TABLE, [(1, 202401), (2, 202401), (3, 202402)]),
    )
    base_paths = store.paths(PARTITIONED_TABLE)
    with patch("tunetable.sources.store.MAX_FOLDERS", 2):
        for rows in (
            [(1, 202403, False), (2, None, True)],
            [],
            [(1, 202402, False)],
            [(4, 202401, False)],
        ):
            store.patch(PARTITIONED_TABLE, make_df(spark, patch_schema, rows))
    store.publish()
    assert (
        store.paths(PARTITIONED_TABLE) == base_paths
        and len(store.patch_paths(PARTITIONED_TABLE)) == 1
    )
    assert not set(store.patch_paths(PARTITIONED_TABLE)) & set(store.unused_folders())
    assert collect_sorted(Store(spark, location).read(PARTITIONED_TABLE, [202401])) == [
        (4, 202401)
    ]
    with patch("tunetable.sources.store.MAX_PATCH_BYTES", 0):
        store.patch(PARTITIONED_TABLE, make_df(spark, patch_schema, [(3, None, True)]))
    assert not store.patch_paths(PARTITIONED_TABLE) and collect_sorted(
        store.read(PARTITIONED_TABLE)
    ) == [(1, 202402), (4, 202401)]


def test_adopted_files_are_read_only(spark, location, tmp_path):
    external_path = str(tmp_path / "original")
    make_df(spark, UNPARTITIONED_TABLE, [(1,)]).write.parquet(external_path)
    store = Store(spark, location)
    store.adopt(UNPARTITIONED_TABLE, [external_path])
    with pytest.raises(ValueError, match="adopted"):
        store.append(UNPARTITIONED_TABLE, make_df(spark, UNPARTITIONED_TABLE, [(2,)]))
    store.replace(
        UNPARTITIONED_TABLE, store.read(UNPARTITIONED_TABLE).selectExpr("id + 1 AS id")
    )
    assert (
        collect_sorted(store.read(UNPARTITIONED_TABLE)),
        collect_sorted(spark.read.parquet(external_path)),
    ) == ([(2,)], [(1,)])


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    path, *_ = scratch.materialize(spark.range(3)).inputFiles()
    assert spark.conf.get(scratch.CHECKPOINT_SETTING) in path


def test_staging_cleans_up_only_staged_files(spark):
    materialized_df = scratch.materialize(spark.range(3))
    with scratch.staging(spark) as stage:
        path, *_ = stage(spark.range(3)).inputFiles()
    assert (
        not Path(path.removeprefix("file://")).exists() and materialized_df.count() == 3
    )


def test_cluster_never_falls_back_to_local_dir(spark):
    sc = spark.sparkContext
    with (
        patch.object(type(spark.conf), "get", return_value=None),
        patch.object(sc, "getCheckpointDir", return_value=None),
    ):
        assert Path(scratch.get_shared_dir(spark)).is_dir()
        for master in ("yarn", "local-cluster[2,1,1024]"):
            with patch.object(sc, "master", master), pytest.raises(
                RuntimeError, match="spark.checkpoint.dir"
            ):
                scratch.get_shared_dir(spark)


def test_session_settings_are_restored(spark):
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.tunetable.unheardOf": "1"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.tunetable.unheardOf", None) is None


def test_opening_store_preserves_explicit_session_settings(spark, location):
    with session_settings(
        spark, {"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"}
    ):
        Store(spark, location)
        assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "false"
