"""Tests for jobs that modify stored tables: final state, failure recovery and idempotency."""

import json
import random
import re
from decimal import Decimal

import pytest

from tests.exports import make_artist, make_export_df, make_playlist_item, playlist
from tests.support import (
    assert_matches_sql,
    read_catalog_rows,
    make_df,
    records,
    stopping_before_publish,
    collect_sorted,
    utc,
)
from tunetable.plans.catalog import export, quality, repair, serving
from tunetable.plans.catalog.lookups import FIND_OPS
from tunetable.plans.defaults import (
    AS_OF,
    create_store,
    create_working_catalog,
    create_working_log,
)
from tunetable.plans.events import rollup, sql, upkeep
from tunetable.plans.ingest.load import ingest
from tunetable.plans.ingest.sync import sync
from tunetable.sources.readers import read_table
from tunetable.sources.schemas import (
    ARTISTS,
    CATALOG_REQUESTS,
    CATALOG_TABLES,
    EVENT_FEED,
    EVENT_LOG,
    FEATURE_FILES,
    PLAYLIST_FILES,
    TRACKS,
)
from tunetable.sources.store import Store


class InMemoryCatalog:
    """In-memory reference implementation of the catalog that processes requests sequentially."""

    def __init__(self, store: Store):
        self.tables = {
            table.name: records(store.read(table)) for table in CATALOG_TABLES
        }

    def having(self, table: str, column: str, value: str | None) -> list[dict]:
        return [row for row in self.tables[table] if row[column] == value]

    def remove(self, table: str, column: str, value: str) -> int:
        removed_count = len(self.having(table, column, value))
        self.tables[table] = [row for row in self.tables[table] if row[column] != value]
        return removed_count

    def count_tracks(self, playlist_id: str | None, energy_min: str | None) -> tuple:
        energy_min = "0" if energy_min is None else energy_min.strip(" ")
        if not playlist_id:
            return "missing_id", None
        if not re.fullmatch(r"\d*\.?\d+", energy_min) or Decimal(energy_min) > 1:
            return "bad_threshold", None
        if not self.having("playlists", "id", playlist_id):
            return "not_found", None
        track_ids = {
            row["track_id"]
            for row in self.having("playlist_tracks", "playlist_id", playlist_id)
        }
        rows_with_energy = [
            row for row in self.tables["audio_features"] if row["energy"] is not None
        ]
        low_energy_ids = {
            row["track_id"]
            for row in rows_with_energy
            if row["energy"] < Decimal(energy_min)
        }
        return "ok", len(
            track_ids & {row["id"] for row in self.tables["tracks"]} - low_energy_ids
        )

    def add(self, request: dict) -> tuple:
        parent_keys = {"playlists": request["target_id"], "tracks": request["track_id"]}
        parents_exist = all(
            self.having(table, "id", key) for table, key in parent_keys.items()
        )
        if (
            not parents_exist
            or request["position"] is None
            or request["position"] < 0
            or len(request["added_by"] or "") > 255
        ):
            return "rejected", None
        values = {"playlist_id": request["target_id"], "track_id": request["track_id"]}
        existing_rows = [
            row
            for row in self.tables["playlist_tracks"]
            if values.items() <= row.items()
        ]
        values |= {name: request[name] for name in ("added_by", "position")}
        values["added_at"] = request["added_at"] or AS_OF
        if existing_rows:
            existing_rows[0] |= values
            return "updated", 1
        self.tables["playlist_tracks"].append(values | {"created_at": AS_OF})
        return "inserted", 1

    def serve(self, request: dict) -> tuple:
        op = request["op"]
        target_id = request["target_id"]
        if op in FIND_OPS:
            table, _ = FIND_OPS[op]
            return (
                ("ok", 1)
                if self.having(table.name, table.key[0], target_id)
                else ("not_found", None)
            )
        if op in ("playlist_tracks", "add_track"):
            return (
                self.add(request)
                if op == "add_track"
                else self.count_tracks(target_id, request["energy_min"])
            )
        if op not in serving.DELETE_OPS:
            return "unknown_op", None
        entity_type = op.removeprefix("delete_")
        if not self.remove(f"{entity_type}s", "id", target_id):
            return "not_found", None
        if entity_type == "album":
            return "deleted", len(
                [
                    row.update(album_id=None)
                    for row in self.having("tracks", "album_id", target_id)
                ]
            )
        for child_table in (
            ("audio_features", "track_artists") if entity_type == "track" else ()
        ):
            self.remove(child_table, "track_id", target_id)
        return "deleted", self.remove("playlist_tracks", f"{entity_type}_id", target_id)


def test_request_backlog_matches_sequential_processing_after_interruption_and_retry(
    spark, awkward_dir
):
    rows = records(read_table(spark, awkward_dir, CATALOG_REQUESTS)) * 3
    random.Random(1).shuffle(rows)
    rows = [row | {"request_id": request_id} for request_id, row in enumerate(rows, -5)]
    store = create_working_catalog(spark, awkward_dir)
    requests = make_df(spark, CATALOG_REQUESTS, rows)
    model = InMemoryCatalog(store)
    expected = [(row["request_id"], row["op"], *model.serve(row)) for row in rows]

    serving.serve(store, requests.filter("request_id < 60"), AS_OF)
    with stopping_before_publish():
        serving.serve(store, requests, AS_OF)
    assert collect_sorted(serving.serve(store, requests, AS_OF)) == expected
    assert read_catalog_rows(spark, store.location) == {
        table.name: collect_sorted(make_df(spark, table, model.tables[table.name]))
        for table in CATALOG_TABLES
    }
    rejected_df = store.read(serving.REJECTED_REQUESTS)
    assert collect_sorted(rejected_df, "request_id") == [
        row[:1] for row in expected if row[2] == "rejected"
    ]


def test_repair_fixes_audit_violations_and_is_idempotent(spark, awkward_dir):
    store = create_working_catalog(spark, awkward_dir)
    repairs = collect_sorted(repair.repair(store))
    assert (
        quality.audit(store.catalog).filter("violations > 0").isEmpty()
        and quality.find_orphans(store.catalog).isEmpty()
    )
    assert (
        repair.repair(store).isEmpty()
        and collect_sorted(store.read(repair.REPAIR_QUARANTINE)) == repairs != []
    )


def test_export_round_trips_through_ingest(spark, small_dir, location):
    source = create_working_catalog(spark, small_dir)
    output = create_store(spark, "export")
    repair.repair(source)
    for table in (ARTISTS, TRACKS):
        # Fill nulls with the same defaults that ingest applies.
        source.replace(table, source.read(table).fillna(0).fillna(False))
    bodies = records(export.export(source.catalog, output))
    target = Store(spark, location)
    ingest(
        target,
        output.read(PLAYLIST_FILES),
        output.read(FEATURE_FILES),
        AS_OF,
        strict=True,
    )
    round_trip_bodies = records(export.build_playlist_bodies(target.catalog))
    assert sorted(map(str, round_trip_bodies)) == sorted(map(str, bodies))

    source_rows = collect_sorted(
        source.catalog.playlist_tracks,
        "playlist_id",
        "position",
        "added_at",
        "track_id",
        "added_by",
    )
    exported_rows = [
        (
            row["playlist_id"],
            utc(entry["added_at"]),
            entry["track"]["id"],
            entry["added_by"].get("id"),
        )
        for row in sorted(bodies, key=lambda row: row["playlist_id"])
        for entry in json.loads(row["playlist_body"])["tracks"]["items"]
    ]
    assert exported_rows == [(key, *rest) for key, _, *rest in source_rows]
    assert sum(row["item_count"] for row in bodies) == len(source_rows)
    for table in CATALOG_TABLES:
        columns = [name for name in (*table.key, *table.values) if name != "position"]
        assert (
            set()
            < set(collect_sorted(target.read(table), *columns))
            <= set(collect_sorted(source.read(table), *columns))
        )


def test_nightly_charts_count_events_exactly_once_across_retries(
    spark, awkward_dir, location
):
    log_path = create_working_log(spark, awkward_dir).location
    feed = read_table(spark, awkward_dir, EVENT_FEED)
    upkeep.load_and_chart(
        feed.filter(feed.inserted_at < utc("2024-02-08T00:00")), log_path, location
    )
    rollup.compact(Store(spark, location))
    with stopping_before_publish(after=1):
        upkeep.load_and_chart(feed, log_path, location)
    for _ in range(2):
        assert_matches_sql(
            upkeep.load_and_chart(feed, log_path, location),
            awkward_dir,
            sql.WEEKLY_CHARTS,
        )
    assert_matches_sql(
        Store(spark, log_path).read(EVENT_LOG), awkward_dir, sql.LOG_WITH_FEED
    )


@pytest.mark.parametrize("shared", [False, True], ids=["two stores", "one store"])
def test_retrying_interrupted_purge_leaves_rollup_and_log_consistent(
    spark, awkward_dir, location, shared
):
    log_path = create_working_log(spark, awkward_dir).location
    store_paths = log_path, log_path if shared else location
    requests = read_table(spark, awkward_dir, CATALOG_REQUESTS)
    with stopping_before_publish(after=2):
        upkeep.purge(requests, *store_paths)
    assert_matches_sql(
        upkeep.purge(requests, *store_paths), awkward_dir, sql.PURGED_ARTIST_DAYS
    )
    rerun_totals = upkeep.purge(requests, *store_paths).selectExpr(
        "sum(purged_additions)", "sum(total_additions)"
    )
    assert collect_sorted(rerun_totals) == [
        (0, Store(spark, log_path).read(EVENT_LOG).filter("action = 'add'").count())
    ]


def test_sync_interrupted_after_catalog_commit_delivers_events_exactly_once(
    spark, tmp_path
):
    multi_artist_item = make_playlist_item(
        "a", artists=[make_artist("x"), make_artist("y")]
    )
    exports = make_export_df(
        spark,
        playlist("p", multi_artist_item, make_playlist_item("b")),
        playlist("p", make_playlist_item("c"), multi_artist_item),
        playlist("p", tracks=None),
    )
    catalog_path, log_path, rollup_path = store_paths = [
        str(tmp_path / name) for name in ("catalog", "log", "rollup")
    ]
    with stopping_before_publish(after=2):
        sync(exports, None, *store_paths, AS_OF)
    assert Store(spark, log_path).read(EVENT_LOG).isEmpty()
    for _ in range(2):
        sync(exports, None, *store_paths, AS_OF)
    assert collect_sorted(
        Store(spark, log_path).read(EVENT_LOG), "track_id", "artist_id", "action"
    ) == [
        ("a", "x", "add"),
        ("a", "y", "add"),
        ("b", "", "add"),
        ("b", "", "remove"),
        ("c", "", "add"),
    ]
    assert collect_sorted(
        Store(spark, catalog_path).catalog.playlist_tracks, "track_id", "position"
    ) == [("a", 1), ("c", 0)]
    additions = collect_sorted(
        Store(spark, rollup_path).read(rollup.ROLLUP), "artist_id", "total_additions"
    )
    assert additions == [("", 2), ("x", 1), ("y", 1)]
