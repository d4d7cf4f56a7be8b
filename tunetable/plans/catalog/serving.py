"""Process a batch of read, add and delete requests with the same results as running them in `request_id` order.

No request recreates a deleted entity, so each row has a single validity interval of request ids: `since` is the
request that inserts it and `until` is the request that deletes it. A null bound is open-ended. A row is visible to a
request if its interval contains the request's id.
"""

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetable.operators.joins import lookup, union_all
from tunetable.operators.ordering import prepare_ordered_groups
from tunetable.operators.upsert import changes
from tunetable.operators.validation import (
    get_accepted_records,
    validate_foreign_keys,
    validate_values,
    get_rejected_records,
    set_aside,
)
from tunetable.plans.catalog.lookups import (
    FIND_OPS,
    parse_playlist_requests,
    filter_requests_by_op,
)
from tunetable.plans.catalog.maintenance import (
    REJECTED_REQUESTS,
    extract_additions,
    fill_added_at,
)
from tunetable.plans.catalog.playlists import passes_energy_threshold
from tunetable.plans.catalog.tracks import with_features
from tunetable.session import run_concurrently
from tunetable.sources.schemas import (
    ALBUMS,
    AUDIO_FEATURES,
    PLAYLIST_TRACKS,
    PLAYLISTS,
    TRACK_ARTISTS,
    TRACKS,
    Table,
)
from tunetable.sources.scratch import staging
from tunetable.sources.store import Store
from tunetable.sources.tables import Catalog

OUTCOMES = Table(
    "request_outcomes",
    {
        "request_id": "bigint",
        "op": "string",
        "outcome": "string",
        "row_count": "bigint",
    },
    key=("request_id",),
)

DELETE_OPS = {
    "delete_playlist": PLAYLISTS,
    "delete_track": TRACKS,
    "delete_album": ALBUMS,
}

_ROW_VISIBLE_CONDITION = "is_stored IS NOT NULL AND (until < request_id) IS NOT TRUE"


class _RequestBacklog:
    """Pending requests and the initial catalog state. Shared intermediate results are materialized with `stage`."""

    def __init__(
        self,
        catalog: Catalog,
        requests: DataFrame,
        as_of: datetime,
        stage: Callable[[DataFrame], DataFrame],
    ):
        self.catalog = catalog
        self.requests = requests
        self.as_of = as_of
        self.stage = stage
        staging_tasks = [partial(stage, self._first_deletions(op)) for op in DELETE_OPS]
        self.deletions = dict(
            zip(
                DELETE_OPS.values(),
                run_concurrently(requests.sparkSession, staging_tasks),
            )
        )
        self.additions = stage(self._checked_additions())
        self.memberships = stage(self._membership_spans())

    def _first_deletions(self, op: str) -> DataFrame:
        by_target = filter_requests_by_op(self.requests, op).groupBy(
            F.col("target_id").alias("id")
        )
        return by_target.agg(F.min("request_id").alias("until")).join(
            self.catalog.read(DELETE_OPS[op]), "id", "left_semi"
        )

    def _spans(self, table: Table) -> DataFrame:
        """Return `id`, `is_stored` and `until` for each stored row of a table with a single-column key."""
        ids = self.catalog.read(table).selectExpr(
            f"{table.key[0]} AS id", "true AS is_stored"
        )
        deletions = self.deletions.get(TRACKS if table is AUDIO_FEATURES else table)
        if deletions is None:
            return ids.withColumn("until", F.lit(None).cast("bigint"))
        return ids.join(deletions, "id", "left")

    def _checked_additions(self) -> DataFrame:
        # Reverse the request order so a parent's deletion acts as an insert: only earlier requests see the parent.
        parents = {
            column: self._spans(parent).selectExpr(
                "id", f"~coalesce(until, {2**63 - 1}) AS backwards"
            )
            for column, parent in PLAYLIST_TRACKS.links.items()
        }
        additions = fill_added_at(
            extract_additions(self.requests), self.as_of
        ).withColumn("backwards", F.bitwise_not("request_id"))
        return validate_foreign_keys(
            validate_values(PLAYLIST_TRACKS, additions), parents, "backwards"
        )

    def _membership_spans(self) -> DataFrame:
        key_cols = list(PLAYLIST_TRACKS.key)
        existing = self.catalog.playlist_tracks
        added = (
            get_accepted_records(self.additions)
            .groupBy(*key_cols)
            .agg(F.min("request_id").alias("since"))
        )
        intervals = union_all(
            [existing.select(*key_cols), added.join(existing, key_cols, "left_anti")]
        )
        for column, parent in PLAYLIST_TRACKS.links.items():
            intervals = intervals.join(
                self.deletions[parent].toDF(column, f"{column}_until"), column, "left"
            )
        return intervals.selectExpr(
            *key_cols, "since", "least(playlist_id_until, track_id_until) AS until"
        )

    def _finds(self) -> list[DataFrame]:
        return [
            lookup(
                filter_requests_by_op(self.requests, op).withColumnRenamed(
                    "target_id", "id"
                ),
                self._spans(table),
                "id",
            )
            .filter(_ROW_VISIBLE_CONDITION)
            .selectExpr("request_id", "'ok' AS outcome", "1L AS row_count")
            for op, (table, _) in FIND_OPS.items()
        ]

    def _additions(self) -> DataFrame:
        inserts = self.memberships.selectExpr(
            "since AS request_id", "'inserted' AS change"
        ).dropna()
        return self.additions.join(inserts, "request_id", "left").selectExpr(
            "request_id",
            "if(problem IS NULL, coalesce(change, 'updated'), 'rejected') AS outcome",
            "if(problem IS NULL, 1L, NULL) AS row_count",
        )

    def _deletions(self) -> DataFrame:
        tracks = self.catalog.tracks.join(
            self.deletions[TRACKS].toDF("id", "gone"), "id", "left"
        )
        deleted_album_tracks = tracks.join(
            self.deletions[ALBUMS].toDF("album_id", "until"), "album_id"
        )
        detached = deleted_album_tracks.filter("(gone < until) IS NOT TRUE")
        row_counts = [
            df.selectExpr("until", "1 AS rows").dropna()
            for df in (self.memberships, detached)
        ]
        row_counts += [
            df.selectExpr("until", "0 AS rows") for df in self.deletions.values()
        ]
        by_request = union_all(row_counts).groupBy(F.col("until").alias("request_id"))
        return by_request.agg(
            F.lit("deleted").alias("outcome"), F.sum("rows").alias("row_count")
        )

    def _track_counts(self) -> DataFrame:
        """Count tracks as of each request, using a running sum of inserts and deletes per playlist and threshold."""
        playlists = self._spans(PLAYLISTS).withColumnRenamed("id", "playlist_id")
        playlist_requests = lookup(
            parse_playlist_requests(self.requests), playlists, "playlist_id", "left"
        ).selectExpr(
            "request_id",
            "playlist_id",
            "threshold",
            f"coalesce(refusal, if({_ROW_VISIBLE_CONDITION}, 'ok', 'not_found')) AS outcome",
        )
        group_cols = ["playlist_id", "threshold"]
        valid_requests = playlist_requests.filter("outcome = 'ok'")
        track_energy = with_features(self.catalog.tracks, self.catalog).selectExpr(
            "id AS track_id", "energy"
        )
        memberships = lookup(self.memberships, track_energy, "track_id")
        deltas = (
            memberships.selectExpr(
                "playlist_id",
                "energy",
                "stack(2, since, 1, until, -1) AS (request_id, step)",
            )
            .filter("step = 1 OR request_id IS NOT NULL")
            .groupBy("playlist_id", "energy", "request_id")
            .agg(F.sum("step").alias("step"))
        )
        matching_deltas = lookup(
            deltas, valid_requests.select(*group_cols).distinct(), "playlist_id"
        )
        matching_deltas = matching_deltas.filter(
            passes_energy_threshold(F.col("energy"), F.col("threshold"))
        )
        timeline = union_all(
            [
                valid_requests,
                matching_deltas.groupBy(*group_cols, "request_id").agg(
                    F.sum("step").alias("step")
                ),
            ]
        )
        ordered_groups = prepare_ordered_groups(
            self.stage(timeline.fillna(0, ["step"])), group_cols, ["request_id"]
        )
        running_counts = ordered_groups.running_sum("row_count", F.col("step"))
        results = union_all(
            [
                running_counts.rows.filter("outcome = 'ok'"),
                playlist_requests.filter("outcome != 'ok'"),
            ]
        )
        return results.select("request_id", "outcome", "row_count")

    def outcomes(self) -> DataFrame:
        """Return one `OUTCOMES` row per request."""
        results = union_all(
            [*self._finds(), self._additions(), self._deletions(), self._track_counts()]
        )
        default_outcome = F.when(
            F.col("op").isin(*FIND_OPS, *DELETE_OPS), "not_found"
        ).otherwise("unknown_op")
        request_results = self.requests.join(results, "request_id", "left")
        return request_results.withColumn(
            "outcome", F.coalesce("outcome", default_outcome)
        )

    def patches(self) -> Mapping[Table, DataFrame]:
        """Return the net upserts and deletes for each table across all requests."""

        def build_patch(
            table: Table, deleted_keys: DataFrame, changed_rows: DataFrame | None = None
        ) -> DataFrame:
            tombstones = (
                deleted_keys.toDF(*table.key)
                .distinct()
                .withColumn("deleted", F.lit(True))
            )
            upserts = (
                self.catalog.read(table).filter("false")
                if changed_rows is None
                else changed_rows
            )
            return union_all(
                [
                    upserts.join(tombstones, list(table.key), "left_anti").withColumn(
                        "deleted", F.lit(False)
                    ),
                    tombstones,
                ]
            )

        deleted_ids = {table: df.select("id") for table, df in self.deletions.items()}
        detached = self.catalog.tracks.join(
            deleted_ids[ALBUMS].toDF("album_id"), "album_id", "left_semi"
        )
        deleted_credits = self.catalog.track_artists.join(
            deleted_ids[TRACKS].toDF("track_id"), "track_id", "left_semi"
        )
        additions = get_accepted_records(self.additions)
        upserted_memberships = changes(
            PLAYLIST_TRACKS,
            self.catalog.playlist_tracks,
            additions,
            "request_id",
            self.as_of,
        )
        deleted_memberships = self.memberships.dropna(subset="until").select(
            *PLAYLIST_TRACKS.key
        )
        return {
            PLAYLISTS: build_patch(PLAYLISTS, deleted_ids[PLAYLISTS]),
            ALBUMS: build_patch(ALBUMS, deleted_ids[ALBUMS]),
            TRACKS: build_patch(
                TRACKS,
                deleted_ids[TRACKS],
                detached.withColumn("album_id", F.lit(None).cast("string")),
            ),
            AUDIO_FEATURES: build_patch(AUDIO_FEATURES, deleted_ids[TRACKS]),
            TRACK_ARTISTS: build_patch(TRACK_ARTISTS, deleted_credits),
            PLAYLIST_TRACKS: build_patch(
                PLAYLIST_TRACKS, deleted_memberships, upserted_memberships
            ),
        }


def serve(store: Store, requests: DataFrame, as_of: datetime) -> DataFrame:
    """Process requests that have no stored outcome yet. Each request sees the changes made by earlier ones.

    Table changes, rejected additions and outcomes are published atomically, so an interrupted run commits
    nothing.

    Returns:
        Each request's `outcome` and `row_count`: the number of rows found or added or, for a deletion, the number of
        memberships removed or tracks detached from an album.
    """
    with store.publishing(), staging(store.spark) as stage:
        pending_requests = stage(
            requests.join(store.read(OUTCOMES), "request_id", "left_anti")
        )
        backlog = _RequestBacklog(store.catalog, pending_requests, as_of, stage)
        rejects = get_rejected_records(backlog.additions).withColumn(
            "table_name", F.lit(PLAYLIST_TRACKS.name)
        )
        writes = [
            partial(store.patch, table, patch)
            for table, patch in backlog.patches().items()
        ]
        writes.append(partial(store.append, OUTCOMES, backlog.outcomes()))
        writes.append(
            partial(set_aside, store, REJECTED_REQUESTS, rejects, "request_id")
        )
        run_concurrently(store.spark, writes)
    return store.read(OUTCOMES).join(requests, "request_id", "left_semi")
