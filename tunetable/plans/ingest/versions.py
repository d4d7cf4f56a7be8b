"""SCD Type 2 history of each artist's and track's name, popularity and followers, which upserts otherwise overwrite."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetable.operators.joins import union_all
from tunetable.operators.ordering import prepare_ordered_groups
from tunetable.operators.validation import get_accepted_records
from tunetable.plans.ingest.load import check_exports
from tunetable.plans.ingest.records import Exports
from tunetable.sources.schemas import ARTISTS, TRACKS, Table
from tunetable.sources.scratch import staging
from tunetable.sources.store import Store
from tunetable.sources.tables import Catalog

_TRACKED_COLUMNS = {"name": "string", "popularity": "int", "followers": "bigint"}

HISTORY = Table(
    "popularity_history",
    {
        "kind": "string",
        "id": "string",
        "version": "int",
        **_TRACKED_COLUMNS,
        "from_run_id": "bigint",
        "to_run_id": "bigint",
        "popularity_change": "bigint",
    },
    key=("kind", "id", "version"),
)

_TABLES_BY_KIND = {"artist": ARTISTS, "track": TRACKS}
_ENTITY_KEY = ["kind", "id"]


def _detect_version_changes(records: DataFrame) -> DataFrame:
    """Return records that differ from the previous one, numbered by `version`. Stored rows (no `run_id`) sort first."""
    states = records.select(
        *_ENTITY_KEY, "run_id", F.struct(*_TRACKED_COLUMNS).alias("state")
    )
    has_changed = ~F.col("state").eqNullSafe(F.col("before"))
    with_previous = prepare_ordered_groups(states, _ENTITY_KEY, ["run_id"]).previous(
        "before", "state"
    )
    versions = with_previous.running_sum(
        "version", has_changed.cast("int")
    ).rows.filter(has_changed)
    return versions.selectExpr(
        *_ENTITY_KEY,
        "int(version) AS version",
        "state.*",
        "run_id AS from_run_id",
        "bigint(state.popularity) - before.popularity AS popularity_change",
    )


def write_history(store: Store, catalog: Catalog, exports: Exports) -> DataFrame:
    """Publish and return `HISTORY`, built from the stored rows and each accepted record that changes a tracked column.

    A version is valid from its `from_run_id` (null for stored rows) until its `to_run_id` (null if current).
    """
    with (
        store.publishing(),
        staging(store.spark) as stage,
        check_exports(exports, catalog, _TABLES_BY_KIND.values()) as submission,
    ):
        records = union_all(
            df.withColumn("kind", F.lit(kind)).drop("raw")
            for kind, table in _TABLES_BY_KIND.items()
            for df in (
                catalog.read(table),
                get_accepted_records(submission.checked[table]),
            )
        )
        versions = stage(_detect_version_changes(records))
        version_ends = versions.selectExpr(
            *_ENTITY_KEY, "version - 1 AS version", "from_run_id AS to_run_id"
        )
        store.replace(HISTORY, versions.join(version_ends, list(HISTORY.key), "left"))
    return store.read(HISTORY)
