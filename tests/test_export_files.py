"""Tests that an export writes the JSON bodies it returns and shuffles their contents only once."""

import random

from tests.support import make_catalog, shuffled, collect_sorted
from tunetable.plans.catalog import export
from tunetable.plans.defaults import create_store
from tunetable.session import session_settings
from tunetable.sources.schemas import FEATURE_FILES, PLAYLIST_FILES


def test_bodies_are_numbered_in_id_order_without_extra_shuffle(spark, tmp_path):
    # Use long, random synthetic user IDs so that they dominate the shuffle size and do not compress.
    rng = random.Random(1)
    memberships = [
        (f"p{n:02}", f"t{pos}", None, rng.randbytes(1000).hex(), pos)
        for n in range(50)
        for pos in range(9)
    ]
    catalog = make_catalog(
        spark,
        playlists=[(f"p{n:02}", "Mix") for n in reversed(range(51))],
        tracks=[(f"t{pos}", "Song") for pos in range(9)],
        playlist_tracks=memberships,
    )
    output = create_store(spark, "export")
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), shuffled(spark, tmp_path) as shuffle_metrics:
        bodies = export.export(catalog, output)
    # Each membership row is shuffled by track and then by playlist.
    assert (
        0
        < shuffle_metrics["bytes"]
        < 2.5 * sum(len(added_by) for _, _, _, added_by, _ in memberships)
    )

    assert collect_sorted(bodies) == collect_sorted(
        export.build_playlist_bodies(catalog)
    )
    file_specs = [
        (PLAYLIST_FILES, "playlist", "playlist_body"),
        (FEATURE_FILES, "features", "feature_body"),
    ]
    for table, stem, body_column in file_specs:
        numbered_bodies = enumerate(
            collect_sorted(bodies, "playlist_id", body_column), 1
        )
        assert collect_sorted(output.read(table)) == [
            (run_id, f"{stem}-{run_id}.json", body)
            for run_id, (_, body) in numbered_bodies
        ]
