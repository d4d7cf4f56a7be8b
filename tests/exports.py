"""Builders for export documents. All names and ids are synthetic."""

import json

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df
from tunetable.sources.schemas import PLAYLIST_FILES


def make_artist(artist_id: str, **fields) -> dict:
    return {"id": artist_id, "name": f"Artist {artist_id}", **fields}


def make_album(album_id: str, **fields) -> dict:
    return {"id": album_id, "name": f"Album {album_id}", **fields}


def make_playlist_item(
    track_id: str,
    added_by: str | None = None,
    added_at: object = "2023-09-01T12:00:00Z",
    **track_fields,
) -> dict:
    """Build a playlist item. Extra keyword arguments become fields of its track."""
    track = {
        "id": track_id,
        "name": f"Track {track_id}",
        "duration_ms": 200_000,
        **track_fields,
    }
    return {"added_at": added_at, "added_by": {"id": added_by}, "track": track}


def playlist(playlist_id: str | None, *items: dict | None, **fields) -> dict:
    return {
        "id": playlist_id,
        "name": f"Playlist {playlist_id}",
        "tracks": {"items": list(items)},
        **fields,
    }


def make_export_df(spark: SparkSession, *documents: object) -> DataFrame:
    """Build one export row per document, numbering runs from 0. Strings are used verbatim as file bodies."""
    bodies = [
        document if isinstance(document, str) else json.dumps(document)
        for document in documents
    ]
    return make_df(
        spark,
        PLAYLIST_FILES,
        [(run, f"{run}.json", body) for run, body in enumerate(bodies)],
    )


# A valid playlist of three tracks, each with its own artist and album, and the tracks' audio features.
SAMPLE_PLAYLIST = playlist(
    "p1",
    *[
        make_playlist_item(
            f"t{n}",
            "u1",
            popularity=popularity,
            artists=[make_artist(f"ar{n}")],
            album=make_album(f"al{n}"),
        )
        for n, popularity in [(1, 85), (2, 90), (3, 95)]
    ],
)
SAMPLE_AUDIO_FEATURES = [
    {
        "id": "t1",
        "danceability": 0.757,
        "energy": 0.298,
        "valence": 0.334,
        "tempo": 144.041,
        "key": 1,
        "mode": 0,
    },
    {
        "id": "t2",
        "danceability": 0.825,
        "energy": 0.652,
        "valence": 0.931,
        "tempo": 95.977,
        "key": 1,
        "mode": 1,
    },
    {
        "id": "t3",
        "danceability": 0.514,
        "energy": 0.730,
        "valence": 0.330,
        "tempo": 171.005,
        "key": 1,
        "mode": 1,
    },
]
