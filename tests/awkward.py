"""Generate a small synthetic dataset of edge cases.

It covers hot keys, ties, duplicate rows, empty ids, ids that differ only in case, nulls in all nullable columns, NaN,
fractional seconds, boundary timestamps, and JSON in which any value may have the wrong type.
"""

import json
import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import make_arrow_table, utc
from tunetable.sources import schemas

EDGE_CASE_NAMES = [
    "Intro",
    "intro",
    "INTRO",
    "Élan",
    "élan",
    "Elan",
    "Z",
    "",
    " pad",
    "🎧 mix",
    "￮",
    "Жук",
    "x" * 501,
]

# Malformed JSON, and valid JSON with the wrong root type.
INVALID_JSON_BODIES = [
    "",
    "null",
    "7",
    '"text"',
    '{"id": "p1",}',
    "{'id': 'p1'}",
    '{"id": NaN}',
    "{} {}",
    "{}]",
    "{}, 1",
    "[{",
]

BOUNDARY_TIMESTAMPS = [
    utc("1969-12-31T23:59:59.5"),
    utc("2023-12-31T23:59:59"),
    utc("2024-01-01T00:00:00"),
    utc("2024-01-03T12:00:00"),
    utc("2024-01-08T00:00:00"),
    utc("2024-01-25T23:59:59"),
    utc("2024-01-26T12:00:00"),
    utc("2024-01-27T00:00:00"),
    utc("2024-02-02T12:00:00"),
]
OFFSET_SECONDS = [
    0,
    0,
    -1,
    1,
    0.25,
    600,
    600.5,
    1800,
    3600,
    5401,
    86400,
    6 * 86400,
    604800,
    604801,
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.artists = ["", "A1", *(f"a{n}" for n in range(22))]
        self.albums = [f"b{n}" for n in range(8)]
        self.tracks = ["t0", "", "T1", *(f"t{n}" for n in range(1, 48))]
        self.playlists = ["p0", "", "P1", *(f"p{n}" for n in range(1, 22))]

    def pick(self, *values):
        return self.random.choice(values)

    def link(self, ids: list[str]) -> str:
        """Return a skewed foreign key: the hot key a third of the time, and occasionally an unknown id."""
        return (
            ids[0]
            if self.random.random() < 1 / 3
            else self.pick(*ids, "unknown", "new1", "new2")
        )

    def mostly(self, default, *edge_cases):
        return self.pick(*edge_cases) if self.random.random() < 0.2 else default

    def time(self):
        return self.pick(*BOUNDARY_TIMESTAMPS) + timedelta(
            seconds=self.pick(*OFFSET_SECONDS)
        )

    def audit(self) -> tuple:
        return self.pick(
            None, utc("2022-05-01T00:00"), utc("2023-09-01T00:00")
        ), self.pick(None, self.time())

    def popularity(self):
        return self.pick(None, 0, 50, 50, 100, 101, -3)

    def unit(self):
        return self.mostly(
            Decimal(self.pick("0", "0.699", "0.7", "0.7", "0.25", "1", "1.2")), None
        )

    def memberships(self) -> list[tuple]:
        pairs = {
            (self.link(self.playlists), self.link(self.tracks)) for _ in range(220)
        }
        # Add exact duplicates, and a chain of near duplicates whose endpoints are dissimilar.
        pairs |= {(f"copy{n}", f"t{k}") for n in range(5) for k in range(1, 4)}
        pairs |= {
            (f"edit{n}", f"t{k}") for n in range(7) for k in range(2 * n, 2 * n + 6)
        }
        timestamps = [
            utc("2023-01-01T00:00"),
            utc("2023-10-31T23:59:59"),
            utc("2023-11-01T00:00"),
        ]
        return [
            (
                *pair,
                self.pick(*timestamps),
                self.pick(None, "u1"),
                self.pick(0, 1, 1, 7, -1),
                self.audit()[0],
            )
            for pair in sorted(pairs)
        ]

    def credits(self) -> list[tuple]:
        rows = [
            (self.link(self.tracks), self.link(self.artists[:16])) for _ in range(110)
        ]
        return rows + [
            (f"duet{n}", f"a{n + k}") for n in (13, 14, 15, 18) for k in (0, 1)
        ]

    def events(self) -> list[tuple]:
        energies = [0.0, -0.0, -1.0, float("nan"), 0.25, 0.5, 0.7, 0.9, 1.5]
        events = [
            (
                self.link(self.playlists[:8]),
                self.link(self.tracks[:6]),
                self.link(self.artists[:9]),
                self.time(),
                self.pick("add", "add", "add", "remove", "remove", "ADD", ""),
                self.pick(0, 50, 85, 86, 65535),
                self.pick(*energies),
            )
            for _ in range(700)
        ]
        events += events[:60] + [events[0]] * 80
        return [
            (*event, event[3] + timedelta(seconds=self.pick(-5, 0, 3600, 3601, 9e5)))
            for event in events
        ]

    def feed_row(self, line_id: int) -> tuple:
        timestamps = [
            "2024-02-30 10:00:00",
            "2024-02-03T10:00:00",
            "2106-01-01 00:00:00",
            "2105-12-31 23:59:59",
            "",
        ]
        return (
            line_id,
            *(
                self.mostly(self.link(ids), None, "")
                for ids in (self.playlists, self.tracks, self.artists)
            ),
            self.mostly(
                self.time().strftime("%Y-%m-%d %H:%M:%S"),
                None,
                "2024-02-03 24:00:00",
                *timestamps,
            ),
            self.mostly(self.pick("add", "remove"), None, "Add", "add ", ""),
            self.mostly(
                "50",
                None,
                "007",
                "65535",
                "65536",
                "-1",
                "+1",
                "5\n",
                "5.0",
                "٥",
                "9" * 30,
                "0" * 30,
            ),
            self.mostly(
                "0.5",
                None,
                "7.5e-1",
                "+.5",
                "5.",
                "1e60",
                "1e-60",
                "NaN",
                "Infinity",
                "1f",
                " 1",
                "",
                ".",
            ),
            utc("2024-02-03T00:00") + timedelta(hours=line_id),
        )

    def request(self, request_id: int) -> tuple:
        op, ids = self.pick(
            *[("playlist_tracks", self.playlists), ("add_track", self.playlists)] * 6,
            ("find_artist", self.artists),
            ("find_album", self.albums),
            ("find_track", self.tracks),
            ("find_features", self.tracks),
            ("find_playlist", self.playlists),
            self.pick(
                ("delete_playlist", self.playlists), ("delete_track", self.tracks)
            ),
            self.pick(("delete_album", self.albums), ("DELETE_ALBUM", self.albums)),
        )
        return (
            request_id,
            op,
            self.mostly(self.link(ids), None, "", " p1"),
            self.pick(
                None,
                "0",
                "1",
                ".25",
                " 0.7 ",
                "0.6995",
                "0.7000001",
                "1.0001",
                "-0.1",
                "",
                "NaN",
                "high",
            ),
            self.mostly(self.link(self.tracks), None),
            self.pick(0, 3, 9, None, -1),
            self.pick(None, "u2", "u" * 255, "u" * 256),
            self.pick(None, self.time()),
        )

    def json_object(self, ids: list[str], **fields):
        fields["id"] = self.mostly(self.link(ids), None, "", 17, "i" * 256)
        return self.mostly(
            {
                name: value
                for name, value in fields.items()
                if self.random.random() < 0.95
            },
            None,
            5,
            [],
        )

    def json_list(self, make_item, max_items: int):
        return self.mostly(
            [make_item() for _ in range(self.random.randint(0, max_items))],
            None,
            "none",
            {},
        )

    def json_name(self):
        return self.mostly(
            self.pick("One", " Two\t", "🎧" * 500),
            None,
            "",
            "﻿  ",
            1999,
            True,
            "x" * 501,
        )

    def json_popularity(self):
        return self.mostly(
            self.pick(0, 70, "85", 85.0), None, "", "high", 101, -1, 1.5, False
        )

    def json_artist(self):
        followers = self.mostly(
            {"total": self.mostly(self.pick(0, 2**63 - 1, "12"), None, -1, 2**63)},
            None,
            3,
        )
        return self.json_object(
            self.artists[::-1],
            name=self.json_name(),
            popularity=self.json_popularity(),
            followers=followers,
        )

    def json_item(self):
        invalid_dates = ["", "2023-02-29", "0999", "2012-1"]
        album = self.json_object(
            self.albums,
            name=self.json_name(),
            release_date=self.mostly(
                self.pick("2012-10-22", "2012-10", 1000, None), *invalid_dates
            ),
            album_type=self.mostly(self.pick("single", "", None), "ep", "Album"),
            artists=self.json_list(self.json_artist, 2),
        )
        track = self.json_object(
            self.tracks,
            name=self.json_name(),
            duration_ms=self.mostly(
                self.pick(1, "2e5", 2**32 - 1), None, "", 0, 2**32, "3:20"
            ),
            explicit=self.mostly(self.pick(True, False, None, ""), "unknown", 1),
            popularity=self.json_popularity(),
            artists=self.json_list(self.json_artist, 3),
            album=album,
        )
        timestamps = [
            "2023-09-01T12:00:00Z",
            "2023-09-01T12:00:00.9+02:00",
            "2023-09-01T12:00:00",
            "2023-09-01",
        ]
        added_at = self.pick(
            *timestamps, 1681136541750, -1500, "2023-02-30T00:00:00Z", "junk", "", None
        )
        added_by = self.mostly(
            {"id": self.mostly("u3", None, "", "u" * 256)}, None, "u3"
        )
        return self.mostly(
            {"added_at": added_at, "added_by": added_by, "track": track}, None, "item"
        )

    def json_playlist(self):
        return self.json_object(
            self.playlists,
            name=self.json_name(),
            owner=self.mostly(
                {"id": self.pick("o1", "", None)}, None, {"id": "o" * 256}
            ),
            snapshot_id=self.pick("s1", "s2", None),
            tracks={"items": self.json_list(self.json_item, 14)},
        )

    def json_features(self):
        def random_feature_value():
            return self.mostly(
                self.pick(0, 0.6545, "0.5", 1.0004, 6e-05, None), 1.0005, -0.0004, "n/a"
            )

        return self.json_object(
            self.tracks,
            danceability=random_feature_value(),
            energy=random_feature_value(),
            valence=random_feature_value(),
            tempo=self.mostly(self.pick(120, "95.9775", None), 0, 999.9995, 0.0004, ""),
            key=self.mostly(self.pick(-1, "11", 0), 12, 2.5),
            mode=self.mostly(self.pick(0, 1, None), 2, True),
        )

    def tables(self) -> dict[schemas.Table, list[tuple]]:
        playlist_payloads = [
            self.pick(
                self.json_playlist(),
                {"playlists": self.json_list(self.json_playlist, 4)},
            )
            for _ in range(70)
        ]
        feature_lists = [self.json_list(self.json_features, 9) for _ in range(40)]
        feature_payloads = [
            self.pick(entries, {"audio_features": entries}) for entries in feature_lists
        ]

        def make_file_rows(payloads: list, run_step: int) -> list[tuple]:
            bodies = [
                json.dumps(payload, indent=self.pick(None, 1)) for payload in payloads
            ]
            return [
                (run * run_step, f"{run}.json", body)
                for run, body in enumerate([*bodies, *INVALID_JSON_BODIES, *bodies[:3]])
            ]

        def make_entity_rows(ids: list[str], make_values) -> list[tuple]:
            return [
                (entity_id, self.pick(*EDGE_CASE_NAMES), *make_values(), *self.audit())
                for entity_id in ids
            ]

        def make_track_values() -> tuple:
            duration = self.pick(
                0, 1999, 2001, 4001, 4002, 200_000, 202_000, 202_001, 2**32
            )
            return (
                duration,
                self.pick(True, False, None),
                self.popularity(),
                self.mostly(self.link(self.albums), None),
            )

        def make_audio_features() -> tuple:
            tempo = self.mostly(Decimal(self.pick("0", "120", "999.999")), None)
            return (
                self.unit(),
                self.unit(),
                tempo,
                self.pick(None, -1, 12),
                self.pick(None, 0, 2),
                self.unit(),
            )

        return {
            schemas.ARTISTS: make_entity_rows(
                self.artists, lambda: (self.popularity(), self.pick(None, -1, 5, 2**40))
            ),
            schemas.ALBUMS: make_entity_rows(
                self.albums,
                lambda: (self.pick(None, date(1999, 1, 1)), self.pick("album", "")),
            ),
            schemas.TRACKS: make_entity_rows(self.tracks, make_track_values),
            schemas.PLAYLISTS: make_entity_rows(
                self.playlists,
                lambda: (self.pick(None, "o1", "o2"), self.pick(None, "s1")),
            ),
            schemas.PLAYLIST_TRACKS: self.memberships(),
            schemas.AUDIO_FEATURES: [
                (track_id, *make_audio_features(), *self.audit())
                for track_id in [*self.tracks[:40], "unknown"]
            ],
            schemas.TRACK_ARTISTS: self.credits(),
            schemas.EVENTS: self.events(),
            schemas.EVENT_FEED: [self.feed_row(line_id) for line_id in range(400)],
            schemas.CATALOG_REQUESTS: [
                self.request(request_id) for request_id in range(300)
            ],
            schemas.PLAYLIST_FILES: make_file_rows(playlist_payloads, 1),
            schemas.FEATURE_FILES: make_file_rows(feature_payloads, 2),
        }


def write_edge_case_tables(output_dir: Path, seed: int = 1, empty: bool = False) -> str:
    """Write all twelve tables as Parquet and return the directory path. If `empty` is set, write only the schemas."""
    for table, rows in _EdgeCaseGenerator(seed).tables().items():
        pq.write_table(
            make_arrow_table(table, [] if empty else rows),
            output_dir / f"{table.name}.parquet",
        )
    return str(output_dir)
