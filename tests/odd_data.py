"""Generate a low-cardinality dataset that exercises every tie-breaking and null-handling rule.

All data is synthetic, and the malformed lines and documents are intentional.
"""

from __future__ import annotations

import base64
import json
import math
import random
from datetime import timedelta
from pathlib import Path

from songtide.schemas import FEATURES
from tests.builders import make_timestamp, day, append_input_rows, encode_payload

COMMUNITIES = ["Rock", "rock", "2007", "a b+c%20", "Ünï", "x=y:z"]
POSTS = [f"p{i}" for i in range(30)] + ["P1", "None", '"q"']
TRACKS = [f"t{i}" for i in range(36)] + ["T1"]
ARTISTS = [
    "Ana",
    "ANA ",
    "Bo  Li",
    "bo\tli",
    "Émile",
    "Kraft. X",
    "Dee, Jay",
    "😀",
    "～",
    " ",
    "",
]
NAMES = [
    "One",
    " one",
    "Ones",
    "Two of Us",
    "Två",
    '12" Mix',
    '"a ""b"""',
    "NA",
    "\\n",
    "",
    None,
]
TITLES = [
    *["{a} - {n}"] * 6,
    "[FRESH] {a} - {n}",
    "[ Fresh\t]{a} - {n} (Live) (2019)",
    "[FRESH - VIDEO] {a} - {n}",
    "[Discussion] {a} - {n}",
    "{a} ft. Bo - {n} [Rock] (1999)",
    "{a} -[{n}]",
    "{a} – {n}",
    "#{a}\r\n- {n}\n",
    "[{a} - {n}",
    "-",
    "",
]
DECIMALS = [
    "0.5",
    "1",
    "2.5",
    "-3.5",
    "1e3",
    "2.005E+5",
    "+.5",
    "7.",
    "1e300",
    "",
    "NaN",
]
INVALID_NUMBERS = [
    "1d",
    "nan",
    "Infinity",
    "1e999",
    " 1",
    "0x1p3",
    "1,5",
    "١",
    "-",
    "e5",
    "1_0",
]
MASTER_DAYS = [
    -90,
    -51,
    -50,
    -46,
    -36,
    -35,
    -34,
    -21,
    -20,
    -9,
    -8,
    -7,
    -6,
    -5,
    -1,
    0,
    1,
    12,
]
LANDED_DAYS = [-718, -48, -47, -46, -6, 0, 1, 2, 5]


def write_edge_case_data(data_dir: Path, seed: int = 1) -> str:
    """Generate all input tables and write them to `data_dir`."""
    generator = _EdgeCaseGenerator(seed)
    post_files = generator.files("posts", generator.post_fields)
    return append_input_rows(
        data_dir,
        post_master=generator.repeated([generator.snapshot() for _ in range(450)]),
        post_files=post_files,
        track_files=generator.files("tracks", generator.track_fields),
        hot_listings=generator.repeated([generator.listed() for _ in range(900)]),
        catalog_tracks=[generator.track(track_id) for track_id in TRACKS],
        audio_features=[
            generator.sound(track_id) for track_id in [*TRACKS[3:], "unknown"]
        ],
        run_configs=[
            (i, day(generator.choice([12, 14])), generator.config()) for i in range(40)
        ],
        task_messages=generator.repeated(
            [generator.message(i, post_files) for i in range(160)]
        ),
        search_responses=[generator.search(i) for i in range(150)],
        detail_responses=[generator.details(i) for i in range(25)],
        playlist_tracks=[
            (f"u{uri}", slot, generator.maybe(generator.choice(TRACKS)))
            for uri in range(2, 9)
            for slot in (1, 2, 3, 5, 8)
        ],
    )


class _EdgeCaseGenerator(random.Random):
    def maybe(self, value, null_rate=0.1):
        return None if self.random() < null_rate else value

    def repeated(self, rows):
        return rows + self.choices(rows, k=len(rows) // 8)

    def some(self, factory, max_count):
        return [factory() for _ in range(self.randint(0, max_count))]

    def song(self):
        if self.random() < 0.6:
            return self.choice(ARTISTS[:4]), self.choice(NAMES[:4])
        return self.choice(ARTISTS), self.choice(NAMES)

    def title(self):
        artist, name = self.song()
        return self.choice(TITLES).format(a=artist, n=name or "")

    def measure(self, special_values=()):
        return self.choice(
            [0.0, 0.25, 0.5, 0.5, 0.75, -3.5, 120.0] * 3 + [None, *special_values]
        )

    def document(self, value):
        text = json.dumps(
            value, ensure_ascii=self.random() < 0.5, indent=self.maybe(1, 0.7)
        )
        invalid_documents = [
            None,
            "",
            "null",
            f"[{text}]",
            text[:-1],
            text + " x",
            "<html>",
        ]
        return self.choice(invalid_documents) if self.random() < 0.2 else text

    def thinned(self, fields):
        return {
            key: self.maybe(value)
            for key, value in fields.items()
            if self.random() > 0.1
        }

    def snapshot(self):
        artist, name = self.song()
        flags = ("is_parsed", "is_found", "_meta_is_current", "_meta_is_original")
        return {
            "post_id": self.choice(POSTS) + self.choice(["", "", "a", "b", "c", "d"]),
            "subreddit": self.choice(COMMUNITIES),
            "title": self.choice([self.title(), '"x ""y"""', '""', '"a"b"', '""""']),
            "score": self.randint(-1, 4),
            "upvote_ratio": self.choice([0.5, 1.0]),
            "parsed_artist": self.maybe(artist),
            "parsed_track": name,
            "track_id": self.maybe(
                self.choice(TRACKS[: self.choice([3, 37])] + ["", "a,b"]), 0.2
            ),
            "track_name": self.choice(NAMES),
            "track_popularity": self.maybe(self.randint(0, 2)),
            "album_name": self.choice(NAMES),
            "artist_id": self.maybe(f"a{self.randrange(40)}"),
            "artist_name": self.maybe(self.choice(ARTISTS)),
            "supporting_artists": self.some(
                lambda: self.maybe(self.choice(ARTISTS)), 2
            ),
            **{feature: self.measure([math.nan, math.inf]) for feature in FEATURES},
            "track_duration_seconds": self.maybe(200, 0.5),
            "_meta_dt": day(self.choice(MASTER_DAYS)),
            **{flag: self.random() < 0.6 for flag in flags},
        }

    def listed(self):
        return {
            "post_id": self.choice([*POSTS, ""]),
            "sub": self.choice([*COMMUNITIES, "a/b"]),
            "fetched_at": make_timestamp(
                self.choice([8, 9, 12, 14]), *self.choice([(0, 0), (23, 59)])
            ),
            "list_rank": self.choice([-1, 1, 2, 2, 3, 5000, 2**40]),
            "title": self.maybe(self.title()),
            "score": self.maybe(self.randint(-1, 2)),
            "upvote_ratio": self.choice(
                [0.5, 1.0, 1e-9] * 3 + [None, math.nan, math.inf]
            ),
        }

    def track(self, track_id):
        def make_artist(name):
            return {
                "id": self.maybe(f"a{self.randrange(50)}"),
                "name": self.maybe(name),
            }

        artist, name = self.song()
        artists = [
            make_artist(artist),
            *self.some(lambda: self.maybe(make_artist(self.song()[0])), 2),
        ]
        return {
            "id": track_id,
            "name": name,
            "popularity": self.maybe(self.randint(0, 2), 0.3),
            "duration_ms": self.maybe(self.choice([500, 2500, 4500, 4501, 6502, 8502])),
            "album": self.maybe({"id": self.maybe("l1"), "name": self.choice(NAMES)}),
            "artists": self.choice([artists] * 12 + [[], None]),
        }

    def sound(self, track_id, special_values=(math.nan,)):
        features = {feature: self.measure(special_values) for feature in FEATURES}
        return {
            "id": track_id,
            **features,
            "duration_ms": self.choice([None, 1499, 1500, 2500]),
        }

    def number(self, values, invalid_rate):
        return self.choice(INVALID_NUMBERS if self.random() < invalid_rate else values)

    def post_fields(self):
        artist, name = self.song()
        score = self.number(
            ["1", "2", "+2", "-1", "002"] * 4 + ["2.0", str(2**63), ""], 0.05
        )
        return [
            self.title(),
            "rock",
            score,
            self.number(DECIMALS, 0.05),
            artist,
            name or "",
        ]

    def track_fields(self):
        numeric_fields = [self.number(DECIMALS, 0.01) for _ in range(11)]
        text_fields = [
            "First",
            "l1",
            self.choice(["Ana", ""]),
            "a1",
            self.choice(["", "Bo", "Bo, , Li"]),
        ]
        track_id = self.choice(["t1", "t2", "None", "none", ""])
        return [
            track_id,
            self.choice(NAMES) or "",
            numeric_fields[0],
            *text_fields,
            *numeric_fields[1:],
        ]

    def files(self, landing_dir, make_fields):
        def make_line():
            fields = [
                self.choice([*POSTS[-14:], *POSTS[:3], ""]),
                *make_fields(),
                "extra",
            ]
            return "\t".join(fields[: self.choice([-1] * 8 + [0, 3, 5, 99])])

        def make_file(path, day_number):
            lines = [
                self.choice(["header", "", make_line()]),
                *self.repeated(self.some(make_line, 12)),
            ]
            text = "".join(
                line + self.choice(["\n", "\n", "\r\n", "\r"]) for line in lines
            )
            delay = self.choice(
                [-600, -0.5, 0, 0.000001, 86400, 210_600, 210_600.5, 2e6]
            )
            written_at = make_timestamp(day_number, 1, 30) + timedelta(seconds=delay)
            return path, written_at, self.choice([text] * 8 + [text.rstrip(), ""])

        partitioned_files = [
            make_file(
                f"{landing_dir}/dt={day(day_number)}/sub={sub}/{name}", day_number
            )
            for day_number in LANDED_DAYS
            for sub in COMMUNITIES
            for name in ("data.tsv", "_more")
            if self.random() < 0.45
        ]
        malformed_paths = [
            "x/dt=2024-02-30/sub=a/f",
            "x/dt=2024-4-1/sub=a/f",
            "x/dt=2024-04-01/sub=/f",
        ]
        malformed_paths += [
            "dt=2024-04-01/sub=a/f",
            "x/dt=2024-04-01/sub=a/b/f",
            "x/dt=2024-04-01/sub=a/",
        ]
        return partitioned_files + [make_file(path, 1) for path in malformed_paths]

    def task(self):
        return self.thinned(
            {
                "sub": self.choice(
                    [*COMMUNITIES, "a/b", 2007, "", "unknown", "long" * 80]
                ),
                "playlist": "best of " * self.choice([1, 30]),
                "uri": f"u{self.randrange(7)}",
                "post_count": self.choice(
                    [3, 8, 100, 2**40] * 3 + [0, -1, 2.5, "7", 2**70, True]
                ),
            }
        )

    def config(self):
        shared_fields = {
            key: value for key, value in self.task().items() if self.random() < 0.2
        }
        return self.document(
            {**shared_fields, "playlists": self.maybe(self.some(self.task, 3))}
        )

    def message(self, message_id, post_files):
        topic = self.choice(["post_tasks"] * 5 + ["track_tasks"] * 5 + ["audit"])
        path = self.choice(
            [file[0] for file in post_files] + ["", "x/dt=2024-04-01/sub=gone/f"]
        )
        task = {
            **self.task(),
            **self.thinned({"reddit_blob": path, "subreddit": "rock"}),
        }
        text = self.document(task)
        payloads = [text and base64.b64encode(text.encode()).decode()] * 12
        payload = self.choice([*payloads, text, encode_payload(task)[:-3], "/w=="])
        published_at = make_timestamp(
            self.choice([8, 9, 10]), *self.choice([(0, 0), (0, 59), (23, 59)])
        )
        return message_id, topic, published_at, payload

    def search(self, request_id):
        artist, name = self.song()
        items = self.some(
            lambda: self.maybe(self.thinned({"id": self.choice(TRACKS)})), 2
        )
        error = {"error": {"status": self.choice([429, 429, "500", 4.5, None])}}
        response = self.choice(
            [{"tracks": {"items": items}}] * 4 + [error, {"Tracks": {}}]
        )
        query = f"track:{name}%20artist:{artist}"
        return (
            request_id,
            make_timestamp(self.choice([-2, -1])),
            query,
            self.document(response),
        )

    def details(self, batch_id):
        ids = self.choices(TRACKS, k=4)
        tracks = [self.maybe(self.thinned(self.track(track_id))) for track_id in ids]
        audio_features = self.some(
            lambda: self.maybe(self.thinned(self.sound("any", ()))), 5
        )
        responses = map(
            self.document, [{"tracks": tracks}, {"audio_features": audio_features}]
        )
        return (
            batch_id,
            make_timestamp(self.choice([-2, -1])),
            ",".join(ids),
            *responses,
        )
