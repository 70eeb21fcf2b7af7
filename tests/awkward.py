"""Generate small input tables by sampling edge-case values. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from reeltide.sources.dataset import SCHEMAS
from tests.support import make_arrow_table, jan

N_VIDEOS = 240
CHANNELS = ["CHbig"] * 6 + ["CHone", "CHtwo", "chone", "CHgone", "CHnew", "", None]
HANDLES = [
    "@Big",
    "@big",
    " @@One\t",
    "two",
    "\u00a0@Café\u3000",
    "@",
    "",
    "  ",
    "@nobody",
    None,
]
TITLES = [
    None,
    "",
    "  ",
    "The BEST robot arm?",
    "Why you won't believe it",
    "You bestow",
    "top_10",
    "étop",
    "top３",
    "no.",
    "don’t stop",
    "Must-See c++ #Shorts",
    "a" * 60 + " | SHORTS",
    "shorts " + "🙂" * 43,
    "shorts " + "x" * 44,
    "3 Café - tips!",
    "before it's  gone",
    "robots in the lab\n",
    "on. and\ton",
    "home",
    "we\u3000are line followers",
]
DESCRIPTIONS = [
    None,
    "",
    " \u2003",
    "lab is a robot",
    "🙂" * 1001 + " the robot https://late.example/x?utm_source=end",
    "http://a.example/?utm_source=x&utm_medium=\u00a0http://a.example?xutm_source=x see:https://glued.example",
    "android-app://b.example/http://c?utm_campaign=1utm_campaign=2\nHTTP://upper.example http://",
    'say "hi", C:\\x',
]
COUNTS = [
    None,
    "0",
    "7",
    "201",
    "999",
    "1000",
    "3000",
    "20000",
    "2500000",
    "-1",
    " 42 ",
    "+5",
    "\t5",
    "5\n",
    "",
    "N/A",
    "1,204",
    "1.2K",
    "1.0",
    "３",
    "4000000000",
    "9223372036854775808",
]
PUBLISH_TIMES = [
    None,
    "",
    "unknown",
    "2024-01-30",
    "2024-01-30T10:00:00",
    "2024-02-30T00:00:00Z",
    "2024-01-30T00:00:00Z",
    "2024-01-30T18:00:00Z",
    "2024-01-28T00:00:00Z",
    "2024-01-24T00:00:00Z",
    "2024-01-29T23:30:00.5-05:30",
    "2024-02-02T12:00:00Z",
    "1969-12-31T23:59:59Z",
    "2024-01-01T00:00:00Z",
    "2024-01-27T03:00:00+02:00",
]
DURATIONS = [
    None,
    "",
    "PT",
    "PT59S",
    "PT1M",
    "PT5M",
    "PT15M",
    "PT1H2S",
    "P1DT2H",
    "12:34",
    "pt5m",
    "xPT9M1H",
    "PT9PT9",
]
AUDIO_LANGUAGES = [
    None,
    None,
    "en",
    "en",
    "en-US",
    "EN-gb",
    "enm",
    " en",
    "ZXX",
    "zxx ",
    "",
    "hi",
]
TAGS = [
    None,
    "",
    " ",
    "shorts",
    "Shorts",
    " robot ",
    "ROBOT",
    "arm",
    "\tarm",
    "é",
    "🙂",
    "\uffee",
    "lab",
]
MALFORMED_JSON = [
    "",
    "null",
    "[]",
    '[{"id": "v1"}]',
    "<html></html>",
    '{"id": "v1"} x',
    '{"id": "v1"',
    "{'id': 'v1'}",
]


class _EdgeCaseTableGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def time(self) -> datetime:
        """Return a timestamp, usually recent and on a six-hour boundary, so ties and exact horizon matches are common."""
        day = self.pick([-3, 1, 10, 24, 27, 28, 28, 29, 29, 30, 30, 31, 33])
        return jan(day, self.pick([0, 0, 6, 12, 18])) + timedelta(
            microseconds=self.pick([0, 0, 0, 1, -1])
        )

    def video_id(self, n_videos: int = N_VIDEOS) -> str:
        return f"{self.pick('vvvvV')}{self.random.randrange(n_videos)}"

    def sparse(self, **fields: object) -> dict | None:
        """Return ``fields`` with some entries randomly dropped, or occasionally ``None``."""
        return (
            None
            if self.random.random() < 0.06
            else {k: v for k, v in fields.items() if self.random.random() > 0.06}
        )

    def snippet(self) -> dict | None:
        tag_index = self.random.randrange(30)
        return self.sparse(
            title=self.pick(TITLES),
            description=self.pick(DESCRIPTIONS),
            localized=self.pick(
                [
                    None,
                    None,
                    {
                        "title": self.pick(TITLES),
                        "description": self.pick(DESCRIPTIONS),
                    },
                ]
            ),
            channelId=self.pick(CHANNELS),
            channelTitle="A channel",
            publishedAt=self.pick(PUBLISH_TIMES),
            categoryId=self.pick(["1"] * 8 + ["2", "3", "01", "99", "", None]),
            defaultAudioLanguage=self.pick(AUDIO_LANGUAGES),
            tags=[
                *self.random.choices(TAGS, k=self.pick([0, 1, 3])),
                f"chain{tag_index}",
                f"chain{tag_index + 1}",
            ],
        )

    def statistics(self, counts: list) -> dict | None:
        return self.sparse(
            viewCount=self.pick(counts),
            likeCount=self.pick(counts),
            commentCount=self.pick(counts),
        )

    def payload(self, video_id: object, indent: int | None = None) -> str:
        if self.random.random() < 0.08:
            return self.pick(MALFORMED_JSON)
        metadata = self.sparse(
            channelId="CHold",
            subscriberCount=self.pick([None, 0, -3, 1500, "12", "many", 1.5]),
            videoCount=4,
            hiddenSubscriberCount=self.pick([None, True, False, "yes"]),
        )
        document = self.sparse(
            id=video_id,
            snippet=self.pick([self.snippet()] * 20 + ["text", [1]]),
            statistics=self.statistics([*COUNTS, 5000, -2, 2.5, {"a": 1}]),
            contentDetails=self.sparse(
                duration=self.pick([*DURATIONS, "PT99999999999H"])
            ),
            topicDetails=self.sparse(topicCategories=self.pick([[], ["a", None], "a"])),
            _channel_metadata=self.pick([metadata, metadata, None, {}]),
            _filter_metadata=self.sparse(
                detected_language="en", detected_topics=self.random.choices(TAGS, k=3)
            ),
            _source_flags=self.sparse(
                youtube_trending=self.pick([True, False, False, False, None])
            ),
            unknown={"_channel_metadata": None, "deep": [1.5, {"x": None}]},
        )
        return json.dumps(
            document or {}, indent=indent, ensure_ascii=self.pick([True, False])
        )

    def raw_content(self) -> list[tuple]:
        keys = [("youtube", f"v{n}") for n in range(N_VIDEOS)] + [
            ("forum", f"V{n}") for n in range(20)
        ]
        keys += [("odd/source=1", "v1"), ("007", "v1"), ("", "v1"), ("youtube", "")]
        return [
            (3 * n - 9, source, key, self.time(), self.payload(key))
            for n, (source, key) in enumerate(keys)
        ]

    def raw_metrics_snapshots(self) -> list[tuple]:
        views = [
            None,
            0,
            -5,
            999,
            1000,
            5999,
            6000,
            100_999,
            101_000,
            2**31 - 1,
            2**31,
            2**40,
        ]
        engagement_counts = [None, -1, 0, 3, 50, 700, 100_000_000, 100_000_001]
        return [
            (
                snapshot_id,
                self.pick(["youtube"] * 9 + ["forum"]),
                self.pick(["v0", self.video_id(20), self.video_id(2 * N_VIDEOS)]),
                self.time(),
                self.pick(views),
                self.pick(engagement_counts),
                self.pick(engagement_counts),
            )
            for snapshot_id in self.random.sample(range(10_000), 1500)
        ]

    def lake_objects(self) -> list[tuple]:
        key_templates = ["raw/youtube/dt=2024-01-28/{}.json"] * 10 + [
            "raw/forum/dt=2024-01-29/{}.json",
            "raw/youtube/dt=2024-02-30/{}.json",
            "raw/youtube/dt=2024-1-5/{}.json",
            "raw/youtube/dt=2024-01-28/x/{}.json",
            "raw/youtube/{}.log",
            "raw/youtube/{}//",
            "RAW/youtube/{}.json",
            "raw//dt=2024-01-28/{}.json",
            "raw/youtube_trial/dt=2024-01-02/{}.json",
            "raw/a/dt=2024-01-02/{}.json\n",
        ]
        keys = [self.pick(key_templates).format(n) for n in range(300)]
        keys += [f"archive/{key}" for key in keys[::4]]
        invalid_ids = [None, "", 13, {"videoId": "v1"}]
        return [
            (
                key,
                self.time(),
                self.payload(self.pick([*invalid_ids, *[self.video_id(40)] * 12]), 2),
            )
            for key in keys
        ]

    def page_body(self) -> str | None:
        def make_item() -> object:
            video_id = self.pick(
                [None, "", *[f"V{self.random.randrange(30)}"] * 8, "v3"]
            )
            item = {
                "id": {"videoId": video_id},
                "contentDetails": {"videoId": video_id},
            }
            return self.pick(
                [
                    item,
                    item,
                    item,
                    item,
                    {"id": video_id},
                    {"id": 5},
                    None,
                    7,
                    "text",
                    [],
                ]
            )

        items = self.pick([[make_item() for _ in range(8)]] * 8 + [[], None, "none"])
        page = json.dumps(
            {"items": items, "nextPageToken": self.pick(["next"] * 4 + ["", None])}
        )
        return self.pick([page] * 12 + [None, self.pick(MALFORMED_JSON)])

    def api_pages(self) -> list[tuple]:
        rows = []
        for page_id in self.random.sample(range(1000), 260):
            run_id = self.pick([1, 1, 1, 2, 3, 4, 5])
            program = self.pick(["keywords", "competitors", "trending", "other"])
            sent_at = jan(29) + timedelta(seconds=self.random.randrange(60))
            received_at = self.pick(
                [
                    None,
                    *(
                        sent_at + timedelta(seconds=latency)
                        for latency in (-1, 0, 1, 1, 2)
                    ),
                ]
            )
            queries = [
                {"keywords": "Robot", "competitors": "BIG"}.get(program, "gb"),
                "US",
            ]
            query_fields = (
                self.random.randrange(1, 4),
                self.pick(queries),
                self.pick([0, 1, 1, 1, 2, 2, 3]),
            )
            status = self.pick([200] * 12 + [500, None])
            rows.append(
                (
                    page_id,
                    run_id,
                    program,
                    *query_fields,
                    sent_at,
                    received_at,
                    status,
                    self.page_body(),
                )
            )
        return [
            *rows,
            *rows[::9],
            (1000, 9, "keywords", 1, "robot", 1, jan(29), None, None, None),
        ]

    def api_requests(self) -> list[tuple]:
        rng, rows = random.Random(2), []
        for request_id in range(400):
            call_id = rng.randrange(250)
            endpoint = rng.choice(["search.list", "captions.list", "videos.list", None])
            sent_at = jan(29, rng.choice([-11, 0, 0, 0])) + timedelta(
                seconds=rng.randrange(-3, 3) / 2
            )
            status = rng.choice([200, 200, 500, None])
            rows.append(
                (
                    request_id,
                    call_id,
                    call_id % 12,
                    "ingest",
                    None,
                    None,
                    endpoint,
                    None,
                    sent_at,
                    None,
                    status,
                )
            )
        return rows + rows[::9]

    def video_resources(self) -> list[tuple]:
        coordinates = [
            None,
            float("nan"),
            0.0,
            0.0,
            48.5,
            48.5,
            -90.0,
            90.0,
            179.5,
            -180.0,
            180.5,
        ]
        return [
            (
                fetch_id,
                self.random.randrange(1, 7),
                self.pick(
                    [
                        None,
                        "",
                        self.video_id(),
                        self.video_id(),
                        *[f"V{self.random.randrange(30)}"] * 6,
                    ]
                ),
                self.time(),
                self.snippet(),
                self.statistics(COUNTS),
                self.sparse(duration=self.pick(DURATIONS)),
                None,
                self.sparse(
                    latitude=self.pick(coordinates), longitude=self.pick(coordinates)
                ),
            )
            for fetch_id in self.random.sample(range(5000), 600)
        ]

    def channel_resources(self) -> list[tuple]:
        texts = [
            None,
            "",
            " ",
            "\t",
            "NULL",
            'a,"b"',
            "two\r\nlines",
            "back\\",
            "US",
            "us",
            "ZZ",
            "# note",
        ]
        rows = [
            (
                lookup_id,
                self.pick(
                    [channel_id for channel_id in CHANNELS if channel_id != "CHgone"]
                ),
                self.time(),
                self.pick(HANDLES[:5] * 3 + HANDLES),
                self.pick(texts),
                self.pick(texts),
                self.pick(["10"] * 20 + COUNTS),
                self.pick(["3"] * 20 + COUNTS),
                self.pick([None, True, False]),
                self.pick([None, "", "UPbig", "UPbig", "UPone", "UPtwo"]),
            )
            for lookup_id in self.random.sample(range(1000), 200)
        ]
        return rows + rows[::7]

    def channel_watchlist(self) -> list[tuple]:
        notes = [
            None,
            "",
            " padded ",
            "NULL",
            'a, "b"',
            "line\nbreak",
            "two\r\nlines",
            "lone\rreturn",
            'slash\\"',
            '"',
        ]
        return [
            (self.pick(HANDLES), self.pick(notes), self.pick(notes)) for _ in range(60)
        ]

    def video_annotations(self) -> list[tuple]:
        languages = ["en", "en", "fr", None]
        topics = ["Robot", "Lab", "Unlisted", None]
        return [
            (self.video_id(30), self.time(), self.pick(languages), self.pick(topics))
            for _ in range(300)
        ]

    def video_categories(self) -> list[tuple]:
        return [("1", "Tech"), ("2", "Both"), ("3", "Neither"), ("", "Tech")]

    def topic_keywords(self) -> list[tuple]:
        return [
            (
                "Robot",
                2,
                [
                    "robot",
                    "robot",
                    "robots",
                    "robot arm",
                    "arm",
                    "line follower",
                    None,
                    "",
                    " ",
                ],
            ),
            ("Lab", 2, ["lab", "home lab", "Robot", " on", "🙂"]),
            ("Code", 1, ["c++", "no.", "arm", "[", "café"]),
            ("Nothing", 3, []),
        ]

    def gate_lists(self) -> list[tuple]:
        lists = {
            "allowed_categories": ["Tech", "Tech", "Both", "Unknown"],
            "denied_categories": ["Both"],
            "required_topics": ["Robot", "Lab", "Absent"],
            "niche_topics": ["Robot", "Robot", "Lab", "C++", "%", "CAFÉ", ""],
            "unheard_of": ["x"],
        }
        return [(name, entry) for name, entries in lists.items() for entry in entries]

    def pages(self) -> list[tuple]:
        parts = [
            "http://",
            "https://",
            "android-app://",
            "a.example",
            ":80",
            "/",
            "/p",
            "?",
            "&",
            "#f",
            "HTTP://",
        ]
        parts += ["utm_source=", "xutm_medium=", "x"]
        urls = [
            None,
            "",
            *(
                "".join(self.random.choices(parts, k=self.random.randrange(1, 9)))
                for _ in range(300)
            ),
        ]
        return [(page_id, url, None) for page_id, url in enumerate(urls)]


def write_table(folder: Path, name: str, rows: list[tuple]) -> None:
    """Write rows to the named input table's Parquet file."""
    pq.write_table(make_arrow_table(rows, SCHEMAS[name]), folder / f"{name}.parquet")


def write_edge_case_tables(folder: Path, seed: int = 1) -> None:
    """Generate edge-case data for every input table and write it to ``folder``."""
    generator = _EdgeCaseTableGenerator(seed)
    for name in SCHEMAS:
        write_table(folder, name, getattr(generator, name)())
