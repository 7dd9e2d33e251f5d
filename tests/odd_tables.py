"""Synthetic data for all five input tables, with frequent nulls, ties, duplicates, hot keys and malformed values."""

import json
import random
from datetime import date, datetime, timedelta

from tests.builders import (
    at,
    envelope,
    make_batch_lines,
    make_listing,
    make_post,
    make_response,
)

COMMUNITIES = ["News", "news", "NEWS", "news ", "Été", "art", "a/b=c%", "", "007"]
TEXTS = [
    None,
    "",
    " ",
    "\u3000Tea\xa0",
    "red red fox",
    "Red owl 2024",
    "fox, owl & tea!",
]
BODIES = ["[removed]", "[deleted]", "{}", "жук 🐞"]
NUMBERS = [0, 1, 2, 3, 7, 40, -2, None]
EDGE_CASE_NUMBERS = [
    5.0,
    "12",
    "-3",
    "+4",
    1.5,
    "1.2k",
    "",
    "5.0",
    10**20,
    True,
    {"n": 1},
    [1],
]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    '{"data": {"children": [',
    "[]",
    "null",
    '{"data": {"children": {}}}',
    '{"data": {"children": []}}',
]
LINE_TIMESTAMPS = ["2025-01-21T10:00:00Z", "2025-01-21T23:30:00.250000-02:00", None]
EDGE_CASE_LINE_TIMESTAMPS = ["2025-02-30T00:00:00Z", "2025-01-21", 5]
MALFORMED_LINES = ["", " \t", "[]", '{"run_id": "cut', '{"run_id": "x"} trailing']
LINKS = [
    "https://A.example/x?ref=1",
    "HTTP://www.a.example:80/x#top",
    "https://a.example/x",
    "http://www./",
    "ftp://a.example",
    None,
]
AUTHORS = [None, "[deleted]", "", "bot", "bot", "Bot", *[f"u{i}" for i in range(60)]]
WATCHLIST_ENTRIES = [
    ("News", True),
    ("NEWS", False),
    ("été", True),
    ("art", None),
    ("silent", True),
    ("silent", True),
]


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 8) + rows[:1] * (len(rows) // 3)
    return rng.sample(rows, len(rows))


def _random_timestamp(
    rng: random.Random, start: str, days: int, step: timedelta
) -> datetime:
    """Sample a timestamp at coarse intervals so that ties and exact boundary values are common."""
    return at(start) + step * rng.randrange(timedelta(days=days) // step)


def _random_payload(rng: random.Random) -> str | None:
    if rng.random() < 0.1:
        return rng.choice(EDGE_CASE_PAYLOADS)
    children = []
    for _ in range(rng.randint(1, 5)):
        created_at = _random_timestamp(rng, "2024-12-10", 35, timedelta(hours=12))
        fields = {
            "id": rng.choice(
                [None, "hot", "hot", "HOT", *[f"p{i}" for i in range(150)]]
            ),
            "title": rng.choice([*TEXTS, *BODIES, 404, 5.0, True, {"text": "x"}]),
            "selftext": rng.choice(TEXTS + BODIES),
            "url": rng.choice([None, "/c/news/", "https://a.example/"]),
            "score": rng.choice(NUMBERS * 8 + EDGE_CASE_NUMBERS),
            "num_comments": rng.choice(NUMBERS * 8 + EDGE_CASE_NUMBERS),
            "is_self": rng.choice([True, False, None] * 10 + ["TRUE", "yes", 1]),
            "created_utc": rng.choice([created_at.timestamp()] * 20 + [None, 1.7e12]),
        }
        children.append(
            rng.choice([{"data": fields}] * 40 + [None, 7, {"data": {}}, {"data": "x"}])
        )
    return json.dumps({"data": {"children": children}}, ensure_ascii=rng.random() < 0.5)


def _generate_bronze(rng: random.Random) -> list[dict]:
    communities = [*COMMUNITIES, None]
    rows = [
        envelope(f"r{i}", _random_payload(rng), None, rng.choice(communities))
        for i in range(160)
    ]
    for row in rows[8:]:
        jitter = timedelta(microseconds=rng.choice([0, 0, 1]))
        row["ingested_at"] = (
            _random_timestamp(rng, "2025-01-01", 19, timedelta(hours=13)) + jitter
        )
    return _add_duplicates(rng, rows)


def _generate_responses(rng: random.Random) -> list[dict]:
    rows = []
    for batch in range(30):
        for community in rng.sample(COMMUNITIES, 2):
            for attempt in sorted(rng.choices([1, 1, 2, 3, 4], k=rng.randint(1, 4))):
                status = rng.choice([200] * 12 + [429, 429, 403, 403, 304, 500, None])
                fetched_at = at("2025-01-20T23:59") + timedelta(
                    days=batch % 3, seconds=30 * rng.randrange(6)
                )
                response = make_response(
                    len(rows), f"b{batch}", community, status, _random_payload(rng)
                )
                rows.append({**response, "attempt": attempt, "fetched_at": fetched_at})
    return _add_duplicates(rng, rows)


def _random_line(rng: random.Random) -> str | dict:
    parsed_listing = json.loads(
        make_listing(make_post("a", title="жук 🐞"), make_post("b"))
    )
    fields = {
        "run_id": rng.choice(
            [f"n{rng.randrange(40)}"] * 24 + ["r1", "r2", "r0", None, 3]
        ),
        "ingested_at": rng.choice(LINE_TIMESTAMPS * 8 + EDGE_CASE_LINE_TIMESTAMPS),
        "community": rng.choice(COMMUNITIES * 4 + [None, ["x"]]),
        "params": rng.choice([{"limit": 5}, None, 5]),
        "raw_response": rng.choice(
            [parsed_listing] * 5 + [None, [], make_listing(make_post("c"))]
        ),
    }
    return rng.choice([fields] * 30 + MALFORMED_LINES)


def _generate_batch_lines(rng: random.Random) -> list[dict]:
    files = [
        make_batch_lines(
            f"file{i}", *[_random_line(rng) for _ in range(rng.randint(1, 5))]
        )
        for i in range(25)
    ]
    return [row for rows in files for row in rows]


def _generate_archive(rng: random.Random) -> list[dict]:
    post_ids = [f"p{i}" for i in range(500)]
    rows = []
    for post_id in post_ids + ["hot"] * 120 + [None] * 5:
        created_at = (
            _random_timestamp(rng, "2024-09-01", 105, timedelta(hours=8))
            if rng.random() < 0.9
            else at("2024-11-20")
        )
        urls = [
            *LINKS,
            f"https://b.example/{rng.randrange(60)}",
            "/shared",
            *[f"/{rng.choice(post_ids)}"] * 6,
        ]
        post_fields = {
            "community": rng.choice(COMMUNITIES),
            "author": rng.choice(AUTHORS),
            "permalink": rng.choice([f"/{post_id}"] * 20 + ["/shared", None]),
            "url": rng.choice(urls),
            "is_self": rng.choice([False] * 5 + [True, None]),
        }
        for _ in range(rng.randint(1, 3)):
            snapshot_fields = {
                "ingested_at": created_at + timedelta(hours=8 * rng.randrange(6)),
                "created_ts": rng.choice(
                    [created_at] * 12 + [None, created_at - timedelta(days=9)]
                ),
                "title": rng.choice(TEXTS + BODIES),
                "selftext": rng.choice(BODIES),
                "score": rng.choice(NUMBERS),
                "num_comments": rng.choice(NUMBERS),
            }
            rows.append(
                {
                    "snapshot_id": len(rows),
                    "post_id": post_id,
                    **post_fields,
                    **snapshot_fields,
                }
            )
    return _add_duplicates(rng, rows)


def _generate_watchlist(rng: random.Random) -> list[dict]:
    return [
        {
            "community": name,
            "topic": rng.choice(["arts", "world", None]),
            "page_limit": rng.choice([1, 5, None]),
            "added_on": date(2024, 1, 1),
            "is_active": is_active,
        }
        for name, is_active in WATCHLIST_ENTRIES
    ]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "posts_raw": _generate_bronze(rng),
        "listing_responses": _generate_responses(rng),
        "batch_lines": _generate_batch_lines(rng),
        "post_archive": _generate_archive(rng),
        "watchlist": _generate_watchlist(rng),
    }
