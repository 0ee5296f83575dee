"""Edge-case rows for the input tables. All posts, names and corrupt data are synthetic."""

import json
import math

from tests.support import at, message

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t ",
    "?!",
    "ALERT now: not a very splendid R#T day",
    "RT@ann RT @bob  splendid",
    "@annhttp://x.example/#no dismal www. http:// #ai,",
    "mail ann@post.example or @@Bob_2 about #a#b ##c x#d #é #é #東京 #𐐀𐐀 𐐀#f",
    "HTTP://LOUD.example https://WWW.Shop.example:80/?q=1 www.www.twice.example http:///",
    'very very splendid not\u0085dismal\x1c"quoted" back\\slash \U0001f600\U0001f3fd',
    "Artificial Intelligence is splendid. C++ is dismal; c++11 is not!\n$CASH.x",
    "artificial  intelligence #AIR x#AI _#ai",
    "RT @Ann: dismal #hot",
    "RT @Ann: ",
    "RT @ann:dismal",
    "RT @nobody: dismal\nsecond line",
    "never x splendid, no xy splendid, not very x splendid " * 300 + "#AI #last",
    " ".join(f"#tag{number}" for number in range(40)),
]

EDGE_CASE_DATES = [
    None,
    "",
    "None",
    "2025-02-30 10:00:00+00:00",
    "2025-03-03 24:00:00Z",
    "2025-03-03 10:00:00",
    " 2025-03-03 10:00:00Z",
    "2025-03-03T10:00:00.1234567Z",
    "2025-03-03T00:10:00.5+05:30",
    "2025-03-02 23:59:59.999999Z",
    "2025-03-03 00:00:00-00:00",
    "2023-12-31 23:00:00Z",
]

EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b" ",
    b"{}",
    b"null",
    b"17",
    b'"text"',
    b'[{"id": 1, "text": "splendid"}]',
    b'{"id": 1, "text": "splendid"',
    b'{"id": 1, "text": "splendid"} and more',
    b'{"id": 1} {"id": 2}',
    b'{"id": 1}, {"id": 2}',
    b"{'id': 1}",
    b'{"id": 18446744073709551615, "text": "caf\xe9 splendid", "timestamp": 17}',
    b'{"ID": 1, "Text": "splendid", "extra": {"id": 2, "text": "dismal"}}',
    b'{"timestamp": "soon", "text": "dismal", "id": "007", "lang": true, "author_id": [1,2]}',
    b'{"timestamp": "17.5", "text": "", "id": "", "author_id": ""}',
    b'{"timestamp": "NaN", "text": {"a":1}, "id": null}',
]

_ANN, _ANN_AGAIN, _BOB, _CY = 1, 2, 3, 4
_NUMBERS = [None, math.nan, 0.1, -0.1, 1.0, -1.0, 0.125, -0.005, 0.0]


def _cycle(values: list, index: int) -> object:
    return values[index % len(values)]


def _make_search_result(
    post_id: int, text: str | None, author_id: int | None, minute: float
) -> dict:
    metrics = {
        "repost_count": -5,
        "reply_count": None,
        "like_count": post_id,
        "quote_count": 1,
    }
    return {
        "post_id": post_id,
        "text": text,
        "created_at": _cycle(
            [at(minute - 60), None, at(minute + 1), at(minute)], post_id
        ),
        "author_id": author_id,
        "lang": _cycle(["en", "en", "EN", "en", None, "en", ""], post_id),
        "public_metrics": metrics if post_id % 3 else None,
        "fetched_at": at(minute),
    }


def _make_search_results() -> list[dict]:
    long_text = "dismal " * 30
    return [
        *(
            _make_search_result(n, text, _cycle([_BOB, None, 99], n), n)
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ),
        # A post fetched repeatedly (once with different text), followed by its reposts.
        *(
            _make_search_result(-100, "dismal #hot", _ANN, minute)
            for minute in (*range(60), 59, 59)
        ),
        _make_search_result(-100, "splendid #hot #hot", _ANN, 5_000),
        _make_search_result(101, "RT @Ann: dismal #hot", _BOB, 59 + 360),
        _make_search_result(102, "RT @Ann: dismal #hot", _ANN, 59 + 360.001),
        _make_search_result(103, long_text, _BOB, 7),
        _make_search_result(2**63 - 1, f"RT @Bob_2: {long_text}"[:139] + "…", _CY, 7)
        | {"public_metrics": None},
        # Inactivity gaps of exactly ten minutes and of many days.
        _make_search_result(104, "splendid", _CY, -30_010),
        _make_search_result(105, "splendid", _CY, -30_000),
    ]


def _make_topic_messages() -> list[dict]:
    posts = [
        *(
            {"id": n, "text": text, "author_id": n % 2}
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ),
        *(
            {"id": 50, "text": "splendid", "created_at": date}
            for date in EDGE_CASE_DATES
        ),
        *(
            {"text": "dismal c++", "author_id": _ANN, "timestamp": 2e9}
            for _ in range(30)
        ),
    ]
    return [
        *(message(n, at(n // 4), 70, **post) for n, post in enumerate(posts)),
        *(
            message(-n, at(5), 71) | {"payload": payload}
            for n, payload in enumerate(EDGE_CASE_PAYLOADS)
        ),
    ]


def _make_post_archive() -> list[dict]:
    timestamps = [
        at(-90).timestamp(),
        None,
        math.nan,
        -1.0,
        1e12,
        at(-60).timestamp(),
        0.0,
    ]
    rows = [
        {
            "id": _cycle([str(n), str(n), None, "9", str(n), "09", ""], n),
            "text": _cycle(EDGE_CASE_TEXTS, n),
            "created_at": _cycle(
                [*EDGE_CASE_DATES, *EDGE_CASE_DATES[-4:] * 4, None], n
            ),
            "author_id": _cycle(["1", "01", None, "1", "3"], n),
            "lang": _cycle(["en", "EN", None, ""], n),
            "timestamp": _cycle(timestamps, n // 2),
            "polarity": _cycle(_NUMBERS, n // 3),
            "subjectivity": _cycle(_NUMBERS, n // 5),
        }
        for n in range(200)
    ]
    return [*rows, *rows[:20], *[{}] * 30]


EDGE_CASE_ROWS = {
    "search_results": _make_search_results(),
    "topic_messages": _make_topic_messages(),
    "socket_lines": [
        *((at(), json.dumps({"text": text}, indent=1)) for text in EDGE_CASE_TEXTS),
        *(
            (at(), payload.decode(errors="replace"))
            for payload in EDGE_CASE_PAYLOADS[1:]
        ),
    ],
    "post_archive": _make_post_archive(),
    "labeled_posts": [
        (
            -n,
            text,
            None,
            _cycle(["Positive", "Negative", "Neutral", "positive", None, ""], n),
        )
        for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    ],
    "accounts": [
        (_ANN, "Ann", None),
        (_ANN_AGAIN, "ANN", 10),
        (_BOB, "Bob_2", -3),
        (_CY, "cy", 2**62),
    ],
    "lexicon_edits": [
        (-1, "set", "Splendid", 0.9, 0.9, 1.0, at(-10)),
        (-2, "set", "x", 0.2, 0.2, 3.0, at(2)),
        (-3, "drop", "x", None, None, None, at(2)),
        (-4, "set", "not", -0.3, 0.0, 0.5, at(4)),
        (-5, "drop", "DISMAL", 9.0, None, None, at(12)),
        (-6, "set", "day", math.nan, 0.5, 1.0, at()),
        (-7, "set", "day", 0.5, 0.5, math.inf, at()),
        (-8, "SET", "day", 0.5, 0.5, 1.0, at()),
        (-9, "set", " day", 1.0, 0.0, 1.0, at()),
    ],
    "tracked_terms": [
        (-1, "a/b=c: ü", "C++", None),
        (-2, "a/b=c: ü", "$cash.X", ""),
        (-3, "", "?!", None),
        (-4, "17", "#É", None),
        (-5, "17", "", None),
        (-6, "17", "splendid, no", "EN"),
    ],
}
