"""A small synthetic archive of edge cases: few keys, many collisions, and boundary values.

All names, places and texts are fictional, and many values are deliberately malformed.
"""

import random
from datetime import timedelta
from pathlib import Path

from lossbook.feeds import FEEDS, Feed
from tests.support import at, write_archive

_TIMESTAMPS = [
    at(day) + timedelta(microseconds=offset)
    for day in (
        "2023-03-01",
        "2023-03-12 10:30",
        "2023-03-31",
        "2023-11-05 09:30",
        "2024-01-01",
        "2024-03-05",
        "2024-03-09",
        "2024-06-01",
        "2024-07-01",
        "2024-07-31",
        "2024-12-31 23:00",
        "2025-01-01",
    )
    for offset in (-1, 0, 1)
]
_AMOUNTS = [
    *["100", "100.00", "1e2", "250.505", "40", "7.125", "1200", "-20.005", "-300"] * 3,
    *[
        None,
        "",
        " ",
        "0",
        "+.5",
        "5.",
        " 12.3\t",
        "1.234E+03",
        "99999999.995",
        "9999999999.994",
    ],
    *["12,50", "$5", "NaN", "Infinity", "1e", "٣", "0x10", "1_000", "5d"],
]
_NAMES = [
    None,
    "",
    "  ",
    "X",
    " Ann Vale ",
    "ann vale",
    "\tAnn",
    "\u00a0Bo",
    "Zoe\u0308",
    "𠮷田 🚗",
]
_VALUES_BY_COLUMN = {
    "claim_id": [None, -7, *range(260)],
    "policy_id": [None, *[3] * 20, *range(60)],
    "customer_id": [None, *[2] * 5, *range(50)],
    "event_id": [None, *range(200)],
    "payment_id": [None, *range(80)],
    "vehicle_id": [None, *range(80)],
    "claim_amount": _AMOUNTS,
    "premium_amount": _AMOUNTS,
    "amount": _AMOUNTS,
    "claim_status": [
        None,
        "",
        "OPEN",
        "OPEN",
        "SETTLED",
        "SETTLED",
        "settled",
        "SETTLED ",
    ],
    "claim_date": [
        *[
            "2024-03-05",
            "2024-03-06",
            "2024-04-04",
            "2024-05-05",
            "2023-03-12",
            "2024-07-01",
        ]
        * 3,
        *[
            None,
            "",
            "2024",
            "2024-2",
            " 2024-3-5 ",
            "2024-03-05T23:30:00",
            "2024-02-29 08:00",
        ],
        *[
            "1900-01-01",
            "1500-02-28",
            "2042-12-31",
            "2023-02-29",
            "05-03-2024",
            "2024/03/05",
        ],
        *["20240305", "+2024-03-05", "today"],
    ],
    "status": [None, "ACTIVE", "ACTIVE", " active ", "\tACTIVE", "LAPSED", "CANCELLED"],
    "last_updated": [
        *[
            "2024-03-05",
            "2024-03-05 00:00:00.000001",
            "2024-03-05 23:59:59.999999",
            "2024-03-06",
        ],
        *[
            "2024-03-05T09:05",
            "2024-03-05 09:05:30",
            "2024-03-05 09:30+02:00",
            "2024-3-5 9:7Z",
        ],
        *[
            "2024-03-06T01:00:00.25+02:00",
            "2023-03-12 02:30:00",
            "2020",
            " 2024-07 ",
            "1899-12-31",
        ],
        *[
            None,
            "",
            "09:05:30",
            "2024-02-30 10:00:00",
            "2024-03-05 25:00",
            "19-11-2024 23:24",
        ],
    ],
    "name": _NAMES,
    "city": [None, " ", "Reno", " RENO ", "Y", "Ålby"],
    "state": [None, "", "QAL", " qal ", "VAR\t", "straße"],
    "risk_category": [None, "HIGH", "HIGH", "high", "HIGH ", "MEDIUM", "LOW"],
    "event_time": [
        *[
            "05-03-2024 00:00",
            "05-03-2024 05:59",
            "05-03-2024 06:00",
            "05-03-2024 23:59",
        ]
        * 3,
        *[
            "06-02-2024 12:00",
            "05-02-2024 12:00",
            "12-03-2023 02:30",
            "01-01-2044 00:00",
        ],
        *[
            "31-12-1969 23:59",
            None,
            "",
            "5-3-2024 9:05",
            "30-02-2024 09:05",
            " 05-03-2024 09:05",
        ],
        *["05-03-2024 09:05:30", "05-03-2024 09:05\n"],
    ],
    "event_type": [None, "GLASS", "GLASS", "glass ", "FIRE", ""],
    "description": [
        None,
        "",
        "Screen cracked, badly",
        'He said "hurry"',
        "🔥",
        "long, " * 3000,
    ],
    "vehicle_type": [None, "CAR", "car", "OTHER"],
    "brand": [None, "  ", " Acme ", "Acme", "Acme\t"],
    "model": [None, "One", "one ", "ｚ", "𠮷"],
    "year": [
        None,
        "",
        "1899",
        "1900",
        " 2030 ",
        "2031",
        "+2019",
        "2019.0",
        "99999999999",
        "new",
    ],
}
_FILE_NAMES = [
    "{}.csv",
    "in coming/50%+{} [1].csv",
    "_held/.{}.csv",
    "a=1//{}:é.csv",
    "../{}_paymnts.csv",
    "{}/export.csv",
    "{}.CSV",
    "{}.csv.txt",
]


def write_awkward_archive(folder: Path, seed: int = 1) -> str:
    """Write an edge-case archive generated deterministically from ``seed`` and return its path."""
    rng = random.Random(seed)
    files = [
        (
            name.format(feed.file_patterns[-1]),
            rng.choice(_TIMESTAMPS[21:30]),
            _random_csv(rng, feed),
        )
        for feed in FEEDS
        for name in _FILE_NAMES
    ]
    files += [
        ("empty_claims.csv", _TIMESTAMPS[0], ""),
        ("blank_fnol.csv", _TIMESTAMPS[0], "\ufeff\r\n \n"),
        ("bare_vehicles.csv", _TIMESTAMPS[1], "vehicle_id,doors"),
        (
            "neat_fnol.csv",
            _TIMESTAMPS[2],
            "a,b,c,d,e\n1,2024-02-29,TRUE,2024-03-05T09:05Z,3000000000",
        ),
        (
            "later_fnol.csv",
            _TIMESTAMPS[30],
            "a,b,c,d,e,f\n1.5,2024-2-9,true,2024-03-06,7,-0\n 2,,no",
        ),
    ]
    content = "payment_id,amount\n1,2\n3,4"
    names = [
        "copy.txt",
        "copy_payments.csv",
        "copy_claims_payments.csv",
        "copy_claims.csv",
    ]
    files += [
        (name, _TIMESTAMPS[22 + i // 2 * 2], content) for i, name in enumerate(names)
    ]
    near_duplicates = [
        f"\ufeff{content}",
        f"{content}\n",
        f"{content}\r",
        content.replace("t\n", "t\r\n"),
    ]
    files += [
        (f"near_{i}_payments.csv", _TIMESTAMPS[25], text)
        for i, text in enumerate(near_duplicates)
    ]
    return write_archive(
        folder,
        **{feed.raw_table: _random_raw_rows(rng, feed) for feed in FEEDS},
        landing_files=files,
        claim_audits=[
            (rng.randrange(300), None, rng.random() < 0.3) for _ in range(150)
        ],
        group_members=[("user_001", "account_users")] * 2
        + [("user_002", "account_users ")],
        erasure_requests=[
            (customer_id, rng.choice(_TIMESTAMPS[22:27]))
            for customer_id in [None, 2, 2, 99, *range(20, 40)]
        ],
    )


def _random_raw_rows(rng: random.Random, feed: Feed) -> list[tuple]:
    line_ids = rng.sample(range(10**6), 2 * len(_VALUES_BY_COLUMN[feed.key]))
    rows = [
        (*_record(rng, feed), rng.choice(_TIMESTAMPS), line_id) for line_id in line_ids
    ]
    rows += rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _record(rng: random.Random, feed: Feed) -> list:
    return [rng.choice(_VALUES_BY_COLUMN[name]) for name in feed.raw_columns]


def _random_csv(rng: random.Random, feed: Feed) -> str:
    header = [
        name for name in feed.raw_columns if name in feed.ids or rng.random() < 0.9
    ]
    header += rng.sample(
        [*feed.extra_columns, feed.key.upper(), "a.b `c`", "line_id", ""], 2
    )
    rng.shuffle(header)
    lines = [""] * rng.randrange(2) + [",".join(header)]
    for _ in range(25):
        record = dict(zip(feed.raw_columns, _record(rng, feed)))
        fields = [_format_csv_field(rng, record.get(name, "7")) for name in header]
        line = ",".join(rng.choice([*[fields] * 8, fields[:-2], [*fields, ""]]))
        lines += rng.choice([*[[line]] * 8, [line, " \t"], ["", line, line]])
    newline = rng.choice(["\n", "\r\n"])
    return rng.choice(["", "\ufeff"]) + newline.join(lines) + rng.choice(["", newline])


def _format_csv_field(rng: random.Random, value: object) -> str:
    text = "" if value is None else str(value).replace("\n", " ")
    if "," in text or '"' in text or rng.random() < 0.1:
        return '"' + text.replace('"', '\\"') + '"'
    return text
