"""Small edge-case versions of all input tables, with a high rate of every kind of data quality issue.

All data is synthetic, including the corrupted CSV lines and certificates. Values are drawn from low-cardinality
domains so that ties, duplicates and boundary cases occur together.
"""

import hashlib
import json
from datetime import date, datetime, timedelta
from random import Random

from tallyseal.sources.schemas import FEED_FIELDS

REGISTRY = [
    ("dau", "product", "day", "count", "usage.py"),
    ("wau", "product", "week", "count", "usage.py"),
    ("mau", "product", "month", "count", "usage.py"),
    ("storage_gb_active", "platform", "day", "revenue", "usage.py"),
    ("paying_users_monthly", "billing", "month", "count", "revenue.py"),
    ("paid_conversion", "billing", "month", "ratio", "revenue.py"),
    ("net_mrr", "billing", "month", "revenue", "revenue.py"),
    ("net_revenue_mom", "billing", "month", "ratio", "revenue.py"),
]

# The last two values sort differently by code point than by UTF-16 code unit.
_TEXTS = [None, "", "a", "A", "a ", 'say "hi", twice', "é", "～", "\U0001f600"]
_USERS = [None, -(2**63), -1, 0, *range(1, 10), 2**63 - 1]
_LOAD_TIMES = [
    "2025-12-30",
    "2026-01-31 23:00",
    "2026-02-01",
    "2026-03-01",
    "2026-03-01 06:00",
    "2026-03-09 07:00",
]
_EVENT_TIMES = [
    "2025-12-31 23:30",
    "2026-01-04 23:30",
    "2026-02-28 23:00",
    "2026-03-08 01:45",
    "2026-03-31 23:30",
]
_BILLING_DATES = "2025-10-01 2025-12-01 2026-01-01 2026-02-01 2026-02-28 2026-03-30 2026-03-31 2026-04-01".split()
_TOTALS = [
    None,
    0.0,
    -0.0,
    0.00005,
    100.0,
    100.005,
    110.0,
    300.0,
    -100.0,
    1e-320,
    1e308,
    float("nan"),
    float("inf"),
]

_CSV_VALUES = {
    "bigint": ["1", "2", '"3"', "007", "-4", "", '""', "9223372036854775807"],
    "double": ["12", "12.5", '"-0.25"', ""],
    "date": ["2026-01-01", "2026-02-01", '"2026-03-01"', "2024-02-29", ""],
    "timestamp_ntz": [
        "2026-01-05 10:00:00",
        "2026-03-08 02:30:00",
        '"2026-03-30 23:59:59"',
        "",
    ],
    "string": [
        "pro",
        " pad ",
        '"a,b"',
        '"say ""hi"""',
        '""""',
        "é\U0001f600",
        "back\\slash",
        "",
        '""',
    ],
}
_BAD_CSV_VALUES = {
    "bigint": ["9223372036854775808", "+5", " 1", "1.0", "١", "-"],
    "double": ["1e3", ".5", "5.", "1.234", "NaN"],
    "date": ["2026-02-30", "2026-1-5", "2026-01-01 ", "0000-01-01"],
    "timestamp_ntz": [
        "2026-01-05T10:00:00",
        "2026-01-05 24:00:00",
        "2026-01-05 10:00:60",
        "2026-01-05",
    ],
    "string": ['a"b', '"open', '"a"b', "one,more"],
}


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = Random(seed)
    return {
        **_generate_feeds(rng),
        **_generate_team_runs(rng),
        "feed_lines": _generate_feed_lines(rng),
        "evidence_files": _generate_evidence_files(rng),
        "metric_registry": REGISTRY,
    }


def serialize_certificate(certificate: dict, **json_kwargs) -> str:
    """Serialize a certificate to JSON, adding the SHA-256 checksum of its key-sorted `json.dumps` output."""
    checksum = hashlib.sha256(
        json.dumps(certificate, sort_keys=True).encode()
    ).hexdigest()
    return json.dumps({**certificate, "checksum": checksum}, **json_kwargs)


def _generate_feeds(rng: Random) -> dict[str, list[tuple]]:
    def make_rows(count, *domains):
        load_times = [datetime.fromisoformat(time) for time in _LOAD_TIMES]
        rows = [
            tuple(rng.choice(domain) for domain in (*domains, load_times))
            for _ in range(count)
        ]
        return rows + rng.sample(rows, count // 8)

    offsets = [timedelta(seconds=seconds) for seconds in (0, 1, 1800, 1801, 3600, 5401)]
    times = [
        None,
        *(
            datetime.fromisoformat(time) + offset
            for time in _EVENT_TIMES
            for offset in offsets
        ),
    ]
    months = [None, *map(date.fromisoformat, _BILLING_DATES)]
    amounts = [None, 0.0, 0.1, 0.2, 12.0, 19.99, -5.01, 1234567.89]
    plans = [None, "free", "plus", "pro", "team", "Pro", "team "]
    # The sum of these byte counts overflows a signed 64-bit integer.
    outliers = [
        (
            900 + n,
            100 + n,
            datetime(2026, 3, 20),
            "sync",
            2**60 + n,
            datetime(2026, 4, 1, 6),
        )
        for n in range(12)
    ]
    return {
        "users": make_rows(24, _USERS[:-3], months, _TEXTS, _TEXTS),
        "usage_events": make_rows(
            240, [None, *range(150)], _USERS, times, _TEXTS, [None, -7, 0, 1, 10**10]
        )
        + outliers,
        "subscriptions": make_rows(
            90, [None, *range(20)], _USERS, plans, months, amounts
        ),
        "refunds": make_rows(
            90, [None, *range(60)], [None, *range(23)], months, amounts
        ),
    }


def _generate_team_runs(rng: Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    as_of = date(2026, 3, 15)
    sources = [None, {"max_event_date": None, "row_count": 0}]
    sources += [
        {"max_event_date": as_of - timedelta(days=lag), "row_count": 5}
        for lag in (-1, 2, 3, 31, 32)
    ]
    grains = [None, "day", "Day", "month"]
    kinds = [None, "count", "Count", "revenue"]

    definitions = [
        (
            rng.randrange(7),
            choice(_TEXTS),
            None,
            rng.choices(_TEXTS, k=choice([0, 1, 2])),
            "",
        )
        for _ in range(50)
    ]
    readings = [
        (
            rng.randrange(7),
            choice(_TEXTS),
            choice(_TEXTS),
            choice(grains),
            choice(kinds),
            choice(_TEXTS),
        )
        + (choice(_TOTALS), choice(_TOTALS), choice([10.0, 200.0, *_TOTALS]))
        for _ in range(300)
    ]
    # Run 8 is a long dependency chain of failing metrics; run 9 has no metrics.
    definitions += [
        (8, f"m{n}", "derived", [f"m{n - 1}"] if n else None, "chain.py")
        for n in range(11)
    ]
    readings += [
        (8, f"m{n}", "owner", "day", "count", "chain.py", 1.0, 2.0, None)
        for n in range(11)
    ]
    return {
        "cert_runs": [
            (run_id, "team", as_of, choice(sources), choice(sources))
            for run_id in range(1, 10)
        ],
        "metric_definitions": definitions,
        "metric_readings": [
            (reading_id, *reading) for reading_id, reading in enumerate(readings)
        ],
    }


def _generate_feed_lines(rng: Random) -> list[tuple]:
    def make_line(types):
        return ",".join(
            rng.choice((_BAD_CSV_VALUES if rng.random() < 0.1 else _CSV_VALUES)[dtype])
            for dtype in types
        )

    files = {
        ("invoices", "x.csv"): ["id", "1", ""],
        ("users", "only a header.csv"): ["user_id"],
    }
    for feed, fields in FEED_FIELDS.items():
        header, types = ",".join(fields), list(fields.values())
        files[feed, "a+b=100%.csv"] = [
            header,
            "",
            " ",
            header,
            make_line(types[1:]),
            *(make_line(types) for _ in range(80)),
        ]
        files[feed, "_headless.csv"] = [
            ",".join(_CSV_VALUES[dtype][0] for dtype in types)
        ] * 3
    rows = [
        (*file, line_number, text)
        for file, lines in files.items()
        for line_number, text in enumerate(lines, 1)
    ]
    return [(line_id, *row) for line_id, row in enumerate(rng.sample(rows, len(rows)))]


def _generate_evidence_files(rng: Random) -> list[tuple]:
    choice = rng.choice

    def make_certificate_text():
        statuses = ["PASS"] * 6 + ["FAIL", "SKIP", "pass", None]
        gates = [
            {"name": name, "status": choice(statuses), "detail": choice(_TEXTS)}
            for name in ("governed", "fresh")
        ]
        certificate = {
            "metric": choice(_TEXTS[-3:]),
            "owner": choice(_TEXTS),
            "gates": choice([gates] * 9 + [[]]),
            "semantic_value": choice([None, 3, 0.1, 1e22]),
            "variance_pct": choice([None, 0.0, -0.0, -1e-7, 5.25, 1234.56789]),
            "as_of": choice([None, "2025-10-01", "2025-10-02", "2025-10-03"]),
        }
        text = serialize_certificate(certificate, indent=choice([None, 2]))
        corrupted = [
            text[:-9],
            "",
            f"{text} x",
            f"[{text}]",
            f"{text},{text}",
            text.replace("PASS", "FAIL"),
        ]
        corrupted += [
            json.dumps({**certificate, **override})
            for override in ({}, {"metric": 5}, {"gates": {}})
        ]
        return choice([text] * 20 + corrupted)

    files = []
    for bundle_id in range(20):
        contents = {
            f"metric_certificate_{n}.json": make_certificate_text() for n in range(5)
        }
        contents |= {
            "_done": "",
            ".lock": "x",
            "old_MANIFEST.sha256": "x",
            "～": "é",
            "\U0001f600": "",
            "a  b ": "x",
        }
        if bundle_id % 2:
            lines = [
                f"{hashlib.sha256(text.encode()).hexdigest()}  {name}"
                for name, text in contents.items()
            ]
            lines += [f"{'0' * 64}  {name}" for name in ("_done", "lost.txt", "")] + [
                f"{'F' * 64}  upper.txt",
                "junk",
            ]
            contents["MANIFEST.sha256"] = "\n".join(rng.sample(lines, 12))
        files += [
            (bundle_id, f"team {bundle_id % 3}", name, text)
            for name, text in contents.items()
        ]
    files += [(98, "team 0", ".lock", "x"), (99, "team 0", "MANIFEST.sha256", "\n")]
    return [(file_id, *row) for file_id, row in enumerate(files)]
