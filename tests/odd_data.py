"""Generate small, seeded input tables with frequent nulls, duplicates, ties and boundary values.

All data is synthetic, including the deliberately malformed CSV lines.
"""

import random
from datetime import date, timedelta

from tests.support import parse_utc_timestamp

IDS = [None, None, 0, -7, 2**62, *range(1, 36)]
UNKNOWN_IDS = [900, 901]
ACTIONS = [None, 1, 1, 1, 3, 3, 3, 2, 7, 10, -4, 2**40]
COUNTS = [None, 0, -5, 5, 5, 1, 2, 30, 2**33]
PRODUCTS = [(1, "Lite", "Solo", 1200), (2, "Crew", "Team", 5400), (3, None, None, None)]
PRODUCTS += [(4, "Idle", "Team", 100), (0, "Zero", "Unknown", 7)]
CHANNELS = [
    *(None, "", " \t", "\u00a0\u3000", "unknown", "Unknown"),
    *("PPC", "PPC", " ppc\u00a0", "\tSeO", "SEO", "seo\u2003"),
    *(
        "paid  SOCIAL",
        "paid-social",
        "ÉVÉNEMENT",
        "партнёр",
        'Kiosk 24"',
        "Partner, retail",
    ),
    *("o'brien {x} \\n `50%`", "\U0001f600", "\uff5e", "x" * 300),
]
DAY_GAPS = [-1, 0, 0, 1, 7, 8, 15, 16, 29, 30, 31, 45, 46, 60, 90, 91]
SIGNUP_DAYS = [
    date(2025, 6, 30),
    date(2025, 11, 30),
    date(2025, 12, 1),
    date(2025, 12, 29),
]
SIGNUP_DAYS += [
    date(2026, 1, 11),
    date(2026, 3, 11),
    date(2026, 3, 12),
    date(2026, 4, 11),
]
SIGNUP_DAYS += [date(2026, 5, 2)]
ONE_MICROSECOND = timedelta(microseconds=1)
DELAYS = [
    timedelta(0),
    timedelta(hours=-3),
    timedelta(hours=168),
    timedelta(hours=168) + ONE_MICROSECOND,
]

MALFORMED_CUSTOMER_LINES = [
    "1,2025-02-30,PPC,,",
    "1,2025-01-01,PPC,2025-01-01,soon",
    "1,2025-1-1,PPC,,",
    "1,0000-01-01,PPC,,",
    "+1,2025-01-01,PPC,,",
    "9223372036854775808,,,,",
    '1,2025-01-01,"PPC,,',
    '1,2025-01-01,P"PC,,',
    '1,2025-01-01,"PPC" ,,',
    "1,2025-01-01,PPC,",
    "1,2025-01-01,PPC,,,",
    " ",
]
MALFORMED_USAGE_LINES = [
    "1,1",
    "1,1,1,",
    "1, 1,1",
    "1,1,1.0",
    "1,1,\u0663",
    '1,1,"1""',
    "1,1,-",
]
USAGE_HEADERS = [
    "\ufeffcustomerid,action_type_id,total_usage",
    '"total_usage","CUSTOMERID",action_type_id',
    "CustomerId,action_type_id,total_usage",
    "customerid,CUSTOMERID,total_usage",
    '"customerid,action_type_id,total_usage',
    "7,1,1",
    "",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Return generated rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def maybe_null(value, keep_prob=0.85):
        return value if rng.random() < keep_prob else None

    def with_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(rows)
        return rows

    def make_customer():
        signup = choice(SIGNUP_DAYS)
        subscribed = signup + timedelta(choice(DAY_GAPS))
        cancelled = subscribed + timedelta(choice(DAY_GAPS))
        dates = maybe_null(subscribed, 0.75), maybe_null(cancelled, 0.4)
        return choice(IDS), maybe_null(signup), choice(CHANNELS), *dates

    def make_usage():
        return choice(IDS + UNKNOWN_IDS), choice(ACTIONS), choice(COUNTS)

    def make_event(event_id):
        customerid, action, count = make_usage()
        midnight = parse_utc_timestamp(
            str(choice(SIGNUP_DAYS) + timedelta(choice(DAY_GAPS[:12])))
        )
        occurred_at = midnight + choice(
            [
                timedelta(0),
                timedelta(0),
                ONE_MICROSECOND,
                -ONE_MICROSECOND,
                timedelta(hours=5),
            ]
        )
        product = choice([None, 0, 1, 2, 3, 99])
        received_at = occurred_at + choice(DELAYS)
        return (
            event_id,
            customerid,
            action,
            product,
            count,
            maybe_null(occurred_at),
            received_at,
        )

    def make_update(update_id):
        updated_at = parse_utc_timestamp("2026-04-11") + timedelta(
            hours=rng.randrange(3)
        )
        is_deleted = rng.random() < 0.25
        return (
            update_id,
            updated_at,
            is_deleted,
            choice(IDS[::2] + UNKNOWN_IDS),
            *make_customer()[1:],
        )

    def make_spend(spend_id):
        channel = choice([*CHANNELS[4:], "radio"])
        return (
            spend_id,
            maybe_null(choice(SIGNUP_DAYS)),
            channel,
            maybe_null("spring"),
            choice(COUNTS),
        )

    def to_csv_line(row):
        fields = ["" if value is None else str(value) for value in row]
        quoted = ['"' + field.replace('"', '""') + '"' for field in fields]
        skip_quotes = [
            not {'"', ","} & set(field) and rng.random() < 0.8 for field in fields
        ]
        return ",".join(
            f if skip else q
            for f, q, skip in zip(fields, quoted, skip_quotes, strict=True)
        )

    def make_csv_lines(make_row, count):
        return with_duplicates([to_csv_line(make_row()) for _ in range(count)] + [""])

    def flatten_files(contents):
        return [
            (f"export {file_index}+%.csv", line_no, line)
            for file_index, lines in enumerate(contents)
            for line_no, line in enumerate(lines, 1)
        ]

    def make_snapshots(make_row, run_dates):
        rows, history = [], []
        for run_date in run_dates:
            rows = with_duplicates(
                [*filter(maybe_null, rows), *(make_row() for _ in range(15))]
            )
            history += [(run_date, *row) for row in rows]
        return history

    usage_header = "CUSTOMERID,action_type_id,total_usage"
    return {
        "customers_raw": with_duplicates([make_customer() for _ in range(70)]),
        "usage_raw": with_duplicates([make_usage() for _ in range(160)]),
        "usage_events": with_duplicates([make_event(n) for n in range(500)]),
        "customer_updates": with_duplicates([make_update(n) for n in range(40)]),
        "customer_products": with_duplicates(
            [(choice(IDS), choice([None, 0, 1, 2, 3, 99])) for _ in IDS]
        ),
        "marketing_spend": with_duplicates([make_spend(n) for n in range(50)]),
        "action_labels": [
            (1, "Create"),
            (2, "Create"),
            (3, None),
            (0, "Zero"),
            (50, "Résumé"),
        ],
        "products": PRODUCTS,
        "customer_csv_lines": flatten_files(
            [
                ["\ufeffId,Signed up", *make_csv_lines(make_customer, 60)],
                [
                    "5,2025-01-01,PPC,,",
                    "5,2025-01-01,PPC,,",
                    "-0,1000-01-01,a\rb,9999-12-31,",
                ],
                ["", *make_csv_lines(make_customer, 3)],
                ["only a header"],
                *(
                    ["header", *make_csv_lines(make_customer, 2), malformed]
                    for malformed in MALFORMED_CUSTOMER_LINES
                ),
            ]
        ),
        "usage_csv_lines": flatten_files(
            [
                [
                    usage_header,
                    *make_csv_lines(make_usage, 150),
                    "-9223372036854775808,001,0",
                ],
                [usage_header],
                [
                    "note,total_usage,action_type_id,customerid",
                    '"a, ""b""",4,1,2',
                    ",,,",
                ],
                *([header, "3,1,3", "1,3,1"] for header in USAGE_HEADERS),
                *(
                    [usage_header, *make_csv_lines(make_usage, 2), malformed]
                    for malformed in MALFORMED_USAGE_LINES
                ),
            ]
        ),
        "customer_snapshots": make_snapshots(
            make_customer, SIGNUP_DAYS[:3] + SIGNUP_DAYS[5:7]
        ),
        "usage_snapshots": make_snapshots(make_usage, SIGNUP_DAYS[1:6]),
    }
