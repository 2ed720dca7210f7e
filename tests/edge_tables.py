"""Small test tables covering both sides of every boundary and malformed values found in exports.

All data is synthetic, including the corrupted text.
"""

import random
from datetime import date, timedelta
from decimal import Decimal

from tests.support import (
    NOW,
    ago,
    at,
    event,
    export_row,
    feed_row,
    history_row,
    merchant,
    daily_stats_row,
    make_events,
    write_tables,
)

HOT_MERCHANT_ID = "MR00000001"

# The last two ids sort in opposite order by code point and by UTF-16 code unit.
EDGE_CASE_IDS = ["", " padded ", "mr00000001", "\uff21", "\U0001f600"]
KNOWN_MERCHANT_IDS = [
    HOT_MERCHANT_ID,
    *EDGE_CASE_IDS,
    *(f"M{number:02d}" for number in range(20)),
]
ACTIVE_MERCHANT_IDS = [*KNOWN_MERCHANT_IDS[:18], "unknown"]

EDGE_CASE_STRINGS = [
    "",
    " both sides ",
    'say "no", twice',
    "back\\slash\\",
    '\\"',
    "line\nbreak",
    "windows\r\nbreak",
    "lone\rreturn",
    "#comment",
    "café",
    "cafe\u0301",
    "x" * 5000,
]

EDGE_CASE_DATES = [
    None,
    "",
    "2025-02-29",
    "2025-3-7",
    " 2025-05-09",
    "2025-05-09\n",
    "2025-05-09T00:00:00",
    "+2025-05-09",
    "٢٠٢٥-05-09",
    "0000-01-01",
    "2024-02-29",
    "2024-06-30",
    "2024-07-01",
    "2026-06-30",
    "2026-07-01",
]

EDGE_CASE_AMOUNTS = [
    None,
    float("nan"),
    float("inf"),
    -float("inf"),
    1e16,
    9999999999999998.0,
]
EDGE_CASE_AMOUNTS += [
    1.005,
    2.675,
    -0.005,
    0.004999,
    -0.0,
    1e-30,
    99999999.994,
    99999999.995,
]
EDGE_CASE_STATUSES = [None, "", "failed", "Failed ", "Pending", "Failed"]

MAX_AMOUNT = "9999999999999999.99"


def _boundary_timestamps(*timestamps):
    return [
        ts + timedelta(seconds=offset) for ts in timestamps for offset in (-1, 0, 1)
    ]


def _random_window_events(
    rng, merchant_id, window_end, window_seconds, txn_count, failure_rate
):
    timestamps = (
        window_end - timedelta(seconds=rng.randrange(window_seconds))
        for _ in range(txn_count)
    )
    return [
        event(
            merchant_id,
            ts,
            rng.randrange(300),
            rng.random() < failure_rate,
            rng.choice(EDGE_CASE_STRINGS),
        )
        for ts in timestamps
    ]


def _merchant_rows():
    rows = [
        merchant(merchant_id, industry=EDGE_CASE_STRINGS[index % 3])
        for index, merchant_id in enumerate(KNOWN_MERCHANT_IDS[:-4])
    ]
    rows += [
        merchant(KNOWN_MERCHANT_IDS[-4], 1.0),
        merchant(KNOWN_MERCHANT_IDS[-3], signup=date(2027, 11, 25)),
    ]
    rows += [merchant(KNOWN_MERCHANT_IDS[-2], signup=date(2026, 7, 31))]
    return [
        *rows,
        (KNOWN_MERCHANT_IDS[-1], "books", date(2026, 8, 1), Decimal(0), 0.0, 0.0),
    ]


def _event_rows(rng):
    boundaries = _boundary_timestamps(
        NOW,
        *(
            ago(seconds=span)
            for span in (45, 600, 900, 3600, 3 * 3600, 86400, 90 * 86400)
        ),
        *map(
            at, ("2027-11-26", "2027-11-19", "2027-11-20", "2027-10-04", "2027-08-01")
        ),
    )
    rows = [
        event(merchant_id, ts, failed=True)
        for ts in boundaries
        for merchant_id in (HOT_MERCHANT_ID, "M00")
    ]
    for merchant_id in ACTIVE_MERCHANT_IDS:
        rows += _random_window_events(rng, merchant_id, NOW, 9 * 86400, 40, 0.1)
    rows += _random_window_events(
        rng, HOT_MERCHANT_ID, NOW, 2 * 86400, 900, 0.05
    ) + _random_window_events(rng, HOT_MERCHANT_ID, NOW, 500, 130, 0.6)
    rows += _random_window_events(
        rng, "M00", NOW, 900, 30, 0.5
    ) + _random_window_events(rng, "unknown", NOW, 900, 25, 0.4)
    rows += make_events("M01", at("2027-11-13"), 300, 9)
    rows += _random_window_events(rng, "M01", at("2027-11-20T00:06:00"), 900, 220, 0.55)
    rows += make_events("M01", at("2027-11-20"), 9, 6)
    rows += make_events("M02", at("2027-10-31T23:59:45"), 21, 9)
    rows += make_events("M03", ago(minutes=1), 100, 40) + make_events(
        KNOWN_MERCHANT_IDS[-4], ago(minutes=1), 100, 100
    )
    rows += [
        event(KNOWN_MERCHANT_IDS[-1]),
        *(event("M04", ago(hours=1), MAX_AMOUNT) for _ in range(12)),
    ]
    rows += [
        event(merchant_id, ago(hours=2), "77777.00") for merchant_id in EDGE_CASE_IDS
    ] + [event("M05", NOW, "-5")]
    for hours, (txn_count, failed_count) in enumerate(
        [(400, 8), (200, 190), (100, 45), (100, 20)]
    ):
        rows += make_events(
            "layered", ago(days=3, hours=hours), txn_count, failed_count
        )
    duplicates = rng.sample(rows, 20)
    return (
        rows
        + duplicates
        + duplicates[:5]
        + [(*row[:5], "Failed", "retry") for row in duplicates[3:9]]
    )


def _feed_rows(rng):
    rows = [feed_row(amount=amount) for amount in EDGE_CASE_AMOUNTS]
    rows += [feed_row(status=status) for status in EDGE_CASE_STATUSES]
    rows += [
        feed_row(merchant_id=edge_id, transaction_id=edge_id)
        for edge_id in [None, *EDGE_CASE_IDS]
    ]
    rows += [feed_row(event_time=None, payment_method=None, sender_id="once")]
    rows += [
        feed_row(received_at=ts)
        for ts in _boundary_timestamps(at("2027-11-26T20:00:00"))
    ]
    rows += [
        feed_row(event_time=ts)
        for ts in _boundary_timestamps(at("2027-11-26T14:30:00"), ago(seconds=30))
    ]
    for flush_index in range(40):
        received_at = NOW + timedelta(seconds=rng.uniform(0, 12 * 3600))
        rows += [
            feed_row(
                merchant_id=rng.choice(ACTIVE_MERCHANT_IDS),
                event_time=received_at
                - timedelta(seconds=rng.choice([-2.5, 0.999999, 70, 1e7])),
                amount=rng.randrange(10**5) / 1000,
                status=rng.choice(["Success", "Failed"]),
                failure_reason=rng.choice(EDGE_CASE_STRINGS),
                sender_id=f"sender{flush_index % 2}",
                flush_id=flush_index // 2,
                received_at=received_at,
            )
            for _ in range(rng.randint(1, 6))
        ]
    return rows + rows[::7]


def _history_rows(rng):
    rows = [history_row(day) for day in EDGE_CASE_DATES]
    rows += [
        history_row("2025-03-01", HOT_MERCHANT_ID, amount)
        for amount in EDGE_CASE_AMOUNTS[2:] + [None]
    ]
    rows += [
        history_row("2025-03-02", HOT_MERCHANT_ID, status=status)
        for status in EDGE_CASE_STATUSES
    ]
    rows += [
        history_row("2025-03-03", merchant_id) for merchant_id in [None, *EDGE_CASE_IDS]
    ]
    rows += [
        history_row("2025-04-01", rng.choice(ACTIVE_MERCHANT_IDS), reason=text)
        for text in EDGE_CASE_STRINGS
    ]
    rows += [(text, *[None] * 6) for text in EDGE_CASE_STRINGS]
    return rows + rows[::5]


def _export_rows():
    rows = [
        export_row(merchant_id, industry="") for merchant_id in KNOWN_MERCHANT_IDS[:-3]
    ]
    rows += [
        export_row(f"D{i}", signup_date=day) for i, day in enumerate(EDGE_CASE_DATES)
    ]
    rows += [
        export_row(f"A{i}", avg_ticket_size=amount)
        for i, amount in enumerate(EDGE_CASE_AMOUNTS)
    ]
    rows += [
        export_row("nan", decline_rate=float("nan")),
        export_row("none", industry=None),
    ]
    return [*rows, *rows[::4], export_row("inf", weekly_txn_rate=float("inf"))]


def _daily_stats_rows(rng):
    latest_day = date(2027, 8, 27)
    days = [
        date(2024, 6, 30),
        date(2025, 3, 1),
        date(2025, 5, 5),
        date(2026, 7, 1),
        latest_day,
    ]
    days += [latest_day - timedelta(days=age) for age in (6, 7, 90, 91)]
    rows = [
        daily_stats_row(HOT_MERCHANT_ID, rng.choice(days), 5, rng.randrange(3))
        for _ in range(30)
    ]
    for merchant_id in ACTIVE_MERCHANT_IDS[6:]:
        for day in rng.sample(days, 3):
            rows.append(
                daily_stats_row(merchant_id, day, 3, rng.randrange(4), rng.randrange(3))
            )
    rows += [daily_stats_row(merchant_id, days[3]) for merchant_id in EDGE_CASE_IDS]
    rows += [
        daily_stats_row(KNOWN_MERCHANT_IDS[-1], date(2026, 1, 1), 2, 2, "0"),
        daily_stats_row(KNOWN_MERCHANT_IDS[-3], days[1]),
    ]
    return [
        *rows,
        daily_stats_row("M00", latest_day, 3_000_000_000, 1, "1e25"),
        daily_stats_row("M01", latest_day, amount="-9"),
    ]


def _query_log_rows(rng):
    sizes = [0, 1023, 1024, 1152, 2**20 - 1, 2**30, 2**53 + 1, 2**63 - 1]
    rows = [
        (
            ts,
            "QueryFinish",
            f"SELECT 1 -- bench:{tag:032x}",
            rng.randrange(3),
            rng.randrange(2),
            size,
        )
        for tag, size in enumerate(sizes)
        for ts in _boundary_timestamps(NOW, ago(hours=1))[: tag + 1]
    ]
    tag = "ab" * 16
    queries = [
        f"bench:{tag}0",
        f"bench:{tag.upper()}",
        f"bench:1 bench:{tag}",
        f"query_log bench:{tag}",
    ]
    queries += [f"queryXlog bench:{tag}", "\U0001f600\n" * 60, "\U0001f600\n" * 60]
    event_types = ("QueryFinish", "QueryStart")
    return rows + [
        (NOW, event_type, query, 9, 1, 1)
        for query in queries
        for event_type in event_types
    ]


def _incident_rows():
    return [
        (1, HOT_MERCHANT_ID, ago(minutes=8), None, None),
        (2, HOT_MERCHANT_ID, ago(minutes=9), NOW, "overlaps the first"),
        (
            3,
            "M01",
            at("2027-11-19T23:55:00"),
            at("2027-11-19T23:56:00"),
            "spans both phases",
        ),
        (4, "M02", at("2027-11-01T00:14:30"), None, "begins at the last alert"),
        (
            5,
            "M02",
            at("2027-10-31T23:00:00"),
            at("2027-10-31T23:45:00"),
            "ends at the first",
        ),
        (6, "M00", NOW, ago(hours=1), "ends before it begins"),
        (7, "nobody", ago(days=30), None, "mistaken"),
    ]


def write_edge_tables(output_dir):
    rng = random.Random(7)
    return write_tables(
        output_dir,
        merchants=_merchant_rows(),
        merchant_export=_export_rows(),
        payment_events=_event_rows(rng),
        event_feed=_feed_rows(rng),
        history_transactions=_history_rows(rng),
        daily_merchant_stats=_daily_stats_rows(rng),
        query_log=_query_log_rows(rng),
        incident_reports=_incident_rows(),
    )
