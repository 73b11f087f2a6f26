"""Edge-case tables that only just satisfy the input contracts. All content, including corrupt text, is synthetic."""

import math
import random
from datetime import date, timedelta

from ledgermill.schema import LEDGER_KEY
from tests.builders import (
    bronze_row,
    day,
    encoded,
    make_export_line,
    make_ledger_row,
    listed,
    notification,
)

# The last two sort differently by code point than by UTF-16 code unit.
_EDGE_CASE_CODES = [
    "",
    " ",
    " 01",
    "01 ",
    "1",
    "NCC",
    "ncc",
    "bud",
    "É",
    "é",
    "x" * 300,
    "～",
    "\U0001f4b6",
]
_INVALID_MONTHS = [
    None,
    "",
    "202613",
    "202600",
    "20261",
    "2026-1",
    " 20261",
    "+20261",
    "000001",
    "２０２６０１",
]
_EDGE_CASE_AMOUNTS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, 1.0, 1.0]
_FILES = ["a.csv", "b.CSV", "sub/c.csv", "plan (2).csv", "é+%20.csv"]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build rows for every input table, covering nulls, ties, duplicates, hot keys, tiny loads and malformed messages."""
    rng = random.Random(7)
    return {
        "budget_bronze": _bronze(rng),
        "budget_ledger": _make_ledger_rows(rng),
        "export_lines": _make_export_lines(),
        "storage_notifications": _make_notifications(rng),
        "storage_objects": _make_listing(),
    }


def _random_codes(rng: random.Random, edge_cases: list) -> dict:
    typical_codes = {
        "cost_center": ["C1", "C2", "P1"],
        "profit_center": ["P1", "P2"],
        "area": ["01"],
        "company": ["01", "02"],
        "account": ["600", "700"],
        "phase": ["BUD", "BUD", "RF1"],
        "audit": ["A0"],
    }
    codes = {
        name: rng.choice(edge_cases if rng.random() < 0.03 else choices)
        for name, choices in typical_codes.items()
    }
    return {**codes, "period_type": rng.choice(["MTH", "YTD", None])}


def _random_amount(rng: random.Random) -> float:
    return rng.choice([100.0, -100.0, 120.0, round(rng.uniform(-900, 900), 3)])


def _bronze(rng: random.Random) -> list[dict]:
    rows = [
        bronze_row(
            (
                rng.choice(_EDGE_CASE_AMOUNTS)
                if rng.random() < 0.1
                else _random_amount(rng)
            ),
            month=rng.choice(
                _INVALID_MONTHS
                if rng.random() < 0.05
                else ["202512", "202601", "202603", "202607"]
            ),
            load=rng.choice([0, 40, 120, 250, 280]),
            file=f"pending/{rng.choice(_FILES)}",
            **_random_codes(rng, [None, None, None, *_EDGE_CASE_CODES]),
        )
        for _ in range(1400)
    ]
    rows += [
        bronze_row(_random_amount(rng), load=rng.choice([40, 250])) for _ in range(700)
    ]
    rows += rng.sample(rows, 50)
    outliers = [
        ("600", 1.88e15),
        ("700", -1.879e15),
        ("600", -1.88e15),
        ("800", -1.7e15),
    ]
    rows += [
        bronze_row(amount, account=account, company="01", area="01", load=280)
        for account, amount in outliers
    ]
    rows += [
        bronze_row(10.0**exponent, account="700", load=120) for exponent in (5, 7, 9)
    ]
    rows += [
        bronze_row(9e14, company=None, load=40),
        bronze_row(3e8, account="alone", load=200),
    ]
    rows += [
        bronze_row(None, load=210),
        bronze_row(5.0, month="000101", load=40),
        bronze_row(month="999912", load=300),
    ]
    rows += [bronze_row(account=f"loaded in 1943, {i}", load=-30_000) for i in range(2)]
    monthly_fields = [
        {"month": f"2025{month_number:02d}", "file": "pending/year.csv"}
        for month_number in range(1, 13)
    ]
    rows += [
        bronze_row(**fields, load=load)
        for load in (40, 120, 250)
        for fields in monthly_fields
    ]
    rows += [
        bronze_row(**monthly_fields[0], load=250),
        bronze_row(file="elsewhere/x.csv", load=120),
    ]
    rng.shuffle(rows)
    return rows


def _make_ledger_rows(rng: random.Random) -> list[dict]:
    months = [
        date(2024, 3, 1),
        date(2025, 1, 1),
        date(2025, 12, 1),
        date(2026, 1, 1),
        date(2026, 5, 1),
    ]
    rows = [
        make_ledger_row(
            _random_amount(rng),
            month=rng.choice(months),
            **_random_codes(rng, _EDGE_CASE_CODES),
        )
        for _ in range(500)
    ]
    for month_number in range(1, 13):
        month = date(2025, month_number, 1)
        rows.append(
            make_ledger_row(
                7.1, month=month, profit_center="flat", cost_center="shared"
            )
        )
        rows.append(
            make_ledger_row(
                month_number * 1.5,
                month=month,
                profit_center="rising",
                cost_center="shared",
            )
        )
        rows.append(
            make_ledger_row(
                0.0,
                month=month,
                profit_center="idle",
                cost_center="NCC",
                company="zeros",
            )
        )
        entered_amount = {2: -0.0, 3: -712.0, 5: 1.0, 8: 2100.0, 9: -7120.0}.get(
            month_number, -7.12
        )
        rows.append(
            make_ledger_row(entered_amount, month=month, profit_center="slipped")
        )
    rows += [
        make_ledger_row(5000.0, account=f"tied{i}", cost_center=f"T{i}")
        for i in range(25)
    ]
    rows += [
        make_ledger_row(amount, company="cancels", account=str(amount))
        for amount in (0.1, 0.2, -0.3)
    ]
    rows += [
        make_ledger_row(4.0, company="cancels", month=months[-1]),
        make_ledger_row(-4e9, account="700", company="02"),
    ]
    return list({tuple(row[name] for name in LEDGER_KEY): row for row in rows}.values())


def _make_export_lines() -> list[dict]:
    amounts = [
        "",
        " 12.5 ",
        "-1e3",
        ".5",
        "12,5",
        "1 000",
        "12d",
        "0x10",
        "NaN",
        "-Infinity",
        '"7"',
        "inf",
    ]
    amount_lines = [
        make_export_line(amount, account=str(i)) for i, amount in enumerate(amounts)
    ]
    irregular_lines = [
        "",
        " \t ",
        "202601\tC1",
        make_export_line() + "\t",
        make_export_line() + "\textra",
        make_export_line(cost_center='"C\t1"', audit="RÉGUL"),
        make_export_line(company='"never closed'),
        make_export_line(area="", phase=" BUD ", account="back\\slash"),
        make_export_line().replace("\t", ";"),
    ]
    files = {
        "pending/a.csv": amount_lines + irregular_lines,
        "pending/a [copy] (2).csv": irregular_lines[::-1] + amount_lines,
        "pending/b.CSV": amount_lines + amount_lines[:1],
        "pending/é+%20.csv": amount_lines + amount_lines[1:2],
        "pending/sub/year=2026/c.csv": amount_lines,
        "pending/_b.csv": [
            "\xef\xbb\xbf" + amount_lines[1],
            "\x1a",
            "\x0c",
            "\x00\t\x00",
        ],
        "pending/.c.csv": amount_lines[:2],
        "pending/_sub/plan 10:30.csv": amount_lines[:4],
        "pending/blank.csv": [" "],
        "pending/notes.txt": ["not an export"],
        "processing/left.csv": amount_lines[:3],
        "processing/a.csv": amount_lines[:2],
        "processed/a.csv": [""],
        "processed/done.csv": irregular_lines,
    }
    return [
        {"file_name": name, "line_no": 3 * i, "line_bytes": line.encode("iso-8859-1")}
        for name, lines in files.items()
        for i, line in enumerate(lines)
    ]


def _make_notifications(rng: random.Random) -> list[dict]:
    names = [
        *_FILES,
        "a.csv",
        "a.csv",
        "gone.csv",
        "folder/",
        "folder/.keep",
        "x.KEEP",
        "notes.txt",
        "a.csv ",
    ]
    delays = [timedelta(minutes=minutes) for minutes in (0, 30, 60, 91, 200, 24 * 60)]
    rows = [
        notification(
            message_id,
            rng.choice(names),
            bucket=rng.choice(["landing", "landing", "other"]),
            at=day(rng.choice([0, 31, 40, 250, 300]))
            - rng.choice(delays)
            + timedelta(0, 0, rng.randint(-1, 1)),
        )
        for message_id in rng.sample(range(1000), 200)
    ]
    bodies = [
        {"bucket": "landing", "name": "sub/c.csv"},
        {"bucket": "landing", "name": 7},
        {"bucket": "", "name": "a.csv"},
        {"item": {"bucket": "landing", "name": "a.csv"}},
        '[{"bucket": "landing", "name": "a.csv"}]',
        '{"bucket": "landing", "name": "a.csv"',
        '{"bucket": "landing", "name": "a.csv"} and more',
        "null",
        b"\xff\xfe",
    ]
    for i, body in enumerate([None, "", "not base64!", *map(encoded, bodies)]):
        rows += [
            notification(1000 + i, body=body),
            notification(2000 + i, "b.CSV", bucket="", body=body),
        ]
    rows += rng.choices(rows, k=60)
    rng.shuffle(rows)
    return rows


def _make_listing() -> list[dict]:
    landing = [*_FILES, "folder/", "folder/.keep", "notes.txt", "unannounced.csv"]
    raw_zone = [
        "pending/",
        "pending/a.csv",
        "processed/a.csv",
        "processing/b.CSV",
        "pending/new.csv",
        "pending/new.CSV",
        "pending/sub/new.csv",
        "processed/old.csv",
        "scripts/job.csv",
    ]
    return [
        *map(listed, landing),
        listed("a.csv", "other"),
        *[listed(name, "raw-zone") for name in raw_zone],
    ]
