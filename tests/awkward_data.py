"""Generate a small dataset of mostly edge cases. All accounts, alerts and malformed lines are synthetic."""

import random
from pathlib import Path

from ledgerscan.schemas import (
    ACCOUNT_SCHEMA,
    ALERT_SCHEMA,
    CATALOG_SCHEMA,
    LINE_SCHEMA,
    PAYMENT_SCHEMA,
    UPDATE_SCHEMA,
)
from tests.support import Payment, money, make_payment_rows, write_parquet

ACCOUNTS = ["HUB"] * 12 + [f"C{number}" for number in range(1, 36)]
ACCOUNTS += [None, None, "", "c1", "C1 ", "Ç7", 'C2 "B"', "C3,2", "\U0001f4b8", "Ｃ"]
AMOUNTS = [
    None,
    0,
    -50,
    -9000,
    0.01,
    100,
    90,
    89.99,
    4000,
    5000,
    6000,
    8000,
    8100,
    9000,
    9000,
    9500.5,
]
AMOUNTS += [9999.99, 10000, 10000, 45000, 49999.99, 50000, 50000, 250000, 12345678.9]
TYPES = ["TRANSFER"] * 9 + ["CASH_OUT"] * 9 + ["PAYMENT", "transfer", "TRANSFER ", None]
STEPS = (
    [None] * 8
    + [-73, -72, -1, 0, 23, 24, 71, 72, 95, 96] * 4
    + list(range(-30, 210))
    + [501, 600, 10**6]
)
RULES = [
    "RAPID_MOVEMENT",
    "VELOCITY_SPIKE",
    "DORMANT_ACTIVITY",
    "DORMANT_ACTIVITY ",
    "Rapid Movement",
    "A,B",
    "",
]
ALERT_DETAILS = [
    None,
    "",
    " padded ",
    'say "hi"',
    "a\\b\\",
    'end\\"',
    "two\nlines",
    "cr\r\nlf\r",
]
ALERT_DETAILS += ["#1", "счёт, 送金", "x" * 9000]

HEADER = "step,type,amount,nameOrig,oldbalanceOrg,nameDest,isFraud"
RAW_NUMBERS = [
    "",
    "+5",
    "-0",
    "1.25E7",
    "310.455",
    "-0.005",
    "4.2E19",
    '"1,204.50"',
    "$88.10",
    " 7",
    "٣",
    "NaN",
    '"12"',
]
RAW_NUMBERS += [
    "2147483648",
    "9223372036854775808",
    "9999999999999999.994",
    "9999999999999999.995",
    "1e-3",
    "1.",
    ".5",
]


def write_tables(data_dir: Path, empty: bool = False) -> str:
    """Write all six tables with deterministic contents and return the directory path."""
    rng = random.Random(20)
    payments = _generate_payments(rng)
    tables = {
        "payments": (payments, PAYMENT_SCHEMA),
        "payment_lines": (_generate_lines(rng, payments), LINE_SCHEMA),
        "payment_updates": (_generate_updates(rng, payments), UPDATE_SCHEMA),
        "accounts": (_generate_accounts(rng), ACCOUNT_SCHEMA),
        "past_alerts": (_generate_alerts(rng), ALERT_SCHEMA),
        "rule_catalog": (_catalog(), CATALOG_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        rng.shuffle(rows)
        write_parquet(data_dir / f"{name}.parquet", [] if empty else rows, schema)
    return str(data_dir)


def _generate_payments(rng: random.Random) -> list[tuple]:
    def make_payment(sender: str | None) -> Payment:
        field_choices = (
            STEPS,
            AMOUNTS,
            [sender],
            ACCOUNTS,
            TYPES,
            [0] * 20 + [1, None],
            [None, 0, 9000, 0.01],
        )
        return Payment(*map(rng.choice, field_choices))

    payments = [make_payment(rng.choice(ACCOUNTS)) for _ in range(520)]
    payments += [make_payment(f"RARE{rng.randrange(60)}") for _ in range(100)]
    payments += rng.sample(payments, 40)
    payments += [
        Payment(step, 9000, *pair)
        for step in (40, 41, 42)
        for pair in (("HUB", "C1"), ("C1", "HUB"))
    ] * 2
    rows = make_payment_rows(payments)
    # Draw negative and positive IDs from both a narrow and a very wide range.
    ids = sorted(
        rng.sample(range(-(2**61), 2**61), 300)
        + rng.sample(range(-200_000, 200_000), len(rows) - 300)
    )
    return [(txn_id, *row[1:]) for txn_id, row in zip(ids, rows)]


def _generate_lines(rng: random.Random, payments: list[tuple]) -> list[tuple]:
    def format_field(value: object) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if set(text) & set('",') or rng.random() < 0.1
            else text
        )

    def format_line(*values: object) -> str:
        return ",".join(map(format_field, values))

    plain = [
        format_line(step, txn_type, amount, orig, balance, dest, is_fraud)
        for _, step, txn_type, amount, orig, dest, balance, is_fraud in payments
    ]
    reordered = [
        format_line(
            dest,
            orig,
            rng.choice(["", 'see "note", 2', "é" * 5000]),
            txn_type,
            step,
            balance,
            amount,
            is_fraud,
            "x",
            1,
        )
        for _, step, txn_type, amount, orig, dest, balance, is_fraud in payments[:60]
    ]
    malformed = [
        "",
        HEADER,
        " ",
        "1,TRANSFER,5",
        "1,TRANSFER,5,A,0,B,0,",
        '1,TRANSFER,5,"A,0,B,0',
        ",,,,,,",
    ]
    malformed += [
        '1,TRANSFER,5,A"x,0,B,0',
        '1,TRANSFER,5,"A"x,0,B,0',
        '1,TRANSFER,5,"",0,"""",0',
    ]
    for number in RAW_NUMBERS:
        malformed += [
            f"{number},TRANSFER,5,A,0,B,0",
            f"1,CASH_OUT,{number},A,0,B,0",
            f"1,DEBIT,5,A,{number},B,0",
        ]
        malformed += [f"1,TRANSFER,5,A,0,B,{number}"]
    files = {
        "plain.csv": ["", "", HEADER, *plain],
        "Plain.csv": [
            'nameDest,"nameOrig",memo,type,step,oldbalanceOrg,amount,isFraud,branch,amount',
            *reordered,
        ],
        "damaged.csv": [HEADER, *malformed],
        "wrong_case.csv": [HEADER.lower(), *plain[:3], '"'],
        "broken_header.csv": ['"' + HEADER, *plain[:2]],
        "header_only.csv": [HEADER],
        "blank.csv": ["", ""],
    }
    # Interleave line IDs across files.
    return [
        (line_index * len(files) + file_index, name, text)
        for file_index, (name, lines) in enumerate(files.items())
        for line_index, text in enumerate(lines)
    ]


def _generate_updates(rng: random.Random, payments: list[tuple]) -> list[tuple]:
    target_ids = [row[0] for row in payments[::8]] + list(range(300_000, 300_020))
    updates = []
    for update_id in range(200):
        kind = rng.choice(["NEW", "CORRECT", "CORRECT", "VOID", "void"])
        values = (
            (None,) * 7
            if kind == "VOID" and rng.random() < 0.8
            else rng.choice(payments)[1:]
        )
        updates.append((update_id, rng.choice(target_ids), kind, *values))
    return updates + rng.choices(updates, k=30)


def _generate_accounts(rng: random.Random) -> list[tuple]:
    account_ids = sorted({account for account in ACCOUNTS if account is not None})[
        ::2
    ] + ["RARE1", "RARE2", "IDLE"]
    field_choices = (
        ["personal", "personal", "business", "unknown", None],
        ["high", "High", "low", None],
        [None, -9000, 50],
    )
    return [(account, *map(rng.choice, field_choices)) for account in account_ids]


def _generate_alerts(rng: random.Random) -> list[tuple]:
    amounts = [money(amount) for amount in [*AMOUNTS, 500000, 500000.01, -9000.5]]
    alerts = [
        tuple(map(rng.choice, (ACCOUNTS, RULES, amounts, ALERT_DETAILS, [None, 2, 7])))
        for _ in range(400)
    ]
    return alerts + alerts[:30] + [(None, "NO_ACCOUNT", None, None, None)]


def _catalog() -> list[tuple]:
    return [
        ("STRUCTURING", "Structuring", 1),
        ("VELOCITY_SPIKE", "Velocity Spike", 2),
        ("DORMANT_ACTIVITY", "Dormant Activity", 3),
        ("RAPID_MOVEMENT", "Rapid Movement", 2),
    ]
