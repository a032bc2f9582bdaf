"""Small synthetic test feeds that maximize key collisions and edge cases.

Keys come from small pools, skewed so that one value per pool accounts for a third of the rows. Timestamps fall on and
next to every boundary that a job uses, text includes quotes, line breaks and non-BMP characters, any nullable column
may be null, and rows are duplicated. The statement lines are deliberately corrupted.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from itertools import product

from tallyhouse.config import (
    KNOWN_COMMENTS,
    RECHARGE,
    TRANSFER_TYPES,
    UNKNOWN_MOBILE,
    WALLET_ACCOUNT,
)
from tests.support import (
    HEADER,
    to_decimal,
    record,
    make_statement_lines,
    make_statement_path,
)

_TICK = timedelta(microseconds=1)
_DAYS = [
    date(2022, 8, 7),
    date(2022, 7, 30),
    date(2022, 7, 31),
    date(2022, 8, 1),
    date(2022, 8, 6),
    date(2022, 8, 10),
]
_TIMES_OF_DAY = [
    "10:00",
    "00:00",
    "06:00",
    "10:05",
    "10:10",
    "10:30",
    "10:30:00.000001",
    "11:00",
    "18:30",
    "23:59:59.999999",
]
# Min and max sentinel dates, a pre-epoch timestamp, and one in the test time zone's daylight saving gap.
_EXTREME_TIMESTAMPS = [
    datetime.min,
    datetime(9999, 12, 31),
    datetime(1969, 12, 31, 23, 59, 59),
    datetime(2022, 10, 2, 2, 30),
]
_DELAYS = [
    timedelta(hours=hours) + tick
    for hours, tick in product((0, -2, 1, 20, 24, 48, 120), (_TICK * 0, _TICK))
]
_EDGE_CASE_STRINGS = [
    "",
    " ",
    'say "hi", ok',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\\",
    '"',
    "#1",
    "é",
    "￮",
    "😀",
    "null",
    "\t1 ",
]
_REQUESTS = [f"R{number}" for number in range(90)] + _EDGE_CASE_STRINGS
_SHARED_REFERENCES = [f"T{number:03}" for number in range(60)] + _EDGE_CASE_STRINGS
_GATEWAY_ONLY = [
    "".join(letters) for letters in product("0aB", "1-2", "xé😀", ("", "77", "7777777"))
]
_BANK_ONLY = [
    "".join(letters) for letters in product("Ab ", "123", "Xé", ("", "77", "7777787"))
] + ["NOREF", "000"]
_RETAILERS = ["A", "B", "C", "D", "E", "a", "", "￮", "😀"]
_WALLETS = [f"W{number}" for number in range(14)] + ["", "w0"]
_AMOUNTS = [
    100,
    200,
    200,
    300,
    0,
    -50,
    0.01,
    99.5,
    94.1,
    100_000,
    100_000.01,
    200_000,
    500_000,
    1_000_000,
]
_LARGEST_AMOUNT = "9999999999999999.99"
_COMMENTS = [
    *KNOWN_COMMENTS * 3,
    RECHARGE.lower(),
    f" {RECHARGE}…",
    RECHARGE.replace("i", "İ"),
    "Bill payment",
    "",
]
_MOBILES = [UNKNOWN_MOBILE, "", "100000000", "1000000001\n", "١٠٠٠٠٠٠٠٠١"]
_CORRUPT_FIELDS = {
    "transaction_date": [
        "07/08/2022 10:00",
        "31/02/2022 10:00",
        "2022-02-30 10:00:00",
        "2022-08-07",
        "",
        '""',
    ],
    "cod_account_number": ["XX77", "1" * 19, "", '"78"'],
    "narration": [
        f'"{WALLET_ACCOUNT}/a,""b"""',
        WALLET_ACCOUNT,
        f"{WALLET_ACCOUNT}//x/y/z",
        "",
        'a"b',
        '"a',
        "a,b",
    ],
    "value_date": ["2022-08-07 24:00:00", "2022-08-07 23:59:59", "2022-8-7", ""],
    "drcr_flag": ["c", ""],
    "amount": [
        '"1,000.00"',
        "1e3",
        "1.",
        "1.234",
        " 1",
        "-0",
        "٣",
        "",
        _LARGEST_AMOUNT,
    ],
    "date_post": ["07-08-2022", ""],
    "running_balance": ["10.00 CR", '"1,000 CR"', "1 CR CR", ""],
    "bank_reference_number": ["", "BK1,surplus", 'BK1,"open'],
}
_EDGE_CASE_PATHS = [
    "inbox/BS_77.CSV",
    "2022/02/30/BS_77.CSV",
    "2022/08/07/a+b%20_0079.csv",
    f"2022/08/07/{'é' * 90}_.CSV",
]


class _RandomDataGenerator(random.Random):
    def pick(self, pool: Sequence, nulls: float = 0.05):
        """Return None with probability `nulls`; otherwise the first value a third of the time, else a random one."""
        if self.random() < nulls:
            return None
        return pool[0] if self.random() < 1 / 3 else self.choice(pool)

    def rare(self, pool: Sequence):
        """Sample uniformly from the pool, occasionally returning None."""
        return None if self.random() < 0.05 else self.choice(pool)

    def amount(self):
        return to_decimal(
            _LARGEST_AMOUNT if self.random() < 0.01 else self.pick(_AMOUNTS)
        )

    def moment(self) -> datetime:
        return datetime.combine(
            self.pick(_DAYS, nulls=0),
            time.fromisoformat(self.pick(_TIMES_OF_DAY, nulls=0)),
        )

    def times(self) -> tuple[datetime | None, datetime]:
        """Return a random (event time, load time) pair."""
        event_time = self.moment()
        return (
            self.choice([None, *_EXTREME_TIMESTAMPS])
            if self.random() < 0.08
            else event_time
        ), event_time + self.pick(_DELAYS, nulls=0)

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        return rows + self.choices(rows, k=len(rows) // 8)


def generate_edge_case_feeds(seed: int) -> dict[str, list[tuple]]:
    rng = _RandomDataGenerator(seed)
    pick_skewed, pick_uniform = rng.pick, rng.rare
    statuses = ["CREDITED"] * 6 + ["PENDING", "FAILED", "RETURNED", "credited"]
    transfer_types = [*TRANSFER_TYPES * 2, "upi", ""]
    ledger = [
        (
            pick_skewed(_REQUESTS),
            pick_skewed(_WALLETS),
            rng.amount(),
            pick_skewed(_COMMENTS),
            *rng.times(),
        )
        for _ in range(500)
    ]
    gateway = [
        (
            pick_skewed(_REQUESTS),
            pick_skewed(_RETAILERS),
            pick_skewed(pool),
            pick_skewed(transfer_types),
            pick_skewed(statuses),
            rng.amount(),
            *rng.times(),
        )
        for pool in [_SHARED_REFERENCES, _GATEWAY_ONLY] * 200
    ] + [
        (
            f"B{number // 2}",
            "A",
            f"P{number}",
            "UPI",
            pick_skewed(statuses),
            to_decimal(100),
            *rng.times(),
        )
        for number in range(60)
    ]
    bank = [
        (
            pick_skewed(_DAYS),
            pick_skewed(pool),
            pick_skewed(_RETAILERS),
            rng.amount(),
            pick_skewed("CCCDc"),
            pick_skewed(_MOBILES),
            *rng.times(),
        )
        for pool in [_SHARED_REFERENCES, _BANK_ONLY] * 200
    ] + [
        (
            pick_skewed(_DAYS),
            None,
            f"G{pick_uniform(range(50))}",
            rng.amount(),
            "C",
            str(10**9 + rng.randrange(50)),
            *rng.times(),
        )
        for _ in range(60)
    ]
    clients = [
        (pick_skewed(_WALLETS), pick_skewed(_RETAILERS), rng.times()[0])
        for _ in range(36)
    ]
    causes = ["NO_FAULT", "BANK_FEE", "DOUBLE_CREDIT"]
    return {
        "ledger": rng.with_repeats(ledger),
        "clients": rng.with_repeats(clients),
        "gateway": rng.with_repeats(gateway),
        "bank": rng.with_repeats(bank),
        "lines": _generate_statement_lines(rng),
        "reviews": [
            (
                number,
                pick_uniform(_SHARED_REFERENCES),
                pick_skewed(causes),
                rng.moment(),
            )
            for number in range(60)
        ],
    }


def _generate_statement_lines(rng: _RandomDataGenerator) -> list[tuple]:
    def generate_line(day: date) -> str:
        if rng.random() < 0.08:
            return rng.choice(["", HEADER, "Closing balance,,,10.00", "7", ",", '"'])
        fields = {
            "transaction_date": f"{rng.choice([day] * 5 + _DAYS[:2])} {rng.choice(_TIMES_OF_DAY[:4])}:00",
            "cod_account_number": rng.choice(["0077", "78"]),
            "narration": f"{rng.choice([WALLET_ACCOUNT] * 4 + ['other'])}/{rng.choice(_SHARED_REFERENCES[:62])}/1/A",
            "value_date": day,
            "drcr_flag": rng.choice("CCD"),
            "amount": rng.pick(_AMOUNTS, nulls=0),
            "running_balance": rng.choice([100, 200, 300]),
            "bank_reference_number": f"BK{rng.randrange(80)}",
        }
        fields_to_corrupt = rng.sample(
            list(_CORRUPT_FIELDS), rng.choice([0, 0, 1, 1, 2])
        )
        return record(
            **fields
            | {name: rng.choice(_CORRUPT_FIELDS[name]) for name in fields_to_corrupt}
        )

    files = [
        (day, make_statement_path(day, account))
        for day, account in product(_DAYS, ("0077", "0078"))
    ][:-1]
    lines = []
    for day, path in files + [(_DAYS[0], path) for path in _EDGE_CASE_PATHS]:
        delivered_at = (
            datetime.combine(day, time(6))
            + rng.choice([1, 1, 3]) * timedelta(1)
            - rng.choice([0, 1]) * _TICK
        )
        lines += make_statement_lines(
            *(generate_line(day) for _ in range(40)), path=path, delivered=delivered_at
        )
    return lines + make_statement_lines(path=make_statement_path(_DAYS[0], "0080"))
