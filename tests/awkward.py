"""Small edge-case extracts, far dirtier than real data. Everything is synthetic, including the corrupt messages.

Keys are skewed so that one product, one customer and one order each account for a third of the items. Every column
contains nulls and edge-case values.
"""

import csv
import datetime
import io
import json
import math
import random

from marketlake import schemas
from tests.support import message, record

EDGE_CASE_DATES = [
    None,
    "",
    "unknown",
    "0000-00-00",
    "2025-02-30",
    "03/04/2025",
    "2025",
    "2025-03",
    "\t2025-03-01",
]
EDGE_CASE_AMOUNTS = [
    None,
    0.0,
    -5.5,
    1.005,
    2.675,
    0.004,
    1e17,
    float("nan"),
    float("inf"),
]
NAMES = [
    "Lamp",
    "lamp",
    " Lamp ",
    'Pan 12", red',
    "in\\out",
    "#1 pick",
    "ゾルミ",
    "🎁 box",
    "ｚ",
    "x" * 5000,
    "",
    None,
]
EMAILS = [None, "", "x", " A@B.example ", "\tÉ@b.example", "a@@b"]
STATUSES = ["Completed", "Completed", "Refunded", "Refunded", "Cancelled"]
BAD_PAYLOADS = [
    None,
    b"",
    b"ping",
    b"[]",
    b"null",
    b"\xff\xfe",
    b'{"order_id": 1',
    b'{"order_id": 1} more',
    b"{}",
]


class EdgeCaseGenerator(random.Random):
    def mostly(self, default, edge_cases: list):
        return self.choice(edge_cases) if self.random() < 0.12 else default

    def number(self, max_id: int) -> int | None:
        return self.mostly(
            1 if self.random() < 1 / 3 else self.randint(1, max_id),
            [None, 0, -3, 2**62],
        )

    def code(self, prefix: str, max_id: int, hot: bool = True) -> str | None:
        number = 1 if hot and self.random() < 1 / 3 else self.randint(1, max_id)
        return self.mostly(
            f"{prefix}{number}", [None, "", f"{prefix.lower()}{number}", f"{prefix}999"]
        )

    def day(self, earliest: int, latest: int) -> str | None:
        day = datetime.date(2025, 1, 1) + datetime.timedelta(
            days=self.randint(earliest, latest)
        )
        nonstandard_dates = [
            f" {day} ",
            f"{day.year}-{day.month}-{day.day}",
            f"{day}T08:00",
            f"{day} at noon",
        ]
        return self.mostly(str(day), EDGE_CASE_DATES + nonstandard_dates)

    def amount(self) -> float | None:
        return self.mostly(self.choice([5.0, 10.0, 19.99, 250.25]), EDGE_CASE_AMOUNTS)

    def item(self, ids: range, earliest: int, latest: int) -> dict:
        return {name: self.amount() for name in schemas.ORDER_ITEMS} | {
            "order_item_id": self.mostly(self.choice(ids), [None, 0, 2**62]),
            "order_id": self.number(40),
            "product_id": self.code("P", 14),
            "quantity": self.mostly(self.randint(1, 3), [None, 0, -1, 1000]),
            "discount_percent": self.mostly(
                self.choice([0.0, 10.0]), [None, -1.0, 150.0, float("nan")]
            ),
            "estimated_delivery_start": self.day(latest - 20, latest),
            "estimated_delivery_end": self.day(latest - 5, latest + 10),
            "item_status": self.mostly(
                self.choice(STATUSES), [None, "", "completed", "Refunded "]
            ),
            "is_campaign": self.choice([True, False, None]),
            "product_campaign_id": self.choice([None, self.randint(1, 25)]),
            "customer_id": self.code("C", 25),
            "order_date": self.day(earliest, latest),
        }

    def customer(self, max_id: int) -> tuple:
        city = self.mostly(
            self.choice(["Alba", "Alba", "Brix", "Corr"]), [None, "", "ALBA", " Alba"]
        )
        return (
            self.code("C", max_id, hot=False),
            self.choice(["Ana", None]),
            city,
            "North",
            "1990-1-5",
            self.day(0, 70),
        )

    def product(self, max_id: int) -> tuple:
        category = self.mostly(self.choice(["Toys", "Home, Garden"]), [None, ""])
        return (
            self.code("P", max_id, hot=False),
            self.choice(NAMES),
            category,
            self.code("S", 8),
            "2024-01-01 10:00:00",
        )

    def seller(self, max_id: int) -> tuple:
        email = self.mostly(
            f"desk{self.randint(1, 20)}@shop.example",
            [None, "none", " DESK1@shop.example "],
        )
        phone = self.mostly(f"00{self.randint(1, 20)}", [None, "-", "0-0-1"])
        seller_type = self.choice(["Company", "Individual", None])
        status = self.mostly("Active", [None, "Suspended"])
        identity = (
            self.code("S", max_id, hot=False),
            self.choice(NAMES),
            seller_type,
            email,
            phone,
        )
        return (
            *identity,
            "North",
            self.choice(["Alba", "Brix", None]),
            self.day(0, 9),
            status,
            "FBS",
            1,
            None,
        )

    def payload(self) -> bytes | None:
        item = self.item(range(380, 480), 235, 250)
        fields = {
            name: value
            for name, value in item.items()
            if not isinstance(value, float) or math.isfinite(value)
        }
        faults = [
            {"quantity": "2"},
            {"quantity": 1.5},
            {"is_campaign": 1},
            {"line_total": "9.5"},
            {"tags": [{"a": 1}]},
        ]
        return self.mostly(
            json.dumps(fields | self.mostly({}, faults)).encode(), BAD_PAYLOADS
        )

    def record(self, offset: int, payload: bytes | None) -> dict:
        arrival_time = 20.5 * self.randint(0, 200)
        delay = self.mostly(self.choice([0, 0.5, 1, 3000]), [-5, -2_000_000, 4_000_000])
        return record(
            self.choice([0, 0, 1, 2, 7]), offset, payload, arrival_time - delay, delay
        )

    def claim(self) -> tuple:
        decision = self.mostly(
            self.choice(["Granted", "Granted", "Denied"]),
            [None, "Open", " Granted ", "granted"],
        )
        return (
            self.mostly(self.randint(1, 300), [None]),
            self.number(120),
            self.day(100, 260),
            decision,
        )

    def export(self, entity: str, rows: list) -> list[tuple]:
        """Serialize rows as the lines of two CSV files. Lines in the first file end with a carriage return."""
        lines = []
        for part, eol in enumerate(["\r", ""]):
            records = [
                self.mostly(row, [row[:3], [*row, "extra"], []])
                for row in map(list, rows[part::2])
            ]
            for line_number, fields in enumerate(
                [list(schemas.BY_ENTITY[entity]), *records], start=1
            ):
                buffer = io.StringIO()
                csv.writer(buffer, lineterminator=eol).writerow(
                    int(v) if isinstance(v, bool) else v for v in fields
                )
                lines.append(
                    (f"{entity}_{part}.csv", line_number, entity, buffer.getvalue())
                )
        return lines


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    gen = EdgeCaseGenerator(seed)
    items = [gen.item(range(1, 400), 0, 240) for _ in range(600)]
    payloads = [gen.payload() for _ in range(240)]
    payloads += gen.sample(payloads, 40)
    sent_minutes = [
        180 * 24 * 60 + gen.choice([0, 336 * 60]) + 15 * gen.randint(0, 40)
        for _ in payloads
    ]
    return {
        "order_items": items + gen.sample(items, 30),
        "order_items_later": [gen.item(range(350, 450), 237, 244) for _ in range(120)],
        "customers": [gen.customer(25) for _ in range(60)],
        "customers_later": [gen.customer(32) for _ in range(60)],
        "products": [gen.product(14) for _ in range(45)],
        "sellers": [gen.seller(12) for _ in range(36)],
        "order_headers": [
            (gen.number(50), gen.code("C", 25), gen.day(0, 240), "Card", gen.amount())
            for _ in range(70)
        ],
        "campaigns": [
            (
                gen.number(6),
                gen.choice(NAMES),
                "Flash",
                gen.day(0, 150),
                gen.day(90, 240),
            )
            for _ in range(14)
        ],
        "product_campaigns": [
            (
                gen.number(25),
                gen.code("P", 14),
                gen.number(7),
                gen.mostly(gen.choice([5.0, 20.0]), [None, 101.0]),
            )
            for _ in range(60)
        ],
        "app_users": [
            (gen.code("u", 10), gen.choice(NAMES), gen.choice(EMAILS))
            for _ in range(40)
        ],
        "item_messages": [
            message(3 * index, *args)
            for index, args in enumerate(zip(payloads, sent_minutes))
        ],
        "csv_lines": gen.export(
            "order_items", [gen.item(range(1, 99), 0, 9).values() for _ in range(60)]
        )
        + gen.export("products", [gen.product(18) for _ in range(45)])
        + gen.export("sellers", [gen.seller(16) for _ in range(36)]),
        "topic_records": [
            gen.record(2**32 - 100 + index, payload)
            for index, payload in enumerate(payloads)
        ],
        "refund_claims": [gen.claim() for _ in range(300)],
    }
