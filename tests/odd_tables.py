"""Generate small edge-case tables, skewed so that one hot key holds about a third of the rows.

All values, including personal details and the deliberately malformed JSON, are synthetic test data.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from tests.builders import NEW, NEW_HALF, OLD_HALF, REMOVAL, july

ABSENT = object()
HOT_ACCOUNT = 3005

_NAMES = ["Kim", "kim ", "Zoë", 'O"Neil', "名前", "😀", ""]
_ORDER_STATUSES = ["COMPLETED", "COMPLETED", "PENDING", "CANCELLED"]
_ACCOUNT_STATUSES = [
    "ACTIVE",
    "ACTIVE",
    "ACTIVE",
    "DORMANT",
    "FROZEN",
    "CLOSED",
    "active",
]
_PATHS = [
    "in/orders_1.json",
    "in/orders/b 2 (copy).json",
    "in/50%+orders=[x].json",
    "in/accounts_1.json",
    "in/süd/accounts_2.json",
    "in/key_accounts/orders_3.json",
    "in/ORDERS_4.json",
    "in/orders_5.json.tmp",
    "in/orders_6_json",
]


class EdgeCaseGenerator(Random):
    """Generate random test values from small ranges so that collisions are frequent."""

    def usually(self, typical, *edge_cases):
        return typical if self.random() < 0.88 else self.choice(edge_cases)

    def key(self, hot_key: int, num_other_keys: int) -> int:
        return (
            hot_key
            if self.random() < 1 / 3
            else hot_key + self.randint(1, num_other_keys)
        )

    def time(
        self, start: datetime, days: int, step: timedelta = timedelta(hours=6)
    ) -> datetime:
        return start + step * self.randrange(timedelta(days=days) // step)

    def email(self) -> str:
        address = f"user{self.randrange(400)}@example.test"
        return self.usually(address, f" {address.upper()}", "", "shared@example.test")

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))

    def json_id(self, value: int):
        return self.usually(value, ABSENT, None, str(value), "unknown", 10**20)

    def json_time(self, value: datetime):
        return self.usually(
            value.isoformat(), ABSENT, None, str(value), "soon", f"{value:%d/%m/%Y}"
        )

    def json_object(self, **fields) -> dict:
        present_fields = [
            (key, value) for key, value in fields.items() if value is not ABSENT
        ]
        return dict(self.sample(present_fields, len(present_fields)))

    def json_text(self, value: dict) -> str:
        separators = self.choice([(",", ":"), (" , ", " : ")])
        text = json.dumps(
            self.json_object(**value),
            separators=separators,
            ensure_ascii=self.random() < 0.5,
        )
        return self.usually(
            text,
            f" {text}\t",
            f"[{text}]",
            text[:-1],
            f"{text} x",
            text.replace('"', "'"),
            "null",
        )

    def item(self):
        fields = self.json_object(
            item_id=self.json_id(self.randint(1, 3)),
            product=self.usually(self.choice(_NAMES), ABSENT, None, 42),
            qty=self.usually(self.randint(1, 3), ABSENT, None, 0, -1, "2", "two"),
            unit_price=self.usually(
                self.choice([0, 1.005, 7.5, -0.004]),
                ABSENT,
                None,
                -0.005,
                "3.5",
                "3,5",
                10**9,
            ),
        )
        return self.usually(fields, None, 5, [fields])

    def order(self) -> dict:
        customer = self.json_object(
            customer_id=self.json_id(self.key(1, 40)),
            name=self.usually(self.choice(_NAMES), ABSENT, None),
            email=self.usually(self.email(), ABSENT, None),
            country=self.usually("SE", ABSENT, None, "se", "JP"),
        )
        items = [self.item() for _ in range(self.randrange(4))]
        return self.json_object(
            order_id=self.json_id(self.key(1, 40)),
            order_date=self.json_time(self.time(july(1), 9, timedelta(minutes=20))),
            status=self.usually(
                self.choice(_ORDER_STATUSES), ABSENT, None, " pending ", "", "LOST"
            ),
            customer=self.usually(customer, ABSENT, None, "guest", [customer]),
            items=self.usually(items, ABSENT, None, "none", {"qty": 0}),
            extra=self.usually(ABSENT, True, {"a.b": [[1, "2"], {"c": None}], "1": {}}),
        )

    def snapshot(self) -> dict:
        return self.json_object(
            account_id=self.json_id(self.key(HOT_ACCOUNT, 40)),
            customer_id=self.usually(1, ABSENT, None, 2, "2"),
            account_type=self.usually("SAVINGS", ABSENT, None, "LOAN"),
            status=self.usually(self.choice(_ACCOUNT_STATUSES), ABSENT, None),
            balance=self.usually(10, ABSENT, None, 10.004, "-5.005", "1,5", 10**11),
            branch=self.usually("North", ABSENT, None, "South"),
            updated_at=self.json_time(self.time(datetime(2026, 6, 1), 45)),
        )

    def raw_orders(self) -> list[tuple]:
        documents = [self.order() for _ in range(150)]
        return [
            (
                row_id,
                self.json_text(self.choice(documents)),
                self.time(july(5), 5),
                None,
            )
            for row_id in range(300)
        ]

    def order_changes(self) -> list[tuple]:
        updates = [[OLD_HALF, NEW_HALF]] * 4
        patterns = [
            [NEW],
            [NEW],
            [NEW],
            [REMOVAL],
            *updates,
            [OLD_HALF],
            [NEW_HALF],
            [("TOUCH", False)],
        ]
        changes = []
        for _ in range(250):
            row_id, timestamp = self.key(280, 60), self.time(
                july(12, 12), 3, timedelta(hours=12)
            )
            changes += [
                (row_id, timestamp, *operation, self.json_text(self.order()))
                for operation in self.choice(patterns)
            ]
        return self.sample(
            [(3 * index, *change) for index, change in enumerate(changes)], len(changes)
        )

    def account_version(self) -> tuple:
        start = self.time(datetime(2026, 3, 25), 110, timedelta(hours=36))
        end = self.usually(
            start + timedelta(hours=36 * self.randint(1, 3)),
            None,
            start,
            start - timedelta(days=1),
        )
        return (
            self.usually(self.key(HOT_ACCOUNT, 30), None),
            self.usually(self.key(1, 10), None),
            self.usually("SAVINGS", None, "LOAN"),
            self.usually(self.choice(_ACCOUNT_STATUSES), None),
            self.usually(
                Decimal(10),
                None,
                Decimal("-5.01"),
                Decimal(0),
                Decimal("9999999999.99"),
            ),
            self.usually("North", None, "South"),
            self.usually(start, None, start + timedelta(microseconds=1)),
            end,
            self.usually(end is None, True, False),
        )

    def account_lookup(self, lookup_id: int) -> tuple:
        as_of = self.usually(self.time(datetime(2026, 3, 20), 120), None)
        return lookup_id, self.usually(self.key(HOT_ACCOUNT, 35), None), as_of

    def landing_lines(self) -> list[tuple]:
        lines = []
        for path in _PATHS:
            make_document = self.order if "orders" in path.lower() else self.snapshot
            timestamps = [self.time(july(17), 4) for _ in range(2)]
            for line_no in range(1, 120 if path == _PATHS[0] else 30):
                text = self.usually(
                    self.json_text(make_document()), "", " \t\r", "no json", "7", "{}\r"
                )
                lines.append((path, line_no, self.usually(*timestamps), text))
        return self.with_repeats(lines)

    def file_event(self, event_id: int) -> tuple:
        path = self.usually(f"in/orders_{self.key(0, 40)}.json", *_PATHS)
        event_type = self.choice(
            [
                "CREATED",
                "CREATED",
                "NOTIFIED",
                "LOADED",
                "LOADED",
                "LOAD_FAILED",
                "loaded",
            ]
        )
        return (
            event_id,
            path,
            event_type,
            july(10) + timedelta(seconds=30 * self.randrange(80)),
            None,
        )

    def mart_order(self) -> tuple:
        date = self.usually(self.time(datetime(2026, 4, 1), 30), None)
        return (
            self.key(1, 30),
            date,
            self.usually(self.choice(_ORDER_STATUSES), None, "new"),
            self.key(1, 30),
        )

    def mart_customer(self) -> tuple:
        return (
            self.key(1, 30),
            self.usually(self.choice(_NAMES), None),
            self.email(),
            self.usually("SE", None, "jp"),
        )

    def mart_item(self) -> tuple:
        ids = self.usually(self.key(1, 35), None), self.usually(
            self.randint(1, 4), None
        )
        return (
            *ids,
            self.usually(self.choice(_NAMES), None),
            self.randint(1, 2),
            Decimal("7.50"),
        )

    def dead_letter(self) -> tuple:
        timestamp = (
            july(2)
            if self.random() < 1 / 3
            else self.time(july(1), 6, timedelta(minutes=90))
        )
        if self.random() < 0.2:
            return "ORDER_ITEMS", json.dumps(self.item()), "Invalid quantity", timestamp
        return (
            "ORDERS_CUSTOMERS",
            self.json_text(self.order()),
            self.choice(["Missing email", "missing email"]),
            timestamp,
        )

    def task_run(self, run_id: int) -> tuple:
        scheduled_at = july(10) + timedelta(minutes=self.randrange(240))
        state = self.choice(
            [
                "SUCCEEDED",
                "SUCCEEDED",
                "FAILED",
                "FAILED",
                "FAILED",
                "SKIPPED",
                "failed",
            ]
        )
        completed_at = self.usually(
            scheduled_at + timedelta(seconds=self.uniform(-2, 50)), None
        )
        name, row_count = self.usually(
            ("load_orders", self.randrange(99)),
            ("load_accounts", 3),
            ("load_orders", None),
        )
        return (
            run_id,
            f"site{self.key(0, 4)}",
            name,
            state,
            self.choice([None, "a\nb"]),
            scheduled_at,
            completed_at,
            row_count,
        )


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Return generated edge-case rows keyed by table name."""
    generator = EdgeCaseGenerator(seed)
    return {
        "landing_lines": generator.landing_lines(),
        "file_events": generator.with_repeats(
            [generator.file_event(event_id) for event_id in range(400)]
        ),
        "orders_raw": generator.raw_orders(),
        "order_changes": generator.order_changes(),
        "accounts_raw": [
            (
                row_id,
                generator.json_text(generator.snapshot()),
                generator.time(july(10), 3),
            )
            for row_id in range(400)
        ],
        "mart_orders": generator.with_repeats(
            [generator.mart_order() for _ in range(60)]
        ),
        "mart_customers": generator.with_repeats(
            [generator.mart_customer() for _ in range(40)]
        ),
        "mart_order_items": generator.with_repeats(
            [generator.mart_item() for _ in range(150)]
        ),
        "account_versions": generator.with_repeats(
            [generator.account_version() for _ in range(400)]
        ),
        "account_lookups": [
            generator.account_lookup(lookup_id) for lookup_id in range(200)
        ],
        "rejected_records": generator.with_repeats(
            [generator.dead_letter() for _ in range(250)]
        ),
        "task_runs": [generator.task_run(run_id) for run_id in range(400)],
    }
