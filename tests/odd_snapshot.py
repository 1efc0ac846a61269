"""Generate a small edge-case snapshot with nulls, duplicates, hot keys, ties and type boundary values.

All text values, including the malformed ones, are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ordermill.schemas import DIMENSIONS, SNAPSHOT_TABLES
from ordermill.vocabulary import CATEGORIES

BLANKS = [None, "", "   ", "\t", "\u00a0"]
LABELS = {
    "customer_id": (
        ["shared"] * 6 + [f"c{number}" for number in range(12)],
        ["C1", " c1", "😀", "\uffee"],
    ),
    "product_category": (
        CATEGORIES,
        ["Книгиа", " книги ", "Cпорт", "СПОР", "Одеж😀😀", "Уценка"],
    ),
    "product_name": (
        ["атлас"] * 4 + ["глобус", "мяч", "плед", "😀 лампа", "\uffee лампа"],
        [
            "АТЛАС ",
            "атла",
            "атлаз",
            "я" * 49 + "😀😀",
            'a,"b"\\',
            "две\r\nстроки",
            "е\u0308лка",
        ],
    ),
    "status": (
        ["new", "new", "shipped", "cancelled", "отменен"],
        ["New ", "отменен_error", "ж" * 60],
    ),
    "region": (["Тверь", "Тверь", "Омск"], ["ТВЕРЬ", " Тверь", "Тверь\t", "Чита"]),
}
EDGE_CASE_RAW_VALUES = {
    "order_id": [
        *(
            "XYZ7",
            "😀😀😀7",
            "ORD +7 ",
            "ORD-7",
            "ORD",
            "ORD7.0",
            "ORD7\n",
            "ORD\t7",
            "ORD٧",
            "ORD1_0",
            "ORD- 7",
        ),
        *(
            "ORD9223372036854775807",
            "ORD9223372036854775808",
            "ORD-9223372036854775808",
            "ORD" + "0" * 60 + "7",
        ),
    ],
    "order_date": [
        *(
            "2023-02-30",
            "2021-02-30",
            "2024-02-29",
            "2023-13-01",
            "2023-00-10",
            "2023-1-5",
            "2023-01-15\n",
            "не дата",
        ),
        *(
            "2019-12-31",
            "2020-01-01",
            "2025-12-31",
            "2026-01-01",
            "2022-01-01",
            "2025-01-31",
            "2025-02-01",
        ),
    ],
    "quantity": [
        *("5.", "5.000", "007", "0", "0.0", "2.5", "+5", "-1.0", "1e1", "５"),
        *("2147483647", "2147483648", "9" * 60),
    ],
    "price": [
        *(
            "0.004",
            "0.005",
            "1.005",
            "5.",
            ".5",
            "0.00",
            "1e2",
            "1,5",
            " 5",
            "99999999.994",
            "99999999.995",
        ),
        *("9" * 60, "0" * 60 + "1.5", "1.004" + "9" * 60, "0." + "0" * 60 + "1"),
    ],
    "total_amount": [
        "-0.005",
        "0.004",
        "9" * 15 + ".995",
        "9" * 16,
        "1,5",
        "n/a",
        "5.",
    ],
}
EDGE_CASE_DOUBLES = [
    None,
    float("nan"),
    float("inf"),
    float("-inf"),
    0.0,
    -100.0,
    0.0005,
    23456789.5,
    2e23,
    1e99,
    1e-98,
]
EDGE_CASE_CLEAN_VALUES = {
    "order_id": [None, -(2**63), 2**63 - 1, 2**63 - 3, -1, -65],
    "order_date": [
        None,
        date(1900, 2, 28),
        date(2999, 12, 31),
        date(2024, 3, 9),
        date(2024, 3, 10),
        date(2025, 1, 21),
    ],
    "quantity": [None, 0, -3, 2**31 - 1],
    "price": [
        None,
        Decimal("0.00"),
        Decimal("0.01"),
        Decimal("-1.00"),
        Decimal("99999999.99"),
    ],
    "total_amount": [
        None,
        Decimal("0.00"),
        Decimal("-99999.99"),
        Decimal("99999999.99"),
    ],
}
LOG_MESSAGES = [
    None,
    "Обнаружено 7 строк",
    "Обнаружено 012 строк",
    "Обнаружено 5",
    f"Обнаружено {'9' * 19} строк",
]


class _RowGenerator(random.Random):
    def mostly(
        self, default: object, edge_cases: list, edge_case_rate: float = 0.07
    ) -> object:
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def day(self) -> date:
        start_date = self.choice(
            [
                date(2021, 12, 20),
                date(2024, 2, 20),
                date(2024, 12, 20),
                date(2025, 1, 15),
            ]
        )
        return start_date + timedelta(days=self.randrange(30))

    def labels(self) -> dict:
        return {
            name: self.mostly(self.choice(typical), edge_cases + BLANKS)
            for name, (typical, edge_cases) in LABELS.items()
        }

    def order(self) -> dict:
        quantity = self.randint(1, 4)
        price = Decimal(self.choice(["2.50", "5.00", "10.00"]))
        order_id = self.mostly(self.randrange(400), [0], 0.3)
        measures = {
            "quantity": quantity,
            "price": price,
            "total_amount": quantity * price,
        }
        return {"order_id": order_id, "order_date": self.day()} | measures

    def raw_row(self, ingest_seq: int) -> dict:
        order = self.order()
        arrival_time = datetime.fromordinal(
            order["order_date"].toordinal()
        ) + timedelta(hours=self.randint(-30, 400))
        text_fields = {name: str(value) for name, value in order.items()} | {
            "order_id": f"ORD{order['order_id']:06d}"
        }
        raw_fields = {
            name: self.mostly(value, EDGE_CASE_RAW_VALUES[name] + BLANKS, 0.1)
            for name, value in text_fields.items()
        }
        received_at = self.mostly(
            arrival_time,
            [None, datetime(1969, 12, 31, 23, 59, 59, 999999), datetime(2025, 1, 1)],
        )
        return (
            {"ingest_seq": ingest_seq, "received_at": received_at}
            | raw_fields
            | self.labels()
        )

    def feed_row(self, ingest_seq: int) -> dict:
        order = self.order()
        row = self.raw_row(ingest_seq)
        for name in ("quantity", "price", "total_amount"):
            row[name] = self.mostly(float(order[name]), EDGE_CASE_DOUBLES)
        return row | {
            "region": self.mostly(
                row["region"], ["😀" * 100, "я" * 101, " " * 50 + "Омск"]
            )
        }

    def clean_row(self) -> dict:
        order = {
            name: self.mostly(value, EDGE_CASE_CLEAN_VALUES[name])
            for name, value in self.order().items()
        }
        return order | self.labels()

    def ids(self, members: list) -> dict:
        return dict(zip(members, self.sample(range(1, 40), len(members)), strict=True))

    def log_row(self, check_id: int) -> dict:
        return {
            "check_id": check_id,
            "check_type": self.mostly(self.choice(["полнота", "валидность"]), [None]),
            "table_name": self.mostly("central", [None, "branch", ""], 0.3),
            "execution_date": self.mostly(
                datetime(2024, 1, self.randint(1, 20)), [None]
            ),
            "status": self.mostly(
                self.choice(["passed", "failed", "failed"]),
                [None, "error", "Failed"],
                0.2,
            ),
            "error_message": self.choice(LOG_MESSAGES),
        }


def write_edge_case_snapshot(output_dir: Path, seed: int = 1) -> str:
    generator = _RowGenerator(seed)
    members = {
        name: [*dict.fromkeys(typical), *edge_cases[:3], " "]
        for name, (typical, edge_cases) in LABELS.items()
    }
    members["quantity"] = [1, 2, 3, -3]
    surrogate_keys = {name: generator.ids(values) for name, values in members.items()}

    def make_mart_row(order: dict) -> dict:
        return order | {
            f"{name}_id": generator.mostly(
                surrogate_keys[name].get(order[name]),
                [None, 99, *surrogate_keys[name].values()],
            )
            for name in surrogate_keys
        }

    clean_rows = [generator.clean_row() for _ in range(600)]
    sparse_month_rows = [
        generator.order()
        | generator.labels()
        | {"order_id": 900 + day, "order_date": date(2023, 6, day)}
        for day in (1, 30)
    ]
    mart_rows = [make_mart_row(order) for order in sparse_month_rows + clean_rows[:450]]
    tables = {
        "raw_orders": [
            generator.raw_row(ingest_seq)
            for ingest_seq in generator.sample(range(-50, 9000), 1500)
        ],
        "order_feed": [generator.feed_row(ingest_seq) for ingest_seq in range(400)],
        "clean_orders": clean_rows + clean_rows[400:500] * 2 + sparse_month_rows,
        "order_mart": mart_rows + mart_rows[100:160] * 2,
        "mart_replica": mart_rows[:380]
        + mart_rows[300:320]
        + [mart_rows[0] | {"order_date": date(2021, 9, 1)}],
        "dq_log": [
            generator.log_row(check_id)
            for check_id in generator.sample(range(1, 2000), 400)
        ],
        "name_category": [
            {
                "id": 3 * product_id,
                "product_name_id": product_id,
                "product_category_id": surrogate_keys["product_category"]["Книги"],
            }
            for product_id in range(1, 20)
        ],
    }
    for dimension in DIMENSIONS:
        member_keys = surrogate_keys[dimension.column].items()
        tables[dimension.table] = [
            {"id": member_id, dimension.member_column: value}
            for value, member_id in member_keys
        ]
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(SNAPSHOT_TABLES[name])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
