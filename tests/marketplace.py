"""A small synthetic marketplace dataset with far more data quality issues than real data.

All IDs, addresses, comments and corrupted texts are made up for the tests. IDs are drawn from
small pools to produce duplicates and collisions, with a third of the rows skewed to the first ID.
"""

import csv
import json
import random
from datetime import datetime, timedelta
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc

from starloom.sources.registry import SOURCES
from tests.support import ARRIVAL_TIME, csv_text, make_delivery_table, staging_table

START = datetime(2023, 9, 1)
DAYS = 520
LATE_ARRIVAL_TIME = ARRIVAL_TIME + timedelta(days=3)

ROW_COUNTS = {
    "customers": 160,
    "sellers": 60,
    "orders": 170,
    "order_items": 520,
    "order_payments": 190,
    "order_reviews": 190,
    "products": 70,
    "product_category_translation": 12,
    "geolocation": 200,
}

WHITESPACE_PADDING = [" ", "\t", "\n", "\u00a0", "\u3000 "]
EDGE_CASE_NUMBERS = [
    "1e2",
    "3.0",
    "24.995",
    "-2.5",
    "0",
    "1,50",
    "R$ 35.00",
    "1.5d",
    "99999999999",
    "+4",
]
EDGE_CASE_TIMESTAMPS = [
    "07/05/2023",
    "2023",
    "2023-02-30",
    "2024-02-29",
    "2024-01-01 24:00:00",
]
CITIES = [
    "São Paulo",
    "SAO PAULO",
    "sa\u0303o paolo",
    "sao paul",
    "Maceió",
    "maceo",
    "itu",
]
EDGE_CASE_CITIES = ["Straße", 'vila "nova", sul', "linha\r\ndois", "barra\\", "x" * 300]
STATES = ["SP", "SP", "sp", "AL", "RS", "ZZ", "S1", "BR-SP"]
CATEGORIES = ["moveis", "MOVEIS", "livros", "bebês", "sem_traducao", "unknown"]
STATUSES = ["delivered", "delivered", "DELIVERED", "shipped", "canceled", "unavailable"]
PAYMENT_TYPES = ["credit_card", "Boleto", "ticket", "voucher", "debit_card", "pix"]
COMMENTS = [
    "Ótimo 😀",
    'disse "não", e\nsumiu',
    "não chegou, caixa vazia",
    "c:\\temp",
    " NA ",
]


class _MarketplaceGenerator(random.Random):
    def soil(self, text, edge_cases=()):
        draw = self.random()
        if draw < 0.03:
            return None
        if draw < 0.06:
            return self.choice(["", *WHITESPACE_PADDING])
        if draw < 0.14 and edge_cases:
            text = self.choice(edge_cases)
        return (
            self.choice(WHITESPACE_PADDING) + text + self.choice(WHITESPACE_PADDING)
            if self.random() < 0.1
            else text
        )

    def key(self, prefix, pool_size):
        return self.soil(
            f"{prefix}{0 if self.random() < 1 / 3 else self.randrange(pool_size)}"
        )

    def pick(self, values, edge_cases=()):
        return self.soil(self.choice(values), edge_cases)

    def count(self, max_value):
        return self.soil(str(self.randint(1, max_value)), EDGE_CASE_NUMBERS)

    def amount(self, low=1, high=300, decimals=2):
        return self.soil(f"{self.uniform(low, high):.{decimals}f}", EDGE_CASE_NUMBERS)

    def moment(self):
        return START + timedelta(hours=6 * self.randrange(4 * DAYS))

    def time(self, base_time):
        return self.soil(
            str(base_time + timedelta(hours=6 * self.randint(-36, 8))),
            EDGE_CASE_TIMESTAMPS,
        )

    def address(self):
        return (
            self.key("0100", 14),
            self.pick(CITIES, EDGE_CASE_CITIES),
            self.pick(STATES),
        )

    def row(self, source_name, arrival):
        order_id = self.key("o", 90)
        match source_name:
            case "customers":
                return self.key("c", 50), self.key("u", 90), *self.address()
            case "sellers":
                return self.key("s", 12), *self.address()
            case "orders":
                timestamps = [
                    self.time(arrival + timedelta(days=days))
                    for days in (0, 2, 4, 9, 10)
                ]
                return order_id, self.key("c", 52), self.pick(STATUSES), *timestamps
            case "order_items":
                item_keys = self.count(9), self.key("p", 16), self.key("s", 13)
                return (
                    order_id,
                    *item_keys,
                    self.time(arrival),
                    self.amount(),
                    self.amount(),
                )
            case "order_payments":
                payment_type = self.pick(PAYMENT_TYPES)
                return (
                    order_id,
                    self.count(2),
                    payment_type,
                    self.count(4),
                    self.amount(),
                )
            case "order_reviews":
                comments = self.pick(COMMENTS), self.pick(COMMENTS)
                timestamps = self.time(arrival), self.time(arrival)
                return (
                    self.key("r", 150),
                    order_id,
                    self.count(6),
                    *comments,
                    *timestamps,
                )
            case "products":
                numbers = [
                    *(self.count(60) for _ in range(3)),
                    *(self.amount() for _ in range(4)),
                ]
                return self.key("p", 15), self.pick(CATEGORIES), *numbers
            case "product_category_translation":
                return self.pick(CATEGORIES[:4]), self.pick(
                    ["Furniture", "books", "baby", " "]
                )
        zip_prefix, city, state = self.address()
        return (
            zip_prefix,
            self.amount(-36, 6, 10),
            self.amount(-75, -34, 10),
            city,
            state,
        )

    def staged(self, source_name):
        arrivals = [self.moment() for _ in range(ROW_COUNTS[source_name])]
        rows = [self.row(source_name, arrival) for arrival in arrivals]
        for index in self.sample(range(len(rows)), len(rows) // 6):
            rows.append(rows[index])
            arrivals.append(arrivals[index] + timedelta(days=self.randint(-9, 9)))
        return self.with_copies(staging_table(source_name, rows, arrivals))

    def with_copies(self, table):
        indices = [
            *range(len(table)),
            *self.choices(range(len(table)), k=len(table) // 10),
        ]
        return table.take(self.sample(indices, len(indices)))

    def file_text(self, source_name, arrival, num_records):
        columns = SOURCES[source_name].columns
        header = self.sample([*columns, "note"], len(columns) + 1)
        lines = [header]
        for _ in range(num_records):
            values = dict(zip(columns, self.row(source_name, arrival), strict=True))
            fields = [
                values.get(name) or self.choice(["", "NA", "null"]) for name in header
            ]
            lines.append(
                self.choice([fields] * 20 + [fields[:-1], [*fields, "surplus"], []])
            )
        dialects = [{}, {"lineterminator": "\n", "quoting": csv.QUOTE_ALL}]
        text = self.choice(["", "\ufeff"]) + csv_text(lines, **self.choice(dialects))
        return self.choice([text, text.rstrip("\r\n")])

    def deliveries(self):
        files, arrivals = [], []
        for batch in range(4):
            arrival = START + timedelta(days=batch * DAYS // 3)
            for name, source in SOURCES.items():
                header = ",".join(source.columns)
                invalid_csv = self.choice(
                    ["", header.upper(), header.replace(",", ";"), header[1:]]
                )
                valid_csv = self.file_text(name, arrival, ROW_COUNTS[name] // 4)
                files.append((name, f"{name}_{self.randrange(5)}.csv", invalid_csv))
                files.append(
                    (name, f"{name}_{min(batch, self.randint(1, 3))}.csv", valid_csv)
                )
            arrivals += [arrival] * (len(files) - len(arrivals))
        files += [
            ("returns", "returns_0.csv", "a,b\n1,2\n"),
            ("sellers", "sellers_9.csv", self.file_text("sellers", arrival, 0)),
            ("order_items", "orders_0.csv", self.file_text("order_items", arrival, 3)),
            (
                "order_reviews",
                "sellers_0.csv",
                self.file_text("order_reviews", arrival, 3),
            ),
        ]
        return make_delivery_table(files, arrivals=arrivals + [arrival] * 4)

    def checkpoint_log(self):
        entries = []
        for event_no in range(1, 240, 2):
            checkpoint = 0 if self.random() < 1 / 3 else self.randrange(14)
            created_at = START + timedelta(minutes=checkpoint // 2)
            updated_at = created_at + timedelta(seconds=self.randrange(0, 9000, 150))
            entries.append(
                {
                    "event_no": event_no,
                    "checkpoint_id": f"k{checkpoint}",
                    "source_file": f"file_{checkpoint // 3}.csv",
                    "status": self.choice(
                        [
                            "CREATED",
                            "RUNNING",
                            "RUNNING",
                            "FAILED",
                            "COMPLETED",
                            "running",
                        ]
                    ),
                    "last_row_extracted": pa.scalar(
                        self.randrange(4) * 5000, pa.int32()
                    ),
                    "total_rows": pa.scalar(
                        self.choice([0, 10_000, 12_001]), pa.int32()
                    ),
                    "error_message": self.choice([None, "disk full"]),
                    "created_at": created_at,
                    "updated_at": self.choice([None, *[updated_at] * 6]),
                }
            )
        return self.with_copies(pa.Table.from_pylist(entries))

    def report_text(self, job_name):
        def make_counts(*columns):
            return {name: self.choice([0, 0, 1, 7, -1]) for name in columns}

        row_count = self.choice([0, 16, 64, 800, 800])
        report = {
            "job_name": job_name,
            "loaded_table_name": job_name.removeprefix("dq_"),
            "status": self.choice(["OK", "WARNING"]),
            "counts": {
                "source_rows": row_count + 3,
                "transformed_rows": row_count,
                "loaded_rows": row_count + self.choice([0, -1, 5]),
            },
            "transformed_checks": {
                "duplicate_business_keys": self.choice([0, 3, -1]),
                "null_required": make_counts("a", "b"),
                "empty_required": make_counts("a", "b"),
                "domain_violations": make_counts(*self.choice(["", "c"])),
                "range_violations": make_counts(*self.choice(["", "d", "de"])),
            },
            "extra_metrics": self.choice(
                [{}, {"x": 0.5, "y": "7"}, {"x": 9000, "y": -3}]
            ),
        }
        report.pop(self.choice([*report, *[None] * 20]), None)
        text = json.dumps(report)
        return self.choice([text] * 8 + [text[:40], "[]"])

    def reports(self):
        job_names = [
            self.choice(["dq_dim_date", "dq_fact_order", "dq_other"]) for _ in range(70)
        ]
        return pa.table(
            {
                "report_no": range(len(job_names)),
                "run_id": [self.randrange(20) for _ in job_names],
                "file_name": [f"{name}.json" for name in job_names],
                "report_json": [self.report_text(name) for name in job_names],
            }
        )


@cache
def odd_tables(seed=1):
    """Generate all twelve dirty input tables as Arrow tables, keyed by name."""
    generator = _MarketplaceGenerator(seed)
    return {
        **{
            source.staging_table: generator.staged(name)
            for name, source in SOURCES.items()
        },
        "csv_files": generator.deliveries(),
        "checkpoint_log": generator.checkpoint_log(),
        "dq_reports": generator.reports(),
    }


def make_clean_rows():
    """Return valid rows for a marketplace with two orders, keyed by source name."""
    timestamps = [
        "2024-03-01 10:00:00",
        "2024-03-01",
        "2024-03-02",
        "2024-03-05",
        "2024-03-09",
    ]
    return {
        "customers": [
            ("c1", "u1", "01001", "São Paulo", "SP"),
            ("c2", "u1", "01001", "Itu", "SP"),
        ],
        "sellers": [("s1", "01001", "Maceió", "AL")],
        "orders": [
            ("o1", "c1", "delivered", *timestamps),
            ("o2", "c2", "delivered", *timestamps),
        ],
        "order_items": [
            ("o1", "1", "p1", "s1", "2024-03-03", "10.00", "2.00"),
            ("o1", "2", "p1", "s1", "2024-03-03", "20.00", "2.00"),
            ("o2", "1", "p1", "s1", "2024-03-03", "5.00", "1.00"),
        ],
        "order_payments": [
            ("o1", "1", "boleto", "1", "34.00"),
            ("o2", "1", "voucher", "1", "6"),
        ],
        "order_reviews": [
            ("r1", "o1", "5", "bom", "chegou cedo", "2024-03-06", "2024-03-07")
        ],
        "products": [("p1", "livros", "10", "100", "1", "300", "20", "5", "15")],
        "product_category_translation": [("livros", "books")],
        "geolocation": [("01001", "-23.5", "-46.6", "São Paulo", "SP")],
    }


def make_clean_tables(**overrides):
    """Build staging tables from ``make_clean_rows``, overriding the rows of the given sources."""
    rows_by_source = make_clean_rows() | overrides
    return {
        SOURCES[name].staging_table: staging_table(name, rows)
        for name, rows in rows_by_source.items()
    }


def _make_example_checkpoints():
    events = "CREATED 0, RUNNING 10, RUNNING 5, COMPLETED 20, FAILED 20, CREATED 7, running 9"
    entries = [("k1", *event.split()) for event in events.split(",")] + [
        ("k2", "RUNNING", 0)
    ]
    rows = [
        {
            "event_no": i,
            "checkpoint_id": key,
            "status": status,
            "last_row_extracted": int(last_row),
        }
        for i, (key, status, last_row) in enumerate(entries, 1)
    ]
    return pa.Table.from_pylist([*rows, rows[0]])


def _make_example_reports():
    """Build reports with consistency scores of 100, 99, unparseable, and 50 superseded by 90."""
    payloads = [
        (
            json.dumps({"counts": {"transformed_rows": 100, "loaded_rows": count}})
            if count
            else "{"
        )
        for count in (100, 99, None, 50, 90)
    ]
    metadata = {
        "report_no": range(5),
        "run_id": [1, 2, 3, 4, 4],
        "file_name": ["dq.json"] * 5,
    }
    return pa.table({**metadata, "report_json": payloads})


def make_example_tables():
    """Build tables with four sales in three orders, plus one row per reason an item is dropped."""
    tables = make_clean_tables(
        customers=[
            ("c1", "u1", "01001", "São Paulo", "SP"),
            ("c2", "u2", "57000", "Maceió", "AL"),
            ("c3", "u1", "13300", "Itu", "SP"),
            ("c4", " "),
        ],
        sellers=[
            ("s1", "57000", "Maceió", "AL"),
            ("s2", "13300", "Itu", "SP"),
            ("s2", "13300", "ITU", "sp"),
        ],
        orders=[
            (
                "o1",
                "c1",
                "delivered",
                "2023-12-30",
                None,
                None,
                "2024-01-05",
                "2024-01-04",
            ),
            (
                "o2",
                "c2",
                "delivered",
                "2024-01-10",
                None,
                None,
                "2024-01-12",
                "2024-01-20",
            ),
            ("o3", "c3", "shipped", "2024-02-01"),
            ("o4", "c9", "delivered", "2024-02-02 00:01:30", "2024-02-02"),
            ("o5", "c4", "delivered", "2024-02-03", None, "2024-02-04", "2024-02-02"),
        ],
        order_items=[
            ("o1", "1", "p1", "s1", None, "10", "1"),
            ("o1", "2", "p2", "s1", None, "20", "2"),
            ("o2", "1", "p1", "s2", None, "40", "8"),
            ("o3", "1", "p1", "s1", None, "30", "3"),
            (" o1", "1", "p1", "s1", None, "10.00", "1"),
            ("o1", "2", "p2", "s1", None, "25", "1,50"),
            ("o9", "1", "p1", "s1", None, "1", "1,50"),
            ("o4", "1", "p1", "s1", None, "2", " "),
            ("o5", "1", "p1", "s1", None, "3"),
            ("o2", None, "p1", "s2", None, "4"),
            ("o2", "2", "p9", "s2", None, "5"),
        ],
        order_payments=[
            ("o1", "1", "boleto", "1", "33"),
            ("o2", "1", "voucher", "1", "50"),
            ("o4", "1", "voucher", "1", "2.01"),
            ("o5", "1", "voucher", "1", "3.02"),
            ("o8", "1", "voucher", "-1", "7"),
        ],
        order_reviews=[("r1", "o1", "2"), ("r2", "o1", "3"), ("r3", "o2", "5")],
        geolocation=[
            ("01001", "-23", "-46", "x", state) for state in ("SP", "ZZ", "S1")
        ],
    )
    products = [*make_clean_rows()["products"], ("p2", "moveis")]
    return tables | {
        "stg_products": staging_table(
            "products", products, [ARRIVAL_TIME, LATE_ARRIVAL_TIME]
        ),
        "checkpoint_log": _make_example_checkpoints(),
        "dq_reports": _make_example_reports(),
    }


def get_tables_as_of(tables, day):
    """Return the tables as of the start of ``day``, filtering on ``arrived_at`` where present."""
    before_cutoff = pc.field("arrived_at") < datetime(day.year, day.month, day.day)
    return {
        name: (
            table.filter(before_cutoff) if "arrived_at" in table.column_names else table
        )
        for name, table in tables.items()
    }
