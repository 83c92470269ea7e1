"""Small randomised input tables that cover edge cases while satisfying the input contracts.

All data is synthetic, including the deliberately corrupted payloads and delivery reports.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from pyspark.sql.types import BooleanType, DateType, StringType, TimestampNTZType

from rowrelay.sales import (
    INVOICE_LINES,
    INVOICES,
    LEDGER_ENTRIES,
    ORDERS,
    PUBLISHED_SPECS,
)
from rowrelay.sources.tables import TRANSITION_FILES
from rowrelay.spec import TableSpec
from tests.support.messages import build_change_xml, build_column_mask, build_schema_xml

PUBLISHERS = ["p1", "P1", 'a "b" <&>\t\'', "é😀", "silent"]
SUBSCRIBERS = ["subscriber1", "007", "a/b=c %", "", "it's ${x}"]
KEYS = [*range(-3, 30), -101, 99, 100, 10_000, 2_500_000, 2**40]

TEXTS = [
    "",
    " ",
    "NULL",
    "a",
    "A",
    "a ",
    "é",
    "é",
    "😀",
    "<&>\"'",
    "\r\n\t",
    "\x01",
    "﻿x",
]
DELIVERY_REPORTS = [
    '{"deliveredAt":"2025-03-09T02:30:00","signedBy":" Zo\\u00eb \\"Z\\"\\n"}',
    ' {"signedBy":"first","signedBy":"last","deliveredAt":"2025-02-30T00:00:00"} ',
    '{"signedBy":"text","signedBy":7,"deliveredAt":"2025-03-04 10:00:00"}',
    '{"signedBy":{"a":"b"},"deliveredAt":"2025-03-04T10:00:00.5","scans":[{"signedBy":"x"}]}',
    '{"SignedBy":"x","deliveredAt":"2025-03-04T24:00:00"}',
    '{"signedBy":"","deliveredAt":null}',
    '{"signedBy":"cut","scans":[{',
    '{"signedBy":"x"} and more',
    '{"signedBy":"x"},{"signedBy":"y"}',
    '{"signedBy":"x"}]',
    '[{"signedBy":"x"}]',
    "{'signedBy':'x'}",
    '{"signedBy":"x","tries":NaN}',
    "null",
    "",
]
TIMESTAMPS = [
    datetime(2025, 3, 3),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 16, 23, 59),
    datetime(2025, 3, 23, 23, 59),
    datetime(2025, 3, 30, 1, 59),
]

# (search, replacement) pairs that corrupt or reformat a payload. Only the first match is replaced.
PAYLOAD_MUTATIONS = [
    (' v="1"', ' v="2"'),
    (' v="1"', ' v="01"'),
    (' v="1"', ' v="256"'),
    (' v="1"', ' V="1"'),
    ('__operation__="', '__operation__="x'),
    ('__operation__="', 'operation="'),
    ('__mask__="', '__mask__="?'),
    ('__mask__="', '__mask__="" unused="'),
    ('__mask__="', 'unused="'),
    ('<Invoice InvoiceID="', '<Invoice invoiceid="'),
    ('<Order OrderID="', '<Order OrderID="+'),
    ('<Order OrderID="', '<Order OrderID="0'),
    ('<Order OrderID="', '<Order OrderID="7"/><Order OrderID="07"/><Order OrderID="'),
    ('<Invoice InvoiceID="', '<Invoice/><Invoice InvoiceID="'),
    ('CustomerID="', 'CustomerID="99999999999999999999'),
    ('CustomerID="', 'CustomerID=" '),
    ('Items="', 'Items="9999999999'),
    ('Date="', 'Date="2025-02-30" Unused="'),
    ('Date="', 'Date="2025-3-4" Unused="'),
    ('When="', 'When="2025-03-04T10:00:00.9999999" Unused="'),
    ('When="', 'When="2025-03-04T10:00:00.12345678" Unused="'),
    ('When="', 'When="2025-03-04T23:59:60" Unused="'),
    ('Comments="', 'Comments="QQ==" Unused="'),
    ('Comments="', 'Comments="PdhBAA==" Unused="'),
    ('Comments="', 'Comments="QQA" Unused="'),
    ('Number="', f'Number="{"QQBBAEEA" * 7}" Unused="'),
    ('ordered="', 'ordered="true" Unused="'),
    ("/>", ' RushLevel="a&amp;b&#10;" BranchCode=""/>'),
    ("/>", ' a="1" a="2"/>'),
    ("/>", '/>\n  <!-- <Order/> --> text <Note><Order OrderID="1"/></Note>'),
    ("<", '<?xml version="1.0" encoding="utf-16"?>\n<'),
    ("<", "x<"),
]


def generate_input_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _RandomDataGenerator(seed)
    invoices = generator.table(INVOICES)
    return {
        "sales_orders": generator.table(ORDERS)
        + _build_backorder_chain(1_000, 70)
        + _build_backorder_chain(2_000, 9, loops=True),
        "invoices": invoices,
        "invoice_lines": [
            row
            for row in generator.table(INVOICE_LINES)
            if row["invoice_id"] is not None
        ],
        "ledger_entries": [
            row | {"ledger": "stock"} for row in generator.table(LEDGER_ENTRIES)
        ],
        "site_invoices": generator.sites(invoices),
        "order_changes": generator.changes(),
        "queue_messages": generator.queue(),
        "column_catalog": generator.catalog(),
        "subscriptions": generator.subscriptions(),
        "orders": [
            {"o_orderkey": 1, "o_orderstatus": "", "o_totalprice": float("nan")},
            {"o_orderkey": 2, "o_orderdate": datetime(2025, 3, 9, 2, 30, 0, 1)},
        ],
        "documents": [
            {"doc_id": key, "text": text, "n_chars": key}
            for key, text in enumerate(
                [None, "\x00￾", "long 😀\n" * 30_000, *TEXTS * 5]
            )
        ],
        **generator.statements(),
        "damaged_orders": generator.table(ORDERS),
        **generator.range_reads(),
        "migration_messages": generator.queue(),
    }


def _build_backorder_chain(
    first_id: int, length: int, loops: bool = False
) -> list[dict]:
    """Build a backorder chain ending in an unpicked order, or a cycle if ``loops`` is set."""
    last_id = first_id + length - 1
    return [
        {
            "order_id": key,
            "backorder_order_id": key + 1,
            "picking_completed_when": TIMESTAMPS[0],
        }
        for key in range(first_id, last_id)
    ] + [{"order_id": last_id, "backorder_order_id": first_id if loops else None}]


class _RandomDataGenerator(random.Random):
    def key(self) -> int:
        return 7 if self.random() < 0.33 else self.choice(KEYS)

    def time(self) -> datetime:
        seconds = self.choice([0, 0, 60, 60.000001, 3600, 3660.5, self.randrange(9000)])
        return self.choice(TIMESTAMPS) + timedelta(seconds=seconds)

    def value(self, spec: TableSpec, column: str):
        if self.random() < 0.2:
            return None
        if column == "returned_delivery_data":
            return self.choice(DELIVERY_REPORTS)
        if column in ("order_id", "invoice_id", "backorder_order_id"):
            return self.key()
        match spec.type_of(column):
            case StringType():
                return self.choice(TEXTS)
            case BooleanType():
                return self.random() < 0.5
            case DateType():
                return self.choice(
                    [date(1500, 1, 31), date(2024, 2, 29), date(2025, 12, 31)]
                )
            case TimestampNTZType():
                return self.time()
        return self.choice([-1, 0, 1, 2, 2**31 - 1])

    def row(self, spec: TableSpec, key: int) -> dict:
        return {spec.sole_key: key} | {c: self.value(spec, c) for c in spec.values}

    def altered(self, spec: TableSpec, row: dict) -> dict:
        return row | {
            c: self.value(spec, c) for c in self.sample(spec.values, self.randrange(3))
        }

    def table(self, spec: TableSpec) -> list[dict]:
        return [self.row(spec, key) for key in self.sample(KEYS, 28)]

    def keys(self) -> list[int]:
        if self.random() < 0.02:
            return self.sample(KEYS, 30)
        return sorted({self.key() for _ in range(self.choice([1, 1, 1, 1, 2, 3]))})

    def layout(self, spec: TableSpec) -> dict[str, int]:
        names = [
            *map(spec.source_name, spec.columns),
            *spec.never_sent,
            "RushLevel",
            'x"<&\n y',
        ]
        names = [name for name in names if self.random() < 0.9]
        column_ids = self.sample(range(1, self.choice([33, 33, 150])), len(names))
        return dict(zip(names, column_ids, strict=True))

    def mask(self) -> bytes | None:
        num_bytes = self.choice([None, 0, 1, 4, 4, 4, 20])
        if num_bytes is None:
            return None
        density = self.choice([0, 0.1, 0.5])
        return build_column_mask(
            [i for i in range(1, 8 * num_bytes + 1) if self.random() < density],
            8 * num_bytes,
        )

    def sites(self, invoices: list[dict]) -> list[dict]:
        publisher_rows = [self.altered(INVOICES, row) for row in invoices[3:]] + [
            {"invoice_id": 555}
        ]
        rows_by_site = {
            "publisher": publisher_rows,
            "exact": publisher_rows,
            "Publisher": [self.row(INVOICES, -5_000_000)],
            "": [self.altered(INVOICES, row) for row in publisher_rows[2:]],
            "a/b=c %": invoices,
        }
        return [
            row | {"site": site} for site, rows in rows_by_site.items() for row in rows
        ]

    def catalog(self) -> list[dict]:
        return [
            {
                "publisher_id": publisher,
                "from_seq": from_seq,
                "table_name": spec.name,
                "column_name": name,
                "column_id": column_id,
                "type_name": "int",
                "is_computed": name in spec.never_sent,
                "is_published": is_published and (publisher, from_seq) != ("P1", 150),
            }
            for publisher in PUBLISHERS[:-1]
            for from_seq in (self.choice([-5, -5, 20]), self.randrange(50, 140), 150)
            for spec in (*PUBLISHED_SPECS, INVOICE_LINES)
            for is_published in [self.random() < 0.85]
            for name, column_id in self.layout(spec).items()
        ]

    def subscriptions(self) -> list[dict]:
        pairs = [
            (self.choice([*PUBLISHERS[1:], "gone"]), subscriber)
            for subscriber in SUBSCRIBERS * 4
        ]
        return [
            {
                "publisher_id": publisher,
                "subscriber_id": subscriber,
                "acked_seq": acked_seq,
            }
            for publisher, subscriber in pairs
            for acked_seq in [self.choice([None, -9, 30, 30, 90, 90, 120, 500])]
        ]

    def changes(self) -> list[dict]:
        rows = []
        for publisher in PUBLISHERS:
            for seq in self.sample(range(-5, 200), 90):
                op = self.choice("IIIUUUUUUUUDXu")
                commit_ts = self.time()
                mask = self.mask()
                for key in self.keys():
                    if self.random() < 0.03:
                        op = self.choice("IUD")
                        commit_ts = self.time()
                        mask = self.mask()
                    delay = timedelta(days=self.choice([-1, 0, 0, 0, 9]))
                    header = {
                        "publisher_id": publisher,
                        "seq": seq,
                        "op": op,
                        "mask": mask,
                    }
                    timestamps = {
                        "commit_ts": commit_ts,
                        "received_at": commit_ts + delay,
                    }
                    rows += [self.row(ORDERS, key) | header | timestamps] * self.choice(
                        [1, 1, 1, 3]
                    )
        self.shuffle(rows)
        return rows

    def statements(self) -> dict[str, list[dict]]:
        tables = {
            "dml_statements": [],
            "invoice_transitions": [],
            "order_transitions": [],
        }
        for statement_id in self.sample(range(-5, 300), 220):
            spec = self.choice(PUBLISHED_SPECS)
            old_rows = [self.row(spec, key) for key in self.keys()]
            new_rows = [self.altered(spec, row) for row in old_rows]
            names = [*map(spec.source_name, spec.values), "RushLevel", "comments", None]
            set_columns = self.choices(names, k=self.choice([0, 1, 6, 20]))
            if self.random() < 0.3:
                set_columns.append(spec.source_name(spec.sole_key))
                key_offset = self.choice([-1, 0, 1, 1])
                new_rows = [
                    row | {spec.sole_key: row[spec.sole_key] + key_offset}
                    for row in new_rows
                ]
            row_images = self.choice(
                [(old_rows, new_rows)] * 6
                + [(old_rows, []), ([], new_rows), ([], []), (old_rows[1:], new_rows)]
            )
            tables[TRANSITION_FILES[spec.name]] += [
                row | {"statement_id": statement_id, "side": side}
                for side, rows in zip(
                    ("deleted", "inserted", "other"),
                    (*row_images, old_rows[2:]),
                    strict=True,
                )
                for row in rows
            ]
            if self.random() < 0.97:
                tables["dml_statements"].append(
                    {
                        "statement_id": statement_id,
                        "publisher_id": self.choice(PUBLISHERS),
                        "seq": self.choice([150, 150, self.randrange(-5, 200)]),
                        "commit_ts": self.time(),
                        "table_name": self.choice(
                            [spec] * 18 + [ORDERS, INVOICE_LINES]
                        ).name,
                        "set_columns": None if self.random() < 0.1 else set_columns,
                    }
                )
        return tables

    def range_reads(self) -> dict[str, list[dict]]:
        """Generate overlapping, empty, reversed and unbounded range reads, some at commit times."""
        key_ranges = [
            (-(2**63), -2),
            (0, 9),
            (5, 12),
            (7, 7),
            (25, 20),
            (40, 90),
            (100, 2**63 - 1),
        ]
        read_times = [*TIMESTAMPS, datetime(2025, 3, 20), datetime(2026, 1, 1)]
        self.shuffle(read_times)
        reads = [
            {
                "read_id": -index,
                "first_key": first_key,
                "last_key": last_key,
                "read_at": read_times[index],
            }
            for index, (first_key, last_key) in enumerate(key_ranges)
        ]
        rows = [
            self.row(ORDERS, key) | {"read_id": read["read_id"]}
            for read in reads
            for key in KEYS
            if read["first_key"] <= key <= read["last_key"] + 1 and self.random() < 0.7
        ]
        return {"range_reads": reads, "range_read_rows": rows}

    def queue(self) -> list[dict]:
        messages = [
            {"publisher_id": publisher, "seq": seq, "commit_ts": self.time()}
            | (self.schema_message() if self.random() < 0.12 else self.change_message())
            for publisher in PUBLISHERS
            for seq in self.sample(range(-5, 200), 100)
        ]
        messages += [row | self.change_message() for row in self.sample(messages, 25)]
        messages += self.sample(messages, 25)
        self.shuffle(messages)
        conversation_keys = [("long", n) for n in range(200)] + [
            ("gap", n) for n in range(150) if n != 90
        ]
        while len(conversation_keys) < len(messages):
            conversation_keys.append(
                (self.choice(["long", "", "x", "y"]), self.randrange(-2, 60))
            )
        self.shuffle(conversation_keys)
        delays = [-0.0015, 0, 0.0009, 2, 60, 3600, 90_000]
        return [
            message
            | {
                "queue_id": 3 * index - 10,
                "enqueued_at": message["commit_ts"]
                + timedelta(seconds=self.choice(delays)),
                "conversation_id": conversation_keys[index][0],
                "message_number": conversation_keys[index][1],
            }
            for index, message in enumerate(messages)
        ]

    def schema_message(self) -> dict:
        tables = {
            spec.name: self.layout(spec)
            for spec in PUBLISHED_SPECS
            if self.random() < 0.9
        }
        payload = build_schema_xml(
            tables | self.choice([{}, {}, {"Other": {"A": 1}}, {ORDERS.name: {}}])
        )
        mutations = [
            (' id="', ' id="-'),
            (' id="', ' id="99999999999'),
            ("<Table name=", "<Table title="),
            ("<Columns>", '<Columns><Column id="1"/>'),
            (
                "<Columns>",
                '<Columns><Column id="1" name="A"/><Column id="2" name="A"/>',
            ),
            ("</Tables>", ""),
            ("<Tables", '<Tables __operation__="U" __mask__="?"'),
        ]
        if self.random() < 0.3:
            payload = payload.replace(*self.choice(mutations), 1)
        return {
            "contract_name": "SchemaSync",
            "message_type": "SchemaSync",
            "payload": payload,
        }

    def change_message(self) -> dict:
        spec = self.choice(PUBLISHED_SPECS)
        operation = self.choice(["Insert", "Update", "Delete"])
        rows = [self.row(spec, key) for key in self.keys() if self.random() < 0.95]
        payload = build_change_xml(spec, self.choice("IIIUUUUUUD"), rows, self.mask())
        for _ in range(self.choice([0, 0, 0, 0, 1, 1, 2])):
            payload = payload.replace(*self.choice(PAYLOAD_MUTATIONS), 1)
        faults = [
            {"message_type": spec.row_tag.lower() + operation},
            {"contract_name": "SchemaSync"},
            {"payload": None},
            {"payload": ""},
            {"payload": payload[:-3]},
            {"payload": payload + "<More/>"},
            {"payload": payload.replace(spec.root_tag, spec.root_tag.lower())},
            {"payload": payload.replace('"', "'")},
        ]
        message = {
            "contract_name": f"{operation}Contract",
            "message_type": spec.row_tag + operation,
        }
        return (
            message
            | {"payload": payload}
            | (self.choice(faults) if self.random() < 0.12 else {})
        )
