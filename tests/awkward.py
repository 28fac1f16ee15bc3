"""Generators for a small marketplace dataset with frequent edge cases.

All data is synthetic, including the malformed payloads and CSV lines. Ids are drawn from small pools to
produce duplicate and conflicting keys, and are skewed: each pool's first id covers about a third of the rows.
"""

import csv
import io
import json
import math
from datetime import datetime, timedelta
from random import Random

from cartlake.entities import DOUBLE, ENTITIES, EVENT_ENTITIES, INTEGER, TIME, Entity
from tests.support import at

_ID_POOL_SIZES = {
    "order_id": 70,
    "customer_id": 45,
    "customer_unique_id": 60,
    "product_id": 30,
    "seller_id": 12,
}
_LAKE_ROW_COUNTS = {
    "orders": 110,
    "order_items": 260,
    "order_payments": 110,
    "customers": 70,
    "products": 35,
    "sellers": 16,
}

_LABELS = {
    "order_status": ["delivered"] * 14
    + ["shipped"] * 6
    + ["approved", "canceled", "Canceled", "delivered ", ""],
    "payment_type": ["credit_card"] * 3 + ["wallet", "wallet ", "Wallet", ""],
    "product_category_name": [
        "toys",
        "toys",
        "tools",
        "Tools",
        "caf\u00e9",
        "cafe\u0301",
        "unspecified",
        "",
    ],
    "state": ["AA"] * 4 + ["BB", "BB ", "bb", "", "\U0001f600", "～"],
    "city": [
        "plain",
        "a,b",
        'say "hi"',
        "two\nlines",
        "gap\n\nhere",
        "back\\slash\\",
        " padded ",
        "",
        "x" * 3000,
    ],
    "prefix": ["01234", "1234", ""],
}
_AMOUNTS = [
    0.0,
    -0.005,
    0.005,
    1.005,
    2.675,
    -10.01,
    0.1,
    0.2,
    19.99,
    19.99,
    79.96,
    4.9975,
    1234567.89,
]
_FORMAT_VARIANTS = {
    INTEGER: ["2.0", "2.7", "+02", " 3 ", "2x", "1e2", "99999999999", " "],
    DOUBLE: [" 1.5 ", "1250e-2", "12,50", "$12.50", "9 units", "n/a"],
    TIME: [
        "2024-01-05T10:00:00Z",
        "2024-01-05T23:30:00-03:00",
        "2024-01-06",
        "06/01/2024 10:00",
        "2024-02-30 00:00:00",
    ],
}
_INVALID_PAYLOADS = [
    None,
    "",
    "  ",
    "gateway timeout",
    '{"order_id": "cut',
    '[{"order_id": "o1"}]',
    "null",
    "{}",
]


def _generate_value(rng: Random, name: str, dtype, start: datetime):
    if name in _ID_POOL_SIZES:
        index = 0 if rng.random() < 0.3 else rng.randrange(_ID_POOL_SIZES[name])
        return "" if index == 1 else f"{name[0]}{index}"
    if dtype == TIME:
        days = rng.choice([0, 0, 1, 1, 2, 5, 29, 30, 62, 366])
        hours = rng.choice([0, 0, 1, 2, 23])
        return start + timedelta(days=days, hours=hours)
    if dtype == INTEGER:
        return rng.randrange(4)
    if dtype == DOUBLE:
        return rng.choice(
            [math.nan, math.inf, -math.inf] if rng.random() < 0.015 else _AMOUNTS
        )
    return rng.choice(_LABELS.get(name) or _LABELS[name.rpartition("_")[2]])


def _rows(rng: Random, entity: Entity, start: str) -> list[dict]:
    def generate_field(name: str, dtype):
        return (
            None
            if name not in entity.required and rng.random() < 0.12
            else _generate_value(rng, name, dtype, at(start))
        )

    rows = [
        {name: generate_field(name, dtype) for name, dtype in entity.columns.items()}
        for _ in range(_LAKE_ROW_COUNTS[entity.name])
    ]
    for row in rows:
        if row.get("order_status") == "shipped":
            row["order_delivered_customer_date"] = None
    return rows + rng.choices(rows, k=len(rows) // 8)


def _stringify_row(rng: Random, entity: Entity, row: dict) -> dict[str, str]:
    def format_value(value, dtype) -> str:
        if dtype in _FORMAT_VARIANTS and rng.random() < 0.08:
            return rng.choice(_FORMAT_VARIANTS[dtype])
        if isinstance(value, datetime):
            return f"{value:%Y-%m-%d %H:%M:%S}"
        return (
            ""
            if value is None
            else value if isinstance(value, str) else json.dumps(value)
        )

    return {
        name: format_value(row[name], dtype) for name, dtype in entity.columns.items()
    }


def _generate_topic_records(rng: Random, entity: Entity) -> list[dict]:
    records = []
    for index, row in enumerate(_rows(rng, entity, "2024-01-05")):
        fields = {**_stringify_row(rng, entity, row), "trace": {"order_id": "nested"}}
        field_to_rename = rng.choice(list(fields) + [None] * 15)
        if field_to_rename:
            fields.update(
                {
                    rng.choice([field_to_rename.upper(), "note"]): fields.pop(
                        field_to_rename
                    )
                }
            )
        payload = (
            rng.choice(_INVALID_PAYLOADS) if rng.random() < 0.08 else json.dumps(fields)
        )
        key = (
            rng.choice([None, "other"] + [row[entity.record_key]] * 10)
            if entity.record_key
            else None
        )
        records.append(
            {
                "msg_offset": 2**32 + 3 * index + rng.randrange(3),
                "msg_partition": rng.randrange(entity.topic_partitions),
                "msg_time": _generate_value(rng, "msg_time", TIME, at("2024-01-05"))
                + timedelta(microseconds=rng.choice([0, 0, 1])),
                "msg_key": None if key is None else key.encode(),
                "msg_value": None if payload is None else payload.encode(),
                "topic": entity.name,
            }
        )
    return records


def _generate_csv_lines(rng: Random, entity: Entity) -> list[str]:
    lines = ["", ""]
    for row in _rows(rng, entity, "2024-04-01"):
        fields = _stringify_row(rng, entity, row)
        if entity.event_time:
            fields[entity.event_time] = (
                f"{row[entity.event_time] or at('2024-04-02'):%Y-%m-%d %H:%M:%S}"
            )
        field_count = len(fields) + rng.choice([0] * 12 + [-3, -1, 1])
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting).writerow(
            [*fields.values(), "surplus"][:field_count]
        )
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    return rng.sample(lines, len(lines))


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every table in a data directory, keyed by table name."""
    rng = Random(seed)
    tables = {
        f"lake_{entity.name}": _rows(rng, entity, "2023-01-05") for entity in ENTITIES
    }
    tables["topic_reference"] = [
        {**_generate_topic_records(rng, ENTITIES[0])[0], "topic": "reviews"}
    ]
    for entity in ENTITIES:
        name = f"topic_{entity.name}" if entity in EVENT_ENTITIES else "topic_reference"
        tables.setdefault(name, []).extend(_generate_topic_records(rng, entity))
    lines = [("notes.csv", "not,published")] + [
        (e.file_name, line) for e in ENTITIES for line in _generate_csv_lines(rng, e)
    ]
    tables["csv_lines"] = [
        {"line_id": 7 * n, "file_name": name, "line_text": text}
        for n, (name, text) in enumerate(lines)
    ]
    return tables
