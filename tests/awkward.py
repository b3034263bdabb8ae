"""Generate a small snapshot of edge cases that still satisfy the tables' data contracts.

All names, addresses and malformed text in this module are synthetic test data.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

BIGINT = pa.int64()
TEXT = pa.string()
DAY = pa.date32()
DOUBLE = pa.float64()
CUSTOMER_FIELDS = ["id_client", "nom", "email", "date_inscription", "pays"]
PURCHASE_FIELDS = ["id_achat", "id_client", "date_achat", "montant", "produit"]
COLUMNS = {
    "source_lines": {"line_id": BIGINT, "file_name": TEXT, "line_text": TEXT},
    "clients_raw": {
        "src_ord": BIGINT,
        **dict.fromkeys(CUSTOMER_FIELDS, TEXT),
        "received_on": DAY,
    },
    "achats_raw": {
        "src_ord": BIGINT,
        **dict.fromkeys(PURCHASE_FIELDS, TEXT),
        "received_on": DAY,
    },
    "clientele": dict(zip(CUSTOMER_FIELDS, [BIGINT, TEXT, TEXT, DAY, TEXT])),
    "achats": dict(
        zip(PURCHASE_FIELDS, [BIGINT, BIGINT, DAY, DOUBLE, TEXT]), src_ord=BIGINT
    ),
    "serving_docs": {"storage_id": BIGINT, "collection": TEXT, "doc_json": TEXT},
    "refresh_log": {
        "log_id": BIGINT,
        "collection": TEXT,
        "write_start": TEXT,
        "write_end": TEXT,
        "duration_seconds": DOUBLE,
        "record_count": BIGINT,
        "logged_at": TEXT,
    },
    "refresh_reads": {
        "read_id": BIGINT,
        "collection": TEXT,
        "read_timestamp": pa.timestamp("us"),
        "read_duration_seconds": DOUBLE,
    },
}

SKEWED_CUSTOMER_ID = 7
EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        "NA",
        "Na",
        " lead",
        "trail ",
        "a,b",
        'say "hi"',
        '"',
        '""',
        "back\\slash",
        "\\",
    ),
    *(
        "two\nlines",
        "cr\rlf\r\n",
        "caf\u00e9",
        "cafe\u0301",
        "\uff5e",
        "\U0001f600",
        "#1",
        "x" * 5000,
    ),
]
EDGE_CASE_KEYS = [
    *(
        None,
        "",
        "NULL",
        "007",
        "7.0",
        "7.",
        "7.9",
        " 7 ",
        "+7",
        "-3",
        "-0.5",
        ".5",
        "1e2",
        "7\n",
    ),
    *(
        "\t7",
        "\u0667",
        "9007199254740993",
        "9007199254740992",
        "1234567890123456789",
        "#4",
    ),
]
EDGE_CASE_AMOUNTS = [
    *(
        None,
        "",
        "nan",
        "inf",
        "Infinity",
        "1e999",
        "-0.0",
        "0",
        "-.5",
        "5.",
        "1.2e+01",
        " 3 ",
        ".",
    ),
    *("12,5", "12 \u20ac", "1d", "0x10", "0.125", "1e-320", "+4", "4\n", "1_0"),
]
EDGE_CASE_DATES = [
    *(
        None,
        "",
        "N/A",
        "2024",
        "2024-1-5",
        "2024-02-30",
        "2024-02-29",
        "0000-01-01",
        "0001-01-01",
    ),
    *("1582-10-10", "9999-12-31", " 2024-01-05", "2024-01-05\n", "2024-01-05 24:00:00"),
    *(
        "2024-01-05 23:59:60",
        "2024-01-05T10:00",
        "2024-01-05T10:00:00Z",
        "2024-03-10 02:30:00",
    ),
    *(
        "2025-03-15 12:00:00",
        "2025-03-15T12:00:01",
        "2015-03-18 12:00:00",
        "2015-03-18",
    ),
]
EDGE_CASE_DOCUMENTS = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        '[{"id_client":1}]',
        "{}",
        "{",
        "{'id_client':1}",
    ),
    *('{"id_client":1} trailing', '{"id_client":1}{"id_client":2}', '{"id_client":1}}'),
    *(
        '{"id_client":1,}',
        '{"id_client":1,"nom":"cut',
        '{"id_client":1',
        '{"id_client":1,"x":{}',
    ),
    '{"id_client":"3","id_achat":"4","montant":"12.5","produit":"quoted numbers"}',
    '{"id_client":3.0,"id_achat":1e2,"montant":12,"produit":"fractional keys"}',
    '{"id_client":9223372036854775808,"id_achat":-5,"montant":true,"produit":"too large"}',
    '{"ID_CLIENT":5,"x":{"id_client":6},"montant":1.5,"date_achat":"2024-02-30"}',
    '{"id_client":[8],"montant":{"montant":1},"date_achat":"2024-1-5","nom":"nested"}',
    ' {\n  "id_client": 9,\r\n  "montant": 2e0, "produit": "caf\\u00e9 \\ud83d\\ude00"\n} ',
    '{"id_client":10,"nom":"raw\nbreak"}',
]
EDGE_CASE_LOG_TIMES = [
    None,
    "",
    "2024-05-01",
    "2024-05-01T10:00",
    "2024-05-01 10:00:00",
]
EDGE_CASE_LOG_TIMES += [
    "2024-05-01T10:00:00.",
    "2024-05-01T10:00:00.1234567",
    "2024-02-30T10:00:00",
]
COLLECTIONS = ["gold_kpis"] * 4 + [
    "gold_agg_jour",
    "gold_fact_achats",
    "GOLD_KPIS",
    "shop1_kpis",
    "",
]


def write_snapshot(output_dir: Path, tables: dict[str, list]) -> None:
    """Write all eight tables as Parquet; any missing from ``tables`` are written empty."""
    for name, columns in COLUMNS.items():
        records = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, output_dir / f"{name}.parquet")


def write_edge_case_snapshot(output_dir: Path, seed: int = 1) -> None:
    dice = random.Random(seed)
    customers = _customers(dice)
    log_rows = _generate_log_rows(dice)
    tables = {
        "source_lines": _generate_source_lines(dice),
        "clients_raw": _add_ingestion_metadata(
            dice, [_generate_raw_customer(dice) for _ in range(500)]
        ),
        "achats_raw": _add_ingestion_metadata(
            dice, [_generate_raw_purchase(dice) for _ in range(900)]
        ),
        "clientele": customers,
        "achats": _generate_purchases(dice),
        "serving_docs": _documents(dice, customers),
        "refresh_log": log_rows,
        "refresh_reads": _generate_reads(dice),
    }
    for rows in tables.values():
        dice.shuffle(rows)
    write_snapshot(output_dir, tables)


def _maybe_edge_case(
    dice: random.Random, default: object, edge_cases: list, probability: float = 0.15
) -> object:
    return dice.choice(edge_cases) if dice.random() < probability else default


def _random_date(dice: random.Random) -> date:
    return date(2025, 3, 20) - timedelta(days=int(dice.expovariate(1 / 200)))


def _random_country(dice: random.Random) -> str | None:
    return _maybe_edge_case(
        dice,
        dice.choice(["Nord", "Nord", "Sud", "nord"]),
        [None, None, *EDGE_CASE_TEXTS],
        0.3,
    )


def _random_product(dice: random.Random) -> str | None:
    return _maybe_edge_case(
        dice, f"item {int(dice.expovariate(0.4))}", [None] * 5 + EDGE_CASE_TEXTS, 0.25
    )


def _customers(dice: random.Random) -> list[tuple]:
    customer_ids = [*range(-2, 90), 2**53 + 1, 2**63 - 1]
    return [
        (
            customer_id,
            dice.choice(EDGE_CASE_TEXTS),
            f"c{customer_id}@shop.example",
            _random_date(dice),
            _random_country(dice),
        )
        for customer_id in customer_ids
    ]


def _generate_purchases(dice: random.Random) -> list[tuple]:
    """Generate skewed purchases, about a third of which belong to one customer.

    Amounts are long-tailed with repeated values, and ``src_ord`` contains ties.
    """
    purchase_ids = [*range(-5, 2400, 2), 2**53, 2**53 + 1, 2**63 - 1, -(2**63)]
    boundary_dates = [
        date(2021, 1, 3),
        date(2024, 12, 30),
        date(2025, 1, 5),
        date(2024, 2, 29),
    ]
    return [
        (
            purchase_id,
            _maybe_edge_case(
                dice,
                dice.randrange(-3, 120),
                [SKEWED_CUSTOMER_ID] * 30 + [2**53, 2**63 - 1],
                0.35,
            ),
            _maybe_edge_case(dice, _random_date(dice), boundary_dates, 0.02),
            _maybe_edge_case(
                dice, round(dice.paretovariate(0.7), 2), [0.0, 0.1, 0.2, 0.3, 10.0], 0.5
            ),
            _random_product(dice),
            dice.randrange(-3, 40),
        )
        for purchase_id in purchase_ids
    ]


def _generate_raw_customer(dice: random.Random) -> list:
    email = f"User{dice.randrange(400)}@Shop.example"
    email_variants = [
        email.lower(),
        f" {email} ",
        f"\t{email}",
        "none@shop.example",
        "@",
    ]
    return [
        _maybe_edge_case(dice, str(dice.randrange(260)), EDGE_CASE_KEYS),
        _maybe_edge_case(dice, "Ada", [None, *EDGE_CASE_TEXTS]),
        _maybe_edge_case(
            dice,
            email,
            [*email_variants, None, "null", "at", "\uff20", "\u00c9@x", "\u00e9@x"],
            0.3,
        ),
        _maybe_edge_case(dice, str(_random_date(dice)), EDGE_CASE_DATES, 0.25),
        _random_country(dice),
    ]


def _generate_raw_purchase(dice: random.Random) -> list:
    return [
        _maybe_edge_case(
            dice, str(dice.randrange(1200)), ["44"] * 30 + EDGE_CASE_KEYS, 0.4
        ),
        _maybe_edge_case(dice, str(dice.randrange(150)), EDGE_CASE_KEYS),
        _maybe_edge_case(dice, str(_random_date(dice)), EDGE_CASE_DATES, 0.25),
        _maybe_edge_case(
            dice, f"{dice.paretovariate(0.7):.2f}", EDGE_CASE_AMOUNTS, 0.25
        ),
        _random_product(dice),
    ]


def _add_ingestion_metadata(dice: random.Random, records: list[list]) -> list[tuple]:
    records += dice.sample(records, 40)
    return [
        (3 * position - 10, *record, date(2025, 1, dice.randint(1, 3)))
        for position, record in enumerate(records)
    ]


def _generate_csv_line(dice: random.Random, values: list) -> str:
    fields = [(value or "").replace("\n", " ").replace("\r", " ") for value in values]
    line = ",".join(
        _maybe_edge_case(dice, field, ['"' + field.replace('"', '""') + '"'], 0.5)
        for field in fields
    )
    malformed_lines = [
        "",
        " ",
        ",",
        line + ",",
        line + ",extra",
        '"' + line,
        line[: len(line) // 2],
    ]
    return _maybe_edge_case(dice, line, malformed_lines, 0.1)


def _generate_source_lines(dice: random.Random) -> list[tuple]:
    files = {
        "empty/achats.csv": ["", ""],
        "notes.csv": ["a,b", "1,2"],
        "achats.csv.bak": ["a", "1"],
    }
    for name, fields, generate_record in [
        ("clients", CUSTOMER_FIELDS, _generate_raw_customer),
        ("achats", PURCHASE_FIELDS, _generate_raw_purchase),
    ]:
        headers = {
            "plain/": fields,
            "reversed/old_": fields[::-1],
            "short/": fields[:-1],
            "extra/": [
                "note",
                *fields,
                "note",
                "",
                fields[0],
                fields[3].upper(),
                "a.b",
            ],
            "misspelt/": [" " + fields[0], *fields[1:]],
        }
        for prefix, header in headers.items():
            lines = [
                "",
                ",".join(
                    _maybe_edge_case(dice, column, [f'"{column}"'], 0.3)
                    for column in header
                ),
            ]
            for _ in range(90):
                values = dict(zip(fields, generate_record(dice)))
                lines.append(
                    _generate_csv_line(
                        dice, [values.pop(column, "more") for column in header]
                    )
                )
            files[f"{prefix}{name}.csv"] = [*lines, lines[1]]
        files[f"bare/{name}.csv"] = [",".join(fields)]
        files[f"broken/{name}.csv"] = ['"' + ",".join(fields), "1", "2,3"]
    lines = [(name, text) for name, file_lines in files.items() for text in file_lines]
    return [(2 * index - 5, *line) for index, line in enumerate(lines)]


def _documents(dice: random.Random, customers: list[tuple]) -> list[tuple]:
    def build_json_doc(fields: list[str], values: tuple) -> str:
        pairs = [
            (name, value) for name, value in zip(fields, values) if dice.random() > 0.03
        ]
        dice.shuffle(pairs)
        return json.dumps(
            dict(pairs, note=1), default=str, ensure_ascii=dice.random() < 0.5
        )

    deleted_customers = [(500, "Gone", "gone@shop.example", date(2020, 1, 1), None)]
    customer_docs = [
        build_json_doc(CUSTOMER_FIELDS, row)
        for row in dice.choices(customers, k=90) + deleted_customers * 2
    ]
    purchase_docs = [
        build_json_doc(PURCHASE_FIELDS, row)
        for row in dice.choices(_generate_purchases(dice), k=300)
    ]
    docs_by_collection = {
        "gold_dim_clients": customer_docs + EDGE_CASE_DOCUMENTS,
        "gold_fact_achats": purchase_docs + EDGE_CASE_DOCUMENTS,
        "gold_kpis": ["{}"],
        "GOLD_FACT_ACHATS": purchase_docs[:3],
        "shop 1/fact_achats": purchase_docs[:3],
        "": purchase_docs[:1],
    }
    rows = [
        (collection, doc)
        for collection, docs in docs_by_collection.items()
        for doc in docs
    ]
    return [(storage_id, *row) for storage_id, row in enumerate(rows)]


def _random_timestamp(dice: random.Random) -> datetime:
    """Return a random timestamp. Values often tie; some fall in a DST gap or before 1970."""
    base_times = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2025, 3, 15, 11, 59),
        datetime(1969, 12, 31, 23, 59),
    ]
    offset = timedelta(
        seconds=dice.randrange(0, 120, 8), microseconds=dice.choice([0, 0, 1, 500000])
    )
    return dice.choice(base_times) + offset


def _generate_log_rows(dice: random.Random) -> list[tuple]:
    def to_raw_timestamp(timestamp: datetime) -> str | None:
        formatted = timestamp.isoformat(timespec=dice.choice(["auto", "microseconds"]))
        return _maybe_edge_case(dice, formatted, EDGE_CASE_LOG_TIMES, 0.1)

    return [
        (
            log_id,
            dice.choice(COLLECTIONS),
            to_raw_timestamp(_random_timestamp(dice)),
            to_raw_timestamp(_random_timestamp(dice)),
            _maybe_edge_case(dice, dice.random(), [None, 0.0, -1.0], 0.3),
            _maybe_edge_case(dice, dice.randrange(1000), [None, 0]),
            None,
        )
        for log_id in range(-3, 200)
    ] + [(999, "gold_dim_clients", None, "2024-05", 1.0, 1, None)]


def _generate_reads(dice: random.Random) -> list[tuple]:
    collection_names = [*COLLECTIONS, None, "unknown"]
    reads = [
        (read_id, dice.choice(collection_names), _random_timestamp(dice), None)
        for read_id in range(200)
    ]
    return reads + reads[:1] * 100 + reads[:20]
