"""Generate a small edge-case dataset with skewed keys that each hold a third of the rows.

All data is synthetic, including the malformed files and payloads.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from procure_spark.domains import DOMAINS, GRN, PUR, Domain

NUMBERS = [
    "1",
    "1",
    "5",
    "5.00",
    " 7 ",
    "2.5",
    "40",
    "900",
    "0.0001",
    "999999999999.9999",
    "0",
    "-3",
    None,
    "",
    "NaN",
    "1,234.50",
    "1.20E+05",
    "1.00001",
    "5\n",
    "+5",
]
NAMES = [
    None,
    "",
    " ",
    "NULL",
    "Acme",
    "ACME ",
    "Acme Ltd",
    "Acme Lté",
    "Zed 😀😀",
    "Zed ～～",
    "--",
    'Pipe, 6" long',
    'Pipe, 6" longs',
    "two\nlines",
    "two\r\nlines",
    "back\\",
    '"',
    "# bolt",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(1900, 1, 1),
    datetime(1970, 1, 1),
    # These fall in the DST gaps of the test session's time zone and the JVM's time zone.
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 31, 2, 30),
    datetime(2024, 12, 31, 23, 59, 59, 999999),
    datetime(2025, 1, 1),
    datetime(2026, 2, 1),
]
INVALID_IDS = ["", "x1", "1.0", "9223372036854775808", "１２", "5\n"]
INVALID_TIMESTAMPS = [
    "",
    "2025-02-30 10:00:00",
    "2025-01-01",
    "2025-01-01 24:00:00",
    " 2025-01-01 10:00:00",
]
PAYLOADS = [
    '{"processes": [{"process": "GRN"}]}',
    '{"x": 1, "processes": [{"process": "PUR"}, {"process": "pur"}, {"process": "PUR"}]}',
    '{"processes": ["GRN", null, 7, {}, {"process": 1}, {"process": ["GRN"]}, [], "{}"]}',
    '{"processes": []}',
    '{"processes": {"process": "GRN"}}',
    '{"processes": "[]"}',
    '{"processes": null}',
    '[{"processes": []}]',
    '{"processes": []} and more',
    "{'processes': []}",
    '{"processes": [',
    "",
    None,
]

_COLUMN_TYPES = {
    **dict.fromkeys(
        ["id", "last_id", "record_count", "write_id", "intake_id", "request_id"],
        pa.int64(),
    ),
    **dict.fromkeys(
        [
            "order_date",
            "grn_date",
            "issue_date",
            "last_updated",
            "landed_at",
            "last_ts",
            "written_at",
            "requested_at",
        ],
        pa.timestamp("us"),
    ),
    "stamp_given": pa.bool_(),
    "o_orderkey": pa.int64(),
    "o_custkey": pa.int64(),
    "o_totalprice": pa.float64(),
    "o_orderdate": pa.timestamp("us"),
}


def write_edge_case_dataset(
    output_dir: Path, num_rows: int = 240, seed: int = 5
) -> None:
    rng = Random(seed)
    tables = {"cursor_ledger": [], "bronze_files": []}
    for domain in DOMAINS:
        lines = _lines(rng, domain, num_rows)
        exports, ledger = _generate_export_history(rng, domain, lines)
        tables[f"{domain.silver_table}_lines"] = lines
        tables[f"{domain.silver_table}_exports"] = exports
        tables["cursor_ledger"] += ledger
        tables["bronze_files"] += _generate_csv_files(rng, domain, lines)
    tables["pur_writes"] = _writes(rng, tables["pur_lines"])
    tables["grn_intake"] = _intake(rng, tables["grn_lines"])
    tables["run_requests"] = [
        {"request_id": index, "requested_at": datetime(2025, 1, 1), "payload": payload}
        for index, payload in enumerate(PAYLOADS)
    ]
    tables["orders"] = _generate_sales_orders(Random(seed))
    for name, table in tables.items():
        types = {"intake_id": pa.int64()} if name == "grn_intake" else _COLUMN_TYPES
        schema = pa.schema(
            [(column, types.get(column, pa.string())) for column in table[0]]
        )
        rng.shuffle(table)
        pq.write_table(
            pa.Table.from_pylist(table, schema), output_dir / f"{name}.parquet"
        )


def _generate_sales_orders(rng: Random) -> list[dict]:
    return [
        {
            "o_orderkey": key,
            "o_custkey": rng.choice([None, -1, 2**63 - 1]),
            "o_orderstatus": rng.choice(NAMES),
            "o_totalprice": rng.choice([0.1 + 0.2, 5e-324, -1e308, rng.random()]),
            "o_orderdate": rng.choice(
                [datetime(1998, 12, 31, 23, 59), *EDGE_CASE_TIMESTAMPS]
            ),
            "o_orderpriority": _generate_code(rng),
        }
        for key in range(-20, 60)
    ]


def _generate_timestamp(rng: Random) -> datetime | None:
    if rng.random() < 0.15:
        return rng.choice(EDGE_CASE_TIMESTAMPS)
    start = rng.choice(
        [datetime(2024, 2, 20), datetime(2025, 1, 3), datetime(2025, 9, 20)]
    )
    return start + timedelta(
        days=rng.randrange(25), microseconds=rng.choice([0, 0, 1500])
    )


def _generate_code(rng: Random, cardinality: int = 6) -> str | None:
    if rng.random() < 0.2:
        return rng.choice([None, None, "", "  ", "k1", "K1 ", " K1", "K1\t", " K1"])
    return f"K{rng.randrange(cardinality)}"


def _generate_line(rng: Random, domain: Domain, line_id: int | None) -> dict:
    line = {"id": line_id}
    for name in domain.columns[1:]:
        if name in domain.time_columns:
            line[name] = _generate_timestamp(rng)
        elif name.endswith("name"):
            line[name] = rng.choice(NAMES)
        elif name.endswith(("rate", "value", "quantity", "qty", "amount")):
            line[name] = rng.choice(NUMBERS[:8] * 3 + NUMBERS)
        else:
            line[name] = _generate_code(rng, 40 if name.endswith("number") else 6)
    if rng.random() < 1 / 3:
        skewed_values = {
            "order_number": "K1",
            "item_code": "K1",
            "quantity": "5",
            "amount": "40",
        }
        for concept, value in skewed_values.items():
            if domain.has(concept):
                line[domain.name_of(concept)] = rng.choice([value, f"{value} "])
    return line


def _lines(rng: Random, domain: Domain, count: int) -> list[dict]:
    by_natural_key = {}
    for line_id in [-4, 0, 2**40, *rng.sample(range(1, 5 * count), count)]:
        line = _generate_line(rng, domain, line_id)
        key = tuple(line[name] for name in domain.natural_key)
        by_natural_key.setdefault(line_id if None in key else key, line)
    return list(by_natural_key.values())


def _generate_export_history(
    rng: Random, domain: Domain, lines: list[dict]
) -> tuple[list[dict], list[dict]]:
    """Generate small batches, each with a version of one hot id, and an inconsistent ledger."""
    exports, ledger = [], {}
    for batch in range(len(lines) // 2):
        path = f"{domain.name}/year=2025/month=01/dump_{batch:04}.csv"
        source = rng.choice(lines)
        page = {
            source["id"]: source,
            **{
                i: _generate_line(rng, domain, i)
                for i in (0, rng.choice(lines)["id"] + batch % 2)
            },
        }
        lineage = {
            "batch_path": path,
            "landed_at": _generate_timestamp(rng) or datetime(2025, 6, 1),
        }
        rows = [
            {
                **line,
                "last_updated": line["last_updated"] or datetime(2025, 1, 1),
                **lineage,
            }
            for line in page.values()
        ]
        exports += rows * rng.choice([0, 1, 1, 1, 1, 2])
        last_ts, last_id = max((row["last_updated"], row["id"]) for row in rows)
        if last_ts < datetime(2025, 1, 20):
            ledger[last_ts, last_id] = {
                "domain": "issue" if domain.name == "ISSUE" else domain.name,
                "last_ts": last_ts,
                "last_id": last_id,
                "batch_path": path,
                "record_count": len(rows) + rng.choice([0, 0, 1]),
            }
    return exports, list(ledger.values())


def _format_csv_field(value: object) -> str:
    text = "" if value is None else str(value)
    needs_quotes = value == "" or any(char in text for char in ',"\r\n')
    return '"' + text.replace('"', '""') + '"' if needs_quotes else text


def _generate_csv_files(rng: Random, domain: Domain, lines: list[dict]) -> list[dict]:
    columns = list(domain.columns)
    headers = [
        columns,
        columns[::-1],
        [*columns, "store_code"],
        [c for c in columns if c != "um"],
        [*columns[:-1], "Year", "year"],
        columns[1:],
    ]
    csv_texts = ["", ",".join(columns) + "\n"]
    for header in headers * 2:
        records = [header]
        for line in rng.sample(lines[:30], 10):
            values = {
                **_generate_line(rng, domain, line["id"]),
                "store_code": _generate_code(rng),
            }
            if rng.random() < 0.1:
                values["id"] = rng.choice(INVALID_IDS)
            if rng.random() < 0.2:
                values[rng.choice(domain.time_columns)] = rng.choice(INVALID_TIMESTAMPS)
            fields = [values.get(name) for name in header]
            records += [rng.choice([fields] * 15 + [fields[:-1], [*fields, None], []])]
        records.append(records[-1])
        csv_texts.append(
            "".join(
                ",".join(map(_format_csv_field, record)) + "\n" for record in records
            )
        )
    return [
        {
            "file_path": f"{prefix}/year=2025/month={index % 3:02}/dump {index}+%.csv",
            "landed_at": datetime(2024 if index < 4 else 2025, 6, 1 + index),
            "csv_text": text,
        }
        for prefix in (domain.name, f"{domain.name.lower()}_old")
        for index, text in enumerate(csv_texts)
    ]


def _writes(rng: Random, lines: list[dict]) -> list[dict]:
    writes = []
    for write_id in range(len(lines) // 2):
        line_id = rng.choice(
            [None, 2**41, rng.choice(lines)["id"], rng.randrange(9000)]
        )
        metadata = {
            "write_id": write_id,
            "written_at": _generate_timestamp(rng) or datetime(2026, 1, 1),
            "stamp_given": rng.random() < 0.5,
        }
        writes += [{**metadata, **_generate_line(rng, PUR, line_id)}] * rng.choice(
            [1, 1, 2]
        )
    return writes


def _intake(rng: Random, lines: list[dict]) -> list[dict]:
    lines_to_duplicate = [
        *lines[:10],
        *[_generate_line(rng, GRN, None) for _ in range(10)],
    ]
    intake = []
    for intake_id in range(len(lines)):
        line = _generate_line(rng, GRN, None)
        if rng.random() < 0.5:
            original = rng.choice(lines_to_duplicate)
            line.update({name: original[name] for name in GRN.natural_key})
        line["id"] = rng.choice(
            [None] * 4 + ["0", " 09000 ", "+9000", 2**42 + intake_id]
        )
        edge_cases = {
            "id": rng.choice(INVALID_IDS),
            "grn_date": rng.choice(INVALID_TIMESTAMPS),
            "last_updated": rng.choice(INVALID_TIMESTAMPS),
            "item_name": "😀" * rng.choice([255, 256]),
        }
        line.update(
            {name: value for name, value in edge_cases.items() if rng.random() < 0.06}
        )
        string_values = {
            name: None if value is None else str(value) for name, value in line.items()
        }
        intake.append({"intake_id": intake_id, **string_values})
    return intake
