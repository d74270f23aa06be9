"""Pure Python reference implementations of CSV parsing and loading, to verify the Spark jobs."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from datetime import datetime

from procure_spark.domains import Domain


def parse_records(text: str) -> list[list[str | None]]:
    records = []
    fields = []
    field = ""
    in_quotes = False
    for character in text:
        in_quotes ^= character == '"'
        if in_quotes or character not in ",\n":
            field += character
            continue
        fields.append(
            field[1:-1].replace('""', '"') if field[:1] == '"' else field or None
        )
        field = ""
        if character == "\n":
            records.append(fields)
            fields = []
    return records


def parse_id(text: str | None) -> int | None:
    if (
        text
        and re.fullmatch(r" *[+-]?[0-9]+ *", text)
        and -(2**63) <= int(text) < 2**63
    ):
        return int(text)
    return None


def parse_timestamp(text: str | None) -> datetime | None:
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M:%S.%f"):
        try:
            return datetime.strptime(text or "", fmt)
        except ValueError:
            continue
    return None


def validate_records(text: str) -> Iterator[tuple[str | None, dict]]:
    """Yield each record's validation error (``None`` if valid) and its fields by column name."""
    header, *records = parse_records(text) or [[]]
    for fields in records:
        record = dict(zip(header, fields))
        if len(fields) != len(header):
            yield "ragged", record
        else:
            yield "bad_id" if parse_id(record.get("id")) is None else None, record


def load_latest_records(files: Iterable[dict], domain: Domain) -> list[dict]:
    """Return the latest valid record per id, with parsed types and partition columns."""
    latest_by_id = {}
    for file in sorted(files, key=lambda file: file["file_path"]):
        for error, record in validate_records(file["csv_text"]):
            if error:
                continue
            record.update(
                {
                    name: parse_timestamp(record.get(name))
                    for name in domain.time_columns
                }
            )
            record["id"], updated_at = parse_id(record["id"]), record["last_updated"]
            record.update(
                year=updated_at and f"{updated_at:%Y}",
                month=updated_at and f"{updated_at:%m}",
            )
            latest_updated_at = latest_by_id.get(record["id"], record)["last_updated"]
            if (updated_at or datetime.min) >= (latest_updated_at or datetime.min):
                latest_by_id[record["id"]] = record
    return list(latest_by_id.values())
