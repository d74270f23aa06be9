"""Check audits that have no SQL equivalent against pure-Python reference implementations."""

from collections import Counter, defaultdict

from procure_spark.audits import jobs
from procure_spark.domains import DOMAINS
from tests.csv_by_hand import validate_records, parse_timestamp
from tests.support import assert_same_rows, number, records, trim_spaces


def test_landing_stats(spark, folder):
    counts = defaultdict(Counter)
    headers = defaultdict(set)
    for file in records(folder, "bronze_files"):
        partition, text = file["file_path"].rpartition("/")[0], file["csv_text"]
        validated = list(validate_records(text))
        counts[partition].update(
            files=1,
            bytes=len(text.encode()),
            records=len(validated),
            empty_files=int(not validated),
        )
        for error, record in validated:
            if error or parse_timestamp(record.get("last_updated")) is None:
                counts[partition][f"{error or 'bad_stamp'}_records"] += 1
        headers[partition].update(text.split("\n")[:1] if text else [])
        counts[partition]["headers"] = len(headers[partition])

    stats = jobs.bronze_landing_stats(spark, folder)
    expected = [
        (partition, *[metrics[c] for c in stats.columns[1:]])
        for partition, metrics in counts.items()
    ]
    assert_same_rows(stats.collect(), expected)


def test_header_drift(spark, folder):
    expected = []
    for domain in DOMAINS:
        landing_times = defaultdict(list)
        for file in records(folder, "bronze_files"):
            if file["csv_text"] and file["file_path"].startswith(f"{domain.name}/"):
                landing_times[file["csv_text"].split("\n")[0]].append(file["landed_at"])
        for header, timestamps in landing_times.items():
            columns = header.split(",")
            positions = [
                domain.columns.index(name) for name in columns if name in domain.columns
            ]
            added = ",".join(name for name in columns if name not in domain.columns)
            missing = ",".join(name for name in domain.columns if name not in columns)
            file_stats = len(timestamps), min(timestamps), max(timestamps)
            expected.append(
                (
                    domain.name,
                    header,
                    *file_stats,
                    added,
                    missing,
                    positions != sorted(positions),
                )
            )
    assert_same_rows(jobs.bronze_header_drift(spark, folder).collect(), expected)


def test_column_profile(spark, folder):
    expected = []
    for domain in DOMAINS:
        rows = records(folder, f"{domain.silver_table}_lines")
        for name in domain.text_columns:
            values = [row[name] for row in rows if row[name] is not None]
            counts = [
                len(rows),
                len(rows) - len(values),
                sum(trim_spaces(value) == "" for value in values),
                sum(trim_spaces(value) not in ("", value) for value in values),
                sum(number(value) is not None for value in values),
                len(set(values)),
            ]
            expected.append(
                (domain.name, name, *counts, max(map(len, values), default=None))
            )
    assert_same_rows(jobs.source_column_profile(spark, folder).collect(), expected)
