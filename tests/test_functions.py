from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct, transform

from procure_spark.functions.csv_text import field_value, split_fields, split_records
from procure_spark.functions.parsing import to_id, to_number, to_time
from procure_spark.functions.rows import fingerprint
from procure_spark.functions.text import plain_code, plain_name, trigrams, words
from procure_spark.functions.times import (
    age_bucket,
    seconds_between,
    format_timestamp,
    format_year_month,
)
from procure_spark.session import create_local_dataframe
from tests.support import at

CASES = {
    to_number: {
        " -12.5 ": Decimal("-12.5"),
        "999999999999.9999": Decimal("999999999999.9999"),
        "1000000000000": None,
        "1.00001": None,
        "1.": None,
        "+1": None,
        "1e3": None,
        "NaN": None,
        "1,234": None,
        "5\n": None,
        "\t5": None,
        "": None,
        None: None,
    },
    to_id: {
        " 007 ": 7,
        "+7": 7,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "7.0": None,
        "７": None,
        "7\n": None,
        "": None,
    },
    to_time: {
        "2024-03-10 02:30:00": at("2024-03-10 02:30"),
        "2024-02-29 23:59:59.5": at("2024-02-29 23:59:59.500"),
        "2025-02-29 00:00:00": None,
        "2025-01-01 23:59:60": None,
        "2025-01-01T10:00:00": None,
        "2025-01-01 10:00:00Z": None,
        "2025-01-01 10:00:00.1234567": None,
        "2025-01-01": None,
    },
    plain_code: {"  a-1é\t": "A-1é", "a b": "A B"},
    plain_name: {"Café & Co. 2": "cafco2"},
    words: {"Bolt, M8 bolt": ["bolt", "m8"]},
    trigrams: {"abcab": ["abc", "bca", "cab"], "ab": []},
}


def evaluate(spark, function, values, data_type="string"):
    df = create_local_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [result for (result,) in df.select(function(col("value"))).collect()]


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_parsing_and_text_functions(spark, function):
    cases = CASES[function]
    assert dict(zip(cases, evaluate(spark, function, cases))) == cases


def test_timestamps_in_dst_gap_do_not_shift(spark):
    gap_timestamps = [at("2024-03-10 02:30:00.25")]
    midnight = lit("2024-03-10").cast("timestamp_ntz")

    def apply_time_functions(ts):
        since_midnight = seconds_between(midnight, ts)
        until_midnight = seconds_between(ts, midnight)
        return struct(
            format_timestamp(ts), format_year_month(ts), since_midnight, until_midnight
        )

    [actual] = evaluate(spark, apply_time_functions, gap_timestamps, "timestamp_ntz")
    assert tuple(actual) == ("2024-03-10 02:30:00.250000", "2024-03", 9000, -9001)


def test_age_bucket_upper_bounds_are_inclusive(spark):
    days = [
        date(2026, 2, 1),
        date(2025, 12, 2),
        date(2025, 12, 1),
        date(2024, 12, 31),
        None,
    ]
    buckets = evaluate(
        spark, lambda day: age_bucket(day, date(2026, 1, 1)), days, "date"
    )
    assert buckets == ["to_30", "to_30", "to_90", "older", "undated"]


def test_fingerprints_distinguish_nulls_and_field_boundaries(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("a", "null"),
        ('a","', ""),
    ]
    df = create_local_dataframe(spark, pairs, "x string, y string")
    assert df.select(fingerprint(["x", "y"])).distinct().count() == len(pairs)


CSV_FIELDS = st.none() | st.text(alphabet='a ,"\n\r\\😀', max_size=5)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(CSV_FIELDS, min_size=1, max_size=4), min_size=20, max_size=40))
def test_csv_parsing_round_trips_values(spark, records):
    def format_field(value):
        if value is None or value.strip(" \\").isalpha():
            return value or ""
        return '"' + value.replace('"', '""') + '"'

    def parse_csv(text):
        return transform(
            split_records(text), lambda r: transform(split_fields(r), field_value)
        )

    text = "".join(",".join(map(format_field, record)) + "\n" for record in records)
    assert evaluate(spark, parse_csv, [text]) == [records]
