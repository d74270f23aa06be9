"""Audit landing zone files, given as rows of ``(file_path, landed_at, csv_text)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    octet_length,
    posexplode,
    regexp_extract,
    size,
    substring_index,
    when,
)

from procure_spark.domains import DOMAINS
from procure_spark.functions.csv_text import (
    RECORD_PATTERN,
    field_value,
    parse_header,
    split_fields,
    split_records,
)
from procure_spark.functions.parsing import to_id, to_time
from procure_spark.functions.rows import pushdown_barrier


def landing_stats(files: DataFrame) -> DataFrame:
    """Count files, bytes, distinct headers, records and malformed records per folder.

    A malformed record counts once, under its first failed check: field count, id, then timestamp.
    """
    text = col("csv_text")
    files = files.select(
        regexp_extract("file_path", "(?s)^(.*)/", 1).alias("folder"), text
    )
    first_line = when(text != "", substring_index(text, "\n", 1))
    file_stats = files.groupBy("folder").agg(
        count("*").alias("files"),
        F.sum(octet_length(text)).alias("bytes"),
        count_distinct(first_line).alias("headers"),
    )

    error_type = col("fault")
    record_stats = (
        _validate_records(files)
        .groupBy("folder")
        .agg(
            count("*").alias("records"),
            count_if(col("record_no") == 1).alias("filled_files"),
            count_if(error_type == "ragged").alias("ragged_records"),
            count_if(error_type == "bad_id").alias("bad_id_records"),
            count_if(error_type == "bad_stamp").alias("bad_stamp_records"),
        )
    )
    empty_files = (col("files") - col("filled_files")).alias("empty_files")
    return (
        file_stats.join(record_stats, "folder", "left")
        .fillna(0)
        .select(
            "folder",
            "files",
            "bytes",
            "records",
            empty_files,
            "headers",
            "ragged_records",
            "bad_id_records",
            "bad_stamp_records",
        )
    )


def _validate_records(files: DataFrame) -> DataFrame:
    """Return each record's ``folder``, 1-based ``record_no`` and first ``fault``, if any."""

    def get_field(name: str) -> Column:
        return field_value(
            get("fields", array_position("header", name).cast("int") - 1)
        )

    records = (
        files.select(
            "folder", pushdown_barrier(split_records(col("csv_text"))).alias("records")
        )
        .withColumn("header", parse_header(get("records", 0)))
        .select("folder", "header", posexplode("records").alias("record_no", "record"))
        .filter("record_no > 0")
        .withColumn("fields", pushdown_barrier(split_fields(col("record"))))
    )
    error_type = (
        when(size("fields") != size("header"), "ragged")
        .when(to_id(get_field("id")).isNull(), "bad_id")
        .when(to_time(get_field("last_updated")).isNull(), "bad_stamp")
    )
    return records.select("folder", "record_no", error_type.alias("fault"))


def detect_header_drift(files: DataFrame) -> DataFrame:
    """List each feed's distinct headers, when they landed and how they differ from its schema.

    Loads accept schema drift silently, so this audit is what surfaces dropped or renamed columns.
    """
    headers = (
        files.filter("csv_text != ''")
        .groupBy(
            regexp_extract("file_path", "^([^/]*)/", 1).alias("domain"),
            regexp_extract("csv_text", RECORD_PATTERN, 1).alias("header"),
        )
        .agg(
            count("*").alias("files"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
    )
    actual = parse_header(col("header"))
    expected = coalesce(
        *[
            when(col("domain") == domain.name, lit(list(domain.columns)))
            for domain in DOMAINS
        ]
    )
    return headers.filter(expected.isNotNull()).withColumns(
        {
            "added_columns": array_join(array_except(actual, expected), ","),
            "missing_columns": array_join(array_except(expected, actual), ","),
            "reordered": array_intersect(actual, expected)
            != array_intersect(expected, actual),
        }
    )
