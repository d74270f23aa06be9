"""A folder of Parquet tables: snapshots of the source, its export history and raw inputs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from procure_spark.domains import DOMAINS, Domain
from procure_spark.functions.times import timestamp_literal
from procure_spark.sources.changes import page_after
from procure_spark.sources.lake import Lake
from procure_spark.sources.ledger import LEDGER_SCHEMA, Cursor, cursor_ledger
from procure_spark.sources.silver import history_schema

# Cutoff for jobs that load a history in two batches.
SECOND_INSTALMENT_FROM = datetime(2025, 1, 1)


@dataclass(frozen=True)
class Dataset:
    """Reads ``<folder>/<table>.parquet``, a file or a folder, always with an explicit schema."""

    spark: SparkSession
    folder: str

    def lines(self, domain: Domain) -> DataFrame:
        """Read the source table (one row per id). Configured feeds use their source table name."""
        table = (
            f"{domain.silver_table}_lines" if domain in DOMAINS else domain.source_table
        )
        return self._read(table, domain.schema)

    def exports(self, domain: Domain) -> DataFrame:
        """Read the domain's full export history, including each row's file and landing time."""
        return self._read(f"{domain.silver_table}_exports", history_schema(domain))

    def all_lines(self, *domains: Domain) -> dict[Domain, DataFrame]:
        return {domain: self.lines(domain) for domain in domains or DOMAINS}

    def all_exports(self, *domains: Domain) -> dict[Domain, DataFrame]:
        return {domain: self.exports(domain) for domain in domains or DOMAINS}

    def rows_after(
        self, domain: Domain, cursor: Cursor, row_limit: int | None = None
    ) -> DataFrame:
        return page_after(self.lines(domain), cursor, row_limit, domain.cursor_order)

    def writes(self, domain: Domain) -> DataFrame:
        """Read the pending inserts and updates for the domain's source table."""
        metadata_schema = (
            StructType()
            .add("write_id", LongType())
            .add("written_at", TimestampNTZType())
            .add("stamp_given", BooleanType())
        )
        schema = StructType(metadata_schema.fields + domain.schema.fields)
        return self._read(f"{domain.silver_table}_writes", schema)

    def intake(self, domain: Domain) -> DataFrame:
        """Read unvalidated input rows for the source table, with all source columns as strings."""
        schema = StructType().add("intake_id", LongType())
        for name in domain.columns:
            schema.add(name, StringType())
        return self._read(f"{domain.silver_table}_intake", schema)

    def cursor_ledger(self) -> DataFrame:
        return self._read("cursor_ledger", LEDGER_SCHEMA)

    def lake_with_ledger(self) -> Lake:
        """Create a scratch lake seeded with the ledger, so extracts resume from its cursors."""
        lake = Lake.scratch(self.spark)
        cursor_ledger(lake).append(self.cursor_ledger())
        return lake

    def bronze_files(self) -> DataFrame:
        """Read the archived landing folder, one row per file."""
        schema = "file_path string, landed_at timestamp_ntz, csv_text string"
        return self._read("bronze_files", schema)

    def run_requests(self) -> DataFrame:
        schema = "request_id bigint, requested_at timestamp_ntz, payload string"
        return self._read("run_requests", schema)

    def _read(self, table: str, schema: str | StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}.parquet")


def split_by_landing(
    rows: DataFrame, cutoff: datetime = SECOND_INSTALMENT_FROM
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that landed before ``cutoff`` and those at or after it."""
    is_before_cutoff = col("landed_at") < timestamp_literal(cutoff)
    return rows.filter(is_before_cutoff), rows.filter(~is_before_cutoff)
