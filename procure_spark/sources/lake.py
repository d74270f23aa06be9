"""The data lake: one root folder and one catalog database.

::

    bronze/DOMAIN/year=YYYY/month=MM/   landed CSV batches
    tables/NAME/vN/                     Parquet tables, registered in the catalog
    journals/NAME/ENTRY/                cursor ledger, alerts, rejected records, stream state
    checkpoints/NAME/                   bookmarks and stream progress
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from procure_spark.session import shared_folder, run_concurrently, unique_name
from procure_spark.sources.catalog import CatalogEntry
from procure_spark.sources.files import FileStore
from procure_spark.sources.tables import Journal, LakeTable

_SCRATCH_PREFIX = "lake"


class Lake:
    def __init__(self, spark: SparkSession, root: str, database: str = "silver"):
        self.spark = spark
        self.files = FileStore(spark, root)
        self.database = database

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake with its own database in the cluster's shared folder."""
        name = unique_name(_SCRATCH_PREFIX)
        return cls(spark, f"{shared_folder(spark)}/{name}", database=name)

    def path(self, *parts: str) -> str:
        return "/".join((self.files.root, *parts))

    def table(
        self, name: str, partition_by: Sequence[str] = (), database: str | None = None
    ) -> LakeTable:
        """Return a handle to the table, which need not exist yet. Names are lowercased."""
        database = (database or self.database).lower()
        entry = CatalogEntry(self.spark, database, name.lower(), tuple(partition_by))
        return LakeTable(self.files, self.path("tables", entry.name), entry)

    def qualified(self, name: str) -> str:
        return CatalogEntry(self.spark, self.database, name).qualified_name

    def create_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a catalog view, plus a temporary view with its unqualified name.

        The view uses schema evolution to pick up columns later added to its tables.
        """
        view = CatalogEntry(self.spark, self.database, name)
        view.create_database(self.path("tables"))
        qualified_name = view.qualified_name
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {qualified_name} WITH SCHEMA EVOLUTION AS {query}"
        )
        self.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS TABLE {qualified_name}"
        )
        return view.read()

    def take_over_from_scratch(self, table: LakeTable) -> None:
        """Drop the table's catalog entry if an earlier scratch lake owns it. Files are kept."""
        prefix = f"{FileStore(self.spark, shared_folder(self.spark)).root}/{_SCRATCH_PREFIX}_"
        location = table.entry.folder() or ""
        if location.startswith(prefix) and not location.startswith(f"{table.root}/"):
            table.entry.drop()

    def journal(self, name: str, schema: str | StructType) -> Journal:
        return Journal(self.spark, self.files, self.path("journals", name), schema)

    def replace_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace several unpartitioned tables concurrently and return the stored tables."""
        stored = run_concurrently(
            self.spark, lambda n: self.table(n).replace(tables[n]), tables
        )
        return dict(zip(tables, stored))
