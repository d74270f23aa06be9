"""Catalog entries for external Parquet tables. Dropping an entry does not delete its files."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from procure_spark.session import unique_name

# Partition column values. All partition columns are strings.
Partition = tuple[str | None, ...]
Locations = Mapping[Partition, str]

_FOLDER_PROPERTY = "procure.folder"
# Spark's placeholder for null in a partition path.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class CatalogEntry:
    spark: SparkSession
    database: str
    name: str
    partition_by: tuple[str, ...] = ()

    @property
    def qualified_name(self) -> str:
        return f"`{self.database}`.`{self.name}`"

    def read(self) -> DataFrame:
        return self.spark.table(self.qualified_name)

    def folder(self) -> str | None:
        """Return the registered folder: None if there is no table, "" if we did not create it."""
        if not self.spark.catalog.tableExists(self.qualified_name):
            return None
        properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified_name}").collect()
        )
        return properties.get(_FOLDER_PROPERTY, "")

    def create_database(self, location: str) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {_sql_literal(location)}"
        )

    def register(self, folder: str, schema: StructType, partitions: Locations) -> None:
        """Create the table, or atomically point it at new files.

        The catalog cannot drop a column or change its type in place. Only in those cases is the
        old table dropped, just before a staging table is renamed to replace it.
        """
        exists = self.folder() is not None
        if exists and set(map(_column_ddl, self.read().schema)) <= set(
            map(_column_ddl, schema)
        ):
            self._switch(folder, schema, partitions)
            return
        staging = self._draft(folder, schema, partitions)
        if exists:
            self.drop()
        self.spark.sql(
            f"ALTER TABLE {staging.qualified_name} RENAME TO {self.qualified_name}"
        )

    def drop(self) -> None:
        self.spark.sql(f"DROP TABLE {self.qualified_name}")

    def extend(self, schema: StructType, partitions: Locations) -> None:
        """Add missing columns and partitions, then refresh the table to pick up new files."""
        existing = self.read().columns
        added = [_column_ddl(field) for field in schema if field.name not in existing]
        if added:
            self.spark.sql(
                f"ALTER TABLE {self.qualified_name} ADD COLUMNS ({', '.join(added)})"
            )
        self._add_partitions(partitions)
        self.spark.catalog.refreshTable(self.qualified_name)

    def _draft(
        self, folder: str, schema: StructType, partitions: Locations
    ) -> CatalogEntry:
        """Create a uniquely named staging table with all its partitions registered."""
        staging = replace(self, name=unique_name(self.name))
        staging._create(folder, schema)
        staging._add_partitions(partitions)
        return staging

    def _switch(self, folder: str, schema: StructType, partitions: Locations) -> None:
        """Swap locations atomically; added and removed partitions use an empty folder meanwhile."""
        alter = f"ALTER TABLE {self.qualified_name}"
        empty = f"{posixpath.dirname(folder)}/empty"
        self.extend(schema, {})
        if self.partition_by:
            partition_rows = self.spark.sql(
                f"SHOW PARTITIONS {self.qualified_name}"
            ).collect()
            existing = {parse_partition_path(path) for (path,) in partition_rows}
            removed = existing - partitions.keys()
            self._add_partitions(dict.fromkeys(partitions.keys() - existing, empty))
            staging = self._draft(
                folder, schema, {**partitions, **dict.fromkeys(removed, empty)}
            )
            self._take_locations(staging)
            staging.drop()
            if removed:
                self.spark.sql(
                    f"{alter} DROP {', '.join(map(self._partition_spec, removed))}"
                )
        self.spark.sql(f"{alter} SET LOCATION {_sql_literal(folder)}")
        self.spark.sql(
            f"{alter} SET TBLPROPERTIES ('{_FOLDER_PROPERTY}' = {_sql_literal(folder)})"
        )

    def _take_locations(self, staging: CatalogEntry) -> None:
        """Copy all partition locations in one catalog transaction; SQL needs one statement each."""
        catalog = self.spark._jsparkSession.sharedState().externalCatalog()
        no_filter = self.spark._jvm.scala.Option.empty()
        staged_partitions = catalog.listPartitions(
            self.database, staging.name, no_filter
        )
        catalog.alterPartitions(self.database, self.name, staged_partitions)

    def _create(self, folder: str, schema: StructType) -> None:
        columns = [
            _column_ddl(field)
            for field in schema
            if field.name not in self.partition_by
        ]
        partitioned_by = ", ".join(f"`{column}` STRING" for column in self.partition_by)
        clauses = [
            f"CREATE TABLE {self.qualified_name} ({', '.join(columns)}) USING parquet",
            f"PARTITIONED BY ({partitioned_by})" if partitioned_by else "",
            f"LOCATION {_sql_literal(folder)}",
            f"TBLPROPERTIES ('{_FOLDER_PROPERTY}' = {_sql_literal(folder)})",
        ]
        self.spark.sql(" ".join(clauses))

    def _add_partitions(self, partitions: Locations) -> None:
        if not (self.partition_by and partitions):
            return
        clauses = " ".join(
            f"{self._partition_spec(values)} LOCATION {_sql_literal(folder)}"
            for values, folder in partitions.items()
        )
        self.spark.sql(f"ALTER TABLE {self.qualified_name} ADD IF NOT EXISTS {clauses}")

    def _partition_spec(self, values: Partition) -> str:
        pairs = (
            f"`{name}` = {_sql_literal(value)}"
            for name, value in zip(self.partition_by, values)
        )
        return f"PARTITION ({', '.join(pairs)})"


def parse_partition_path(path: str) -> Partition:
    """Parse the partition values from a relative path such as ``year=2025/month=01``."""
    values = (unquote(segment.partition("=")[2]) for segment in path.split("/"))
    return tuple(None if value == _NULL_PARTITION else value for value in values)


def _sql_literal(value: str | None) -> str:
    if value is None:
        return "NULL"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _column_ddl(field: StructField) -> str:
    return f"`{field.name}` {field.dataType.simpleString()}"
