"""Load bronze CSV files into silver, deduplicating by id within each load."""

from __future__ import annotations

import posixpath
import re
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    when,
)

from procure_spark.domains import Domain
from procure_spark.functions.csv_text import format_record
from procure_spark.functions.parsing import to_id
from procure_spark.operators.conform import union_all, with_declared_types
from procure_spark.sources.bronze import (
    Header,
    bronze_path,
    group_files_by_header,
    list_landed_files,
    read_records,
)
from procure_spark.sources.lake import Lake
from procure_spark.sources.silver import (
    LINEAGE_COLUMNS,
    PARTITION_COLUMNS,
    silver_table,
    with_partitions,
)
from procure_spark.sources.tables import Journal

REJECTS_SCHEMA = "file_path string, record_no int, fault string, record string"


@dataclass(frozen=True)
class LoadReport:
    records_read: int = 0
    records_rejected: int = 0
    rows_written: int = 0


def rejected_records(lake: Lake, domain: Domain) -> Journal:
    """Return the journal of rejected records, with their raw text and source location."""
    return lake.journal(f"{domain.silver_table}_rejects", REJECTS_SCHEMA)


def load_folder(lake: Lake, domain: Domain) -> LoadReport:
    """Load all of the domain's bronze files in a single load, including those already loaded.

    Use ``streaming.bookmark.load_new_files`` to load only new files.
    """
    if not lake.files.exists(lake.path("bronze", domain.name)):
        return LoadReport()
    return load_files(lake, domain, list_landed_files(lake, domain, lake.spark.read))


def load_files(
    lake: Lake, domain: Domain, files: DataFrame, load_id: str | None = None
) -> LoadReport:
    """Append the latest record per id in ``files`` (from ``list_landed_files``) to silver.

    Headers may differ between files. Missing columns are filled with null, and new columns are
    added to the table as strings. Records with the wrong field count or an unparseable id are
    rejected; unparseable timestamps become null. Loads are idempotent for a given ``load_id``.
    """
    paths_by_header = group_files_by_header(files)
    if not paths_by_header:
        return LoadReport()
    new_columns = sorted(
        {name for header in paths_by_header for name in header if name}
        - set(domain.columns)
    )
    columns = {name: name for name in domain.columns} | {
        name: _normalize_column_name(name) for name in new_columns
    }
    records = union_all(
        _map_to_table_columns(
            read_records(lake, header, paths), header, columns, domain
        )
        for header, paths in paths_by_header.items()
    )

    is_invalid = col("_fault").isNotNull()
    metric_exprs = [
        count("*").alias("records"),
        count_if(is_invalid).alias("rejected"),
        collect_set(when(is_invalid, col("_uri"))).alias("damaged_files"),
    ]

    def append(
        deduplicate: Callable[[DataFrame], DataFrame],
        validate: Callable[[DataFrame], bool] | None = None,
    ) -> tuple[int, Observation]:
        observation = Observation()
        rows = deduplicate(
            _cast_to_schema(
                lake,
                domain,
                records.observe(observation, *metric_exprs).filter(~is_invalid),
            )
        )
        rows = with_partitions(rows, domain.stamp_column)
        return silver_table(lake, domain).append(rows, load_id, validate), observation

    # Ids should be unique within a single extract. Validating that afterwards saves a shuffle by id.
    rows_written = 0
    if (
        len(
            {
                posixpath.dirname(path)
                for paths in paths_by_header.values()
                for path in paths
            }
        )
        == 1
    ):
        rows_written, observation = append(
            lambda rows: rows, partial(_ids_are_unique, domain)
        )
    if not rows_written:
        rows_written, observation = append(partial(_deduplicate_by_id, domain))
    # No metrics are observed if there was nothing to write or an earlier attempt already wrote it.
    metrics = (
        observation.get if rows_written else _collect_metrics(records, metric_exprs)
    )
    if metrics["rejected"]:
        rejected = _rejects(lake, records, list(metrics["damaged_files"]))
        rejected_records(lake, domain).append(rejected, load_id)
    return LoadReport(metrics["records"], metrics["rejected"], rows_written)


def _collect_metrics(
    records: DataFrame, metric_exprs: Sequence[Column]
) -> dict[str, Any]:
    """Compute metrics over full records; Spark disallows reading only the corrupt record column."""
    observation = Observation()
    records.observe(observation, *metric_exprs).write.format("noop").mode(
        "append"
    ).save()
    return observation.get


def _map_to_table_columns(
    records: DataFrame, header: Header, columns: dict[str, str], domain: Domain
) -> DataFrame:
    """Map CSV fields to table columns as strings, adding ``_uri``, ``_fault`` and ``_record``."""

    def field_sql(name: str) -> str:
        return (
            f"field_{header.index(name)}" if name in header else "CAST(NULL AS STRING)"
        )

    has_invalid_id = to_id(expr(field_sql(domain.id_column))).isNull()
    fields = array(*records.columns[: len(header)])
    return records.select(
        *[expr(f"{field_sql(name)} AS `{column}`") for name, column in columns.items()],
        "landed_at",
        col("uri").alias("_uri"),
        when(col("ragged").isNotNull(), "ragged")
        .when(has_invalid_id, "bad_id")
        .alias("_fault"),
        coalesce(btrim("ragged", lit("\n")), format_record(fields)).alias("_record"),
    )


def _cast_to_schema(lake: Lake, domain: Domain, valid_records: DataFrame) -> DataFrame:
    data_columns = valid_records.drop("landed_at", "_uri", "_fault", "_record").columns
    batch_path = bronze_path(lake, "_uri").alias("batch_path")
    return with_declared_types(valid_records, domain).select(
        *data_columns, batch_path, "landed_at"
    )


def _ids_are_unique(domain: Domain, rows: DataFrame) -> bool:
    return rows.groupBy(domain.id_column).count().filter("count > 1").isEmpty()


def _deduplicate_by_id(domain: Domain, rows: DataFrame) -> DataFrame:
    """Keep the latest row per id. Spark applies the rank limit before the shuffle, avoiding skew."""
    latest_first = map(desc, [domain.stamp_column, "batch_path", "_place"])
    rank = row_number().over(
        Window.partitionBy(domain.id_column).orderBy(*latest_first)
    )
    indexed = rows.withColumn("_place", monotonically_increasing_id())
    return indexed.withColumn("_rank", rank).filter("_rank = 1").select(*rows.columns)


def _rejects(
    lake: Lake, records: DataFrame, files_with_rejects: Sequence[str]
) -> DataFrame:
    """Return invalid records with their record numbers, rereading only the affected files."""
    file_records = records.filter(col("_uri").isin(files_with_rejects)).select(
        "_uri",
        col("_fault").alias("fault"),
        when(col("_fault").isNotNull(), col("_record")).alias("record"),
        monotonically_increasing_id().alias("place"),
    )
    record_no = row_number().over(Window.partitionBy("_uri").orderBy("place"))
    invalid_records = file_records.withColumn("record_no", record_no).filter(
        "fault IS NOT NULL"
    )
    file_path = bronze_path(lake, "_uri").alias("file_path")
    return invalid_records.select(file_path, "record_no", "fault", "record")


def _normalize_column_name(header_name: str) -> str:
    """Return a catalog-safe column name for a new header. Valid, unreserved names are unchanged.

    Other names are sanitized and suffixed with a checksum, which prevents collisions between
    similar names and is deterministic across loads.
    """
    reserved = (*LINEAGE_COLUMNS, *PARTITION_COLUMNS)
    if re.fullmatch("[a-z][a-z0-9_]*", header_name) and header_name not in reserved:
        return header_name
    sanitized = re.sub("[^a-z0-9]+", "_", header_name.lower()).strip("_")
    return f"source_{sanitized}_{zlib.crc32(header_name.encode()):08x}"
