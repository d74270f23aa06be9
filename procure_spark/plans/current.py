"""Current-state tables: one row per id, partitioned like silver.

Each change is committed atomically and rewrites only the partitions that gain or lose a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, when

from procure_spark.domains import Domain
from procure_spark.operators.survivors import RECENCY_ORDER, get_latest_records
from procure_spark.session import materialize
from procure_spark.sources.lake import Lake
from procure_spark.sources.silver import (
    PARTITION_COLUMNS,
    in_partitions,
    collect_partitions,
    with_partitions,
)
from procure_spark.sources.tables import Journal, LakeTable


def current_table(lake: Lake, domain: Domain) -> LakeTable:
    return lake.table(f"{domain.silver_table}_current", PARTITION_COLUMNS)


def merge_current(table: LakeTable, updates_df: DataFrame) -> DataFrame:
    """Upsert exported rows into a current-state table and return it with each id's ``action``.

    The action is ``'inserted'``, ``'updated'`` for a newer row, ``'stale'`` if no incoming row is
    newer, or ``'untouched'``. Rows superseded by a repair are also stale. Determining the action
    reads only the id and recency columns of the target table.
    """
    source_df = with_partitions(get_latest_records(updates_df))
    if table.generation() is None:
        return table.replace(source_df).withColumn("action", lit("inserted"))

    target_df = table.read(if_absent=source_df.schema)
    recency = struct(*RECENCY_ORDER)
    action = (
        when(col("last_updated") <= col("settled_until"), "stale")
        .when(col("stored").isNull(), "inserted")
        .when(recency > col("stored"), "updated")
        .otherwise("stale")
    )
    actions_df = source_df.join(
        target_df.select("id", recency.alias("stored")), "id", "left"
    )
    cutoffs_df = (
        _repair_journal(table)
        .read()
        .groupBy("id")
        .agg(F.max("until").alias("settled_until"))
    )
    actions_df = materialize(
        actions_df.join(cutoffs_df, "id", "left").withColumn("action", action)
    )

    deletes_df = actions_df.filter("action = 'updated'").select(
        "id", "stored.last_updated"
    )
    inserts_df = actions_df.filter("action != 'stale'").select(*source_df.columns)
    merged_df = _replace_rows(table, target_df, deletes_df, inserts_df)
    return merged_df.join(actions_df.select("id", "action"), "id", "left").fillna(
        {"action": "untouched"}
    )


def repair_current(
    table: LakeTable, source_df: DataFrame, findings_df: DataFrame
) -> DataFrame:
    """Apply changes that extracts cannot capture and return the table with a ``repaired`` flag.

    ``findings_df`` is the output of ``audits.lake.source_lake_diff`` for ``source_df`` and this
    table. Deleted lines are removed; missed, edited and unreachable lines are copied from the
    source with no batch path. Pending lines are left for the next extract. Each repaired id is
    first journaled with its latest known timestamp, so that a replay cannot undo the repair.
    """
    findings_df = materialize(findings_df.filter("finding != 'pending'"))
    cutoff = greatest("lake_updated", "source_updated").alias("until")
    _repair_journal(table).append(findings_df.select("id", cutoff))
    deletes_df = findings_df.select("id", col("lake_updated").alias("last_updated"))
    inserts_df = with_partitions(source_df.join(findings_df, "id", "semi"))
    repaired_df = _replace_rows(table, table.read(), deletes_df, inserts_df)
    flags_df = findings_df.select("id", lit(True).alias("repaired"))
    return repaired_df.join(flags_df, "id", "left").fillna({"repaired": False})


def _repair_journal(table: LakeTable) -> Journal:
    """Return the journal of repaired ids, including deletes; exports up to ``until`` are stale."""
    schema = "id bigint, until timestamp_ntz"
    return Journal(table.entry.spark, table.files, f"{table.root}/repairs", schema)


def _replace_rows(
    table: LakeTable, target_df: DataFrame, deletes_df: DataFrame, inserts_df: DataFrame
) -> DataFrame:
    """Delete the ``(id, last_updated)`` rows in ``deletes_df`` and insert ``inserts_df``."""
    timestamps_df = deletes_df.select("last_updated").unionByName(
        inserts_df.select("last_updated")
    )
    partitions = collect_partitions(with_partitions(timestamps_df))
    if not partitions:
        return target_df
    retained_df = target_df.filter(in_partitions(partitions)).join(
        deletes_df, "id", "anti"
    )
    return table.replace(
        retained_df.unionByName(inserts_df, allowMissingColumns=True), only=partitions
    )
