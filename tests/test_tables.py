from contextlib import suppress
from itertools import count
from threading import Barrier

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, lit

from procure_spark.session import create_local_dataframe, unique_name
from procure_spark.sources.catalog import CatalogEntry
from procure_spark.sources.files import FileStore
from procure_spark.sources.lake import Lake
from tests.support import list_data_files, collect_sorted_rows


@pytest.fixture
def table(lake):
    return lake.table("Things", ["part"])


def things(spark, *rows):
    return create_local_dataframe(spark, rows, "id bigint, part string")


def reopen_table(lake):
    """Reopen the table in a new database to simulate a session with an empty catalog."""
    return Lake(lake.spark, lake.path(), unique_name("test")).table("things", ["part"])


def test_append_registers_partitions_and_evolves_schema(spark, lake, table):
    table.append(things(spark, (1, "01"), (2, None)))
    files_before = list_data_files(lake, "tables")
    table.append(
        things(spark, (3, "01"), (4, "a/b 'c'")).withColumn("note", lit("new"))
    )

    expected = [
        (1, "01", None),
        (2, None, None),
        (3, "01", "new"),
        (4, "a/b 'c'", "new"),
    ]
    assert (
        collect_sorted_rows(spark.table(f"{lake.database}.things"), "id part note")
        == expected
    )
    assert spark.sql(f"SHOW PARTITIONS {lake.database}.things").count() == 3
    assert collect_sorted_rows(reopen_table(lake).read(), "id part note") == expected
    assert files_before < list_data_files(lake, "tables")


def test_empty_append_does_not_create_table(spark, lake, table):
    assert table.append(things(spark)) == 0
    assert not list_data_files(lake)
    with pytest.raises(FileNotFoundError):
        table.read()


def test_retry_completes_partial_append_idempotently(spark, table, monkeypatch):
    df = things(spark, (1, "a"), (2, "b"), (3, "c"))
    original_rename = FileStore._rename

    def fail_on_one_partition(file_store, source, target):
        if target.endswith("part=b"):
            raise OSError("the file system went away")
        original_rename(file_store, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FileStore, "_rename", fail_on_one_partition)
        table.append(df, load_id="one")
    for _ in range(2):
        table.append(df, load_id="one")
        assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)


def test_failed_replace_preserves_existing_table(spark, lake, table):
    table.replace(things(spark, (1, "a")))
    with pytest.raises(PySparkException):
        table.replace(table.read().withColumn("id", expr("id DIV (id - 1)")))
    assert collect_sorted_rows(table.read()) == [(1, "a")]
    assert not list_data_files(lake, "_staging")


@pytest.mark.parametrize("partition_by", [["part"], []])
def test_replace_is_atomic_for_sql_readers_when_any_statement_fails(
    spark, lake, monkeypatch, partition_by
):
    old = [(1, "a"), (2, "b"), (3, None)]
    new = [(4, "a"), (5, "b"), (6, "c")]
    run_sql = spark.sql

    def fail_on_nth_statement(statement):
        if not statement.startswith("SHOW") and next(statement_counter) == fail_at:
            raise OSError("the catalog went away")
        return run_sql(statement)

    for fail_at in count():
        table, statement_counter = (
            lake.table(f"things_{fail_at}", partition_by),
            count(),
        )
        table.replace(things(spark, *old))
        with monkeypatch.context() as patch, suppress(OSError):
            patch.setattr(spark, "sql", fail_on_nth_statement)
            table.replace(things(spark, *new))
            break
        assert collect_sorted_rows(
            spark.newSession().sql(f"TABLE {table.entry.qualified_name}")
        ) in (old, new)
        assert collect_sorted_rows(table.read()) == new
    assert fail_at > 1 and collect_sorted_rows(table.read()) == new


def test_replace_can_drop_columns(spark, table):
    table.replace(things(spark, (1, "a")).withColumn("note", lit("old")))
    assert collect_sorted_rows(table.replace(things(spark, (2, "b")))) == [(2, "b")]


def test_append_renames_files_concurrently(spark, lake, monkeypatch):
    table = lake.table("numbers")
    original_rename = FileStore._rename
    barrier = Barrier(8, timeout=60)

    def rename_after_barrier(file_store, source, target):
        if target.endswith(".parquet"):
            barrier.wait()
        original_rename(file_store, source, target)

    monkeypatch.setattr(FileStore, "_rename", rename_after_barrier)
    assert table.append(spark.range(80, numPartitions=8)) == table.read().count() == 80


def test_read_retries_incomplete_initial_registration(spark, table, monkeypatch):
    def fail(*_):
        raise OSError("the catalog went away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(CatalogEntry, "_add_partitions", fail)
        table.replace(things(spark, (1, "a")))
    assert collect_sorted_rows(table.read()) == [(1, "a")]


def test_partition_overwrite_preserves_other_partitions(spark, lake, table):
    table.replace(things(spark, (1, "a"), (2, "b"), (3, None)))
    partitions_before = table.partitions()
    table.replace(things(spark, (2, "c")), only={("b",), ("c",)})
    table.replace(things(spark), only={(None,)})
    table.append(things(spark, (4, "a")))

    assert table.partitions().keys() == {("a",), ("c",)}
    assert table.partitions()["a",] == partitions_before["a",]
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(reopen_table(lake).read())
        == [(1, "a"), (2, "c"), (4, "a")]
    )


def test_replace_skips_existing_generation(spark, table):
    table.replace(things(spark, (1, "a")), generation=3)
    assert collect_sorted_rows(
        table.replace(things(spark, (2, "a")), generation=3)
    ) == [(1, "a")]


def test_replace_rejects_table_owned_by_another_lake(spark, lake, table, tmp_path):
    table.replace(things(spark, (1, "a")))
    other_table = Lake(spark, str(tmp_path / "other"), lake.database).table(
        "things", ["part"]
    )
    with pytest.raises(RuntimeError, match="exists"):
        other_table.replace(things(spark, (2, "a")))
    assert collect_sorted_rows(table.read()) == [(1, "a")]


def test_journal_append_is_idempotent_per_entry(spark, lake):
    journal = lake.journal("things", "id bigint, part string")
    assert collect_sorted_rows(journal.read()) == []
    for _ in range(2):
        journal.append(things(spark, (1, "a")), entry="first")
    journal.append_row(2, None)
    assert collect_sorted_rows(journal.read()) == [(1, "a"), (2, None)]
