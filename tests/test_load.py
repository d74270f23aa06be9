import os
import time

import pytest

from procure_spark.domains import GRN, ISSUE, PUR
from procure_spark.plans import jobs
from procure_spark.plans.load import LoadReport, load_folder, rejected_records
from procure_spark.session import create_local_dataframe
from procure_spark.sources.bronze import restore_files
from procure_spark.sources.silver import read_silver
from procure_spark.streaming.bookmark import load_new_files
from tests.csv_by_hand import load_latest_records
from tests.support import (
    assert_same_rows,
    at,
    list_data_files,
    records,
    reset_progress,
    collect_sorted_rows,
)


def write_bronze_file(lake, name, text):
    lake.files.write_text(lake.path("bronze", "PUR", name), text)


@pytest.mark.parametrize(
    "job, domain, instalments",
    [
        (jobs.bronze_to_silver_load, PUR, False),
        (jobs.silver_bookmarked_load, GRN, True),
        (jobs.silver_schema_evolution, ISSUE, True),
    ],
)
def test_load_matches_row_by_row_reference(spark, folder, job, domain, instalments):
    files_by_load = {False: [], True: []}
    for file in records(folder, "bronze_files"):
        if file["file_path"].startswith(f"{domain.name}/"):
            files_by_load[instalments and file["landed_at"] >= at("2025-01-01")].append(
                file
            )
    expected = [
        row
        for files in files_by_load.values()
        for row in load_latest_records(files, domain)
    ]

    silver_df = job(spark, folder)
    assert_same_rows(
        silver_df.collect(),
        [[row.get(c) for c in silver_df.columns] for row in expected],
    )


def test_malformed_records_are_quarantined_verbatim(lake):
    # Synthetic errors: a short record, an unparseable id and timestamp, and a file truncated mid-quote.
    text = 'id,last_updated,um\n1,yesterday,kg\n2,\nx,,kg\n3,"2025-01'
    write_bronze_file(lake, "a b/1.csv", text)
    assert load_folder(lake, PUR) == LoadReport(
        records_read=4, records_rejected=3, rows_written=1
    )
    assert collect_sorted_rows(read_silver(lake, PUR), "id um last_updated year") == [
        (1, "kg", None, None)
    ]
    assert collect_sorted_rows(rejected_records(lake, PUR).read()) == [
        ("PUR/a b/1.csv", 2, "ragged", "2,"),
        ("PUR/a b/1.csv", 3, "bad_id", "x,,kg"),
        ("PUR/a b/1.csv", 4, "ragged", '3,"2025-01'),
    ]


def test_empty_and_header_only_files_write_nothing(lake):
    write_bronze_file(lake, "empty.csv", "")
    write_bronze_file(lake, "header.csv", "id,brand_new\n")
    assert load_folder(lake, PUR) == LoadReport()
    assert not list_data_files(lake, "tables")


def test_each_file_is_loaded_once_regardless_of_modification_time(lake):
    header = "id,last_updated,order_value\n"
    write_bronze_file(
        lake,
        "1.csv",
        f"{header}1,2026-01-05 00:00:00,10\n1,2026-01-31 23:59:59.999999,11\n",
    )
    assert load_new_files(lake, PUR) == [LoadReport(2, 0, 1)]

    write_bronze_file(lake, "0.csv", f"{header}1,2026-02-01 00:00:00,12\n")
    old_mtime = time.time() - 30 * 24 * 3600
    os.utime(min(list_data_files(lake, "bronze")), (old_mtime, old_mtime))
    assert load_new_files(lake, PUR) == [LoadReport(1, 0, 1)]
    assert load_new_files(lake, PUR) == []
    assert collect_sorted_rows(read_silver(lake, PUR), "order_value month") == [
        ("11", "01"),
        ("12", "02"),
    ]


def test_bookmark_reset_reloads_all_files(lake):
    write_bronze_file(lake, "1.csv", "id\n1\n")
    load_new_files(lake, PUR)
    reset_progress(lake)
    write_bronze_file(lake, "2.csv", "id\n2\n")
    load_new_files(lake, PUR)
    assert collect_sorted_rows(read_silver(lake, PUR), "id") == [(1,), (1,), (2,)]


def test_restore_rejects_path_traversal_outside_bronze(spark, lake):
    archive = create_local_dataframe(
        spark, [("../escaped.csv", "id\n")], "file_path string, csv_text string"
    )
    with pytest.raises(Exception, match="outside the bronze folder"):
        restore_files(lake, archive)


@pytest.mark.parametrize("load", [load_folder, load_new_files])
def test_loads_restored_files_with_hidden_or_special_names(spark, lake, load):
    names = [
        "_x.csv",
        ".x.csv",
        "_dir/x.csv",
        "%5Fx.csv",
        "x._COPYING_",
        "[a] *+{b}?%",
        "é\\.csv",
    ]
    archive = [(f"PUR/{name}", f"id\n{row_id}\n") for row_id, name in enumerate(names)]
    restore_files(
        lake,
        create_local_dataframe(spark, archive, "file_path string, csv_text string"),
    )
    load(lake, PUR)
    loaded_rows = collect_sorted_rows(read_silver(lake, PUR), "id batch_path")
    assert loaded_rows == [(row_id, f"PUR/{name}") for row_id, name in enumerate(names)]


@pytest.mark.parametrize("name", ["_x.csv", "a/.x.csv", "a/_dir/x.csv"])
def test_load_fails_on_data_files_hidden_from_spark(lake, name):
    write_bronze_file(lake, "_SUCCESS", "")
    assert load_new_files(lake, PUR) == []
    write_bronze_file(lake, name, "id\n1\n")
    with pytest.raises(ValueError, match="hidden"):
        load_new_files(lake, PUR)


def test_load_reports_rejects_when_all_records_are_malformed(lake):
    write_bronze_file(lake, "1.csv", 'um,item_name\nkg,"a ""b"""\n')
    assert load_folder(lake, PUR) == LoadReport(records_read=1, records_rejected=1)
    rejected_df = rejected_records(lake, PUR).read()
    assert collect_sorted_rows(rejected_df, "fault record") == [
        ("bad_id", 'kg,"a ""b"""')
    ]
