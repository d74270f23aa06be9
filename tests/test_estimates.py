"""Check that sketch estimates stay within their stated error bounds of the exact results."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr

from procure_spark.domains import DOMAINS
from procure_spark.reports import jobs
from procure_spark.reports.estimates import find_frequent_values
from tests.support import get_dataset_path, number, records, trim_spaces


@pytest.fixture(params=["large", "odd"])
def folder(request, odd_folder):
    """Return the large sample or the edge-case dataset; sketches are exact on a small sample."""
    return get_dataset_path("sf0.1") if request.param == "large" else odd_folder


def all_lines(folder, *concepts):
    for domain in DOMAINS:
        columns = [domain.name_of(concept) for concept in concepts]
        for row in records(folder, f"{domain.silver_table}_lines"):
            yield domain.name, *[row.get(name) for name in columns]


def test_distinct_counts(spark, folder):
    groups = defaultdict(list)
    distinct_columns = "item_code", "cost_code", "document_number"
    for domain, day, *values in all_lines(folder, "business_date", *distinct_columns):
        for period in ("all", f"{day:%Y-%m}" if day else "undated"):
            groups[domain, period].append(values)

    actual = jobs.approx_monthly_distincts(spark, folder).collect()
    assert {row[:2]: row.line_count for row in actual} == {
        k: len(v) for k, v in groups.items()
    }
    for row in actual:
        for estimate, values in zip(row[3:], zip(*groups[row[:2]]), strict=True):
            exact = len(set(values) - {None})
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_quantiles(spark, folder):
    groups = defaultdict(list)
    concepts = "item_category_code", "amount", "exchange_rate"
    for domain, category, amount, rate in all_lines(folder, *concepts):
        factors = number(amount), 1 if domain == "ISSUE" else number(rate)
        if None not in factors:
            groups[domain, category].append(float(math.prod(factors)))

    actual = jobs.approx_amount_quantiles(spark, folder).collect()
    assert {row[:2]: row.line_count for row in actual} == {
        k: len(v) for k, v in groups.items()
    }
    for row in actual:
        values = sorted(groups[row[:2]])
        n = row.line_count
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            min_rank = max(math.floor((quantile - 0.005) * n), 1)
            max_rank = math.ceil((quantile + 0.005) * n)
            assert estimate in values[min_rank - 1 : max_rank]


def test_frequent_keys(spark, folder):
    rows = records(folder, "grn_exports")
    exact = Counter(
        (name, trim_spaces(row[name]))
        for row in rows
        for name in ("purchase_order_number", "item_code", "supplier_code")
        if row[name] is not None
    )
    actual = {
        row[:2]: row for row in jobs.frequent_receipt_keys(spark, folder).collect()
    }
    assert {
        key for key, count in exact.items() if count >= 0.001 * len(rows)
    } <= actual.keys()
    for key, row in actual.items():
        assert row.total_rows == len(rows)
        assert abs(row.estimated_rows - exact[key]) <= 0.0005 * len(rows) <= exact[key]


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(
    spark, unmerged_shuffles
):
    code = expr(
        "CASE WHEN id < 1100 THEN 'in one task' WHEN id % 90 = 0 THEN 'in every task'"
        " WHEN id % 250 = 1 THEN 'too rare' ELSE string(id) END"
    )
    df = spark.range(100_000, numPartitions=16).select(code.alias("code"))
    actual = find_frequent_values(df, ["code"], 0.01).collect()
    assert sorted(row.key_value for row in actual) == ["in every task", "in one task"]
    assert all(
        abs(r.estimated_rows - 1_100) < 250 and r.total_rows == 100_000 for r in actual
    )
    assert find_frequent_values(df.limit(0), ["code"], 0.01).collect() == []
