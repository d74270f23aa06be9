import re
from collections import defaultdict
from itertools import combinations
from random import Random
from string import ascii_lowercase

import pytest
from pyspark.sql.functions import lit

from procure_spark.domains import DOMAINS, GRN, PUR
from procure_spark.matching import jobs
from procure_spark.matching.orphans import suggest_orders
from procure_spark.operators.similarity import find_similar_pairs
from procure_spark.session import create_local_dataframe
from procure_spark.sources.dataset import Dataset
from tests.support import (
    assert_same_rows,
    at,
    reference_connected_components,
    get_dataset_path,
    lines,
    records,
    collect_sorted_rows,
    trim_spaces,
)


def assert_finds_similar(actual, names, threshold):
    """Assert exact Jaccard scores, no false positives and at least 99% recall (100% at similarity 1)."""
    trigrams = {
        key: {name[i : i + 3] for i in range(len(name) - 2)}
        for key, name in names.items()
    }
    expected = set()
    for a, b in combinations(sorted(key for key in trigrams if trigrams[key]), 2):
        similarity = len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b])
        if similarity >= threshold:
            expected.add((a, b, similarity))
    actual = collect_sorted_rows(actual)
    missed_pairs = expected - set(actual)
    assert expected and len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(missed_pairs) <= 0.01 * len(expected) and all(
        similarity < 1 for *_, similarity in missed_pairs
    )


def test_similar_item_names_match_brute_force_reference(spark, folder):
    names_by_item = defaultdict(set)
    for domain in DOMAINS:
        for row in records(folder, f"{domain.silver_table}_lines"):
            if trim_spaces(row["item_code"]) and row["item_name"] is not None:
                names_by_item[trim_spaces(row["item_code"])].add(row["item_name"])
    normalized_names = {
        item: re.sub(
            "[^A-Za-z0-9]", "", min(variants, key=lambda name: (-len(name), name))
        ).lower()
        for item, variants in names_by_item.items()
    }
    assert_finds_similar(jobs.similar_item_names(spark, folder), normalized_names, 0.8)


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_splitting_oversized_buckets_preserves_recall(
    spark, small_keys_are_hot, threshold
):
    rng = Random(6)
    templated_names = [
        f"hexboltstainlesssteelgrade{rng.randrange(3000)}" for _ in range(150)
    ]
    for part_number in rng.sample(range(10**14), 100):
        templated_names += [
            f"deepgroovebearing{part_number}{seal}"
            for seal in ("", "z", "2rs", "2rsc3")
        ]
    names = dict(
        enumerate(
            [*templated_names, *["washer"] * 60, "abc", "abcd", "aaaa", "aaa", "ab", ""]
        )
    )
    names_df = create_local_dataframe(
        spark, list(names.items()), "member int, name string"
    )
    assert_finds_similar(
        find_similar_pairs(names_df, threshold, crowded_bucket=1), names, threshold
    )


def test_long_near_duplicate_names_avoid_repeated_bucket_splits(spark):
    prefix = "".join(Random(7).choices(ascii_lowercase, k=250))
    names = {index: f"{prefix}{index}" for index in range(300)}
    names_df = create_local_dataframe(
        spark, list(names.items()), "member int, name string"
    )
    assert_finds_similar(
        find_similar_pairs(names_df, 0.8, crowded_bucket=100), names, 0.8
    )


def test_document_chains_match_reference_connected_components(spark, folder):
    doc_types = {
        "indent_number": "indent",
        "order_number": "order",
        "purchase_order_number": "order",
        "grn_number": "receipt",
    }
    edges = []
    for row in records(folder, "pur_lines") + records(folder, "grn_lines"):
        documents = [
            f"{kind}:{trim_spaces(row[c])}"
            for c, kind in doc_types.items()
            if trim_spaces(row.get(c))
        ]
        edges += [(documents[0], document) for document in documents]
    expected = [
        (*node.split(":", 1), *component)
        for node, *component in reference_connected_components(edges)
    ]
    assert_same_rows(jobs.purchase_document_chains(spark, folder).collect(), expected)


def test_suggestions_prefer_higher_confidence_over_closer_date(
    spark, small_keys_are_hot
):
    orders = lines(
        spark,
        PUR,
        "id order_number item_code supplier_code order_date",
        (1, "PO/12", "A", "S", at("2025-01-01")),
        (2, "PO/34", "A", "S", at("2025-02-01")),
        (3, None, None, None, None),
    )
    receipts = lines(
        spark,
        GRN,
        "id purchase_order_number item_code supplier_code grn_date",
        (1, "PO/12", "A", "S", at("2025-03-01")),
        (2, "po-12", "A", "S", at("2025-03-01")),
        (3, "PO/21", "A", "S", at("2025-03-01")),
        (4, None, "A", "S", at("2025-03-01")),
        (5, "", "A", None, None),
        (6, None, None, None, None),
    )
    assert collect_sorted_rows(
        suggest_orders(orders, receipts), "grn_id pur_id confidence"
    ) == [
        (2, 1, "high"),
        (3, 1, "medium"),
        (4, 2, "low"),
        (5, 1, "low"),
        (6, None, None),
    ]


def test_suggestions_recover_masked_order_numbers(spark):
    folder = get_dataset_path("sf0.01")
    order_keys = {
        (row["order_number"], row["item_code"]) for row in records(folder, "pur_lines")
    }
    ground_truth = {
        row["id"]: row["purchase_order_number"]
        for row in records(folder, "grn_lines")
        if trim_spaces(row["purchase_order_number"])
        and (row["purchase_order_number"], row["item_code"]) in order_keys
    }
    dataset = Dataset(spark, folder)
    masked_columns = dict.fromkeys(
        ["purchase_order_number", "indent_number"], lit(None).cast("string")
    )
    suggestions = suggest_orders(
        dataset.lines(PUR), dataset.lines(GRN).withColumns(masked_columns)
    )
    suggested_orders = dict(
        collect_sorted_rows(suggestions, "grn_id suggested_order_number")
    )
    correct_count = sum(
        suggested_orders[grn_id] == order_number
        for grn_id, order_number in ground_truth.items()
    )
    assert correct_count >= 0.95 * len(ground_truth)
