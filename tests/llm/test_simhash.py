import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from procure_spark.llm import jobs
from procure_spark.llm.simhash import (
    find_similar_fingerprints,
    drop_simhash_duplicates,
    assign_simhash_components,
)
from procure_spark.session import create_local_dataframe
from tests.llm.samples import (
    documents,
    generate_text,
    generate_words,
    run_on_sample,
    load_sample_texts,
)
from tests.support import assert_same_rows, reference_connected_components


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[pos : pos + 3])
        for pos in range(max(len(words) - 2, bool(words)))
    ]
    bits = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def reference_simhash_groups(texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return [
        (node, f"{fingerprints[node]:016x}", component)
        for node, component, _ in reference_connected_components(edges)
    ]


def test_sample_groups_match_all_pairs_comparison(spark):
    actual = run_on_sample(spark, jobs.simhash_near_duplicates)
    assert_same_rows(actual, reference_simhash_groups(load_sample_texts()))


def test_groups_near_duplicates_transitively(spark, tmp_path):
    words = generate_words(2_000, "drift")
    offsets = [*range(0, 100, 2), *range(100, 1_000, 30)]
    texts = {offset: " ".join(words[offset : offset + 1_000]) for offset in offsets}
    documents(spark, texts.items()).write.parquet(str(tmp_path / "documents.parquet"))
    expected = reference_simhash_groups(texts)
    assert 1 < len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert_same_rows(
        jobs.simhash_near_duplicates(spark, str(tmp_path)).collect(), expected
    )


@pytest.mark.parametrize(
    "distance, dense_point", [(0, 32), (1, 1), (2, 32), (2, 1), (3, 32)]
)
def test_finds_all_similar_pairs_regardless_of_grid_refinement(
    spark, distance, dense_point
):
    rng = random.Random(1)
    fingerprints = {0, -1, -(2**63), 2**63 - 1}
    for _ in range(250):
        mutated = rng.choice(sorted(fingerprints))
        for bit in rng.sample([0, 1, 2, 3, 4, 5, 30, 61, 62, 63], rng.randint(1, 3)):
            mutated ^= -(2**63) if bit == 63 else 1 << bit
        fingerprints.add(mutated)
    fingerprints_df = create_local_dataframe(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    pairs = combinations(sorted(fingerprints), 2)
    expected = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance]
    assert (
        sorted(
            find_similar_fingerprints(fingerprints_df, distance, dense_point).collect()
        )
        == expected
    )


LONG_TEXT = generate_text(150_000, "long")
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "Two Words"),
    (5, "two\x0bwords "),
    (6, "École Ünd\xa0x"),
    (7, "école ünd\xa0x"),
    (8, LONG_TEXT),
    (8, LONG_TEXT),
    (9, LONG_TEXT + " more"),
    (9, "two words"),
    (None, "two words"),
    (None, "only without an id"),
]


def test_edge_case_rows(spark):
    components = [1, 1, 1, 4, 4, 6, 7, 8, 8, 8, 4, 4, None]
    actual = assign_simhash_components(documents(spark, EDGE_CASE_ROWS)).collect()
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, component)
            for doc_id, fingerprint, component in actual
        ],
        [
            (row[0], reference_simhash(row[1]), component)
            for row, component in zip(EDGE_CASE_ROWS, components)
        ],
    )


def test_dedup_keeps_one_full_row_per_group(spark):
    expected_df = documents(spark, [EDGE_CASE_ROWS[i] for i in (0, 3, 5, 6, 7, 12)])
    result_df = drop_simhash_duplicates(documents(spark, EDGE_CASE_ROWS))
    assert result_df.columns == expected_df.columns
    assert_same_rows(result_df.collect(), expected_df.collect())


def test_empty_table(spark):
    assert assign_simhash_components(documents(spark, [])).collect() == []
