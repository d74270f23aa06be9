import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from procure_spark.llm.occurrences import GROUP_SIZE, find_shared_occurrences
from procure_spark.llm.workers import prepare_workers
from procure_spark.session import create_local_dataframe

INPUT_SCHEMA = "hash bigint, doc_id bigint, place bigint, offers boolean, wants boolean"
OUTPUT_COLUMNS = ["first_id", "first_place", "last_id", "copies"]


@pytest.mark.parametrize("buckets", [1, 7])
def test_finds_first_and_last_document_for_rare_and_skewed_hashes(spark, buckets):
    rng = random.Random(1)
    rows_by_hash = defaultdict(list)
    for position in range(3000):
        hash_value = rng.choice([-(2**63), 5, rng.randrange(-300, 300)])
        roles = rng.choice([(True, False), (False, True), (True, True)])
        rows_by_hash[hash_value].append(
            (hash_value, rng.randrange(-20, 20), position, *roles)
        )
    expected = []
    for group in rows_by_hash.values():
        sources = [
            (doc_id, -position)
            for _, doc_id, position, is_source, _ in group
            if is_source
        ]
        target_ids = [doc_id for _, doc_id, _, _, is_target in group if is_target]
        if sources and target_ids:
            (first_id, position), last_id = min(sources), max(target_ids)
            shared = [
                r
                for r in group
                if (r[3] and r[1] < last_id) or (r[4] and first_id < r[1])
            ]
            expected += [
                (*row, first_id, -position, last_id, len(sources)) for row in shared
            ]

    prepare_workers(spark)
    input_df = create_local_dataframe(
        spark, sum(rows_by_hash.values(), []), INPUT_SCHEMA
    )
    columns = [*input_df.columns, *OUTPUT_COLUMNS]
    result_df = find_shared_occurrences(
        input_df.repartition(5, "place").sortWithinPartitions("place"),
        lambda batch: {name: np.array(batch[name]) for name in batch.column_names},
        lambda shared: pa.table({name: shared[name] for name in columns}),
        ", ".join([INPUT_SCHEMA, *(f"{name} bigint" for name in OUTPUT_COLUMNS)]),
        (buckets - 1) * GROUP_SIZE,
    )
    assert expected and sorted(map(tuple, result_df.collect())) == sorted(expected)
