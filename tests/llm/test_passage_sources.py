import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, lit, struct

from procure_spark.llm import passage_sources
from procure_spark.llm.compact_windows import SegmentBatch, find_similar_passages
from procure_spark.llm.passages import PassageSettings
from procure_spark.llm.workers import prepare_workers
from procure_spark.session import create_local_dataframe
from tests.llm.samples import generate_words


def versions(count, edits, seed):
    """Generate independently edited versions of a synthetic text, excluding the original."""
    rng = random.Random(seed)
    original = generate_words(120, "versions")
    texts = []
    for n in range(count):
        words = list(original)
        for pos in sorted(rng.sample(range(120), 5), reverse=True):
            words[pos : pos + 1] = {
                "replace": [f"v{n}at{pos}"],
                "insert": [f"v{n}at{pos}", words[pos]],
                "delete": [],
                "repeat": original[pos - 6 : pos + 1],
            }[rng.choice(edits)]
        texts.append(" ".join(words))
    return SegmentBatch.of(pa.array(texts)).to_lists()


def get_removed_word_positions(spark, word_lists):
    prepare_workers(spark)
    rows = list(enumerate(word_lists.to_pylist()))
    sources_df = create_local_dataframe(spark, rows, "doc_id bigint, words array<int>")
    cuts = array().cast("array<struct<start: int, end: int>>").alias("cuts")
    key = struct("doc_id").alias("key")
    start = lit(0).alias("start")
    targets_df = sources_df.select(key, start, "words", cuts)
    passages = passage_sources.find_additional_passages(
        targets_df, sources_df, PassageSettings()
    ).collect()
    return {
        (row.key.doc_id, pos) for row in passages for pos in range(row.start, row.end)
    }


def test_prunes_most_version_pairs_before_comparison(spark, monkeypatch):
    original_compare = passage_sources._compare
    pair_counts = []

    def compare_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_compare(pairs_df, *args)

    monkeypatch.setattr(passage_sources, "_compare", compare_spy)
    assert get_removed_word_positions(spark, versions(800, ["replace"], 1))
    assert sum(pair_counts) < math.comb(800, 2) / 5


@pytest.mark.parametrize(
    "edits", [["replace"], ["replace"] * 6 + ["insert", "delete", "repeat"]]
)
def test_removed_words_match_all_pairs_comparison(spark, edits):
    word_lists = versions(150, edits, 2)
    target_ids, source_ids = np.tril_indices(len(word_lists), -1)
    targets, sources = (
        SegmentBatch.from_lists(word_lists.take(ids))
        for ids in (target_ids, source_ids)
    )
    starts, ends, _ = find_similar_passages(targets, sources, 50, 5, 0.8)
    expected = {
        (target_ids[pair], pos)
        for pair, start, end in zip(targets.number_at(starts), starts, ends)
        for pos in range(start - targets.offsets[pair], end - targets.offsets[pair])
    }
    assert expected and get_removed_word_positions(spark, word_lists) == expected


def test_small_search_has_bounded_task_count(spark, unmerged_shuffles):
    sc, num_partitions = spark.sparkContext, 32
    spark.conf.set("spark.sql.shuffle.partitions", str(num_partitions))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    sc.setLocalProperty("spark.jobGroup.id", "small search")
    try:
        assert get_removed_word_positions(
            spark, versions(7, ["replace"], 2).take([0, 1, 2, 3, 4, 5, 6, 0])
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("small search"))
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    num_tasks = sum(stage.numCompletedTasks for stage in stages if stage)
    assert num_partitions < num_tasks < 50 * num_partitions


def test_shuffle_and_broadcast_joins_remove_same_words(spark, request):
    word_lists = versions(150, ["replace"], 2)
    broadcast_result = get_removed_word_positions(spark, word_lists)
    request.getfixturevalue("unmerged_shuffles")
    assert (
        broadcast_result
        and get_removed_word_positions(spark, word_lists) == broadcast_result
    )
