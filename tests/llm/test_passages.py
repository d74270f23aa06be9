import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import inline
from xxhash import xxh32_intdigest

from procure_spark.llm import alignment, jobs
from procure_spark.llm.compact_windows import (
    SegmentBatch,
    compact_windows,
    find_similar_passages,
)
from procure_spark.llm.passages import (
    PassageSettings,
    remove_repeated_passages,
    dedup_passages,
)
from tests.llm.samples import (
    documents,
    generate_text,
    generate_words,
    run_on_sample,
    load_sample_texts,
)
from tests.support import assert_same_rows


def find_verbatim_repeats(texts, length=50):
    """Return each (doc_id, position) in a ``length``-word span found in an earlier document."""
    first_doc_by_hash, repeated = {}, set()
    for doc_id, text in sorted(texts.items()):
        words = text.lower().split()
        for start in range(len(words) - length + 1):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(words[start : start + length])), doc_id
                )
                < doc_id
            ):
                repeated.update((doc_id, pos) for pos in range(start, start + length))
    return repeated


def removed_words(rows):
    return {
        (r.doc_id, pos)
        for r in rows
        for span in r.passages
        for pos in range(span.start, span.end)
    }


def find_near_repeats(copy, original):
    """Find the word positions in near-duplicate passages of ``copy`` by brute force.

    Assumes ``copy`` differs from ``original`` only by word substitutions.
    """
    copy_shingles, original_shingles = (
        list(zip(*(words[offset:] for offset in range(5))))
        for words in (copy, original)
    )
    repeated = set()
    for start in range(len(copy_shingles)):
        for end in range(start + 46, len(copy_shingles) + 1):
            if (
                copy_shingles[start] == original_shingles[start]
                and copy_shingles[end - 1] == original_shingles[end - 1]
            ):
                a = set(copy_shingles[start:end])
                b = set(original_shingles[start:end])
                if len(a & b) / len(a | b) >= 0.8:
                    repeated.update(range(start, end + 4))
    return repeated


def replace_words(words, positions):
    return [
        f"edit{pos}" if pos in positions else word for pos, word in enumerate(words)
    ]


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(st.integers(0, 6), max_size=30), min_size=1), st.integers(1, 6)
)
def test_each_subsequence_maps_to_one_window_with_its_min_hash(texts, length):
    hashes = np.array([value << 40 for text in texts for value in text], np.uint64)
    offsets = np.cumsum([0, *map(len, texts)])
    windows = zip(*compact_windows(hashes, offsets[:-1], offsets[1:], length))
    actual = [
        (pos, hashes[min_pos])
        for min_pos, start, end in windows
        for pos in range(start, end)
    ]
    starts = [
        pos
        for low, high in zip(offsets, offsets[1:])
        for pos in range(low, high - length + 1)
    ]
    assert actual == [(pos, hashes[pos : pos + length].min()) for pos in starts]


def test_word_hashes_match_xxhash_for_any_length():
    rng = random.Random(2)
    words = ["".join(rng.choices("aBzZÉß\0\x1f\xa0語", k=n % 20)) for n in range(600)]
    texts = [
        None,
        "",
        *(separator.join(words) for separator in " \t\n\v\f\r"),
        " ",
        *words,
    ]
    expected = [
        [*map(xxh32_intdigest, (text or "").lower().encode().split())] for text in texts
    ]
    batch = SegmentBatch.of(pa.array(texts))
    assert [
        hashes.tolist() for hashes in np.split(batch.words, batch.offsets[1:-1])
    ] == expected


def test_sample_dedup_removes_all_verbatim_repeats_and_only_similar_passages(spark):
    texts = load_sample_texts()
    actual = run_on_sample(spark, jobs.substring_dedup)
    removed = removed_words(actual)
    verbatim = find_verbatim_repeats(texts)
    assert verbatim and verbatim <= removed
    shingle_repeats = find_verbatim_repeats(texts, 5)
    for row in actual:
        words = enumerate(texts[row.doc_id].split())
        assert row.text.split() == [
            word for pos, word in words if (row.doc_id, pos) not in removed
        ]
        assert row.passages or row.text == texts[row.doc_id]
        for span in row.passages:
            is_shared = [
                (row.doc_id, pos) in shingle_repeats
                for pos in range(span.start, span.end)
            ]
            assert (
                len(is_shared) >= 50
                and np.mean(is_shared) >= 0.8
                and span.source_id < row.doc_id
            )


def test_removes_near_duplicates_and_keeps_short_or_dissimilar_passages(spark):
    passage = generate_words(120, "passage")

    def edit_passage(interval):
        return [
            f"edit{interval}" if pos % interval == interval - 10 else w
            for pos, w in enumerate(passage)
        ]

    variants = [
        passage,
        edit_passage(45),
        edit_passage(12),
        passage[:49],
        passage[70:],
        passage[::-1],
    ]
    texts = [
        " ".join([*generate_words(20 + n, n), *variant, *generate_words(30, -n - 1)])
        for n, variant in enumerate(variants)
    ]
    actual = (
        dedup_passages(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    expected = [[], [(21, 141, 0, 106 / 126)], [], [], [(24, 74, 0, 1.0)], []]
    assert [row.passages for row in actual] == expected


def test_partial_near_duplicates_match_brute_force_search(spark):
    rng, texts, expected = random.Random(5), [], set()
    for n, gap_range in enumerate([(30, 40)] * 4 + [(15, 45)] * 4):
        original = generate_words(300, f"long copy {n}")
        copy = replace_words(
            original, np.cumsum([rng.randint(*gap_range) for _ in range(20)])
        )
        texts += [" ".join(original), " ".join(copy)]
        expected |= {(2 * n + 1, pos) for pos in find_near_repeats(copy, original)}
    removed = removed_words(
        dedup_passages(documents(spark, enumerate(texts))).collect()
    )
    assert len(removed) == len(expected) > 0 and removed == expected


@pytest.mark.parametrize("repeated", [[0], [20], [115], range(0, 120, 10)])
@pytest.mark.parametrize("moved", [False, True])
def test_detects_edited_copy_when_source_repeats_phrases(repeated, moved):
    passage = generate_words(120, "repeated phrases")
    distractors = [
        word
        for pos in repeated
        for word in generate_words(30, pos) + passage[pos : pos + 5]
    ]
    copy = passage[60:] + passage[:60] if moved else replace_words(passage, (39, 79))
    source = [*distractors, *generate_words(30, "between"), *passage, *distractors]
    batches = [SegmentBatch.of(pa.array([" ".join(words)])) for words in (copy, source)]
    actual = list(zip(*find_similar_passages(*batches, 50, 5, 0.8)))
    assert actual == [(0, 120, 112 / 120 if moved else 106 / 126)]


def test_detects_duplicate_despite_earlier_fragments(spark):
    passage = generate_words(55, "hidden")
    fragments = [passage[pos : pos + 12] for pos in range(0, 50, 4) for _ in range(12)]
    texts = [
        " ".join([*generate_words(50, n), *body, *generate_words(50, -n - 1)])
        for n, body in enumerate([*fragments, passage, passage])
    ]
    duplicates_df = dedup_passages(documents(spark, enumerate(texts))).filter(
        "removed_words > 0"
    )
    last_id = len(texts) - 1
    assert duplicates_df.select("doc_id", "passages").collect() == [
        (last_id, [(50, 105, last_id - 1, 1.0)])
    ]


def test_detects_edited_copies_when_every_shingle_occurs_earlier(spark):
    passages = [generate_words(120, f"common phrases {n}") for n in range(20)]
    edited = [
        ["edit" if pos in (39, 79) else w for pos, w in enumerate(passage)]
        for passage in passages
    ]
    # A text that only repeats one phrase has few shingles, so it shares that phrase's min-hashes.
    distractors = [
        passage[pos : pos + 5] * 12 for passage in passages for pos in range(116)
    ]
    texts = [" ".join(words) for words in [*distractors, *passages, *edited]]
    duplicates_df = dedup_passages(documents(spark, enumerate(texts))).filter(
        "removed_words > 0"
    )
    source_ids = range(len(distractors), len(distractors) + len(passages))
    expected = [
        (source_id + len(passages), [(0, 120, source_id, 106 / 126)])
        for source_id in source_ids
    ]
    assert (
        duplicates_df.select("doc_id", "passages").orderBy("doc_id").collect()
        == expected
    )


def test_detects_edited_copy_despite_long_earlier_fragments(spark):
    passage = generate_words(120, "long fragments")
    fragments = [passage[pos : pos + 49] + ["apart"] for pos in range(72)]
    texts = [
        " ".join(words)
        for words in [*fragments, passage, replace_words(passage, (39, 79))]
    ]
    copy_id = len(texts) - 1
    duplicates_df = dedup_passages(documents(spark, enumerate(texts))).filter(
        "removed_words > 0"
    )
    assert duplicates_df.select("doc_id", "passages").collect() == [
        (copy_id, [(0, 120, copy_id - 1, 106 / 126)])
    ]


def test_chained_revisions_match_all_pairs_comparison(spark):
    rng, texts, expected = random.Random(7), [], set()
    for group_id in range(4):
        versions = [generate_words(90, f"revised {group_id}")]
        for n in range(1, 12):
            version = list(rng.choice(versions[-3:]))
            for pos in rng.sample(range(90), 2):
                version[pos] = f"revision{n}at{pos}"
            repeated = set().union(
                *(find_near_repeats(version, earlier) for earlier in versions)
            )
            expected |= {(len(texts) + n, pos) for pos in repeated}
            versions.append(version)
        texts += map(" ".join, versions)
    removed = removed_words(
        dedup_passages(documents(spark, enumerate(texts))).collect()
    )
    assert len(removed) == len(expected) > 0 and removed == expected


def test_finds_similar_source_among_many_candidates_with_shared_shingles(spark):
    passage = generate_words(60, "one among many")
    edit_positions = [(12, 24, 36, 48), (6, 18, 42, 54)]
    distractors = [
        [
            f"form{n}" if pos in edit_positions[n % 2] else word
            for pos, word in enumerate(passage)
        ]
        for n in range(1200)
    ]
    versions = [
        *distractors[:900],
        passage,
        *distractors[900:],
        replace_words(passage, [30]),
    ]
    result_df = dedup_passages(documents(spark, enumerate(map(" ".join, versions))))
    spans_df = result_df.select("doc_id", inline("passages"))
    assert spans_df.drop("similarity").collect() == [(1201, 0, 60, 900)]


def test_removes_all_verbatim_repeats_with_small_vocabulary(spark, unmerged_shuffles):
    rng = random.Random(3)
    texts = {n: " ".join(rng.choices("aaab", k=rng.randrange(60))) for n in range(150)}
    passage_settings = PassageSettings(min_words=16, shingle_words=2)
    actual = dedup_passages(documents(spark, texts.items()), passage_settings).collect()
    assert set() < find_verbatim_repeats(texts, 16) <= removed_words(actual)


def test_in_order_copies_skip_alignment_search(monkeypatch):
    rng = np.random.default_rng(4)
    source = np.arange(400, dtype=np.uint64)
    copies = []
    for _ in range(200):
        edited = np.where(rng.random(400) < rng.uniform(0, 0.2), source + 1000, source)
        copies.append(edited[rng.random(400) < 0.95])

    def find_spans():
        return [
            list(alignment.find_similar_spans(copy, source, 46, 0.8)) for copy in copies
        ]

    with monkeypatch.context() as patch:
        patch.delattr(alignment, "_longest")
        fast_path_spans = find_spans()
    monkeypatch.setattr(alignment, "_only_alignment", lambda *args: None)
    assert any(fast_path_spans) and fast_path_spans == find_spans()


def test_texts_are_split_into_windows_once(spark, monkeypatch):
    docs = documents(spark, [(n, generate_text(80, n % 5)) for n in range(10)])
    text_count = spark.sparkContext.accumulator(0)
    map_in_arrow = type(docs).mapInArrow

    def map_in_arrow_spy(df, func, schema):
        def count_texts(batch):
            text_count.add(len(batch) if "text" in batch.column_names else 0)
            return batch

        return map_in_arrow(df, lambda batches: func(map(count_texts, batches)), schema)

    monkeypatch.setattr(type(docs), "mapInArrow", map_in_arrow_spy)
    assert dedup_passages(docs).filter("removed_words = 80").count() == 5
    assert text_count.value == 10


def test_edge_case_rows(spark):
    shared_text = generate_text(60, "shared")
    long_text = generate_text(100_000, "long")
    repetitive_text = "la " * 30_000
    unchanged_rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (None, shared_text),
        (4, shared_text),
        (4, shared_text),
    ]
    unchanged_rows += [
        (5, long_text),
        (6, repetitive_text),
        (9, generate_text(70, "same id")),
    ]
    duplicate_rows = [
        (7, f"\tBefore\n{shared_text.upper()}  after. "),
        (8, f"x {long_text} y {repetitive_text}z"),
        (9, shared_text),
    ]
    docs = documents(spark, unchanged_rows + duplicate_rows).withColumn(
        "n_chars", F.length("text")
    )
    expected_df = documents(
        spark, [*unchanged_rows, (7, "\tBefore\nafter. "), (8, "x y z")]
    )
    result_df = remove_repeated_passages(docs)
    assert result_df.dtypes == docs.dtypes
    assert_same_rows(
        result_df.collect(),
        expected_df.withColumn("n_chars", F.length("text")).collect(),
    )


def test_empty_table(spark):
    assert dedup_passages(documents(spark, [])).collect() == []
