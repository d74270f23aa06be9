import zlib
from itertools import product

import numpy as np
import pytest

from procure_spark.llm import crf, jobs
from procure_spark.llm.corpus import read_table
from procure_spark.llm.language import (
    LanguageModel,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.samples import (
    SAMPLE_DATASET,
    documents,
    run_on_sample,
    sample_rows,
    table,
)
from tests.support import get_dataset_path

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(
        read_table(spark, get_dataset_path(SAMPLE_DATASET), "documents")
    )


def get_sample_words(lang, count):
    texts = (row["text"] for row in sample_rows("documents") if row["lang"] == lang)
    words = max(
        (text.split() for text in texts if "|" not in text), key=lambda w: len(set(w))
    )
    return words[100 : 100 + count]


@pytest.mark.parametrize("lane_words", [1, 2, 256])
def test_forward_backward_matches_brute_force(monkeypatch, lane_words):
    monkeypatch.setattr(crf, "_LANE_WORDS", lane_words)
    rng = np.random.default_rng(0)
    potentials = rng.random((3, 7))
    transitions = 3 * rng.normal(size=(3, 3))
    is_sequence_start = np.array([1, 0, 0, 0, 1, 1, 0], bool)
    marginals = np.zeros((3, 7))
    transition_counts = np.zeros((3, 3))
    for labels in product(range(3), repeat=7):
        label_pairs = [
            (labels[i - 1], labels[i]) for i in range(7) if not is_sequence_start[i]
        ]
        weight = potentials[labels, range(7)].prod() * np.exp(
            sum(transitions[pair] for pair in label_pairs)
        )
        marginals[labels, range(7)] += weight
        for label_pair in label_pairs:
            transition_counts[label_pair] += weight
    total_weight = marginals[:, 0].sum()
    result = crf.forward_backward(potentials, is_sequence_start, transitions)
    assert np.allclose(result[0], marginals / total_weight) and np.allclose(
        result[1], transition_counts / total_weight
    )


def test_held_out_accuracy(spark):
    true_labels = {row["doc_id"]: row["lang"] for row in sample_rows("documents")}
    predictions = run_on_sample(spark, jobs.language_id)
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )


def test_detects_language_span_boundaries(spark, model):
    text = " ".join(
        [
            *get_sample_words("de", 60),
            "42",
            *get_sample_words("fr", 30),
            *get_sample_words("en", 10),
        ]
    )
    [row] = identify_languages(documents(spark, [(1, text)]), model).collect()
    assert row.lang_pred == "de" and row.score == pytest.approx(0.6, abs=0.04)
    assert [span.lang for span in row.spans] == ["de", "fr", "en"]
    assert [span.first_word for span in row.spans] == pytest.approx([0, 61, 91], abs=2)


def test_handles_edge_cases(spark, model):
    mostly_spanish_text = " ".join(
        get_sample_words("en", 50) * 1_000 + get_sample_words("es", 50) * 3_000
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 ½"),
        (None, "der und"),
        (4, mostly_spanish_text),
    ] * 2
    predictions = identify_languages(
        documents(spark, [*rows, (5, "ñ" * 100_000)]), model
    ).collect()
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "de",
        "es",
    ] * 2 + ["es"]
    assert [row[2:] for row in predictions[:3]] == [(0, [])] * 3


def test_filter_drops_only_documents_without_dominant_language(spark, model):
    multilingual_text = " ".join(
        word for lang in ("de", "en", "es", "fr") for word in get_sample_words(lang, 20)
    )
    expected_rows = [(None, " ".join(get_sample_words("fr", 20)))] * 2
    docs = documents(
        spark, [(1, None), (2, "1 2 3"), (3, multilingual_text), *expected_rows]
    )
    assert (
        filter_by_language_score(docs, model).collect()
        == documents(spark, expected_rows).collect()
    )


def test_fit_ignores_ids_row_order_and_invalid_rows(spark):
    rows = [(1, "aaa aab aba", "x"), (2, "zzz zzy zyz", "y"), (3, "baa aaa", "x")]
    perturbed_rows = [(9 - n, text, lang) for n, text, lang in rows[::-1] * 2]
    perturbed_rows += [(4, "zzz", None), (5, None, "x"), (6, "123", "w")]
    baseline_model, perturbed_model = (
        LanguageModel.fit(table(spark, data, LABELLED_SCHEMA))
        for data in (rows, perturbed_rows)
    )
    assert baseline_model.languages == perturbed_model.languages == ("x", "y")
    assert np.array_equal(baseline_model.crf.weights, perturbed_model.crf.weights)


def test_handles_empty_training_set(spark):
    empty_df = table(spark, [], LABELLED_SCHEMA)
    model = LanguageModel.fit(empty_df)
    assert identify_languages(empty_df, model).collect() == []
    filtered_df = filter_by_language_score(
        documents(spark, [(1, "words"), (2, "1")]), model
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]
