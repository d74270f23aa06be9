"""Tests for benchmark decontamination. The questions defined here are synthetic."""

import re
from functools import partial

import pytest

from procure_spark.llm import decontamination, frames, jobs
from procure_spark.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.samples import (
    documents,
    generate_text,
    get_query_plan,
    run_on_sample,
    sample_rows,
    load_sample_texts,
    table,
)
from tests.support import assert_same_rows

QUESTION_TEMPLATE = (
    "{} buys {} {} of flour and gives {} some of it. {} then bakes with {} and pays {} to {} for"
    " the oven. How many {} does {} have left?"
)
ORIGINAL_VALUES = ("Tom", "12", "kg", "Ann", "Tom", "Ann", "$3.50", "Ann", "kg", "Tom")
ALTERNATE_VALUES = (
    "Zoë",
    "forty",
    "pounds",
    "Li",
    "Zoë",
    "Li",
    "1,200 euros",
    "Li",
    "pounds",
    "Zoë",
)
INCONSISTENT_VALUES = ("Al", "1", "cups", "Bo", "Cy", "Di", "$2", "Ed", "miles", "Flo")
SHORT = "which planet has the tallest volcano"
NUMERIC_TEXT = "1 2 3 5 8 13 21 34 55 89 144 233 377 610"
BENCHMARK_ITEMS = list(
    enumerate(
        [
            QUESTION_TEMPLATE.format(*ORIGINAL_VALUES),
            SHORT,
            NUMERIC_TEXT,
            "yes it is",
            None,
            SHORT,
        ],
        1,
    )
)


def benchmark(spark, items=BENCHMARK_ITEMS):
    return table(spark, items, "item_id bigint, text string")


@pytest.mark.parametrize("broadcast_rows", [frames.MAX_BROADCAST_ROWS, 0])
def test_detects_verbatim_and_consistently_reparameterised_copies(
    spark, monkeypatch, broadcast_rows
):
    patched_lookup_side = partial(frames.lookup_side, max_rows=broadcast_rows)
    monkeypatch.setattr(decontamination, "lookup_side", patched_lookup_side)
    verbatim = QUESTION_TEMPLATE.format(*ORIGINAL_VALUES)
    cases = [
        (verbatim, [(1, 1.0, False)]),
        (verbatim.upper().replace(". ", "!!\n"), [(1, 1.0, False)]),
        (verbatim.title(), [(1, 1.0, False)]),
        (QUESTION_TEMPLATE.format(*ALTERNATE_VALUES), [(1, 1.0, True)]),
        (QUESTION_TEMPLATE.format(*INCONSISTENT_VALUES), []),
        (" ".join(verbatim.split()[:17]), [(1, 17 / 33, False)]),
        (" ".join(verbatim.split()[:12]), []),
        (SHORT, [(2, 1.0, False)]),
        (NUMERIC_TEXT, [(3, 1.0, False)]),
        (" ".join(map(str, range(50, 90))), []),
        ("yes it is", []),
    ]
    texts = [
        f"{generate_text(n, n)} {text} {generate_text(3, -n)}"
        for n, (text, _) in enumerate(cases)
    ]
    result = find_contamination(documents(spark, enumerate(texts)), benchmark(spark))
    assert [
        [
            (match.item_id, match.coverage, match.reparameterised)
            for match in row.matches
        ]
        for row in result.orderBy("doc_id").collect()
    ] == [matches for _, matches in cases]


def test_detects_reparameterised_items_with_many_quantities(spark):
    # These word problems and their variants are synthetic.
    race_template = (
        "{} drove {} {} in {} hours and {} drove {} {} in {} hours. Who was faster?"
    )
    mean_template = "What is the mean of {}?"
    numbers = " ".join(map(str, range(50, 64)))
    items = [
        race_template.format("Tom", 120, "miles", 3, "Ann", 90, "miles", 2),
        mean_template.format(NUMERIC_TEXT),
        "Tom ran 5 km, Ann ran 7 km, Bo ran 9 km and Li ran 4 km.",
        generate_text(20, "plain"),
    ]
    cases = [
        (
            race_template.format("Tom", 150, "miles", 5, "Ann", 80, "miles", 4),
            [(0, 1.0, True)],
        ),
        (
            race_template.format("Zoë", 70, "km", "two", "Li", 200, "km", 6),
            [(0, 1.0, True)],
        ),
        (race_template.format("Cy", 7, "km", 7, "Cy", 7, "feet", 7), []),
        (mean_template.format(numbers), [(1, 1.0, True)]),
        (numbers, []),
        (f"a list of {numbers}", []),
        (
            "Max ran 2 miles, Cy ran 3 miles, Flo ran 8 miles and Ed ran 6 miles.",
            [(2, 1.0, True)],
        ),
        (generate_text(20, "plain").title(), [(3, 1.0, False)]),
        (generate_text(20, "other").title(), []),
    ]
    docs = documents(spark, enumerate(text for text, _ in cases))
    result = find_contamination(docs, benchmark(spark, enumerate(items)))
    assert [
        [
            (match.item_id, match.coverage, match.reparameterised)
            for match in row.matches
        ]
        for row in result.orderBy("doc_id").collect()
    ] == [matches for _, matches in cases]


def test_sample_matches_13_gram_overlap_reference(spark):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.casefold())
        return set(zip(*(words[offset:] for offset in range(13))))

    benchmark_ngrams = set().union(
        *(extract_ngrams(item["text"]) for item in sample_rows("benchmark"))
    )
    expected = {
        doc_id: bool(extract_ngrams(text) & benchmark_ngrams)
        for doc_id, text in load_sample_texts().items()
    }
    result = run_on_sample(spark, jobs.benchmark_contamination)
    assert (
        any(expected.values())
        and {row.doc_id: row.contaminated for row in result} == expected
    )


def test_handles_edge_cases_without_python_udfs(spark, capsys):
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, "no id"),
        (4, "shares an id"),
    ]
    contaminated_rows = [
        (None, SHORT),
        (4, f"{generate_text(100_000, 1)} {SHORT}"),
        (5, SHORT),
        (5, SHORT),
    ]
    docs = documents(spark, clean_rows + contaminated_rows)
    items = benchmark(spark, [(None, SHORT), (1, "")])
    result = find_contamination(docs, items).select("doc_id", "contaminated", "n_items")
    assert not re.search("Python|Pandas|Arrow", get_query_plan(result, capsys))
    expected = [(row[0], False, 0) for row in clean_rows] + [
        (row[0], True, 1) for row in contaminated_rows
    ]
    assert_same_rows(result.collect(), expected)
    assert_same_rows(
        drop_contaminated(docs, items).collect(), documents(spark, clean_rows).collect()
    )


def test_handles_empty_inputs(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).collect() == []
    result = find_contamination(documents(spark, [(1, SHORT)]), benchmark(spark, []))
    assert result.collect() == [(1, False, 0, [])]
