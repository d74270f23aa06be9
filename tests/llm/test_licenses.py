import re

import pytest

from procure_spark.llm import jobs
from procure_spark.llm.license_texts import TEMPLATES, LicenseTemplate
from procure_spark.llm.licenses import ScanSettings, scan_licenses
from tests.llm.samples import (
    documents,
    generate_text,
    generate_words,
    get_query_plan,
    run_on_sample,
    load_sample_texts,
)
from tests.support import assert_same_rows


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:]))


def reference_licenses(texts, templates):
    template_shingles = [
        (template.license, shingles(template.text)) for template in templates
    ]
    return {
        doc_id: sorted(
            {
                name
                for name, ngrams in template_shingles
                if len(ngrams & doc_shingles) / len(ngrams) >= 0.8
            }
        )
        for doc_id, doc_shingles in zip(texts, map(shingles, texts.values()))
    }


def test_sample_matches_brute_force_reference(spark):
    actual = {
        row.doc_id: row.licenses for row in run_on_sample(spark, jobs.license_scan)
    }
    assert actual == reference_licenses(load_sample_texts(), TEMPLATES)
    assert len({name for names in actual.values() for name in names}) >= 5


def test_distinguishes_similar_templates_at_every_offset(spark):
    cases = [(template, offset) for template in TEMPLATES for offset in range(5)]
    texts = [
        f"{generate_text(offset, n)}\n{template.text.upper()} {generate_text(n % 7, -n)}"
        for n, (template, offset) in enumerate(cases)
    ]
    actual = (
        scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [
        (row.licenses, row.category, row.notices[0].first_word) for row in actual
    ] == [([template.license], template.category, offset) for template, offset in cases]


@pytest.mark.parametrize(
    "settings", [ScanSettings(), ScanSettings(window=4, stride=2, rows_per_band=2)]
)
def test_edited_copies_match_down_to_containment_threshold(spark, settings):
    words = generate_words(62, "terms")
    templates = [LicenseTemplate("Made-Up", "permissive", " ".join(words))]
    texts = {
        edits: " ".join(
            "x" if pos in range(5, 7 * edits, 7) else w for pos, w in enumerate(words)
        )
        for edits in range(8)
    }
    actual = scan_licenses(
        documents(spark, texts.items()), templates, settings
    ).collect()
    assert {row.doc_id: row.licenses for row in actual} == reference_licenses(
        texts, templates
    )
    assert [row.notices[0].containment for row in sorted(actual)[:5]] == [
        1,
        0.95,
        0.9,
        0.85,
        0.8,
    ]


def test_chunked_template_broadcast_matches_single_broadcast(spark):
    docs = documents(spark, enumerate(template.text for template in TEMPLATES))
    settings = ScanSettings(
        broadcast_characters=sum(len(template.text) for template in TEMPLATES) // 3
    )
    chunked_df = scan_licenses(docs, [*TEMPLATES[::2], *TEMPLATES[1::2]], settings)
    assert sorted(chunked_df.collect()) == sorted(scan_licenses(docs).collect())


def test_band_count_is_minimal_for_miss_probability():
    settings = ScanSettings()
    assert (
        (5 / 6) ** settings.bands
        <= settings.miss_probability
        < (5 / 6) ** (settings.bands - 1)
    )


def test_handles_edge_case_rows_without_python_udfs(spark, capsys):
    two_notices = (
        f"Under the MIT licence. {generate_text(100_000, 1)} All rights\n reserved"
    )
    split_notice = (
        f"GNU General Public {generate_text(50, 2)} General Public License version 3"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "all rights"),
        (4, split_notice),
        (None, two_notices),
        (None, two_notices),
    ]
    result_df = scan_licenses(documents(spark, rows))
    assert not re.search("Python|Pandas|Arrow", get_query_plan(result_df, capsys))
    notices = [(1, 4, "MIT", 1.0), (100_004, 100_007, "All-Rights-Reserved", 1.0)]
    licensed_row = (None, ["All-Rights-Reserved", "MIT"], "proprietary", notices)
    expected = [licensed_row] * 2 + [(doc_id, [], None, []) for doc_id in range(1, 5)]
    assert result_df.orderBy("doc_id").collect() == expected


def test_empty_tables(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    no_templates_df = scan_licenses(documents(spark, [(1, "All rights reserved")]), [])
    assert_same_rows(
        no_templates_df.select("doc_id", "category").collect(), [(1, None)]
    )
