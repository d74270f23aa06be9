import pytest

import corpus_pipeline
from tests.llm.samples import (
    SAMPLE_DATASET,
    build_tiktoken_encoder,
    generate_text,
    sample_rows,
    load_sample_texts,
    table,
)
from tests.support import get_dataset_path

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    first, second, third = (generate_text(200, seed) for seed in range(3))
    duplicate_passage = " ".join(first.split()[20:90])
    benchmark_text = sample_rows("benchmark")[0]["text"]
    texts = [
        first,
        "12 34",
        None,
        first.upper(),
        f"{duplicate_passage} {second}",
        f"{third} {benchmark_text}",
        "",
    ]
    rows = [(doc_id, text, "xx", None, None) for doc_id, text in enumerate(texts)]
    docs = table(spark, [*rows, rows[0], (None, "no id", None, None, None)], SCHEMA)

    input_dtypes, doc_ids_by_stage = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, get_dataset_path(SAMPLE_DATASET)).write.parquet(
            str(tmp_path / name)
        )
        docs = spark.read.parquet(str(tmp_path / name))
        doc_ids_by_stage.append(
            [row.doc_id for row in docs.orderBy("doc_id").collect()]
        )
    assert doc_ids_by_stage == [
        [None, 0, 0, 3, 4, 5],
        *[[None, 0, 4, 5]] * 2,
        *[[None, 0, 4]] * 2,
    ]
    token_ids = [row.ids for row in docs.orderBy("doc_id").collect()]
    assert token_ids == list(map(build_tiktoken_encoder(), ["no id", first, second]))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, name, stage):
    assert (
        stage(
            spark, table(spark, [], SCHEMA), get_dataset_path(SAMPLE_DATASET)
        ).collect()
        == []
    )


def test_retains_most_sample_documents_and_removes_duplicates(spark):
    texts = load_sample_texts()
    result = corpus_pipeline.run(spark, get_dataset_path(SAMPLE_DATASET))
    retained_texts = [
        texts[row.doc_id]
        for row in result.filter("n_tokens > 0").select("doc_id").collect()
    ]
    assert (
        0.75 * len(texts)
        < len(retained_texts)
        == len(set(retained_texts))
        == result.count()
    )
