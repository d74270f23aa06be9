import hashlib
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from procure_spark.llm import jobs
from procure_spark.llm.bpe import ByteBpe, Vocabulary, encode_documents
from procure_spark.llm.corpus import BYTE_RANKS_FILE, tokenizer_file
from tests.llm.samples import (
    documents,
    build_tiktoken_encoder,
    get_query_plan,
    run_on_sample,
    load_sample_texts,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module", params=[BYTE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def encoders(request):
    vocabulary = Vocabulary(Path(tokenizer_file(request.param)).read_bytes())
    return vocabulary, build_tiktoken_encoder(request.param)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.text()
    | st.text("ab 'st\n\x1c\x85-=0é", max_size=200)
    | st.text("aeinrst", min_size=30)
)
def test_encoding_matches_tiktoken_and_round_trips(encoders, text):
    vocabulary, reference_encode = encoders
    ids = vocabulary.encode(pa.array([text]))
    assert ids.to_pylist() == [reference_encode(text)]
    assert vocabulary.decode(ids).to_pylist() == [text.encode()]


@pytest.mark.parametrize(
    "unit", ["a", "ab", "-", " ", "0", "語", "=-", "<|endoftext|>"]
)
def test_long_repeated_sequences_match_tiktoken(encoders, unit):
    vocabulary, reference_encode = encoders
    assert vocabulary.encode(pa.array([unit * 5_003])).to_pylist() == [
        reference_encode(unit * 5_003)
    ]


def test_sample_digests_match_tiktoken(spark):
    reference_encode = build_tiktoken_encoder()
    expected = []
    for doc_id, text in load_sample_texts().items():
        ids = reference_encode(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(x).hexdigest() for x in payloads))
        )
    assert_same_rows(run_on_sample(spark, jobs.bpe_round_trip), expected)


def test_encodes_edge_cases_once_without_shuffle(spark, capsys):
    rows = [
        (1, None),
        (2, ""),
        (None, "a\x00b"),
        (3, "twice"),
        (3, "twice"),
        (4, "xy" * 200_000),
    ]
    tokenizer = ByteBpe(spark, tokenizer_file(BYTE_RANKS_FILE))
    encoded = encode_documents(documents(spark, rows), tokenizer)
    decoded = encoded.select(
        "doc_id", tokenizer.decode("ids").cast("string"), "n_tokens"
    )
    plan = get_query_plan(decoded, capsys)
    assert plan.count("encode_batch") == 1 and "Exchange" not in plan
    assert [row[:2] for row in decoded.collect()] == [
        (doc_id, text or "") for doc_id, text in rows
    ]
    assert encode_documents(documents(spark, []), tokenizer).collect() == []


def test_out_of_vocabulary_ids_decode_to_null(encoders):
    token_ids = pa.array(
        [None, [], [0], [0, None], [-1], [10**6]], pa.list_(pa.int32())
    )
    assert encoders[0].decode(token_ids).to_pylist() == [
        b"",
        b"",
        b"!",
        None,
        None,
        None,
    ]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary(b"YQ== 0")
