import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from procure_spark.llm import jobs, pfor
from procure_spark.llm.arrays import WordBatch
from procure_spark.llm.corpus import WORD_TOKENIZER_FILE, tokenizer_file
from procure_spark.llm.token_files import TokenFile, read_token_files, write_token_files
from procure_spark.llm.word_memo import WordCache, to_arrow_id_lists
from procure_spark.llm.word_tokenizer import make_batch_encoder
from tests.llm.samples import documents, generate_text, run_on_sample, load_sample_texts
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode(spark):
    return make_batch_encoder(spark, tokenizer_file(WORD_TOKENIZER_FILE), by_word=True)


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(0, 9) | st.integers(0, 2**32 - 1), max_size=400),
    st.sampled_from([0, 50, 90, 100]),
)
def test_blocks_round_trip(values, percentile):
    data, offsets = pfor.pack(np.array(values, np.uint32), percentile)
    assert pfor.unpack(data, offsets[:-1])[: len(values)].tolist() == values


def test_outliers_do_not_increase_block_bit_width():
    values = 1_000_000 + np.arange(128) % 8
    values[[5, 99]] += 60_000
    data, _ = pfor.pack(values)
    header_size = 7
    planes_size = 3 * 16
    positions_size = 2
    high_bits_size = 2 * 2
    assert len(data) == header_size + planes_size + positions_size + high_bits_size
    assert data[header_size + planes_size :][:positions_size].tolist() == [5, 99]


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.none() | st.text() | st.text("aΣİ'ts e\u0301\n\x1c\xa0<|>1"), max_size=5
    )
)
def test_per_word_encoding_matches_full_text_encoding(encode, ids_of, texts):
    assert encode(pa.array(texts, pa.string())).to_pylist() == list(map(ids_of, texts))


@pytest.mark.parametrize("slots", [1, 3, 1_000])
def test_word_cache_handles_slot_collisions_and_oversized_words(ids_of, slots):
    cache = WordCache(50_000, slots)
    words = [
        "a",
        "a\0",
        "b",
        "x" * 24,
        "x" * 25,
        "語" * 8,
        "1" * 11,
        "1" * 12,
        "y" * 280,
    ]

    def encode(input_words):
        return to_arrow_id_lists(list(map(ids_of, input_words)))

    for batch in (words, words[::-1], words[1::2], words):
        assert cache.text_ids(WordBatch.split(pa.array(batch)), encode) == encode(batch)


def test_encodes_text_containing_special_tokens_or_separator(encode, ids_of):
    texts = ["b a <|endoftext|>x", "ring \x07 a\x07 bell"]
    assert encode(pa.array(texts)).to_pylist() == list(map(ids_of, texts))


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="word by word"):
        make_batch_encoder(spark, tokenizer_file("byte_bpe_50k.json"), by_word=True)


def test_sample_round_trip(spark, ids_of):
    expected, start = [], 0
    for doc_id, text in sorted(load_sample_texts().items()):
        ids = np.array([*ids_of(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert_same_rows(run_on_sample(spark, jobs.token_files_round_trip), expected)


def test_edge_case_rows_across_multiple_files(
    spark, tmp_path, encode, ids_of, unmerged_shuffles
):
    rows = [
        (-(2**40), None),
        (0, ""),
        (1, "twice"),
        (1, "twice"),
        (2, "long text " * 300_000),
    ]
    rows += [(doc_id, generate_text(doc_id, doc_id)) for doc_id in range(3, 90)] + [
        (None, "last")
    ]
    folder = tmp_path / "with space"
    write_token_files(
        documents(spark, rows[::-1]), str(folder), encode, 2, tokens_per_file=500
    )
    # Simulate a partial file left by a task attempt whose executor was lost.
    (folder / "tokens-000000-0000-lost.pfor").write_bytes(b"half a file")

    ids = [[*ids_of(text), 2] for _, text in rows]
    expected = list(
        zip([doc_id for doc_id, _ in rows], accumulate(map(len, ids), initial=0), ids)
    )
    assert read_token_files(spark, str(folder)).orderBy("start").collect() == expected
    assert list(folder.glob("tokens-000000-0001-*"))
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), str(folder), encode, 2)


def test_reads_arbitrary_ranges_using_block_index(spark, tmp_path, encode, ids_of):
    text = generate_text(500, "range")
    write_token_files(documents(spark, [(1, text)]), str(tmp_path), encode, 2)
    [path] = tmp_path.glob("*.pfor")
    token_file = TokenFile(pa.memory_map(str(path)))
    for start, end in [
        (0, 1),
        (127, 129),
        (256, 384),
        (300, 300),
        (384, 384),
        (700, 1_200),
    ]:
        assert token_file.ids(start, end).tolist() == ids_of(text)[start:end]
    with pytest.raises(ValueError, match="complete"):
        TokenFile(pa.BufferReader(path.read_bytes()[:-1]))


def test_empty_table(spark, tmp_path, encode):
    write_token_files(documents(spark, []), str(tmp_path), encode, 2)
    assert read_token_files(spark, str(tmp_path)).collect() == []
