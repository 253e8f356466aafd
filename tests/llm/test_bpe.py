import hashlib
import random
import struct
import sys
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from sparkworks.llm import queries
from sparkworks.llm.arrays import hash_strings
from sparkworks.llm.bpe import Encoder, decode, encode
from sparkworks.llm.perfect_hash import PerfectHash
from sparkworks.llm.vocabulary import SPLIT_PATTERN, read_vocabulary
from sparkworks.plans.sizing import small_table
from tests.llm.support import documents, generate_text, with_clashing_columns
from tests.support import assert_rows, get_executed_plan


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("expected", **options).encode_ordinary


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary, SPLIT_PATTERN)


def test_query_matches_tiktoken(spark, data_dir, sample_texts, expected_ids):
    expected = []
    for doc_id, text in sample_texts.items():
        ids = expected_ids(text)
        payloads = [struct.pack(f"<{len(ids)}I", *ids), text.encode()]
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(raw).hexdigest() for raw in payloads))
        )
    result_df = queries.token_round_trip(spark, data_dir)
    assert_rows(result_df, expected)
    assert "Exchange" not in get_executed_plan(result_df)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.text("aab e'stl1 \n\t\x1c\x85\xa0.é"), max_size=4))
def test_encoding_matches_tiktoken_for_arbitrary_text(encoder, expected_ids, texts):
    assert [ids.tolist() for ids in encoder.encode(texts).lists()] == list(
        map(expected_ids, texts)
    )


def test_merges_match_tiktoken_across_word_lengths(encoder, expected_ids):
    rng = random.Random(0)
    alphabets = ["a", "ab", "the rn", "=-", "é한"] * 40
    texts = [
        "".join(rng.choices(chars, k=length))
        for length in range(70)
        for chars in alphabets
    ]
    assert [ids.tolist() for ids in encoder.encode(texts).lists()] == list(
        map(expected_ids, texts)
    )


def test_pretokenisation_matches_tiktoken_for_all_assigned_characters(
    encoder, expected_ids
):
    """Whether "'s" stays one token shows whether the character before it is a letter or digit."""
    characters = map(chr, range(sys.maxunicode + 1))
    text = "".join(
        f"{c}'s" for c in characters if unicodedata.category(c) not in ("Cn", "Cs")
    )
    assert np.array_equal(encoder.encode([text]).values, expected_ids(text))


def test_edge_case_rows_round_trip(spark, vocabulary, expected_ids):
    texts = [
        None,
        "",
        " ",
        "<|endoftext|>",
        "\0🌾한글",
        "ab" * 20_000,
        generate_text(1, 100_000),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    encoded_df = encode(with_clashing_columns(documents(spark, rows)), vocabulary)
    result_df = encoded_df.withColumn("decoded", decode("token_ids", vocabulary))
    assert_rows(
        result_df,
        [(i, expected_ids(text or ""), (text or "").encode()) for i, text in rows],
    )


def test_empty_input(spark, vocabulary):
    encoded_df = encode(documents(spark, []), vocabulary)
    assert encoded_df.select(decode("token_ids", vocabulary)).collect() == []


def test_decode_preserves_nulls_and_rejects_unknown_ids(spark):
    ids_df = small_table(spark, [([1, 0],), (None,), ([],)], "ids array<int>").coalesce(
        1
    )
    assert_rows(
        ids_df.select(decode("ids", [b"a", b"\xff"])), [(b"\xffa",), (None,), (b"",)]
    )
    with pytest.raises(PythonException, match="out of bounds"):
        ids_df.select(decode("ids", [b"a"])).collect()


@pytest.mark.parametrize("size", [1, 2, 7, None])
def test_hash_is_minimal_perfect_and_detects_unknown_keys(vocabulary, size):
    keys = vocabulary[:size]
    hash_table = PerfectHash(keys)
    key_array = pa.array(keys, pa.binary())
    assert sorted(hash_table.slots(hash_strings(key_array))) == list(range(len(keys)))
    assert hash_table.find(key_array).tolist() == list(range(len(keys)))
    assert set(hash_table.find(pa.array([key + b"\xff\xfe" for key in keys]))) == {-1}


def test_rejects_vocabulary_missing_single_byte_tokens(tmp_path):
    (tmp_path / "short").write_text("YQ== 0\nYg== 1\n")
    with pytest.raises(ValueError, match="single byte"):
        read_vocabulary(str(tmp_path / "short"))
