import os
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from buzzloom.llm import arrays, bpe
from buzzloom.llm.bpe import BytePairCodec, tokenize_documents
from buzzloom.llm.bpe_merges import MergeTable, build_merge_tables
from buzzloom.llm.queries import bpe_round_trip
from tests.llm.corpora import edge_case_rows, generate_text

EDGE_CASE_FRAGMENTS = [
    "'",
    "s",
    "re",
    "ll",
    "d",
    "T",
    " ",
    "  ",
    "\n",
    " ",
    "　",
    "\x1c",
    "1",
    "²",
    "é",
    "!",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.one_of(st.sampled_from(EDGE_CASE_FRAGMENTS), st.text(max_size=3)), max_size=14
).map("".join)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec(spark)


@pytest.fixture(scope="module")
def encoder(codec):
    return bpe._BatchEncoder(*codec._encoding.value)


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=8))
def test_token_ids_match_reference_tokenizer(encoder, library, texts):
    token_ids = encoder.encode(arrays.pack_texts(pa.array(texts))).to_pylist()
    assert token_ids == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_unicode_splitting_matches_reference_tokenizer(encoder, library):
    code_points = [
        cp
        for cp in (*range(0x3100), *range(0x3100, 0x33500, 13))
        if not 0xD800 <= cp < 0xE000
    ]
    text = "".join(
        f"a{character}'s 1{character}" for character in map(chr, code_points)
    )
    assert (
        encoder.encode(arrays.pack_texts(pa.array([text])))[0].as_py()
        == library.encode(text).ids
    )


def test_pair_compatibility_check_rejects_only_incorrect_proposals():
    tables, symbol_bytes = build_merge_tables(
        [(b"b", b"c"), (b"a", b"b"), (b"ab", b"c"), (b"a", b"a")]
    )
    merges = MergeTable(tables)
    words = arrays.pack_texts(pa.array(["abc", "abd", "aaa"]))
    proposed = [symbol for symbol in merges.propose(words) if symbol >= 0]
    assert [symbol_bytes[symbol] for symbol in proposed] == [
        b"ab",
        b"c",
        b"ab",
        b"d",
        b"aa",
        b"a",
    ]
    assert merges.compatible(
        np.array(proposed[::2]), np.array(proposed[1::2])
    ).tolist() == [False, True, True]
    assert [symbol_bytes[symbol] for symbol in merges.encode(words)[0]] == [
        b"a",
        b"bc",
        b"ab",
        b"d",
        b"aa",
        b"a",
    ]


def test_round_trip_job_matches_reference_tokenizer(
    spark, sample_dir, sample_rows, library
):
    expected = set()
    for doc_id, text, *_ in sample_rows:
        ids = library.encode(text, add_special_tokens=False).ids
        hash_inputs = (
            ",".join(map(str, ids)),
            library.decode(ids, skip_special_tokens=False),
        )
        expected.add(
            (
                doc_id,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert set(map(tuple, bpe_round_trip(spark, sample_dir).collect())) == expected


def test_edge_case_rows_round_trip(apply, codec, library):
    def round_trip(docs):
        return tokenize_documents(docs, codec).withColumn(
            "decoded", codec.decode("token_ids")
        )

    long_word_row = (9, "".join(generate_text(9, 20_000).split()), "en", "web")
    for row in apply(
        round_trip,
        [*edge_case_rows(), long_word_row],
        replaced=["token_ids", "n_tokens"],
    ):
        assert (
            row["token_ids"]
            == library.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert (row["decoded"], row["n_tokens"]) == (
            row["text"] or "",
            len(row["token_ids"]),
        )


def test_decoding_invalid_ids_matches_reference_tokenizer(spark, codec, library):
    rows = [[8582], [64, 99_999, 50256], [8582, 8582, 64], []]
    df = spark.createDataFrame(
        [(ids,) for ids in (*rows, None, [None, -1, 64])], "ids ARRAY<INT>"
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in rows]
    assert [row[0] for row in df.select(codec.decode("ids")).collect()] == [
        *expected,
        "",
        "a",
    ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(spark, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_handles_empty_input(apply, codec):
    apply(lambda docs: tokenize_documents(docs, codec), [])
