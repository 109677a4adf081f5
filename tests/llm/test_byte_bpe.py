import base64
import hashlib
import os
from dataclasses import replace

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from embedmill.llm import queries
from embedmill.llm.byte_bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode_tokens,
    encode_documents,
    split_at_safe_boundaries,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    read_texts,
)

FRAGMENTS = [
    *"ab1 \n\t'.中。é😀\x1c\x85\xa0 ​",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.load()


@pytest.fixture(scope="module")
def encode_whole(codec):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, codec.rank_file.splitlines())
    }
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(max_examples=500, deadline=None, derandomize=True)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), st.integers(1, 5)
)
def test_chunking_preserves_pretokens_and_token_ids(
    codec, encode_whole, text, chunk_chars
):
    pretokens = [
        pretoken
        for chunk in split_at_safe_boundaries(text, chunk_chars)
        for pretoken in regex.findall(SPLIT_PATTERN, chunk)
    ]
    assert pretokens == regex.findall(SPLIT_PATTERN, text)
    assert replace(codec, chunk_chars=chunk_chars).encode(
        pa.array([text])
    ).to_pylist() == [encode_whole(text)]


def test_edge_case_and_long_texts_round_trip(spark, codec):
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        generate_prose(1, 100_000),
        "中文。" * 40_000,
        "x" * 200_000,
        f"a{' ' * 1_500_000}b",
    ]
    ids = [None, 1, 2, 3, 4, 5, 3, 7, 8, 9, 10]
    reference_tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    expected = [
        (doc_id, reference_tokenizer.encode(text or "").ids, (text or "").encode())
        for doc_id, text in zip(ids, texts)
    ]
    assert_same_rows(
        encode_documents(make_documents_df(spark, texts, ids), codec, round_trip=True),
        expected,
    )
    assert encode_documents(make_documents_df(spark, []), codec).count() == 0


def test_decode_returns_raw_bytes(spark, codec, encode_whole):
    first, *rest = encode_whole("😀")
    tokens_df = spark.createDataFrame(
        [([first],), ([None, *rest],), (None,), ([],)], "ids array<int>"
    )
    head, tail, *empty_results = (
        row[0] for row in collect_rows(tokens_df.select(decode_tokens("ids", codec)))
    )
    assert (
        head and tail and head + tail == "😀".encode() and empty_results == [b"", b""]
    )


def test_matches_tiktoken_on_sample_corpus(spark, corpus_dir, encode_whole):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    texts = {doc_id: text or "" for doc_id, text in read_texts(corpus_dir).items()}
    token_ids = {doc_id: encode_whole(text) for doc_id, text in texts.items()}
    expected = [
        (
            doc_id,
            len(token_ids[doc_id]),
            digest(" ".join(map(str, token_ids[doc_id]))),
            digest(texts[doc_id]),
        )
        for doc_id in texts
    ]
    assert_same_rows(queries.encode_and_decode(spark, corpus_dir), expected)
