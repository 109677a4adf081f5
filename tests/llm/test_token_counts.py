import json
import os
from dataclasses import replace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from embedmill.llm import queries
from embedmill.llm.token_counts import (
    DEFAULT_TOKENIZER_FILE,
    PairMerger,
    TokenCounter,
    count_tokens,
)
from tests.compare import assert_same_rows, plan_nodes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    read_texts,
)

SPECIAL = "<|endoftext|>"
FRAGMENTS = [
    *"a Z the ll s re 7 ' . é 中 😀 < |>".split(),
    *" \n\t\x1c\x85\xa0",
    "  ",
    SPECIAL,
]
# Unicode whitespace, plus a recently added letter that regex engines classify differently.
FRAGMENTS += map(chr, [0x2028, 0x3000, 0x88F])


def tokenizer_file(name=DEFAULT_TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file())


@pytest.fixture(scope="module")
def counter(spark):
    return TokenCounter.load()


def expected_rows(tokenizer, docs, limit=1024):
    counts = [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for _, text in docs
    ]
    return [
        (doc_id, len((text or "").encode()), count, count > limit)
        for (doc_id, text), count in zip(docs, counts)
    ]


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    a, b, c = b"abc"
    assert PairMerger([[b, c, 256], [a, b, 257], [257, c, 258]]).count(b"abc") == 2
    assert PairMerger([[a, b, 256], [b, c, 257], [256, c, 258]]).count(b"abc") == 1
    assert PairMerger([[a, a, 256], [256, a, 257]]).count(b"aaa") == 1
    assert PairMerger([[a, a, 256], [a, 256, 257]]).count(b"aaa") == 2
    assert PairMerger([]).count(b"") == 0


@settings(max_examples=500, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=12).map(
            "".join
        ),
        max_size=4,
    )
)
def test_counts_match_reference_tokenizer(counter, library, texts):
    actual = counter.count(pa.array(["before", *texts], pa.string())[1:])
    assert actual.tolist() == [
        len(library.encode(text, add_special_tokens=False)) for text in texts
    ]


def test_handles_edge_case_rows_and_long_texts(spark, counter, library):
    long_texts = [
        generate_prose(1, 100_000),
        "a" * 200_001,
        " " * 100_000 + "x",
        "的一是，" * 30_000,
        SPECIAL * 3,
    ]
    texts = [*EDGE_CASE_TEXTS, *long_texts, "one two three", "one two three", "a b c d"]
    ids = [*range(11), 11, 11, None]
    result_df = count_tokens(make_documents_df(spark, texts, ids), counter, limit=3)
    assert_same_rows(result_df, expected_rows(library, list(zip(ids, texts)), limit=3))
    assert count_tokens(make_documents_df(spark, []), counter).count() == 0


def test_special_tokens_count_as_plain_text_when_disabled(counter):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokenizer.encode_special_tokens = True
    assert replace(counter, special_strings=()).count(pa.array([SPECIAL])).tolist() == [
        len(tokenizer.encode(SPECIAL))
    ]


def test_load_accepts_legacy_merges_and_rejects_non_byte_level_bpe(counter, tmp_path):
    with open(tokenizer_file(), encoding="utf-8") as file:
        config = json.load(file)
    config["model"]["merges"] = [" ".join(merge) for merge in config["model"]["merges"]]
    (tmp_path / "older.json").write_text(json.dumps(config))
    assert TokenCounter.load(str(tmp_path / "older.json")) == counter
    with pytest.raises(ValueError, match="not a plain byte-level"):
        TokenCounter.load(tokenizer_file("word_bpe_49k.json"))


def test_counts_match_reference_on_corpus_without_shuffle(spark, corpus_dir, library):
    result_df = queries.count_document_tokens(spark, corpus_dir)
    assert "Exchange" not in plan_nodes(result_df)
    assert_same_rows(
        result_df, expected_rows(library, list(read_texts(corpus_dir).items()))
    )
