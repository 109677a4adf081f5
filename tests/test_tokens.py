import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from embedmill.models import Vocabulary, wordpiece
from embedmill.operators.features import document_features, tokenize
from tests.compare import collect_rows

LETTERS = Vocabulary(
    tuple(
        "a [SEP] [PAD] b ab ##a ##b ##ab [UNK] σ ##σ i ##i [CLS] 中 . [ ] # $ — ß".split()
    )
)
CASED_PIECES = "A B ##A ##B á ##á Å Σ ς İ 각 ##\N{COMBINING ACUTE ACCENT}".split()
# Mixed case, accents, final sigma, symbols, CJK ideographs, Hangul, and non-printing and whitespace characters.
ALPHABET = "aAbBáÅΣσςİß.[]#$€—中丁각😀  \t\n\r\f\0" + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0xAD,
            0x301,
            0x200B,
            0x2028,
            0x3000,
            0xE000,
            0xF900,
            0xFFFD,
            0x20000,
        ],
    )
)


def build_reference_tokenizer(vocabulary: Vocabulary) -> Tokenizer:
    piece_to_id = {piece: token_id for token_id, piece in enumerate(vocabulary.pieces)}
    tokenizer = Tokenizer(models.WordPiece(piece_to_id, unk_token="[UNK]"))
    tokenizer.normalizer = normalizers.BertNormalizer(lowercase=vocabulary.lower_case)
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    return tokenizer


def assert_tokens_match_reference(vocabulary: Vocabulary, texts: list[str]) -> None:
    expected = build_reference_tokenizer(vocabulary).encode_batch(texts)
    tokenizer = wordpiece.tokenizer_for(vocabulary)
    text_array = pa.array(texts, pa.string())
    token_ids = tokenizer.token_ids(text_array)
    assert token_ids.to_pylist() == [encoding.ids for encoding in expected]
    assert tokenizer.word_ids(token_ids).to_pylist() == [
        encoding.word_ids for encoding in expected
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text(ALPHABET, max_size=20), max_size=10))
def test_unicode_edge_cases_match_reference_tokenizer(texts):
    assert_tokens_match_reference(LETTERS, texts)
    assert_tokens_match_reference(
        Vocabulary((*LETTERS.pieces, *CASED_PIECES), lower_case=False), texts
    )


def test_cased_vocabulary_is_rejected_when_lowercasing():
    with pytest.raises(ValueError, match="is cased"):
        Vocabulary((*LETTERS.pieces, *CASED_PIECES))


def test_film_summary_tokens_match_reference_tokenizer(data_dir):
    summaries = pq.read_table(f"{data_dir}/film_summaries.parquet")[
        "summary"
    ].drop_null()
    assert_tokens_match_reference(
        Vocabulary.load(f"{data_dir}/wordpiece_vocab.parquet"), summaries.to_pylist()
    )


def test_long_words_and_literal_special_tokens():
    assert_tokens_match_reference(LETTERS, ["a" * 100, "a" * 101, "[SEP] ##a"])
    unknown_words = wordpiece.tokenizer_for(LETTERS).unknown_words(
        pa.array(["ab Zé. z", None, "A" * 101])
    )
    assert unknown_words.to_pylist() == [["ze", "z"], [], ["a" * 101]]


def test_normalized_words_handles_sliced_array():
    texts = pa.array(["left out", "Café,  中文", None, " ", "IT\truns"])[1:]
    expected = [["cafe", ",", "中", "文"], [], [], ["it", "runs"]]
    assert wordpiece.normalized_words(texts).to_pylist() == expected


def test_tokenize_adds_token_ids_word_ids_and_token_counts(spark, vocabulary):
    texts = ["The cat plays.", "Café playing", "dog", "\N{ZERO WIDTH SPACE}", None]
    sentences_df = spark.createDataFrame([(text,) for text in texts], "sentence string")
    assert [row[1:] for row in collect_rows(tokenize(sentences_df, vocabulary))] == [
        ([6, 7, 8, 9, 4], [0, 1, 2, 2, 3], 5),
        ([11, 8, 10], [0, 1, 1], 3),
        ([1], [0], 1),
        ([], [], 0),
        ([], [], 0),
    ]


def test_document_features_keep_one_row_per_document(spark, vocabulary):
    rows = [("drama", "The cat plays. It runs!"), (None, None), ("", "\N{SOFT HYPHEN}")]
    documents_df = spark.createDataFrame(rows, "genre string, summary string")
    assert collect_rows(document_features(documents_df, vocabulary)) == [
        (
            "The cat plays. It runs!",
            [[6, 7, 8, 9, 4], [12, 13, 9, 5]],
            [5, 4],
            2,
            "drama",
        ),
        (None, [], [], 0, None),
        ("\N{SOFT HYPHEN}", [[]], [0], 1, ""),
    ]


def test_vocabulary_loads_from_text_file(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("\r\n".join(LETTERS.pieces) + "\n")
    loaded = Vocabulary.load(tmp_path / "vocab.txt")
    assert loaded == LETTERS
    assert (loaded.sep_id, loaded.pad_id, loaded.unk_id, loaded.cls_id) == (1, 2, 8, 13)


def test_invalid_vocabularies_are_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match=r"lacks \[CLS\], \[SEP\]"):
        Vocabulary(("[PAD]", "[UNK]"))
    pq.write_table(
        pa.table({"piece": ["[PAD]", "[UNK]"], "piece_no": [0, 2]}), tmp_path / "gaps"
    )
    with pytest.raises(ValueError, match="without gaps"):
        Vocabulary.load(tmp_path / "gaps")
