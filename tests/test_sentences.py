import random

import pytest

from embedmill.functions.sentences import has_sentence, sentences
from embedmill.operators.features import split_sentences
from tests import brute_force
from tests.compare import collect_rows

BOLD_A = "\N{MATHEMATICAL BOLD CAPITAL A}"
CASES = {
    "The cat plays.  It runs!": ["The cat plays.", "It runs!"],
    "Dr. Lee met J. K. Ray. They left.": ["Dr. Lee met J. K. Ray.", "They left."],
    "The U.S. Army came. 12 stayed.": ["The U.S. Army came.", "12 stayed."],
    "See No. 5 now. No. Never.": ["See No. 5 now.", "No.", "Never."],
    '"Go." Then wait... (Why?) Él vino.': [
        '"Go."',
        "Then wait...",
        "(Why?)",
        "Él vino.",
    ],
    "It costs 3.5 units. then more": ["It costs 3.5 units. then more"],
    "Really? 5 more. (6 even.)": ["Really? 5 more.", "(6 even.)"],
    "(Ask the Dr.) He knows.": ["(Ask the Dr.)", "He knows."],
    f"By {BOLD_A}. Lee and {BOLD_A}Dr. Ray": [
        f"By {BOLD_A}. Lee and {BOLD_A}Dr.",
        "Ray",
    ],
    "one\n\n\ttwo \r": ["one", "two"],
    "   ": [],
    None: [],
}


def split(spark, texts, **kwargs):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(collect_rows(df.select("text", sentences("text", **kwargs))))


def test_known_cases(spark):
    assert split(spark, CASES) == CASES


def test_splitting_matches_brute_force_on_random_texts(spark):
    fragments = [
        *". . . ? ! \" ' ) ( ” « ¿ A b 7 É ǅ 中 No Art Mr Mrs e.g vs".split(),
        BOLD_A,
    ]
    fragments += [" "] * 6 + [". "] * 4 + ["\n", "\t", "\r", "\N{NO-BREAK SPACE}"]
    rng = random.Random(1)
    texts = {
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    }
    assert split(spark, texts) == {text: brute_force.sentences(text) for text in texts}


def test_abbreviations_are_configurable(spark):
    text = "Capt. Ray met Dr. Lee at No. 5 today."
    actual = split(spark, [text], prefixes=["Capt"], numeric_prefixes=[])
    assert actual[text] == ["Capt. Ray met Dr.", "Lee at No.", "5 today."]


def test_has_sentence_agrees_with_splitting(spark):
    df = spark.createDataFrame(
        [(text,) for text in [*CASES, "\t\r\n", "\f"]], "text string"
    )
    for sentence_list, contains_sentence in collect_rows(
        df.select(sentences("text"), has_sentence("text"))
    ):
        assert contains_sentence == bool(sentence_list)


def test_split_sentences_adds_index_and_preserves_other_columns(spark):
    documents_df = spark.createDataFrame(
        [(1, "One. Two."), (2, None)], "doc_id long, summary string"
    )
    assert collect_rows(split_sentences(documents_df)) == [
        (1, 0, "One."),
        (1, 1, "Two."),
    ]


def test_rejects_non_string_column(spark):
    with pytest.raises(TypeError, match="must be text"):
        split_sentences(spark.range(1), "id")


def test_handles_very_long_sentences_and_whitespace_runs(spark):
    long_sentence = "a. b? " * 200_000 + "end"
    actual = split(spark, [long_sentence, "x" + "\t" * 500_000 + "\ny" + ")" * 500_000])
    assert [list(map(len, sentence_list)) for sentence_list in actual.values()] == [
        [len(long_sentence)],
        [1, 500_001],
    ]
