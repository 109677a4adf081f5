"""Check reports against hand-computed results on a small corpus."""

from dataclasses import replace

import numpy as np
import pytest

from embedmill.functions.sentences import Abbreviations
from embedmill.operators.embedding import embed_documents
from embedmill.queries.exports import export_with_abbreviations
from embedmill.reports import lengths
from embedmill.reports.cost import estimate_run_size
from embedmill.reports.lines import find_ambiguous_lines
from embedmill.reports.vocabulary import unknown_words, vocabulary_usage
from embedmill.sources.text import read_numbered_lines
from tests.compare import assert_same_rows, collect_rows

IT_RUNS_VECTOR = [0.2890625, -0.4296875, 0.859375, 0.140625]
CAT_PLAYS_VECTOR = [0.4453125, -0.1171875, -0.6796875, 0.765625]


@pytest.fixture(scope="module")
def records(spark):
    """Return four records with per-sentence token counts of [5, 4], [4], [3] and []."""
    rows = [
        ("a", "The cat plays. It runs!"),
        ("a", "It runs!"),
        ("b", f"Dog dog {'a' * 101}"),
        ("b", " "),
    ]
    return spark.createDataFrame(rows, ["label", "summary"])


def test_label_profile(records, vocabulary):
    expected = [("a", 2, 0.5, 0, 3, 13, 0, 2, 5), ("b", 2, 0.5, 1, 1, 3, 3, 1, 3)]
    assert_same_rows(lengths.label_profile(records, vocabulary), expected)


def test_length_histogram(records, vocabulary):
    expected = [(3, 1, 1 / 4, 3 / 16), (4, 2, 3 / 4, 11 / 16), (5, 1, 1.0, 1.0)]
    assert_same_rows(lengths.sentence_length_histogram(records, vocabulary), expected)


def test_length_quantiles(records, vocabulary):
    expected = [("a", 250, 3, 4), ("a", 750, 3, 5), ("b", 250, 1, 3), ("b", 750, 1, 3)]
    expected += [(None, 250, 4, 3), (None, 750, 4, 4)]
    assert_same_rows(
        lengths.sentence_length_quantiles(records, vocabulary, [250, 750]), expected
    )


def test_truncation_loss(records, vocabulary):
    expected = [("a", 5, 2, 3, 13, 2, 3, 4), ("a", 6, 2, 3, 13, 1, 1, 1)]
    expected += [("b", 5, 2, 1, 3, 0, 0, 0), ("b", 6, 2, 1, 3, 0, 0, 0)]
    assert_same_rows(lengths.truncation_loss(records, vocabulary, [5, 6]), expected)


def test_truncation_drift(records, config):
    length_config = replace(
        config,
        width=2,
        encoder=lambda ids, mask, _: np.c_[mask.sum(axis=1), mask[:, 0]],
    )
    drift_df = lengths.truncation_drift(records, length_config, lower_limit=6).drop(
        "summary"
    )
    cosine = (6.5 * 6 + 1) / (43.25 * 37) ** 0.5
    assert_same_rows(
        drift_df, [("a", 1, 0.5, cosine), ("a", 0, 0.0, 1.0), ("b", 0, 0.0, 1.0)]
    )


def test_vocabulary_usage_and_unknown_words(records, vocabulary):
    usage_counts = {"[UNK]": (3, 1), "##s": (3, 2)} | dict.fromkeys(
        ["it", "run", "!"], (2, 2)
    )
    usage_counts |= dict.fromkeys(["the", "cat", "play", "."], (1, 1))
    expected = [
        (token_id, token, *usage_counts.get(token, (0, 0)))
        for token_id, token in enumerate(vocabulary.pieces)
    ]
    assert_same_rows(vocabulary_usage(records, vocabulary), expected)
    assert_same_rows(
        unknown_words(records, vocabulary),
        [("dog", "not_covered", 2, 1), ("a" * 101, "too_long", 1, 1)],
    )


def test_find_ambiguous_lines(spark):
    texts = [
        "a|b|c|d|e",
        "1|Title|war|Text",
        "2|Title|war|Te|xt",
        "war|Text",
        "none",
        "3|x|x|x|x",
    ]
    lines_df = spark.createDataFrame(
        [("f", *line) for line in enumerate(texts, 1)],
        ["file_name", "line_no", "line_text"],
    )
    expected = [
        ("f", 3, 5, "war", "Te", "Te", "xt"),
        ("f", 4, 2, None, None, "war", "Text"),
    ]
    assert_same_rows(find_ambiguous_lines(lines_df, "|"), expected)


def test_title_and_summary_are_embedded_separately(spark, config):
    films_df = spark.createDataFrame(
        [("It runs!", "The cat plays."), (None, "It runs!")], ["movie", "summary"]
    )
    embedded_df = embed_documents(films_df, config, ["movie", "summary"])
    assert [row[2:] for row in collect_rows(embedded_df)] == [
        (1, IT_RUNS_VECTOR, 1, CAT_PLAYS_VECTOR),
        (0, None, 1, IT_RUNS_VECTOR),
    ]


def test_sentence_counts_are_consistent_with_custom_abbreviations(
    spark, tmp_path, config, vocabulary
):
    text = "Capt. Cat plays Nr. 7. It runs!"
    abbreviations = Abbreviations().plus(["Capt"], ["Nr"])
    (tmp_path / "a.txt").write_text(f"header\nwar ::: {text}\nwar ::: {text}\n")
    length_config = replace(
        config, width=1, encoder=lambda ids, mask, _: mask.sum(axis=1, keepdims=True)
    )
    exported_df = export_with_abbreviations(
        spark, str(tmp_path), length_config, abbreviations
    )
    assert collect_rows(exported_df) == [(text, "war", [8.5], [9, 4], 4)] * 2
    assert_same_rows(
        lengths.sentence_length_histogram(
            exported_df, vocabulary, abbreviations
        ).select("n_tokens"),
        [(4,), (9,)],
    )
    assert lengths.sentence_length_quantiles(
        exported_df, vocabulary, [900], abbreviations
    ).first()[2:] == (4, 9)
    assert (
        lengths.truncation_loss(exported_df, vocabulary, [512], abbreviations)
        .first()
        .n_sentences
        == 4
    )
    lines_df = read_numbered_lines(spark, str(tmp_path)).rows
    assert (
        estimate_run_size(lines_df, vocabulary, abbreviations=abbreviations)
        .first()
        .est_sentences
        == 4
    )
