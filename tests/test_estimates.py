import pytest
from pyspark.sql import functions as F

from embedmill.reports.cost import estimate_run_size
from embedmill.reports.vocabulary import approx_distinct_words
from tests.compare import collect_rows


def make_corpus_df(spark, count, summary_expr):
    return spark.range(1, count + 1).select(
        F.lit("a.txt").alias("file_name"),
        F.col("id").alias("line_no"),
        F.concat(F.lit("drama ::: "), F.expr(summary_expr)).alias("line_text"),
    )


@pytest.mark.parametrize("sample_lines", [1, 500])
def test_run_size_estimate_is_accurate_with_skewed_summary_lengths(
    spark, vocabulary, sample_lines
):
    lines_df = make_corpus_df(
        spark,
        40_001,
        "if(id % 5000 = 0, repeat('It runs! ', 8000), repeat('cat ', id % 20))",
    )
    [row] = estimate_run_size(lines_df, vocabulary, sample_lines=sample_lines).collect()
    short_word_counts = [line_no % 20 for line_no in range(2, 40_002) if line_no % 20]
    assert row[:4] == (40_001, 801, 40_000, 8 * 8000 * 9 + 4 * sum(short_word_counts))
    assert row.est_sentences == pytest.approx(
        8 * 8000 + len(short_word_counts), rel=0.05
    )
    assert row.est_slots == pytest.approx(
        8 * 8000 * 6 + sum(short_word_counts) + 2 * len(short_word_counts), rel=0.05
    )


def test_run_size_estimate_counts_single_sentence_among_blank_summaries(
    spark, vocabulary
):
    lines_df = make_corpus_df(spark, 5000, "if(id = 77, 'It', repeat(' ', 200))")
    [row] = estimate_run_size(lines_df, vocabulary, sample_lines=10).collect()
    assert (row.est_sentences, row.est_slots) == (1, 3)


@pytest.mark.parametrize("count", [0, 1])
def test_run_size_estimate_without_records(spark, vocabulary, count):
    assert collect_rows(
        estimate_run_size(make_corpus_df(spark, count, "'x'"), vocabulary)
    ) == [(count, 1, 0, 0, 0, 0)]


def test_approx_distinct_words_beyond_sketch_exact_range(spark, vocabulary):
    records_df = spark.range(200_000).selectExpr(
        "if(id = 0, 'listed', 'many') AS file_name",
        "if(id = 0, 'The cat', 'the W' || id) AS summary",
    )
    counts_by_file = {
        name: counts
        for name, *counts in collect_rows(approx_distinct_words(records_df, vocabulary))
    }
    assert counts_by_file["listed"] == [2, 2, 0]
    assert counts_by_file[None] == [
        400_000,
        pytest.approx(200_001, rel=0.05),
        pytest.approx(199_999, rel=0.05),
    ]
    assert approx_distinct_words(records_df.filter("id < 0"), vocabulary).count() == 0
