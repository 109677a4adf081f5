from math import inf, nan

import numpy as np
import pytest

from embedmill.functions.vectors import is_complete, is_finite
from embedmill.operators.pooling import (
    compute_centroids,
    mean_pool,
    pool_sentence_vectors,
    find_rejected_vectors,
)
from embedmill.reports.vectors import dimension_stats, validate_sentence_vectors
from tests.compare import assert_same_rows, plan_nodes, collect_rows

VECTOR_LOG_SCHEMA = "doc_id long, sent_idx int, pooled_output array<float>"


@pytest.fixture
def log(spark):
    rows = [
        (1, 0, [1.0, 2.0]),
        (1, 0, [1.0, 2.0]),
        (1, 3, [3.0, nan]),
        (1, 4, [9.0]),
        (2, 0, None),
        (2, -1, [None, 1.0]),
        (3, 0, [1.0, 1.0]),
        (3, 1, [1.0, 1.0]),
        (4, 0, [inf, 0.0]),
    ]
    return spark.createDataFrame(rows, VECTOR_LOG_SCHEMA)


@pytest.mark.parametrize("width", [3, 64, 150])
def test_mean_pool_averages_groups_at_any_width(spark, width):
    vectors = np.arange(13.0 * width).reshape(13, width)
    groups = np.repeat(range(5), [2, 5, 1, 4, 1])
    rows = [*zip(groups.tolist(), vectors.tolist()), (0, None), (None, [1.0])]
    pooled_df = mean_pool(
        spark.createDataFrame(rows, "g int, v array<float>"), ["g"], "v", width
    )
    expected = [
        (g, sum(groups == g).item(), vectors[groups == g].mean(0).tolist())
        for g in range(5)
    ]
    assert not any(
        "Python" in node or "Arrow" in node for node in plan_nodes(pooled_df)
    )
    assert_same_rows(pooled_df, [*expected, (None, 0, None)])


def test_pooling_deduplicates_and_propagates_non_finite_values_per_dimension(log):
    expected = [
        (1, 2, [2.0, nan]),
        (2, 0, None),
        (3, 2, [1.0, 1.0]),
        (4, 1, [inf, 0.0]),
    ]
    assert_same_rows(pool_sentence_vectors(log, 2), expected)


def test_pooling_is_exact_for_long_document_with_many_duplicates(spark):
    log_df = spark.range(30_000, numPartitions=5).selectExpr(
        "7L AS doc_id",
        "int(if(id < 10000, 0, id % 1000) - 300) AS sent_idx",
        "array(float(sent_idx), float('nan')) AS pooled_output",
    )
    assert_same_rows(pool_sentence_vectors(log_df, 2), [(7, 1000, [199.5, nan])])


def test_pooling_deduplicates_conflicting_vectors_for_same_sentence(spark):
    log_df = spark.createDataFrame(
        [(1, 0, [1.5]), (1, 1, [3.0]), (1, 0, [1.0])], VECTOR_LOG_SCHEMA
    )
    assert collect_rows(pool_sentence_vectors(log_df, 1)) == [(1, 2, [2.0])]


def test_rejected_vectors_include_reason(spark, log):
    rejected_df = find_rejected_vectors(
        log, 2, spark.createDataFrame([(1,), (4,)], "doc_id long")
    )
    assert_same_rows(
        rejected_df.drop("pooled_output"),
        [(1, 4, "unusable"), (2, 0, "unusable"), (2, -1, "unusable")]
        + [(3, 0, "unknown_document"), (3, 1, "unknown_document")],
    )


def test_validation_counts_each_error_type(spark, log):
    known_docs_df = spark.createDataFrame([(1,), (3,), (4,)], "doc_id long")
    assert_same_rows(
        validate_sentence_vectors(log, known_docs_df, 2),
        [
            (1, 3, 1, 2, 1, 1, True, False),
            (2, 2, 0, 0, 2, 0, False, False),
            (3, 2, 0, 0, 0, 0, True, True),
            (4, 1, 0, 0, 0, 1, True, False),
        ],
    )


def test_vector_checks_never_return_null(spark):
    vectors = [
        [0.0, 1.0],
        [nan, 1.0],
        [-inf, 1.0],
        [inf, 1.0],
        [None, nan],
        [None, None],
        [1.0],
        [],
        None,
    ]
    df = spark.createDataFrame([(vector,) for vector in vectors], "v array<float>")
    actual = collect_rows(df.select(is_complete("v", 2), is_finite("v", 2)))
    assert actual == [(True, True)] + [(True, False)] * 3 + [(False, False)] * 5


def test_centroids_use_only_finite_vectors(log):
    assert_same_rows(
        compute_centroids(log, "sent_idx", "pooled_output", 2).filter(
            "sent_idx IN (0, 3)"
        ),
        [(0, 3, 2, [1.0, 5 / 3], 2 / 9), (3, 0, 1, None, None)],
    )


def test_dimension_without_finite_values_has_null_statistics(spark):
    df = spark.createDataFrame(
        [([1.0, nan],), ([3.0, None],), ([5.0],)], "v array<float>"
    )
    expected = [(0, 2, 0, 2.0, 1.0, 1.0, 3.0), (1, 0, 2, None, None, None, None)]
    assert_same_rows(dimension_stats(df, "v", 2), expected)
