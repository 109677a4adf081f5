import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from embedmill.operators import numbering
from embedmill.operators.batching import batch_by_id_range, batch_by_length, pack_inputs
from embedmill.operators.numbering import add_group_positions
from embedmill.reports.cost import padding_cost
from embedmill.queries import text
from embedmill.queries.film_data import FilmData
from tests.compare import assert_same_rows, plan_nodes, collect_rows

SCHEMA = "doc_id long, sent_idx int, token_ids array<int>"


def iter_chunks(rows, sort_key, chunk_size):
    batches = defaultdict(list)
    for row in sorted(rows, key=sort_key):
        batches[row[0] // 1000].append(row)
    for batch_id, batch in batches.items():
        for start in range(0, len(batch), chunk_size):
            yield batch_id, start // chunk_size, batch[start : start + chunk_size]


def longest_first(row):
    return -len(row[2] or []), row[0], row[1]


@pytest.fixture(scope="module")
def skewed_rows():
    """Return sentence rows with one document big enough to trigger the large-group numbering path."""
    rng = random.Random(2)
    keys = [(5, sent_idx) for sent_idx in range(25_000)]
    keys += [
        (doc_id, sent_idx)
        for doc_id in range(-1500, 2500, 37)
        for sent_idx in range(0, 9, 2)
    ]
    return [(*key, rng.choice([None, [7] * rng.randrange(9)])) for key in keys]


def test_pack_inputs_adds_special_tokens_truncates_and_pads_per_chunk(
    spark, vocabulary
):
    rows = [
        (0, 0, [1]),
        (0, 1, [12, 13, 9, 5]),
        (1, 0, [11, 8, 10]),
        (1, 1, [6, 7, 8, 9, 4]),
        (2, 0, None),
    ]
    packed_df = pack_inputs(
        spark.createDataFrame(rows, SCHEMA), vocabulary, chunk_size=2, max_seq_len=6
    )
    assert plan_nodes(packed_df).count("Exchange") == 1
    assert_same_rows(
        packed_df,
        [
            (1, 1, 0, 0, [2, 6, 7, 8, 9, 3], [1] * 6, [0] * 6),
            (0, 1, 0, 0, [2, 12, 13, 9, 5, 3], [1] * 6, [0] * 6),
            (1, 0, 0, 1, [2, 11, 8, 10, 3], [1] * 5, [0] * 5),
            (0, 0, 0, 1, [2, 1, 3, 0, 0], [1, 1, 1, 0, 0], [0] * 5),
            (2, 0, 0, 2, [2, 3], [1, 1], [0, 0]),
        ],
    )


def test_chunking_matches_reference_on_skewed_input(spark, skewed_rows):
    expected = [
        (
            doc_id,
            sent_idx,
            len(token_ids or []),
            batch_id,
            chunk_id,
            len(chunk[0][2] or []),
        )
        for batch_id, chunk_id, chunk in iter_chunks(skewed_rows, longest_first, 50)
        for doc_id, sent_idx, token_ids in chunk
    ]
    batched_df = batch_by_length(
        spark.createDataFrame(skewed_rows, SCHEMA), batch_by_id_range()
    )
    assert "Union" in plan_nodes(batched_df)
    assert_same_rows(batched_df.drop("token_ids"), expected)


def test_padding_cost_matches_reference(spark, skewed_rows):
    expected = []
    for strategy in ("fixed", "per_chunk", "sorted"):
        sort_key = longest_first if strategy == "sorted" else lambda row: row[:2]
        for chunk_size in (1, 7, 200):
            seq_lengths = [
                [min(len(row[2] or []) + 2, 9) for row in chunk]
                for _, _, chunk in iter_chunks(skewed_rows, sort_key, chunk_size)
            ]
            n_unpadded = sum(map(sum, seq_lengths))
            n_total = sum(
                len(chunk) * (9 if strategy == "fixed" else max(chunk))
                for chunk in seq_lengths
            )
            expected.append(
                (
                    strategy,
                    chunk_size,
                    len(seq_lengths),
                    n_unpadded,
                    n_total,
                    (n_total - n_unpadded) / n_total,
                )
            )
    assert_same_rows(
        padding_cost(spark.createDataFrame(skewed_rows, SCHEMA), (1, 7, 200), 9),
        expected,
    )


def test_padding_cost_reports_all_configurations_for_empty_input(spark):
    costs = collect_rows(padding_cost(spark.createDataFrame([], SCHEMA)))
    assert [row[2:] for row in costs] == [(0, 0, 0, None)] * 9


def test_hashed_batches_are_bounded_with_sparse_ids(spark):
    sentences = spark.range(12_000).selectExpr(
        "id div 2 * 1000000 AS doc_id",
        "int(id % 2) AS sent_idx",
        "array(1) AS token_ids",
    )
    assignments = collect_rows(
        batch_by_length(sentences).select("doc_id", "batch_id").distinct()
    )
    batch_sizes = Counter(batch_id for _, batch_id in assignments)
    assert len(assignments) == 6000
    assert max(batch_sizes.values()) <= 1000 and len(batch_sizes) <= 6000 / 50


def test_id_ranges_are_exact_beyond_double_precision(spark):
    ids = [-1001, -1000, -1, 0, 999, 2**63 - 809, -(2**63)]
    df = spark.createDataFrame([(doc_id,) for doc_id in ids], "doc_id long")
    assert collect_rows(df.select(batch_by_id_range())) == [
        (doc_id // 1000,) for doc_id in ids
    ]


@pytest.mark.parametrize("max_window_rows", [4, 50, 10_000])
def test_group_positions_match_row_number_for_any_window_limit(spark, max_window_rows):
    df = spark.range(-100, 200).select(
        F.when(F.col("id") % 5 != 0, F.col("id") > 180).alias("group"),
        F.when(F.col("id") % 7 != 0, F.col("id") % 3).alias("kind"),
        "id",
    )
    expected_df = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY group ORDER BY kind, id) - 1"
    )
    numbered_df = add_group_positions(
        df, "group", ["kind", "id"], max_window_rows=max_window_rows
    )
    assert_same_rows(numbered_df, collect_rows(expected_df))


def test_all_groups_use_large_group_path_when_list_limit_is_exceeded(
    spark, monkeypatch
):
    monkeypatch.setattr(numbering, "MAX_LISTED_GROUPS", 2)
    monkeypatch.setattr(numbering, "MAX_UNLISTED_ROWS", 20)
    df = spark.range(301).selectExpr("id div 60 AS group", "id % 3 AS kind", "id")
    expected_df = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY group ORDER BY kind, id) - 1"
    )
    numbered_df = add_group_positions(df, "group", ["kind", "id"], max_window_rows=8)
    assert "Union" not in plan_nodes(numbered_df)
    assert_same_rows(numbered_df, collect_rows(expected_df))


def test_stored_sentences_are_chunked_longest_first(spark, data_dir):
    token_counts = {
        row[:2]: len(row[2] or [])
        for row in collect_rows(FilmData(spark, data_dir).table("sentence_tokens"))
    }
    rows = text.batch_by_length(spark, data_dir).collect()
    assert sorted(((row.doc_id, row.sent_idx), row.n_tokens) for row in rows) == sorted(
        token_counts.items()
    )
    assert len({(row.doc_id, row.batch_id) for row in rows}) == len(
        {row.doc_id for row in rows}
    )
    for batch_id in {row.batch_id for row in rows}:
        batch = sorted(
            (row for row in rows if row.batch_id == batch_id),
            key=lambda row: (-row.n_tokens, *row[:2]),
        )
        assert len({row.doc_id for row in batch}) <= 1000
        expected = [
            (position // 50, batch[position - position % 50].n_tokens)
            for position in range(len(batch))
        ]
        assert [(row.chunk_id, row.chunk_max_tokens) for row in batch] == expected
