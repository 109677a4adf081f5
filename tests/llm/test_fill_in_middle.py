import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from embedmill.llm import queries, queries_sql
from embedmill.llm.fill_in_middle import FillInMiddle, fill_in_middle, restore_text
from embedmill.llm.piece_table import PieceTable, invert_permutation
from tests.compare import assert_matches_sql, assert_same_rows, plan_nodes, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_prose

FRAGMENTS = [
    *"a bc é 😀 < > P S M <P <S> M>".split(),
    " ",
    "\n",
    "\x0b",
    "\xa0",
    "\x1c",
]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_fill_in_middle(doc_id, text, rate=50):
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    draws = [
        int(group, 16)
        for group in re.findall(
            ".{8}", digest(f"42:{'' if doc_id is None else doc_id}")
        )
    ]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= rate:
        return len(units), "plain", None, None, text
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix = "".join(units[:start])
    middle = "".join(units[start:end])
    suffix = "".join(units[end:])
    if draws[3] % 100 < 80:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


def test_piece_table_reorders_pieces_without_copying_text():
    text, order = b"one two three", [2, 3, 0, 1]
    table = PieceTable.over(text, b"|").cut(0, [4]).cut(1, [4])
    reordered = table.take(order)
    assert bytes(reordered) == b"three|one two " and reordered.sha256() == digest(
        "three|one two "
    )
    assert [piece.buffer is text for piece in reordered.pieces] == [
        True,
        False,
        True,
        True,
    ]
    assert reordered.take(invert_permutation(order)) == table


@settings(max_examples=1000, deadline=None, derandomize=True)
@given(
    st.integers(-(2**63), 2**63 - 1),
    st.lists(st.sampled_from(FRAGMENTS), max_size=10).map("".join),
)
def test_arrange_matches_reference_and_round_trips(doc_id, text):
    fim = FillInMiddle(rate_percent=90)
    table, *metadata = arranged = fim.arrange(doc_id, text.encode())
    assert (*metadata, bytes(table).decode()) == reference_fill_in_middle(
        doc_id, text, rate=90
    )
    assert bytes(fim.restore(bytes(table), arranged.form)).decode() == text


def test_edge_case_rows_and_long_texts(spark):
    input_rows = [
        (doc_id, text)
        for text in [*EDGE_CASE_TEXTS, generate_prose(1, 100_000), "a <M> b"]
        for doc_id in [None, -7, 2**40, 3, 3, 4, 5]
    ]
    ids, texts = map(list, zip(*input_rows))
    reference_rows = [
        (doc_id, text or "", reference_fill_in_middle(doc_id, text or ""))
        for doc_id, text in input_rows
    ]
    expected = [
        (doc_id, *row, digest(row[-1]), digest(text))
        for doc_id, text, row in reference_rows
    ]
    assert len({row[2] for row in expected}) > 1
    assert_same_rows(
        fill_in_middle(make_documents_df(spark, texts, ids), round_trip=True), expected
    )
    assert fill_in_middle(make_documents_df(spark, [])).count() == 0


def test_round_trips_through_parquet_with_custom_settings(spark, tmp_path):
    fim = FillInMiddle(
        100, 50, seed=7, sentinels=("<fim_prefix>", "<fim_suffix>", "«middle»")
    )
    texts = [f"{generate_prose(n, n)} <P>" for n in range(200)]
    fill_in_middle(make_documents_df(spark, texts), fim).write.parquet(
        str(tmp_path / "arranged")
    )
    stored_df = spark.read.parquet(str(tmp_path / "arranged"))
    assert dict(collect_rows(stored_df.groupBy("form").count())) == pytest.approx(
        {"psm": 100, "spm": 100}, abs=25
    )
    assert_same_rows(
        stored_df.select("doc_id", restore_text("text", "form", fim)),
        list(enumerate(texts)),
    )


def test_restore_returns_null_when_text_does_not_match_form(spark):
    rows = [("<P>a<S>b<M>c", form) for form in ("psm", "spm", "other", None)]
    rows += [(text, "psm") for text in ("x<P>a<S>b<M>c", "<P>a<S>b", "", None)]
    restored_df = spark.createDataFrame(rows, "text string, form string").select(
        restore_text("text", "form")
    )
    assert collect_rows(restored_df) == [("acb",), *[(None,)] * 7]


@pytest.mark.parametrize(
    "sentinels", [("<P>", "<P>", "<M>"), ("<P>", "", "<M>"), ("|P|", "<S>", "<M>")]
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="overlap"):
        FillInMiddle(sentinels=sentinels)


def test_matches_sql_on_sample_corpus_without_shuffle(spark, corpus_dir):
    result_df = queries.rearrange_for_infilling(spark, corpus_dir)
    assert "Exchange" not in plan_nodes(result_df)
    assert_matches_sql(result_df, queries_sql.FILL_IN_MIDDLE, corpus_dir)
