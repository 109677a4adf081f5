import hashlib

import pytest

import corpus_pipeline
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    with_words_replaced,
)
from tests.llm.test_quality import generate_low_quality_text

ITEM = generate_prose("item", 30)


def write_tables(spark, output_dir, docs_df, labels):
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    clean_texts = {n: generate_prose(n, 120) for n in range(30)}
    footer = "\nThanks for reading issue {} of our letter"
    texts = {n: text + footer.format(n) for n, text in clean_texts.items()} | {
        n: generate_low_quality_text(n) for n in range(30, 40)
    }
    texts |= {n: clean_texts[1] for n in range(40, 52)}
    texts |= {
        60: clean_texts[2],
        61: with_words_replaced(clean_texts[3], [50]),
        70: f"{generate_prose(70, 90)} {ITEM}",
    }
    labels = [(n, int(n < 30)) for n in range(0, 40, 2)]
    docs_df = make_documents_df(spark, list(texts.values()), list(texts)).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    data_dir = write_tables(spark, tmp_path, docs_df, labels)
    schema = docs_df.dtypes
    removed_ids = []
    for name, stage in corpus_pipeline.STAGES:
        assert (
            docs_df.dtypes == schema
            and docs_df.filter("n_chars != length(text)").count() == 0
        )
        input_ids = {row[0] for row in collect_rows(docs_df)}
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        removed_ids.append(input_ids - {row[0] for row in collect_rows(docs_df)})
    assert removed_ids == [
        set(range(30, 40)),
        set(range(40, 52)),
        {60, 61},
        {70},
        set(),
    ]
    digests = {
        n: hashlib.sha256(text.encode()).hexdigest()
        for n, text in (clean_texts | {0: texts[0]}).items()
    }
    assert dict(collect_rows(docs_df.select("doc_id", "decoded_sha256"))) == digests


def test_dedup_removes_shared_passages_and_leaves_no_near_duplicate_fragments(spark):
    lines = [generate_prose(n, 60) for n in range(4)]
    unique_text = generate_prose("own", 100)
    original = "\n".join(lines)
    docs_df = make_documents_df(
        spark,
        [
            original,
            with_words_replaced(original, [30]),
            f"{unique_text}\n{lines[1]}",
            lines[2],
        ],
    )
    for stage in (
        corpus_pipeline.deduplicate_lines,
        corpus_pipeline.deduplicate_documents,
    ):
        docs_df = stage(spark, docs_df, "").checkpoint()
    assert dict(collect_rows(docs_df.select("doc_id", "text"))) == {
        0: original,
        2: unique_text,
    }


def test_dedup_keeps_one_intact_near_duplicate_and_all_pages_sharing_only_boilerplate(
    spark, tmp_path
):
    words = "\n".join(generate_prose(n, 40) for n in range(5)).split(" ")
    footer = generate_prose("footer", 400)
    near_duplicates = [
        " ".join([*words[:pos], "inserted", *words[pos:]]) for pos in range(5, 185, 9)
    ]
    pages = [f"{generate_prose(f'own{n}', 20)}\n{footer}" for n in range(12)]
    docs_df = make_documents_df(spark, near_duplicates + pages)
    data_dir = write_tables(spark, tmp_path, docs_df, [])
    for stage in (
        corpus_pipeline.deduplicate_lines,
        corpus_pipeline.deduplicate_documents,
    ):
        docs_df = stage(spark, docs_df, data_dir).checkpoint()
    page_bodies = {20 + n: page.partition("\n")[0] for n, page in enumerate(pages)}
    assert dict(collect_rows(docs_df.select("doc_id", "text"))) == page_bodies | {
        0: near_duplicates[0],
        20: pages[0],
    }


def test_rows_with_duplicate_or_null_ids_are_filtered_independently(spark, tmp_path):
    labelled_rows = [
        (n, generate_low_quality_text(n) if n % 2 else generate_prose(n, 80))
        for n in range(20)
    ]
    clean = generate_prose("good", 80)
    contaminated = f"{generate_prose('leak', 60)} {ITEM}"
    edge_case_rows = [
        (doc_id, text)
        for doc_id in (None, 99)
        for text in (clean, clean, contaminated, generate_low_quality_text("bad"))
    ]
    ids, texts = map(list, zip(*labelled_rows, *edge_case_rows))
    docs_df = make_documents_df(spark, texts, ids).selectExpr("*", "1 AS key")
    data_dir = write_tables(
        spark, tmp_path, docs_df, [(n, 1 - n % 2) for n in range(20)]
    )
    for stage in (corpus_pipeline.filter_quality, corpus_pipeline.decontaminate):
        docs_df = stage(spark, docs_df, data_dir).checkpoint()
    assert_same_rows(
        docs_df.select("doc_id", "text"),
        labelled_rows[::2] + [(None, clean), (99, clean)] * 2,
    )


def test_pipeline_does_not_truncate_long_text(spark, tmp_path):
    long_text = generate_prose(1, 150_000)
    other_text = generate_prose(2, 150_000)
    docs_df = make_documents_df(
        spark, [long_text, long_text + " more", f"{other_text} {ITEM}"]
    )
    result_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, docs_df, []))
    assert collect_rows(result_df.select("doc_id", "decoded_sha256")) == [
        (0, hashlib.sha256(long_text.encode()).hexdigest())
    ]


@pytest.mark.parametrize(
    ("texts", "ids"),
    [([], []), ([*EDGE_CASE_TEXTS, "a b", "a b", "c"], [*range(6), 6, 6, None])],
)
def test_empty_and_edge_case_tables(spark, tmp_path, texts, ids):
    result_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, make_documents_df(spark, texts, ids), [])
    )
    assert sorted(row[0] for row in collect_rows(result_df)) == sorted(
        set(ids) - {None}
    )
