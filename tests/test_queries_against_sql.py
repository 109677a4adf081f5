"""Check that queries with a SQL equivalent match the DuckDB results."""

import pytest

from embedmill.queries import (
    corpus,
    corpus_sql,
    embedding,
    embedding_sql,
    learning,
    learning_sql,
    pooling,
    pooling_sql,
    records,
    records_sql,
    tables,
    tables_sql,
    text,
    text_sql,
)
from tests.compare import assert_matches_sql, collect_rows, run_sql

SQL_BY_QUERY = {
    text.parse_records: text_sql.PARSE_RECORDS,
    text.split_sentences: text_sql.SPLIT_SENTENCES,
    text.tokenize_sentences: text_sql.TOKENIZE_SENTENCES,
    text.document_features: text_sql.DOCUMENT_FEATURES,
    text.pack_inputs: text_sql.PACK_INPUTS,
    embedding.embed_documents: embedding_sql.EMBED_DOCUMENTS,
    embedding.embed_documents_stepwise: embedding_sql.EMBED_DOCUMENTS_STEPWISE,
    embedding.embed_stored_features: embedding_sql.EMBED_STORED_FEATURES,
    embedding.embed_title_and_summary: embedding_sql.EMBED_TITLE_AND_SUMMARY,
    embedding.embed_with_two_models: embedding_sql.EMBED_WITH_TWO_MODELS,
    embedding.embed_with_custom_encoder: embedding_sql.EMBED_WITH_CUSTOM_ENCODER,
    embedding.encode_sentences: embedding_sql.ENCODE_SENTENCES,
    embedding.embed_sentences: embedding_sql.EMBED_SENTENCES,
    embedding.embed_pretokenized: embedding_sql.EMBED_PRETOKENIZED,
    pooling.mean_pool: pooling_sql.MEAN_POOL,
    pooling.attach_pooled_vectors: pooling_sql.ATTACH_POOLED_VECTORS,
    pooling.validate_sentence_vectors: pooling_sql.VALIDATE_SENTENCE_VECTORS,
    pooling.label_centroids: pooling_sql.LABEL_CENTROIDS,
    pooling.embedding_dimension_stats: pooling_sql.EMBEDDING_DIMENSION_STATS,
    records.table_to_tfrecords: records_sql.TABLE_TO_TFRECORDS,
    tables.text_to_embedding_table: tables_sql.TEXT_TO_EMBEDDING_TABLE,
    tables.upsert_embeddings: tables_sql.UPSERT_EMBEDDINGS,
    corpus.validate_corpus_files: corpus_sql.VALIDATE_CORPUS_FILES,
    corpus.reader_disagreements: corpus_sql.READER_DISAGREEMENTS,
    corpus.sentence_length_histogram: corpus_sql.SENTENCE_LENGTH_HISTOGRAM,
    corpus.approx_sentence_length_quantiles: corpus_sql.SENTENCE_LENGTH_QUANTILES,
    corpus.label_profile: corpus_sql.LABEL_PROFILE,
    corpus.truncation_loss: corpus_sql.TRUNCATION_LOSS,
    corpus.truncation_drift: corpus_sql.TRUNCATION_DRIFT,
    corpus.vocabulary_usage: corpus_sql.VOCABULARY_USAGE,
    corpus.unknown_words: corpus_sql.UNKNOWN_WORDS,
    corpus.padding_cost: corpus_sql.PADDING_COST,
    learning.nearest_centroid_confusion: learning_sql.NEAREST_CENTROID_CONFUSION,
    learning.search_summaries: learning_sql.SEARCH_SUMMARIES,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


def test_distinct_word_estimates_are_within_five_percent(spark, data_dir):
    exact = {
        row[0]: row
        for row in collect_rows(run_sql(corpus_sql.EXACT_DISTINCT_WORDS, data_dir))
    }
    estimated = collect_rows(corpus.approx_distinct_words(spark, data_dir))
    assert len(estimated) == len(exact)
    for file_name, n_words, *estimates in estimated:
        assert n_words == exact[file_name][1]
        assert estimates == pytest.approx(exact[file_name][2:], rel=0.05, abs=3)


def test_run_size_has_exact_counts_and_close_estimates(spark, data_dir):
    [exact] = collect_rows(run_sql(corpus_sql.EXACT_RUN_SIZE, data_dir))
    [estimated] = collect_rows(corpus.estimate_run_size(spark, data_dir))
    assert estimated[:4] == exact[:4]
    assert estimated[4:] == pytest.approx(exact[4:], rel=0.05)
