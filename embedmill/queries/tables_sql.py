"""DuckDB reference SQL for the queries in `tables`."""

from embedmill.queries.steps_sql import (
    CORPUS_TEXTS,
    LATEST_REVISIONS,
    TOKENS,
    embeddings_sql,
)

TEXT_TO_EMBEDDING_TABLE = f"""
WITH RECURSIVE {CORPUS_TEXTS}, {TOKENS}, {embeddings_sql("base")}
SELECT file_name, line_no, label, coalesce(num_sentences, 0) AS summary_num_sentences,
       embedding AS summary_average_embeddings
FROM texts LEFT JOIN embedded USING (key)
"""

UPSERT_EMBEDDINGS = f"""
WITH RECURSIVE {LATEST_REVISIONS},
texts AS (
    SELECT doc_id AS key, revision_id, genre AS label, summary AS text FROM latest WHERE NOT deleted
    UNION ALL SELECT doc_id, NULL, genre, summary FROM film_summaries ANTI JOIN latest USING (doc_id)
), {TOKENS}, {embeddings_sql("base")}
SELECT key AS doc_id, revision_id, label, text AS summary, embedding AS summary_average_embeddings
FROM texts LEFT JOIN embedded USING (key)
"""
