"""DuckDB reference SQL for the `records` queries that do not involve checksums."""

from embedmill.queries.steps_sql import DOCUMENT_TEXTS, TOKENS, embeddings_sql

TABLE_TO_TFRECORDS = f"""
WITH RECURSIVE {DOCUMENT_TEXTS}, {TOKENS}, {embeddings_sql("small")}
SELECT text AS summary, label, embedding AS summary_average_embeddings,
       (count(*) OVER () + 49) // 50 AS num_shards
FROM texts LEFT JOIN embedded USING (key)
"""
