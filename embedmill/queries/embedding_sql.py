"""DuckDB reference SQL for the `embedding` queries."""

from embedmill.queries.steps_sql import (
    DOCUMENT_TEXTS,
    FILM_TEXTS,
    STORED_TOKENS,
    TOKENS,
    averages_sql,
    embeddings_sql,
    input_ids,
)
from embedmill.queries.text_sql import DOCUMENT_FEATURES

_SENTENCE_VECTORS = """(
    SELECT key, sent_idx, list(value::FLOAT ORDER BY dim) AS pooled_output
    FROM embedded_values GROUP BY key, sent_idx
)"""

_EMBEDDED_FILMS = """
SELECT key AS doc_id, label, coalesce(num_sentences, 0) AS summary_num_sentences,
       embedding AS summary_average_embeddings
FROM texts LEFT JOIN embedded USING (key)
"""

EMBED_DOCUMENTS = (
    f"WITH RECURSIVE {FILM_TEXTS}, {TOKENS}, {embeddings_sql('base')} {_EMBEDDED_FILMS}"
)

EMBED_DOCUMENTS_STEPWISE = f"WITH RECURSIVE {FILM_TEXTS}, {TOKENS}, {embeddings_sql('small')} {_EMBEDDED_FILMS}"

EMBED_STORED_FEATURES = f"""
SELECT features.*, summary_average_embeddings
FROM ({DOCUMENT_FEATURES}) AS features JOIN ({EMBED_DOCUMENTS_STEPWISE}) USING (doc_id)
"""

EMBED_TITLE_AND_SUMMARY = f"""
WITH RECURSIVE texts AS (
    SELECT 'movie' || doc_id AS key, movie AS text FROM film_summaries
    UNION ALL SELECT 'summary' || doc_id, summary FROM film_summaries
), {TOKENS}, {embeddings_sql("small")}
SELECT doc_id, genre AS label,
       coalesce(title.num_sentences, 0) AS movie_num_sentences,
       title.embedding AS movie_average_embeddings,
       coalesce(story.num_sentences, 0) AS summary_num_sentences,
       story.embedding AS summary_average_embeddings
FROM film_summaries
LEFT JOIN embedded AS title ON title.key = 'movie' || doc_id
LEFT JOIN embedded AS story ON story.key = 'summary' || doc_id
"""

EMBED_WITH_TWO_MODELS = f"""
WITH RECURSIVE {FILM_TEXTS}, {TOKENS},
{embeddings_sql("base", 512, "base")}, {embeddings_sql("small", 128, "small")},
cuts AS (
    SELECT key, count(*) FILTER (n_tokens > 510)::INT AS base_cuts,
           count(*) FILTER (n_tokens > 126)::INT AS small_cuts
    FROM texts LEFT JOIN tokens USING (key) GROUP BY key
)
SELECT key AS doc_id, 'base' AS model_name, base_cuts AS n_truncated, embedding
FROM cuts LEFT JOIN base USING (key)
UNION ALL SELECT key, 'small', small_cuts, embedding FROM cuts LEFT JOIN small USING (key)
"""

EMBED_WITH_CUSTOM_ENCODER = f"""
WITH RECURSIVE {DOCUMENT_TEXTS}, {TOKENS},
inputs AS (SELECT key, sent_idx, {input_ids()} AS ids FROM tokens),
digests AS (
    SELECT key, sent_idx, unnest(range(1, 33)) AS dim,
           list_sum([(id + 1) * place FOR id, place IN ids])::BIGINT AS digest
    FROM inputs
),
embedded_values AS (SELECT key, dim, (digest * dim % 257 - 128) / 128 AS value FROM digests),
{averages_sql("embedded")}
SELECT key AS doc_id, label, coalesce(num_sentences, 0) AS num_sentences, embedding
FROM texts LEFT JOIN embedded USING (key)
"""

ENCODE_SENTENCES = f"""
WITH {STORED_TOKENS}, {embeddings_sql("base")}
SELECT key AS doc_id, sent_idx, pooled_output FROM {_SENTENCE_VECTORS}
"""

EMBED_SENTENCES = f"""
WITH RECURSIVE {FILM_TEXTS}, {TOKENS}, {embeddings_sql("small")}
SELECT key AS doc_id, sent_idx, sentence, n_tokens, n_tokens > 510 AS truncated, pooled_output
FROM tokens JOIN {_SENTENCE_VECTORS} USING (key, sent_idx)
"""

EMBED_PRETOKENIZED = f"""
WITH {STORED_TOKENS}, {embeddings_sql("base")}
SELECT key AS doc_id, num_sentences AS summary_num_sentences, n_truncated,
       embedding AS summary_average_embeddings
FROM embedded JOIN (
    SELECT key, count(*) FILTER (n_tokens > 510)::INT AS n_truncated FROM tokens GROUP BY key
) USING (key)
"""
