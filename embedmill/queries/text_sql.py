"""DuckDB reference SQL for the queries in `text`."""

from embedmill.queries.steps_sql import (
    FILM_TEXTS,
    LINES,
    SENTENCES,
    STORED_TOKENS,
    TOKENS,
    input_ids,
    piece_id_sql,
)

PARSE_RECORDS = f"""
WITH {LINES}
SELECT file_name, line_no, fields[-2] AS genre, fields[-1] AS summary FROM lines WHERE len(fields) > 1
"""

SPLIT_SENTENCES = f"""
WITH {FILM_TEXTS}, {SENTENCES}
SELECT key AS doc_id, sent_idx, sentence FROM sentences
"""

TOKENIZE_SENTENCES = f"""
WITH RECURSIVE {FILM_TEXTS}, {TOKENS}
SELECT key AS doc_id, sent_idx, token_ids, word_ids, n_tokens FROM tokens
"""

DOCUMENT_FEATURES = f"""
WITH RECURSIVE {FILM_TEXTS}, {TOKENS}
SELECT key AS doc_id, text AS summary, coalesce(lists, []) AS summary_tokens,
       coalesce(lengths, []) AS summary_token_lens,
       coalesce(len(lists), 0)::INT AS summary_num_sentences, label
FROM texts LEFT JOIN (
    SELECT key, list(token_ids ORDER BY sent_idx) AS lists, list(n_tokens ORDER BY sent_idx) AS lengths
    FROM tokens GROUP BY key
) USING (key)
"""

PACK_INPUTS = f"""
WITH {STORED_TOKENS},
batched AS (
    SELECT *, (key - (key % 1000 + 1000) % 1000) // 1000 AS batch_id, {input_ids()} AS ids FROM tokens
),
chunked AS (
    SELECT *, (row_number() OVER (
        PARTITION BY batch_id ORDER BY n_tokens DESC, key, sent_idx) - 1) // 50 AS chunk_id
    FROM batched
),
sized AS (SELECT *, max(len(ids)) OVER (PARTITION BY batch_id, chunk_id) AS size FROM chunked)
SELECT key AS doc_id, sent_idx, batch_id, chunk_id::INT AS chunk_id,
       list_resize(ids, size, {piece_id_sql("[PAD]")}) AS input_word_ids,
       list_resize([1 FOR id IN ids], size, 0) AS input_mask,
       list_resize([0], size, 0) AS input_type_ids
FROM sized
"""
