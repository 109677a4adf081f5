"""DuckDB reference SQL for the `corpus` queries. `EXACT_*` give exact values for the approximate ones."""

from embedmill.queries.steps_sql import (
    CORPUS_TEXTS,
    FILM_TEXTS,
    LINES,
    STORED_TOKENS,
    TOKENS,
    WORDS,
    embeddings_sql,
)

VALIDATE_CORPUS_FILES = f"""
WITH {LINES},
classes AS (
    SELECT *, CASE
        WHEN line_no = min(line_no) OVER (PARTITION BY file_name) THEN 'first'
        WHEN len(fields) = 1 THEN 'malformed'
        WHEN len(fields) < 4 THEN 'short'
        WHEN len(fields) > 4 THEN 'surplus'
        WHEN trim(fields[3], ' ' || chr(9)) = '' OR trim(fields[4], ' ' || chr(9)) = '' THEN 'blank'
        ELSE 'clean' END AS class
    FROM lines
)
SELECT file_name, count(*) AS n_lines, (count(*) + 49) // 50 AS num_shards,
       bool_or(class = 'first' AND len(fields) >= 4 AND regexp_full_match(fields[1], '[0-9]+'))
           AS first_line_is_record,
       count(*) FILTER (class = 'malformed') AS n_malformed,
       count(*) FILTER (class = 'short') AS n_short,
       count(*) FILTER (class = 'surplus') AS n_surplus,
       count(*) FILTER (class = 'blank') AS n_blank,
       count(*) FILTER (class = 'clean') AS n_clean
FROM classes GROUP BY file_name
"""

READER_DISAGREEMENTS = f"""
WITH {LINES}
SELECT file_name, line_no, len(fields)::INT AS n_fields, fields[3] AS left_genre,
       fields[4] AS left_summary, fields[-2] AS right_genre, fields[-1] AS right_summary
FROM lines
WHERE line_no > 1 AND len(fields) >= 2
  AND (fields[3] IS DISTINCT FROM fields[-2] OR fields[4] IS DISTINCT FROM fields[-1])
"""

SENTENCE_LENGTH_HISTOGRAM = f"""
WITH RECURSIVE {CORPUS_TEXTS}, {TOKENS}
SELECT n_tokens, count(*) AS n_sentences,
       sum(count(*)) OVER shorter / sum(count(*)) OVER () AS sentence_share_up_to,
       sum(sum(n_tokens)) OVER shorter / nullif(sum(sum(n_tokens)) OVER (), 0) AS token_share_up_to
FROM tokens GROUP BY n_tokens WINDOW shorter AS (ORDER BY n_tokens)
"""

SENTENCE_LENGTH_QUANTILES = f"""
WITH RECURSIVE {CORPUS_TEXTS}, {TOKENS},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY label ORDER BY n_tokens) AS place,
           count(*) OVER (PARTITION BY label) AS n_sentences
    FROM (SELECT unnest([label, NULL]) AS label, n_tokens FROM tokens JOIN texts USING (key))
)
SELECT label, permille, n_sentences, n_tokens
FROM (SELECT *, unnest([500, 900, 990, 999]) AS permille FROM ranked)
WHERE place = (n_sentences * permille + 999) // 1000
"""

LABEL_PROFILE = f"""
WITH RECURSIVE {CORPUS_TEXTS}, {TOKENS},
records AS (
    SELECT key, label, count(sent_idx) AS n, coalesce(sum(n_tokens), 0) AS pieces,
           coalesce(max(n_tokens), 0) AS longest
    FROM texts LEFT JOIN tokens USING (key) GROUP BY key, label
)
SELECT label, count(*) AS n_records, count(*) / sum(count(*)) OVER () AS record_share,
       count(*) FILTER (n = 0) AS n_without_sentences, sum(n)::BIGINT AS n_sentences,
       sum(pieces)::BIGINT AS n_tokens, coalesce(sum(unknowns), 0)::BIGINT AS n_unknown,
       max(n)::INT AS max_sentences, max(longest) AS max_tokens
FROM records
LEFT JOIN (SELECT key, count(*) AS unknowns FROM word_tokens WHERE is_unknown GROUP BY key) USING (key)
GROUP BY label
"""

TRUNCATION_LOSS = f"""
WITH RECURSIVE {FILM_TEXTS}, {TOKENS},
losses AS (
    SELECT *, greatest(coalesce(n_tokens, 0) - (max_seq_len - 2), 0) AS lost
    FROM (
        SELECT key, label, n_tokens, unnest([32, 64, 128, 256, 512]) AS max_seq_len
        FROM texts LEFT JOIN tokens USING (key)
    )
)
SELECT label, max_seq_len, count(DISTINCT key) AS n_docs, count(n_tokens) AS n_sentences,
       coalesce(sum(n_tokens), 0)::BIGINT AS n_tokens,
       count(DISTINCT key) FILTER (lost > 0) AS n_docs_cut,
       count(*) FILTER (lost > 0) AS n_sentences_cut, sum(lost)::BIGINT AS n_tokens_lost
FROM losses GROUP BY label, max_seq_len
"""

TRUNCATION_DRIFT = f"""
WITH RECURSIVE {FILM_TEXTS}, {TOKENS},
{embeddings_sql("base", 512, "whole")}, {embeddings_sql("base", 64, "cut")},
components AS (
    SELECT key, unnest(whole.embedding)::DOUBLE AS a, unnest(cut.embedding)::DOUBLE AS b
    FROM whole JOIN cut USING (key)
),
dropped AS (
    SELECT key, sum(least(n_tokens, 510) - least(n_tokens, 62))::BIGINT AS n_tokens_dropped
    FROM tokens GROUP BY key
)
SELECT key AS doc_id, n_tokens_dropped, sqrt(sum((a - b) ** 2)) AS distance,
       sum(a * b) / nullif(sqrt(sum(a * a) * sum(b * b)), 0) AS cosine
FROM components JOIN dropped USING (key) GROUP BY key, n_tokens_dropped
"""

VOCABULARY_USAGE = f"""
WITH RECURSIVE {CORPUS_TEXTS}, {TOKENS}
SELECT piece_no, piece, count(key) AS n_occurrences, count(DISTINCT key) AS n_records
FROM wordpiece_vocab LEFT JOIN (SELECT key, unnest(token_ids) AS piece_no FROM tokens) USING (piece_no)
GROUP BY piece_no, piece
"""

UNKNOWN_WORDS = f"""
WITH RECURSIVE {CORPUS_TEXTS}, {TOKENS}
SELECT word, if(length(word) > 100, 'too_long', 'not_covered') AS reason,
       count(*) AS n_occurrences, count(DISTINCT key) AS n_records
FROM word_tokens WHERE is_unknown GROUP BY word
"""

PADDING_COST = f"""
WITH {STORED_TOKENS},
needs AS (
    SELECT *, key - (key % 1000 + 1000) % 1000 AS batch, least(n_tokens + 2, 512) AS need,
           unnest(['fixed', 'per_chunk', 'sorted']) AS strategy
    FROM tokens
),
placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY strategy, batch ORDER BY if(strategy = 'sorted', -n_tokens, 0), key, sent_idx
    ) - 1 AS place
    FROM needs
),
chunks AS (
    SELECT strategy, chunk_size, sum(need) AS used,
           count(*) * if(strategy = 'fixed', 512, max(need)) AS padded
    FROM (SELECT *, unnest([10, 50, 200]) AS chunk_size FROM placed)
    GROUP BY strategy, chunk_size, batch, place // chunk_size
)
SELECT strategy, chunk_size, count(*) AS n_chunks, sum(used)::BIGINT AS real_slots,
       sum(padded)::BIGINT AS total_slots, sum(padded - used) / sum(padded) AS waste_share
FROM chunks GROUP BY strategy, chunk_size
"""

EXACT_DISTINCT_WORDS = f"""
WITH {CORPUS_TEXTS}, {WORDS}
SELECT file_name, count(*) AS n_words, count(DISTINCT word) AS distinct_words,
       count(DISTINCT word) FILTER (piece IS NULL) AS distinct_unlisted
FROM words JOIN texts USING (key) LEFT JOIN wordpiece_vocab ON piece = word
GROUP BY ROLLUP (file_name)
"""

EXACT_RUN_SIZE = f"""
WITH RECURSIVE {CORPUS_TEXTS}, {TOKENS}
SELECT count(*) AS n_lines, greatest((count(*) + 49) // 50, 1) AS num_shards,
       (SELECT count(*) FROM texts) AS n_records,
       (SELECT sum(strlen(text))::BIGINT FROM texts) AS summary_bytes,
       (SELECT count(*) FROM tokens) AS est_sentences,
       (SELECT sum(least(n_tokens + 2, 512))::BIGINT FROM tokens) AS est_slots
FROM corpus_lines
"""
