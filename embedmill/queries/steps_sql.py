"""Common table expressions (CTEs) shared by the DuckDB reference queries.

The `*_sql` modules define the expected result of each query in SQL. They share no logic with the
Spark code, so tests can compare the two. The text processing CTEs read from `texts(key, text)`.
"""

LINES = r"""
lines AS (
    SELECT *, string_split(regexp_replace(line_text, '\r$', ''), ' ::: ') AS fields FROM corpus_lines
)"""

CORPUS_TEXTS = f"""{LINES},
texts AS (
    SELECT row_number() OVER (ORDER BY file_name, line_no) AS key, file_name, line_no, landed_at,
           fields[-2] AS label, fields[-1] AS text
    FROM lines WHERE line_no > 1 AND len(fields) > 1
)"""

FILM_TEXTS = "texts AS (SELECT doc_id AS key, genre AS label, summary AS text FROM film_summaries)"

DOCUMENT_TEXTS = "texts AS (SELECT doc_id AS key, lang AS label, text FROM documents)"

SENTENCES = r"""
spans AS (
    SELECT key, unnest(parts) AS span, generate_subscripts(parts, 1) AS place
    FROM (SELECT key, string_split(regexp_replace(text, ' +', ' ', 'g'), ' ') AS parts FROM texts)
),
gaps AS (
    SELECT *, coalesce(lead(span) OVER (PARTITION BY key ORDER BY place), '') AS next FROM spans
),
broken AS (
    SELECT key, string_agg(span || CASE
        WHEN regexp_matches(span, '(^|[^\pL\p{Nd}])(\p{Lu}|Mr|Mrs|Ms|Dr|Prof|St|vs|e\.g|i\.e)\.$')
            THEN ' '
        WHEN regexp_matches(span, '(^|[^\pL\p{Nd}])(No|Art|pp)\.$') AND regexp_matches(next, '^[0-9]')
            THEN ' '
        WHEN regexp_matches(span, '[.?!]["'')\]”’»]*$')
            AND regexp_matches(next, '^["''(\[“‘«¿¡]*[\p{Lu}\p{Lt}\p{Lo}]') THEN chr(10)
        WHEN regexp_matches(span, '\.["'')\]”’»]*$')
            AND regexp_matches(next, '^["''(\[“‘«¿¡]*[0-9]') THEN chr(10)
        ELSE ' ' END, '' ORDER BY place) AS text
    FROM gaps GROUP BY key
),
sentences AS (
    SELECT key, (generate_subscripts(found, 1) - 1)::INT AS sent_idx, unnest(found) AS sentence
    FROM (
        SELECT key, regexp_extract_all(text, '[^ \t\r\n](?:[^\n]*[^ \t\r\n])?') AS found FROM broken
    )
)"""

_STANDALONE_CHARS = r"\pP[:punct:]\x{3400}-\x{4dbf}\x{4e00}-\x{9fff}\x{f900}-\x{faff}\x{20000}-\x{2ceaf}"

# strip_accents recomposes Hangul syllables, so decompose them with code point arithmetic.
WORDS = rf"""{SENTENCES},
composed_words AS (
    SELECT key, sent_idx, (generate_subscripts(found, 1) - 1)::INT AS word_no, unnest(found) AS word
    FROM (
        SELECT key, sent_idx, regexp_extract_all(
            lower(strip_accents(regexp_replace(
                regexp_replace(sentence, '[\t\r]', ' ', 'g'),
                '[\p{{Cc}}\p{{Cf}}\p{{Co}}\x{{fffd}}]', '', 'g'
            ))),
            '[{_STANDALONE_CHARS}]|[^\pZ{_STANDALONE_CHARS}]+'
        ) AS found
        FROM sentences
    )
),
words AS (
    SELECT key, sent_idx, word_no, CASE WHEN regexp_matches(word, '[가-힣]') THEN array_to_string([
        CASE WHEN unicode(c) NOT BETWEEN 44032 AND 55203 THEN c ELSE
            chr(4352 + (unicode(c) - 44032) // 588) || chr(4449 + (unicode(c) - 44032) % 588 // 28)
            || if((unicode(c) - 44032) % 28 = 0, '', chr(4519 + (unicode(c) - 44032) % 28))
        END FOR c IN regexp_extract_all(word, '.')], '') ELSE word END AS word
    FROM composed_words
)"""

TOKENS = f"""{WORDS},
starts AS (
    SELECT word, unnest(range(1, length(word) + 1)) AS start
    FROM (SELECT DISTINCT word FROM words WHERE length(word) <= 100)
),
longest_pieces AS (
    SELECT word, start, max(stop) AS stop, arg_max(piece_no, stop)::INT AS id
    FROM (SELECT *, unnest(range(start + 1, length(word) + 2)) AS stop FROM starts)
    JOIN wordpiece_vocab ON piece = if(start = 1, '', '##') || substring(word, start, stop - start)
    GROUP BY word, start
),
covers(word, start, ids) AS (
    SELECT word, stop, [id] FROM longest_pieces WHERE start = 1
    UNION ALL
    SELECT word, stop, list_append(ids, id) FROM covers JOIN longest_pieces USING (word, start)
),
word_tokens AS (
    SELECT words.*, ids IS NULL AS is_unknown,
           coalesce(ids, (SELECT [piece_no::INT] FROM wordpiece_vocab WHERE piece = '[UNK]')) AS ids
    FROM words LEFT JOIN (SELECT * FROM covers WHERE start > length(word)) USING (word)
),
tokens AS (
    SELECT sentences.*, coalesce(ids, []) AS token_ids, coalesce(owners, []) AS word_ids,
           coalesce(len(ids), 0)::INT AS n_tokens
    FROM sentences LEFT JOIN (
        SELECT key, sent_idx, flatten(list(ids ORDER BY word_no)) AS ids,
               flatten(list([word_no FOR id IN ids] ORDER BY word_no)) AS owners
        FROM word_tokens GROUP BY key, sent_idx
    ) USING (key, sent_idx)
)"""

STORED_TOKENS = """
tokens AS (
    SELECT doc_id AS key, sent_idx, coalesce(token_ids, []) AS token_ids,
           coalesce(len(token_ids), 0)::INT AS n_tokens
    FROM sentence_tokens
)"""

LATEST_REVISIONS = """
latest AS (
    SELECT * FROM summary_revisions
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY revised_at DESC, revision_id DESC) = 1
)"""


def piece_id_sql(piece: str) -> str:
    return f"(SELECT piece_no::INT FROM wordpiece_vocab WHERE piece = '{piece}')"


def input_ids(max_seq_len: int = 512) -> str:
    return f"[{piece_id_sql('[CLS]')}] || token_ids[:{max_seq_len - 2}] || [{piece_id_sql('[SEP]')}]"


def embeddings_sql(
    model_name: str, max_seq_len: int = 512, name: str = "embedded"
) -> str:
    """Build the CTEs `<name>_values(key, sent_idx, dim, value)` and `<name>(key, embedding)` from `tokens`."""
    return f"""
{name}_dimensions AS (
    SELECT dim, list(weight ORDER BY piece_no) AS by_piece
    FROM (
        SELECT piece_no, generate_subscripts(weights, 1) AS dim, unnest(weights) AS weight
        FROM encoder_weights WHERE model_name = '{model_name}'
    )
    GROUP BY dim
),
{name}_values AS (
    SELECT key, sent_idx, dim, greatest(least(list_sum(list_select(by_piece, places)), 1), -1) AS value
    FROM (
        SELECT key, sent_idx, [id + 1::BIGINT FOR id IN {input_ids(max_seq_len)} IF id >= 0] AS places
        FROM tokens
    ), {name}_dimensions
),{averages_sql(name)}"""


def averages_sql(name: str) -> str:
    return f"""
{name} AS (
    SELECT key, max(n)::INT AS num_sentences, list(mean::FLOAT ORDER BY dim) AS embedding
    FROM (SELECT key, dim, count(*) AS n, avg(value) AS mean FROM {name}_values GROUP BY key, dim)
    GROUP BY key
)"""
