"""DuckDB SQL for document quality metrics, fill-in-the-middle transforms and product quantization codes."""

DOCUMENT_MEASURES = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(len(words) - 2)) AS start,
        unnest(words[:-3]) AS first, unnest(words[2:-2]) AS second, unnest(words[3:]) AS third
    FROM texts WHERE len(words) >= 3
), repeated_windows AS (
    SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, first, second, third) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT start + place) AS n
    FROM repeated_windows, range(3) AS places(place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""

FILL_IN_MIDDLE = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS units,
        [('0x' || substr(sha256(concat('42:', doc_id)), 8 * k + 1, 8))::BIGINT FOR k IN range(4)] AS draws
    FROM documents
), cuts AS (
    SELECT *, len(units) AS n, list_sort([draws[1] % (n + 1), draws[2] % (n + 1)]) AS ends,
        CASE WHEN text = '' OR regexp_matches(text, '<[PSM]>') OR draws[3] % 100 >= 50 THEN 'plain'
            WHEN draws[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
    FROM texts
), parts AS (
    SELECT *, coalesce(array_to_string(units[1:ends[1]], ''), '') AS head,
        coalesce(array_to_string(units[ends[1] + 1:ends[2]], ''), '') AS middle,
        coalesce(array_to_string(units[ends[2] + 1:n], ''), '') AS tail
    FROM cuts
)
SELECT doc_id, n, form,
    CASE WHEN form != 'plain' THEN length(head) END AS prefix_chars,
    CASE WHEN form != 'plain' THEN length(middle) END AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN concat('<P>', head, '<S>', tail, '<M>', middle)
        WHEN 'spm' THEN concat('<S>', tail, '<P>', head, '<M>', middle) ELSE text END) AS output_sha256,
    sha256(text) AS restored_sha256
FROM parts
"""

_ASSIGN_PARTS = """
assigned{step} AS MATERIALIZED (
    SELECT vec_id, label, part, min((distance, entry))[2] AS entry, min(distance) AS distance
    FROM (
        SELECT vec_id, label, part, entry, sum((value - centre) * (value - centre)) AS distance
        FROM components JOIN codebooks{step} USING (part, place) GROUP BY ALL
    ) GROUP BY ALL
)"""

_MOVE_ENTRIES = """
codebooks{following} AS MATERIALIZED (
    SELECT part, entry, place, coalesce((total - (total % n + n) % n) // n, centre)::BIGINT AS centre
    FROM codebooks{step} LEFT JOIN (
        SELECT part, entry, place, sum(value) AS total, count(*) AS n
        FROM components JOIN assigned{step} USING (vec_id, part) GROUP BY ALL
    ) USING (part, entry, place)
)"""

_SIX_ROUNDS = ",".join(
    f"{_ASSIGN_PARTS},{_MOVE_ENTRIES}".format(step=step, following=step + 1)
    for step in range(6)
)

VECTOR_CODES = f"""
WITH kept AS (
    SELECT *, row_number() OVER (ORDER BY vec_id) - 1 AS rank FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), components AS MATERIALIZED (
    SELECT vec_id, label, rank, place // (width // 8) AS part, place, floor(4096 * x::DOUBLE)::BIGINT AS value
    FROM (SELECT *, len(embedding) AS width, unnest(range(width)) AS place, unnest(embedding) AS x FROM kept)
), codebooks0 AS (
    SELECT part, rank AS entry, place, value AS centre FROM components WHERE rank < 16
), {_SIX_ROUNDS}, {_ASSIGN_PARTS.format(step=6)}
SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error,
    (sum(sum(distance)) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(centre, ',' ORDER BY part, entry, place)) FROM codebooks6) AS codebooks_sha256
FROM assigned6 GROUP BY vec_id, label
"""
