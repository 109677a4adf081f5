"""DuckDB reference SQL for the exact `learning` queries, using brute-force pairwise comparison."""

from embedmill.queries.steps_sql import TOKENS, embeddings_sql

NEAREST_CENTROID_CONFUSION = """
WITH taken AS (
    SELECT doc_id, label, summary_average_embeddings::DOUBLE[] AS vector FROM embedded_summaries
    WHERE label IS NOT NULL AND len(vector) = 64 AND list_count(vector) = 64
      AND isfinite(list_sum(vector))
),
components AS (
    SELECT doc_id, label, generate_subscripts(vector, 1) AS dim, unnest(vector) AS value FROM taken
),
nearest AS (
    SELECT doc_id, label, nearest_label
    FROM components
    JOIN (SELECT label AS nearest_label, dim, avg(value) AS mean FROM components GROUP BY ALL) USING (dim)
    GROUP BY doc_id, label, nearest_label
    QUALIFY row_number() OVER (
        PARTITION BY doc_id ORDER BY round(sum((value - mean) ** 2), 9), nearest_label) = 1
)
SELECT label, nearest_label, count(*) AS n_docs,
       count(*) / sum(count(*)) OVER (PARTITION BY label) AS label_share
FROM nearest GROUP BY label, nearest_label
"""

SEARCH_SUMMARIES = f"""
WITH RECURSIVE texts AS (
    SELECT row_number() OVER (ORDER BY is_phrase, id) AS key, *
    FROM (
        SELECT true AS is_phrase, phrase_id AS id, phrase AS text FROM search_phrases
        UNION ALL SELECT false, doc_id, summary FROM film_summaries
    )
), {TOKENS}, {embeddings_sql("base")},
vectors AS (
    SELECT is_phrase, id, embedding::DOUBLE[] AS vector FROM texts JOIN embedded USING (key)
    WHERE list_max(embedding) <> 0 OR list_min(embedding) <> 0
),
scored AS (
    SELECT phrase.id AS phrase_id, film.id AS doc_id,
           list_cosine_similarity(phrase.vector, film.vector) AS cosine
    FROM vectors AS phrase JOIN vectors AS film ON phrase.is_phrase AND NOT film.is_phrase
)
SELECT phrase_id,
       row_number() OVER (PARTITION BY phrase_id ORDER BY round(cosine, 6) DESC, doc_id)::INT AS hit_rank,
       doc_id, cosine
FROM scored QUALIFY hit_rank <= 10
"""
