"""DuckDB reference SQL for the `pooling` queries."""

POOLED = """
logged AS (
    SELECT *, count(*) OVER sentence AS deliveries,
           coalesce(len(pooled_output) = 64 AND list_count(pooled_output) = 64, false) AS usable
    FROM sentence_vectors
    WINDOW sentence AS (PARTITION BY doc_id, sent_idx) QUALIFY row_number() OVER sentence = 1
),
means AS (
    SELECT doc_id, dim, avg(value)::FLOAT AS mean
    FROM (
        SELECT doc_id, generate_subscripts(pooled_output, 1) AS dim, unnest(pooled_output) AS value
        FROM logged WHERE usable
    )
    GROUP BY doc_id, dim
),
pooled AS (
    SELECT * FROM (
        SELECT doc_id, count(*) AS n_sentences, count(*) FILTER (usable) AS n_vectors
        FROM logged GROUP BY doc_id
    )
    LEFT JOIN (SELECT doc_id, list(mean ORDER BY dim) AS mean_vector FROM means GROUP BY doc_id)
    USING (doc_id)
)"""

MEAN_POOL = f"WITH {POOLED} SELECT doc_id, n_vectors, mean_vector FROM pooled"

ATTACH_POOLED_VECTORS = f"""
WITH {POOLED}
SELECT doc_id, summary, genre AS label, coalesce(n_vectors, 0) AS n_vectors,
       mean_vector AS summary_average_embeddings
FROM film_summaries LEFT JOIN pooled USING (doc_id)
"""

VALIDATE_SENTENCE_VECTORS = f"""
WITH {POOLED},
counts AS (
    SELECT doc_id, count(*) AS n_sentences, sum(deliveries - 1)::BIGINT AS n_repeats,
           greatest(max(sent_idx) + 1::BIGINT, 0) - count(*) FILTER (sent_idx >= 0) AS n_gaps,
           count(*) FILTER (NOT usable) AS n_unusable,
           count(*) FILTER (usable AND NOT isfinite(list_sum(pooled_output))) AS n_nonfinite,
           doc_id IN (SELECT doc_id FROM film_summaries) AS known_film
    FROM logged GROUP BY doc_id
)
SELECT *, known_film AND n_gaps + n_unusable + n_nonfinite = 0 AS is_ready FROM counts
"""

LABEL_CENTROIDS = """
WITH checked AS (
    SELECT *, coalesce(
        len(embedding) = 64 AND list_count(embedding) = 64 AND isfinite(list_sum(embedding)), false
    ) AS usable
    FROM embeddings
),
components AS (
    SELECT *, avg(value) OVER (PARTITION BY label, dim) AS mean
    FROM (
        SELECT label, generate_subscripts(embedding, 1) AS dim, unnest(embedding)::DOUBLE AS value
        FROM checked WHERE usable
    )
),
centres AS (
    SELECT label, list(mean::FLOAT ORDER BY dim) AS centroid, sum(spread) AS mean_sq_distance
    FROM (SELECT label, dim, mean, avg((value - mean) ** 2) AS spread FROM components GROUP BY ALL)
    GROUP BY label
)
SELECT counts.*, centroid, mean_sq_distance
FROM (
    SELECT label, count(*) FILTER (usable) AS n_vectors, count(*) FILTER (NOT usable) AS n_skipped
    FROM checked GROUP BY label
) AS counts
LEFT JOIN centres ON counts.label IS NOT DISTINCT FROM centres.label
"""

EMBEDDING_DIMENSION_STATS = """
WITH components AS (
    SELECT (generate_subscripts(summary_average_embeddings, 1) - 1)::INT AS dim,
           unnest(summary_average_embeddings) AS stored
    FROM embedded_summaries WHERE len(summary_average_embeddings) = 64
)
SELECT dim, count(value) AS n_values, count(*) - count(value) AS n_bad, avg(value) AS mean_value,
       stddev_pop(value) AS std_value, min(value) AS min_value, max(value) AS max_value
FROM (SELECT dim, if(isfinite(stored), stored, NULL) AS value FROM components)
GROUP BY dim
"""
