"""Exact cosine similarity search for a small set of queries against a corpus of any size."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from embedmill.arrays import to_matrix
from embedmill.functions.embeddings import sentences_to_encode, text_embedding
from embedmill.learning.side_input import SideInput
from embedmill.models.encoder import EncoderConfig, embed
from embedmill.tasks import Batches, map_batches, slice_batches

# Rank hits by cosine rounded to six decimal places so the order is robust to floating-point noise.
_SCORE_SCALE = 1_000_000
_BATCH_ROWS = 1000


def search_texts(
    documents: DataFrame, phrases: DataFrame, config: EncoderConfig, k: int = 10
) -> DataFrame:
    """Return the top `k` documents for each (`phrase_id`, `phrase`), ranked by `summary` embedding similarity."""
    corpus = documents.select("doc_id", sentences_to_encode("summary", config))
    queries = phrases.select("phrase_id", text_embedding("phrase", config))
    hits = top_matches(
        corpus, queries, config.width, k, to_vectors=partial(embed, config=config)
    )
    return hits.toDF("phrase_id", "hit_rank", "doc_id", "cosine")


def top_matches(
    corpus: DataFrame,
    queries: DataFrame,
    width: int,
    k: int,
    to_vectors: Callable[[pa.Array], pa.Array] = lambda vectors: vectors,
) -> DataFrame:
    """Return the top `k` matches per query as `query_id`, `hit_rank`, `match_id` and `cosine`.

    Both inputs have two columns, an integer id and a vector. The corpus may instead hold any value that
    `to_vectors` converts to a vector. Null and zero vectors are skipped, and ties are broken by smallest
    id. The corpus is scanned once and never shuffled: each batch is scored against all queries, and
    each task shuffles only `k` candidates per query.
    """
    side_input = SideInput(queries.toDF("id", "vector"), width)

    def find_candidates(batches: Batches) -> Batches:
        for batch in slice_batches(batches, _BATCH_ROWS):
            batch = batch.sort_by("id")
            ids, unit_vectors = _unit_vectors(
                batch["id"], to_vectors(batch["content"]), width
            )
            if len(ids) > 0:
                yield from (
                    _top_k_in_batch(ids, unit_vectors, query_batch, k)
                    for query_batch in side_input.blocks()
                )

    schema = "query_id long, match_id long, cosine double, score int"
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "match_id")
    )
    return (
        map_batches(corpus.toDF("id", "content"), find_candidates, schema)
        .select("query_id", rank.alias("hit_rank"), "match_id", "cosine")
        .filter(F.col("hit_rank") <= k)
    )


def _top_k_in_batch(
    ids: np.ndarray, unit_vectors: np.ndarray, queries: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    """Return each query's top `k` matches. `ids` must be ascending and few enough for the sort key to fit in int32."""
    query_ids, query_vectors = _unit_vectors(
        queries["id"], queries["vector"], unit_vectors.shape[1]
    )
    cosines = query_vectors @ unit_vectors.T
    scores = np.rint(cosines * _SCORE_SCALE).astype(np.int32)
    sort_keys = np.arange(len(ids), dtype=np.int32) - scores * len(ids)
    n_matches = min(k, len(ids))
    top_indices = np.partition(sort_keys, n_matches - 1, axis=1)[:, :n_matches] % len(
        ids
    )
    return pa.record_batch(
        {
            "query_id": np.repeat(query_ids, n_matches),
            "match_id": ids[top_indices].ravel(),
            "cosine": np.take_along_axis(cosines, top_indices, axis=1).ravel(),
            "score": np.take_along_axis(scores, top_indices, axis=1).ravel(),
        }
    )


def _unit_vectors(
    ids: pa.Array, vectors: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ids and L2-normalized float64 vectors, dropping null, zero and non-finite vectors."""
    ids = ids.filter(vectors.is_valid()).to_numpy().astype(np.int64)
    matrix = to_matrix(vectors.drop_null(), width).astype(np.float64)
    norms = np.sqrt(np.vecdot(matrix, matrix))
    is_valid = np.isfinite(norms) & (norms > 0)
    matrix /= np.where(is_valid, norms, 1)[:, None]
    return (ids, matrix) if is_valid.all() else (ids[is_valid], matrix[is_valid])
