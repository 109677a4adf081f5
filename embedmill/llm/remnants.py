"""Find residual fragments of near-duplicates left by line-level deduplication.

In a large cluster of near-duplicates, only the first document retains the shared lines. The others are
reduced to their edited lines, so document-level similarity no longer detects them.
"""

from functools import lru_cache, partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embedmill.llm.chosen_path import ChosenPath
from embedmill.llm.near_duplicates import find_near_duplicates
from embedmill.llm.shuffles import compact_checkpoint, prepare_join_side, lookup
from embedmill.llm.texts import text_or_empty
from embedmill.tasks import Batches, map_batches


def find_residual_duplicates(
    docs: DataFrame, original_docs: DataFrame, join: ChosenPath = ChosenPath()
) -> DataFrame:
    """Return the `doc_id` of each near-duplicate in `docs` whose remaining text adds little to an earlier one.

    Clusters come from `find_near_duplicates` on `original_docs`, the texts before line deduplication. To
    preserve pages that only shared boilerplate, a document is retained if its novel words are a majority of
    its remaining words and exceed the shingle size. A word is novel if no bigram shared with the cluster's
    first document covers it. Documents with no `doc_id` or no original are also retained.
    """
    clusters = find_near_duplicates(original_docs, join).select(
        "doc_id", "component_id"
    )
    members = compact_checkpoint(
        clusters.join(docs.select("doc_id").hint("merge"), "doc_id", "semi")
    )
    canonical_ids = members.groupBy("component_id").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("size")
    )
    canonical_ids = compact_checkpoint(canonical_ids.filter(F.col("size") > 1))
    duplicates = lookup(members, canonical_ids, "component_id", salt="doc_id").filter(
        F.col("doc_id") != F.col("first_id")
    )
    residual_texts = docs.select("doc_id", text_or_empty()).join(
        prepare_join_side(duplicates.select("doc_id", "first_id")), "doc_id"
    )
    canonical_texts = original_docs.select("doc_id", text_or_empty()).toDF(
        "first_id", "whole"
    )
    canonical_texts = canonical_texts.join(
        prepare_join_side(canonical_ids.select("first_id")), "first_id", "semi"
    ).distinct()
    pairs = lookup(residual_texts, canonical_texts, "first_id", salt="doc_id")
    text_columns = (F.col(name).cast("binary") for name in ("text", "whole"))
    return map_batches(
        pairs.select(F.col("doc_id").cast("long"), *text_columns),
        partial(_filter_residual_duplicates, join),
        "doc_id long",
    )


def _filter_residual_duplicates(join: ChosenPath, batches: Batches) -> Batches:
    get_bigrams = lru_cache(16)(lambda text: set(pairwise(text.lower().split())))

    def is_residual_duplicate(text: pa.Scalar, canonical_text: pa.Scalar) -> bool:
        words = text.as_py().lower().split()
        canonical_bigrams = get_bigrams(canonical_text.as_py())
        is_shared = [
            False,
            *(bigram in canonical_bigrams for bigram in pairwise(words)),
            False,
        ]
        novel_word_count = len(words) - sum(map(any, pairwise(is_shared)))
        return novel_word_count <= max(join.shingle_words, len(words) // 2)

    for batch in batches:
        yield batch.select(["doc_id"]).filter(
            pa.array(
                map(is_residual_duplicate, batch["text"], batch["whole"]), pa.bool_()
            )
        )
