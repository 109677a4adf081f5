"""An inverted index from trigrams to documents, with postings stored as bitmaps over blocks of 64 ids.

Rows with the same `doc_id` share a bit, and a null `doc_id` is treated as 0. This can cause false
positives in a search, but never false negatives.
"""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embedmill.llm.trigram_queries import Query

_PASSAGE_CHARS = 4096


def build_trigram_index(
    docs_df: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Return one row per `trigram` and `block`, with a `postings` bitmap of the documents containing the trigram.

    Texts are lowercased. A full index is worth persisting because it can be reused for rules added
    later. For a single scan, it is cheaper to index only the required `trigrams`.
    """
    texts_df = docs_df.select("doc_id", F.lower("text").alias("text"))
    if trigrams is None:
        # Split long texts into passages that overlap by two characters to bound the size of each trigram array.
        passage_pattern = (
            rf"(?s)(?=(.{{3,{_PASSAGE_CHARS + 2}}})).{{1,{_PASSAGE_CHARS}}}"
        )
        texts_df = texts_df.withColumn(
            "text", F.explode(F.regexp_extract_all("text", F.lit(passage_pattern), 1))
        )
        trigram_array = F.array_distinct(
            F.regexp_extract_all("text", F.lit(r"(?s)(?=(...))."), 1)
        )
    else:
        matches = [
            F.when(F.col("text").contains(trigram), trigram)
            for trigram in sorted(trigrams)
        ]
        trigram_array = F.array(matches).cast("array<string>")
    pairs_df = texts_df.select(
        "doc_id", F.explode(trigram_array).alias("trigram")
    ).dropna(subset="trigram")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), _bit_index())
    return pairs_df.groupBy("trigram", block_number()).agg(
        F.bit_or(bit).alias("postings")
    )


def search_trigram_index(index_df: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each `block` that has a document matching any query, with one `candidates` bitmap per query."""
    trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    postings_map = F.map_from_entries(F.collect_list(F.struct("trigram", "postings")))
    blocks_df = (
        index_df.filter(F.col("trigram").isin(trigrams))
        .groupBy("block")
        .agg(postings_map.alias("postings"))
    )
    bitmaps = F.array([_postings_bitmap(query) for query in queries]).cast(
        "array<long>"
    )
    return blocks_df.select("block", bitmaps.alias("candidates")).filter(
        F.exists("candidates", lambda x: x != 0)
    )


def block_number() -> Column:
    return F.shiftright(_numeric_doc_id(), 6).alias("block")


def is_in_bitmap(bitmap: Column) -> Column:
    """Check whether the bit for the row's document is set in `bitmap`, which must belong to the row's block."""
    return F.bit_get(bitmap, _bit_index()) == 1


def _numeric_doc_id() -> Column:
    return F.zeroifnull(F.col("doc_id").cast("long"))


def _bit_index() -> Column:
    return _numeric_doc_id().bitwiseAND(63).cast("int")


def _postings_bitmap(term: Query | str) -> Column:
    if isinstance(term, str):
        return F.zeroifnull(F.try_element_at("postings", F.lit(term)))
    bitmaps = [_postings_bitmap(subterm) for subterm in sorted(term.terms, key=str)]
    return reduce(
        lambda left, right: (
            left.bitwiseAND(right) if term.needs_all else left.bitwiseOR(right)
        ),
        bitmaps,
    )
