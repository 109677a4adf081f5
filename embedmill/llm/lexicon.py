"""Compute exact token counts for a corpus and map tokens to the network's input symbols.

Tokens are ASCII-lowercased words, identified by a 64-bit hash, plus one end token per text. The most
frequent words get a dedicated symbol, and the rest are bucketed into shared symbols by suffix.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embedmill.arrays import pack_lists
from embedmill.cluster import checkpoint
from embedmill.llm.gru import END_SYMBOL
from embedmill.llm.texts import Words, hash_strings, rebatch_by_text_bytes
from embedmill.tasks import Batches, map_batches

SMOOTHING = 0.1
ENCODED_COLUMNS = (
    "n_tokens long, n_known long, log_counts double, symbols binary, rare array<long>"
)

_END_TOKEN = 0
_BATCH_BYTES = 4 << 20
_BANDS_PER_DOUBLING = 16


@dataclass(frozen=True)
class Lexicon:
    """Sorted frequent `tokens` with their `counts` and `symbols`, plus corpus-wide totals.

    `masses` holds, for each symbol, the sum of the smoothed counts of all tokens mapped to it.
    """

    tokens: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    masses: np.ndarray
    total: int
    distinct: int

    def encode(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        """Encode each text into the `ENCODED_COLUMNS`.

        `n_known` and `log_counts` (the sum of log10 smoothed counts) cover only frequent tokens. All other
        tokens are listed in `rare`.
        """
        tokens, symbols, codes, offsets = _tokenize(texts, len(self.masses))
        order = np.argsort(tokens)
        lexicon_indices = np.empty_like(order)
        lexicon_indices[order] = np.searchsorted(self.tokens[:-1], tokens[order])
        is_frequent = self.tokens[lexicon_indices] == tokens
        counts = np.where(is_frequent, self.counts[lexicon_indices], 0)
        log_counts = np.where(is_frequent, np.log10(counts + SMOOTHING), 0)
        rare_positions = np.flatnonzero(~is_frequent[codes])
        symbols = np.where(is_frequent, self.symbols[lexicon_indices], symbols).astype(
            "<u2"
        )
        return {
            "n_tokens": np.diff(offsets),
            "n_known": np.add.reduceat(
                (counts > 0)[codes], offsets[:-1], dtype=np.int64
            ),
            "log_counts": np.add.reduceat(log_counts[codes], offsets[:-1]),
            "symbols": pack_lists(symbols[codes], offsets),
            "rare": pa.ListArray.from_arrays(
                np.searchsorted(rare_positions, offsets), tokens[codes[rare_positions]]
            ),
        }


def count_tokens(texts: DataFrame, symbol_count: int) -> DataFrame:
    """Return the `count` and shared `symbol` of every distinct `token` in the `text` column."""

    def count_batch_tokens(batches: Batches) -> Batches:
        for batch in rebatch_by_text_bytes(batches, step_bytes=_BATCH_BYTES):
            tokens, symbols, codes, _ = _tokenize(batch["text"], symbol_count)
            counts = np.bincount(codes, minlength=len(tokens))
            yield pa.record_batch(
                {"token": tokens, "symbol": symbols, "count": counts}
            ).filter(counts > 0)

    partial_counts = map_batches(
        texts.select("text"), count_batch_tokens, "token long, symbol int, count long"
    )
    aggregations = [F.min("symbol").alias("symbol"), F.sum("count").alias("count")]
    return checkpoint(partial_counts.groupBy("token").agg(*aggregations))


def build_lexicon(counts: DataFrame, symbol_count: int, max_tokens: int) -> Lexicon:
    """Build a lexicon from the output of `count_tokens`, keeping up to `max_tokens` words plus the end token."""
    band = F.floor(F.log2("count") * _BANDS_PER_DOUBLING)
    aggregations = [F.count("*").alias("distinct"), F.sum("count").alias("total")]
    histogram = (
        counts.groupBy("symbol", band.alias("band")).agg(*aggregations).toArrow()
    )
    shared_symbols, bands, distinct_counts, totals = (
        column.to_numpy() for column in histogram.columns
    )
    cumulative_distinct = np.cumsum(np.bincount(bands, distinct_counts)[::-1])
    is_frequent = (band >= int(np.sum(cumulative_distinct > max_tokens))) & (
        F.col("token") != _END_TOKEN
    )
    frequent_words = (
        counts.filter(is_frequent)
        .toArrow()
        .sort_by([("count", "descending"), ("token", "ascending")])
    )

    tokens = np.append(_END_TOKEN, frequent_words["token"].to_numpy())
    token_counts = np.append(
        totals[shared_symbols == END_SYMBOL].sum(), frequent_words["count"].to_numpy()
    )
    symbols = np.append(END_SYMBOL, frequent_words["symbol"].to_numpy())
    # Every shared symbol also reserves mass for out-of-vocabulary words.
    masses = (
        np.bincount(shared_symbols, totals + SMOOTHING * distinct_counts, symbol_count)
        + SMOOTHING
    )
    dedicated_ids = np.arange(min(len(tokens), symbol_count // 2))
    masses -= np.bincount(
        symbols[dedicated_ids], token_counts[dedicated_ids] + SMOOTHING, symbol_count
    )
    masses[dedicated_ids], symbols[dedicated_ids] = (
        token_counts[dedicated_ids] + SMOOTHING,
        dedicated_ids,
    )
    order = np.argsort(tokens)
    return Lexicon(
        tokens[order],
        token_counts[order],
        symbols[order],
        masses,
        int(totals.sum()),
        int(distinct_counts.sum()),
    )


def _tokenize(texts: pa.Array, symbol_count: int) -> tuple[np.ndarray, ...]:
    """Return the distinct tokens, their shared symbols, the dictionary-encoded texts and the text offsets."""
    words = Words.of(pc.ascii_lower(texts))
    suffixes = pc.utf8_slice_codeunits(words.vocabulary, -2).dictionary_encode()
    first_shared_symbol = symbol_count // 2
    suffix_symbols = first_shared_symbol + hash_strings(suffixes.dictionary) % (
        symbol_count - first_shared_symbol
    )
    tokens = np.append(hash_strings(words.vocabulary).view(np.int64), _END_TOKEN)
    symbols = np.append(
        suffix_symbols.astype(np.int32)[suffixes.indices.to_numpy()],
        np.int32(END_SYMBOL),
    )
    codes = np.insert(words.codes, words.offsets[1:], len(tokens) - 1).astype(np.intp)
    return tokens, symbols, codes, words.offsets + np.arange(len(texts) + 1)
