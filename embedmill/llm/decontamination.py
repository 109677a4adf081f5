"""Detect benchmark contamination in training documents, tolerating word substitutions.

A spaced seed hashes only the positions of a word window that its mask selects, so a substitution at any other
position leaves the hash unchanged (Ma et al., 2002). Documents and benchmark items are joined on their seeds,
and each candidate is verified by comparing the surrounding words. For seeds shared by many items, such as
those in a question template, the join key also includes a rare nearby word.
"""

import math
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embedmill.arrays import to_struct_array
from embedmill.cluster import checkpoint, checkpoint_with_metrics
from embedmill.llm.bloom_filter import BloomFilter
from embedmill.llm.shuffles import lookup
from embedmill.llm.texts import (
    Words,
    hash_windows,
    text_or_empty,
    rebatch_by_text_bytes,
)
from embedmill.tasks import Batches, map_batches

# Whenever 13 of 17 consecutive words match, at least one of these masks selects only matching words.
MASKS = ("111111", "111010011", "1110010101", "10110001011", "11001010011")

# Seeds that occur more often than this in the benchmark get a context word added to their join key.
MAX_SEED_USES = 8

# Smoothing prior for phrase frequency: it has the weight of _PRIOR_WORDS words of general text and assumes
# that each byte makes a phrase _RARITY_PER_BYTE times rarer.
_PRIOR_WORDS = 4_000_000
_RARITY_PER_BYTE = 5
_PASSAGE_WORDS = 64
_PASSAGES_SCHEMA = "array<struct<first long, words array<long>, seeds array<struct<position long, seed long>>>>"


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as a span of at most `window` words, of which `min_matches` match a benchmark item.

    Changing these thresholds requires different masks to keep full recall. An item shorter than the window
    must match the same fraction of its words, but at least `min_tolerant` (or all, if it has fewer). An item
    of at most `line_words` words must match a whole line.

    A short match may just be a common phrase. It only counts if the other documents containing it number at
    most one per `evidence_per_word` ** m corpus words, where m is how many words it falls short of
    `min_matches`. For a three-word match, that is about one per million.
    """

    min_matches: int = 13
    window: int = 17
    masks: tuple[str, ...] = MASKS
    min_tolerant: int = 5
    line_words: int = 2
    evidence_per_word: float = 4

    def needed(self, length: int) -> int:
        """Return the number of matching words required for an item of `length` words."""
        scaled_matches = math.ceil(length * self.min_matches / self.window)
        return min(max(scaled_matches, self.min_tolerant), length, self.min_matches)

    def light_masks(self) -> dict[str, list[int]]:
        """Return masks for items requiring fewer than `min_matches` matches, mapped to the item lengths they cover.

        If an item is split into k + 2 equal blocks, k substitutions leave two intact, so each mask is a block pair.
        """
        lengths_by_mask = {}
        for length in range(1, self.window):
            if self.needed(length) < self.min_matches:
                max_mismatches = length - self.needed(length)
                block_size = length // (max_mismatches + 2)
                pairs = [
                    "1" * block_size + "0" * block_size * gap + "1" * block_size
                    for gap in range(max_mismatches + 1)
                ]
                for mask in pairs if max_mismatches else ["1" * length]:
                    lengths_by_mask.setdefault(mask, []).append(length)
        return lengths_by_mask


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Find overlaps between documents and a `benchmark` (`item_id`, `text`), ignoring case and punctuation.

    Returns one row per input row with `doc_id`, `contaminated` and the sorted `overlaps`. Each overlap has
    `start` and `end` (exclusive) word offsets into the document, and an `item_id`. Empty documents and items
    never match. Rows are independent, so ids may be duplicated or null. Duplicate items are reported once.
    """
    n_bytes = F.octet_length(F.regexp_replace("text", r"[^\p{L}\p{N}]+", "")).alias(
        "n_bytes"
    )
    items = _split_passages(
        benchmark.select("item_id", n_bytes, text_or_empty()),
        rule,
        rule.light_masks(),
        None,
    )
    seed_filter = docs.sparkSession.sparkContext.broadcast(
        BloomFilter.of(_explode_seeds(items), "seed")
    )
    short_lengths = set(
        items.filter(F.col("n_words") < rule.window)
        .agg(F.collect_set("n_words"))
        .first()[0]
    )
    light_masks = {
        mask: lengths
        for mask, lengths in rule.light_masks().items()
        if short_lengths.intersection(lengths)
    }
    texts = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), text_or_empty()
    )
    texts = _split_passages(texts, rule, light_masks, seed_filter)

    item_words = items.select(
        "passage", "row_no", "item_id", "n_words", "n_bytes", "first", "words"
    ).toDF(
        "item_passage",
        "item_no",
        "item_id",
        "item_length",
        "item_bytes",
        "item_first",
        "item_words",
    )
    text_words = texts.select("passage", "row_no", "text_hash", "first", "words")
    candidates = _hits(texts, items, rule).distinct().join(text_words, "passage")
    candidates = lookup(
        candidates,
        item_words,
        "item_passage",
        salt="passage",
        nested_bytes=8 * F.size("item_words"),
    )

    spans = _verify_alignments(candidates, rule)
    if light_masks:
        corpus_words = (
            texts.filter("is_first").agg(F.zeroifnull(F.sum("n_words"))).first()[0]
        )
        spans = _drop_common_phrases(spans, corpus_words, rule)
    spans = spans.groupBy("row_no", "item_id", "shift")
    spans = spans.agg(F.min("start").alias("start"), F.max("end").alias("end"))
    overlaps = F.sort_array(F.collect_set(F.struct("start", "end", "item_id"))).alias(
        "overlaps"
    )
    overlaps_by_row = spans.groupBy("row_no").agg(overlaps)
    return (
        texts.filter("is_first")
        .join(overlaps_by_row, "row_no", "left")
        .select(
            "doc_id",
            F.col("overlaps").isNotNull().alias("contaminated"),
            F.coalesce("overlaps", F.array()).alias("overlaps"),
        )
    )


def _split_passages(
    df: DataFrame, rule: OverlapRule, light: dict, wanted: Broadcast | None
) -> DataFrame:
    """Return one row with a unique id per passage that contains seeds, and at least one row per text.

    If the Bloom filter `wanted` is given, only seeds that pass it are kept, so very few words are stored or shuffled.
    """
    schema = (
        f"{df.drop('text').schema.toDDL()}, n_words long, passages {_PASSAGES_SCHEMA}"
    )
    with_passages = map_batches(df, partial(_add_passages, rule, light, wanted), schema)
    numbered = with_passages.withColumn("row_no", F.monotonically_increasing_id())
    exploded = numbered.select(
        "*", F.posexplode_outer("passages").alias("place", "one")
    )
    exploded = exploded.select(
        "*", "one.*", (F.zeroifnull("place") == 0).alias("is_first")
    )
    return checkpoint(
        exploded.drop("passages", "place", "one").withColumn(
            "passage", F.monotonically_increasing_id()
        )
    )


def _explode_seeds(passages: DataFrame) -> DataFrame:
    return passages.select("passage", F.inline("seeds"))


def _hits(texts: DataFrame, items: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return a candidate alignment (`passage`, `item_passage`, `shift`) for every shared join key."""
    text_keys = _explode_seeds(texts)
    item_keys = _explode_seeds(items)
    frequent, metrics = checkpoint_with_metrics(
        item_keys.groupBy("seed").count().filter(F.col("count") > MAX_SEED_USES)
    )
    if metrics["count"]:
        text_keys, text_contexts = _add_context_keys(texts, frequent, rule)
        item_keys, item_contexts = _add_context_keys(items, frequent, rule)
        text_keys = text_keys.union(text_contexts.select("passage", "position", "key"))
        item_keys = item_keys.union(
            _select_rarest_contexts(checkpoint(item_contexts), rule)
        )
    joined = lookup(
        text_keys,
        item_keys.toDF("item_passage", "item_position", "seed"),
        "seed",
        salt="passage",
    )
    return joined.select(
        "passage",
        "item_passage",
        (F.col("position") - F.col("item_position")).alias("shift"),
    )


def _add_context_keys(
    passages: DataFrame, frequent: DataFrame, rule: OverlapRule
) -> tuple[DataFrame, DataFrame]:
    """Return the infrequent seeds, and a composite `key` for each `frequent` seed and word within a window of it."""
    seeds = lookup(
        _explode_seeds(passages), frequent, "seed", salt="passage", how="left"
    )
    hot_seeds = seeds.filter(F.col("count").isNotNull()).join(
        passages.drop("seeds").hint("merge"), "passage"
    )
    pos = (F.col("position") - F.col("first")).cast("int")
    offsets = F.sequence(
        F.greatest(-pos, F.lit(1 - rule.window)),
        F.least(F.size("words") - pos, F.lit(rule.window)) - 1,
    )
    keys = F.transform(
        offsets, lambda offset: F.xxhash64("seed", offset, F.get("words", pos + offset))
    )
    contexts = hot_seeds.select(
        "passage",
        "position",
        "seed",
        "n_words",
        F.posexplode(keys).alias("place", "key"),
    )
    return (
        seeds.filter(F.col("count").isNull()).select("passage", "position", "seed"),
        contexts,
    )


def _select_rarest_contexts(contexts: DataFrame, rule: OverlapRule) -> DataFrame:
    """Select the least frequent context keys in each window around an item's seed.

    An overlap with at most k mismatches in a window contains one of any k + 1 keys, so k + 1 are enough.
    """
    with_counts = lookup(
        contexts, contexts.groupBy("key").count(), "key", salt="passage"
    )
    ordered_keys = F.sort_array(
        F.collect_list(F.struct("place", F.struct("count", "key").alias("word")))
    )["word"]
    seed_contexts = with_counts.groupBy("passage", "position", "seed", "n_words").agg(
        ordered_keys.alias("near")
    )
    width = F.least(F.size("near"), F.lit(rule.window))

    def get_rarest_keys(start: Column) -> Column:
        return F.slice(
            F.sort_array(F.slice("near", start, width)),
            1,
            width - _required_matches("n_words", rule) + 1,
        )["key"]

    keys = F.flatten(
        F.transform(F.sequence(F.lit(1), F.size("near") - width + 1), get_rarest_keys)
    )
    return seed_contexts.select(
        "passage", "position", F.explode(F.array_distinct(keys))
    )


def _verify_alignments(candidates: DataFrame, rule: OverlapRule) -> DataFrame:
    """Keep candidates with enough matching words in a window, and add each matching span's `start` and `end`."""
    item_offset = F.col("first") - F.col("shift") - F.col("item_first")
    required_matches = _required_matches("item_length", rule)

    def position_if_equal(word, index):
        return F.when(
            word == F.get("item_words", (index + item_offset).cast("int")),
            F.col("first") + index,
        )

    def span_if_within_window(start, index):
        end = F.get("matches", (index + required_matches - 1).cast("int")) + 1
        return F.when(
            end - start <= rule.window, F.struct(start.alias("start"), end.alias("end"))
        )

    matched = candidates.withColumn(
        "matches", F.array_compact(F.transform("words", position_if_equal))
    )
    spans = F.array_compact(F.transform("matches", span_if_within_window))
    return matched.select("*", F.inline(spans)).drop("words", "item_words", "matches")


def _required_matches(length_col: str, rule: OverlapRule) -> Column:
    by_length = F.lit([rule.needed(length) for length in range(rule.window + 1)])
    return F.get(by_length, F.least(length_col, F.lit(rule.window)).cast("int"))


def _drop_common_phrases(
    spans: DataFrame, corpus_words: int, rule: OverlapRule
) -> DataFrame:
    """Drop the spans of short items that are too frequent for their length. Duplicate texts count once."""
    spans = checkpoint(spans)
    shortfall = (rule.min_matches - _required_matches("item_length", rule)).alias(
        "lacking"
    )
    doc_counts = spans.filter(shortfall > 0).groupBy("item_no", "item_bytes", shortfall)
    doc_counts = doc_counts.agg(
        (F.count_distinct("text_hash") - 1).alias("other_texts")
    )
    prior_count = _PRIOR_WORDS * F.pow(F.lit(_RARITY_PER_BYTE), -F.col("item_bytes"))
    rate = (F.col("other_texts") + prior_count) / (corpus_words + _PRIOR_WORDS)
    common = doc_counts.filter(
        rate * F.pow(F.lit(rule.evidence_per_word), "lacking") > 1
    ).select("item_no", "lacking")
    return lookup(spans, common, "item_no", salt="row_no", how="left").filter(
        F.col("lacking").isNull()
    )


def _add_passages(
    rule: OverlapRule, light: dict, wanted: Broadcast | None, batches: Batches
) -> Batches:
    for batch in rebatch_by_text_bytes(batches):
        words = normalized_words(batch["text"])
        hashes = words.hashes()
        scopes = {
            mask: (words.offsets, None if wanted else lengths)
            for mask, lengths in light.items()
        }
        if wanted and (
            line_masks := [
                mask
                for mask, lengths in light.items()
                if max(lengths) <= rule.line_words
            ]
        ):
            lines = normalized_words(pc.split_pattern(batch["text"], "\n").flatten())
            scopes |= {mask: (lines.offsets, light[mask]) for mask in line_masks}
        scopes |= dict.fromkeys(rule.masks, (words.offsets, None))
        positions, seeds = _find_seeds(hashes, scopes, wanted and wanted.value)
        passages = _build_passages(
            hashes.view(np.int64), words.offsets, positions, seeds, rule.window
        )
        with_counts = batch.drop_columns("text").append_column(
            "n_words", pa.array(words.counts)
        )
        yield with_counts.append_column("passages", passages)


def normalized_words(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase words with non-alphanumeric characters removed."""
    words = Words.of(texts)
    vocabulary = pc.utf8_lower(words.vocabulary)
    needs_cleaning = pc.invert(pc.utf8_is_alnum(vocabulary))
    cleaned = pc.replace_substring_regex(
        vocabulary.filter(needs_cleaning), r"[^\pL\pN]+", ""
    )
    return words.respelled(pc.replace_with_mask(vocabulary, needs_cleaning, cleaned))


def _find_seeds(
    hashes: np.ndarray,
    scopes: dict[str, tuple[np.ndarray, list[int] | None]],
    wanted: BloomFilter | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of all seeds within their mask's scope, sorted by position.

    A scope holds the offsets of texts or lines and, optionally, the lengths they are restricted to.
    """
    position_chunks, seed_chunks = [], []
    for mask, (offsets, lengths) in scopes.items():
        seeds = hash_windows(
            hashes,
            [index for index, bit in enumerate(mask) if bit == "1"],
            crc32(mask.encode()),
        )
        positions = np.arange(len(seeds)) if wanted is None else wanted.find(seeds)
        end_indices = np.searchsorted(offsets, positions, "right")
        in_scope = positions + len(mask) <= offsets[end_indices]
        if lengths:
            in_scope &= np.isin(
                offsets[end_indices] - offsets[end_indices - 1], lengths
            )
        positions = positions[in_scope]
        position_chunks.append(positions)
        seed_chunks.append(seeds[positions].view(np.int64))
    positions = np.concatenate(position_chunks)
    seeds = np.concatenate(seed_chunks)
    order = np.argsort(positions, kind="stable")
    return positions[order], seeds[order]


def _build_passages(
    hashes: np.ndarray,
    offsets: np.ndarray,
    positions: np.ndarray,
    seeds: np.ndarray,
    margin: int,
) -> pa.ListArray:
    """Group each text's seeds into chunks of `_PASSAGE_WORDS` words, with up to `margin` context words per side."""
    text_indices = np.searchsorted(offsets, positions, "right") - 1
    local_positions = positions - offsets[text_indices]
    bounds = np.append(
        np.flatnonzero(
            np.diff(positions - local_positions % _PASSAGE_WORDS, prepend=-1)
        ),
        len(seeds),
    )
    passage_to_text = text_indices[bounds[:-1]]
    starts = np.maximum(positions[bounds[:-1]] - margin, offsets[passage_to_text])
    ends = np.minimum(positions[bounds[1:] - 1] + margin, offsets[passage_to_text + 1])
    passages = to_struct_array(
        first=starts - offsets[passage_to_text],
        words=pa.array(
            [hashes[start:end] for start, end in zip(starts, ends)],
            pa.list_(pa.int64()),
        ),
        seeds=pa.ListArray.from_arrays(
            bounds, to_struct_array(position=local_positions, seed=seeds)
        ),
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(passage_to_text, np.arange(len(offsets))), passages
    )
