"""Scan texts for credentials, using a trigram index to select candidate documents for each rule."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embedmill.llm.shuffles import document_key, prepare_join_side
from embedmill.llm.texts import text_or_empty
from embedmill.llm.trigram_index import (
    block_number,
    build_trigram_index,
    is_in_bitmap,
    search_trigram_index,
)
from embedmill.llm.trigram_queries import (
    MATCH_ALL,
    can_match_empty,
    build_trigram_query,
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret. The regex must behave identically in Java and Python.

    Matching is leftmost and non-overlapping. Matches are then discarded if their capture `group`
    has fewer than `min_length` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    def __post_init__(self) -> None:
        if can_match_empty(self.pattern):
            raise ValueError(
                f"The pattern of the rule {self.kind!r} can match an empty string."
            )


# Assignments to credential-like names, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*"
    ),
    SecretRule("github", r"\bgh[opsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abp]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return one row per secret: `doc_id`, `kind`, and the full match's `start` and `end` in code points.

    Each pattern is compiled to a Boolean trigram query, whose posting lists select the candidates to
    scan. A pattern with no required trigrams is run on every text. Pass a precomputed `index` of all
    trigrams to reuse it; otherwise one is built for these rules.

    End offsets are exclusive, and spans of different kinds may overlap. Empty texts produce no matches.
    Spans from duplicate rows are deduplicated, and a null `doc_id` is preserved.
    """
    queries = {
        rule: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    if index is None:
        index = build_trigram_index(
            docs, set().union(*(query.trigrams() for query in queries.values()))
        )
    candidates = prepare_join_side(
        search_trigram_index(index, list(queries.values())),
        nested_bytes=8 * len(queries),
    )
    candidate_filters = {
        rule: is_in_bitmap(F.col("candidates")[i]) for i, rule in enumerate(queries)
    }

    texts = docs.select(
        "doc_id", block_number(), document_key(docs).alias("document"), text_or_empty()
    )
    match_columns = [
        F.when(
            candidate_filters.get(rule, F.lit(True)),
            F.when(F.col("text").rlike(rule.pattern), _extract_matches(rule)),
        )
        for rule in rules
    ]
    matches = (
        texts.join(candidates, "block", "left")
        .select(
            "document", F.posexplode(F.array(match_columns)).alias("rule_no", "matches")
        )
        .select(
            "document", "rule_no", F.posexplode("matches").alias("match_no", "match")
        )
        .select("document", "rule_no", "match_no", "match.*")
        .distinct()
    )
    cumulative_window = Window.partitionBy("document", "rule_no").orderBy("match_no")
    spans = matches.withColumn(
        "end", F.sum(F.col("gap") + F.col("length")).over(cumulative_window)
    )
    return spans.filter("passes").select(
        F.col("document.doc_id").alias("doc_id"),
        F.lit([rule.kind for rule in rules])[F.col("rule_no")].alias("kind"),
        (F.col("end") - F.col("length")).alias("start"),
        "end",
    )


def _extract_matches(rule: SecretRule) -> Column:
    """Return each match's `gap` from the previous match, its `length`, and whether it `passes` the length check.

    Spark has no function that returns all match offsets, but they can be derived from these lengths.
    """
    full_matches, captures = (
        F.regexp_extract_all("text", F.lit(rule.pattern), group)
        for group in (0, rule.group)
    )
    return F.arrays_zip(
        F.transform(F.split("text", rule.pattern), lambda gap: F.length(gap)).alias(
            "gap"
        ),
        F.transform(full_matches, lambda match: F.length(match)).alias("length"),
        F.transform(captures, lambda value: F.length(value) >= rule.min_length).alias(
            "passes"
        ),
    )
