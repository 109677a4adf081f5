"""Group each leaf's templates into families using greedy leader clustering.

Frequent templates are processed in descending frequency, and each becomes a leader unless it is similar to
an earlier leader. Every template is then assigned to its first similar leader. Near-duplicate lines produce
hundreds of templates that share nearly all fields, so assigning them early avoids pairwise comparisons.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embedmill.cluster import checkpoint, checkpoint_with_metrics
from embedmill.llm.shuffles import lookup

WILDCARD = "<*>"

_CANDIDATE_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class FamilyRule:
    """Clustering thresholds. A template needs at least `min_lines` lines to become a leader.

    Two templates are similar if at least a `similarity` fraction of their tokens match, including a non-wildcard.
    """

    similarity: float
    min_lines: int

    def needed(self, tokens: Column | str) -> Column:
        """Return the minimum number of matching tokens required to reach `similarity`."""
        return F.ceil(F.round(F.size(tokens) * self.similarity, 6)).cast("int")

    def resembles(self, left_col: str, right_col: str) -> Column:
        def meets_threshold(matches: Column) -> Column:
            has_constant = (
                F.size(F.array_remove(F.array_compact(matches), WILDCARD)) > 0
            )
            return (
                F.size(F.array_compact(matches)) >= self.needed(matches)
            ) & has_constant

        left_tokens = F.split(left_col, " ")
        right_tokens = F.split(right_col, " ")
        return F.exists(
            F.array(
                F.zip_with(
                    left_tokens,
                    right_tokens,
                    lambda left, right: F.when(left == right, left),
                )
            ),
            meets_threshold,
        )


def assign_leaders(templates: DataFrame, rule: FamilyRule) -> DataFrame:
    """Return `template_id` and `leader_id` for each template that has a leader.

    `templates` must also have `leaf` and `n_lines` columns. Frequency ties go to the smaller ID, a hash of
    the template text. Most templates match their leaf's first leader in a single comparison, so only the
    rest are indexed by field.
    """
    is_frequent = F.col("n_lines") >= rule.min_lines
    ranked = templates.withColumn(
        "rank", F.struct((-F.col("n_lines")).alias("rarity"), "template_id")
    )
    first_leaders = (
        ranked.filter(is_frequent)
        .groupBy("leaf")
        .agg(F.min(F.struct("rank", "template")).alias("first"))
    )
    first_leaders = first_leaders.select(
        "leaf", "first.rank.template_id", "first.template"
    ).toDF("leaf", "leader_id", "leader")
    leader_id = F.when(rule.resembles("template", "leader"), F.col("leader_id"))
    compared = (
        lookup(ranked, first_leaders, "leaf", salt="template_id")
        .withColumn("leader_id", leader_id)
        .drop("leader")
    )
    is_unassigned = F.col("leader_id").isNull()
    compared, metrics = checkpoint_with_metrics(
        compared, may_lead=F.count_if(is_unassigned & is_frequent)
    )
    assigned = compared.filter(~is_unassigned).select("template_id", "leader_id")
    if not metrics["may_lead"]:
        return assigned

    unassigned = checkpoint(
        _with_prefixes(
            compared.filter(is_unassigned).drop("leader_id"), is_frequent, rule
        )
    )
    leaders = unassigned.join(
        _select_leaders(unassigned.filter(is_frequent), rule), "template_id", "semi"
    )
    top_leader_id = F.min("leader_rank")["template_id"]
    return assigned.union(
        _find_similar_templates(unassigned, _build_postings(leaders), leaders, rule)
        .groupBy("template_id")
        .agg(top_leader_id)
    )


def _with_prefixes(
    templates: DataFrame, is_frequent: Column, rule: FamilyRule
) -> DataFrame:
    """Add a `prefix` column for prefix filtering.

    Two templates that differ in at most k positions share one of their k + 1 rarest fields. Fields absent
    from all frequent templates count as the rarest, and are omitted because they cannot match.
    """
    tokens = templates.select(
        "template_id", "leaf", "n_lines", F.posexplode(F.split("template", " "))
    )
    fields = tokens.select(
        "template_id", "n_lines", F.xxhash64("leaf", "pos", "col").alias("field")
    )
    fields_with_counts = lookup(
        fields,
        fields.filter(is_frequent).groupBy("field").count(),
        "field",
        salt="template_id",
    )
    fields_by_rarity = F.sort_array(F.collect_list(F.struct("count", "field")))[
        "field"
    ].alias("prefix")
    prefix_length = F.size("prefix") - rule.needed(F.split("template", " ")) + 1
    with_sorted_fields = templates.join(
        fields_with_counts.groupBy("template_id").agg(fields_by_rarity).hint("merge"),
        "template_id",
    )
    return with_sorted_fields.filter(prefix_length > 0).withColumn(
        "prefix", F.slice("prefix", 1, prefix_length)
    )


def _select_leaders(pending: DataFrame, rule: FamilyRule) -> DataFrame:
    """Return the `template_id` of each leader among the frequent templates.

    Each iteration takes only the top-ranked templates per field as candidates. A template that is a candidate
    in all its fields has been compared with every earlier template it could match. The candidate limit
    grows until no templates are pending.
    """
    leader_dfs, candidate_limit = [], 1
    while candidate_limit:
        rank_in_field = F.row_number().over(Window.partitionBy("field").orderBy("rank"))
        candidate_postings = checkpoint(
            _build_postings(pending)
            .withColumn("place", rank_in_field)
            .filter(F.col("place") <= candidate_limit)
        )
        earlier_matches = checkpoint(
            _find_similar_templates(pending, candidate_postings, pending, rule).filter(
                F.col("leader_id") != F.col("template_id")
            )
        )
        fully_compared = (
            candidate_postings.groupBy("template_id", "n_fields")
            .count()
            .filter(F.col("count") == F.col("n_fields"))
        )
        leader_dfs.append(
            checkpoint(
                fully_compared.select("template_id").join(
                    earlier_matches, "template_id", "anti"
                )
            )
        )
        assigned = lookup(
            earlier_matches,
            leader_dfs[-1].toDF("leader_id"),
            "leader_id",
            salt="template_id",
        ).select("template_id")
        pending, metrics = checkpoint_with_metrics(
            pending.join(leader_dfs[-1].union(assigned), "template_id", "anti")
        )
        candidate_limit = min(
            candidate_limit * _CANDIDATE_GROWTH_FACTOR, metrics["count"]
        )
    return reduce(DataFrame.union, leader_dfs)


def _build_postings(templates: DataFrame) -> DataFrame:
    prefixes = templates.select(
        "template_id", "rank", F.size("prefix").alias("n_fields"), "prefix"
    )
    return prefixes.withColumn("field", F.explode("prefix")).drop("prefix")


def _find_similar_templates(
    templates: DataFrame,
    candidate_postings: DataFrame,
    candidate_texts: DataFrame,
    rule: FamilyRule,
) -> DataFrame:
    """Pair each template with similar templates in `candidate_postings`, limited to itself and earlier ranks."""
    candidate_postings = candidate_postings.select("field", "template_id", "rank").toDF(
        "field", "leader_id", "leader_rank"
    )
    field_matches = lookup(
        _build_postings(templates),
        candidate_postings,
        "field",
        salt="template_id",
        nested_bytes=24,
    )
    pairs = field_matches.filter(F.col("leader_rank") <= F.col("rank")).select(
        "template_id", "leader_id", "leader_rank"
    )
    pairs = pairs.distinct().join(
        templates.select("template_id", "template").hint("merge"), "template_id"
    )
    candidate_texts = candidate_texts.select("template_id", "template").toDF(
        "leader_id", "leader"
    )
    pairs_with_text = lookup(pairs, candidate_texts, "leader_id", salt="template_id")
    return pairs_with_text.filter(rule.resembles("template", "leader")).drop(
        "template", "leader"
    )
