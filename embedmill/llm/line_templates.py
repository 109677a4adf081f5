"""Remove boilerplate lines by mining their templates, as log parsers do (He et al., 2017).

A fixed-depth tree groups lines into leaves by token count and leading tokens. Within a leaf, tokens that
occur frequently at the same position are constants and the rest are variable fields. Each variant is then
merged into the most frequent similar template. Unlike an online log parser, which works line by line,
this uses aggregate counts, so the result is independent of row order.

Long lines have a lower threshold: they count as duplicate passages once they appear verbatim in a few texts.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embedmill.cluster import checkpoint, checkpoint_with_metrics
from embedmill.llm.shuffles import (
    count_matching_keys,
    document_key,
    prepare_join_side,
    lookup,
)
from embedmill.llm.template_families import WILDCARD, FamilyRule, assign_leaders

_KEY_BYTES = 32
_RARE_SPACES = "\t\v\f\r"
_TOKEN_WITH_A_DIGIT = r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+"
# Any character except a space, letter or digit. The first class avoids a Unicode table lookup for most characters.
_PUNCTUATION = r"[[^ a-z]&&[^\p{L}\p{M}\p{N}]]"


@dataclass(frozen=True)
class TemplateTree:
    """Settings for grouping lines into templates and classifying templates as boilerplate.

    Tokens containing a digit are always variable. A line has a template if at least a `similarity` fraction
    of its tokens match other lines in its leaf. A template is recurring if it appears in at least
    `min_documents` documents. Lines of up to `short_tokens` tokens can recur by chance, so they must appear
    in `chance_factor` times as many documents as their word frequencies predict. Lines containing only
    numbers have no template.

    A line longer than `passage_tokens` tokens is a passage if it appears verbatim in two distinct texts.
    Shorter lines require proportionally more texts, up to the threshold for templates.
    """

    leading_tokens: int = 2
    similarity: float = 0.7
    min_documents: int = 10
    short_tokens: int = 2
    chance_factor: float = 5
    passage_tokens: int = 50

    @property
    def families(self) -> FamilyRule:
        return FamilyRule(self.similarity, min_lines=self.min_documents)


def drop_template_lines(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    keep_first: bool = True,
    passages: bool = True,
) -> DataFrame:
    """Remove recurring template lines from each row's `text`, and duplicate passages if `passages` is set.

    With `keep_first`, a template's lines are kept in the document with the smallest `doc_id`, so one copy
    of duplicated text remains. Other columns pass through, and `n_dropped_lines` is added or replaced.
    A null text stays null. Duplicate rows count as one document and get the same result; a row with a null
    `doc_id` is never considered first. If a line is similar to two equally frequent templates, the tie goes
    to the one whose text has the smaller `xxhash64`.
    """
    line_index = _index_lines(docs, tree)
    occurrences = _find_occurrences(
        *_mine_templates(docs, line_index, tree), "template_id"
    )
    if passages:
        occurrences = occurrences.union(
            _find_occurrences(
                line_index, _find_recurring_passages(line_index, tree), "wording"
            )
        )
    return _drop_lines(docs, occurrences, keep_first)


def drop_repeated_passages(
    docs: DataFrame, tree: TemplateTree = TemplateTree(), keep_first: bool = True
) -> DataFrame:
    """Like `drop_template_lines`, but remove only duplicate passages."""
    line_index = _index_lines(docs, tree)
    return _drop_lines(
        docs,
        _find_occurrences(
            line_index, _find_recurring_passages(line_index, tree), "wording"
        ),
        keep_first,
    )


def find_recurring_templates(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return each `template` or passage that `drop_template_lines` removes, with `n_documents` and `first_doc_id`."""
    line_index = _index_lines(docs, tree)
    template_lines, templates = _mine_templates(docs, line_index, tree)
    passage_lines = lookup(
        _split_lines(docs, tree),
        _find_recurring_passages(line_index, tree),
        "wording",
        salt="document",
    )
    passage_lines = passage_lines.join(
        _find_occurrences(template_lines, templates, "template_id"),
        ["document", "line_no"],
        "anti",
    )
    passages = passage_lines.groupBy(F.col("line").alias("template"), "first_doc_id")
    passages = passages.agg(F.count_distinct("document").alias("n_documents"))
    return templates.select("template", "n_documents", "first_doc_id").unionByName(
        passages
    )


def _find_occurrences(
    lines: DataFrame, recurring: DataFrame, join_key: str
) -> DataFrame:
    matches = lookup(
        lines, recurring.select(join_key, "first_doc_id"), join_key, salt="document"
    )
    return matches.select("document", "line_no", "first_doc_id")


def _drop_lines(docs: DataFrame, occurrences: DataFrame, keep_first: bool) -> DataFrame:
    if keep_first:
        is_duplicate = F.col("document.doc_id") != F.col("first_doc_id")
        occurrences = occurrences.filter(F.coalesce(is_duplicate, F.lit(True)))
    lines_to_drop = occurrences.groupBy("document").agg(
        F.collect_set("line_no").alias("dropped")
    )
    lines_to_drop = prepare_join_side(
        lines_to_drop, nested_bytes=_KEY_BYTES + 4 * F.size("dropped")
    )

    rows = docs.select(document_key(docs).alias("document"), F.struct("*").alias("row"))
    rows = rows.join(lines_to_drop, "document", "left").withColumn(
        "lines", F.split("row.text", "\n")
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda line_no: F.get("lines", line_no)), "\n"
    )
    row = F.col("row").withField("text", F.coalesce(cleaned_text, "row.text"))
    row = row.withField(
        "n_dropped_lines", F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long")
    )
    return rows.select(row.alias("row")).select("row.*")


def _find_recurring_passages(line_index: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return the `wording` hash and `first_doc_id` of lines that appear in enough distinct texts for their length."""
    min_texts = F.greatest(
        F.floor(2 * tree.passage_tokens / F.col("n_tokens")) + 1, F.lit(2)
    )
    long_lines = line_index.filter(
        F.col("n_tokens").cast("long") * (tree.min_documents - 1)
        > 2 * tree.passage_tokens
    )
    line_stats = long_lines.groupBy("wording", "n_tokens").agg(
        F.count_distinct("document.text_hash").alias("n_texts"),
        F.min("document.doc_id").alias("first_doc_id"),
    )
    return line_stats.filter(F.col("n_texts") >= min_texts).select(
        "wording", "first_doc_id"
    )


def _mine_templates(
    docs: DataFrame, line_index: DataFrame, tree: TemplateTree
) -> tuple[DataFrame, DataFrame]:
    """Return the line-to-template assignments and the recurring templates."""
    lines = checkpoint(_lines_in_large_leaves(docs, line_index, tree))
    masked_lines = lines.groupBy("shape").agg(
        F.count("*").alias("n_lines"),
        F.first("leaf").alias("leaf"),
        F.first("masked").alias("masked"),
    )
    inferred_templates = checkpoint(_infer_templates(checkpoint(masked_lines), tree))
    variants = inferred_templates.groupBy("template_id").agg(
        F.sum("n_lines").alias("n_lines"),
        F.min("leaf").alias("leaf"),
        F.first("template").alias("template"),
    )
    variants = checkpoint(variants)
    assignments = lookup(
        inferred_templates,
        assign_leaders(variants, tree.families),
        "template_id",
        salt="shape",
    )
    assignments = assignments.select("shape", F.col("leader_id").alias("template_id"))
    template_lines = lookup(
        lines.select("document", "line_no", "shape"),
        assignments,
        "shape",
        salt="document",
    )
    template_stats = template_lines.groupBy("template_id").agg(
        F.count_distinct("document").alias("n_documents"),
        F.min("document.doc_id").alias("first_doc_id"),
    )
    template_texts = (
        variants.filter(F.col("n_lines") >= tree.min_documents)
        .select("template_id", "template")
        .hint("merge")
    )
    templates = template_stats.filter(F.col("n_documents") >= tree.min_documents).join(
        template_texts, "template_id"
    )
    return template_lines, _filter_significant_templates(
        templates, docs, line_index, tree
    )


def _replace_with_spaces(characters: str) -> Column:
    return reduce(
        lambda text, character: F.replace(text, F.lit(character), F.lit(" ")),
        characters,
        F.col("text"),
    )


def _split_lines(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Explode texts into lines, normalizing whitespace so tokens can be counted without splitting."""
    line = F.col("line")
    normalized_line = F.trim(
        F.when(line.contains("  "), F.regexp_replace(line, " +", " ")).otherwise(line)
    )
    space_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" ")))
    lines = (
        docs.select(
            document_key(docs).alias("document"),
            F.split(_replace_with_spaces(_RARE_SPACES), "\n").alias("lines"),
        )
        .select("document", F.posexplode_outer("lines").alias("line_no", "line"))
        .withColumn("line", normalized_line)
        .withColumn("n_tokens", F.when(line != "", space_count + 1).otherwise(0))
    )
    leaf = F.xxhash64(
        "n_tokens", _mask_numbers(F.substring_index(line, " ", tree.leading_tokens))
    )
    return lines.withColumns({"leaf": leaf, "wording": F.xxhash64(line)})


def _index_lines(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Build an index of non-blank lines, omitting their text."""
    return checkpoint(_split_lines(docs, tree).drop("line")).filter(
        F.col("n_tokens") > 0
    )


def _lines_in_large_leaves(
    docs: DataFrame, line_index: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Return lines with their numbers `masked`, skipping leaves too small to contain a recurring template."""
    large_leaves = (
        line_index.groupBy("leaf")
        .count()
        .filter(F.col("count") >= tree.min_documents)
        .select("leaf")
    )
    masked = _mask_numbers(F.col("line")).alias("masked")
    lines = lookup(
        _split_lines(docs, tree), large_leaves, "leaf", salt="document"
    ).select("document", "line_no", "leaf", masked)
    return lines.withColumn("shape", F.xxhash64("masked"))


def _filter_significant_templates(
    templates: DataFrame, docs: DataFrame, line_index: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Filter out short templates whose frequency can be explained by chance under a unigram model."""
    templates = templates.withColumn("n_tokens", F.size(F.split("template", " ")))
    is_short = F.col("n_tokens") <= tree.short_tokens
    templates, metrics = checkpoint_with_metrics(templates, short=F.count_if(is_short))
    if not metrics["short"]:
        return templates
    word_hash = F.xxhash64("token").alias("word")
    template_tokens = templates.filter(is_short).withColumn(
        "token", F.explode(_normalized_words("template"))
    )
    constants = template_tokens.filter(~F.col("token").isin("", WILDCARD)).select(
        "*", word_hash
    )
    single_line_texts = docs.select(
        _replace_with_spaces(_RARE_SPACES + "\n").alias("text")
    )
    words = single_line_texts.select(
        F.explode_outer(_normalized_words("text")).alias("token")
    ).select(word_hash)
    constant_counts = constants.join(
        count_matching_keys(words, constants.select("word").distinct()).hint("merge"),
        "word",
    )
    total_tokens = line_index.agg(F.sum("n_tokens")).first()[0]
    probabilities = constant_counts.groupBy(templates.columns).agg(
        F.product(F.col("count") / total_tokens).alias("chance")
    )
    line_counts = F.broadcast(line_index.filter(is_short).groupBy("n_tokens").count())
    is_boilerplate = F.col("n_documents") >= tree.chance_factor * F.col(
        "chance"
    ) * F.col("count")
    short_templates = (
        probabilities.join(line_counts, "n_tokens")
        .filter(is_boilerplate)
        .select(templates.columns)
    )
    return templates.filter(~is_short).union(short_templates)


def _normalized_words(column_name: str) -> Column:
    """Tokenize space-separated text, dropping case and punctuation because they depend on sentence position.

    Punctuation-only tokens are preserved. The array is unordered and may contain empty strings.
    """
    words = F.split(F.regexp_replace(F.lower(column_name), _PUNCTUATION, ""), " ")
    punctuation_tokens = F.regexp_extract_all(
        F.concat(F.lit(" "), column_name), F.lit(f" ({_PUNCTUATION}++)(?![^ ])")
    )
    return F.concat(words, punctuation_tokens)


def _mask_numbers(line: Column) -> Column:
    return F.regexp_replace(line, _TOKEN_WITH_A_DIGIT, WILDCARD)


def _infer_templates(masked_lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Infer the `template` of each distinct masked line, omitting lines that have none.

    A token's support is the number of lines in the leaf that contain it at the same position. A line's
    `level` is the lowest support among its top-k tokens, where k is determined by `similarity`. Tokens
    with less than half that support are variable, so one leaf can contain several templates.
    """
    fields = masked_lines.select(
        "shape", "leaf", "n_lines", F.posexplode(F.split("masked", " "))
    )
    fields = fields.select(
        "shape", "n_lines", "pos", F.xxhash64("leaf", "pos", "col").alias("field")
    )
    frequent_fields = fields.groupBy("field").agg(F.sum("n_lines").alias("support"))
    frequent_fields = frequent_fields.filter(F.col("support") >= tree.min_documents)
    supports_by_position = F.sort_array(
        F.collect_list(F.struct("pos", F.zeroifnull("support").alias("support")))
    )
    supports = lookup(fields, frequent_fields, "field", salt="shape", how="left")
    supports = supports.groupBy("shape").agg(
        supports_by_position["support"].alias("supports")
    )

    min_matching_tokens = tree.families.needed("supports")
    support_levels = supports.withColumn(
        "level", F.element_at(F.sort_array("supports", asc=False), min_matching_tokens)
    )
    tokens = F.zip_with(
        F.split("masked", " "),
        "supports",
        lambda token, support: F.when(2 * support >= F.col("level"), token).otherwise(
            WILDCARD
        ),
    )
    templates = (
        support_levels.filter(F.col("level") > 0)
        .join(masked_lines, "shape")
        .withColumn("tokens", tokens)
    )
    templates = templates.filter(F.exists("tokens", lambda token: token != WILDCARD))
    template = F.array_join("tokens", " ").alias("template")
    templates = templates.select("shape", "leaf", "n_lines", template)
    return templates.withColumn("template_id", F.xxhash64("template"))
