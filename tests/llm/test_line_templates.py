import math
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash

from embedmill.llm import queries, template_families
from embedmill.llm.line_templates import drop_template_lines, find_recurring_templates
from tests.compare import assert_same_rows, plan_nodes, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    read_texts,
    with_words_replaced,
)


def name(n):
    return "".join(chr(97 + int(digit)) for digit in str(n)).title()


def page(n):
    suffix = (
        f"in the {name(n + 500)} forum today"
        if n % 2
        else f"and nobody else but {name(n + 900)}"
    )
    lines = [
        f"Page {n} of 99",
        generate_prose(n, 30),
        "",
        f"Posted  by {name(n)} {suffix}",
        generate_prose(-n - 1, 8),
        "Yes.",
    ]
    return "\n".join([*lines, f"{n} {n + 1} {n + 2}", "Share this with your friends\r"])


def without_boilerplate(text):
    return "\n".join(
        line
        for line in text.split("\n")
        if not line.startswith(("Page", "Posted", "Yes.", "Share"))
    )


def reference_line_templates(texts):
    """Map each recurring template to its document IDs. Each text must be one line of at least three tokens."""
    leaves = defaultdict(list)
    doc_ids_by_template = defaultdict(set)
    for doc_id, text in enumerate(texts):
        tokens = [
            "<*>" if re.search("[0-9]", token) else token for token in text.split()
        ]
        leaves[len(tokens), *tokens[:2]].append((doc_id, tokens))
    for (n_tokens, *_), lines in leaves.items():
        min_matches, templates, leaders = (
            math.ceil(7 * n_tokens / 10),
            defaultdict(set),
            [],
        )
        support = Counter(field for _, tokens in lines for field in enumerate(tokens))
        for doc_id, tokens in lines:
            counts = [
                support[field] * (support[field] >= 10) for field in enumerate(tokens)
            ]
            if threshold := sorted(counts)[-min_matches]:
                templates[
                    " ".join(
                        token if 2 * n >= threshold else "<*>"
                        for token, n in zip(tokens, counts)
                    )
                ].add(doc_id)
        for template in sorted(
            templates, key=lambda t: (-len(templates[t]), signed_hash(t))
        ):
            for leader in [*leaders, *[template] * (len(templates[template]) >= 10)]:
                matches = [
                    token
                    for token, leader_token in zip(template.split(), leader.split())
                    if token == leader_token
                ]
                if len(matches) >= min_matches and set(matches) != {"<*>"}:
                    leaders += [template] * (leader == template)
                    doc_ids_by_template[leader] |= templates[template]
                    break
    return doc_ids_by_template


def signed_hash(text):
    return int.from_bytes(xxhash.xxh64_digest(text.encode(), 42), signed=True)


def make_edited_copies(line, count):
    rng = random.Random(line)
    n_tokens = len(line.split())
    return [
        with_words_replaced(line, rng.sample(range(2, n_tokens), 1 + n % 2), name(n))
        for n in range(count)
    ]


def test_templates_match_reference_parser(spark, either_join):
    rng = random.Random(0)
    words = generate_prose("chain", 12).split()
    table_lines = [
        f"Row of {' '.join(rng.choices(['yes', 'no', '7'], [5, 4, 3], k=4))}"
        for _ in range(1000)
    ]
    chained_variants = [
        " ".join(["In", "turn", *words[:n], *map(str.upper, words[n:])])
        for n in range(0, 13, 2)
    ] * 10
    copies = [
        copy
        for n in range(3)
        for copy in make_edited_copies(
            f"Please note {generate_prose(n, 10)}", 300 - 100 * n
        )
    ]
    texts = [*table_lines, *chained_variants, *copies]
    doc_ids_by_template = reference_line_templates(texts)
    docs_df = make_documents_df(spark, texts)
    assert len(doc_ids_by_template) > 8
    assert_same_rows(
        find_recurring_templates(docs_df),
        [
            (template, len(ids), min(ids))
            for template, ids in doc_ids_by_template.items()
        ],
    )
    emptied_df = (
        drop_template_lines(docs_df, passages=False)
        .filter("text = ''")
        .select("doc_id")
    )
    assert_same_rows(
        emptied_df,
        [(n,) for ids in doc_ids_by_template.values() for n in ids - {min(ids)}],
    )


def test_template_frequency_ties_are_broken_by_smaller_hash(spark):
    notices = ["Please note a b c d e f g h", "Please note a b c d E F G H"]
    low_hash_notice, high_hash_notice = sorted(notices, key=signed_hash)
    docs_df = make_documents_df(
        spark,
        [
            "Please note a b c d e f G H",
            *[low_hash_notice] * 10,
            *[high_hash_notice] * 10,
        ],
    )
    assert_same_rows(
        find_recurring_templates(docs_df),
        [(low_hash_notice, 11, 0), (high_hash_notice, 10, 11)],
    )


def test_join_row_count_scales_linearly_with_near_duplicates(spark, monkeypatch):
    original_lookup = template_families.lookup
    join_row_counts = Counter()

    def lookup_and_count(*args, **kwargs):
        joined_df = original_lookup(*args, **kwargs)
        join_row_counts[count] += joined_df.count()
        return joined_df

    monkeypatch.setattr(template_families, "lookup", lookup_and_count)
    for count in (2000, 8000):
        texts = [
            copy
            for seed in "ab"
            for copy in make_edited_copies(
                f"Please note {generate_prose(seed, 22)}", count
            )
        ]
        assert sorted(
            row[1]
            for row in collect_rows(
                find_recurring_templates(make_documents_df(spark, texts))
            )
        ) == [count, count]
    assert join_row_counts[8000] <= 4 * join_row_counts[2000] and join_row_counts[
        8000
    ] < 3 * len(texts)


def test_splits_tokens_on_any_whitespace(spark):
    separators = [" ", "   ", "\t", " \x0b", "\x0c\r"]
    texts = [
        sep.join(["", "Seen", f"x{n}y", "times", "today", ""][n % 2 :])
        for sep in separators
        for n in range(2)
    ]
    assert_same_rows(
        find_recurring_templates(make_documents_df(spark, texts)),
        [("Seen <*> times today", 10, 0)],
    )


def test_variable_fields_are_generalized(spark):
    assert_same_rows(
        find_recurring_templates(
            make_documents_df(spark, [page(n) for n in range(40)])
        ),
        [
            ("Page <*> of <*>", 40, 0),
            ("Posted by <*> in the <*> forum today", 20, 1),
            ("Posted by <*> and nobody else but <*>", 20, 0),
            ("Share this with your friends", 40, 0),
            ("Yes.", 40, 0),
        ],
    )


def test_drops_only_recurring_lines(spark, either_join):
    same_prefix_texts = [f"It was {generate_prose(n, 6)}" for n in range(30)]
    rare_texts = ["Only nine documents say this"] * 9 + [
        "One document says this often\n" * 50
    ]
    texts = [
        *map(page, range(40)),
        *same_prefix_texts,
        *rare_texts,
        *EDGE_CASE_TEXTS,
        f"{generate_prose(7, 200_000)}\nPage 1 of 2",
    ]
    docs_df = make_documents_df(spark, texts)
    result_df = drop_template_lines(docs_df, keep_first=False)
    assert result_df.columns == [*docs_df.columns, "n_dropped_lines"]
    cleaned = [text and without_boilerplate(text) for text in texts]
    dropped_counts = [4] * 40 + [0] * (len(texts) - 41) + [1]
    expected = list(zip(range(len(texts)), cleaned, dropped_counts))
    assert_same_rows(result_df.select("doc_id", "text", "n_dropped_lines"), expected)


def test_drops_short_lines_unless_explained_by_word_frequency(spark, either_join):
    bodies = [
        f"{generate_prose(n, 30).replace(' ', ' the ')}\nThe.\n\n{n}" for n in range(12)
    ]
    texts = [
        f"Advertisement\n{body}\nRead more\n-----\nPage {n}"
        for n, body in enumerate(bodies)
    ]
    result_df = drop_template_lines(make_documents_df(spark, texts)).select(
        "doc_id", "text"
    )
    assert_same_rows(result_df, list(enumerate([texts[0], *bodies[1:]])))


@pytest.mark.parametrize(
    "line, filler, is_explained",
    [
        ("Über!", "«ÜBER»", True),
        ("ΟΔΟΣ.", "(οδος)", True),
        ("Don't", "dont🙂🙂", True),
        ("-🙂-", "-🙂-", True),
        ("-----", "-----x", False),
        ("-----", "x-----", False),
        ("-----", "---", False),
    ],
)
def test_words_ignore_case_and_punctuation_but_symbol_tokens_match_exactly(
    spark, line, filler, is_explained
):
    texts = [
        f"{line}\n{generate_prose(n, 30).replace(' ', f' {filler} ')}"
        for n in range(12)
    ]
    assert collect_rows(find_recurring_templates(make_documents_df(spark, texts))) == (
        [] if is_explained else [(line, 12, 0)]
    )


def test_rare_variants_are_assigned_to_similar_template(spark, either_join):
    # Both notices share a parse tree leaf, and each variant differs from its notice at a different token position.
    common, less_common = (
        f"Please note {generate_prose(seed, 18)}" for seed in ("common", "rarer")
    )
    variants = [
        with_words_replaced(notice, [n], name(n))
        for notice in (common, less_common)
        for n in range(2, 8)
    ]
    outlier = with_words_replaced(common, range(2, 9))
    docs_df = make_documents_df(
        spark, [*variants, outlier, *[common] * 15, *[less_common] * 10]
    )
    assert_same_rows(
        find_recurring_templates(docs_df), [(common, 21, 0), (less_common, 16, 6)]
    )
    remaining_df = (
        drop_template_lines(docs_df).filter("text != ''").select("doc_id", "text")
    )
    assert_same_rows(remaining_df, [(0, variants[0]), (6, variants[6]), (12, outlier)])


def test_variant_sharing_token_with_other_template_is_not_misassigned(
    spark, either_join
):
    common, less_common = (
        f"Please note {generate_prose(seed, 8)}" for seed in ("common", "rarer")
    )
    variant = " ".join([*common.split()[:-1], less_common.split()[-1]])
    docs_df = make_documents_df(spark, [*[common] * 20, *[less_common] * 12, variant])
    assert_same_rows(
        find_recurring_templates(docs_df), [(common, 21, 0), (less_common, 12, 20)]
    )


def test_longer_lines_have_lower_document_frequency_threshold(spark, either_join):
    cases = [
        (51, 2, True),
        (50, 2, False),
        (50, 3, True),
        (20, 5, False),
        (20, 6, True),
        (60, 12, True),
    ]
    texts = [generate_prose("copies", 60)] * 2
    cleaned = [generate_prose("copies", 60)] * 2
    expected_templates = []
    for n_words, n_texts, should_drop in cases:
        line, first_doc_id = generate_prose(f"{n_words}.{n_texts}", n_words), len(texts)
        unique_texts = [generate_prose(first_doc_id + n, 8) for n in range(n_texts)]
        texts += [f"{text}\n{line}" for text in unique_texts]
        cleaned += (
            [texts[first_doc_id], *unique_texts[1:]]
            if should_drop
            else texts[first_doc_id:]
        )
        expected_templates += [(line, n_texts, first_doc_id)] * should_drop
    docs_df = make_documents_df(spark, texts)
    assert_same_rows(
        drop_template_lines(docs_df).select("doc_id", "text"), list(enumerate(cleaned))
    )
    assert_same_rows(find_recurring_templates(docs_df), expected_templates)


def test_duplicate_with_lowest_doc_id_retains_text(spark):
    text = generate_prose(1, 20)
    other_text = generate_prose(2, 20)
    ids = [None, 3, 3, *range(4, 14)]
    docs_df = make_documents_df(
        spark, [text] * len(ids) + [other_text] * 12, ids + [99] * 12
    )
    expected = [(doc_id, text if doc_id == 3 else "") for doc_id in ids] + [
        (99, other_text)
    ] * 12
    assert_same_rows(drop_template_lines(docs_df).select("doc_id", "text"), expected)
    assert drop_template_lines(make_documents_df(spark, [])).count() == 0


def test_deduplicate_lines_removes_corpus_boilerplate(spark, corpus_dir):
    texts = read_texts(corpus_dir)
    doc_ids_by_line = {}
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            doc_ids_by_line.setdefault(line, set()).add(doc_id)

    def tokenize(text):
        return [
            "".join(filter(str.isalnum, token.lower())) or token
            for token in text.split()
        ]

    lines = [
        tokenize(line) for text in texts.values() for line in (text or "").split("\n")
    ]
    word_counts = Counter(word for line in lines for word in line)
    length_counts = Counter(map(len, lines))

    def recurs_by_chance(line):
        expected = length_counts[len(line.split())] * math.prod(
            word_counts[word] / word_counts.total() for word in tokenize(line)
        )
        return len(line.split()) < 3 and len(doc_ids_by_line[line]) < 5 * expected

    result_df = queries.deduplicate_lines(spark, corpus_dir)
    assert not [
        node for node in plan_nodes(result_df) if "Python" in node or "Arrow" in node
    ]
    rows = collect_rows(result_df)
    n_unique_dropped = 0
    assert len(rows) == len(texts)
    for doc_id, text, _ in rows:
        retained_lines = (text or "").split("\n")
        frequent_lines = [
            line
            for line in retained_lines
            if line.strip()
            and len(doc_ids_by_line[line]) >= 10
            and not recurs_by_chance(line)
        ]
        long_lines = [
            line
            for line in retained_lines
            if len(line.split()) > 50
            and len({texts[n] for n in doc_ids_by_line[line]}) > 1
        ]
        assert all(
            doc_id == min(doc_ids_by_line[line]) for line in frequent_lines + long_lines
        )
        n_unique_dropped += sum(
            len(doc_ids_by_line[line]) == 1
            for line in set((texts[doc_id] or "").split("\n")) - set(retained_lines)
        )
    assert n_unique_dropped <= len(doc_ids_by_line) / 500
