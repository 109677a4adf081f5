"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from embedmill.llm import queries
from embedmill.llm.secret_scan import DEFAULT_RULES, SecretRule, find_secrets
from embedmill.llm.trigram_index import build_trigram_index, search_trigram_index
from embedmill.llm.trigram_queries import MATCH_ALL, build_trigram_query
from tests.compare import assert_same_rows, plan_nodes, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    read_texts,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FRAGMENTS = [
    "token",
    "PassWD",
    "api_key",
    "apiKey",
    "toKen",
    ":",
    "=",
    " ",
    '"',
    "\n",
    "😀",
    "İ",
    "é",
    "x",
]
FRAGMENTS += ["AKIA", "EXAMPLE0", "0123456789ab", "cdef"]


def base_spans(text):
    rules = [
        ("assign", ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def matches_term(term, text):
    if isinstance(term, str):
        return term in text
    return (all if term.needs_all else any)(
        matches_term(subterm, text) for subterm in term.terms
    )


def test_builds_trigram_queries_from_regex_patterns():
    assert build_trigram_query("AKIA[A-Z0-9]{16,}").trigrams() == {"aki", "kia"}
    assert [
        build_trigram_query(pattern)
        for pattern in ("[0-9a-f]{24,}", "abc|x", "(abc)*d", "[^a]bc")
    ] == [MATCH_ALL] * 4
    or_query = build_trigram_query(r"(?i)(token|api_?key)\s*=")
    assert [
        matches_term(or_query, text)
        for text in ("my token", "apikey", "api_key", "api token")
    ] == [True] * 4
    assert not any(matches_term(or_query, text) for text in ("toke ke", "api key"))


PATTERNS = st.recursive(
    st.sampled_from(
        [
            "a",
            "B",
            "abc",
            "cAb",
            "[ab]",
            "[a-c]",
            "[^a]",
            ".",
            r"\b",
            "(?=a)",
            "(?<!b)",
            "é",
        ]
    ),
    lambda inner: st.builds(
        str.format,
        st.sampled_from(
            [
                "{}{}",
                "{}{}",
                "(?:{}|{})",
                "({})?{}",
                "(?:{})+{}",
                "{}({})*",
                "({}){{2,4}}{}",
                "(?i:{}){}",
            ]
        ),
        inner,
        inner,
    ),
    max_leaves=5,
)


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    PATTERNS,
    st.lists(
        st.sampled_from(["a", "B", "b", "abc", "ABC", "cAb", " ", "é"]), max_size=7
    ),
)
def test_trigram_query_has_no_false_negatives(pattern, fragments):
    if match := re.search(pattern, "".join(fragments)):
        assert matches_term(build_trigram_query(pattern), match[0].lower())


def test_spans_match_reference_regex_scan(spark, either_join):
    rng = random.Random(3)
    texts = ["".join(rng.choices(FRAGMENTS, k=150)) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token:token:abcdefg",
        "AKIA" * 5,
        generate_prose(1, 100_000) + f" {'f' * 24}" * 5000,
    ]
    ids = range(-100, 7 * len(texts) - 100, 7)
    expected = [
        (doc_id, *span) for doc_id, text in zip(ids, texts) for span in base_spans(text)
    ]
    assert {row[1] for row in expected[:-5000]} == {"assign", "access", "hex"}
    assert_same_rows(find_secrets(make_documents_df(spark, texts, ids)), expected)


def test_detects_known_formats_with_and_without_prebuilt_index(spark):
    secrets = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n",
        "github": "ghp_" + "x" * 36,
        "slack": "xoxb-made-up-token",
        "stripe": "sk_live_" + "x" * 16,
        "google": "AIza" + "x" * 35,
        "jwt": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
        "url_password": "://nobody:nothing@",
    }
    docs = make_documents_df(
        spark,
        [f"{'é' * 4093} {secret}!" for secret in secrets.values()] + EDGE_CASE_TEXTS,
    )
    expected = [
        (n, kind, 4094, 4094 + len(secret))
        for n, (kind, secret) in enumerate(secrets.items())
    ]
    assert_same_rows(find_secrets(docs), expected)
    assert_same_rows(find_secrets(docs, index=build_trigram_index(docs)), expected)


def test_only_candidates_are_verified(spark):
    docs = make_documents_df(spark, ["tok oke ken", "to ken", f"token={'a' * 24}"])
    index = build_trigram_index(docs)
    assert collect_rows(
        search_trigram_index(
            index, [build_trigram_query("token"), build_trigram_query("ken=")]
        )
    ) == [(0, [5, 4])]
    assert collect_rows(find_secrets(docs, index=index.limit(0))) == [(2, "hex", 6, 30)]


def test_handles_duplicate_rows_null_ids_and_edge_case_rules(spark):
    docs = make_documents_df(
        spark,
        ["token=abcdef", "token=abcdef", " token=abcdef", "token=abcdef"],
        [5, 5, 5, None],
    )
    assert_same_rows(
        find_secrets(docs),
        [(5, "assign", 0, 12), (5, "assign", 1, 13), (None, "assign", 0, 12)],
    )
    assert find_secrets(make_documents_df(spark, [])).count() == 0
    assert (
        find_secrets(
            docs, [rule for rule in DEFAULT_RULES if rule.kind == "hex"]
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="empty string"):
        SecretRule("anything", "x*")


def test_secret_scan_matches_reference_on_corpus(spark, corpus_dir):
    expected = []
    for doc_id, text in read_texts(corpus_dir).items():
        spans = base_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    result_df = queries.scan_secrets(spark, corpus_dir)
    assert not [
        node for node in plan_nodes(result_df) if "Python" in node or "Arrow" in node
    ]
    assert_same_rows(result_df, expected)
