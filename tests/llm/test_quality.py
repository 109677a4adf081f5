import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from embedmill.llm import queries, queries_sql
from embedmill.llm.priors import MAX_STRENGTH, fit_beta_prior
from embedmill.llm.quality_classifier import classify_quality
from embedmill.llm.quality_rules import METRIC_COLUMNS, apply_quality_rules
from embedmill.llm.text_classifier import train_text_classifier
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    make_documents_df,
    generate_prose,
    read_texts,
)


def generate_low_quality_text(seed):
    """Generate synthetic low-quality text: repetitive, uppercase and symbol-heavy."""
    return " ".join(
        f"{word.upper()}!!$$$" for word in generate_prose(seed, 10).split() * 8
    )


def reference_quality_metrics(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


class StubEvidenceModel:
    def evidence(self, texts):
        return np.array([float(text or 0) for text in texts.to_pylist()])


def fit_beta_prior_by_moments(strata):
    """Estimate a beta prior's mean and strength by the method of moments.

    Each stratum is a list of groups, and each group is a list of outcomes in [0, 1].
    """
    outcomes = [outcome for stratum in strata for group in stratum for outcome in group]
    mean = (sum(outcomes) + 0.5) / (len(outcomes) + 1)
    sum_squares = 0
    dof = 0
    weight = 0
    for stratum in strata:
        size = sum(map(len, stratum))
        sum_squares += sum(
            len(group) * (np.mean(group) - sum(map(sum, stratum)) / size) ** 2
            for group in stratum
        )
        dof = dof + len(stratum) - 1
        weight = weight + size - sum(len(group) ** 2 for group in stratum) / size
    correlation = (sum_squares / mean / (1 - mean) - dof) / (weight - dof)
    return mean, min(max(1 / correlation - 1, 2), 1000) if correlation > 0 else 1000


def test_host_filtering_matches_reference_shrinkage(spark):
    rng = random.Random(5)
    rates = {f"host{n}": rng.betavariate(2, 2) for n in range(30)}
    failures = {
        host: [rng.random() < p for _ in range(rng.randint(1, 25))]
        for host, p in rates.items()
    }
    mean, strength = fit_beta_prior_by_moments([list(failures.values())])
    smoothed_rates = {
        host: (sum(flags) + mean * strength) / (len(flags) + strength)
        for host, flags in failures.items()
    }
    assert (
        2 < strength < 20
        and 3 < sum(rate > 0.6 for rate in smoothed_rates.values()) < 27
    )
    rows = [(host, failed) for host, flags in failures.items() for failed in flags]
    texts = [
        generate_prose(n, 10 if failed else 60) for n, (_, failed) in enumerate(rows)
    ]
    result_df = apply_quality_rules(
        make_documents_df(spark, texts, source=[host for host, _ in rows])
    )
    expected = [
        (n, smoothed_rates[host], bool(smoothed_rates[host] <= 0.6 and not failed))
        for n, (host, failed) in enumerate(rows)
    ]
    assert_same_rows(result_df.select("doc_id", "host_failure_rate", "kept"), expected)


def test_posteriors_match_reference(spark):
    rng, rows, probs_by_host = (
        random.Random(6),
        [],
        defaultdict(lambda: defaultdict(list)),
    )
    for host, host_logit in zip([None, *"abcdefghijk"], np.linspace(-2, 3, 12)):
        for path in rng.sample([None, "x", "y"], rng.randint(1, 3)):
            path_logit = rng.gauss(host_logit, 2)
            rows += [
                (host, path, float(rng.gauss(path_logit, 3)))
                for _ in range(rng.randint(1, 30))
            ]
    for host, path, evidence in rows:
        probs_by_host[host][path].append(1 / (1 + math.exp(-evidence)))
    mean, host_strength = fit_beta_prior_by_moments(
        [[sum(paths.values(), []) for paths in probs_by_host.values()]]
    )
    _, path_strength = fit_beta_prior_by_moments(
        [list(paths.values()) for paths in probs_by_host.values()]
    )
    assert 2 < host_strength < 1000 and 2 < path_strength < 1000

    def compute_posterior(host, path, evidence):
        other_path_probs = [
            prob
            for name, probs in probs_by_host[host].items()
            if name != path
            for prob in probs
        ]
        host_mean = (sum(other_path_probs) + mean * host_strength) / (
            len(other_path_probs) + host_strength
        )
        path_probs = probs_by_host[host][path]
        doc_prob = 1 / (1 + math.exp(-evidence))
        prior = (sum(path_probs) - doc_prob + host_mean * path_strength) / (
            len(path_probs) - 1 + path_strength
        )
        quality = prior * doc_prob / (prior * doc_prob + (1 - prior) * (1 - doc_prob))
        return prior, quality, bool(quality >= 0.5)

    sources, paths, evidence = zip(*rows)
    docs = make_documents_df(
        spark, list(map(str, evidence)), source=sources, lang=paths
    )
    result_df = classify_quality(docs, StubEvidenceModel()).select(
        "doc_id", "path_quality", "quality", "kept"
    )
    assert_same_rows(
        result_df, [(n, *compute_posterior(*row)) for n, row in enumerate(rows)]
    )


def test_quality_metrics_match_reference(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(["a ", "a ", "A\n", "b\n", " \n", "é|<", "\t"], k=n % 40))
        for n in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a a a",
        generate_prose(1, 200_000) + " " + generate_prose(1, 5),
    ]
    ids = [None, 1, 1, *range(3, len(texts))]
    result_df = apply_quality_rules(make_documents_df(spark, texts, ids)).select(
        "doc_id", *METRIC_COLUMNS
    )
    assert_same_rows(
        result_df,
        [
            (doc_id, *reference_quality_metrics(text))
            for doc_id, text in zip(ids, texts)
        ],
    )
    assert apply_quality_rules(make_documents_df(spark, [])).count() == 0


def test_rejects_high_failure_host_only_with_sufficient_samples(spark, either_join):
    host_counts = {f"good{n}": (n % 5, 30) for n in range(20)} | {
        "spam": (38, 40),
        "small": (2, 3),
        None: (20, 21),
    }
    rows = [
        (host, n < n_failed)
        for host, (n_failed, n_docs) in host_counts.items()
        for n in range(n_docs)
    ]
    texts = [
        generate_low_quality_text(n) if failed else generate_prose(n, 60)
        for n, (_, failed) in enumerate(rows)
    ]
    result_df = apply_quality_rules(
        make_documents_df(spark, texts, source=[host for host, _ in rows])
    )
    expected = [
        (n, not failed and host != "spam") for n, (host, failed) in enumerate(rows)
    ]
    assert_same_rows(result_df.select("doc_id", "kept"), expected)
    rates = dict(collect_rows(result_df.select("host", "host_failure_rate")))
    assert (
        rates["good0"] > 0
        and rates["small"] < 0.5 < rates["spam"] < 38 / 40
        and rates[None] is None
    )


def test_quality_rules_match_sql_on_corpus(spark, corpus_dir):
    result_df = queries.judge_by_rules(spark, corpus_dir)
    assert_matches_sql(
        result_df.select("doc_id", *METRIC_COLUMNS, "base_failed"),
        queries_sql.DOCUMENT_MEASURES,
        corpus_dir,
    )
    assert (
        result_df.filter("kept = (failed_rules != '') OR kept AND base_failed").count()
        == 0
    )


def test_fit_beta_prior_recovers_distribution_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 4000)
    groups = [
        (n % 2, int(rng.binomial(size, rng.beta(4, 16))), int(size))
        for n, size in enumerate(sizes)
    ]
    prior = fit_beta_prior(
        spark.createDataFrame(groups, ["parent", "x", "n"]), "x", "n"
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 20), rel=0.1)
    stratified_df = spark.createDataFrame(
        [(0, 10, 100), (0, 10, 100), (1, 90, 100), (1, 90, 100)], ["parent", "x", "n"]
    )
    assert (
        fit_beta_prior(stratified_df, "x", "n", within="parent").strength
        == MAX_STRENGTH
    )


def test_host_and_path_priors_override_only_weak_evidence(spark, either_join):
    quality_rates = {(f"host{n}", path): 0.9 for n in range(6) for path in "ab"}
    quality_rates |= {
        ("spam", "a"): 0.05,
        ("spam", "b"): 0.05,
        ("host0", "forum"): 0.05,
    }
    rows = [
        (*host_path, 6 if n < 40 * rate else -6)
        for host_path, rate in quality_rates.items()
        for n in range(40)
    ]
    expected_kept = {
        ("host1", "a", -1): True,
        ("host1", "a", -6): False,
        ("spam", "a", 1): False,
        ("spam", "a", 6): True,
        ("host0", "forum", 1): False,
        ("spam", "new", 1): False,
        ("new", "new", 0): True,
        (None, None, 0): True,
    }
    hosts, paths, evidence = zip(*expected_kept, *rows)
    docs = make_documents_df(spark, list(map(str, evidence)), source=hosts, lang=paths)
    actual = classify_quality(docs, StubEvidenceModel()).orderBy("doc_id").collect()
    assert [row.kept for row in actual[: len(expected_kept)]] == list(
        expected_kept.values()
    )
    corpus_mean = np.mean(1 / (1 + np.exp(-np.array(evidence))))
    assert actual[6].path_quality == pytest.approx(corpus_mean, abs=0.01)


def test_held_out_accuracy_on_corpus(spark, corpus_dir):
    docs, labels = (
        queries.read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    classifier = train_text_classifier(
        docs, labels.filter("doc_id % 2 = 0"), max_rows=150
    )
    predictions = dict(
        collect_rows(classify_quality(docs, classifier).select("doc_id", "kept"))
    )
    held_out = {
        n: label
        for n, label in read_texts(corpus_dir, "labels").items()
        if n % 2 and label is not None
    }
    assert (
        len(predictions)
        == queries.classify_documents(spark, corpus_dir).count()
        == docs.count()
    )
    for target_label, min_recall in [(1, 0.98), (0, 0.9)]:
        assert (
            np.mean(
                [
                    predictions[n] == label
                    for n, label in held_out.items()
                    if label == target_label
                ]
            )
            >= min_recall
        )


@pytest.mark.parametrize(
    "labelled", [[], [(0, 1), (1, None), (None, 0)], [(0, 1), (0, 1), (1, 1), (1, 0)]]
)
def test_classifier_handles_edge_case_rows_and_labels(spark, labelled):
    texts = [
        generate_prose(0, 80),
        generate_low_quality_text(1),
        *EDGE_CASE_TEXTS,
        generate_prose(2, 100_000),
    ]
    ids = [0, 1, None, 3, 3, 5, 6, 7, 8]
    docs = make_documents_df(spark, texts, ids)
    labels = spark.createDataFrame(labelled, "doc_id long, quality int")
    classifier = train_text_classifier(docs, labels)
    actual = collect_rows(
        classify_quality(docs, classifier).select("doc_id", "quality", "kept")
    )
    assert Counter(row[0] for row in actual) == Counter(ids) and all(
        0 < row[1] < 1 for row in actual
    )
    rejected_ids = {doc_id for doc_id, _, kept in actual if not kept}
    assert (
        1 in rejected_ids and 0 not in rejected_ids
        if (1, 0) in labelled
        else not rejected_ids
    )
    assert classify_quality(make_documents_df(spark, []), classifier).count() == 0
