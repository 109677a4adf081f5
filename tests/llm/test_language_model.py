import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from embedmill.llm import language_model, queries
from embedmill.llm.gru import END_SYMBOL, Gru, GruShape
from embedmill.llm.language_model import (
    TrainingConfig,
    score_documents,
    train_language_model,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    lower_words,
    generate_prose,
    read_texts,
)

SHAPE = GruShape(width=5, classes=3, class_size=4, window=6)


@pytest.fixture
def network():
    return Gru(SHAPE, np.random.default_rng(0).normal(0, 0.7, len(Gru(SHAPE).vector)))


def reference_log_likelihood(network, document):
    """Compute a document's log-likelihood token by token using the standard GRU equations."""
    w = network.named
    state = np.zeros(SHAPE.width)
    total = 0.0
    for previous, symbol in zip([END_SYMBOL, *document], document):
        input_proj = (
            w["input_weights"] @ w["embedding"][:, previous] + w["gate_bias"][:, 0]
        ).reshape(3, -1)
        hidden_proj = (w["state_weights"] @ state).reshape(3, -1)
        update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, member_id = divmod(symbol, SHAPE.class_size)
        class_scores = np.exp(w["class_weights"] @ state + w["class_bias"][:, 0])
        member_scores = np.exp(
            w["member_weights"][class_id] @ state + w["member_bias"][class_id, :, 0]
        )
        total += np.log(
            class_scores[class_id]
            / class_scores.sum()
            * member_scores[member_id]
            / member_scores.sum()
        )
    return total


def unigram_scores(training_texts, rows):
    counts = Counter(
        token for text in training_texts for token in [*lower_words(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    scores = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*lower_words(text), None]]
        score = math.fsum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        scores.append(
            (
                doc_id,
                len(token_counts),
                sum(count > 0 for count in token_counts),
                counts.total(),
                score,
            )
        )
    return scores


def test_state_is_carried_across_windows_but_not_across_documents(network):
    rng = random.Random(0)
    docs = [
        [*rng.choices(range(1, 12), k=length), END_SYMBOL]
        for length in (0, 40, 5, 6, 0, 17, 3, 29)
    ]
    actual = network.log_likelihoods(
        np.concatenate(docs), np.cumsum([0, *map(len, docs)])
    )
    assert actual == pytest.approx(
        [reference_log_likelihood(network, document) for document in docs]
    )


def test_backpropagation_matches_finite_differences(network):
    sequences = [
        [[3, 11, END_SYMBOL], [7, 7, END_SYMBOL]],
        [[1, 2, 9, 4, 5, END_SYMBOL]],
    ]
    targets = np.array([sum(sequence, []) for sequence in sequences]).T
    [(_, trace)] = network._windows(np.roll(targets, 1, axis=0))

    def loss(vector):
        return (
            -sum(
                reference_log_likelihood(Gru(SHAPE, vector), doc)
                for sequence in sequences
                for doc in sequence
            )
            / 12
        )

    numerical_grad = [
        (loss(network.vector + d) - loss(network.vector - d)) / 2e-6
        for d in np.eye(len(network.vector)) * 1e-6
    ]
    assert network._gradient(trace, targets) == pytest.approx(numerical_grad, abs=1e-7)


def test_model_learns_long_range_subject_verb_agreement(spark):
    rng = random.Random(1)

    def make_sentence(subject, verb):
        return " ".join([f"subject{subject}", *rng.choices("abc", k=3), f"verb{verb}"])

    texts = [
        " ".join(make_sentence(*[rng.randrange(2)] * 2) for _ in range(10))
        for _ in range(1500)
    ]
    config = TrainingConfig(GruShape(classes=4, class_size=8), shard_tokens=20_000)
    model = train_language_model(make_documents_df(spark, texts), config)
    eval_df = make_documents_df(
        spark,
        [
            f"subject{subject} a b c verb{verb}"
            for subject, verb in ["00", "01", "11", "10"]
        ],
    )
    matched_scores, mismatched_scores = np.reshape(
        [row.score for row in score_documents(eval_df, model).sort("doc_id").collect()],
        (2, 2),
    ).T
    assert (matched_scores > mismatched_scores + 1).all()
    repartitioned_model = train_language_model(
        make_documents_df(spark, texts).repartition(7), config
    )
    assert repartitioned_model.network.vector == pytest.approx(
        model.network.vector, abs=1e-4
    )


def test_edge_case_scores_are_independent_of_lexicon_size(spark, either_join):
    texts = [
        *EDGE_CASE_TEXTS,
        "One ONE one",
        "One ONE one",
        generate_prose(1, 30_000),
        generate_prose(2, 50),
    ]
    ids = [None, 1, 2, 3, 4, 5, 6, 6, 8, 9]
    config = TrainingConfig(GruShape(width=4, classes=2, class_size=2))
    results = []
    for lexicon_tokens in (100_000, 30):
        model = train_language_model(
            make_documents_df(spark, texts[:-1]),
            replace(config, lexicon_tokens=lexicon_tokens),
        )
        results.append(
            collect_rows(
                score_documents(make_documents_df(spark, texts, ids), model).sort(
                    "doc_id"
                )
            )
        )
        assert_same_rows(
            [row[:-1] for row in results[-1]],
            unigram_scores(texts[:-1], zip(ids, texts)),
        )
    assert [row[-1] for row in results[0]] == pytest.approx(
        [row[-1] for row in results[1]], rel=1e-5
    )


def test_untrained_network_matches_normalized_unigram_model(spark):
    config = TrainingConfig(GruShape(classes=2, class_size=4), learning_rate=0)
    docs_df = make_documents_df(spark, [generate_prose(n, 2000) for n in range(5)])
    for row in score_documents(
        docs_df, train_language_model(docs_df, config)
    ).collect():
        assert row.base_score * 1.0001 < row.score < row.base_score


def test_duplicate_rows_do_not_skew_shards(spark, monkeypatch):
    shard_sizes = []

    def record_shard_sizes(network, shards_df, *_):
        shard_sizes.extend(
            count for _, count in collect_rows(shards_df.groupBy("shard").count())
        )
        return network

    monkeypatch.setattr(language_model, "_train_wave", record_shard_sizes)
    train_language_model(
        make_documents_df(spark, ["the same row"] * 2000, [None] * 2000),
        TrainingConfig(shard_tokens=800),
    )
    assert sum(shard_sizes) == 2000 and max(shard_sizes) < 300


def test_empty_tables(spark):
    model = train_language_model(make_documents_df(spark, []))
    assert score_documents(make_documents_df(spark, []), model).count() == 0
    [(*counts, base_score, score)] = collect_rows(
        score_documents(make_documents_df(spark, ["two words"]), model)
    )
    assert counts == [0, 3, 0, 0] and base_score == pytest.approx(0) and -20 < score < 0


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, corpus_dir):
    texts = read_texts(corpus_dir)
    held_out = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    actual = collect_rows(queries.score_with_language_model(spark, corpus_dir))
    expected = unigram_scores(
        [texts[doc_id] for doc_id in texts.keys() - held_out], texts.items()
    )
    assert_same_rows(
        [row[:-1] for row in actual],
        [(row[0], row[0] in held_out, *row[1:]) for row in expected],
    )
    base_score, score = np.sum([row[-2:] for row in actual if row[1]], axis=0)
    assert base_score * 0.98 < score < 0
