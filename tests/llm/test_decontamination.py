import math
import random
import re
from itertools import combinations

import pytest

from embedmill.llm import bloom_filter, decontamination, queries
from embedmill.llm.decontamination import OverlapRule, find_contamination
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    read_texts,
    with_words_replaced,
)


def make_benchmark_df(spark, *items):
    return spark.createDataFrame(list(items), "item_id long, text string")


def find_overlaps(words, item):
    """Return whether `words` overlaps the benchmark item, checking every alignment by brute force."""
    min_matches = (
        len(item) if len(item) < 6 else min(13, math.ceil(len(item) * 13 / 17))
    )
    for shift in range(-len(item), len(words)):
        positions = range(max(0, -shift), min(len(item), len(words) - shift))
        match_positions = [pos for pos in positions if words[pos + shift] == item[pos]]
        if any(
            last - first < 17
            for first, last in zip(match_positions, match_positions[min_matches - 1 :])
        ):
            return True
    return False


def test_seed_masks_cover_every_overlap():
    rule = OverlapRule()
    mask_pattern = re.compile("|".join(mask.replace("0", ".") for mask in rule.masks))
    for match_positions in combinations(range(rule.window), rule.min_matches):
        assert mask_pattern.search(
            "".join(
                "1" if pos in match_positions else "0" for pos in range(rule.window)
            )
        )


@pytest.mark.parametrize("filter_bits", [bloom_filter.MAX_BITS, 64])
def test_contamination_flags_match_brute_force(spark, monkeypatch, filter_bits):
    monkeypatch.setattr(bloom_filter, "MAX_BITS", filter_bits)
    rng = random.Random(0)
    item = generate_prose("item", 200).split()
    texts = []
    for n in range(250):
        start = rng.randrange(180)
        length = rng.randint(12, 20)
        passage = with_words_replaced(
            " ".join(item[start : start + length]), rng.sample(range(length), n % 7)
        )
        texts.append(
            f"{generate_prose(n, rng.randrange(70))} {passage} {generate_prose(-n, n % 3)}"
        )
    expected = [(n, find_overlaps(text.split(), item)) for n, text in enumerate(texts)]
    assert 80 < sum(contaminated for _, contaminated in expected) < 170
    result_df = find_contamination(
        make_documents_df(spark, texts), make_benchmark_df(spark, (1, " ".join(item)))
    )
    assert_same_rows(result_df.select("doc_id", "contaminated"), expected)


def test_reports_spans_for_short_items_and_edge_case_rows(spark, either_join):
    item = generate_prose("item", 150)
    short_item = "what is the capital of the moon"
    benchmark_df = make_benchmark_df(
        spark,
        (1, item),
        (1, item),
        (None, short_item),
        (3, "the moon"),
        (4, None),
        (5, ""),
    )
    perturbed_item = (
        with_words_replaced(item, range(2, 150, 5)).upper().replace(" ", ",\n- ")
    )
    texts = [
        f"{generate_prose(1, 100_000)} {perturbed_item}",
        f"So: {short_item.title()}? {item}",
        short_item.replace("moon", "sun"),
    ]
    texts += [
        " ".join(item.split()[:12]),
        " ".join(item.split()[12:24]),
        item,
        item,
        *EDGE_CASE_TEXTS,
    ]
    ids = [0, None, 2, 3, 4, 5, 5, *range(6, 12)]
    expected_spans = {
        0: [(100_000, 100_150, 1)],
        None: [(1, 8, None), (8, 158, 1)],
        2: [(0, 6, None)],
        5: [(0, 150, 1)],
    }
    rows = collect_rows(
        find_contamination(make_documents_df(spark, texts, ids), benchmark_df)
    )
    assert_same_rows(
        [
            (doc_id, contaminated, [tuple(span.values()) for span in spans])
            for doc_id, contaminated, spans in rows
        ],
        [
            (doc_id, doc_id in expected_spans, expected_spans.get(doc_id, []))
            for doc_id in ids
        ],
    )


def test_detects_short_items_with_substitutions_at_any_position(spark):
    max_mismatches = {
        3: 0,
        4: 0,
        5: 0,
        6: 1,
        7: 1,
        8: 1,
        9: 2,
        10: 2,
        11: 2,
        12: 2,
        13: 3,
        14: 3,
        15: 3,
        16: 3,
    }
    items = [
        (length, generate_prose(f"item{length}", length)) for length in max_mismatches
    ]
    cases = [
        ("Quiz:\n\nDefine entropy!\nNext", True),
        ("We define entropy here", False),
        ("Define\nentropy", False),
    ]
    cases += [("Photosynthesis?", True), ("On photosynthesis", False)]
    for length, item in items:
        for positions in [
            *combinations(range(length), max_mismatches[length]),
            range(max_mismatches[length] + 1),
        ]:
            text = f"{generate_prose(len(cases), 60)} {with_words_replaced(item, positions)} end"
            cases.append((text, len(positions) == max_mismatches[length]))
    texts, expected_flags = map(list, zip(*cases))
    benchmark_df = make_benchmark_df(
        spark, (1, "photosynthesis"), (2, "define entropy"), *items
    )
    result_df = find_contamination(make_documents_df(spark, texts), benchmark_df)
    assert_same_rows(
        result_df.select("doc_id", "contaminated"), list(enumerate(expected_flags))
    )


def test_flags_rare_phrases_and_ignores_common_phrases(spark):
    common = "on the other hand"
    rare = "name three moons"
    texts = [
        f"{generate_prose(n, 20)} {common} {generate_prose(-n, 5)}" for n in range(30)
    ]
    texts += [
        f"{generate_prose(1, 20)} one of the {generate_prose(2, 5)}\nYes.",
        f"Now {rare}.",
        *[f"Please {rare}!"] * 20,
    ]
    benchmark_df = make_benchmark_df(
        spark, *enumerate([common, rare, "Yes", "one of the"])
    )
    result_df = find_contamination(make_documents_df(spark, texts), benchmark_df)
    assert_same_rows(
        result_df.select("doc_id", "contaminated"),
        [(n, rare in text) for n, text in enumerate(texts)],
    )


def test_extending_frequent_seeds_preserves_all_overlaps(spark, monkeypatch):
    rng = random.Random(1)
    stem = generate_prose("stem", 12).split()
    items = [
        [
            *generate_prose(-n, n % 3 * 30).split(),
            *stem[n % 7 :],
            *generate_prose(n + 100, n % 11).split(),
        ]
        for n in range(40)
    ]
    texts = []
    for n in range(300):
        passage = rng.choice(items)[-rng.randint(12, 24) :]
        edited = with_words_replaced(
            " ".join(passage), rng.sample(range(len(passage)), n % 6)
        )
        texts.append(
            f"{generate_prose(f'before{n}', n % 70)} {edited} {generate_prose(f'after{n}', n % 4)}"
        )
    # evidence_per_word=1 keeps the evidence weight constant, so no item is filtered out as a common phrase.
    docs_df = make_documents_df(spark, texts)
    benchmark_df = make_benchmark_df(spark, *enumerate(map(" ".join, items)))
    results = []
    for max_uses in (0, decontamination.MAX_SEED_USES, 10**6):
        monkeypatch.setattr(decontamination, "MAX_SEED_USES", max_uses)
        results.append(
            sorted(
                collect_rows(
                    find_contamination(
                        docs_df, benchmark_df, OverlapRule(evidence_per_word=1)
                    )
                )
            )
        )
    assert results[0] == results[1] == results[2]
    expected = [
        {
            item_id
            for item_id, item in enumerate(items)
            if find_overlaps(text.split(), item)
        }
        for text in texts
    ]
    assert [
        {span["item_id"] for span in spans} for _, _, spans in results[0]
    ] == expected


@pytest.mark.parametrize("stem_words", [6, 12])
def test_shared_prefix_does_not_cause_quadratic_join(spark, monkeypatch, stem_words):
    original_hits = decontamination._hits
    hit_counts = []
    stem = generate_prose("stem", stem_words)

    def spy_hits(*args):
        hit_counts.append((hits_df := original_hits(*args)).count())
        return hits_df

    monkeypatch.setattr(decontamination, "_hits", spy_hits)
    for count in (200, 400):
        items = [
            " ".join([stem, *(f"item{n}word{k}" for k in range(20))])
            for n in range(count)
        ]
        texts = [
            f"{generate_prose(n, 30)} {stem if n % 10 else items[n]} {generate_prose(-n, 30)}"
            for n in range(count)
        ]
        result_df = find_contamination(
            make_documents_df(spark, texts), make_benchmark_df(spark, *enumerate(items))
        )
        assert_same_rows(
            result_df.filter("contaminated").select("doc_id"),
            [(n,) for n in range(0, count, 10)],
        )
    assert hit_counts[1] <= 2.1 * hit_counts[0]


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []),
            make_benchmark_df(spark, (1, generate_prose(1, 20))),
        ).count()
        == 0
    )
    assert collect_rows(
        find_contamination(
            make_documents_df(spark, [generate_prose(1, 20)]), make_benchmark_df(spark)
        )
    ) == [(0, False, [])]


def test_matches_brute_force_on_sample_corpus(spark, corpus_dir):
    def tokenize(text):
        return re.sub(r"[^\w\s]|_", "", (text or "").lower()).split()

    items = [tokenize(text) for text in read_texts(corpus_dir, "benchmark").values()]
    expected = []
    for doc_id, text in read_texts(corpus_dir).items():
        doc_words = tokenize(text)
        bigrams = set(zip(doc_words, doc_words[1:]))
        # Prefilter on bigrams: matching 13 of 17 words (or 12 of 15) implies at least 8 shared bigrams.
        candidates = [
            item
            for item in items
            if sum(bigram in bigrams for bigram in zip(item, item[1:])) >= 8
        ]
        expected.append(
            (doc_id, any(find_overlaps(doc_words, item) for item in candidates))
        )
    assert any(contaminated for _, contaminated in expected)
    assert_same_rows(
        queries.find_benchmark_passages(spark, corpus_dir).select(
            "doc_id", "contaminated"
        ),
        expected,
    )
