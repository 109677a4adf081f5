import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from embedmill.llm import near_duplicates, queries
from embedmill.llm.chosen_path import (
    ChosenPath,
    count_signature_matches,
    minhash_signature,
)
from embedmill.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from embedmill.llm.prefix_filter import prefix_entries, filter_candidate_entries
from embedmill.llm.texts import mix64
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    lower_words,
    generate_prose,
    read_texts,
    with_words_replaced,
)


def cluster_by_brute_force(texts: dict, shingle_size: int) -> list[tuple]:
    shingle_sets, inverted_index, clusters = {}, defaultdict(list), {}
    for doc_id, text in sorted(texts.items()):
        words = lower_words(text)
        shingles = shingle_sets[doc_id] = {
            tuple(words[n : n + shingle_size])
            for n in range(max(1, len(words) - shingle_size + 1))
        } - {()}
        cluster = {doc_id}
        for other_id, overlap in Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        ).items():
            if 100 * overlap >= 80 * (
                len(shingles) + len(shingle_sets[other_id]) - overlap
            ):
                cluster |= clusters[other_id]
        clusters |= dict.fromkeys(cluster, cluster)
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return [
        (n, len(shingle_sets[n]), min(clusters[n]), n == min(clusters[n]))
        for n in texts
    ]


def test_pairs_at_threshold_reach_target_recall():
    config = ChosenPath()
    rng = np.random.default_rng(0)
    n_pairs = 2000
    shingles = rng.integers(2**64, size=(n_pairs, 100), dtype=np.uint64)
    signatures = np.array(
        [
            minhash_signature(subset)
            for union in shingles
            for subset in (union[:90], union[10:])
        ]
    )
    rows = np.repeat(np.arange(2 * n_pairs), config.trees)
    nodes = np.tile(mix64(np.arange(config.trees)), 2 * n_pairs)
    for _ in range(config.max_depth // config.levels):
        rows, nodes = config.descend(signatures, rows, nodes)
    is_left, is_right = rows % 2 == 0, rows % 2 == 1
    candidates = np.unique(rows[is_left][np.isin(nodes[is_left], nodes[is_right])])
    n_matches = sum(
        count_signature_matches(signatures[row : row + 2])[0, 1]
        >= config.min_equal_tokens
        for row in candidates
    )
    assert (
        n_matches / n_pairs
        >= config.recall - 3 * (config.recall * (1 - config.recall) / n_pairs) ** 0.5
    )


def test_matches_brute_force_on_threshold_pairs_chains_and_edge_cases(
    spark, either_join
):
    words = generate_prose(1, 400).split()
    at_threshold = [
        " ".join(words[:104]),
        " ".join(words[:84]),
        " ".join(words[200:304]),
        " ".join(words[200:283]),
    ]
    chain = [
        " ".join(generate_prose(2, 300).split()[start : start + 100])
        for start in range(0, 200, 10)
    ]
    long_text = generate_prose(3, 100_000)
    texts = [
        *at_threshold,
        *chain,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE\n",
        "a b",
        "b a",
        "É",
        "é",
        long_text,
        long_text[:-5000],
    ]
    ids = random.Random(0).sample(range(-50, 50), len(texts))
    result_df = find_near_duplicates(make_documents_df(spark, texts, ids))
    assert_same_rows(result_df, cluster_by_brute_force(dict(zip(ids, texts)), 5))


def test_large_clusters_near_threshold_are_exact_without_all_pairs_comparison(
    spark, monkeypatch
):
    rng = random.Random(4)
    base_text = generate_prose(1, 150)
    candidate_counts = []
    texts = [
        with_words_replaced(base_text, rng.sample(range(150), 1 + n % 5), f"v{n % 40}")
        for n in range(600)
    ]
    texts += [texts[0]] * 300
    original_confirm = near_duplicates._confirm

    def confirm_spy(candidates, *args):
        candidate_counts.append(sum(len(ids) for (ids,) in collect_rows(candidates)))
        return original_confirm(candidates, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    result_df = find_near_duplicates(
        make_documents_df(spark, texts), ChosenPath(leaf_size=32)
    )
    expected = cluster_by_brute_force(dict(enumerate(texts)), 5)
    assert 100 < sum(row[3] for row in expected) < 400
    assert_same_rows(result_df, expected)
    assert sum(candidate_counts) < 600 * 599 / 10


def make_templated_pages(count):
    """Generate pages from one template with a pairwise Jaccard similarity of about 0.74.

    A few have so little unique text that they meet the near-duplicate threshold, some only barely.
    """
    template = generate_prose("template", 140)
    sizes = [10 if n < 2 else 24 if n % 50 == 0 else 25 for n in range(count)]
    pages = [
        " ".join([template, *(f"own{n}.{k}" for k in range(size))])
        for n, size in enumerate(sizes)
    ]
    return [*pages, with_words_replaced(pages[7], [10, 60, 150])]


def test_templated_page_clustering_is_exact_and_scales_linearly(spark, monkeypatch):
    original_compare_tiles = near_duplicates._compare_tiles
    tile_row_counts = Counter()

    def compare_tiles_spy(tiles, *args, **kwargs):
        tile_row_counts[count] += tiles.count()
        return original_compare_tiles(tiles, *args, **kwargs)

    monkeypatch.setattr(near_duplicates, "_compare_tiles", compare_tiles_spy)
    for count in (1200, 300):
        texts = make_templated_pages(count)
        actual = collect_rows(
            find_near_duplicates(
                make_documents_df(spark, texts), ChosenPath(leaf_size=8)
            )
        )
        assert {row[0] for row in actual if not row[3]} == {
            1,
            *range(50, count, 50),
            count,
        }
    assert_same_rows(actual, cluster_by_brute_force(dict(enumerate(texts)), 5))
    assert tile_row_counts[1200] < 4.4 * tile_row_counts[300]


def test_plan_size_estimates_stay_bounded_with_branching_nodes_and_chains(spark):
    chain = [
        " ".join(generate_prose(2, 200).split()[start : start + 100])
        for start in range(0, 50, 10)
    ]
    texts = make_templated_pages(60) + chain
    result_df = find_near_duplicates(
        make_documents_df(spark, texts), ChosenPath(leaf_size=8, max_depth=4)
    )
    assert_same_rows(result_df, cluster_by_brute_force(dict(enumerate(texts)), 5))
    plan_stats = result_df._jdf.queryExecution().optimizedPlan().stats().simpleString()
    assert max(map(int, re.findall(r"E\+(\d+)", plan_stats)), default=0) < 100


def test_node_size_lookup_excludes_two_document_nodes(spark, monkeypatch):
    original_lookup = near_duplicates.lookup
    node_sizes = set()

    def lookup_spy(rows, table, *args, **kwargs):
        if table.columns == ["node", "size"]:
            node_sizes.update(size for _, size in collect_rows(table))
        return original_lookup(rows, table, *args, **kwargs)

    monkeypatch.setattr(near_duplicates, "lookup", lookup_spy)
    texts = [f"{generate_prose(n % 10, 100)} end{n}" for n in range(21)]
    assert_same_rows(
        find_near_duplicates(make_documents_df(spark, texts)),
        cluster_by_brute_force(dict(enumerate(texts)), 5),
    )
    assert node_sizes == {3}


def test_candidate_filters_retain_all_similar_pairs(spark, either_join):
    rng = random.Random(3)
    config = ChosenPath(shingle_words=1)
    word_sets = [
        set(rng.sample(range(14), rng.randint(1, 12))) | {n % 90 + 20}
        for n in range(150)
    ]
    docs = make_documents_df(
        spark, [" ".join(map(str, words)) for words in word_sets]
    ).select("doc_id", "text")
    doc_ids_by_node = defaultdict(list)
    for node, doc_id, *_ in collect_rows(
        filter_candidate_entries(prefix_entries(docs, config), F.col("doc_id") < 40)
    ):
        doc_ids_by_node[node].append(doc_id)
    candidate_pairs = {
        pair
        for doc_ids in doc_ids_by_node.values()
        for pair in combinations(sorted(doc_ids), 2)
    }
    pairs = [(a, b) for a, b in combinations(range(150), 2) if b >= 40]
    similar_pairs = {
        (a, b)
        for a, b in pairs
        if 5 * len(word_sets[a] & word_sets[b]) >= 4 * len(word_sets[a] | word_sets[b])
    }
    assert (
        similar_pairs
        and similar_pairs <= candidate_pairs
        and len(candidate_pairs) < len(pairs) / 4
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    first = generate_prose(1, 50)
    second = generate_prose(2, 50)
    docs = make_documents_df(
        spark,
        [first, first, first + " more", second, generate_prose(3, 9), first],
        [1, 1, 2, 3, 3, None],
    )
    assert_same_rows(
        find_near_duplicates(docs).select("doc_id", "component_id"),
        [(1, 1), (2, 1), (3, 3)],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and sorted(
        row[0] for row in collect_rows(deduped_df)
    ) == [1, 3]
    assert find_near_duplicates(make_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="threshold"):
        ChosenPath(threshold_percent=20)


def test_matches_brute_force_on_corpus(spark, corpus_dir):
    assert_same_rows(
        queries.group_near_duplicates(spark, corpus_dir),
        cluster_by_brute_force(read_texts(corpus_dir), 4),
    )
