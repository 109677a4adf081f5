import shutil
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from embedmill.learning import neighbours, side_input
from embedmill.learning.classification import (
    LinearClassifier,
    nearest_centroid_confusion,
)
from embedmill.learning.clustering import cluster
from embedmill.learning.neighbours import approximate_neighbours
from embedmill.learning.projection import Projection
from embedmill.learning.search import top_matches
from embedmill.operators.embedding import embed_documents
from embedmill.plans.classifier import train_classifier
from embedmill.queries import learning
from embedmill.queries.film_data import FilmData
from embedmill.sources.shards import shards_in_table
from tests.brute_force import encode_example, record, parse_training_rows
from tests.compare import assert_same_rows, collect_rows


def make_vectors_df(spark, vectors, **columns):
    data = {"id": pa.array(range(len(vectors)), pa.int64()), **columns}
    return spark.createDataFrame(
        pa.table({**data, "v": pa.array(list(vectors), pa.list_(pa.float32()))})
    )


def make_blobs(count, width, n_centres, seed=0):
    rng = np.random.default_rng(seed)
    cluster_ids = rng.integers(n_centres, size=count)
    vectors = rng.normal(size=(n_centres, width))[cluster_ids] + rng.normal(
        size=(count, width)
    )
    return vectors.astype(np.float32), [
        f"label{cluster_id}" for cluster_id in cluster_ids
    ]


def is_finite(vector, width):
    return (
        vector is not None
        and len(vector) == width
        and np.isfinite(np.array(vector, float)).all()
    )


@pytest.fixture(scope="module")
def stored(data_dir):
    """Return the IDs and vectors of the stored summary embeddings that have 64 finite components."""
    rows = collect_rows(
        pq.read_table(f"{data_dir}/embedded_summaries.parquet").sort_by("doc_id")
    )
    valid_rows = [row for row in rows if is_finite(row[3], 64)]
    return [row[0] for row in valid_rows], np.array([row[3] for row in valid_rows])


@pytest.fixture(params=["broadcast", "shared folder"])
def either_side_input(request, monkeypatch):
    if request.param == "shared folder":
        monkeypatch.setattr(side_input, "MAX_BROADCAST_COMPONENTS", 10)


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def assert_accuracy_near_centroid_baseline(vectors, labels, held_out, predicted):
    vectors, labels, held_out, predicted = map(
        np.array, (vectors, labels, held_out, predicted)
    )
    classes = np.unique(labels[~held_out])
    assert set(predicted) <= set(classes)
    centroids = np.array(
        [vectors[~held_out & (labels == label)].mean(axis=0) for label in classes]
    )
    baseline = np.mean(
        classes[squared_distances(vectors, centroids).argmin(axis=1)][held_out]
        == labels[held_out]
    )
    assert (
        np.mean(predicted[held_out] == labels[held_out])
        >= baseline - 0.02 - held_out.sum() ** -0.5
    )


def assert_neighbour_precision(hits, ids, vectors):
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    index_by_id = {vector_id: index for index, vector_id in enumerate(ids)}
    k = min(10, len(ids) - 1)
    hits_by_query, n_correct = defaultdict(list), 0
    for query_id, *hit in sorted(hits):
        hits_by_query[query_id].append(hit)
    assert sorted(hits_by_query) == sorted(ids)
    for query_id, query_hits in hits_by_query.items():
        ranks, hit_ids, cosines = zip(*query_hits)
        exact_cosines = unit_vectors @ unit_vectors[index_by_id[query_id]]
        assert ranks == tuple(range(1, k + 1)) and len(set(hit_ids) - {query_id}) == k
        assert np.allclose(
            cosines,
            exact_cosines[[index_by_id[hit_id] for hit_id in hit_ids]],
            rtol=0,
            atol=1e-12,
        )
        assert query_hits == sorted(query_hits, key=lambda hit: (-hit[2], hit[1]))
        n_correct += sum(
            cosines
            >= np.sort(np.delete(exact_cosines, index_by_id[query_id]))[-k] - 1e-6
        )
    assert n_correct >= 0.9 * len(hits)


def test_classifier_is_accurate_after_save_and_load(spark, tmp_path, either_side_input):
    vectors, labels = make_blobs(900, 16, 4)
    df = make_vectors_df(
        spark, [*vectors, None, [np.nan] * 16], label=[*labels, "odd", "odd"]
    )
    LinearClassifier.fit(df.filter("id % 3 > 0"), "label", "v", 16).save(
        str(tmp_path / "model")
    )
    model = LinearClassifier.load(spark, str(tmp_path / "model"), 16)
    predictions = [row[3:] for row in sorted(collect_rows(model.predict(df, "v")))]
    assert predictions[900:] == [(None, None)] * 2
    is_correct = [
        label == predicted
        for label, (predicted, _) in zip(labels[::3], predictions[::3])
    ]
    confidences = [confidence for _, confidence in predictions[:900:3]]
    assert np.mean(is_correct) > 0.9 and np.mean(confidences) == pytest.approx(
        np.mean(is_correct), abs=0.05
    )
    assert 0 < min(confidences) and max(confidences) <= 1


@pytest.mark.parametrize(
    ("training", "prediction"), [("false", (None, None)), ("id = 0", ("a", 1.0))]
)
def test_classifier_handles_empty_or_single_row_training_set(
    spark, training, prediction
):
    df = make_vectors_df(spark, [[1.0, 0.0], [0.0, 1.0]], label=["a", "b"])
    predictions_df = LinearClassifier.fit(df.filter(training), "label", "v", 2).predict(
        df, "v"
    )
    assert [row[3:] for row in collect_rows(predictions_df)] == [prediction] * 2


def test_classifier_separates_classes_differing_only_in_vector_norm(spark):
    rng = np.random.default_rng(0)
    has_large_norm = np.arange(1000) % 2 == 0
    vectors = np.float32(
        (1 + rng.normal(0, 0.2, (1000, 32))) * np.where(has_large_norm, 3, 1)[:, None]
    )
    labels = np.where(has_large_norm, "long", "short").tolist()
    df = make_vectors_df(spark, vectors, label=labels)
    predictions_df = LinearClassifier.fit(
        df.filter("id % 5 > 0"), "label", "v", 32
    ).predict(df, "v")
    assert [row[3] for row in sorted(collect_rows(predictions_df))] == labels


def test_held_out_labels_do_not_leak_into_predictions(spark, data_root, tmp_path):
    for name in ("wordpiece_vocab", "encoder_weights"):
        shutil.copyfile(
            data_root / f"sf0.001/{name}.parquet", tmp_path / f"{name}.parquet"
        )
    films_df = FilmData(spark, str(data_root / "sf0.001")).table("film_summaries")
    relabelled_df = films_df.withColumn(
        "genre", F.expr("if(doc_id % 5 = 0, concat('not ', genre), genre)")
    )
    relabelled_df.write.parquet(str(tmp_path / "film_summaries.parquet"))
    before, after = (
        learning.predict_missing_genres(spark, str(path))
        for path in (data_root / "sf0.001", tmp_path)
    )
    assert_same_rows(after.drop("genre"), collect_rows(before.drop("genre")))

    def train_and_predict(suffix):
        payloads = [
            encode_example(
                label=label + suffix * (n % 5 == 0),
                summary_average_embeddings=vector.tolist(),
            )
            for n, (vector, label) in enumerate(zip(*make_blobs(100, 4, 3)))
        ]
        files_df = spark.createDataFrame(
            [("a.tfrecord", b"".join(map(record, payloads)))],
            ["file_name", "file_bytes"],
        )
        return train_classifier(
            shards_in_table(files_df), 4, str(tmp_path / f"model{suffix}")
        ).drop("label")

    assert_same_rows(train_and_predict("x"), collect_rows(train_and_predict("")))


def test_nearest_centroid_breaks_ties_among_many_labels(spark, either_side_input):
    vectors = [[float(n // 2), 1.0] for n in range(1200)]
    labels = [f"{'éz'[n % 2]}{n // 2}" for n in range(1200)]
    confusion_df = nearest_centroid_confusion(
        make_vectors_df(spark, vectors, label=labels), "label", "v", 2
    )
    assert_same_rows(
        confusion_df, [(label, "z" + label[1:], 1, 1.0) for label in labels]
    )


def test_genre_prediction_accuracy_is_near_centroid_baseline(spark, data_dir):
    data = FilmData(spark, data_dir)
    vectors = {
        row[0]: row[-1]
        for row in collect_rows(embed_documents(data.films(), data.encoder("small")))
    }
    films = collect_rows(learning.predict_missing_genres(spark, data_dir))
    assert sorted(row[0] for row in films) == sorted(vectors)
    for doc_id, genre, role, predicted in films:
        split = "held_out" if doc_id % 5 == 0 else "train"
        assert role == (
            "no_text"
            if not vectors[doc_id]
            else "unlabelled" if genre is None else split
        )
        assert (predicted is None) == (role == "no_text")
    eval_rows = [
        (vectors[f[0]], f[1], f[2] == "held_out", f[3])
        for f in films
        if f[2] in ("held_out", "train")
    ]
    assert_accuracy_near_centroid_baseline(*zip(*eval_rows))


def test_trains_classifier_from_tfrecords(spark, data_dir, tmp_path):
    files = pq.read_table(
        f"{data_dir}/record_shards.parquet", columns=["file_name", "file_bytes"]
    )
    records = [
        r
        for r in parse_training_rows(dict(collect_rows(files)))
        if r[3] is not None and is_finite(r[4], 32)
    ]
    result_df = train_classifier(
        FilmData(spark, data_dir).shards(), 32, str(tmp_path / "model")
    )
    predictions = {row[:4]: row[4] for row in collect_rows(result_df)}
    assert len(predictions) == len(records)
    eval_rows = [
        (v, label, n % 5 == 0, predictions[name, n, label, n % 5 == 0])
        for name, n, _, label, v in records
    ]
    assert_accuracy_near_centroid_baseline(*zip(*eval_rows))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_cluster_inertia_is_near_k_means_baseline(spark, data_root, scale):
    folder = data_root / scale
    rows = collect_rows(
        pq.read_table(folder / "embedded_summaries.parquet").sort_by("doc_id")
    )
    vectors = np.array([row[3] for row in rows if is_finite(row[3], 64)])
    actual = sorted(collect_rows(learning.cluster_embeddings(spark, str(folder))))
    _, _, assignments, distances = map(np.array, zip(*actual))
    centroids = np.array(
        [vectors[assignments == cluster_id].mean(axis=0) for cluster_id in range(20)]
    )
    centroid_distances = squared_distances(vectors, centroids)
    assert np.allclose(distances, centroid_distances[range(len(vectors)), assignments])
    assert np.mean(centroid_distances.argmin(axis=1) == assignments) >= 0.95

    baseline_centroids = vectors[:20]
    for _ in range(20):
        nearest = squared_distances(vectors, baseline_centroids).argmin(axis=1)
        baseline_centroids = np.array(
            [vectors[nearest == cluster_id].mean(axis=0) for cluster_id in set(nearest)]
        )
    assert (
        distances.sum()
        <= 1.03 * squared_distances(vectors, baseline_centroids).min(axis=1).sum()
    )


@pytest.mark.parametrize(
    "vectors",
    [[None], [[1.0, 2.0]], [[1.0, 2.0]] * 9, [[1.0, 2.0]] * 3 + [[0.0, 0.0], [1.0]]],
)
def test_clustering_with_fewer_distinct_vectors_than_clusters(spark, vectors):
    actual = collect_rows(cluster(make_vectors_df(spark, vectors), "v", 2, k=5))
    assert [row[3] for row in actual] == [
        0.0 for vector in vectors if is_finite(vector, 2)
    ]


def test_dimensionality_reduction_retains_maximum_variance(
    spark, data_dir, stored, tmp_path
):
    ids, vectors = stored
    actual = sorted(
        collect_rows(learning.reduce_embeddings(spark, data_dir, output=str(tmp_path)))
    )
    actual_ids, squared_norms, reduced, reconstruction_errors = map(
        np.array, zip(*actual)
    )
    centred = vectors - vectors.mean(axis=0)
    assert actual_ids.tolist() == ids and np.allclose(
        squared_norms, (centred**2).sum(axis=1)
    )
    assert np.allclose((reduced**2).sum(axis=1) + reconstruction_errors, squared_norms)
    assert np.allclose((reduced**2).sum(axis=0), np.linalg.svdvals(centred)[:16] ** 2)
    assert np.allclose(
        centred @ Projection.load(tmp_path / "projection.json").axes.T,
        reduced,
        atol=1e-6,
    )


def test_exact_search_matches_brute_force(spark, configure, either_side_input):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    rng = np.random.default_rng(5)
    corpus, queries = (
        np.float32(rng.integers(-2, 3, (count, 3))) for count in (500, 600)
    )
    expected = []
    for query_id, query in enumerate(queries.astype(float)):
        cosines = [
            (
                float(query @ vector / np.linalg.norm(query) / np.linalg.norm(vector)),
                corpus_id,
            )
            for corpus_id, vector in enumerate(corpus.astype(float))
            if vector.any() and query.any()
        ]
        top_k = sorted(cosines, key=lambda hit: (-round(hit[0], 6), hit[1]))[:4]
        expected += [
            (query_id, rank, corpus_id, cosine)
            for rank, (cosine, corpus_id) in enumerate(top_k, 1)
        ]
    assert_same_rows(
        top_matches(
            make_vectors_df(spark, [*corpus, None]),
            make_vectors_df(spark, queries),
            3,
            k=4,
        ),
        expected,
    )


def test_neighbour_precision_on_embedded_summaries(spark, data_dir, stored):
    ids, vectors = stored
    is_nonzero = vectors.any(axis=1)
    hits = collect_rows(learning.similar_summaries_approx(spark, data_dir))
    assert_neighbour_precision(
        hits, np.array(ids)[is_nonzero].tolist(), vectors[is_nonzero]
    )


@pytest.mark.parametrize("block_rows", [4096, 150, 20])
def test_neighbour_precision_with_many_duplicate_vectors(spark, block_rows):
    vectors, _ = make_blobs(3000, 12, 10)
    vectors[::3] = vectors[0]
    hits_df = approximate_neighbours(
        make_vectors_df(spark, vectors), "id", "v", 12, block_rows=block_rows
    )
    assert_neighbour_precision(collect_rows(hits_df), list(range(3000)), vectors)


@pytest.mark.parametrize(
    "vectors",
    [make_blobs(2, 3, 1)[0], make_blobs(12, 3, 2)[0], np.ones((40, 3), np.float32)],
)
def test_neighbour_precision_with_few_distinct_vectors(spark, vectors):
    hits_df = approximate_neighbours(
        make_vectors_df(spark, [*vectors, [0.0] * 3, None]), "id", "v", 3
    )
    assert_neighbour_precision(
        collect_rows(hits_df), list(range(len(vectors))), vectors
    )


def test_replication_factor_is_stable_as_row_count_grows(spark, monkeypatch):
    replication_factors = []
    pass_counts = []
    search_cell = neighbours.search_cell
    search = neighbours._KnnGraphBuilder.search
    for n_rows in (2000, 8000):
        replica_count, search_seeds = spark.sparkContext.accumulator(0), []

        def counting_search_cell(queries, candidates, *args):
            replica_count.add(len(queries) + len(candidates))
            return search_cell(queries, candidates, *args)

        def counting_search(builder, seed):
            search_seeds.append(seed)
            return search(builder, seed)

        monkeypatch.setattr(neighbours, "search_cell", counting_search_cell)
        monkeypatch.setattr(neighbours._KnnGraphBuilder, "search", counting_search)
        vectors, _ = make_blobs(n_rows, 24, 2)
        hits_df = approximate_neighbours(
            make_vectors_df(spark, vectors), "id", "v", 24, block_rows=100
        )
        assert_neighbour_precision(collect_rows(hits_df), list(range(n_rows)), vectors)
        replication_factors.append(replica_count.value / n_rows / len(search_seeds))
        pass_counts.append(len(search_seeds))
    assert 12 < replication_factors[1] < 1.25 * replication_factors[0]
    assert (
        replication_factors[1] * pass_counts[1]
        < 1.25 * replication_factors[0] * pass_counts[0]
    )


def test_unclustered_vectors_in_many_blocks_need_no_refinement(spark, monkeypatch):
    monkeypatch.setattr(
        neighbours._KnnGraphBuilder,
        "refine",
        lambda *_: pytest.fail("The first search fell short."),
    )
    vectors = np.random.default_rng(0).normal(size=(4000, 32)).astype(np.float32)
    hits_df = approximate_neighbours(
        make_vectors_df(spark, vectors), "id", "v", 32, block_rows=64
    )
    assert_neighbour_precision(collect_rows(hits_df), list(range(4000)), vectors)


def test_low_recall_search_with_small_tiles_is_refined(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_TILE_COMPONENTS", 32 * 25)
    monkeypatch.setattr(
        neighbours._KnnGraphBuilder, "tune", lambda builder, routes, assigned: routes
    )
    vectors = np.random.default_rng(0).normal(size=(1000, 32)).astype(np.float32)
    hits_df = approximate_neighbours(
        make_vectors_df(spark, vectors), "id", "v", 32, block_rows=20
    )
    assert_neighbour_precision(collect_rows(hits_df), list(range(1000)), vectors)


def test_single_row_has_no_neighbours(spark):
    assert (
        approximate_neighbours(make_vectors_df(spark, [[1.0]]), "id", "v", 1).count()
        == 0
    )
