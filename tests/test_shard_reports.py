import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from embedmill.queries import records
from embedmill.reports.drift import compute_run_drift
from embedmill.reports.shards import audit_runs, audit_shards, reconcile
from embedmill.sources.shards import shards_in_table
from tests.brute_force import (
    decode,
    encode_example,
    record,
    parse_training_rows,
    parse_tfrecords,
)
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def files(data_dir):
    table = pq.read_table(
        f"{data_dir}/record_shards.parquet", columns=["file_name", "file_bytes"]
    )
    return dict(collect_rows(table))


@pytest.fixture(scope="module")
def walked(files):
    return {name: parse_tfrecords(data) for name, data in files.items()}


def make_shards_df(spark, files):
    return shards_in_table(
        spark.createDataFrame(files.items(), "file_name string, file_bytes binary")
    )


def test_verify_tfrecords(spark, data_dir, files, walked):
    expected = [
        (
            name,
            status,
            len(files[name]),
            len(payloads),
            sum(len(payload) + 16 for payload in payloads),
        )
        for name, (payloads, status) in walked.items()
    ]
    assert_same_rows(records.verify_tfrecords(spark, data_dir), expected)


def test_audit_shard_runs(spark, data_dir, walked):
    runs = defaultdict(dict)
    for name, parse_result in walked.items():
        match = re.fullmatch(r"-(\d{5})-of-(\d{5})(\d{6}-\d{6})\.tfrecord", name)
        if match and match[1] < match[2]:
            runs[match[3], int(match[2])][int(match[1])] = parse_result
    expected = []
    for (timestamp, n_shards), shards in runs.items():
        missing = sorted(set(range(n_shards)) - set(shards))
        corrupt = sorted(
            index for index in shards if shards[index][1] not in ("ok", "empty")
        )
        n_empty = sum(status == "empty" for _, status in shards.values())
        n_records = sum(len(payloads) for payloads, _ in shards.values())
        is_valid = not missing and not corrupt
        expected.append(
            (
                timestamp,
                n_shards,
                len(shards),
                missing,
                corrupt,
                n_empty,
                n_records,
                is_valid,
            )
        )
    assert_same_rows(records.audit_shard_runs(spark, data_dir), expected)


def test_audit_per_shard(spark, files, walked):
    statuses = {}
    for name, (_, status) in walked.items():
        match = re.fullmatch(r"(.*)-(\d{5})-of-(\d{5})(\d{6}-\d{6})\.tfrecord", name)
        if match and match[2] < match[3]:
            statuses[match[1], match[4], int(match[3]), int(match[2])] = status
    expected_shards = [
        (*run, index)
        for run in {shard[:3] for shard in statuses}
        for index in range(run[2])
    ]
    expected = [(*shard, statuses.get(shard, "missing")) for shard in expected_shards]
    assert_same_rows(audit_shards(make_shards_df(spark, files)), expected)


def test_audit_handles_large_run_and_ignores_invalid_shard_names(spark):
    # The corrupt data and invalid shard names are synthetic.
    files = {
        "-00001-of-100001250401-000000.tfrecord": record(b"x"),
        "-100000-of-100001250401-000000.tfrecord": b"cut",
        "-00000-of-00001250401-000000.tfrecord": b"",
        "-00001-of-00001250401-000000.tfrecord": b"",
        "-000000-of-00001250401-000000.tfrecord": b"",
        "stream.7-00000-of-00001250402-000000.tfrecord": b"",
    }
    assert_same_rows(
        audit_runs(make_shards_df(spark, files)),
        [
            (
                "",
                "250401-000000",
                100_001,
                2,
                [0, *range(2, 100_000)],
                [100_000],
                0,
                1,
                False,
            ),
            ("", "250401-000000", 1, 1, [], [], 1, 0, True),
            ("stream.7", "250402-000000", 1, 1, [], [], 1, 0, True),
        ],
    )


def test_feature_profile(spark, data_dir, walked):
    shape_counts, run_totals = Counter(), Counter()
    for name, (payloads, _) in walked.items():
        for features in map(decode, payloads if name.endswith(".tfrecord") else []):
            run_totals[name[-22:-9]] += features is not None
            for feature, (kind, values) in (features or {}).items():
                shape_counts[name[-22:-9], feature, kind, len(values)] += 1
    expected = [
        (*shape, count, run_totals[shape[0]]) for shape, count in shape_counts.items()
    ]
    assert_same_rows(records.profile_example_features(spark, data_dir), expected)


def test_reconciliation(spark, data_dir, files):
    catalogue = pq.read_table(
        f"{data_dir}/film_summaries.parquet", columns=["genre", "summary"]
    )
    source_counts = Counter(collect_rows(catalogue))
    written_counts = Counter(
        (label, summary) for _, _, summary, label, _ in parse_training_rows(files)
    )
    totals = defaultdict(int)
    for key in source_counts | written_counts:
        n_source = source_counts[key]
        n_written = written_counts[key]
        n_duplicate, n_unmatched = (
            (max(n_written - n_source, 0), 0) if n_source else (0, n_written)
        )
        totals[key[0]] += np.array(
            [
                n_source,
                n_written,
                min(n_source, n_written),
                max(n_source - n_written, 0),
                n_duplicate,
                n_unmatched,
            ]
        )
    expected = [(label, *counts.tolist()) for label, counts in totals.items()]
    assert_same_rows(records.reconcile_shards(spark, data_dir), expected)


def test_reconciliation_distinguishes_null_from_empty_string(spark):
    catalogue_df = spark.createDataFrame(
        [(None, None), (None, "null")], "genre string, summary string"
    )
    shards = make_shards_df(
        spark,
        {
            "a.tfrecord": record(encode_example()) * 2
            + record(encode_example(summary=""))
        },
    )
    assert collect_rows(reconcile(catalogue_df, shards)) == [(None, 2, 3, 1, 1, 1, 1)]


def test_audit_rejects_excessive_shard_count_in_file_name(spark):
    shards = make_shards_df(spark, {f"-00000-of-{10**17}250101-000000.tfrecord": b""})
    with pytest.raises(PySparkException, match="too many to list"):
        audit_runs(shards).collect()


def test_drift_uses_all_earlier_runs_as_baseline(spark, files):
    runs = defaultdict(list)
    for name, _, _, label, vector in parse_training_rows(files):
        if vector and np.isfinite(vector).all():
            runs[name[-22:-9], len(vector)].append((label, vector))

    def compute_stats(rows):
        vectors = np.array([vector for _, vector in rows])
        return (
            Counter(label for label, _ in rows),
            vectors.mean(axis=0),
            float(vectors.var(axis=0).sum()),
        )

    expected = []
    for (timestamp, width), rows in runs.items():
        baseline = [
            row
            for key in runs
            if key[1] == width and key[0] < timestamp
            for row in runs[key]
        ]
        labels, mean, variance = compute_stats(rows)
        label_shift = mean_shift = baseline_variance = None
        if baseline:
            baseline_labels, baseline_mean, baseline_variance = compute_stats(baseline)
            freq_diffs = [
                labels[label] / len(rows) - baseline_labels[label] / len(baseline)
                for label in labels | baseline_labels
            ]
            label_shift = sum(map(abs, freq_diffs)) / 2
            mean_shift = float(np.linalg.norm(mean - baseline_mean))
        expected.append(
            (
                timestamp,
                width,
                len(rows),
                len(baseline),
                label_shift,
                mean_shift,
                variance,
                baseline_variance,
            )
        )
    assert_same_rows(compute_run_drift(make_shards_df(spark, files)), expected)
