import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from embedmill.operators.examples import to_examples
from embedmill.operators.sharding import assign_shards, shard_count
from embedmill.plans.compaction import compact_tfrecords
from embedmill.queries import records
from embedmill.sources.quarantine import read_quarantine
from embedmill.sources.runs import Run
from embedmill.sources.shards import shards_in_folder, verify_shards
from embedmill.sources.tfrecord_reader import read_run, read_tfrecords, scan_records
from embedmill.sources.tfrecord_writer import write_tfrecords
from tests.brute_force import (
    encode_example,
    read_files,
    masked_crc,
    record,
    parse_tfrecords,
)
from tests.compare import assert_same_rows, plan_nodes, collect_rows

STAMP = "250401-093000"


def make_labels_df(spark, count):
    return spark.range(count).selectExpr("id", "string(id % 3) AS label")


def read_payloads(folder):
    parsed_files = [parse_tfrecords(data) for data in read_files(folder).values()]
    assert {status for _, status in parsed_files} <= {"ok", "empty"}
    return sorted(payload for payloads, _ in parsed_files for payload in payloads)


def test_shard_counts():
    assert [shard_count(n_rows) for n_rows in (0, 1, 50, 51, 1000)] == [1, 1, 1, 2, 20]


@pytest.mark.parametrize("count", [1, 51, 349, 401, 20_000])
@pytest.mark.parametrize("stride", [1, 400, 2**40])
def test_shards_are_balanced_for_evenly_spaced_keys(spark, count, stride):
    sharded_df = assign_shards(spark.range(0, count * stride, stride), ["id"])
    assert plan_nodes(sharded_df).count("Exchange") == 1
    shard_sizes = Counter(shard_id for _, shard_id, _ in collect_rows(sharded_df))
    assert sorted(shard_sizes) == list(range(shard_count(count)))
    assert shard_sizes.total() == count and max(shard_sizes.values()) <= 100


def test_files_do_not_depend_on_partitioning(spark, tmp_path):
    for name, df in {
        "a": make_labels_df(spark, 999).coalesce(1),
        "b": make_labels_df(spark, 999).repartition(7),
    }.items():
        assert (
            write_tfrecords(df, Run.at(tmp_path / name, STAMP), ["label"], key=["id"])
            == 20
        )
    assert read_files(tmp_path / "a") == read_files(tmp_path / "b")
    names = sorted(path.name for path in (tmp_path / "a").iterdir())
    assert names == [
        f"-{index:05d}-of-00020{STAMP}.tfrecord" for index in range(20)
    ] + ["_runs"]
    assert read_payloads(tmp_path / "a") == sorted(
        encode_example(label=str(n % 3)) for n in range(999)
    )


def test_duplicate_rows_without_key_are_balanced_across_shards(spark, tmp_path):
    write_tfrecords(
        spark.range(1000).selectExpr("'same' AS label"), Run.at(tmp_path), ["label"]
    )
    shard_sizes = [
        len(parse_tfrecords(data)[0]) for data in read_files(tmp_path).values()
    ]
    assert (
        len(shard_sizes) == 20 and sum(shard_sizes) == 1000 and max(shard_sizes) <= 100
    )


@pytest.mark.parametrize(
    ("count", "total_rows", "n_files"), [(0, None, 1), (3, 500, 10)]
)
def test_empty_shards_are_written(spark, tmp_path, count, total_rows, n_files):
    write_tfrecords(
        make_labels_df(spark, count), Run.at(tmp_path), ["label"], ["id"], total_rows
    )
    assert (len(read_files(tmp_path)), len(read_payloads(tmp_path))) == (n_files, count)


def test_partial_shard_is_not_committed_on_input_failure(spark, tmp_path, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    df = spark.range(40).selectExpr("id", "repeat('x', 200000) AS label")
    failing_col = (
        F.when(F.col("id") < 30, F.col("label"))
        .otherwise(F.raise_error("lost input"))
        .alias("label")
    )
    with pytest.raises(PySparkException, match="lost input"):
        write_tfrecords(df, Run.at(tmp_path), [failing_col], ["id"])
    assert not read_files(tmp_path)


def test_runs_append_files_with_distinct_stamps(spark, tmp_path):
    first_run = Run.at(tmp_path)
    write_tfrecords(make_labels_df(spark, 5), first_run, ["label"], ["id"])
    files_before = read_files(tmp_path)
    second_run = Run.at(tmp_path)
    write_tfrecords(make_labels_df(spark, 7), second_run, ["label"], ["id"])
    assert (
        re.fullmatch(r"\d{6}-\d{6}", second_run.stamp)
        and second_run.stamp != first_run.stamp
    )
    assert files_before.items() < read_files(tmp_path).items()
    assert [read_run(spark, run).count() for run in (first_run, second_run)] == [5, 7]


def test_run_stamp_cannot_be_reused_for_different_input(spark, tmp_path):
    write_tfrecords(
        make_labels_df(spark, 5), Run.at(tmp_path, STAMP), ["label"], ["id"]
    )
    with pytest.raises(ValueError, match="Use a new run stamp"):
        write_tfrecords(
            make_labels_df(spark, 500), Run.at(tmp_path, STAMP), ["label"], ["id"]
        )
    with pytest.raises(ValueError, match="only rows with a key"):
        write_tfrecords(make_labels_df(spark, 5), Run.at(tmp_path, STAMP), ["label"])


def test_unsupported_feature_types_fail_fast(spark, tmp_path):
    with pytest.raises(TypeError, match="'id' is bigint"):
        to_examples(make_labels_df(spark, 1), ["label", "id"])
    with pytest.raises(TypeError, match="'id' is bigint"):
        write_tfrecords(make_labels_df(spark, 1), Run.at(tmp_path / "out"), ["id"])
    assert not (tmp_path / "out").exists()


def test_read_returns_valid_records_and_quarantines_corrupt_records(spark, tmp_path):
    # The corruption is synthetic.
    valid_record = record(
        encode_example(summary_average_embeddings=[0.5], extra="x", summary="s")
    )
    input_dir = tmp_path / "in"
    quarantine_dir = str(tmp_path / "quarantine")
    input_dir.mkdir()
    name = f"-00000-of-00001{STAMP}.tfrecord"
    (input_dir / name).write_bytes(
        valid_record
        + record(b"\x0a\x7f")
        + valid_record
        + valid_record[:-1]
        + b"?"
        + valid_record
    )
    (input_dir / "empty.tfrecord").write_bytes(b"")
    (input_dir / "tmp-leftover").write_bytes(valid_record)
    records_df = read_tfrecords(spark, input_dir, quarantine_folder=quarantine_dir)
    assert collect_rows(records_df) == [
        (name, 0, "s", None, [0.5]),
        (name, 2, "s", None, [0.5]),
    ]
    assert_same_rows(
        read_quarantine(spark, quarantine_dir),
        [
            (name, 1, "malformed_example", b"\x0a\x7f"),
            (name, 3, "bad_payload_crc", None),
        ],
    )
    with pytest.raises(PySparkException, match="malformed_example at record 1"):
        read_run(spark, Run.at(input_dir, STAMP)).collect()


def test_splitting_large_files_preserves_results(spark, tmp_path):
    # The corruption is synthetic, as are the payloads that contain nested records.
    valid_data = b"".join(
        record(bytes([n]) * (n * 7 % 90 + 2000 * (n == 50))) for n in range(100)
    )
    files = {
        "sound.tfrecord": valid_data,
        "cut.tfrecord": valid_data[:-5],
        "bad_start.tfrecord": b"?" + valid_data[1:],
        "noise.tfrecord": bytes(5000),
        "nested.tfrecord": record(valid_data) + valid_data,
        "small.tfrecord": record(b"x"),
        **{
            f"hit{offset}.tfrecord": valid_data[:offset]
            + b"\xfe"
            + valid_data[offset + 1 :]
            for offset in range(990, 1090, 5)
        },
    }
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    shards_df = shards_in_folder(spark, tmp_path, split_bytes=500)
    parsed_files = {name: parse_tfrecords(data) for name, data in files.items()}
    assert shards_df.filter("file_name = 'sound.tfrecord'").count() > 10
    assert_same_rows(
        scan_records(shards_df)
        .filter("fault IS NULL")
        .select("file_name", "record_idx", "payload"),
        [
            (name, *item)
            for name, (payloads, _) in parsed_files.items()
            for item in enumerate(payloads)
        ],
    )
    assert_same_rows(
        verify_shards(shards_df).select(
            "file_name", "status", "n_records", "valid_bytes"
        ),
        [
            (
                name,
                status,
                len(payloads),
                sum(len(payload) + 16 for payload in payloads),
            )
            for name, (payloads, status) in parsed_files.items()
        ],
    )


def test_small_file_list_does_not_trigger_broadcast_of_records(spark, tmp_path):
    run = Run.at(tmp_path)
    write_tfrecords(make_labels_df(spark, 5), run, ["label"], ["id"])
    for records_df in (read_tfrecords(spark, tmp_path), read_run(spark, run)):
        assert "BroadcastExchange" not in plan_nodes(
            make_labels_df(spark, 10**9).join(records_df, "label")
        )


def test_compaction_preserves_intact_records_per_run(spark, tmp_path):
    source_dir = tmp_path / "in"
    target_dir = tmp_path / "out"
    write_tfrecords(
        make_labels_df(spark, 2500), Run.at(source_dir, STAMP), ["label"], ["id"]
    )
    # The corruption is synthetic.
    (source_dir / "-00000-of-00001250101-000000.tfrecord").write_bytes(
        record(b"no example") + b"cut"
    )
    (source_dir / "-00000-of-00001250102-000000.tfrecord").write_bytes(b"")
    files_before = read_files(source_dir)
    report = compact_tfrecords(
        spark, source_dir, target_dir, str(tmp_path / "quarantine")
    )

    payloads = [encode_example(label=str(n % 3)) for n in range(2500)]
    assert_same_rows(
        report,
        [
            (
                STAMP,
                50,
                3,
                2500,
                2500 * len(record(payloads[0])),
                sum(map(masked_crc, payloads)) % 2**32,
            ),
            ("250101-000000", 1, 1, 1, 26, masked_crc(b"no example")),
            ("250102-000000", 1, 1, 0, 0, 0),
        ],
    )
    assert read_payloads(target_dir) == sorted([*payloads, b"no example"])
    assert read_files(source_dir) == files_before
    assert collect_rows(
        read_quarantine(spark, tmp_path / "quarantine").select("status")
    ) == [("truncated",)]


def test_compaction_is_resumable_and_never_duplicates_a_run(spark, tmp_path):
    source_dir = tmp_path / "in"
    target_dir = tmp_path / "out"
    quarantine_dir = tmp_path / "quarantine"
    write_tfrecords(
        make_labels_df(spark, 500), Run.at(source_dir, STAMP), ["label"], ["id"]
    )
    compact_tfrecords(
        spark, source_dir, target_dir, quarantine_dir, records_per_shard=200
    )
    expected_files = read_files(target_dir)
    min(target_dir.iterdir()).unlink()
    compact_tfrecords(
        spark, source_dir, target_dir, quarantine_dir, records_per_shard=200
    )
    assert read_files(target_dir) == expected_files
    with pytest.raises(ValueError, match="already holds run"):
        compact_tfrecords(spark, source_dir, source_dir, quarantine_dir)
    first_shard = min(source_dir.iterdir())
    first_shard.write_bytes(
        b"".join(map(record, sorted(parse_tfrecords(first_shard.read_bytes())[0])))
    )
    with pytest.raises(ValueError, match="another input"):
        compact_tfrecords(
            spark, source_dir, target_dir, quarantine_dir, records_per_shard=200
        )


def test_appending_to_externally_written_run_is_rejected(spark, tmp_path):
    (tmp_path / f"-00003-of-00009{STAMP}.tfrecord").touch()
    with pytest.raises(ValueError, match="already holds run"):
        write_tfrecords(
            make_labels_df(spark, 5), Run.at(tmp_path, STAMP), ["label"], ["id"]
        )


def test_read_with_quarantine_decodes_files_once(spark, tmp_path):
    (tmp_path / "a.tfrecord").write_bytes(record(encode_example(label="kept")))
    records_df = read_tfrecords(
        spark, tmp_path, "label string", quarantine_folder=tmp_path / "quarantine"
    )
    (tmp_path / "a.tfrecord").unlink()
    assert collect_rows(records_df) == [("a.tfrecord", 0, "kept")]


def load_expected_examples(data_dir):
    rows = collect_rows(pq.read_table(f"{data_dir}/embedded_summaries.parquet"))
    return {
        doc_id: encode_example(
            label=label, summary=summary, summary_average_embeddings=embedding
        )
        for doc_id, summary, label, embedding in rows
    }


def test_embedded_summaries_serialize_canonically(spark, data_dir):
    expected = [
        (doc_id, payload.hex(), len(payload))
        for doc_id, payload in load_expected_examples(data_dir).items()
    ]
    assert_same_rows(records.to_examples(spark, data_dir), expected)


def test_embedded_summaries_round_trip_through_tfrecords(spark, data_dir, tmp_path):
    payloads = sorted(load_expected_examples(data_dir).values())
    actual_rows = collect_rows(
        records.write_tfrecords(spark, data_dir, output=str(tmp_path))
    )
    assert read_payloads(tmp_path) == payloads
    assert (
        {row[1] for row in actual_rows}
        == {len(read_files(tmp_path))}
        == {shard_count(len(payloads))}
    )
    assert_same_rows(
        [
            (
                encode_example(
                    label=r[3], summary=r[2], summary_average_embeddings=r[4]
                ),
                *r[5:],
            )
            for r in actual_rows
        ],
        [
            (p, len(p), masked_crc(len(p).to_bytes(8, "little")), masked_crc(p))
            for p in payloads
        ],
    )
    shard_ids = [row[1] for row in collect_rows(records.assign_shards(spark, data_dir))]
    assert sorted(shard_ids) == sorted(row[0] for row in actual_rows)
