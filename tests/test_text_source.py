import bz2
import gzip

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from embedmill import cluster
from embedmill.operators.parsing import malformed_lines, parse_records
from embedmill.sources import splits
from embedmill.sources.text import read_delimited, read_lines, read_numbered_lines
from tests.compare import assert_same_rows, plan_nodes, collect_rows

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"


def read_lines_after_header(spark, input_dir, skip):
    numbered_df = read_numbered_lines(spark, str(input_dir)).rows
    return numbered_df.filter(F.col("line_no") > skip).select(
        "file_name", "line_no", "line_text"
    )


def assert_both_readers_return(spark, input_dir, skip, expected):
    assert_same_rows(read_lines_after_header(spark, input_dir, skip), expected)
    assert_same_rows(
        read_lines(spark, str(input_dir), skip),
        [(name, line) for name, _, line in expected],
    )


def test_lines_are_split_only_on_line_feed(spark, tmp_path):
    (tmp_path / "a b+%.txt").write_bytes(b"head\r\nx\ry\r\r\n\nhead\n last ")
    (tmp_path / "only_header.txt").write_bytes(b"head\n")
    (tmp_path / "empty.txt").write_bytes(b"")
    (tmp_path / "packed.txt.gz").write_bytes(gzip.compress(b"head\nzipped\n"))
    texts = ["x\ry\r", "", "head", " last "]
    expected = [("a b+%.txt", line_no, text) for line_no, text in enumerate(texts, 2)]
    assert_both_readers_return(
        spark, tmp_path, 1, [*expected, ("packed.txt.gz", 2, "zipped")]
    )
    assert read_numbered_lines(spark, str(tmp_path)).total == 8


@pytest.mark.parametrize("skip", [0, 1, 40])
@pytest.mark.parametrize("max_broadcast_bytes", [0, cluster.MAX_BROADCAST_BYTES])
def test_line_numbers_are_independent_of_input_splits(
    spark, tmp_path, configure, monkeypatch, skip, max_broadcast_bytes
):
    configure("spark.sql.files.maxPartitionBytes", 200)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(cluster, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    variable_length_lines = ["é" * (n % 17) + "x" * 450 * (n == 30) for n in range(120)]
    files = {"long.txt": variable_length_lines, "short.txt": ["a", "a"]}
    for name, lines in files.items():
        (tmp_path / name).write_text("".join(line + "\n" for line in lines))
    expected = [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]
    assert_both_readers_return(
        spark, tmp_path, skip, [row for row in expected if row[1] > skip]
    )


@pytest.mark.parametrize("skip", [0, 1, 3])
def test_headers_are_skipped_in_single_parallel_scan(spark, tmp_path, configure, skip):
    configure("spark.sql.files.maxPartitionBytes", 500)
    configure("spark.sql.files.openCostInBytes", 0)
    configure("spark.sql.files.maxPartitionNum", 6)
    files = {
        "large +%.txt": ["x" * 600, *map(str, range(2000))],
        **{f"small{n}.txt": ["a"] * n for n in range(9)},
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("".join(line + "\n" for line in lines))
    df = read_lines(spark, str(tmp_path), skip)
    assert (
        set(plan_nodes(df)) <= {"Project", "Filter", "FileScan"}
        and plan_nodes(df).count("FileScan") == 1
    )
    assert (
        df.sparkSession is spark
        and spark.conf.get("spark.sql.files.openCostInBytes") == "0"
    )
    assert_same_rows(
        df, [(name, line) for name, lines in files.items() for line in lines[skip:]]
    )
    assert df.filter("line_text = '5'").count() == 1
    assert (
        df.filter("file_name LIKE 'large%'")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        >= 5
    )


def test_header_can_span_compressed_blocks(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 20_000)
    (tmp_path / "a.bz2").write_bytes(
        bz2.compress("".join(f"{n * n}\n" for n in range(60_000)).encode(), 1)
    )
    for skip in (1, 12_000):
        stats_df = read_lines(spark, [str(tmp_path / "a.bz2")], skip).selectExpr(
            "min(bigint(line_text))", "count(*)"
        )
        assert collect_rows(stats_df) == [(skip * skip, 60_000 - skip)]


def test_counting_pass_computes_digest_and_captures_matching_lines(
    spark, tmp_path, configure
):
    (tmp_path / "a.txt").write_text(
        "".join(f"{'odd' * (n % 40 == 0)}line {n}\n" for n in range(1, 100))
    )
    results = []
    for split_bytes in (100, 10_000):
        configure("spark.sql.files.maxPartitionBytes", split_bytes)
        results.append(
            read_numbered_lines(
                spark, str(tmp_path), F.col("line_text").startswith("odd")
            )
        )
    (tmp_path / "a.txt").unlink()
    assert results[0].digest == results[1].digest
    for result in results:
        assert_same_rows(
            result.set_aside, [("a.txt", 40, "oddline 40"), ("a.txt", 80, "oddline 80")]
        )


def test_reading_on_cluster_does_not_modify_session_config(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(splits, "is_single_machine", lambda spark: False)
    (tmp_path / "a.txt").write_text("head\nline\n")
    lines_df = read_lines_after_header(spark, tmp_path, 1)
    assert collect_rows(lines_df) == [("a.txt", 2, "line")]
    assert lines_df.sparkSession.conf.get("spark.sql.files.minPartitionNum")
    assert lines_df.sparkSession.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_lines_are_numbered_without_a_shuffle(spark, tmp_path):
    (tmp_path / "a.txt").write_text("one\ntwo\n")
    assert "Exchange" not in plan_nodes(read_lines_after_header(spark, tmp_path, 1))


def test_raises_when_input_splits_change_between_passes(spark, tmp_path, configure):
    (tmp_path / "a.txt").write_text("line\n" * 100)
    lines_df = read_lines_after_header(spark, tmp_path, 1)
    configure("spark.sql.files.maxPartitionBytes", 100)
    with pytest.raises(PySparkException, match="changed after they were counted"):
        lines_df.collect()


def test_delimited_fields_are_parsed_left_to_right_and_cast_to_schema(spark, tmp_path):
    lines = [
        f'{BOM}1|.|"A|.|drama|.|x|.|y',
        "id|.|movie",
        " \t\r",
        f"{BOM}2|.||.| ",
        " 3",
        "+4",
        "9" * 19,
    ]
    (tmp_path / "f").write_bytes("\n".join(lines).encode())
    df = read_delimited(
        spark, str(tmp_path), "id long, movie string, genre string, s string", "|.|"
    )
    assert [row[1:] for row in collect_rows(df)] == [
        (1, '"A', "drama", "x"),
        (None, "movie", None, None),
        (None, None, " ", None),
        (None, None, None, None),
        (4, None, None, None),
        (None, None, None, None),
    ]


@pytest.fixture
def mixed_lines(spark):
    lines = [
        "1 ::: A (2001) ::: drama ::: One. Two.",
        "drama ::: Only two.",
        "3 ::: C ::: drama ::: left ::: right",
        "4 ::: D ::: drama ::: ",
        "5 ::: E ::: F ::: comedy ::: Fine.",
        "overlap ::: ::: here",
        "6:::G:::drama:::Tight.",
        "",
    ]
    return spark.createDataFrame([(line,) for line in lines], "line_text string")


def test_parse_records_extracts_last_two_fields(mixed_lines):
    assert collect_rows(parse_records(mixed_lines, on_malformed="drop")) == [
        ("drama", "One. Two."),
        ("drama", "Only two."),
        ("left", "right"),
        ("drama", ""),
        ("comedy", "Fine."),
        ("overlap", "::: here"),
    ]
    assert collect_rows(malformed_lines(mixed_lines)) == [
        ("6:::G:::drama:::Tight.",),
        ("",),
    ]


def test_malformed_line_raises_by_default(mixed_lines):
    with pytest.raises(PySparkException, match="Line without the delimiter"):
        parse_records(mixed_lines).collect()
