import pytest

from embedmill import storage
from embedmill.sources import listing
from embedmill.sources.listing import Listing
from embedmill.sources.tfrecord_reader import read_tfrecords
from tests.brute_force import encode_example, record
from tests.compare import assert_same_rows, plan_nodes


def fill(folder, count):
    files = {
        f"{n} ä%20.tfrecord": record(encode_example(label=str(n))) * n
        for n in range(count)
    }
    for name, content in files.items():
        (folder / name).write_bytes(content)
    (folder / "notes.txt").touch()
    (folder / "folder.tfrecord").mkdir()
    return sorted((name, len(content)) for name, content in files.items())


@pytest.mark.parametrize("count", [0, 3, 4, 11])
def test_listing_keeps_partial_page_in_memory_and_includes_all_files(
    spark, tmp_path, monkeypatch, count
):
    monkeypatch.setattr(listing, "PAGE_FILES", 4)
    files = fill(tmp_path, count)
    actual = Listing.of(spark, storage.qualify_path(tmp_path), ".tfrecord")
    sizes = [size for _, size in files]
    assert (actual.n_files, actual.total_bytes, actual.largest) == (
        count,
        sum(sizes),
        max(sizes, default=0),
    )
    assert len(actual.rest) == count % 4
    assert_same_rows(actual.dealt(spark, 3), files)


def test_records_from_spilled_listing_are_complete_and_not_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(listing, "PAGE_FILES", 4)
    fill(tmp_path, 8)
    labels_df = read_tfrecords(spark, tmp_path, "label string").select("label")
    (tmp_path / "late.tfrecord").write_bytes(record(encode_example(label="late")))
    assert_same_rows(labels_df, [(str(n),) for n in range(8) for _ in range(n)])
    large_df = spark.range(10**9).selectExpr("string(id) AS label")
    assert "BroadcastExchange" not in plan_nodes(large_df.join(labels_df, "label"))


def test_all_scan_methods_return_same_files(spark, tmp_path):
    files = fill(tmp_path, 5)
    uri = storage.qualify_path(tmp_path)
    assert sorted(storage.scan_files(uri, ".tfrecord")) == files
    assert sorted(storage.scan_through_hadoop(uri, ".tfrecord")) == files
    assert list(storage.scan_files(f"{uri}/{files[2][0]}")) == [files[2]]
    with pytest.raises(FileNotFoundError):
        list(storage.scan_files(f"{uri}/absent"))
