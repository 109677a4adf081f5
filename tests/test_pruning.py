import math
from datetime import datetime

import pytest

from embedmill import cluster
from embedmill.plans.pruning import rewrite_without_records, prune_stale_records
from embedmill.sources import shards
from embedmill.sources.quarantine import read_quarantine
from tests.brute_force import encode_example, read_files, record
from tests.compare import assert_same_rows, collect_rows

REVISION_SCHEMA = "revision_id long, doc_id long, revised_at timestamp_ntz, deleted boolean, genre string, summary string"


def make_film_record(summary, label, vector=(1.0,)):
    return record(
        encode_example(summary=summary, label=label, summary_average_embeddings=vector)
    )


# These records and their corruption are synthetic.
KEPT = make_film_record("Kept.", "drama")
STALE = make_film_record("Kept.", "Drama")
MALFORMED = record(b"\xff")
CORRUPTED_RECORD = KEPT[:20] + bytes([KEPT[20] ^ 1]) + KEPT[21:]


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "shards").mkdir()
    return tmp_path / "shards"


@pytest.fixture
def prune(spark, folder, tmp_path):
    def run_pruning(
        files=None, films=((1, "drama", "Kept."),), revisions=None, **options
    ):
        for name, content in (files or {}).items():
            (folder / name).write_bytes(content)
        catalogue_df = spark.createDataFrame(
            list(films), "doc_id long, genre string, summary string"
        )
        revisions_df = revisions and spark.createDataFrame(revisions, REVISION_SCHEMA)
        return collect_rows(
            prune_stale_records(
                spark,
                str(folder),
                catalogue_df,
                tmp_path / "aside",
                revisions_df,
                **options,
            )
        )

    return run_pruning


@pytest.mark.parametrize("max_broadcast_bytes", [0, cluster.MAX_BROADCAST_BYTES])
def test_rewrites_only_files_with_pruned_records(
    spark, prune, folder, tmp_path, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(cluster, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    untouched = {
        "clean.tfrecord": KEPT + make_film_record("Kept.", "drama", [math.nan]),
        "empty.tfrecord": b"",
        "tmp-1": STALE,
    }
    files = {
        "mixed.tfrecord": STALE + KEPT + MALFORMED + KEPT + STALE,
        "stale.tfrecord": STALE * 3,
        "flipped.tfrecord": KEPT + STALE + CORRUPTED_RECORD + KEPT,
        "cut.tfrecord": KEPT[:5],
    }
    pruned_files = dict(zip(files, [KEPT * 2, b"", KEPT, b""]))
    removal_stats = zip(
        files,
        [(2, 1, None), (3, 0, None), (1, 0, "bad_payload_crc"), (0, 0, "truncated")],
    )
    expected_report = [
        (name, *stats, len(files[name]), len(pruned_files[name]))
        for name, stats in removal_stats
    ]
    assert_same_rows(prune(files | untouched, dry_run=True), expected_report)
    assert read_files(folder) == files | untouched and not (tmp_path / "aside").exists()

    inodes = {name: (folder / name).stat().st_ino for name in untouched}
    assert_same_rows(prune(), expected_report)
    assert prune() == []
    assert read_files(folder) == pruned_files | untouched
    assert {name: (folder / name).stat().st_ino for name in untouched} == inodes
    assert_same_rows(
        read_quarantine(spark, tmp_path / "aside"),
        [
            ("mixed.tfrecord", 2, "malformed_example", None, b"\xff"),
            (
                "flipped.tfrecord",
                2,
                "bad_payload_crc",
                len(KEPT + STALE),
                CORRUPTED_RECORD + KEPT,
            ),
            ("cut.tfrecord", 0, "truncated", 0, KEPT[:5]),
        ],
    )


def test_pruning_uses_latest_revision_and_null_safe_equality(prune, folder):
    films = [(1, "a", "Edited."), (2, "a", "Removed."), (3, None, "Unlabelled.")]
    films += [(4, "a", "Twice."), (5, "a", "Twice.")]
    edits = [
        (9, 1, 1, False, "a", "Late."),
        (7, 1, 2, False, "a", "Tie."),
        *[(8, 1, 2, False, "b", "Edited.")] * 2,
    ]
    edits += [
        (1, 2, 1, True, None, None),
        (2, 4, 1, True, None, None),
        (3, 6, 1, False, "new", None),
    ]
    revisions = [
        (revision_id, doc_id, datetime(2025, 1, day), *rest)
        for revision_id, doc_id, day, *rest in edits
    ]
    current = (
        make_film_record("Edited.", "b")
        + make_film_record("Unlabelled.", None)
        + make_film_record("Twice.", "a")
        + make_film_record(None, "new")
    )
    stale = [
        *(
            make_film_record(text, "a")
            for text in ("Edited.", "Removed.", "Late.", "Tie.")
        ),
        make_film_record("Unlabelled.", ""),
    ]
    prune(
        {"a.tfrecord": b"".join(stale) + current + make_film_record(None, None)},
        films,
        revisions,
    )
    assert read_files(folder) == {"a.tfrecord": current}


def test_splits_large_file_and_quarantines_corrupt_tail_in_chunks(
    spark, prune, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(shards, "_MIN_SPLIT_BYTES", 1000)
    corrupt_tail = CORRUPTED_RECORD + KEPT * 25_000
    prune({"large.tfrecord": (KEPT + STALE * 2) * 2000 + corrupt_tail})
    assert read_files(folder) == {"large.tfrecord": KEPT * 2000}
    chunks = sorted(
        collect_rows(
            read_quarantine(spark, tmp_path / "aside").select("offset", "payload")
        )
    )
    assert (
        len(chunks) == 3 and b"".join(payload for _, payload in chunks) == corrupt_tail
    )


def test_rewrite_is_idempotent_and_aborts_on_size_mismatch(folder, tmp_path):
    path = folder / "a.tfrecord"
    before = STALE + KEPT + STALE + KEPT
    after = KEPT * 2

    def rewrite(drop_indices):
        rewrite_without_records(
            f"file:{path}",
            iter(drop_indices),
            len(before),
            len(after),
            f"file:{tmp_path}",
        )

    for content, drop_indices in [(before + KEPT, [0, 2]), (before, [0])]:
        path.write_bytes(content)
        with pytest.raises(OSError, match="left as it is"):
            rewrite(drop_indices)
        assert read_files(folder) == {"a.tfrecord": content}
    for _ in range(2):
        rewrite([0, 2])
        assert read_files(folder) == {"a.tfrecord": after}
