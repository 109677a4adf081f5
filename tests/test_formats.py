import struct
from math import nan

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from embedmill.formats import example_reader, example_writer, framing
from embedmill.formats.crc32c import masked_crc32c
from tests import brute_force
from tests.brute_force import encode_feature_entry, encode_example, field

hypothesis_settings = settings(max_examples=200, deadline=None, database=None)
VECTORS = pa.list_(pa.float32())


def read_all(data: bytes) -> tuple[list[bytes], str]:
    batches = list(framing.read_records(pa.BufferReader(data), 0, len(data)))
    status = (batches[-1].fault or "ok") if batches else "empty"
    return [payload for batch in batches for payload in batch.payloads], status


def test_masked_crc32c_of_standard_check_string():
    assert masked_crc32c([b"123456789"]).tolist() == [0xC78AB0E5]


@hypothesis_settings
@given(st.lists(st.binary(max_size=700)))
def test_masked_crc32c_matches_bitwise_reference(messages):
    assert masked_crc32c(messages).tolist() == [
        brute_force.masked_crc(message) for message in messages
    ]


def test_serialized_record_matches_golden_bytes():
    features = {
        "summary": pa.array(["Hé."]),
        "summary_average_embeddings": pa.array([[1.0, -0.5]], VECTORS),
        "label": pa.array(["drama"]),
    }
    [record] = framing.frame_records(example_writer.serialize(features).to_pylist())
    assert record.hex() == (
        "5700000000000000e6ba948c0a550a120a056c6162656c12090a070a056472616d61"
        "0a130a0773756d6d61727912080a060a0448c3a92e0a2a0a1a73756d6d6172795f617665726167655f"
        "656d62656464696e6773120c120a0a080000803f000000bf36e98e4c"
    )


def test_detects_truncation_and_bit_flips_at_every_offset():
    # The corruption is synthetic.
    data = b"".join(framing.frame_records([b"first", b"", b"third record"]))
    for offset in range(len(data)):
        flipped = data[:offset] + bytes([data[offset] ^ 0x10]) + data[offset + 1 :]
        for corrupted in (data[:offset], flipped, flipped[:-2]):
            assert read_all(corrupted) == brute_force.parse_tfrecords(corrupted)


def test_reads_records_that_span_or_exceed_read_buffer():
    payloads = [
        bytes([size % 251]) * size for size in (700_000, 700_000, 3, 2_500_000, 0)
    ]
    assert read_all(b"".join(framing.frame_records(payloads))) == (payloads, "ok")


@hypothesis_settings
@given(
    st.lists(
        st.tuples(
            st.none() | st.text(max_size=150),
            st.none() | st.lists(st.none() | st.floats(width=32), max_size=40),
        ),
        min_size=1,
    )
)
def test_examples_serialize_canonically_and_round_trip(rows):
    texts, vectors = zip(*[("sliced away", [0.0]), *rows])
    columns = {
        "v": pa.array(vectors, VECTORS)[1:],
        "a": pa.array(texts, pa.string())[1:],
    }
    payloads = example_writer.serialize(columns)
    assert payloads.to_pylist() == [
        encode_example(a=text, v=vector) for text, vector in rows
    ]
    decoded = example_reader.parse(
        payloads, {"a": "string", "v": "array<float>"}
    ).to_pylist()
    assert [encode_example(**row) for row in decoded] == payloads.to_pylist()


def test_serializes_scalar_double_and_binary_columns():
    columns = {"a": pa.array([0.5]), "b": pa.array([[-nan]]), "c": pa.array([b"\xff"])}
    assert example_writer.serialize(columns).to_pylist() == [
        encode_example(a=[0.5], b=[nan], c=b"\xff")
    ]


@pytest.mark.parametrize(
    ("entries", "text", "vector"),
    [
        (encode_feature_entry("a", field(1, field(1, "x") + field(1, "y"))), "x", None),
        (
            encode_feature_entry("a", field(1, b""))
            + encode_feature_entry("v", field(2, b"")),
            None,
            [],
        ),
        (encode_feature_entry("a", field(1, field(1, b"\xff"))), None, None),
        (
            encode_feature_entry("a", field(2, b""))
            + encode_feature_entry("v", field(1, field(1, "text"))),
            None,
            None,
        ),
        (
            encode_feature_entry("a", field(1, field(1, "old")))
            + encode_feature_entry("a", field(1, field(1, "new"))),
            "new",
            None,
        ),
        (
            encode_feature_entry(
                "v", field(2, (b"\x0d" + struct.pack("<f", 1.5)) * 2 + field(9, "?"))
            ),
            None,
            [1.5, 1.5],
        ),
    ],
)
def test_parses_well_formed_edge_cases(entries, text, vector):
    parsed = example_reader.parse(
        pa.array([field(1, entries)]), {"a": "string", "v": "array<float>"}
    )
    assert parsed.to_pylist() == [{"a": text, "v": vector}]


def test_malformed_payloads_are_null_and_empty_payloads_are_not():
    # The malformed payloads are synthetic.
    payloads = pa.array(
        [encode_example(a="text")[:-1], b"\xff\xff", None, b"", encode_example()]
    )
    assert (
        example_reader.parse(payloads, {"a": "string"}).to_pylist()
        == [None] * 3 + [{"a": None}] * 2
    )
    assert example_reader.describe(payloads).to_pylist() == [None] * 3 + [[]] * 2


def test_describes_int64_and_unset_features():
    entries = encode_feature_entry(
        "ints", field(3, field(1, b"\x01\x80\x01"))
    ) + encode_feature_entry("unset", b"")
    [shapes] = example_reader.describe(pa.array([field(1, entries)])).to_pylist()
    assert [tuple(shape.values()) for shape in shapes] == [
        ("ints", "int64", 2),
        ("unset", "none", 0),
    ]
