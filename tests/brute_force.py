"""Brute-force reference implementations that share no code with the library."""

import struct
import unicodedata
from collections.abc import Iterator
from pathlib import Path

import numpy as np

PREFIXES = ["Mr", "Mrs", "Ms", "Dr", "Prof", "St", "vs", "e.g", "i.e"]
NUMERIC_PREFIXES = ["No", "Art", "pp"]
DIGITS = set("0123456789")


def sentences(
    text: str | None, prefixes=PREFIXES, numeric_prefixes=NUMERIC_PREFIXES
) -> list[str]:
    chars = list(" ".join(filter(None, (text or "").split(" "))))
    text = "".join(chars)
    for index, char in enumerate(text):
        if char == " " and _is_sentence_boundary(
            text[:index], text[index + 1 :], prefixes, numeric_prefixes
        ):
            chars[index] = "\n"
    return [
        part for line in "".join(chars).split("\n") if (part := line.strip(" \t\r"))
    ]


def _is_sentence_boundary(
    before: str, after: str, prefixes: list[str], numeric_prefixes: list[str]
) -> bool:
    terminator = before.rstrip("\"')]”’»")[-1:]
    next_char = after.lstrip("\"'([“‘«¿¡")[:1]
    if not next_char or terminator not in {".", "?", "!"}:
        return False
    if unicodedata.category(next_char) not in {"Lu", "Lt", "Lo"} and not (
        terminator == "." and next_char in DIGITS
    ):
        return False
    prefixes = prefixes + (numeric_prefixes if after[0] in DIGITS else [])
    prefixes += [char for char in before[-2:-1] if unicodedata.category(char) == "Lu"]
    for prefix in prefixes:
        preceding_char = before[: -len(prefix) - 1][-1:]
        if before.endswith(prefix + ".") and not (
            preceding_char.isalpha() or preceding_char.isdecimal()
        ):
            return False
    return True


def probe_vector(ids: list[int], width: int) -> np.ndarray:
    checksum = sum((token + 1) * position for position, token in enumerate(ids, 1))
    return np.array([(checksum * dim % 257 - 128) / 128 for dim in range(1, width + 1)])


def masked_crc(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    crc ^= 0xFFFFFFFF
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32


def record(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join(
        part + struct.pack("<I", masked_crc(part)) for part in (length, payload)
    )


def parse_tfrecords(data: bytes) -> tuple[list[bytes], str]:
    """Return the payloads read before the first corrupt record, and the file's status."""
    payloads, status = [], "ok" if data else "empty"
    while data:
        if len(data) < 12:
            return payloads, "truncated"
        length, length_crc = struct.unpack("<QI", data[:12])
        if masked_crc(data[:8]) != length_crc:
            return payloads, "bad_length_crc"
        if len(data) < length + 16:
            return payloads, "truncated"
        if data[: length + 16] != record(data[12 : length + 12]):
            return payloads, "bad_payload_crc"
        payloads.append(data[12 : length + 12])
        data = data[length + 16 :]
    return payloads, status


def encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + encode_varint(value // 128)
    )


def field(field_number: int, value: bytes | str | int) -> bytes:
    if isinstance(value, int):
        return encode_varint(field_number * 8) + encode_varint(value)
    content = value.encode() if isinstance(value, str) else value
    return encode_varint(field_number * 8 + 2) + encode_varint(len(content)) + content


def encode_feature_entry(name: str, feature: bytes) -> bytes:
    return field(1, field(1, name) + field(2, feature))


def encode_example(**features) -> bytes:
    """Serialize text and vector features as a tf.train.Example, preserving argument order."""
    entries = b""
    for name, value in features.items():
        if isinstance(value, str | bytes):
            entries += encode_feature_entry(name, field(1, field(1, value)))
        elif value is not None and None not in value:
            floats = b"".join(
                struct.pack("<f", x) if x == x else b"\0\0\xc0\x7f" for x in value
            )
            entries += encode_feature_entry(
                name, field(2, field(1, floats) if value else b"")
            )
    return field(1, entries)


def decode(payload: bytes) -> dict[str, tuple[str, list]] | None:
    """Return each feature's kind and values, or None if the payload is malformed."""
    features = {}
    try:
        for _, feature_map in _iter_proto_fields(payload):
            for _, entry in _iter_proto_fields(feature_map):
                name, feature = (
                    dict(_iter_proto_fields(entry)).get(field_number, b"")
                    for field_number in (1, 2)
                )
                features[name.decode()] = ("none", [])
                for kind, items in _iter_proto_fields(feature):
                    values = [value for _, value in _iter_proto_fields(items)]
                    floats = (
                        np.frombuffer(b"".join(values), "<f4").tolist()
                        if kind == 2
                        else None
                    )
                    features[name.decode()] = {
                        1: ("bytes", values),
                        2: ("float", floats),
                    }[kind]
    except (ValueError, IndexError):
        return None
    return features


def _iter_proto_fields(data: bytes) -> Iterator[tuple[int, bytes]]:
    while data:
        offset, length = 1, data[1] % 128
        while data[offset] >= 128:
            offset += 1
            length += data[offset] % 128 * 128 ** (offset - 1)
        if data[0] % 8 != 2 or len(data) <= offset + length:
            raise ValueError
        yield data[0] // 8, data[offset + 1 : offset + 1 + length]
        data = data[offset + 1 + length :]


def parse_training_rows(files: dict[str, bytes]) -> list[tuple]:
    """Return (file name, position, summary, label, vector) for every well-formed record."""
    rows = []
    for name, data in files.items():
        for position, payload in enumerate(
            parse_tfrecords(data)[0] if name.endswith(".tfrecord") else []
        ):
            if (features := decode(payload)) is not None:
                texts = [
                    features[key][1][0].decode() if key in features else None
                    for key in ("summary", "label")
                ]
                vector = features.get("summary_average_embeddings", (None, None))[1]
                rows.append((name, position, *texts, vector))
    return rows


def read_files(directory: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in directory.iterdir() if path.is_file()
    }


def list_subfolders(directory: Path) -> list[str]:
    return [path.name for path in directory.iterdir() if path.is_dir()]
