"""TFRecord framing: a length, its checksum, the payload and its checksum, all little-endian."""

import struct
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from embedmill.formats.crc32c import masked_crc32c

TRUNCATED = "truncated"
BAD_LENGTH_CRC = "bad_length_crc"
BAD_PAYLOAD_CRC = "bad_payload_crc"

_LENGTH = struct.Struct("<Q")
_CRC = struct.Struct("<I")
_HEADER = struct.Struct("<QI")
FRAMING_BYTES = _HEADER.size + _CRC.size
_READ_BYTES = 1 << 20


class RecordChunk(NamedTuple):
    """Consecutive valid records, their end offset, and any error detected at that offset."""

    payloads: list[bytes]
    length_crcs: np.ndarray
    payload_crcs: np.ndarray
    end: int
    fault: str | None


def frame_records(
    payloads: Sequence[bytes], checksums: Sequence[Sequence[int]] | None = None
) -> list[bytes]:
    """Frame each payload as a TFRecord, reusing `checksums` (length CRCs, payload CRCs) if provided."""
    lengths = [_LENGTH.pack(len(payload)) for payload in payloads]
    length_crcs, payload_crcs = (
        checksums or masked_crc32c([*lengths, *payloads]).reshape(2, -1).tolist()
    )
    fields = zip(
        lengths, map(_CRC.pack, length_crcs), payloads, map(_CRC.pack, payload_crcs)
    )
    return [b"".join(record) for record in fields]


def read_records(file: pa.NativeFile, start: int, stop: int) -> Iterator[RecordChunk]:
    """Yield chunks of records that begin in the byte range [start, stop), stopping at the first error.

    Memory use is bounded by the read size or the longest record, regardless of file size.
    """
    file_size, read_size = file.size(), _READ_BYTES
    while start < stop:
        data = file.read_at(min(read_size, file_size - start), start)
        chunk = _check_records(data, start, stop)
        if chunk.payloads or chunk.fault:
            yield chunk
            if chunk.fault:
                return
            start, read_size = chunk.end, _READ_BYTES
        elif error := _detect_header_error(data, file_size - start):
            yield chunk._replace(fault=error)
            return
        else:
            read_size = _LENGTH.unpack_from(data)[0] + FRAMING_BYTES


def find_header(file: pa.NativeFile, start: int, stop: int) -> int | None:
    """Return the first offset in [start, stop) with a valid header (length and matching CRC), or None."""
    file_size, step = file.size(), 1 << 14
    for offset in range(start, stop, step):
        data = file.read_at(min(step + _HEADER.size, file_size - offset), offset)
        n_positions = min(step, stop - offset, len(data) - _HEADER.size + 1)
        if n_positions <= 0:
            break
        lengths = np.ndarray(n_positions, "<u8", data, strides=1)
        stored_crcs = np.ndarray(
            n_positions, "<u4", data, offset=_LENGTH.size, strides=1
        )
        candidates = np.flatnonzero(lengths < file_size)
        computed_crcs = masked_crc32c(
            [data[pos : pos + _LENGTH.size] for pos in candidates.tolist()]
        )
        if (
            header_offsets := candidates[computed_crcs == stored_crcs[candidates]]
        ).size:
            return offset + int(header_offsets[0])
    return None


def _check_records(data: bytes, start: int, stop: int) -> RecordChunk:
    """Verify the checksums of the complete records in `data`, which was read from offset `start`."""
    lengths = []
    payloads = []
    stored_crcs = []
    end_offsets = [0]
    pos = 0
    last_start = min(stop - start - 1, len(data) - FRAMING_BYTES)
    while pos <= last_start:
        length, length_crc = _HEADER.unpack_from(data, pos)
        payload_end = pos + _HEADER.size + length
        if payload_end + _CRC.size > len(data):
            break
        lengths.append(data[pos : pos + _LENGTH.size])
        payloads.append(data[pos + _HEADER.size : payload_end])
        stored_crcs += (length_crc, *_CRC.unpack_from(data, payload_end))
        pos = payload_end + _CRC.size
        end_offsets.append(pos)

    computed_crcs = masked_crc32c(lengths + payloads).reshape(2, -1)
    mismatches = np.flatnonzero(computed_crcs.T.ravel() != stored_crcs)
    n_valid, error = len(payloads), None
    if mismatches.size:
        n_valid, crc_index = divmod(int(mismatches[0]), 2)
        error = (BAD_LENGTH_CRC, BAD_PAYLOAD_CRC)[crc_index]
    return RecordChunk(
        payloads[:n_valid],
        *computed_crcs[:, :n_valid],
        start + end_offsets[n_valid],
        error,
    )


def _detect_header_error(data: bytes, remaining_bytes: int) -> str | None:
    """Validate only the header of the first record in `data`, returning an error code or None."""
    if remaining_bytes < _HEADER.size:
        return TRUNCATED
    length, length_crc = _HEADER.unpack_from(data)
    if masked_crc32c([data[: _LENGTH.size]])[0] != length_crc:
        return BAD_LENGTH_CRC
    return TRUNCATED if length + FRAMING_BYTES > remaining_bytes else None
