"""JSON manifests that record the initial parameters of a run or table, to prevent mixing incompatible data."""

import json
import posixpath

import numpy as np

from embedmill import storage

# Relative to the largest magnitude in an array. Allows for floating-point differences across hardware.
_TOLERANCE = 1e-3


def read_manifest(uri: str) -> dict | None:
    return json.loads(storage.read_bytes(uri)) if storage.is_file(uri) else None


def write_manifest(uri: str, fields: dict) -> None:
    """Write `fields` as JSON. Values must be JSON-serializable or NumPy arrays."""
    storage.make_folder(posixpath.dirname(uri))
    storage.write_bytes(uri, json.dumps(fields, default=np.ndarray.tolist).encode())


def ensure_manifest_matches(uri: str, fields: dict, may_change: bool = False) -> None:
    """Write `fields` if no manifest exists or `may_change` is set; otherwise raise on a mismatch."""
    if may_change or (stored := read_manifest(uri)) is None:
        write_manifest(uri, fields)
    elif changed := find_changed_fields(stored, fields):
        raise ValueError(
            f"{posixpath.dirname(uri)} was begun with another {' and '.join(changed)}."
        )


def find_changed_fields(stored: dict, current: dict) -> list[str]:
    """Return the names of the fields that differ. Only arrays are compared with a tolerance."""
    return [
        name
        for name in current | stored
        if not _values_match(stored.get(name), current.get(name))
    ]


def _values_match(stored, current) -> bool:
    if not isinstance(current, np.ndarray):
        return stored == current
    atol = _TOLERANCE * np.abs(current[np.isfinite(current)]).max(initial=0)
    return np.shape(stored) == current.shape and np.allclose(
        stored, current, 0, atol, equal_nan=True
    )
