"""File I/O for formats that Spark has no reader or writer for: model files and TFRecord shards.

Paths follow Spark's conventions. `qualify_path` resolves a path against Spark's default file system,
so that it refers to the same file on the driver and the executors.
"""

import hashlib
import os
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkContext

_BUFFER_BYTES = 1 << 20


def qualify_path(path: str) -> str:
    """Return the absolute URI that Spark resolves `path` to. Without a session, paths are local."""
    path = str(path)
    if urlsplit(path).scheme:
        return path.rstrip("/")
    sc = SparkContext._active_spark_context
    if sc is None:
        return f"file:{os.path.abspath(path)}"
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    filesystem = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
    return filesystem.makeQualified(hadoop_path).toString()


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified URI to its Arrow file system and the path within it."""
    scheme, _, rest = uri.partition(":")
    authority = urlsplit(uri).netloc
    path = rest.removeprefix(f"//{authority}")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    filesystem, root = _get_filesystem("s3" if scheme == "s3a" else scheme, authority)
    return filesystem, root.rstrip("/") + path


@lru_cache
def _get_filesystem(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(f"{scheme}://{authority}/")


def list_files(uri: str) -> list[fs.FileInfo]:
    """List a folder's files non-recursively, sorted by name. If `uri` is a file, list only that file."""
    filesystem, path = locate(uri)
    info = filesystem.get_file_info(path)
    entries = (
        [info] if info.is_file else filesystem.get_file_info(fs.FileSelector(path))
    )
    return sorted(
        (entry for entry in entries if entry.is_file), key=lambda entry: entry.path
    )


def scan_files(uri: str, suffix: str = "") -> Iterator[tuple[str, int]]:
    """Like `list_files`, but lazily yield the name and size of files ending in `suffix`, in any order."""
    filesystem, path = locate(uri)
    if not is_file(uri):
        if isinstance(filesystem, fs.LocalFileSystem):
            return _scan_local(path, suffix)
        if SparkContext._active_spark_context is not None:
            return scan_through_hadoop(uri, suffix)
    return (
        (file.base_name, file.size)
        for file in list_files(uri)
        if file.base_name.endswith(suffix)
    )


def scan_through_hadoop(uri: str, suffix: str) -> Iterator[tuple[str, int]]:
    """Implement `scan_files` with the session's Hadoop connector, which unlike Arrow pages remote listings."""
    sc = SparkContext._active_spark_context
    folder = sc._jvm.org.apache.hadoop.fs.Path(uri)
    entries = folder.getFileSystem(sc._jsc.hadoopConfiguration()).listStatusIterator(
        folder
    )
    while entries.hasNext():
        entry = entries.next()
        if (name := entry.getPath().getName()).endswith(suffix) and entry.isFile():
            yield name, entry.getLen()


def _scan_local(path: str, suffix: str) -> Iterator[tuple[str, int]]:
    with os.scandir(path) as entries:
        for entry in entries:
            if entry.name.endswith(suffix) and entry.is_file():
                yield entry.name, entry.stat().st_size


def content_digest(*uris: str) -> str:
    """Return a location-independent SHA-256 of the contents of files or folders, read recursively."""
    digest = hashlib.sha256()
    for filesystem, path in map(locate, uris):
        info = filesystem.get_file_info(path)
        entries = (
            [info]
            if info.is_file
            else filesystem.get_file_info(fs.FileSelector(path, recursive=True))
        )
        for file_path in sorted(entry.path for entry in entries if entry.is_file):
            with filesystem.open_input_stream(file_path, compression=None) as stream:
                while block := stream.read(_BUFFER_BYTES):
                    digest.update(block)
    return digest.hexdigest()


def is_file(uri: str) -> bool:
    filesystem, path = locate(uri)
    return filesystem.get_file_info(path).is_file


def exists(uri: str) -> bool:
    filesystem, path = locate(uri)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def make_folder(uri: str) -> None:
    filesystem, path = locate(uri)
    filesystem.create_dir(path)


def read_bytes(uri: str) -> bytes:
    filesystem, path = locate(uri)
    with filesystem.open_input_stream(path, compression=None) as stream:
        return stream.read()


def write_bytes(uri: str, content: bytes) -> None:
    """Write a small file atomically."""
    with atomic_output(uri, posixpath.dirname(uri)) as stream:
        stream.write(content)


@contextmanager
def atomic_output(uri: str, staging: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a temporary file in `staging`, and rename the file to `uri` on success.

    Each call uses a unique file, so retried and speculative tasks cannot conflict.
    """
    filesystem, path = locate(uri)
    _, temp_path = locate(f"{staging}/_{uuid.uuid4().hex}.draft")
    with filesystem.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
        yield stream
    filesystem.move(temp_path, path)


@contextmanager
def staging_folder(destination: str, scratch: str) -> Iterator[str]:
    """Create a staging folder for files being written to `destination`, and remove it on exit.

    It is created in `scratch` if files can be renamed from there, so that even a killed application
    leaves no temporary files in `destination`. Otherwise it is a hidden folder inside `destination`.
    """
    name = f"_staging-{uuid.uuid4().hex}"
    staging = f"{scratch if _can_rename(scratch, destination) else destination}/{name}"
    filesystem, path = locate(staging)
    filesystem.create_dir(path)
    try:
        yield staging
    finally:
        _remove_staging(filesystem, path)


def _can_rename(source_folder: str, target_folder: str) -> bool:
    """Check whether two folders are on the same volume by moving an empty probe file between them."""
    name = f"_probe-{uuid.uuid4().hex}"
    filesystem, source_path = locate(f"{source_folder}/{name}")
    target_filesystem, target_path = locate(f"{target_folder}/{name}")
    if not filesystem.equals(target_filesystem):
        return False
    filesystem.open_output_stream(source_path).close()
    try:
        filesystem.move(source_path, target_path)
    except OSError:
        filesystem.delete_file(source_path)
        return False
    filesystem.delete_file(target_path)
    return True


def _remove_staging(filesystem: fs.FileSystem, path: str, attempts: int = 3) -> None:
    """Delete the staging folder, retrying on failure because tasks being cancelled may still use it."""
    try:
        filesystem.delete_dir(path)
    except OSError:
        if attempts == 1:
            raise
        _remove_staging(filesystem, path, attempts - 1)
