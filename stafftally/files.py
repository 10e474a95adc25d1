"""Whole-file I/O from within Spark tasks, for formats that Spark cannot write natively."""

import posixpath
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors don't need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow filesystem and a path within it."""
    scheme, _, remainder = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + remainder.lstrip("/")
    authority, _, relative_path = remainder.removeprefix("//").partition("/")
    arrow_scheme = "s3" if scheme == "s3a" else scheme
    file_system, root = fs.FileSystem.from_uri(f"{arrow_scheme}://{authority}/")
    return file_system, posixpath.join(root, relative_path)


def list_directory(path: str) -> list[fs.FileInfo]:
    """List a directory's entries, non-recursively."""
    file_system, fs_path = _resolve_filesystem(path)
    return file_system.get_file_info(fs.FileSelector(fs_path))


def open_file(path: str) -> pa.NativeFile:
    """Open a file for reading raw bytes, without decompression."""
    file_system, fs_path = _resolve_filesystem(path)
    return file_system.open_input_file(fs_path)


def read_file(path: str) -> bytes:
    """Read an entire file as bytes."""
    with open_file(path) as stream:
        return stream.read()


@contextmanager
def replace_file(path: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file, then move the file to `path` on success.

    This ensures that a retried or speculative task never leaves a partial file at `path`.
    """
    file_system, fs_path = _resolve_filesystem(path)
    parent_dir = posixpath.dirname(fs_path)
    file_system.create_dir(parent_dir)
    temp_path = posixpath.join(parent_dir, f".{uuid.uuid4().hex}.part")
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    file_system.move(temp_path, fs_path)


register_module_by_value(__name__)
