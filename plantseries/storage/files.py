"""Executor-side file operations on shared storage. Paths must be fully qualified, as returned by ``SharedPath``."""

from __future__ import annotations

import posixpath
import re
import sys
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that call them, so executors don't need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_pickle_by_value(__name__)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for reading with random access."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


@contextmanager
def atomic_write(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file unique to this attempt, then rename it to ``path``.

    Readers never see a partial file, so task retries and speculative execution are safe.
    """
    filesystem, fs_path = _resolve_filesystem(path)
    parent_dir = posixpath.dirname(fs_path)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.part"
    filesystem.create_dir(parent_dir)
    try:
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        filesystem.move(temp_path, fs_path)
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise


def delete_files(directory: str, file_names: Iterable[str]) -> None:
    """Delete files written by this run. Missing files are ignored, as an earlier task attempt may have deleted them."""
    filesystem, fs_path = _resolve_filesystem(directory)
    for name in file_names:
        with suppress(FileNotFoundError):
            filesystem.delete_file(f"{fs_path}/{name}")


def archive_files(directory: str, file_names: Iterable[str], archive_dir: str) -> None:
    """Move files to a new ``archive_dir`` on the same filesystem, skipping any that no longer exist."""
    (filesystem, source), (_, target) = _resolve_filesystem(
        directory
    ), _resolve_filesystem(archive_dir)
    for name in file_names:
        if filesystem.get_file_info(f"{source}/{name}").is_file:
            filesystem.create_dir(posixpath.dirname(f"{target}/{name}"))
            filesystem.move(f"{source}/{name}", f"{target}/{name}")


def _resolve_filesystem(path: str) -> tuple[arrow_fs.FileSystem, str]:
    if path.startswith(("file:", "/")):
        return arrow_fs.LocalFileSystem(), re.sub(r"\Afile:/*", "/", path)
    return arrow_fs.FileSystem.from_uri(
        quote(re.sub(r"\As3[an]:", "s3:", path), safe=":/@")
    )
