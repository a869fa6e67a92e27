"""Executor-side file I/O for operations that Spark's built-in data sources do not support."""

import posixpath
import re
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CSV_SUFFIX = ".csv"

_MAX_NAME_LENGTH = 200
_CONTINUATION_MARKER = "+/"
_BUFFER_BYTES = 64 << 10


def export_path(sheet_id: str) -> str:
    """Percent-encode a sheet id as a file name, splitting long names across subdirectories."""
    segments = re.findall(f".{{1,{_MAX_NAME_LENGTH}}}", quote(sheet_id, safe=""))
    return _CONTINUATION_MARKER.join(segments) + CSV_SUFFIX


def parse_sheet_id(path: str) -> str:
    """Extract the sheet id from a path that ends in an :func:`export_path` result."""
    return unquote(
        posixpath.basename(path.replace(_CONTINUATION_MARKER, "")).removesuffix(
            CSV_SUFFIX
        )
    )


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified directory URI to an Arrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


@contextmanager
def whole_file(filesystem: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file, so task retries never expose partial output."""
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.tmp"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
        yield stream
    filesystem.move(temp_path, path)
