"""Executor-side file access for formats that Spark's readers and writers do not support.

Paths are Hadoop-qualified URIs. They are opened with PyArrow file systems, using credentials from the environment.
"""

from __future__ import annotations

import re
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BUFFER_BYTES = 1 << 20


def locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to a PyArrow file system and path."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe="/:@"))


@contextmanager
def whole_or_absent(uri: str) -> Iterator[BinaryIO]:
    """Write atomically via a hidden per-attempt temp file, so a failed task never exposes partial output."""
    fs, path = locate(uri)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.tmp"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, path)
