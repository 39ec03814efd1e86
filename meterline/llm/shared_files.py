"""Binary files in the cluster's shared folder, written and read by tasks.

Paths may be local (``file:``) or in any store that ``pyarrow.fs`` can open
(``hdfs:``, ``s3:``, ``gs:``, ``abfs:``).
"""

from __future__ import annotations

import uuid

from pyarrow import NativeFile
from pyarrow.fs import FileSystem


def make_folder(uri: str) -> str:
    """Create a folder and return its address."""
    files, path = FileSystem.from_uri(uri)
    files.create_dir(path, recursive=True)
    return uri


def create(folder: str, name: str, suffix: str) -> tuple[str, NativeFile]:
    """Open a new file for writing.

    Each attempt of a task writes a file of its own. A file counts only
    once its address stands in the task's result, so what a lost or
    repeated attempt leaves behind is never read.
    """
    uri = f"{folder}/{name}-{uuid.uuid4().hex[:12]}{suffix}"
    files, path = FileSystem.from_uri(uri)
    return uri, files.open_output_stream(path, compression=None)


def open_file(uri: str) -> NativeFile:
    """Open a file for reads at any position."""
    files, path = FileSystem.from_uri(uri)
    return files.open_input_file(path)
