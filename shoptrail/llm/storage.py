"""Binary files in shared storage, as tasks read and write them."""

from __future__ import annotations

import pyarrow as pa
from pyarrow import fs


def open_for_reading(folder_uri: str, name: str) -> pa.NativeFile:
    """A file with random access: memory-mapped on a mounted file system, read by ranges from any other."""
    filesystem, folder = fs.FileSystem.from_uri(folder_uri)
    if isinstance(filesystem, fs.LocalFileSystem):
        return pa.memory_map(f"{folder}/{name}")
    return filesystem.open_input_file(f"{folder}/{name}")


def open_for_writing(folder_uri: str, name: str) -> pa.NativeFile:
    """A new file that takes bytes as they are. Its folder is made if need be."""
    filesystem, folder = fs.FileSystem.from_uri(folder_uri)
    filesystem.create_dir(folder)
    return filesystem.open_output_stream(f"{folder}/{name}", compression=None)
