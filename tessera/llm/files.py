"""Binary files on whatever storage a path names, local or remote."""

from __future__ import annotations

import uuid

from pyarrow import fs


def open_new(folder: str, prefix: str, suffix: str):
    """``(path, stream)`` of a new file; the name is unique, so a repeated task never touches another's file."""
    path = f"{folder.rstrip('/')}/{prefix}-{uuid.uuid4().hex}{suffix}"
    system, local = fs.FileSystem.from_uri(path)
    if isinstance(system, fs.LocalFileSystem):
        system.create_dir(local.rsplit("/", 1)[0], recursive=True)
    return path, system.open_output_stream(local, compression=None)


def open_to_read(path: str):
    system, local = fs.FileSystem.from_uri(path)
    return system.open_input_file(local)
