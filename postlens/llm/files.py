"""Plain files that executors write to and read from storage they share.

A task that is run again writes a file of a new name. What counts is the list of files that Spark stores
once all tasks have ended, so a lost executor leaves nothing behind that is ever read.
"""

from __future__ import annotations

import uuid

from pyarrow import NativeFile
from pyarrow.fs import FileSystem, LocalFileSystem


def locate(path: str) -> tuple[FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if path.startswith("file:"):
        return LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    if "://" in path:
        return FileSystem.from_uri(path)
    return LocalFileSystem(), path


def create(folder: str, name: str) -> tuple[str, NativeFile]:
    """A new file in ``folder``: its unique name, which starts with ``name``, and the stream to write it."""
    system, at = locate(folder)
    system.create_dir(at, recursive=True)
    stem, dot, ending = name.partition(".")
    unique = f"{stem}-{uuid.uuid4().hex[:12]}{dot}{ending}"
    return unique, system.open_output_stream(f"{at}/{unique}", compression=None)


def open_file(folder: str, name: str) -> NativeFile:
    """A file of ``folder`` for reading at any place."""
    system, at = locate(folder)
    return system.open_input_file(f"{at}/{name}")
