"""Files that tasks write and read on the cluster's shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs


def store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's address, and the folder's path there."""
    return fs.FileSystem.from_uri(folder if ":/" in folder else f"file://{folder}")


def new_folder(folder: str) -> None:
    system, path = store(folder)
    system.create_dir(path, recursive=True)


@contextmanager
def replaced(folder: str, name: str) -> Iterator:
    """A stream whose content becomes the file ``name`` when it is complete.

    A task that breaks off leaves no half file, and one that runs again
    replaces the file by the same content.
    """
    system, path = store(folder)
    draft = f"{path}/.{name}-{uuid.uuid4().hex}"
    with system.open_output_stream(draft) as out:
        yield out
    system.move(draft, f"{path}/{name}")
