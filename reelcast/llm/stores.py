"""Binary files in the store that a job writes to, opened by tasks.

Spark has no sink for binary formats, so tasks write such files themselves through pyarrow, which
reaches the shared folders and object stores that Spark URIs name. A file gets its name only when
it is complete, so a task that is repeated after a loss replaces the same file.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyarrow import fs


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI and the path in it; a plain path is a local one."""
    if re.match(r"file:/", uri):
        uri = re.sub(r"^file:/+", "/", uri)
    return (fs.LocalFileSystem(), uri) if uri.startswith("/") else fs.FileSystem.from_uri(uri)


@contextmanager
def new_file(folder: str, name: str) -> Iterator:
    """Write a file that appears under its name once the block ends without an error."""
    store, path = open_store(folder)
    store.create_dir(path, recursive=True)
    part = f"{path}/_{name}.{uuid4().hex}"
    with store.open_output_stream(part) as out:
        yield out
    store.move(part, f"{path}/{name}")
