"""Binary files that tasks write into, and read from, a shared folder.

Any store that pyarrow reaches by its URI works.  Writers take a new name per
attempt and report it in their result, so the file of a lost or repeated task
is never read: only the returned list of names counts.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def write_file(folder: str, suffix: str, parts: list[bytes]) -> str:
    """Write ``parts`` one after the other to a new file in ``folder``; returns its path."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    with store.open_output_stream(f"{path}/{name}", compression=None) as out:
        for part in parts:
            out.write(part)
    return f"{folder}/{name}"


def open_file(path: str):
    """Open ``path`` for reads at any position."""
    store, inner = fs.FileSystem.from_uri(path)
    return store.open_input_file(inner)
