"""Files that tasks write to and read from the cluster's shared folders, by URI."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow import fs


@contextmanager
def written(folder: str, name: str):
    """Open `name` in `folder` for writing under a name of this attempt's own; it takes its final
    name when the block ends well. A repeated or concurrent attempt never leaves a partial file."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    temporary = f"{path}/.{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(temporary) as out:
        yield out
    store.move(temporary, f"{path}/{name}")


def opened(uri: str):
    """An input stream over the file at `uri`."""
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_file(path)


def mapped(uri: str, dtype: str) -> np.ndarray:
    """The numbers in the file at `uri`; memory-mapped where the shared folder is mounted."""
    store, path = fs.FileSystem.from_uri(uri)
    if store.get_file_info(path).size == 0:
        return np.empty(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.frombuffer(pa.memory_map(path).read_buffer(), dtype)
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), dtype)
