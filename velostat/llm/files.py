"""Binary files on the storage that all executors share."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame


def located(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a Spark path; ``file:`` and plain paths are local mounts."""
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


@contextmanager
def new_file(uri: str) -> Iterator:
    """A file that appears under its name only when it is complete.

    A task that is run again writes the same content anew, so the last complete
    attempt stands.  What a lost attempt leaves has a hidden name.
    """
    system, path = located(uri)
    folder, name = os.path.split(path)
    system.create_dir(folder, recursive=True)
    hidden = f"{folder}/_{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(hidden) as out:
        yield out
    system.move(hidden, path)


def opened(uri: str):
    """A complete file for reading at any offset."""
    system, path = located(uri)
    return system.open_input_file(path)


def one_each(files: DataFrame) -> DataFrame:
    """The table of files with about one ``path`` in each partition, however short the table is."""
    return files.repartitionByRange(max(1, files.count()), "path")
