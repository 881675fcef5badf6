"""Write named files directly from tasks, for outputs that Spark's writers cannot produce."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs

# Spark's readers skip this directory, so a failed task leaves no partial output visible.
_TEMP_FOLDER = "_temporary"


class TaskFolder:
    """An executor-side handle to a directory on shared storage."""

    def __init__(self, uri: str):
        self._file_system, self._path = fs.FileSystem.from_uri(
            uri.replace("s3a://", "s3://", 1)
        )
        self._file_system.create_dir(posixpath.join(self._path, _TEMP_FOLDER))

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Open a temporary file and move it to ``name`` on success. A retry overwrites it."""
        temp_path = posixpath.join(self._path, _TEMP_FOLDER, uuid.uuid4().hex)
        final_path = posixpath.join(self._path, name)
        with self._file_system.open_output_stream(temp_path) as stream:
            yield stream
        self._file_system.create_dir(posixpath.dirname(final_path))
        self._file_system.move(temp_path, final_path)
