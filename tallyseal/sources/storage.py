"""File operations through the Hadoop FileSystem API, using the session's credentials.

Intended only for paths, status files and finished reports. Table data is read and written by Spark tasks.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file or directory; ``name`` is relative to the listed directory."""

    name: str
    path: str
    size: int
    is_folder: bool


class Storage:
    """A wrapper around the Hadoop file systems accessible to a Spark session."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, as Spark reports it."""
        filesystem, hadoop_path = self._locate(path)
        return filesystem.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        filesystem, hadoop_path = self._locate(path)
        return filesystem.exists(hadoop_path)

    def children(self, directory: str) -> Iterator[FileEntry]:
        """Yield a directory's immediate children, or nothing if it does not exist."""
        filesystem, hadoop_path = self._locate(directory)
        for status in (
            filesystem.listStatus(hadoop_path) if filesystem.exists(hadoop_path) else ()
        ):
            path = status.getPath().toString()
            yield FileEntry(
                path.rpartition("/")[2], path, status.getLen(), status.isDirectory()
            )

    @contextmanager
    def _opened(self, path: str):
        """Open a file as a Java input stream and close it on exit."""
        filesystem, hadoop_path = self._locate(path)
        stream = filesystem.open(hadoop_path)
        try:
            yield stream
        finally:
            stream.close()

    def read_note(self, path: str) -> str | None:
        """Read a small text file, or return None if it does not exist."""
        if not self.exists(path):
            return None
        with self._opened(path) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_note(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small file."""
        with self._created(path) as stream:
            stream.write(content)

    def concatenate(self, part_paths: Iterable[str], path: str) -> None:
        """Concatenate the given files, in order, into a single file."""
        with self._created(path) as output_stream:
            for part_path in part_paths:
                with self._opened(part_path) as input_stream:
                    input_stream.transferTo(output_stream)

    @contextmanager
    def _created(self, path: str):
        """Yield a Java output stream to a hidden temporary file, then rename the file to ``path`` on success."""
        with self.draft_beside(path) as temp_path:
            filesystem, hadoop_path = self._locate(temp_path)
            stream = filesystem.create(hadoop_path)
            try:
                yield stream
            finally:
                stream.close()
            self.move(temp_path, path)

    def move_into(self, source: str, target_dir: str) -> None:
        """Move a file or directory into ``target_dir``, keeping its name. The name must not already exist there."""
        filesystem, source_path = self._locate(source)
        filesystem.mkdirs(parent := self._path_class(target_dir))
        if not filesystem.rename(
            source_path, self._path_class(parent, source_path.getName())
        ):
            raise OSError(f"could not move {source} into {target_dir}")

    @contextmanager
    def draft_beside(self, path: str) -> Iterator[str]:
        """Yield a hidden temporary path in the same directory as ``path`` and delete it recursively on exit."""
        temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        try:
            yield temp_path
        finally:
            filesystem, hadoop_path = self._locate(temp_path)
            filesystem.delete(hadoop_path, True)

    def move(self, source: str, target: str) -> None:
        """Rename a file, overwriting any existing target. Fall back to copying if the rename fails."""
        filesystem, source_path = self._locate(source)
        target_path = self._path_class(target)
        if filesystem.rename(source_path, target_path):
            return
        # HDFS and object stores reject a rename onto an existing file, but allow overwriting it.
        with self._opened(source) as input_stream:
            output_stream = filesystem.create(target_path, True)
            try:
                input_stream.transferTo(output_stream)
            finally:
                output_stream.close()
