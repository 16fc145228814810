"""Library distribution and file system access for Python code running on executors."""

import io
import os
import re
import zipfile
from pathlib import Path
from threading import Lock

from pyarrow import fs
from pyspark.sql import SparkSession

from tallyseal.sources.scratch import new_scratch_path
from tallyseal.sources.storage import Storage

_ARCHIVE_NAME = "tallyseal-tasks.zip"
_distribution_lock = Lock()


def resolve_filesystem(path: str, use_mmap: bool = False) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow file system and a path within it."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(use_mmap=use_mmap), os.path.abspath(
            re.sub("^file:/*", "/", path)
        )
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per application, so it does not need to be installed on them."""
    package_dir = Path(__file__).parents[1]
    with _distribution_lock:
        # If the library was imported from an archive, it was already shipped when the application was submitted.
        if not package_dir.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        storage = Storage(spark)
        path = storage.qualified(
            f"{new_scratch_path(spark, 'library')}/{_ARCHIVE_NAME}"
        )
        storage.write_bytes(path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
