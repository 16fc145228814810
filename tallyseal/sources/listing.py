"""Recursively list and hash files in Spark tasks.

Audits must cover every file, but Spark's built-in file sources skip empty files and names starting with ``_``, and
cannot load a file larger than 2 GB as a single value.
"""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from tallyseal.operators.combine import union_by_name
from tallyseal.sources.scratch import stored
from tallyseal.sources.storage import Storage
from tallyseal.sources.tables import create_literal_df
from tallyseal.sources.task_files import resolve_filesystem, distribute_library

_ENTRY_SCHEMA = "file_name string, size bigint, is_folder boolean"
_READ_CHUNK_BYTES = 4 << 20


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """Return every file's relative ``file_name`` and ``size``. Directories at the same depth are listed in parallel."""
    storage = Storage(spark)
    if not storage.exists(directory):
        raise FileNotFoundError(f"there is no folder {directory}")
    root = storage.qualified(directory)
    distribute_library(spark)

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_filesystem(root)
        for parent in (
            name for batch in batches for name in batch["file_name"].to_pylist()
        ):
            if entries := filesystem.get_file_info(
                fs.FileSelector(f"{base_path}/{parent}")
            ):
                names = [entry.path[len(base_path) :].lstrip("/") for entry in entries]
                sizes = [entry.size or 0 for entry in entries]
                is_folder = [not entry.is_file for entry in entries]
                yield pa.record_batch(
                    {"file_name": names, "size": sizes, "is_folder": is_folder}
                )

    levels = []
    pending_dirs = create_literal_df(spark, [("", 0, True)], _ENTRY_SCHEMA)
    while not pending_dirs.isEmpty():
        levels.append(
            stored(
                _repartition_entries(pending_dirs).mapInArrow(
                    list_children, _ENTRY_SCHEMA
                )
            )
        )
        pending_dirs = levels[-1].filter("is_folder")
    return union_by_name(levels).filter("NOT is_folder").drop("is_folder")


def compute_file_digests(spark: SparkSession, directory: str) -> DataFrame:
    """Return the :func:`list_files` output with a SHA-256 ``digest``, excluding dotfiles and dot directories."""
    root = Storage(spark).qualified(directory)

    @arrow_udf("string")
    def hash_files(names: pa.Array) -> pa.Array:
        filesystem, base_path = resolve_filesystem(root)
        return pa.array(
            [_sha256(filesystem, f"{base_path}/{name}") for name in names.to_pylist()],
            pa.string(),
        )

    visible_files = list_files(spark, directory).filter(
        ~col("file_name").rlike(r"(^|/)\.")
    )
    return _repartition_entries(visible_files).withColumn(
        "digest", hash_files("file_name")
    )


def _repartition_entries(entries: DataFrame) -> DataFrame:
    """Repartition to the default parallelism, not by data size: entries are small but expensive to process."""
    return entries.repartition(
        entries.sparkSession.sparkContext.defaultParallelism, "file_name"
    )


def _sha256(filesystem: fs.FileSystem, path: str) -> str:
    digest = hashlib.sha256()
    with filesystem.open_input_stream(path, compression=None) as stream:
        while chunk := stream.read(_READ_CHUNK_BYTES):
            digest.update(chunk)
    return digest.hexdigest()
