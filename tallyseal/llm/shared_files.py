"""Read and write memory-mappable files of named arrays on shared storage, directly from Python."""

import uuid
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tallyseal.sources.scratch import new_scratch_path
from tallyseal.sources.storage import Storage
from tallyseal.sources.task_files import resolve_filesystem


def create_shared_folder(spark: SparkSession, label: str) -> str:
    """Return a new directory path on shared storage, fully qualified so that tasks can open it."""
    return Storage(spark).qualified(new_scratch_path(spark, label))


def write_arrays(path: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write one-dimensional arrays to an uncompressed Arrow file.

    The file is written to a temporary path and renamed once complete, so failed or duplicate task attempts are safe.
    """
    table = pa.table(
        {
            name: pa.LargeListArray.from_arrays([0, len(values)], values)
            for name, values in arrays.items()
        }
    )
    fs, fs_path = resolve_filesystem(path)
    fs.create_dir(parent_dir := fs_path.rpartition("/")[0])
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as stream, pa.ipc.new_file(
        stream, table.schema
    ) as writer:
        writer.write_table(table)
    fs.move(temp_path, fs_path)


def mmap_arrays(path: str) -> dict[str, np.ndarray]:
    """Return read-only views of a file's arrays. Mounted files are memory-mapped; remote files are downloaded."""
    fs, fs_path = resolve_filesystem(path, use_mmap=True)
    with fs.open_input_file(fs_path) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}
