"""Materialize intermediate results so they survive executor loss.

Results are written to the shared directory configured in ``spark.checkpoint.dir``.
"""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_root_lock = threading.Lock()


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    with _root_lock:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _get_local_scratch_root(sc.master))
        return configured_dir or sc.getCheckpointDir()


def _get_local_scratch_root(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="tallyseal-")
    atexit.register(shutil.rmtree, root, ignore_errors=True)
    return root


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path on shared storage."""
    return f"{_get_shared_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage and return it with its lineage truncated."""
    _get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpointed`, but write Parquet so Spark knows the size and only broadcasts small results."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost cache blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
