"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from livetally.session import is_local
from livetally.storage.folders import HadoopPath

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_scratch_paths: ContextVar[list[HadoopPath] | None] = ContextVar(
    "made_in_scope", default=None
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="livetally-"))
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory, deleted when its ``scratch_scope`` or the application exits."""
    path = f"{_get_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    directory = HadoopPath(spark, path)
    directory.make_folder()
    scoped_dirs = _scoped_scratch_paths.get()
    if scoped_dirs is None:
        directory.remove_at_exit()
    else:
        scoped_dirs.append(directory)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this scope's scratch directories on exit, so long jobs do not accumulate them."""
    scoped_dirs: list[HadoopPath] = []
    token = _scoped_scratch_paths.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for directory in scoped_dirs:
            directory.remove()


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, using the ``spark`` session if given.

    The table survives executor loss and gives the planner accurate size statistics.
    """
    spark = spark or df.sparkSession
    path = f"{scratch_dir(spark, 'step')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
