"""Scratch space and lineage cuts in the shared folder that ``spark.checkpoint.dir`` names.

Everything kept there outlives the executor that wrote it.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from tallywave.sources.files import Files

_materialized: WeakSet[DataFrame] = WeakSet()


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or _temporary_folder())
    return sc.getCheckpointDir()


def _temporary_folder() -> str:
    """Create a local temporary directory that is deleted when the process exits."""
    temp_dir = tempfile.mkdtemp(prefix="tallywave-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory and truncate the lineage, unless already materialized."""
    if rows not in _materialized:
        shared_folder(rows.sparkSession)
        rows = rows.checkpoint()
        _materialized.add(rows)
    return rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions and unpersist on exit. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class Workspace:
    """A new, empty scratch directory on shared storage for a single run."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self._root = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
        Files(spark).make_folder(self._root)

    def path(self, name: str) -> str:
        """Return the path of ``name`` inside the workspace."""
        return f"{self._root}/{name}"

    def store(self, name: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as a Parquet table and read it back. Unlike a checkpoint, it is compressed and prunable."""
        rows.write.parquet(self.path(name))
        return self.spark.read.schema(rows.schema).parquet(self.path(name))

    def remove(self, path: str) -> None:
        """Recursively delete a directory in the workspace. Raise ``ValueError`` for paths outside it."""
        if not path.startswith(f"{self._root}/") or ".." in path.split("/"):
            raise ValueError(f"{path} was not made in this workspace")
        fs, hadoop_path = Files(self.spark).locate(path)
        fs.delete(hadoop_path, True)
