"""Materialize intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spendlens.concurrency import run_concurrently
from spendlens.sources import formats
from spendlens.sources.files import Folder


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spendlens-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


class TempFolder(Folder):
    """A uniquely named subdirectory of the checkpoint directory. No other ``Folder`` type supports deletion."""

    def __init__(self, spark: SparkSession, label: str):
        super().__init__(spark, new_folder(spark, label))

    def remove(self) -> None:
        """Recursively delete the directory and its contents."""
        self._system.delete(self._hadoop_path(self.path), True)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` so its rows and partitioning stay stable."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(frame.sparkSession))
    return frame.checkpoint()


def _stored(frame: DataFrame, path: str, reader: SparkSession) -> DataFrame:
    formats.create_writer(frame, "parquet").save(path)
    return reader.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to Parquet and read it back, so Spark has size statistics and can prune scans."""
    return _stored(frame, new_folder(frame.sparkSession, "table"), frame.sparkSession)


def materialize_partitioned(frame: DataFrame, partition_column: str) -> DataFrame:
    """Materialize ``frame`` partitioned by a low-cardinality column to enable partition pruning."""
    path = new_folder(frame.sparkSession, "table")
    formats.create_writer(frame, "parquet").partitionBy(partition_column).save(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def staged(frame: DataFrame, reader: SparkSession) -> Iterator[DataFrame]:
    """Materialize ``frame``, yield it in the ``reader`` session and delete the staging files on exit."""
    staging_dir = TempFolder(reader, "staged")
    try:
        yield _stored(frame, staging_dir.path, reader)
    finally:
        staging_dir.remove()


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Materialize multiple DataFrames concurrently."""
    return run_concurrently(
        frames[0].sparkSession, (partial(materialize, frame) for frame in frames)
    )
