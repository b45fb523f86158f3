"""Stage a job's intermediate tables in the cluster's shared folder and delete them when no longer needed.

Staged tables survive executor loss. Corpus jobs write as much data as they read, so each step's shuffle files
and input tables are released as soon as its output table is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.sources.scratch import TempFolder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A single value can be megabytes. Small row groups, size-checked after every row, bound writer and reader memory.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.statistics.truncate.length": "64",
}


def write_table(df: DataFrame, path: str, *extra_dfs: DataFrame) -> DataFrame:
    """Write ``df`` to a new Parquet directory, clean up its shuffle files, and read the table back.

    ``extra_dfs`` are appended sequentially, so only one DataFrame's shuffle files exist at a time.
    """
    spark = df.sparkSession
    # Binary columns hold packed arrays or hashes, which do not benefit from dictionary encoding.
    options = _PARQUET_OPTIONS | {
        f"parquet.enable.dictionary#{name}": False
        for name, dtype in df.dtypes
        if dtype == "binary"
    }
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.options(**options).parquet(path)
        for extra_df in extra_dfs:
            extra_df.write.options(**options).mode("append").parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


class StagingArea:
    """Manages staged tables. As a context manager, it deletes all of them on exit."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folders: dict[DataFrame, TempFolder] = {}

    def __enter__(self) -> StagingArea:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def stage(self, df: DataFrame, *extra_dfs: DataFrame) -> DataFrame:
        """Materialize ``df``, append any ``extra_dfs``, and return the combined table."""
        folder = TempFolder(self.spark, "staged")
        staged_df = write_table(df, folder.path, *extra_dfs)
        self._folders[staged_df] = folder
        return staged_df

    def release(self, *staged_dfs: DataFrame) -> None:
        """Delete tables returned by ``stage``. They must not be read afterwards."""
        for staged_df in staged_dfs:
            self._folders.pop(staged_df).remove()


def keep(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a staged table that is retained because the job's result depends on it."""
    return StagingArea(df.sparkSession).stage(df)
