"""Apply functions to size-bounded Arrow batches inside Spark tasks."""

import ctypes
import gc
import io
import platform
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendlens.sources.files import Folder
from spendlens.sources.scratch import shared_folder

Columns = Mapping[str, Any]

# Vectorized code uses tens of bytes per byte of text and is fastest when its working set roughly fits in CPU cache.
SLICE_BYTES = 2**20
# glibc mallopt parameters: how much freed memory to retain, and the minimum allocation size that uses mmap.
_M_TRIM_THRESHOLD, _M_MMAP_THRESHOLD = -1, -3


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


@cache
def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors so Python workers can import it without installing it."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path, source in _iter_source_files(files("spendlens"), "spendlens"):
            archive.writestr(path, source)
    folder = Folder(spark, shared_folder(spark))
    filename = f"spendlens-{uuid.uuid4().hex}.zip"
    folder.create(filename, buffer.getvalue())
    spark.sparkContext.addPyFile(folder / filename)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL schema string to the Arrow schema that Spark expects."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given ``schema`` from lists, NumPy arrays or Arrow arrays."""
    return pa.record_batch(
        [_to_arrow_array(columns[field.name], field.type) for field in schema],
        schema=schema,
    )


def _to_arrow_array(values: Any, dtype: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return (
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``max_bytes`` of string and binary data, not counting each first row."""
    for batch in batches:
        row_bytes = np.ones(batch.num_rows, np.int64)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.large_string(),
                pa.binary(),
                pa.large_binary(),
            ):
                row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
        slice_starts = np.flatnonzero(
            np.diff(np.cumsum(row_bytes) // max_bytes, prepend=-1)
        )
        for start, end in pairwise([*slice_starts, batch.num_rows]):
            yield batch.slice(start, end - start)


@cache
def _freeze_imports() -> None:
    """Freeze existing objects so the garbage collection a worker runs after each task skips imported modules."""
    gc.collect()
    gc.freeze()


@cache
def reuse_freed_memory() -> None:
    """Configure glibc to retain some freed memory, so the OS does not have to zero pages for every new array."""
    if platform.libc_ver()[0] == "glibc":
        libc = ctypes.CDLL(None)
        libc.mallopt(_M_MMAP_THRESHOLD, 32 * 2**20)
        libc.mallopt(_M_TRIM_THRESHOLD, 256 * 2**20)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow batches."""
    ship_library(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _freeze_imports()
        return (to_record_batch(columns, output_schema) for columns in func(batches))

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each size-bounded slice of ``df``. It may return any number of rows."""
    return map_partitions(
        df, lambda batches: map(func, slice_batches(batches, max_bytes)), schema
    )


def map_groups(
    df: DataFrame, keys: Iterable[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. A group is loaded fully into memory, so its size must be bounded."""
    ship_library(df.sparkSession)
    output_schema = arrow_schema(schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(to_record_batch(func(group), output_schema)), schema
    )


def add_computed_columns(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    *input_cols: Column | str,
) -> DataFrame:
    """Add the columns that ``func`` computes from slices of ``input_cols``, with one output row per input row.

    Only ``input_cols`` are serialized to Python. New columns replace existing columns with the same name.
    """
    ship_library(df.sparkSession)
    output_schema = arrow_schema(schema)

    @arrow_udf(StructType.fromDDL(schema))
    def compute(struct_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            map(pa.RecordBatch.from_struct_array, struct_arrays)
        ):
            yield to_record_batch(func(batch), output_schema).to_struct_array()

    result_col = f"result_{uuid.uuid4().hex}"
    computed_df = df.withColumn(result_col, compute(struct(*input_cols)))
    return computed_df.withColumns(
        {name: col(result_col)[name] for name in output_schema.names}
    ).drop(result_col)
