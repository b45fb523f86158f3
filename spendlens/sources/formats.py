"""Writer and reader options for lossless round trips."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import StructType

_CSV_OPTIONS = {"header": "true", "escape": '"', "lineSep": "\n"}

_WRITE_OPTIONS = {
    # Each row group is read by one task, so small row groups improve parallelism for tables with few files.
    "parquet": {
        "compression": "zstd",
        "parquet.compression.codec.zstd.level": "1",
        "parquet.block.size": str(2**24),
    },
    "csv": {
        **_CSV_OPTIONS,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": {"ignoreNullFields": "false"},
}

_READ_OPTIONS = {
    "parquet": {},
    # Nulls are written as empty fields and empty strings as "". The reader distinguishes them only if
    # nullValue is non-empty, so use a sentinel that never appears in the data.
    "csv": {**_CSV_OPTIONS, "multiLine": "true", "nullValue": "\uffffnull\uffff"},
    "json": {},
}


def create_writer(frame: DataFrame, file_format: str) -> DataFrameWriter:
    """Create a ``parquet``, ``csv`` or ``json`` writer that fails if the output already exists."""
    return frame.write.format(file_format).options(**_WRITE_OPTIONS[file_format])


def create_empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given DDL schema."""
    return spark.range(0).select(
        inline(from_json(lit("[]"), f"array<struct<{schema}>>"))
    )


def read(
    spark: SparkSession, paths: Sequence[str], file_format: str, schema: StructType
) -> DataFrame:
    """Read files written with ``create_writer``. Return an empty DataFrame if ``paths`` is empty."""
    if not paths:
        return create_empty_frame(spark, schema.toDDL())
    return (
        spark.read.format(file_format)
        .schema(schema)
        .options(**_READ_OPTIONS[file_format])
        .load(list(paths))
    )
