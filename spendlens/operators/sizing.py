"""Table size estimation for broadcast and partitioning decisions.

Spark's plan statistics need no scan, but they are based on compressed file sizes and can be 1000x too low.
They are therefore only used to size tasks or rule out a broadcast; allowing one requires a measured size.
"""

from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

_BYTES_PER_TASK = 4 * 2**20
_SLOT_BYTES = 8


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _value_size_sql(expr: str, kind: DataType) -> str:
    """Build a SQL expression for a value's size in bytes within a Spark row."""
    if isinstance(kind, StringType | BinaryType):
        terms = [f"coalesce(octet_length({expr}), 0)"]
    elif isinstance(kind, StructType):
        terms = [
            _value_size_sql(f"{expr}.`{field.name}`", field.dataType) for field in kind
        ]
    elif isinstance(kind, ArrayType):
        terms = [
            f"coalesce(aggregate({expr}, 0L, (n, item) -> n + {_value_size_sql('item', kind.elementType)}), 0)"
        ]
    elif isinstance(kind, MapType):
        element_types = {"map_keys": kind.keyType, "map_values": kind.valueType}
        terms = [
            _value_size_sql(f"{func}({expr})", ArrayType(data_type))
            for func, data_type in element_types.items()
        ]
    else:
        terms = []
    return " + ".join([f"{_SLOT_BYTES}L", *terms])


def measured_bytes(table: DataFrame) -> int:
    """Return the uncompressed size of ``table`` in bytes. Scans the table."""
    row_size_sql = " + ".join(
        [
            f"{_SLOT_BYTES}L",
            *(
                _value_size_sql(f"`{field.name}`", field.dataType)
                for field in table.schema
            ),
        ]
    )
    return table.selectExpr(f"coalesce(sum({row_size_sql}), 0)").collect()[0][0]


@dataclass
class _SizeCacheEntry:
    """A table's cached size in bytes, which is None until measured."""

    size: int | None = None


@lru_cache(maxsize=256)
def _get_size_cache_entry(_plan_hash: int, _file_bytes: int) -> _SizeCacheEntry:
    """Return the cache entry for a plan hash and file size, so a dimension table is measured once across jobs."""
    return _SizeCacheEntry()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the rows of ``table`` are really within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = _get_broadcast_threshold(table.sparkSession)
    estimated_bytes = _estimate_size_bytes(table)
    if estimated_bytes > threshold:
        return False
    cache_entry = _get_size_cache_entry(table.semanticHash(), estimated_bytes)
    if cache_entry.size is None:
        cache_entry.size = measured_bytes(table)
    return cache_entry.size <= threshold


def is_large(table: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``table`` exceeds the broadcast threshold. Does not scan the table."""
    return _estimate_size_bytes(table) > _get_broadcast_threshold(table.sparkSession)


def broadcast_capacity(spark: SparkSession, columns: int) -> int:
    """Return how many rows with the given number of numeric ``columns`` fit within the broadcast threshold."""
    return max(0, _get_broadcast_threshold(spark)) // (_SLOT_BYTES * (columns + 1))


def keys_per_broadcast(table: DataFrame, key: str) -> int:
    """Estimate how many distinct keys' rows fit in one broadcast, using the average size per key. Scans the table."""
    threshold = _get_broadcast_threshold(table.sparkSession)
    return (
        threshold
        * table.select(key).distinct().count()
        // max(1, measured_bytes(table))
        if threshold > 0
        else 0
    )


def disable_broadcast(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join if Spark would otherwise auto-broadcast ``table`` based on its size estimate."""
    return table if is_large(table) else table.hint("merge")


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the task count for an expensive operation on ``df`` whose partitions Spark does not size automatically.

    Small inputs get one task per core, and large inputs scale up to the session's shuffle partition count.
    """
    spark = df.sparkSession
    target_tasks = max(
        spark.sparkContext.defaultParallelism,
        _estimate_size_bytes(df) // _BYTES_PER_TASK,
    )
    return min(target_tasks, get_shuffle_partitions(spark))
