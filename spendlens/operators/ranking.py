"""Exact ranks, order statistics and quantiles, without a single-partition sort."""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, row_number, spark_partition_id

from spendlens.functions.literals import literal_list
from spendlens.operators.frames import summarise
from spendlens.sources.scratch import checkpoint


def with_row_number(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a 1-based row number per group, like ``row_number``, but distribute large groups across tasks."""
    partitioned = checkpoint(
        df.repartitionByRange(*by, *order_by).withColumn("_range", spark_partition_id())
    )
    preceding_count = F.sum("_size").over(
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_sizes = summarise(partitioned, *by, "_range", _size="count(*)")
    # Only a partition's first group can start in an earlier partition, so there is at most one offset per partition.
    offsets = (
        partition_sizes.withColumn("_before", preceding_count)
        .filter("_before > 0")
        .drop("_size")
    )
    local_row_number = row_number().over(
        Window.partitionBy(*by, "_range").orderBy(*order_by)
    )
    joined = partitioned.withColumn(output_col, local_row_number).join(
        broadcast(offsets), [*by, "_range"], "left"
    )
    return joined.withColumn(
        output_col, expr(f"{output_col} + coalesce(_before, 0)")
    ).drop("_range", "_before")


def compute_order_statistics(
    df: DataFrame,
    order_by: Sequence[str],
    positions_fn: Callable[[int], Sequence[int]],
    by: Sequence[str] = (),
    weight: str = "1",
) -> DataFrame:
    """Return the values at the requested positions in each group's ascending sort order.

    The input is range-partitioned. Partition sizes determine which partitions contain the requested positions,
    and only those are sorted. ``order_by`` must be unique within a group, so partition boundaries can fall anywhere.

    Args:
        df: The input DataFrame.
        order_by: The columns that define the sort order.
        positions_fn: Maps a group's size to the requested 1-based positions.
        by: Low-cardinality, non-null grouping columns, such as months.
        weight: SQL expression for the number of positions a row occupies.

    Returns:
        One row per group and position: ``by``, ``slot`` (the position's index), the group size ``n``, and
        ``order_by``.
    """
    partitioned = checkpoint(
        df.selectExpr(*by, *order_by, f"bigint({weight}) AS _weight")
        .repartitionByRange(*by, *order_by)
        .withColumn("_range", spark_partition_id())
    )
    # Groups are contiguous across range partitions, so this collects at most (partitions + groups) rows.
    sizes_by_group = defaultdict(dict)
    for *group, partition_id, size in summarise(
        partitioned, *by, "_range", size="sum(_weight)"
    ).collect():
        sizes_by_group[tuple(group)][partition_id] = size
    targets = [
        (*group, *location)
        for group, sizes in sizes_by_group.items()
        for location in _locate(sizes, positions_fn)
    ]
    if not targets:
        return partitioned.selectExpr(*by, "0 AS slot", "0L AS n", *order_by).limit(0)

    values_sql = ", ".join(f"({literal_list(target)})" for target in targets)
    columns_sql = ", ".join([*by, "_range", "_offset", "slot", "n"])
    targets_df = df.sparkSession.sql(
        f"SELECT * FROM VALUES {values_sql} AS wanted({columns_sql})"
    )
    target_partitions = sorted({target[len(by)] for target in targets})
    window_sql = f"PARTITION BY {', '.join(['_task', *by])} ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING"
    return (
        partitioned.selectExpr(
            "*",
            f"int(array_position(array({literal_list(target_partitions)}), _range)) - 1 AS _task",
        )
        .filter("_task >= 0")
        .repartitionById(len(target_partitions), "_task")
        .selectExpr("*", f"sum(_weight) OVER ({window_sql}) AS _reached")
        .join(broadcast(targets_df), [*by, "_range"])
        .filter("_reached >= _offset AND _reached - _weight < _offset")
        .selectExpr(*by, "slot", "bigint(n) AS n", *order_by)
    )


def _locate(
    sizes: Mapping[int, int], positions_fn: Callable[[int], Sequence[int]]
) -> Iterator[tuple[int, ...]]:
    """Yield (partition ID, offset in partition, position index, group size) for each requested position in a group."""
    partition_ids = sorted(sizes)
    cumulative_sizes = [
        0,
        *accumulate(sizes[partition_id] for partition_id in partition_ids),
    ]
    for slot, position in enumerate(positions_fn(cumulative_sizes[-1])):
        index = bisect_left(cumulative_sizes, position) - 1
        yield partition_ids[index], position - cumulative_sizes[
            index
        ], slot, cumulative_sizes[-1]


@dataclass(frozen=True)
class Quantile:
    """A quantile defined by two adjacent values and the interpolation fraction ``between``."""

    below: float | Decimal
    above: float | Decimal
    between: Fraction

    @property
    def value(self) -> float | Decimal:
        """The linearly interpolated value, with the same type as its bounds."""
        return (
            self.below
            + (self.above - self.below)
            / self.between.denominator
            * self.between.numerator
        )


def compute_exact_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[Fraction], weight: str = "1"
) -> list[Quantile] | None:
    """Return exact quantiles of a column's non-null values, weighted by ``weight``, or None if there are no values.

    Equal values are aggregated before the shuffle, so the cost scales with the number of distinct values.
    """
    value_counts = summarise(
        df.filter(f"{column} IS NOT NULL"), column, copies=f"sum({weight})"
    )

    def get_bounding_positions(n: int) -> list[int]:
        return [
            round_fn((n - 1) * p) + 1
            for p in probabilities
            for round_fn in (math.floor, math.ceil)
        ]

    bounds = sorted(
        compute_order_statistics(
            value_counts, [column], get_bounding_positions, weight="copies"
        ).collect()
    )
    if not bounds:
        return None
    return [
        Quantile(lower[column], upper[column], (lower.n - 1) * p % 1)
        for p, lower, upper in zip(
            probabilities, bounds[::2], bounds[1::2], strict=True
        )
    ]


def compute_outer_quartiles(df: DataFrame, column: str) -> list[Quantile] | None:
    """Return the exact first and third quartiles of a column, or None if it has no non-null values."""
    return compute_exact_quantiles(df, column, [Fraction(1, 4), Fraction(3, 4)])
