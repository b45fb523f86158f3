"""DataFrame helpers shared by the analyses."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spendlens.functions.dates import format_month
from spendlens.functions.literals import literal
from spendlens.functions.numbers import MONEY, nan_to_null

CONTROL_TOTALS_SCHEMA = (
    "column_name string, row_count bigint, filled bigint, control_total double"
)


def summarise(rows: DataFrame, *keys: str, **measures: str) -> DataFrame:
    """Group by ``keys`` and compute each named SQL aggregate. With no keys, always return one row."""
    return rows.groupBy(*map(expr, keys)).agg(
        *(expr(f"{sql} AS {name}") for name, sql in measures.items())
    )


def summarise_monthly(
    rows: DataFrame, day: str, *keys: str, **measures: str
) -> DataFrame:
    """Aggregate like ``summarise``, also grouping by the ``month`` of the date column ``day``.

    The month is formatted after aggregation, once per group instead of once per input row.
    """
    totals = summarise(rows, *keys, f"trunc({day}, 'MM') AS month", **measures)
    return totals.withColumn("month", format_month("month"))


def first_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    limit: int = 1,
    rank: str | None = None,
) -> DataFrame:
    """Return the first ``limit`` rows per group in SQL ``order``, with the row number in column ``rank`` if given.

    Spark also applies the limit before the shuffle, so each task emits at most ``limit`` rows for a hot key.
    """
    rank_col = rank or "_place"
    ranked = rows.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order}) AS {rank_col}",
    )
    return ranked.filter(f"{rank_col} <= {limit}").drop("_place")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of DataFrames with at most one row each into a single row. Empty inputs yield nulls."""
    rows = union_by_name(dfs)
    return summarise(rows, **{name: f"first({name}, true)" for name in rows.columns})


def count_table_rows(
    tables: Mapping[str, DataFrame], name_col: str, count_col: str
) -> DataFrame:
    """Return one row per table, with its name in ``name_col`` and its row count in ``count_col``."""
    return union_by_name(
        table.selectExpr(f"{literal(name)} AS {name_col}", f"count(*) AS {count_col}")
        for name, table in tables.items()
    )


def compute_control_totals(table: DataFrame) -> DataFrame:
    """Compute the row count, non-null count (``filled``) and exact decimal sum of each int, bigint or double column."""
    numeric_cols = [
        name for name, dtype in table.dtypes if dtype in ("int", "bigint", "double")
    ]
    exprs = (
        f"'{name}', count(*), count({name}), double(sum(CAST({name} AS decimal(38,12))))"
        for name in numeric_cols
    )
    totals = table.selectExpr(f"stack({len(numeric_cols)}, {', '.join(exprs)})")
    return totals.toDF("column_name", "row_count", "filled", "control_total")


def replace_nan_with_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    return rows.withColumns(
        {name: nan_to_null(name) for name, dtype in rows.dtypes if dtype == "double"}
    )


def cast_totals_to_double(rows: DataFrame) -> DataFrame:
    """Cast decimal totals to double as the final step before output. ``MONEY`` columns keep their cent precision.

    Operators return totals as high-precision decimals so they can be re-aggregated without rounding error.
    """
    total_cols = [
        name
        for name, dtype in rows.dtypes
        if dtype.startswith("decimal") and dtype != MONEY
    ]
    return rows.withColumns({name: expr(f"double(`{name}`)") for name in total_cols})
