"""Test helpers for building small DataFrames and comparing results."""

import csv
import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendlens.plans.tables import CleanedTables
from spendlens.queries import plain_sql
from spendlens.settings import DEFAULTS, Settings
from tests import sample_data

_SPARK_TYPES = {"varchar": "string", "integer": "int"}


def create_dataframe(
    spark: SparkSession, schema: str, data: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from ``data``, preserving row order. Uses Arrow, so no Python workers are needed."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in data]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def session_with_broadcast_threshold(
    spark: SparkSession, threshold: str
) -> SparkSession:
    """Return a new session with the given auto-broadcast join threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    return session


def build_cleaned_tables(
    spark: SparkSession, settings: Settings = DEFAULTS, **records: Sequence[Mapping]
) -> CleanedTables:
    """Build cleaned tables from raw records, using defaults for omitted tables."""
    raw_tables = sample_data.with_default_tables(**records)
    raw_dfs = {
        name: spark.createDataFrame(sample_data.arrow_table(name, raw_tables[name]))
        for name in raw_tables
    }
    return CleanedTables(raw_dfs, settings)


def _sort_key(row: Sequence) -> tuple:
    """Return a key that compares non-float values first, so floating-point error does not reorder rows."""
    non_float_key = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_key, [value for value in row if isinstance(value, float)]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns of ``df`` (all by default) as tuples in a deterministic order."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_sort_key)


def collect_as_dict(df: DataFrame, key_col: str, value_col: str) -> dict:
    """Collect a mapping from ``key_col`` to ``value_col``. Keys must be unique."""
    pairs = rows(df, key_col, value_col)
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that both inputs have the same rows, ignoring order and allowing for floating-point error."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def run_sql(data_dir: str | Path, statement: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the Parquet files in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection.sql(statement)


def sql_result(data_dir: str | Path, query_name: str) -> duckdb.DuckDBPyRelation:
    """Return the result of the reference SQL for ``query_name``."""
    return run_sql(data_dir, plain_sql.statement(query_name))


def assert_matches_sql(df: DataFrame, data_dir: str | Path, query_name: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the reference SQL result for ``query_name``."""
    expected = sql_result(data_dir, query_name)
    expected_types = [
        _SPARK_TYPES.get(dtype, dtype)
        for dtype in (str(dtype).lower() for dtype in expected.types)
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types, strict=True))
    assert_same_rows(df.collect(), expected.fetchall())


def read_csv_records(directory: Path) -> list[dict[str, str]]:
    """Recursively read CSV files in path order with the standard parser, as an external consumer would."""
    records = []
    for path in sorted(directory.rglob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df``. This is the final adaptive plan if ``df`` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
