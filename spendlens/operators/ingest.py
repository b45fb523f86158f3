"""Parse the lines of source CSV files into typed raw records.

Each file has its own header, so column order can vary between files. Columns are matched by
exact name: extra columns are ignored and missing columns are null. A malformed line never fails the read.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc

from spendlens import schemas
from spendlens.functions.delimited import split_line, cast_field
from spendlens.functions.literals import literal_list
from spendlens.operators.frames import summarise
from spendlens.operators.joins import lookup
from spendlens.operators.ranking import with_row_number
from spendlens.operators.sizing import disable_broadcast
from spendlens.sources.scratch import materialize

_FILE_KEY = ("dataset", "file_name")
_LINES_PER_CHUNK = 4096


def filter_known_datasets(lines: DataFrame) -> DataFrame:
    """Keep only lines that belong to one of the five known datasets."""
    return lines.filter(f"dataset IN ({literal_list(schemas.DATASETS)})")


def merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines of each record with quoted newlines into one row, keeping the first line number.

    A multiline record spans from one line with an odd quote count to the next, with no length limit. If a span
    is not validly quoted as a whole, its lines are treated as truncated and left unchanged. Spans are validated
    line by line, so only valid records are aggregated. ``line_no`` must be consecutive within each file.
    """
    unbalanced = lines.filter(
        """(length(line_text) - length(replace(line_text, '"'))) % 2 = 1"""
    )
    if unbalanced.isEmpty():
        return lines
    boundaries = unbalanced.select(
        *_FILE_KEY,
        "line_no",
        _has_valid_quoting("false", "true").alias("opens"),
        _has_valid_quoting("true", "false").alias("closes"),
    )
    endpoints = with_row_number(
        boundaries, _FILE_KEY, [asc("line_no")], "place"
    ).selectExpr("*", "stack(2, place, opens, place - 1, closes) AS (run, fits)")
    spans = summarise(
        endpoints,
        *_FILE_KEY,
        "run",
        start="min(line_no)",
        stop="max(line_no)",
        fitting="count_if(fits)",
    )
    span_line_numbers = (
        spans.filter("fitting = 2")
        .selectExpr(
            "*", f"explode(sequence(start, stop, {_LINES_PER_CHUNK})) AS stretch"
        )
        .repartition(*_FILE_KEY, "stretch")
        .selectExpr(
            "*",
            f"explode(sequence(stretch, least(stop, stretch + {_LINES_PER_CHUNK - 1}))) AS line_no",
        )
    )
    span_lines = span_line_numbers.join(
        disable_broadcast(lines), [*_FILE_KEY, "line_no"]
    )
    checked_lines = materialize(
        span_lines.withColumn(
            "fits", _has_valid_quoting("line_no > start", "line_no < stop")
        )
    )
    checked_spans = summarise(checked_lines, *_FILE_KEY, "run", valid="bool_and(fits)")
    valid_spans = with_row_number(
        checked_spans.filter("valid"), _FILE_KEY, [asc("run")], "place"
    )
    # A line cannot both close a record and open the next, so keep every other span in each island of adjacent spans.
    islands = valid_spans.selectExpr("*", "run - place AS chain")
    record_spans = with_row_number(
        islands, [*_FILE_KEY, "chain"], [asc("run")], "link"
    ).filter("link % 2 = 1")
    record_lines = checked_lines.join(record_spans, [*_FILE_KEY, "run"], "left_semi")
    concat_expr = r"array_join(sort_array(collect_list(struct(line_no, line_text))).line_text, '\n')"
    merged = summarise(
        record_lines, *_FILE_KEY, "start", line_text=concat_expr
    ).withColumnRenamed("start", "line_no")
    return materialize(
        lines.join(record_lines, [*_FILE_KEY, "line_no"], "left_anti").unionByName(
            merged
        )
    )


def _has_valid_quoting(starts_quoted: str, ends_quoted: str) -> Column:
    """Check that a line is validly quoted, given SQL predicates for whether it starts and ends inside quotes."""
    return split_line(
        f"""concat(if({starts_quoted}, '"', ''), line_text, if({ends_quoted}, '"', ''))"""
    ).isNotNull()


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header line number and text, ``empty_lines`` count and original name (``delivered_as``)."""
    return summarise(
        lines,
        *_FILE_KEY,
        delivered_as="file_name",
        header_no="min(line_no)",
        header="min_by(line_text, line_no)",
        empty_lines="count_if(line_text = '') - int(min_by(line_text, line_no) = '')",
    )


def _parse_lines(lines: DataFrame, headers: DataFrame, *header_exprs: str) -> DataFrame:
    """Parse non-empty, non-header lines into ``fields`` and flag whether each is ``well_formed``."""
    layouts = headers.withColumn("names", split_line("header")).selectExpr(
        *_FILE_KEY,
        "delivered_as",
        "header_no",
        "array_size(names) AS width",
        *header_exprs,
    )
    joined = lookup(
        lines.filter("line_text != ''"),
        layouts,
        _FILE_KEY,
        "inner",
        spread_by="line_no",
    )
    # The explode generator makes Spark split each line once instead of once per reference to its fields.
    with_fields = joined.filter("line_no != header_no").withColumn(
        "fields", split_line("line_text")
    )
    parsed = with_fields.selectExpr(
        "* EXCEPT (fields)", "explode(array(fields)) AS fields"
    )
    return parsed.selectExpr(
        "*", "coalesce(array_size(fields) = width, false) AS well_formed"
    )


def records(lines: DataFrame, headers: DataFrame, dataset: str) -> DataFrame:
    """Parse one dataset's well-formed lines into ``file_name``, ``line_no`` and its typed columns."""
    columns = schemas.COLUMNS[dataset]
    index_exprs = (
        f"int(array_position(names, '{name}')) - 1 AS at_{name}" for name in columns
    )
    parsed = _parse_lines(
        lines.filter(f"dataset = '{dataset}'"), headers, *index_exprs
    ).filter("well_formed")
    value_exprs = (f"get(fields, at_{name}) AS {name}" for name in columns)
    raw_records = parsed.selectExpr(
        "delivered_as AS file_name", "line_no", *value_exprs
    )
    return raw_records.withColumns(
        {name: cast_field(name, dtype) for name, dtype in columns.items()}
    )


def find_malformed_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return lines with invalid quoting or a field count that differs from their header's."""
    malformed = _parse_lines(lines, headers).filter("NOT well_formed")
    return malformed.selectExpr("dataset", "delivered_as AS file_name", "line_text")
