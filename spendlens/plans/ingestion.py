"""Jobs that ingest delivered CSV files into typed raw tables.

Each job overwrites the five tables and the malformed lines table, so reruns are idempotent, and returns
ingestion counts per file.
"""

import uuid
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc

from spendlens import schemas
from spendlens.concurrency import run_concurrently
from spendlens.functions.literals import literal
from spendlens.operators import ingest
from spendlens.operators.frames import union_by_name, summarise
from spendlens.operators.joins import lookup
from spendlens.operators.ranking import with_row_number
from spendlens.sources.deliveries import read_lines
from spendlens.sources.raw import INGESTED
from spendlens.sources.scratch import materialize, new_folder
from spendlens.sources.store import WriteTransaction

MALFORMED = "quarantine/csv_lines"

_COUNT_COLUMNS = ("records", "malformed", "empty_lines", "null_cells")
# Archived file names can contain arbitrary text, so partition folders use a hash of the name.
_FILE_NAME_DIGEST = "sha2(file_name, 256) AS digest"


def read_delivery_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of CSV files into one row per record, numbered within each dataset by file name and line."""
    numbered = with_row_number(
        read_lines(spark, folder),
        ["dataset"],
        [asc("file_name"), asc("line_no")],
        "place",
    )
    lines = materialize(
        numbered.selectExpr("dataset", "file_name", "place AS line_no", "line_text")
    )
    return ingest.merge_multiline_records(lines)


def ingest_folder(folder: str, load_date: date, txn: WriteTransaction) -> DataFrame:
    """Ingest a folder of CSV files into an output folder that all other jobs can use as input.

    ``row_seq`` is assigned in file name and line order, and every record is stamped with ``load_date``.
    """
    lines = read_delivery_records(txn.spark, folder)
    headers = materialize(ingest.extract_file_headers(lines))

    def parse_records(dataset: str) -> DataFrame:
        records = ingest.records(lines, headers, dataset).withColumnRenamed(
            "line_no", "row_seq"
        )
        return records.selectExpr("*", f"{literal(load_date)} AS load_date")

    return _ingest(lines, headers, parse_records, txn)


def ingest_archive(
    archive: DataFrame, txn: WriteTransaction, lines_per_part: int = 1_000_000
) -> DataFrame:
    """Restore files from a table of lines to the cluster's shared folder and ingest them under their original names.

    Large files are split into parts that each repeat the header, so no single task has to process a whole one.
    """
    archive = ingest.filter_known_datasets(archive)
    original_headers = materialize(ingest.extract_file_headers(archive))
    # Quoted fields may contain newlines; if so, use a line separator that does not occur in the data.
    line_sep = (
        "\n"
        if archive.filter(r"contains(line_text, '\n')").isEmpty()
        else f"\x1e{uuid.uuid4().hex}\n"
    )
    folder = new_folder(txn.spark, "deliveries")
    sorted_lines = _split_into_parts(archive, original_headers, lines_per_part)
    sorted_lines.write.partitionBy("dataset", "digest", "part").text(
        folder, lineSep=line_sep
    )

    lines = read_lines(txn.spark, folder, line_sep)
    digest_expr = "regexp_extract(file_name, '/digest=([0-9a-f]+)/part=', 1) AS digest"
    part_headers = ingest.extract_file_headers(lines).selectExpr(
        "* EXCEPT (delivered_as)", digest_expr
    )
    headers = materialize(
        part_headers.join(
            original_headers.selectExpr("dataset", _FILE_NAME_DIGEST, "delivered_as"),
            ["dataset", "digest"],
        )
    )
    return _ingest(
        lines,
        headers,
        lambda dataset: ingest.records(lines, headers, dataset).drop("line_no"),
        txn,
    )


def _split_into_parts(
    archive: DataFrame, headers: DataFrame, lines_per_part: int
) -> DataFrame:
    """Assign each line a file ``digest`` and ``part``, prepend the header to each part, and sort for writing."""
    part_keys = ("dataset", "file_name", "part")
    lines_with_part = lookup(
        archive, headers, ["dataset", "file_name"], "inner", spread_by="line_no"
    ).selectExpr(
        "*",
        f"(CAST(line_no AS decimal(20,0)) - header_no) div {lines_per_part} AS part",
    )
    # The reader strips one leading byte order mark (BOM) per file, so double an existing BOM to preserve it.
    header_expr = r"if(startswith(header, '\U0000FEFF'), concat('\U0000FEFF', header), header) AS line_text"
    header_lines = (
        lines_with_part.select(*part_keys, "header_no", "header")
        .distinct()
        .selectExpr(*part_keys, "header_no AS line_no", header_expr)
    )
    return (
        header_lines.unionByName(
            lines_with_part.filter("line_no != header_no").select(*header_lines.columns)
        )
        .repartition(*part_keys)
        .selectExpr("dataset", _FILE_NAME_DIGEST, "part", "line_no", "line_text")
        .sortWithinPartitions("dataset", "digest", "part", "line_no")
        .drop("line_no")
    )


def _ingest(
    lines: DataFrame,
    headers: DataFrame,
    parse_records: Callable[[str], DataFrame],
    txn: WriteTransaction,
) -> DataFrame:
    """Write each dataset's records, quarantine malformed lines, and return ingestion counts per file."""

    def write_records(dataset: str) -> DataFrame:
        null_count_expr = " + ".join(
            f"int({column} IS NULL)" for column in schemas.COLUMNS[dataset]
        )
        written = txn.replace(INGESTED[dataset], parse_records(dataset))
        return written.selectExpr(
            f"'{dataset}' AS dataset",
            "file_name",
            "1 AS records",
            f"{null_count_expr} AS null_cells",
        )

    def write_malformed() -> DataFrame:
        written = txn.replace(MALFORMED, ingest.find_malformed_lines(lines, headers))
        return written.selectExpr("dataset", "file_name", "1 AS malformed")

    counts = run_concurrently(
        txn.spark,
        [*(partial(write_records, dataset) for dataset in INGESTED), write_malformed],
    )
    counts.append(
        headers.selectExpr("dataset", "delivered_as AS file_name", "empty_lines")
    )
    return summarise(
        union_by_name(counts),
        "dataset",
        "file_name",
        **{name: f"coalesce(sum({name}), 0)" for name in _COUNT_COLUMNS},
    )
