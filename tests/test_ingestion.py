"""Test CSV ingestion. The malformed lines and edge-case file names are synthetic."""

import csv
import re
from collections import Counter, defaultdict
from datetime import date

import pyarrow.parquet as pq
import pytest

from spendlens import schemas
from spendlens.functions.delimited import NULL_MARKERS
from spendlens.plans import ingestion
from spendlens.queries import preparation
from spendlens.sources.raw import INGESTED, RawFolder
from spendlens.sources.store import Store
from tests.sample_data import arrow_table
from tests.support import collect_as_dict, rows

EDGE_CASE_NAME = "_odd/नाम %2F=" + "x" * 300
FILES = {
    ("transactions", EDGE_CASE_NAME): [
        '"city",extra,transaction_amount,transaction_id,city',
        '"A, ""B""",x,1.50,T1,ignored',
        "",
        "NA,x,1e3,T2,",
        "NA,x,1e3,T2,",
        '"two\nlines",x,-2,T3,',
        '"city",extra,transaction_amount,transaction_id,city',
        "cut,off",
        '"open,x,1,T4,',
    ],
    ("transactions", ""): ["transaction_id"],
    ("customers", EDGE_CASE_NAME): ["\ufeffcustomer_id,age", "C1, 7"],
    ("merchants", "broken header"): ['merchant_id,"name', "M1,x"],
    ("campaigns", "empty header"): ["", "K1", ""],
    ("invoices", "other.csv"): ["invoice_id", "V1"],
}


def read_expected_records(data_dir):
    """Yield each file's records and its malformed and empty line counts, using the standard library's CSV reader."""
    files = defaultdict(list)
    for line in sorted(
        pq.read_table(data_dir / "csv_lines.parquet").to_pylist(),
        key=lambda line: line["line_no"],
    ):
        files[line["dataset"], line["file_name"]].append(line["line_text"])

    def parse_line(line):
        try:
            return next(csv.reader([line], strict=True))
        except csv.Error:
            return []

    def cast_value(text, dtype):
        if dtype == "string":
            return None if text in NULL_MARKERS else text
        pattern, convert = (
            (r"-?\d+", int) if dtype == "int" else (r"-?\d+(\.\d+)?", float)
        )
        return convert(text) if re.fullmatch(pattern, text, re.ASCII) else None

    for (dataset, name), (header, *body) in files.items():
        field_names, parsed_lines = parse_line(header), [
            parse_line(line) for line in body if line
        ]
        valid_rows = [
            dict(zip(field_names, line, strict=True))
            for line in parsed_lines
            if len(line) == len(field_names)
        ]
        columns = schemas.COLUMNS[dataset].items()
        records = [
            [cast_value(row.get(column, ""), dtype) for column, dtype in columns]
            for row in valid_rows
        ]
        yield dataset, name, records, len(parsed_lines) - len(records), body.count("")


def test_ingestion_of_supplied_files_matches_stdlib_csv_reader(spark, data_root):
    data_dir = data_root / "sf0.01"
    files = list(read_expected_records(data_dir))
    assert Counter(
        rows(preparation.read_transaction_files(spark, str(data_dir)))
    ) == Counter(
        (name, *record)
        for dataset, name, records, *_ in files
        if dataset == "transactions"
        for record in records
    )
    assert rows(preparation.ingest_csv_files(spark, str(data_dir))) == sorted(
        (
            dataset,
            name,
            len(records),
            malformed_count,
            empty_count,
            sum(record.count(None) for record in records),
        )
        for dataset, name, records, malformed_count, empty_count in files
    )


@pytest.mark.parametrize("lines_per_part", [7, 1_000_000])
def test_ingest_archive_handles_edge_case_files(spark, tmp_path, lines_per_part):
    lines = [
        {"dataset": dataset, "file_name": name, "line_no": 3 * i - 5, "line_text": text}
        for (dataset, name), texts in FILES.items()
        for i, text in enumerate(texts)
    ]
    archive_df = spark.createDataFrame(arrow_table("csv_lines", lines[::-1]))
    with Store(spark, str(tmp_path)).publish() as writer:
        summary_df = ingestion.ingest_archive(archive_df, writer, lines_per_part)
    assert rows(summary_df) == [
        ("campaigns", "empty header", 1, 0, 1, 11),
        ("customers", EDGE_CASE_NAME, 1, 0, 0, 11),
        ("merchants", "broken header", 0, 1, 0, 0),
        ("transactions", "", 0, 0, 0, 0),
        ("transactions", EDGE_CASE_NAME, 5, 2, 1, 40),
    ]
    assert rows(
        writer.read(INGESTED["transactions"]),
        "transaction_id",
        "city",
        "transaction_amount",
    ) == [
        ("T1", 'A, "B"', 1.5),
        ("T2", None, None),
        ("T2", None, None),
        ("T3", "two\nlines", -2.0),
        ("transaction_id", "city", None),
    ]
    assert (EDGE_CASE_NAME, "cut,off") in rows(
        writer.read(ingestion.MALFORMED), "file_name", "line_text"
    )


def test_ingested_files_preserve_order_across_splits_and_are_readable_as_input(
    spark, tmp_path
):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    (input_dir / "customers").mkdir(parents=True)
    body = "".join(f"{age},C{age % 500}\r\n" for age in range(2000))
    (input_dir / "customers" / "a big file.csv").write_text(
        f"age,customer_id\r\n{body}", newline=""
    )
    (input_dir / "customers" / "b.csv").write_text("customer_id,age\nC0,2000\n")
    (input_dir / "merchants.csv").write_text("merchant_id,category\nM1,shoping\n")
    (input_dir / "notes.txt").write_text("not,a\ndelivery,at all\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    for _ in range(2):
        with Store(session, output_dir).publish() as writer:
            summary_df = ingestion.ingest_folder(
                str(input_dir), date(2026, 8, 1), writer
            )
    assert rows(summary_df, "dataset", "records") == [
        ("customers", 1),
        ("customers", 2000),
        ("merchants", 1),
    ]
    ages = collect_as_dict(
        RawFolder(session, output_dir)["customers"], "row_seq", "age"
    )
    assert [ages[row_seq] for row_seq in sorted(ages)] == list(range(2001))
    assert rows(preparation.clean_merchants(session, output_dir), "category") == [
        ("Shopping",)
    ]


def test_parses_multiline_records_and_isolates_truncated_lines(spark, tmp_path):
    names = {
        "M2": 'two\n\n"more", lines',
        "M3": "plain",
        "M4": "ends\n",
        "M5": "\nstarts",
    }
    names["M6"] = "\n".join(f"line,{i}" for i in range(5000))
    (tmp_path / "in").mkdir()
    with open(tmp_path / "in" / "merchants.csv", "w", newline="") as file:
        file.write('merchant_id,merchant_name\nM0,"cut off\nM1,kept\n')
        csv.writer(file).writerows(names.items())
    with Store(spark, str(tmp_path / "out")).publish() as writer:
        ingestion.ingest_folder(str(tmp_path / "in"), date(2026, 8, 1), writer)
    assert collect_as_dict(
        writer.read(INGESTED["merchants"]), "merchant_id", "merchant_name"
    ) == {"M1": "kept", **names}
    assert rows(writer.read(ingestion.MALFORMED), "line_text") == [('M0,"cut off',)]
