"""Data preparation queries: ingestion, auditing, cleaning, key validation and warehouse loading."""

import dataclasses

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators import cleaning, defects, ingest
from spendlens.operators.frames import cast_totals_to_double, union_by_name
from spendlens.plans import drill, ingestion, merging
from spendlens.plans.tables import CleanedTables
from spendlens.schemas import CAMPAIGNS, MERCHANTS, TRANSACTIONS
from spendlens.settings import DEFAULTS, Settings
from spendlens.sources import formats
from spendlens.sources.raw import RawFolder
from spendlens.sources.scratch import materialize
from spendlens.sources.store import Store


def ingest_csv_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore the archived CSV files, ingest them into five typed tables and reconcile line counts per file."""
    with Store.open(spark, output).publish() as txn:
        return ingestion.ingest_archive(
            RawFolder(spark, data_dir).side_table("csv_lines"), txn
        )


def read_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the well-formed lines of the archived transaction files into typed rows, regardless of column order."""
    lines_df = (
        RawFolder(spark, data_dir)
        .side_table("csv_lines")
        .filter(f"dataset = '{TRANSACTIONS}'")
    )
    return ingest.records(
        lines_df, materialize(ingest.extract_file_headers(lines_df)), TRANSACTIONS
    ).drop("line_no")


def merge_delivered_files(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Merge the archived CSV files into the stored cleaned tables and reconcile record counts."""
    raw = RawFolder(spark, data_dir)
    store = Store.open(spark, output)
    return cast_totals_to_double(
        merging.merge_delivery(
            raw.side_table("csv_lines"), CleanedTables(raw, settings), store
        )
    )


def inject_defects(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Publish copies of the cleaned tables with defects injected to test the audit, and return the defect log."""
    tables = CleanedTables.from_folder(spark, data_dir, settings)
    with Store.open(spark, output).publish() as txn:
        return drill.write_corrupted_tables(
            tables,
            defects.build_standard_defects(
                tables.merchants, tables.campaigns, settings
            ),
            txn,
        )


def quality_drill(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Inject defects, audit and clean the corrupted copies, and count detected and remaining defects by type."""
    tables = CleanedTables.from_folder(spark, data_dir, settings)
    return Store.open(spark, output).run(drill.rehearse, tables).read(drill.OUTCOME)


def clean_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate customers, keeping the first record, and fill missing income bands."""
    return CleanedTables.from_folder(spark, data_dir, settings).customers


def clean_merchants(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all merchants with their categories mapped to canonical values."""
    return CleanedTables.from_folder(spark, data_dir, settings).merchants


def clean_campaigns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all campaigns with typed date and amount columns."""
    return CleanedTables.from_folder(spark, data_dir, settings).campaigns


def clean_transactions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Keep the first record per transaction ID if its date, amount, merchant and campaign are valid."""
    return CleanedTables.from_folder(spark, data_dir, settings).transactions


def clean_interactions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Keep the first record per interaction ID if its customer and campaign exist, and repair the funnel flags."""
    return CleanedTables.from_folder(spark, data_dir, settings).interactions


def category_value_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each raw merchant category value with its count and cleaned value."""
    return cleaning.count_category_spellings(
        RawFolder(spark, data_dir)[MERCHANTS], settings
    )
