"""Run one corpus job with its production settings on a folder of tables."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from spendlens.llm import queries
from spendlens.llm.core.staging import write_table
from spendlens.session import build_session

_TOKEN_FILES = "token_files"
_TABLE_JOBS = {
    job.__name__: job
    for job in (
        queries.page_texts,
        queries.quality_scores,
        queries.language_model_scores,
        queries.deduplicated_lines,
        queries.exact_copies,
        queries.near_copies,
        queries.contamination,
        queries.license_findings,
        queries.source_mix,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its output to a new folder, as token files or a Parquet table."""
    parser = argparse.ArgumentParser(
        prog="python -m spendlens.llm", description=__doc__
    )
    parser.add_argument(
        "job", choices=[*_TABLE_JOBS, _TOKEN_FILES], metavar="JOB", help="%(choices)s"
    )
    parser.add_argument(
        "--input",
        required=True,
        help="folder of documents, pages, labels and benchmark",
    )
    parser.add_argument("--output", required=True, help="folder to create")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    if args.job == _TOKEN_FILES:
        queries.export_tokens(
            queries.read_table(spark, args.input, "documents"), args.output
        )
    else:
        write_table(_TABLE_JOBS[args.job](spark, args.input), args.output)
