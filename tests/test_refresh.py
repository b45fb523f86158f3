"""End-to-end tests for the ten jobs, the warehouse load and the CLI."""

import json

import pytest

from spendlens import cli
from spendlens.sources.store import Store
from tests.sample_data import with_default_tables, write_folder
from tests.support import assert_matches_sql, rows


def test_cli_runs_query_and_publishes_result(spark, rough_dir, tmp_path, capsys):
    assert (
        cli.main(
            [
                "query",
                "revenue_by_month",
                "--input",
                rough_dir,
                "--output",
                str(tmp_path),
            ]
        )
        == cli.EXIT_OK
    )
    cli.main(["tables", "--output", str(tmp_path)])
    assert "answers/revenue_by_month\t" in capsys.readouterr().out
    assert_matches_sql(
        Store(spark, str(tmp_path)).read("answers/revenue_by_month"),
        rough_dir,
        "revenue_by_month",
    )
