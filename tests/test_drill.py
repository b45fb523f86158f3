"""Tests that the data quality drill injects defects at the configured rates and detects them."""

import pytest

from spendlens.operators.defects import generate_misspellings
from spendlens.plans import drill
from spendlens.queries.preparation import quality_drill
from spendlens.settings import Settings
from tests.sample_data import (
    customer,
    merchant,
    transaction,
    with_default_tables,
    write_folder,
)
from tests.support import read_csv_records, rows


def test_detects_all_injected_defects_and_drops_only_unrecoverable_records(
    spark, tmp_path
):
    tables = with_default_tables(
        customers=[customer(f"C{seq}", seq) for seq in range(50)],
        merchants=[merchant(f"M{i}") for i in range(6)],
        transactions=[
            *(transaction(seq, amount=100.0 + seq) for seq in range(399)),
            transaction(399, amount=9e5),
        ],
    )
    defect_rates = {
        "missing_income_share": 0.1,
        "duplicate_rows": 7,
        "orphan_campaigns": 0,
        "negative_amounts": 3,
    }
    settings = Settings.from_mapping({"defects": defect_rates, "seed": 1})
    result_df = quality_drill(
        spark, write_folder(tmp_path / "in", tables), settings, str(tmp_path / "out")
    )
    assert rows(result_df) == [
        ("customers", "missing_value", "income_band", 5, 0, 5, 5, 5),
        ("merchants", "invalid_category", "category", 6, 0, 6, 6, 6),
        ("transactions", "bad_date", "transaction_date", 10, 0, 10, 10, 0),
        ("transactions", "duplicate_row", "(all)", 7, 0, 7, 7, 7),
        ("transactions", "extreme_value", "transaction_amount", 25, 1, 26, 25, 25),
        ("transactions", "missing_value", "city", 8, 0, 8, 8, 8),
        ("transactions", "negative_amount", "transaction_amount", 3, 0, 3, 3, 0),
        ("transactions", "orphan_fk", "campaign_id", 0, 0, 0, 0, 0),
        ("transactions", "orphan_fk", "merchant_id", 60, 0, 60, 60, 0),
    ]
    assert "duplicate_id" in {
        record["issue"] for record in read_csv_records(tmp_path / "out" / drill.AUDIT)
    }
    reconciliation_records = read_csv_records(tmp_path / "out" / drill.RECONCILIATION)
    assert [
        record["detected_at_least_planted"] for record in reconciliation_records
    ] == ["true"] * 7


def test_misspellings_do_not_collide_with_vocabulary():
    vocabulary = ["Car", "Cars", "cAR"]
    assert generate_misspellings(vocabulary)
    assert set(generate_misspellings(vocabulary)).isdisjoint(vocabulary)


def test_rejects_negative_defect_rate():
    with pytest.raises(ValueError, match="negative"):
        Settings.from_mapping({"defects": {"bad_dates": -1}})
