"""Cleaning and data quality audit tests on small, hand-verifiable inputs. All corrupted values are synthetic."""

import math
from collections import Counter
from dataclasses import replace
from decimal import Decimal
from fractions import Fraction
from itertools import product

import pytest

from spendlens.operators import cleaning, defects
from spendlens.settings import DEFAULTS
from tests.sample_data import (
    customer,
    merchant,
    transaction,
    with_default_tables,
    write_folder,
)
from tests.support import collect_as_dict, create_dataframe, rows, build_cleaned_tables


def test_rejection_reason_is_first_failed_rule(spark):
    cases = [
        ({"day": "2025-08-01", "amount": 0.0}, None),
        ({"day": "2026-7-31", "amount": 9e15, "customer_id": "Stranger"}, None),
        ({"day": "2025-07-31"}, "bad_date"),
        ({"day": "2026-08-01", "amount": -1.0}, "bad_date"),
        ({"amount": -0.001, "merchant_id": "M9"}, "negative_amount"),
        ({"amount": math.nan, "merchant_id": None}, "missing_amount"),
        ({"amount": 1e16}, "missing_amount"),
        ({"merchant_id": "m1"}, "orphan"),
        ({"campaign_id": "K9"}, "orphan"),
    ]
    tables = build_cleaned_tables(
        spark,
        transactions=[
            transaction(seq, **values) for seq, (values, _) in enumerate(cases)
        ],
    )
    assert collect_as_dict(tables.judged, "row_seq", "reason") == {
        seq: reason for seq, (_, reason) in enumerate(cases)
    }


def test_fills_missing_cities_and_normalizes_flags_and_discounts(spark):
    tables = build_cleaned_tables(
        spark,
        customers=[
            customer(row_seq=2, city="Later"),
            customer(row_seq=1, city="First"),
            customer("C2", 3, city=None),
        ],
        transactions=[
            transaction(1, city=None, is_campaign_transaction=1, discount_amount=9.0),
            transaction(
                2, city=None, customer_id="C2", campaign_id="K1", discount_amount=2.675
            ),
            transaction(
                3,
                city="",
                campaign_id="K1",
                is_campaign_transaction=0,
                discount_amount=math.nan,
            ),
        ],
    )
    assert rows(
        tables.transactions,
        "transaction_id",
        "city",
        "is_campaign_transaction",
        "discount_amount",
    ) == [
        ("T1", "First", 0, Decimal(0)),
        ("T2", "Unknown", 1, Decimal("2.68")),
        ("T3", "", 1, None),
    ]


def test_unknown_buyers_can_be_dropped(spark):
    records = [transaction(1), transaction(2, customer_id="Stranger")]
    tables = build_cleaned_tables(
        spark, replace(DEFAULTS, drop_unknown_buyers=True), transactions=records
    )
    assert collect_as_dict(tables.judged, "transaction_id", "reason") == {
        "T1": None,
        "T2": "orphan",
    }


@pytest.mark.parametrize("strict", [False, True])
def test_funnel_repair_handles_all_flag_combinations(spark, strict):
    combinations = list(product([1, 0, 2, None], repeat=4))
    flags_df = create_dataframe(
        spark, "impression int, click int, engaged int, redeemed int", combinations
    )

    def get_expected_flags(flags):
        from_impression = [
            int(all(flag == 1 for flag in flags[: stage + 1])) for stage in range(4)
        ]
        from_click = [
            int(all(flag == 1 for flag in flags[1 : stage + 1])) for stage in range(4)
        ]
        return tuple(
            from_impression if strict else from_impression[:2] + from_click[2:]
        )

    assert cleaning.repair_funnel(flags_df, strict).collect() == [
        get_expected_flags(flags) for flags in combinations
    ]


def test_defect_injection_ignores_row_order_and_is_capped_at_row_count(spark):
    merchants_df = build_cleaned_tables(
        spark, merchants=[merchant(f"M{i}") for i in range(9)]
    ).merchants
    defect_specs = [
        defects.Defect("missing_value", "city", Fraction("0.02")),
        defects.Defect("invalid_category", "category", 20),
    ]
    logs = [
        rows(defects.apply_defects("merchants", df, defect_specs, seed=1)[1])
        for df in (merchants_df, merchants_df.repartition(4))
    ]
    assert logs[0] == logs[1]
    assert Counter(entry[1] for entry in logs[0]) == {
        "missing_value": 1,
        "invalid_category": 9,
    }
