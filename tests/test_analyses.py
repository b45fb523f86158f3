"""Edge-case tests for the business rules, using inputs that can be verified by hand."""

from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from spendlens.operators import (
    affinity,
    attribution,
    customers,
    distributions,
    funnel,
    segmentation,
)
from spendlens.plans.tables import CleanedTables
from tests.sample_data import (
    campaign,
    interaction,
    merchant,
    transaction,
    with_default_tables,
    write_folder,
)
from tests.support import (
    assert_matches_sql,
    collect_as_dict,
    create_dataframe,
    rows,
    build_cleaned_tables,
)


def build_purchases(spark, amounts):
    records = [
        transaction(seq, amount=float(amount)) for seq, amount in enumerate(amounts)
    ]
    return build_cleaned_tables(spark, transactions=records).purchases


@pytest.mark.parametrize("buyers", [1, 2, 3, 5, 6, 7, 8])
def test_rfm_scores_use_rank_quartiles_and_break_ties_by_id(spark, buyers):
    rfm_df = spark.range(buyers).selectExpr(
        "concat('C', id) AS customer_id",
        "id AS recency_days",
        "1 AS frequency",
        "-id AS monetary",
    )
    quartiles = (
        [1]
        if buyers == 1
        else [int(code) + 1 for code in pd.qcut(range(buyers), 4).codes]
    )
    expected = list(
        zip(
            [5 - quartile for quartile in quartiles],
            quartiles,
            reversed(quartiles),
            strict=True,
        )
    )
    scores = rows(
        segmentation.score(rfm_df), "customer_id", "r_score", "f_score", "m_score"
    )
    assert [row[1:] for row in scores] == expected


def test_rfm_scores_map_to_segment_names(spark):
    cases = {
        (4, 4, 4): "High Value",
        (1, 4, 4): "At Risk",
        (1, 1, 3): "At Risk",
        (1, 2, 2): "Low Engagement",
        (3, 3, 2): "Regular",
    }
    scores_df = create_dataframe(spark, "r_score int, f_score int, m_score int", cases)
    assert [
        row[0] for row in scores_df.select(segmentation.segment_name()).collect()
    ] == list(cases.values())


def test_computes_rfm_segments_for_two_buyers(spark):
    records = [
        transaction(1, "2026-07-01", 100.0),
        transaction(2, "2026-07-31", 200.0),
        transaction(3, "2026-01-01", 500.0, customer_id="C2"),
    ]
    assert rows(build_cleaned_tables(spark, transactions=records).segments) == [
        ("C1", 0, 2, 300, 4, 4, 1, "Regular"),
        ("C2", 211, 1, 500, 1, 1, 4, "At Risk"),
    ]


def test_computes_roi_from_margin_and_discount_cost(spark):
    tables = build_cleaned_tables(
        spark,
        campaigns=[campaign("K1"), campaign("K2"), campaign("K3")],
        campaign_interactions=[
            interaction(1, (1, 1, 1, 1)),
            interaction(2, (1, 1, 1, 0)),
            interaction(3, (1, 0, 0, 0), campaign_id="K2"),
        ],
        transactions=[
            transaction(1, amount=1000.0, campaign_id="K1", discount_amount=100.0),
            transaction(2, amount=2000.0, campaign_id="K1", discount_amount=200.0),
            transaction(3, amount=1000.0, campaign_id="K3", discount_amount=300.0),
        ],
    )
    metric_cols = ("margin_revenue", "ctr", "conversion_rate", "redemption_rate", "roi")
    assert rows(tables.performance, "campaign_id", *metric_cols) == [
        ("K1", 450, 1.0, 0.5, 0.5, 0.5),
        ("K2", 0, 0.0, None, None, None),
        ("K3", 150, None, None, None, -0.5),
    ]


def test_tied_top_spenders_share_rank_and_limit_keeps_lowest_id(spark):
    amounts = [5.0, 9.0, 9.0, 5.0]
    records = [
        transaction(seq, amount=amount, customer_id=f"C{seq}")
        for seq, amount in enumerate(amounts)
    ]
    top_spenders_df = customers.top_spenders(
        build_cleaned_tables(spark, transactions=records).purchases, count=3
    )
    assert collect_as_dict(top_spenders_df, "customer_id", "spend_rank") == {
        "C1": 1,
        "C2": 1,
        "C0": 3,
    }


def test_detects_rate_decline_that_rounds_to_zero(spark):
    interactions_df = spark.range(40_001).selectExpr(
        "'K1' AS campaign_id",
        "make_date(2026, if(id < 20000, 1, 3), 1) AS interaction_date",
        "1 AS engaged",
        "int(id IN (0, 40000)) AS redeemed",
    )
    assert rows(funnel.find_rate_declines(interactions_df), "month", "rate_change") == [
        ("2026-03", 0.0)
    ]


def test_histogram_bins_include_their_lower_edge(spark):
    histograms_df = distributions.build_amount_histograms(
        build_purchases(spark, [3, 3, 3, 30, 300_000])
    )
    assert histograms_df.count() == 100
    assert rows(
        histograms_df.where("row_count > 0"), "histogram", "bin_no", "row_count"
    ) == [
        ("log10", 1, 3),
        ("log10", 11, 1),
        ("log10", 50, 1),
        ("trimmed", 1, 3),
        ("trimmed", 50, 1),
    ]


def test_identical_amounts_fall_in_middle_bin_of_unit_range(spark):
    histograms_df = distributions.build_amount_histograms(
        build_purchases(spark, [100, 100])
    )
    bins_df = histograms_df.where("row_count > 0 OR histogram = 'trimmed'")
    assert rows(bins_df) == [("log10", 26, 2.0, pytest.approx(2.02), 2)]


def test_attributes_purchase_once_to_lowest_overlapping_campaign_id(spark):
    tables = build_cleaned_tables(
        spark,
        campaigns=[
            campaign("K2"),
            campaign("K1", start_date="2026-01-31"),
            campaign("K0", end_date=None),
        ],
        transactions=[
            transaction(1, "2026-01-31"),
            transaction(2, "2026-01-01"),
            transaction(3, "2026-02-01"),
        ],
    )
    attributed_df = attribution.attribute_purchases(tables.purchases, tables.campaigns)
    assert collect_as_dict(attributed_df, "transaction_id", "campaign_id") == {
        "T1": "K1",
        "T2": "K2",
        "T3": None,
    }


def test_expected_discounts_are_rounded_once_and_not_capped(spark):
    cases = {
        "Half": ("Percentage", 0.5, 1.0),
        "Under": ("Percentage", 49.99, 0.01),
        "Flat": (None, 50.0, 1.0),
        "Huge": ("Percentage", 9e15, 9e15),
    }
    tables = build_cleaned_tables(
        spark,
        campaigns=[
            campaign(key, discount_type=kind, discount_value=value)
            for key, (kind, value, _) in cases.items()
        ],
        transactions=[
            transaction(seq, amount=cases[key][2], campaign_id=key)
            for seq, key in enumerate(cases)
        ],
    )
    discounts = collect_as_dict(
        attribution.compute_expected_discounts(tables.purchases, tables.campaigns),
        "campaign_id",
        "due_discount",
    )
    assert discounts == {"Half": Decimal("0.01"), "Under": 0, "Flat": 50, "Huge": None}


@pytest.mark.parametrize("max_basket", [0, 8, 20])
def test_affinity_is_independent_of_heavy_buyer_threshold(spark, rough_dir, max_basket):
    purchases_df = CleanedTables.from_folder(spark, rough_dir).purchases
    assert_matches_sql(
        affinity.find_similar_merchants(purchases_df, max_basket=max_basket),
        rough_dir,
        "merchant_affinity",
    )


def test_affinity_avoids_pair_explosion_when_customers_buy_from_all_merchants(spark):
    purchases_df = spark.range(90_000).selectExpr(
        "string(id % 3) AS customer_id",
        "format_string('M%05d', id div 3) AS merchant_id",
    )
    counts_df = (
        affinity.find_similar_merchants(purchases_df, count=1)
        .groupBy("other_merchant_id", "similarity")
        .count()
    )
    assert rows(counts_df) == [("M00000", 1.0, 29_999), ("M00001", 1.0, 1)]


def test_affinity_avoids_class_cross_join_when_one_customer_buys_from_all_merchants(
    spark,
):
    """Each merchant pair has two exclusive buyers, so it forms an equivalence class when all buyers are heavy."""
    purchases_df = spark.range(60_000).selectExpr(
        "string(id) AS merchant_id",
        "explode(array('all', 'a' || id div 2, 'b' || id div 2)) AS customer_id",
    )
    affinity_df = affinity.find_similar_merchants(purchases_df, max_basket=0)
    pairs_df = affinity_df.selectExpr(
        "int(merchant_id) div 2 = int(other_merchant_id) div 2 AS twins",
        "shared_buyers",
    )
    assert rows(pairs_df.groupBy(*pairs_df.columns).count()) == [(True, 3, 60_000)]


@pytest.mark.parametrize(
    ("heavy_buyers", "sizes"),
    [(20, (300, 600)), (70, (40, 80))],
    ids=["bitmap", "beyond it"],
)
def test_overlapping_heavy_buyers_give_exact_affinity_with_linear_storage(
    spark, monkeypatch, heavy_buyers, sizes
):
    materialized_dfs = []
    materialize = affinity.materialize
    monkeypatch.setattr(
        affinity,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    monkeypatch.setattr(affinity, "_PARTNERS_PER_TILE", 32)
    max_row_counts = []
    for size in sizes:
        rng = np.random.default_rng(size)
        heavy_baskets = rng.random((heavy_buyers, size)) < 0.75
        light_baskets = rng.random((size // 3, size)) < 4 / size
        purchase_matrix = np.vstack([heavy_baskets, light_baskets]).astype(int)
        shared_buyers = purchase_matrix.T @ purchase_matrix
        similarity = shared_buyers / (
            shared_buyers.diagonal()[:, None] + shared_buyers.diagonal() - shared_buyers
        ) - np.eye(size)
        top_neighbors = np.argsort(-similarity, axis=1, kind="stable")[:, :5]
        expected = [
            (i, rank + 1, j, shared_buyers[i, j])
            for (i, rank), j in np.ndenumerate(top_neighbors)
        ]
        purchases_df = create_dataframe(
            spark,
            "customer_id int, merchant_id int",
            np.argwhere(purchase_matrix).tolist(),
        )
        affinity_df = affinity.find_similar_merchants(purchases_df, max_basket=15)
        assert sorted(rows(affinity_df.drop("similarity"))) == expected
        max_row_counts.append(max(df.count() for df in materialized_dfs))
    assert max_row_counts[1] < 2.2 * max_row_counts[0]


def test_single_heavy_buyer_does_not_materialize_all_light_buyer_pairs(
    spark, monkeypatch
):
    materialized_dfs = []
    materialize = affinity.materialize
    monkeypatch.setattr(
        affinity,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    # Each basket is a line y = ax + b (mod 23) on a merchant grid, so any two baskets share at most one merchant.
    grid_records = [
        (a * 23 + b, x * 23 + (a * x + b) % 23)
        for a in range(3)
        for b in range(23)
        for x in range(23)
    ]
    records = [
        *grid_records,
        (100, 0),
        (100, 23),
        *((101, merchant_id) for merchant_id in range(30)),
    ]
    affinity_df = affinity.find_similar_merchants(
        create_dataframe(spark, "customer_id int, merchant_id int", records),
        max_basket=25,
    )
    assert rows(affinity_df) == [(0, 1, 23, 3, 3 / 7), (23, 1, 0, 3, 3 / 7)]
    assert max(df.count() for df in materialized_dfs) == len(records)
