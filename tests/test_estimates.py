"""Test approximations against error bounds, fitted models against NumPy, and predictions against held-out data."""

import math
import random
from collections import Counter
from datetime import date, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from spendlens.models import forecasts, learning, peers, uplift
from spendlens.operators import segmentation
from spendlens.plans.tables import CleanedTables
from spendlens.queries import estimates
from spendlens.settings import DEFAULTS
from tests.sample_data import campaign, customer, interaction, merchant, transaction
from tests.support import (
    collect_as_dict,
    create_dataframe,
    rows,
    sql_result,
    build_cleaned_tables,
)


@pytest.fixture(scope="module")
def supplied(data_root):
    return str(data_root / "sf0.01")


def as_pandas(df, *index):
    pdf = pd.DataFrame(df.collect(), columns=df.columns)
    return pdf.set_index(list(index)).sort_index() if index else pdf


def sql_result_as_pandas(data_dir, name):
    result = sql_result(data_dir, name)
    return pd.DataFrame(result.fetchall(), columns=result.columns)


def area_under_roc(scores, labels):
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_approx_active_customers_are_within_five_percent(spark, supplied):
    purchases = sql_result_as_pandas(supplied, "purchases")
    estimated = estimates.approx_active_customers(spark, supplied).collect()
    assert (
        len(estimated)
        == len(purchases.groupby(["month", "category"]))
        + 12
        + purchases.category.nunique()
        + 1
    )
    for row in estimated:
        in_month = purchases[purchases.month == row.month] if row.month else purchases
        in_group = (
            in_month[in_month.category == row.category] if row.category else in_month
        )
        assert row.transactions == len(in_group)
        assert row.active_customers == pytest.approx(
            in_group.customer_id.nunique(), rel=0.05, abs=2
        )


def test_approx_quantiles_are_within_rank_error_bound(spark, supplied):
    purchases = sql_result_as_pandas(supplied, "purchases").query("cents > 0")
    estimated = estimates.approx_amount_fences(spark, supplied).collect()
    assert {row.category for row in estimated} == {*purchases.category, "All"}
    for row in estimated:
        amounts = (
            purchases.cents[
                purchases.category.eq(row.category) | (row.category == "All")
            ]
            / 100
        )
        tol = 0.001 * len(amounts) + 1
        assert row.amounts == len(amounts)
        for quantile, value in (
            (0.25, row.p25),
            (0.5, row.p50),
            (0.75, row.p75),
            (0.99, row.p99),
        ):
            assert (
                (amounts < value).sum() + 1 - tol
                <= quantile * len(amounts)
                <= (amounts <= value).sum() + tol
            )
        assert (row.linear_fence, row.log_fence) == pytest.approx(
            (4 * row.p75 - 3 * row.p25, row.p75**4 / row.p25**3)
        )


def test_approx_rfm_scores_are_within_rank_error_bound(spark, supplied):
    scored = as_pandas(estimates.approx_rfm_segments(spark, supplied)).eval(
        "recency_quartile = 5 - r_score"
    )
    count, tol = len(scored), 0.005 * len(scored) + 1
    for measure, score in (
        ("recency_days", "recency_quartile"),
        ("frequency", "f_score"),
        ("monetary", "m_score"),
    ):
        min_rank, max_rank = (
            scored[measure].rank(method="min") - tol,
            scored[measure].rank(method="max") + tol,
        )
        min_score, max_score = (
            np.ceil(4 * (rank - 1) / (count - 1)) for rank in (min_rank, max_rank)
        )
        assert scored[score].between(min_score, max_score).all()
        assert scored.sort_values([measure, score], ascending=[True, False])[
            score
        ].is_monotonic_increasing


def test_approx_rfm_scores_are_exact_for_small_input(spark):
    records = [
        transaction(seq, amount=float(seq), customer_id=f"C{seq}") for seq in range(3)
    ]
    scored_df = segmentation.compute_approximate_segments(
        build_cleaned_tables(spark, transactions=records).purchases
    )
    assert collect_as_dict(scored_df, "customer_id", "m_score") == {
        "C0": 1,
        "C1": 2,
        "C2": 4,
    }


def test_rfm_clusters_match_reference_k_means(spark, supplied):
    rfm = (
        sql_result_as_pandas(supplied, "rfm_segments")
        .set_index("customer_id")
        .sort_index()
    )
    points = np.c_[rfm.recency_days, np.log(rfm.frequency), np.log1p(rfm.monetary)]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    cluster_names, labels = np.unique(rfm.rfm_segment, return_inverse=True)

    def centroids(labels):
        return np.array(
            [
                points[labels == index].mean(axis=0)
                for index in range(len(cluster_names))
            ]
        )

    for _ in range(20):
        labels = np.linalg.norm(points[:, None] - centroids(labels), axis=2).argmin(
            axis=1
        )
    actual = as_pandas(estimates.rfm_clusters(spark, supplied), "customer_id")
    assert list(actual.cluster_name) == list(cluster_names[labels])
    assert actual.distance.to_numpy() == pytest.approx(
        np.linalg.norm(points - centroids(labels)[labels], axis=1)
    )


def test_engagement_mixture_matches_reference_expectation_maximisation(
    spark, rough_dir
):
    interactions = sql_result_as_pandas(rough_dir, "clean_interactions").eval(
        "both = click * engaged"
    )
    sums = interactions.groupby("customer_id").sum(numeric_only=True)
    trials = sums[["impression", "click", "engaged"]].to_numpy()
    successes = sums[["click", "both", "redeemed"]].to_numpy()
    weights = np.array([0.25, 0.55, 0.20])
    rates = np.array([[0.55, 0.70, 0.55], [0.30, 0.45, 0.35], [0.08, 0.20, 0.15]])
    for _ in range(21):
        log_probs = (
            np.log(weights)
            + successes @ np.log(rates).T
            + (trials - successes) @ np.log(1 - rates).T
        )
        posteriors = np.exp(
            log_probs - np.logaddexp.reduce(log_probs, axis=1, keepdims=True)
        )
        weights = posteriors.mean(axis=0)
        rates = (posteriors.T @ successes + 1) / (posteriors.T @ trials + 2)
    actual = as_pandas(estimates.engagement_mixture(spark, rough_dir), "customer_id")
    assert actual[["p_engaged", "p_normal", "p_dormant"]].to_numpy() == pytest.approx(
        posteriors
    )
    assert list(actual.persona) == list(
        np.array(["Engaged", "Normal", "Dormant"])[posteriors.argmax(axis=1)]
    )


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_quality_factors_match_reference_alternating_fit(request, rough_dir, session):
    engaged = (
        sql_result_as_pandas(rough_dir, "clean_interactions")
        .query("engaged == 1")
        .assign(factor=1.0)
    )
    for key in (["campaign_id", "customer_id"] * 10)[:-1]:
        sums = engaged.groupby(key)[["redeemed", "factor"]].transform("sum")
        engaged["factor"] = (sums.redeemed + 5) / (
            5 + engaged.redeemed.mean() * sums.factor
        )
    actual_df = estimates.audience_adjusted_redemption(
        request.getfixturevalue(session), rough_dir
    )
    expected = engaged.groupby("campaign_id").factor.first().to_dict()
    assert collect_as_dict(actual_df, "campaign_id", "quality_factor") == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    ("query", "population", "gain"),
    [
        (estimates.persona_classifier, "clean_customers", 0.12),
        (estimates.campaign_quality_classifier, "clean_campaigns", 0.1),
    ],
)
def test_classifiers_beat_majority_class_baseline(
    spark, supplied, query, population, gain
):
    results = query(spark, supplied).collect()
    labelled = [
        (label, predicted) for _, label, predicted, _ in results if label is not None
    ]
    counts = Counter(label for label, _ in labelled)
    assert sorted(row[0] for row in results) == sorted(
        sql_result_as_pandas(supplied, population).iloc[:, 0]
    )
    assert all(
        predicted in counts and 1 / len(counts) <= confidence <= 1
        for *_, predicted, confidence in results
    )
    assert sum(label == predicted for label, predicted in labelled) >= max(
        counts.values()
    ) + gain * len(labelled)


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ([None, None], [None, None]),
        (["a", None], [None, "a"]),
        (["a", "b"], ["b", "a"]),
        (["a", "a", None], ["a", "a", "a"]),
    ],
)
def test_cross_fit_avoids_label_leakage_on_small_input(spark, labels, expected):
    df = create_dataframe(
        spark,
        "key string, grade string, x int",
        [(str(x), label, x) for x, label in enumerate(labels)],
    )
    classified_df = learning.cross_fit_classifier(df, "key", "grade", ["x"], seed=1)
    assert [
        predicted for _, predicted in rows(classified_df, "key", "predicted")
    ] == expected


def test_cross_fit_supports_many_classes_and_uses_all_for_unlabelled_rows(spark):
    """Each class has one example at a distinct hypercube vertex, so no single fold's model can predict every class."""
    vertices = [[index >> axis & 1 for axis in range(7)] for index in range(101)]
    records = [
        (f"{prefix}{n}", f"grade {n}" if prefix == "a" else None, vertex)
        for prefix in "ab"
        for n, vertex in enumerate(vertices)
    ]
    df = create_dataframe(spark, "key string, grade string, corner array<int>", records)
    classified_df = learning.cross_fit_classifier(
        df, "key", "grade", [f"corner[{axis}]" for axis in range(7)], seed=1
    )
    assert collect_as_dict(
        classified_df.where("grade IS NULL"), "key", "predicted"
    ) == {f"b{n}": f"grade {n}" for n in range(101)}


def test_churn_risk_meets_auc_threshold_and_is_calibrated(spark, supplied):
    scored = as_pandas(estimates.churn_risk(spark, supplied), "customer_id")
    days = sql_result_as_pandas(supplied, "purchases").groupby("customer_id").day
    assert (
        scored.went_quiet.to_dict()
        == (days.max() < date(2026, 5, 2))[days.min() < date(2026, 5, 2)].to_dict()
    )
    assert area_under_roc(scored.risk, scored.went_quiet) >= 0.8
    assert scored.risk.mean() == pytest.approx(scored.went_quiet.mean(), abs=0.08)


def test_redemption_propensity_meets_auc_threshold(spark, supplied):
    scored = as_pandas(
        estimates.redemption_propensity(spark, supplied), "interaction_id"
    )
    offers = (
        sql_result_as_pandas(supplied, "clean_interactions")
        .dropna(subset="interaction_date")
        .set_index("interaction_id")
    )
    assert (
        scored.redeemed.to_dict()
        == offers.redeemed[offers.interaction_date >= date(2026, 6, 1)].to_dict()
    )
    assert scored.propensity.between(0, 1).all()
    assert area_under_roc(scored.propensity, scored.redeemed) >= 0.67


def test_forecasts_do_not_leak_data_past_cutoff(spark, rough_dir):
    tables = CleanedTables.from_folder(spark, rough_dir)
    cutoff = date(2026, 5, 2)
    purchases_df = tables.keep("purchases")
    interactions_df = tables.keep("interactions")
    history_df = purchases_df.where("transaction_date < '2026-05-02'")
    risks = [
        collect_as_dict(forecasts.predict_churn_risk(df, cutoff), "customer_id", "risk")
        for df in (purchases_df, history_df)
    ]
    flags = ("impression", "click", "engaged", "redeemed")
    flipped_flags = {
        flag: expr(f"if(interaction_date < '2026-05-02', {flag}, 1 - {flag})")
        for flag in flags
    }
    propensities = [
        collect_as_dict(
            forecasts.predict_redemption_propensity(*inputs, cutoff),
            "interaction_id",
            "propensity",
        )
        for inputs in (
            (interactions_df, purchases_df),
            (interactions_df.withColumns(flipped_flags), history_df),
        )
    ]
    for with_future, without_future in (risks, propensities):
        assert len(set(with_future.values())) > 10
        assert with_future == pytest.approx(without_future)


def test_merchant_recommender_beats_popularity_baseline(spark, supplied):
    purchases = sql_result_as_pandas(supplied, "purchases")
    is_train = purchases.day < date(2026, 5, 2)
    train, holdout = (
        purchases[mask].groupby("customer_id").merchant_id.agg(set)
        for mask in (is_train, ~is_train)
    )
    customer_counts = Counter(
        merchant_id for merchant_ids in train for merchant_id in merchant_ids
    )
    popular = sorted(
        customer_counts,
        key=lambda merchant_id: (-customer_counts[merchant_id], merchant_id),
    )
    actual = as_pandas(estimates.merchant_recommender(spark, supplied)).sort_values(
        ["customer_id", "rnk"]
    )
    assert actual.equals(
        actual.sort_values(
            ["customer_id", "score", "merchant_id"], ascending=[True, False, True]
        )
    )
    recommended = actual.groupby("customer_id").merchant_id.agg(set)
    assert list(recommended.index) == list(train.index)
    assert all(
        len(recommended[customer_id] - merchant_ids) == 10
        for customer_id, merchant_ids in train.items()
    )

    def count_hits(top_k):
        return sum(
            bool(holdout.get(customer_id, set()) & set(merchant_ids))
            for customer_id, merchant_ids in top_k.items()
        )

    assert count_hits(recommended) >= 1.25 * count_hits(
        train.map(lambda seen: [m for m in popular if m not in seen][:10])
    )


def test_top_k_recommendations_are_exact_when_candidates_are_exhausted(large_spark):
    rng = random.Random(3)
    visited = {
        f"C{i}": set(rng.sample("abcdef" if i % 2 else "ghijkl", 3)) for i in range(30)
    }
    visited |= {
        "Everywhere": set("abcdefghijklz"),
        "Nearly": set("abcdefghijk"),
        "Loner": {"z"},
    }
    visits = [
        (customer_id, merchant_id)
        for customer_id in visited
        for merchant_id in visited[customer_id]
    ]
    history_df = create_dataframe(
        large_spark, "customer_id string, merchant_id string", visits
    )
    full_ranking, top_k = (
        rows(peers.recommend_merchants(history_df, k)) for k in (13, 4)
    )
    unvisited = {
        (customer_id, m)
        for customer_id in visited
        for m in visited["Everywhere"] - visited[customer_id]
    }
    assert {
        (customer_id, merchant_id) for customer_id, _, merchant_id, _ in full_ranking
    } == unvisited
    assert top_k == [row for row in full_ranking if row[1] <= 4]


@pytest.mark.parametrize("effect", [60, 0])
def test_uplift_recovers_treatment_effect_despite_seasonality_and_selection_bias(
    spark, effect
):
    """Offers target high spenders in each category's peak half year and raise spend only for customers who click."""
    rng, purchases, offers = random.Random(5), [], []
    peak_weeks_by_category = {"Dining": range(26, 52), "Fuel": range(26)}
    for i, (category, peak_weeks) in product(
        range(300), peak_weeks_by_category.items()
    ):
        is_targeted, clicked = i < 200, int(i < 100)
        offer_weeks = rng.sample(peak_weeks[::2], 4) if is_targeted else []
        for week in range(52):
            day = (DEFAULTS.start + timedelta(weeks=week)).isoformat()
            keys = {
                "customer_id": f"C{i}",
                "campaign_id": category if week in offer_weeks else None,
            }
            baseline = (
                (300 if is_targeted else 100)
                * (2 if week in peak_weeks else 1)
                * rng.uniform(0.9, 1.1)
            )
            lift = effect * clicked * (week in offer_weeks)
            purchases.append(
                transaction(
                    len(purchases), day, baseline + lift, merchant_id=category, **keys
                )
            )
            if week in offer_weeks:
                offers.append(interaction(len(offers), (1, clicked, 0, 0), day, **keys))
    tables = build_cleaned_tables(
        spark,
        customers=[customer(f"C{i}", i) for i in range(300)],
        merchants=[merchant(category, category) for category in peak_weeks_by_category],
        campaigns=[
            campaign(category, campaign_category=category)
            for category in peak_weeks_by_category
        ],
        transactions=purchases,
        campaign_interactions=offers,
    )
    uplift_df = uplift.predict_customer_uplift(
        tables.customers, tables.campaigns, tables.purchases, tables.interactions
    )
    actual = collect_as_dict(uplift_df, "customer_id", "uplift")
    click_uplift, no_click_uplift = (
        np.mean([actual[f"C{i}"] for i in range(start, start + 100)])
        for start in (0, 100)
    )
    assert (click_uplift, no_click_uplift) == pytest.approx((effect, 0), abs=10)
    assert len(actual) == 300
    assert all(math.isfinite(value) for value in actual.values())


def test_uplift_counts_all_offers_regardless_of_targeting_frequency(spark):
    offer_weeks = {"often": range(0, 52, 2), "always": range(53), "never": []}
    offers = [
        (key, (DEFAULTS.start + timedelta(weeks=week)).isoformat())
        for key, weeks in offer_weeks.items()
        for week in weeks
    ]
    tables = build_cleaned_tables(
        spark,
        customers=[customer(key, seq) for seq, key in enumerate(offer_weeks)],
        transactions=[
            transaction(seq, day, customer_id="never")
            for seq, (_, day) in enumerate(offers)
        ],
        campaign_interactions=[
            interaction(seq, day=day, customer_id=key)
            for seq, (key, day) in enumerate(offers)
        ],
    )
    uplift_df = uplift.predict_customer_uplift(
        tables.customers, tables.campaigns, tables.purchases, tables.interactions
    )
    actual = rows(uplift_df, "customer_id", "offers", "observed_uplift")
    assert actual == [("always", 53, None), ("never", 0, None), ("often", 26, 0.0)]


def test_truncated_candidate_lists_match_full_lists_without_exploding_ranks(
    spark, monkeypatch
):
    rng = random.Random(4)
    visits = [
        (f"C{i}", f"M{j}") for i in range(60) for j in rng.sample(range(25), 1 + i % 9)
    ]
    history_df = create_dataframe(
        spark, "customer_id string, merchant_id string", [*visits, (None, "M1")]
    )
    with monkeypatch.context() as patch:
        patch.delattr(peers, "_places_to_read")
        fast_path_rows = rows(peers.recommend_merchants(history_df))
    assert len(fast_path_rows) == 600
    for head_size in (0, 14):
        monkeypatch.setattr(peers, "_HEAD_PLACES", head_size)
        assert rows(peers.recommend_merchants(history_df)) == fast_path_rows
