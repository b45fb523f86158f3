"""Approximate and model-based queries: sketches, clustering, classifiers and forecasts."""

from pyspark.sql import DataFrame, SparkSession

from spendlens.functions.literals import literal
from spendlens.models import (
    classifiers,
    clustering,
    engagement,
    forecasts,
    peers,
    uplift,
)
from spendlens.operators import segmentation, sketches
from spendlens.operators.frames import cast_totals_to_double
from spendlens.plans.tables import CleanedTables, Source, open_tables
from spendlens.settings import DEFAULTS, Settings
from spendlens.sources.raw import RawFolder
from spendlens.sources.store import Store


def approx_active_customers(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Store a sketch of distinct buyers per month and category, and estimate every roll-up from the sketches alone."""
    tables = open_tables(spark, source, settings)
    with Store.open(spark, output).publish() as txn:
        return sketches.active_customers(
            txn.replace(
                "sketches/buyers", sketches.build_buyer_sketches(tables.purchases)
            )
        )


def approx_amount_fences(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate amount quantiles and outlier fences per category in a single pass."""
    tables = open_tables(spark, source, settings)
    return sketches.estimate_amount_fences(tables.purchases, settings)


def approx_rfm_segments(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each buyer an RFM segment using approximate quartiles, for customer bases too large to sort."""
    tables = open_tables(spark, source, settings)
    return cast_totals_to_double(
        segmentation.compute_approximate_segments(tables.purchases, settings)
    )


def rfm_clusters(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each buyer's k-means cluster alongside their rule-based segment for comparison."""
    tables = open_tables(spark, source, settings)
    return clustering.fit_rfm_clusters(tables.segments)


def engagement_mixture(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each customer's probability of being engaged, normal or dormant from unlabelled funnel data."""
    tables = open_tables(spark, source, settings)
    return engagement.fit_persona_mixture(tables.interactions)


def audience_adjusted_redemption(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each campaign's quality, controlling for its audience's propensity to redeem."""
    tables = open_tables(spark, source, settings)
    return engagement.estimate_audience_adjusted_redemption(tables.interactions)


def persona_classifier(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each customer's engagement persona with a classifier trained on labelled customers."""
    tables = CleanedTables.from_folder(spark, data_dir, settings)
    labels = RawFolder(spark, data_dir).side_table("customer_labels")
    return classifiers.predict_personas(
        tables.customer_ids, tables.purchases, tables.interactions, labels, settings
    )


def campaign_quality_classifier(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each campaign's quality grade with a classifier trained on manually labelled campaigns."""
    tables = CleanedTables.from_folder(spark, data_dir, settings)
    labels = RawFolder(spark, data_dir).side_table("campaign_labels")
    return classifiers.predict_campaign_quality(tables.performance, labels, settings)


def churn_risk(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each prior buyer's risk of churn (no purchases in the recent period), alongside the actual outcome."""
    tables = open_tables(spark, source, settings)
    return forecasts.predict_churn_risk(
        tables.purchases, settings.recent_from, settings
    )


def redemption_propensity(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the redemption probability of each offer in the last two months, alongside the actual outcome."""
    tables = open_tables(spark, source, settings)
    cutoff = settings.start_of_last(months=2)
    return forecasts.predict_redemption_propensity(
        tables.interactions, tables.purchases, cutoff, settings
    )


def merchant_recommender(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recommend ten new merchants to each buyer, based on their peers' purchases before the recent period."""
    tables = open_tables(spark, source, settings)
    return peers.recommend_merchants(
        tables.purchases.filter(f"transaction_date < {literal(settings.recent_from)}")
    )


def campaign_uplift_model(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each customer's incremental spend from an offer, to target the most persuadable customers."""
    tables = open_tables(spark, source, settings)
    customers = tables.keep("customers", "customer_id", "income_band")
    interactions = tables.keep("interactions")
    return uplift.predict_customer_uplift(
        customers, tables.campaigns, tables.purchases, interactions, settings
    )
