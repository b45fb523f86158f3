"""RFM (recency, frequency, monetary) segmentation and category recommendation queries."""

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators import segmentation
from spendlens.operators.frames import cast_totals_to_double
from spendlens.plans import analysis
from spendlens.plans.tables import Source, open_tables
from spendlens.settings import DEFAULTS, Settings
from spendlens.sources.store import Store


def rfm_measures(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each buyer's last purchase, recency, frequency and total spend, before scoring."""
    tables = open_tables(spark, source, settings)
    return cast_totals_to_double(
        segmentation.compute_rfm_measures(tables.purchases, settings)
    )


def rfm_segments(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Score each buyer by RFM quartiles and publish the segment assignments."""
    tables = open_tables(spark, source, settings)
    return cast_totals_to_double(
        Store.open(spark, output)
        .run(analysis.segment, tables)
        .read(analysis.STORED_SEGMENTS)
    )


def segment_profile(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each segment's size and mean recency, frequency and spend."""
    tables = open_tables(spark, source, settings)
    return segmentation.profile_segments(tables.segments)


def rfm_summary(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate buyer count, revenue, purchase count and revenue per buyer by segment."""
    tables = open_tables(spark, source, settings)
    return cast_totals_to_double(segmentation.summary(tables.segments))


def revenue_by_segment(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each segment's revenue, rounded to whole currency units, and buyer count."""
    tables = open_tables(spark, source, settings)
    summary_df = segmentation.summary(tables.segments)
    return summary_df.selectExpr(
        "rfm_segment", "double(round(revenue)) AS revenue", "customers"
    )


def segment_value(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each segment's revenue and value per customer, including customers with no purchases."""
    tables = open_tables(spark, source, settings)
    return cast_totals_to_double(
        segmentation.summarise_customer_value(tables.customer_ids, tables.segments)
    )


def segment_activity(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate purchase count, revenue and campaign usage by segment, with a grand total."""
    tables = open_tables(spark, source, settings)
    return cast_totals_to_double(
        segmentation.summarise_activity(tables.purchases, settings)
    )


def rfm_migration(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count segment transitions between consecutive month ends to identify churn risk."""
    tables = open_tables(spark, source, settings)
    return segmentation.count_segment_transitions(
        segmentation.compute_month_end_segments(tables.purchases, settings)
    )


def category_recommendations(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Publish one category recommendation per customer, with its basis and a human-readable reason."""
    tables = open_tables(spark, source, settings)
    return (
        Store.open(spark, output)
        .run(analysis.recommend, tables)
        .read(analysis.RECOMMENDATIONS)
    )
