"""Reporting queries: anomaly flags, KPIs, data marts, pivot tables and distributions."""

from pyspark.sql import DataFrame, SparkSession

from spendlens.concurrency import run_concurrently
from spendlens.operators import dashboard, distributions, revenue
from spendlens.operators.cleaning import TRANSACTION_COLUMNS
from spendlens.operators.frames import cast_totals_to_double
from spendlens.plans import analysis
from spendlens.plans.tables import PURCHASE_FACTS, Source, open_tables
from spendlens.settings import DEFAULTS, Settings
from spendlens.sources.scratch import materialize
from spendlens.sources.store import Store


def _published_metrics(
    spark: SparkSession, source: Source, settings: Settings, output: str | None
) -> DataFrame:
    tables = open_tables(spark, source, settings)
    run_concurrently(
        spark,
        [
            lambda: tables.keep("purchases", *PURCHASE_FACTS),
            lambda: tables.keep("interactions"),
        ],
    )
    store = Store.open(spark, output)
    with store.publish() as txn:
        analysis.run_together(
            tables,
            txn,
            analysis.segment,
            analysis.measure_campaigns,
            analysis.flag_anomalies,
        )
        analysis.write_metrics(tables, txn)
    return store.read(analysis.METRICS)


def export_marts(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Export the star schema and its helper tables as CSV and return each mart's row count and control total."""
    tables = open_tables(spark, source, settings)
    run_concurrently(
        spark, [lambda: tables.keep("purchases"), lambda: tables.keep("interactions")]
    )
    store = Store.open(spark, output)
    with store.publish() as txn:
        analysis.run_together(
            tables,
            txn,
            analysis.segment,
            analysis.measure_campaigns,
            analysis.measure_merchants,
            analysis.flag_anomalies,
            analysis.recommend,
        )
        analysis.export_marts(tables, txn)
    return analysis.summarise_export(store)


def fact_totals(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the control totals (counts, sum and mean) used to reconcile a loaded copy of the fact table."""
    tables = open_tables(spark, source, settings)
    return cast_totals_to_double(revenue.compute_control_totals(tables.purchases))


def category_month_pivot(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot revenue to one row per category and one column per month, with row totals."""
    tables = open_tables(spark, source, settings)
    return cast_totals_to_double(
        dashboard.category_month_pivot(tables.purchases, settings)
    )


def segment_category_matrix(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot revenue to one row per segment and one column per category to show segment preferences."""
    tables = open_tables(spark, source, settings)
    return cast_totals_to_double(
        dashboard.segment_category_matrix(
            dashboard.aggregate_segmented_sales(tables.purchases, settings), settings
        )
    )


def sliced_measures(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a cube of the dashboard measures over income band, category and segment."""
    tables = open_tables(spark, source, settings)
    return cast_totals_to_double(
        dashboard.build_dashboard_cube(
            dashboard.aggregate_segmented_sales(tables.purchases, settings),
            tables.customers,
        )
    )


def category_seasonality(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each category's monthly purchases, scaled to overall purchase volume to show seasonality."""
    tables = open_tables(spark, source, settings)
    return dashboard.category_seasonality(tables.purchases, settings)


def spend_bins(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the distributions of purchase amounts and total spend per buyer, with a bin width of 500."""
    tables = open_tables(spark, source, settings)
    return distributions.compute_spend_bins(tables.purchases)


def amount_histograms(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build two 50-bin histograms of purchase amounts: one excluding the top 1% and one on a log scale."""
    tables = open_tables(spark, source, settings)
    return distributions.build_amount_histograms(tables.purchases)
