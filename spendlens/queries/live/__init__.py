"""Incremental and streaming queries, run by replaying the raw tables in arrival order."""

from pyspark.sql import DataFrame, SparkSession

from spendlens.functions.literals import literal
from spendlens.operators.frames import cast_totals_to_double
from spendlens.plans import incremental
from spendlens.plans.tables import CleanedTables
from spendlens.schemas import TRANSACTIONS
from spendlens.settings import DEFAULTS, Settings
from spendlens.sources.store import Store
from spendlens.streaming import jobs
from spendlens.streaming.replay import replay


def incremental_transaction_load(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Merge transactions in batches by load month and return the months that each batch restated."""
    tables = CleanedTables.from_folder(spark, data_dir, settings)
    store = Store.open(spark, output)
    tables.keep("customers", "customer_id", "city")
    for batch_label, batch_df in incremental.iter_monthly_deliveries(
        tables.raw[TRANSACTIONS]
    ):
        incremental.load_delivery(store, batch_label, batch_df, tables)
    return cast_totals_to_double(incremental.get_restatements(store))


def incremental_rfm_refresh(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Refresh the RFM segments before and after loading the last month's batch and return the segment changes."""
    tables = CleanedTables.from_folder(spark, data_dir, settings)
    store = Store.open(spark, output)
    transactions_df = tables.raw[TRANSACTIONS]
    cutoff = settings.start_of_last(months=1)
    for batch_label, comparison in (
        (f"before {cutoff}", "<"),
        (f"from {cutoff}", ">="),
    ):
        batch_df = transactions_df.filter(f"load_date {comparison} {literal(cutoff)}")
        incremental.load_delivery(
            store, batch_label, batch_df, tables, fill_cities=False
        )
        incremental.refresh_segments(store, settings)
    return cast_totals_to_double(incremental.get_segment_changes(store))


def stream_clean_transactions(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Clean and deduplicate the transaction stream, quarantining rejected records."""
    tables = CleanedTables.from_folder(spark, data_dir, settings)
    return cast_totals_to_double(
        replay(jobs.CleanTransactions(), tables, Store.open(spark, output))
    )


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Maintain revenue by day and category, updating past days when late records arrive."""
    tables = CleanedTables.from_folder(spark, data_dir, settings)
    return cast_totals_to_double(
        replay(jobs.DailyRevenue(), tables, Store.open(spark, output))
    )


def stream_campaign_performance(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Maintain each active campaign's funnel, revenue and ROI from the transaction and interaction streams."""
    tables = CleanedTables.from_folder(spark, data_dir, settings)
    return cast_totals_to_double(
        replay(jobs.CampaignPerformance(), tables, Store.open(spark, output))
    )


def stream_customer_activity(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Maintain each buyer's last purchase, frequency, spend and top category."""
    tables = CleanedTables.from_folder(spark, data_dir, settings)
    return cast_totals_to_double(
        replay(jobs.CustomerActivity(), tables, Store.open(spark, output))
    )


def stream_amount_alerts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Alert on high-amount outliers loaded in the last six months, using a threshold calibrated on earlier data."""
    tables = CleanedTables.from_folder(spark, data_dir, settings)
    store = Store.open(spark, output)
    job = jobs.AmountAlerts(live_from=settings.start_of_last(months=6))
    job.calibrate(tables, store)
    return replay(job, tables, store)


def stream_redemption_matches(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Join each redemption to the purchase that followed within a week, retaining unmatched redemptions."""
    tables = CleanedTables.from_folder(spark, data_dir, settings)
    return cast_totals_to_double(
        replay(jobs.RedemptionMatches(), tables, Store.open(spark, output))
    )
