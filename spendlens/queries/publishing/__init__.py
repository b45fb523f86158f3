"""Published result sets: business query results and versioned reports."""

from collections import ChainMap
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spendlens.concurrency import run_concurrently
from spendlens.functions.literals import literal
from spendlens.operators.frames import (
    CONTROL_TOTALS_SCHEMA,
    compute_control_totals,
    union_by_name,
)
from spendlens.plans import analysis
from spendlens.plans.tables import PURCHASE_FACTS, CleanedTables, Warehouse
from spendlens.queries import campaigns, sales, segments
from spendlens.schemas import INTERACTIONS, TRANSACTIONS
from spendlens.settings import DEFAULTS, Settings
from spendlens.sources import formats
from spendlens.sources.raw import RawFolder
from spendlens.sources.store import WriteTransaction, Store

QUESTIONS = (
    sales.revenue_totals,
    sales.revenue_by_month,
    sales.revenue_growth,
    sales.revenue_by_category,
    sales.campaign_vs_organic,
    sales.top_customers,
    sales.repeat_customers,
    sales.revenue_by_income_band,
    segments.segment_value,
    campaigns.campaign_revenue,
    campaigns.campaign_funnel,
    campaigns.strong_campaigns,
    campaigns.funnel_by_channel,
    campaigns.redemption_change,
)


def publish_reports(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Publish the reports without and then with the last month's batch, and list the published records."""
    raw = RawFolder(spark, data_dir)
    store = Store.open(spark, output)
    before_cutoff = f"load_date < {literal(settings.start_of_last(months=1))}"
    for overrides in (
        {
            dataset: raw[dataset].filter(before_cutoff)
            for dataset in (TRANSACTIONS, INTERACTIONS)
        },
        {},
    ):
        tables = CleanedTables(ChainMap(overrides, raw), settings)
        projections = {
            "purchases": [
                column
                for column in PURCHASE_FACTS
                if column != "category" or tables.few_merchants
            ],
            "interactions": [
                "campaign_id",
                "interaction_date",
                "impression",
                "click",
                "engaged",
                "redeemed",
            ],
        }
        run_concurrently(
            spark,
            [
                partial(tables.keep, table, *columns)
                for table, columns in projections.items()
            ],
        )
        store.run(analysis.publish_edition, tables)
    return analysis.list_published_records(store)
