"""Queries for campaign funnels, revenue, ROI and purchase attribution."""

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators import attribution, campaigns, funnel, trials
from spendlens.operators.frames import cast_totals_to_double
from spendlens.plans import analysis
from spendlens.plans.tables import PURCHASE_FACTS, CleanedTables, Source, open_tables
from spendlens.settings import DEFAULTS, Settings
from spendlens.sources.raw import RawFolder
from spendlens.sources.store import Store


def campaign_performance(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Publish each campaign's funnel metrics, revenue and ROI on discount cost, along with the breakdowns."""
    tables = open_tables(spark, source, settings)
    tables.keep(
        "purchases",
        *(name for name in PURCHASE_FACTS if name not in ("transaction_id", "category"))
    )
    store = Store.open(spark, output).run(analysis.report_campaigns, tables)
    return cast_totals_to_double(store.read(analysis.CAMPAIGN_PERFORMANCE))


def campaigns_by_category(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return campaign revenue and pooled redemption rate by category."""
    tables = open_tables(spark, source, settings)
    return cast_totals_to_double(campaigns.by_category(tables.performance))


def campaigns_by_channel(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return campaign funnel metrics and revenue by planned channel."""
    tables = open_tables(spark, source, settings)
    return cast_totals_to_double(campaigns.by_channel(tables.performance))


def campaigns_by_month(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return campaign purchase counts, revenue and discount cost by month."""
    tables = open_tables(spark, source, settings)
    return cast_totals_to_double(campaigns.by_month(tables.purchases))


def campaigns_by_segment(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return campaign revenue by customer segment."""
    tables = open_tables(spark, source, settings)
    purchases = tables.keep(
        "purchases",
        "customer_id",
        "campaign_id",
        "transaction_date",
        "transaction_amount",
    )
    return cast_totals_to_double(campaigns.by_segment(purchases, tables.segments))


def campaign_revenue(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return revenue and discount cost per campaign."""
    tables = open_tables(spark, source, settings)
    return cast_totals_to_double(
        campaigns.aggregate_revenue(tables.campaigns, tables.purchases)
    )


def campaign_budget_use(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each campaign's discount spend against its budget and when, if ever, the budget was exceeded."""
    tables = open_tables(spark, source, settings)
    return cast_totals_to_double(
        campaigns.compute_budget_utilisation(tables.campaigns, tables.purchases)
    )


def top_campaigns(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top ten campaigns by revenue, with their redemption rate and ROI."""
    tables = open_tables(spark, source, settings)
    dimension_columns = ("campaign_id", "campaign_name", "campaign_category")
    metric_columns = (
        "redeemed",
        "engaged",
        "redemption_rate",
        "campaign_revenue",
        "discount_cost",
        "roi",
    )
    return cast_totals_to_double(
        campaigns.top_by_revenue(tables.performance).select(
            *dimension_columns, *metric_columns
        )
    )


def underperforming_campaigns(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the bottom eight campaigns by redemption rate among those that meet the engagement threshold."""
    tables = open_tables(spark, source, settings)
    bottom_campaigns = campaigns.bottom_by_redemption_rate(tables.performance, settings)
    return bottom_campaigns.select(
        "campaign_id",
        "campaign_category",
        "engaged",
        "redeemed",
        "redemption_rate",
        "roi",
    )


def redemption_vs_roi(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each campaign's redemption rate with its ROI to identify popular but unprofitable campaigns."""
    tables = open_tables(spark, source, settings)
    return cast_totals_to_double(campaigns.redemption_vs_roi(tables.performance))


def campaign_scorecard(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a single row of KPIs across all campaigns."""
    tables = open_tables(spark, source, settings)
    return cast_totals_to_double(campaigns.build_scorecard(tables.performance))


def campaign_funnel(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return funnel totals, click-through rate and redemption rate for each campaign with interactions."""
    tables = open_tables(spark, source, settings)
    return funnel.by_campaign(tables.interactions)


def strong_campaigns(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the campaigns that meet both the redemption rate and volume thresholds."""
    tables = open_tables(spark, source, settings)
    return funnel.find_high_redemption_campaigns(tables.interactions, settings)


def funnel_by_channel(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return funnel metrics by the channel that delivered the offer."""
    tables = open_tables(spark, source, settings)
    return funnel.by_channel(tables.interactions)


def redemption_change(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the bottom fifteen campaign-months by redemption rate change. First months are included in the ranking."""
    tables = open_tables(spark, source, settings)
    return funnel.find_lowest_rate_changes(tables.interactions)


def redemption_declines(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the months in which a campaign's redemption rate declined from its previous active month."""
    tables = open_tables(spark, source, settings)
    return funnel.find_rate_declines(tables.interactions)


def attribute_campaigns(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute each purchase to its recorded campaign, falling back to one active in its category on that date."""
    tables = open_tables(spark, source, settings)
    return attribution.attribute_purchases(tables.purchases, tables.campaigns, settings)


def apply_discounts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each campaign purchase's recorded discount with the one expected under the campaign's terms."""
    tables = open_tables(spark, source, settings)
    return attribution.compute_expected_discounts(tables.purchases, tables.campaigns)


def campaign_lift(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare exposed and unexposed customers' spend in each campaign's category during the campaign period."""
    tables = open_tables(spark, source, settings)
    return attribution.compute_lift(
        tables.campaigns,
        tables.customer_ids,
        tables.purchases,
        tables.interactions,
        settings,
    )


def holdout_trial_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each campaign's incremental spend in its two-week holdout trials and whether it covered the offer's cost."""
    raw = RawFolder(spark, data_dir)
    tables = CleanedTables(raw, settings)
    valid_assignments = trials.filter_valid_assignments(
        raw.side_table("trial_assignments"), tables.customer_ids, tables.campaigns
    )
    daily_spend = trials.aggregate_daily_spend(raw.side_table("trial_purchases"))
    return trials.summarise_trial_results(
        trials.with_outcomes(valid_assignments, daily_spend, days=14), settings
    )
