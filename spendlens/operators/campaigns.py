"""Campaign revenue, cost and performance breakdowns.

Return on investment (ROI) compares the margin on a campaign's purchases with their discount cost. The
budget is only planned spend, so it is not used in the calculation.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from spendlens.functions.literals import decimal_literal
from spendlens.functions.numbers import safe_divide, rounded_ratio
from spendlens.operators import funnel
from spendlens.operators.customers import spend_per_buyer
from spendlens.operators.frames import union_by_name, summarise, summarise_monthly
from spendlens.operators.segmentation import with_segment
from spendlens.settings import DEFAULTS, Settings

_SALES_AGGREGATES = {
    "campaign_transactions": "count(*)",
    "campaign_revenue": "sum(transaction_amount)",
    "discount_cost": "coalesce(sum(discount_amount), 0)",
}
_TOTAL_COLUMNS = (*funnel.STAGE_AGGREGATES, *_SALES_AGGREGATES)
_CAMPAIGN_COLUMNS = (
    "campaign_id",
    "campaign_name",
    "campaign_category",
    "merchant_id",
    "channel",
    "discount_type",
    "discount_value",
    "campaign_budget",
)


def _filter_campaign_purchases(purchases: DataFrame) -> DataFrame:
    return purchases.filter("campaign_id IS NOT NULL")


def _sums(*names: str) -> dict[str, str]:
    return {name: f"coalesce(sum({name}), 0)" for name in names}


def merge_partial_totals(*parts: DataFrame) -> DataFrame:
    """Sum partial ``aggregate_activity`` results per campaign. Missing totals default to zero."""
    return summarise(union_by_name(parts), "campaign_id", **_sums(*_TOTAL_COLUMNS))


def aggregate_activity(purchases: DataFrame, interactions: DataFrame) -> DataFrame:
    """Aggregate funnel and sales totals for each campaign with an interaction or a purchase."""
    return merge_partial_totals(
        summarise(interactions, "campaign_id", **funnel.STAGE_AGGREGATES),
        summarise(
            _filter_campaign_purchases(purchases), "campaign_id", **_SALES_AGGREGATES
        ),
    )


def with_roi_metrics(totals: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add margin, funnel rates and ROI to campaign totals."""
    margin = expr(
        f"round(CAST(campaign_revenue AS decimal(28,2)) * {decimal_literal(settings.margin_rate)}, 2)"
    )
    metrics = funnel.with_rates(
        totals.withColumn("margin_revenue", margin),
        "ctr",
        "conversion_rate",
        "redemption_rate",
    )
    return metrics.withColumn(
        "roi", rounded_ratio("margin_revenue - discount_cost", "discount_cost", 4)
    )


def performance(
    campaigns: DataFrame,
    purchases: DataFrame,
    interactions: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return terms, funnel metrics, revenue and ROI for every campaign, including those with no activity."""
    joined = campaigns.join(
        aggregate_activity(purchases, interactions), "campaign_id", "left"
    )
    return with_roi_metrics(
        joined.selectExpr(
            *_CAMPAIGN_COLUMNS,
            *(f"coalesce({name}, 0) AS {name}" for name in _TOTAL_COLUMNS),
        ),
        settings,
    )


def aggregate_revenue(campaigns: DataFrame, purchases: DataFrame) -> DataFrame:
    """Aggregate purchase count, revenue and discount per campaign, with zeros for campaigns without purchases."""
    sales = summarise(
        _filter_campaign_purchases(purchases), "campaign_id", **_SALES_AGGREGATES
    )
    return campaigns.join(sales, "campaign_id", "left").selectExpr(
        "campaign_id",
        "campaign_name",
        "campaign_category",
        "coalesce(campaign_transactions, 0) AS campaign_transactions",
        "coalesce(campaign_revenue, 0) AS campaign_revenue",
        "coalesce(discount_cost, 0) AS discount_given",
    )


def compute_budget_utilisation(campaigns: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute the share of each campaign's budget spent on discounts and the date it was first exceeded.

    ``exceeded_on`` is null for a campaign that has stayed within its budget or has none.
    """
    # Pre-aggregate to at most one row per campaign and day, regardless of sales volume.
    daily = summarise(
        _filter_campaign_purchases(purchases),
        "campaign_id",
        "transaction_date",
        paid=_SALES_AGGREGATES["discount_cost"],
    )
    daily_with_budget = campaigns.select("campaign_id", "campaign_budget").join(
        daily, "campaign_id", "left"
    )
    utilisation = summarise(
        daily_with_budget.selectExpr(
            "*",
            "sum(paid) OVER (PARTITION BY campaign_id ORDER BY transaction_date) AS so_far",
        ),
        "campaign_id",
        "campaign_budget",
        discount_cost="coalesce(sum(paid), 0)",
        exceeded_on="min(if(so_far > campaign_budget, transaction_date, NULL))",
    )
    return utilisation.withColumn(
        "budget_share", safe_divide("discount_cost", "campaign_budget")
    )


def by_category(results: DataFrame) -> DataFrame:
    """Aggregate ``performance`` results by campaign category, highest revenue first."""
    totals = summarise(
        results.filter("campaign_category IS NOT NULL"),
        "campaign_category",
        campaigns="count(*)",
        revenue="sum(campaign_revenue)",
        **_sums("redeemed", "engaged"),
    )
    return funnel.with_rates(totals, "redemption_rate").orderBy(
        desc("revenue"), "campaign_category"
    )


def by_channel(results: DataFrame) -> DataFrame:
    """Aggregate ``performance`` results by planned channel, highest revenue first."""
    totals = summarise(
        results.filter("channel IS NOT NULL"),
        "channel",
        campaigns="count(*)",
        **_sums("impressions", "clicks", "redeemed", "engaged"),
        revenue="sum(campaign_revenue)",
    )
    return funnel.with_rates(totals, "ctr", "redemption_rate").orderBy(
        desc("revenue"), "channel"
    )


def by_month(purchases: DataFrame) -> DataFrame:
    """Aggregate campaign purchase count, revenue and discount for each month with campaign purchases."""
    return summarise_monthly(
        _filter_campaign_purchases(purchases), "transaction_date", **_SALES_AGGREGATES
    ).orderBy("month")


def by_segment(purchases: DataFrame, segments: DataFrame) -> DataFrame:
    """Aggregate campaign purchase count, revenue and buyer count by customer segment, highest revenue first."""
    totals = summarise(
        with_segment(spend_per_buyer(_filter_campaign_purchases(purchases)), segments),
        "rfm_segment",
        campaign_transactions="sum(transactions)",
        campaign_revenue="sum(revenue)",
        customers="count(*)",
    )
    return totals.orderBy(desc("campaign_revenue"), "rfm_segment")


def top_by_revenue(results: DataFrame, count: int = 10) -> DataFrame:
    """Return the ``performance`` rows with the highest revenue. Ties go to the lower id."""
    return results.orderBy(desc("campaign_revenue"), "campaign_id").limit(count)


def bottom_by_redemption_rate(
    results: DataFrame, settings: Settings = DEFAULTS, count: int = 8
) -> DataFrame:
    """Return the ``performance`` rows with the lowest redemption rate, among those meeting the engagement threshold."""
    eligible = results.filter(
        f"engaged >= {settings.weak_min_engaged} AND redemption_rate IS NOT NULL"
    )
    return eligible.orderBy("redemption_rate", "campaign_id").limit(count)


def redemption_vs_roi(results: DataFrame) -> DataFrame:
    """Return redemption rate alongside ROI, to identify campaigns that are popular but unprofitable."""
    columns = (
        "campaign_id",
        "campaign_name",
        "redemption_rate",
        "roi",
        "campaign_revenue",
    )
    return results.selectExpr(*columns, "coalesce(roi > 0, false) AS profitable")


def build_scorecard(results: DataFrame) -> DataFrame:
    """Summarise ``performance`` results in a single row. Both averages weight every campaign equally."""
    return results.agg(
        expr("count(*) AS campaigns"),
        expr("avg(roi) AS avg_roi"),
        expr("avg(redemption_rate) AS avg_redemption_rate"),
        safe_divide("sum(redeemed)", "sum(engaged)").alias("pooled_redemption_rate"),
        expr("coalesce(sum(campaign_revenue), 0) AS total_campaign_revenue"),
        expr("count_if(roi > 0) AS positive_roi_campaigns"),
    )
