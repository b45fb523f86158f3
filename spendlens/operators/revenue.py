"""Revenue overall and by month, category and purchase type. Revenue is the amount before discount."""

from pyspark.sql import DataFrame

from spendlens.functions.numbers import safe_divide, rounded_ratio
from spendlens.operators.frames import summarise, summarise_monthly

# Base purchase aggregates shared by most reports.
SALES_AGGREGATES = {"transactions": "count(*)", "revenue": "sum(transaction_amount)"}
CAMPAIGN_REVENUE = "sum(transaction_amount) FILTER (WHERE campaign_id IS NOT NULL)"


def compute_totals(purchases: DataFrame) -> DataFrame:
    """Return one row with the transaction count, total revenue and average transaction value."""
    totals = summarise(
        purchases,
        total_transactions="count(*)",
        total_revenue="sum(transaction_amount)",
    )
    return totals.withColumn(
        "avg_transaction_value", rounded_ratio("total_revenue", "total_transactions", 2)
    )


def compute_control_totals(purchases: DataFrame) -> DataFrame:
    """Return one row of control totals for reconciliation: counts, revenue and unrounded average amount."""
    totals = summarise(
        purchases,
        transactions="count(*)",
        revenue="coalesce(sum(transaction_amount), 0)",
        campaign_transactions="count(campaign_id)",
    )
    return totals.withColumn("avg_amount", safe_divide("revenue", "transactions"))


def by_month(purchases: DataFrame) -> DataFrame:
    """Aggregate transaction count and revenue by month, omitting months without purchases."""
    return summarise_monthly(purchases, "transaction_date", **SALES_AGGREGATES)


def compute_monthly_growth(monthly_revenue: DataFrame) -> DataFrame:
    """Compute revenue growth for each ``by_month`` row, relative to the previous month with purchases."""
    return (
        monthly_revenue.selectExpr(
            "month",
            "revenue",
            "lag(revenue) OVER (ORDER BY month) AS prev_month_revenue",
        )
        .selectExpr("*", "revenue - prev_month_revenue AS mom_change")
        .withColumn(
            "mom_growth_pct", rounded_ratio("100 * mom_change", "prev_month_revenue", 2)
        )
    )


def by_category(purchases: DataFrame) -> DataFrame:
    """Aggregate transaction count and revenue by merchant category."""
    return summarise(purchases, "category", **SALES_AGGREGATES)


def rank_categories(category_revenue: DataFrame) -> DataFrame:
    """Add a dense rank by descending revenue to the output of ``by_category``."""
    return category_revenue.selectExpr(
        "*", "dense_rank() OVER (ORDER BY revenue DESC) AS revenue_dense_rank"
    )


def campaign_vs_organic(purchases: DataFrame) -> DataFrame:
    """Compute transaction count, revenue and average value for campaign and non-campaign purchases."""
    totals = summarise(
        purchases,
        "if(campaign_id IS NULL, 'Non-campaign', 'Campaign') AS txn_type",
        **SALES_AGGREGATES
    )
    return totals.withColumn("avg_value", rounded_ratio("revenue", "transactions", 2))
