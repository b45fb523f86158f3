"""Customer purchase frequency and spend metrics. Purchases are aggregated per customer before any join."""

from pyspark.sql import DataFrame

from spendlens.functions.numbers import safe_divide, rounded_ratio
from spendlens.operators.frames import summarise, summarise_monthly
from spendlens.operators.revenue import SALES_AGGREGATES


def spend_per_buyer(purchases: DataFrame) -> DataFrame:
    """Aggregate ``transactions`` and ``revenue`` for each customer id with at least one purchase."""
    return summarise(purchases, "customer_id", **SALES_AGGREGATES)


def top_spenders(purchases: DataFrame, count: int = 15) -> DataFrame:
    """Return the top ``count`` customers by spend. Ties share a rank; at the limit, the lower id is kept."""
    top_df = (
        spend_per_buyer(purchases)
        .orderBy("revenue", "customer_id", ascending=[False, True])
        .limit(count)
    )
    # The limit never drops a higher spender, so ranking after it gives the same ranks as ranking all buyers.
    return top_df.selectExpr(
        "customer_id",
        "revenue AS lifetime_spend",
        "transactions",
        "rank() OVER (ORDER BY revenue DESC) AS spend_rank",
    )


def count_repeat_buyers(purchases: DataFrame) -> DataFrame:
    """Return one row with the repeat and one-time buyer counts and the repeat rate as a percentage."""
    counts = summarise(
        spend_per_buyer(purchases),
        repeat_customers="sum(int(transactions > 1))",
        one_time_customers="sum(int(transactions = 1))",
    )
    repeat_rate_pct = rounded_ratio(
        "100 * repeat_customers", "repeat_customers + one_time_customers", 1
    )
    return counts.withColumn("repeat_rate_pct", repeat_rate_pct)


def compute_cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute monthly retention by ``cohort``, the month of a buyer's first purchase.

    ``retention`` is the fraction of a cohort that purchased in a month. Months with no buyers have no row.
    """
    # Aggregating first leaves at most one row per customer and month, regardless of purchase volume.
    monthly = summarise_monthly(
        purchases, "transaction_date", "customer_id", revenue="sum(transaction_amount)"
    )
    with_cohort = monthly.selectExpr(
        "*", "min(month) OVER (PARTITION BY customer_id) AS cohort"
    )
    cohort_totals = summarise(
        with_cohort, "cohort", "month", buyers="count(*)", revenue="sum(revenue)"
    ).selectExpr(
        "cohort",
        "month",
        "int(months_between(date(month), date(cohort))) AS months_since_first",
        "max(buyers) OVER (PARTITION BY cohort) AS cohort_buyers",
        "buyers",
        "revenue",
    )
    return cohort_totals.withColumn(
        "retention", safe_divide("buyers", "cohort_buyers")
    ).orderBy("cohort", "month")


def by_income_band(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Aggregate customers (including non-buyers) and sales by income band, highest average purchase first."""
    band_totals = summarise(
        customers.join(spend_per_buyer(purchases), "customer_id", "left"),
        "income_band",
        customers="count(*)",
        transactions="coalesce(sum(transactions), 0)",
        revenue="sum(revenue)",
    )
    with_average = band_totals.withColumn(
        "avg_txn_value", rounded_ratio("revenue", "transactions", 2)
    )
    return with_average.orderBy("avg_txn_value", "income_band", ascending=[False, True])


def average_purchase_by_band(band_totals: DataFrame) -> DataFrame:
    """Return the purchase count and average amount for each ``by_income_band`` row that has purchases.

    The average is rounded to whole currency units.
    """
    avg_amount = rounded_ratio("revenue", "transactions", 0)
    return (
        band_totals.filter("transactions > 0")
        .withColumn("avg_amt", avg_amount)
        .selectExpr("income_band", "avg_amt", "transactions AS txns")
    )


def look_up_income_band(customer_ids: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the income band, or ``Not found``, for each distinct non-null id in ``customer_ids``."""
    distinct_ids = customer_ids.select("customer_id").dropna().distinct()
    joined = distinct_ids.join(customers, "customer_id", "left")
    return joined.selectExpr(
        "customer_id", "coalesce(income_band, 'Not found') AS income_band"
    )
