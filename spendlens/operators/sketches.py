"""Approximate distinct counts and quantiles with bounded error, for when exact results are too expensive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spendlens.operators.frames import summarise, summarise_monthly
from spendlens.settings import DEFAULTS, Settings

# 2^14 registers give a standard error under 1%, in at most 16 KB.
_LOG2_REGISTERS = 14
# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def build_buyer_sketches(purchases: DataFrame) -> DataFrame:
    """Compute the transaction count and a HyperLogLog sketch of ``buyers`` per month and category."""
    # hll_sketch_agg ignores empty strings, so hash the IDs first.
    sketch_sql = f"hll_sketch_agg(xxhash64(customer_id), {_LOG2_REGISTERS})"
    return summarise_monthly(
        purchases,
        "transaction_date",
        "category",
        transactions="count(*)",
        buyers=sketch_sql,
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers from ``build_buyer_sketches`` over a cube of month and category; null means "all"."""
    return sketches.cube("month", "category").agg(
        expr("sum(transactions) AS transactions"),
        expr("hll_sketch_estimate(hll_union_agg(buyers)) AS active_customers"),
    )


def estimate_amount_fences(
    purchases: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate quantiles and upper IQR outlier fences for positive amounts, per category and for ``All``."""
    amounts = purchases.filter("transaction_amount > 0").selectExpr(
        "explode(array(category, 'All')) AS category",
        "double(transaction_amount) AS amount",
    )
    quantiles_sql = (
        f"percentile_approx(amount, array(0.25, 0.5, 0.75, 0.99), {_QUANTILE_ACCURACY})"
    )
    return (
        summarise(amounts, "category", amounts="count(*)", q=quantiles_sql)
        .selectExpr(
            "category",
            "amounts",
            "q[0] AS p25",
            "q[1] AS p50",
            "q[2] AS p75",
            "q[3] AS p99",
        )
        .selectExpr(
            "*",
            f"p75 + {settings.iqr_multiplier} * (p75 - p25) AS linear_fence",
            f"p75 * power(p75 / p25, {settings.iqr_multiplier}) AS log_fence",
        )
    )
