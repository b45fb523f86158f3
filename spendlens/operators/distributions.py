"""Distributions of purchase amounts and total spend per customer."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spendlens.functions.literals import literal
from spendlens.operators.frames import union_by_name, summarise
from spendlens.operators.ranking import compute_exact_quantiles
from spendlens.sources.scratch import materialize

_TRIM_QUANTILE = Fraction(99, 100)


def compute_spend_bins(purchases: DataFrame, width: int = 500) -> DataFrame:
    """Return non-empty bins of purchase amounts (measure ``transaction_amount``) and buyer totals (``monetary``).

    Grouping sets aggregate the purchases by amount bin and by buyer in a single pass.
    """
    binned = purchases.selectExpr(
        "customer_id",
        "transaction_amount",
        f"transaction_amount div {width} AS own_bin",
    )
    totals = binned.groupingSets(
        [["own_bin"], ["customer_id"]], "own_bin", "customer_id"
    ).agg(expr("count(*) AS purchases"), expr("sum(transaction_amount) AS spend"))
    return summarise(
        totals,
        "if(own_bin IS NULL, 'monetary', 'transaction_amount') AS measure",
        f"coalesce(own_bin, spend div {width}) * {width} AS bin_start",
        row_count="sum(if(own_bin IS NULL, 1, purchases))",
    )


def build_amount_histograms(purchases: DataFrame, bins: int = 50) -> DataFrame:
    """Build two histograms suited to long-tailed data: amounts below the 99th percentile, and log10 amounts.

    Both use equal-width bins that include their lower edge. The last bin also includes its upper edge.
    """
    amounts = materialize(
        summarise(purchases, "transaction_amount AS amount", copies="count(*)")
    )
    quantiles = compute_exact_quantiles(
        amounts, "amount", [_TRIM_QUANTILE], weight="copies"
    )
    trim_filter = f"amount < {literal(quantiles[0].value)}" if quantiles else "false"
    bounds = summarise(
        amounts,
        least=f"min(amount) FILTER (WHERE {trim_filter})",
        greatest=f"max(amount) FILTER (WHERE {trim_filter})",
        least_positive="min(amount) FILTER (WHERE amount > 0)",
        greatest_positive="max(amount) FILTER (WHERE amount > 0)",
    ).first()
    low = bounds.least or 0
    high = bounds.greatest or 0
    log_low = math.log10(bounds.least_positive or 1)
    log_high = math.log10(bounds.greatest_positive or 1)
    linear_bin_expr = f"({bins} * (amount - {literal(low)})) div {literal(high - low)}"
    # Round so floating-point error cannot push an amount on a bin edge, such as a power of ten, into the lower bin.
    log_bin_expr = f"floor(round({bins} * (log10(amount) - {literal(log_low)}) / {literal(log_high - log_low)}, 10))"
    return union_by_name(
        [
            _build_histogram(
                "trimmed",
                amounts.filter(trim_filter),
                linear_bin_expr,
                float(low),
                float(high),
                bins,
            ),
            _build_histogram(
                "log10",
                amounts.filter("amount > 0"),
                log_bin_expr,
                log_low,
                log_high,
                bins,
            ),
        ]
    )


def _build_histogram(
    name: str, amounts: DataFrame, bin_expr: str, low: float, high: float, bins: int
) -> DataFrame:
    """Return counts for every bin from ``low`` to ``high``, or no rows if ``amounts`` is empty.

    ``bin_expr`` is the SQL expression for an amount's zero-based bin index.
    """
    if low == high:
        low = low - 0.5
        high = high + 0.5
        bin_expr = str(bins // 2)
    binned = amounts.selectExpr(
        f"'{name}' AS histogram",
        f"int(least({bin_expr}, {bins - 1})) + 1 AS bin_no",
        "copies",
    )
    bin_counts = summarise(binned, "histogram", "bin_no", row_count="sum(copies)")
    count_map = summarise(
        bin_counts,
        "histogram",
        counts="map_from_entries(collect_list(struct(bin_no, row_count)))",
    )
    width = literal((high - low) / bins)
    return count_map.selectExpr(
        "*", f"explode(sequence(1, {bins})) AS bin_no"
    ).selectExpr(
        "histogram",
        "bin_no",
        f"{literal(low)} + (bin_no - 1) * {width} AS bin_low",
        f"if(bin_no = {bins}, {literal(high)}, {literal(low)} + bin_no * {width}) AS bin_high",
        "coalesce(try_element_at(counts, bin_no), 0) AS row_count",
    )
