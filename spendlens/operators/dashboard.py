"""Pivot tables and precomputed cubes for workbooks and dashboards."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spendlens.functions.literals import literal, literal_list
from spendlens.functions.numbers import safe_divide
from spendlens.operators import segmentation
from spendlens.operators.frames import summarise, summarise_monthly
from spendlens.operators.revenue import CAMPAIGN_REVENUE
from spendlens.settings import DEFAULTS, UNKNOWN, Settings
from spendlens.sources.scratch import materialize


def _build_pivot_aggregates(
    column: str, pivot_values: Mapping[str, str]
) -> dict[str, str]:
    """Map each output column name to SQL that sums revenue where ``column`` equals its pivot value."""
    return {
        f"`{name}`": f"sum(if({column} = {literal(value)}, revenue, NULL))"
        for name, value in pivot_values.items()
    }


def category_month_pivot(
    purchases: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot revenue to one row per category and one column per reporting month, plus a total. Empty cells are zero."""
    monthly = summarise_monthly(
        purchases, "transaction_date", "category", revenue="sum(transaction_amount)"
    )
    pivot_aggs = _build_pivot_aggregates(
        "month", {f"m_{month.replace('-', '_')}": month for month in settings.months}
    )
    zero_filled_aggs = {name: f"coalesce({sql}, 0)" for name, sql in pivot_aggs.items()}
    return summarise(monthly, "category", **zero_filled_aggs, total="sum(revenue)")


def aggregate_segmented_sales(
    purchases: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate sales by customer and category and add the customer's RFM segment, scanning purchases once."""
    sales = materialize(
        summarise(
            purchases,
            "customer_id",
            "category",
            **segmentation.HISTORY_AGGREGATES,
            campaign_revenue=CAMPAIGN_REVENUE,
        )
    )
    customer_totals = materialize(
        summarise(sales, "customer_id", **segmentation.HISTORY_MERGE_AGGREGATES)
    )
    segments = segmentation.score(
        segmentation.with_recency(customer_totals, settings.end)
    )
    segmented_sales = segmentation.with_segment(sales, segments)
    return segmented_sales.withColumnsRenamed(
        {"frequency": "transactions", "monetary": "revenue"}
    )


def segment_category_matrix(
    sales: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot revenue from ``aggregate_segmented_sales`` to one row per segment and one column per category."""
    pivot_values = {name.lower(): name for name in settings.categories} | {
        "unknown_category": UNKNOWN
    }
    totals = summarise(sales, "rfm_segment", "category", revenue="sum(revenue)")
    return summarise(
        totals, "rfm_segment", **_build_pivot_aggregates("category", pivot_values)
    )


def build_measure_cube(
    sales: DataFrame, purchase_dims: Sequence[str], customer_dims: Sequence[str]
) -> DataFrame:
    """Compute the dashboard measures for every combination of dimensions; a null dimension means "all".

    Buyer counts and the repeat rate are non-additive, so they are computed for each slice. Filtering on a
    customer dimension keeps or drops all of a buyer's purchases, so only purchase dimensions require
    re-aggregating the per-customer totals.

    Args:
        sales: ``transactions``, ``revenue`` and ``campaign_revenue`` per customer and purchase dimension value.
        purchase_dims: Non-null columns that can vary across a customer's purchases.
        customer_dims: Non-null columns with one value per customer.
    """

    def build_grouping_sets(
        required: Sequence[str], optional: Sequence[str]
    ) -> list[list[str]]:
        return [
            [*required, *subset]
            for size in range(len(optional) + 1)
            for subset in combinations(optional, size)
        ]

    sums = [
        expr(f"sum({name}) AS {name}")
        for name in ("revenue", "transactions", "campaign_revenue")
    ]
    keys = ["customer_id", *customer_dims]
    customer_totals = sales.groupingSets(
        build_grouping_sets(keys, purchase_dims), *keys, *purchase_dims
    ).agg(*sums)
    counts = [
        expr("count(*) AS active_customers"),
        expr("count_if(transactions > 1) AS regulars"),
    ]
    base_totals = customer_totals.groupBy(*purchase_dims, *customer_dims).agg(
        *sums, *counts
    )
    cube = base_totals.groupingSets(
        build_grouping_sets(purchase_dims, customer_dims),
        *purchase_dims,
        *customer_dims,
    ).agg(
        *sums,
        expr("sum(active_customers) AS active_customers"),
        expr("sum(regulars) AS regulars"),
    )
    return cube.select(
        *purchase_dims,
        *customer_dims,
        "revenue",
        "transactions",
        "active_customers",
        safe_divide("revenue", "transactions").alias("avg_transaction_value"),
        "campaign_revenue",
        safe_divide("regulars", "active_customers").alias("repeat_rate"),
    )


def build_dashboard_cube(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Build the measure cube by income band, category and segment from ``aggregate_segmented_sales`` output."""
    enriched = sales.join(
        customers.select("customer_id", "income_band"), "customer_id", "left"
    )
    cube = build_measure_cube(
        enriched.fillna({"income_band": UNKNOWN}),
        ["category"],
        ["income_band", "rfm_segment"],
    )
    return cube.selectExpr("income_band", "* EXCEPT (income_band)")


def category_seasonality(
    purchases: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return monthly purchase counts per category, scaled so each category's mean equals the overall monthly mean."""
    counts = summarise_monthly(
        purchases, "transaction_date", "category", purchases="count(*)"
    )
    monthly = summarise(
        counts,
        "month",
        overall_transactions="sum(purchases)",
        per_category="map_from_entries(collect_list(struct(category, purchases)))",
    )
    category_months = (
        monthly.selectExpr("*", "avg(overall_transactions) OVER () AS overall_mean")
        .selectExpr(
            "*",
            f"explode(array({literal_list(settings.clean_categories)})) AS category",
        )
        .selectExpr(
            "*", "try_element_at(per_category, category) AS category_transactions"
        )
        .selectExpr(
            "*",
            "avg(category_transactions) OVER (PARTITION BY category) AS category_mean",
        )
    )
    return category_months.filter("category_mean IS NOT NULL").selectExpr(
        "category",
        "month",
        "overall_transactions",
        "category_transactions",
        "category_transactions * overall_mean / category_mean AS scaled_transactions",
    )
