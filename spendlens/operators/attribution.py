"""Attribute purchases to campaigns, and compute expected discounts and spend lift.

Campaigns overlap, so joining purchases to campaigns on a date range would multiply rows. These jobs join
to a calendar table instead, which has at most one row per category and day of the reporting window.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from spendlens.functions.literals import literal, literal_list
from spendlens.functions.numbers import safe_divide, to_cents
from spendlens.operators.frames import first_per_group, union_by_name, summarise
from spendlens.operators.joins import lookup
from spendlens.settings import DEFAULTS, Settings
from spendlens.sources.scratch import materialize_all

# The redemption and purchase columns required for matching.
REDEMPTION_COLUMNS = (
    "interaction_id",
    "customer_id",
    "campaign_id",
    "interaction_date",
)
MATCH_COLUMNS = (
    "transaction_id",
    "customer_id",
    "campaign_id",
    "transaction_date",
    "transaction_amount",
)


def get_campaign_periods(campaigns: DataFrame) -> DataFrame:
    """Return the id, ``category`` and dates of campaigns that have a category and last at least a day."""
    valid = campaigns.filter("campaign_category IS NOT NULL AND start_date <= end_date")
    return valid.selectExpr(
        "campaign_id", "campaign_category AS category", "start_date", "end_date"
    )


def _explode_active_days(periods: DataFrame, settings: Settings) -> DataFrame:
    """Explode each campaign period into one row per ``transaction_date`` on which a purchase could match it."""
    start = f"greatest(start_date, {literal(settings.start)})"
    end = f"least(end_date, {literal(settings.end)})"
    eligible = periods.filter(
        f"{start} <= {end} AND category IN ({literal_list(settings.clean_categories)})"
    )
    return eligible.selectExpr(
        "*", f"explode(sequence({start}, {end})) AS transaction_date"
    )


def attribute_purchases(
    purchases: DataFrame, campaigns: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each purchase without a campaign the lowest campaign id active for its category and date."""
    periods = summarise(
        get_campaign_periods(campaigns),
        "category",
        "start_date",
        "end_date",
        live="min(campaign_id)",
    )
    calendar = summarise(
        _explode_active_days(periods, settings),
        "category",
        "transaction_date",
        live="min(live)",
    )
    return purchases.join(
        broadcast(calendar), ["category", "transaction_date"], "left"
    ).selectExpr(
        "transaction_id",
        "coalesce(campaign_id, live) AS campaign_id",
        """CASE
            WHEN campaign_id IS NOT NULL THEN 'existing' WHEN live IS NOT NULL THEN 'attributed' ELSE 'none'
        END AS attribution""",
    )


def compute_expected_discounts(purchases: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return each purchase's expected discount under its campaign's terms, alongside the recorded discount.

    Any type other than ``Percentage`` is a fixed amount, which is not capped at the transaction amount.
    """
    terms = campaigns.select("campaign_id", "discount_type", "discount_value")
    campaign_purchases = purchases.filter("campaign_id IS NOT NULL")
    with_terms = lookup(
        campaign_purchases, terms, "campaign_id", "inner", spread_by="transaction_id"
    )
    discount = to_cents(
        "if(discount_type = 'Percentage', transaction_amount * discount_value * 0.01, discount_value)"
    )
    return with_terms.withColumn("due_discount", discount).selectExpr(
        "transaction_id",
        "campaign_id",
        "due_discount",
        "discount_amount AS recorded_discount",
    )


def compute_lift(
    campaigns: DataFrame,
    customer_ids: DataFrame,
    purchases: DataFrame,
    interactions: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare the mean category spend of exposed customers and all other customers during each campaign.

    The control group is never materialised: its spend is the calendar total minus the exposed group's spend.
    """
    periods = get_campaign_periods(campaigns)
    # Pre-aggregate to at most one row per customer, category and day, regardless of purchase volume.
    daily = summarise(
        purchases,
        "customer_id",
        "category",
        "transaction_date",
        spend="sum(transaction_amount)",
    )
    impressions = (
        interactions.filter("impression = 1")
        .select("campaign_id", "customer_id")
        .distinct()
    )
    exposures = lookup(
        impressions, periods, "campaign_id", "inner", spread_by="customer_id"
    )
    daily, exposures = materialize_all(
        daily.join(customer_ids, "customer_id", "left_semi"), exposures
    )

    calendar = summarise(daily, "category", "transaction_date", spend="sum(spend)")
    total_spend = periods.join(broadcast(calendar), "category")
    exposed_spend = lookup(
        exposures, daily, ["customer_id", "category"], "inner", spread_by="campaign_id"
    )
    in_period = "transaction_date BETWEEN start_date AND end_date"
    parts = [
        periods.select("campaign_id"),
        exposures.select("campaign_id", "customer_id"),
        total_spend.filter(in_period).selectExpr(
            "campaign_id", "spend AS by_everybody"
        ),
        exposed_spend.filter(in_period).selectExpr(
            "campaign_id", "spend AS by_exposed"
        ),
    ]
    groups = summarise(
        union_by_name(parts),
        "campaign_id",
        exposed_customers="count(customer_id)",
        control_customers=f"{customer_ids.count()} - count(customer_id)",
        exposed_spend="coalesce(sum(by_exposed), 0)",
        control_spend="coalesce(sum(by_everybody), 0) - coalesce(sum(by_exposed), 0)",
    )
    means = {
        f"{group}_mean": safe_divide(f"{group}_spend", f"{group}_customers")
        for group in ("exposed", "control")
    }
    with_lift = groups.withColumns(means).withColumn(
        "lift", safe_divide("exposed_mean", "control_mean")
    )
    return with_lift.drop("exposed_spend", "control_spend")


def match_redemptions(
    redemptions: DataFrame, purchases: DataFrame, within_days: int = 7
) -> DataFrame:
    """Match each redemption to the customer's earliest purchase under that campaign, up to ``within_days`` later.

    Ties go to the lower transaction id, and unmatched redemptions get nulls. Purchases are deduplicated
    per day before the join, which avoids a row explosion for customers with many redemptions and purchases.
    """
    join_keys = ["customer_id", "campaign_id"]
    daily = first_per_group(
        purchases, [*join_keys, "transaction_date"], "transaction_id"
    )
    # At most one entry per day of the reporting window.
    sales = summarise(
        daily,
        *join_keys,
        sales="collect_list(struct(transaction_date, transaction_id, transaction_amount))",
    )
    in_window = (
        f"datediff(sale.transaction_date, interaction_date) BETWEEN 0 AND {within_days}"
    )
    return (
        lookup(redemptions, sales, join_keys, spread_by="interaction_id")
        .selectExpr("*", f"array_min(filter(sales, sale -> {in_window})) AS best")
        .selectExpr(
            *REDEMPTION_COLUMNS,
            "best.transaction_id",
            "best.transaction_amount",
            "datediff(best.transaction_date, interaction_date) AS days_to_purchase",
        )
    )
