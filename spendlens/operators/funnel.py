"""Campaign funnel metrics: impression, click, engagement, redemption. Every rate is a ratio of sums."""

from pyspark.sql import DataFrame

from spendlens.functions.literals import literal
from spendlens.functions.numbers import rounded_ratio
from spendlens.operators.frames import summarise, summarise_monthly
from spendlens.settings import DEFAULTS, Settings

STAGE_AGGREGATES = {
    "impressions": "sum(impression)",
    "clicks": "sum(click)",
    "engaged": "sum(engaged)",
    "redeemed": "sum(redeemed)",
}

_RATES = {
    "ctr": ("clicks", "impressions"),
    "conversion_rate": ("redeemed", "clicks"),
    "redemption_rate": ("redeemed", "engaged"),
}
_CHANGE_COLUMNS = (
    "campaign_id",
    "month",
    "redemption_rate",
    "prev_rate",
    "rate_change",
)


def with_rates(totals: DataFrame, *rates: str) -> DataFrame:
    """Add any of ``ctr``, ``conversion_rate`` and ``redemption_rate`` to stage totals."""
    return totals.withColumns({rate: rounded_ratio(*_RATES[rate], 4) for rate in rates})


def by_campaign(interactions: DataFrame) -> DataFrame:
    """Compute stage totals and rates for each campaign with at least one interaction."""
    return with_rates(
        summarise(interactions, "campaign_id", **STAGE_AGGREGATES),
        "ctr",
        "redemption_rate",
    )


def by_channel(interactions: DataFrame) -> DataFrame:
    """Compute stage totals and rates by the actual delivery channel recorded on each interaction."""
    return with_rates(
        summarise(interactions, "channel", **STAGE_AGGREGATES), "ctr", "redemption_rate"
    ).drop("engaged")


def find_high_redemption_campaigns(
    interactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return campaigns that meet the minimum redemption rate with enough engagements for it to be reliable."""
    condition = f"engaged >= {settings.strong_min_engaged} AND redemption_rate >= {literal(settings.strong_min_rate)}"
    return (
        by_campaign(interactions)
        .filter(condition)
        .select("campaign_id", "engaged", "redeemed", "redemption_rate")
    )


def _compute_monthly_rate_changes(interactions: DataFrame) -> DataFrame:
    """Compute each campaign's change in redemption rate between successive months with engagement.

    ``gain`` has the exact sign of the change, unaffected by rounding.
    """
    monthly = summarise_monthly(
        interactions.filter("engaged = 1"),
        "interaction_date",
        "campaign_id",
        engaged="CAST(count(*) AS decimal(14,0))",
        redeemed="CAST(sum(redeemed) AS decimal(14,0))",
    )
    window = "OVER (PARTITION BY campaign_id ORDER BY month NULLS FIRST)"
    with_previous = monthly.selectExpr(
        "*",
        f"lag(engaged) {window} AS prev_engaged",
        f"lag(redeemed) {window} AS prev_redeemed",
    ).selectExpr("*", "redeemed * prev_engaged - prev_redeemed * engaged AS gain")
    return with_rates(with_previous, "redemption_rate").withColumns(
        {
            "prev_rate": rounded_ratio("prev_redeemed", "prev_engaged", 4),
            "rate_change": rounded_ratio("gain", "engaged * prev_engaged", 4),
        }
    )


def find_lowest_rate_changes(interactions: DataFrame, limit: int = 15) -> DataFrame:
    """Return the first ``limit`` campaign months in ascending order of redemption rate change.

    A campaign's first month has a null change and sorts first. Use ``find_rate_declines`` for actual declines.
    """
    changes = _compute_monthly_rate_changes(interactions).select(*_CHANGE_COLUMNS)
    return changes.orderBy("rate_change", "campaign_id", "month").limit(limit)


def find_rate_declines(interactions: DataFrame) -> DataFrame:
    """Return every month in which a campaign's redemption rate fell below that of its previous active month."""
    dated_interactions = interactions.filter("interaction_date IS NOT NULL")
    return (
        _compute_monthly_rate_changes(dated_interactions)
        .filter("gain < 0")
        .select(*_CHANGE_COLUMNS)
    )
