"""Estimate the incremental spend caused by an offer, per customer.

An offer is assumed to affect its campaign's category in the week it is shown and the following week. The
counterfactual is the customer's own spend in that category in all other weeks, scaled by the weekly
seasonality among unexposed customers. This difference-in-differences approach removes both seasonality
and the selection bias from targeting high spenders. Individual estimates are noisy, so they are shrunk
towards a regression prediction for similar customers, which also covers those who never saw an offer.

Offers are not randomly assigned. The estimate is causal only to the extent that offer timing is
independent of a customer's planned spending.
"""

import math

from pyspark.sql import DataFrame

from spendlens.functions.literals import literal, literal_list
from spendlens.models.learning import smoothed_log_odds, predict_expected_value
from spendlens.operators import funnel
from spendlens.operators.frames import union_by_name, summarise
from spendlens.operators.joins import lookup
from spendlens.operators.sizing import estimate_task_count
from spendlens.settings import DEFAULTS, Settings
from spendlens.sources.scratch import checkpoint, materialize

# The income bands from lowest to highest.
INCOME_BANDS = ("Low", "Lower-Mid", "Mid", "Upper-Mid", "High")

_WEEKS_PER_WORD = 64

# Past spend is excluded to avoid leakage: it is part of the target, so the model would fit the target's noise.
_FEATURES = (
    smoothed_log_odds("clicks", "impressions", 0.3, 5),
    smoothed_log_odds("engaged", "clicks", 0.5, 5),
    *(f"income_band = {literal(band)}" for band in INCOME_BANDS),
)


def observed_uplift(panel: DataFrame, num_weeks: int, iterations: int = 3) -> DataFrame:
    """Estimate each customer's ``observed_uplift`` per offer and its ``evidence`` weight.

    ``panel`` is the output of ``build_weekly_panel`` and spans ``num_weeks`` weeks. Baseline spend is modelled
    as the customer's level in the category times the category's seasonal factor. The two are fitted alternately,
    on unexposed weeks only. Fewer unexposed weeks make the baseline less reliable, so each offer is weighted by
    the share of such weeks. With none, uplift cannot be estimated.
    """
    spend_by_exposure = materialize(_aggregate_spend_by_exposure(panel, num_weeks))
    # One row per category and week of the window.
    calendar = checkpoint(
        summarise(panel.filter("NOT exposed"), "category", "week", spend="sum(spend)")
    )
    fitted = _with_baseline_levels(
        spend_by_exposure, calendar.selectExpr("category", "week", "spend AS season")
    )
    for _ in range(iterations):
        fitted = _with_baseline_levels(
            spend_by_exposure, _estimate_seasonality(fitted, calendar)
        )
    incremental_spend = "exposed_spend - level * exposed_season"
    return summarise(
        fitted.filter("offers > 0").selectExpr(
            "*", f"1 - size(exposed_weeks) / {num_weeks} AS unexposed"
        ),
        "customer_id",
        evidence="sum(unexposed * offers)",
        observed_uplift=f"try_divide(sum(unexposed * ({incremental_spend})), sum(unexposed * offers))",
    )


def _aggregate_spend_by_exposure(panel: DataFrame, num_weeks: int) -> DataFrame:
    """Aggregate ``offers``, ``exposed_weeks``, and exposed and unexposed spend per customer and category."""
    # Collecting lists makes Spark sort all rows. Encode the weeks as bitmaps instead to allow hash aggregation.
    week_bit = f"shiftleft(1L, int(week % {_WEEKS_PER_WORD}))"
    bitmaps = {
        f"weeks_{word}": f"bit_or(if(exposed AND week div {_WEEKS_PER_WORD} = {word}, {week_bit}, 0L))"
        for word in range(num_weeks // _WEEKS_PER_WORD + 1)
    }
    totals = {
        "offers": "sum(offers)",
        "exposed_spend": "sum(if(exposed, spend, 0))",
        "other_spend": "sum(if(exposed, 0, spend))",
    }

    def decode_bitmap(word: int, name: str) -> str:
        first_week = word * _WEEKS_PER_WORD
        word_weeks = range(first_week, min(num_weeks + 1, first_week + _WEEKS_PER_WORD))
        week_exprs = ", ".join(
            f"if(getbit({name}, {week - first_week}) = 1, {week}L, -1L)"
            for week in word_weeks
        )
        return f"if({name} = 0, array(), array_remove(array({week_exprs}), -1L))"

    exposed_weeks = f"concat({', '.join(decode_bitmap(word, name) for word, name in enumerate(bitmaps))}) AS exposed_weeks"
    # Each group has at most one row per week, scattered across the input, so map-side aggregation would not help.
    repartitioned = panel.repartition(
        estimate_task_count(panel), "customer_id", "category"
    )
    aggregated = summarise(
        repartitioned, "customer_id", "category", **totals, **bitmaps
    )
    return aggregated.selectExpr("customer_id", "category", *totals, exposed_weeks)


def _week_count(settings: Settings) -> int:
    return (settings.end - settings.start).days // 7 + 1


def _with_baseline_levels(
    spend_by_exposure: DataFrame, seasonality: DataFrame
) -> DataFrame:
    """Add seasonal factor sums over exposed weeks and all weeks, and the ``level`` fitted on unexposed weeks."""
    # The calendar bounds the number of seasonal factors, so inline them as literals; a join would copy them to every row.
    factors_by_category = {}
    for category, week, factor in seasonality.filter("category IS NOT NULL").collect():
        factors_by_category.setdefault(category, {})[week] = float(factor)
    weeks = [week for factors in factors_by_category.values() for week in factors] or [
        0
    ]
    calendar = range(min(weeks), max(weeks) + 1)
    flat_factors = literal_list(
        factors.get(week, 0.0)
        for factors in [{}, *factors_by_category.values()]
        for week in calendar
    )
    factor_sums = literal_list(
        [
            0.0,
            *(math.fsum(factors.values()) for factors in factors_by_category.values()),
        ]
    )
    in_calendar = f"week BETWEEN {calendar[0]} AND {calendar[-1]}"
    factor = f"if({in_calendar}, get(array({flat_factors}), int(category_no * {len(calendar)} + week - {calendar[0]})), 0)"
    exposed_sum = f"aggregate(exposed_weeks, 0D, (total, week) -> total + {factor})"
    category_index = f"coalesce(array_position(CAST(array({literal_list(factors_by_category)}) AS array<string>), category), 0)"
    return spend_by_exposure.selectExpr(
        "*", f"int({category_index}) AS category_no"
    ).selectExpr(
        *spend_by_exposure.columns,
        f"if(category_no > 0, get(array({factor_sums}), category_no), NULL) AS all_seasons",
        f"{exposed_sum} AS exposed_season",
        "coalesce(try_divide(other_spend, all_seasons - exposed_season), 0) AS level",
    )


def _estimate_seasonality(fitted: DataFrame, calendar: DataFrame) -> DataFrame:
    """Estimate weekly seasonal factors as unexposed spend divided by the summed levels of unexposed customers."""
    # The null week is a sentinel that accumulates the levels of all customers.
    weeks = fitted.selectExpr(
        "category", "level", "explode(array_append(exposed_weeks, NULL)) AS week"
    )
    levels = summarise(
        union_by_name([weeks, calendar]),
        "category",
        "week",
        level="sum(level)",
        spend="sum(spend)",
    )
    total_level = "max(if(week IS NULL, level, NULL)) OVER (PARTITION BY category)"
    seasonality = levels.selectExpr(
        "category",
        "week",
        f"try_divide(spend, {total_level} - coalesce(level, 0)) AS season",
    )
    return seasonality.filter("season IS NOT NULL")


def build_weekly_panel(
    campaigns: DataFrame,
    purchases: DataFrame,
    interactions: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return ``spend``, new ``offers`` and ``exposed`` for each customer, category and week with spend or exposure."""
    start = literal(settings.start)
    end = literal(settings.end)
    categories = campaigns.selectExpr("campaign_id", "campaign_category AS category")
    impressions = lookup(
        interactions.filter(
            f"impression = 1 AND interaction_date BETWEEN {start} AND {end}"
        ),
        categories.filter(f"category IN ({literal_list(settings.categories)})"),
        "campaign_id",
        "inner",
        spread_by="interaction_id",
    )
    keys = ("customer_id", "category")
    offer_week, purchase_week = (
        f"datediff({day}, {start}) div 7"
        for day in ("interaction_date", "transaction_date")
    )
    exposures = impressions.selectExpr(
        *keys, f"stack(2, {offer_week}, 1, {offer_week} + 1, 0) AS (week, offers)"
    )
    spending = purchases.selectExpr(
        *keys, f"{purchase_week} AS week", "double(transaction_amount) AS spend"
    )
    return summarise(
        union_by_name([exposures.filter(f"week < {_week_count(settings)}"), spending]),
        *keys,
        "week",
        spend="coalesce(sum(spend), 0)",
        offers="coalesce(sum(offers), 0)",
        exposed="count(offers) > 0",
    )


def predict_customer_uplift(
    customers: DataFrame,
    campaigns: DataFrame,
    purchases: DataFrame,
    interactions: DataFrame,
    settings: Settings = DEFAULTS,
    prior_offers: int = 50,
) -> DataFrame:
    """Predict each customer's ``uplift`` per offer and its margin, the upper bound on a profitable discount.

    ``offers`` counts all of a customer's impressions. ``observed_uplift`` and ``expected_uplift`` are
    weighted equally when the customer's evidence equals ``prior_offers``.
    """
    panel = materialize(
        build_weekly_panel(campaigns, purchases, interactions, settings)
    )
    features = materialize(
        customers.select("customer_id", "income_band")
        .join(
            summarise(interactions, "customer_id", **funnel.STAGE_AGGREGATES),
            "customer_id",
            "left",
        )
        .join(observed_uplift(panel, _week_count(settings)), "customer_id", "left")
        .fillna({"evidence": 0, "impressions": 0})
    )
    training = features.filter("evidence > 0")
    predictions = predict_expected_value(
        training, features, _FEATURES, "observed_uplift", "evidence", "expected_uplift"
    )
    observed_weight = f"evidence / (evidence + {prior_offers})"
    return predictions.selectExpr(
        "customer_id",
        "impressions AS offers",
        "observed_uplift",
        "expected_uplift",
        f"expected_uplift + {observed_weight} * coalesce(observed_uplift - expected_uplift, 0) AS uplift",
    ).selectExpr("*", f"uplift * {literal(settings.margin_rate)} AS extra_margin")
