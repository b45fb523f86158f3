"""Predict customer churn and offer redemption as of a cut-off date.

Each model is trained on the same target in earlier periods, whose labels are known by the cut-off. To prevent
leakage, activity from the cut-off onwards never feeds training or features; it is only reported for comparison.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spendlens.functions.literals import literal
from spendlens.models.learning import smoothed_log_odds, predict_probability
from spendlens.operators import funnel
from spendlens.operators.frames import summarise
from spendlens.operators.joins import lookup
from spendlens.settings import DEFAULTS, Settings
from spendlens.sources.scratch import materialize, materialize_all

# Use rates and fixed windows so that features are comparable however much history precedes the cut-off.
_CHURN_FEATURES = (
    "log1p(last_month)",
    "log1p(last_quarter)",
    "least(silent_days, 182)",
    "ln(purchases / (known_days + 30))",
    # Expected purchases during the inactive period, at the customer's historical purchase rate.
    "log1p(silent_days * purchases / (known_days - silent_days + 30))",
)

_PROPENSITY_FEATURES = (
    smoothed_log_odds("of_customer.clicks", "of_customer.impressions", 0.3, 5),
    smoothed_log_odds("of_customer.engaged", "of_customer.clicks", 0.5, 5),
    smoothed_log_odds("of_customer.redeemed", "of_customer.engaged", 0.5, 5),
    smoothed_log_odds("of_campaign.redeemed", "of_campaign.engaged", 0.5, 6),
    smoothed_log_odds("of_channel.redeemed", "of_channel.impressions", 0.1, 100),
    smoothed_log_odds("buying.under_campaign", "buying.purchases", 0.1, 10),
    "log1p(buying.last_quarter)",
)


def _shift_cutoff_back(cutoff: date, settings: Settings, periods: int = 1) -> date:
    """Shift ``cutoff`` back by ``periods`` forecast horizons, each spanning ``cutoff`` to ``settings.end`` inclusive."""
    return cutoff - periods * (settings.end - cutoff + timedelta(days=1))


def predict_churn_risk(
    purchases: DataFrame, cutoff: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ``risk`` of no further purchases, and the actual outcome, for everyone who bought before ``cutoff``."""

    def purchase_history_sql(as_of: date) -> str:
        age_days = f"if(transaction_date < {literal(as_of)}, datediff({literal(as_of)}, transaction_date), NULL)"
        return f"""struct(
            count({age_days}) AS purchases, min({age_days}) AS silent_days, max({age_days}) AS known_days,
            count_if({age_days} <= 30) AS last_month, count_if({age_days} <= 91) AS last_quarter
        )"""

    buyers = materialize(
        summarise(
            purchases,
            "customer_id",
            earlier=purchase_history_sql(_shift_cutoff_back(cutoff, settings)),
            latest=purchase_history_sql(cutoff),
            all_purchases="count(*)",
        )
    )
    training = buyers.selectExpr(
        "earlier.*", "int(latest.purchases = earlier.purchases) AS went_quiet"
    )
    scoring = buyers.selectExpr(
        "customer_id", "latest.*", "int(all_purchases = latest.purchases) AS went_quiet"
    )
    scored = predict_probability(
        training.filter("purchases > 0"),
        scoring.filter("purchases > 0"),
        _CHURN_FEATURES,
        "went_quiet",
        "risk",
    )
    return scored.select("customer_id", "risk", "went_quiet")


def predict_redemption_propensity(
    interactions: DataFrame,
    purchases: DataFrame,
    cutoff: date,
    settings: Settings = DEFAULTS,
    periods: int = 3,
) -> DataFrame:
    """Return the redemption probability and actual outcome of each offer on or after ``cutoff``.

    Features come from the funnel history of the offer's customer, campaign and channel, and from the customer's
    purchase history. Training covers several ``periods``, since a single one has too few campaigns.
    """
    period_starts = [
        literal(_shift_cutoff_back(cutoff, settings, offset))
        for offset in range(periods + 1)
    ]

    def funnel_history_sql(as_of: str) -> str:
        stages = (
            f"{agg} FILTER (WHERE interaction_date < {as_of}) AS {name}"
            for name, agg in funnel.STAGE_AGGREGATES.items()
        )
        return f"struct({', '.join(stages)})"

    def purchase_history_sql(as_of: str) -> str:
        return f"""struct(
            count_if(transaction_date < {as_of}) AS purchases,
            count_if(transaction_date < {as_of} AND campaign_id IS NOT NULL) AS under_campaign,
            count_if(datediff({as_of}, transaction_date) BETWEEN 1 AND 91) AS last_quarter
        )"""

    dated_interactions = materialize(
        interactions.filter("interaction_date IS NOT NULL")
    )
    funnel_aggs, purchase_aggs = (
        f"array({', '.join(map(build_sql, period_starts))})"
        for build_sql in (funnel_history_sql, purchase_history_sql)
    )
    histories = materialize_all(
        summarise(purchases, "customer_id", buying=purchase_aggs),
        summarise(dated_interactions, "customer_id", of_customer=funnel_aggs),
        summarise(dated_interactions, "campaign_id", of_campaign=funnel_aggs),
        summarise(dated_interactions, "channel", of_channel=funnel_aggs),
    )
    period_index = " + ".join(
        f"int(interaction_date < {start})" for start in period_starts
    )
    offers = dated_interactions.filter(
        f"interaction_date >= {period_starts[-1]}"
    ).selectExpr("*", f"{period_index} AS period")
    for history in histories:
        join_key, history_col = history.columns
        joined = lookup(
            offers,
            history,
            join_key,
            spread_by="interaction_id",
            sample_from=dated_interactions,
        )
        offers = joined.withColumn(history_col, expr(f"{history_col}[period]"))
    training = materialize(offers.filter("period > 0"))
    scoring = offers.filter("period = 0")
    scored = predict_probability(
        training, scoring, _PROPENSITY_FEATURES, "redeemed", "propensity"
    )
    return scored.select(
        "interaction_id", "customer_id", "campaign_id", "propensity", "redeemed"
    )
