"""Classifiers that extend manually assigned labels to all customers and campaigns."""

from pyspark.sql import DataFrame

from spendlens.models.learning import cross_fit_classifier, smoothed_log_odds
from spendlens.operators import funnel, segmentation
from spendlens.operators.frames import summarise
from spendlens.settings import DEFAULTS, Settings
from spendlens.sources.scratch import materialize

# Under a binomial funnel model, the log odds of a persona are linear in the counts. Square roots approximate that
# for typical customers without letting highly active outliers dominate the fit.
_PERSONA_FEATURES = (
    smoothed_log_odds("clicks", "impressions", 0.3, 4),
    smoothed_log_odds("engaged", "clicks", 0.5, 4),
    smoothed_log_odds("redeemed", "engaged", 0.5, 4),
    "sqrt(impressions - clicks)",
    "sqrt(clicks)",
    "sqrt(engaged)",
    "log1p(frequency)",
    "log1p(recency_days)",
    "frequency IS NULL",
)

_CAMPAIGN_FEATURES = (
    smoothed_log_odds("redeemed", "engaged", 0.5, 6),
    smoothed_log_odds("redeemed", "impressions", 0.1, 30),
    "ln((campaign_transactions + 5) / (impressions + 30))",
)


def predict_personas(
    customer_ids: DataFrame,
    purchases: DataFrame,
    interactions: DataFrame,
    labels: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each customer's labelled and predicted engagement persona, using funnel and purchase features."""
    features = (
        customer_ids.join(
            summarise(interactions, "customer_id", **funnel.STAGE_AGGREGATES),
            "customer_id",
            "left",
        )
        .join(
            segmentation.compute_rfm_measures(purchases, settings).drop("monetary"),
            "customer_id",
            "left",
        )
        .join(labels, "customer_id", "left")
    )
    predictions = cross_fit_classifier(
        materialize(features),
        "customer_id",
        "persona",
        _PERSONA_FEATURES,
        settings.seed,
    )
    return predictions.selectExpr(
        "customer_id", "persona", "predicted AS predicted_persona", "confidence"
    )


def predict_campaign_quality(
    performance: DataFrame, labels: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each campaign's labelled and predicted quality, using its redemption and transaction rates."""
    totals = performance.select(
        "campaign_id", *funnel.STAGE_AGGREGATES, "campaign_transactions"
    )
    features = materialize(totals.join(labels, "campaign_id", "left"))
    predictions = cross_fit_classifier(
        features, "campaign_id", "latent_quality", _CAMPAIGN_FEATURES, settings.seed
    )
    return predictions.selectExpr(
        "campaign_id", "latent_quality", "predicted AS predicted_quality", "confidence"
    )
