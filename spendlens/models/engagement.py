"""Estimate customer engagement and campaign quality from funnel behaviour alone."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from spendlens.functions.literals import literal
from spendlens.operators.frames import summarise
from spendlens.operators.joins import prepare_lookups
from spendlens.sources.scratch import checkpoint, materialize

# Maps each funnel step to its (trial, success) indicator expressions.
_FUNNEL_STEPS = {
    "click": ("impression", "click"),
    "engage": ("click", "click * engaged"),
    "redeem": ("engaged", "redeemed"),
}
_CHECKPOINT_INTERVAL = 2


@dataclass(frozen=True)
class Persona:
    """A mixture component: its share of customers and its success rate at each funnel step."""

    name: str
    weight: float
    rates: Sequence[float]

    @property
    def membership(self) -> str:
        """Name of the column holding a customer's membership probability for this persona."""
        return f"p_{self.name.lower()}"

    def log_likelihood(self) -> str:
        """Build SQL for the log weight plus the log-likelihood of a customer's successes and failures."""
        terms = [literal(math.log(self.weight) if self.weight else -math.inf)]
        for step, rate in zip(_FUNNEL_STEPS, self.rates, strict=True):
            terms.append(f"{step}_wins * {literal(math.log(rate))}")
            terms.append(
                f"({step}_trials - {step}_wins) * {literal(math.log1p(-rate))}"
            )
        return " + ".join(terms)


# Initial EM parameters: each persona's mixture weight and its click, engagement and redemption rates.
INITIAL_PERSONAS = (
    Persona("Engaged", 0.25, (0.55, 0.70, 0.55)),
    Persona("Normal", 0.55, (0.30, 0.45, 0.35)),
    Persona("Dormant", 0.20, (0.08, 0.20, 0.15)),
)


def fit_persona_mixture(
    interactions: DataFrame,
    personas: Sequence[Persona] = INITIAL_PERSONAS,
    iterations: int = 20,
) -> DataFrame:
    """Estimate each customer's persona probabilities and most likely persona by expectation maximisation (EM)."""
    count_aggs = {}
    for step, (trial, success) in _FUNNEL_STEPS.items():
        count_aggs |= {
            f"{step}_trials": f"sum({trial})",
            f"{step}_wins": f"sum({success})",
        }
    customers = materialize(summarise(interactions, "customer_id", **count_aggs))
    # Customers with identical counts get identical probabilities, so iterate over the few distinct count patterns.
    count_patterns = checkpoint(summarise(customers, *count_aggs, customers="count(*)"))
    if not count_patterns.isEmpty():
        for _ in range(iterations):
            personas = _run_em_step(count_patterns, personas)

    membership_cols = [persona.membership for persona in personas]
    persona_cases = " ".join(
        f"WHEN {persona.membership} THEN {literal(persona.name)}"
        for persona in personas
    )
    top_persona = f"CASE array_max(array({', '.join(membership_cols)})) {persona_cases} END AS persona"
    return _with_membership_probabilities(customers, personas).selectExpr(
        "customer_id", *membership_cols, top_persona
    )


def _with_membership_probabilities(
    counts: DataFrame, personas: Sequence[Persona]
) -> DataFrame:
    """Add membership probabilities, subtracting the maximum log-likelihood to avoid underflow on large counts."""
    membership_cols = [persona.membership for persona in personas]
    max_log_likelihood = (
        f"array_max(array({', '.join(f'log_{name}' for name in membership_cols)}))"
    )
    total = " + ".join(f"odds_{name}" for name in membership_cols)
    return counts.selectExpr(
        "*",
        *(
            f"{persona.log_likelihood()} AS log_{persona.membership}"
            for persona in personas
        ),
        *(
            f"exp(log_{name} - {max_log_likelihood}) AS odds_{name}"
            for name in membership_cols
        ),
        *(f"odds_{name} / ({total}) AS {name}" for name in membership_cols),
    )


def _run_em_step(
    count_patterns: DataFrame, personas: Sequence[Persona]
) -> list[Persona]:
    """Run one EM iteration and return ``personas`` with updated weights and smoothed rates."""

    def estimates_sql(weight: str) -> str:
        rates = (
            f"(sum({weight} * {step}_wins) + 1) / (sum({weight} * {step}_trials) + 2)"
            for step in _FUNNEL_STEPS
        )
        return f"array(sum({weight}) / sum(customers), {', '.join(rates)})"

    aggregates = {
        persona.membership: estimates_sql(f"customers * {persona.membership}")
        for persona in personas
    }
    fitted = summarise(
        _with_membership_probabilities(count_patterns, personas), **aggregates
    ).first()
    return [
        replace(persona, weight=params[0], rates=params[1:])
        for persona, params in zip(personas, fitted, strict=True)
    ]


def estimate_audience_adjusted_redemption(
    interactions: DataFrame, iterations: int = 10, prior: float = 5
) -> DataFrame:
    """Estimate each campaign's ``quality_factor``: the ratio of actual to expected redemptions for its audience.

    Redemption probability is modelled as the overall rate times a campaign factor and a customer factor.
    The two sets of factors are fitted alternately, each shrunk towards 1 by a pseudo-count of ``prior`` redemptions.
    """
    totals = {"engaged": "sum(engaged)", "redeemed": "sum(redeemed)"}
    engagements = materialize(
        summarise(
            interactions.filter("engaged = 1"), "campaign_id", "customer_id", **totals
        )
    )
    overall_rate = (
        summarise(engagements, rate="coalesce(sum(redeemed) / sum(engaged), 0)")
        .first()
        .rate
    )

    def fit_factors(df: DataFrame, key: str) -> DataFrame:
        expected = f"{literal(overall_rate)} * sum(engaged * factor)"
        return summarise(
            df, key, factor=f"(sum(redeemed) + {prior}) / ({prior} + {expected})"
        )

    initial_factors = engagements.selectExpr("*", "1D AS factor")
    campaign_factors = fit_factors(initial_factors, "campaign_id")
    campaign_lookup = prepare_lookups(
        engagements, campaign_factors, "campaign_id", spread_by="customer_id"
    )
    customer_lookup = prepare_lookups(
        engagements,
        fit_factors(initial_factors, "customer_id"),
        "customer_id",
        spread_by="campaign_id",
    )
    for iteration in range(1, iterations):
        customer_factors = fit_factors(
            campaign_lookup.join(campaign_factors), "customer_id"
        )
        campaign_factors = fit_factors(
            customer_lookup.join(customer_factors), "campaign_id"
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            campaign_factors = checkpoint(campaign_factors)
    return (
        summarise(engagements, "campaign_id", **totals)
        .join(campaign_factors, "campaign_id")
        .selectExpr(
            "campaign_id",
            "engaged",
            "redeemed",
            "redeemed / engaged AS raw_rate",
            "factor AS quality_factor",
        )
    )
