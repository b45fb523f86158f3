"""Analysis of randomised holdout trials: lift, statistical significance and incremental ROI.

Customers are randomly assigned to the offer or control arm, so the difference in mean spend between the arms
estimates the treatment effect. Customers without purchases are included with zero spend.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spendlens.functions.literals import literal
from spendlens.functions.numbers import to_cents
from spendlens.operators.frames import summarise
from spendlens.operators.joins import lookup
from spendlens.settings import DEFAULTS, Settings
from spendlens.sources.scratch import materialize

_OFFER = "arm = 'Offer'"
_CONTROL = "arm = 'Control'"


def filter_valid_assignments(
    assignments: DataFrame, customer_ids: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Return assignments that have a start date, a valid arm, and a known customer and campaign."""
    candidates = assignments.filter(
        f"start_date IS NOT NULL AND ({_OFFER} OR {_CONTROL})"
    )
    skew_options = {"spread_by": "assignment_id", "sample_from": candidates}
    matched = lookup(
        candidates,
        campaigns.select("campaign_id"),
        "campaign_id",
        "left_semi",
        **skew_options,
    )
    return lookup(matched, customer_ids, "customer_id", "left_semi", **skew_options)


def aggregate_daily_spend(purchases: DataFrame) -> DataFrame:
    """Sum ``spend`` and ``discount`` per customer and epoch ``day``, excluding duplicates and invalid amounts."""
    amount_columns = {
        name: to_cents(f"if({name} >= 0, {name}, NULL)")
        for name in ("amount", "discount_amount")
    }
    valid = (
        purchases.withColumns(amount_columns)
        .dropna(subset=["customer_id", "purchase_date", "amount"])
        .distinct()
    )
    epoch_day_sql = "bigint(unix_date(purchase_date)) AS day"
    return summarise(
        valid,
        "customer_id",
        epoch_day_sql,
        spend="sum(amount)",
        discount="sum(discount_amount)",
    )


def with_outcomes(
    assignments: DataFrame, daily_spend: DataFrame, days: int
) -> DataFrame:
    """Add the customer's total ``spend`` and ``discount`` over the first ``days`` days of each assignment.

    Each distinct trial window is aggregated once. The range join uses bins of ``days`` days, so a window overlaps
    at most two bins and the rows per join key stay bounded, however many assignments or purchases a customer has.
    """
    participants = materialize(
        assignments.selectExpr(
            "* EXCEPT (start_date)", "bigint(unix_date(start_date)) AS start"
        )
    )
    bins_sql = f"explode(sequence(floor(start / {days}), floor((start + {days - 1}) / {days}))) AS period"
    windows = (
        participants.select("customer_id", "start").distinct().selectExpr("*", bins_sql)
    )
    candidates = windows.join(
        daily_spend.selectExpr("*", f"floor(day / {days}) AS period").hint("merge"),
        ["customer_id", "period"],
    )
    in_window = candidates.filter(f"day - start BETWEEN 0 AND {days - 1}")
    totals = materialize(
        summarise(
            in_window,
            "customer_id",
            "start",
            spend="sum(spend)",
            discount="sum(discount)",
        )
    )
    joined = lookup(
        participants, totals, ["customer_id", "start"], spread_by="assignment_id"
    )
    return joined.withColumns(
        {name: expr(f"coalesce({name}, 0)") for name in ("spend", "discount")}
    )


def summarise_trial_results(
    outcomes: DataFrame, settings: Settings = DEFAULTS, z_score: float = 1.96
) -> DataFrame:
    """Compute the ``lift`` in mean spend, its standard error and the ROI on discounts for each campaign.

    A lift is ``significant`` beyond ``z_score`` standard errors. A metric is null if an arm is too small to compute it.
    """
    arm_stats = summarise(
        outcomes,
        "campaign_id",
        offered=f"count_if({_OFFER})",
        held_out=f"count_if({_CONTROL})",
        offer_spend=f"sum(spend) FILTER (WHERE {_OFFER})",
        control_spend=f"sum(spend) FILTER (WHERE {_CONTROL})",
        offer_variance=f"var_samp(spend) FILTER (WHERE {_OFFER})",
        control_variance=f"var_samp(spend) FILTER (WHERE {_CONTROL})",
        discount_cost=f"double(coalesce(sum(discount) FILTER (WHERE {_OFFER}), 0))",
    )
    # Subtract using exact decimal arithmetic, so that equal means give a lift of exactly zero.
    effects = arm_stats.selectExpr(
        "campaign_id",
        "offered",
        "held_out",
        "try_divide(double(offer_spend * held_out - control_spend * offered), double(offered) * held_out) AS lift",
        "sqrt(try_divide(offer_variance, offered) + try_divide(control_variance, held_out)) AS std_error",
        "lift * offered AS extra_revenue",
        "discount_cost",
    )
    incremental_profit_sql = (
        f"{literal(settings.margin_rate)} * extra_revenue - discount_cost"
    )
    return effects.selectExpr(
        "*",
        f"try_divide({incremental_profit_sql}, discount_cost) AS incremental_roi",
        f"abs(lift) > {literal(z_score)} * std_error AS significant",
    )
