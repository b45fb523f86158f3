"""Customer segmentation by recency, frequency and monetary value (RFM) quartiles.

With n buyers sorted ascending by a measure and then by ID, the buyer at position k is in quartile
``max(1, ceil(4 (k - 1) / (n - 1)))``. This differs from ``ntile(4)``: six buyers get 1, 1, 2, 3, 4, 4.
To avoid a global ranking, the last buyer in each of the first three quartiles is selected as a boundary,
and all other buyers are compared against those boundaries.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from spendlens.functions.dates import format_month
from spendlens.functions.literals import literal, literal_list
from spendlens.functions.numbers import safe_divide, rounded_ratio
from spendlens.operators.frames import union_by_name, summarise
from spendlens.operators.ranking import compute_order_statistics
from spendlens.settings import DEFAULTS, Settings
from spendlens.sources.scratch import materialize

UNSEGMENTED = "Unsegmented"

MEASURES = ("recency_days", "frequency", "monetary")
COLUMNS = ("customer_id", *MEASURES, "r_score", "f_score", "m_score", "rfm_segment")
SCHEMA = (
    "customer_id string, recency_days int, frequency bigint, monetary decimal(28,2), "
    "r_score int, f_score int, m_score int, rfm_segment string"
)

# Aggregates for summarising a buyer's purchase history, and for merging partial summaries of the same buyer.
HISTORY_AGGREGATES = {
    "last_txn": "max(transaction_date)",
    "frequency": "count(*)",
    "monetary": "sum(transaction_amount)",
}
HISTORY_MERGE_AGGREGATES = {
    "last_txn": "max(last_txn)",
    "frequency": "sum(frequency)",
    "monetary": "CAST(sum(monetary) AS decimal(28,2))",
}

_QUARTILE_CUTS = range(3)
# Approximate boundaries have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def aggregate_buyer_history(purchases: DataFrame) -> DataFrame:
    """Compute ``last_txn``, ``frequency`` and ``monetary`` for each buyer."""
    return summarise(purchases, "customer_id", **HISTORY_AGGREGATES)


def with_recency(buyers: DataFrame, as_of: date) -> DataFrame:
    """Add ``recency_days``, the number of days from ``last_txn`` to ``as_of``."""
    return buyers.selectExpr(
        "*", f"datediff({literal(as_of)}, last_txn) AS recency_days"
    )


def compute_rfm_measures(
    purchases: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each buyer's RFM measures, with recency as of the end of the reporting window."""
    return with_recency(aggregate_buyer_history(purchases), settings.end)


def segment_name() -> Column:
    """Return an expression that maps ``r_score``, ``f_score`` and ``m_score`` to a segment name."""
    return expr("""CASE
            WHEN r_score = 1 AND (f_score >= 3 OR m_score >= 3) THEN 'At Risk'
            WHEN f_score >= 3 AND m_score >= 3 THEN 'High Value'
            WHEN f_score <= 2 AND m_score <= 2 THEN 'Low Engagement'
            ELSE 'Regular'
        END""")


def _quartile_end_positions(buyers: int) -> list[int]:
    """Return the last 1-based position in each of the first three quartiles, given the buyer count."""
    return [(quartile + 1) * (buyers - 1) // 4 + 1 for quartile in _QUARTILE_CUTS]


def _compute_quartile_boundaries(
    buyers: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the upper boundaries (``value``, ``customer_id``) of the first three quartiles per group and ``measure``."""
    # Doubles sort much faster than wide decimals, so decimals only break ties caused by precision loss.
    stack_args = "0, double(recency_days), NULL, 1, double(frequency), NULL, 2, double(monetary), monetary"
    unpivoted = buyers.selectExpr(
        *by, "customer_id", f"stack(3, {stack_args}) AS (measure, rough, exact)"
    )
    boundaries = compute_order_statistics(
        unpivoted,
        ["rough", "exact", "customer_id"],
        _quartile_end_positions,
        by=[*by, "measure"],
    )
    return boundaries.selectExpr(
        *by, "measure", "slot", "coalesce(exact, bigint(rough)) AS value", "customer_id"
    )


def _with_scores(
    buyers: DataFrame, boundary_predicates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add RFM scores and segment, given per-measure SQL predicates that test whether a buyer exceeds each boundary."""

    def build_quartile_sql(measure: str) -> str:
        return " + ".join(
            ["1", *(f"int({predicate})" for predicate in boundary_predicates[measure])]
        )

    recency, frequency, monetary = map(build_quartile_sql, MEASURES)
    scored = buyers.selectExpr(
        "*",
        f"5 - ({recency}) AS r_score",
        f"{frequency} AS f_score",
        f"{monetary} AS m_score",
    )
    return scored.withColumn("rfm_segment", segment_name())


def score(buyers: DataFrame) -> DataFrame:
    """Add exact RFM scores and the segment. ``buyers`` is scanned three times, so materialize it first."""
    boundary_predicates = {name: [] for name in MEASURES}
    for boundary in _compute_quartile_boundaries(buyers).collect():
        name, value, customer_id = (
            MEASURES[boundary.measure],
            literal(boundary.value),
            literal(boundary.customer_id),
        )
        boundary_predicates[name].append(
            f"{name} > {value} OR ({name} = {value} AND customer_id > {customer_id})"
        )
    return _with_scores(buyers, boundary_predicates)


def segments(purchases: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the RFM measures, scores and segment for each buyer."""
    return score(materialize(compute_rfm_measures(purchases, settings))).select(
        *COLUMNS
    )


def compute_approximate_segments(
    purchases: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Like ``segments``, but use approximate quartiles to avoid a sort. Tied values get the same score."""
    buyers = materialize(compute_rfm_measures(purchases, settings))
    buyer_count = buyers.count()
    boundary_predicates = {name: [] for name in MEASURES}
    if buyer_count:
        probabilities = literal_list(
            (position - 0.5) / buyer_count
            for position in _quartile_end_positions(buyer_count)
        )
        aggregates = {
            name: f"percentile_approx(double({name}), array({probabilities}), {_QUANTILE_ACCURACY})"
            for name in MEASURES
        }
        boundaries = summarise(buyers, **aggregates).first()
        boundary_predicates = {
            name: [f"double({name}) > {literal(value)}" for value in boundaries[name]]
            for name in MEASURES
        }
    return _with_scores(buyers, boundary_predicates).select(*COLUMNS)


def compute_month_end_segments(
    purchases: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each buyer's segment at every ``month_end`` since their first purchase, recomputing quartiles monthly."""
    monthly_activity = summarise(
        purchases,
        "customer_id",
        "trunc(transaction_date, 'MM') AS active_month",
        **HISTORY_AGGREGATES,
    )
    window_sql = "OVER (PARTITION BY customer_id ORDER BY active_month)"
    end_date = literal(settings.end)
    running_totals = monthly_activity.selectExpr(
        "customer_id",
        "last_txn",
        f"sum(frequency) {window_sql} AS frequency",
        f"sum(monetary) {window_sql} AS monetary",
        "active_month",
        f"coalesce(lead(active_month) {window_sql} - 1, {end_date}) AS holds_until",
    )
    snapshots = materialize(
        running_totals.selectExpr(
            "*",
            "explode(sequence(active_month, holds_until, INTERVAL 1 MONTH)) AS month_start",
        )
        .selectExpr("*", f"least(last_day(month_start), {end_date}) AS month_end")
        .selectExpr("*", "datediff(month_end, last_txn) AS recency_days")
        .select("month_end", "customer_id", *MEASURES)
    )
    # Nine boundaries (three per measure) for each month of the reporting window.
    boundaries = summarise(
        _compute_quartile_boundaries(snapshots, ["month_end"]),
        "month_end",
        ends="sort_array(collect_list(struct(measure, slot, value, customer_id)))",
    )
    boundary_predicates = {
        name: [
            f"{name} > {boundary}.value OR ({name} = {boundary}.value AND customer_id > {boundary}.customer_id)"
            for boundary in (
                f"ends[{index * len(_QUARTILE_CUTS) + slot}]" for slot in _QUARTILE_CUTS
            )
        ]
        for index, name in enumerate(MEASURES)
    }
    return _with_scores(
        snapshots.join(broadcast(boundaries), "month_end"), boundary_predicates
    ).select("month_end", *COLUMNS)


def count_segment_transitions(month_end_segments: DataFrame) -> DataFrame:
    """Count buyers per month and segment transition, given the output of ``compute_month_end_segments``."""
    transitions = month_end_segments.selectExpr(
        "month_end",
        "lag(rfm_segment, 1, 'New') OVER (PARTITION BY customer_id ORDER BY month_end) AS from_segment",
        "rfm_segment AS to_segment",
    )
    counts = summarise(
        transitions,
        "month_end AS month",
        "from_segment",
        "to_segment",
        customers="count(*)",
    )
    return counts.withColumn("month", format_month("month"))


def diff_segments(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two segment tables and label each customer ``added``, ``removed``, ``moved`` or ``stayed``."""
    previous = before.selectExpr("customer_id", "rfm_segment AS previous_segment")
    change_type_sql = """CASE
        WHEN previous_segment IS NULL THEN 'added'
        WHEN rfm_segment IS NULL THEN 'removed'
        WHEN previous_segment != rfm_segment THEN 'moved'
        ELSE 'stayed'
    END AS change_type"""
    joined = previous.join(after, "customer_id", "full")
    return joined.selectExpr(
        "customer_id", "previous_segment", "rfm_segment", *MEASURES, change_type_sql
    )


def with_segment(df: DataFrame, scored: DataFrame) -> DataFrame:
    """Add ``rfm_segment``, defaulting to ``Unsegmented``. ``df`` should have only a few rows per customer."""
    labels = scored.select("customer_id", "rfm_segment")
    return df.join(labels, "customer_id", "left").fillna({"rfm_segment": UNSEGMENTED})


def profile_segments(scored: DataFrame) -> DataFrame:
    """Compute the customer count and the average of each RFM measure per segment."""
    totals = summarise(
        scored,
        "rfm_segment",
        customers="count(*)",
        **{name: f"sum({name})" for name in MEASURES},
    )
    return totals.withColumns(
        {f"avg_{name}": rounded_ratio(name, "customers", 1) for name in MEASURES}
    ).drop(*MEASURES)


def summary(scored: DataFrame) -> DataFrame:
    """Compute buyer count, revenue, transaction count and revenue per buyer by segment, highest revenue first."""
    totals = summarise(
        scored,
        "rfm_segment",
        customers="count(*)",
        revenue="sum(monetary)",
        transactions="sum(frequency)",
    )
    segment_metrics = totals.withColumn(
        "avg_customer_value", rounded_ratio("revenue", "customers", 2)
    )
    return segment_metrics.orderBy(desc("revenue"), "rfm_segment")


def summarise_customer_value(customers: DataFrame, scored: DataFrame) -> DataFrame:
    """Like ``summary``, but over the ``customers`` table. Customers without purchases are ``Unsegmented``."""
    customer_scores = customers.select("customer_id").join(
        scored, "customer_id", "left"
    )
    return summary(customer_scores.fillna({"rfm_segment": UNSEGMENTED})).drop(
        "transactions"
    )


def summarise_activity(
    purchases: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate transactions, revenue and campaign usage by segment, with an ``All`` grand total row."""
    buyers = summarise(
        purchases,
        "customer_id",
        **HISTORY_AGGREGATES,
        under_campaign="count(campaign_id)",
    )
    scored = score(materialize(with_recency(buyers, settings.end)))
    exploded = scored.withColumn(
        "rfm_segment", expr("explode(array(rfm_segment, 'All'))")
    )
    total_placeholder = scored.sparkSession.sql("SELECT 'All' AS rfm_segment")
    totals = summarise(
        union_by_name([exploded, total_placeholder]),
        "rfm_segment",
        transactions="coalesce(sum(frequency), 0)",
        revenue="coalesce(sum(monetary), 0)",
        campaign_transactions="coalesce(sum(under_campaign), 0)",
    )
    return totals.withColumn("avg_amount", safe_divide("revenue", "transactions"))
