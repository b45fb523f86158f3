"""Jobs that build segments, reports, the metrics record and data marts from the cleaned tables.

Each job writes to a ``WriteTransaction`` that the caller commits, so its outputs are published atomically.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc, expr

from spendlens.concurrency import run_concurrently
from spendlens.operators import (
    anomalies,
    campaigns,
    marts,
    merchants,
    metrics,
    recommendations,
    revenue,
    segmentation,
)
from spendlens.operators.frames import union_by_name
from spendlens.operators.ranking import with_row_number
from spendlens.plans.tables import SEGMENTS, Tables, Warehouse
from spendlens.schemas import CUSTOMERS
from spendlens.sources.scratch import materialize
from spendlens.sources.store import WriteTransaction, Snapshot

STORED_SEGMENTS = Warehouse.name(SEGMENTS)
SEGMENT_REPORT = "reports/rfm_segments"
CAMPAIGN_PERFORMANCE = "reports/campaign_performance"
MERCHANT_PERFORMANCE = "reports/merchant_performance"
ANOMALIES = "reports/anomalies"
RECOMMENDATIONS = "reports/recommendations"
METRICS = "reports/metrics"

# Maps each published report to (table, key column, value column, *additional identifying columns).
PUBLISHED_REPORTS = {
    "campaign_performance": (CAMPAIGN_PERFORMANCE, "campaign_id", "campaign_revenue"),
    "merchant_performance": (MERCHANT_PERFORMANCE, "merchant_id", "revenue"),
    "anomaly_report": (ANOMALIES, "entity", "current_value", "metric", "period"),
}

# Maps each mart to the column summed for its control total.
MARTS = {
    "fact_transactions": "transaction_amount",
    "dim_customers": "monetary",
    "dim_campaigns": None,
    "kpi_summary": "total_revenue",
    "monthly_revenue": "revenue",
    "category_revenue": "revenue",
    "rfm_summary": "revenue",
    "campaign_performance": "campaign_revenue",
    "merchant_performance": "revenue",
    "anomalies": None,
    "recommendations": None,
}


class UnknownCustomerError(ValueError):
    """Raised when a segment row references a customer that is missing from the warehouse."""


def mart_name(mart: str) -> str:
    """Return the store table name for a mart."""
    return f"marts/{mart}"


def result_table_name(query_name: str) -> str:
    """Return the store table name for a query result."""
    return f"answers/{query_name}"


def run_together(
    tables: Tables,
    out: WriteTransaction,
    *jobs: Callable[[Tables, WriteTransaction], DataFrame],
) -> None:
    """Run jobs concurrently. They must not depend on each other's outputs."""
    run_concurrently(out.spark, (partial(job, tables, out) for job in jobs))


def segment(tables: Tables, out: WriteTransaction) -> DataFrame:
    """Score all buyers, and write the segments to the warehouse and as a report.

    Raises ``UnknownCustomerError`` if the warehouse has a customers table and a buyer is missing from it.
    """
    segments = out.replace(
        STORED_SEGMENTS, segmentation.segments(tables.purchases, tables.settings)
    )
    if (customers := out.read_optional(Warehouse.name(CUSTOMERS))) is not None:
        if (
            unmatched_row := segments.select("customer_id")
            .join(customers, "customer_id", "left_anti")
            .first()
        ):
            raise UnknownCustomerError(
                f"The segments are refused: the warehouse has no customer {unmatched_row[0]!r}"
            )
    out.replace(SEGMENT_REPORT, segments, "csv")
    return segments


def measure_campaigns(tables: Tables, out: WriteTransaction) -> DataFrame:
    """Write funnel metrics, revenue and ROI per campaign, highest revenue first."""
    performance = campaigns.performance(
        tables.campaigns, tables.purchases, tables.interactions, tables.settings
    )
    return out.replace(
        CAMPAIGN_PERFORMANCE,
        performance.orderBy(desc("campaign_revenue"), "campaign_id"),
        "csv",
    )


def measure_merchants(tables: Tables, out: WriteTransaction) -> DataFrame:
    """Write revenue, reach and repeat purchase metrics per merchant, highest revenue first."""
    performance = merchants.performance(tables.purchases, tables.merchants)
    return out.replace(
        MERCHANT_PERFORMANCE, performance.orderBy(desc("revenue"), "merchant_id"), "csv"
    )


def report_campaigns(tables: Tables, out: WriteTransaction) -> DataFrame:
    """Write campaign performance with its four breakdowns, and merchant performance."""

    def write_performance_reports() -> None:
        performance = measure_campaigns(tables, out)
        out.replace(
            "reports/campaigns_by_category", campaigns.by_category(performance), "csv"
        )
        out.replace(
            "reports/campaigns_by_channel", campaigns.by_channel(performance), "csv"
        )

    def write_segment_report() -> None:
        out.replace(
            "reports/campaigns_by_segment",
            campaigns.by_segment(tables.purchases, tables.segments),
            "csv",
        )

    def write_monthly_report() -> None:
        out.replace(
            "reports/campaigns_by_month", campaigns.by_month(tables.purchases), "csv"
        )

    run_concurrently(
        out.spark,
        [
            write_performance_reports,
            write_segment_report,
            write_monthly_report,
            partial(measure_merchants, tables, out),
        ],
    )
    return out.read(CAMPAIGN_PERFORMANCE)


def flag_anomalies(tables: Tables, out: WriteTransaction) -> DataFrame:
    """Write the anomaly flags and their counts, even if no anomalies are found.

    Transaction anomalies come first, by descending amount, followed by monthly anomalies by metric, entity and period.
    """
    amount = expr("if(metric = 'transaction_amount', current_value, NULL)")
    detected = anomalies.all_flags(
        tables.purchases, tables.interactions, tables.settings
    )
    flags = out.replace(
        ANOMALIES,
        detected.orderBy(amount.desc_nulls_last(), "metric", "entity", "period"),
        "csv",
    )
    out.replace("reports/anomaly_counts", anomalies.flag_counts(flags), "csv")
    return flags


def recommend(tables: Tables, out: WriteTransaction) -> DataFrame:
    """Write a category recommendation for every customer, and customer counts per recommendation basis."""
    engaged_categories = recommendations.engaged_categories(
        tables.interactions, tables.campaigns
    )
    recommended = recommendations.recommend(
        tables.customer_ids, tables.purchases, engaged_categories, tables.settings
    )
    stored = out.replace(RECOMMENDATIONS, recommended, "csv")
    out.replace(
        "reports/recommendation_counts", recommendations.basis_counts(stored), "csv"
    )
    return stored


def write_metrics(tables: Tables, out: WriteTransaction) -> DataFrame:
    """Write the metrics record as JSON, using the input tables and any available upstream results."""
    upstream = (
        out.read_optional(name)
        for name in (CAMPAIGN_PERFORMANCE, STORED_SEGMENTS, ANOMALIES)
    )
    record = metrics.record(
        tables.purchases,
        tables.interactions,
        *upstream,
        tables.settings,
        tables.category_amounts,
    )
    return out.replace(METRICS, record, "json")


def publish_edition(tables: Tables, out: WriteTransaction) -> None:
    """Write the segments, the reports in ``PUBLISHED_REPORTS`` and the metrics record that summarises them."""
    run_together(
        tables, out, segment, measure_campaigns, measure_merchants, flag_anomalies
    )
    write_metrics(tables, out)


def list_published_records(snapshot: Snapshot) -> DataFrame:
    """Return the records of each published report with their 1-based ``position`` in file order."""
    records = union_by_name(
        snapshot.read(table).selectExpr(
            f"'{report}' AS report",
            "_metadata.file_name",
            "monotonically_increasing_id() AS place",
            f"{key_col} AS record_key",
            f"double({value_col}) AS record_value",
            *extra_cols,
        )
        for report, (
            table,
            key_col,
            value_col,
            *extra_cols,
        ) in PUBLISHED_REPORTS.items()
    )
    numbered = with_row_number(
        materialize(records), ["report"], [asc("file_name"), asc("place")], "position"
    )
    return numbered.select(
        "report", "position", "record_key", "record_value", "metric", "period"
    )


def export_marts(tables: Tables, out: WriteTransaction) -> None:
    """Run a full refresh of the marts: the star schema, its summary tables and any existing analysis results."""
    out.withdraw(*map(mart_name, MARTS))
    segments = out.read(STORED_SEGMENTS)
    exports = {
        "fact_transactions": marts.fact_transactions(
            tables.transactions, tables.customers, tables.merchants, segments
        ),
        "dim_customers": marts.dim_customers(tables.customers, segments),
        "dim_campaigns": tables.campaigns,
        "kpi_summary": metrics.kpi_summary(tables.purchases, tables.interactions),
        "monthly_revenue": revenue.by_month(tables.purchases).orderBy("month"),
        "category_revenue": revenue.by_category(tables.purchases).orderBy(
            "revenue", ascending=False
        ),
    }
    if not segments.isEmpty():
        exports["rfm_summary"] = segmentation.summary(segments)
    for report in (
        CAMPAIGN_PERFORMANCE,
        MERCHANT_PERFORMANCE,
        ANOMALIES,
        RECOMMENDATIONS,
    ):
        if report in out:
            exports[report.removeprefix("reports/")] = out.read(report)
    run_concurrently(
        out.spark,
        (
            partial(out.replace, mart_name(mart), df, "csv")
            for mart, df in exports.items()
        ),
    )


def summarise_export(snapshot: Snapshot) -> DataFrame:
    """Compute each mart's row count and control total from its exported files."""
    return union_by_name(
        snapshot.read(mart_name(mart)).selectExpr(
            f"'{mart}' AS mart",
            "count(*) AS row_count",
            f"double(sum({column or 'NULL'})) AS control_total",
        )
        for mart, column in MARTS.items()
        if mart_name(mart) in snapshot
    )
