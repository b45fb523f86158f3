"""Revenue, merchant and customer queries over the cleaned purchases."""

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators import affinity, customers, revenue
from spendlens.operators.frames import cast_totals_to_double
from spendlens.plans.tables import CleanedTables, Source, open_tables
from spendlens.schemas import INTERACTIONS
from spendlens.settings import DEFAULTS, Settings


def revenue_totals(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the purchase count, total revenue and mean purchase value."""
    tables = open_tables(spark, source, settings)
    return cast_totals_to_double(revenue.compute_totals(tables.purchases))


def revenue_by_month(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate purchase count and revenue by purchase month, regardless of load date."""
    tables = open_tables(spark, source, settings)
    return cast_totals_to_double(revenue.by_month(tables.purchases)).orderBy("month")


def revenue_growth(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each month's revenue growth relative to the previous month with purchases."""
    tables = open_tables(spark, source, settings)
    return cast_totals_to_double(
        revenue.compute_monthly_growth(revenue.by_month(tables.purchases))
    )


def revenue_by_category(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the purchase count, revenue and rank of each spending category."""
    tables = open_tables(spark, source, settings)
    return cast_totals_to_double(
        revenue.rank_categories(revenue.by_category(tables.purchases))
    )


def campaign_vs_organic(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the count, revenue and mean value of campaign and organic purchases."""
    tables = open_tables(spark, source, settings)
    return cast_totals_to_double(revenue.campaign_vs_organic(tables.purchases))


def merchant_affinity(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """For each merchant, find the top five merchants by buyer overlap as candidates for joint offers."""
    tables = open_tables(spark, source, settings)
    return affinity.find_similar_merchants(tables.purchases)


def top_customers(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top 15 customers by spend, with their rank among all buyers."""
    tables = open_tables(spark, source, settings)
    return cast_totals_to_double(customers.top_spenders(tables.purchases))


def repeat_customers(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count repeat and one-time buyers."""
    tables = open_tables(spark, source, settings)
    return customers.count_repeat_buyers(tables.purchases)


def cohort_retention(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly retention for cohorts defined by first purchase month within the reporting window."""
    tables = open_tables(spark, source, settings)
    return cast_totals_to_double(customers.compute_cohort_retention(tables.purchases))


def revenue_by_income_band(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate customer count, revenue and mean purchase value by income band."""
    tables = open_tables(spark, source, settings)
    return cast_totals_to_double(
        customers.by_income_band(tables.customers, tables.purchases)
    )


def spend_by_income(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the mean purchase value of each income band with purchases, in whole currency units."""
    tables = open_tables(spark, source, settings)
    return customers.average_purchase_by_band(
        customers.by_income_band(tables.customers, tables.purchases)
    )


def income_band_lookup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Look up the income band of each customer ID in the raw interactions, using ``Not found`` if unmatched."""
    tables = CleanedTables.from_folder(spark, data_dir, settings)
    return customers.look_up_income_band(tables.raw[INTERACTIONS], tables.customers)
