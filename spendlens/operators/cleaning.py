"""Clean raw records into the tables that every analysis uses.

Only the first record per id, by ``row_seq``, is kept. Deduplication runs before any other rule, so an id
whose first record is invalid is dropped even if a later duplicate is valid.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from spendlens import schemas
from spendlens.functions.dates import parse_date
from spendlens.functions.literals import literal
from spendlens.functions.numbers import to_cents
from spendlens.functions.text import normalise
from spendlens.operators.frames import first_per_group, summarise
from spendlens.operators.joins import (
    filter_known_keys,
    lookup,
    lookup_where,
    flag_known_keys,
)
from spendlens.operators.repeats import split_duplicate_candidates
from spendlens.settings import DEFAULTS, UNKNOWN, Settings

TRANSACTION_COLUMNS = tuple(schemas.COLUMNS[schemas.TRANSACTIONS])


def deduplicate(rows: DataFrame, key: str, order: str = "row_seq") -> DataFrame:
    """Keep the first row per ``key``, sorted by ``order``. Most rows of a large table skip the shuffle."""
    unique_rows, duplicate_candidates = split_duplicate_candidates(rows, key)
    return unique_rows.unionByName(first_per_group(duplicate_candidates, [key], order))


def normalise_category(category: str, settings: Settings = DEFAULTS) -> Column:
    """Map a category to its canonical spelling, fixing whitespace, case and known typos, or else to ``Unknown``."""
    spellings = {
        **settings.category_typos,
        **{name: name for name in settings.categories},
    }
    return normalise(category, spellings, UNKNOWN)


def outside_window_sql(day: str, settings: Settings) -> str:
    """Return a SQL predicate that is true when a date is null or outside the reporting window."""
    # A filter re-parses the date at each reference, so use a single comparison against the window's midpoint.
    span = (settings.end - settings.start).days
    return f"coalesce(abs(2L * datediff({day}, {literal(settings.start)}) - {span}) > {span}, true)"


def clean_customers(raw: DataFrame) -> DataFrame:
    """Deduplicate customers, fill in missing income bands and parse the sign-up date."""
    deduplicated = deduplicate(raw, "customer_id").drop("row_seq")
    return deduplicated.fillna({"income_band": UNKNOWN}).withColumn(
        "customer_since", parse_date("customer_since")
    )


def clean_merchants(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Normalise each merchant's category and parse its onboarding date."""
    category = normalise_category("category", settings)
    return raw.withColumns(
        {"category": category, "onboard_date": parse_date("onboard_date")}
    )


def clean_campaigns(raw: DataFrame) -> DataFrame:
    """Parse campaign dates and amounts. No rows are dropped."""
    dates = {name: parse_date(name) for name in ("start_date", "end_date")}
    amounts = {name: to_cents(name) for name in ("discount_value", "campaign_budget")}
    return raw.withColumns(dates | amounts)


def flag_orphans(
    rows: DataFrame,
    merchants: DataFrame,
    campaigns: DataFrame,
    *,
    spread_by: str,
    keys_from: DataFrame,
) -> DataFrame:
    """Add the cleaned merchant's ``category``, and an ``is_orphan`` flag for an unknown merchant or campaign."""
    skew_options = {"spread_by": spread_by, "keys_from": keys_from}
    rows = flag_known_keys(
        rows,
        campaigns.select("campaign_id"),
        "campaign_id",
        "_known_campaign",
        sparse=True,
        **skew_options,
    )
    rows = flag_known_keys(
        rows,
        merchants.select("merchant_id", "category"),
        "merchant_id",
        "_known_merchant",
        **skew_options,
    )
    is_orphan = expr(
        "NOT _known_merchant OR (campaign_id IS NOT NULL AND NOT _known_campaign)"
    )
    return rows.withColumn("is_orphan", is_orphan).drop(
        "_known_campaign", "_known_merchant"
    )


def parse_transactions(raw: DataFrame) -> DataFrame:
    """Add parsed ``day`` and ``amount`` columns, keeping the raw date and amount."""
    return raw.withColumns(
        {
            "day": parse_date("transaction_date"),
            "amount": to_cents("transaction_amount"),
        }
    )


def validate_transactions(
    deduplicated: DataFrame,
    merchants: DataFrame,
    campaigns: DataFrame,
    settings: Settings = DEFAULTS,
    *,
    known_buyers: DataFrame | None = None,
    records: DataFrame | None = None,
) -> DataFrame:
    """Add ``reason`` (the first failed validation rule, or null if valid) and the merchant's ``category``.

    Args:
        deduplicated: The first record per id, after ``parse_transactions``.
        merchants: The cleaned merchants.
        campaigns: The campaigns.
        settings: Provides the reporting window.
        known_buyers: Distinct customer ids. If given, purchases by any other customer are also orphans.
        records: The raw source of ``deduplicated``, which is cheaper to scan for hot and unknown keys.
    """
    skew_options = {
        "spread_by": "transaction_id",
        "keys_from": deduplicated if records is None else records,
    }
    rows = flag_orphans(deduplicated, merchants, campaigns, **skew_options)
    if known_buyers is not None:
        rows = flag_known_keys(
            rows, known_buyers, "customer_id", "_known", **skew_options
        )
        rows = rows.withColumn("is_orphan", expr("is_orphan OR NOT _known")).drop(
            "_known"
        )
    reason = f"""CASE
        WHEN {outside_window_sql("day", settings)} THEN 'bad_date'
        WHEN transaction_amount < 0 THEN 'negative_amount'
        WHEN amount IS NULL THEN 'missing_amount'
        WHEN is_orphan THEN 'orphan'
    END"""
    return rows.withColumn("reason", expr(reason)).drop("is_orphan")


def with_clean_values(validated: DataFrame) -> DataFrame:
    """Replace raw values with parsed ones, and make the campaign flag and discount consistent with ``campaign_id``."""
    return validated.withColumns(
        {
            "transaction_date": expr("day"),
            "transaction_amount": expr("amount"),
            "is_campaign_transaction": expr("int(campaign_id IS NOT NULL)"),
            "discount_amount": to_cents("if(campaign_id IS NULL, 0, discount_amount)"),
        }
    ).drop("day", "amount")


def filter_valid_transactions(validated: DataFrame) -> DataFrame:
    """Return the transactions that pass validation as clean purchases. Outliers are kept, to be flagged later."""
    return with_clean_values(validated.filter("reason IS NULL").drop("reason"))


def backfill_city(
    rows: DataFrame, customers: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Fill a purchase's missing city with the customer's home city, falling back to ``Unknown``."""
    home_cities = customers.selectExpr("customer_id", "city AS _home")
    skew_options = {"spread_by": "transaction_id", "sample_from": sample_from}
    joined = lookup_where(
        rows, "city IS NULL", home_cities, "customer_id", **skew_options
    )
    return joined.withColumn(
        "city", expr(f"coalesce(city, _home, {literal(UNKNOWN)})")
    ).drop("_home")


def repeated_ids(raw: DataFrame) -> DataFrame:
    """Return duplicated transaction ids with their record count (``records``) and ``first_seq``."""
    return summarise(
        raw, "transaction_id", records="count(*)", first_seq="min(row_seq)"
    ).filter("records > 1")


def filter_by_transaction_ids(raw: DataFrame, ids: DataFrame) -> DataFrame:
    """Inner join raw transactions to ``ids`` on transaction id, keeping the columns of both."""
    # Exact duplicates match in every column, so only their input partition id can salt them apart.
    return lookup(
        raw, ids, "transaction_id", "inner", spread_by="row_seq, spark_partition_id()"
    )


def rejected(
    raw: DataFrame, validated: DataFrame, duplicate_ids: DataFrame
) -> DataFrame:
    """Return every rejected record with its raw values and ``reason``; ``row_count`` counts identical records.

    In ``duplicate_ids``, a null ``first_seq`` means that the id's first record is not in ``raw``.
    """
    columns = list(schemas.raw_columns(schemas.TRANSACTIONS))
    record_counts = summarise(
        filter_by_transaction_ids(raw, duplicate_ids),
        *columns,
        "first_seq",
        copies="count(*)",
    )
    duplicates = record_counts.selectExpr(
        *columns,
        "'duplicate' AS reason",
        "copies - int(row_seq <=> first_seq) AS row_count",
    )
    invalid = validated.filter("reason IS NOT NULL").selectExpr(
        *columns, "reason", "1L AS row_count"
    )
    return duplicates.filter("row_count > 0").unionByName(invalid)


def repair_funnel(rows: DataFrame, strict: bool = False) -> DataFrame:
    """Normalise funnel flags to 0 or 1, and clear any stage whose preceding stage was not reported.

    A click without an impression is cleared, but later stages are kept unless ``strict`` is set.
    """
    click_flags = ["impression", "click"] if strict else ["click"]
    required_flags = {
        "impression": ["impression"],
        "click": ["impression", "click"],
        "engaged": [*click_flags, "engaged"],
        "redeemed": [*click_flags, "engaged", "redeemed"],
    }
    conditions = {
        stage: " AND ".join(f"{flag} <=> 1" for flag in flags)
        for stage, flags in required_flags.items()
    }
    return rows.withColumns(
        {stage: expr(f"int({condition})") for stage, condition in conditions.items()}
    )


def clean_interactions(
    deduplicated: DataFrame,
    customer_ids: DataFrame,
    campaigns: DataFrame,
    settings: Settings = DEFAULTS,
    *,
    records: DataFrame | None = None,
) -> DataFrame:
    """Keep interactions with a known customer and campaign, parse their dates and repair their funnel flags.

    ``deduplicated`` holds the first record per id from the raw ``records``.
    """
    skew_options = {
        "spread_by": "interaction_id",
        "keys_from": deduplicated if records is None else records,
    }
    rows = filter_known_keys(
        deduplicated, campaigns.select("campaign_id"), "campaign_id", **skew_options
    )
    rows = filter_known_keys(rows, customer_ids, "customer_id", **skew_options)
    parsed = rows.withColumn("interaction_date", parse_date("interaction_date"))
    return repair_funnel(parsed, settings.strict_funnel).select(
        *schemas.COLUMNS[schemas.INTERACTIONS]
    )


def count_category_spellings(
    raw_merchants: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count merchants per raw category spelling, and add the normalised category for each."""
    counts = summarise(
        raw_merchants.filter("category IS NOT NULL"),
        "category AS raw_category",
        merchants="count(*)",
    )
    return counts.withColumn("category", normalise_category("raw_category", settings))
