"""Input tables for the analyses, either cleaned on the fly from raw tables or read from the warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from spendlens import schemas
from spendlens.operators import campaigns, cleaning, segmentation
from spendlens.operators.frames import summarise
from spendlens.operators.joins import SaltedRows, lookup
from spendlens.operators.sizing import fits_broadcast, disable_broadcast
from spendlens.schemas import (
    CAMPAIGNS,
    CUSTOMERS,
    INTERACTIONS,
    MERCHANTS,
    TRANSACTIONS,
)
from spendlens.settings import DEFAULTS, Settings
from spendlens.sources.raw import RawFolder
from spendlens.sources.scratch import materialize
from spendlens.sources.store import Snapshot

# A query's data source: a folder of raw tables, or a store with a loaded warehouse.
Source = str | Snapshot

SEGMENTS = "rfm_segments"
PURCHASES = "purchases"

# Purchase columns used by the analyses.
PURCHASE_FACTS = (
    "transaction_id",
    "customer_id",
    "merchant_id",
    "campaign_id",
    "transaction_date",
    "transaction_amount",
    "discount_amount",
    "category",
)


class Tables:
    """The five clean tables and the derived views shared by most analyses.

    Attributes:
        customer_ids: The distinct IDs of known customers.
        purchases: The clean transactions with their merchant's ``category``. Cities may still be null.
        segments: The RFM metrics, scores and segment of every buyer.
    """

    settings: Settings
    customers: DataFrame
    merchants: DataFrame
    campaigns: DataFrame
    transactions: DataFrame
    interactions: DataFrame
    customer_ids: DataFrame
    purchases: DataFrame
    segments: DataFrame

    def keep(self, table_name: str, *columns: str) -> DataFrame:
        """Return a table, optionally projected to ``columns``, in a form that is cheap to read repeatedly."""
        return getattr(self, table_name).select(*columns or "*")

    @cached_property
    def few_merchants(self) -> bool:
        """Whether the merchant lookup can be broadcast. If not, reading ``category`` shuffles all purchases."""
        return fits_broadcast(
            self.merchants.selectExpr("merchant_id", "category", "true AS known")
        )

    @cached_property
    def category_amounts(self) -> DataFrame:
        """Rows whose ``transaction_amount`` sums to the revenue per ``category``, built without shuffling purchases."""
        if self.few_merchants:
            return self.purchases
        merchant_totals = summarise(
            self.purchases, "merchant_id", transaction_amount="sum(transaction_amount)"
        )
        categories = self.merchants.select("merchant_id", "category").dropDuplicates(
            ["merchant_id"]
        )
        return merchant_totals.join(
            disable_broadcast(categories), "merchant_id", "left"
        )

    @cached_property
    def performance(self) -> DataFrame:
        """Funnel metrics, revenue and ROI per campaign."""
        return campaigns.performance(
            self.campaigns, self.purchases, self.interactions, self.settings
        )


class CleanedTables(Tables):
    """``Tables`` cleaned lazily from the raw tables, so a query reads only the tables and columns it needs."""

    def __init__(self, raw: Mapping[str, DataFrame], settings: Settings = DEFAULTS):
        self.raw = raw
        self.settings = settings

    @classmethod
    def from_folder(
        cls, spark: SparkSession, path: str, settings: Settings = DEFAULTS
    ) -> CleanedTables:
        """Create the tables from a folder of raw Parquet files."""
        return cls(RawFolder(spark, path), settings)

    def keep(self, table_name: str, *columns: str) -> DataFrame:
        """Materialize a table for reuse across multiple steps.

        The materialized copy replaces the table on this instance. If ``columns`` are given, it contains only those.
        """
        materialized = materialize(super().keep(table_name, *columns))
        setattr(self, table_name, materialized)
        return materialized

    def first_records(self, dataset: str, records: DataFrame) -> DataFrame:
        """Deduplicate ``records`` on the dataset's primary key, keeping the first record per key."""
        return cleaning.deduplicate(records, schemas.PRIMARY_KEYS[dataset])

    @cached_property
    def customers(self) -> DataFrame:
        return cleaning.clean_customers(self.raw[CUSTOMERS])

    @cached_property
    def customer_ids(self) -> DataFrame:
        return self.raw[CUSTOMERS].select("customer_id").distinct()

    @cached_property
    def merchants(self) -> DataFrame:
        return cleaning.clean_merchants(self.raw[MERCHANTS], self.settings)

    @cached_property
    def campaigns(self) -> DataFrame:
        return cleaning.clean_campaigns(self.raw[CAMPAIGNS])

    def judge(self, records: DataFrame) -> DataFrame:
        """Parse, deduplicate and validate raw transaction ``records``, adding a rejection ``reason`` (null if valid)."""
        return cleaning.validate_transactions(
            self.first_records(TRANSACTIONS, cleaning.parse_transactions(records)),
            self.merchants,
            self.raw[CAMPAIGNS],
            self.settings,
            known_buyers=(
                self.customer_ids if self.settings.drop_unknown_buyers else None
            ),
            records=records,
        )

    @cached_property
    def judged(self) -> DataFrame:
        """The validation results from ``judge`` for all raw transactions."""
        return self.judge(self.raw[TRANSACTIONS])

    @cached_property
    def purchases(self) -> DataFrame:
        return cleaning.filter_valid_transactions(self.judged)

    @cached_property
    def transactions(self) -> DataFrame:
        backfilled = cleaning.backfill_city(
            self.purchases, self.customers, self.raw[TRANSACTIONS]
        )
        return backfilled.select(*cleaning.TRANSACTION_COLUMNS)

    @cached_property
    def repeated_ids(self) -> DataFrame:
        """The transaction IDs that have duplicate records."""
        return cleaning.repeated_ids(self.raw[TRANSACTIONS])

    @cached_property
    def rejected(self) -> DataFrame:
        """The raw transactions dropped during cleaning, with their rejection reason."""
        return cleaning.rejected(
            self.raw[TRANSACTIONS], self.judged, materialize(self.repeated_ids)
        )

    @cached_property
    def interactions(self) -> DataFrame:
        records = self.raw[INTERACTIONS]
        deduplicated = self.first_records(INTERACTIONS, records)
        return cleaning.clean_interactions(
            deduplicated,
            self.customer_ids,
            self.raw[CAMPAIGNS],
            self.settings,
            records=records,
        )

    @cached_property
    def segments(self) -> DataFrame:
        return segmentation.segments(self.purchases, self.settings)

    def by_dataset(self) -> dict[str, DataFrame]:
        """Return the five clean tables keyed by dataset name."""
        tables = (
            self.customers,
            self.merchants,
            self.campaigns,
            self.transactions,
            self.interactions,
        )
        return dict(zip(schemas.DATASETS, tables, strict=True))


class Warehouse(Tables):
    """``Tables`` read from the last accepted warehouse load."""

    def __init__(self, store: Snapshot, settings: Settings = DEFAULTS):
        self.settings = settings
        self._store = store
        self.customers = store.read(self.name(CUSTOMERS))
        self.merchants = store.read(self.name(MERCHANTS))
        self.campaigns = store.read(self.name(CAMPAIGNS))
        self.transactions = store.read(self.name(TRANSACTIONS))
        self.interactions = store.read(self.name(INTERACTIONS))
        self.customer_ids = self.customers.select("customer_id")

    @staticmethod
    def name(table_name: str) -> str:
        """Return a warehouse table's qualified name in the store."""
        return f"warehouse/{table_name}"

    @cached_property
    def purchases(self) -> DataFrame:
        # If the merchants table is small, cleaning denormalises the category into purchases, so analyses skip this join.
        if self.name(PURCHASES) in self._store:
            return self._store.read(self.name(PURCHASES))
        categories = self.merchants.select("merchant_id", "category")
        if self.few_merchants:
            return lookup(
                self.transactions, categories, "merchant_id", spread_by="transaction_id"
            )
        return SaltedRows(self.transactions, ["merchant_id"], "transaction_id").attach(
            categories
        )

    @cached_property
    def segments(self) -> DataFrame:
        # A load truncates the segments table, so compute segments on the fly until the segmentation job has run.
        stored = self._store.read(self.name(SEGMENTS))
        return (
            segmentation.segments(self.purchases, self.settings)
            if stored.isEmpty()
            else stored
        )

    def register_views(self) -> None:
        """Register the five tables and ``rfm_segments`` as temporary views for ``spark.sql``."""
        for table_name in (*schemas.DATASETS, SEGMENTS):
            self._store.read(self.name(table_name)).createOrReplaceTempView(table_name)


def open_tables(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> Tables:
    """Return a ``Warehouse`` for a store, or ``CleanedTables`` for a folder of raw tables."""
    if isinstance(source, Snapshot):
        return Warehouse(source, settings)
    return CleanedTables.from_folder(spark, source, settings)
