"""Streaming jobs. Late-arriving records always count towards their event date, and duplicates are never counted."""

from datetime import date

from pyspark.sql import DataFrame

from spendlens.concurrency import run_concurrently
from spendlens.functions.literals import literal
from spendlens.operators import (
    anomalies,
    attribution,
    campaigns,
    recommendations,
    segmentation,
)
from spendlens.operators.frames import first_per_group, union_by_name, summarise
from spendlens.operators.joins import lookup
from spendlens.operators.revenue import SALES_AGGREGATES
from spendlens.plans.tables import CleanedTables
from spendlens.schemas import INTERACTIONS, TRANSACTIONS
from spendlens.sources.scratch import materialize_all
from spendlens.sources.store import WriteTransaction, Snapshot, Store
from spendlens.streaming.feeds import Batch, FeedJob


def _union_with_stored(
    txn: WriteTransaction, table: str, new_df: DataFrame
) -> DataFrame:
    """Union ``new_df`` with the stored table, if it exists."""
    return (
        union_by_name([txn.read(table).select(*new_df.columns), new_df])
        if table in txn
        else new_df
    )


class CleanTransactions(FeedJob):
    """Appends valid transactions to the clean table and rejected records to the quarantine table."""

    name = "transactions"
    quarantine = "live/rejected_transactions"

    def update(self, batch: Batch, txn: WriteTransaction) -> None:
        run_concurrently(
            txn.spark,
            [
                lambda: txn.append(self.table, batch.transactions),
                lambda: txn.append(self.quarantine, batch.rejected),
            ],
        )


class DailyRevenue(FeedJob):
    """Maintains purchase counts and revenue per day and category. The table's size is bounded by the date range."""

    name = "daily_revenue"

    def update(self, batch: Batch, txn: WriteTransaction) -> None:
        group_keys = ("transaction_date", "category")
        batch_totals_df = summarise(
            batch.purchases,
            *group_keys,
            **SALES_AGGREGATES,
            last_load_date="max(load_date)",
        )
        totals_df = summarise(
            _union_with_stored(txn, self.table, batch_totals_df),
            *group_keys,
            transactions="sum(transactions)",
            revenue="sum(revenue)",
            last_load_date="max(last_load_date)",
        )
        txn.replace(self.table, totals_df)


class CampaignPerformance(FeedJob):
    """Maintains funnel, revenue and ROI metrics for each active campaign. Either feed may lag behind the other."""

    name = "campaign_performance"
    feeds = (TRANSACTIONS, INTERACTIONS)

    def update(self, batch: Batch, txn: WriteTransaction) -> None:
        batch_totals_df = campaigns.aggregate_activity(
            batch.purchases, batch.interactions
        )
        totals_df = campaigns.with_roi_metrics(
            campaigns.merge_partial_totals(
                _union_with_stored(txn, self.table, batch_totals_df)
            ),
            batch.settings,
        )
        txn.replace(self.table, totals_df.drop("margin_revenue", "conversion_rate"))


class CustomerActivity(FeedJob):
    """Maintains purchase history per customer and category. Batches append partial aggregates, merged on read."""

    name = "customer_activity"
    _KEYS = ("customer_id", "category")

    def update(self, batch: Batch, txn: WriteTransaction) -> None:
        batch_totals_df = summarise(
            batch.purchases, *self._KEYS, **segmentation.HISTORY_AGGREGATES
        )
        txn.append(self.table, self._totals(batch_totals_df), self._totals)

    def result(self, store: Snapshot) -> DataFrame:
        counts_df = self._totals(store.read(self.table)).selectExpr(
            "*", "frequency AS purchases"
        )
        return recommendations.favourites(
            counts_df, **segmentation.HISTORY_MERGE_AGGREGATES
        )

    def _totals(self, history_df: DataFrame) -> DataFrame:
        return summarise(
            history_df, *self._KEYS, **segmentation.HISTORY_MERGE_AGGREGATES
        )


class AmountAlerts(FeedJob):
    """Appends alerts for purchases loaded since ``live_from`` that exceed an outlier threshold set from earlier data."""

    name = "amount_alerts"
    _FENCE = "amount_fence"

    def __init__(self, live_from: date):
        self._is_live = f"load_date >= {literal(live_from)}"

    def calibrate(self, tables: CleanedTables, store: Store) -> None:
        """Set the threshold from purchases loaded before ``live_from``, unless one is already stored."""
        if store.note(self._FENCE) is None:
            threshold = anomalies.amount_fence(
                tables.purchases.filter(f"NOT {self._is_live}"), tables.settings
            )
            with store.publish() as txn:
                txn.set_note(self._FENCE, {"amount": threshold})

    def update(self, batch: Batch, txn: WriteTransaction) -> None:
        if (threshold := txn.note(self._FENCE)) is None:
            raise RuntimeError("Amount alerts need a fence; call calibrate first")
        alerts_df = anomalies.above_fence(
            batch.purchases.filter(self._is_live), threshold["amount"], batch.settings
        )
        columns = (
            "transaction_id",
            "customer_id",
            "transaction_date",
            "transaction_amount",
            "baseline",
            "severity",
        )
        txn.append(self.table, alerts_df.select(*columns))


class RedemptionMatches(FeedJob):
    """Matches each redemption to a subsequent purchase, updating the match when a better one arrives.

    Each batch appends only its own redemptions and candidate matches for its purchases. The best match is chosen on read.
    """

    name = "redemption_matches"
    feeds = (TRANSACTIONS, INTERACTIONS)
    _PURCHASES = "live/campaign_purchases"

    def __init__(self, within_days: int = 7):
        self._within_days = within_days

    def update(self, batch: Batch, txn: WriteTransaction) -> None:
        redeemed_df = batch.interactions.filter(
            "redeemed = 1 AND interaction_date IS NOT NULL"
        )
        campaign_purchases_df = batch.purchases.filter("campaign_id IS NOT NULL")
        redemptions_df, purchases_df = materialize_all(
            redeemed_df.select(*attribution.REDEMPTION_COLUMNS),
            campaign_purchases_df.select(*attribution.MATCH_COLUMNS),
        )
        txn.append(self._PURCHASES, purchases_df)
        days = self._within_days
        candidates_df = _filter_related_rows(
            txn.read(self._PURCHASES),
            "transaction_date",
            redemptions_df,
            "interaction_date",
            (0, days),
        )
        match_dfs = [attribution.match_redemptions(redemptions_df, candidates_df, days)]
        if self.table in txn:
            existing_df = _filter_related_rows(
                txn.read(self.table),
                "interaction_date",
                purchases_df,
                "transaction_date",
                (-days, 0),
            )
            rematched_df = attribution.match_redemptions(
                existing_df.select(*redemptions_df.columns).distinct(),
                purchases_df,
                days,
            )
            match_dfs.append(rematched_df.filter("transaction_id IS NOT NULL"))
        txn.append(self.table, union_by_name(match_dfs), self._best)

    def result(self, store: Snapshot) -> DataFrame:
        return self._best(store.read(self.table)).drop("interaction_date")

    @staticmethod
    def _best(matches_df: DataFrame) -> DataFrame:
        return first_per_group(
            matches_df,
            ["interaction_id"],
            "days_to_purchase NULLS LAST, transaction_id",
        )


def _filter_related_rows(
    stored_df: DataFrame,
    stored_date_col: str,
    new_df: DataFrame,
    new_date_col: str,
    day_offsets: tuple[int, int],
) -> DataFrame:
    """Filter ``stored_df`` to the customer-campaign pairs in ``new_df`` and its date range, widened by ``day_offsets``."""
    day_expr = f"unix_date({new_date_col})"
    start_day, end_day = summarise(
        new_df,
        first=f"min({day_expr}) + {day_offsets[0]}",
        last=f"max({day_expr}) + {day_offsets[1]}",
    ).first()
    if start_day is None:
        return stored_df.limit(0)
    in_range_df = stored_df.filter(
        f"{stored_date_col} BETWEEN date_from_unix_date({start_day}) AND date_from_unix_date({end_day})"
    )
    join_keys = ["customer_id", "campaign_id"]
    return lookup(
        in_range_df,
        new_df.select(*join_keys).distinct(),
        join_keys,
        "left_semi",
        spread_by=stored_df.columns[0],
    )


ALL_JOBS = (
    CleanTransactions,
    DailyRevenue,
    CampaignPerformance,
    CustomerActivity,
    AmountAlerts,
    RedemptionMatches,
)
