"""Incrementally merge transaction deliveries into stored tables, avoiding a full reload.

The ledger holds one record per ID: the one with the lowest ``row_seq`` seen so far. Purchases are partitioned
by month; rejected records are kept in a separate partition so that their later duplicates are still dropped.
A delivery only appends files unless it supersedes a stored record, in which case only the partitions with
superseded records are rewritten. Deliveries may arrive in any order. Files are sorted by ID so that a merge
reads only the row groups that may contain the incoming IDs.

The changes table logs each delivery's upserts and the records they superseded. It shares the ledger's files.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, when

from spendlens.functions.dates import format_month
from spendlens.functions.literals import literal, literal_list
from spendlens.operators import cleaning, segmentation
from spendlens.operators.frames import union_by_name, summarise
from spendlens.operators.joins import lookup, filter_by_keys
from spendlens.operators.sizing import fits_broadcast, disable_broadcast
from spendlens.plans.analysis import STORED_SEGMENTS
from spendlens.plans.tables import CleanedTables
from spendlens.settings import DEFAULTS, Settings, month_label
from spendlens.sources import formats
from spendlens.sources.scratch import materialize, materialize_partitioned
from spendlens.sources.store import WriteTransaction, Snapshot, Store

LEDGER = "ledger/transactions"
CHANGES = "ledger/changes"
BUYERS = "ledger/buyers"

_LATEST_CHANGES = "ledger/latest_changes"
_PREVIOUS_SEGMENTS = "ledger/previous_segments"
_MERGED_DELIVERIES_KEY = "merged_deliveries"
_DELIVERY_DIGESTS_KEY = "delivery_digests"
_SCORED_DELIVERIES_KEY = "scored_deliveries"
_REJECTED_PARTITION = "rejected"
# Candidate numbers of trailing characters to strip when grouping IDs into ranges by prefix.
_ID_CUTS = (2, 4, 6, 2**20)
_MAX_ID_RANGES = 64
_RESTATEMENT_SCHEMA = (
    "delivery string, month string, transactions bigint, revenue decimal(38,2), "
    "added_transactions bigint, added_revenue decimal(38,2)"
)


def iter_monthly_deliveries(raw_df: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """Yield ``(month label, raw transactions)`` for each load month in chronological order.

    Loading reads a delivery several times, so the input is partitioned by month up front to avoid repeated full scans.
    """
    by_month = materialize_partitioned(
        raw_df.selectExpr("*", "trunc(load_date, 'MM') AS arrival"), "arrival"
    )
    for (month_start,) in sorted(by_month.select("arrival").distinct().collect()):
        yield month_label(month_start), by_month.filter(
            f"arrival = {literal(month_start)}"
        ).drop("arrival")


def load_delivery(
    store: Store,
    label: str,
    records: DataFrame,
    tables: CleanedTables,
    fill_cities: bool = True,
) -> None:
    """Clean a delivery against ``tables`` and upsert it, unless the same records were already merged under ``label``.

    A delivery may be resent with additional records. If ``fill_cities`` is false, cities are not backfilled
    and the customers table is not required.
    """
    merged_labels = store.note(_MERGED_DELIVERIES_KEY, [])
    digests = store.note(_DELIVERY_DIGESTS_KEY, {})
    # Rows with the same row_seq are exact duplicates, so hashing row_seq is enough to fingerprint the content.
    digest = records.selectExpr(
        "concat_ws(':', count(*), sum(CAST(xxhash64(row_seq) AS decimal(28,0))))"
    ).first()[0]
    if digests.get(label) == digest:
        return
    validated = cleaning.with_clean_values(tables.judge(records))
    if fill_cities:
        validated = cleaning.backfill_city(validated, tables.customers, records)
    month = when(expr("reason IS NULL"), format_month("transaction_date")).otherwise(
        _REJECTED_PARTITION
    )
    incoming = validated.withColumn("month", month).selectExpr(
        *cleaning.TRANSACTION_COLUMNS,
        "row_seq",
        "month",
        f"{literal(label)} AS delivery",
        f"{len(merged_labels)} AS merge_no",
    )
    with store.publish() as txn:
        _upsert_ledger(
            txn, _select_upserts(txn, incoming, records.select("transaction_id"))
        )
        txn.set_note(_MERGED_DELIVERIES_KEY, [*merged_labels, label])
        txn.set_note(_DELIVERY_DIGESTS_KEY, digests | {label: digest})


def build_id_range_predicate(ids: DataFrame) -> str:
    """Build a SQL predicate that covers every ``transaction_id`` with a few ranges, for Parquet row group skipping."""
    prefix_expr = (
        f"left(transaction_id, length(transaction_id) - {_ID_CUTS[0]}) AS stem"
    )
    prefix_bounds = summarise(
        ids, prefix_expr, low="min(transaction_id)", high="max(transaction_id)"
    )
    bounds_by_cut = prefix_bounds.selectExpr(
        "low", "high", f"explode(array({literal_list(_ID_CUTS)})) AS cut"
    )
    candidate_ranges = summarise(
        bounds_by_cut,
        "cut",
        "left(low, length(low) - cut) AS stem",
        low="min(low)",
        high="max(high)",
    )
    coarsest_ranges = candidate_ranges.orderBy(desc("cut")).take(_MAX_ID_RANGES + 1)
    overflow_cut = (
        coarsest_ranges[-1].cut if len(coarsest_ranges) > _MAX_ID_RANGES else None
    )
    finest_cut = min(
        {row.cut for row in coarsest_ranges} - {overflow_cut}, default=None
    )
    ranges = (
        f"{literal(row.low)} AND {literal(row.high)}"
        for row in coarsest_ranges
        if row.cut == finest_cut
    )
    return " OR ".join(
        ["false", *(f"transaction_id BETWEEN {bounds}" for bounds in ranges)]
    )


def _select_upserts(
    store: Snapshot, incoming: DataFrame, delivered_ids: DataFrame
) -> DataFrame:
    """Return incoming records that are new or have a lower ``row_seq`` than the stored one, attached as ``displaced``."""
    columns = (
        "transaction_id",
        "struct(row_seq, month, customer_id, transaction_amount AS amount) AS displaced",
    )
    if LEDGER in store:
        # Few incoming records match a stored one. Find the matches by ID alone to avoid shuffling full records.
        stored = store.read(LEDGER).filter(build_id_range_predicate(delivered_ids))
        matches = materialize(
            filter_by_keys(
                stored, delivered_ids, "transaction_id", spread_by="row_seq"
            ).selectExpr(*columns)
        )
        matches = (
            broadcast(matches)
            if fits_broadcast(matches)
            else disable_broadcast(matches)
        )
    else:
        matches = incoming.limit(0).selectExpr(*columns)
    joined = incoming.join(matches, "transaction_id", "left")
    return joined.filter("displaced IS NULL OR row_seq < displaced.row_seq")


def _upsert_ledger(txn: WriteTransaction, upserts: DataFrame) -> None:
    txn.withdraw(_LATEST_CHANGES)
    txn.write_partitions(
        _LATEST_CHANGES, upserts, expr("month"), order=["transaction_id"]
    )
    updates = _filter_updates(txn.read(_LATEST_CHANGES))
    if months := [
        month for (month,) in updates.select("displaced.month").distinct().collect()
    ]:
        unchanged = txn.read(LEDGER, months).join(
            updates.select("transaction_id"), "transaction_id", "left_anti"
        )
        txn.write_partitions(
            LEDGER, unchanged, expr("month"), replacing=months, order=["transaction_id"]
        )
    txn.adopt(LEDGER, _LATEST_CHANGES)
    txn.adopt(CHANGES, _LATEST_CHANGES)


def _filter_updates(changes: DataFrame) -> DataFrame:
    return changes.filter("displaced.row_seq IS NOT NULL")


def _exclude_rejected(ledger: DataFrame) -> DataFrame:
    return ledger.filter(f"month != '{_REJECTED_PARTITION}'")


def read_stored_purchases(store: Snapshot) -> DataFrame:
    """Read the clean transactions from all deliveries merged so far."""
    return _exclude_rejected(store.read(LEDGER)).select(*cleaning.TRANSACTION_COLUMNS)


def get_restatements(store: Snapshot) -> DataFrame:
    """Return the restated totals and deltas for each delivery and each month it changed."""
    if not (merged_labels := store.note(_MERGED_DELIVERIES_KEY)):
        return formats.create_empty_frame(store.spark, _RESTATEMENT_SCHEMA)
    addition = "month, 1, transaction_amount"
    reversal = "displaced.month, -1, displaced.amount"
    entries = store.read(CHANGES).selectExpr(
        "delivery", f"stack(2, {addition}, {reversal}) AS (month, sign, amount)"
    )
    deltas = summarise(
        _exclude_rejected(entries),
        "delivery",
        "month",
        added_transactions="sum(sign)",
        added_revenue="sum(sign * amount)",
    )
    cumulative_window = f"OVER (PARTITION BY month ORDER BY array_position(array({literal_list(merged_labels)}), delivery))"
    return deltas.filter("added_transactions != 0 OR added_revenue != 0").selectExpr(
        "delivery",
        "month",
        f"sum(added_transactions) {cumulative_window} AS transactions",
        f"sum(added_revenue) {cumulative_window} AS revenue",
        "added_transactions",
        "added_revenue",
    )


def refresh_segments(store: Store, settings: Settings = DEFAULTS) -> None:
    """Update buyer histories with the deliveries merged since the last refresh, then rescore all buyers.

    If these are all resends of the last scored delivery, the baseline for segment changes is left unchanged.
    """
    merged_labels = store.note(_MERGED_DELIVERIES_KEY, [])
    scored_count = store.note(_SCORED_DELIVERIES_KEY, 0)
    if scored_count == len(merged_labels):
        return
    changes = store.read(CHANGES).filter(f"merge_no >= {scored_count}")
    buyers = segmentation.aggregate_buyer_history(_exclude_rejected(changes))
    if BUYERS in store:
        buyers = summarise(
            union_by_name([store.read(BUYERS), buyers]),
            "customer_id",
            **segmentation.HISTORY_MERGE_AGGREGATES,
        )
    if not _filter_updates(changes).isEmpty():
        buyers = _recompute_affected_buyers(
            buyers, changes, read_stored_purchases(store)
        )

    with store.publish() as txn:
        if STORED_SEGMENTS in txn and not (
            scored_count
            and set(merged_labels[scored_count:]) == {merged_labels[scored_count - 1]}
        ):
            txn.withdraw(_PREVIOUS_SEGMENTS)
            txn.adopt(_PREVIOUS_SEGMENTS, STORED_SEGMENTS)
        rfm_metrics = segmentation.with_recency(
            txn.replace(BUYERS, buyers), settings.end
        )
        txn.replace(
            STORED_SEGMENTS,
            segmentation.score(rfm_metrics).select(*segmentation.COLUMNS),
        )
        txn.set_note(_SCORED_DELIVERIES_KEY, len(merged_labels))


def _recompute_affected_buyers(
    buyers: DataFrame, changes: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Recompute the history of buyers with a superseded purchase, since a max date cannot be reversed incrementally."""
    affected_ids = materialize(
        _filter_updates(changes).select("displaced.customer_id").distinct()
    )
    affected_purchases = lookup(
        purchases, affected_ids, "customer_id", "left_semi", spread_by="transaction_id"
    )
    return buyers.join(affected_ids, "customer_id", "left_anti").unionByName(
        segmentation.aggregate_buyer_history(affected_purchases)
    )


def get_segment_changes(store: Snapshot) -> DataFrame:
    """Return each customer's segment change from the last ``refresh_segments`` run."""
    current = store.read(STORED_SEGMENTS)
    previous = (
        store.read(_PREVIOUS_SEGMENTS)
        if _PREVIOUS_SEGMENTS in store
        else current.limit(0)
    )
    return segmentation.diff_segments(previous, current)
