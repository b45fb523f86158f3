"""Incrementally merge a delivery of CSV files into the stored clean tables.

The result is equivalent to cleaning the raw records and all deliveries together. Existing records take precedence
in deduplication, so only delivered records with a new ID are considered. Existing records are reprocessed only
if they reference a newly delivered customer, merchant or campaign, since no other record's outcome can change.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from spendlens import schemas
from spendlens.concurrency import run_concurrently
from spendlens.functions.literals import literal
from spendlens.operators import cleaning, ingest
from spendlens.operators.frames import first_per_group, union_by_name, summarise
from spendlens.operators.joins import lookup, filter_by_keys
from spendlens.plans import preparation
from spendlens.plans.preparation import CLEAN, CLEAN_PURCHASES
from spendlens.plans.tables import CleanedTables
from spendlens.schemas import DATASETS, INTERACTIONS, PRIMARY_KEYS, TRANSACTIONS
from spendlens.sources.scratch import materialize
from spendlens.sources.store import WriteTransaction, Snapshot, Store

MERGE_STATS = "merged/accounts"
MALFORMED = "merged/malformed_lines"
RECEIVED = {dataset: f"merged/received/{dataset}" for dataset in DATASETS}
REJECTED = {dataset: f"merged/rejected/{dataset}" for dataset in DATASETS}

_MERGED_INTO_KEY = "merged_into"
_COUNT_COLUMNS = (
    "delivered",
    "duplicates",
    "added",
    "rejected",
    "rows_before",
    "rows_after",
)


def merge_delivery(lines: DataFrame, tables: CleanedTables, store: Store) -> DataFrame:
    """Idempotently merge a table of CSV lines and return merge statistics per dataset.

    All tables are updated atomically. If the store's clean tables differ from those written by the last merge,
    they are first rebuilt from ``tables`` and earlier deliveries are discarded.
    """
    if store.note(_MERGED_INTO_KEY) != _list_clean_table_folders(store):
        with store.publish() as txn:
            txn.withdraw(MERGE_STATS, MALFORMED, *RECEIVED.values(), *REJECTED.values())
            preparation.store_clean(tables, txn)
            txn.set_note(_MERGED_INTO_KEY, _list_clean_table_folders(txn))

    lines = ingest.filter_known_datasets(lines)
    checksum_expr = (
        "sum(CAST(xxhash64(dataset, file_name, line_no, line_text) AS decimal(28,0)))"
    )
    digest = literal(
        lines.selectExpr(f"concat_ws(':', count(*), {checksum_expr})").first()[0]
    )
    if (
        MERGE_STATS not in store
        or store.read(MERGE_STATS).filter(f"delivery = {digest}").isEmpty()
    ):
        with store.publish() as txn:
            txn.append(
                MERGE_STATS,
                _merge(lines, tables, txn).selectExpr("*", f"{digest} AS delivery"),
            )
            txn.set_note(_MERGED_INTO_KEY, _list_clean_table_folders(txn))
    return store.read(MERGE_STATS).filter(f"delivery = {digest}").drop("delivery")


def _list_clean_table_folders(store: Snapshot) -> list[dict]:
    return [store.folders(name) for name in CLEAN.values()]


def _merge(lines: DataFrame, tables: CleanedTables, txn: WriteTransaction) -> DataFrame:
    headers = materialize(ingest.extract_file_headers(lines))
    txn.append(MALFORMED, ingest.find_malformed_lines(lines, headers))
    earlier = {dataset: _read_raw_history(dataset, tables, txn) for dataset in DATASETS}
    parse_tasks = (
        partial(_parse_incoming_records, lines, headers, dataset, earlier[dataset])
        for dataset in DATASETS
    )
    incoming = dict(
        zip(DATASETS, run_concurrently(txn.spark, parse_tasks), strict=True)
    )
    new_records = {
        dataset: incoming[dataset].filter("is_new").select(*schemas.COLUMNS[dataset])
        for dataset in DATASETS
    }
    all_records = {
        dataset: union_by_name([earlier[dataset], new_records[dataset]])
        for dataset in DATASETS
    }

    def merge_dataset(dataset: str) -> DataFrame:
        before_merge = txn.read(CLEAN[dataset])
        records = union_by_name(
            [
                _find_affected_records(dataset, earlier[dataset], new_records),
                new_records[dataset],
            ]
        )
        _store(
            dataset,
            CleanedTables(
                all_records | {dataset: materialize(records)}, tables.settings
            ),
            txn,
        )
        txn.append(RECEIVED[dataset], new_records[dataset])
        return _reconcile_records(dataset, incoming[dataset], before_merge, txn)

    merge_stats = union_by_name(
        run_concurrently(
            txn.spark, (partial(merge_dataset, dataset) for dataset in DATASETS)
        )
    )
    return summarise(
        merge_stats,
        "dataset",
        **{name: f"sum({name})" for name in (*_COUNT_COLUMNS, "revenue")},
    )


def _read_raw_history(
    dataset: str, tables: CleanedTables, store: Snapshot
) -> DataFrame:
    """Read a dataset's raw records, plus the records with new IDs from earlier deliveries."""
    raw = tables.raw[dataset]
    return (
        union_by_name([raw, store.read(RECEIVED[dataset])])
        if RECEIVED[dataset] in store
        else raw
    )


def _filter_by_key(
    df: DataFrame, key: str, keys_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Return the rows whose ``key`` is in ``keys_df``, or the unmatched rows if ``how`` is ``left_anti``."""
    return filter_by_keys(
        df, keys_df, key, how, spread_by=f"{df.columns[0]}, spark_partition_id()"
    )


def _parse_incoming_records(
    lines: DataFrame, headers: DataFrame, dataset: str, earlier: DataFrame
) -> DataFrame:
    """Parse a dataset's well-formed records and flag the first occurrence of each unseen ID as ``is_new``."""
    key = PRIMARY_KEYS[dataset]
    records = materialize(ingest.records(lines, headers, dataset))
    deduplicated = first_per_group(
        records.filter(f"{key} IS NOT NULL"), [key], "file_name, line_no"
    )
    new_records = deduplicated.join(
        _filter_by_key(earlier.select(key), key, records).distinct(), key, "left_anti"
    )
    flagged = records.join(
        new_records.selectExpr("file_name", "line_no", "true AS is_new"),
        ["file_name", "line_no"],
        "left",
    )
    return materialize(flagged.fillna({"is_new": False}))


def _find_affected_records(
    dataset: str, earlier: DataFrame, new_records: Mapping[str, DataFrame]
) -> DataFrame:
    """Return all earlier records for IDs where any record references a new parent. Only fact tables are affected."""
    if dataset not in (TRANSACTIONS, INTERACTIONS):
        return earlier.limit(0)
    key = PRIMARY_KEYS[dataset]
    child_records = (
        _filter_by_key(earlier, PRIMARY_KEYS[parent], new_records[parent])
        for parent in schemas.REFERENCES[dataset]
    )
    return _filter_by_key(
        earlier, key, materialize(union_by_name(child_records).select(key))
    )


def _store(dataset: str, tables: CleanedTables, txn: WriteTransaction) -> None:
    """Upsert a dataset's clean rows into its stored table, rewriting it only if existing rows are replaced."""
    use_purchases_table = dataset == TRANSACTIONS and CLEAN_PURCHASES in txn
    key = PRIMARY_KEYS[dataset]
    table_name = CLEAN_PURCHASES if use_purchases_table else CLEAN[dataset]
    stored = txn.read(table_name)
    if dataset == TRANSACTIONS:
        cleaned = cleaning.backfill_city(
            tables.purchases, tables.customers, tables.raw[dataset]
        )
    else:
        cleaned = (
            tables.interactions if dataset == INTERACTIONS else getattr(tables, dataset)
        )
    cleaned = materialize(cleaned.select(*stored.columns))
    if _filter_by_key(stored.select(key), key, cleaned).isEmpty():
        txn.append(table_name, cleaned)
    else:
        txn.replace(
            table_name,
            union_by_name([cleaned, _filter_by_key(stored, key, cleaned, "left_anti")]),
        )
    if use_purchases_table:
        txn.withdraw(CLEAN[dataset])
        txn.adopt(CLEAN[dataset], table_name, columns=cleaning.TRANSACTION_COLUMNS)


def _reconcile_records(
    dataset: str, incoming: DataFrame, before_merge: DataFrame, txn: WriteTransaction
) -> DataFrame:
    """Append dropped records to the rejected table with a ``reason``, and return reconciliation counts."""
    key = PRIMARY_KEYS[dataset]
    after_merge = txn.read(CLEAN[dataset])
    stored_keys = materialize(
        _filter_by_key(
            after_merge.selectExpr(key, "true AS is_stored"),
            key,
            incoming.filter("is_new"),
        )
    )
    reason_expr = f"""CASE
        WHEN {key} IS NULL THEN 'missing_id'
        WHEN NOT is_new THEN 'duplicate'
        WHEN is_stored IS NULL THEN 'dropped_in_cleaning'
    END"""
    flagged = lookup(incoming, stored_keys, key, spread_by="file_name, line_no")
    classified = flagged.selectExpr(
        "* EXCEPT (is_new, is_stored)", f"{reason_expr} AS reason"
    )
    txn.append(REJECTED[dataset], classified.filter("reason IS NOT NULL"))
    revenue_agg = (
        {"revenue": "coalesce(sum(transaction_amount), 0)"}
        if dataset == TRANSACTIONS
        else {}
    )
    outcome_aggs = {
        "delivered": "count(*)",
        "duplicates": "count_if(reason = 'duplicate')",
        "added": "count_if(reason IS NULL)",
        "rejected": "count_if(reason != 'duplicate')",
    }
    agg_specs = [
        (classified, outcome_aggs),
        (before_merge, {"rows_before": "count(*)"}),
        (after_merge, {"rows_after": "count(*)", **revenue_agg}),
    ]
    return union_by_name(
        summarise(df, dataset=literal(dataset), **aggs) for df, aggs in agg_specs
    )
