"""Run streaming jobs on the transaction and interaction feeds with exactly-once semantics.

A feed is a directory of Parquet files. New files must not contain a ``row_seq`` lower than any in an earlier batch.
Spark's state store tracks every ID without a watermark, because duplicates can arrive arbitrarily late.
Each batch's results are committed together with its batch ID, so replaying a batch after a failure
is idempotent.
"""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections import ChainMap
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property, partial
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spendlens import schemas
from spendlens.operators.frames import union_by_name, summarise
from spendlens.operators.sizing import fits_broadcast, disable_broadcast
from spendlens.plans.tables import CleanedTables
from spendlens.schemas import TRANSACTIONS
from spendlens.sources.scratch import materialize_all, staged
from spendlens.sources.store import WriteTransaction, Snapshot, Store

# The ID state outgrows executor memory, so use RocksDB. Changelog checkpointing uploads only each batch's changes.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A query captures the session config at startup, so queries must start one at a time.
_STREAM_START_LOCK = threading.Lock()


class Batch(CleanedTables):
    """The cleaned tables for one micro-batch, deduplicated against IDs from earlier batches."""

    def __init__(self, rows: DataFrame, feeds: Sequence[str], static: CleanedTables):
        records_df = rows.filter("repeated_id IS NULL")
        raw_feeds = {
            feed: records_df.filter(f"feed = '{feed}'").select(
                *schemas.raw_columns(feed)
            )
            for feed in feeds
        }
        super().__init__(ChainMap(raw_feeds, static.raw), static.settings)
        seen_ids = materialize_all(*(self._seen_before(rows, feed) for feed in feeds))
        self._known_ids = {
            feed: df if fits_broadcast(df) else disable_broadcast(df)
            for feed, df in zip(feeds, seen_ids, strict=True)
        }

    @staticmethod
    def _seen_before(rows: DataFrame, feed: str) -> DataFrame:
        """Return IDs seen in earlier batches: those whose running count exceeds their count in this batch."""
        key = schemas.PRIMARY_KEYS[feed]
        feed_df = rows.filter(f"feed = '{feed}'")
        prior_counts_df = summarise(
            feed_df,
            f"coalesce(repeated_id, {key}) AS {key}",
            sightings="sum(coalesce(sightings, -1))",
        )
        return prior_counts_df.filter("sightings > 0").select(key)

    def first_records(self, dataset: str, df: DataFrame) -> DataFrame:
        deduplicated_df = super().first_records(dataset, df)
        return deduplicated_df.join(
            self._known_ids[dataset], schemas.PRIMARY_KEYS[dataset], "left_anti"
        )

    @cached_property
    def repeated_ids(self) -> DataFrame:
        seen_ids_df = self._known_ids[TRANSACTIONS]
        return union_by_name(
            [
                super().repeated_ids.join(seen_ids_df, "transaction_id", "left_anti"),
                seen_ids_df,
            ]
        )


class FeedJob(ABC):
    """Base class for jobs that process micro-batches from one or both feeds."""

    name: ClassVar[str]
    feeds: ClassVar[tuple[str, ...]] = (TRANSACTIONS,)

    @abstractmethod
    def update(self, batch: Batch, txn: WriteTransaction) -> None:
        """Apply one micro-batch to the job's stored tables."""

    def result(self, store: Snapshot) -> DataFrame:
        """Return the job's result as of the last committed batch."""
        return store.read(self.table)

    @property
    def table(self) -> str:
        """The name of the job's output table in the store."""
        return f"live/{self.name}"


def feed_folder(landing: str, feed: str) -> str:
    """Return the landing directory for a feed."""
    return f"{landing}/{feed}"


def start(
    job: FeedJob,
    landing: str,
    static: CleanedTables,
    store: Store,
    partitions: int | None = None,
    **trigger: Any,
) -> StreamingQuery:
    """Start ``job``, or resume it from its checkpoint in ``store``.

    Args:
        job: The job to run.
        landing: The landing directory, with one subdirectory per feed.
        static: The static customer, merchant and campaign tables, plus settings.
        store: The store for the job's output and checkpoint.
        partitions: The number of state partitions for a new checkpoint. Defaults to the shuffle partition count.
        trigger: Spark trigger arguments. Defaults to ``availableNow``, which processes available data and stops.
    """
    with _stream_options(store.spark, partitions):
        return (
            _read_feeds_with_id_counts(store.spark, landing, job.feeds)
            .writeStream.outputMode("update")
            .foreachBatch(partial(_apply_batch, job, static, store))
            .option("checkpointLocation", store.folder / f"_streams/{job.name}")
            .trigger(**trigger or {"availableNow": True})
            .start()
        )


def _read_feeds_with_id_counts(
    spark: SparkSession, landing: str, feeds: Sequence[str]
) -> DataFrame:
    """Stream all feed records, plus a row with the running count (``sightings``) of each ``repeated_id`` in a batch."""
    records_df = union_by_name(
        spark.readStream.schema(schemas.raw_schema(feed))
        .parquet(feed_folder(landing, feed), recursiveFileLookup=True)
        .selectExpr("*", f"'{feed}' AS feed", f"{schemas.PRIMARY_KEYS[feed]} AS id")
        for feed in feeds
    )
    duplicates_df = summarise(
        records_df, "feed", "id AS repeated_id", sightings="count(*)"
    ).filter("sightings > 1")
    return union_by_name([records_df.drop("id"), duplicates_df])


def _apply_batch(
    job: FeedJob, static: CleanedTables, store: Store, rows: DataFrame, batch_id: int
) -> None:
    last_batch_key = f"last_batch/{job.name}"
    # Fully consume every batch, even one that is already committed, so the state store is updated. Stage rather than
    # cache: a cached batch keeps its plan, so each task reading it would report metrics for every state partition.
    with staged(rows, store.spark) as staged_df:
        if batch_id > store.note(last_batch_key, -1):
            with store.publish() as txn:
                job.update(Batch(staged_df, job.feeds, static), txn)
                txn.set_note(last_batch_key, batch_id)


@contextmanager
def _stream_options(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Temporarily set the shuffle partition count and any state store options the user has not configured."""
    with _STREAM_START_LOCK:
        options = {
            key: spark.conf.get(key, default)
            for key, default in _STATE_DEFAULTS.items()
        }
        if partitions:
            options["spark.sql.shuffle.partitions"] = str(partitions)
        original_conf = {key: spark.conf.get(key, None) for key in options}
        for key, value in options.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
