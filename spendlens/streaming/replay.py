"""Backfill a streaming job from stored raw tables, using the same code path as live data."""

import uuid
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame

from spendlens.concurrency import run_concurrently
from spendlens.functions.literals import literal_list
from spendlens.operators.frames import summarise
from spendlens.operators.joins import lookup
from spendlens.operators.sizing import estimate_task_count
from spendlens.plans.tables import CleanedTables
from spendlens.sources.scratch import materialize
from spendlens.sources.store import Store
from spendlens.streaming import feeds

_QUANTILE_ACCURACY = 100


def replay(
    job: feeds.FeedJob, tables: CleanedTables, store: Store, batches: int = 3
) -> DataFrame:
    """Replay the raw feeds in ``tables`` through ``job`` in ``batches`` ordered by ``row_seq``, and return its result.

    The job stops after each batch and resumes from its checkpoint for the next, as in a scheduled run.
    Landed batches are kept in ``store``, so a rerun lands only the missing records,
    whether the previous run was interrupted or the raw tables have grown.
    """
    landing = f"_landing/{job.name}"
    num_partitions = max(estimate_task_count(tables.raw[feed]) for feed in job.feeds)

    def process_available_data() -> None:
        feeds.start(
            job, store.folder / landing, tables, store, num_partitions
        ).awaitTermination()

    def plan_batches(feed: str) -> list[DataFrame]:
        raw_df = tables.raw[feed]
        feed_dir = feeds.feed_folder(landing, feed)
        if not store.folder.has(f"{feed_dir}/0"):
            return _split_into_batches(raw_df, batches) or [raw_df]
        landed_df = store.spark.read.schema("row_seq bigint").parquet(
            store.folder / feed_dir, recursiveFileLookup=True
        )
        missing_df = lookup(
            raw_df,
            landed_df.distinct(),
            "row_seq",
            "left_anti",
            spread_by="spark_partition_id()",
        )
        return _split_into_batches(materialize(missing_df), batches)

    def write_batch(feed: str, batch_df: DataFrame) -> None:
        staging_dir = f"{landing}/_arriving/{uuid.uuid4().hex}"
        feed_dir = feeds.feed_folder(landing, feed)
        batch_df.write.parquet(store.folder / staging_dir)
        store.folder.move(
            staging_dir,
            f"{feed_dir}/{sum(1 for _ in store.folder.names(f'{feed_dir}/*'))}",
        )

    feed_batches = run_concurrently(
        store.spark, (partial(plan_batches, feed) for feed in job.feeds)
    )
    for index in range(max(1, *map(len, feed_batches))):
        pending = [
            (feed, dfs[index])
            for feed, dfs in zip(job.feeds, feed_batches, strict=True)
            if index < len(dfs)
        ]
        run_concurrently(
            store.spark, (partial(write_batch, *feed_batch) for feed_batch in pending)
        )
        process_available_data()
    return job.result(store)


def _split_into_batches(df: DataFrame, batches: int) -> list[DataFrame]:
    """Split ``df`` into ``row_seq`` ranges with roughly equal row counts. Return an empty list if it has no rows."""
    quantiles = literal_list(i / batches for i in range(1, batches + 1))
    upper_bounds = (
        summarise(
            df,
            ends=f"percentile_approx(row_seq, array({quantiles}), {_QUANTILE_ACCURACY})",
        )
        .first()
        .ends
    )
    if upper_bounds is None:
        return []
    predicates = [
        "false",
        *(f"row_seq <= {bound}" for bound in upper_bounds[:-1]),
        "true",
    ]
    return [
        df.filter(f"NOT {previous} AND {current}")
        for previous, current in pairwise(predicates)
    ]
