"""Tests for failure recovery and out-of-order data. Every stream's final result is compared with SQL elsewhere."""

import uuid
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spendlens import cli
from spendlens.sources.files import Folder
from spendlens.sources.store import Store
from spendlens.streaming import feeds, jobs
from spendlens.streaming.replay import replay
from tests.sample_data import (
    arrow_table,
    interaction,
    transaction,
    with_default_tables,
    write_folder,
)
from tests.support import collect_as_dict, get_physical_plan, rows, build_cleaned_tables


def write_feed_file(landing_dir, feed, records) -> None:
    """Write records to a feed's folder atomically, using a hidden file name until the write completes."""
    (landing_dir / feed).mkdir(parents=True, exist_ok=True)
    if records:
        pq.write_table(arrow_table(feed, records), landing_dir / feed / "_arriving")
        (landing_dir / feed / "_arriving").rename(
            landing_dir / feed / f"{uuid.uuid4().hex}.parquet"
        )


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that writes feed files, runs a job as if after a restart and returns the store."""

    def run(job, **records) -> Store:
        for feed in job.feeds:
            write_feed_file(tmp_path / "landing", feed, records.get(feed))
        store = Store(spark, str(tmp_path / "out"))
        feeds.start(
            job, str(tmp_path / "landing"), build_cleaned_tables(spark), store
        ).awaitTermination()
        return store

    return run


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_batch_is_committed_exactly_once_after_crash(deliver, monkeypatch, published):
    job = jobs.CleanTransactions()
    original_create_text = Folder.create_text
    deliver(job, transactions=[transaction(1, amount=-1.0), transaction(2)])

    def crash(*args):
        if published:
            original_create_text(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "create_text", crash)
        deliver(
            job,
            transactions=[
                transaction(2),
                transaction(3, transaction_id="T1"),
                transaction(4, "2025-08-01"),
            ],
        )
    store = deliver(job, transactions=[transaction(5, transaction_id="T4")])
    assert rows(job.result(store), "transaction_id") == [("T2",), ("T4",)]
    assert rows(store.read(job.quarantine), "row_seq", "reason", "row_count") == [
        (1, "negative_amount", 1),
        (2, "duplicate", 1),
        (3, "duplicate", 1),
        (5, "duplicate", 1),
    ]


def test_redemption_match_is_updated_when_better_candidate_arrives(deliver):
    job = jobs.RedemptionMatches()

    def run_matching(**records):
        return collect_as_dict(
            job.result(deliver(job, **records)), "interaction_id", "transaction_id"
        )

    def make_purchase(row_seq, day):
        return transaction(row_seq, day, campaign_id="K1")

    redemptions = [interaction(1, day="2026-01-28"), interaction(2, day="0001-01-01")]
    initial_purchases = [make_purchase(1, "2026-02-05"), make_purchase(2, "2025-08-01")]
    assert run_matching(
        campaign_interactions=redemptions, transactions=initial_purchases
    ) == {"I1": None, "I2": None}
    assert run_matching(transactions=[make_purchase(3, "2026-02-04")]) == {
        "I1": "T3",
        "I2": None,
    }
    late_records = {
        "campaign_interactions": [interaction(3, day="2025-07-25")],
        "transactions": [make_purchase(4, "2026-01-28")],
    }
    assert run_matching(**late_records) == {"I1": "T4", "I2": None, "I3": "T2"}


def test_alert_threshold_persists_across_restarts_and_historical_duplicates_never_alert(
    spark, deliver, tmp_path
):
    job = jobs.AmountAlerts(live_from=date(2026, 2, 1))
    live_fields = {"load_date": date(2026, 2, 1)}
    history = [*(transaction(seq) for seq in range(8)), transaction(8, amount=9000.0)]
    job.calibrate(
        build_cleaned_tables(spark, transactions=history),
        Store(spark, str(tmp_path / "out")),
    )
    store = deliver(job, transactions=history)
    job.calibrate(
        build_cleaned_tables(spark, transactions=[transaction(1, amount=1e6)]), store
    )
    new_records = [
        transaction(9, amount=9000.0, transaction_id="T8", **live_fields),
        transaction(10, amount=500.0, **live_fields),
    ]
    alerts_df = job.result(deliver(job, transactions=new_records))
    assert rows(alerts_df, "transaction_id", "baseline", "severity") == [
        ("T10", 100.0, "Medium")
    ]


def test_replay_is_idempotent_and_preserves_session_config(spark, tmp_path):
    tables = build_cleaned_tables(
        spark, transactions=[transaction(seq) for seq in (-(2**63), 0, 2**63 - 1)]
    )
    versions, original_conf = [], spark.conf.getAll
    for _ in range(2):
        store = Store(spark, str(tmp_path))
        assert rows(replay(jobs.DailyRevenue(), tables, store), "transactions") == [
            (3,)
        ]
        versions.append(store.version)
    assert versions[0] == versions[1]
    assert spark.conf.getAll == original_conf


def test_processing_time_stream_can_be_resumed_from_cli(spark, tmp_path):
    job = jobs.CustomerActivity()
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "out")
    write_feed_file(landing_dir, "transactions", [transaction(1, "2026-03-01")])
    query = feeds.start(
        job,
        str(landing_dir),
        build_cleaned_tables(spark),
        Store(spark, output_dir),
        2,
        processingTime="1 second",
    )
    try:
        query.processAllAvailable()
        write_feed_file(
            landing_dir,
            "transactions",
            [transaction(1, "2026-03-01"), transaction(2, "2025-09-01")],
        )
        query.processAllAvailable()
    finally:
        query.stop()

    write_feed_file(
        landing_dir,
        "transactions",
        [transaction(3, transaction_id="T2"), transaction(4, customer_id="C2")],
    )
    data_dir = write_folder(tmp_path / "in", with_default_tables())
    cli.main(
        [
            "stream",
            job.name,
            "--input",
            data_dir,
            "--landing",
            str(landing_dir),
            "--output",
            output_dir,
        ]
    )
    assert rows(
        job.result(Store(spark, output_dir)), "customer_id", "last_txn", "frequency"
    ) == [
        ("C1", date(2026, 3, 1), 2),
        ("C2", date(2026, 1, 10), 1),
    ]


def test_replay_rerun_processes_new_records(spark, tmp_path):
    records = [
        transaction(2),
        transaction(4),
        transaction(3),
        transaction(9, transaction_id="T2"),
        transaction(10),
    ]
    for input_count, expected_count in ((2, 2), (5, 4)):
        tables = build_cleaned_tables(spark, transactions=records[:input_count])
        result_df = replay(
            jobs.DailyRevenue(), tables, Store(spark, str(tmp_path)), batches=2
        )
        assert rows(result_df, "transactions") == [(expected_count,)]


@pytest.mark.parametrize(
    "job", [jobs.CustomerActivity(), jobs.RedemptionMatches()], ids=lambda job: job.name
)
def test_small_batch_appends_only_changed_rows(spark, deliver, job):
    history = {
        "transactions": [
            transaction(seq, customer_id=f"C{seq}", campaign_id="K1")
            for seq in range(2, 500)
        ],
        "campaign_interactions": [
            interaction(seq, day="2026-01-20" if seq else "2026-01-09")
            for seq in range(500)
        ],
    }
    paths_before = deliver(job, **history).locations(job.table)
    paths_after = deliver(
        job, transactions=[transaction(500, campaign_id="K1")]
    ).locations(job.table)
    assert paths_after[:-1] == paths_before
    assert spark.read.parquet(paths_after[-1]).count() == 1


def test_batch_is_materialized_to_temp_files_and_cleaned_up(deliver):
    input_files = []

    class InputRecordingJob(jobs.CleanTransactions):
        def update(self, batch, writer):
            input_files.extend(
                Path(urlparse(uri).path)
                for uri in batch.raw["transactions"].inputFiles()
            )
            assert "StateStore" not in get_physical_plan(batch.transactions)
            super().update(batch, writer)

    store = deliver(InputRecordingJob(), transactions=[transaction(1), transaction(1)])
    assert rows(InputRecordingJob().result(store), "transaction_id") == [("T1",)]
    assert input_files
    assert not any(file.exists() for file in input_files)
