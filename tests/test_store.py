"""Tests for publishing tables to the store and reading them back."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from spendlens.sources import scratch
from spendlens.sources.files import Folder
from spendlens.sources.store import MissingTableError, Store
from tests.sample_data import EDGE_CASE_TEXTS
from tests.support import create_dataframe, read_csv_records, rows


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def reopen_store(store):
    return Store(store.spark, store.folder.path)


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_round_trip_preserves_values(spark, store, file_format):
    # Synthetic edge cases that break naive CSV handling, including a row identical to the header.
    texts = [
        *EDGE_CASE_TEXTS,
        "\r",
        "a\rb",
        '"',
        '""',
        '\\"',
        "\x00x",
        "null",
        "\\N",
        "\t",
        "x" * 50_000,
        "\ufeffmark",
    ]
    values = [
        (text, Decimal("-1234567890123456.78"), date(1, 1, 1), 1e-7, text)
        for text in texts
    ]
    df = create_dataframe(
        spark,
        "a string, money decimal(18,2), day date, rate double, z string",
        [*values, (None,) * 5],
    )
    header_like_df = create_dataframe(
        spark, "a string, z string", [("a", "z"), (None, None)]
    )
    with store.publish() as writer:
        writer.replace("rough", df, file_format)
        writer.replace("words", header_like_df, file_format)
    assert rows(reopen_store(store).read("rough")) == rows(df)
    assert rows(reopen_store(store).read("words")) == rows(header_like_df)


def test_empty_csv_report_includes_header(spark, store):
    with store.publish() as writer:
        writer.replace("report", spark.range(5).filter("id < 0"), "csv")
    (folder,) = store.locations("report")
    assert [path.read_text() for path in Path(folder).glob("*.csv")] == ["id\n"]


def test_interrupted_publish_commits_nothing(spark, store):
    with store.publish() as writer:
        writer.replace("kept", spark.range(2))
    with pytest.raises(InterruptedError), store.publish() as writer:
        writer.replace("kept", spark.range(9))
        writer.replace("new", spark.range(9))
        writer.set_note("progress", 1)
        raise InterruptedError
    for reader in (store, reopen_store(store)):
        assert (
            reader.names(),
            reader.read("kept").count(),
            reader.note("progress"),
        ) == (["kept"], 2, None)
    assert store.read_optional("new") is None
    with pytest.raises(MissingTableError, match="new"):
        store.read("new")


@pytest.mark.parametrize(
    "moves_done",
    [0, 1, 2, 3],
    ids=["unlisted", "listed", "one archived", "one released"],
)
def test_fixed_path_never_exposes_partial_version_after_crash(
    spark, store, tmp_path, monkeypatch, moves_done
):
    def publish(target_store, num_rows):
        with target_store.publish() as writer:
            for name in ("marts/a", "marts/b"):
                writer.replace(name, spark.range(num_rows), "csv")

    def get_row_counts():
        return [len(read_csv_records(tmp_path / "marts" / name)) for name in "ab"]

    def move_or_crash(*args):
        if not next(allowed_moves, False):
            raise InterruptedError
        original_move(*args)

    publish(store, 2)
    publish(store, 30)
    assert get_row_counts() == [30, 30]
    original_move = Folder.move
    allowed_moves = iter([True] * moves_done)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move", move_or_crash)
        publish(store, 400)
    assert set(get_row_counts()) <= {0, 30, 400}
    expected_count = 400 if moves_done else 30
    assert reopen_store(store).read("marts/b").count() == expected_count
    reopen_store(store).release()
    assert get_row_counts() == [expected_count, expected_count]
    publish(reopen_store(store), 5)
    assert len(read_csv_records(tmp_path / "marts")) == 10
    with reopen_store(store).publish() as writer:
        writer.withdraw("marts/a")
    assert get_row_counts() == [0, 5]


def test_repeated_appends_are_compacted(spark, store):
    for i in range(27):
        with store.publish() as writer:
            writer.append("log", spark.range(i, i + (i % 3 > 0), numPartitions=1))
    assert sorted(rows(store.read("log"))) == [(i,) for i in range(27) if i % 3]
    assert sorted(store.folders("log").values()) == [
        "tier 0",
        "tier 0",
        "tier 1",
        "tier 1",
    ]


def test_store_loads_latest_committed_manifest(store):
    for i in range(12):
        with store.publish() as writer:
            writer.set_note("number", i)
    (
        Path(store.folder.path) / "_manifests" / "0000000013.json.abandoned.draft"
    ).write_text("{")
    assert reopen_store(store).note("number") == 11


def test_stale_writer_cannot_publish(store):
    stale_store = reopen_store(store)
    with store.publish() as writer:
        writer.set_note("by", "first")
    with pytest.raises(FileExistsError), stale_store.publish() as writer:
        writer.set_note("by", "second")
    assert reopen_store(store).note("by") == "first"


def test_only_specified_partitions_are_overwritten(spark, store):
    partition_expr = expr("id % 3")
    with store.publish() as writer:
        writer.write_partitions("table", spark.range(6), partition_expr)
    with store.publish() as writer:
        writer.write_partitions(
            "table", spark.range(9, 11), partition_expr, replacing=["1", "2"]
        )
    assert sorted(rows(store.read("table"))) == [(0,), (3,), (9,), (10,)]
    assert rows(store.read("table", ["2"])) == []


def test_materialize_writes_to_shared_scratch_folder(spark):
    file, *_ = scratch.materialize(spark.range(3)).inputFiles()
    assert scratch.shared_folder(spark).removeprefix("file:") in file
