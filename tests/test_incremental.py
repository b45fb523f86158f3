"""Test that incremental loads match a full reload, regardless of record arrival order."""

import random
from datetime import date

import pytest

from spendlens.operators.frames import cast_totals_to_double
from spendlens.plans import analysis, incremental
from spendlens.plans.tables import CleanedTables
from spendlens.queries import live
from spendlens.sources.store import Store
from tests.sample_data import (
    generate_skewed_tables,
    transaction,
    with_default_tables,
    write_folder,
)
from tests.support import assert_matches_sql, assert_same_rows, rows, sql_result

LOAD_DATES = (date(2026, 5, 31), date(2026, 6, 30), date(2026, 7, 1))


@pytest.fixture(scope="module")
def arrived_by(tmp_path_factory):
    """Map each load date to a folder of all records loaded by then. Arrival order is independent of ``row_seq``."""
    tables = generate_skewed_tables()
    for record in tables["transactions"]:
        record["load_date"] = random.Random(record["row_seq"]).choice(LOAD_DATES)
    tables["transactions"] += [
        transaction(
            9002,
            transaction_id="Taken",
            customer_id="Loser",
            merchant_id="M00",
            load_date=LOAD_DATES[0],
        ),
        transaction(
            9001,
            transaction_id="Taken",
            customer_id="Winner",
            merchant_id="M00",
            load_date=LOAD_DATES[2],
        ),
    ]
    return {
        day: write_folder(
            tmp_path_factory.mktemp("arrived"),
            tables
            | {
                "transactions": [
                    record
                    for record in tables["transactions"]
                    if record["load_date"] <= day
                ]
            },
        )
        for day in LOAD_DATES
    }


def test_totals_match_full_reload_after_each_delivery(spark, arrived_by, tmp_path):
    expected, before = [], {}
    for day, folder in arrived_by.items():
        after = {
            month: (count, revenue)
            for month, count, revenue in sql_result(
                folder, "revenue_by_month"
            ).fetchall()
        }
        for month in after.keys() | before.keys():
            old = before.get(month, (0, 0.0))
            new = after.get(month, (0, 0.0))
            if new != old:
                expected.append(
                    (
                        f"{day:%Y-%m}",
                        month,
                        *new,
                        new[0] - old[0],
                        round(new[1] - old[1], 2),
                    )
                )
        before = after
    full_dir = arrived_by[LOAD_DATES[-1]]
    for _ in range(2):
        assert_same_rows(
            live.incremental_transaction_load(
                spark, full_dir, output=str(tmp_path)
            ).collect(),
            expected,
        )
    store = Store(spark, str(tmp_path))
    assert store.version == len(LOAD_DATES)
    assert_matches_sql(
        incremental.read_stored_purchases(store), full_dir, "clean_transactions"
    )
    incremental.refresh_segments(store)
    assert_matches_sql(
        cast_totals_to_double(store.read(analysis.STORED_SEGMENTS)),
        full_dir,
        "rfm_segments",
    )


def test_load_rewrites_only_affected_partitions_and_can_empty_a_month(spark, tmp_path):
    records = [
        transaction(5, "2025-09-01"),
        transaction(6, "2025-10-01"),
        transaction(7, "2025-11-01", amount=-1.0),
        transaction(1, "never", transaction_id="T5", load_date=date(2026, 2, 1)),
        transaction(8, "2025-11-01", transaction_id="T7", load_date=date(2026, 2, 1)),
    ]
    tables = CleanedTables.from_folder(
        spark, write_folder(tmp_path / "in", with_default_tables(transactions=records))
    )
    store = Store(spark, str(tmp_path / "out"))
    january, february = incremental.iter_monthly_deliveries(tables.raw["transactions"])
    incremental.load_delivery(store, *january, tables)
    october_locations = store.locations(incremental.LEDGER, ["2025-10"])
    incremental.load_delivery(store, *february, tables)
    incremental.load_delivery(store, "sent again", tables.raw["transactions"], tables)
    assert store.locations(incremental.LEDGER, ["2025-10"]) == october_locations
    assert rows(incremental.get_restatements(store)) == [
        ("2026-01", "2025-09", 1, 100, 1, 100),
        ("2026-01", "2025-10", 1, 100, 1, 100),
        ("2026-02", "2025-09", 0, 0, -1, -100),
    ]


def test_incremental_rfm_refresh_matches_full_recompute(spark, arrived_by, tmp_path):
    full_dir = arrived_by[LOAD_DATES[2]]
    snapshots = (
        sql_result(arrived_by[day], "rfm_segments").fetchall() for day in LOAD_DATES[1:]
    )
    before, after = ({row[0]: row for row in snapshot} for snapshot in snapshots)

    def build_change_row(customer_id):
        old = before.get(customer_id, [None] * 8)
        new = after.get(customer_id, [None] * 8)
        status = (
            "added"
            if old[7] is None
            else (
                "removed"
                if new[7] is None
                else "stayed" if old[7] == new[7] else "moved"
            )
        )
        return (customer_id, old[7], new[7], *new[1:4], status)

    expected = [
        build_change_row(customer_id) for customer_id in before.keys() | after.keys()
    ]
    assert {row[-1] for row in expected} == {"added", "removed", "stayed", "moved"}
    for _ in range(2):
        assert_same_rows(
            live.incremental_rfm_refresh(
                spark, full_dir, output=str(tmp_path)
            ).collect(),
            expected,
        )
    stored_df = Store(spark, str(tmp_path)).read(analysis.STORED_SEGMENTS)
    assert_matches_sql(cast_totals_to_double(stored_df), full_dir, "rfm_segments")


@pytest.mark.parametrize(
    "query", [live.incremental_transaction_load, live.incremental_rfm_refresh]
)
def test_rerun_completes_partially_loaded_month(spark, tmp_path, query):
    records = [
        transaction(
            seq,
            f"2026-0{1 + seq % 5}-01",
            10.0 * seq,
            customer_id=f"C{seq % 7}",
            load_date=day,
        )
        for seq, day in enumerate(
            [date(2026, 6, 5)] * 9 + [date(2026, 7, 5)] * 9 + [date(2026, 7, 20)] * 9, 1
        )
    ]
    records.append(transaction(0, transaction_id="T12", load_date=date(2026, 7, 21)))
    partial_dir, full_dir = (
        write_folder(tmp_path / str(n), with_default_tables(transactions=records[:n]))
        for n in (18, 28)
    )
    query(spark, partial_dir, output=str(tmp_path / "out"))
    assert rows(query(spark, full_dir, output=str(tmp_path / "out"))) == rows(
        query(spark, full_dir)
    )
    assert (
        incremental.read_stored_purchases(Store(spark, str(tmp_path / "out"))).count()
        == 27
    )


@pytest.mark.parametrize(
    "numbers", [[], [17, 40_000, *range(99_000, 99_300)], range(0, 100_000, 700)]
)
def test_id_range_predicate_covers_delivery_and_is_selective(spark, numbers):
    ledger_df = spark.range(100_000).selectExpr(
        "id", "format_string('T%07d', id) AS transaction_id"
    )
    matched_ids = {
        row_id
        for (row_id,) in rows(
            ledger_df.filter(
                incremental.build_id_range_predicate(
                    ledger_df.filter(ledger_df.id.isin(*numbers))
                )
            ),
            "id",
        )
    }
    assert matched_ids >= set(numbers)
    assert isinstance(numbers, range) or matched_ids == set(numbers)
