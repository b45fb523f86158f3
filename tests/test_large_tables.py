"""Test that jobs avoid unnecessary shuffles and scans when tables are too large to broadcast."""

import pytest

from spendlens import schemas
from spendlens.models import uplift
from spendlens.operators import joins, repeats, revenue
from spendlens.operators.frames import union_by_name, replace_nan_with_null
from spendlens.plans import incremental
from spendlens.plans.tables import CleanedTables
from spendlens.sources.raw import RawFolder
from spendlens.sources.scratch import materialize
from tests.support import (
    create_dataframe,
    get_physical_plan,
    rows,
    session_with_broadcast_threshold,
)


@pytest.fixture(scope="module")
def small(spark, rough_dir):
    return CleanedTables.from_folder(spark, rough_dir)


@pytest.fixture(scope="module")
def large(spark, rough_dir):
    """Return the ``rough_dir`` tables, padded with unreferenced merchants to exceed the broadcast threshold."""
    session = session_with_broadcast_threshold(spark, "100k")
    raw = dict(RawFolder(session, rough_dir))
    padding_df = session.range(20_000).selectExpr("'idle' || id AS merchant_id")
    raw[schemas.MERCHANTS] = materialize(
        raw[schemas.MERCHANTS].unionByName(padding_df, allowMissingColumns=True)
    )
    return CleanedTables(raw)


def test_hot_key_is_flagged_as_duplicate_without_counting(spark):
    key_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id < 4 THEN 'pair' ELSE string(id) END AS key"
    df = (
        session_with_broadcast_threshold(spark, "100k")
        .range(40_000)
        .selectExpr(key_expr)
    )
    digests_df = repeats._find_duplicate_digests(df, "key")
    assert sorted(row.records or 0 for row in digests_df.collect()) == [0, 2]
    unique_df, candidates_df = repeats.split_duplicate_candidates(df, "key")
    assert candidates_df.filter("key IN ('hot', 'pair')").count() == 20_002
    assert unique_df.count() + candidates_df.count() == 40_000


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_filter_by_large_key_set_skips_shuffle_for_unmatched_rows(
    spark, monkeypatch, how
):
    session = session_with_broadcast_threshold(spark, "10k")
    shuffled_counts = []
    salted_cls = joins.SaltedRows
    stored_df = session.range(20_000).selectExpr("id", "string(nullif(id, 7)) AS key")
    keys_df = session.range(0, 20_000, 20).selectExpr(
        "explode(array(string(id), string(id), NULL)) AS key"
    )
    monkeypatch.setattr(
        joins,
        "SaltedRows",
        lambda df, *args: shuffled_counts.append(df.count()) or salted_cls(df, *args),
    )
    actual_df = joins.filter_by_keys(stored_df, keys_df, "key", how, spread_by="id")
    assert rows(actual_df, "id") == rows(stored_df.join(keys_df, "key", how), "id")
    assert 1000 <= sum(shuffled_counts) < 2500


def test_monthly_deliveries_use_partition_pruning(small):
    raw_df = small.raw[schemas.TRANSACTIONS]
    delivery_dfs = [df for _, df in incremental.iter_monthly_deliveries(raw_df)]
    assert all(
        "PartitionFilters: [isnotnull(arrival" in get_physical_plan(df)
        for df in delivery_dfs
    )
    assert rows(replace_nan_with_null(union_by_name(delivery_dfs))) == rows(
        replace_nan_with_null(raw_df)
    )


def test_partial_broadcast_skips_shuffle_for_hot_keys(spark, monkeypatch):
    session = session_with_broadcast_threshold(spark, "10k")
    shuffled_counts = []
    salted_cls = joins.SaltedRows
    facts_df = session.range(9000).selectExpr(
        "id", "nullif(if(id % 3 = 0, id, id % 100), 6) AS key"
    )
    lookup_df = session.range(5, 5000).selectExpr(
        "id AS key", "explode(array('a', 'b')) AS label"
    )
    monkeypatch.setattr(
        joins,
        "SaltedRows",
        lambda df, *args: shuffled_counts.append(df.count()) or salted_cls(df, *args),
    )
    actual_df = joins.lookup_with_partial_broadcast(
        facts_df, lookup_df, "key", spread_by="id", keys_from=facts_df
    )
    assert rows(actual_df) == rows(facts_df.join(lookup_df, "key", "left"))
    assert 0 < sum(shuffled_counts) < 3300


def test_multi_year_exposure_aggregation_avoids_object_hash_aggregate(spark):
    weekly_rows = [
        ("C1", "Dining", week, 2.0, 1, week != 5) for week in (130, 0, 5, 63, 64)
    ]
    schema = "customer_id string, category string, week bigint, spend double, offers bigint, exposed boolean"
    spend_df = uplift._aggregate_spend_by_exposure(
        create_dataframe(spark, schema, weekly_rows), 131
    )
    assert "ObjectHashAggregate" not in get_physical_plan(spend_df)
    assert rows(spend_df, "exposed_weeks", "exposed_spend", "other_spend") == [
        ([0, 63, 64, 130], 8.0, 2.0)
    ]
