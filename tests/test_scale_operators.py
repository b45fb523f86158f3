"""Tests that the join and ranking operators for large, skewed tables match their standard equivalents."""

import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from spendlens import schemas
from spendlens.operators import joins, revenue
from spendlens.operators.frames import replace_nan_with_null
from spendlens.operators.joins import BroadcastRows, SaltedRows, lookup, prepare_lookups
from spendlens.operators.ranking import (
    compute_exact_quantiles,
    with_row_number,
    compute_order_statistics,
)
from spendlens.operators.sizing import fits_broadcast, measured_bytes
from spendlens.plans.tables import CleanedTables
from spendlens.queries import reporting, sales
from spendlens.settings import Settings
from spendlens.sources.raw import RawFolder
from spendlens.sources.scratch import materialize
from tests.support import (
    create_dataframe,
    get_physical_plan,
    rows,
    session_with_broadcast_threshold,
)


def make_skewed_df(spark, size):
    """Build a DataFrame where a third of the rows have key 0 and another third have a null key."""
    return spark.range(size).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 997 END AS key"
    )


def make_lookup_df(spark):
    return spark.range(0, 900, 2).selectExpr(
        "id AS key", "explode(array('a', 'b')) AS label"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(large_spark, how):
    facts_df = make_skewed_df(large_spark, 6000)
    lookup_df = make_lookup_df(large_spark)
    expected_df = facts_df.join(lookup_df, "key", how)
    assert rows(
        lookup(facts_df, lookup_df, "key", how, spread_by="id"), *expected_df.columns
    ) == rows(expected_df)


def test_salting_splits_skewed_join_keys(large_spark):
    salted_df = SaltedRows(make_skewed_df(large_spark, 90_000), ["key"], "id").rows
    assert (
        salted_df.groupBy("key", "_salt").count().agg(F.max("count")).first()[0] < 900
    )


def test_only_tables_within_threshold_are_broadcast(spark):
    facts_df = make_skewed_df(spark, 10)
    large_df = spark.range(10**10).selectExpr("id AS key")
    assert isinstance(
        prepare_lookups(facts_df, make_lookup_df(spark), "key", spread_by="id"),
        BroadcastRows,
    )
    assert isinstance(
        prepare_lookups(facts_df, large_df, "key", spread_by="id"), SaltedRows
    )


def test_long_compressible_strings_are_not_broadcast(spark):
    names_df = materialize(
        spark.range(20_000).selectExpr(
            "id AS key", "repeat(string(id % 3), 4000) AS name"
        )
    )
    joined_df = lookup(make_skewed_df(spark, 10**7), names_df, "key", spread_by="id")
    assert not fits_broadcast(names_df)
    assert fits_broadcast(names_df.select("key"))
    assert "SortMergeJoin" in get_physical_plan(joined_df)


def test_table_size_is_remeasured_after_append(spark, tmp_path):
    results = []
    for size in (10, 20_000):
        spark.range(size).selectExpr("repeat('x', 4000) AS name").write.mode(
            "append"
        ).parquet(str(tmp_path))
        results.append(fits_broadcast(spark.read.parquet(str(tmp_path))))
    assert results == [True, False]


def test_measured_size_includes_nested_values(spark):
    text = "repeat('x', 1000)"
    nested_df = spark.range(2).selectExpr(
        f"array(struct({text} AS a), null) AS items", f"map(1, {text}) AS pairs"
    )
    assert 4000 < measured_bytes(nested_df) < 4400
    assert measured_bytes(nested_df.limit(0)) == 0


def test_order_statistics_return_every_rank_across_range_partitions(large_spark):
    values = [
        (group, value, 1 + value % 3)
        for group, size in enumerate([1, 40, 7])
        for value in range(size)
    ]
    df = create_dataframe(large_spark, "grp int, value int, copies int", values)
    stats_df = compute_order_statistics(
        df, ["value"], lambda n: range(1, n + 1), by=["grp"], weight="copies"
    )
    actual = [(row.grp, row.value) for row in sorted(stats_df.collect())]
    assert actual == [
        (group, value) for group, value, weight in values for _ in range(weight)
    ]


@pytest.mark.parametrize("size", [1, 2, 1003])
def test_exact_quantiles_match_numpy(large_spark, size):
    rng = random.Random(size)
    values = [
        rng.choice([50.0, round(rng.lognormvariate(4, 1), 1)]) for _ in range(size)
    ]
    fractions = [Fraction(0), Fraction(1, 4), Fraction(99, 100), Fraction(1)]
    actual = compute_exact_quantiles(
        create_dataframe(large_spark, "x double", [(x,) for x in [*values, None]]),
        "x",
        fractions,
    )
    assert [quantile.value for quantile in actual] == pytest.approx(
        np.quantile(values, np.array(fractions, float))
    )


def test_row_numbers_are_consecutive_across_range_partitions(large_spark):
    df = make_skewed_df(large_spark, 600).fillna({"key": -1})
    expected_df = df.selectExpr(
        "id", "row_number() OVER (PARTITION BY key ORDER BY id DESC)"
    )
    assert rows(
        with_row_number(df, ["key"], [desc("id")], "place"), "id", "place"
    ) == rows(expected_df)


def test_revenue_totals_deduplicates_before_shuffle_and_prunes_columns(
    spark, rough_dir
):
    plan = (
        sales.revenue_totals(spark, rough_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "row_number(), 1, Partial" in plan
    assert "payment_channel" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_segments_are_scored_without_window_or_shuffle(spark, rough_dir):
    plan = (
        CleanedTables.from_folder(spark, rough_dir)
        .segments._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Window" not in plan
    assert "Exchange" not in plan


def test_null_and_non_null_key_branches_reuse_deduplication_shuffle(
    large_spark, rough_dir
):
    transactions_df = CleanedTables.from_folder(large_spark, rough_dir).transactions
    transactions_df.collect()
    shuffles = [
        line
        for line in get_physical_plan(transactions_df).splitlines()
        if "Exchange hashpartitioning(transaction_id" in line
    ]
    assert len(shuffles) > 1
    assert sum("ReusedExchange" not in line for line in shuffles) == 1


def test_null_campaign_ids_skip_campaign_shuffle(large_spark, rough_dir):
    plan = get_physical_plan(sales.revenue_totals(large_spark, rough_dir))
    shuffle_input_plan = plan.split("Exchange hashpartitioning(campaign_id")[1].split(
        "Window"
    )[0]
    assert "isnotnull(campaign_id" in shuffle_input_plan


def test_spend_bins_reads_purchases_once(spark, rough_dir):
    assert (
        get_physical_plan(reporting.spend_bins(spark, rough_dir)).count(
            "Exchange hashpartitioning(transaction_id"
        )
        == 1
    )


@pytest.fixture(scope="module")
def crowded(spark, rough_dir):
    """Return the raw tables with customers, merchants and campaigns padded beyond the broadcast threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    raw = {
        dataset: RawFolder(session, rough_dir)[dataset] for dataset in schemas.DATASETS
    }
    for dataset in (schemas.CUSTOMERS, schemas.MERCHANTS, schemas.CAMPAIGNS):
        padding_df = session.range(20_000).selectExpr(
            f"'idle' || id AS {schemas.PRIMARY_KEYS[dataset]}"
        )
        raw[dataset] = materialize(
            raw[dataset].unionByName(padding_df, allowMissingColumns=True)
        )
    return raw


@pytest.mark.parametrize("table", ["purchases", "rejected", "interactions"])
def test_cleaning_returns_same_rows_for_small_and_large_dimensions(
    spark, rough_dir, crowded, table
):
    settings = Settings(drop_unknown_buyers=True)
    small = CleanedTables.from_folder(spark, rough_dir, settings)
    large = CleanedTables(crowded, settings)
    expected_df, actual_df = (
        replace_nan_with_null(getattr(tables, table)) for tables in (small, large)
    )
    assert rows(actual_df, *expected_df.columns) == rows(expected_df)


def test_large_dimensions_reshuffle_facts_only_for_category_join(crowded):
    tables = CleanedTables(crowded)
    assert (
        get_physical_plan(revenue.compute_totals(tables.purchases)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )
    assert (
        get_physical_plan(tables.interactions).count("Exchange hashpartitioning") == 1
    )
    assert (
        get_physical_plan(revenue.by_category(tables.purchases)).count("SortMergeJoin")
        == 1
    )


def test_unknown_keys_are_partially_aggregated_before_shuffle(spark, monkeypatch):
    session = session_with_broadcast_threshold(spark, "100k")
    plans = []
    lookup_df = materialize(
        session.range(0, 900, 2).selectExpr("lpad(id, 400, '0') AS key")
    )
    facts_df = make_skewed_df(session, 6000).selectExpr(
        "id", "lpad(key, 400, '0') AS key"
    )
    monkeypatch.setattr(
        joins,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or materialize(df),
    )
    matched_df = joins.filter_known_keys(
        facts_df, lookup_df, "key", spread_by="id", keys_from=facts_df
    )
    assert rows(matched_df, "id") == rows(facts_df.join(lookup_df, "key"), "id")
    (plan,) = plans
    assert "Join" not in plan
    assert "HashAggregate" in plan.split("Exchange")[-1]
