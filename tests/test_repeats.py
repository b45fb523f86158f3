"""Test that deduplicating a large table compares only rows with potentially duplicate keys."""

import pytest

from spendlens.operators import cleaning
from spendlens.operators.frames import first_per_group
from tests.support import rows, session_with_broadcast_threshold


@pytest.mark.parametrize(
    ("limit", "most_compared"),
    [("10k", 500), ("24", 5000)],
    ids=["roomy bitmap", "one word"],
)
def test_deduplicate_keeps_first_record_without_shuffling_unique_keys(
    spark, monkeypatch, limit, most_compared
):
    key_expr = "CASE WHEN id < 100 THEN 'hot' WHEN id < 200 THEN 'pair' || id div 2 WHEN id > 202 THEN string(id) END"
    input_df = (
        session_with_broadcast_threshold(spark, limit)
        .range(5000)
        .selectExpr(f"{key_expr} AS key", "-id AS row_seq")
    )
    compared_counts = []

    def spy_first_per_group(df, *args):
        compared_counts.append(df.count())
        return first_per_group(df, *args)

    monkeypatch.setattr(cleaning, "first_per_group", spy_first_per_group)
    assert rows(cleaning.deduplicate(input_df, "key")) == rows(
        first_per_group(input_df, ["key"], "row_seq")
    )
    assert 203 <= sum(compared_counts) <= most_compared
