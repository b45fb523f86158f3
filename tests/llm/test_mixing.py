"""Tests for mixing targets against iterative redistribution, and the knapsack solver against brute force."""

import random
from collections import Counter
from itertools import cycle, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendlens.llm import mixing
from tests.llm.corpus import documents, edge_case_documents, words_of
from tests.support import rows

SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS = (5, 2, 1)


def corpus():
    rng = random.Random(5)
    sources = ["hot"] * 12 + ["Zed", "a", "a", "é", "", None, "b", "b"]
    values = [
        (n, "w " * rng.choice([40, rng.randrange(300)]), rng.choice(sources))
        for n in range(3000)
    ]
    return [
        *values,
        *((*row, "hot") for row in edge_case_documents()),
        (8000, "just three words", "0"),
        (8001, "", "void"),
    ]


def reference_mixing_targets(sizes):
    weights = dict(
        zip(sorted(sizes, key=lambda source: (source is None, source)), cycle(WEIGHTS))
    )
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        over_cap = {
            source: 3 * sizes[source]
            for source, weight in uncapped.items()
            if weight * scale > 3 * sizes[source]
        }
        if not over_cap:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= over_cap


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 5), min_size=1, max_size=4),
    st.integers(0, 200),
)
def test_knapsack_finds_total_closest_to_budget(histogram, budget):
    lengths, counts = np.array(sorted(histogram.items())).T
    selected_counts = mixing.closest_subset(
        lengths, counts, budget, np.random.default_rng(0)
    )
    totals = sorted(
        int(lengths @ choice)
        for choice in product(*(range(count + 1) for count in counts))
    )
    assert (selected_counts <= counts).all()
    assert lengths @ selected_counts == min(
        totals, key=lambda total: abs(total - budget)
    )


def test_large_source_meets_budget_exactly_and_preserves_length_distribution():
    lengths = np.arange(3, 3000, 7)
    counts = 10**11 // lengths
    budget = int(lengths @ counts) // 3
    selected_counts = mixing.fit_budget(lengths, counts, budget, seed=1)
    assert lengths @ selected_counts == budget
    assert selected_counts / counts == pytest.approx(1 / 3, rel=1e-4)


def test_every_source_meets_its_target(spark):
    values = corpus()
    sizes = Counter()
    sampled_words = Counter()
    for _, text, source in values:
        sizes[source] += len(words_of(text))
    targets = reference_mixing_targets(sizes)
    plan = mixing.plan_mix(
        documents(spark, values, SCHEMA), mixing.cycling_weights(WEIGHTS)
    ).collect()
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (n, len(words_of(t))) for n, t, _ in values
    )
    for row in plan:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.copies * row.size <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert sampled_words == {
        source: round(target) for source, target in targets.items()
    }


def test_targets_match_reference_with_high_cardinality_sources(large_spark):
    values = [
        (n, "w " * (1 + n * n % 7) ** 2, f"host {n % 20_000}") for n in range(21_000)
    ]
    sizes = Counter()
    for _, text, source in values:
        sizes[source] += len(words_of(text))
    plan = mixing.plan_mix(
        documents(large_spark, values, SCHEMA), mixing.cycling_weights(WEIGHTS)
    )
    assert dict(rows(plan, "source", "target")) == pytest.approx(
        reference_mixing_targets(sizes)
    )


def test_oversized_budget_caps_weighted_sources_at_max_passes(spark):
    docs = documents(spark, [(1, "a b", "x"), (2, "a b c", "y"), (3, "a", "z")], SCHEMA)
    plan = mixing.plan_mix(
        docs, mixing.named_weights({"x": 1, "y": 1000, "z": -1}), share=10, max_passes=2
    )
    assert rows(plan, "doc_id", "target", "taken") == [
        (1, 4.0, 4),
        (2, 6.0, 6),
        (3, 0.0, 0),
    ]


def test_mix_matches_plan_regardless_of_row_order_and_partitioning(spark, large_spark):
    values = corpus()
    weight = mixing.named_weights({"hot": 20, None: 1, "a": 0}, default=0.1)
    plan = mixing.plan_mix(documents(spark, values, SCHEMA), weight, share=0.9)
    reordered_df = documents(large_spark, values[::-1], SCHEMA)
    mixed_df = mixing.mix_documents(reordered_df, weight, share=0.9)
    expected = Counter()
    for doc_id, source, copies in rows(plan, "doc_id", "source", "copies"):
        expected[doc_id, source, "mine"] += copies
    assert mixed_df.columns == reordered_df.columns
    assert Counter(rows(mixed_df, "doc_id", "source", "copies")) == +expected
    assert "a" not in {source for _, source, _ in +expected}
    assert rows(mixing.plan_mix(reordered_df, weight, share=0.9, seed=1)) != rows(plan)


def test_empty_input_and_null_text(spark):
    weight = mixing.cycling_weights(WEIGHTS)
    assert mixing.plan_mix(documents(spark, [], SCHEMA), weight).collect() == []
    assert rows(
        mixing.plan_mix(documents(spark, [(1, None, None)], SCHEMA), weight)
    ) == [(1, 0, 0, 0.0, 0, None, 0)]
