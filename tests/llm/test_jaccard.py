"""Test the grouped prefix join against brute-force pairwise Jaccard similarity."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from spendlens.llm import jaccard
from spendlens.llm.core import staging
from tests.llm.corpus import (
    components,
    documents,
    edge_case_documents,
    generate_text,
    words_of,
)
from tests.support import assert_same_rows, rows


def shingles(text, width):
    words = words_of(text)
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(1, len(words) - width + 1))
        if words
    )


def brute_force_similar_pairs(shingle_sets, threshold):
    pairs = (
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[a] and shingle_sets[b]
    )
    overlaps = {(a, b): len(shingle_sets[a] & shingle_sets[b]) for a, b in pairs}
    similarities = {
        (a, b): Fraction(overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        for (a, b), overlap in overlaps.items()
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= Fraction(str(threshold))
    }


def generate_near_duplicates(seed, vocab_size):
    """Generate chains of near-duplicates by repeatedly editing a few words, so many pairs fall near any threshold."""
    rng = random.Random(seed)
    texts = [
        generate_text(rng, rng.choice([3, 20, 45, 80, 130]), vocab_size).split()
        for _ in range(14)
    ]
    for _ in range(330):
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[pos : pos + rng.randrange(2)] = generate_text(
                rng, rng.randrange(2), vocab_size
            ).split()
        texts.append(words)
    return list(
        zip(rng.sample(range(1000), len(texts)), map(" ".join, texts), strict=True)
    )


@pytest.mark.parametrize(
    ("width", "threshold", "vocabulary", "slice_size"),
    [(4, 0.85, 5000, 256), (1, 0.8, 25, 4)],
)
def test_components_match_brute_force(
    large_spark, monkeypatch, width, threshold, vocabulary, slice_size
):
    monkeypatch.setattr(jaccard, "_GROUPS_PER_SLICE", slice_size)
    monkeypatch.setattr(jaccard, "_SETS_PER_GROUP", slice_size // 4)
    data = [*generate_near_duplicates(width, vocabulary), *edge_case_documents()]
    shingle_sets = [shingles(text, width) for _, text in data]
    expected = []
    for index, members in components(
        range(len(shingle_sets)), brute_force_similar_pairs(shingle_sets, threshold)
    ).items():
        ids = [data[member][0] for member in members if data[member][0] is not None]
        expected.append(
            (
                data[index][0],
                len(shingle_sets[index]),
                min(ids, default=None),
                len(members),
            )
        )
    assert_same_rows(
        jaccard.near_duplicates(
            documents(large_spark, data), width, threshold
        ).collect(),
        expected,
    )


def test_full_prefix_join_finds_edges_missed_by_leader_pass(spark, monkeypatch):
    original_links_to_leaders = jaccard._PrefixJoin._links_to_leaders
    monkeypatch.setattr(
        jaccard._PrefixJoin,
        "_links_to_leaders",
        lambda join: original_links_to_leaders(join).filter("hash(a) % 3 = 0"),
    )
    data = generate_near_duplicates(11, 40)
    component_by_node = components(
        range(len(data)),
        brute_force_similar_pairs([shingles(text, 2) for _, text in data], 0.9),
    )
    canonical_ids = {
        min(data[member][0] for member in members)
        for members in component_by_node.values()
    }
    docs_df = documents(spark, data)
    assert rows(jaccard.drop_near_duplicates(docs_df.union(docs_df), 2, 0.9)) == rows(
        docs_df.filter(docs_df.doc_id.isin(canonical_ids))
    )


def test_pairs_match_brute_force_including_threshold_boundary(spark):
    boundary_words = [f"w{i}" for i in range(23)]
    data = [
        *generate_near_duplicates(7, 60),
        *(
            (2000 + length, " ".join(boundary_words[:length]))
            for length in (19, 20, 23)
        ),
    ]
    id_by_shingles = {
        shingles(text, 4): doc_id
        for doc_id, text in sorted(data, reverse=True)
        if words_of(text)
    }
    ids = list(id_by_shingles.values())
    expected = [
        (*sorted([ids[a], ids[b]]), float(similarity))
        for (a, b), similarity in brute_force_similar_pairs(
            list(id_by_shingles), 0.85
        ).items()
    ]
    pairs_df, membership_df = jaccard.find_similar_pairs(
        documents(spark, data), 4, 0.85
    )
    assert (2020, 2023, 0.85) in expected
    assert_same_rows(pairs_df.collect(), expected)
    assert_same_rows(
        membership_df.collect(),
        [(doc_id, id_by_shingles.get(shingles(text, 4))) for doc_id, text in data],
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    base_text = generate_text(random.Random(1), 100)
    candidate_counts = []
    original_verified = jaccard._PrefixJoin._verified

    def count_and_verify(join, pairs_df, *members):
        candidate_counts.append((pairs_df := staging.keep(pairs_df)).count())
        return original_verified(join, pairs_df, *members)

    monkeypatch.setattr(jaccard._PrefixJoin, "_verified", count_and_verify)
    result_df = jaccard.near_duplicates(
        documents(spark, [(n, f"{base_text} copy{n}") for n in range(3000)])
    )
    assert rows(result_df.groupBy("component_id", "component_size").count()) == [
        (0, 3000, 3000)
    ]
    assert sum(candidate_counts) < 25 * 3000


def test_handles_empty_input(spark):
    assert jaccard.near_duplicates(documents(spark, [])).collect() == []
