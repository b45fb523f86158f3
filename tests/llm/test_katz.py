"""Tests for the sharded Katz backoff model against a dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest

from spendlens.llm import katz
from spendlens.llm.core import blocks
from tests.llm.corpus import (
    documents,
    nulls_last,
    edge_case_documents,
    generate_text,
    words_of,
)

START = "< s>"
END = "< /s>"
UNKNOWN = "< unknown>"


class ReferenceKatzModel:
    """Textbook Katz model that computes each backoff weight by summing lower-order probabilities."""

    def __init__(self, texts, order, cutoff=5):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for skip in range(order):
                    self.followers[context[skip:]][word] += 1
        self.shares = {}
        for size in range(order):
            n = Counter(
                count
                for context, counts in self.followers.items()
                if len(context) == size
                for count in counts.values()
            )
            cutoff_ratio = (cutoff + 1) * n[cutoff + 1] / n[1] if n[1] else 1
            for count in range(1, cutoff + 1):
                if n[count] and cutoff_ratio < 1:
                    discount = (
                        (count + 1) * n[count + 1] / n[count] / count - cutoff_ratio
                    ) / (1 - cutoff_ratio)
                    self.shares[size, count] = discount if 0 < discount <= 1 else 1
        self.distribution = cache(self.distribution)

    def events(self, text):
        tokens = [*[START] * (self.order - 1), *words_of(text), END]
        return [
            (tuple(tokens[i - self.order + 1 : i]), tokens[i])
            for i in range(self.order - 1, len(tokens))
        ]

    def distribution(self, context):
        counts = self.followers.get(context, Counter())
        discounted = {
            word: count * self.shares.get((len(context), count), 1)
            for word, count in counts.items()
        }
        total = counts.total() + (discounted == counts)
        backoff_mass = (
            1 - math.fsum(self.probability(context[1:], word) for word in discounted)
            if context
            else 1
        )
        return {word: count / total for word, count in discounted.items()}, (
            1 - math.fsum(discounted.values()) / total
        ) / backoff_mass

    def probability(self, context, word):
        probs, backoff_weight = self.distribution(context)
        return probs.get(word) or backoff_weight * (
            self.probability(context[1:], word) if context else 1
        )

    def scores(self, text):
        unigrams = self.followers[()]
        events = self.events(text)
        denominator = unigrams.total() + len(unigrams) + 1
        return (
            len(events),
            sum(word in unigrams for _, word in events),
            sum(math.log10((unigrams[word] + 1) / denominator) for _, word in events),
            sum(math.log10(self.probability(*event)) for event in events),
        )


def assert_scores(spark, model, reference, values):
    actual = [
        (*nulls_last(doc_id), *scores)
        for doc_id, *scores in katz.score_katz(
            documents(spark, values), model
        ).collect()
    ]
    expected = [
        (*nulls_last(doc_id), *reference.scores(text)) for doc_id, text in values
    ]
    assert sorted(actual) == [pytest.approx(row, rel=1e-9) for row in sorted(expected)]


def training_texts():
    rng = random.Random(6)
    return [
        *(generate_text(rng, rng.randrange(80), 900) for _ in range(150)),
        None,
        "",
        "hot pair " * 500,
    ]


def test_good_turing_discounts_reserve_singleton_mass():
    counts = [1000, 400, 220, 140, 100, 75]
    discounts = katz.good_turing_discounts(counts)
    assert discounts[0] == pytest.approx((0.8 - 0.45) / 0.55)
    assert sum(
        (1 - d) * count * counts[count - 1] for count, d in enumerate(discounts, 1)
    ) == pytest.approx(1000)
    assert (
        katz.good_turing_discounts([0, 3, 0])
        == katz.good_turing_discounts([5, 0, 0])
        == [1, 1]
    )


def test_reference_model_is_normalised_for_all_context_types():
    reference = ReferenceKatzModel(training_texts(), 3)
    for context in [
        (),
        ("hot",),
        ("lo",),
        (START, START),
        ("hot", "pair"),
        ("lo", "lo"),
        (UNKNOWN, "mi"),
    ]:
        total = sum(
            reference.probability(context, word)
            for word in [*reference.followers[()], UNKNOWN]
        )
        assert total == pytest.approx(1, abs=1e-12)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_saved_model_scores_match_reference(spark, tmp_path, order):
    texts = training_texts()
    path = str(tmp_path / "model")
    katz.train_katz(documents(spark, enumerate(texts)), path, order)
    values = [
        *enumerate(texts[::5]),
        *edge_case_documents(),
        (500, "pair hot hot PAIR never seen"),
    ]
    assert_scores(
        spark,
        katz.KatzModel.load(spark, path),
        ReferenceKatzModel(texts, order),
        values,
    )


def test_small_model_scores_large_corpus_across_many_blocks(spark, monkeypatch):
    texts = training_texts()
    model = katz.train_katz(documents(spark, enumerate(texts[:20])))
    monkeypatch.setattr(katz, "_BLOCK_BYTES", 2000)
    monkeypatch.setattr(blocks, "_KEYS_PER_SHARD", 300)
    assert_scores(
        spark, model, ReferenceKatzModel(texts[:20], 2), list(enumerate(texts))
    )


def test_large_model_is_shuffled_one_shard_range_at_a_time(spark, monkeypatch):
    texts = training_texts()
    shard_fractions = []
    original_replies = blocks._replies

    def spy_replies(requests_df, lookup, total_keys, shard_range):
        if len(lookup.table.keys) == 3:
            shard_fractions.append(
                (shard_range.last - shard_range.first + 1) / shard_range.shards
            )
        return original_replies(requests_df, lookup, total_keys, shard_range)

    monkeypatch.setattr(blocks, "_replies", spy_replies)
    monkeypatch.setattr(blocks, "_KEYS_PER_SHARD", 600)
    model = katz.train_katz(documents(spark, enumerate(texts[20:])), order=3)
    assert_scores(
        spark, model, ReferenceKatzModel(texts[20:], 3), list(enumerate(texts))
    )
    assert max(shard_fractions) < 0.6
    assert sum(shard_fractions) == pytest.approx(1)


def test_training_needs_no_lookups_and_scoring_looks_up_each_token_once(
    spark, monkeypatch
):
    texts = training_texts()
    calls = []
    original_replies = blocks._replies

    def spy_replies(requests_df, lookup, total_keys, shard_range):
        calls.append(("token" in requests_df.columns, lookup.table.keys))
        return original_replies(requests_df, lookup, total_keys, shard_range)

    monkeypatch.setattr(blocks, "_replies", spy_replies)
    model = katz.train_katz(documents(spark, enumerate(texts)), order=3)
    assert calls == []
    assert_scores(
        spark,
        model,
        ReferenceKatzModel(texts, 3),
        [*enumerate(texts[::9]), (500, "pair hot hot unseen")],
    )
    assert [keys for per_token, keys in calls if per_token] == [
        ["word_hash"],
        ["word1", "word2", "word3"],
    ]


def test_frequent_contexts_do_not_skew_shards_in_training_or_scoring(
    spark, monkeypatch
):
    # Synthetic texts in which one bigram is followed by many distinct words.
    texts = [
        " ".join(f"of the w{doc_id}x{n // 2}" for n in range(40))
        for doc_id in range(60)
    ] + training_texts()[:20]
    scoring_texts = [text.replace("of the", "the of") for text in texts] + texts[:3]
    monkeypatch.setattr(katz, "_BLOCK_BYTES", 4000)
    model = katz.train_katz(documents(spark, enumerate(texts)), order=3)
    fanout_df = blocks.map_blocks(
        model.ngrams(3).blocks,
        lambda shard: {"n": [shard["followers"].max()]},
        "n bigint",
    )
    assert max(row.n for row in fanout_df.collect()) < 1200 / 4
    monkeypatch.setattr(blocks, "_KEYS_PER_SHARD", 1500)
    assert_scores(
        spark, model, ReferenceKatzModel(texts, 3), list(enumerate(scoring_texts))
    )


def test_empty_input(spark):
    model = katz.train_katz(documents(spark, []))
    assert katz.score_katz(documents(spark, []), model).collect() == []
    assert_scores(spark, model, ReferenceKatzModel([], 2), [(1, "two words")])
