"""Word shingle sets, encoded as 64-bit tokens that sort globally by ascending estimated frequency.

Exact shingle counts would require shuffling the whole corpus. The ordering affects only the cost of a prefix join,
never its result, so frequencies are approximated with two fixed-size tables. A shingle's frequency is estimated from
its word frequencies, unless it is one of the most frequent shingles, such as those in boilerplate.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spendlens.llm.core.arrays import (
    GOLDEN_RATIO_64,
    HashIndex,
    run_start_mask,
    mix64,
    lengths_to_offsets,
    list_element_positions,
    find_runs,
)
from spendlens.llm.core.staging import StagingArea
from spendlens.llm.core.tasks import Columns, map_partitions, slice_batches
from spendlens.llm.core.words import split_words
from spendlens.operators.frames import summarise

_WORD_SLOT_BITS = 16
_LEVEL_BITS = 7
_MAX_RECURRING_SHINGLES = 2**19
_SLICES_PER_COUNT = 24
_SIGN_BIT = np.uint64(2**63)


class Shingles:
    """All ``width``-word shingles in a batch of texts. A shorter text with at least one word yields one shingle.

    Attributes:
        word_slots: Hash bucket of each word.
        hashes: Hash of each shingle.
    """

    def __init__(self, texts: pa.Array, width: int):
        self._words = split_words(texts)
        self._width = width
        self._counts = np.minimum(
            self._words.counts, np.maximum(self._words.counts - width + 1, 1)
        )
        padded_offsets = self._words.offsets[:-1] + np.arange(len(texts)) * (width - 1)
        self._starts = np.repeat(padded_offsets, self._counts) + list_element_positions(
            self._counts
        )
        word_hashes = self._words.hashes()
        self.word_slots = (word_hashes >> (64 - _WORD_SLOT_BITS)).view(np.int64)
        self.hashes = mix64(self.fold(word_hashes, GOLDEN_RATIO_64))

    def fold(self, values: np.ndarray, base: int) -> np.ndarray:
        """Evaluate a polynomial at ``base`` for each shingle, using its words' ``values`` as coefficients."""
        padded = np.insert(
            values, np.repeat(self._words.offsets[1:], self._width - 1), 0
        )
        windows = np.zeros(len(padded) - self._width + 1, values.dtype)
        for offset in range(self._width):
            windows = windows * base + padded[offset : offset + len(windows)]
        return windows[self._starts]

    def sets(self, order: ShingleOrder | None = None) -> list[np.ndarray]:
        """Return each text's distinct tokens in ascending order. Without ``order``, tokens are the shingle hashes."""
        tokens = (order.tokens(self) if order else self.hashes).view(np.int64)
        sorted_tokens = (
            np.sort(tokens[start:end])
            for start, end in pairwise(lengths_to_offsets(self._counts).tolist())
        )
        return [
            text_tokens[run_start_mask(text_tokens)] for text_tokens in sorted_tokens
        ]


class ShingleOrder:
    """Maps shingles to tokens that sort by estimated frequency.

    Args:
        width: Number of words per shingle.
        word_counts: Corpus word count for each hash bucket.
        frequent_hashes: Hashes of the most frequent shingles, in ascending order of frequency.
    """

    def __init__(
        self, width: int, word_counts: np.ndarray, frequent_hashes: np.ndarray
    ):
        log_frequencies = np.log2(
            np.maximum(word_counts / max(1, word_counts.mean()), 1)
        )
        self._word_levels = (
            log_frequencies / _WORD_SLOT_BITS * (2**_LEVEL_BITS - 1) / width
        ).astype(np.uint8)
        self._recurring = frequent_hashes

    @cached_property
    def _index(self) -> HashIndex:
        return HashIndex(self._recurring)

    def tokens(self, shingles: Shingles) -> np.ndarray:
        """Map frequent shingles to their rank, and the rest to negative tokens prefixed by word frequency level."""
        levels = shingles.fold(self._word_levels[shingles.word_slots], 1).astype(
            np.uint64
        )
        tokens = (
            _SIGN_BIT
            | levels << (63 - _LEVEL_BITS)
            | shingles.hashes >> (1 + _LEVEL_BITS)
        )
        matched_indices, ranks = self._index.find(shingles.hashes)
        tokens[matched_indices] = ranks
        return tokens


def _count_frequencies(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[Columns]:
    """Count a partition's words by hash bucket, and shingles that repeat within a chunk (tens of MB of text)."""
    word_counts = np.zeros(2**_WORD_SLOT_BITS, np.int64)

    def count_words_and_extract_shingles(batch: pa.RecordBatch) -> np.ndarray:
        shingles = Shingles(batch["text"].unique(), width)
        np.add.at(word_counts, shingles.word_slots, 1)
        return np.concatenate(shingles.sets())

    for hash_arrays in batched(
        map(count_words_and_extract_shingles, slice_batches(batches)), _SLICES_PER_COUNT
    ):
        hashes = np.concatenate(hash_arrays)
        hashes.sort()
        duplicates = hashes[~run_start_mask(hashes)]
        starts, lengths = find_runs(duplicates)
        yield {
            "is_word": np.zeros(len(starts), bool),
            "key": duplicates[starts],
            "total": lengths + 1,
        }
    slots = np.flatnonzero(word_counts)
    yield {
        "is_word": np.ones(len(slots), bool),
        "key": slots,
        "total": word_counts[slots],
    }


def estimate_order(docs: DataFrame, width: int) -> ShingleOrder:
    """Estimate a global frequency ordering for the shingles in ``docs``."""
    with StagingArea(docs.sparkSession) as staging:
        schema = "is_word boolean, key bigint, total bigint"
        partial_counts = map_partitions(
            docs.select("text"), partial(_count_frequencies, width=width), schema
        )
        totals = staging.stage(
            summarise(partial_counts, "is_word", "key", total="sum(total)")
        )
        words = totals.filter("is_word").toArrow()
        shingles = totals.filter("NOT is_word")
        frequency_cutoff, cumulative_keys = 0, 0
        for frequency, num_keys in sorted(
            summarise(shingles, "total", keys="count(*)").collect(), reverse=True
        ):
            if (
                cumulative_keys := cumulative_keys + num_keys
            ) > _MAX_RECURRING_SHINGLES:
                frequency_cutoff = frequency
                break
        frequent = (
            shingles.filter(f"total > {frequency_cutoff}")
            .toArrow()
            .sort_by([("total", "ascending"), ("key", "ascending")])
        )
    word_counts = np.bincount(
        words["key"].to_numpy(), words["total"].to_numpy(), 2**_WORD_SLOT_BITS
    )
    return ShingleOrder(width, word_counts, frequent["key"].to_numpy().view(np.uint64))
