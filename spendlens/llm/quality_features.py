"""Sparse feature extraction for the quality classifier: hashed words, structure statistics and metadata."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from spendlens.llm.core.arrays import (
    get_binary_buffers,
    hash_rows,
    list_sums,
    lengths_to_offsets,
    list_parent_indices,
    list_element_positions,
    find_runs,
)
from spendlens.llm.core.words import (
    TokenizedTexts,
    alphanumeric,
    between,
    not_space,
    split_words,
)

_WORD_BITS = 15
_STRUCTURE_SLOTS = 2**9
_METADATA_SLOTS = 2**10
_KNOTS = 8
_LONG_TEXT_BITS = 16
_LONG_WORD = 20

FEATURE_COUNT = 2**_WORD_BITS + _STRUCTURE_SLOTS + _METADATA_SLOTS


class SparseFeatures(NamedTuple):
    """CSR matrix with no empty rows. ``slots`` holds the column indices, and row ``i`` starts at ``offsets[i]``."""

    slots: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseFeatures:
        """Select rows by index."""
        lengths = np.diff(self.offsets)[row_indices]
        entry_indices = np.repeat(
            self.offsets[row_indices], lengths
        ) + list_element_positions(lengths)
        return SparseFeatures(
            self.slots[entry_indices],
            self.values[entry_indices],
            lengths_to_offsets(lengths),
        )


def _count_hash_buckets(
    text_indices: np.ndarray, hashes: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count occurrences of each (text index, bucket) pair, bucketing hashes by their top ``bits`` bits."""
    pairs = np.sort(text_indices << bits | (hashes >> (64 - bits)).view(np.int64))
    starts, counts = find_runs(pairs)
    return pairs[starts] >> bits, pairs[starts] & (2**bits - 1), counts


def _character_mask(data: np.ndarray, characters: str) -> np.ndarray:
    return np.logical_or.reduce([data == ord(character) for character in characters])


def _compute_structure_features(
    texts: pa.Array, words: TokenizedTexts, hashes: np.ndarray
) -> np.ndarray:
    """Compute character, word and repetition statistics in [0, 1], with one row per text and one column each."""
    num_texts = len(texts)
    data = words.data
    text_indices = list_parent_indices(words.counts)
    per_word = 1 / np.maximum(words.counts, 1)
    per_byte = 1 / np.diff(words.text_offsets)
    raw_bytes, raw_offsets = get_binary_buffers(
        texts.cast(pa.large_string()).fill_null("")
    )
    is_alphanumeric = alphanumeric(data)
    is_symbol = (
        not_space(data) & ~is_alphanumeric & ~_character_mask(data, ".,'\"-():;")
    )

    def mean_over_bytes(mask: np.ndarray) -> np.ndarray:
        return list_sums(mask, words.text_offsets) * per_byte

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return list_sums(values, words.offsets) * per_word

    def compute_repetition_ratios(
        keys: np.ndarray, key_rows: np.ndarray
    ) -> list[np.ndarray]:
        """Return repeats of all keys and repeats of the most frequent key, as fractions of each text's word count."""
        bucket_rows, _, counts = _count_hash_buckets(key_rows, keys, 32)
        max_repeats = np.zeros(num_texts, np.int64)
        np.maximum.at(max_repeats, bucket_rows, counts - 1)
        return [
            np.bincount(bucket_rows, counts - 1, num_texts) * per_word,
            max_repeats * per_word,
        ]

    bigram_starts = np.flatnonzero(text_indices[1:] == text_indices[:-1])
    statistics = [
        np.log2(1 + words.counts) / _LONG_TEXT_BITS,
        mean_over_words(words.ends - words.starts) / _LONG_WORD,
        list_sums(between(raw_bytes, "A", "Z"), raw_offsets) * per_byte,
        mean_over_bytes(between(data, "0", "9")),
        mean_over_bytes(is_symbol),
        mean_over_words(~is_alphanumeric[words.starts]),
        mean_over_words(is_symbol[words.ends - 1]),
        mean_over_words(_character_mask(data[words.ends - 1], ".?")),
        mean_over_words(data[words.ends] == ord("\n")),
        np.bincount(
            text_indices[bigram_starts],
            hashes[bigram_starts] == hashes[bigram_starts + 1],
            num_texts,
        )
        * per_word,
        *compute_repetition_ratios(hashes, text_indices),
        *compute_repetition_ratios(
            hash_rows(hashes[bigram_starts], hashes[bigram_starts + 1]),
            text_indices[bigram_starts],
        ),
    ]
    return np.column_stack(statistics).clip(0, 1)


def featurise(texts: pa.Array, metadata_hashes: np.ndarray) -> SparseFeatures:
    """Build sparse features from a batch of texts and one row of 64-bit metadata hashes per text.

    Word counts are feature-hashed and scaled to unit norm. Each structure statistic is interpolated between its two
    nearest knots so the model can learn a non-linear response. Metadata values are also feature-hashed.
    """
    words = split_words(texts)
    hashes = words.hashes()
    word_rows, word_slots, counts = _count_hash_buckets(
        list_parent_indices(words.counts), hashes, _WORD_BITS
    )

    scaled = np.sqrt(_compute_structure_features(texts, words, hashes)) * (_KNOTS - 1)
    lower_knots = np.minimum(scaled.astype(np.int64), _KNOTS - 2)
    knot_slots = 2**_WORD_BITS + np.arange(scaled.shape[1]) * _KNOTS + lower_knots
    dense_slots = np.hstack(
        [
            knot_slots,
            knot_slots + 1,
            FEATURE_COUNT - 1 - metadata_hashes % _METADATA_SLOTS,
        ]
    )
    dense_values = np.hstack(
        [
            1 - (scaled - lower_knots),
            scaled - lower_knots,
            np.ones(metadata_hashes.shape),
        ]
    )

    rows = np.concatenate(
        [word_rows, np.repeat(np.arange(len(texts)), dense_slots.shape[1])]
    )
    slots = np.concatenate([word_slots, dense_slots.ravel()])
    values = np.concatenate(
        [np.sqrt(counts / words.counts[word_rows]), dense_values.ravel()]
    )
    order = np.argsort(rows, kind="stable")
    return SparseFeatures(
        slots[order].astype(np.int32),
        values[order].astype(np.float32),
        lengths_to_offsets(np.bincount(rows)),
    )
