"""Vectorized encoding and decoding of token ids with a canonical, length-limited Huffman code."""

from functools import cached_property

import numpy as np

from spendlens.llm.core.arrays import run_start_mask, list_sums, lengths_to_offsets

# A code must fit in a four-byte window, whatever its bit offset within the first byte.
MAX_CODE_BITS = 25


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` from symbol counts, using the package-merge algorithm."""
    if len(counts) > 2**max_bits or max_bits > MAX_CODE_BITS:
        raise ValueError(
            f"Codes of at most {max_bits} bits must suffice for all ids, and not exceed {MAX_CODE_BITS}"
        )
    order = np.argsort(counts, kind="stable")
    leaves = counts[order]
    packages = counts[:0]
    leaf_masks = []
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        merge_order = np.argsort(weights, kind="stable")
        leaf_masks.append(merge_order < len(leaves))
        packages = (
            weights[merge_order[: len(weights) // 2 * 2]].reshape(-1, 2).sum(axis=1)
        )

    lengths = np.zeros(len(counts), np.int64)
    num_selected = max(1, 2 * len(counts) - 2)
    for is_leaf in reversed(leaf_masks):
        num_leaves = np.count_nonzero(is_leaf[:num_selected])
        lengths[order[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from per-id code lengths. Codes are assigned in order of length, then id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort([ids, lengths])
        self._ids = ids[order]
        self._lengths = lengths[order].astype(np.int64)
        self._bits = int(self._lengths.max(initial=1))
        self._shares = 1 << (self._bits - self._lengths)

    @cached_property
    def _by_id(self) -> tuple[np.ndarray, np.ndarray]:
        """Encoding tables that map each id to its code (left-aligned in 64 bits) and code length."""
        table_size = self._ids.max(initial=0) + 1
        codes = np.zeros(table_size, np.uint64)
        lengths = np.zeros(table_size, np.uint8)
        codes[self._ids] = lengths_to_offsets(self._shares)[:-1].view(np.uint64) << (
            64 - self._bits
        )
        lengths[self._ids] = self._lengths
        return codes, lengths

    @cached_property
    def _by_window(self) -> tuple[np.ndarray, np.ndarray]:
        """Decoding tables that map each bit pattern of maximum code length to the id and length of its first code."""
        return np.repeat(self._ids.astype("<u4"), self._shares), np.repeat(
            self._lengths.astype(np.uint8), self._shares
        )

    def encode(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated non-empty sequences, most significant bit first, padding each to a byte boundary.

        Returns:
            The encoded bytes, and an array of each id's bit offset followed by the total number of bits.
        """
        code_table, length_table = self._by_id
        ids = ids.astype(np.intp)
        lengths = length_table.take(ids)
        lengths[offsets[1:] - 1] += (-list_sums(lengths, offsets) % 8).astype(np.uint8)
        bit_offsets = lengths_to_offsets(lengths)

        # Codes do not overlap, so summing those that start in the same 32-bit word is equivalent to a bitwise OR.
        shifted_codes = code_table.take(ids) >> (bit_offsets[:-1] & 31).view(np.uint64)
        last_code_indices = (
            np.append(
                np.flatnonzero(run_start_mask(bit_offsets[:-1] >> 5))[1:], len(ids)
            )
            - 1
        )
        word_pairs = np.diff(
            np.cumsum(shifted_codes)[last_code_indices], prepend=np.uint64(0)
        )
        words = np.append(word_pairs >> 32, np.uint64(0))
        words[1:] |= word_pairs & 0xFFFFFFFF
        return words.astype(">u4").view(np.uint8)[: bit_offsets[-1] // 8], bit_offsets

    def decode(
        self, data: np.ndarray, block_offsets: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Decode blocks of ``counts`` codes starting at ``block_offsets`` (in bits) and return the concatenated ids.

        Blocks are independent, so each iteration decodes the next code of every block in one vectorized lookup.
        """
        id_table, length_table = self._by_window
        padded = np.concatenate([data, np.zeros(4, np.uint8)])
        windows = np.ndarray(len(data), ">u4", padded, strides=(1,)).astype(np.uint32)
        bit_offsets = block_offsets.copy()
        ids = np.empty((counts.max(), len(counts)), "<u4")
        for step_ids in ids:
            window = windows.take(bit_offsets >> 3, mode="clip") << (
                bit_offsets & 7
            ).astype(np.uint32)
            pattern = (window >> (32 - self._bits)).astype(np.intp)
            id_table.take(pattern, mode="clip", out=step_ids)
            bit_offsets += length_table.take(pattern, mode="clip")
        return ids.T[np.arange(len(ids)) < counts[:, None]]
