"""Edit distance with a small threshold: segment probes for candidate generation, and exact verification."""

from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from spendlens.llm.core.arrays import (
    run_start_mask,
    list_parent_indices,
    list_element_positions,
)

_INITIAL_BAND = 8
_WINDOW = 32
_MIN_VECTORIZED_PAIRS = 12
_SYMBOLS_PER_SORT = 2**18
_COLUMNS_PER_MASK = 1024
# How far a substitution, a deletion and an insertion advance the position in each of the two sequences.
_EDIT_STEPS = np.array([[1, 1], [1, 0], [0, 1]])


class Probe(NamedTuple):
    """A position where a string may contain segment number ``segment`` of a similar string.

    The similar string has ``shorter`` fewer characters, and the segment is offset ``shift`` characters to the
    right of its position in that string.
    """

    shorter: int
    segment: int
    shift: int


@cache
def probes(max_edits: int) -> tuple[Probe, ...]:
    """Return all probes for ``max_edits``, ordered by ascending length difference.

    At least one of the ``max_edits + 1`` segments is unedited and has, on each side, no more edits than there are
    segments on that side. This gives a lower and an upper bound on its shift.
    """
    return tuple(
        Probe(length_diff, segment, shift)
        for length_diff in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    )


def _common_prefix_length(left: Sequence, right: Sequence) -> int:
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if left[low:middle] == right[low:middle]
            else (low, middle - 1)
        )
    return low


def _band_match_masks(rows: Sequence, columns: Sequence, width: int) -> Iterator[int]:
    """For each column ``j``, yield a bitmask of the positions in ``rows[j : j + width]`` that match its symbol."""
    band_mask = (1 << width) - 1
    for start in range(0, len(columns), _COLUMNS_PER_MASK):
        masks = {}
        for bit, symbol in enumerate(rows[start : start + _COLUMNS_PER_MASK + width]):
            masks[symbol] = masks.get(symbol, 0) | 1 << bit
        for shift, symbol in enumerate(columns[start : start + _COLUMNS_PER_MASK]):
            yield masks.get(symbol, 0) >> shift & band_mask


def within_edits(left: Sequence, right: Sequence, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_edits``.

    Uses Myers' bit-parallel algorithm with Hyyrö's diagonal band. The bit vectors ``v_pos`` and ``v_neg`` encode the
    vertical deltas of the ``2 * max_edits + 1`` cells around the main diagonal and shift down one row per column.
    The distance is tracked along the diagonal ending in the last cell, on which it never decreases.
    """
    short, long = sorted((left, right), key=len)
    if (distance := len(long) - len(short)) > max_edits:
        return False
    for _ in range(2):
        prefix_length = _common_prefix_length(short, long)
        short = short[prefix_length:][::-1]
        long = long[prefix_length:][::-1]

    width = 2 * max_edits + 1
    band_mask = (1 << width) - 1
    target_bit = 1 << (max_edits - distance)
    rows = [None] * max_edits + list(short)
    v_neg = (1 << max_edits) - 1
    v_pos = band_mask & ~v_neg
    for match_mask in _band_match_masks(rows, long, width):
        diag_zero = (
            (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        ) & band_mask
        if not diag_zero & target_bit and (distance := distance + 1) > max_edits:
            return False
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = diag_zero & v_pos
        v_neg = (diag_zero >> 1) & h_pos
        v_pos = (h_neg | ~((diag_zero >> 1) | h_pos)) & band_mask
    return True


def _within_edits_banded(left: Sequence, right: Sequence, max_edits: int) -> bool:
    """Run ``within_edits`` with a widening band, so cost for long near-duplicates follows distance, not threshold."""
    band_radius = _INITIAL_BAND
    while (
        not (is_similar := within_edits(left, right, min(band_radius, max_edits)))
        and band_radius < max_edits
    ):
        band_radius *= 4
    return is_similar


def _match_run_lengths(
    windows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Count consecutive matching symbols from each pair of ``starts``, stopping at either of its ``ends``."""
    max_lengths = (ends - starts).min(axis=0)
    run_lengths = np.zeros_like(max_lengths)
    active = np.flatnonzero(max_lengths)
    while len(active):
        left_offsets, right_offsets = starts[:, active] + run_lengths[active]
        is_equal = windows[left_offsets] == windows[right_offsets]
        all_equal = is_equal.all(axis=1)
        run_lengths[active] += np.where(all_equal, _WINDOW, is_equal.argmin(axis=1))
        active = active[all_equal & (run_lengths[active] < max_lengths[active])]
    return np.minimum(run_lengths, max_lengths)


def _align_greedily(
    windows: np.ndarray, starts: np.ndarray, ends: np.ndarray, max_edits: np.ndarray
) -> np.ndarray:
    """Check which pairs align within ``max_edits`` by greedily picking the edit followed by the longest match."""
    is_similar = np.zeros(len(max_edits), bool)
    pairs = np.arange(len(max_edits))
    positions = starts + _match_run_lengths(windows, starts, ends)
    while len(pairs):
        min_remaining, max_remaining = np.sort(ends - positions, axis=0)
        is_similar[pairs] = max_remaining <= max_edits
        active = (
            (max_remaining > max_edits)
            & (max_edits > 0)
            & (max_remaining - min_remaining <= max_edits)
        )
        pairs, positions, ends, max_edits = (
            pairs[active],
            positions[:, active],
            ends[:, active],
            max_edits[active] - 1,
        )
        next_starts = np.hstack([positions + step[:, None] for step in _EDIT_STEPS])
        run_lengths = _match_run_lengths(
            windows, next_starts, np.tile(ends, len(_EDIT_STEPS))
        ).reshape(len(_EDIT_STEPS), -1)
        positions = (
            positions
            + _EDIT_STEPS[run_lengths.argmax(axis=0)].T
            + run_lengths.max(axis=0)
        )
    return is_similar


def _bag_distances(
    symbols: np.ndarray, offsets: np.ndarray, pairs: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of bag distances (unmatched symbols in the longer sequence), a lower bound on edit distance."""
    lengths = np.diff(offsets)
    batch_ids = np.cumsum(lengths[pairs].sum(axis=0)) // _SYMBOLS_PER_SORT
    for batch in np.split(pairs, np.flatnonzero(run_start_mask(batch_ids))[1:], axis=1):
        sizes = lengths[batch.T.ravel()]
        parent_indices = list_parent_indices(sizes)
        values = (
            symbols[
                np.repeat(offsets[batch.T.ravel()], sizes)
                + list_element_positions(sizes)
            ]
            .astype(np.uint32)
            .astype(np.int64)
        )
        packed_keys = np.sort(
            parent_indices >> 1 << 33 | values << 1 | parent_indices & 1
        )
        starts = np.flatnonzero(run_start_mask(packed_keys >> 1))
        count_diffs = np.abs(np.add.reduceat(2 * (packed_keys & 1) - 1, starts))
        yield (
            np.bincount(packed_keys[starts] >> 33, count_diffs, batch.shape[1])
            + np.abs(sizes[::2] - sizes[1::2])
        ) // 2


def pairs_within_edits(
    symbols: np.ndarray,
    offsets: np.ndarray,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
    max_edits: np.ndarray,
) -> np.ndarray:
    """Evaluate ``within_edits`` for many pairs of the sequences concatenated in ``symbols``, with per-pair thresholds.

    Edits in near-duplicates are usually far apart, so a greedy alignment accepts them quickly. The bag distance
    filter rejects most other pairs, and the remaining candidates are verified exactly, column by column.
    """
    pairs = np.array([left_idx, right_idx])
    windows = sliding_window_view(np.pad(symbols, (0, _WINDOW)), _WINDOW)
    is_similar = _align_greedily(windows, offsets[pairs], offsets[pairs + 1], max_edits)
    if len(pending := np.flatnonzero(~is_similar)):
        pending = pending[
            np.concatenate(list(_bag_distances(symbols, offsets, pairs[:, pending])))
            <= max_edits[pending]
        ]
    if len(pending):
        is_similar[pending] = _verify_pairs_banded(
            symbols, offsets, *pairs[:, pending], max_edits[pending]
        )
    return is_similar


def _verify_pairs_banded(
    symbols: np.ndarray,
    offsets: np.ndarray,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
    max_edits: np.ndarray,
) -> np.ndarray:
    """Run the exact verification step of ``pairs_within_edits``.

    Each column of the band is vectorized across pairs. The last few active pairs, and any that need a wider band,
    are checked individually.
    """
    lengths = np.diff(offsets)
    short_idx, long_idx = np.where(
        lengths[left_idx] <= lengths[right_idx],
        [left_idx, right_idx],
        [right_idx, left_idx],
    )
    band_radius = int(min(max_edits.max(initial=0), _WINDOW // 2 - 1))
    band_mask = (1 << (2 * band_radius + 1)) - 1
    limits = np.minimum(max_edits, band_radius)
    length_diffs = lengths[long_idx] - lengths[short_idx]
    windows = sliding_window_view(np.pad(symbols, (band_radius, _WINDOW)), _WINDOW)

    is_similar = lengths[long_idx] == 0
    pairs = np.flatnonzero((length_diffs <= limits) & ~is_similar)
    distance = length_diffs[pairs]
    v_neg = np.full(len(pairs), (1 << band_radius) - 1)
    v_pos, column = band_mask & ~v_neg, 0
    while len(pairs) >= _MIN_VECTORIZED_PAIRS:
        is_equal = (
            windows[offsets[short_idx[pairs]] + column]
            == symbols[offsets[long_idx[pairs]] + column, None]
        )
        match_mask = np.packbits(is_equal, bitorder="little").view("<u4") & (
            band_mask & -(1 << max(0, band_radius - column))
        )
        diag_zero = (
            (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        ) & band_mask
        distance += ~diag_zero >> (band_radius - length_diffs[pairs]) & 1
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = diag_zero & v_pos
        v_neg = (diag_zero >> 1) & h_pos
        v_pos = (h_neg | ~((diag_zero >> 1) | h_pos)) & band_mask
        column += 1
        within_limit = distance <= limits[pairs]
        finished = lengths[long_idx[pairs]] == column
        is_similar[pairs[within_limit & finished]] = True
        active = within_limit & ~finished
        pairs = pairs[active]
        distance = distance[active]
        v_neg = v_neg[active]
        v_pos = v_pos[active]

    for pair in np.union1d(
        pairs, np.flatnonzero(~is_similar & (max_edits > band_radius))
    ):
        short, long = (
            symbols[offsets[indices[pair]] : offsets[indices[pair] + 1]].tolist()
            for indices in (short_idx, long_idx)
        )
        is_similar[pair] = _within_edits_banded(short, long, int(max_edits[pair]))
    return is_similar
