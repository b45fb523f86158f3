"""NumPy helpers for ragged arrays, run-length encoding and 64-bit hashing."""

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 finaliser, and the golden ratio as a 64-bit fraction.
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
# Small enough for a chunk to stay in the CPU cache through all hashing steps.
_CACHE_CHUNK_ROWS = 2**13


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def hash_rows(*columns: np.ndarray) -> np.ndarray:
    """Hash each row of the given 64-bit integer columns. Column order affects the result."""
    hashes = np.zeros(columns[0].shape, np.uint64)
    for start in range(0, len(hashes), _CACHE_CHUNK_ROWS):
        chunk = slice(start, start + _CACHE_CHUNK_ROWS)
        for column in columns:
            hashes[chunk] = mix64(
                (hashes[chunk] + GOLDEN_RATIO_64) ^ column[chunk].view(np.uint64)
            )
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def list_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element of a ragged array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def list_element_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its parent list."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of a ragged array. Empty lists sum to 0."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(
        len(non_empty), np.float64 if values.dtype.kind == "f" else np.int64
    )
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always marked."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def get_binary_buffers(
    strings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the raw bytes and offsets of an Arrow string or binary array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array of fixed-width values to an Arrow binary array with one entry per list."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    data = np.ascontiguousarray(values).view(np.uint8)
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(byte_offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flattened values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


class HashIndex:
    """Lookup index over distinct, uniformly distributed 64-bit hashes. A bitmap prefilter rejects most misses."""

    _SPARE_BITS = 4

    def __init__(self, known: np.ndarray):
        self._order = np.argsort(known)
        self._sorted = known[self._order]
        bits = len(known).bit_length() + self._SPARE_BITS
        self._shift = 64 - bits
        self._taken = np.zeros(2**bits, bool)
        self._taken[known >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ascending indices of matches in ``hashes`` and their corresponding indices in ``known``."""
        candidates = np.flatnonzero(self._taken[(hashes >> self._shift).view(np.int64)])
        positions = np.searchsorted(self._sorted, hashes[candidates]).clip(
            max=len(self._sorted) - 1
        )
        is_match = self._sorted[positions] == hashes[candidates]
        return candidates[is_match], self._order[positions[is_match]]
