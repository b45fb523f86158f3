"""Vectorized word tokenization for batches of texts, without creating a Python object per word.

Only A-Z are lowercased and only ASCII characters are delimiters, so everything operates on raw UTF-8 bytes.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from spendlens.llm.core.arrays import GOLDEN_RATIO_64, get_binary_buffers, mix64

_CHUNK_BYTES = 8
_CHUNK_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(_CHUNK_BYTES + 1)], np.uint64
)
_LONG_WORD_BYTES = 48


def not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of word bytes, treating only ASCII whitespace as a delimiter."""
    return (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))


def alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of word bytes, treating every ASCII character except a-z and 0-9 as a delimiter."""
    return between(data, "a", "z") | between(data, "0", "9") | (data > 0x7F)


def between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return (data >= ord(low)) & (data <= ord(high))


def lower_ascii(texts: pa.Array, suffix: str = "") -> pa.Array:
    """Lowercase A-Z, replace nulls with empty strings, and append ``suffix`` to each text."""
    dtype = pa.large_string()
    # The join also copies the texts. Without that copy, ``ascii_lower`` misreads a slice that has been cast.
    suffixed = pc.binary_join_element_wise(
        texts.cast(dtype).fill_null(""), pa.scalar("", dtype), pa.scalar(suffix, dtype)
    )
    return pc.ascii_lower(suffixed)


class TokenizedTexts(NamedTuple):
    """A batch of tokenized texts, with words stored as offsets into one byte buffer.

    Attributes:
        data: The concatenated lowercased bytes of all texts, each followed by one space.
        text_offsets: The start offset of each text in ``data``.
        starts: The start offset of each word in ``data``.
        ends: The exclusive end offset of each word in ``data``.
        offsets: Text ``i`` contains the words in the index range ``offsets[i]:offsets[i + 1]``.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, deterministic across batches and processes."""
        padded = np.concatenate([self.data, np.zeros(_CHUNK_BYTES, np.uint8)])
        chunk_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        first_chunks = (
            chunk_view[self.starts] & _CHUNK_MASKS[np.minimum(lengths, _CHUNK_BYTES)]
        )
        hashes = mix64(lengths.view(np.uint64) * GOLDEN_RATIO_64 ^ first_chunks)
        pending = np.flatnonzero(lengths > _CHUNK_BYTES)
        for offset in range(_CHUNK_BYTES, _LONG_WORD_BYTES, _CHUNK_BYTES):
            remaining_bytes = lengths[pending] - offset
            chunks = (
                chunk_view[self.starts[pending] + offset]
                & _CHUNK_MASKS[np.minimum(remaining_bytes, _CHUNK_BYTES)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[remaining_bytes > _CHUNK_BYTES]
        for word_idx in pending:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes


def split_words(
    texts: pa.Array, is_word_byte: Callable[[np.ndarray], np.ndarray] = not_space
) -> TokenizedTexts:
    """Lowercase and tokenize texts into maximal runs of bytes matching ``is_word_byte``. Null texts have no words."""
    return find_words(*get_binary_buffers(lower_ascii(texts, " ")), is_word_byte)


def find_words(
    data: np.ndarray,
    text_offsets: np.ndarray,
    is_word_byte: Callable[[np.ndarray], np.ndarray] = not_space,
) -> TokenizedTexts:
    """Tokenize a buffer of concatenated texts without lowercasing. Each text must end with a space."""
    boundaries = np.flatnonzero(np.diff(is_word_byte(data), prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return TokenizedTexts(
        data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
    )
