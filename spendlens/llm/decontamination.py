"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Items and documents are normalised the same way: A-Z are lowercased and each run of delimiters becomes one space.
The automaton contains every word n-gram of every item, padded with spaces so that only whole words match.
Each normalised text is scanned once, and matches are mapped back to offsets in the original. No shuffle is needed.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, struct

from spendlens.llm.core.arrays import (
    list_sums,
    to_list_array,
    lengths_to_offsets,
    list_parent_indices,
)
from spendlens.llm.core.staging import keep
from spendlens.llm.core.tasks import Columns, add_computed_columns
from spendlens.llm.core.words import TokenizedTexts, alphanumeric, split_words

BenchmarkItem = tuple[str | None, str]

_SPANS_TYPE = (
    "array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>"
)
_SCHEMA = f"n_words bigint, n_hit bigint, item_ids array<string>, spans {_SPANS_TYPE}"
_BYTES_PER_STATE = 64


def _normalise(words: TokenizedTexts) -> tuple[str, np.ndarray]:
    """Return all words as a space-delimited, space-padded string (one character per byte) and the space offsets."""
    keep_mask = alphanumeric(words.data)
    keep_mask[words.ends] = True
    delimited = words.data.copy()
    delimited[words.ends] = ord(" ")
    return " " + delimited[keep_mask].tobytes().decode("latin-1"), lengths_to_offsets(
        words.ends - words.starts + 1
    )


@lru_cache(maxsize=1)
def _build_automaton(items: Broadcast, window: int) -> ahocorasick.Automaton:
    """Build an automaton mapping each n-gram to its word count and item IDs. The result is cached per worker."""
    words = split_words(
        pa.array([text for _, text in items.value], pa.string()), alphanumeric
    )
    text, space_offsets = _normalise(words)
    item_ids_by_ngram = defaultdict(set)
    for (item_id, _), start, end in zip(
        items.value, words.offsets[:-1], words.offsets[1:], strict=True
    ):
        if ngram_size := min(window, end - start):
            for i in range(start, end - ngram_size + 1):
                item_ids_by_ngram[
                    text[space_offsets[i] : space_offsets[i + ngram_size] + 1]
                ].add(item_id)
    automaton = ahocorasick.Automaton()
    for ngram, item_ids in item_ids_by_ngram.items():
        automaton.add_word(ngram, (ngram.count(" ") - 1, item_ids - {None}))
    automaton.make_automaton()
    return automaton


def _find_matches(
    words: TokenizedTexts, automaton: ahocorasick.Automaton
) -> tuple[np.ndarray, np.ndarray, list[set[str]]]:
    """Return the start word index, exclusive end word index and item IDs of each match within a single text."""
    text, space_offsets = _normalise(words)
    matches = list(automaton.iter(text)) if len(automaton) else []
    ends = np.searchsorted(space_offsets, [end_offset for end_offset, _ in matches])
    starts = ends - np.array([ngram_size for _, (ngram_size, _) in matches], np.int64)
    valid_indices = np.flatnonzero(words.text_of(starts) == words.text_of(ends - 1))
    return (
        starts[valid_indices],
        ends[valid_indices],
        [matches[i][1][1] for i in valid_indices],
    )


def _merge_spans(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> Columns:
    """Merge overlapping word ranges and compute their word and character offsets within each text."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_span_start = starts >= np.concatenate([[0], max_ends])[:-1]
    starts = starts[is_span_start]
    ends = max_ends[np.roll(is_span_start, -1)]

    text_indices = words.text_of(starts)
    continuation_offsets = np.flatnonzero(words.data & 0xC0 == 0x80)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    base_offsets = to_char_offsets(words.text_offsets[text_indices])
    fields = {
        "first_word": starts - words.offsets[text_indices],
        "end_word": ends - words.offsets[text_indices],
        "start": to_char_offsets(words.starts[starts]) - base_offsets,
        "end": to_char_offsets(words.ends[ends - 1]) - base_offsets,
    }
    span_counts = np.bincount(text_indices, minlength=len(words.counts))
    spans = to_list_array(pa.record_batch(fields).to_struct_array(), span_counts)
    return {
        "spans": spans,
        "n_hit": list_sums(ends - starts, lengths_to_offsets(span_counts)),
    }


def _scan_batch(docs: pa.RecordBatch, items: Broadcast, window: int) -> Columns:
    """Scan a batch for ``items`` and merge the matches with the ``item_ids`` and ``spans`` from previous passes."""
    words = split_words(docs["text"], alphanumeric)
    starts, ends, item_ids_per_match = _find_matches(
        words, _build_automaton(items, window)
    )
    item_ids = [set(previous_ids) for previous_ids in docs["item_ids"].to_pylist()]
    for text_idx, matched_ids in zip(
        words.text_of(starts).tolist(), item_ids_per_match, strict=True
    ):
        item_ids[text_idx] |= matched_ids

    previous_spans = docs["spans"].flatten()
    base_offsets = words.offsets[
        list_parent_indices(docs["spans"].value_lengths().to_numpy())
    ]
    starts = np.concatenate(
        [starts, base_offsets + previous_spans.field("first_word").to_numpy()]
    )
    ends = np.concatenate(
        [ends, base_offsets + previous_spans.field("end_word").to_numpy()]
    )
    return {
        "n_words": words.counts,
        "item_ids": list(map(sorted, item_ids)),
        **_merge_spans(words, starts, ends),
    }


def _chunk_items(items: DataFrame, max_bytes: int) -> Iterator[list[BenchmarkItem]]:
    """Yield one or more chunks of items, each up to ``max_bytes`` of text. An oversized item gets its own chunk."""
    chunk, chunk_bytes = [], 0
    for item_id, text in items.toLocalIterator(prefetchPartitions=True):
        item_bytes = len(text.encode())
        if chunk and chunk_bytes + item_bytes > max_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append((item_id, text))
        chunk_bytes += item_bytes
    yield chunk


def find_contamination(
    docs: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    item_texts: Sequence[str] = ("text",),
    max_automaton_bytes: int = 2**28,
) -> DataFrame:
    """Flag the words in each document that belong to an n-gram shared with a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters. An item shorter than ``window`` words is
    matched in full, and an item with no words or null text matches nothing. Each ``item_id`` is reported once.
    Items with a null ID still flag words but are omitted from ``item_ids``.

    Args:
        docs: The documents to scan.
        benchmark_df: The benchmark items, each with an ``item_id``.
        window: The n-gram size, i.e. the number of consecutive words that must match.
        item_texts: The columns of ``benchmark_df`` to match independently, such as a question and its answer.
        max_automaton_bytes: The per-worker memory budget for the automaton. Larger benchmarks are split into
            chunks and scanned in one pass per chunk, with the same result.

    Returns:
        ``docs`` with ``n_words`` (total words), ``n_hit`` (flagged words), ``item_ids`` (matched IDs as sorted
        strings) and the flagged ``spans``. Each span has a word range ``[first_word, end_word)`` and a character
        range ``[start, end)`` in the original text. All offsets are zero-based.
    """
    items = benchmark_df.select(
        col("item_id").cast("string"), explode(array(*item_texts)).alias("text")
    )
    match_cols = [
        array().cast("array<string>").alias("item_ids"),
        array().cast(_SPANS_TYPE).alias("spans"),
    ]
    scanned_df = None
    for chunk in _chunk_items(
        items.filter("text != ''"), max_automaton_bytes // (window * _BYTES_PER_STATE)
    ):
        scan = partial(
            _scan_batch,
            items=docs.sparkSession.sparkContext.broadcast(chunk),
            window=window,
        )
        scanned_df = add_computed_columns(
            docs if scanned_df is None else keep(scanned_df),
            scan,
            _SCHEMA,
            "text",
            *match_cols,
        )
        match_cols = ["item_ids", "spans"]
    return scanned_df


def drop_contaminated(
    docs: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    item_texts: Sequence[str] = ("text",),
) -> DataFrame:
    """Drop documents with any word flagged by ``find_contamination``, leaving the other rows unchanged."""
    nested_df = docs.select("text", struct("*").alias("document"))
    return (
        find_contamination(nested_df, benchmark_df, window, item_texts)
        .filter("n_hit = 0")
        .select("document.*")
    )
