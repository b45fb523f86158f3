"""Exact and near-duplicate line removal using a partition-based similarity join.

Each line is split into ``max_edits + 1`` segments, indexed by segment number and line length. A similar line must
contain one of them unedited at nearly the same position, so every line probes a few substrings for each length a
match could have. Keys are shuffled once, as packed hashes, and keys shared by the same lines collapse into one bucket.
Text is fetched only for lines that share a bucket with a different line. These candidates are verified in tiles of
bounded size.

Lines generated from one template create hot keys on its fixed parts. These buckets are repartitioned after stripping
the common prefix and suffix of their lines, which does not affect edit distances.

Long lines are paragraphs, whose near-duplicates differ by whole words. They also get a word edit budget that grows
with their length, and a second partitioning into word segments, whose keys go through the same shuffle.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import pairwise
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, make_valid_utf8

from spendlens.llm.core import blocks
from spendlens.llm.core.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    run_start_mask,
    hash_rows,
    to_list_array,
    mix64,
    lengths_to_offsets,
    list_parent_indices,
    list_element_positions,
    find_runs,
)
from spendlens.llm.core.blocks import Block, DistinctKeys, PackedBlock
from spendlens.llm.core.components import connected_components
from spendlens.llm.core.rows import ROW_KEY_FIELD, build_row_key
from spendlens.llm.core.staging import StagingArea, keep
from spendlens.llm.core.tasks import Columns, map_slices, map_partitions, slice_batches
from spendlens.llm.core.words import find_words
from spendlens.llm.edit_distance import pairs_within_edits, probes
from spendlens.operators.frames import union_by_name, summarise
from spendlens.operators.joins import lookup

_BLOCK_BYTES = 16 * 2**20
_HASH_BATCH_BYTES = 2**18
_LINES_PER_CHUNK = 256
_SYMBOL_CLASSES = 256
_VERIFY_BATCH_SYMBOLS = 2 * 2**20
_BYTES_PER_WORD = 4
# Key types. A posting packs a line index with the key type in its two low bits.
_PROBE, _SEGMENT, _PHRASE, _WHOLE = range(4)
_BUCKET_FIELDS = (
    "keys array<struct<key: bigint, indexed: boolean>>, phrases array<bigint>"
)
_SPLIT_LINES_EXPR = r"split(coalesce(text, ''), '\n', -1)"


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@lru_cache(maxsize=3)
def _powers(bits: int) -> tuple[np.ndarray, np.uint64]:
    """Return the first ``2 ** bits`` powers of the hash base and the modular inverse of the last one."""
    powers = np.cumprod(np.full(2**bits, GOLDEN_RATIO_64))
    return powers, np.uint64(pow(int(powers[-1]), -1, 2**64))


class _HashedLines:
    """Newline-terminated lines stored as code ``points``, with a prefix sum for hashing any substring."""

    def __init__(self, lines: Sequence[bytes]):
        self.points = _code_points(b"\n".join([*lines, b""]).decode(errors="replace"))
        self.offsets = np.insert(np.flatnonzero(self.points == ord("\n")) + 1, 0, 0)
        self._powers, self._inverse = _powers(len(self.points).bit_length())
        self._sums = np.empty(len(self.points) + 1, np.uint64)
        self._sums[0] = 0
        np.cumsum(self.points * self._powers[: len(self.points)], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the polynomial hashes of the substrings from ``starts`` to ``ends`` (exclusive)."""
        return (
            (self._sums.take(ends) - self._sums.take(starts))
            * self._powers.take(~starts)
            * self._inverse
        )


def _probe_keys(
    lines: _HashedLines, max_edits: int, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a line-by-probe matrix of keys and a mask of the probes whose target length is at least ``min_length``."""
    length_diff, segment, shift = np.array(probes(max_edits)).T
    target_lengths = np.diff(lines.offsets)[:, None] - 1 - length_diff
    is_valid = target_lengths >= min_length
    base_offsets = lines.offsets[:-1, None] + shift
    starts, ends = (
        (base_offsets + (segment + side) * target_lengths // (max_edits + 1)) * is_valid
        for side in (0, 1)
    )
    segment_ids = (target_lengths * (max_edits + 1) + segment).view(np.uint64)
    return mix64(lines.hashes(starts, ends) ^ segment_ids * GOLDEN_RATIO_64), is_valid


def _own_segment_mask(max_edits: int) -> list[bool]:
    """Return a mask of the ``probes`` that are the line's own segments, under which it is indexed."""
    return [probe.shorter == probe.shift == 0 for probe in probes(max_edits)]


def _window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Compute the polynomial hash of each full window of ``width`` symbols by combining those of two subwindows."""
    if width == 1:
        return symbols
    suffix_width = 1 if width % 2 else width // 2
    prefix_hashes = _window_hashes(symbols, width - suffix_width)
    hashes = prefix_hashes * np.uint64(pow(int(GOLDEN_RATIO_64), suffix_width, 2**64))
    hashes[: suffix_width - width] += (symbols if suffix_width == 1 else prefix_hashes)[
        width - suffix_width :
    ]
    return hashes


def _phrase_keys(
    lines: _HashedLines, words_per_edit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ascending line indices and word n-gram hashes. Any two lines within the word edit budget share a hash.

    A line has one more segment than allowed edits. Its keys are all its hashes up to the lowest threshold that
    includes one from each segment. Of two similar lines, the one with the lower threshold has an unedited segment,
    whose key both share.
    """
    words = find_words(lines.points, lines.offsets)
    if not len(line_indices := np.flatnonzero(words.counts >= words_per_edit)):
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    # Segments have at least words_per_edit / 2 words. Slightly shorter n-grams give each several to choose from.
    width = max(1, 2 * words_per_edit // 5)
    word_counts = words.counts[line_indices]
    symbols = mix64(
        lines.hashes(words.starts, words.ends)[
            np.repeat(words.counts >= words_per_edit, words.counts)
        ]
    )
    hashes = _window_hashes(symbols, width)

    n_segments = word_counts // words_per_edit + 1
    segment_offsets = lengths_to_offsets(
        (
            word_counts[list_parent_indices(n_segments)]
            + list_element_positions(n_segments)
        )
        // n_segments[list_parent_indices(n_segments)]
    )
    masked_hashes = hashes.copy()
    masked_hashes[segment_offsets[1:, None] - np.arange(1, width)] = ~np.uint64(0)
    thresholds = np.maximum.reduceat(
        np.minimum.reduceat(masked_hashes, segment_offsets[:-1]),
        lengths_to_offsets(n_segments)[:-1],
    )
    line_ends = np.cumsum(word_counts)
    selected = np.flatnonzero(hashes <= np.repeat(thresholds, word_counts))
    line_pos = np.searchsorted(line_ends, selected, "right")
    within_line = selected + width <= line_ends[line_pos]
    return line_indices[line_pos[within_line]], mix64(hashes[selected[within_line]])


def _line_keys(
    lines: pa.Array, max_edits: int, min_length: int, words_per_edit: int
) -> tuple[np.ndarray, ...]:
    """Return the line ids, the keys of all types, and each key's posting (packed line index and key type)."""
    line_ids = []
    keys = [np.empty(0, np.uint64)]
    postings = [np.empty(0, np.int64)]
    offset = 0
    key_types = np.where(_own_segment_mask(max_edits), _SEGMENT, _PROBE)
    for batch in slice_batches([pa.record_batch({"line": lines})], _HASH_BATCH_BYTES):
        raw_lines, shifted_indices = (
            batch["line"].to_numpy(zero_copy_only=False),
            np.arange(offset, offset := offset + batch.num_rows) << 2,
        )
        line_ids.append(b"".join(map(xxhash.xxh3_128_digest, raw_lines)))
        probe_keys, is_valid = _probe_keys(
            hashed_lines := _HashedLines(raw_lines), max_edits, min_length
        )
        phrase_lines, phrase_keys = _phrase_keys(hashed_lines, words_per_edit)
        keys += [
            np.frombuffer(line_ids[-1], np.uint64)[::2],
            probe_keys[is_valid],
            phrase_keys,
        ]
        postings += [
            shifted_indices | _WHOLE,
            (shifted_indices[:, None] | key_types)[is_valid],
            shifted_indices[phrase_lines] | _PHRASE,
        ]
    return (
        np.frombuffer(b"".join(line_ids), np.uint8),
        np.concatenate(keys),
        np.concatenate(postings),
    )


def _build_line_block(
    docs: pa.RecordBatch, max_edits: int, min_length: int, words_per_edit: int
) -> Block:
    """Build an inverted index from distinct keys to a batch's distinct lines, numbered by first occurrence.

    ``line`` holds 0 for each blank line in the documents and the line index plus 1 otherwise. ``party`` is each key's
    posting reference. For a key of a single line, it is the posting shifted left one bit. For a key of several lines,
    it is the index and highest key type of a posting list, shifted left with the low bit set. Posting lists are
    flattened into ``member``, with their lengths in ``members``.
    """
    doc_lines = pc.split_pattern(
        docs["text"].cast(pa.large_string()).fill_null(""), "\n"
    )
    trimmed = pc.ascii_trim_whitespace(doc_lines.flatten()).cast(pa.large_binary())
    encoded = pa.concat_arrays(
        [pa.array([b""], pa.large_binary()), trimmed]
    ).dictionary_encode()
    line_ids, hashes, postings = _line_keys(
        encoded.dictionary[1:], max_edits, min_length, words_per_edit
    )

    keys = DistinctKeys([hashes], hashes=hashes)
    posting_refs = keys.firsts(postings) << 1
    is_shared = keys.sizes > 1
    members = postings[keys.rows[np.repeat(is_shared, keys.sizes)]]
    sizes = keys.sizes[is_shared]
    starts = lengths_to_offsets(sizes)[:-1]
    posting_lists = DistinctKeys([np.add.reduceat(hash_rows(members), starts)])
    list_ids = posting_lists.spread(np.arange(len(posting_lists.sizes)))
    is_single_line = (
        np.minimum.reduceat(members, starts) >> 2
        == np.maximum.reduceat(members, starts) >> 2
    )
    key_types = np.maximum.reduceat(members & 3, starts)
    posting_refs[is_shared] = (
        np.where(is_single_line, members[starts] >> 2, list_ids) << 2 | key_types
    ) << 1 | ~is_single_line
    sizes = posting_lists.firsts(sizes)
    return {
        "documents_bytes": blocks.serialize_batch(docs.select(["identity"])),
        "lines": pc.list_value_length(doc_lines).to_numpy(),
        "line": encoded.indices.to_numpy()[1:],
        "line_id_bytes": line_ids,
        "key_hash": keys.keys[0],
        "party": posting_refs,
        "members": sizes,
        "member": members[
            np.repeat(posting_lists.firsts(starts), sizes)
            + list_element_positions(sizes)
        ],
    }


def _assign_buckets(received: PackedBlock) -> Columns:
    """Assign a bucket to each posting reference with a shared key. The bucket is a hash of all that key's references.

    Probes that match no segment are dropped. The reference from the lowest-numbered block is the bucket's ``leader``.
    """
    keys = DistinctKeys([received["key_hash"]])
    posting_refs = received["party"]
    shared_rows = np.sort(
        keys.rows[
            np.repeat(
                (keys.sizes > 1) | (keys.firsts(posting_refs) & 1 == 1), keys.sizes
            )
        ]
    )
    sender = np.repeat(
        received.rows["sender"].to_numpy(), received.rows["size"].to_numpy()
    )[shared_rows]
    keys = DistinctKeys([received["key_hash"][shared_rows]])
    posting_refs = posting_refs[shared_rows]
    arrays = {
        "party": posting_refs,
        "bucket_hash": keys.spread(
            keys.sums(hash_rows(sender, posting_refs >> 3, posting_refs & 1))
        ),
        "leader": sender
        == keys.spread(
            np.minimum.reduceat(sender[keys.rows], lengths_to_offsets(keys.sizes)[:-1])
        ),
    }
    is_matched = keys.spread(keys.sums(posting_refs >> 1 & 3 != _PROBE)) > 0
    return received.replies(
        {name: values[is_matched] for name, values in arrays.items()},
        shared_rows[is_matched],
    )


def _resolve_bucket_members(
    block: Block, replies: Block
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expand the replies into postings, each with its bucket and whether its block is that bucket's leader."""
    ref_values = replies["party"] >> 1
    list_rows = np.flatnonzero(replies["party"] & 1)
    sizes = block["members"][ref_values[list_rows] >> 2]
    single_rows = np.flatnonzero(~replies["party"] & 1)
    members = block["member"][
        np.repeat(
            lengths_to_offsets(block["members"])[ref_values[list_rows] >> 2], sizes
        )
        + list_element_positions(sizes)
    ]
    reply_rows = np.concatenate([single_rows, np.repeat(list_rows, sizes)])
    return (
        np.concatenate([ref_values[single_rows], members]),
        replies["bucket_hash"][reply_rows],
        replies["leader"][reply_rows] > 0,
    )


def _extract_matched_lines(block: PackedBlock, replies: PackedBlock) -> Columns:
    """Return the occurrences of lines that have an exact duplicate or share a bucket with a different line.

    Only one occurrence of a line in the corpus lists its buckets: ``keys`` for segments and ``phrases`` for n-grams.
    """
    postings, buckets, is_leader = _resolve_bucket_members(block, replies)
    positions = np.flatnonzero(block["line"])
    line_indices = block["line"][positions] - 1
    line_ids = block["line_id_bytes"].reshape(-1, 16)
    has_duplicate = np.bincount(line_indices) > 1
    is_representative = np.ones(len(line_ids), bool)
    exact_buckets = np.zeros(len(line_ids), np.uint64)
    is_exact = postings & 3 == _WHOLE
    duplicates = postings[is_exact] >> 2
    (
        has_duplicate[duplicates],
        is_representative[duplicates],
        exact_buckets[duplicates],
    ) = (True, is_leader[is_exact], buckets[is_exact])

    is_candidate = is_representative[postings >> 2] & (
        buckets != exact_buckets[postings >> 2]
    )
    postings, buckets = DistinctKeys(
        [postings[is_candidate], buckets[is_candidate]]
    ).keys
    order = np.argsort(postings)
    posting_lines = postings[order] >> 2
    key_types = postings[order] & 3
    buckets = buckets[order].view(np.int64)
    is_phrase = key_types == _PHRASE
    key_counts, phrase_counts = (
        np.bincount(posting_lines[mask], minlength=len(line_ids))
        for mask in (~is_phrase, is_phrase)
    )

    is_matched = (has_duplicate | (key_counts + phrase_counts > 0))[line_indices]
    positions = positions[is_matched]
    line_indices = line_indices[is_matched]
    offsets = lengths_to_offsets(block["lines"])
    is_first = run_start_mask(np.maximum.accumulate(line_indices))
    doc_indices = np.searchsorted(offsets, positions, "right") - 1
    entries = pa.record_batch(
        {"key": buckets[~is_phrase], "indexed": key_types[~is_phrase] == _SEGMENT}
    )
    return {
        "identity": blocks.deserialize_batch(block["documents_bytes"])["identity"].take(
            doc_indices
        ),
        "line_no": positions - offsets[doc_indices],
        "line_id": to_binary_array(
            line_ids[line_indices].ravel(), 16 * np.arange(len(line_indices) + 1)
        ),
        "keys": to_list_array(
            entries.to_struct_array(), key_counts[line_indices] * is_first
        ),
        "phrases": to_list_array(
            buckets[is_phrase], phrase_counts[line_indices] * is_first
        ),
    }


def _find_candidate_occurrences(
    staging: StagingArea,
    texts: DataFrame,
    max_edits: int,
    min_length: int,
    words_per_edit: int,
) -> DataFrame:
    """Find every occurrence of a line that may have an exact or near-duplicate."""
    local_columns = [
        "documents_bytes",
        "lines",
        "line",
        "line_id_bytes",
        "members",
        "member",
    ]
    shuffle_columns = ["key_hash", "party"]

    def get_shuffle_payload(block: Block) -> tuple[np.ndarray, list[np.ndarray]]:
        return block["key_hash"], [block[name] for name in shuffle_columns]

    with StagingArea(staging.spark) as temp_staging:
        build_block = partial(
            _build_line_block,
            max_edits=max_edits,
            min_length=min_length,
            words_per_edit=words_per_edit,
        )
        line_blocks = temp_staging.stage(
            blocks.make_blocks(
                texts, build_block, [*local_columns, *shuffle_columns], _BLOCK_BYTES
            )
        )
        n_shards = blocks.shard_count(
            staging.spark,
            line_blocks.selectExpr("sum(length(key_hash)) div 8").first()[0] or 0,
        )
        schema = blocks.reply_schema(["party", "bucket_hash", "leader"])
        replies = temp_staging.stage(
            blocks.shuffle_blocks(
                line_blocks.drop(*local_columns),
                get_shuffle_payload,
                shuffle_columns,
                n_shards,
                _assign_buckets,
                schema,
            )
        )
        schema = f"{ROW_KEY_FIELD}, line_no int, line_id binary, {_BUCKET_FIELDS}"
        return staging.stage(
            *blocks.join_replies(
                line_blocks.drop(*shuffle_columns),
                replies,
                _extract_matched_lines,
                schema,
            )
        )


class _EncodedLines(NamedTuple):
    """Lines flattened into one array of ``symbols``, with each line's length and edit budget."""

    symbols: np.ndarray
    lengths: np.ndarray
    budgets: np.ndarray


def _encode_characters(lines: pa.Array, max_edits: int) -> _EncodedLines:
    lengths = pc.utf8_length(lines).to_numpy()
    return _EncodedLines(
        _code_points("".join(lines.to_pylist())),
        lengths,
        np.full(len(lines), max_edits),
    )


def _encode_words(lines: pa.Array, words_per_edit: int) -> _EncodedLines:
    words = pc.ascii_split_whitespace(lines)
    lengths = pc.list_value_length(words).to_numpy()
    return _EncodedLines(
        words.flatten().dictionary_encode().indices.to_numpy(),
        lengths,
        lengths // words_per_edit,
    )


def _union_classes(
    cluster_ids: np.ndarray, first: np.ndarray, second: np.ndarray
) -> list[int]:
    """Merge the clusters of line pairs in place with union-find, and return the indices of pairs that caused a merge."""
    parents, spanning_pairs = cluster_ids.tolist(), []

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for pair_index, endpoints in enumerate(
        zip(first.tolist(), second.tolist(), strict=True)
    ):
        low, high = sorted(map(find_root, endpoints))
        if low != high:
            parents[high] = low
            spanning_pairs.append(pair_index)
    cluster_ids[:] = parents
    while ((grandparents := cluster_ids[cluster_ids]) != cluster_ids).any():
        cluster_ids[:] = grandparents
    return spanning_pairs


def _find_spanning_edges(
    lines: _EncodedLines, tile_sizes: np.ndarray, indexed: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield a spanning forest of the pairs that include an indexed line and are within both lines' edit budgets.

    All tiles are processed together, from adjacent rows to increasingly distant ones, skipping lines that are already
    connected. An edit changes two symbol counts, or one count and the length, so a cheap count filter prunes most pairs.
    """
    n_lines = len(indexed)
    offsets = lengths_to_offsets(lines.lengths)
    flat_indices = (
        np.repeat(np.arange(n_lines) * _SYMBOL_CLASSES, lines.lengths)
        | lines.symbols & _SYMBOL_CLASSES - 1
    )
    # Overflow is safe: it can only underestimate the difference between counts.
    counts = np.zeros((n_lines, _SYMBOL_CLASSES), np.int8)
    np.add.at(counts.ravel(), flat_indices, np.int8(1))
    remaining_in_tile = (
        np.repeat(tile_sizes, tile_sizes) - list_element_positions(tile_sizes) - 1
    )
    cluster_ids = np.arange(n_lines)

    def find_candidate_pairs(step: int) -> np.ndarray:
        pairs = np.flatnonzero(remaining_in_tile >= step) + np.array([[0], [step]])
        pairs = pairs[
            :,
            (cluster_ids[pairs[0]] != cluster_ids[pairs[1]])
            & indexed[pairs].any(axis=0),
        ]
        length_diffs = np.abs(lines.lengths[pairs[0]] - lines.lengths[pairs[1]])
        total_diffs = (
            np.abs(counts.take(pairs[0], 0) - counts.take(pairs[1], 0)).sum(
                axis=1, dtype=np.int16
            )
            + length_diffs
        )
        return pairs[:, total_diffs <= 2 * lines.budgets[pairs].min(axis=0)]

    max_step = int(remaining_in_tile.max())
    for power in range(max_step.bit_length()):
        pairs = np.hstack(
            [
                find_candidate_pairs(step)
                for step in range(2**power, min(2 ** (power + 1), max_step + 1))
            ]
        )
        if pairs.size:
            similar_pairs = pairs[
                :,
                pairs_within_edits(
                    lines.symbols, offsets, *pairs, lines.budgets[pairs].min(axis=0)
                ),
            ]
            yield similar_pairs[:, _union_classes(cluster_ids, *similar_pairs)]


def _tile_runs(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return find_runs(rows["key"].to_numpy(), rows["tile"].to_numpy())


def _slice_at_tile_boundaries(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Yield sorted rows in slices of about ``size`` bytes without splitting a tile."""
    pending = []
    for batch in slice_batches(batches, size):
        (rows,) = pa.Table.from_batches([*pending, batch]).combine_chunks().to_batches()
        if last_tile_start := _tile_runs(rows)[0][-1]:
            yield rows.slice(0, last_tile_start)
        pending = [rows.slice(last_tile_start)]
    yield from pending


def _verify_tiles(
    batches: Iterator[pa.RecordBatch],
    spell: Callable[[pa.Array], _EncodedLines],
    symbol_bytes: int = 1,
) -> Iterator[Columns]:
    for rows in _slice_at_tile_boundaries(
        batches, _VERIFY_BATCH_SYMBOLS * symbol_bytes
    ):
        indexed = rows["indexed"].to_numpy(zero_copy_only=False)
        for first, second in _find_spanning_edges(
            spell(rows["line"]), _tile_runs(rows)[1], indexed
        ):
            yield {"a": rows["line_id"].take(first), "b": rows["line_id"].take(second)}


def _extract_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Extract and trim each text's ``wanted`` lines, skipping duplicate rows, which a sort-merge join makes adjacent."""
    previous_id = None
    for docs in slice_batches(batches):
        first_line_ids = [
            previous_id,
            *pc.list_element(docs["wanted"], 0).field("line_id").to_pylist(),
        ]
        docs = docs.filter(
            pa.array([prev != curr for prev, curr in pairwise(first_line_ids)])
        )
        previous_id = first_line_ids[-1]
        doc_lines, requested = (
            pc.split_pattern(docs["text"], "\n"),
            docs["wanted"].flatten(),
        )
        doc_offsets = np.repeat(
            doc_lines.offsets.to_numpy()[:-1], docs["wanted"].value_lengths()
        )
        lines = pc.ascii_trim_whitespace(
            doc_lines.values.take(doc_offsets + requested.field("line_no").to_numpy())
        )
        yield {
            name: requested.field(name) for name in ("line_id", "keys", "phrases")
        } | {"line": lines}


def _fetch_candidate_lines(
    staging: StagingArea, texts: DataFrame, occurrences: DataFrame
) -> DataFrame:
    """Return the distinct near-duplicate candidates, each with its trimmed ``line`` from one of its documents."""
    entry_expr = "struct(line_no, line_id, keys, phrases)"
    candidates = occurrences.filter("size(keys) + size(phrases) > 0")
    requested = summarise(candidates, "identity", wanted=f"collect_list({entry_expr})")
    candidate_docs = texts.join(requested.hint("merge"), "identity").drop("identity")
    candidate_lines = map_partitions(
        candidate_docs, _extract_lines, f"line_id binary, {_BUCKET_FIELDS}, line string"
    )
    return staging.stage(candidate_lines.withColumn("line", make_valid_utf8("line")))


def _crowded(staging: StagingArea, entries: DataFrame) -> DataFrame:
    """Return the hot keys, whose lines span multiple ``chunks``."""
    chunk_counts = summarise(
        entries, "key", chunks=f"ceil(count(*) / {_LINES_PER_CHUNK})"
    )
    return staging.stage(chunk_counts.filter("chunks > 1"))


def _common_affix_lengths(buckets: pa.RecordBatch, max_edits: int) -> Columns:
    """Return each bucket's common prefix and suffix lengths, capped to leave one character per segment."""
    max_trim = buckets["shortest"].to_numpy() - max_edits - 1
    prefix_lengths, suffix_lengths = (
        [len(commonprefix(pair)) for pair in buckets[direction].to_pylist()]
        for direction in ("forwards", "backwards")
    )
    prefix_lengths = np.minimum(prefix_lengths, max_trim)
    return {
        "key": buckets["key"],
        "head": prefix_lengths,
        "tail": np.minimum(suffix_lengths, max_trim - prefix_lengths),
    }


def _inner_probe_keys(entries: pa.RecordBatch, max_edits: int) -> Columns:
    keys, is_valid = _probe_keys(
        _HashedLines(entries["line"].cast(pa.large_binary()).to_pylist()),
        max_edits,
        max_edits + 1,
    )
    rows, probe_indices = np.nonzero(is_valid)
    return {
        "line_id": entries["line_id"].take(rows),
        "line": entries["line"].take(rows),
        "key": keys[is_valid].view(np.int64)
        ^ mix64(entries["key"].to_numpy().view(np.uint64))[rows].view(np.int64),
        "indexed": entries["indexed"].to_numpy(zero_copy_only=False)[rows]
        & np.array(_own_segment_mask(max_edits))[probe_indices],
    }


def _repartition_hot_keys(
    staging: StagingArea, entries: DataFrame, hot_keys: DataFrame, max_edits: int
) -> DataFrame:
    """Replace the ``entries`` of ``hot_keys`` with probes of their lines, stripped of the common prefix and suffix."""
    hot_entries, other_entries = (
        lookup(entries, hot_keys, "key", how, spread_by="line_id")
        for how in ("left_semi", "left_anti")
    )
    # The common prefix of the first and last lines in sort order is common to all lines.
    bucket_bounds = summarise(
        hot_entries,
        "key",
        forwards="array(min(line), max(line))",
        backwards="array(min(reverse(line)), max(reverse(line)))",
        shortest="min(length(line))",
    )
    measure_affixes = partial(_common_affix_lengths, max_edits=max_edits)
    affix_lengths = staging.stage(
        map_slices(bucket_bounds, measure_affixes, "key bigint, head int, tail int")
    )
    stripped_line = expr("substring(line, head + 1, length(line) - head - tail)")
    stripped_entries = lookup(
        entries, affix_lengths, "key", "inner", spread_by="line_id"
    ).withColumn("line", stripped_line)
    schema = "line_id binary, line string, key bigint, indexed boolean"
    return union_by_name(
        [
            other_entries,
            staging.stage(
                map_slices(
                    stripped_entries,
                    partial(_inner_probe_keys, max_edits=max_edits),
                    schema,
                )
            ),
        ]
    )


def _build_edges(
    entries: DataFrame,
    hot_keys: DataFrame,
    spell: Callable[[pa.Array], _EncodedLines],
    symbol_bytes: int = 1,
) -> DataFrame:
    """Build edges (``a``, ``b``) connecting all lines that share a key and are similar when encoded by ``spell``."""
    # Each pair of chunks in a bucket is a tile. Only buckets that are still hot have more than two chunks.
    with_chunk_counts = lookup(entries, hot_keys, "key", spread_by="line_id").fillna(
        {"chunks": 2}
    )
    chunked = with_chunk_counts.selectExpr(
        "*",
        "pmod(xxhash64(line_id), chunks) AS own",
        "explode(sequence(1, chunks - 1)) AS step",
    )
    other_chunk_expr = "(own + step) % chunks"
    tile_expr = f"shiftleft(least(own, {other_chunk_expr}), 32) + greatest(own, {other_chunk_expr}) AS tile"
    tiles = chunked.selectExpr("key", tile_expr, "line_id", "line", "indexed")
    sorted_tiles = tiles.repartition("key", "tile").sortWithinPartitions("key", "tile")
    return map_partitions(
        sorted_tiles,
        partial(_verify_tiles, spell=spell, symbol_bytes=symbol_bytes),
        "a binary, b binary",
    )


def _build_character_edges(
    staging: StagingArea, candidates: DataFrame, max_edits: int
) -> DataFrame:
    entries = candidates.selectExpr("line_id", "line", "inline(keys)")
    if not (hot_keys := _crowded(staging, entries)).isEmpty():
        entries = _repartition_hot_keys(staging, entries, hot_keys, max_edits)
        hot_keys = _crowded(staging, entries)
    return _build_edges(
        entries, hot_keys, partial(_encode_characters, max_edits=max_edits)
    )


def _build_word_edges(
    staging: StagingArea, candidates: DataFrame, words_per_edit: int
) -> DataFrame:
    entries = candidates.selectExpr(
        "line_id", "line", "explode(phrases) AS key", "true AS indexed"
    )
    encode = partial(_encode_words, words_per_edit=words_per_edit)
    return _build_edges(entries, _crowded(staging, entries), encode, _BYTES_PER_WORD)


def _find_lines_to_remove(
    staging: StagingArea, occurrences: DataFrame, labels: DataFrame
) -> DataFrame:
    """List the lines that are not the first in their cluster, for each document that has any."""
    positions = occurrences.selectExpr("line_id", "struct(identity, line_no) AS place")
    first_by_line = summarise(positions, "line_id", first="min(place)")
    clusters = staging.stage(
        first_by_line.join(
            labels.withColumnRenamed("node", "line_id").hint("merge"), "line_id", "left"
        )
    )
    first_by_cluster = staging.stage(
        summarise(
            clusters.filter("component IS NOT NULL"), "component", kept="min(first)"
        )
    )
    with_cluster_first = lookup(
        clusters, first_by_cluster, "component", spread_by="line_id"
    )
    canonical_positions = staging.stage(
        with_cluster_first.selectExpr("line_id", "coalesce(kept, first) AS kept")
    )
    duplicates = lookup(
        positions, canonical_positions, "line_id", spread_by="place"
    ).filter("place != kept")
    entry_expr = "struct(place.line_no, kept.identity.doc_id AS kept_doc_id, kept.line_no AS kept_line_no)"
    return summarise(
        duplicates, "place.identity", removed=f"sort_array(collect_set({entry_expr}))"
    )


def deduplicate_lines(
    docs: DataFrame, max_edits: int = 2, min_length: int = 16, words_per_edit: int = 20
) -> DataFrame:
    """Remove exact and near-duplicate lines from the corpus, keeping each cluster's first by ``doc_id`` and position.

    Lines are split on line feeds and compared without surrounding ASCII whitespace. Two lines are similar if their
    character edit distance is at most ``max_edits``, and a cluster is a connected component of such pairs. Lines
    shorter than ``min_length`` must match exactly, since even a few edits would make them unrecognisable. Blank lines
    are always kept. Rows with a null id sort last; rows with the same id and text count as one document and get the
    same result.

    Two lines of at least ``words_per_edit`` words, split on ASCII whitespace, are also similar if at most one word is
    substituted, inserted or deleted for every ``words_per_edit`` words of the shorter line.

    Returns:
        One row per input row, with ``doc_id``, the remaining ``text``, the original ``n_lines`` (0 for empty text),
        ``n_removed``, and the list of ``removed`` lines. Each of those has its zero-based ``line_no`` and the
        ``kept_doc_id`` and ``kept_line_no`` that identify its cluster.
    """
    if min_length <= max_edits:
        raise ValueError(
            "min_length must exceed max_edits, or some segments would be empty"
        )
    if words_per_edit < 2:
        raise ValueError(
            "words_per_edit must be at least 2, or some segments would be empty"
        )
    texts = docs.select(build_row_key("text"), "text")
    with StagingArea(docs.sparkSession) as staging:
        occurrences = _find_candidate_occurrences(
            staging, texts, max_edits, min_length, words_per_edit
        )
        candidates = _fetch_candidate_lines(staging, texts, occurrences)
        edges = [
            _build_character_edges(staging, candidates, max_edits),
            _build_word_edges(staging, candidates, words_per_edit),
        ]
        labels = connected_components(
            staging, staging.stage(union_by_name(edges).distinct())
        )
        removals = keep(_find_lines_to_remove(staging, occurrences, labels))

    joined = texts.join(removals.hint("merge"), "identity", "left").selectExpr(
        "identity.doc_id",
        "text",
        f"{_SPLIT_LINES_EXPR} AS parts",
        "coalesce(removed, array()) AS removed",
    )
    remaining_expr = "transform(array_except(sequence(0, size(parts) - 1), removed.line_no), number -> parts[number])"
    return joined.selectExpr(
        "doc_id",
        rf"if(size(removed) > 0, array_join({remaining_expr}, '\n'), coalesce(text, '')) AS text",
        "bigint(if(text != '', size(parts), 0)) AS n_lines",
        "bigint(size(removed)) AS n_removed",
        "removed",
    )
