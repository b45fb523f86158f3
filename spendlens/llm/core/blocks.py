"""Token-level aggregations and joins over a corpus, with many keys packed into each Spark row.

One row per token costs Spark tens of bytes and about a microsecond in every shuffle, so each row instead holds
a block of NumPy arrays. Each block deduplicates its keys map-side, so even a hot key is shuffled only once per
block, and then emits one row per shard of the key space. Spark groups those rows by shard, and the replies
by block.

An array's name suffix determines its dtype; see ``_FIXED_WIDTH_DTYPES``. All other arrays hold non-negative
integers, encoded as varints with seven bits per byte.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from spendlens.llm.core.arrays import (
    to_binary_array,
    get_binary_buffers,
    run_start_mask,
    hash_rows,
    list_sums,
    lengths_to_offsets,
    list_element_positions,
    find_runs,
)
from spendlens.llm.core.staging import StagingArea
from spendlens.llm.core.tasks import (
    Columns,
    arrow_schema,
    to_record_batch,
    map_groups,
    map_partitions,
    reuse_freed_memory,
    slice_batches,
)
from spendlens.operators.frames import union_by_name
from spendlens.operators.sizing import get_shuffle_partitions

Block = Mapping[str, np.ndarray]
ShuffleMapper = Callable[[Block], tuple[np.ndarray, Sequence[np.ndarray]]]

# Number of leading hash bits used for shard assignment.
SHARD_BITS = 24

_FIXED_WIDTH_DTYPES = {"hash": np.uint64, "weight": np.float64, "bytes": np.uint8}
_KEYS_PER_SHARD = 2**20
_BLOCKS_PER_TASK = 2**24
_MAX_PASSES = 2
_MIN_SHARDS_PER_PASS = 4


def _get_fixed_dtype(name: str) -> type | None:
    return _FIXED_WIDTH_DTYPES.get(name.rpartition("_")[2])


def pack(name: str, values: np.ndarray, offsets: Sequence[int]) -> pa.Array:
    """Encode each slice of ``values`` between consecutive ``offsets`` as one binary value."""
    if fixed_dtype := _get_fixed_dtype(name):
        return to_binary_array(values.astype(fixed_dtype, copy=False), offsets)
    max_value = int(values.max(initial=0))
    remaining = values.astype(np.min_scalar_type(max_value))
    width = -(-max_value.bit_length() // 7)
    if width <= 1:
        return to_binary_array(remaining, offsets)
    encoded = np.empty((len(values), width), np.uint8)
    byte_mask = np.empty((len(values), width), bool)
    sizes = np.zeros(len(values), np.uint8)
    has_more = np.ones(len(values), bool)
    for byte_index in range(width):
        byte_mask[:, byte_index] = has_more
        sizes += has_more.view(np.uint8)
        has_more = remaining > 0x7F
        encoded[:, byte_index] = (
            remaining.astype(np.uint8) | has_more.view(np.uint8) * 0x80
        )
        remaining >>= 7
    return to_binary_array(
        encoded.ravel().compress(byte_mask.ravel()),
        lengths_to_offsets(list_sums(sizes, np.asarray(offsets))),
    )


def unpack(name: str, parts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode binary values produced by ``pack`` into a single array."""
    data, _ = get_binary_buffers(
        parts.chunk(0)
        if isinstance(parts, pa.ChunkedArray) and parts.num_chunks == 1
        else parts
    )
    if fixed_dtype := _get_fixed_dtype(name):
        return data.copy().view(fixed_dtype)
    if data.max(initial=0) <= 0x7F:
        return data.astype(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], data[:-1] <= 0x7F]))
    byte_planes = [data.take(starts)]
    while (has_more := byte_planes[-1] > 0x7F).any():
        byte_planes.append(
            data[len(byte_planes) :].take(starts, mode="clip") * has_more.view(np.uint8)
        )
    values = byte_planes.pop().astype(np.int32 if len(byte_planes) < 4 else np.int64)
    for plane in reversed(byte_planes):
        values <<= 7
        values |= plane & 0x7F
    return values.astype(np.int64, copy=False)


def serialize_batch(rows: pa.RecordBatch) -> np.ndarray:
    """Serialize a record batch of any schema to Arrow IPC bytes, so that it can be stored in a block."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as stream:
        stream.write_batch(rows)
    return np.frombuffer(sink.getvalue(), np.uint8)


def deserialize_batch(frozen: np.ndarray) -> pa.RecordBatch:
    """Deserialize a record batch written by ``serialize_batch``."""
    return pa.ipc.open_stream(pa.py_buffer(frozen)).read_next_batch()


def block_schema(names: Iterable[str]) -> str:
    """Return the DDL schema of a block table: a block id and one binary column per named array."""
    return ", ".join(["block bigint", *(f"{name} binary" for name in names)])


def block_to_row(block_id: int, block: Block) -> Columns:
    """Pack a block into a single row of a block table."""
    return {"block": [block_id]} | {
        name: pack(name, values, [0, len(values)]) for name, values in block.items()
    }


class PackedBlock(dict):
    """The arrays of one block row, or of all rows in a shuffle group, unpacked lazily on first access."""

    def __init__(self, rows: pa.RecordBatch | pa.Table):
        super().__init__()
        self.rows = rows

    def __missing__(self, name: str) -> np.ndarray:
        return self.setdefault(name, unpack(name, self.rows[name]))

    @property
    def number(self) -> int:
        """The block or shard id."""
        return self.rows["block"][0].as_py()

    def row_with(self, arrays: Block) -> Columns:
        """Return the block's row with ``arrays`` added or replaced. Other arrays stay packed."""
        return {
            name: self.rows[name] for name in self.rows.schema.names
        } | block_to_row(self.number, arrays)

    def replies(self, arrays: Block, key_indices: np.ndarray | None = None) -> Columns:
        """Build one reply per sender. ``arrays`` must align with the received keys, or ``key_indices`` if given."""
        offsets = lengths_to_offsets(self.rows["size"].to_numpy())
        offsets = (
            offsets if key_indices is None else np.searchsorted(key_indices, offsets)
        )
        packed = {name: pack(name, values, offsets) for name, values in arrays.items()}
        return {"block": self.rows["sender"], "shard": self.rows["block"], **packed}

    def find(
        self,
        keys: Sequence[str],
        probe: Block,
        hash_fn: Callable[..., np.ndarray] | None = None,
    ) -> np.ndarray:
        """Return the index of each probe key in this shard, or the shard's key count if it is missing."""
        return _positions(
            [self[name] for name in keys], [probe[name] for name in keys], hash_fn
        )


def reply_schema(names: Iterable[str]) -> str:
    """Return the DDL schema of reply rows with the named arrays."""
    return f"{block_schema(names)}, shard bigint"


def make_blocks(
    rows: DataFrame,
    build_block: Callable[[pa.RecordBatch], Block],
    names: Iterable[str],
    size: int,
) -> DataFrame:
    """Build one block per ``size`` bytes of text. Callers must stage the result to make the block ids stable."""

    def build_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        reuse_freed_memory()
        for block_id, batch in enumerate(
            slice_batches(batches, size),
            TaskContext.get().partitionId() * _BLOCKS_PER_TASK,
        ):
            yield block_to_row(block_id, build_block(batch))

    return map_partitions(rows, build_partition, block_schema(names))


def map_blocks(
    blocks: DataFrame, func: Callable[[PackedBlock], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each block and return the resulting rows."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        reuse_freed_memory()
        for batch in batches:
            for index in range(batch.num_rows):
                yield func(PackedBlock(batch.slice(index, 1)))

    return map_partitions(blocks, process_partition, schema)


class DistinctKeys:
    """Deduplicated rows of the key columns, sorted by hash and therefore by shard.

    If ``hash_filter`` is given, only rows whose hashes pass it are included.

    Attributes:
        hashes: The hash prefix of each distinct key.
        sizes: The row count of each key.
        rows: The original row indices, grouped by key.
    """

    def __init__(
        self,
        columns: Sequence[np.ndarray],
        hash_filter: Callable | None = None,
        hashes: np.ndarray | None = None,
    ):
        hashes = hash_rows(*columns) if hashes is None else hashes
        # Sorting values is much faster than ``argsort``, so store the row index in the low bits of each hash.
        index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
        prefixes = hashes & ~index_mask
        prefixes |= np.arange(len(hashes), dtype=np.uint64)
        prefixes = prefixes.compress(hash_filter(hashes)) if hash_filter else prefixes
        prefixes.sort()
        self.rows = rows = (prefixes & index_mask).view(np.int64)
        prefixes &= ~index_mask
        self._places = np.full(len(hashes), len(rows))
        self._places[rows] = np.arange(len(rows))
        sorted_columns = [self._in_order(column) for column in columns]
        is_first = run_start_mask(*sorted_columns)
        if len(collisions := np.unique(prefixes[is_first & ~run_start_mask(prefixes)])):
            starts, ends = (
                np.searchsorted(prefixes, collisions, side)
                for side in ("left", "right")
            )
            colliding = np.repeat(starts, ends - starts) + list_element_positions(
                ends - starts
            )
            reordered = colliding[
                np.lexsort(
                    [
                        *(column[colliding] for column in sorted_columns),
                        hashes[rows[colliding]],
                    ]
                )
            ]
            for column in (rows, *sorted_columns):
                column[colliding] = column[reordered]
            self._places[rows[colliding]] = colliding
            is_first[colliding] = run_start_mask(
                *(column[colliding] for column in sorted_columns)
            )
        self._starts = np.flatnonzero(is_first)
        self.sizes = np.diff(self._starts, append=len(rows))
        self.hashes = prefixes.take(self._starts)
        self._ordered = sorted_columns

    @cached_property
    def keys(self) -> list[np.ndarray]:
        """The deduplicated key columns."""
        return [column.take(self._starts) for column in self._ordered]

    def _in_order(self, values: np.ndarray) -> np.ndarray:
        """Return ``values[rows]``. A scatter is faster than a gather because random writes do not stall the CPU."""
        ordered = np.empty(len(self.rows) + 1, values.dtype)
        ordered[self._places] = values
        return ordered[:-1]

    def firsts(self, values: np.ndarray) -> np.ndarray:
        """Return the first of the per-row ``values`` for each distinct key."""
        return self._in_order(values).take(self._starts)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-row integer ``values`` by key."""
        totals = np.cumsum(self._in_order(values)).take(self._starts + self.sizes - 1)
        return np.ediff1d(totals, to_begin=totals[:1])

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Expand per-key ``values`` back to the original rows."""
        row_values = np.empty(len(self.rows), values.dtype)
        row_values[self.rows] = np.repeat(values, self.sizes)
        return row_values


class ShardedTable(NamedTuple):
    """Distinct ``keys`` and their ``values``, partitioned into ``shards`` hash ranges with one block each.

    ``read`` fetches the values of the requested keys from a shard, and ``place`` hashes the key columns.
    """

    blocks: DataFrame
    keys: Sequence[str]
    values: Sequence[str]
    shards: int
    read: Callable[[PackedBlock, Block], Block]
    place: Callable[..., np.ndarray] = hash_rows


def shard_count(spark: SparkSession, keys: int) -> int:
    """Return the number of shards needed to bound per-task memory when shuffling ``keys`` keys."""
    return max(get_shuffle_partitions(spark), -(-keys // _KEYS_PER_SHARD))


def assign_shards(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Return the shard id of each hash."""
    return ((hashes >> 64 - SHARD_BITS) * shards >> SHARD_BITS).view(np.int64)


def pass_count(keys: int) -> int:
    """Return the number of shuffle passes for ``keys`` keys. Shuffle files are removed between passes."""
    return max(1, min(_MAX_PASSES, keys // (_MIN_SHARDS_PER_PASS * _KEYS_PER_SHARD)))


class _ShufflePass(NamedTuple):
    """The shard range of one pass: ``first`` to ``last`` inclusive, out of ``shards`` in total."""

    first: int
    last: int
    shards: int

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the hashes that fall in this shard range."""
        low, high = (
            -(-(bound << SHARD_BITS) // self.shards) << 64 - SHARD_BITS
            for bound in (self.first, self.last + 1)
        )
        return (hashes >= low) & (hashes <= high - 1)


def _plan_passes(shards: int, count: int) -> list[_ShufflePass]:
    count = min(count, shards)
    return [
        _ShufflePass(shards * index // count, shards * (index + 1) // count - 1, shards)
        for index in range(count)
    ]


def _partition_by_shard(
    blocks: DataFrame, mapper: ShuffleMapper, names: Sequence[str], shards: int
) -> DataFrame:
    """Apply ``mapper`` to each block and split its output into one row per destination shard."""

    def split_block(block: PackedBlock) -> Columns:
        hashes, arrays = mapper(block)
        shard_ids = assign_shards(hashes, shards)
        starts, sizes = find_runs(shard_ids)
        packed = {
            name: pack(name, values, lengths_to_offsets(sizes))
            for name, values in zip(names, arrays, strict=True)
        }
        return {
            "block": shard_ids[starts],
            "size": sizes,
            "sender": np.full(len(sizes), block.number),
            **packed,
        }

    return map_blocks(
        blocks, split_block, f"{block_schema(names)}, size bigint, sender bigint"
    )


def shuffle_blocks(
    blocks: DataFrame,
    mapper: ShuffleMapper,
    names: Sequence[str],
    shards: int,
    reducer: Callable[[PackedBlock], Columns],
    schema: str,
) -> DataFrame:
    """Shuffle the output of ``mapper`` by shard and apply ``reducer`` to each shard.

    ``mapper`` returns the ascending hashes of a block's distinct keys, and the named arrays in that order.
    """
    return map_groups(
        _partition_by_shard(blocks, mapper, names, shards),
        ["block"],
        lambda parts: reducer(PackedBlock(parts)),
        schema,
    )


def _cogroup(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup both DataFrames and apply ``func`` to each group present in ``left``."""
    output_schema = arrow_schema(schema)

    def apply(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return (
            pa.table(to_record_batch(func(left_group, right_group), output_schema))
            if left_group.num_rows
            else output_schema.empty_table()
        )

    return left.groupBy(*by).cogroup(right.groupBy(*by)).applyInArrow(apply, schema)


def join_replies(
    blocks: DataFrame,
    replies: DataFrame,
    merge_fn: Callable[[PackedBlock, PackedBlock], Columns],
    schema: str,
    passes: int = 1,
) -> list[DataFrame]:
    """Apply ``merge_fn`` to each staged block and its replies, which are aligned with the keys it sent.

    Blocks are hash-partitioned into ``passes`` buckets, and one DataFrame is returned per bucket.
    """

    def merge_group(row: pa.Table, reply_rows: pa.Table) -> Columns:
        return merge_fn(PackedBlock(row), PackedBlock(reply_rows.sort_by("shard")))

    predicates = (
        f"pmod(xxhash64(block), {passes}) = {bucket}" for bucket in range(passes)
    )
    return [
        _cogroup(
            blocks.filter(predicate),
            replies.filter(predicate),
            ["block"],
            merge_group,
            schema,
        )
        for predicate in predicates
    ]


class LookupRequest(NamedTuple):
    """A lookup in ``table`` of the key columns that ``ask`` extracts from a block, run in ``passes`` passes.

    ``crowds`` lists skewed shards as pairs of shard id and expected number of keys above an even distribution.
    """

    table: ShardedTable
    ask: Callable[[Block], Sequence[np.ndarray]]
    passes: int = 1
    crowds: Sequence[tuple[int, int]] = ()


def _searchsorted_hashes(known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Run ``searchsorted`` on uniformly distributed hashes, resolving most directly through a bucket index."""
    if not 0 < len(known) < 4 * len(wanted):
        return np.searchsorted(known, wanted)
    shift = max(1, int(known[-1] - known[0]).bit_length() - len(known).bit_length() - 1)
    bucket_offsets = lengths_to_offsets(
        np.bincount((known - known[0] >> shift).view(np.int64))
    )
    ranks = bucket_offsets.take(
        (np.maximum(wanted, known[0]) - known[0] >> shift).view(np.int64), mode="clip"
    )
    pending = np.flatnonzero(known.take(ranks, mode="clip") < wanted)
    ranks[pending] += 1
    pending = pending[known.take(ranks[pending], mode="clip") < wanted[pending]]
    ranks[pending] = np.searchsorted(known, wanted[pending])
    return ranks


def _positions(
    stored_keys: Sequence[np.ndarray],
    probe_keys: Sequence[np.ndarray],
    hash_fn: Callable[..., np.ndarray] | None = None,
) -> np.ndarray:
    """Return each probe key's index in the hash-sorted stored keys, or the stored key count if it is missing."""
    stored_hashes, probe_hashes = (
        (hash_fn or hash_rows)(*columns) for columns in (stored_keys, probe_keys)
    )
    positions = _searchsorted_hashes(stored_hashes, probe_hashes)

    def is_mismatch(rows: np.ndarray | slice) -> np.ndarray:
        pairs = zip(stored_keys, probe_keys, strict=True)
        return np.logical_or.reduce(
            [
                stored.take(positions[rows], mode="clip") != probe[rows]
                for stored, probe in pairs
            ]
        )

    pending = np.flatnonzero(is_mismatch(slice(None))) if len(stored_hashes) else []
    while len(pending):
        next_pos = positions[pending] + 1
        same_hash = (next_pos < len(stored_hashes)) & (
            stored_hashes.take(next_pos, mode="clip") == probe_hashes[pending]
        )
        positions[pending] = np.where(same_hash, next_pos, len(stored_hashes))
        pending = pending[same_hash][is_mismatch(pending[same_hash])]
    return positions


def _replies(
    blocks: DataFrame, question: LookupRequest, total_keys: int, part: _ShufflePass
) -> DataFrame:
    """Look up each block's distinct keys in the shards of one pass, returning one reply per block and shard."""
    key_fn, (table_df, keys, values, shards, read_fn, hash_fn) = (
        question.ask,
        question.table,
    )
    # If a shard receives far more keys than it stores, salt the requests (``lane``) and replicate the shard per salt.
    salt_count_expr = str(max(1, round(total_keys / (shards * _KEYS_PER_SHARD))))
    if skew_entries := [
        f"{shard}L, {extra_salts}"
        for shard, extra_keys in question.crowds
        if (extra_salts := round(extra_keys / _KEYS_PER_SHARD))
    ]:
        salt_count_expr += (
            f" + coalesce(try_element_at(map({', '.join(skew_entries)}), block), 0)"
        )
    hash_filter = part.holds if question.passes > 1 else None

    def build_request(block: Block) -> tuple[np.ndarray, list[np.ndarray]]:
        distinct = DistinctKeys(
            columns := key_fn(block), hash_filter, hash_fn(*columns)
        )
        return distinct.hashes, distinct.keys

    def build_replies(requests: pa.Table, shard: pa.Table) -> Columns:
        probe = PackedBlock(requests)
        return probe.replies(read_fn(PackedBlock(shard), probe))

    salted_df = _partition_by_shard(blocks, build_request, keys, shards).withColumn(
        "lane", expr(f"pmod(xxhash64(sender), {salt_count_expr})")
    )
    shards_df = table_df.filter(f"block BETWEEN {part.first} AND {part.last}")
    replicated_df = shards_df.withColumn(
        "lane", expr(f"explode(sequence(0L, {salt_count_expr} - 1))")
    )
    return _cogroup(
        salted_df, replicated_df, ["block", "lane"], build_replies, reply_schema(values)
    )


def look_up(
    staging: StagingArea,
    blocks: DataFrame,
    requests: Sequence[LookupRequest],
    merge_fn: Callable[[PackedBlock, list[Block]], Columns],
    schema: str,
    total_keys: int = 0,
    passes: int = 1,
) -> list[DataFrame]:
    """Run the lookup ``requests`` and apply ``merge_fn`` to each staged block and its results.

    Each result holds the table's value arrays, in the order the keys were requested.
    ``total_keys`` must be an upper bound on a request's key count if that can exceed what its table was sharded for.
    Blocks are hash-partitioned into ``passes`` buckets, and one DataFrame is returned per bucket.
    """
    lookup_specs = [
        (request.ask, request.table.place, request.table.values) for request in requests
    ]

    def stage_replies(question: LookupRequest) -> DataFrame:
        shuffle_passes = _plan_passes(question.table.shards, question.passes)
        return staging.stage(
            *(
                _replies(blocks, question, total_keys, shuffle_pass)
                for shuffle_pass in shuffle_passes
            )
        )

    def merge_results(block: PackedBlock, block_replies: PackedBlock) -> Columns:
        results = []
        for request_id, (key_fn, hash_fn, values) in enumerate(lookup_specs):
            distinct = DistinctKeys(columns := key_fn(block), hashes=hash_fn(*columns))
            reply = PackedBlock(
                block_replies.rows.filter(
                    block_replies.rows["question"].to_numpy() == request_id
                )
            )
            results.append({name: distinct.spread(reply[name]) for name in values})
        return merge_fn(block, results)

    replies = union_by_name(
        stage_replies(request).withColumn("question", lit(request_id))
        for request_id, request in enumerate(requests)
    )
    return join_replies(blocks, replies, merge_results, schema, passes)
