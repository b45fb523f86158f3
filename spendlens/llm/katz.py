"""A Katz backoff language model with counts and weights stored in sharded tables.

Good-Turing discounting reduces the counts of rare n-grams. Each context's leftover probability mass is redistributed
to its unseen words in proportion to their lower-order probabilities, scaled by the context's backoff weight so that
the distribution sums to one. The leftover unigram mass is assigned to the unknown word.

Text is split on ASCII whitespace, A to Z are lowercased, and each word is identified by a 64-bit hash. An end token
is appended to each document. No n-gram is pruned, and no table is ever broadcast or collected.

N-grams are sharded by context, so each context is stored once, its weights are computed without a shuffle, and it is
looked up together with its n-grams. To limit skew, the n-grams of a few hot contexts are spread across all shards.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spendlens.llm.core import blocks
from spendlens.llm.core.arrays import (
    GOLDEN_RATIO_64,
    HashIndex,
    hash_rows,
    list_sums,
    to_list_array,
    lengths_to_offsets,
    list_parent_indices,
)
from spendlens.llm.core.blocks import (
    SHARD_BITS,
    Block,
    DistinctKeys,
    PackedBlock,
    LookupRequest,
    ShardedTable,
)
from spendlens.llm.core.staging import StagingArea, keep, write_table
from spendlens.llm.core.tasks import Columns, slice_batches
from spendlens.llm.core.words import split_words
from spendlens.operators.frames import summarise
from spendlens.sources.files import Folder
from spendlens.sources.scratch import new_folder

_BLOCK_BYTES = 6 * 2**20
_CACHE_CHUNK_NGRAMS = 2**14
_ZONES_PER_SHARD = 16
_END_HASH = 0
_UNKNOWN_ID, _START_ID, _FIRST_WORD_ID = 0, 1, 2
# A context is hot if it fills at least 1/_PARTS_PER_SHARD of a shard, estimated from _DRAWS_PER_PART samples per part.
_PARTS_PER_SHARD, _DRAWS_PER_PART = 4, 32
_VOCABULARY, _SUMMARY = "vocabulary", "model.json"
_TEXT_ARRAYS = ("ids_bytes", "length", "token")
_BACKOFF_TERMS = ("spare", "lower")
_CONTEXT_VALUES = ("total", "spare_weight", "lower_weight")
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


def good_turing_discounts(counts_of_counts: Sequence[int]) -> list[float]:
    """Return the discount ratios for counts 1 to k, given how many n-grams occur 1 to k + 1 times.

    Counts above k are not discounted. Neither is a count whose ratio falls outside (0, 1] because of sparse data.
    """
    singletons = counts_of_counts[0]
    max_count = len(counts_of_counts)
    if max_count * counts_of_counts[-1] >= singletons:
        return [1.0] * (max_count - 1)
    correction = max_count * counts_of_counts[-1] / singletons
    ratios = []
    for count, (freq, next_freq) in enumerate(
        zip(counts_of_counts, counts_of_counts[1:], strict=False), 1
    ):
        ratio = (
            ((count + 1) * next_freq / (count * freq) - correction) / (1 - correction)
            if freq
            else 1.0
        )
        ratios.append(ratio if 0 < ratio <= 1 else 1.0)
    return ratios


class ModelSummary(NamedTuple):
    """Model metadata stored alongside the tables.

    Attributes:
        shards: The number of shards in each table.
        tokens: The number of training tokens.
        types: The number of distinct training tokens.
        freed: The total count removed from the unigrams by discounting.
        discounts: The discount ratios by order and then by count, both starting at 1.
        common: The word ids of the hot contexts, whose n-grams are spread across all shards.
    """

    shards: int
    tokens: int
    types: int
    freed: float
    discounts: list[list[float]]
    common: Sequence[Sequence[int]]

    def discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Apply the discount ratios for ``order`` to n-gram counts."""
        return (
            np.array([1.0, *self.discounts[order - 1], 1.0]).take(counts, mode="clip")
            * counts
        )

    def placing(self, order: int) -> Callable[..., np.ndarray]:
        """Return the hash function used to shard the n-grams of ``order``."""
        return partial(
            _place,
            HashIndex(
                _hash_ids(*_select_contexts_of_order(self.common, order).values())
            ),
        )

    def probability(
        self, counts: Sequence[np.ndarray], contexts: Sequence[Block]
    ) -> np.ndarray:
        """Compute each token's probability from its n-gram counts (order 1 up) and its contexts (order 2 up)."""
        total, unseen_mass = _reserve_unseen_mass(self.tokens, self.freed)
        probability = (
            np.where(counts[0] > 0, self.discounted(1, counts[0]), unseen_mass) / total
        )
        for order, (count, context) in enumerate(
            zip(counts[1:], contexts, strict=True), 2
        ):
            unseen_mass = np.where(context["total"] > 0, context["spare_weight"], 1)
            backoff_count = (
                unseen_mass / (1 - context["lower_weight"] / total) * probability
            )
            total = np.maximum(context["total"], 1)
            probability = (
                np.where(count > 0, self.discounted(order, count), backoff_count)
                / total
            )
        return probability


def _reserve_unseen_mass(
    total: np.ndarray | int, leftover: np.ndarray | float
) -> tuple:
    """Return a context's total and the count reserved for unseen words, adding a pseudocount if none is left over."""
    return total + (leftover == 0), leftover + (leftover == 0)


def _word_column_names(count: int) -> list[str]:
    return [f"word{position}" for position in range(1, count + 1)]


def _select_contexts_of_order(contexts: Iterable[Sequence[int]], order: int) -> Block:
    """Return the contexts that belong to n-grams of ``order``, as word id columns."""
    words = np.array(
        [context for context in contexts if len(context) == order - 1], np.int64
    )
    return dict(
        zip(_word_column_names(order - 1), words.reshape(-1, order - 1).T, strict=True)
    )


def _hash_ids(*columns: np.ndarray) -> np.ndarray:
    """Hash each row of word ids. The ids are uncorrelated, so a multiplicative hash mixes them well enough."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column, multiplier in zip(
        columns, _hash_multipliers(len(columns)), strict=True
    ):
        hashes += column.astype(np.uint64) * multiplier
    return hashes


@cache
def _hash_multipliers(count: int) -> np.ndarray:
    return hash_rows(np.arange(count)) | 1


def _place(common: HashIndex, *ngrams: np.ndarray) -> np.ndarray:
    """Compute hashes that shard n-grams by context.

    Hot contexts in ``common`` are salted with the last word. The unknown word always stays in the context's shard.
    """
    hashes = np.empty(len(ngrams[0]), np.uint64)
    for start in range(0, len(hashes), _CACHE_CHUNK_NGRAMS):
        chunk = slice(start, start + _CACHE_CHUNK_NGRAMS)
        context_hash = _hash_ids(*(column[chunk] for column in ngrams[:-1]))
        word_hash, (hot_idx, _) = ngrams[-1][chunk].astype(
            np.uint64
        ) * GOLDEN_RATIO_64, common.find(context_hash)
        salt = word_hash >> SHARD_BITS
        salt[hot_idx] = word_hash[hot_idx]
        np.bitwise_xor(context_hash, salt, out=hashes[chunk])
    return hashes


def _take_or_zero(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return np.pad(values, (0, 1)).take(indices)


def _lookup_words(shard: PackedBlock, asked: Block) -> Block:
    indices = shard.find(["word_hash"], asked)
    return {name: _take_or_zero(shard[name], indices) for name in ("count", "id")}


def _lookup_ngrams(
    shard: PackedBlock, asked: Block, keys: Sequence[str], shards: int
) -> Block:
    # Sort the keys by zone so that lookups touch one part of the shard at a time, keeping it in the CPU cache.
    zones = (
        blocks.assign_shards(
            _hash_ids(*_select_columns(asked, keys[:-1])), shards * _ZONES_PER_SHARD
        )
        & _ZONES_PER_SHARD - 1
    )
    sort_idx = np.argsort(zones.astype(np.uint8), kind="stable")
    asked = {name: asked[name][sort_idx] for name in keys}
    context_idx = shard.find(keys[:-1], asked, _hash_ids)
    words = shard[keys[-1]]
    targets = asked[keys[-1]]
    # Most contexts have a single successor, so check the first one and binary search only on a miss.
    indices = lengths_to_offsets(shard["followers"])[context_idx]
    misses = np.flatnonzero(_take_or_zero(words, indices) != targets)
    word_bits = int(max(words.max(initial=0), targets.max())).bit_length()
    stored_keys = list_parent_indices(shard["followers"]) << word_bits | words
    targets = context_idx[misses] << word_bits | targets[misses]
    candidates = np.searchsorted(stored_keys, targets)
    indices[misses] = np.where(
        _take_or_zero(stored_keys, candidates) == targets, candidates, len(words)
    )
    count, total = np.empty((2, len(sort_idx)), np.int64)
    count[sort_idx], total[sort_idx] = _take_or_zero(
        shard["count"], indices
    ), _take_or_zero(shard["total"], context_idx)
    return {"count": count, "total": total}


def _lookup_contexts(shard: PackedBlock, asked: Block, keys: Sequence[str]) -> Block:
    indices = shard.find(keys, asked, _hash_ids)
    values = [
        shard["total"],
        *(shard[f"{term}_weight"].take(shard[term]) for term in _BACKOFF_TERMS),
    ]
    return {
        name: _take_or_zero(column, indices)
        for name, column in zip(_CONTEXT_VALUES, values, strict=True)
    }


class KatzModel(NamedTuple):
    """A persisted model: a ``vocabulary`` table and an ``ngrams_<n>`` table for each order from 2.

    Each n-gram shard stores its contexts with their weights and successor counts (``followers``), along with the
    last word and count of each n-gram, grouped by context.
    """

    spark: SparkSession
    path: str
    summary: ModelSummary

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KatzModel:
        """Load the model written to ``path`` by a completed ``train_katz`` run."""
        return cls(
            spark,
            path,
            ModelSummary(**json.loads(Folder(spark, path).read_text(_SUMMARY))),
        )

    @property
    def order(self) -> int:
        """The maximum n-gram length."""
        return len(self.summary.discounts)

    def vocabulary(self) -> ShardedTable:
        """Return the lookup table of each word's ``id`` and ``count``."""
        df = self._stored(_VOCABULARY, "word_hash", "count", "id")
        return ShardedTable(
            df, ["word_hash"], ["count", "id"], self.summary.shards, _lookup_words
        )

    def ngrams(self, order: int) -> ShardedTable:
        """Return the lookup table of each n-gram's ``count`` and its context's ``total``, keyed by word ids."""
        keys = _word_column_names(order)
        df = self._stored(f"ngrams_{order}", *keys, "followers", "count", "total")
        lookup_fn = partial(_lookup_ngrams, keys=keys, shards=self.summary.shards)
        return ShardedTable(
            df,
            keys,
            ["count", "total"],
            self.summary.shards,
            lookup_fn,
            self.summary.placing(order),
        )

    def contexts(self, order: int) -> ShardedTable:
        """Return the lookup table of each context's ``total`` and backoff weight terms, for n-grams of ``order``.

        ``spare_weight`` is the count reserved for unseen words, and ``lower_weight`` is the discounted count of the
        seen words in the lower-order context. Unlike the backoff weight itself, both have low cardinality, so each
        shard dictionary-encodes them.
        """
        keys = _word_column_names(order - 1)
        df = self._stored(f"ngrams_{order}", *keys, *_BACKOFF_TERMS, *_CONTEXT_VALUES)
        lookup_fn = partial(_lookup_contexts, keys=keys)
        return ShardedTable(
            df, keys, _CONTEXT_VALUES, self.summary.shards, lookup_fn, _hash_ids
        )

    def _stored(self, table: str, *array_names: str) -> DataFrame:
        return self.spark.read.schema(blocks.block_schema(array_names)).parquet(
            f"{self.path}/{table}"
        )


def _tokenise(docs: pa.RecordBatch) -> Block:
    """Tokenise documents into a block. Each ``token`` indexes its distinct words, sorted by descending count."""
    hashes, lengths = [], []
    for batch in slice_batches([docs]):
        words = split_words(batch["text"])
        hashes.append(np.insert(words.hashes(), words.offsets[1:], _END_HASH))
        lengths.append(words.counts + 1)
    hashes = np.concatenate(hashes)
    tokens, unique_hashes = pd.factorize(hashes, size_hint=len(hashes) // 4)
    counts = np.bincount(tokens)
    sort_idx = np.argsort(
        ~counts.astype(np.min_scalar_type(counts.max())), kind="stable"
    )
    rank = np.empty(len(counts), np.int32)
    rank[sort_idx] = np.arange(len(counts))
    return {
        "ids_bytes": blocks.serialize_batch(docs.select(["doc_id"])),
        "length": np.concatenate(lengths),
        "token": rank.take(tokens),
        "word_hash": unique_hashes[sort_idx],
        "count": counts[sort_idx],
    }


def _stage_token_blocks(staging: StagingArea, docs: DataFrame) -> tuple[DataFrame, int]:
    """Tokenise and stage all documents. Return the staged blocks and the total token count."""
    texts_df = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    tokens_df = staging.stage(
        blocks.make_blocks(
            texts_df, _tokenise, [*_TEXT_ARRAYS, "word_hash", "count"], _BLOCK_BYTES
        )
    )
    lengths_df = blocks.map_blocks(
        tokens_df.select("block", "length"), lambda block: block, "length bigint"
    )
    return tokens_df, lengths_df.selectExpr("coalesce(sum(length), 0)").first()[0]


def _join_vocabulary(
    staging: StagingArea, tokens: DataFrame, size: int, model: KatzModel
) -> DataFrame:
    """Join each distinct word's ``id`` and training ``count`` onto the token blocks, replacing the staged input."""
    with StagingArea(staging.spark) as lookup_staging:
        request = LookupRequest(model.vocabulary(), lambda block: [block["word_hash"]])

        def attach_results(block: PackedBlock, results: list[Block]) -> Columns:
            return block.row_with(results[0])

        schema = blocks.block_schema([*_TEXT_ARRAYS, "id", "count"])
        passes = blocks.pass_count(size)
        encoded_df = staging.stage(
            *blocks.look_up(
                lookup_staging, tokens, [request], attach_results, schema, size, passes
            )
        )
    staging.release(tokens)
    return encoded_df


def _extract_ngrams(block: Block, order: int) -> list[np.ndarray]:
    """Return the word ids of the n-gram ending at each token, left-padding each document with start tokens."""
    ids = block["id"].astype(np.min_scalar_type(block["id"].max()))
    columns = [ids.take(block["token"])]
    doc_starts = lengths_to_offsets(block["length"])[:-1]
    while len(columns) < order:
        columns.insert(0, np.roll(columns[0], 1))
        columns[0][doc_starts] = _START_ID
    return columns


def _select_columns(block: Block, names: Sequence[str]) -> list[np.ndarray]:
    return [block[name] for name in names]


def _compute_count_statistics(
    table: DataFrame, cutoff: int
) -> tuple[list[int], int, int]:
    """Return the counts of counts for 1 to ``cutoff + 1``, the number of distinct n-grams, and their total count."""

    def build_histogram(shard: Block) -> Columns:
        levels = np.minimum(shard["count"], cutoff + 2)
        types = np.bincount(levels)
        return {
            "level": np.arange(len(types)),
            "types": types,
            "tokens": np.bincount(levels, shard["count"]).astype(int),
        }

    histogram_df = blocks.map_blocks(
        table.select("block", "count"),
        build_histogram,
        "level bigint, types bigint, tokens bigint",
    )
    rows = summarise(
        histogram_df, "level", types="sum(types)", tokens="sum(tokens)"
    ).collect()
    types = {row.level: row.types for row in rows}
    return (
        [types.get(level, 0) for level in range(1, cutoff + 2)],
        sum(types.values()),
        sum(row.tokens for row in rows),
    )


def _find_hot_contexts(
    encoded_df: DataFrame, size: int, order: int
) -> dict[tuple[int, ...], int]:
    """Return the contexts of any order that could skew a shard, with their estimated token counts.

    There are at most a few per shard. They are found by sampling, which affects only how n-grams are partitioned.
    """
    if order == 1:
        return {}
    fraction = min(
        1,
        _DRAWS_PER_PART
        * _PARTS_PER_SHARD
        * blocks.shard_count(encoded_df.sparkSession, size)
        / max(size, 1),
    )

    def sample_contexts(block: PackedBlock) -> Columns:
        rng = np.random.default_rng(block.number)
        n_tokens = len(block["token"])
        indices = rng.integers(n_tokens, size=rng.binomial(n_tokens, fraction))
        contexts = np.column_stack(
            [column.take(indices) for column in _extract_ngrams(block, order)[:-1]]
        ).tolist()
        return {
            "context": [
                context[start:] for context in contexts for start in range(order - 1)
            ]
        }

    sample_df = blocks.map_blocks(
        encoded_df.select("block", "length", "token", "id"),
        sample_contexts,
        "context array<bigint>",
    )
    hot_df = summarise(sample_df, "context", draws="count(*)").where(
        f"draws >= {_DRAWS_PER_PART}"
    )
    return {
        tuple(context): round(n_samples / fraction)
        for context, n_samples in hot_df.collect()
    }


def _schema_with_replies(names: Sequence[str], reply_names: Sequence[str]) -> str:
    """Return a shard schema with an extra ``replies`` column of results to send back to the source blocks."""
    return f"{blocks.block_schema(names)}, replies array<struct<{blocks.reply_schema(reply_names)}>>"


def _build_replies(shuffled: PackedBlock, arrays: Block) -> Columns:
    (batch,) = pa.table(shuffled.replies(arrays)).combine_chunks().to_batches()
    return {
        "replies": to_list_array(
            batch.select(["block", *arrays, "shard"]).to_struct_array(),
            [batch.num_rows],
        )
    }


def _train_unigrams(
    staging: StagingArea, tokens: DataFrame, size: int, path: str, cutoff: int
) -> tuple[KatzModel, DataFrame]:
    """Write the vocabulary. Return the unigram model and the staged vocabulary with each block's ids and counts."""
    shards = blocks.shard_count(staging.spark, size)
    names = ["word_hash", "count"]

    def pre_aggregate(block: Block) -> tuple[np.ndarray, list[np.ndarray]]:
        words = DistinctKeys([block["word_hash"]])
        return words.hashes, [*words.keys, words.sums(block["count"])]

    def build_vocabulary_shard(shuffled: PackedBlock) -> Columns:
        words = DistinctKeys([shuffled["word_hash"]])
        counts = words.sums(shuffled["count"])
        # Shards have similar distributions, so per-shard ranks give frequent words small ids without a global sort.
        rank = np.argsort(np.argsort(-counts, kind="stable"))
        values = {
            "count": counts,
            "id": _FIRST_WORD_ID + rank * shards + shuffled.number,
        }
        replies = _build_replies(
            shuffled, {name: words.spread(column) for name, column in values.items()}
        )
        return (
            blocks.block_to_row(shuffled.number, {"word_hash": words.keys[0], **values})
            | replies
        )

    schema = _schema_with_replies([*names, "id"], ["count", "id"])
    counts_df = staging.stage(
        blocks.shuffle_blocks(
            tokens.select("block", *names),
            pre_aggregate,
            names,
            shards,
            build_vocabulary_shard,
            schema,
        )
    )
    counts_of_counts, types, total = _compute_count_statistics(
        write_table(counts_df.drop("replies"), f"{path}/{_VOCABULARY}"), cutoff
    )
    discounts = good_turing_discounts(counts_of_counts)
    leftover = sum(
        (1 - ratio) * count * counts_of_counts[count - 1]
        for count, ratio in enumerate(discounts, 1)
    )
    return (
        KatzModel(
            staging.spark,
            path,
            ModelSummary(shards, total, types, leftover, [discounts], []),
        ),
        counts_df,
    )


def _join_counts(
    staging: StagingArea, tokens_df: DataFrame, counts_df: DataFrame, model: KatzModel
) -> DataFrame:
    """Stage the training token blocks with their word ids and the ``count`` at the model's current highest order.

    At order 1 there is one count per distinct word. At higher orders there is one for the n-gram ending at each token.
    """
    summary, order = model.summary, model.order

    def attach_counts(block: PackedBlock, replies: PackedBlock) -> Columns:
        if order == 1:
            words = DistinctKeys([block["word_hash"]])
            return block.row_with(
                {name: words.spread(replies[name]) for name in ("count", "id")}
            )
        ngrams = DistinctKeys(
            columns := _extract_ngrams(block, order),
            hashes=summary.placing(order)(*columns),
        )
        return block.row_with(
            {"count": ngrams.spread(replies["count"][replies["count"] > 0])}
        )

    replies_df = counts_df.selectExpr("inline(replies)")
    schema = blocks.block_schema(["length", "token", "id", "count"])
    encoded_df = staging.stage(
        *blocks.join_replies(
            tokens_df.drop("ids_bytes", "count"), replies_df, attach_counts, schema
        )
    )
    staging.release(tokens_df, counts_df)
    return encoded_df


def _count_ngrams(
    staging: StagingArea,
    encoded_df: DataFrame,
    summary: ModelSummary,
    order: int,
    reply: bool,
) -> DataFrame:
    """Count and stage the n-grams of ``order``. ``lower_count`` is the count of the n-gram without its first word."""
    keys = _word_column_names(order)
    partitioner = summary.placing(order)
    hot_contexts = _select_contexts_of_order(summary.common, order)
    names = [*keys, "count", "lower_count"]
    placeholder_blocks = [row.block for row in encoded_df.select("block").take(1)]

    def pre_aggregate(block: PackedBlock) -> tuple[np.ndarray, list[np.ndarray]]:
        ngrams = DistinctKeys(
            columns := _extract_ngrams(block, order), hashes=partitioner(*columns)
        )
        lower_counts = ngrams.firsts(
            block["count"].take(block["token"]) if order == 2 else block["count"]
        )
        arrays = [*ngrams.keys, ngrams.sizes, lower_counts]
        if block.number not in placeholder_blocks:
            return ngrams.hashes, arrays
        # Add a zero-count placeholder n-gram so each hot context exists in the shard where its weights are looked up.
        hot_keys = DistinctKeys(
            list(hot_contexts.values()), hashes=_hash_ids(*hot_contexts.values())
        )
        indices = np.searchsorted(ngrams.hashes, hot_keys.hashes)
        placeholders = [hot_keys.hashes, *hot_keys.keys, _UNKNOWN_ID, 0, 0]
        hashes, *arrays = (
            np.insert(column, indices, values)
            for column, values in zip(
                [ngrams.hashes, *arrays], placeholders, strict=True
            )
        )
        return hashes, arrays

    def merge_counts(shuffled: PackedBlock) -> Columns:
        *columns, words = _select_columns(shuffled, keys)
        contexts = DistinctKeys(columns, hashes=_hash_ids(*columns))
        word_bits = int(words.max()).bit_length()
        packed_keys = (
            contexts.spread(np.arange(len(contexts.sizes))) << word_bits | words
        )
        ngrams = DistinctKeys(
            [packed_keys],
            hashes=packed_keys.view(np.uint64)
            << 64 - int(packed_keys.max() | 1).bit_length(),
        )
        counts, (packed_keys,) = ngrams.sums(shuffled["count"]), ngrams.keys
        arrays = [
            *contexts.keys,
            packed_keys & 2**word_bits - 1,
            counts,
            ngrams.firsts(shuffled["lower_count"]),
        ]
        shard = dict(
            zip(names, arrays, strict=True),
            followers=np.bincount(packed_keys >> word_bits),
        )
        replies = (
            _build_replies(shuffled, {"count": ngrams.spread(counts)})
            if reply
            else {"replies": [[]]}
        )
        return blocks.block_to_row(shuffled.number, shard) | replies

    schema = _schema_with_replies([*names, "followers"], ["count"])
    return staging.stage(
        blocks.shuffle_blocks(
            encoded_df, pre_aggregate, names, summary.shards, merge_counts, schema
        )
    )


def _store_ngrams(counts_df: DataFrame, model: KatzModel) -> None:
    """Write the highest-order n-gram table, with each context's leftover mass and its words' lower-order mass."""
    summary = model.summary
    order = model.order
    keys = _word_column_names(model.order)
    hot_contexts = _select_contexts_of_order(summary.common, order)
    sum_columns = ["total", *_BACKOFF_TERMS]

    def compute_masses(shard: Block) -> list[np.ndarray]:
        count = shard["count"]
        context_idx = list_parent_indices(shard["followers"])
        terms = (
            count,
            count - summary.discounted(order, count),
            summary.discounted(order - 1, shard["lower_count"]),
        )
        return [np.bincount(context_idx, term) for term in terms]

    def compute_hot_masses(shard: PackedBlock) -> Columns:
        indices = shard.find(keys[:-1], hot_contexts, _hash_ids)
        present = np.flatnonzero(indices < len(shard["followers"]))
        return dict(
            zip(
                sum_columns,
                (mass[indices[present]] for mass in compute_masses(shard)),
                strict=True,
            ),
            context=present,
        )

    schema = "context bigint, total double, spare double, lower double"
    partial_sums_df = blocks.map_blocks(
        counts_df.drop("replies", keys[-1]), compute_hot_masses, schema
    )
    totals = (
        sorted(partial_sums_df.groupBy("context").sum(*sum_columns).collect())
        if len(hot_contexts[keys[0]])
        else []
    )
    global_masses = np.array(totals).reshape(-1, 1 + len(sum_columns)).T[1:]

    def add_backoff_terms(shard: PackedBlock) -> Columns:
        masses = np.array(compute_masses(shard))
        indices = shard.find(keys[:-1], hot_contexts, _hash_ids)
        present = indices < masses.shape[1]
        masses[:, indices[present]] = global_masses[:, present]
        total, unseen_mass = _reserve_unseen_mass(masses[0].astype(np.int64), masses[1])
        arrays = {"total": total}
        for term, weights in zip(_BACKOFF_TERMS, (unseen_mass, masses[2]), strict=True):
            arrays[term], arrays[f"{term}_weight"] = pd.factorize(
                weights, size_hint=len(weights) // 16
            )
        return shard.row_with(arrays)

    schema = blocks.block_schema(
        [*keys, "followers", "count", *_BACKOFF_TERMS, *_CONTEXT_VALUES]
    )
    write_table(
        blocks.map_blocks(counts_df.drop("replies"), add_backoff_terms, schema),
        f"{model.path}/ngrams_{order}",
    )


def train_katz(
    docs: DataFrame, path: str | None = None, order: int = 2, cutoff: int = 5
) -> KatzModel:
    """Train a Katz backoff model on all n-grams in the documents and persist it.

    A text with no words counts as a single end token, and duplicate rows are counted each time. With no documents,
    the model contains only the unknown word, with probability 1.

    Args:
        docs: The training documents.
        path: A new output folder for the model. Defaults to one in the cluster's shared folder.
        order: The maximum n-gram length. Each order adds about two shuffles of all tokens.
        cutoff: The highest count that is discounted.
    """
    spark = docs.sparkSession
    path = path or new_folder(spark, "katz")
    with StagingArea(spark) as staging:
        tokens_df, size = _stage_token_blocks(staging, docs)
        model, counts_df = _train_unigrams(staging, tokens_df, size, path, cutoff)
        for n in range(2, order + 1):
            tokens_df, summary = (
                _join_counts(staging, tokens_df, counts_df, model),
                model.summary,
            )
            if n == 2:
                summary = summary._replace(
                    common=sorted(_find_hot_contexts(tokens_df, size, order))
                )
            counts_df = _count_ngrams(staging, tokens_df, summary, n, reply=n < order)
            if n == order:
                staging.release(tokens_df)
            discounts = [
                *summary.discounts,
                good_turing_discounts(_compute_count_statistics(counts_df, cutoff)[0]),
            ]
            model = model._replace(summary=summary._replace(discounts=discounts))
            _store_ngrams(counts_df, model)
    Folder(spark, path).create_text(_SUMMARY, json.dumps(model.summary._asdict()))
    return model


def _find_skewed_shards(
    common: Mapping[tuple[int, ...], int], summary: ModelSummary, order: int
) -> list[tuple[int, int]]:
    """Return (shard, estimated token count) pairs for contexts that are hot in scoring but were not in training."""
    tokens_by_shard = Counter()
    for context in common.keys() - map(tuple, summary.common):
        if len(context) == order - 1:
            tokens_by_shard[
                blocks.assign_shards(
                    _hash_ids(*np.array([context]).T), summary.shards
                ).item()
            ] += common[context]
    return sorted(tokens_by_shard.items())


def _score_seen(
    staging: StagingArea,
    encoded_df: DataFrame,
    size: int,
    common: Mapping[tuple[int, ...], int],
    model: KatzModel,
) -> DataFrame:
    """Replace the staged token blocks with partial scores and the n-grams that are ``unseen`` at the highest order.

    Only unseen n-grams back off, so only they need backoff weights and lower-order lookups.
    """
    summary = model.summary
    order = model.order
    keys = _word_column_names(model.order)
    names = [
        "ids_bytes",
        "length",
        "known",
        "base_weight",
        "seen_weight",
        "unseen",
        "count",
        *keys,
    ]
    requests = []
    if order > 1:
        passes = blocks.pass_count(max(size, summary.tokens))
        skewed_shards = _find_skewed_shards(common, summary, order)
        requests = [
            LookupRequest(
                model.ngrams(order),
                partial(_extract_ngrams, order=order),
                passes,
                skewed_shards,
            )
        ]

    def compute_partial_scores(
        block: PackedBlock, results: Sequence[Block] = ()
    ) -> Columns:
        counts = block["count"]
        tokens = block["token"]
        offsets = lengths_to_offsets(block["length"])
        discounted = (
            summary.discounted(order, results[0]["count"])
            if results
            else np.zeros(len(tokens))
        )
        seen_probs = np.divide(
            discounted,
            results[0]["total"] if results else 1,
            out=np.ones(len(discounted)),
            where=discounted > 0,
        )
        unseen_idx = np.flatnonzero(discounted == 0)
        arrays = [
            block["ids_bytes"],
            block["length"],
            list_sums((counts > 0).take(tokens), offsets),
            list_sums(
                np.log10((counts + 1) / (summary.tokens + summary.types + 1)).take(
                    tokens
                ),
                offsets,
            ),
            list_sums(np.log10(seen_probs), offsets),
            np.diff(np.searchsorted(unseen_idx, offsets)),
            counts.take(tokens.take(unseen_idx)),
            *(column.take(unseen_idx) for column in _extract_ngrams(block, order)),
        ]
        return blocks.block_to_row(block.number, dict(zip(names, arrays, strict=True)))

    with StagingArea(staging.spark) as lookup_staging:
        schema = blocks.block_schema(names)
        if requests:
            result_dfs = blocks.look_up(
                lookup_staging,
                encoded_df,
                requests,
                compute_partial_scores,
                schema,
                size,
            )
        else:
            result_dfs = [blocks.map_blocks(encoded_df, compute_partial_scores, schema)]
        partial_scores_df = staging.stage(*result_dfs)
    staging.release(encoded_df)
    return partial_scores_df


def score_katz(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Compute the log probability of each text under ``model``. A text with no words counts as a single end token.

    All out-of-vocabulary words map to one high-probability unknown word, so interpret scores alongside ``n_known``.

    Returns:
        One row per input row with ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), and two
        log10 probabilities: ``base_score`` under add-one smoothed unigrams, and ``score`` under the model.
    """
    summary = model.summary
    max_order = model.order
    keys = _word_column_names(model.order)
    orders = range(2, max_order + 1)

    def compute_scores(block: Block, results: Sequence[Block] = ()) -> Columns:
        contexts = results[: max_order - 1]
        lower_ngrams = results[max_order - 1 :]
        counts = [
            block["count"],
            *(result["count"] for result in lower_ngrams),
            np.zeros_like(block["count"]),
        ][:max_order]
        backoff_scores = list_sums(
            np.log10(summary.probability(counts, contexts)),
            lengths_to_offsets(block["unseen"]),
        )
        return {
            "doc_id": blocks.deserialize_batch(block["ids_bytes"])["doc_id"],
            "n_tokens": block["length"],
            "n_known": block["known"],
            "base_score": block["base_weight"],
            "score": block["seen_weight"] + backoff_scores,
        }

    with StagingArea(docs.sparkSession) as staging:
        tokens_df, size = _stage_token_blocks(staging, docs)
        encoded_df = _join_vocabulary(staging, tokens_df, size, model)
        hot_contexts = _find_hot_contexts(encoded_df, size, max_order)
        partial_scores_df = _score_seen(staging, encoded_df, size, hot_contexts, model)
        requests = [
            LookupRequest(
                model.contexts(n), partial(_select_columns, names=keys[-n:-1])
            )
            for n in orders
        ]
        for n in orders[:-1]:
            key_fn = partial(_select_columns, names=keys[-n:])
            requests.append(
                LookupRequest(
                    model.ngrams(n),
                    key_fn,
                    crowds=_find_skewed_shards(hot_contexts, summary, n),
                )
            )
        if not requests:
            return keep(
                blocks.map_blocks(partial_scores_df, compute_scores, _SCORES_SCHEMA)
            )
        return keep(
            *blocks.look_up(
                staging,
                partial_scores_df,
                requests,
                compute_scores,
                _SCORES_SCHEMA,
                size,
            )
        )
