"""Exact deduplication using a tree merge of sorted runs of digests.

Each partition starts with one sorted run of its digests. Runs are then shuffled along a binomial tree: at each
level, partitions whose IDs differ in one digit split their digest range, and each merges the runs for its
subrange. Every digest therefore follows its own merge tree, and the roots are distributed across all partitions,
so the last level is as parallel as the first. Each merge keeps one entry per distinct text, so even a text with
a billion duplicates takes only one entry per partition.
"""

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame

from spendlens.llm.core.arrays import (
    to_binary_array,
    get_binary_buffers,
    lengths_to_offsets,
    find_runs,
)
from spendlens.llm.core.staging import keep
from spendlens.llm.core.tasks import Columns, map_slices, map_partitions
from spendlens.llm.core.words import lower_ascii
from spendlens.operators.joins import lookup
from spendlens.operators.sizing import estimate_task_count

_DIGEST_BYTES = 32
_FINGERPRINT = np.dtype(f"S{_DIGEST_BYTES + 12}")
_ENTRY = np.dtype(
    [
        ("fingerprint", _FINGERPRINT),
        ("route", "<u8"),
        ("rank", "<i8"),
        ("named", "?"),
        ("copies", "<i8"),
    ]
)
_NO_RANK = np.iinfo(np.int64).max


def _compute_fingerprints(docs: pa.RecordBatch) -> Columns:
    """Fingerprint each text with its SHA-256, plus its length and an independent hash to guard against collisions."""
    texts = lower_ascii(docs["text"]).cast(pa.large_binary()).to_pylist()
    fingerprints = [
        hashlib.sha256(text).digest()
        + len(text).to_bytes(4)
        + xxhash.xxh3_64_digest(text)
        for text in texts
    ]
    return {"doc_id": docs["doc_id"], "fingerprint": fingerprints}


def merge_runs(sorted_runs: Sequence[np.ndarray]) -> np.ndarray:
    """Merge sorted runs into one, keeping the minimum rank and total copy count for each fingerprint."""
    entries = np.concatenate(sorted_runs)
    # NumPy's stable sort detects presorted runs and merges them without re-sorting.
    entries = entries[np.argsort(entries["fingerprint"], kind="stable")]
    starts, _ = find_runs(entries["fingerprint"])
    merged = entries[starts]
    for field, reducer in (
        ("rank", np.minimum),
        ("named", np.logical_or),
        ("copies", np.add),
    ):
        merged[field] = reducer.reduceat(entries[field], starts)
    return merged


def _build_local_runs(batch: pa.RecordBatch) -> list[np.ndarray]:
    data, _ = get_binary_buffers(batch["fingerprint"])
    entries = np.ones(batch.num_rows, _ENTRY)
    entries["fingerprint"] = data.view(_FINGERPRINT)
    entries["route"] = data.reshape(batch.num_rows, -1)[:, :8].copy().view(">u8")[:, 0]
    entries["rank"] = batch["rank"].fill_null(_NO_RANK).to_numpy()
    entries["named"] = batch["rank"].is_valid().to_numpy(zero_copy_only=False)
    return [merge_runs([entries])]


def _deserialize_runs(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(run, _ENTRY) for run in batch["run"].to_pylist()]


def _merge_partition(batches: Iterator[pa.RecordBatch], settled: int) -> np.ndarray:
    read_runs = _deserialize_runs if settled else _build_local_runs
    return merge_runs(
        [np.zeros(0, _ENTRY), *(run for batch in batches for run in read_runs(batch))]
    )


def _merge_and_route(
    batches: Iterator[pa.RecordBatch], height: int, settled: int, width: int
) -> Iterator[Columns]:
    """Merge a partition's runs and split the result on the next ``width`` digest bits.

    ``settled`` is the number of leading bits consumed by earlier levels. Each split is routed to the partition
    whose ID has those ``width`` bits in the corresponding position and otherwise matches the current partition ID.
    """
    run = _merge_partition(batches, settled)
    mask = 2**width - 1
    shift = height - settled - width
    buckets = ((run["route"] >> (64 - settled - width)) & mask).astype(np.int64)
    starts, lengths = find_runs(buckets)
    target_partitions = (
        TaskContext.get().partitionId() % 2**height & ~(mask << shift)
        | buckets[starts] << shift
    )
    yield {
        "partner": target_partitions,
        "run": to_binary_array(run, lengths_to_offsets(lengths)),
    }


def _find_duplicate_fingerprints(
    batches: Iterator[pa.RecordBatch], settled: int
) -> Iterator[Columns]:
    run = _merge_partition(batches, settled)
    run = run[run["copies"] > 1]
    yield {
        "fingerprint": to_binary_array(run["fingerprint"], np.arange(len(run) + 1)),
        "rank": pa.array(run["rank"].copy(), mask=~run["named"]),
        "copies": run["copies"].copy(),
    }


def tree_merge(ranked_df: DataFrame, fan_in_bits: int = 4) -> DataFrame:
    """Return each duplicated ``fingerprint`` with its count (``copies``) and minimum ``rank``.

    Each merge combines runs from up to ``2 ** fan_in_bits`` partitions and holds about one input partition in memory.
    """
    num_partitions = max(
        2, ranked_df.rdd.getNumPartitions(), estimate_task_count(ranked_df)
    )
    height = (num_partitions - 1).bit_length()
    level_df = ranked_df
    for consumed_bits in range(0, height, fan_in_bits):
        merge_step = partial(
            _merge_and_route,
            height=height,
            settled=consumed_bits,
            width=min(fan_in_bits, height - consumed_bits),
        )
        level_df = map_partitions(
            level_df, merge_step, "partner int, run binary"
        ).repartitionById(2**height, "partner")
    return map_partitions(
        level_df,
        partial(_find_duplicate_fingerprints, settled=height),
        "fingerprint binary, rank bigint, copies bigint",
    )


def find_exact_duplicates(
    docs: DataFrame,
    stays: Literal["smallest", "largest"] = "smallest",
    fan_in_bits: int = 4,
) -> DataFrame:
    """Group texts that are identical after lowercasing A-Z, and select the ``doc_id`` to keep in each group.

    The texts themselves are never shuffled. Two texts are duplicates only if their SHA-256, length and secondary
    hash all match, which is checked at every merge level.

    Null and empty texts form one group. Rows with a null ID count towards the group size but are never kept, and a
    group with only null IDs has a null ``keep_id``. Repeated rows are all counted, and are all kept if their ID
    is selected.

    Returns:
        One row per input row, with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and hex-encoded ``text_sha256``.
    """
    # Bitwise NOT reverses the sort order of the IDs and, unlike negation, cannot overflow.
    rank_op = {"smallest": "", "largest": "~"}[stays]
    texts_df = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    fingerprints_df = keep(
        map_slices(texts_df, _compute_fingerprints, "doc_id bigint, fingerprint binary")
    )
    duplicates_df = keep(
        tree_merge(
            fingerprints_df.selectExpr("fingerprint", f"{rank_op}doc_id AS rank"),
            fan_in_bits,
        )
    )
    keep_id_expr = f"coalesce({rank_op}rank, doc_id)"
    return lookup(
        fingerprints_df, duplicates_df, "fingerprint", spread_by="doc_id"
    ).selectExpr(
        "doc_id",
        f"{keep_id_expr} AS keep_id",
        "coalesce(copies, 1) AS group_size",
        f"coalesce(doc_id = {keep_id_expr}, false) AS kept",
        f"lower(hex(substring(fingerprint, 1, {_DIGEST_BYTES}))) AS text_sha256",
    )
