"""Read and write tokenised corpora as Huffman-coded files.

A corpus directory contains:

- ``code``: the code ``length`` in bits and ``count`` of each observed token ``id``. Lengths define a canonical code.
- ``documents``: data files, globally sorted by ``doc_id`` when read in filename order. Each row has its ``start``
  offset in the global token stream, ``n_tokens``, the encoded ``bits``, and ``checkpoints`` holding the bit
  offset of each token block. Blocks can be decoded independently.
- ``format.json``: the block size, end-of-document id and total token count. Written last as the completion marker.

Both tables are Parquet, so Spark commits them safely on any file system and can push down id range filters.
"""

import json
from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, expr

from spendlens.llm.core.arrays import (
    to_binary_array,
    get_binary_buffers,
    to_list_array,
    lengths_to_offsets,
    list_element_positions,
)
from spendlens.llm.core.staging import StagingArea, write_table
from spendlens.llm.core.tasks import Columns, map_slices, map_partitions, slice_batches
from spendlens.llm.huffman import HuffmanCode, compute_code_lengths
from spendlens.llm.tokenizing import Encoder
from spendlens.operators.frames import summarise
from spendlens.operators.sizing import get_shuffle_partitions
from spendlens.sources.files import Folder

_CODE = "code"
_DOCUMENTS = "documents"
_FORMAT = "format.json"
# Larger batches contain more repeated words, which the encoder can deduplicate.
_TOKENISE_BATCH_BYTES = 16 * 2**20
_CODEC_BATCH_BYTES = 2**19
_TOKENS_PER_FILE = 2**25
_SAMPLES_PER_FILE = 32
_MAX_DOC_ID = np.iinfo(np.int64).max


@lru_cache(maxsize=1)
def _get_encoder(definition: Broadcast) -> Encoder:
    return Encoder(definition.value)


def _tokenise(docs: pa.RecordBatch, definition: Broadcast, end_id: int) -> Columns:
    ids, offsets = _get_encoder(definition).encode(docs["text"])
    counts = np.diff(offsets) + 1
    terminated_ids = to_binary_array(
        np.insert(ids, offsets[1:], end_id), lengths_to_offsets(counts)
    )
    return {"doc_id": docs["doc_id"], "n_tokens": counts, "ids": terminated_ids}


def _build_code_table(
    tokens: DataFrame, id_type: np.dtype, vocab_size: int, max_bits: int
) -> pa.Table:
    """Compute each token id's global count and code length. The row count is bounded by the vocabulary size."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches):
            counts += np.bincount(
                get_binary_buffers(batch["ids"])[0].view(id_type), minlength=vocab_size
            )
        yield {"id": np.flatnonzero(counts), "count": counts[counts > 0]}

    partial_counts = map_partitions(
        tokens.select("ids"), count_tokens, "id bigint, count bigint"
    )
    counts = summarise(partial_counts, "id", count="sum(count)").toArrow().sort_by("id")
    return counts.append_column(
        "length", pa.array(compute_code_lengths(counts["count"].to_numpy(), max_bits))
    )


def _build_huffman_code(code_table: pa.Table) -> HuffmanCode:
    return HuffmanCode(code_table["id"].to_numpy(), code_table["length"].to_numpy())


def _assign_file_numbers(docs: pa.RecordBatch, bounds: np.ndarray) -> np.ndarray:
    return np.searchsorted(
        bounds, docs["doc_id"].fill_null(_MAX_DOC_ID).to_numpy(), "right"
    )


def _plan_files(tokens: DataFrame, total_tokens: int) -> tuple[np.ndarray, np.ndarray]:
    """Return ``doc_id`` range boundaries from a bounded sample, and each file's exact starting token offset."""
    num_files = max(
        get_shuffle_partitions(tokens.sparkSession),
        -(-total_tokens // _TOKENS_PER_FILE),
    )
    # Sample documents in proportion to their length to balance token counts across files.
    sample_filter = f"doc_id IS NOT NULL AND pmod(xxhash64(doc_id), {total_tokens // (num_files * _SAMPLES_PER_FILE) + 1}) < n_tokens"
    sample = np.sort(
        tokens.filter(sample_filter)
        .select("doc_id")
        .distinct()
        .toArrow()["doc_id"]
        .to_numpy()
    )
    bounds = (
        np.unique(sample[np.arange(1, num_files) * len(sample) // num_files])
        if len(sample)
        else sample
    )

    def assign_files(docs: pa.RecordBatch) -> Columns:
        return {
            "file": _assign_file_numbers(docs, bounds),
            "n_tokens": docs["n_tokens"],
        }

    assignments = map_slices(
        tokens.select("doc_id", "n_tokens"), assign_files, "file int, n_tokens bigint"
    )
    file_token_counts = np.zeros(len(bounds) + 1, np.int64)
    for file_number, token_count in summarise(
        assignments, "file", size="sum(n_tokens)"
    ).collect():
        file_token_counts[file_number] = token_count
    return bounds, lengths_to_offsets(file_token_counts)


def _encode(
    docs: pa.RecordBatch, plan: Broadcast, id_type: np.dtype, block_tokens: int
) -> Columns:
    code, bounds, file_starts = plan.value
    token_counts = docs["n_tokens"].to_numpy()
    file_numbers = _assign_file_numbers(docs, bounds)
    offsets = lengths_to_offsets(token_counts)
    block_counts = -(-token_counts // block_tokens)
    data, bit_offsets = code.encode(
        get_binary_buffers(docs["ids"])[0].view(id_type), offsets
    )
    doc_starts = np.repeat(offsets[:-1], block_counts)
    return {
        "file": file_numbers,
        "file_start": file_starts[file_numbers],
        "doc_id": docs["doc_id"],
        "n_tokens": token_counts,
        "checkpoints": to_list_array(
            bit_offsets[
                doc_starts + list_element_positions(block_counts) * block_tokens
            ]
            - bit_offsets[doc_starts],
            block_counts,
        ),
        "bits": to_binary_array(data, bit_offsets[offsets] // 8),
    }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | Path,
    end_id: int,
    max_code_bits: int = 18,
    block_tokens: int = 128,
) -> None:
    """Tokenise each text, append ``end_id``, and write the corpus to the new directory ``path``.

    A text with no tokens is stored as just ``end_id``. Rows with a duplicate ``doc_id`` are all kept, ordered by
    their encoded bytes, and null ids sort last. Documents are shuffled once, after compression.

    Args:
        docs: Input documents.
        path: Output directory.
        tokenizer_file: Path to a ``tokenizers`` JSON file on the driver. No special tokens are added.
        end_id: End-of-document token id. Must be in the tokenizer's id range.
        max_code_bits: Maximum code length. Limits the decoding table to ``2 ** max_code_bits`` entries.
        block_tokens: Number of tokens between checkpoints.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = Encoder(definition)
    folder = Folder(spark, path)
    if not 0 <= end_id < encoder.size:
        raise ValueError(f"The tokenizer has no id {end_id}")
    tokenise = partial(
        _tokenise, definition=spark.sparkContext.broadcast(definition), end_id=end_id
    )
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    with StagingArea(spark) as staging:
        tokens = staging.stage(
            map_slices(
                texts,
                tokenise,
                "doc_id bigint, n_tokens bigint, ids binary",
                _TOKENISE_BATCH_BYTES,
            )
        )
        code_table = _build_code_table(
            tokens, encoder.id_type, encoder.size, max_code_bits
        )
        total_tokens = int(code_table["count"].to_numpy().sum())
        bounds, file_starts = _plan_files(tokens, total_tokens)

        plan = spark.sparkContext.broadcast(
            (_build_huffman_code(code_table), bounds, file_starts)
        )
        encode = partial(
            _encode, plan=plan, id_type=encoder.id_type, block_tokens=block_tokens
        )
        schema = "file int, file_start bigint, doc_id bigint, n_tokens bigint, checkpoints array<bigint>, bits binary"
        partitioned = map_slices(
            tokens, encode, schema, _CODEC_BATCH_BYTES
        ).repartitionById(len(bounds) + 1, "file")
        running_total = "sum(n_tokens) OVER (PARTITION BY file ORDER BY doc_id NULLS LAST, bits ROWS UNBOUNDED PRECEDING)"
        with_offsets = partitioned.withColumn(
            "start", expr(f"file_start + {running_total} - n_tokens")
        )
        sorted_docs = with_offsets.sortWithinPartitions(
            "file", asc_nulls_last("doc_id"), "bits"
        )
        write_table(
            sorted_docs.select("doc_id", "start", "n_tokens", "checkpoints", "bits"),
            folder / _DOCUMENTS,
        )
    write_table(spark.createDataFrame(code_table).coalesce(1), folder / _CODE)
    folder.create_text(
        _FORMAT,
        json.dumps(
            {"block_tokens": block_tokens, "end_id": end_id, "tokens": total_tokens}
        ),
    )


def _decode(
    docs: pa.RecordBatch, code: Broadcast, block_tokens: int, packed: bool
) -> Columns:
    token_counts = docs["n_tokens"].to_numpy()
    block_counts = docs["checkpoints"].value_lengths().to_numpy()
    data, byte_offsets = get_binary_buffers(docs["bits"])
    checkpoints = docs["checkpoints"].flatten().to_numpy() + 8 * np.repeat(
        byte_offsets[:-1], block_counts
    )
    block_sizes = np.minimum(
        np.repeat(token_counts, block_counts)
        - list_element_positions(block_counts) * block_tokens,
        block_tokens,
    )
    ids = code.value.decode(data, checkpoints, block_sizes)
    ids_column = (
        to_binary_array(ids, lengths_to_offsets(token_counts))
        if packed
        else to_list_array(ids, token_counts)
    )
    return {
        "doc_id": docs["doc_id"],
        "start": docs["start"],
        "n_tokens": token_counts,
        "ids": ids_column,
    }


def read_token_files(
    spark: SparkSession, path: str, packed: bool = False, where: str = "true"
) -> DataFrame:
    """Decode the corpus at ``path`` into ``doc_id``, ``start``, ``n_tokens`` and ``ids`` columns.

    Args:
        spark: Active Spark session.
        path: Directory containing a complete corpus written by ``write_token_files``.
        packed: If true, return ``ids`` as packed little-endian uint32 bytes instead of an array.
        where: SQL predicate on ``doc_id``, ``start`` and ``n_tokens``, applied before decoding.
    """
    folder = Folder(spark, path)
    block_tokens = json.loads(folder.read_text(_FORMAT))["block_tokens"]
    code = spark.sparkContext.broadcast(
        _build_huffman_code(spark.read.parquet(folder / _CODE).toArrow())
    )
    decode = partial(_decode, code=code, block_tokens=block_tokens, packed=packed)
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    return map_slices(
        spark.read.parquet(folder / _DOCUMENTS).filter(where),
        decode,
        schema,
        _CODEC_BATCH_BYTES,
    )
