"""Queries that run each corpus operator with production settings, given a Spark session and a data directory.

The directory contains ``documents``, ``pages``, ``labels`` and ``benchmark``, each a ``.parquet`` file or directory.
Results fully or partly expressible in plain DuckDB SQL are tested against reference ``.sql`` files in this package.
"""

import os
from importlib.resources import files
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from spendlens.llm import (
    decontamination,
    exact_dedup,
    jaccard,
    katz,
    licenses,
    line_dedup,
    mixing,
    quality,
    token_files,
    wrappers,
)
from spendlens.sources.scratch import new_folder

QUALITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (5, 2, 1)

_QUALITY_FOLDS = 4
_LANGUAGE_MODEL_FOLDS = 7
_HELD_OUT_FOLD = 2
_TOKENIZER, _END_ID = "word_bpe_49k.json", 2


def statement(name: str) -> str:
    """Load a DuckDB reference query by name."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out(num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(_HELD_OUT_FOLD)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return wrappers.extract_main_text(read_table(spark, data_dir, "pages"))


def build_quality_model(
    spark: SparkSession, data_dir: str
) -> quality.FactorisationMachine:
    """Train the quality classifier on three of four label folds, with ``n_chars`` as the only metadata feature."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out(_QUALITY_FOLDS))
    return quality.train_quality_model(
        read_table(spark, data_dir, "documents"), labels, metadata=["n_chars"]
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted class and whether its label was held out of training."""
    scored = quality.score_quality(
        read_table(spark, data_dir, "documents"), build_quality_model(spark, data_dir)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out(_QUALITY_FOLDS).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a Katz trigram model trained on six of seven document folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(_LANGUAGE_MODEL_FOLDS)
    model = katz.train_katz(docs.filter(~held_out), order=3)
    train_tokens = lit(model.summary.tokens).cast("bigint").alias("train_tokens")
    scores = katz.score_katz(docs, model)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicate lines: those within two characters or one word in twenty of an earlier line."""
    return line_dedup.deduplicate_lines(read_table(spark, data_dir, "documents"))


def export_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``docs`` as token files, then read back each document's start offset, token count and checksum.

    Output defaults to the cluster's shared directory, and ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    output_dir = output_dir or new_folder(spark, "tokens")
    token_files.write_token_files(
        docs,
        output_dir,
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], _TOKENIZER),
        _END_ID,
    )
    decoded = token_files.read_token_files(spark, output_dir, packed=True)
    return decoded.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full corpus as token files and return each document's position in them."""
    return export_tokens(read_table(spark, data_dir, "documents"))


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matching benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence phrase positions, detected licences and best match score."""

    def build_labels_expr(matches_expr: str) -> str:
        return f"array_join(array_sort(array_distinct({matches_expr}.label)), ',')"

    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrases)) AS n_base",
        "array_min(phrases.word) AS first_word",
        "array_max(phrases.word) AS last_word",
        f"{build_labels_expr('phrases')} AS base_labels",
        f"{build_labels_expr('concat(phrases, notices)')} AS labels",
        "coalesce(array_max(concat(phrases, notices).score), 0) AS score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the words to take from each document, with source weights cycling through 5, 2 and 1."""
    return mixing.plan_mix(
        read_table(spark, data_dir, "documents"), mixing.cycling_weights(SOURCE_WEIGHTS)
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to an exact-duplicate group, choosing the largest id as the one to keep."""
    return exact_dedup.find_exact_duplicates(
        read_table(spark, data_dir, "documents"), stays="largest"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates into connected components, using four-word shingles and a Jaccard threshold of 0.85."""
    return jaccard.near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )
