"""Corpus pipeline: quality filtering, near-deduplication, decontamination, source mixing and tokenisation.

Each stage consumes the full output of the previous one, and all but the last return the ``documents`` schema;
extra columns are dropped. Null text is treated as empty, nulls in other columns pass through, and empty
input produces empty output. This module is part of ``spendlens.llm``.
"""

from pyspark.sql import DataFrame, SparkSession

from spendlens.llm import decontamination, jaccard, mixing, quality, queries
from spendlens.llm.core.staging import StagingArea

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a classifier trained on the labelled documents in ``sf_dir``. Duplicates get the same decision."""
    model = queries.build_quality_model(spark, sf_dir)
    return quality.drop_low_quality(
        docs.select(*DOCUMENT_COLUMNS), model, queries.QUALITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster (Jaccard threshold 0.8, five-word shingles), choosing the smallest id."""
    return jaccard.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    benchmark = queries.read_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(docs.select(*DOCUMENT_COLUMNS), benchmark)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document appears up to three times, always with its original id."""
    return mixing.mix_documents(
        docs.select(*DOCUMENT_COLUMNS), mixing.cycling_weights(queries.SOURCE_WEIGHTS)
    )


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including duplicates, to token files in the shared folder, then read back their index."""
    return queries.export_tokens(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, staging each intermediate result as Parquet.

    Token files are written to the new folder ``output`` if given. Returns the token file index.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    with StagingArea(spark) as staging:
        for stage_index, (_, stage) in enumerate(STAGES[:-1]):
            previous_docs, docs = docs, staging.stage(stage(spark, docs, sf_dir))
            if stage_index:
                staging.release(previous_docs)
        return (
            queries.export_tokens(docs, output)
            if output
            else write_tokens(spark, docs, sf_dir)
        )
