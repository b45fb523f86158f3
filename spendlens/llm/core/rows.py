"""Row keys for joining results computed on narrow tables back to the full document rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from spendlens.operators.frames import first_per_group

ROW_KEY_FIELD = "identity struct<unnamed: boolean, doc_id: bigint, content: bigint>"


def build_row_key(*content_cols: str) -> Column:
    """Build a non-null join key that distinguishes rows with the same ``doc_id`` but different ``content_cols``.

    The key sorts by ``doc_id``, with nulls last.
    """
    doc_id = col("doc_id").cast("bigint")
    key_fields = (
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        xxhash64(*content_cols).alias("content"),
    )
    return struct(*key_fields).alias("identity")


def replicate_documents(
    docs: DataFrame, row_key: Column, counts_df: DataFrame
) -> DataFrame:
    """Repeat each full document row ``copies`` times, joining to ``counts_df`` on ``identity``.

    ``row_key`` computes the ``identity`` of each row in ``docs``. Rows sharing a key are deduplicated
    deterministically, so reruns select the same row.
    """
    keyed_df = docs.select(row_key, struct("*").alias("document"))
    deduplicated_df = first_per_group(
        keyed_df, ["identity"], "xxhash64(string(document))"
    )
    selected_df = deduplicated_df.join(
        counts_df.filter("copies > 0").hint("merge"), "identity"
    )
    return selected_df.selectExpr("document", "explode(sequence(1, copies))").select(
        "document.*"
    )
