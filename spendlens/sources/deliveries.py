"""Read source CSV files into a DataFrame of lines: ``dataset``, ``file_name``, ``line_no`` and ``line_text``."""

from pyspark.sql import DataFrame, SparkSession

from spendlens import schemas
from spendlens.sources.scratch import materialize

# The dataset is inferred from the file name or the name of an ancestor directory.
_DATASET_PATH_PATTERN = (
    rf".*/(?:dataset=)?({'|'.join(schemas.DATASETS)})(?:\.csv(?:\.\w+)?)?(?:/|$)"
)


def read_lines(
    spark: SparkSession, input_dir: str, line_sep: str | None = None
) -> DataFrame:
    """Read lines from files under ``input_dir`` that are named ``<dataset>.csv`` or in a ``<dataset>`` directory.

    ``file_name`` is the file URI. Large files are read in parallel, so ``line_no`` is a sort key within each
    file rather than a consecutive line number. If ``line_sep`` is omitted, CR, LF and CRLF are all accepted.
    """
    lines_df = spark.read.text(
        input_dir, lineSep=line_sep, recursiveFileLookup=True
    ).selectExpr(
        f"regexp_extract(_metadata.file_path, r'{_DATASET_PATH_PATTERN}', 1) AS dataset",
        "_metadata.file_path AS file_name",
        "struct(_metadata.file_block_start AS block, monotonically_increasing_id() AS row) AS line_no",
        "value AS line_text",
    )
    # Materialize because line_no depends on the file splits, which can change as executors are added or removed.
    return materialize(lines_df.filter("dataset != ''"))
