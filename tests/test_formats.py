"""Test the on-disk storage format of tables."""

import pyarrow.parquet as pq

from spendlens.sources.scratch import materialize
from spendlens.sources.store import Store


def test_intermediate_and_stored_tables_use_zstd_compression(spark):
    df = spark.range(100, numPartitions=1)
    with Store.open(spark).publish() as writer:
        files = [
            *writer.replace("numbers", df).inputFiles(),
            *materialize(df).inputFiles(),
        ]
    assert [
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    ] == ["ZSTD", "ZSTD"]
