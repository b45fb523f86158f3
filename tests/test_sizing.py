"""Tests for measuring a table's size before broadcasting it."""

from spendlens.operators import sizing


def test_size_measurement_preserves_partition_count(spark, monkeypatch):
    partition_counts = []
    measure = sizing.measured_bytes
    monkeypatch.setattr(
        sizing,
        "measured_bytes",
        lambda df: partition_counts.append(df.rdd.getNumPartitions()) or measure(df),
    )
    assert sizing.fits_broadcast(spark.range(1234).repartition(6, "id").distinct())
    assert partition_counts == [6]
