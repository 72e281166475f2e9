"""Merging batches into a partitioned table."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakemill.operators.storage import upsert_by_key


def test_the_last_row_of_a_partition_can_move(spark, scratch):
    path, staging = f"{scratch}/table", f"{scratch}/staging"
    for rows in ([(1, "2024-01"), (2, "2024-02")], [(1, "2024-02")]):
        batch = spark.createDataFrame(rows, "sale_id long, month string")
        upsert_by_key(batch, path, "sale_id", "part", F.col("month"), staging)
    left = spark.read.parquet(path).select("sale_id", "month").orderBy("sale_id").collect()
    assert [tuple(r) for r in left] == [(1, "2024-02"), (2, "2024-02")]
