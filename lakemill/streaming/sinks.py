"""Idempotent micro-batch writes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakemill.operators.storage import read_table_if_exists


#: Rows appended by id lie in folders of this many ids.
ID_SPAN = 1 << 24


def run_batches(
    stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool
) -> StreamingQuery:
    """Start a stream that hands every micro-batch to ``write``; with ``available_now`` it stops
    once it has read what is there."""
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def overwrite_partitions(df: DataFrame, path: str, *partition_cols: str, fmt: str = "parquet") -> None:
    """Replace exactly the partitions present in ``df`` (dynamic partition overwrite)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .format(fmt)
        .save(path)
    )


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch's rows under ``batch_id=<id>``; a replay replaces them."""
    overwrite_partitions(df.withColumn("batch_id", F.lit(batch_id)), path, "batch_id")


def earlier_batches(df: DataFrame, path: str, batch_id: int) -> DataFrame | None:
    """Rows written by micro-batches before ``batch_id``, if any."""
    done = read_table_if_exists(df.sparkSession, path)
    return None if done is None else done.filter(F.col("batch_id") < batch_id)


def latest_batch(spark, path: str) -> DataFrame | None:
    """The rows of the newest micro-batch folder of a table written batch by batch."""
    table = read_table_if_exists(spark, path)
    if table is None:
        return None
    newest = table.agg(F.max("batch_id")).first()[0]
    return table.filter(F.col("batch_id") == newest).drop("batch_id")


def append_unseen(rows: DataFrame, path: str, batch_id: int, id_col: str) -> None:
    """Append the rows whose id no earlier micro-batch has appended.

    The table lies in folders by id range, so only those that the batch touches are read:
    one old id costs one more folder, not the whole table.  A replay replaces its own rows.
    """
    rows = rows.dropDuplicates([id_col]).withColumn("id_range", F.floor(F.col(id_col) / ID_SPAN)).persist()
    try:
        fresh, before = rows, earlier_batches(rows, path, batch_id)
        if before is not None:
            touched = [r[0] for r in rows.select("id_range").distinct().collect()]  # a few folders per batch
            fresh = rows.join(before.filter(F.col("id_range").isin(touched)).select(id_col), id_col, "left_anti")
        overwrite_partitions(fresh.withColumn("batch_id", F.lit(batch_id)), path, "batch_id", "id_range")
    finally:
        rows.unpersist()
