"""Table writes: replace a table, or merge a batch into it by key.

Tables are Parquet folders.  A replace is an ordinary overwrite.  A merge rewrites
only the partitions a batch touches, through a staging copy, so that a failed or
repeated batch can simply be run again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as the whole table at ``path``, replacing an earlier load."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing is there; any other error is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def upsert_by_key(
    batch: DataFrame,
    path: str,
    key: str,
    partition_col: str,
    partition_value: Column,
    staging_root: str,
) -> None:
    """Merge ``batch`` into the table at ``path``: rows whose ``key`` is already present
    are replaced, new keys are added, every other row is kept.

    The table is partitioned by ``partition_col`` (computed by ``partition_value``).
    Touched partitions are those of the batch rows and those that hold an old copy
    of a batch key; only these are rewritten, by dynamic partition overwrite from a
    staging copy (Spark cannot overwrite a path that the same job reads).
    """
    spark = batch.sparkSession
    # The batch is used several times below, so it is computed once.
    staged = f"{staging_root.rstrip('/')}/{uuid.uuid4().hex}"
    batch = batch.withColumn(partition_col, partition_value)
    batch.write.parquet(staged)
    batch = spark.read.schema(batch.schema).parquet(staged)
    existing = read_table_if_exists(spark, path)
    if existing is None:
        replace_table(batch, path, [partition_col])
        return

    keys = batch.select(key).distinct()
    moved = existing.join(keys, key, "left_semi").select(partition_col)
    touched_rows = batch.select(partition_col).union(moved).distinct().collect()
    touched = [r[0] for r in touched_rows]  # partition values only: a few per batch

    kept = existing.filter(F.col(partition_col).isin(touched)).join(keys, key, "left_anti")
    merged = kept.unionByName(batch.select(*existing.columns))
    stage = f"{staging_root.rstrip('/')}/{uuid.uuid4().hex}"
    merged.write.mode("errorifexists").partitionBy(partition_col).parquet(stage)

    # A partition whose last row has moved away has nothing to be overwritten with.
    filled = {r[0] for r in spark.read.schema(merged.schema).parquet(stage).select(partition_col).distinct().collect()}
    (
        spark.read.schema(merged.schema).parquet(stage)
        .select(*existing.columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
    nothing = spark.createDataFrame([], merged.drop(partition_col).schema)
    for value in set(touched) - filled:
        nothing.write.mode("overwrite").parquet(f"{path}/{partition_col}={value}")
