"""Access to the Parquet tables a job reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def copies_once(df: DataFrame) -> DataFrame:
    """One row per key, for tables whose rows with equal keys are identical copies.

    Equal keys mean equal rows, so ``distinct()`` keeps exactly one row per key.  As
    a grouping on every column it is a hash aggregate, combined map-side before the
    shuffle; ``dropDuplicates(key)`` would carry the other columns through
    ``first()``, which falls back to a sort-based aggregate for text columns.
    """
    return df.distinct()
