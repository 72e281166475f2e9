"""Streaming reads of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def stream_table(spark: SparkSession, data_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` (``<data_dir>/<name>.parquet``, a file or a folder),
    with the schema of the table as it is now."""
    base = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(base).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # A glob: a single Parquet file cannot be the base path of a file stream.
    return reader.parquet(base + "*")
