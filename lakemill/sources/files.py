"""Files in a folder as an objects table, and a listing of a folder.

Spark's ``binaryFile`` source reads each file whole into one row, so a folder of CSV
files becomes the same (id, key, time, size, body) table that the ingest jobs take.
Note that it skips empty files and names starting with ``_`` or ``.``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _listing(spark: SparkSession, root: str, with_content: bool) -> DataFrame:
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    return as_objects(files, root, with_content)


def as_objects(files: DataFrame, root: str, with_content: bool = True) -> DataFrame:
    """Rows of the ``binaryFile`` source (batch or stream) as objects-table rows."""
    # Paths come back as plain-text URIs (file:/..., s3a://bucket/...); the key is the
    # part after the root folder.
    base = root.split("://")[-1].strip("/") + "/"
    key = F.substring(F.col("path"), F.locate(base, F.col("path")) + F.lit(len(base)), 1 << 30)
    cols = [
        F.xxhash64("path", "modificationTime").alias("upload_id"),
        F.lit(root).alias("bucket"),
        key.alias("object_key"),
        F.col("modificationTime").alias("uploaded_at"),
        F.col("length").alias("size"),
    ]
    if with_content:
        cols.append(F.col("content").alias("body"))
    return files.select(*cols)


def read_objects(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` as (upload_id, bucket, object_key, uploaded_at, size, body);
    the key is the path relative to ``root``."""
    return _listing(spark, root, with_content=True)


def file_inventory(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Files under ``root`` whose relative key starts with ``prefix``: key, time and size,
    newest first.  File contents are not read."""
    files = _listing(spark, root, with_content=False).filter(F.col("object_key").startswith(prefix))
    return files.select(
        "object_key", F.col("uploaded_at").alias("last_modified"), "size"
    ).orderBy(F.col("last_modified").desc(), F.col("object_key"))
