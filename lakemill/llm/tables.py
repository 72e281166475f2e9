"""Intermediate tables, and small expression helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemill.operators.joins import broadcast_if_small
from lakemill.session import job_dir

#: A word: a run of characters other than space and the controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage with a copy that every executor can read, so a lost executor
    costs no more than its running tasks.  Each call writes a folder of its own.
    """
    path = job_dir(df.sparkSession, "corpus", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text as an array; empty for null."""
    parts = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")
    return F.filter(parts, lambda w: w != "")


def by_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join ``docs`` with ``ids`` on ``doc_id``; null ids are equal.

    ``ids`` must be a saved table with one row per id.  It is broadcast if it is small.  Other
    columns of ``docs`` may have any name.
    """
    named = ids.withColumnRenamed("doc_id", "_wanted_id")
    marked = broadcast_if_small(named)
    return docs.join(marked, docs["doc_id"].eqNullSafe(named["_wanted_id"]), how).drop(named["_wanted_id"])


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``doc``, with a ``row`` key of its own that is ordered like ``doc_id``.

    Where ids are unique and not null, they are the keys.  Else the rows are sorted, numbered
    and saved.
    """
    doc = F.struct(*[docs[c] for c in docs.columns]).alias("doc")
    if docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        return docs.select(doc, docs["doc_id"].cast("long").alias("row"))
    ordered = docs.select(doc).orderBy(F.col("doc.doc_id").asc_nulls_last(), F.xxhash64("doc.text"))
    return saved(ordered.withColumn("row", F.monotonically_increasing_id()), "numbered")
