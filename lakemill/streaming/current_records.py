"""One up-to-date table of all uploaded CSV records, kept by a stream of arrival events.

The current version of a file is the latest one that any event names.  Which one this is follows
from the latest event time of the file's key, so the order of events does not matter.  Each
micro-batch appends the records of the versions that became current, and notes them by key.
Records of a replaced version stay where they are but are no longer read.  Everything a batch
writes lies in folders of its own, so a batch that is run again replaces what it wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakemill.operators import ingest
from lakemill.operators.asof import latest_at_or_before
from lakemill.operators.joins import broadcast_if_small
from lakemill.operators.storage import read_table_if_exists
from lakemill.streaming.sinks import earlier_batches, overwrite_partitions, run_batches, write_batch_partition

#: The notes on keys lie in this many folders, so that a small batch reads few of them.
KEY_FOLDERS = 64

COLUMNS = "source_key string, upload_id bigint, record_no bigint, record string"


def _latest(notes: DataFrame) -> DataFrame:
    """Each key's latest event time and current version."""
    return notes.groupBy("source_key").agg(F.max("event_time").alias("event_time"), F.max("version").alias("version"))


def update_records(events: DataFrame, objects: DataFrame, out: str, batch_id: int) -> None:
    """Make the versions that a batch of events names current, where they are newer."""
    parsed = ingest.parse_events(events)
    write_batch_partition(parsed.filter("records IS NULL").select("event_id", "received_at", "payload"), f"{out}/quarantine", batch_id)

    named = ingest.event_records(parsed).filter(~F.col("object_key").startswith(ingest.OUTPUT_ROOT))
    keys = named.filter("event_time IS NOT NULL").groupBy(F.col("object_key").alias("source_key")).agg(F.max("event_time").alias("named_at"))
    keys = keys.withColumn("folder", F.pmod(F.xxhash64("source_key"), F.lit(KEY_FOLDERS))).checkpoint()
    versions = ingest.csv_versions(objects)
    known = versions.select(F.col("object_key").alias("source_key"), "uploaded_at", F.struct("uploaded_at", "upload_id").alias("version"))

    before = earlier_batches(events, f"{out}/keys", batch_id)
    if before is None:
        keys = keys.select("source_key", "folder", F.col("named_at").alias("event_time"), F.lit(None).cast(known.schema["version"].dataType).alias("was"))
    else:
        touched = [r[0] for r in keys.select("folder").distinct().collect()]  # at most KEY_FOLDERS
        old = _latest(before.filter(F.col("folder").isin(touched))).withColumnRenamed("version", "was")
        keys = keys.join(old, "source_key", "left").select("source_key", "folder", F.greatest("named_at", "event_time").alias("event_time"), "was")
    found = latest_at_or_before(keys, known, "source_key", "event_time", "uploaded_at", "version", "version").checkpoint()

    newer = found.filter(F.col("version").isNotNull() & (F.col("was").isNull() | (F.col("version") > F.col("was"))))
    first, last = newer.agg(F.min("version.upload_id"), F.max("version.upload_id")).first()
    if first is not None:
        wanted = broadcast_if_small(newer.select("source_key", F.col("version.upload_id").alias("upload_id")))
        bodies = versions.filter(F.col("upload_id").between(first, last)).join(wanted, "upload_id")  # pushed to the object scan
        records = ingest.converted_records(ingest.parsed_versions(bodies, keep=["source_key"]))
        write_batch_partition(records.select("source_key", "upload_id", "record_no", "record"), f"{out}/records", batch_id)
    notes = found.select("source_key", "event_time", F.greatest("version", "was").alias("version"), "folder")
    overwrite_partitions(notes.withColumn("batch_id", F.lit(batch_id)), f"{out}/keys", "batch_id", "folder")


def keep_current_records(
    events: DataFrame, objects: Callable[[], DataFrame], out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start keeping the table under ``out`` up to date.

    ``objects`` opens the table of uploads.  It is called for every micro-batch, so uploads
    that came after the start are found.
    """
    return run_batches(events, lambda batch, batch_id: update_records(batch, objects(), out, batch_id), checkpoint, available_now)


def current_records(spark: SparkSession, out: str) -> DataFrame:
    """The records of every file's current version.  A current version without records gives no
    rows, whatever older ones had."""
    notes, records = (read_table_if_exists(spark, f"{out}/{name}") for name in ("keys", "records"))
    if notes is None or records is None:
        return spark.createDataFrame([], COLUMNS)
    current = _latest(notes).select(F.col("version.upload_id").alias("upload_id")).filter("upload_id IS NOT NULL")
    return records.join(broadcast_if_small(current), "upload_id", "left_semi").select("source_key", "upload_id", "record_no", "record")
