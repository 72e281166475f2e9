"""CSV conversion driven by a stream: of arrival events, or of files landing in a folder.

With events, each micro-batch parses its events (payloads that are not JSON are
quarantined), keeps CSV keys outside the converter's own ``processed/`` outputs,
finds the object version each record names, and converts those versions.  With a
folder, each micro-batch converts the files that arrived.  Everything written is
keyed by output name and replaced by dynamic partition overwrite, so a retried or
repeated event or batch rewrites its own output instead of adding a copy.  If two
uploads share an output name, the later upload stays, in whatever order events come.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakemill.operators import ingest
from lakemill.operators.joins import broadcast_if_small
from lakemill.operators.storage import read_table_if_exists
from lakemill.sources.files import as_objects
from lakemill.streaming.sinks import overwrite_partitions, write_batch_partition


def _write_records(records: DataFrame, out: str) -> None:
    """Replace the records and the JSON Lines outputs (lines in record order) of the
    output keys in ``records``."""
    overwrite_partitions(records, f"{out}/records", "output_key")
    lines = records.sortWithinPartitions("output_key", "record_no").select("output_key", "record")
    overwrite_partitions(lines, f"{out}/outputs", "output_key", fmt="text")


def _not_outdated(outputs: DataFrame, out: str) -> DataFrame:
    """The outputs without those that an earlier batch wrote from a later upload, and how
    many rows each had before."""
    done = read_table_if_exists(outputs.sparkSession, f"{out}/manifest")
    if done is None:
        return outputs.withColumn("rows_before", F.lit(0))
    done = done.select("output_key", F.struct("uploaded_at", "upload_id").alias("was"), F.col("rows").alias("rows_before"))
    both = outputs.join(done, "output_key", "left")
    newer = F.col("was").isNull() | (F.struct("uploaded_at", "upload_id") >= F.col("was"))
    return both.filter(newer).drop("was")


def convert_event_batch(events: DataFrame, objects: DataFrame, out: str, batch_id: int) -> None:
    """Convert the object versions named by one batch of events."""
    parsed = ingest.parse_events(events).persist()
    bad = parsed.filter(F.col("records").isNull()).select("event_id", "received_at", "payload")
    write_batch_partition(bad, f"{out}/quarantine", batch_id)

    records = ingest.event_records(parsed.filter(F.col("records").isNotNull()))
    versions = ingest.csv_versions(objects)
    outputs = ingest.version_outputs(ingest.event_versions(records, versions))
    outputs = _not_outdated(outputs, out).checkpoint()  # the manifest it reads is replaced below
    parsed.unpersist()
    first, last = outputs.agg(F.min("upload_id"), F.max("upload_id")).first()
    if first is None:
        return
    near = versions.filter(F.col("upload_id").between(first, last))  # pushed to the object scan
    named = near.join(broadcast_if_small(outputs.select("upload_id", "output_key", "source_key")), "upload_id")
    converted = ingest.converted_records(ingest.parsed_versions(named, keep=["output_key", "source_key"]))
    converted = converted.select("source_key", "record_no", "record", "output_key").persist()
    # Counted first, on their own: a job that reads the records in several places would convert them in each.
    counts = converted.groupBy("output_key").agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    manifest = outputs.join(counts, "output_key", "left").withColumn("rows", F.coalesce("rows", F.lit(0)))
    # A partition is only replaced by a row: an output that lost all its rows gets a null record.
    emptied = manifest.filter((F.col("rows") == 0) & (F.col("rows_before") > 0)).select(
        "source_key", F.lit(0).cast("bigint").alias("record_no"), F.lit(None).cast("string").alias("record"), "output_key"
    )
    _write_records(converted.unionByName(emptied), out)
    columns = ["source_key", "stamp", "upload_id", "uploaded_at", "rows", "output_key"]
    overwrite_partitions(manifest.select(*columns), f"{out}/manifest", "output_key")
    converted.unpersist()


def convert_arrivals(
    events: DataFrame, objects: Callable[[], DataFrame], out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the event-driven conversion; outputs go under ``out``.

    ``objects`` opens the table of uploads.  It is called for every micro-batch, so uploads
    that came after the start are found.
    """
    writer = events.writeStream.foreachBatch(lambda batch, batch_id: convert_event_batch(batch, objects(), out, batch_id))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def convert_file_batch(objects: DataFrame, out: str) -> None:
    """Convert a batch of newly arrived objects, stamping outputs from their upload time;
    every output is keyed by its name and replaced, never duplicated."""
    zone = ingest.session_zone(objects)
    keyed = ingest.csv_versions(objects).withColumn(
        "output_key", ingest.output_key(F.col("object_key"), F.col("uploaded_at"), zone)
    )
    records = ingest.converted_records(ingest.parsed_versions(keyed, keep=["output_key"]))
    records = records.select("upload_id", "record_no", "record", "output_key").persist()
    _write_records(records, out)
    records.unpersist()


def convert_file_arrivals(
    spark, root: str, out: str, checkpoint: str, available_now: bool = True, files_per_trigger: int | None = None
) -> StreamingQuery:
    """Convert CSV files as they arrive in the folder ``root`` (outputs must be written
    elsewhere, or they would arrive too).  Keys are paths relative to ``root``."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = spark.readStream.format("binaryFile").schema(schema).option("recursiveFileLookup", True)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    files = as_objects(reader.load(root), root)
    writer = files.writeStream.foreachBatch(lambda batch, batch_id: convert_file_batch(batch, out))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
