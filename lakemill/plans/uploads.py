"""Ingest jobs over csv_objects and object_events."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.operators import ingest
from lakemill.operators.column_profile import column_profile
from lakemill.operators.joins import broadcast_if_small
from lakemill.operators.sequence import positions_within_groups
from lakemill.operators.typed_csv import typed_table
from lakemill.session import job_dir
from lakemill.sources.csv_bodies import csv_records
from lakemill.sources.large_csv import read_large_csv
from lakemill.sources.objects import write_objects
from lakemill.sources.sinks import write_jsonl
from lakemill.sources.tables import table


def objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "csv_objects")


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "object_events")


def csv_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    versions = ingest.csv_versions(objects(spark, data_dir))
    return csv_records(versions, with_header=False)


def header_normalisation(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.header_names(ingest.parsed_versions(objects(spark, data_dir), first_only=True))


def ragged_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ragged_report(ingest.parsed_versions(objects(spark, data_dir)))


def ragged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ragged_rows(ingest.parsed_versions(objects(spark, data_dir)))


def upload_schema_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.schema_groups(ingest.parsed_versions(objects(spark, data_dir)))


def ingest_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    objs = objects(spark, data_dir)
    return ingest.manifest(objs, ingest.parsed_versions(objs))


def object_event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.event_records(ingest.parse_events(events(spark, data_dir)))


def event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct event messages whose payload is not JSON or has no Records array."""
    parsed = ingest.parse_events(events(spark, data_dir))
    return parsed.filter(F.col("records").isNull()).select("event_id", "received_at", "payload")


def output_key_names(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = object_event_records(spark, data_dir).select("object_key", "event_time").distinct()
    zone = ingest.session_zone(recs)
    return recs.select(
        "object_key", "event_time",
        ingest.output_prefix(F.col("object_key")).alias("output_prefix"),
        ingest.output_key(F.col("object_key"), F.col("event_time"), zone).alias("output_key"),
    )


def object_inventory(spark: SparkSession, data_dir: str, prefix: str = "incoming/") -> DataFrame:
    """Current object per key under ``prefix``, newest first.  The prefix filter reaches
    the Parquet scan and the bodies are never read; the ranking is a distributed sort."""
    objs = objects(spark, data_dir).filter(F.col("object_key").startswith(prefix))
    current = objs.groupBy("object_key").agg(
        F.max_by(F.struct("uploaded_at", "size"), F.struct("uploaded_at", "upload_id")).alias("v")
    ).select("object_key", F.col("v.uploaded_at").alias("last_modified"), F.col("v.size").alias("size"))
    ranked = positions_within_groups(current, [], [F.col("last_modified").desc(), F.col("object_key")], name="rnk")
    return ranked.select(F.col("rnk").cast("int"), "object_key", "last_modified", F.col("size").cast("bigint"))


def _converted(objs: DataFrame) -> DataFrame:
    zone = ingest.session_zone(objs)
    keyed = objs.withColumn("output_key", ingest.output_key(F.col("object_key"), F.col("uploaded_at"), zone))
    return ingest.converted_records(ingest.parsed_versions(keyed, keep=["output_key"]))


def csv_to_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every CSV object version and write its JSON Lines output and the manifest.

    The records are parsed once into a Parquet table in the shared folder; the JSON
    Lines outputs (one folder per output name, lines in record order) and the
    manifest are written from it.  A rerun replaces all outputs, also those of uploads
    that are gone; the records table is each run's own, so an earlier result stays
    readable.  Of uploads that share an output name, the latest is written; the manifest
    marks the others as not ``written``.  Returns the records table.
    """
    out = job_dir(spark, "csv_to_jsonl")
    records_path = f"{out}/records-{uuid.uuid4().hex}"
    objs = objects(spark, data_dir)
    records = _converted(objs).select(
        "upload_id", "output_key", "record_no", "record", F.size("fields").alias("fields"),
        F.size("header").alias("header_fields"),
    )
    records.write.parquet(records_path)
    converted = spark.read.parquet(records_path)
    counts = converted.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("fields") > F.col("header_fields")).alias("truncated_rows")
    )
    meta = ingest.csv_versions(objs).select(
        "upload_id", F.col("object_key").alias("source_key"),
        ingest.output_key(F.col("object_key"), F.col("uploaded_at"), ingest.session_zone(objs)).alias("output_key"),
        "uploaded_at",
    )
    latest = meta.groupBy("output_key").agg(F.max(F.struct("uploaded_at", "upload_id"))["upload_id"].alias("upload_id"))
    latest = latest.select("upload_id", F.lit(True).alias("written"))
    write_outputs(converted.join(broadcast_if_small(latest), "upload_id"), f"{out}/outputs")
    manifest = meta.join(counts, "upload_id", "left").join(latest, "upload_id", "left").select(
        "upload_id", "source_key", "output_key", F.coalesce("written", F.lit(False)).alias("written"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("truncated_rows", F.lit(0)).cast("bigint").alias("truncated_rows"),
    )
    write_jsonl(manifest, f"{out}/manifest")
    return converted.select("upload_id", "output_key", "record_no", "record")


def write_outputs(records: DataFrame, path: str) -> None:
    """Write each output name's JSON lines in record order, replacing all earlier outputs."""
    (
        records.select("output_key", "record_no", "record")
        .sortWithinPartitions("output_key", "record_no")
        .select("output_key", "record")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("output_key")
        .text(path)
    )


def csv_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """All CSV files as one typed table, with a column for every output name."""
    return typed_table(ingest.parsed_versions(objects(spark, data_dir)))


def event_replay_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The output versions that processing every arrival event yields, with rows each.

    Record counts come from parsing the objects where they are stored (only the
    per-object counts are shuffled), rather than from moving the bodies of the
    versions named by events to a join.
    """
    objs = objects(spark, data_dir)
    recs = ingest.event_records(ingest.parse_events(events(spark, data_dir)))
    outputs = ingest.version_outputs(ingest.event_versions(recs, ingest.csv_versions(objs)))
    parsed = csv_records(ingest.csv_versions(objs), with_header=False)
    rows = parsed.groupBy("upload_id").agg(F.count_if(F.col("record_no") > 0).alias("rows"))
    return outputs.join(rows, "upload_id", "left").select(
        "output_key", "source_key", "stamp", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def upload_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is missing, what repeats and what could become a number, per column of all files."""
    return column_profile(ingest.parsed_versions(objects(spark, data_dir)))


def large_csv_to_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Convert CSV files of any size, whole files or a folder of them, into JSON Lines.

    Each file's output is a folder of parts in record order, since one object would have to be
    written by one task.  Returns ``file`` (its name), ``record_no`` and ``record``."""
    out = job_dir(spark, "large_csv_to_jsonl", uuid.uuid4().hex)
    records = ingest.converted_records(read_large_csv(spark, path))
    name = F.regexp_extract("file", "[^/]*$", 0).alias("file")
    records.select(name, "record_no", "record").write.parquet(f"{out}/records")
    records = spark.read.parquet(f"{out}/records")
    ordered = records.repartitionByRange("file", "record_no").sortWithinPartitions("file", "record_no")
    ordered.select("file", "record").write.partitionBy("file").text(f"{out}/outputs")
    return records


def output_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each converted upload as one object at its output key, and list the objects.

    Of uploads that share an output key, the latest is written."""
    root = job_dir(spark, "output_objects")
    objs = objects(spark, data_dir)
    named = ingest.csv_versions(objs).groupBy(
        ingest.output_key(F.col("object_key"), F.col("uploaded_at"), ingest.session_zone(objs)).alias("output_key")
    ).agg(F.max(F.struct("uploaded_at", "upload_id"))["upload_id"].alias("upload_id"))
    records = ingest.converted_records(ingest.parsed_versions(objs))
    listing = f"{root}-listing-{uuid.uuid4().hex}"
    write_objects(named, records, root).write.parquet(listing)
    return spark.read.parquet(listing)


def missed_upload_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the uploads that no usable arrival event names.

    Each output's name ends in its upload's id, so it never replaces another upload's output.
    The manifest has a row for every missed upload, those without records included."""
    out = job_dir(spark, "missed_upload_recovery", uuid.uuid4().hex)
    missed = ingest.missed_versions(objects(spark, data_dir), events(spark, data_dir)).withColumnRenamed("object_key", "source_key")
    name = F.concat(
        ingest.output_prefix(F.col("source_key")), ingest.stamp(F.col("uploaded_at"), ingest.session_zone(missed)),
        F.lit("-"), F.col("upload_id"), F.lit(".jsonl"))
    keys = missed.select("upload_id", "source_key", name.alias("output_key"))
    keys.write.parquet(f"{out}/missed")
    keys = spark.read.parquet(f"{out}/missed")
    found = objects(spark, data_dir).join(broadcast_if_small(keys), "upload_id")
    records = ingest.converted_records(ingest.parsed_versions(found, keep=["source_key"]))
    records.select("upload_id", "source_key", "record_no", "record").write.parquet(f"{out}/records")
    records = spark.read.parquet(f"{out}/records")
    written = write_objects(keys, records, f"{out}/outputs").withColumnRenamed("object_key", "output_key")
    write_jsonl(written.join(keys.select("upload_id", "source_key"), "upload_id"), f"{out}/manifest")
    return records


# --- DuckDB restatements -------------------------------------------------------------

#: The current version of each key under incoming/, newest first.
OBJECT_INVENTORY_SQL = """
WITH v AS (
  SELECT object_key, uploaded_at, size,
         ROW_NUMBER() OVER (PARTITION BY object_key ORDER BY uploaded_at DESC, upload_id DESC) AS k
  FROM csv_objects WHERE starts_with(object_key, 'incoming/'))
SELECT CAST(ROW_NUMBER() OVER (ORDER BY uploaded_at DESC, object_key) AS INTEGER) AS rnk,
       object_key, uploaded_at AS last_modified, size
FROM v WHERE k = 1
"""

#: Records of distinct, parseable event messages whose decoded key ends in .csv.
OBJECT_EVENT_RECORDS_SQL = """
WITH e AS (SELECT DISTINCT event_id, payload FROM object_events),
ok AS (SELECT event_id, payload FROM e
       WHERE CASE WHEN json_valid(payload) THEN json_type(payload, '$.Records') = 'ARRAY' ELSE false END),
r AS (SELECT event_id, payload,
             UNNEST(range(CAST(json_array_length(payload, '$.Records') AS BIGINT))) AS i FROM ok),
x AS (
  SELECT event_id, CAST(i AS INTEGER) AS record_no,
         json_extract_string(payload, '$.Records[' || i || '].s3.bucket.name') AS bucket,
         url_decode(replace(json_extract_string(payload, '$.Records[' || i || '].s3.object.key'), '+', ' '))
           AS object_key,
         TRY_CAST(json_extract_string(payload, '$.Records[' || i || '].eventTime') AS TIMESTAMPTZ) AS event_time
  FROM r)
SELECT * FROM x WHERE ends_with(object_key, '.csv')
"""

#: Output prefix and name per distinct (key, event time) of the event records.
OUTPUT_KEY_NAMES_SQL = f"""
WITH d AS (SELECT DISTINCT object_key, event_time FROM ({OBJECT_EVENT_RECORDS_SQL})),
p AS (SELECT object_key, event_time, regexp_extract(object_key, '^(.*)/[^/]*$', 1) AS folders,
             regexp_extract(object_key, '([^/]*)$', 1) AS seg FROM d),
s AS (SELECT *, CASE WHEN regexp_matches(seg, '^.+\\.[^.]+$') THEN regexp_extract(seg, '^(.+)\\.[^.]+$', 1)
                     ELSE seg END AS stem FROM p),
q AS (SELECT object_key, event_time,
             CASE WHEN folders = '' THEN 'processed/' || stem || '_'
                  ELSE 'processed/' || folders || '/' || stem || '_' END AS output_prefix FROM s)
SELECT object_key, event_time, output_prefix,
       output_prefix || strftime(event_time, '%Y%m%dT%H%M%SZ') || '.jsonl' AS output_key
FROM q
"""

#: Distinct event messages that are not JSON or have no Records array.
EVENT_QUARANTINE_SQL = """
SELECT DISTINCT event_id, received_at, payload FROM object_events
WHERE NOT COALESCE(CASE WHEN json_valid(payload) THEN json_type(payload, '$.Records') = 'ARRAY' END, false)
"""
