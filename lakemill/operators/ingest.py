"""Uploaded CSV objects to clean JSON Lines.

Each object version is parsed under its own header (``lakemill.sources.csv_bodies``).
Everything after parsing is built-in expressions over the long record table:

* header names are normalised (stripped, lower-cased, runs outside ``[0-9a-z]``
  replaced by ``_``, outer ``_`` dropped, empty names become ``column_<position>``)
  and made distinct left to right with ``_2``, ``_3``, ... suffixes;
* values are stripped of Unicode white space, an empty result becoming null; short
  records are padded with nulls and extra fields are dropped (and counted);
* each record becomes one JSON object with keys in header order.

Output object names follow ``processed/<folders>/<stem>_<yyyyMMdd'T'HHmmss'Z'>.jsonl``,
stamped from the upload or event time, never from the clock, so a retry rewrites
its own output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemill.functions.text import blank_to_null, strip_space
from lakemill.operators.asof import latest_at_or_before
from lakemill.sources.csv_bodies import csv_records
from lakemill.sources.tables import copies_once

CSV_SUFFIX = ".csv"
OUTPUT_ROOT = "processed/"
STAMP_FORMAT = "yyyyMMdd'T'HHmmss'Z'"

#: The fields of an arrival event's record that are read.
EVENT_RECORD = "eventTime string, s3 struct<bucket: struct<name: string>, object: struct<key: string>>"
#: JSON as the standard has it.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def csv_versions(objects: DataFrame, key: str = "object_key") -> DataFrame:
    """Object versions to convert: keys ending in ``.csv`` (case-sensitive), outputs excluded."""
    k = F.col(key)
    return objects.filter(k.endswith(CSV_SUFFIX) & ~k.startswith(OUTPUT_ROOT))


# --- names -----------------------------------------------------------------------------


def base_name(raw: Column, position: Column) -> Column:
    """A header field's normalised name before collisions are resolved."""
    name = F.regexp_replace(F.lower(strip_space(raw)), "[^0-9a-z]+", "_")
    name = F.regexp_replace(name, "^_+|_+$", "")
    return F.when(name == F.lit(""), F.concat(F.lit("column_"), position.cast("string"))).otherwise(name)


def _first_free(taken: Column, name: Column) -> Column:
    """``name`` if not yet taken, else the first of name_2, name_3, ... that is free."""
    candidates = F.transform(
        F.sequence(F.lit(2), F.size(taken) + 2), lambda k: F.concat(name, F.lit("_"), k.cast("string"))
    )
    free = F.filter(candidates, lambda c: ~F.array_contains(taken, c))
    return F.when(~F.array_contains(taken, name), name).otherwise(F.get(free, 0))


def normalise_names(header: Column) -> Column:
    """The collision-free output names of a header array, in order."""
    base = F.transform(header, lambda raw, i: base_name(raw, i))
    resolved = F.aggregate(
        base,
        F.array().cast("array<string>"),
        lambda taken, name: F.array_append(taken, _first_free(taken, name)),
    )
    # Headers without repeated names (the usual case) skip the left-to-right pass.
    return F.when(F.size(F.array_distinct(base)) == F.size(base), base).otherwise(resolved)


# --- keys and stamps ---------------------------------------------------------------------


def decode_key(key: Column) -> Column:
    """An event's object key: ``+`` is a space, ``%XX`` escapes are UTF-8 bytes, and a
    ``%`` not followed by two hex digits stays as it is."""
    protected = F.regexp_replace(key, "%(?![0-9A-Fa-f]{2})", "%25")
    return F.try_url_decode(protected)


def stamp(ts: Column, session_time_zone: str) -> Column:
    """The instant truncated to whole seconds in UTC, as ``yyyyMMdd'T'HHmmss'Z'``."""
    return F.date_format(F.to_utc_timestamp(ts, session_time_zone), STAMP_FORMAT)


def output_prefix(key: Column) -> Column:
    """``processed/<folders>/<stem>_``: folders before the last ``/``, and the last
    segment without its final extension."""
    folders = F.regexp_extract(key, "^(.*)/[^/]*$", 1)
    segment = F.regexp_extract(key, "([^/]*)$", 1)
    stem = F.when(segment.rlike(r"^.+\.[^.]+$"), F.regexp_extract(segment, r"^(.+)\.[^.]+$", 1)).otherwise(segment)
    return F.when(folders == F.lit(""), F.concat(F.lit(OUTPUT_ROOT), stem, F.lit("_"))).otherwise(
        F.concat(F.lit(OUTPUT_ROOT), folders, F.lit("/"), stem, F.lit("_"))
    )


def output_key(key: Column, ts: Column, session_time_zone: str) -> Column:
    return F.concat(output_prefix(key), stamp(ts, session_time_zone), F.lit(".jsonl"))


def session_zone(df: DataFrame) -> str:
    return df.sparkSession.conf.get("spark.sql.session.timeZone")


# --- records ------------------------------------------------------------------------------


def parsed_versions(objects: DataFrame, keep: list[str] | None = None, first_only: bool = False) -> DataFrame:
    """Every record of every CSV object version, with the file's header and its output
    ``names`` (computed once per chunk of records) on each row."""
    return csv_records(
        csv_versions(objects), "upload_id", "body", keep=keep, first_only=first_only,
        per_file={"names": normalise_names(F.col("header"))},
    )


def record_json(names: Column, fields: Column) -> Column:
    """A JSON object: ``names`` as keys in order; values stripped, empty as null,
    missing fields null and extra fields dropped."""
    values = F.transform(names, lambda _, i: blank_to_null(F.get(fields, i)))
    return F.to_json(F.map_from_arrays(names, values))


def converted_records(records: DataFrame) -> DataFrame:
    """Data records as JSON under their file's normalised names."""
    data = records.filter(F.col("record_no") > 0)
    return data.withColumn("record", record_json(F.col("names"), F.col("fields")))


def header_names(records: DataFrame) -> DataFrame:
    """One row per header field: position, raw name and output name."""
    heads = records.filter(F.col("record_no") == 0).select("upload_id", "fields", "names")
    return heads.select(
        "upload_id", F.posexplode(F.arrays_zip("fields", "names")).alias("position", "pair")
    ).select("upload_id", F.col("position").cast("int"), F.col("pair.fields").alias("raw_name"),
             F.col("pair.names").alias("name"))


def ragged_report(records: DataFrame) -> DataFrame:
    """Per object with a header: header width, data records, short and long records."""
    data = F.col("record_no") > 0
    width, header_width = F.size("fields"), F.size("header")
    return records.groupBy("upload_id").agg(
        F.max(F.when(~data, header_width)).cast("int").alias("header_fields"),
        F.count_if(data).cast("bigint").alias("records"),
        F.count_if(data & (width < header_width)).cast("bigint").alias("short_records"),
        F.count_if(data & (width > header_width)).cast("bigint").alias("long_records"),
    )


def ragged_rows(records: DataFrame) -> DataFrame:
    """Data records whose field count differs from the header's, with dropped fields."""
    width, header_width = F.size("fields"), F.size("header")
    off = records.filter((F.col("record_no") > 0) & (width != header_width))
    long_row = width > header_width
    dropped = F.when(long_row, F.slice("fields", header_width + 1, width - header_width)).otherwise(
        F.array().cast("array<string>")
    )
    return off.select(
        "upload_id", "record_no", width.cast("int").alias("fields"), header_width.cast("int").alias("header_fields"),
        F.when(long_row, F.lit("long")).otherwise(F.lit("short")).alias("kind"), dropped.alias("dropped"),
    )


def schema_groups(records: DataFrame) -> DataFrame:
    """Files and data records per distinct list of output column names."""
    per_file = records.groupBy("upload_id").agg(
        F.max(F.when(F.col("record_no") == 0, F.col("names"))).alias("columns"),
        F.count_if(F.col("record_no") > 0).alias("rows"),
    )
    return per_file.groupBy("columns").agg(
        F.count(F.lit(1)).cast("bigint").alias("files"), F.sum("rows").cast("bigint").alias("rows")
    )


def manifest(objects: DataFrame, records: DataFrame) -> DataFrame:
    """Source, destination, rows written and rows truncated for every CSV object
    version, including those that gave no rows."""
    meta = csv_versions(objects).select(
        "upload_id", F.col("object_key").alias("source_key"),
        output_key(F.col("object_key"), F.col("uploaded_at"), session_zone(objects)).alias("output_key"),
    )
    data = F.col("record_no") > 0
    counts = records.groupBy("upload_id").agg(
        F.count_if(data).alias("rows"),
        F.count_if(data & (F.size("fields") > F.size("header"))).alias("truncated_rows"),
    )
    return meta.join(counts, "upload_id", "left").select(
        "upload_id", "source_key", "output_key",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("truncated_rows", F.lit(0)).cast("bigint").alias("truncated_rows"),
    )


# --- events -------------------------------------------------------------------------------


def is_json(text: Column) -> Column:
    """Whether the whole text is one JSON value.

    A parser stops after the first value and would miss what follows.  So the text is put
    into an array before its own digest, and the array must end there, with two elements.
    """
    sealed = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), F.md5(text), F.lit('"]')), "array<string>", STRICT_JSON)
    return F.coalesce((F.size(sealed) == 2) & (F.get(sealed, F.lit(1)) == F.md5(text)), F.lit(False))


def parse_events(events: DataFrame) -> DataFrame:
    """Distinct events with their ``records``, each as JSON text (null when the payload is
    not valid JSON or has no Records array)."""
    payload = F.when(is_json(F.col("payload")), F.col("payload"))
    records = F.from_json(payload, "Records array<string>", STRICT_JSON)["Records"]
    return copies_once(events).withColumn("records", records)


def event_records(parsed_events: DataFrame, csv_only: bool = True) -> DataFrame:
    """One row per record of each parsed event: position, bucket, decoded key, time.

    Records are parsed one by one, so one that is no object does not affect the others."""
    texts = parsed_events.select("event_id", F.posexplode("records").alias("record_no", "record"))
    rec = texts.select("event_id", "record_no", F.from_json("record", EVENT_RECORD, STRICT_JSON).alias("r"))
    out = rec.select(
        "event_id",
        F.col("record_no").cast("int"),
        F.col("r.s3.bucket.name").alias("bucket"),
        decode_key(F.col("r.s3.object.key")).alias("object_key"),
        F.col("r.eventTime").try_cast("timestamp").alias("event_time"),
    )
    return out.filter(F.col("object_key").endswith(CSV_SUFFIX)) if csv_only else out


def event_versions(records: DataFrame, objects: DataFrame) -> DataFrame:
    """For each event record naming a CSV key outside the outputs, the object version it
    names: the latest upload of that key not after the event time.  Adds the source
    key, the upload and the output name stamped from the event time."""
    recs = records.filter(~F.col("object_key").startswith(OUTPUT_ROOT))
    meta = objects.select("object_key", "uploaded_at", F.struct("uploaded_at", "upload_id").alias("version"))
    # An as-of lookup, not a join on the key: a key uploaded many times must not pair
    # every event with every version.
    chosen = latest_at_or_before(recs, meta, "object_key", "event_time", "uploaded_at", "version", "version")
    chosen = chosen.filter(F.col("version").isNotNull())
    return chosen.select(
        "event_id", "record_no", F.col("object_key").alias("source_key"), "event_time",
        "version.upload_id", "version.uploaded_at",
        stamp(F.col("event_time"), session_zone(records)).alias("stamp"),
        output_key(F.col("object_key"), F.col("event_time"), session_zone(records)).alias("output_key"),
    )


def version_outputs(versions: DataFrame) -> DataFrame:
    """One row per output name: the object version written under it (the latest upload
    when records of one second name different versions)."""
    return versions.groupBy("output_key").agg(
        F.max(F.struct("uploaded_at", "upload_id", "source_key", "stamp")).alias("v")
    ).select("output_key", "v.source_key", "v.stamp", "v.upload_id", "v.uploaded_at")


def missed_versions(objects: DataFrame, events: DataFrame) -> DataFrame:
    """The CSV object versions that no record of any readable event names."""
    versions = csv_versions(objects)
    named = event_versions(event_records(parse_events(events)), versions).select("upload_id").distinct()
    return versions.join(named, "upload_id", "left_anti")
