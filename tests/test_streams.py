"""Streaming jobs: a stop and restart over a growing source loses and repeats nothing,
and the final result equals the batch job."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from lakemill.operators import anomalies as an
from lakemill.operators.storage import read_table_if_exists
from lakemill.plans import sensors, streams
from lakemill.streaming import sensors as stream_sensors
from lakemill.streaming.current_records import current_records, keep_current_records, update_records
from lakemill.streaming.ingest import convert_arrivals, convert_event_batch
from lakemill.streaming.sinks import latest_batch
from tests import brute_ingest as brute
from tests.oracle import assert_same, duck


def _source(spark, sf001, scratch):
    """Split the readings into four files by reading_id; the last also redelivers
    copies of readings from the first."""
    rows = spark.read.parquet(os.path.join(sf001, "sensor_readings.parquet"))
    lo, hi = rows.agg(F.min("reading_id"), F.max("reading_id")).first()
    step = (hi - lo) // 4 + 1
    parts = [rows.filter((F.col("reading_id") >= lo + i * step) & (F.col("reading_id") < lo + (i + 1) * step))
             for i in range(4)]
    parts[3] = parts[3].unionByName(parts[0].limit(500))
    src = os.path.join(scratch, "source")
    return rows, parts, src


def _add(part, src, i):
    part.coalesce(1).write.mode("overwrite").parquet(os.path.join(src, f"part{i}"))


def _stream(spark, src, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", True).parquet(src)


def test_late_readings_survive_restart(spark, sf001, scratch):
    rows, parts, src = _source(spark, sf001, scratch)
    out, ckpt = os.path.join(scratch, "late"), os.path.join(scratch, "ckpt")
    for i in (0, 1):
        _add(parts[i], src, i)
    stream_sensors.flag_late_readings(_stream(spark, src, rows.schema), out, ckpt).awaitTermination()
    for i in (2, 3):
        _add(parts[i], src, i)
    stream_sensors.flag_late_readings(_stream(spark, src, rows.schema), out, ckpt).awaitTermination()
    got = spark.read.parquet(out).select(*stream_sensors.LATE_COLUMNS)
    want = sensors.late_readings(spark, sf001)
    assert got.count() == got.select("reading_id").distinct().count()
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_device_stats_survive_restart(spark, sf001, scratch):
    rows, parts, src = _source(spark, sf001, scratch)
    out, ckpt = os.path.join(scratch, "stats"), os.path.join(scratch, "ckpt2")
    for i in (0, 1):
        _add(parts[i], src, i)
    stream_sensors.track_device_stats(_stream(spark, src, rows.schema), out, ckpt).awaitTermination()
    for i in (2, 3):
        _add(parts[i], src, i)
    stream_sensors.track_device_stats(_stream(spark, src, rows.schema), out, ckpt).awaitTermination()
    got = {r.device_id: r for r in latest_batch(spark, out).collect()}
    scored = an.score_readings(rows)
    base = {r.device_id: r for r in an.device_baselines(scored).collect()}
    late = {r.device_id: r.late for r in an.device_report(scored).collect()}
    assert set(got) == set(base)
    for d, r in got.items():
        assert r.readings == base[d].readings and r.late == late[d]
        assert (r.mean_reading is None and base[d].mean_reading is None) or abs(r.mean_reading - base[d].mean_reading) < 1e-9
        if base[d].std_reading is None:
            assert r.std_reading is None
        else:
            assert abs(r.std_reading - base[d].std_reading) < 1e-9


def test_csv_stream_restart_replays_without_duplicates(spark, sf001, scratch):
    from lakemill.plans import uploads

    events = spark.read.parquet(os.path.join(sf001, "object_events.parquet"))
    objects = spark.read.parquet(os.path.join(sf001, "csv_objects.parquet"))
    ids = sorted(r[0] for r in events.select("event_id").collect())
    half = ids[len(ids) // 2]
    src = os.path.join(scratch, "events")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")

    def stream():
        return spark.readStream.schema(events.schema).option("maxFilesPerTrigger", 1).option(
            "recursiveFileLookup", True).parquet(src)

    events.filter(F.col("event_id") < half).coalesce(1).write.parquet(os.path.join(src, "part0"))
    convert_arrivals(stream(), lambda: objects, out, ckpt).awaitTermination()
    # The second part repeats every event of the first (a redelivery after restart).
    events.coalesce(1).write.parquet(os.path.join(src, "part1"))
    convert_arrivals(stream(), lambda: objects, out, ckpt).awaitTermination()

    got = spark.read.parquet(os.path.join(out, "records"))
    assert got.count() == got.select("output_key", "record_no").distinct().count()
    versions = {r.output_key: r.rows for r in uploads.event_replay_versions(spark, sf001).collect()}
    counts = {r.output_key: r["count"] for r in got.groupBy("output_key").count().collect()}
    assert counts == {k: v for k, v in versions.items() if v}
    manifest = {r.output_key: r.rows for r in spark.read.parquet(os.path.join(out, "manifest")).collect()}
    assert manifest == versions


def test_stream_jobs_match_sql(spark, sf001):
    from lakemill.plans import streams
    from tests.oracle import assert_same, duck

    con = duck(sf001)
    assert_same(streams.late_readings_stream(spark, sf001), con, streams.LATE_READINGS_STREAM_SQL)
    assert_same(streams.device_baselines_stream(spark, sf001), con, streams.DEVICE_BASELINES_STREAM_SQL)


def test_folder_stream_converts_new_files_once(spark, scratch):
    import json

    from lakemill.streaming.ingest import convert_file_arrivals
    from tests import brute_ingest as brute

    root, out, ckpt = (os.path.join(scratch, d) for d in ("landing", "out", "ckpt"))
    # Made-up uploads for the test.
    first = {"in/a.csv": b"ID,Name\n1,x\n2, y \n", "in/b.csv": b"k\n1\n2\n3\n"}
    second = {"in/c.csv": "h1,h2\n\xe9,\n".encode()}
    for batch in (first, second):
        for key, body in batch.items():
            path = os.path.join(root, key)
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with open(path, "wb") as f:
                f.write(body)
        convert_file_arrivals(spark, root, out, ckpt).awaitTermination()
    got = spark.read.parquet(os.path.join(out, "records"))
    assert got.count() == got.select("output_key", "record_no").distinct().count()
    by_key = {}
    for r in got.collect():
        by_key.setdefault(r.output_key.split("/")[-1].rsplit("_", 1)[0], {})[r.record_no] = json.loads(r.record)
    for key, body in {**first, **second}.items():
        stem = key.split("/")[-1][:-4]
        assert [by_key[stem][n] for n in sorted(by_key[stem])] == brute.convert(body)


def _event(event_id, key, time):
    """A made-up arrival message."""
    record = {"eventTime": time, "s3": {"bucket": {"name": "b"}, "object": {"key": key, "size": 1}}}
    return event_id, dt.datetime(2026, 8, 3), json.dumps({"Records": [record]})


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
@pytest.mark.parametrize("newer_body, lines", [(b"a\nnew\n", ['{"a":"new"}']), (b"a\n", [])])
def test_later_upload_stays_in_any_event_order(spark, scratch, order, newer_body, lines):
    """Two uploads within one second share an output name; ids fall while times rise."""
    second = dt.datetime(2026, 8, 3, 7, 0, 0, tzinfo=dt.timezone.utc)
    uploads = [(9, "b", "in/x.csv", second.replace(microsecond=100_000), 1, b"a\nold\nold2\n"),
               (5, "b", "in/x.csv", second.replace(microsecond=500_000), 1, newer_body)]
    schema = "upload_id long, bucket string, object_key string, uploaded_at timestamp, size long, body binary"
    events = [_event(1, "in/x.csv", "2026-08-03T07:00:00.200Z"), _event(2, "in/x.csv", "2026-08-03T07:00:00.600Z")]
    for batch_id, i in enumerate(order):
        batch = spark.createDataFrame([events[i]], "event_id long, received_at timestamp, payload string")
        convert_event_batch(batch, spark.createDataFrame(uploads, schema), scratch, batch_id)
    records = read_table_if_exists(spark, f"{scratch}/records")
    got = [] if records is None else [r.record for r in records.filter("record is not null").collect()]
    assert got == lines
    assert [(r.upload_id, r.rows) for r in spark.read.parquet(f"{scratch}/manifest").collect()] == [(5, len(lines))]


def test_the_events_of_a_batch_are_read_once(spark, scratch):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    # Made-up events and upload for the test; one event comes twice, one is no JSON.
    event = _event(1, "in/a.csv", "2026-08-03T07:00:00Z")
    events = spark.createDataFrame([event, event, (2, event[1], "{")], "event_id long, received_at timestamp, payload string")
    upload = (1, "b", "in/a.csv", event[1], 4, b"k\nv\n")
    uploads = spark.createDataFrame([upload], "upload_id long, bucket string, object_key string, uploaded_at timestamp, size long, body binary")
    convert_event_batch(events.mapInArrow(count, events.schema), uploads, scratch, 0)
    assert seen.value == 3
    assert [r.event_id for r in spark.read.parquet(f"{scratch}/quarantine").collect()] == [2]
    assert [r.record for r in spark.read.parquet(f"{scratch}/records").collect()] == ['{"k":"v"}']


def test_uploads_that_come_while_the_stream_runs_are_found(spark, scratch):
    schema = "upload_id long, bucket string, object_key string, uploaded_at timestamp, size long, body binary"
    time = dt.datetime(2026, 8, 3, 7, tzinfo=dt.timezone.utc)
    for i in (1, 2):
        rows = [_event(i, f"in/{i}.csv", "2026-08-03T08:00:00Z")]
        spark.createDataFrame(rows, "event_id long, received_at timestamp, payload string").coalesce(1).write.mode(
            "append").parquet(f"{scratch}/events")
    opened = []

    def objects():
        opened.append(len(opened) + 1)
        rows = [(i, "b", f"in/{i}.csv", time, 1, b"a\n1\n") for i in opened]
        return spark.createDataFrame(rows, schema)

    source = spark.readStream.schema("event_id long, received_at timestamp, payload string").option("maxFilesPerTrigger", 1)
    convert_arrivals(source.parquet(f"{scratch}/events"), objects, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    assert {r.source_key for r in spark.read.parquet(f"{scratch}/out/records").collect()} == {"in/1.csv", "in/2.csv"}


def test_new_reading_alerts_survive_restart(spark, sf001, scratch):
    """Baselines stay as they were fitted, and copies in later batches give no second alert."""
    rows, parts, src = _source(spark, sf001, scratch)
    start = F.lit("2026-09-01").cast("timestamp_ntz")
    out, ckpt = os.path.join(scratch, "alerts"), os.path.join(scratch, "ckpt")
    for new in ((0, 1), (2, 3)):
        for i in new:
            _add(parts[i], src, i)
        # On the second start the history given here is empty: the stored baselines count.
        history = rows.filter(F.col("received_at") < start).filter(F.lit(new[0] == 0))
        baselines = stream_sensors.stored_baselines(history, os.path.join(scratch, "baselines"))
        fresh = _stream(spark, src, rows.schema).filter(F.col("received_at") >= start)
        stream_sensors.alert_on_new_readings(fresh, baselines, out, ckpt).awaitTermination()
    got = spark.read.parquet(out).select(*stream_sensors.ALERT_COLUMNS)
    assert got.count() > 0
    assert_same(got, duck(sf001), streams.NEW_READING_ALERTS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_new_reading_alerts_match_sql(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    assert_same(streams.new_reading_alerts(spark, data), duck(data), streams.NEW_READING_ALERTS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_current_records_in_any_order(spark, data_root, scratch, folder):
    """Events newest first, some repeated, over several starts, while uploads are still being added."""
    data = os.path.join(data_root, folder)
    uploads = spark.read.parquet(os.path.join(data, "csv_objects.parquet"))
    events = spark.read.parquet(os.path.join(data, "object_events.parquet"))
    want = {
        (key, upload, n): record
        for key, (upload, body) in brute.current_versions(uploads.collect(), events.collect()).items()
        for n, record in enumerate(brute.convert(body), 1)
    }
    src, out, ckpt = (os.path.join(scratch, name) for name in ("source", "out", "ckpt"))
    last = events.agg(F.max("event_id")).first()[0]
    table = os.path.join(scratch, "uploads")
    for i in range(3):
        part = events.filter(F.col("event_id").between(last * (2 - i) // 3 + (i < 2), last * (3 - i) // 3))
        part = part.unionByName(events.filter(F.col("event_id") % 17 == i))
        _add(part, src, i)
        uploads.filter(F.col("upload_id") % 3 == i).write.mode("append").parquet(table)
        if i == 2:  # an upload is there before the events that name it are read again
            _add(events, src, 3)
        keep_current_records(_stream(spark, src, events.schema), lambda: spark.read.parquet(table), out, ckpt).awaitTermination()
    got = {(r.source_key, r.upload_id, r.record_no): json.loads(r.record) for r in current_records(spark, out).collect()}
    assert got == want
    update_records(events.limit(50), uploads, out, 3)  # a batch that is run again
    assert {(r.source_key, r.upload_id, r.record_no) for r in current_records(spark, out).collect()} == set(want)


def test_a_newer_empty_version_removes_the_old_rows(spark, scratch):
    # Made-up uploads and arrival messages for the test.
    times = [dt.datetime(2026, 8, day, tzinfo=dt.timezone.utc) for day in (1, 2, 3)]
    bodies = [b"a\n1\n2\n", b"a\n3\n", b"a\n"]
    uploads = spark.createDataFrame(
        [(i, "b", "in/x.csv", t, len(b), b) for i, (t, b) in enumerate(zip(times, bodies))],
        "upload_id long, bucket string, object_key string, uploaded_at timestamp, size long, body binary")

    def event(day):
        record = {"eventTime": f"2026-08-0{day}T12:00:00Z", "s3": {"bucket": {"name": "b"}, "object": {"key": "in/x.csv"}}}
        return spark.createDataFrame([(day, times[0], json.dumps({"Records": [record]}))], "event_id long, received_at timestamp, payload string")

    found = []
    for batch, day in enumerate([2, 1, 3, 1]):
        update_records(event(day), uploads, scratch, batch)
        found.append([(r.upload_id, r.record) for r in current_records(spark, scratch).collect()])
    assert found == [[(1, '{"a":"3"}')], [(1, '{"a":"3"}')], [], []]
