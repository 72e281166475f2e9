"""Ingest jobs against a plain-Python statement of the rules, on odd inputs built here
and on the test tables."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakemill.operators import ingest
from lakemill.plans import streams, uploads
from lakemill.session import job_dir
from tests import brute_ingest as brute

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 8, 3, 7, 6, 40, 900000, tzinfo=UTC)

# Made-up upload bodies for the test, one odd feature each.
BODIES = {
    "incoming/a.csv": "\ufeffID,First Name,e.mail\r\n00411,\"a, \"\"b\"\"\",x@y\r\n\r\n2,\"multi\nline\",\t z  \r\n".encode(),
    "incoming/dir x/Unit.b.csv": "Unit Price,%%,A,a\n1,2,3,4\n5,6\n7,8,9,10,11,12\n".encode(),
    "incoming/c.csv": "a,A,a_2\nNA,0,  \n".encode(),
    "incoming/same.csv": "a,a\n1,2\n".encode(),
    "incoming/empty.csv": b"",
    "incoming/header_only.csv": b"h1,h2\n",
    "incoming/bad.csv": b"k,v\n1,caf\xc3\n",
    "incoming/upper.CSV": b"x\n1\n",
    "incoming/notes.txt": b"x\n1\n",
    "processed/old.csv": b"x\n1\n",
    "incoming/été/नव.csv": "city\nनवग्राम\n".encode(),
}


@pytest.fixture(scope="module")
def odd_objects(spark):
    rows = [(i + 1, "bucket", k, T0 + dt.timedelta(hours=i), len(b), b) for i, (k, b) in enumerate(BODIES.items())]
    return spark.createDataFrame(
        rows, "upload_id long, bucket string, object_key string, uploaded_at timestamp, size long, body binary"
    )


def _csv_keys():
    return {i + 1: k for i, k in enumerate(BODIES) if k.endswith(".csv") and not k.startswith("processed/")}


def test_records_and_names_match_the_rules(spark, odd_objects):
    got = ingest.converted_records(ingest.parsed_versions(odd_objects)).collect()
    mine = {}
    for r in got:
        mine.setdefault(r.upload_id, {})[r.record_no] = json.loads(r.record)
    for uid, key in _csv_keys().items():
        want = brute.convert(BODIES[key])
        have = [mine.get(uid, {})[n] for n in sorted(mine.get(uid, {}))]
        assert have == want, key
        assert list(mine.get(uid, {}).keys()) == list(range(1, len(want) + 1))
    assert json.loads(next(r.record for r in got if r.upload_id == 1 and r.record_no == 1)) == {
        "id": "00411", "first_name": 'a, "b"', "e_mail": "x@y"}


def test_header_names(spark, odd_objects):
    heads = ingest.header_names(ingest.parsed_versions(odd_objects, first_only=True))
    got = {}
    for r in heads.collect():
        got.setdefault(r.upload_id, []).append((r.position, r.raw_name, r.name))
    by_key = {k: [n for _, _, n in sorted(got[i])] for i, k in _csv_keys().items() if i in got}
    assert by_key["incoming/dir x/Unit.b.csv"] == ["unit_price", "column_1", "a", "a_2"]
    assert by_key["incoming/c.csv"] == ["a", "a_2", "a_2_2"]
    assert by_key["incoming/same.csv"] == ["a", "a_2"]
    for i, k in _csv_keys().items():
        recs = brute.records(BODIES[k])
        if recs:
            assert by_key[k] == brute.names(recs[0])


def test_ragged_rows_and_report_agree(spark, odd_objects):
    recs = ingest.parsed_versions(odd_objects)
    report = {r.upload_id: r for r in ingest.ragged_report(recs).collect()}
    rows = ingest.ragged_rows(recs).collect()
    unit = list(BODIES).index("incoming/dir x/Unit.b.csv") + 1
    assert (report[unit].short_records, report[unit].long_records, report[unit].records) == (1, 1, 3)
    longs = [r for r in rows if r.upload_id == unit and r.kind == "long"]
    assert longs[0].dropped == ["11", "12"] and longs[0].fields == 6 and longs[0].header_fields == 4
    empty = list(BODIES).index("incoming/empty.csv") + 1
    header_only = list(BODIES).index("incoming/header_only.csv") + 1
    assert empty not in report and report[header_only].records == 0
    for uid, r in report.items():
        assert r.short_records == sum(1 for x in rows if x.upload_id == uid and x.kind == "short")


def test_manifest_lists_every_csv_version(spark, odd_objects):
    man = {r.upload_id: r for r in ingest.manifest(odd_objects, ingest.parsed_versions(odd_objects)).collect()}
    assert set(man) == set(_csv_keys())
    for uid, key in _csv_keys().items():
        assert man[uid].rows == len(brute.convert(BODIES[key]))
        assert man[uid].output_key.startswith(brute.stem_and_folders(key))
    assert man[1].output_key == "processed/incoming/a_20260803T070640Z.jsonl"


def test_key_decoding_and_names(spark):
    df = spark.createDataFrame([("a+b%2Bc.csv",), ("50%+off.csv",), ("r%C3%A9gions/x.csv",)], "k string")
    got = [r[0] for r in df.select(ingest.decode_key(F.col("k"))).collect()]
    assert got == ["a b+c.csv", "50% off.csv", "régions/x.csv"]
    ts = spark.createDataFrame([("in/a.b.csv", T0)], "k string, t timestamp")
    out = ts.select(ingest.output_key(F.col("k"), F.col("t"), ingest.session_zone(ts))).first()[0]
    assert out == "processed/in/a.b_20260803T070640Z.jsonl"


def _bodies(data_dir):
    t = pq.read_table(os.path.join(data_dir, "csv_objects.parquet")).to_pylist()
    return {r["upload_id"]: r for r in t}


def test_tables_convert_like_the_rules(spark, sf001):
    objs = _bodies(sf001)
    got = {}
    for r in uploads.csv_to_jsonl(spark, sf001).collect():
        got.setdefault(r.upload_id, {})[r.record_no] = json.loads(r.record)
    for uid, o in objs.items():
        if not o["object_key"].endswith(".csv") or o["object_key"].startswith("processed/"):
            assert uid not in got
            continue
        want = brute.convert(o["body"])
        have = got.get(uid, {})
        assert [have[n] for n in sorted(have)] == want


def test_stream_ingest_equals_replay(spark, sf001):
    stream = streams.csv_ingest_stream(spark, sf001)
    versions = {r.output_key: r.rows for r in uploads.event_replay_versions(spark, sf001).collect()}
    counts = {r.output_key: r["count"] for r in stream.groupBy("output_key").count().collect()}
    assert {k: v for k, v in versions.items() if v} == counts
    assert stream.count() == stream.select("output_key", "record_no").distinct().count()


def test_long_body_spans_several_chunks(spark):
    # Made-up body for the test: more records than one parser chunk holds.
    body = ("k,v\n" + "".join(f"{i},\"x\n{i}\"\n" for i in range(2500))).encode()
    df = spark.createDataFrame([(1, "b", "in/long.csv", T0, len(body), body)],
                               "upload_id long, bucket string, object_key string, uploaded_at timestamp, "
                               "size long, body binary")
    got = sorted((r.record_no, json.loads(r.record)) for r in
                 ingest.converted_records(ingest.parsed_versions(df)).collect())
    assert [n for n, _ in got] == list(range(1, 2501))
    assert [rec for _, rec in got] == brute.convert(body)


def test_event_quarantine_keeps_unparseable_messages(spark):
    # Made-up arrival messages for the test: one good, one truncated, one without Records.
    good = '{"Records":[{"eventTime":"2026-08-03T07:06:40.123Z","s3":{"bucket":{"name":"b"},"object":{"key":"a.csv"}}}]}'
    rows = [(1, T0, good), (2, T0, good[:40]), (3, T0, '{"other": 1}'), (2, T0, good[:40])]
    events = spark.createDataFrame(rows, "event_id long, received_at timestamp, payload string")
    parsed = ingest.parse_events(events)
    assert sorted(r.event_id for r in parsed.filter("records IS NULL").collect()) == [2, 3]
    recs = ingest.event_records(parsed).collect()
    assert [(r.event_id, r.record_no, r.object_key) for r in recs] == [(1, 0, "a.csv")]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def table_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _versions(data_dir):
    objs = _bodies(data_dir)
    return {u: o for u, o in objs.items()
            if o["object_key"].endswith(".csv") and not o["object_key"].startswith("processed/")}


def test_table_headers_and_ragged_rows(spark, table_dir):
    versions = _versions(table_dir)
    heads = {}
    for r in uploads.header_normalisation(spark, table_dir).collect():
        heads.setdefault(r.upload_id, []).append((r.position, r.raw_name, r.name))
    report = {r.upload_id: r for r in uploads.ragged_row_report(spark, table_dir).collect()}
    ragged = {(r.upload_id, r.record_no): r for r in uploads.ragged_rows(spark, table_dir).collect()}
    groups = {tuple(r.columns): (r.files, r.rows) for r in uploads.upload_schema_groups(spark, table_dir).collect()}
    want_groups: dict = {}
    want_ragged = {}
    for uid, o in versions.items():
        recs = brute.records(o["body"])
        if not recs:
            assert uid not in heads and uid not in report
            continue
        names = brute.names(recs[0])
        assert sorted(heads[uid]) == [(i, raw, n) for i, (raw, n) in enumerate(zip(recs[0], names))]
        width = len(recs[0])
        data = recs[1:]
        r = report[uid]
        assert (r.header_fields, r.records) == (width, len(data))
        assert r.short_records == sum(len(x) < width for x in data)
        assert r.long_records == sum(len(x) > width for x in data)
        for n, x in enumerate(data, start=1):
            if len(x) != width:
                want_ragged[(uid, n)] = (len(x), "long" if len(x) > width else "short", x[width:])
        files, rows = want_groups.get(tuple(names), (0, 0))
        want_groups[tuple(names)] = (files + 1, rows + len(data))
    assert {k: (v.fields, v.kind, v.dropped) for k, v in ragged.items()} == want_ragged
    assert groups == want_groups


def test_table_events_and_inventory(spark, table_dir):
    raw = pq.read_table(os.path.join(table_dir, "object_events.parquet")).to_pylist()
    want = set()
    for e in {r["event_id"]: r for r in raw}.values():
        try:
            recs = json.loads(e["payload"])["Records"]
        except (ValueError, KeyError, TypeError):
            continue
        if not isinstance(recs, list):
            continue
        for i, rec in enumerate(recs):
            key = brute.decode(rec["s3"]["object"]["key"])
            if key.endswith(".csv"):
                want.add((e["event_id"], i, key))
    got = {(r.event_id, r.record_no, r.object_key) for r in uploads.object_event_records(spark, table_dir).collect()}
    assert got == want
    for r in uploads.output_key_names(spark, table_dir).collect():
        assert r.output_prefix == brute.stem_and_folders(r.object_key)
        assert r.output_key == r.output_prefix + r.event_time.strftime("%Y%m%dT%H%M%SZ") + ".jsonl"
    objs = _bodies(table_dir).values()
    current = {}
    for o in objs:
        if o["object_key"].startswith("incoming/"):
            best = current.get(o["object_key"])
            if best is None or (o["uploaded_at"], o["upload_id"]) > (best["uploaded_at"], best["upload_id"]):
                current[o["object_key"]] = o
    order = sorted(current.values(), key=lambda o: (-o["uploaded_at"].timestamp(), o["object_key"]))
    inv = sorted(uploads.object_inventory(spark, table_dir).collect(), key=lambda r: r.rnk)
    assert [(r.rnk, r.object_key, r.size) for r in inv] == [
        (i + 1, o["object_key"], o["size"]) for i, o in enumerate(order)]


def test_files_in_a_folder_convert_like_uploads(spark, scratch):
    from lakemill.sources.files import file_inventory, read_objects

    root = os.path.join(scratch, "landing")
    for key, body in BODIES.items():
        if not body:
            continue  # the file source skips empty files
        path = os.path.join(root, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(body)
    objs = read_objects(spark, root)
    got = {}
    for r in ingest.converted_records(ingest.parsed_versions(objs.withColumn("uploaded_at", F.lit(T0)))).join(
            objs.select("upload_id", "object_key"), "upload_id").collect():
        got.setdefault(r.object_key, {})[r.record_no] = json.loads(r.record)
    for key, body in BODIES.items():
        if key.endswith(".csv") and not key.startswith("processed/") and brute.convert(body):
            assert [got[key][n] for n in sorted(got[key])] == brute.convert(body), key
    listed = file_inventory(spark, root, "incoming/").collect()
    assert {r.object_key for r in listed} == {k for k, b in BODIES.items() if k.startswith("incoming/") and b}


def test_clean_values_use_python_white_space(spark):
    from lakemill.functions.text import blank_to_null

    # Made-up values for the test: tab and no-break space padding, blanks, and text kept as is.
    vals = ["\tx ", "   ", "0", "NA", " \x1cy\x1f", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    assert [r[0] for r in df.select(blank_to_null(F.col("v"))).collect()] == ["x", None, "0", "NA", "y", None]


def test_replayed_events_overwrite_and_new_seconds_add_versions(spark):
    objs = spark.createDataFrame(
        [(1, "b", "in/a.csv", T0, 4, b"k\n1\n"), (2, "b", "in/a.csv", T0 + dt.timedelta(seconds=5), 6, b"k\n1\n2\n")],
        "upload_id long, bucket string, object_key string, uploaded_at timestamp, size long, body binary")

    def message(t):
        stamp = t.strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"
        return json.dumps({"Records": [{"eventTime": stamp, "s3": {"bucket": {"name": "b"},
                                                                    "object": {"key": "in/a.csv"}}}]})

    t1, t2 = T0 + dt.timedelta(milliseconds=300), T0 + dt.timedelta(seconds=5, milliseconds=200)
    rows = [(1, T0, message(t1)), (1, T0, message(t1)), (2, T0, message(t1)), (3, T0, message(t2))]
    events = spark.createDataFrame(rows, "event_id long, received_at timestamp, payload string")
    recs = ingest.event_records(ingest.parse_events(events))
    outs = ingest.version_outputs(ingest.event_versions(recs, ingest.csv_versions(objs))).collect()
    assert sorted((o.output_key, o.upload_id) for o in outs) == [
        ("processed/in/a_20260803T070641Z.jsonl", 1), ("processed/in/a_20260803T070646Z.jsonl", 2)]


def test_typed_scan_infers_numbers_tokens_and_dates(spark):
    from lakemill.operators.typed_csv import typed_table

    # Made-up files for the test: one schema in two files, with missing-value tokens.
    bodies = [b"id,score,code,joined_on\n1,2.5,A1,2024-01-02\n2,NA,B2,\n", b"ID,Score,Code,Joined On\n3,4,null,2025-03-04\n"]
    rows = [(i + 1, "b", f"in/t{i}.csv", T0, len(b), b) for i, b in enumerate(bodies)]
    objs = spark.createDataFrame(
        rows, "upload_id long, bucket string, object_key string, uploaded_at timestamp, size long, body binary")
    df = typed_table(ingest.parsed_versions(objs))
    assert dict(df.dtypes) == {"upload_id": "bigint", "record_no": "bigint", "id": "bigint", "score": "double",
                               "code": "string", "joined_on": "timestamp"}
    got = sorted((r.id, r.score, r.code, r.joined_on and r.joined_on.date()) for r in df.collect())
    assert got == [(1, 2.5, "A1", dt.date(2024, 1, 2)), (2, None, "B2", None), (3, 4.0, None, dt.date(2025, 3, 4))]


def test_typed_scan_keeps_every_file_and_value(spark):
    from lakemill.operators.typed_csv import typed_table

    # Made-up files for the test: two schemas, and values that a careless cast would change.
    bodies = [
        b"Upload ID,code,long_id,seen_at,zip\n7,3D,123456789012345678901234,yesterday,007\n8,4,5,2024-01-02,12\n",
        b"name,code\nx,5\n", b"empty\n",
    ]
    rows = [(i + 1, "b", f"in/t{i}.csv", T0, len(b), b) for i, b in enumerate(bodies)]
    objs = spark.createDataFrame(
        rows, "upload_id long, bucket string, object_key string, uploaded_at timestamp, size long, body binary")
    df = typed_table(ingest.parsed_versions(objs))
    assert {"upload_id", "record_no", "csv_upload_id", "code", "long_id", "seen_at", "zip", "name", "empty"} == set(df.columns)
    got = sorted((r.upload_id, r.record_no, r.csv_upload_id, r.code, r.long_id, r.seen_at, r.zip, r.name) for r in df.collect())
    assert got == [
        (1, 1, 7, "3D", "123456789012345678901234", "yesterday", "007", None),
        (1, 2, 8, "4", "5", "2024-01-02", "12", None),
        (2, 1, None, "5", None, None, None, "x"),
    ]


def test_inventory_matches_sql(spark, table_dir):
    from tests.oracle import assert_same, duck

    assert_same(uploads.object_inventory(spark, table_dir), duck(table_dir), uploads.OBJECT_INVENTORY_SQL)


def test_jsonl_sink_keeps_nulls_and_text(spark, scratch):
    from lakemill.sources.sinks import write_jsonl

    df = spark.createDataFrame([(1, None, "Zürich नव")], "id long, note string, city string")
    path = os.path.join(scratch, "out")
    write_jsonl(df, path)
    lines = [line for f in sorted(glob.glob(os.path.join(path, "part-*"))) for line in open(f, encoding="utf-8")]
    assert [json.loads(line) for line in lines] == [{"id": 1, "note": None, "city": "Zürich नव"}]
    assert "Zürich नव" in lines[0]


def test_event_records_and_names_match_sql(spark, table_dir):
    from tests.oracle import assert_same, duck

    con = duck(table_dir)
    assert_same(uploads.object_event_records(spark, table_dir), con, uploads.OBJECT_EVENT_RECORDS_SQL)
    assert_same(uploads.output_key_names(spark, table_dir), con, uploads.OUTPUT_KEY_NAMES_SQL)


def test_quarantine_matches_sql_on_bad_messages(spark, scratch):
    from tests.oracle import assert_same, duck

    # Made-up arrival messages for the test: good, truncated, no Records, Records not a list, a bare list.
    good = '{"Records":[{"eventTime":"2026-08-03T07:06:40.123Z","s3":{"bucket":{"name":"b"},"object":{"key":"a.csv"}}}]}'
    rows = [(1, T0, good), (2, T0, good[:40]), (3, T0, '{"other": 1}'), (4, T0, '{"Records": {"a": 1}}'),
            (5, T0, "[1, 2]"), (6, T0, '{"Records": []}'), (2, T0, good[:40])]
    spark.createDataFrame(rows, "event_id long, received_at timestamp, payload string").coalesce(1).write.parquet(
        os.path.join(scratch, "object_events.parquet"))
    got = uploads.event_quarantine(spark, scratch)
    assert sorted(r.event_id for r in got.collect()) == [2, 3, 4, 5]
    con = duck(scratch)
    assert_same(got, con, uploads.EVENT_QUARANTINE_SQL)
    assert_same(uploads.object_event_records(spark, scratch), con, uploads.OBJECT_EVENT_RECORDS_SQL)


def test_json_lines_outputs_of_two_runs(spark, tmp_path):
    """Two uploads of one second share an output; a second folder replaces all outputs."""
    second = dt.datetime(2026, 8, 3, 7, 0, 0, tzinfo=dt.timezone.utc)
    schema = "upload_id long, bucket string, object_key string, uploaded_at timestamp, size long, body binary"
    first = [(9, "b", "in/x.csv", second, 1, b"a\nold\n"),
             (5, "b", "in/x.csv", second.replace(microsecond=500_000), 1, b"a\nnew\n")]
    for name, rows in (("one", first), ("two", [(7, "b", "in/y.csv", second, 1, b"a\nother\n")])):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}/csv_objects.parquet")
    outputs = job_dir(spark, "csv_to_jsonl", "outputs")
    earlier = uploads.csv_to_jsonl(spark, f"{tmp_path}/one")
    assert [r.value for r in spark.read.text(outputs).collect()] == ['{"a":"new"}']
    uploads.csv_to_jsonl(spark, f"{tmp_path}/two")
    assert [r.value for r in spark.read.text(outputs).collect()] == ['{"a":"other"}']
    assert sorted(r.upload_id for r in earlier.collect()) == [5, 9]


def test_damaged_events_are_told_from_sound_ones(spark, table_dir):
    """Every payload of the backlog, judged and taken apart by the standard JSON parser."""

    def strict(text):
        def no(word):
            raise ValueError(word)

        try:
            return json.loads(text, parse_constant=no)
        except ValueError:
            return None

    backlog = spark.read.parquet(os.path.join(table_dir, "event_backlog.parquet"))
    parsed = ingest.parse_events(backlog)
    sound = {}
    for r in backlog.distinct().collect():
        value = strict(r.payload)
        if isinstance(value, dict) and isinstance(value.get("Records"), list):
            sound[r.event_id] = value["Records"]
    assert {r.event_id for r in parsed.filter("records IS NOT NULL").collect()} == set(sound)
    keys = {(r.event_id, r.record_no): r.bucket for r in ingest.event_records(parsed, csv_only=False).collect()}
    want = {(event, k): record["s3"]["bucket"]["name"] if isinstance(record, dict) else None
            for event, records in sound.items() for k, record in enumerate(records)}
    assert keys == want


def test_odd_event_payloads(spark):
    # Made-up arrival messages for the test.
    record = '{"eventTime":"2026-08-03T07:06:40Z","s3":{"bucket":{"name":"b"},"object":{"key":"a.csv"}}}'
    good = f'{{"Records":[{record}]}}'
    sound = [good, f" {good}\n", f'{{"Records":[5, {record}, null, "x", []]}}', '{"Records":[]}']
    bad = [good + " x", good + good, good + "]", good + "] [", good.replace('"', "'"), "", "null", "5", f"[{good}]", '{"Records":NaN}',
           json.dumps(good), "\ufeff" + good, f"{good},1", f'{good},"x"] [']
    rows = [(i, T0, text) for i, text in enumerate(sound + bad)]
    parsed = ingest.parse_events(spark.createDataFrame(rows, "event_id long, received_at timestamp, payload string"))
    assert {r.event_id for r in parsed.filter("records IS NOT NULL").collect()} == set(range(len(sound)))
    assert {(r.event_id, r.record_no) for r in ingest.event_records(parsed).collect()} == {(0, 0), (1, 0), (2, 1)}


def test_text_scan_matches_the_standard_parser(spark, table_dir):
    want = {(u, n): fields for u, o in _versions(table_dir).items() for n, fields in enumerate(brute.records(o["body"]))}
    got = {(r.upload_id, r.record_no): r.fields for r in uploads.csv_text_scan(spark, table_dir).collect()}
    assert got == want


def test_column_profile_matches_plain_python(spark, table_dir):
    want = {}
    for o in _versions(table_dir).values():
        rows = brute.records(o["body"])
        found = brute.convert(o["body"])
        for name in brute.names(rows[0]) if rows else []:
            column = want.setdefault(name, [0, []])
            column[0] += 1
            column[1] += [record[name] and record[name].replace("\r\n", "\n") for record in found]
    number = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?")
    got = {tuple(r) for r in uploads.upload_column_profile(spark, table_dir).collect()}
    assert got == {
        (name, files, len(values), values.count(None), len(set(values) - {None}),
         sum(v is not None and number.fullmatch(v) is not None for v in values), max((len(v) for v in values if v), default=None))
        for name, (files, values) in want.items()}


def test_missed_uploads_are_those_that_no_event_names(spark, table_dir):
    objects = spark.read.parquet(os.path.join(table_dir, "csv_objects.parquet")).collect()
    events = spark.read.parquet(os.path.join(table_dir, "object_events.parquet")).collect()
    named = {version[1] for _, version in brute.named_versions(objects, events)}
    versions = _versions(table_dir)
    want = {(u, o["object_key"], n): record for u, o in versions.items() if u not in named
            for n, record in enumerate(brute.convert(o["body"]), 1)}
    got = {(r.upload_id, r.source_key, r.record_no): json.loads(r.record) for r in uploads.missed_upload_recovery(spark, table_dir).collect()}
    assert got == want
    out = max(glob.glob(job_dir(spark, "missed_upload_recovery").removeprefix("file:") + "/*"), key=os.path.getmtime)
    listed = [json.loads(line) for part in glob.glob(f"{out}/manifest/*.json") for line in open(part)]
    assert {row["upload_id"] for row in listed} == set(versions) - named
    assert len({row["output_key"] for row in listed}) == len(listed)
    for row in listed:
        lines = open(f"{out}/outputs/{row['output_key']}", encoding="utf-8", newline="\n").read().split("\n")[:-1]
        assert [json.loads(line) for line in lines] == brute.convert(versions[row["upload_id"]]["body"])


def test_outputs_are_single_objects_under_their_own_names(spark, table_dir):
    versions = _versions(table_dir)
    root = job_dir(spark, "output_objects").removeprefix("file:")
    first = uploads.output_objects(spark, table_dir).collect()
    latest = {}
    for r in uploads.csv_to_jsonl(spark, table_dir).select("upload_id", "output_key").distinct().collect():
        latest[r.output_key] = max(latest.get(r.output_key, (versions[r.upload_id]["uploaded_at"], 0)), (versions[r.upload_id]["uploaded_at"], r.upload_id))
    assert {(r.object_key, r.upload_id) for r in first if r.lines} == {(k, v[1]) for k, v in latest.items()}
    assert len(first) == len({r.object_key for r in first})
    for r in first:
        data = open(f"{root}/{r.object_key}", "rb").read()
        assert len(data) == r.size and data.count(b"\n") == r.lines
        assert [json.loads(line) for line in data.decode().split("\n")[:-1]] == brute.convert(versions[r.upload_id]["body"])
    assert sorted(first) == sorted(uploads.output_objects(spark, table_dir).collect())
