"""Sensor jobs against their DuckDB restatements, plus hand-sized cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lakemill.operators import anomalies as an
from lakemill.operators.sequence import group_medians
from lakemill.plans import sensors as plans
from tests.oracle import assert_same, duck

ORACLE_JOBS = [
    ("device_silences", plans.device_silences, plans.DEVICE_SILENCES_SQL),
    ("reading_scores", plans.reading_scores, plans.READING_SCORES_SQL),
    ("reading_outliers", plans.reading_outliers, plans.READING_OUTLIERS_SQL),
    ("normal_readings", plans.normal_readings, plans.NORMAL_READINGS_SQL),
    ("late_readings", plans.late_readings, plans.LATE_READINGS_SQL),
    ("anomaly_summary", plans.anomaly_summary, plans.ANOMALY_SUMMARY_SQL),
    ("device_baselines", plans.device_baselines, plans.DEVICE_BASELINES_SQL),
    ("device_report", plans.device_report, plans.DEVICE_REPORT_SQL),
    ("device_hourly_series", plans.device_hourly_series, plans.DEVICE_HOURLY_SERIES_SQL),
    ("late_delay_histogram", plans.late_delay_histogram, plans.LATE_DELAY_HISTOGRAM_SQL),
    ("worst_outliers", plans.worst_outliers, plans.WORST_OUTLIERS_SQL),
    ("highest_outliers", plans.highest_outliers, plans.HIGHEST_OUTLIERS_SQL),
    ("worst_delays", plans.worst_delays, plans.WORST_DELAYS_SQL),
    ("arrival_preview", plans.arrival_preview, plans.ARRIVAL_PREVIEW_SQL),
    ("device_series", plans.device_series, plans.DEVICE_SERIES_SQL),
    ("sensor_anomaly_report", plans.sensor_anomaly_report, plans.SENSOR_ANOMALY_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", ORACLE_JOBS, ids=[j[0] for j in ORACLE_JOBS])
def test_matches_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("name,job,sql", ORACLE_JOBS[:10], ids=[j[0] for j in ORACLE_JOBS[:10]])
def test_odd_tables(spark, data_root, name, job, sql):
    odd = os.path.join(data_root, "odd")
    assert_same(job(spark, odd), duck(odd), sql)


SCHEMA = "reading_id long, device_id string, event_time timestamp_ntz, received_at timestamp_ntz, reading double"
T0 = dt.datetime(2026, 7, 1)


def test_z_scores_of_small_and_constant_devices(spark):
    rows = [
        (1, "a", T0, T0, 1.0), (2, "a", T0, T0, 2.0), (3, "a", T0, T0, 3.0),
        (4, "one", T0, T0, 5.0),
        (5, "flat", T0, T0, 7.0), (6, "flat", T0, T0, 7.0),
        (7, None, T0, T0, 1.0), (8, "a", T0, None, float("nan")), (8, "a", T0, None, float("nan")),
    ]
    got = {r.reading_id: r.z_score for r in an.score_readings(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: -1.0, 2: 0.0, 3: 1.0, 4: None, 5: None, 6: None, 7: None, 8: None}


def test_lateness_is_strict_and_fractional(spark):
    rows = [
        (1, "a", T0, T0 + dt.timedelta(seconds=300), 1.0),
        (2, "a", T0, T0 + dt.timedelta(seconds=301), 1.0),
        (3, "a", T0, T0 - dt.timedelta(seconds=600), 1.0),
        (4, "a", T0, None, 1.0),
    ]
    got = an.late(an.score_readings(spark.createDataFrame(rows, SCHEMA))).collect()
    assert [r.reading_id for r in got] == [2]


def test_absolute_and_signed_top(spark):
    df = spark.createDataFrame([(1, -9.0), (2, 4.0)], "reading_id long, z_score double")
    cols = ["reading_id", "z_score"]
    assert an.ranked_top(df, [F.abs("z_score").desc(), F.col("reading_id")], 1, cols).first().z_score == -9.0
    assert an.ranked_top(df, [F.col("z_score").desc(), F.col("reading_id")], 1, cols).first().z_score == 4.0


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "v double")
    assert [r.n for r in an.histogram(df, "v", 2).orderBy("bin").collect()] == [1, 2]
    const = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    rows = an.histogram(const, "v", 2).orderBy("bin").collect()
    assert (rows[0].low, rows[-1].high, sum(r.n for r in rows)) == (2.5, 3.5, 2)
    assert an.histogram(const.limit(0), "v", 2).count() == 0


def test_device_series_numbers_a_hot_device_across_partitions(spark):
    rows = [(i, "hot" if i % 10 else "cold", T0 + dt.timedelta(minutes=(i * 7919) % 1000), T0, float(i))
            for i in range(1, 2001)]
    scored = an.score_readings(spark.createDataFrame(rows, SCHEMA))
    got = an.device_series(scored).collect()
    for dev in ("hot", "cold"):
        mine = sorted((r for r in got if r.device_id == dev), key=lambda r: (r.event_time, r.reading_id))
        assert [r.seq for r in mine] == list(range(1, len(mine) + 1))


def test_injected_faults_are_stable_and_at_rate(spark, sf001):
    one = plans.inject_reading_faults(spark, sf001)
    two = plans.inject_reading_faults(spark, sf001).repartition(5)
    assert sorted(map(repr, one.collect())) == sorted(map(repr, two.collect()))
    n = one.count()
    for flag, rate in (("is_spike", 0.01), ("is_late", 0.02), ("is_backdated", 0.01)):
        seen = one.filter(F.col(flag)).count() / n
        assert abs(seen - rate) <= 4 * (rate * (1 - rate) / n) ** 0.5
    base = plans.readings(spark, sf001).dropDuplicates(["reading_id"]).alias("b")
    j = one.alias("f").join(base, "reading_id")
    late = j.filter("f.is_late").select(F.expr("timestampdiff(MINUTE, b.event_time, f.received_at)").alias("m"))
    lo, hi = late.agg(F.min("m"), F.max("m")).first()
    assert 30 <= lo and hi <= 240


def test_detection_finds_most_injected_delays(spark, sf001):
    rows = {r.fault: r for r in plans.fault_detection_check(spark, sf001).collect()}
    late = rows["late"]
    assert late.found + late.missed == late.injected and late.found == late.injected


def test_distinct_top_skips_copies(spark):
    rows = [(1, "a", T0, T0 + dt.timedelta(seconds=i), 1.0) for i in range(1)] * 7 + [
        (i, "a", T0, T0 + dt.timedelta(seconds=i), 1.0) for i in range(2, 8)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = an.distinct_top(df, [F.col("received_at"), F.col("reading_id")], 3, "reading_id")
    assert sorted(r.reading_id for r in got.collect())[:3] == [1, 2, 3]


def test_one_device_series_equals_its_part_of_all(spark, sf001):
    one = {r.reading_id: r for r in plans.device_series(spark, sf001, "sensor-000001").collect()}
    every = {r.reading_id: r for r in plans.device_series(spark, sf001).filter("device_id = 'sensor-000001'").collect()}
    assert set(one) == set(every) and one
    for k, r in one.items():
        assert (r.seq, r.is_outlier) == (every[k].seq, every[k].is_outlier)
        assert (r.z_score is None and every[k].z_score is None) or abs(r.z_score - every[k].z_score) < 1e-9


def test_anomaly_report_writes_csv_and_reports(spark, sf001):
    import csv as pycsv
    import glob

    from lakemill.session import job_dir

    found = plans.sensor_anomaly_report(spark, sf001)
    out = job_dir(spark, "sensor_anomaly_report").removeprefix("file:")
    rows = []
    for path in sorted(glob.glob(os.path.join(out, "outliers_csv", "part-*.csv"))):
        with open(path, newline="", encoding="utf-8") as f:
            reader = pycsv.reader(f)
            header = next(reader, None)
            if header:
                assert header == an.SCORED_COLUMNS
                rows.extend(reader)
    assert len(rows) == found.count() > 0
    summary = spark.read.parquet(os.path.join(out, "anomaly_summary")).first()
    assert summary.outliers == len(rows)
    assert spark.read.parquet(os.path.join(out, "worst_outliers")).count() == min(10, len(rows))
    assert spark.read.parquet(os.path.join(out, "device_report")).count() > 0


def test_readings_are_not_shuffled_by_device(spark, sf001):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the statistics looked large
    try:
        plan = plans.reading_scores(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_constant_devices_never_get_scores(spark):
    # 0.1 cannot be summed exactly, so merged partial results differ from it by a rounding error.
    ids = spark.range(1_500 * 200).repartition(7)
    value = (F.col("id") % 1_500 / 10 + 0.1).alias("reading")
    device = (F.col("id") % 1_500).cast("string").alias("device_id")
    when = F.lit(T0).cast("timestamp_ntz")
    rows = ids.select(F.col("id").alias("reading_id"), device, when.alias("event_time"), when.alias("received_at"), value)
    assert an.score_readings(rows).filter("z_score IS NOT NULL").count() == 0
    baselines = an.device_baselines(an.distinct_readings(rows))
    assert baselines.filter("std_reading = 0").count() == 1_500


def test_a_device_is_silent_by_its_own_rhythm(spark):
    def at(*minutes):
        return [T0 + dt.timedelta(minutes=m) for m in minutes]

    times = {"fast": at(0, 1, 2, 13, 14, 24), "slow": at(0, 60, 120), "once": at(0), None: at(135)}
    rows = [(i, d, t, t, None) for d, all_ in times.items() for i, t in enumerate([*reversed(all_), all_[0]])]
    got = an.silences(spark.createDataFrame(rows, SCHEMA)).orderBy("silent_from").collect()
    # A gap of exactly ten usual ones is no silence; the last reading of all had no device.
    assert [tuple(r) for r in got] == [("fast", *at(2, 13), 11.0, 1.0), ("fast", *at(24), None, 111.0, 1.0)]


def test_silences_may_last_over_midnight(spark):
    # "odd" has an event time twice and one that is missing; one reading a day is a gap between days each time.
    hours = {"odd": [0, 1, 2, None, 2, 3, 28, 29, 100], "daily": [*range(0, 240, 24), 1000], "none": [None]}
    rows = [(i, d, h if h is None else T0 + dt.timedelta(hours=h), T0, None) for d, all_ in hours.items() for i, h in enumerate(all_)]
    got = an.silences(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    want = [("odd", 3, 28, 1), ("odd", 29, 100, 1), ("odd", 100, None, 1), ("daily", 216, 1000, 24)]
    assert {tuple(r) for r in got} == {
        (d, T0 + dt.timedelta(hours=a), None if b is None else T0 + dt.timedelta(hours=b), ((b or 1000) - a) * 60.0, usual * 60.0)
        for d, a, b, usual in want}


def test_gaps_take_one_shuffle_of_the_readings(spark):
    days = spark.range(9).selectExpr("string(id % 2) AS device_id", "date_add(DATE'2026-08-03', int(id)) AS day")
    days = days.withColumns({"first": F.col("day").cast("timestamp_ntz"), "last": F.col("day").cast("timestamp_ntz")})
    times = days.select("device_id", F.col("first").alias("event_time"), "day")
    plan = an.reporting_gaps(times, days)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2 and "Join" not in plan  # one of the readings, one of the days


def test_medians_of_a_group_over_many_partitions(spark):
    rows = [("hot", 5 if i % 3 else i, i) for i in range(3000)] + [("pair", 1, 0), ("pair", 2, 1), ("none", None, 0)]
    df = spark.createDataFrame(rows, "device string, gap long, at long")
    got = {r.device: r["median"] for r in group_medians(df, "device", "gap", "at").collect()}
    assert got == {"hot": 5.0, "pair": 1.5}
