"""Sensor jobs over sensor_readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.operators import anomalies as an
from lakemill.session import job_dir, shared_dir
from lakemill.sources.sinks import write_csv
from lakemill.sources.tables import table

_LIST_COLS = ["reading_id", "device_id", "event_time", "reading", "z_score"]
_DELAY_COLS = ["reading_id", "device_id", "event_time", "received_at", "delay_minutes"]
_LATE_COLS = ["reading_id", "device_id", "event_time", "received_at", "reading", "delay_minutes"]


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "sensor_readings")


def reading_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.score_readings(readings(spark, data_dir))


def reading_outliers(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    return an.outliers(reading_scores(spark, data_dir), threshold)


def normal_readings(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    return an.normal(reading_scores(spark, data_dir), threshold)


def late_readings(spark: SparkSession, data_dir: str, minutes: float = 5.0) -> DataFrame:
    """Late rows need no device statistics, so they skip the scoring join."""
    rows = an.distinct_readings(readings(spark, data_dir)).withColumn("delay_minutes", an.arrival_delay())
    return an.late(rows, minutes).select(*_LATE_COLS)


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.anomaly_summary(reading_scores(spark, data_dir))


def device_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.device_baselines(an.distinct_readings(readings(spark, data_dir)))


def device_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.device_report(reading_scores(spark, data_dir))


def late_delay_histogram(spark: SparkSession, data_dir: str, bins: int = 40) -> DataFrame:
    return an.histogram(late_readings(spark, data_dir), "delay_minutes", bins)


def worst_outliers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    out = reading_outliers(spark, data_dir)
    return an.ranked_top(out, [F.abs("z_score").desc(), F.col("reading_id").asc()], k, _LIST_COLS)


def highest_outliers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    out = reading_outliers(spark, data_dir)
    return an.ranked_top(out, [F.col("z_score").desc(), F.col("reading_id").asc()], k, _LIST_COLS)


def worst_delays(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    rows = late_readings(spark, data_dir)
    order = [F.col("delay_minutes").desc(), F.col("received_at").asc(), F.col("reading_id").asc()]
    return an.ranked_top(rows, order, k, _DELAY_COLS)


def arrival_preview(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    order = [F.col("received_at").asc_nulls_last(), F.col("reading_id").asc()]
    head = an.distinct_top(readings(spark, data_dir), order, limit, "reading_id")
    rows = head.withColumn("reading", F.nanvl(F.col("reading"), F.lit(None).cast("double")))
    return an.ranked_top(rows, order, limit, ["reading_id", "device_id", "event_time", "received_at", "reading"])


def device_series(spark: SparkSession, data_dir: str, device: str | None = None) -> DataFrame:
    """A device's statistics depend only on its own readings, so one device is
    filtered before scoring and the filter reaches the Parquet scan."""
    rows = readings(spark, data_dir)
    if device is not None:
        rows = rows.filter(F.col("device_id") == F.lit(device))
    return an.device_series(an.score_readings(rows), device)


def device_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's readings summarised by the hour: what to chart once single readings are too many."""
    return an.hourly_series(reading_scores(spark, data_dir))


def device_silences(spark: SparkSession, data_dir: str, factor: float = 10.0) -> DataFrame:
    """When devices stopped reporting for unusually long, each judged by its own rhythm."""
    return an.silences(readings(spark, data_dir), factor)


def inject_reading_faults(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return an.inject_faults(readings(spark, data_dir), seed=seed)


def fault_detection_check(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Inject faults into the readings, score the faulted data, and compare."""
    faulted = an.inject_faults(readings(spark, data_dir), seed=seed)
    flags = faulted.select("reading_id", "is_spike", "is_late", "is_backdated")
    scored = an.score_readings(faulted.drop("is_spike", "is_late", "is_backdated"))
    return an.detection_check(scored.join(flags, "reading_id"))


def sensor_anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole sensor job.

    Scores every reading once (checkpointed to the shared folder, so each report
    reads the same rows and a lost executor does not recompute the scoring), writes
    the outliers as CSV and the summary, per-device, worst-outlier and worst-delay
    reports as Parquet, and returns the exported outliers.
    """
    shared_dir(spark)
    scored = reading_scores(spark, data_dir).checkpoint(eager=True)
    out = job_dir(spark, "sensor_anomaly_report")
    found = an.outliers(scored)
    write_csv(found.select(*an.SCORED_COLUMNS).orderBy("reading_id"), f"{out}/outliers_csv")
    an.anomaly_summary(scored).write.mode("overwrite").parquet(f"{out}/anomaly_summary")
    an.device_report(scored).write.mode("overwrite").parquet(f"{out}/device_report")
    an.ranked_top(found, [F.abs("z_score").desc(), F.col("reading_id").asc()], 10, _LIST_COLS).write.mode(
        "overwrite"
    ).parquet(f"{out}/worst_outliers")
    late_rows = an.late(scored)
    an.ranked_top(
        late_rows, [F.col("delay_minutes").desc(), F.col("received_at").asc(), F.col("reading_id").asc()], 5,
        _DELAY_COLS,
    ).write.mode("overwrite").parquet(f"{out}/worst_delays")
    return found.select(*an.SCORED_COLUMNS)


# --- DuckDB restatements -------------------------------------------------------------

#: Distinct readings scored for delay and per-device z.
READING_SCORES_SQL = """
WITH r AS (
  SELECT DISTINCT reading_id, device_id, event_time, received_at,
         CASE WHEN isnan(reading) THEN NULL ELSE reading END AS reading
  FROM sensor_readings),
s AS (
  SELECT device_id, AVG(reading) AS m, STDDEV_SAMP(reading) AS sd
  FROM r WHERE device_id IS NOT NULL GROUP BY device_id)
SELECT r.reading_id, r.device_id, r.event_time, r.received_at, r.reading,
       date_diff('microsecond', r.event_time, r.received_at) / 60000000.0 AS delay_minutes,
       CASE WHEN s.sd > 0 THEN (r.reading - s.m) / s.sd END AS z_score
FROM r LEFT JOIN s ON r.device_id = s.device_id
"""

READING_OUTLIERS_SQL = f"SELECT * FROM ({READING_SCORES_SQL}) WHERE abs(z_score) > 3"
NORMAL_READINGS_SQL = f"SELECT * FROM ({READING_SCORES_SQL}) WHERE abs(z_score) <= 3"
LATE_READINGS_SQL = f"""
SELECT reading_id, device_id, event_time, received_at, reading, delay_minutes
FROM ({READING_SCORES_SQL}) WHERE delay_minutes > 5
"""

ANOMALY_SUMMARY_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS readings,
       CAST(COUNT(*) FILTER (WHERE abs(z_score) > 3) AS BIGINT) AS outliers,
       CAST(COUNT(*) FILTER (WHERE delay_minutes > 5) AS BIGINT) AS late,
       CAST(COUNT(*) FILTER (WHERE abs(z_score) > 3 AND delay_minutes > 5) AS BIGINT) AS both
FROM ({READING_SCORES_SQL})
"""

DEVICE_BASELINES_SQL = f"""
SELECT device_id, CAST(COUNT(*) AS BIGINT) AS readings, AVG(reading) AS mean_reading,
       STDDEV_SAMP(reading) AS std_reading
FROM ({READING_SCORES_SQL}) WHERE device_id IS NOT NULL GROUP BY device_id
"""

DEVICE_REPORT_SQL = f"""
SELECT device_id, AVG(reading) AS mean_reading, STDDEV_SAMP(reading) AS std_reading,
       CAST(COUNT(*) FILTER (WHERE abs(z_score) > 3) AS BIGINT) AS outliers,
       CAST(COUNT(*) FILTER (WHERE delay_minutes > 5) AS BIGINT) AS late
FROM ({READING_SCORES_SQL}) WHERE device_id IS NOT NULL GROUP BY device_id
"""

LATE_DELAY_HISTOGRAM_SQL = f"""
WITH l AS (SELECT delay_minutes AS d FROM ({READING_SCORES_SQL}) WHERE delay_minutes > 5),
b AS (SELECT MIN(d) AS lo0, MAX(d) AS hi0 FROM l),
bb AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
              CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b WHERE lo0 IS NOT NULL),
edges AS (
  SELECT CAST(i AS INTEGER) AS bin, lo + i * ((hi - lo) / 40) AS low,
         CASE WHEN i = 39 THEN hi ELSE lo + (i + 1) * ((hi - lo) / 40) END AS high
  FROM bb, range(40) t(i))
SELECT bin, low, high,
       CAST((SELECT COUNT(*) FROM l WHERE d >= low AND (d < high OR bin = 39)) AS BIGINT) AS n
FROM edges
"""

WORST_OUTLIERS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY abs(z_score) DESC, reading_id) AS INTEGER) AS rnk,
       reading_id, device_id, event_time, reading, z_score
FROM ({READING_OUTLIERS_SQL}) ORDER BY abs(z_score) DESC, reading_id LIMIT 10
"""

HIGHEST_OUTLIERS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY z_score DESC, reading_id) AS INTEGER) AS rnk,
       reading_id, device_id, event_time, reading, z_score
FROM ({READING_OUTLIERS_SQL}) ORDER BY z_score DESC, reading_id LIMIT 5
"""

WORST_DELAYS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY delay_minutes DESC, received_at, reading_id) AS INTEGER) AS rnk,
       reading_id, device_id, event_time, received_at, delay_minutes
FROM ({LATE_READINGS_SQL}) ORDER BY delay_minutes DESC, received_at, reading_id LIMIT 5
"""

ARRIVAL_PREVIEW_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY received_at NULLS LAST, reading_id) AS INTEGER) AS rnk,
       reading_id, device_id, event_time, received_at, reading
FROM ({READING_SCORES_SQL}) ORDER BY received_at NULLS LAST, reading_id LIMIT 10
"""

DEVICE_SERIES_SQL = f"""
SELECT device_id, ROW_NUMBER() OVER (PARTITION BY device_id ORDER BY event_time, reading_id) AS seq,
       reading_id, event_time, reading, z_score, COALESCE(abs(z_score) > 3, false) AS is_outlier
FROM ({READING_SCORES_SQL}) WHERE device_id IS NOT NULL
"""

SENSOR_ANOMALY_REPORT_SQL = READING_OUTLIERS_SQL

DEVICE_HOURLY_SERIES_SQL = f"""
SELECT device_id, date_trunc('hour', event_time) AS hour, COUNT(*) AS readings, AVG(reading) AS mean_reading,
       MIN(reading) AS min_reading, MAX(reading) AS max_reading,
       COUNT(*) FILTER (WHERE abs(z_score) > 3) AS outliers, COUNT(*) FILTER (WHERE delay_minutes > 5) AS late
FROM ({READING_SCORES_SQL}) WHERE device_id IS NOT NULL GROUP BY ALL
"""

DEVICE_SILENCES_SQL = """
WITH t AS (SELECT DISTINCT device_id, event_time FROM sensor_readings WHERE device_id IS NOT NULL),
g AS (SELECT device_id, event_time AS silent_from,
             LEAD(event_time) OVER (PARTITION BY device_id ORDER BY event_time) AS silent_until FROM t),
m AS (SELECT *, date_diff('microsecond', silent_from,
                          COALESCE(silent_until, (SELECT MAX(event_time) FROM sensor_readings))) AS micros FROM g),
u AS (SELECT device_id, median(micros) AS usual FROM m WHERE silent_until IS NOT NULL GROUP BY device_id)
SELECT device_id, silent_from, silent_until, micros / 60000000.0 AS minutes, usual / 60000000.0 AS usual_minutes
FROM m JOIN u USING (device_id) WHERE micros > 10 * usual
"""
