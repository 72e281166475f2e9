"""Streaming jobs bound to the tables: each run streams a table to completion into a
fresh folder under the shared work folder and returns the final result."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.operators.storage import read_table_if_exists
from lakemill.plans.sensors import LATE_READINGS_SQL, READING_SCORES_SQL
from lakemill.sources.tables import table
from lakemill.session import job_dir
from lakemill.streaming import ingest as stream_ingest
from lakemill.streaming import sensors as stream_sensors
from lakemill.streaming.current_records import current_records, keep_current_records
from lakemill.streaming.sinks import latest_batch
from lakemill.streaming.sources import stream_table

RECORD_COLUMNS = "output_key string, source_key string, record_no bigint, record string"
LATE_COLUMNS = ("reading_id bigint, device_id string, event_time timestamp_ntz, received_at timestamp_ntz, "
                "reading double, delay_minutes double")
ALERT_COLUMNS = ("reading_id bigint, device_id string, event_time timestamp_ntz, received_at timestamp_ntz, "
                 "reading double, z_score double")
BASELINE_COLUMNS = "device_id string, readings bigint, mean_reading double, std_reading double, late bigint"


def _run_dir(spark: SparkSession, name: str) -> str:
    return job_dir(spark, name, uuid.uuid4().hex)


def csv_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run_dir(spark, "csv_ingest_stream")
    query = stream_ingest.convert_arrivals(
        stream_table(spark, data_dir, "object_events"), lambda: table(spark, data_dir, "csv_objects"),
        f"{run}/out", f"{run}/checkpoint",
    )
    query.awaitTermination()
    records = read_table_if_exists(spark, f"{run}/out/records")
    if records is None:
        return spark.createDataFrame([], RECORD_COLUMNS)
    records = records.filter(F.col("record").isNotNull())  # null: an output that became empty
    return records.select("output_key", "source_key", "record_no", "record")


def late_readings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run_dir(spark, "late_readings_stream")
    query = stream_sensors.flag_late_readings(
        stream_table(spark, data_dir, "sensor_readings"), f"{run}/out", f"{run}/checkpoint"
    )
    query.awaitTermination()
    late = read_table_if_exists(spark, f"{run}/out")
    if late is None:
        return spark.createDataFrame([], LATE_COLUMNS)
    return late.select(*stream_sensors.LATE_COLUMNS)


def device_baselines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run_dir(spark, "device_baselines_stream")
    query = stream_sensors.track_device_stats(
        stream_table(spark, data_dir, "sensor_readings"), f"{run}/out", f"{run}/checkpoint"
    )
    query.awaitTermination()
    stats = latest_batch(spark, f"{run}/out")
    if stats is None:
        return spark.createDataFrame([], BASELINE_COLUMNS)
    return stats.select("device_id", "readings", "mean_reading", "std_reading", "late")


def current_upload_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records of every uploaded file as it is now, kept while events come in."""
    run = _run_dir(spark, "current_upload_records")
    query = keep_current_records(
        stream_table(spark, data_dir, "object_events"), lambda: table(spark, data_dir, "csv_objects"), f"{run}/out", f"{run}/checkpoint"
    )
    query.awaitTermination()
    return current_records(spark, f"{run}/out")


def new_reading_alerts(
    spark: SparkSession, data_dir: str, cutoff: str = "2026-09-01 00:00:00", threshold: float = 3.0
) -> DataFrame:
    """Readings from ``cutoff`` on that are far from what their device sent before."""
    run = _run_dir(spark, "new_reading_alerts")
    start = F.lit(cutoff).cast("timestamp_ntz")
    history = table(spark, data_dir, "sensor_readings").filter(F.col("received_at") < start)
    baselines = stream_sensors.stored_baselines(history, f"{run}/baselines")
    new = stream_table(spark, data_dir, "sensor_readings").filter(F.col("received_at") >= start)
    stream_sensors.alert_on_new_readings(new, baselines, f"{run}/out", f"{run}/checkpoint", threshold).awaitTermination()
    alerts = read_table_if_exists(spark, f"{run}/out")
    if alerts is None:
        return spark.createDataFrame([], ALERT_COLUMNS)
    return alerts.select(*stream_sensors.ALERT_COLUMNS)


# --- DuckDB restatements -------------------------------------------------------------

#: The stream's final late rows equal the batch result.
LATE_READINGS_STREAM_SQL = LATE_READINGS_SQL

#: Per non-null device: distinct readings, mean, sample deviation and late count.
DEVICE_BASELINES_STREAM_SQL = f"""
SELECT device_id, CAST(COUNT(*) AS BIGINT) AS readings, AVG(reading) AS mean_reading,
       STDDEV_SAMP(reading) AS std_reading,
       CAST(COUNT(*) FILTER (WHERE delay_minutes > 5) AS BIGINT) AS late
FROM ({READING_SCORES_SQL}) WHERE device_id IS NOT NULL GROUP BY device_id
"""

#: New readings against the mean and deviation of their device's earlier ones.
NEW_READING_ALERTS_SQL = """
WITH r AS (SELECT DISTINCT reading_id, device_id, event_time, received_at, reading FROM sensor_readings
           WHERE device_id IS NOT NULL AND reading IS NOT NULL AND NOT isnan(reading)),
b AS (SELECT device_id, AVG(reading) AS m, STDDEV_SAMP(reading) AS s FROM r
      WHERE received_at < TIMESTAMP '2026-09-01' GROUP BY 1 HAVING COUNT(*) > 1 AND MIN(reading) < MAX(reading))
SELECT reading_id, device_id, event_time, received_at, reading, (reading - m) / s AS z_score
FROM r JOIN b USING (device_id) WHERE received_at >= TIMESTAMP '2026-09-01' AND abs((reading - m) / s) > 3
"""
