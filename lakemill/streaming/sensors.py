"""Sensor readings as a stream: late readings and per-device statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakemill.operators.anomalies import arrival_delay, deviation, device_stats, distinct_readings
from lakemill.operators.joins import broadcast_if_small
from lakemill.operators.storage import read_table_if_exists
from lakemill.streaming.sinks import append_unseen, run_batches, write_batch_partition

LATE_COLUMNS = ["reading_id", "device_id", "event_time", "received_at", "reading", "delay_minutes"]
ALERT_COLUMNS = ["reading_id", "device_id", "event_time", "received_at", "reading", "z_score"]


def _with_delay(readings: DataFrame) -> DataFrame:
    return readings.withColumn("reading", F.nanvl(F.col("reading"), F.lit(None).cast("double"))).withColumn(
        "delay_minutes", arrival_delay()
    )


def flag_late_readings(
    readings: DataFrame, out: str, checkpoint: str, minutes: float = 5.0, available_now: bool = True
) -> StreamingQuery:
    """Append the late readings of each micro-batch to the table at ``out``.

    Each reading is judged on its own two clocks; there is no watermark, so no row is
    dropped for arriving late.  A reading delivered again in a later micro-batch is left out.
    """
    late = _with_delay(readings).filter(F.col("delay_minutes") > F.lit(minutes)).select(*LATE_COLUMNS)
    return run_batches(late, lambda batch, batch_id: append_unseen(batch, out, batch_id, "reading_id"), checkpoint, available_now)


def stored_baselines(history: DataFrame, path: str) -> DataFrame:
    """Mean and deviation of every device that has a spread, fitted to ``history`` and written to
    ``path``; if they are there already, these are kept and ``history`` is not read."""
    kept = read_table_if_exists(history.sparkSession, path)
    if kept is None:
        fitted = device_stats(distinct_readings(history)).filter("std_reading > 0")
        fitted.select("device_id", "mean_reading", "std_reading").write.mode("overwrite").parquet(path)
        kept = history.sparkSession.read.parquet(path)
    return kept


def alert_on_new_readings(
    readings: DataFrame, baselines: DataFrame, out: str, checkpoint: str, threshold: float = 3.0, available_now: bool = True
) -> StreamingQuery:
    """Append each new reading that is far from its device's baseline to the table at ``out``.

    The baselines are fixed, so a spike cannot widen the measure it is held against.  Readings
    without a value or a baseline give no alert; one delivered again gives no second alert.
    """
    value = F.nanvl(F.col("reading"), F.lit(None).cast("double"))
    scored = readings.join(broadcast_if_small(baselines), "device_id").withColumn(
        "z_score", (value - F.col("mean_reading")) / F.col("std_reading"))
    alerts = scored.filter(F.abs("z_score") > F.lit(threshold)).select(*ALERT_COLUMNS)
    return run_batches(alerts, lambda batch, batch_id: append_unseen(batch, out, batch_id, "reading_id"), checkpoint, available_now)


def track_device_stats(
    readings: DataFrame, out: str, checkpoint: str, minutes: float = 5.0, available_now: bool = True
) -> StreamingQuery:
    """Keep per-device reading count, mean, sample standard deviation and late count.

    Redelivered readings are dropped by streaming de-duplication on reading_id
    (its state keeps every id seen, so a copy arriving much later still counts
    once); the statistics are a streaming aggregation whose state lives in the
    checkpoint.  Each micro-batch writes the complete table to its own folder.
    """
    rows = _with_delay(readings).dropDuplicates(["reading_id"]).filter(F.col("device_id").isNotNull())
    stats = rows.groupBy("device_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("readings"),
        F.avg("reading").alias("mean_reading"),
        deviation("reading").alias("std_reading"),
        F.count_if(F.coalesce(F.col("delay_minutes") > F.lit(minutes), F.lit(False))).cast("bigint").alias("late"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, out, batch_id)

    writer = stats.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
