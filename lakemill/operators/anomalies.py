"""Sensor readings: arrival delay, per-device z-scores, late readings and their reports.

A reading is scored against its own device's whole history (spikes, late rows and
the reading itself included).  Device statistics come from an aggregate, not a
window, so a device that sends a third of all rows is combined map-side instead of
being sorted in one task; the per-device table is then joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemill.functions.draws import bernoulli, uniform, uniform_int
from lakemill.operators.joins import broadcast_if_small
from lakemill.operators.sequence import group_medians, positions_within_groups
from lakemill.session import shared_dir
from lakemill.sources.tables import copies_once

SCORED_COLUMNS = ["reading_id", "device_id", "event_time", "received_at", "reading", "delay_minutes", "z_score"]
MICROS_PER_MINUTE = 60_000_000.0


def distinct_readings(df: DataFrame, id_col: str = "reading_id", value: str = "reading") -> DataFrame:
    """One row per reading id (rows with one id are identical copies); NaN readings become null."""
    return copies_once(df).withColumn(value, F.nanvl(F.col(value), F.lit(None).cast("double")))


def arrival_delay(event_time: str = "event_time", received_at: str = "received_at") -> Column:
    """received_at - event_time in fractional minutes, exact to the microsecond."""
    micros = F.expr(f"timestampdiff(MICROSECOND, {event_time}, {received_at})")
    return micros.cast("double") / F.lit(MICROS_PER_MINUTE)


def deviation(value: str) -> Column:
    """The sample standard deviation (n - 1), exactly 0 for equal values.

    Merging partial results leaves a rounding error, so equal values could otherwise get a
    tiny deviation, and huge z-scores with it.
    """
    equal = (F.min(value) == F.max(value)) & (F.count(value) > 1)
    return F.when(equal, F.lit(0.0)).otherwise(F.stddev_samp(value))


def _stats(df: DataFrame, key: str, value: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(value).alias("mean_reading"),
        deviation(value).alias("std_reading"),
    )


def device_stats(df: DataFrame, key: str = "device_id", value: str = "reading") -> DataFrame:
    """Rows, mean and sample standard deviation (n - 1) per non-null device."""
    return _stats(df.filter(F.col(key).isNotNull()), key, value)


def score_readings(df: DataFrame, key: str = "device_id", value: str = "reading") -> DataFrame:
    """Distinct readings with ``delay_minutes`` and ``z_score`` against their device.

    z is null when the reading is missing, the device is null, or the device has
    fewer than two readings or no spread.
    """
    readings = distinct_readings(df, value=value)
    # The statistics side must not be filtered: both sides then share one
    # de-duplication shuffle.  A null-safe join keeps Catalyst from inferring a
    # not-null filter from the join key; rows of a null device get no z below.
    stats = _stats(readings, key, value).select(
        F.col(key).alias("_device"), "mean_reading", "std_reading"
    )
    # One row per device: broadcast, the readings need no second shuffle by device.
    stats = broadcast_if_small(stats, counted=df.select(key).distinct())
    scored = readings.join(stats, readings[key].eqNullSafe(stats["_device"]), "left")
    z = F.when(
        F.col(key).isNotNull() & (F.col("std_reading") > 0),
        (F.col(value) - F.col("mean_reading")) / F.col("std_reading"),
    )
    return scored.select(
        "reading_id", key, "event_time", "received_at", value,
        arrival_delay().alias("delay_minutes"), z.alias("z_score"),
    )


def outliers(scored: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Readings with abs(z) strictly above ``threshold``; a null z is never an outlier."""
    return scored.filter(F.abs("z_score") > F.lit(threshold))


def normal(scored: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Readings with abs(z) within ``threshold``; a null z is neither normal nor outlier."""
    return scored.filter(F.abs("z_score") <= F.lit(threshold))


def late(scored: DataFrame, minutes: float = 5.0) -> DataFrame:
    """Readings delayed by strictly more than ``minutes``; judged on the row's own clocks."""
    return scored.filter(F.col("delay_minutes") > F.lit(minutes))


def is_late(minutes: float = 5.0) -> Column:
    return F.coalesce(F.col("delay_minutes") > F.lit(minutes), F.lit(False))


def is_outlier(threshold: float = 3.0) -> Column:
    return F.coalesce(F.abs("z_score") > F.lit(threshold), F.lit(False))


def anomaly_summary(scored: DataFrame, z: float = 3.0, minutes: float = 5.0) -> DataFrame:
    """Readings, outliers, late readings and readings that are both."""
    return scored.agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(is_outlier(z)).alias("outliers"),
        F.count_if(is_late(minutes)).alias("late"),
        F.count_if(is_outlier(z) & is_late(minutes)).alias("both"),
    ).select(*[F.col(c).cast("bigint") for c in ("readings", "outliers", "late", "both")])


def device_baselines(scored: DataFrame, key: str = "device_id") -> DataFrame:
    return device_stats(scored, key).select(
        key, F.col("readings").cast("bigint"), "mean_reading", "std_reading"
    )


def device_report(scored: DataFrame, key: str = "device_id", z: float = 3.0, minutes: float = 5.0) -> DataFrame:
    """Per device, in key order: mean, standard deviation, outlier and late counts."""
    per_device = scored.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.avg("reading").alias("mean_reading"),
        deviation("reading").alias("std_reading"),
        F.count_if(is_outlier(z)).cast("bigint").alias("outliers"),
        F.count_if(is_late(minutes)).cast("bigint").alias("late"),
    )
    return per_device.orderBy(key)


def hourly_series(scored: DataFrame, z: float = 3.0, minutes: float = 5.0) -> DataFrame:
    """Per device and clock hour of event time: counts, the spread of the values, outliers and late rows."""
    into_hour = F.make_dt_interval(mins=F.minute("event_time"), secs=F.expr("extract(SECOND FROM event_time)"))
    rows = scored.filter(F.col("device_id").isNotNull())
    return rows.groupBy("device_id", (F.col("event_time") - into_hour).alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("reading").alias("mean_reading"),
        F.min("reading").alias("min_reading"),
        F.max("reading").alias("max_reading"),
        F.count_if(is_outlier(z)).alias("outliers"),
        F.count_if(is_late(minutes)).alias("late"),
    )


def reporting_gaps(times: DataFrame, days: DataFrame) -> DataFrame:
    """The time from each distinct event time of a device (``silent_from``) to the next (``silent_until``).

    ``times`` has the ``day`` of each event time, and ``days`` the ``first`` and ``last`` event time of each
    device's day.  Neighbours meet in one shuffle by device and day, so a device with most of the rows is still
    spread over many tasks.  Copies are neighbours without a gap.  Only the gaps between a device's days are
    found per device.
    """
    in_day = Window.partitionBy("device_id", "day").orderBy("silent_from")
    within = times.select("device_id", "day", F.col("event_time").alias("silent_from")).withColumn(
        "silent_until", F.lead("silent_from").over(in_day))
    next_day = F.lead("first").over(Window.partitionBy("device_id").orderBy("day"))
    between = days.select("device_id", "day", F.col("last").alias("silent_from"), next_day.alias("silent_until"))
    return within.filter(F.col("silent_until") > F.col("silent_from")).unionByName(between)


def silences(df: DataFrame, factor: float = 10.0) -> DataFrame:
    """When each device reported nothing for more than ``factor`` times its usual (median) gap.

    Gaps lie between neighbouring distinct event times, so neither copies nor the order of
    arrival matter.  The time from a device's last reading to the latest of all readings is
    judged too, with a null end.  A device needs two event times to have a usual gap.
    """
    shared_dir(df.sparkSession)  # checkpoint() needs the shared folder
    times = df.filter(F.col("event_time").isNotNull()).select("device_id", "event_time", F.to_date("event_time").alias("day"))
    days = times.groupBy("device_id", "day").agg(F.min("event_time").alias("first"), F.max("event_time").alias("last")).checkpoint()
    latest = days.agg(F.max("last")).first()[0]
    known = F.col("device_id").isNotNull()
    gaps = reporting_gaps(times.filter(known), days.filter(known)).withColumn(
        "micros", F.timestamp_diff("MICROSECOND", F.col("silent_from"), F.coalesce("silent_until", F.lit(latest).cast("timestamp_ntz")))
    ).checkpoint(eager=True)
    usual = group_medians(gaps.filter(F.col("silent_until").isNotNull()), "device_id", "micros", "day", "usual")
    return gaps.join(broadcast_if_small(usual), "device_id").filter(F.col("micros") > F.lit(factor) * F.col("usual")).select(
        "device_id", "silent_from", "silent_until",
        (F.col("micros") / F.lit(MICROS_PER_MINUTE)).alias("minutes"), (F.col("usual") / F.lit(MICROS_PER_MINUTE)).alias("usual_minutes"),
    )


def equal_width_bins(df: DataFrame, value: str, lo: float, hi: float, bins: int) -> Column:
    """The bin of ``value`` among ``bins`` equal bins from lo to hi; hi falls in the last.

    The first guess from the division is corrected against the bin's own edges, so a
    value on an edge lands where the edges say.
    """
    width = (hi - lo) / bins
    v = F.col(value)
    guess = F.least(F.greatest(F.floor((v - F.lit(lo)) / F.lit(width)), F.lit(0)), F.lit(bins - 1))
    low_edge = F.lit(lo) + guess * F.lit(width)
    high_edge = F.lit(lo) + (guess + 1) * F.lit(width)
    return (
        F.when((v < low_edge) & (guess > 0), guess - 1)
        .when((v >= high_edge) & (guess < bins - 1), guess + 1)
        .otherwise(guess)
        .cast("int")
    )


def histogram_bounds(values: list[tuple[float | None, float | None]]) -> tuple[float, float] | None:
    """Overall lo and hi from (min, max) pairs; equal bounds are widened by 0.5."""
    los = [v[0] for v in values if v[0] is not None]
    his = [v[1] for v in values if v[1] is not None]
    if not los:
        return None
    lo, hi = min(los), max(his)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    return float(lo), float(hi)


def bin_edges(spark, lo: float, hi: float, bins: int) -> DataFrame:
    """One row per bin with its low and high edge."""
    width = (hi - lo) / bins
    edges = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return edges.select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("low"),
        F.when(F.col("bin") == bins - 1, F.lit(hi)).otherwise(F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("high"),
    )


def histogram(df: DataFrame, value: str, bins: int = 40) -> DataFrame:
    """Counts of ``value`` in ``bins`` equal-width bins between its min and max.

    The two bounds are the only values brought to the driver.  Empty bins are kept;
    no values give no rows.
    """
    bounds = histogram_bounds([tuple(df.agg(F.min(value), F.max(value)).first())])
    if bounds is None:
        return bin_edges(df.sparkSession, 0.0, 1.0, bins).withColumn("n", F.lit(0).cast("bigint")).limit(0)
    lo, hi = bounds
    counts = (
        df.filter(F.col(value).isNotNull())
        .select(equal_width_bins(df, value, lo, hi, bins).alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    edges = bin_edges(df.sparkSession, lo, hi, bins)
    return edges.join(counts, "bin", "left").select(
        "bin", "low", "high", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def distinct_top(df: DataFrame, order: list[Column], k: int, key: str) -> DataFrame:
    """The first ``k`` distinct rows in ``order``, for tables whose rows with equal
    ``key`` are identical copies; ``order`` must end with ``key``.

    Copies sort next to each other, so the first ``k`` distinct rows lie within the
    first ``m`` rows once those hold ``k`` distinct keys.  Each try is a top-m (per
    partition, then merged) and a count over at most ``m`` rows; ``m`` doubles until
    it is enough or covers the table.  No shuffle of the whole table is needed.
    """
    m = 2 * k
    while True:
        head = df.orderBy(*order).limit(m)
        counts = head.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("keys")).first()
        if counts["keys"] >= k or counts["rows"] < m:
            return head.distinct()
        m *= 2


def ranked_top(df: DataFrame, order: list[Column], k: int, columns: list[str]) -> DataFrame:
    """The first ``k`` rows in ``order`` numbered by ``rnk`` (a top-k, not a full sort)."""
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)  # over at most k rows
    return top.select(F.row_number().over(w).cast("int").alias("rnk"), *columns)


def device_series(scored: DataFrame, device: str | None = None, z: float = 3.0) -> DataFrame:
    """Readings of one device (or of every device) in event-time order, outliers marked.

    ``seq`` numbers each device's rows by event_time then reading_id; a device with
    most of the rows is still spread over many tasks (see ``positions_within_groups``).
    """
    rows = scored.filter(F.col("device_id").isNotNull())
    if device is not None:
        rows = rows.filter(F.col("device_id") == F.lit(device))
    rows = rows.select("device_id", "reading_id", "event_time", "reading", "z_score", is_outlier(z).alias("is_outlier"))
    numbered = positions_within_groups(rows, ["device_id"], [F.col("event_time"), F.col("reading_id")], name="seq")
    return numbered.select(
        "device_id", F.col("seq").cast("bigint"), "reading_id", "event_time", "reading", "z_score", "is_outlier"
    )


def inject_faults(
    df: DataFrame, spike: float = 0.01, late_rate: float = 0.02, drift: float = 0.01, seed: int = 42,
    id_col: str = "reading_id",
) -> DataFrame:
    """Add independent, labelled faults to distinct readings.

    Spikes multiply the reading by a factor uniform on [3, 6] (rounded to 2 places);
    late rows arrive 30-240 whole minutes after the original event time; backdated
    rows report an event time 10-90 minutes early.  Draws hash the reading id, so the
    same seed gives the same rows on any partitioning.
    """
    rows = copies_once(df)
    key = F.col(id_col)
    spiked = bernoulli(seed, "spike", spike, key)
    delayed = bernoulli(seed, "late", late_rate, key)
    drifted = bernoulli(seed, "drift", drift, key)
    factor = F.lit(3.0) + F.lit(3.0) * uniform(seed, "spike_factor", key)
    late_minutes = uniform_int(seed, "late_minutes", 30, 240, key)
    drift_minutes = uniform_int(seed, "drift_minutes", 10, 90, key)
    return rows.select(
        id_col,
        "device_id",
        F.when(drifted, F.col("event_time") - F.make_dt_interval(mins=drift_minutes)).otherwise(F.col("event_time"))
        .alias("event_time"),
        F.when(delayed, F.col("event_time") + F.make_dt_interval(mins=late_minutes)).otherwise(F.col("received_at"))
        .alias("received_at"),
        F.when(spiked, F.round(F.col("reading") * factor, 2)).otherwise(F.col("reading")).alias("reading"),
        spiked.alias("is_spike"),
        delayed.alias("is_late"),
        drifted.alias("is_backdated"),
    )


def detection_check(faulted_scored: DataFrame, z: float = 3.0, minutes: float = 5.0) -> DataFrame:
    """Injected faults against detections: one row per fault kind.

    Spikes should be found as outliers; late and backdated rows (and either) as late
    readings.  ``spurious`` counts detections of rows without that fault.
    """
    checks = [
        ("spike", F.col("is_spike"), is_outlier(z)),
        ("late", F.col("is_late"), is_late(minutes)),
        ("backdated", F.col("is_backdated"), is_late(minutes)),
        ("late_or_backdated", F.col("is_late") | F.col("is_backdated"), is_late(minutes)),
    ]
    aggs = []
    for name, truth, found in checks:
        aggs += [
            F.count_if(truth).alias(f"{name}__injected"),
            F.count_if(found).alias(f"{name}__detected"),
            F.count_if(truth & found).alias(f"{name}__found"),
            F.count_if(truth & ~found).alias(f"{name}__missed"),
            F.count_if(~truth & found).alias(f"{name}__spurious"),
        ]
    counts = faulted_scored.agg(*aggs)
    stack = ", ".join(
        f"'{name}', `{name}__injected`, `{name}__detected`, `{name}__found`, `{name}__missed`, `{name}__spurious`"
        for name, _, _ in checks
    )
    return counts.selectExpr(
        f"stack({len(checks)}, {stack}) as (fault, injected, detected, found, missed, spurious)"
    ).select("fault", *[F.col(c).cast("bigint") for c in ("injected", "detected", "found", "missed", "spurious")])
