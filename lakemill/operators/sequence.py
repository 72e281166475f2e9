"""Row numbers within groups that stay balanced when one group holds most rows.

``row_number()`` over ``Window.partitionBy(group)`` sends each group to a single
task; with one device or one class holding a third of the data that task is the
whole job.  Here the rows are range-partitioned on (group, order), so a hot group is
spread over many partitions, and each row's number is its position in that global
order minus the position of its group's first row.  Only two small tables are
built on the side: one row per partition (broadcast; its size is the partition
count) and one row per group (broadcast after a size check).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemill.operators.joins import broadcast_if_small
from lakemill.session import shared_dir

_LOW_BITS = (1 << 33) - 1  # monotonically_increasing_id keeps the row index in 33 bits


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def positions_within_groups(
    df: DataFrame,
    groups: list[str],
    order: list[Column | str],
    name: str = "pos",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group in ``order``.

    ``order`` must be a total order within each group (end it with a unique key);
    null group keys form a group of their own.
    """
    spark = df.sparkSession
    shared_dir(spark)  # checkpoint() needs the shared folder
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = [F.col(g).asc_nulls_first() for g in groups] + [_as_col(c) for c in order]

    # One materialised, range-partitioned and sorted copy: both branches below must
    # see the very same partition contents, so the positions agree.
    ranged = df.repartitionByRange(n, *sort_keys).sortWithinPartitions(*sort_keys).checkpoint(eager=True)
    ranged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    ranged = ranged.withColumn("_pid", F.shiftright("_mid", 33)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))
    )

    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    ranked = ranged.join(F.broadcast(offsets), "_pid").withColumn("_global", F.col("_offset") + F.col("_local"))

    if groups:
        keyed = [F.col(g).alias(f"_key{i}") for i, g in enumerate(groups)]
        # One row per group, read from the materialised rows: broadcast when the count
        # allows, else a shuffle join (where AQE can split a hot group).
        starts = broadcast_if_small(ranked.groupBy(*keyed).agg(F.min("_global").alias("_start")))
        cond = F.lit(True)
        for i, g in enumerate(groups):
            cond = cond & F.col(g).eqNullSafe(F.col(f"_key{i}"))
        ranked = ranked.join(starts, cond).withColumn(name, F.col("_global") - F.col("_start") + 1)
        ranked = ranked.drop("_start", *[f"_key{i}" for i in range(len(groups))])
    else:
        ranked = ranked.withColumn(name, F.col("_global") + 1)
    return ranked.drop("_mid", "_pid", "_local", "_offset", "_global")


def group_medians(df: DataFrame, group: str, value: str, tie: str, name: str = "median") -> DataFrame:
    """The exact median of ``value`` per ``group``: the mean of the two middle rows for an even count.

    The rows are numbered in order and only the middle ones kept, so no task holds a
    group's values.  ``tie`` orders equal values, so that a value that most rows share is spread
    over many tasks; where it is equal, too, any order will do.  Null values are left out.
    """
    placed = positions_within_groups(df.filter(F.col(value).isNotNull()).select(group, value, tie), [group], [value, tie], "_at")
    sizes = broadcast_if_small(placed.groupBy(F.col(group).alias("_group")).agg(F.max("_at").alias("_n")))
    middle = F.col("_at").isin(F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1)
    rows = placed.join(sizes, F.col(group).eqNullSafe(F.col("_group"))).filter(middle)
    return rows.groupBy(group).agg(F.avg(value).alias(name))


def running_totals(df: DataFrame, group: str, order: str, values: list[str]) -> DataFrame:
    """Replace each of ``values`` by its sum over the group's rows up to this one in ``order``.

    ``order`` must be unique within a group, and groups few.  A group is summed part by part;
    what comes before each part is a table of one row per part.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, group, order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy(group, "_part").agg(*[F.sum(v).alias(v) for v in values])
    offsets = parts.select(group, "_part", *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"_{v}") for v in values])
    here = Window.partitionBy(group, "_part").orderBy(order)
    summed = ranged.join(broadcast_if_small(offsets), [group, "_part"])
    return summed.select(group, order, *[(F.sum(v).over(here) + F.col(f"_{v}")).alias(v) for v in values])
