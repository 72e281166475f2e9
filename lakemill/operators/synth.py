"""Seeded stand-in data built from number series: customers and sale lines.

Every random choice is a salted hash of the row id (see ``lakemill.functions.draws``),
so the same seed gives the same rows however the work is partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.functions.draws import bernoulli, uniform, uniform_int
from lakemill.operators.sequence import positions_within_groups


def _indexed(df: DataFrame, col: str, name: str) -> tuple[DataFrame, int]:
    """Distinct values of ``col`` numbered 0..k-1 in ascending order, and k."""
    values = df.select(col).filter(F.col(col).isNotNull()).distinct()
    numbered = positions_within_groups(values, [], [F.col(col)], name="_pos")
    numbered = numbered.select(F.col(col), (F.col("_pos") - 1).alias(name))
    return numbered, values.count()


def generate_sale_lines(
    spark: SparkSession,
    customers: DataFrame,
    products: DataFrame,
    reps: DataFrame,
    n: int = 5000,
    seed: int = 42,
    first_day: str = "2024-01-01",
    days: int = 731,
) -> DataFrame:
    """``n`` sale lines, three per order, with uniform dates, keys and quantities.

    Keys are drawn uniformly from the ids present in each dimension: each line draws
    a position and joins the dimension's numbered ids on it.
    """
    lines = spark.range(1, n + 1).select(F.col("id").alias("sale_id"))
    lines = lines.select(
        "sale_id",
        (F.lit(10000) + F.expr("(sale_id - 1) div 3")).cast("bigint").alias("order_id"),
        F.date_add(F.lit(first_day).cast("date"), uniform_int(seed, "date", 0, days - 1, "sale_id")).alias("sale_date"),
        uniform_int(seed, "quantity", 1, 5, "sale_id").alias("quantity"),
        F.when(bernoulli(seed, "undiscounted", 0.65, "sale_id"), F.lit(0))
        .otherwise(F.round(uniform(seed, "discount", "sale_id") * F.lit(0.30), 4))
        .cast("decimal(5,4)")
        .alias("discount_pct"),
    )
    for col, dim, salt in (
        ("customer_id", customers, "customer"),
        ("product_id", products, "product"),
        ("sales_rep_id", reps, "rep"),
    ):
        numbered, k = _indexed(dim, col, f"_{salt}_pos")
        draw = F.floor(uniform(seed, salt, "sale_id") * F.lit(k)).cast("bigint")
        lines = lines.withColumn(f"_{salt}_pos", draw).join(numbered, f"_{salt}_pos").drop(f"_{salt}_pos")
    return lines.select(
        "sale_id", "order_id", "sale_date",
        F.col("customer_id").cast("bigint"), F.col("product_id").cast("int"),
        F.col("sales_rep_id").cast("int"), F.col("quantity").cast("int"), "discount_pct",
    )


def generate_customers(
    spark: SparkSession,
    n: int,
    first_names: DataFrame,
    last_names: DataFrame,
    places: DataFrame,
    segments: DataFrame,
) -> DataFrame:
    """A customer dimension over ids 1..n, looked up in value lists.

    Names are counted through like the digits of a number, so no full name comes twice
    before every first name has met every last name.  Places and segments are spread
    evenly by a hash of the id.
    """
    firsts, k1 = _indexed(first_names, "first_name", "_f")
    lasts, k2 = _indexed(last_names, "last_name", "_l")
    place_keys = places.select(F.concat_ws("\u0000", "customer_city", "customer_state").alias("_place")).distinct()
    place_idx, k3 = _indexed(place_keys, "_place", "_p")
    segs, k4 = _indexed(segments, "customer_segment", "_s")
    ids = spark.range(1, n + 1).select(F.col("id").alias("customer_id"))
    number = F.col("customer_id") - 1

    def hashed(salt: str, size: int) -> Column:
        return F.pmod(F.xxhash64("customer_id", F.lit(salt)), F.lit(max(size, 1)))

    ids = ids.select(
        "customer_id",
        F.pmod(number, F.lit(max(k1, 1))).alias("_f"),
        F.pmod(F.floor(number / max(k1, 1)), F.lit(max(k2, 1))).alias("_l"),
        hashed("place", k3).alias("_p"),
        hashed("segment", k4).alias("_s"),
    )
    joined = ids.join(firsts, "_f").join(lasts, "_l").join(place_idx, "_p").join(segs, "_s")
    place = F.split(F.col("_place"), "\u0000")
    return joined.select(
        "customer_id",
        F.concat_ws(" ", "first_name", "last_name").alias("customer_name"),
        place.getItem(0).alias("customer_city"),
        place.getItem(1).alias("customer_state"),
        "customer_segment",
    )
