"""Sales: a denormalised line table, monthly trends, top products and target reconciliation.

Money stays decimal end to end: line revenue is computed exactly and rounded to cents
(halves away from zero) before anything is summed, and sums keep their decimal type.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemill.functions.draws import uniform
from lakemill.operators.joins import broadcast_if_small
from lakemill.sources.tables import copies_once

#: The sales table: one typed row per sale line.
SALES_SCHEMA = T.StructType(
    [
        T.StructField("sale_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("customer_city", T.StringType()),
        T.StructField("customer_state", T.StringType()),
        T.StructField("customer_segment", T.StringType()),
        T.StructField("product_id", T.IntegerType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("sales_rep_id", T.IntegerType()),
        T.StructField("sales_rep_name", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(10, 2)),
        T.StructField("discount_pct", T.DecimalType(5, 4)),
        T.StructField("revenue", T.DecimalType(12, 2)),
    ]
)

#: Target rows: the revenue expected per region, category and month.
TARGETS_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("target_month", T.DateType()),
        T.StructField("target_revenue", T.DecimalType(12, 2)),
    ]
)

#: Targets for a month without sales, appended to the derived ones.
EXTRA_TARGETS = [
    ("West", "Electronics", dt.date(2026, 1, 1), Decimal("900000.00")),
    ("South", "Grocery", dt.date(2026, 1, 1), Decimal("150000.00")),
]

SUM_TYPE = "decimal(22,2)"


#: Digits in all, and decimals, that the sales schema declares for its amounts.
AMOUNTS = {"unit_price": (10, 2), "discount_pct": (5, 4), "revenue": (12, 2)}
TARGET_AMOUNTS = {"target_revenue": (12, 2)}


def exact_revenue(quantity: Column, unit_price: Column, discount: Column) -> Column:
    """quantity x price x (1 - discount), of any size."""
    return quantity.cast("decimal(10,0)") * unit_price * (F.lit(1) - discount)


def line_revenue(quantity: Column, unit_price: Column, discount: Column) -> Column:
    """The exact revenue rounded to cents with halves away from zero."""
    return F.round(exact_revenue(quantity, unit_price, discount), 2).cast("decimal(12,2)")


def too_large(amount: Column, digits: int, decimals: int) -> Column:
    """Whether an amount, rounded to ``decimals``, needs more than ``digits`` digits; false for null."""
    limit = F.lit(Decimal(10 ** (digits - decimals)))
    return F.coalesce(F.abs(F.round(amount, decimals)) >= limit, F.lit(False))


def _amounts() -> dict[str, Column]:
    discount = F.coalesce(F.col("discount_pct"), F.lit(0))
    revenue = exact_revenue(F.col("quantity"), F.col("unit_price"), discount)
    return {"unit_price": F.col("unit_price"), "discount_pct": discount, "revenue": revenue}


def flag_sale_lines(
    order_lines: DataFrame, shoppers: DataFrame, products: DataFrame, sales_reps: DataFrame
) -> DataFrame:
    """Distinct order lines with their dimension columns and the reasons a line is unusable.

    Copies are removed first, by a hash aggregate over whole rows (balanced however
    the lines spread over customers), so that the customer join stays free to split a
    customer holding a large share of the lines (AQE skew join).  The fixed-size
    product and rep dimensions are broadcast after a size check.
    """
    customers = shoppers.select(
        "customer_id",
        "customer_name",
        "customer_city",
        "customer_state",
        "customer_segment",
        F.lit(True).alias("_customer_found"),
    )
    prods = broadcast_if_small(
        products.select(
            "product_id", "product_name", "category", "subcategory", "unit_price",
            F.lit(True).alias("_product_found"),
        )
    )
    reps = broadcast_if_small(
        sales_reps.select("sales_rep_id", "sales_rep_name", "region", F.lit(True).alias("_rep_found"))
    )
    lines = copies_once(order_lines).join(customers, "customer_id", "left")
    lines = lines.join(prods, "product_id", "left").join(reps, "sales_rep_id", "left")
    oversized = {name: too_large(amount, *AMOUNTS[name]) for name, amount in _amounts().items()}
    reasons = F.array_compact(
        F.array(
            F.when(F.col("_customer_found").isNull(), F.lit("unknown customer_id")),
            F.when(F.col("_product_found").isNull(), F.lit("unknown product_id")),
            F.when(F.col("_rep_found").isNull(), F.lit("unknown sales_rep_id")),
            F.when(F.col("quantity").isNull(), F.lit("missing quantity")),
            *[F.when(flag, F.lit(f"{name} too large")) for name, flag in oversized.items()],
        )
    )
    complete = (
        F.col("_customer_found").isNotNull() & F.col("_product_found").isNotNull()
        & F.col("_rep_found").isNotNull() & F.col("quantity").isNotNull()
    )
    usable = complete & ~reduce(or_, oversized.values())
    flags = {"complete": complete, "usable": usable, "reasons": F.when(~usable, reasons)}
    return lines.withColumns(flags).drop(
        "_customer_found", "_product_found", "_rep_found"
    )


def typed_sales(flagged: DataFrame) -> DataFrame:
    """The usable lines of :func:`flag_sale_lines`, cast to :data:`SALES_SCHEMA`."""
    ok = flagged.filter(F.col("usable"))
    discount = F.coalesce(F.col("discount_pct"), F.lit(0)).cast("decimal(5,4)")
    cols = {
        "discount_pct": discount,
        "revenue": line_revenue(F.col("quantity"), F.col("unit_price"), discount),
    }
    return ok.select(
        *[
            cols.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name)
            for f in SALES_SCHEMA.fields
        ]
    )


def rejected_lines(flagged: DataFrame) -> DataFrame:
    """The lines left out of the sales table, with their reasons."""
    return flagged.filter(~F.col("usable")).select(
        "sale_id", "order_id", "sale_date", "customer_id", "product_id", "sales_rep_id",
        "quantity", "discount_pct", "reasons",
    )


def _precision(rows: DataFrame, table_name: str, amounts: dict[str, Column], declared: dict[str, tuple]) -> DataFrame:
    found = rows.agg(*[
        F.struct(
            F.lit(table_name).alias("table_name"), F.lit(name).alias("column_name"),
            F.count(amount).alias("amounts"),
            F.max(F.abs(F.round(amount, declared[name][1]))).cast("decimal(38,4)").alias("largest"),
            F.count_if(too_large(amount, *declared[name])).alias("too_large"),
        ).alias(name)
        for name, amount in amounts.items()
    ])
    return found.select(F.inline(F.array(*amounts)))


def precision_check(flagged: DataFrame, targets: DataFrame) -> DataFrame:
    """Per amount column: its values, the largest, and how many exceed the declared precision.

    Sales amounts are those of the lines of :func:`flag_sale_lines` that lack nothing,
    whatever their size.
    """
    sold = _precision(flagged.filter("complete"), "sales", _amounts(), AMOUNTS)
    aims = {name: F.col(name) for name in TARGET_AMOUNTS}
    return sold.unionByName(_precision(copies_once(targets), "monthly_targets", aims, TARGET_AMOUNTS))


def sales_lines(
    order_lines: DataFrame, shoppers: DataFrame, products: DataFrame, sales_reps: DataFrame
) -> DataFrame:
    """The denormalised sales table: one typed row per usable, distinct sale line."""
    return typed_sales(flag_sale_lines(order_lines, shoppers, products, sales_reps))


def monthly_rollup(
    df: DataFrame, keys: list[str], date: str = "sale_date", value: str = "revenue",
    out: str = "revenue", lines: str | None = None,
) -> DataFrame:
    """Exact sum of ``value`` per ``keys`` and calendar month (``month`` is the first day)."""
    aggs = [F.sum(value).cast(SUM_TYPE).alias(out)]
    if lines:
        aggs.append(F.count(F.lit(1)).alias(lines))
    return df.groupBy(*keys, F.trunc(date, "month").alias("month")).agg(*aggs)


def monthly_trend(
    df: DataFrame, keys: list[str] | None = None, date: str = "sale_date",
    value: str = "revenue", periods: int = 3,
) -> DataFrame:
    """Monthly revenue with the previous row's revenue and a moving average over rows.

    The frame counts rows, not months: after a month without sales, ``prev_month``
    is the last month that had sales.
    """
    keys = keys or ["category"]
    monthly = monthly_rollup(df, keys, date, value)
    w = Window.partitionBy(*keys).orderBy("month")
    return monthly.select(
        *keys,
        "month",
        "revenue",
        F.lag("revenue").over(w).alias("prev_month"),
        F.round(F.avg("revenue").over(w.rowsBetween(-(periods - 1), 0)), 2)
        .cast(SUM_TYPE)
        .alias("moving_avg_3m"),
    )


def customer_retention(df: DataFrame) -> DataFrame:
    """Per first month of purchase and each month from it to the last one with any sale: the
    ``customers`` who began then, how many were ``active``, their ``revenue``, and ``retention``."""
    monthly = df.groupBy("customer_id", F.trunc("sale_date", "month").alias("month")).agg(F.sum("revenue").alias("revenue"))
    first = monthly.groupBy("customer_id").agg(F.min("month").alias("first_month"))
    active = monthly.join(first, "customer_id").groupBy("first_month", "month").agg(
        F.count(F.lit(1)).alias("active"), F.sum("revenue").alias("revenue"))
    # From here on there is one row per pair of months.
    last = F.max("month").over(Window.partitionBy())
    begun = active.withColumn("last", last).filter("first_month = month").select("first_month", F.col("active").alias("customers"), "last")
    months = F.explode(F.sequence("first_month", "last", F.expr("INTERVAL 1 MONTH"))).alias("month")
    cells = begun.select("first_month", "customers", months).join(active, ["first_month", "month"], "left")
    count = F.coalesce("active", F.lit(0))
    return cells.select(
        "first_month", "month", "customers", count.cast("bigint").alias("active"),
        F.coalesce("revenue", F.lit(0)).cast(SUM_TYPE).alias("revenue"), (count / F.col("customers")).alias("retention"))


def top_n_per_group(
    df: DataFrame, group: str = "category", item: str = "product_name",
    value: str = "revenue", n: int = 3,
) -> DataFrame:
    """The ``n`` items with the largest total per group; ties go to the smaller item."""
    totals = df.groupBy(group, item).agg(F.sum(value).cast(SUM_TYPE).alias("total_revenue"))
    w = Window.partitionBy(group).orderBy(F.desc("total_revenue"), F.asc(item))
    ranked = totals.withColumn("rnk", F.row_number().over(w)).filter(F.col("rnk") <= n)
    return ranked.select(group, F.col("rnk").cast("int"), item, "total_revenue")


def reconcile_targets(sales: DataFrame, targets: DataFrame) -> DataFrame:
    """Actual revenue per region, category and month against targets, both sides kept.

    Sales are rolled up to the targets' grain before the join; the full outer join
    keeps cells that have only sales or only a target, with the missing side null.
    """
    actual = monthly_rollup(sales, ["region", "category"], out="actual_revenue")
    goals = targets.select(
        "region", "category", F.col("target_month").alias("month"),
        F.col("target_revenue").cast("decimal(12,2)").alias("target_revenue"),
    ).distinct()
    return actual.join(goals, ["region", "category", "month"], "full").select(
        "region", "category", "month", "actual_revenue", "target_revenue"
    )


def reconcile_gaps(reconciled: DataFrame) -> DataFrame:
    """Counts of reconciliation cells: all, matched, without a target, without sales."""
    return reconciled.agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(F.col("actual_revenue").isNotNull() & F.col("target_revenue").isNotNull()).alias("matched"),
        F.count_if(F.col("target_revenue").isNull()).alias("without_target"),
        F.count_if(F.col("actual_revenue").isNull()).alias("without_sales"),
    ).select(*[F.col(c).cast("bigint") for c in ("cells", "matched", "without_target", "without_sales")])


def drawn_targets(
    sales: DataFrame, keys: list[str] | None = None, low: float = 0.85, high: float = 1.25,
    drop: float = 0.08, seed: int = 42,
) -> DataFrame:
    """Stand-in targets of any size: each monthly cell kept with probability 1 - ``drop`` and
    scaled by a factor uniform on [low, high), drawn from a hash of the cell's key."""
    keys = keys or ["region", "category"]
    cells = monthly_rollup(sales, keys)
    cell_key = F.concat_ws("|", *[F.col(k) for k in keys], F.col("month").cast("string"))
    factor = (F.lit(low) + F.lit(high - low) * uniform(seed, "factor", cell_key)).cast("decimal(10,8)")
    kept = cells.filter(uniform(seed, "keep", cell_key) >= F.lit(drop))
    amount = F.round(F.col("revenue") * factor, 2).alias("target_revenue")
    return kept.select(*keys, F.col("month").alias("target_month"), amount)


def _target_too_large() -> Column:
    return too_large(F.col("target_revenue"), *TARGET_AMOUNTS["target_revenue"])


def derive_targets(drawn: DataFrame) -> DataFrame:
    """The targets of :func:`drawn_targets` that the targets schema can hold."""
    fitting = drawn.filter(~_target_too_large())
    return fitting.withColumn("target_revenue", F.col("target_revenue").cast("decimal(12,2)"))


def oversized_targets(drawn: DataFrame) -> DataFrame:
    """The other targets of :func:`drawn_targets`, with the reason."""
    return drawn.filter(_target_too_large()).withColumn("reason", F.lit("target_revenue too large"))


def append_targets(targets: DataFrame, extra: list[tuple] | None = None) -> DataFrame:
    """Add literal target rows (union all)."""
    rows = EXTRA_TARGETS if extra is None else extra
    more = targets.sparkSession.createDataFrame(rows, TARGETS_SCHEMA)
    return targets.unionByName(more)
