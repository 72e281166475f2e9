"""Sales jobs against their DuckDB restatements, plus hand-sized cases."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakemill.operators import baskets, sales
from lakemill.operators.synth import generate_customers
from lakemill.plans import sales as plans
from tests.oracle import assert_same, duck

ORACLE_JOBS = [
    ("sales_load", plans.sales_load, plans.SALES_LOAD_SQL),
    ("sales_rejected_lines", plans.sales_rejected_lines, plans.SALES_REJECTED_LINES_SQL),
    ("monthly_trend", plans.monthly_trend, plans.MONTHLY_TREND_SQL),
    ("top_products_per_category", plans.top_products_per_category, plans.TOP_PRODUCTS_PER_CATEGORY_SQL),
    ("region_category_monthly_revenue", plans.region_category_monthly_revenue,
     plans.REGION_CATEGORY_MONTHLY_REVENUE_SQL),
    ("reconcile_targets", plans.reconcile_targets, plans.RECONCILE_TARGETS_SQL),
    ("reconcile_gaps", plans.reconcile_gaps, plans.RECONCILE_GAPS_SQL),
    ("sales_constraint_check", plans.sales_constraint_check, plans.SALES_CONSTRAINT_CHECK_SQL),
    ("products_bought_together", plans.products_bought_together, plans.PRODUCTS_BOUGHT_TOGETHER_SQL),
    ("customer_retention", plans.customer_retention, plans.CUSTOMER_RETENTION_SQL),
    ("sales_precision_check", plans.sales_precision_check, plans.SALES_PRECISION_CHECK_SQL),
]


@pytest.mark.parametrize("name,job,sql", ORACLE_JOBS, ids=[j[0] for j in ORACLE_JOBS])
def test_matches_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


def test_incremental_load_equals_full_load(spark, sf001):
    full = plans.sales_load(spark, sf001)
    inc = plans.sales_incremental_load(spark, sf001)
    assert inc.count() == full.count() == inc.select("sale_id").distinct().count()
    assert inc.exceptAll(full).count() == 0 and full.exceptAll(inc).count() == 0


def test_odd_tables(spark, data_root):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    con = duck(odd)
    assert_same(plans.reconcile_targets(spark, odd), con, plans.RECONCILE_TARGETS_SQL)
    assert_same(plans.monthly_trend(spark, odd), con, plans.MONTHLY_TREND_SQL)
    assert_same(plans.sales_constraint_check(spark, odd), con, plans.SALES_CONSTRAINT_CHECK_SQL)
    assert_same(plans.sales_rejected_lines(spark, odd), con, plans.SALES_REJECTED_LINES_SQL)


def _lines(spark, rows):
    return spark.createDataFrame(rows, "category string, product_name string, sale_date date, revenue decimal(12,2)")


def test_trend_counts_rows_not_months(spark):
    df = _lines(spark, [
        ("A", "x", dt.date(2024, 1, 5), Decimal("1.00")),
        ("A", "x", dt.date(2024, 2, 5), Decimal("1.01")),
        ("A", "x", dt.date(2024, 5, 5), Decimal("4.00")),
    ])
    got = sales.monthly_trend(df).orderBy("month").collect()
    assert [r.prev_month for r in got] == [None, Decimal("1.00"), Decimal("1.01")]
    assert [r.moving_avg_3m for r in got] == [Decimal("1.00"), Decimal("1.01"), Decimal("2.00")]


def test_top_n_ties_go_to_name(spark):
    df = _lines(spark, [("A", n, dt.date(2024, 1, 1), Decimal("5.00")) for n in ("d", "b", "c", "a")])
    got = sales.top_n_per_group(df).orderBy("rnk").collect()
    assert [r.product_name for r in got] == ["a", "b", "c"]


def test_reconcile_keeps_both_sides(spark):
    s = spark.createDataFrame(
        [("N", "A", dt.date(2024, 1, 3), Decimal("1.00")), ("N", "A", dt.date(2024, 1, 9), Decimal("2.00")),
         ("N", "B", dt.date(2024, 1, 3), Decimal("3.00"))],
        "region string, category string, sale_date date, revenue decimal(12,2)")
    t = spark.createDataFrame(
        [("N", "A", dt.date(2024, 1, 1), Decimal("9.00")), ("N", "C", dt.date(2024, 1, 1), Decimal("4.00"))],
        sales.TARGETS_SCHEMA)
    got = {(r.category): (r.actual_revenue, r.target_revenue) for r in sales.reconcile_targets(s, t).collect()}
    assert got == {"A": (Decimal("3.00"), Decimal("9.00")), "B": (Decimal("3.00"), None), "C": (None, Decimal("4.00"))}


def test_revenue_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, Decimal("0.05"), Decimal("0.5000"))], "q int, p decimal(10,2), d decimal(5,4)")
    assert df.select(sales.line_revenue(F.col("q"), F.col("p"), F.col("d"))).first()[0] == Decimal("0.03")


def test_derived_targets_are_stable_and_bounded(spark, sf001):
    one = plans.derive_monthly_targets(spark, sf001)
    two = plans.derive_monthly_targets(spark.newSession(), sf001).repartition(3)
    assert one.exceptAll(two).count() == 0
    cells = plans.region_category_monthly_revenue(spark, sf001)
    joined = one.join(cells, (one.region == cells.region) & (one.category == cells.category)
                      & (one.target_month == cells.month))
    ratios = joined.select((F.col("target_revenue") / F.col("revenue")).cast("double").alias("r"))
    lo, hi = ratios.agg(F.min("r"), F.max("r")).first()
    assert 0.85 - 1e-3 <= lo and hi <= 1.25 + 1e-3
    n = cells.count()
    kept = joined.count() / n
    assert abs(kept - 0.92) <= 4 * (0.92 * 0.08 / n) ** 0.5


def test_seed_order_lines_shares(spark, sf001):
    df = plans.seed_order_lines(spark, sf001)
    rows = df.count()
    assert rows == 5000 and df.select("sale_id").distinct().count() == 5000
    zero = df.filter(F.col("discount_pct") == 0).count() / rows
    assert abs(zero - 0.65) <= 4 * (0.65 * 0.35 / rows) ** 0.5 + 0.001
    lo, hi = df.agg(F.min("sale_date"), F.max("sale_date")).first()
    assert lo >= dt.date(2024, 1, 1) and hi <= dt.date(2025, 12, 31)
    assert df.filter("order_id != 10000 + (sale_id - 1) div 3").count() == 0


def test_reloading_a_batch_changes_nothing(spark, sf001, scratch):
    from lakemill.operators.storage import upsert_by_key
    from lakemill.sources.tables import table

    dims = [table(spark, sf001, t) for t in ("shoppers", "products", "sales_reps")]
    lines = table(spark, sf001, "order_lines")
    path, staging = os.path.join(scratch, "t"), os.path.join(scratch, "s")
    early = sales.sales_lines(lines.filter(F.col("sale_date") < F.lit("2024-07-01").cast("date")), *dims)
    month = F.trunc("sale_date", "month")
    upsert_by_key(early, path, "sale_id", "sale_month", month, staging)
    first = sorted(map(repr, spark.read.parquet(path).collect()))
    upsert_by_key(early, path, "sale_id", "sale_month", month, staging)
    assert sorted(map(repr, spark.read.parquet(path).collect())) == first
    # A changed line replaces its old row, even when it moves to another month.
    moved = early.limit(1).withColumn("sale_date", F.lit("2025-06-15").cast("date"))
    upsert_by_key(moved, path, "sale_id", "sale_month", month, staging)
    after = spark.read.parquet(path)
    sid = moved.first().sale_id
    assert after.count() == len(first)
    assert [str(r.sale_date) for r in after.filter(F.col("sale_id") == sid).collect()] == ["2025-06-15"]


def test_sales_load_writes_its_quarantine(spark, sf001):
    from lakemill.session import job_dir

    table = plans.sales_load(spark, sf001)
    rejected = spark.read.parquet(job_dir(spark, "sales", "rejected"))
    assert rejected.count() == plans.sales_rejected_lines(spark, sf001).count() > 0
    assert table.join(rejected, "sale_id").count() == 0
    assert rejected.filter(F.size("reasons") == 0).count() == 0


def test_generated_customers_repeat_no_name_early(spark):
    def values(name, *rows):
        return spark.createDataFrame([(r,) for r in rows], f"{name} string")

    places = spark.createDataFrame([("Rome", "LZ"), ("Turin", "PM")], "customer_city string, customer_state string")
    got = generate_customers(spark, 12, values("first_name", "A", "B", "C"), values("last_name", "X", "Y"),
                             places, values("customer_segment", "Home", "Work")).collect()
    assert sorted(r.customer_id for r in got) == list(range(1, 13))
    assert len({r.customer_name for r in got if r.customer_id <= 6}) == 6
    assert {(r.customer_city, r.customer_state) for r in got} <= {("Rome", "LZ"), ("Turin", "PM")}


def test_oversized_revenue_is_set_aside(spark):
    day = dt.date(2024, 1, 1)
    lines = spark.createDataFrame(
        [(1, 1, day, 1, 1, 1, 2, None), (2, 1, day, 1, 1, 1, 2_000_000_000, Decimal("0.5000"))],
        "sale_id long, order_id long, sale_date date, customer_id long, product_id int, sales_rep_id int, "
        "quantity int, discount_pct decimal(5,4)")
    shoppers = spark.createDataFrame([(1, "n", "c", "s", "g")], "customer_id long, customer_name string, "
                                     "customer_city string, customer_state string, customer_segment string")
    products = spark.createDataFrame([(1, "p", "c", "s", Decimal("50.00"))], "product_id int, product_name string, "
                                     "category string, subcategory string, unit_price decimal(10,2)")
    reps = spark.createDataFrame([(1, "r", "x")], "sales_rep_id int, sales_rep_name string, region string")
    flagged = sales.flag_sale_lines(lines, shoppers, products, reps)
    assert [(r.sale_id, r.revenue) for r in sales.typed_sales(flagged).collect()] == [(1, Decimal("100.00"))]
    assert [(r.sale_id, r.reasons) for r in sales.rejected_lines(flagged).collect()] == [(2, ["revenue too large"])]
    targets = spark.createDataFrame([], "target_revenue decimal(12,2)")
    got = {r.column_name: (r.amounts, r.largest, r.too_large) for r in sales.precision_check(flagged, targets).collect()}
    assert got["revenue"] == (2, Decimal("50000000000.0000"), 1) and got["target_revenue"] == (0, None, 0)


def test_targets_too_large_for_the_schema_are_set_aside(spark):
    rows = [("North", "Toys", dt.date(2025, m, 1), Decimal("9999999999.00")) for m in range(1, 13) for _ in range(5)]
    rows += [("North", "Books", dt.date(2025, m, 1), Decimal("10.00")) for m in range(1, 13)]
    drawn = sales.drawn_targets(spark.createDataFrame(rows, "region string, category string, sale_date date, revenue decimal(12,2)"), drop=0.0)
    assert {r.category for r in sales.derive_targets(drawn).collect()} == {"Books"}
    left = sales.oversized_targets(drawn).collect()
    assert len(left) == 12 and {r.reason for r in left} == {"target_revenue too large"}


@pytest.mark.parametrize("chunk", [baskets.CHUNK, 3])
def test_pairs_of_a_huge_order(spark, monkeypatch, chunk):
    monkeypatch.setattr(baskets, "CHUNK", chunk)
    orders = {1: range(1, 41), 2: [1, 2], 3: [2, 1], 4: [7], 5: []}
    rows = [(order, product) for order, products in orders.items() for product in products] + [(2, 1), (3, None)]
    got = {(r.product_a, r.product_b): r for r in baskets.bought_together(
        spark.createDataFrame(rows, "order_id long, product_id int")).collect()}
    assert len(got) == 40 * 39 // 2
    assert tuple(got[1, 2])[2:5] == (3, 3, 3) and abs(got[1, 2].lift - 3 * 4 / 9) < 1e-12
    assert tuple(got[3, 7])[2:5] == (1, 1, 2)
