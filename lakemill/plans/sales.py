"""Sales jobs over order_lines, products, sales_reps, shoppers and monthly_targets."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.operators import quality, sales, synth
from lakemill.operators.baskets import bought_together
from lakemill.operators.storage import read_table_if_exists, replace_table, upsert_by_key
from lakemill.session import job_dir
from lakemill.sources.tables import table


def _flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.flag_sale_lines(
        table(spark, data_dir, "order_lines"),
        table(spark, data_dir, "shoppers"),
        table(spark, data_dir, "products"),
        table(spark, data_dir, "sales_reps"),
    )


def sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales lines every sales report is built on (lazy, not written)."""
    return sales.typed_sales(_flagged(spark, data_dir))


def sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the sales table, replacing any earlier load, and quarantine the
    lines left out with their reasons.  Returns the written table."""
    # Both writes read the same joined lines; keep them rather than join twice (a lost
    # block is recomputed from the plan).
    flagged = _flagged(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    out = job_dir(spark, "sales", "table")
    try:
        replace_table(sales.typed_sales(flagged), out)
        replace_table(sales.rejected_lines(flagged), job_dir(spark, "sales", "rejected"))
    finally:
        flagged.unpersist()
    return spark.read.parquet(out)


def sales_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct order lines left out of the sales table, with the reasons."""
    return sales.rejected_lines(_flagged(spark, data_dir))


def sales_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales lines in two batches (lines before 2025, then all lines) into a
    table partitioned by sale month, merging by sale_id.  Returns the final table."""
    lines = table(spark, data_dir, "order_lines")
    dims = [table(spark, data_dir, t) for t in ("shoppers", "products", "sales_reps")]
    path = job_dir(spark, "sales_incremental", "table")
    staging = job_dir(spark, "sales_incremental", "staging")
    replace_table(spark.createDataFrame([], sales.SALES_SCHEMA).withColumn("sale_month", F.lit(None).cast("date")),
                  path, ["sale_month"])
    for batch_lines in (lines.filter(F.col("sale_date") < F.lit("2025-01-01").cast("date")), lines):
        batch = sales.sales_lines(batch_lines, *dims)
        upsert_by_key(batch, path, "sale_id", "sale_month", F.trunc("sale_date", "month"), staging)
    loaded = read_table_if_exists(spark, path)
    if loaded is None:  # no batch had a usable line
        return spark.createDataFrame([], sales.SALES_SCHEMA)
    return loaded.select(*sales.SALES_SCHEMA.fieldNames())


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_trend(sales_table(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_n_per_group(sales_table(spark, data_dir))


def region_category_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_rollup(sales_table(spark, data_dir), ["region", "category"], lines="lines")


def reconcile_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.reconcile_targets(sales_table(spark, data_dir), table(spark, data_dir, "monthly_targets"))


def reconcile_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.reconcile_gaps(reconcile_targets(spark, data_dir))


def derive_monthly_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in targets.  Those beyond the declared precision are written to a quarantine."""
    drawn = sales.drawn_targets(sales_table(spark, data_dir))
    replace_table(sales.oversized_targets(drawn), f"{job_dir(spark, 'derive_monthly_targets')}/rejected")
    return sales.append_targets(sales.derive_targets(drawn))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which products are bought in the same order, and how much more often than by chance."""
    return bought_together(sales_table(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first month buy again in every later month, and for how much."""
    return sales.customer_retention(sales_table(spark, data_dir))


#: Length limits of the sales schema's text columns, in characters.
TEXT_LIMITS = {
    "product_name": 100, "sales_rep_name": 100, "customer_name": 100,
    "category": 50, "subcategory": 50, "customer_city": 50, "customer_state": 50,
    "region": 20, "customer_segment": 20,
}


def sales_precision_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many amounts of the sales and target tables exceed their declared precision."""
    return sales.precision_check(_flagged(spark, data_dir), table(spark, data_dir, "monthly_targets"))


def sales_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ["order_lines", "products", "sales_reps", "shoppers", "monthly_targets"]
    tables = {n: table(spark, data_dir, n) for n in names}
    return quality.constraint_report(
        tables,
        keys={"order_lines": ["sale_id"], "monthly_targets": ["region", "category", "target_month"]},
        lengths=TEXT_LIMITS,
        references={
            "order_lines": [
                ("customer_id", "shoppers", "customer_id"),
                ("product_id", "products", "product_id"),
                ("sales_rep_id", "sales_reps", "sales_rep_id"),
            ]
        },
    )


def seed_order_lines(spark: SparkSession, data_dir: str, n: int = 5000, seed: int = 42) -> DataFrame:
    return synth.generate_sale_lines(
        spark,
        table(spark, data_dir, "shoppers"),
        table(spark, data_dir, "products"),
        table(spark, data_dir, "sales_reps"),
        n=n,
        seed=seed,
    )


def seed_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stand-in for shoppers with as many rows, its value lists taken from it."""
    shoppers = table(spark, data_dir, "shoppers")
    name = F.split(F.trim("customer_name"), " ")
    return synth.generate_customers(
        spark,
        shoppers.count(),
        shoppers.select(name.getItem(0).alias("first_name")),
        shoppers.select(F.element_at(name, -1).alias("last_name")),
        shoppers.select("customer_city", "customer_state"),
        shoppers.select("customer_segment"),
    )


# --- DuckDB restatements -------------------------------------------------------------

#: The sales lines: distinct order lines joined to all three dimensions.
SALES_LINES_SQL = """
SELECT l.sale_id, l.order_id, l.sale_date, l.customer_id,
       s.customer_name, s.customer_city, s.customer_state, s.customer_segment,
       l.product_id, p.product_name, p.category, p.subcategory,
       r.region, l.sales_rep_id, r.sales_rep_name, l.quantity, p.unit_price,
       CAST(COALESCE(l.discount_pct, 0) AS DECIMAL(5,4)) AS discount_pct,
       CAST(ROUND(CAST(l.quantity AS DECIMAL(10,0)) * p.unit_price
                  * (1 - COALESCE(l.discount_pct, 0)), 2) AS DECIMAL(12,2)) AS revenue
FROM (SELECT DISTINCT * FROM order_lines) l
JOIN shoppers s ON s.customer_id = l.customer_id
JOIN products p ON p.product_id = l.product_id
JOIN sales_reps r ON r.sales_rep_id = l.sales_rep_id
WHERE l.quantity IS NOT NULL
"""

SALES_LOAD_SQL = SALES_LINES_SQL

#: Merging the batches leaves exactly the rows of a full load.
SALES_INCREMENTAL_LOAD_SQL = SALES_LINES_SQL

#: Distinct order lines that miss a dimension row or a quantity, with the reasons in order.
SALES_REJECTED_LINES_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
f AS (
  SELECT l.*,
         EXISTS (SELECT 1 FROM shoppers s WHERE s.customer_id = l.customer_id) AS c,
         EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id) AS p,
         EXISTS (SELECT 1 FROM sales_reps r WHERE r.sales_rep_id = l.sales_rep_id) AS r
  FROM l)
SELECT sale_id, order_id, sale_date, customer_id, product_id, sales_rep_id, quantity, discount_pct,
       list_filter([CASE WHEN NOT c THEN 'unknown customer_id' END,
                     CASE WHEN NOT p THEN 'unknown product_id' END,
                     CASE WHEN NOT r THEN 'unknown sales_rep_id' END,
                     CASE WHEN quantity IS NULL THEN 'missing quantity' END], lambda x: x IS NOT NULL) AS reasons
FROM f WHERE NOT (c AND p AND r AND quantity IS NOT NULL)
"""

#: Amounts per column of the loaded sales and the targets, their largest, and those too large.
SALES_PRECISION_CHECK_SQL = f"""
WITH a AS (
  SELECT 'sales' AS table_name, 'unit_price' AS column_name, CAST(unit_price AS DECIMAL(38,4)) AS v, 8 AS digits
  FROM ({SALES_LINES_SQL})
  UNION ALL SELECT 'sales', 'discount_pct', discount_pct, 1 FROM ({SALES_LINES_SQL})
  UNION ALL SELECT 'sales', 'revenue', revenue, 10 FROM ({SALES_LINES_SQL})
  UNION ALL SELECT 'monthly_targets', 'target_revenue', target_revenue, 10 FROM (SELECT DISTINCT * FROM monthly_targets))
SELECT table_name, column_name, COUNT(v) AS amounts, MAX(ABS(v)) AS largest,
       COUNT(*) FILTER (WHERE ABS(v) >= 10 ** digits) AS too_large
FROM a GROUP BY 1, 2
"""

MONTHLY_TREND_SQL = f"""
WITH sales AS ({SALES_LINES_SQL}),
monthly AS (
  SELECT category, CAST(date_trunc('month', sale_date) AS DATE) AS month,
         CAST(SUM(revenue) AS DECIMAL(22,2)) AS revenue
  FROM sales GROUP BY 1, 2),
framed AS (
  SELECT category, month, revenue,
         LAG(revenue) OVER (PARTITION BY category ORDER BY month) AS prev_month,
         SUM(CAST(revenue * 100 AS HUGEINT)) OVER (PARTITION BY category ORDER BY month
             ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS cents,
         COUNT(*) OVER (PARTITION BY category ORDER BY month
             ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS n
  FROM monthly)
SELECT category, month, revenue, prev_month,
       CAST(CAST((2 * cents + n) // (2 * n) AS DECIMAL(24,0)) * 0.01 AS DECIMAL(22,2)) AS moving_avg_3m
FROM framed
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH sales AS ({SALES_LINES_SQL}),
totals AS (
  SELECT category, product_name, CAST(SUM(revenue) AS DECIMAL(22,2)) AS total_revenue
  FROM sales GROUP BY 1, 2),
ranked AS (
  SELECT category, CAST(ROW_NUMBER() OVER (PARTITION BY category
           ORDER BY total_revenue DESC, product_name ASC) AS INTEGER) AS rnk,
         product_name, total_revenue
  FROM totals)
SELECT * FROM ranked WHERE rnk <= 3
"""

REGION_CATEGORY_MONTHLY_REVENUE_SQL = f"""
WITH sales AS ({SALES_LINES_SQL})
SELECT region, category, CAST(date_trunc('month', sale_date) AS DATE) AS month,
       CAST(SUM(revenue) AS DECIMAL(22,2)) AS revenue, CAST(COUNT(*) AS BIGINT) AS lines
FROM sales GROUP BY 1, 2, 3
"""

RECONCILE_TARGETS_SQL = f"""
WITH sales AS ({SALES_LINES_SQL}),
actual AS (
  SELECT region, category, CAST(date_trunc('month', sale_date) AS DATE) AS month,
         CAST(SUM(revenue) AS DECIMAL(22,2)) AS actual_revenue
  FROM sales GROUP BY 1, 2, 3),
goals AS (SELECT DISTINCT region, category, target_month, target_revenue FROM monthly_targets)
SELECT COALESCE(a.region, t.region) AS region, COALESCE(a.category, t.category) AS category,
       COALESCE(a.month, t.target_month) AS month, a.actual_revenue, t.target_revenue
FROM actual a FULL OUTER JOIN goals t
  ON a.region = t.region AND a.category = t.category AND a.month = t.target_month
"""

RECONCILE_GAPS_SQL = f"""
WITH r AS ({RECONCILE_TARGETS_SQL})
SELECT CAST(COUNT(*) AS BIGINT) AS cells,
       CAST(COUNT(*) FILTER (WHERE actual_revenue IS NOT NULL AND target_revenue IS NOT NULL) AS BIGINT) AS matched,
       CAST(COUNT(*) FILTER (WHERE target_revenue IS NULL) AS BIGINT) AS without_target,
       CAST(COUNT(*) FILTER (WHERE actual_revenue IS NULL) AS BIGINT) AS without_sales
FROM r
"""


def _not_null_sql(name: str, columns: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, '{c}' AS column_name, 'not_null' AS rule, "
        f"CAST(COUNT(*) - COUNT(\"{c}\") AS BIGINT) AS violations FROM {name}"
        for c in columns
    )


def _length_sql(name: str, columns: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}', '{c}', 'length', "
        f"CAST(COUNT(*) FILTER (WHERE length(\"{c}\") > {TEXT_LIMITS[c]}) AS BIGINT) FROM {name}"
        for c in columns
        if c in TEXT_LIMITS
    )


_TABLE_COLUMNS = {
    "order_lines": ["sale_id", "order_id", "sale_date", "customer_id", "product_id", "sales_rep_id",
                    "quantity", "discount_pct"],
    "products": ["product_id", "product_name", "category", "subcategory", "unit_price"],
    "sales_reps": ["sales_rep_id", "sales_rep_name", "region"],
    "shoppers": ["customer_id", "customer_name", "customer_city", "customer_state", "customer_segment"],
    "monthly_targets": ["region", "category", "target_month", "target_revenue"],
}

SALES_CONSTRAINT_CHECK_SQL = " UNION ALL ".join(
    [_not_null_sql(t, cols) for t, cols in _TABLE_COLUMNS.items()]
    + [_length_sql(t, cols) for t, cols in _TABLE_COLUMNS.items() if any(c in TEXT_LIMITS for c in cols)]
    + [
        """SELECT 'order_lines', 'sale_id', 'key', CAST(COALESCE(SUM(n), 0) AS BIGINT)
           FROM (SELECT COUNT(*) AS n FROM order_lines GROUP BY sale_id HAVING COUNT(*) > 1)""",
        """SELECT 'monthly_targets', 'region,category,target_month', 'key', CAST(COALESCE(SUM(n), 0) AS BIGINT)
           FROM (SELECT COUNT(*) AS n FROM monthly_targets GROUP BY region, category, target_month
                 HAVING COUNT(*) > 1)""",
        """SELECT 'order_lines', 'customer_id', 'reference', CAST(COUNT(*) AS BIGINT) FROM order_lines l
           WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.customer_id = l.customer_id)""",
        """SELECT 'order_lines', 'product_id', 'reference', CAST(COUNT(*) AS BIGINT) FROM order_lines l
           WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id)""",
        """SELECT 'order_lines', 'sales_rep_id', 'reference', CAST(COUNT(*) AS BIGINT) FROM order_lines l
           WHERE sales_rep_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sales_reps r WHERE r.sales_rep_id = l.sales_rep_id)""",
    ]
)

#: Pairs of different products over all orders, by joining each order with itself.
PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH held AS (SELECT DISTINCT order_id, product_id FROM ({SALES_LOAD_SQL})),
n AS (SELECT product_id, COUNT(*) AS n FROM held GROUP BY 1),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders
          FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders, na.n AS orders_a, nb.n AS orders_b,
       orders::DOUBLE * (SELECT COUNT(DISTINCT order_id) FROM held) / (na.n::DOUBLE * nb.n) AS lift
FROM pairs JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b
"""

#: Buyers of each first month in every month up to the last one with a sale.
CUSTOMER_RETENTION_SQL = f"""
WITH s AS (SELECT customer_id, date_trunc('month', sale_date)::DATE AS month, revenue FROM ({SALES_LOAD_SQL})),
f AS (SELECT customer_id, MIN(month) AS first_month FROM s GROUP BY 1),
sizes AS (SELECT first_month, COUNT(*) AS customers FROM f GROUP BY 1),
cells AS (SELECT first_month, customers, UNNEST(range(first_month, (SELECT MAX(month) FROM s) + INTERVAL 1 DAY, INTERVAL 1 MONTH))::DATE AS month FROM sizes),
active AS (SELECT first_month, month, COUNT(DISTINCT customer_id) AS active, SUM(revenue) AS revenue
           FROM s JOIN f USING (customer_id) GROUP BY 1, 2)
SELECT first_month, month, customers, COALESCE(active, 0) AS active, CAST(COALESCE(revenue, 0) AS DECIMAL(22,2)) AS revenue,
       COALESCE(active, 0)::DOUBLE / customers AS retention
FROM cells LEFT JOIN active USING (first_month, month)
"""
