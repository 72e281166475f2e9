"""Products bought in the same order, and how much more often than by chance.

Most orders hold few products, so equal baskets are counted first and only different ones
are taken apart.  A basket with very many products is cut into chunks: each chunk meets the
whole basket, and the chunks are dealt to different tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.session import shared_dir

#: Products of a basket that one task pairs with the whole basket at a time.
CHUNK = 256


def different_baskets(lines: DataFrame, order: str = "order_id", product: str = "product_id") -> DataFrame:
    """Each different set of products bought together, and how many ``orders`` had it."""
    held = lines.select(order, product).filter(F.col(product).isNotNull()).distinct()
    baskets = held.groupBy(order).agg(F.sort_array(F.collect_list(product)).alias("products"))
    return baskets.groupBy("products").agg(F.count(F.lit(1)).alias("orders"))


def bought_together(lines: DataFrame, order: str = "order_id", product: str = "product_id") -> DataFrame:
    """Per pair of different products in at least one order: orders with both (``orders``),
    with each of them (``orders_a``, ``orders_b``), and ``lift``, the share of orders with both
    over the share expected if they were bought independently.

    Lines without an order form an order of their own; lines without a product are left out.
    """
    shared_dir(lines.sparkSession)  # checkpoint() needs the shared folder
    baskets = different_baskets(lines, order, product).checkpoint()
    singles = baskets.select(F.explode("products").alias("product"), "orders").groupBy("product").agg(F.sum("orders").alias("n"))
    total = baskets.agg(F.sum("orders")).first()[0] or 0

    chunks = F.explode(F.sequence(F.lit(1), F.size("products"), F.lit(CHUNK))).alias("start")
    dealt = baskets.filter(F.size("products") > 1).select("products", "orders", chunks)
    dealt = dealt.repartition(F.xxhash64("products", "start"))
    firsts = dealt.select("products", "orders", F.explode(F.slice("products", F.col("start"), F.lit(CHUNK))).alias("product_a"))
    pairs = firsts.select("product_a", F.explode("products").alias("product_b"), "orders").filter("product_a < product_b")
    pairs = pairs.groupBy("product_a", "product_b").agg(F.sum("orders").alias("orders"))

    a = singles.select(F.col("product").alias("product_a"), F.col("n").alias("orders_a"))
    b = singles.select(F.col("product").alias("product_b"), F.col("n").alias("orders_b"))
    lift = F.col("orders").cast("double") * F.lit(total) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.join(a, "product_a").join(b, "product_b").select(
        "product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift"))
